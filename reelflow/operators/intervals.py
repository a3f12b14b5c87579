"""Joining points in time with the period they fall into.

A plain range join compares every pair of a key, and an equality join on the key alone sends a popular
key to one task.  Here the time line is cut into slots: a period is listed under each slot it touches, and
a point under its own, so the join is on key and slot, and a popular key is spread over its slots.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelflow.session import checkpointed

MICROS_PER_DAY = 86_400_000_000


def earliest_from(events: DataFrame, order: str, value: str) -> DataFrame:
    """For each value of ``order``, the smallest ``value`` of all rows at or after it.

    Rows are dealt out by ranges of ``order``.  Each task works within its range; what later ranges
    contribute is one number per range.
    """
    ranged = checkpointed(events.groupBy(order).agg(F.min(value).alias(value)).repartitionByRange(order)
                                .withColumn("_range", F.spark_partition_id()), "ranges")
    following = Window.orderBy("_range").rowsBetween(1, Window.unboundedFollowing)
    later = ranged.groupBy("_range").agg(F.min(value).alias("_own")).select("_range", F.min("_own").over(following).alias("_later"))
    at_or_after = Window.partitionBy("_range").orderBy(F.desc(order))
    return ranged.join(F.broadcast(later), "_range").select(
        order, F.least(F.min(value).over(at_or_after), "_later").alias(value))


def join_period(points: DataFrame, periods: DataFrame, keys: Sequence[str], at: str, slot: int = 30 * MICROS_PER_DAY) -> DataFrame:
    """Each point with the period of its key that holds it; points without one are left out.

    Times are numbers of microseconds.  ``periods`` has columns ``starts`` (inclusive) and ``ends``
    (exclusive), where NULL leaves that side open; periods of a key must not overlap.  A point without
    a time belongs to the period that is open at its start.
    """
    first, last = points.agg(F.min(at), F.max(at)).first()
    low, high = (first or 0) // slot, (last or 0) // slot

    def slot_of(column: str, missing: int):
        within = F.greatest(F.lit(low), F.least(F.lit(high), F.floor(F.col(column) / slot)))
        return F.when(F.col(column).isNull(), F.lit(missing)).otherwise(within)

    touched = periods.withColumn("_slot", F.explode(F.sequence(slot_of("starts", low), slot_of("ends", high))))
    placed = points.withColumn("_slot", slot_of(at, low))
    p, q = placed.alias("p"), touched.alias("q")
    time, starts, ends = F.col(f"p.{at}"), F.col("q.starts"), F.col("q.ends")
    inside = F.when(time.isNull(), starts.isNull()).otherwise((starts.isNull() | (time >= starts)) & (ends.isNull() | (time < ends)))
    same = [F.col(f"p.{k}") == F.col(f"q.{k}") for k in (*keys, "_slot")]
    found = p.join(q, [*same, inside])
    return found.select("p.*", *[f"q.{c}" for c in periods.columns if c not in keys]).drop("_slot")
