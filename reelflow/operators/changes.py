"""Folding change records (snapshot, insert, update, delete) into table state.

Changes of one key are ordered by ``_position`` (commit order), never by
arrival or extraction time: late records keep their old position and lose to
newer ones.  The latest record per key is found with one grouped ``max`` over
a struct that starts with the position, which Spark aggregates partially on
the map side; a window function would instead pull every record of a key
into one task.  Ties on the position are broken by the remaining fields, so
the result never depends on file order or partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelflow.operators.relational import as_of
from reelflow.specs import OP_DELETE

ORDER_STATE_COLUMNS = ("order_id", "customer_id", "showtime_id", "number_of_tickets",
                       "total_price", "order_time", "payment_status", "created_at",
                       "_extracted_at")
POSITION, OP = "_position", "_op"


def latest_per_key(changes: DataFrame, key: str = "order_id",
                   columns: Sequence[str] = ORDER_STATE_COLUMNS,
                   position: str = POSITION, op: str = OP) -> DataFrame:
    """The record with the largest position for each non-NULL key.

    Output: ``columns`` (key included), then ``position`` and ``op``.
    Exact repeated records collapse, as they are one record.
    """
    payload = [c for c in columns if c != key]
    # Of differing records at the last position, a delete decides.
    deleted = F.coalesce(F.col(op) == F.lit(OP_DELETE), F.lit(False)).alias("_deleted")
    latest = (changes.where(F.col(key).isNotNull())
                     .groupBy(key)
                     .agg(F.max(F.struct(F.col(position), deleted, F.col(op), *[F.col(c) for c in payload]))
                           .alias("_latest")))
    return latest.select(key, *[F.col(f"_latest.{c}").alias(c) for c in payload],
                         F.col(f"_latest.{position}").alias(position),
                         F.col(f"_latest.{op}").alias(op))


def live_rows(latest: DataFrame, op: str = OP) -> DataFrame:
    """Drop keys whose latest record is a delete."""
    return latest.where(F.coalesce(F.col(op) != F.lit(OP_DELETE), F.lit(True)))


def current_state(changes: DataFrame, key: str = "order_id",
                  columns: Sequence[str] = ORDER_STATE_COLUMNS) -> DataFrame:
    """The table after applying every change: latest version per key, deleted keys absent."""
    return live_rows(latest_per_key(changes, key, columns)).select(*columns)


def state_as_of(changes: DataFrame, instant, key: str = "order_id",
                columns: Sequence[str] = ORDER_STATE_COLUMNS,
                extracted: str = "_extracted_at") -> DataFrame:
    """The table as it stood at ``instant``: only records extracted by then count."""
    return current_state(as_of(changes, instant, extracted), key, columns)


def last_records(changes: DataFrame, keys: Sequence[str], columns: Sequence[str] | None = None,
                 deletes: bool = False, position: str = POSITION, op: str = OP) -> DataFrame:
    """All records at the last position of each key, exact repeats once.

    A key with a delete among them has no rows, or with ``deletes`` only its deletes.  ``columns``
    are those by which records are told apart and which are returned; all by default.
    """
    newest = Window.partitionBy(*keys).orderBy(F.desc(position))
    deleted = F.coalesce(F.col(op) == F.lit(OP_DELETE), F.lit(False))
    last = (changes.withColumn("_age", F.rank().over(newest)).where("_age = 1")
                   .withColumn("_gone", F.max(deleted).over(Window.partitionBy(*keys))))
    kept = last.where(~F.col("_gone") | deleted) if deletes else last.where(~F.col("_gone"))
    return kept.select(*(columns or changes.columns)).distinct()
