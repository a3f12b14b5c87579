"""Silent periods of the change feeds, from streams of heartbeats and changes.

Any record read from a source is a sign of life.  The query keeps, per source and stretch of N minutes,
the first and the last sign.  Within a stretch no silence can be longer than N minutes, so outages lie
between stretches and follow from this small table.  Records may arrive late or in any order: nothing
is dropped, and no watermark decides what counts.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelflow.operators.relational import stack
from reelflow.sources.store import VersionedTable

MICROS_PER_MINUTE = 60_000_000


def signs_of_life(heartbeats: DataFrame, logs: Mapping[str, DataFrame], source_of: Mapping[str, str]) -> DataFrame:
    """``source, at`` of all records; ``source_of`` names the source of each logged table."""
    return stack([heartbeats.select("source", F.unix_micros("_extracted_at").alias("at")),
                  *[log.select(F.lit(source_of[name]).alias("source"), F.unix_micros("_extracted_at").alias("at"))
                    for name, log in logs.items()]]).where("source IS NOT NULL AND at IS NOT NULL")


def stretches(signs: DataFrame, minutes: int) -> DataFrame:
    """First and last sign of each source in each stretch of ``minutes``."""
    stretch = F.floor(F.col("at") / (minutes * MICROS_PER_MINUTE)).alias("stretch")
    return signs.groupBy("source", stretch).agg(F.min("at").alias("first"), F.max("at").alias("last"))


def follow_signs(signs: DataFrame, target: VersionedTable, checkpoint: str, minutes: int = 60,
                 processing_time: str | None = None) -> StreamingQuery:
    """Keep the table of stretches current; a repeated batch writes the same table again."""
    writer = (stretches(signs, minutes).writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
              .foreachBatch(lambda table, batch_id: target.write(table, batch_id=batch_id) and None))
    return (writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)).start()


def outages(table: DataFrame, minutes: int = 60) -> DataFrame:
    """Every silence of more than ``minutes``; one that lasts up to the latest sign of any source has no end."""
    latest = table.agg(F.max("last")).first()[0]
    ordered = Window.partitionBy("source").orderBy("stretch")
    following = table.select("source", F.col("last").alias("from_at"), F.lead("first").over(ordered).alias("to_at"))
    silence = F.coalesce("to_at", F.lit(latest)) - F.col("from_at")
    return following.where(silence > minutes * MICROS_PER_MINUTE).select(
        "source", F.timestamp_micros("from_at").alias("silent_from"), F.timestamp_micros("to_at").alias("silent_to"),
        F.floor(silence / MICROS_PER_MINUTE).alias("silent_minutes"))


_SIGNS = "\n  UNION ".join(f"SELECT '{source}' AS source, _extracted_at AS sign FROM {name}_log" for name, source in [
    ("users", "films_src"), ("films", "films_src"), ("film_category", "films_src"), ("actors", "films_src"),
    ("film_actors", "films_src"), ("ticket_orders", "tickets_src")])
FEED_OUTAGES_SQL = f"""
WITH signs AS (SELECT source, _extracted_at AS sign FROM heartbeats
  UNION {_SIGNS}),
     pairs AS (SELECT source, sign AS silent_from, lead(sign) OVER (PARTITION BY source ORDER BY sign) AS silent_to FROM signs),
     timed AS (SELECT *, epoch_us(coalesce(silent_to, (SELECT max(sign) FROM signs))) - epoch_us(silent_from) AS micros FROM pairs)
SELECT source, silent_from, silent_to, micros // 60000000 AS silent_minutes FROM timed WHERE micros > 3600000000
"""
