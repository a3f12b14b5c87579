"""Change capture of several tables side by side, one log and one checkpoint each."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.operators.relational import stack
from reelflow.specs import SPECS
from reelflow.streaming.change_log import ChangeLog


def capture_tables(spark: SparkSession, feeds: Mapping[str, str], log_root: str, checkpoint_root: str,
                   processing_time: str | None = None) -> dict[str, DataFrame]:
    """Append the feed of every table to its log, and return the logs.

    ``feeds`` maps table names to the places their change records land in, opening copies
    included.  With ``processing_time`` the captures run until stopped, otherwise until they
    have caught up.  A later call with the same folders goes on where this one ended.  If one
    capture fails, the others are stopped and its error is raised.
    """
    logs = {name: ChangeLog(spark, f"{log_root}/{name}", f"{checkpoint_root}/{name}", SPECS[f"{name}_log"])
            for name in feeds}
    queries = []
    try:
        for name, log in logs.items():
            queries.append(log.capture(feeds[name], processing_time=processing_time))
        while not all([query.awaitTermination(1) for query in queries]):
            pass
    finally:
        for query in queries:
            query.stop()
    return {name: log.read() for name, log in logs.items()}


def capture_report(logs: Mapping[str, DataFrame]) -> DataFrame:
    """Records, last position and last time of reading per table and operation."""
    return stack(log.groupBy("_op").agg(
        F.count("*").alias("records"), F.max("_position").alias("last_position"),
        F.max("_extracted_at").alias("last_extracted_at")).select(F.lit(name).alias("table_name"), "*")
        for name, log in logs.items())
