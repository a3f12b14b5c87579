"""Versioned tables: the newest committed version wins, wherever its commit record sits."""

from __future__ import annotations

import time

from pyspark.sql import functions as F

from reelflow.sources.store import MICROS_PER_HOUR, VersionedTable


def _old_commit(spark, table: VersionedTable, hours_ago: int, rows: int) -> str:
    """Write a version whose commit sits in an hour bucket ``hours_ago`` hours back."""
    micros = time.time_ns() // 1000 - hours_ago * MICROS_PER_HOUR
    version = f"{micros:017d}-oldoldol"
    spark.range(rows).write.parquet(table.data_path(version))
    (spark.createDataFrame([(version, None, None)], "version string, batch_id bigint, tag string")
          .withColumn("committed_at", F.current_timestamp())
          .write.json(f"{table.commits_path}/hour={micros // MICROS_PER_HOUR}"))
    return version


def test_old_commit_is_found_by_the_full_scan(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "t"))
    old = _old_commit(spark, table, 30 * 24, 3)
    assert table.current_version() == old
    assert table.read().count() == 3


def test_recent_commit_wins_over_older_buckets(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "t"))
    _old_commit(spark, table, 5, 3)
    new = table.write(spark.range(7), batch_id=4, tag="s")
    assert table.current_version() == new and table.read().count() == 7
    assert table.last_batch("s") == 4 and table.last_batch("other") is None
    assert [r.version for r in table.committed()][-1] == new


def test_failed_write_leaves_the_previous_version_current(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "t"))
    first = table.write(spark.range(5))
    failing = spark.range(100).withColumn(
        "x", F.when(F.col("id") == 42, F.raise_error(F.lit("source went away"))).otherwise(F.col("id")))
    try:
        table.write(failing)
    except Exception:
        pass
    else:
        raise AssertionError("the write should have failed")
    assert table.current_version() == first and table.read().count() == 5
    # A retry after the failure commits a complete new version.
    second = table.write(spark.range(9))
    assert table.current_version() == second and table.read().count() == 9
