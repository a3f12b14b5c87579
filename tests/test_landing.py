"""Snapshot refresh, inserts with defaults, surrogate keys, insert-if-absent, JDBC reads."""

from __future__ import annotations

import datetime as dt
import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F
from reelflow.specs import ACTORS, SPECS
from tests.fixtures import  table

UTC = dt.timezone.utc


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_landed_table_without_a_declared_column_fails_to_load(spark, tmp_path):
    from reelflow.sources.tables import LandedTables, MissingColumnsError
    # Made-up landed table whose key is stored as int and whose title is missing.
    spark.createDataFrame([(1,)], "film_id int").write.parquet(str(tmp_path / "films.parquet"))
    with pytest.raises(MissingColumnsError):
        LandedTables(spark, str(tmp_path))["films"]
    spark.createDataFrame([(1, 7)], "actor_id int, actor_name int").drop("actor_name") \
        .withColumn("actor_name", F.lit("A")).withColumn("created_at", F.lit(None).cast("timestamp_ntz")) \
        .withColumn("_extracted_at", F.lit(None).cast("timestamp")) \
        .write.parquet(str(tmp_path / "actors.parquet"))
    # The int key is widened to the declared bigint.
    assert LandedTables(spark, str(tmp_path))["actors"].schema == ACTORS.schema


@pytest.fixture
def tokyo_session(spark):
    saved = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", saved)
