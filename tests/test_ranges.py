"""Balanced key ranges, periods in time, and snapshots compared by digest trees."""

from __future__ import annotations

import random
import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F

from reelflow.operators.intervals import earliest_from, join_period
from reelflow.operators.relational import join_spread
from reelflow.plans.snapshot_diff import changed_keys, differing_ranges, digest_tree
from tests.fixtures import  table


def test_a_popular_key_is_split_between_tasks(spark):
    many = spark.range(1000).select("id", F.when(F.col("id") % 3 == 0, "hot").otherwise(F.concat(F.lit("k"), F.col("id") % 50)).alias("key"))
    one = many.groupBy("key").agg(F.count("*").alias("n"), F.max("id").alias("largest"))
    expected = {r.id: r.largest for r in many.join(one, "key").collect()}
    rows = join_spread(many, one, ["key"], "n", "id").collect()
    assert len(rows) == 1000 and {r.id: r.largest for r in rows} == expected
    assert join_spread(many.limit(0), one.limit(0), ["key"], "n", "id").count() == 0


def test_points_find_their_period(spark):
    # Key 1 changes at 10, 20 and 900; key 2 has one period; key 3 none.  Most points belong to key 1.
    periods = spark.createDataFrame([(1, "a", None, 10), (1, "b", 10, 20), (1, "c", 20, 900), (1, "d", 900, None), (2, "e", None, None)],
                                    "key int, name string, starts long, ends long")
    points = [(n % 7 and 1 or n % 3 + 1, at) for n, at in enumerate([*range(-30, 1100, 7), 10, 20, 899, 900, None])]

    def by_hand(key, at):
        if key == 1:
            return "a" if at is None or at < 10 else "b" if at < 20 else "c" if at < 900 else "d"
        return "e"

    for slot in (50, 10 ** 6):
        found = join_period(spark.createDataFrame(points, "key int, at long"), periods, ["key"], "at", slot=slot)
        assert Counter((r.key, r.at, r.name) for r in found.collect()) == Counter((k, t, by_hand(k, t)) for k, t in points if k < 3)


def test_earliest_of_all_later_rows(spark):
    values = [(n, random.Random(n).randrange(1000) + 5 * n) for n in range(300)] + [(7, 1)]
    found = {r.n: r.at for r in earliest_from(spark.createDataFrame(values, "n long, at long"), "n", "at").collect()}
    assert found == {n: min(at for m, at in values if m >= n) for n, _ in values}


def test_one_changed_row_is_found_in_a_small_part_of_the_table(spark):
    older = spark.range(200_000).select("id", F.when(F.col("id") % 5 > 0, F.lit("x")).alias("text"), F.lit(None).cast("string").alias("other"))
    # A value that moves to the next column, a lost row, a new row and a row that comes twice.
    newer = (older.where("id <> 70000").withColumn("other", F.when(F.col("id") == 123_456, "x"))
                  .withColumn("text", F.when(F.col("id") != 123_456, F.col("text"))))
    newer = newer.unionByName(newer.where("id = 5")).unionByName(newer.where("id = 6").withColumn("id", F.lit(-9).cast("long")))
    columns = ["id", "text", "other"]
    trees = [digest_tree(t, ["id"], columns) for t in (older, newer)]
    ranges = differing_ranges(*trees)
    assert sum(last - first + 1 for first, last in ranges) < 0.05 * 200_000
    found = changed_keys(older, newer, ["id"], columns, ranges).collect()
    assert sorted(map(tuple, found)) == [(-9, "added"), (70000, "deleted"), (123456, "changed")]
    assert differing_ranges(trees[0], trees[0]) == []
    assert changed_keys(older, older, ["id"], columns, []).count() == 0
