"""Whitening and hard negatives, against plain numpy over small made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelflow.llm.hard_negatives import PackedRows, hard_negatives
from reelflow.llm.whitening import whitened, whitened_components

SCHEMA = "vec_id long, embedding array<float>, label int, x string"
NAN, INF = float("nan"), float("inf")
# Rows that take no part: a missing vector, and entries that aren't numbers.
UNUSABLE = [(900, None, 1, "a"), (901, [1.0, None, 2.0, 0.0], 1, "a"), (902, [NAN, 0.0, 0.0, 0.0], 1, "a"), (903, [INF, 0.0, 0.0, 0.0], 1, "a")]


def _vectors(count, seed=3):
    """Made-up vectors of four entries in which a third of all rows are copies of one."""
    rng = np.random.default_rng(seed)
    found = rng.normal(size=(count, 4)).astype(np.float32) @ np.diag([3, 1, 0.5, 0.2]).astype(np.float32)
    found[::3] = found[0]
    return found


def _table(spark, vectors):
    return spark.createDataFrame([(k, v.tolist(), k % 3, "clash") for k, v in enumerate(vectors)] + UNUSABLE, SCHEMA)


@pytest.mark.parametrize("count_copies", [True, False])
def test_whitened_vectors_match_numpy(spark, count_copies):
    vectors = _vectors(90)
    x = np.floor(64 * vectors.astype(float)).astype(np.int64) + 1_000_000
    fitted = x if count_copies else np.unique(x, axis=0)
    n, total = len(fitted), fitted.sum(axis=0)
    values, directions = np.linalg.eigh(np.cov(fitted.T, bias=True))
    expected = (x - total / n) @ directions[:, ::-1] / np.sqrt(values[::-1])

    rows = sorted(whitened(_table(spark, vectors), count_copies=count_copies).collect())
    actual = np.array([r.whitened for r in rows])
    assert [r.vec_id for r in rows] == list(range(90))
    assert np.allclose(actual * np.sign((actual * expected).sum(axis=0)), expected, atol=1e-9)
    assert [int(r.deviation) for r in rows] == ((n * x - total) ** 2).sum(axis=1).tolist()
    assert np.allclose(rows[0].explained, values[::-1] / values.sum()) and rows[0].identity_error < 1e-9


def test_components_without_variance_are_left_out(spark):
    flat = _vectors(30)
    flat[:, 3] = 2.5
    assert {r.component for r in whitened_components(_table(spark, flat)).collect()} == {1, 2, 3}
    assert whitened_components(_table(spark, flat[:1])).count() == 0
    assert whitened_components(_table(spark, flat[:0])).count() == 0
    with pytest.raises(ValueError):
        whitened(spark.createDataFrame([(1, [1.0], 1, ""), (2, [1.0, 2.0], 1, "")], SCHEMA))


@pytest.mark.parametrize("high", [3, 300, 10 ** 6, 10 ** 9])
def test_packed_products_are_exact(high):
    rng = np.random.default_rng(1)
    rows, anchors = rng.integers(-high, high + 1, (7, 5)), rng.integers(-high, high + 1, (3, 5))
    packed = PackedRows(rows, -high, high)
    assert (packed.scores(anchors) == anchors @ rows.T).all()
    assert packed.fields > 1 or high > 300


def _by_hand(vectors, labels, anchors):
    x = np.floor(256 * vectors.astype(float)).astype(np.int64)
    found = set()
    for a in anchors:
        scores = x @ x[a]
        ranked = sorted(range(len(x)), key=lambda k: (-scores[k], k))
        for p in [k for k in ranked if labels[k] == labels[a] and k != a][:5]:
            fitting = [k for k in ranked if labels[k] != labels[a] and 80 * scores[p] <= 100 * scores[k] <= 100 * scores[p]]
            found |= {(a, p, rank, k, scores[p], scores[k]) for rank, k in enumerate(fitting[:5], 1)}
    return found


def test_negatives_match_a_comparison_of_all_pairs(spark):
    vectors = _vectors(120)
    table = _table(spark, vectors)
    expected = _by_hand(vectors, [k % 3 for k in range(120)], range(0, 120, 10))
    rows = hard_negatives(table, F.col("vec_id") % 10 == 0).collect()
    assert {tuple(r) for r in rows} == expected and len(rows) == len(expected) > 50
    # A repeated anchor is one anchor.
    again = table.unionByName(table.where("vec_id = 900")).where("label IS NOT NULL")
    assert {tuple(r) for r in hard_negatives(again, F.col("vec_id") % 10 == 0).collect()} == expected


def test_tables_without_negatives(spark):
    table = _table(spark, _vectors(12))
    assert hard_negatives(table.limit(0), F.lit(True)).count() == 0
    assert hard_negatives(table, F.lit(None).cast("boolean")).count() == 0
    assert hard_negatives(table.withColumn("label", F.lit(1)), F.lit(True)).count() == 0
