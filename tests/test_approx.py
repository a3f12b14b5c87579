"""Sketch-estimated distinct counts stay within the stated error of the exact ones."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from reelflow.plans import marts as M
from reelflow.sources.tables import LandedTables


def _within(exact: int, estimate: float) -> bool:
    if exact < 20:
        return round(estimate) == exact
    return abs(estimate - exact) <= 0.05 * exact


@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_estimates_within_error(spark, request, folder):
    t = LandedTables(spark, request.getfixturevalue(folder))
    args = (t["customers"], t["ticket_orders"], t["showtimes"])
    keys = ["customer_id", "full_name", "email"]
    exact = M.customer_summary(*args)
    approx = M.customer_summary_approx(*args).select(
        *keys, "approx_orders", "approx_films",
        F.col("total_tickets").alias("a_tickets"), F.col("total_spent").alias("a_spent"))
    rows = exact.join(approx, [exact[k].eqNullSafe(approx[k]) for k in keys]).collect()
    assert len(rows) == exact.count() == approx.count()
    for r in rows:
        assert (r.total_tickets, r.total_spent) == (r.a_tickets, r.a_spent)
        assert _within(r.total_orders, r.approx_orders), (r.total_orders, r.approx_orders)
        assert _within(r.distinct_films_watched, r.approx_films)
        assert r.approx_orders >= 0 and r.approx_films >= 0


def test_large_distinct_counts(spark):
    # Made-up orders: one customer with most of them, others with a handful each.
    rows = [(i, 1 if i % 3 else 2 + i % 50, i % 7919) for i in range(1, 60001)]
    df = spark.createDataFrame(rows, "order_id bigint, customer_id bigint, film_id bigint")
    got = df.groupBy("customer_id").agg(
        F.count_distinct("order_id").alias("exact"),
        F.hll_sketch_estimate(F.hll_sketch_agg("order_id", M.SKETCH_LG_K)).alias("est")).collect()
    assert all(_within(r.exact, r.est) for r in got)
