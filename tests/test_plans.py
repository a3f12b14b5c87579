"""Physical plan shape: pushed filters, pruned columns, no Python in the hot path."""

from __future__ import annotations

import datetime as dt

import pytest

from reelflow.operators.changes import state_as_of
from reelflow.plans import cleaning, marts, quality, reconcile
from reelflow.sources.tables import LandedTables
from reelflow.specs import SNAPSHOT_TABLES

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas",
                "MapInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables(spark, sf_small):
    return LandedTables(spark, sf_small)


def test_as_of_cutoff_is_pushed_into_the_scan(tables):
    plan = _plan(state_as_of(tables["ticket_orders_log"], dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)))
    assert "PushedFilters: [IsNotNull(_extracted_at), LessThanOrEqual(_extracted_at" in plan


def test_paid_filter_and_column_pruning_reach_the_scan(tables):
    plan = _plan(marts.monthly_revenue(tables["ticket_orders"]))
    assert "EqualTo(payment_status,PAID)" in plan
    scan = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    assert "order_id" not in scan and "customer_id" not in scan


def test_revenue_marts_aggregate_orders_before_joining_dimensions(tables):
    plan = _plan(marts.film_revenues(tables["films"], tables["showtimes"], tables["ticket_orders"]))
    # Partial aggregation of paid orders per showtime sits below the first join.
    first_join = min(plan.find("SortMergeJoin") if "SortMergeJoin" in plan else len(plan),
                     plan.find("BroadcastHashJoin") if "BroadcastHashJoin" in plan else len(plan))
    assert "HashAggregate" in plan[first_join:]


def test_no_python_in_any_plan(spark, tables):
    snaps = {s.name: tables[s.name] for s in SNAPSHOT_TABLES}
    log = tables["ticket_orders_log"]
    frames = [
        marts.film_ratings(tables["films"], tables["film_actors"], tables["actors"]),
        marts.avg_tickets(tables["films"], tables["showtimes"], tables["ticket_orders"]),
        marts.customer_summary(tables["customers"], tables["ticket_orders"], tables["showtimes"]),
        marts.customer_summary_approx(tables["customers"], tables["ticket_orders"], tables["showtimes"]),
        marts.top_actors(tables["actors"], tables["film_actors"], tables["films"], tables["showtimes"],
                         tables["ticket_orders"]),
        cleaning.normalize_phone_numbers(tables["customers"]),
        cleaning.order_total_audit(tables["ticket_orders"], tables["showtimes"], tables["films"]),
        quality.check_foreign_keys(snaps),
        quality.check_declared_constraints(snaps),
        reconcile.snapshot_log_row_diff(tables["ticket_orders"], log),
    ]
    for df in frames:
        plan = _plan(df)
        assert not any(node in plan for node in PYTHON_NODES), plan


def _exchanges(plan: str) -> int:
    return sum(1 for line in plan.splitlines() if "Exchange hashpartitioning" in line)


def test_quarantine_flags_do_not_shuffle_the_orders(tables):
    df = quality.flag_order_rules(tables["ticket_orders"], tables["customers"], tables["showtimes"])
    plan = _plan(df)
    assert plan.count("BroadcastHashJoin") >= 3
    assert _exchanges(plan) == 0


def test_row_diff_shuffles_each_side_once(spark, tables):
    saved = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(reconcile.snapshot_log_row_diff(tables["ticket_orders"], tables["ticket_orders_log"]))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", saved)
    assert "SortMergeJoin" in plan and _exchanges(plan) == 2
