"""The hourly job end to end: a passing gate rebuilds the marts, a failing one leaves them."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from reelflow.plans import refresh
from reelflow.plans.quality import QualityGateError
from reelflow.specs import SPECS
from tests.fixtures import clean_tables, table

UTC = dt.timezone.utc
RUN_AT = dt.datetime(2026, 1, 1, 10, 0, tzinfo=UTC)


def _insert_only_log(spark, orders, at):
    """An insert-only change log holding every snapshot order, read before ``at``."""
    rows = orders.select(
        *[F.col(c) for c in SPECS["ticket_orders"].column_names if c != "_extracted_at"],
        F.lit(at - dt.timedelta(minutes=30)).cast("timestamp").alias("_extracted_at"),
        F.lit("insert").alias("_op"), F.col("order_id").alias("_position"))
    return table(spark, "ticket_orders_log", [tuple(r) for r in rows.collect()])


def _heartbeats(spark, at):
    later = at + dt.timedelta(minutes=5)
    return spark.createDataFrame([(1, "films_src", "heartbeat", later), (2, "tickets_src", None, later)],
                                 SPECS["heartbeats"].schema)


def test_passing_gate_rebuilds_all_marts_and_failing_gate_keeps_them(spark, tmp_path):
    warehouse = str(tmp_path / "warehouse")
    sources = clean_tables(spark)
    log = _insert_only_log(spark, sources["ticket_orders"], RUN_AT)
    report = refresh.gated_hourly_refresh(spark, sources, lambda: {"ticket_orders": log}, lambda: _heartbeats(spark, RUN_AT),
                                          warehouse, RUN_AT, wait_timeout_s=0, poll_s=0)
    rows = report.collect()
    marts = {r.name: r.value for r in rows if r.step == "mart"}
    assert set(marts) == set(refresh.MART_NAMES) and len(marts) == 14
    assert marts["film_revenues"] == 3 and marts["top_films"] == 3
    assert all(r.ok for r in rows if r.step != "model_test")
    tests = {r.name: r.ok for r in rows if r.step == "model_test"}
    assert len(tests) == 19 and not tests["film_ratings.actor_count:not_null"]
    assert tests["films.film_id:unique"]
    # Ordered marts come back in their order.
    top = [r.film_id for r in refresh.read_mart(spark, f"{warehouse}/marts", "top_films").collect()]
    assert top == [2, 1, 3]
    actors = [r.actor_id for r in refresh.read_mart(spark, f"{warehouse}/marts", "top_actors").collect()]
    assert actors == [1, 2]
    before = refresh.mart_table(spark, f"{warehouse}/marts", "film_revenues").current_version()

    # A repeated key in the source fails the gate: one error, marts untouched.
    sources["films"] = sources["films"].unionByName(sources["films"].where("film_id = 1"))
    later = RUN_AT + dt.timedelta(hours=1)
    with pytest.raises(QualityGateError) as err:
        refresh.gated_hourly_refresh(spark, sources, lambda: {"ticket_orders": log}, lambda: _heartbeats(spark, later), warehouse, later,
                                     wait_timeout_s=0, poll_s=0)
    assert ("films", "duplicate_check", 1) in err.value.failures
    assert refresh.mart_table(spark, f"{warehouse}/marts", "film_revenues").current_version() == before


def test_feeds_behind_the_snapshot_block_the_marts(spark, tmp_path):
    warehouse = str(tmp_path / "warehouse")
    sources = clean_tables(spark)
    log = _insert_only_log(spark, sources["ticket_orders"], RUN_AT)
    stale = _heartbeats(spark, RUN_AT - dt.timedelta(hours=2))
    report = refresh.gated_hourly_refresh(spark, sources, lambda: {"ticket_orders": log}, lambda: stale, warehouse, RUN_AT,
                                          wait_timeout_s=0, poll_s=0, raise_on_failure=False)
    rows = report.collect()
    assert not any(r.step == "mart" for r in rows)
    assert [r.ok for r in rows if r.step == "readiness"] == [False, False]


def test_hourly_job_on_landed_tables_reports_every_step(spark, sf_small):
    from reelflow.plans import jobs
    from reelflow.sources.tables import LandedTables
    rows = jobs.gated_hourly_refresh(spark, sf_small).collect()
    tables = LandedTables(spark, sf_small)
    snapshots = {r.name: r.value for r in rows if r.step == "snapshot"}
    assert snapshots == {n: tables[n].count() for n in jobs.SNAPSHOT_NAMES}
    assert len([r for r in rows if r.step == "check"]) == 18
    assert {r.name for r in rows if r.step == "readiness"} == {"films_src", "tickets_src"}
    # These landed tables carry repeated keys, so the gate blocks the marts.
    assert [r.detail for r in rows if r.step == "marts"] == ["skipped: gate failed"]


def test_marts_come_from_the_tables_given(spark, tmp_path):
    root = str(tmp_path / "marts")
    tables = clean_tables(spark)
    assert refresh.build_mart(spark, tables, root, "top_films").count() == 3
    fewer = tables | {"films": tables["films"].where("film_id = 1")}
    assert [r.film_id for r in refresh.build_mart(spark, fewer, root, "top_films").collect()] == [1]


def test_log_records_that_arrive_during_the_wait_are_seen(spark, tmp_path):
    sources, feed = clean_tables(spark), str(tmp_path / "log")
    _insert_only_log(spark, sources["ticket_orders"], RUN_AT).limit(0).write.parquet(feed)
    polls = []

    def open_logs():
        polls.append(1)
        if len(polls) == 2:
            _insert_only_log(spark, sources["ticket_orders"], RUN_AT).write.mode("append").parquet(feed)
        return {"ticket_orders": spark.read.parquet(feed)}

    beats = [_heartbeats(spark, RUN_AT - dt.timedelta(hours=2)), _heartbeats(spark, RUN_AT)]
    report = refresh.gated_hourly_refresh(spark, sources, open_logs, lambda: beats[len(polls) > 1],
                                          str(tmp_path / "warehouse"), RUN_AT, wait_timeout_s=60, poll_s=0)
    assert len([r for r in report.collect() if r.step == "mart"]) == 14
