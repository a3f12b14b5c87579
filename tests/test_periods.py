"""Jobs over periods of time and over all dimensions: against reference SQL, and their laws on made-up rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest

from reelflow.operators.changes import current_state
from reelflow.plans import drift, logged_tables, refresh
from reelflow.sources.store import VersionedTable
from reelflow.specs import LOGGED_TABLES
from reelflow.streaming import outages
from tests.fixtures import AT, CREATED, clean_tables, log_record, table


def test_a_shift_within_the_allowed_range_is_flagged(spark):
    def film(n, month, price):
        return n, "A", None, Decimal(price), "PG", None, dt.datetime(2025, month, 1 + n % 27), AT

    prices = [f"{8 + n % 5}.00" for n in range(400)]
    films = table(spark, "films", [film(n, 1, p) for n, p in enumerate(prices)] + [film(n, 2, p) for n, p in enumerate(prices)]
                  + [film(n, 4, f"{float(p) + 1:.2f}") for n, p in enumerate(prices)])
    rows = drift.value_drift(drift.value_counts({"films": films}, {"films": ("price", "user_rating")})).orderBy("month").collect()
    assert [(r.month.month, round(r.drift, 9), r.shifted) for r in rows] == [(2, 0.0, False), (4, 0.2, True)]


def test_outages_do_not_depend_on_batches_or_restarts(spark, tmp_path):
    minutes = [0, 59, 119, 120, 181, 400, 400]              # silences of 61 and 219 minutes; 60 is none
    start = dt.datetime(2025, 5, 1, tzinfo=dt.timezone.utc)
    signs = [("a", start + dt.timedelta(minutes=m)) for m in minutes] + [("b", start + dt.timedelta(minutes=m)) for m in (0, 30)]
    result = VersionedTable(spark, str(tmp_path / "stretches"))
    for part in (signs[5:], signs[::2], signs[1::2]):        # late, early and repeated ones in any order
        rows = spark.createDataFrame(part, "source string, t timestamp").selectExpr("source", "unix_micros(t) AS at")
        rows.coalesce(1).write.mode("append").parquet(str(tmp_path / "signs"))
        stream = spark.readStream.schema("source string, at long").parquet(str(tmp_path / "signs"))
        outages.follow_signs(stream, result, str(tmp_path / "checkpoint")).awaitTermination()
    found = sorted((r.source, r.silent_minutes, r.silent_to is None) for r in outages.outages(result.read()).collect())
    assert found == [("a", 61, False), ("a", 219, False), ("b", 370, True)]


def test_erasing_again_changes_nothing_and_late_records_are_cleared(spark):
    def user(key, op, position):
        return (key, *(("Ina", "Berg", "ina@example.test", dt.date(1990, 1, 1), CREATED) if op != "delete" else (None,) * 5), AT, op, position)

    # Made-up users who share a name: 1 is deleted, 2 stays, 3 came back.
    log = table(spark, "users_log", [user(1, "insert", 1), user(1, "delete", 4), user(2, "insert", 2), user(3, "delete", 3), user(3, "insert", 5)])
    once = logged_tables.erased_log(log)
    assert {r.id for r in once.where("email IS NOT NULL").collect()} == {2, 3}
    assert Counter(logged_tables.erased_log(once).collect()) == Counter(once.collect())
    late = once.unionByName(table(spark, "users_log", [user(1, "update", 2)]))
    assert logged_tables.erased_log(late).where("id = 1 AND email IS NOT NULL").isEmpty()


def test_hourly_run_passes_with_updates_and_deletes_in_the_logs(spark, tmp_path):
    at, sources, logs = AT + dt.timedelta(hours=1), clean_tables(spark), {}
    for spec in LOGGED_TABLES:
        rows = [tuple(r)[:-1] for r in sources[spec.name].collect()]
        inserted = [(*r, AT, "insert", n) for n, r in enumerate(rows)]
        logs[spec.name] = table(spark, f"{spec.name}_log", inserted + [(*r, AT, "update", 100 + n) for n, r in enumerate(rows[:2])])
    gone = [log_record(900, "insert", 200, AT), log_record(900, "delete", 201, AT)]
    logs["ticket_orders"] = logs["ticket_orders"].unionByName(table(spark, "ticket_orders_log", gone))
    assert current_state(logs["ticket_orders"]).count() == sources["ticket_orders"].count()
    beats = table(spark, "heartbeats", [(1, "films_src", None, at + dt.timedelta(minutes=1)), (2, "tickets_src", None, at + dt.timedelta(minutes=1))])
    report = refresh.gated_hourly_refresh(spark, sources, lambda: logs, lambda: beats, str(tmp_path), at, wait_timeout_s=0)
    overview = refresh.mart_overview(spark, str(tmp_path), report).collect()
    assert len(overview) == 14 and all(r.rebuilt for r in overview)
    assert {r.mart: r.total_revenue for r in overview}["cinema_revenues"] == Decimal("110.50")
