"""Jobs over all change logs, against reference SQL and on small made-up logs."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest

from reelflow.operators.changes import current_state, state_as_of
from reelflow.plans import jobs, logged_tables, marts
from reelflow.sources.tables import LandedTables
from reelflow.specs import LOGGED_TABLES
from tests.fixtures import AT, CREATED, log_record, seed_tables, table
from tests.oracle import assert_same_rows, duck


def _both(t):
    return {s.name: t[s.name] for s in LOGGED_TABLES}, {s.name: t[f"{s.name}_log"] for s in LOGGED_TABLES}


CASES = {
    "row_diff": (lambda t: logged_tables.snapshot_row_diff(*_both(t)), logged_tables.SNAPSHOT_ROW_DIFF_SQL),
    "late_changes": (lambda t: logged_tables.late_change_report(*_both(t)), logged_tables.LATE_CHANGE_REPORT_SQL),
    "film_history": (lambda t: logged_tables.film_history(t["films_log"]), logged_tables.FILM_HISTORY_SQL),
    "compacted_log": (lambda t: logged_tables.compacted_log(t["ticket_orders_log"], jobs.AS_OF_INSTANT),
                      logged_tables.COMPACTED_LOG_SQL),
    "category_share": (lambda t: marts.category_revenue_share(
        t["film_category"], t["films"], t["showtimes"], t["ticket_orders"]), marts.CATEGORY_REVENUE_SHARE_SQL),
}


@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, request, folder, name):
    sf_dir = request.getfixturevalue(folder)
    build, sql = CASES[name]
    assert_same_rows(build(LandedTables(spark, sf_dir)), duck(sf_dir), sql)


def _film(title, op, position, hour=0):
    if op == "delete":
        return 1, None, None, None, None, None, None, AT + dt.timedelta(hours=hour), op, position
    return 1, title, None, Decimal("9.50"), "PG", None, CREATED, AT + dt.timedelta(hours=hour), op, position


def test_film_versions_follow_positions_and_survive_deletion(spark):
    # Made-up log: a repeated record, one that arrives late, and a deletion.
    log = table(spark, "films_log", [_film("A", "insert", 1), _film("A", "insert", 1), _film("C", "update", 5),
                                     _film("B", "update", 3, hour=9), _film(None, "delete", 8)])
    rows = logged_tables.film_history(log).orderBy("from_position").collect()
    assert [(r.title, r.from_position, r.to_position, r.is_current) for r in rows] == [
        ("A", 1, 3, False), ("B", 3, 5, False), ("C", 5, 8, False)]


def test_delete_decides_among_records_with_one_position(spark):
    # Made-up log: film 1 is updated and deleted at the same position.
    films = table(spark, "films", [_film("A", "insert", 1)[:8]])
    log = table(spark, "films_log", [_film("A", "update", 4), _film(None, "delete", 4)])
    rows = logged_tables.snapshot_row_diff({"films": films}, {"films": log}).collect()
    assert [tuple(r) for r in rows] == [("films", 1, None, "missing_in_log")]
    assert logged_tables.late_change_report({"films": films.limit(0)}, {"films": log}).collect() == []


def test_compaction_changes_no_later_state(spark):
    # Made-up log: order 1 is paid, 2 is deleted, and an older change of it arrives late.
    hours = [AT + dt.timedelta(hours=h) for h in range(4)]
    log = table(spark, "ticket_orders_log", [
        log_record(1, "insert", 1, hours[0], "PENDING"), log_record(1, "update", 4, hours[1]),
        log_record(1, "update", 4, hours[1]), log_record(2, "insert", 2, hours[0]), log_record(2, "delete", 6, hours[1]),
        log_record(2, "update", 5, hours[3]), log_record(2, "update", 5, hours[3])])
    short = logged_tables.compacted_log(log, hours[1])
    assert Counter((r.order_id, r._position) for r in short.collect()) == {(1, 4): 1, (2, 6): 1, (2, 5): 2}
    assert Counter(logged_tables.compacted_log(short, hours[1]).collect()) == Counter(short.collect())
    for instant in hours[1:]:
        assert state_as_of(short, instant).collect() == state_as_of(log, instant).collect()
    assert current_state(short).collect() == current_state(log).collect()


def test_shares_add_up_to_paid_revenue(spark):
    t = seed_tables(spark)
    rows = {r.category_name: (r.revenue_share, r.tickets_share) for r in marts.category_revenue_share(
        t["film_category"], t["films"], t["showtimes"], t["ticket_orders"]).collect()}
    # Film 1 (28.50, 3 tickets) is Drama and Sea; film 2 (32.00, 4) is Drama; film 3 (10.00, 2) is Comedy;
    # an unknown film and an unknown showtime (47.00, 5) have no category.
    assert rows == {"Drama": (46.25, 5.5), "Sea": (14.25, 1.5), "Comedy": (10.0, 2.0), None: (47.0, 5.0)}


def test_captures_resume_in_the_configured_warehouse(spark, sf_small, tmp_path):
    spark.conf.set("reelflow.warehouse.dir", str(tmp_path))
    try:
        first = jobs.minutely_change_capture(spark, sf_small).collect()
        again = jobs.minutely_change_capture(spark, sf_small).collect()
    finally:
        spark.conf.unset("reelflow.warehouse.dir")
    assert Counter(first) == Counter(again)
    stored = LandedTables(spark, sf_small)
    for name in ("films", "film_actors"):
        assert sum(r.records for r in first if r.table_name == name) == stored[f"{name}_log"].count()
