"""Single checks and scorecard cells on small made-up tables."""

from __future__ import annotations

import datetime as dt

import pytest

from reelflow.plans import jobs
from reelflow.plans import quality as Q
from tests.fixtures import AT, CREATED, log_record, table
from tests.oracle import assert_same_rows, duck


def _user(i, email="e", first="F", last="L", at=AT):
    return (i, first, last, email, None, CREATED, at)


def test_single_checks(spark):
    users = table(spark, "users", [_user(1), _user(1), _user(2, email=None), _user(None), _user(None)])
    assert Q.check_required_columns(users, "users", ["email", "first_name"]).first().violations == 1
    assert Q.check_duplicate_key(users, "users", ["id"]).first().violations == 2
    ratings = spark.createDataFrame([(0.9,), (1.0,), (5.0,), (5.1,), (None,)], "user_rating double")
    assert Q.check_range(ratings, "films", "user_rating", 1, 5).first().violations == 2
    pairs = table(spark, "film_actors", [(1, 1, CREATED, AT), (1, 1, CREATED, AT), (1, 2, CREATED, AT)])
    assert Q.check_duplicate_key(pairs, "film_actors", ["film_id", "actor_id"]).first().violations == 1


def test_reconcile_counts(spark):
    snap = table(spark, "ticket_orders", [(1, 1, 1, 1, None, None, "PAID", CREATED, AT)])
    log = table(spark, "ticket_orders_log", [log_record(1, "insert", 1, AT),
                                             log_record(2, "insert", 2, AT + dt.timedelta(seconds=1))])
    row = Q.reconcile_snapshot_log(snap, log, "ticket_orders").first()
    assert (row.snapshot_rows, row.log_rows, row.passed) == (1, 1, True)
    row = Q.reconcile_source_target(snap, snap.union(snap), "ticket_orders").first()
    assert (row.violations, row.passed) == (1, False)


def test_scorecard_marks_missing_tables_and_columns(spark):
    users = table(spark, "users", [_user(1), _user(2, email=None)])
    films_without_rating = spark.createDataFrame([(1, "A")], "film_id bigint, title string")
    card = {r.table_name: r for r in Q.quality_scorecard(
        spark, {"users": users, "films": films_without_rating},
        {"users": users, "films": films_without_rating}, ["users", "films", "actors"]).collect()}
    assert (card["users"].row_count_check, card["users"].null_check,
            card["users"].domain_check, card["users"].duplicate_check) == ("✅", "❌", "N/A", "✅")
    assert card["films"].null_check == "❌" and card["films"].domain_check == "❌"
    assert card["films"].duplicate_check == "✅"
    assert card["actors"].row_count_check == "❌" and card["actors"].duplicate_check == "❌"
    summary = {r.check_name: (r.passed_tables, r.failed_tables)
               for r in Q.quality_summary(Q.quality_scorecard(
                   spark, {"users": users}, {"users": users}, ["users"])).collect()}
    assert summary == {"row_count_check": (1, 0), "null_check": (0, 1), "domain_check": (0, 0),
                       "duplicate_check": (1, 0)}


def test_decimal_bounds_count_values_that_do_not_fit(spark, tmp_path):
    from decimal import Decimal
    # Made-up landed files: prices stored wider than declared, one too large.
    films = tmp_path / "films.parquet"
    spark.createDataFrame([(1, Decimal("9.99"), Decimal("4.5")), (2, Decimal("1234.50"), Decimal("12.0")),
                           (3, None, None)], "film_id bigint, price decimal(8,2), user_rating decimal(4,1)") \
        .write.parquet(str(films))
    rows = {r.column_name: r for r in Q.check_decimal_bounds(spark, {"films": str(films)},
                                                             [Q.SPECS["films"]]).collect()}
    assert (rows["price"].violations, rows["price"].declared_type) == (1, "decimal(5,2)")
    assert rows["user_rating"].violations == 1 and not rows["user_rating"].passed


def test_decimal_bounds_pass_on_landed_tables(spark, sf_small):
    rows = jobs.check_decimal_bounds(spark, sf_small).collect()
    assert {r.column_name for r in rows} == {"price", "user_rating", "total_price"}
    assert all(r.passed for r in rows)


def test_scorecard_rebuilds_its_sources_from_the_logs(spark, tmp_path):
    # Made-up log: actor 1 is updated, 2 deleted, and 3 updated and deleted at one position.
    def record(actor, op, position):
        return actor, None if op == "delete" else "A", None, AT, op, position

    table(spark, "actors", [(1, "A", None, AT)]).write.parquet(f"{tmp_path}/actors.parquet")
    table(spark, "actors_log", [record(*r) for r in [(1, "insert", 1), (1, "update", 5), (2, "insert", 2), (2, "delete", 3), (3, "insert", 4),
                                                     (3, "update", 6), (3, "delete", 6)]]).write.parquet(f"{tmp_path}/actors_log.parquet")
    cards = {r.table_name: tuple(r)[1:] for r in jobs.quality_scorecard(spark, str(tmp_path)).collect()}
    assert cards["actors"] == ("✅", "✅", "N/A", "✅")
    assert cards["films"] == ("❌",) * 4 and cards["film_actors"] == ("❌", "N/A", "N/A", "❌")     # missing tables
    failed = {r.check_name: r.failed_tables for r in jobs.quality_summary(spark, str(tmp_path)).collect()}
    assert failed == {"row_count_check": 4, "null_check": 3, "domain_check": 1, "duplicate_check": 4}


@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_scorecard_matches_sql(spark, request, folder):
    root = request.getfixturevalue(folder)
    assert_same_rows(jobs.quality_scorecard(spark, root), duck(root), Q.QUALITY_SCORECARD_SQL)
    assert_same_rows(jobs.quality_summary(spark, root), duck(root), Q.QUALITY_SUMMARY_SQL)
