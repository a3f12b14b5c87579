"""Edge cases the seed does not cover: joins, NULLs, ties, rounding, cutoffs."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from reelflow.functions.columns import classify_ratings, safe_ratio
from reelflow.plans import marts as M
from reelflow.plans import quality as Q
from reelflow.plans import reconcile as R
from tests.fixtures import AT, CREATED, ORDER_TIME, log_record, table

def film(film_id, title="Film", rating="4.0", price="10.00"):
    return (film_id, title, dt.date(2020, 1, 1), Decimal(price) if price else None, "PG",
            Decimal(rating) if rating else None, CREATED, AT)


def showtime(showtime_id, film_id, cinema_id=1):
    return (showtime_id, film_id, cinema_id, dt.datetime(2025, 7, 1, 18, 0), CREATED, AT)


def order(order_id, showtime_id, tickets, price="10.00", status="PAID", customer_id=1,
          order_time=ORDER_TIME, extracted=AT):
    return (order_id, customer_id, showtime_id, tickets, Decimal(price), order_time, status,
            CREATED, extracted)


def test_showtimes_counted_per_joined_order(spark):
    films = table(spark, "films", [film(1), film(2)])
    shows = table(spark, "showtimes", [showtime(10, 1), showtime(11, 1)])
    orders = table(spark, "ticket_orders", [order(1, 10, 1), order(2, 10, 2), order(3, 10, 3)])
    joined = {r.film_id: r for r in M.avg_tickets(films, shows, orders).collect()}
    assert (joined[1].total_showtimes, joined[1].total_tickets_sold) == (4, 6)
    assert joined[1].avg_tickets_per_showtime == Decimal("1.50")
    # A film with no showtimes: 0 showtimes, NULL tickets and average.
    assert (joined[2].total_showtimes, joined[2].total_tickets_sold,
            joined[2].avg_tickets_per_showtime) == (0, None, None)
    distinct = {r.film_id: r for r in M.avg_tickets_distinct_showtimes(films, shows, orders).collect()}
    assert (distinct[1].total_showtimes, distinct[1].total_tickets_sold,
            distinct[1].avg_tickets_per_showtime) == (2, 6, Decimal("3.00"))
    assert M.film_revenues(films, shows, orders).where("film_id = 2").count() == 0


def test_cast_lists(spark):
    films = table(spark, "films", [film(1), film(2)])
    actors = table(spark, "actors", [(1, "Zoe", CREATED, AT), (2, "Ann", CREATED, AT),
                                     (3, "Ann", CREATED, AT), (4, None, CREATED, AT)])
    cast = table(spark, "film_actors", [(1, 1, CREATED, AT), (1, 2, CREATED, AT),
                                        (1, 3, CREATED, AT), (1, 4, CREATED, AT),
                                        (1, 99, CREATED, AT)])
    got = {r.film_id: r.actors for r in M.film_ratings(films, cast, actors).collect()}
    # Same-named actors both appear; unknown ids and NULL names add nothing; no cast gives NULL.
    assert got == {1: "Ann, Ann, Zoe", 2: None}


def test_rating_bands_and_nulls(spark):
    values = ["4.5", "4.4", "4.0", "3.9", "3.0", "2.9", None]
    df = spark.createDataFrame([(Decimal(v) if v else None,) for v in values], "r decimal(2,1)")
    got = [r[0] for r in df.select(classify_ratings("r")).collect()]
    assert got == ["Excellent", "Good", "Good", "Average", "Average", "Poor", "Poor"]


def test_top_ten_ties_break_by_id(spark):
    films = table(spark, "films", [film(i) for i in range(1, 12)])
    shows = table(spark, "showtimes", [showtime(i, i) for i in range(1, 12)])
    orders = table(spark, "ticket_orders", [order(i, i, 1) for i in range(11, 0, -1)])
    top = M.top_films(M.film_revenues(films, shows, orders)).collect()
    assert [r.film_id for r in top] == list(range(1, 11))


def test_unknown_film_counts_only_where_films_are_not_joined(spark):
    films = table(spark, "films", [film(1)])
    shows = table(spark, "showtimes", [showtime(10, 1), showtime(20, 999)])
    orders = table(spark, "ticket_orders", [order(1, 10, 2), order(2, 20, 3)])
    cinemas = table(spark, "cinemas", [(1, "C", "Street", CREATED, AT)])
    customers = table(spark, "customers", [(1, "Walk-in", None, None, CREATED, AT)])
    assert M.film_revenues(films, shows, orders).first().total_tickets_sold == 2
    assert M.cinema_revenues(cinemas, shows, orders).first().total_tickets_sold == 5
    assert M.monthly_revenue(orders).first().total_tickets_sold == 5
    summary = M.customer_summary(customers, orders, shows).first()
    assert (summary.total_tickets, summary.distinct_films_watched) == (5, 2)


def test_exact_ratio_rounding(spark):
    df = spark.createDataFrame([(23, 40), (201, 200), (1, 8), (1, 0), (None, 3), (2, 3),
                                (123456789012, 9999999)], "a long, b long")
    got = [r[0] for r in df.select(safe_ratio("a", "b")).collect()]
    assert got == [Decimal("0.58"), Decimal("1.01"), Decimal("0.13"), None, None, Decimal("0.67"),
                   Decimal("12345.68")]


def test_month_boundaries(spark):
    times = [dt.datetime(2025, 3, 31, 23, 59, 59, 999999), dt.datetime(2025, 4, 1), None]
    orders = table(spark, "ticket_orders", [order(i, 1, 1, order_time=t) for i, t in enumerate(times)])
    rows = M.monthly_revenue(orders).collect()
    assert [r.revenue_month for r in rows] == [dt.datetime(2025, 3, 1), dt.datetime(2025, 4, 1), None]


def test_status_must_match_exactly(spark):
    orders = table(spark, "ticket_orders", [order(1, 1, 1, status="paid"), order(2, 1, 1, status=None),
                                           order(3, 1, 1, status="PAID")])
    assert M.monthly_revenue(orders).first().total_tickets_sold == 1
    assert Q.check_accepted_values(orders).first().violations == 1


def test_gate_rules_count_rows_and_keys(spark):
    users = table(spark, "users", [(1, None, "L", None, None, CREATED, AT),
                                   (1, "F", "L", "e", None, CREATED, AT),
                                   (1, "F", "L", "e", None, CREATED, AT),
                                   (None, "F", "L", "e", None, CREATED, AT),
                                   (None, "F", "L", "e", None, CREATED, AT)])
    films = table(spark, "films", [film(1, rating="0.9"), film(2, rating="1.0"), film(3, rating="5.0"),
                                   film(4, rating="5.1"), film(5, rating=None)])
    rows = {(r.table_name, r.check_name): r.violations
            for r in Q.quality_gate({"users": users, "films": films}, {}).collect()}
    assert rows[("users", "null_check")] == 1
    assert rows[("users", "duplicate_check")] == 2         # key 1 and the NULL key
    assert rows[("films", "domain_check")] == 2
    assert rows[("films", "null_check")] == 1
    constraints = {(r.table_name, r.check_name): r.violations
                   for r in Q.check_declared_constraints({"users": users}, [Q.SPECS["users"]]).collect()}
    assert constraints[("users", "primary_key")] == 3       # key 1, plus two NULL-key rows
    tests = Q.declared_model_tests(spark, {"films": users.select(F.col("id").alias("film_id"))},
                                   [("films", "film_id", "unique")]).first()
    assert tests.failures == 1                               # NULLs ignored


def _log(spark, rows):
    return table(spark, "ticket_orders_log", rows)


def test_row_count_gate_fails_on_updates_live_keys_pass(spark):
    snapshot = table(spark, "ticket_orders", [order(1, 1, 2)])
    log = _log(spark, [log_record(1, "insert", 1, AT - dt.timedelta(hours=2), status="PENDING"),
                       log_record(1, "update", 2, AT - dt.timedelta(hours=1))])
    gate = {r.check_name: r for r in Q.quality_gate({"ticket_orders": snapshot},
                                                    {"ticket_orders": log}).collect()}
    assert gate["row_count"].violations == 1 and not gate["row_count"].passed
    live = R.reconcile_live_keys(snapshot, log).first()
    assert (live.snapshot_rows, live.log_rows, live.passed) == (1, 1, True)
    gate = {r.check_name: r for r in Q.quality_gate({"ticket_orders": snapshot}, {"ticket_orders": log},
                                                    row_count_mode="live_keys").collect()}
    assert gate["row_count"].passed


def test_cutoff_is_inclusive(spark):
    snapshot = table(spark, "ticket_orders", [order(1, 1, 2), order(2, 1, 2)])
    log = _log(spark, [log_record(1, "insert", 1, AT), log_record(2, "insert", 2, AT),
                       log_record(3, "insert", 3, AT + dt.timedelta(microseconds=1))])
    gate = {r.check_name: r for r in Q.quality_gate({"ticket_orders": snapshot},
                                                    {"ticket_orders": log}).collect()}
    assert gate["row_count"].violations == 0


def test_empty_snapshot_compares_full_counts(spark):
    empty = table(spark, "ticket_orders", [])
    first = Q.quality_gate({"ticket_orders": empty}, {"ticket_orders": _log(spark, [])}).collect()
    assert all(r.passed for r in first)
    log = _log(spark, [log_record(1, "insert", 1, AT)])
    second = {r.check_name: r for r in Q.quality_gate({"ticket_orders": empty},
                                                      {"ticket_orders": log}).collect()}
    assert not second["row_count"].passed


def test_readiness_from_progress(spark):
    beats = spark.createDataFrame(
        [(1, "films_src", None, AT + dt.timedelta(minutes=5)), (2, None, "heartbeat", AT)],
        Q.SPECS["heartbeats"].schema)
    log = _log(spark, [])
    progress = R.feed_progress(beats, {"tickets_src": log})
    cutoffs = spark.createDataFrame([("films_src", AT), ("tickets_src", AT)],
                                    "source string, cutoff timestamp")
    ready = {r.source: r.ready for r in R.feed_readiness(progress, cutoffs).collect()}
    assert ready == {"films_src": True, "tickets_src": False}


def test_specific_movie_title_with_quote(spark):
    films = table(spark, "films", [film(1, "It's Late"), film(2, " It's Late"), film(3, None)])
    assert [r.film_id for r in M.specific_movie(films, "It's Late").collect()] == [1]


@pytest.mark.parametrize("text,expected", [("Echo...", "Echo"), ("...", ""), ("Echo. ", "Echo. "),
                                           ("A.B.", "A.B"), ("Echo.\n", "Echo.\n"), (None, None)])
def test_trailing_dots(spark, text, expected):
    from reelflow.plans.cleaning import clean_film_titles
    films = table(spark, "films", [film(1, text)])
    assert clean_film_titles(films).first().clean_title == expected


def test_phone_digits_keep_other_scripts(spark):
    from reelflow.plans.cleaning import normalize_phone_numbers
    # Made-up phone numbers as customers type them.
    rows = [(1, "+44 (0) 20 7946 0958 x1234", None, None, CREATED, AT),
            (2, "٥٥٥-٠١", None, None, CREATED, AT),
            (3, "none", None, None, CREATED, AT), (4, None, None, None, CREATED, AT)]
    customers = spark.createDataFrame(
        [(i, "n", None, p, c, a) for i, p, *_rest, c, a in rows], Q.SPECS["customers"].schema)
    got = {r.customer_id: r.phone_digits for r in normalize_phone_numbers(customers).collect()}
    assert got == {1: "440207946095812", 2: "٥٥٥٠١", 3: "", 4: None}


def test_late_changes_are_committed_before_the_horizon(spark):
    snapshot = table(spark, "ticket_orders", [order(1, 1, 2)])
    log = _log(spark, [log_record(1, "insert", 10, AT - dt.timedelta(hours=1)),
                       log_record(2, "insert", 20, AT),
                       log_record(3, "insert", 15, AT + dt.timedelta(seconds=90)),   # late
                       log_record(4, "insert", 30, AT + dt.timedelta(seconds=5))])   # simply newer
    rows = R.late_changes(snapshot, log).collect()
    assert [(r.order_id, r._position, r.seconds_after_cutoff) for r in rows] == [(3, 15, 90)]


def test_row_diff_kinds(spark):
    log = _log(spark, [log_record(1, "insert", 1, AT), log_record(2, "insert", 2, AT),
                       log_record(3, "insert", 3, AT), log_record(4, "insert", 4, AT),
                       log_record(5, "insert", 5, AT), log_record(5, "delete", 6, AT)])
    same = log_record(1, "insert", 1, AT)[:9]
    snapshot = table(spark, "ticket_orders", [
        same, same,                                                 # exact repeats, equal: no diff
        log_record(2, "insert", 2, AT)[:9],
        log_record(2, "insert", 2, AT, status="CANCELLED")[:9],     # one of two rows differs
        log_record(3, "insert", 3, AT, tickets=9)[:9],              # differs
        log_record(6, "insert", 7, AT)[:9],                         # not in the log
        log_record(5, "insert", 5, AT)[:9],                         # deleted in the log
    ])
    got = {r.order_id: r.diff_kind for r in R.snapshot_log_row_diff(snapshot, log).collect()}
    assert got == {2: "value_mismatch", 3: "value_mismatch", 4: "missing_in_snapshot",
                   5: "missing_in_log", 6: "missing_in_log"}
