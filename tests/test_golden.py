"""Marts on small made-up tables, with results worked out by hand."""

from __future__ import annotations

from decimal import Decimal

import pytest

from reelflow.plans import marts as M
from tests.fixtures import seed_tables


@pytest.fixture(scope="module")
def seed(spark):
    return seed_tables(spark)


def _sums(df, key):
    return {r[key]: (r.total_revenue, r.total_tickets_sold) for r in df.collect()}


def _film_revenues(seed):
    return M.film_revenues(seed["films"], seed["showtimes"], seed["ticket_orders"])


def test_staging_copies_keep_repeated_rows(seed):
    assert sorted(r.film_id for r in M.stg_films(seed["films"]).collect()) == [1, 2, 3, 3, 4, 5]
    assert M.stg_actors(seed["actors"]).count() == 3
    assert M.stg_film_actors(seed["film_actors"]).count() == 5


def test_specific_movie_is_found_by_title(seed):
    assert [r.film_id for r in M.specific_movie(seed["films"]).collect()] == [5]


def test_rating_bands(seed):
    bands = {r.film_id: r.rating_category for r in M.film_classification(seed["films"]).collect()}
    assert bands == {1: "Excellent", 2: "Good", 3: "Poor", 4: "Average", 5: "Excellent"}


def test_film_ratings_join_the_cast(seed):
    rows = M.film_ratings(seed["films"], seed["film_actors"], seed["actors"]).collect()
    casts = {r.film_id: r.actors and sorted(set(r.actors.split(", "))) for r in rows}
    assert casts == {1: ["Ada Quill", "Ben Tor"], 2: ["Ada Quill"], 3: ["Ben Tor"], 4: None, 5: None}


def test_a_repeated_film_counts_again(seed):
    assert _sums(_film_revenues(seed), "film_id") == {
        1: (Decimal("28.50"), 3), 2: (Decimal("32.00"), 4), 3: (Decimal("20.00"), 4)}


def test_cinemas_count_unknown_films(seed):
    assert _sums(M.cinema_revenues(seed["cinemas"], seed["showtimes"], seed["ticket_orders"]), "cinema_id") == {
        1: (Decimal("91.00"), 10), 2: (Decimal("19.50"), 3)}


def test_each_category_gets_the_full_revenue(seed):
    assert _sums(M.category_revenues(seed["film_category"], seed["films"], seed["showtimes"], seed["ticket_orders"]),
                 "category_name") == {"Drama": (Decimal("60.50"), 7), "Sea": (Decimal("28.50"), 3),
                                      "Comedy": (Decimal("20.00"), 4)}


def test_months_count_every_paid_order(seed):
    rows = M.monthly_revenue(seed["ticket_orders"]).collect()
    assert [(r.revenue_month.month, r.total_revenue, r.total_tickets_sold) for r in rows] == [
        (6, Decimal("109.50"), 13), (7, Decimal("8.00"), 1)]


def test_average_tickets_count_a_showtime_per_paid_order(seed):
    rows = {r.film_id: (r.total_showtimes, r.total_tickets_sold, r.avg_tickets_per_showtime)
            for r in M.avg_tickets(seed["films"], seed["showtimes"], seed["ticket_orders"]).collect()}
    assert {k: rows[k] for k in (1, 2)} == {1: (2, 3, Decimal("1.50")), 2: (2, 4, Decimal("2.00"))}


def test_customers_without_orders_or_id_are_left_out(seed):
    rows = {r.customer_id: (r.total_orders, r.distinct_films_watched)
            for r in M.customer_summary(seed["customers"], seed["ticket_orders"], seed["showtimes"]).collect()}
    assert rows == {1: (3, 2), 2: (2, 2)}


def test_top_films_and_actors(seed):
    assert [r.film_id for r in M.top_films(_film_revenues(seed)).collect()] == [2, 1, 3]
    actors = M.top_actors(seed["actors"], seed["film_actors"], seed["films"], seed["showtimes"], seed["ticket_orders"])
    assert [(r.actor_id, r.total_revenue) for r in actors.collect()] == [(1, Decimal("60.50")), (2, Decimal("48.50"))]
