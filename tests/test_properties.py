"""Properties over generated tables: totals agree, partitioning does not matter."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from reelflow.plans import marts as M
from tests.fixtures import AT, CREATED, table

STATUSES = ["PAID", "PENDING", "CANCELLED", "paid", None]

orders_strategy = st.lists(
    st.tuples(st.integers(1, 6),                       # showtime id
              st.integers(1, 40),                      # tickets
              st.integers(0, 50_000),                  # price in cents
              st.sampled_from(STATUSES),
              st.integers(0, 700)),                    # day offset of the order
    min_size=1, max_size=40)


def _tables(spark, orders):
    films = table(spark, "films", [(f, f"F{f}", dt.date(2020, 1, 1), Decimal("9.99"), "G",
                                    Decimal("4.0"), CREATED, AT) for f in (1, 2, 3)])
    cinemas = table(spark, "cinemas", [(c, f"C{c}", None, CREATED, AT) for c in (1, 2)])
    shows = table(spark, "showtimes", [(s, 1 + s % 3, 1 + s % 2, dt.datetime(2025, 1, 1), CREATED, AT)
                                       for s in range(1, 7)])
    rows = [(i, 1, s, t, Decimal(p) / 100, dt.datetime(2024, 1, 1) + dt.timedelta(days=d), status,
             CREATED, AT) for i, (s, t, p, status, d) in enumerate(orders, 1)]
    return films, cinemas, shows, table(spark, "ticket_orders", rows)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(orders=orders_strategy)
def test_cinema_film_and_month_totals_equal_paid_revenue(spark, orders):
    films, cinemas, shows, ticket_orders = _tables(spark, orders)
    paid = [(t, Decimal(p) / 100) for _, t, p, status, _ in orders if status == "PAID"]
    revenue = sum((p for _, p in paid), Decimal("0"))
    tickets = sum(t for t, _ in paid)
    for mart in (M.cinema_revenues(cinemas, shows, ticket_orders),
                 M.film_revenues(films, shows, ticket_orders),
                 M.monthly_revenue(ticket_orders)):
        rows = mart.collect()
        assert sum((r.total_revenue for r in rows), Decimal("0")) == revenue
        assert sum(r.total_tickets_sold for r in rows) == tickets


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(orders=orders_strategy, parts=st.integers(1, 7))
def test_results_do_not_depend_on_partitioning(spark, orders, parts):
    films, cinemas, shows, ticket_orders = _tables(spark, orders)
    spread = ticket_orders.repartition(parts)
    for build in (lambda o: M.avg_tickets(films, shows, o),
                  lambda o: M.customer_summary(
                      table(spark, "customers", [(1, "Walk-in", None, None, CREATED, AT)]), o, shows),
                  lambda o: M.top_films(M.film_revenues(films, shows, o))):
        assert Counter(map(tuple, build(ticket_orders).collect())) == \
            Counter(map(tuple, build(spread).collect()))
