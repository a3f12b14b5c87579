"""Small hand-made tables for golden and edge-case tests; all names are made up.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from reelflow.specs import SPECS

AT = dt.datetime(2025, 12, 31, 12, 0, tzinfo=dt.timezone.utc)
CREATED = dt.datetime(2025, 6, 1, 9, 0)
ORDER_TIME = dt.datetime(2025, 6, 15, 20, 0)

def table(spark: SparkSession, name: str, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, SPECS[name].schema)


def seed_tables(spark: SparkSession) -> dict[str, DataFrame]:
    """Made-up tables with a repeated film, NULLs, and ids that match nothing."""
    def film(n, title, rating):
        return n, title, dt.date(2021, 3, n), Decimal("9.50"), "PG", rating and Decimal(rating), CREATED, AT

    july = dt.datetime(2025, 7, 2, 19, 0)
    orders = [(1, 1, 1, 2, "19.00", ORDER_TIME, "PAID"), (2, 1, 2, 1, "9.50", ORDER_TIME, "PAID"),
              (3, 2, 3, 3, "24.00", ORDER_TIME, "PAID"), (4, 2, 4, 2, "10.00", ORDER_TIME, "PAID"),
              (5, 1, 5, 4, "40.00", ORDER_TIME, "PAID"), (6, 2, 1, 5, "47.50", ORDER_TIME, "PENDING"),
              (7, None, 3, 1, "8.00", july, "PAID"), (8, 1, 99, 1, "7.00", ORDER_TIME, "PAID"),
              (9, 2, 2, 1, "9.50", ORDER_TIME, "paid"), (10, 2, 2, 1, "9.50", ORDER_TIME, None)]
    return {
        "films": table(spark, "films", [film(1, "Salt Road", "4.6"), film(2, "Night Ferry", "4.1"),
                                        film(3, "Paper Kites", "1.5"), film(3, "Paper Kites", "1.5"),
                                        film(4, None, "3.2"), film(5, "Harbor of Glass", "4.9")]),
        "film_category": table(spark, "film_category", [
            (n, f, name, CREATED, AT) for n, (f, name) in enumerate(
                [(1, "Drama"), (1, "Sea"), (2, "Drama"), (3, "Comedy"), (99, "Drama"), (5, None)], 1)]),
        "actors": table(spark, "actors", [(1, "Ada Quill", CREATED, AT), (2, "Ben Tor", CREATED, AT), (3, None, CREATED, AT)]),
        "film_actors": table(spark, "film_actors", [
            (f, a, CREATED, AT) for f, a in [(1, 1), (1, 2), (2, 1), (3, 2), (5, 77)]]),
        "customers": table(spark, "customers", [(n, f"Customer {n}", f"c{n}@example.test", None, CREATED, AT) for n in (1, 2)]),
        "cinemas": table(spark, "cinemas", [(n, f"Cinema {n}", None, CREATED, AT) for n in (1, 2)]),
        "showtimes": table(spark, "showtimes", [
            (n, f, c, july, CREATED, AT) for n, (f, c) in enumerate([(1, 1), (1, 2), (2, 1), (3, 2), (88, 1)], 1)]),
        "ticket_orders": table(spark, "ticket_orders", [
            (*o[:4], Decimal(o[4]), o[5], o[6], CREATED, AT) for o in orders]),
    }


def clean_tables(spark: SparkSession) -> dict[str, DataFrame]:
    """The same tables without what the hourly gate objects to, and with users."""
    tables = seed_tables(spark)
    user = (1, "Ina", "Berg", "ina@example.test", dt.date(1990, 1, 1), CREATED, AT)
    return tables | {"films": tables["films"].where("title IS NOT NULL").distinct(),
                     "users": table(spark, "users", [user])}


def log_record(order_id, op, position, extracted, status="PAID", tickets=2, price="20.00",
               order_time=ORDER_TIME, customer_id=1, showtime_id=1):
    """One ticket-order change record; deletes carry only key, time, op and position."""
    if op == "delete":
        return (order_id, None, None, None, None, None, None, None, extracted, op, position)
    return (order_id, customer_id, showtime_id, tickets, Decimal(price), order_time, status,
            CREATED, extracted, op, position)
