"""Row-level cleaning and derived-column jobs.

Each keeps one output row per input row (repeated rows stay repeated) and
adds a cleaned or derived column beside the stored one, so a reviewer can
see both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelflow.functions.columns import (normalize_phone, offset_timestamp, order_total,
                                        strip_trailing_dots)
from reelflow.operators.intervals import earliest_from, join_period
from reelflow.specs import OP_DELETE

PHONE_MAX_DIGITS = 15


def normalize_phone_numbers(customers: DataFrame, max_len: int = PHONE_MAX_DIGITS) -> DataFrame:
    """Customer phones reduced to Unicode decimal digits, at most ``max_len`` of them."""
    return customers.select("customer_id", "phone_number",
                            normalize_phone("phone_number", max_len).alias("phone_digits"))


def clean_film_titles(films: DataFrame) -> DataFrame:
    """Film titles without their trailing dots."""
    return films.select("film_id", "title", strip_trailing_dots("title").alias("clean_title"))


def shift_showtimes(showtimes: DataFrame, days: int, hours: int) -> DataFrame:
    """Showtimes moved by ``days`` days and ``hours`` hours (zone-less, exact)."""
    return showtimes.select("showtime_id", "show_time",
                            offset_timestamp("show_time", days, hours).alias("shifted_time"))


def order_total_audit(orders: DataFrame, showtimes: DataFrame, films: DataFrame) -> DataFrame:
    """Each order beside tickets times its film's unit price, flagged where they differ.

    The film price is first attached to showtimes (a join skewed by popular
    films, but on the smaller table), then orders meet showtimes on their
    showtime id, which no single film dominates.
    """
    showtime_price = (showtimes.where(F.col("film_id").isNotNull() & F.col("showtime_id").isNotNull())
                               .select("showtime_id", "film_id")
                               .join(films.where(F.col("film_id").isNotNull())
                                          .select("film_id", "price"), "film_id")
                               .select("showtime_id", "price"))
    joined = (orders.where(F.col("showtime_id").isNotNull())
                    .select("order_id", "showtime_id", "number_of_tickets", "total_price")
                    .join(showtime_price, "showtime_id"))
    expected = order_total("number_of_tickets", "price")
    return joined.select("order_id", "number_of_tickets", "price",
                         expected.alias("expected_total"), "total_price",
                         (F.col("total_price") == expected).alias("matches"))


def film_price_periods(films_log: DataFrame) -> DataFrame:
    """Each film's prices with the period in which they applied, in microseconds: ``film_id, sale_price, starts, ends``.

    A price applies from the moment at which its change, or any later one, was first read: changes are
    read in the order of commit but for late ones, so a late record still applies from about its commit.
    A film's first known price also applies to all time before it.
    """
    applies = earliest_from(films_log.select("_position", F.unix_micros("_extracted_at").alias("starts")), "_position", "starts")
    versions = (films_log.where(F.col("_op") != OP_DELETE).groupBy("film_id", "_position")
                         .agg(F.max("price").alias("sale_price")).join(applies, "_position"))
    by_position = Window.partitionBy("film_id").orderBy("_position")
    periods = versions.select("film_id", "sale_price",
                              F.when(F.row_number().over(by_position) > 1, F.col("starts")).alias("starts"),
                              F.lead("starts").over(by_position).alias("ends"))
    # Of prices that apply from one moment on, only the last is ever charged.
    return periods.where("starts IS NULL OR ends IS NULL OR starts < ends")


def order_price_at_sale(orders: DataFrame, showtimes: DataFrame, films_log: DataFrame) -> DataFrame:
    """Each order's stored total beside tickets times the film's price when it was sold.

    Unlike ``order_total_audit`` this doesn't blame an order for a later change of price.  Orders whose
    film has never had a price record are left out; an order without a time has no price.
    """
    microseconds = F.expr("timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', order_time)")
    sold = (orders.select("order_id", "showtime_id", "number_of_tickets", "total_price", "order_time")
                  .join(showtimes.select("showtime_id", "film_id"), "showtime_id").withColumn("sold_at", microseconds))
    priced = join_period(sold, film_price_periods(films_log), ["film_id"], "sold_at")
    price = F.when(F.col("order_time").isNotNull(), F.col("sale_price"))
    expected = order_total("number_of_tickets", "sale_price")
    return priced.withColumn("sale_price", price).select(
        "order_id", "film_id", "order_time", "number_of_tickets", "sale_price", expected.cast("decimal(16,2)").alias("expected_total"),
        "total_price", (F.col("total_price") == expected).alias("matches"))


ORDER_PRICE_AT_SALE_SQL = """
WITH applies AS (SELECT _position, MIN(MIN(_extracted_at)) OVER (ORDER BY _position DESC) AS since
                 FROM films_log GROUP BY _position),
     versions AS (SELECT film_id, _position, MAX(price) AS price, ANY_VALUE(since) AS since
                  FROM films_log JOIN applies USING (_position) WHERE _op <> 'delete' GROUP BY film_id, _position),
     listed AS (SELECT film_id, list({'p': _position, 'since': timezone('UTC', since), 'price': price} ORDER BY _position) AS v
                FROM versions GROUP BY film_id),
     sold AS (SELECT o.*, s.film_id, CASE WHEN order_time IS NOT NULL THEN coalesce(
                list_last(list_filter(v, lambda x: x.since <= order_time)), v[1]).price END AS sale_price
              FROM ticket_orders o JOIN showtimes s USING (showtime_id) JOIN listed USING (film_id))
SELECT order_id, film_id, order_time, number_of_tickets, sale_price,
       CAST(number_of_tickets * sale_price AS DECIMAL(16,2)) AS expected_total, total_price,
       total_price = number_of_tickets * sale_price AS matches
FROM sold
"""


NORMALIZE_PHONE_NUMBERS_SQL = f"""
SELECT customer_id, phone_number,
       substring(regexp_replace(phone_number, '[^\\p{{Nd}}]', '', 'g'), 1, {PHONE_MAX_DIGITS}) AS phone_digits
FROM customers
"""

CLEAN_FILM_TITLES_SQL = r"""
SELECT film_id, title, regexp_replace(title, '\.+$', '') AS clean_title FROM films
"""

ORDER_TOTAL_AUDIT_SQL = """
SELECT o.order_id, o.number_of_tickets, f.price,
       CAST(o.number_of_tickets * f.price AS DECIMAL(16,2)) AS expected_total,
       o.total_price,
       o.total_price = CAST(o.number_of_tickets * f.price AS DECIMAL(16,2)) AS matches
FROM ticket_orders o
JOIN showtimes s ON o.showtime_id = s.showtime_id
JOIN films f ON s.film_id = f.film_id
"""

SHIFT_SHOWTIMES_DAYS, SHIFT_SHOWTIMES_HOURS = 2, 6

SHIFT_SHOWTIMES_SQL = f"""
SELECT showtime_id, show_time,
       show_time + INTERVAL {SHIFT_SHOWTIMES_DAYS} DAY + INTERVAL {SHIFT_SHOWTIMES_HOURS} HOUR AS shifted_time
FROM showtimes
"""
