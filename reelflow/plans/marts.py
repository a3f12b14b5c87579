"""The cinema marts: staging copies, revenue, rating and customer tables.

Every builder takes snapshot DataFrames and returns the mart as a lazy
DataFrame; ``reelflow.plans.refresh`` stores them.  Column names and order
are part of each mart's interface.

Plan shape.  ``ticket_orders`` is by far the largest table and its keys are
skewed (a walk-in customer, a dozen blockbuster films).  The revenue marts
therefore aggregate paid orders per showtime, then per film, cinema or
customer, *before* joining any dimension.  Map-side partial aggregation
absorbs the hot keys, and each later join meets at most one row per key on
the aggregated side.  Repeated dimension rows must still count again, as they
do in a row-level join; ``multiplicity`` carries how many rows each
dimension key has and the totals are scaled by it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelflow.functions.columns import classify_ratings, is_paid, month_bucket, safe_ratio
from reelflow.operators.relational import multiplicity, top_k

MONEY = "decimal(17,2)"
TOP_K = 10
DEFAULT_TITLE = "Harbor of Glass"
# Accuracy of the distinct-count sketches in customer_summary_approx: 2^14
# registers give about 0.8% relative standard error, and small counts are
# kept as exact coupon lists.
SKETCH_LG_K = 14


# --------------------------------------------------------------------------
# Shared aggregates
# --------------------------------------------------------------------------

def paid_by_showtime(orders: DataFrame) -> DataFrame:
    """Per showtime id: paid revenue, paid tickets and the number of paid order rows."""
    return (orders.where(is_paid() & F.col("showtime_id").isNotNull())
                  .groupBy("showtime_id")
                  .agg(F.sum("total_price").alias("revenue"),
                       F.sum("number_of_tickets").alias("tickets"),
                       F.count(F.lit(1)).alias("paid_orders")))


def paid_by_dimension(showtimes: DataFrame, orders: DataFrame, dim_id: str) -> DataFrame:
    """Paid revenue and tickets per value of a showtimes column (film or cinema).

    Every showtimes row counts, so a repeated showtime row counts its orders again.
    """
    rows = (showtimes.where(F.col(dim_id).isNotNull())
                     .select("showtime_id", dim_id)
                     .join(paid_by_showtime(orders), "showtime_id"))
    return rows.groupBy(dim_id).agg(F.sum("revenue").alias("revenue"),
                                    F.sum("tickets").alias("tickets"))


def weighted_film_revenue(films: DataFrame, showtimes: DataFrame, orders: DataFrame) -> DataFrame:
    """Per known film id: paid revenue and tickets times the number of films rows with that id.

    This is what every films row contributes in a row-level join, so it is the
    per-film input of the category and actor marts (unknown films drop out).
    """
    per_film = paid_by_dimension(showtimes, orders, "film_id")
    counts = multiplicity(films.where(F.col("film_id").isNotNull()), ["film_id"], join_key="film_id")
    return (per_film.join(counts, "film_id")
                    .select("film_id",
                            (F.col("revenue") * F.col("_rows")).alias("revenue"),
                            (F.col("tickets") * F.col("_rows")).alias("tickets")))


def revenue_by_dimension(dimension: DataFrame, dim_id: str, dim_name: str,
                         showtimes: DataFrame, orders: DataFrame) -> DataFrame:
    """Paid revenue and tickets per (id, name) of a dimension keyed by a showtimes column.

    Output: ``<dim_id>, name, total_revenue, total_tickets_sold``; only groups
    with at least one paid order appear.
    """
    per_dim = paid_by_dimension(showtimes, orders, dim_id)
    groups = multiplicity(dimension.where(F.col(dim_id).isNotNull()), [dim_id, dim_name], join_key=dim_id)
    return (groups.join(per_dim, dim_id)
                  .select(F.col(dim_id),
                          F.col(dim_name).alias("name"),
                          (F.col("revenue") * F.col("_rows")).cast(MONEY).alias("total_revenue"),
                          (F.col("tickets") * F.col("_rows")).cast("bigint").alias("total_tickets_sold")))


# --------------------------------------------------------------------------
# Staging copies
# --------------------------------------------------------------------------

def stg_films(films: DataFrame) -> DataFrame:
    """Staging copy of films: every row and column as landed."""
    return films.select("film_id", "title", "release_date", "price", "rating",
                        "user_rating", "created_at", "_extracted_at")


def stg_actors(actors: DataFrame) -> DataFrame:
    """Staging copy of actors: every row and column as landed."""
    return actors.select("actor_id", "actor_name", "created_at", "_extracted_at")


def stg_film_actors(film_actors: DataFrame) -> DataFrame:
    """Staging copy of the cast links: every row and column as landed."""
    return film_actors.select("film_id", "actor_id", "created_at", "_extracted_at")


# --------------------------------------------------------------------------
# Film marts
# --------------------------------------------------------------------------

def specific_movie(films: DataFrame, title: str = DEFAULT_TITLE) -> DataFrame:
    """Films whose title equals ``title`` exactly (bound as a literal, quotes are safe)."""
    return stg_films(films).where(F.col("title") == F.lit(title))


def film_classification(films: DataFrame) -> DataFrame:
    """Every film with its user-rating band."""
    return films.select("film_id", "title", "user_rating",
                        classify_ratings("user_rating").alias("rating_category"),
                        "release_date")


def film_ratings(films: DataFrame, film_actors: DataFrame, actors: DataFrame) -> DataFrame:
    """Every film row with its band and its cast names joined by ', ' in code-point order.

    The cast is gathered per (film_id, title) and attached back to each films
    row by film_id.  A film without a named cast gets NULL.
    """
    cast = (film_actors.where(F.col("film_id").isNotNull() & F.col("actor_id").isNotNull())
                       .select("film_id", "actor_id")
                       .join(actors.where(F.col("actor_name").isNotNull())
                                   .select("actor_id", "actor_name"), "actor_id")
                       .select("film_id", "actor_name"))
    per_group = (films.where(F.col("film_id").isNotNull())
                      .select("film_id", "title")
                      .join(cast, "film_id", "left")
                      .groupBy("film_id", "title")
                      .agg(F.expr("listagg(actor_name, ', ') WITHIN GROUP (ORDER BY actor_name)")
                            .alias("actors"))
                      .select("film_id", "actors"))
    rated = films.select("film_id", "title", "release_date", "price", "rating", "user_rating",
                         classify_ratings("user_rating").alias("rating_category"))
    return rated.join(per_group, "film_id", "left").select(
        "film_id", "title", "release_date", "price", "rating", "user_rating",
        "rating_category", "actors")


def film_revenues(films: DataFrame, showtimes: DataFrame, orders: DataFrame) -> DataFrame:
    """Paid revenue and tickets per (film_id, title) of known films; the title is named ``name``."""
    return revenue_by_dimension(films, "film_id", "title", showtimes, orders)


def top_films(film_revenue: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` highest-earning rows of film_revenues (NULL revenue first, then film_id, name)."""
    return top_k(film_revenue,
                 [F.col("total_revenue").desc_nulls_first(), F.col("film_id").asc(),
                  F.col("name").asc_nulls_first()], k)


def cinema_revenues(cinemas: DataFrame, showtimes: DataFrame, orders: DataFrame) -> DataFrame:
    """Paid revenue and tickets per (cinema_id, name)."""
    return revenue_by_dimension(cinemas, "cinema_id", "name", showtimes, orders)


def category_revenues(film_category: DataFrame, films: DataFrame, showtimes: DataFrame,
                      orders: DataFrame) -> DataFrame:
    """Paid revenue and tickets per category name; each category gets its films' full revenue."""
    per_film = weighted_film_revenue(films, showtimes, orders)
    return (film_category.where(F.col("film_id").isNotNull())
                         .select("film_id", "category_name")
                         .join(per_film, "film_id")
                         .groupBy("category_name")
                         .agg(F.sum("revenue").cast(MONEY).alias("total_revenue"),
                              F.sum("tickets").cast("bigint").alias("total_tickets_sold")))


def top_actors(actors: DataFrame, film_actors: DataFrame, films: DataFrame,
               showtimes: DataFrame, orders: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` actors whose films earned most; each actor gets a film's full revenue."""
    per_film = weighted_film_revenue(films, showtimes, orders)
    per_actor = (film_actors.where(F.col("film_id").isNotNull() & F.col("actor_id").isNotNull())
                            .select("film_id", "actor_id")
                            .join(per_film, "film_id")
                            .groupBy("actor_id").agg(F.sum("revenue").alias("revenue")))
    groups = multiplicity(actors.where(F.col("actor_id").isNotNull()), ["actor_id", "actor_name"],
                          join_key="actor_id")
    ranked = groups.join(per_actor, "actor_id").select(
        "actor_id", "actor_name",
        (F.col("revenue") * F.col("_rows")).cast(MONEY).alias("total_revenue"))
    return top_k(ranked, [F.col("total_revenue").desc_nulls_first(), F.col("actor_id").asc(),
                          F.col("actor_name").asc_nulls_first()], k)


# --------------------------------------------------------------------------
# Time and showtime marts
# --------------------------------------------------------------------------

def monthly_revenue(orders: DataFrame) -> DataFrame:
    """Paid revenue and tickets per calendar month of order time, in month order (NULL last)."""
    return (orders.where(is_paid())
                  .groupBy(month_bucket("order_time").alias("revenue_month"))
                  .agg(F.sum("total_price").cast(MONEY).alias("total_revenue"),
                       F.sum("number_of_tickets").cast("bigint").alias("total_tickets_sold"))
                  .orderBy(F.col("revenue_month").asc_nulls_last()))


def _showtime_stats_by_film(showtimes: DataFrame, orders: DataFrame) -> DataFrame:
    """Per film id: showtimes as the row-level join counts them, distinct showtimes, paid tickets.

    A showtime with k paid orders is counted k times by the row-level join and
    once when it has none; a showtimes row without an id is never counted.
    Two aggregation levels (per showtime, then per film) give the distinct
    count without a second distinct aggregation.
    """
    per_showtime = (showtimes.where(F.col("film_id").isNotNull())
                             .select("film_id", "showtime_id")
                             .join(paid_by_showtime(orders), "showtime_id", "left")
                             .select("film_id", "showtime_id",
                                     F.when(F.col("showtime_id").isNull(), F.lit(0))
                                      .otherwise(F.greatest(F.coalesce("paid_orders", F.lit(0)),
                                                            F.lit(1))).alias("joined"),
                                     "tickets")
                             .groupBy("film_id", "showtime_id")
                             .agg(F.sum("joined").alias("joined"), F.sum("tickets").alias("tickets")))
    return per_showtime.groupBy("film_id").agg(
        F.sum("joined").alias("joined_showtimes"),
        F.count("showtime_id").alias("distinct_showtimes"),
        F.sum("tickets").alias("tickets"))


def _avg_tickets(films: DataFrame, showtimes: DataFrame, orders: DataFrame,
                 distinct_showtimes: bool) -> DataFrame:
    stats = _showtime_stats_by_film(showtimes, orders)
    groups = multiplicity(films, ["film_id", "title"], join_key="film_id")
    joined = groups.join(stats, "film_id", "left")
    tickets = (F.col("tickets") * F.col("_rows")).cast("bigint")
    if distinct_showtimes:
        shows = F.coalesce(F.col("distinct_showtimes"), F.lit(0)).cast("bigint")
    else:
        shows = F.coalesce(F.col("joined_showtimes") * F.col("_rows"), F.lit(0)).cast("bigint")
    return joined.select("film_id", "title",
                         shows.alias("total_showtimes"),
                         tickets.alias("total_tickets_sold"),
                         safe_ratio(tickets, shows, 2).alias("avg_tickets_per_showtime"))


def avg_tickets(films: DataFrame, showtimes: DataFrame, orders: DataFrame) -> DataFrame:
    """Per (film_id, title): showtimes as the film/showtime/paid-order join counts them,
    paid tickets and their ratio rounded to cents."""
    return _avg_tickets(films, showtimes, orders, distinct_showtimes=False)


def avg_tickets_distinct_showtimes(films: DataFrame, showtimes: DataFrame,
                                   orders: DataFrame) -> DataFrame:
    """As ``avg_tickets`` but over the number of distinct showtimes of each film."""
    return _avg_tickets(films, showtimes, orders, distinct_showtimes=True)


# --------------------------------------------------------------------------
# Category shares
# --------------------------------------------------------------------------

def category_revenue_share(categories: DataFrame, films: DataFrame, showtimes: DataFrame,
                           orders: DataFrame) -> DataFrame:
    """Paid revenue and tickets per category name, each order split equally among its categories.

    Unlike ``category_revenues``, the shares add up to real revenue: repeated
    dimension rows count once, and orders without a category are kept under NULL.
    """
    names = (categories.where(F.col("category_name").isNotNull())
                       .join(films.select("film_id").distinct(), "film_id", "left_semi")
                       .groupBy("film_id").agg(F.collect_set("category_name").alias("names")))
    by_showtime = (showtimes.select("showtime_id", "film_id").distinct().join(names, "film_id")
                            .groupBy("showtime_id")
                            .agg(F.array_distinct(F.flatten(F.collect_list("names"))).alias("names")))
    paid = (orders.where(is_paid()).groupBy("showtime_id")
                  .agg(F.sum("total_price").alias("revenue"), F.sum("number_of_tickets").alias("tickets")))
    parts = (paid.join(by_showtime, "showtime_id", "left")
                 .select("revenue", "tickets", F.coalesce(F.array_size("names"), F.lit(1)).alias("ways"),
                         F.explode_outer("names").alias("category_name")))
    # Exact sums first, so that only a few quotients per category are added as doubles.
    exact = parts.groupBy("category_name", "ways").agg(F.sum("revenue").alias("revenue"), F.sum("tickets").alias("tickets"))
    return exact.groupBy("category_name").agg(
        F.sum(F.col("revenue").cast("double") / F.col("ways")).alias("revenue_share"),
        F.sum(F.col("tickets").cast("double") / F.col("ways")).alias("tickets_share"))


# Reference SQL (DuckDB)
CATEGORY_REVENUE_SHARE_SQL = """
WITH links AS (SELECT DISTINCT showtime_id, category_name FROM showtimes JOIN film_category USING (film_id)
               WHERE category_name IS NOT NULL AND film_id IN (SELECT film_id FROM films)),
     shares AS (SELECT *, COUNT(*) OVER (PARTITION BY showtime_id) AS ways FROM links)
SELECT category_name, SUM(CAST(total_price AS DOUBLE) / COALESCE(ways, 1)) AS revenue_share,
       SUM(CAST(number_of_tickets AS DOUBLE) / COALESCE(ways, 1)) AS tickets_share
FROM ticket_orders LEFT JOIN shares USING (showtime_id)
WHERE payment_status = 'PAID'
GROUP BY category_name
"""


# --------------------------------------------------------------------------
# Customer marts
# --------------------------------------------------------------------------

def _paid_order_showtimes(orders: DataFrame, showtimes: DataFrame) -> DataFrame:
    """Paid order rows of known customers ids joined to every showtimes row of their showtime."""
    paid = (orders.where(is_paid() & F.col("customer_id").isNotNull()
                         & F.col("showtime_id").isNotNull())
                  .select("customer_id", "order_id", "showtime_id", "number_of_tickets",
                          "total_price"))
    return paid.join(showtimes.where(F.col("showtime_id").isNotNull())
                              .select("showtime_id", "film_id"), "showtime_id")


def customer_summary(customers: DataFrame, orders: DataFrame, showtimes: DataFrame) -> DataFrame:
    """Per (customer_id, full_name, email) with paid orders: orders, tickets, spend, films."""
    per_customer = _paid_order_showtimes(orders, showtimes).groupBy("customer_id").agg(
        F.count_distinct("order_id").alias("orders"),
        F.sum("number_of_tickets").alias("tickets"),
        F.sum("total_price").alias("spent"),
        F.count_distinct("film_id").alias("films"))
    groups = multiplicity(customers.where(F.col("customer_id").isNotNull()),
                          ["customer_id", "full_name", "email"], join_key="customer_id")
    return groups.join(per_customer, "customer_id").select(
        "customer_id", "full_name", "email",
        F.col("orders").cast("bigint").alias("total_orders"),
        (F.col("tickets") * F.col("_rows")).cast("bigint").alias("total_tickets"),
        (F.col("spent") * F.col("_rows")).cast(MONEY).alias("total_spent"),
        F.col("films").cast("bigint").alias("distinct_films_watched"))


def customer_summary_approx(customers: DataFrame, orders: DataFrame, showtimes: DataFrame,
                            lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Customer summary with sketch-estimated distinct counts and exact sums.

    HLL sketches merge across partitions, so a customer holding a third of all
    orders is summarised in parallel instead of by exact distinct sets.  An
    estimate is capped by the customer's number of joined rows, which the
    exact count can never exceed.
    """
    per_customer = _paid_order_showtimes(orders, showtimes).groupBy("customer_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("order_id", lg_k)).alias("orders_est"),
        F.count("order_id").alias("orders_rows"),
        F.sum("number_of_tickets").alias("tickets"),
        F.sum("total_price").alias("spent"),
        F.hll_sketch_estimate(F.hll_sketch_agg("film_id", lg_k)).alias("films_est"),
        F.count("film_id").alias("films_rows"))
    groups = multiplicity(customers.where(F.col("customer_id").isNotNull()),
                          ["customer_id", "full_name", "email"], join_key="customer_id")
    return groups.join(per_customer, "customer_id").select(
        "customer_id", "full_name", "email",
        F.least(F.col("orders_est"), F.col("orders_rows")).cast("double").alias("approx_orders"),
        (F.col("tickets") * F.col("_rows")).cast("bigint").alias("total_tickets"),
        (F.col("spent") * F.col("_rows")).cast(MONEY).alias("total_spent"),
        F.least(F.col("films_est"), F.col("films_rows")).cast("double").alias("approx_films"))
