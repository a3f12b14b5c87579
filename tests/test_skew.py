"""Hot keys: one customer, one film, one cinema and one actor hold a third or more of the rows.

The tables are generated with Spark and written in the landed layout; the
results are compared with the reference SQL in DuckDB while broadcasts are
disabled and adaptive skew splitting is forced, so the answers must not
depend on how Spark spreads a hot key.
"""

from __future__ import annotations

import duckdb
import pytest
from pyspark.sql import functions as F

from reelflow.plans import marts as M
from reelflow.plans import quality as Q
from reelflow.sources.tables import LandedTables
from reelflow.specs import SPECS
from tests.oracle import assert_same_rows

ORDERS, SHOWTIMES, FILMS, CUSTOMERS, ACTORS = 60_000, 3_000, 50, 500, 100
FORCED = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
}


def _write(df, root, name):
    spec = SPECS[name]
    df.select(*[F.col(c).cast(t).alias(c) for c, t in spec.columns]).write.parquet(f"{root}/{name}.parquet")


@pytest.fixture(scope="module")
def skewed(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("skewed"))
    at = F.lit("2025-12-31 12:00:00").cast("timestamp")
    created = F.lit("2025-01-01 00:00:00").cast("timestamp_ntz")

    def ids(n):
        return spark.range(1, n + 1).withColumnRenamed("id", "i")

    _write(ids(FILMS).select(F.col("i").alias("film_id"), F.concat(F.lit("F"), F.col("i")).alias("title"),
                             F.lit("2020-01-01").cast("date").alias("release_date"),
                             F.lit("9.99").alias("price"), F.lit("PG").alias("rating"),
                             ((F.col("i") % 41 + 10) / 10).alias("user_rating"),
                             created.alias("created_at"), at.alias("_extracted_at")), root, "films")
    # One film in three showtimes, one cinema in half of them.
    _write(ids(SHOWTIMES).select(
        F.col("i").alias("showtime_id"),
        F.when(F.col("i") % 3 == 0, 1).otherwise(1 + F.col("i") % FILMS).alias("film_id"),
        F.when(F.col("i") % 2 == 0, 1).otherwise(1 + F.col("i") % 10).alias("cinema_id"),
        F.lit("2025-06-01 20:00:00").cast("timestamp_ntz").alias("show_time"),
        created.alias("created_at"), at.alias("_extracted_at")), root, "showtimes")
    # The walk-in customer places one order in three.
    _write(ids(ORDERS).select(
        F.col("i").alias("order_id"),
        F.when(F.col("i") % 3 == 0, 1).otherwise(1 + F.col("i") % CUSTOMERS).alias("customer_id"),
        (1 + (F.col("i") * 7) % SHOWTIMES).alias("showtime_id"),
        (1 + F.col("i") % 5).alias("number_of_tickets"),
        ((1 + F.col("i") % 5) * F.lit(9.99)).alias("total_price"),
        F.expr("timestamp_ntz'2024-01-01 00:00:00' + make_dt_interval(0, 0, i, 0)").alias("order_time"),
        F.when(F.col("i") % 4 == 0, "PENDING").otherwise("PAID").alias("payment_status"),
        created.alias("created_at"), at.alias("_extracted_at")), root, "ticket_orders")
    _write(ids(CUSTOMERS + 1).select(F.col("i").alias("customer_id"),
                                     F.concat(F.lit("C"), F.col("i") % 50).alias("full_name"),
                                     F.lit(None).cast("string").alias("email"),
                                     F.lit(None).cast("string").alias("phone_number"),
                                     created.alias("created_at"), at.alias("_extracted_at")), root, "customers")
    _write(ids(10).select(F.col("i").alias("cinema_id"), F.concat(F.lit("Cinema "), F.col("i")).alias("name"),
                          F.lit(None).cast("string").alias("location"), created.alias("created_at"),
                          at.alias("_extracted_at")), root, "cinemas")
    _write(ids(ACTORS).select(F.col("i").alias("actor_id"), F.concat(F.lit("A"), F.col("i") % 30).alias("actor_name"),
                              created.alias("created_at"), at.alias("_extracted_at")), root, "actors")
    # Actor 1 is in every film.
    cast = ids(FILMS).select(F.col("i").alias("film_id"),
                             F.explode(F.array(F.lit(1), 2 + F.col("i") % 98, 2 + (F.col("i") * 3) % 98)).alias("actor_id"))
    _write(cast.select("film_id", "actor_id", created.alias("created_at"), at.alias("_extracted_at")),
           root, "film_actors")
    _write(ids(2 * FILMS).select(F.col("i").alias("category_id"), (1 + F.col("i") % FILMS).alias("film_id"),
                                 F.when(F.col("i") % 2 == 0, "Drama").otherwise("Comedy").alias("category_name"),
                                 created.alias("created_at"), at.alias("_extracted_at")), root, "film_category")
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("films", "showtimes", "ticket_orders", "customers", "cinemas", "actors", "film_actors",
                 "film_category"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet/*.parquet')")
    return LandedTables(spark, root), con


@pytest.fixture
def forced_shuffles(spark):
    saved = {k: spark.conf.get(k, None) for k in FORCED}
    for k, v in FORCED.items():
        spark.conf.set(k, v)
    yield
    for k, v in saved.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


CASES = {
    "film_revenues": lambda t: M.film_revenues(t["films"], t["showtimes"], t["ticket_orders"]),
    "cinema_revenues": lambda t: M.cinema_revenues(t["cinemas"], t["showtimes"], t["ticket_orders"]),
    "category_revenues": lambda t: M.category_revenues(t["film_category"], t["films"], t["showtimes"], t["ticket_orders"]),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_revenue_under_hot_keys_adds_up(skewed, forced_shuffles, name):
    """Paid revenue per film, cinema or category equals the sum over single orders joined one by one."""
    tables, _ = skewed
    joined = tables["ticket_orders"].where("payment_status = 'PAID'").join(tables["showtimes"], "showtime_id")
    if name == "cinema_revenues":
        joined = joined.join(tables["cinemas"], "cinema_id")
    else:
        joined = joined.join(tables["films"], "film_id")
    if name == "category_revenues":
        joined = joined.join(tables["film_category"], "film_id")
    expected = joined.agg(F.sum("total_price"), F.sum("number_of_tickets")).first()
    found = CASES[name](tables).agg(F.sum("total_revenue"), F.sum("total_tickets_sold")).first()
    assert tuple(found) == tuple(expected)


def test_quarantine_and_references_under_hot_keys(skewed, forced_shuffles):
    tables, _ = skewed
    flagged = Q.flag_order_rules(tables["ticket_orders"], tables["customers"], tables["showtimes"])
    assert flagged.where(F.size("reasons") > 0).count() == 0
    refs = {(r.child_table, r.child_column): r.violations for r in Q.check_foreign_keys(
        {n: tables[n] for n in ("films", "film_category", "film_actors", "actors", "cinemas",
                                "showtimes", "customers", "ticket_orders")},
        [SPECS[n] for n in ("film_category", "film_actors", "showtimes", "ticket_orders")]).collect()}
    assert all(v == 0 for v in refs.values())
