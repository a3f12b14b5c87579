"""Revenue per film category, kept current from the change streams of orders, films and categories.

Each of the three tables changes the join of all: an order is paid, a film disappears, a category gets
another name.  Revenue per category is a sum over films of

    paid revenue of the film  x  rows of the film  x  rows that link it to the category

and each factor is a sum over rows of one table.  So a batch of changes is turned into signed changes
of these factors, and only for films touched by them is the product taken again: what they
contribute now, minus what they did before.  The rest of the orders is not read.

One query reads all three streams, so that they share a checkpoint.  Records of a key are ordered by
position.  Late or repeated records change nothing, and the result is the same for any batches.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelflow.functions.columns import is_paid
from reelflow.operators.changes import last_records
from reelflow.plans.marts import MONEY
from reelflow.sources.batches import BatchTable
from reelflow.specs import OP_DELETE

_KEY = ["kind", "key"]
_RECORD = ("kind string, key bigint, film_id bigint, category_name string, showtime_id bigint, revenue decimal(38,2), "
           "tickets bigint, paid bigint, digest bigint, _op string, _position bigint")
# For each film: its sales, its number of rows, and its number of rows per category.
_FACTOR = "kind string, film_id bigint, category_name string, revenue decimal(38,2), tickets bigint, paid bigint, n bigint"
_TOTAL = "category_name string, revenue decimal(38,2), tickets bigint, paid bigint"
_SUMS = ("revenue", "tickets", "paid")


def _sums(*columns: str) -> list:
    return [F.sum(c).cast("decimal(38,2)" if c == "revenue" else "bigint").alias(c) for c in columns]


def _record(kind: str, log: DataFrame, key: str, **columns) -> DataFrame:
    """Change records in the form shared by all streams; the digest tells differing records apart."""
    names = [field.split()[0] for field in _RECORD.split(", ")]
    given = {"kind": F.lit(kind), "key": F.col(key), "digest": F.xxhash64(*log.columns, *[F.col(c).isNull() for c in log.columns]),
             "_op": F.col("_op"), "_position": F.col("_position"), **columns}
    types = dict(field.split() for field in _RECORD.split(", "))
    return log.select(*[given.get(name, F.lit(None)).cast(types[name]).alias(name) for name in names])


def change_records(orders_log: DataFrame, films_log: DataFrame, film_category_log: DataFrame) -> DataFrame:
    """The three logs, batches or streams, as one."""
    sold = F.when(is_paid(), 1).otherwise(0)
    return (_record("order", orders_log, "order_id", showtime_id=F.col("showtime_id"), revenue=F.when(is_paid(), F.col("total_price")),
                    tickets=F.when(is_paid(), F.col("number_of_tickets")), paid=sold)
            .unionByName(_record("film", films_log, "film_id", film_id=F.col("film_id")))
            .unionByName(_record("link", film_category_log, "category_id", film_id=F.col("film_id"), category_name=F.col("category_name"))))


class LiveCategoryRevenue:
    """The stored result and the state behind it, all in the folder of one checkpoint."""

    def __init__(self, spark: SparkSession, checkpoint: str, showtimes: DataFrame, compact_every: int = 32):
        self.checkpoint, self.showtimes = checkpoint.rstrip("/"), showtimes
        self.records = BatchTable(spark, f"{self.checkpoint}/records", _RECORD,
                                  lambda rows: last_records(rows, _KEY, deletes=True), compact_every)
        self.factors = BatchTable(spark, f"{self.checkpoint}/factors", _FACTOR, _folded_factors, compact_every)
        self.totals = BatchTable(spark, f"{self.checkpoint}/totals", _TOTAL,
                                 lambda rows: rows.groupBy("category_name").agg(*_sums(*_SUMS)), compact_every)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Bring the result up to date with one batch of change records."""
        incoming = last_records(batch, _KEY, deletes=True).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            keys = incoming.select(*_KEY).distinct()
            previous = last_records(self.records.rows(before=batch_id).join(keys, _KEY, "left_semi"), _KEY, deletes=True)
            changed = self.factors.append(self._changed_factors(previous, incoming), batch_id)
            films = changed.select("film_id").distinct()
            before = self.factors.rows(before=batch_id).join(films, "film_id", "left_semi")
            now = _contributions(before.unionByName(changed))
            gone = _contributions(before).select("category_name", *[(-F.col(c)).alias(c) for c in _SUMS])
            self.totals.append(self.totals.fold(now.unionByName(gone)), batch_id)
            self.records.append(incoming, batch_id)
        finally:
            incoming.unpersist()

    def _changed_factors(self, previous: DataFrame, incoming: DataFrame) -> DataFrame:
        """Signed changes of each film's sales, rows and category rows."""
        now = last_records(previous.unionByName(incoming), _KEY)
        rows = now.withColumn("n", F.lit(1)).unionByName(previous.where(F.col("_op") != OP_DELETE).withColumn("n", F.lit(-1)))
        per_showtime = (rows.where("kind = 'order' AND paid = 1").groupBy("showtime_id")
                            .agg(*[F.sum(F.col(c) * F.col("n")).alias(c) for c in _SUMS]))
        sales = (self.showtimes.where("film_id IS NOT NULL").select("showtime_id", "film_id").join(per_showtime, "showtime_id")
                               .select(F.lit("order").alias("kind"), "film_id", *_SUMS))
        others = rows.where("kind <> 'order' AND film_id IS NOT NULL").select("kind", "film_id", "category_name", "n")
        return _folded_factors(others.unionByName(sales, allowMissingColumns=True)).where("paid <> 0 OR revenue <> 0 OR tickets <> 0 OR n <> 0")

    def start(self, changes: DataFrame, processing_time: str | None = None) -> StreamingQuery:
        """Keep the result current from a stream of ``change_records``."""
        writer = changes.writeStream.foreachBatch(self.apply).option("checkpointLocation", f"{self.checkpoint}/query")
        return (writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)).start()

    def read(self) -> DataFrame:
        """The revenue and tickets of every category with paid orders."""
        return self.totals.read().where("paid > 0").select(
            "category_name", F.col("revenue").cast(MONEY).alias("total_revenue"), F.col("tickets").alias("total_tickets_sold"))


def _folded_factors(rows: DataFrame) -> DataFrame:
    return rows.groupBy("kind", "film_id", "category_name").agg(*_sums(*_SUMS, "n"))


def _contributions(factors: DataFrame) -> DataFrame:
    """What films add to each category."""
    folded = _folded_factors(factors)
    sales = folded.where("kind = 'order'").select("film_id", *_SUMS)
    films = folded.where("kind = 'film'").select("film_id", F.col("n").alias("films"))
    links = folded.where("kind = 'link'").select("film_id", "category_name", F.col("n").alias("links"))
    times = F.col("films") * F.col("links")
    return links.join(sales, "film_id").join(films, "film_id").select(
        "category_name", *[(F.col(c) * times).cast("decimal(38,2)" if c == "revenue" else "bigint").alias(c) for c in _SUMS])


LIVE_CATEGORY_REVENUES_SQL = """
WITH orders AS (SELECT * FROM (SELECT DISTINCT * FROM ticket_orders_log
                  QUALIFY rank() OVER (PARTITION BY order_id ORDER BY _position DESC) = 1)
                QUALIFY NOT bool_or(_op = 'delete') OVER (PARTITION BY order_id)),
     films AS (SELECT * FROM (SELECT DISTINCT * FROM films_log
                 QUALIFY rank() OVER (PARTITION BY film_id ORDER BY _position DESC) = 1)
               QUALIFY NOT bool_or(_op = 'delete') OVER (PARTITION BY film_id)),
     links AS (SELECT * FROM (SELECT DISTINCT * FROM film_category_log
                 QUALIFY rank() OVER (PARTITION BY category_id ORDER BY _position DESC) = 1)
               QUALIFY NOT bool_or(_op = 'delete') OVER (PARTITION BY category_id))
SELECT category_name, CAST(SUM(total_price) AS DECIMAL(17,2)) AS total_revenue, CAST(SUM(number_of_tickets) AS BIGINT) AS total_tickets_sold
FROM links JOIN films USING (film_id) JOIN showtimes USING (film_id) JOIN orders USING (showtime_id)
WHERE payment_status = 'PAID' GROUP BY category_name
"""
