"""Drift of values from month to month: every value may be in range while their distribution shifts.

Per column and month the stored counts of each value are small, since watched columns are decimals or
whole numbers of few digits.  From them the largest difference between two months' cumulative
shares (the Kolmogorov-Smirnov distance) follows exactly, without reading the rows again.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelflow.functions.columns import month_bucket
from reelflow.operators.relational import stack

WATCHED = {"films": ("price", "user_rating"), "ticket_orders": ("number_of_tickets", "total_price")}
# Two samples of one distribution exceed this distance, times sqrt(1/n + 1/m), once in a hundred times.
CRITICAL = 1.63
_COLUMN = ["table_name", "column_name"]


def value_counts(tables: Mapping[str, DataFrame], watched: Mapping[str, Sequence[str]] = WATCHED) -> DataFrame:
    """How often each value occurs, per watched column and month of creation."""
    def count(name: str, columns: Sequence[str]) -> DataFrame:
        pairs = ", ".join(f"'{c}', CAST({c} AS DECIMAL(20,4))" for c in columns)
        values = tables[name].select(month_bucket("created_at").alias("month"), F.expr(f"stack({len(columns)}, {pairs}) AS (column_name, value)"))
        return values.dropna().groupBy("column_name", "month", "value").agg(F.count("*").alias("n")).select(F.lit(name).alias("table_name"), "*")
    return stack(count(name, columns) for name, columns in watched.items())


def value_drift(counts: DataFrame) -> DataFrame:
    """Each month's distance from the latest earlier month with values, and whether it is more than chance."""
    in_order = Window.partitionBy(*_COLUMN).orderBy("month")
    months = counts.groupBy(*_COLUMN, "month").agg(F.sum("n").alias("value_count")).select(
        "*", F.lag("value_count").over(in_order).alias("previous_count"), F.lead("month").over(in_order).alias("next_month"))
    zero = F.lit(0).cast("bigint")
    placed = counts.join(months.select(*_COLUMN, "month", "next_month"), [*_COLUMN, "month"])
    # Every count is used twice: for its own month, and as the earlier one of the next.
    both = stack([placed.select(*_COLUMN, "month", "value", F.col("n").alias("now"), zero.alias("before")),
                  placed.where("next_month IS NOT NULL").select(*_COLUMN, F.col("next_month").alias("month"), "value",
                                                                zero.alias("now"), F.col("n").alias("before"))])
    up_to = Window.partitionBy(*_COLUMN, "month").orderBy("value")
    shares = (both.groupBy(*_COLUMN, "month", "value").agg(F.sum("now").alias("now"), F.sum("before").alias("before"))
                  .select(*_COLUMN, "month", F.sum("now").over(up_to).alias("now"), F.sum("before").over(up_to).alias("before"))
                  .join(months.where("previous_count IS NOT NULL"), [*_COLUMN, "month"]))
    apart = F.abs(F.col("now") / F.col("value_count") - F.col("before") / F.col("previous_count"))
    drift = shares.groupBy(*_COLUMN, "month", "value_count", "previous_count").agg(F.max(apart).alias("drift"))
    by_chance = CRITICAL * F.sqrt(1 / F.col("value_count") + 1 / F.col("previous_count"))
    return drift.withColumn("shifted", F.col("drift") > by_chance)


_VALUES_SQL = "\n  UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, date_trunc('month', created_at) AS month, CAST({c} AS DOUBLE) AS v FROM {t}"
    for t, columns in WATCHED.items() for c in columns)
VALUE_DRIFT_SQL = f"""
WITH vals AS (SELECT * FROM ({_VALUES_SQL}) WHERE v IS NOT NULL AND month IS NOT NULL),
     counted AS (SELECT table_name, column_name, month, COUNT(*) AS n FROM vals GROUP BY ALL),
     months AS (SELECT *, lag(month) OVER w AS earlier, lag(n) OVER w AS m
                FROM counted WINDOW w AS (PARTITION BY table_name, column_name ORDER BY month)),
     shares AS (SELECT DISTINCT table_name, column_name, month, v,
                       COUNT(*) OVER (PARTITION BY table_name, column_name, month ORDER BY v) AS upto FROM vals),
     points AS (SELECT g.*, x.v FROM months g JOIN (SELECT DISTINCT table_name, column_name, month, v FROM vals) x
                ON x.table_name = g.table_name AND x.column_name = g.column_name AND x.month IN (g.month, g.earlier)
                WHERE earlier IS NOT NULL),
     apart AS (SELECT p.*, abs(coalesce(a.upto, 0) / n - coalesce(b.upto, 0) / m) AS d
               FROM points p
               ASOF LEFT JOIN shares a ON a.table_name = p.table_name AND a.column_name = p.column_name AND a.month = p.month AND p.v >= a.v
               ASOF LEFT JOIN shares b ON b.table_name = p.table_name AND b.column_name = p.column_name AND b.month = p.earlier AND p.v >= b.v)
SELECT *, drift > {CRITICAL} * sqrt(1 / value_count + 1 / previous_count) AS shifted
FROM (SELECT table_name, column_name, CAST(month AS TIMESTAMP) AS month, n AS value_count, m AS previous_count, MAX(d) AS drift
      FROM apart GROUP BY ALL)
"""
