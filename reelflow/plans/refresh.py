"""The hourly job: refresh snapshots, wait for the change log, gate, rebuild marts.

Order of work, as one function a scheduler calls each hour:

1. Land a new copy of the nine source tables, all with the same extraction
   instant (each snapshot replaced atomically).
2. Wait until every source's change feed has been read past that instant,
   judged from the data (latest log record or heartbeat), not from the
   scheduler's run history.
3. Run every gate check, store the check rows, and decide once.
4. Only if the gate passes, rebuild all fourteen marts, each replaced whole,
   and report the declared column tests on them.

A failed gate leaves the previous marts untouched.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.operators.relational import stack
from reelflow.plans import marts as M
from reelflow.plans.quality import QualityGateError, declared_model_tests, quality_gate
from reelflow.plans.reconcile import feed_progress, feed_readiness, logs_by_source, snapshot_cutoffs
from reelflow.sources.landing import land_snapshots, snapshot_report
from reelflow.sources.store import VersionedTable
from reelflow.specs import SNAPSHOT_TABLES

Tables = Mapping[str, DataFrame]

# The fourteen marts, in build order; each takes the snapshot tables.
MART_BUILDERS: dict[str, Callable[[Tables], DataFrame]] = {
    "films": lambda t: M.stg_films(t["films"]),
    "actors": lambda t: M.stg_actors(t["actors"]),
    "film_actors": lambda t: M.stg_film_actors(t["film_actors"]),
    "specific_movie": lambda t: M.specific_movie(t["films"]),
    "film_classification": lambda t: M.film_classification(t["films"]),
    "film_ratings": lambda t: M.film_ratings(t["films"], t["film_actors"], t["actors"]),
    "film_revenues": lambda t: M.film_revenues(t["films"], t["showtimes"], t["ticket_orders"]),
    "cinema_revenues": lambda t: M.cinema_revenues(t["cinemas"], t["showtimes"], t["ticket_orders"]),
    "category_revenues": lambda t: M.category_revenues(t["film_category"], t["films"],
                                                       t["showtimes"], t["ticket_orders"]),
    "monthly_revenue": lambda t: M.monthly_revenue(t["ticket_orders"]),
    "avg_tickets": lambda t: M.avg_tickets(t["films"], t["showtimes"], t["ticket_orders"]),
    "customer_summary": lambda t: M.customer_summary(t["customers"], t["ticket_orders"],
                                                     t["showtimes"]),
    "top_actors": lambda t: M.top_actors(t["actors"], t["film_actors"], t["films"],
                                         t["showtimes"], t["ticket_orders"]),
}
# top_films is made from film_revenues, built first from the same tables.
DERIVED_MARTS: dict[str, tuple[str, Callable[[DataFrame], DataFrame]]] = {
    "top_films": ("film_revenues", M.top_films),
}
MART_NAMES = tuple(MART_BUILDERS) + tuple(DERIVED_MARTS)

_REVENUE_INPUTS = ("films", "showtimes", "ticket_orders")
# The snapshot tables each mart reads, so a job can open them together.
MART_INPUTS: dict[str, tuple[str, ...]] = {
    "films": ("films",), "actors": ("actors",), "film_actors": ("film_actors",),
    "specific_movie": ("films",), "film_classification": ("films",),
    "film_ratings": ("films", "film_actors", "actors"),
    "film_revenues": _REVENUE_INPUTS, "top_films": _REVENUE_INPUTS, "avg_tickets": _REVENUE_INPUTS,
    "cinema_revenues": ("cinemas", "showtimes", "ticket_orders"),
    "category_revenues": ("film_category",) + _REVENUE_INPUTS,
    "monthly_revenue": ("ticket_orders",),
    "customer_summary": ("customers", "ticket_orders", "showtimes"),
    "top_actors": ("actors", "film_actors") + _REVENUE_INPUTS,
}

# Row order is part of these marts; readers re-apply it.
ORDERED_MARTS = ("monthly_revenue", "top_films", "top_actors")


def mart_order(name: str) -> list:
    """The row order of an ordered mart."""
    if name == "monthly_revenue":
        return [F.col("revenue_month").asc_nulls_last()]
    if name == "top_films":
        return [F.col("total_revenue").desc_nulls_first(), F.col("film_id").asc(),
                F.col("name").asc_nulls_first()]
    return [F.col("total_revenue").desc_nulls_first(), F.col("actor_id").asc(),
            F.col("actor_name").asc_nulls_first()]


def mart_table(spark: SparkSession, mart_root: str, name: str) -> VersionedTable:
    return VersionedTable(spark, f"{mart_root.rstrip('/')}/{name}")


def read_mart(spark: SparkSession, mart_root: str, name: str, version: str | None = None) -> DataFrame:
    df = mart_table(spark, mart_root, name).read(version)
    return df.orderBy(*mart_order(name)) if name in ORDERED_MARTS else df


def store_mart(spark: SparkSession, mart_root: str, name: str, df: DataFrame) -> DataFrame:
    """Replace one mart with ``df`` and return it as stored."""
    if name in ORDERED_MARTS:
        # One ordered file: the marts with a row order are small aggregates.
        df = df.coalesce(1).sortWithinPartitions(*mart_order(name))
    version = mart_table(spark, mart_root, name).write(df)
    return read_mart(spark, mart_root, name, version)


def build_mart(spark: SparkSession, tables: Tables, mart_root: str, name: str) -> DataFrame:
    """Build and store one mart; a derived mart's parent is built from the same tables first."""
    if name in DERIVED_MARTS:
        parent, fn = DERIVED_MARTS[name]
        source = store_mart(spark, mart_root, parent, MART_BUILDERS[parent](tables))
        return store_mart(spark, mart_root, name, fn(source))
    return store_mart(spark, mart_root, name, MART_BUILDERS[name](tables))


def rebuild_marts(spark: SparkSession, tables: Tables, mart_root: str,
                  parallelism: int = 4) -> dict[str, int]:
    """Rebuild all fourteen marts; returns rows per mart."""
    def build(name):
        return name, store_mart(spark, mart_root, name, MART_BUILDERS[name](tables)).count()

    # Independent marts are separate jobs and run side by side.
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        rows = dict(pool.map(build, MART_BUILDERS))
    for name, (parent, fn) in DERIVED_MARTS.items():
        rows[name] = store_mart(spark, mart_root, name,
                                fn(mart_table(spark, mart_root, parent).read())).count()
    return rows


def wait_until_ready(progress_fn: Callable[[], DataFrame], timeout_s: float, poll_s: float):
    """Poll readiness until every source is ready or the timeout passes."""
    deadline = time.monotonic() + timeout_s
    while True:
        rows = progress_fn().collect()
        if rows and all(r.ready for r in rows):
            return rows, True
        if time.monotonic() >= deadline:
            return rows, False
        time.sleep(poll_s)


REPORT_SCHEMA = "step string, name string, value bigint, ok boolean, detail string"


def gated_hourly_refresh(spark: SparkSession, sources: Tables, open_logs: Callable[[], Tables],
                         open_heartbeats: Callable[[], DataFrame], warehouse: str, at: dt.datetime,
                         wait_timeout_s: float = 120.0, poll_s: float = 30.0,
                         raise_on_failure: bool = True, row_count_mode: str = "live_keys") -> DataFrame:
    """Run the hourly job and return its report ``(step, name, value, ok, detail)``.

    ``sources`` are the nine source tables.  ``open_logs`` and ``open_heartbeats``
    open the change logs, by table name, and the feeds' progress records; they are
    called at each poll and again for the gate, since a DataFrame keeps the list
    of files it was opened with.  Snapshots, check
    rows and marts are written under ``warehouse``.  If the feeds are not
    ready in time or any gate check fails, the marts are not rebuilt and
    (with ``raise_on_failure``) one ``QualityGateError`` is raised after the
    report is stored.  ``row_count_mode`` selects how the gate counts the logs
    (see ``quality_gate``); by default updates and deletes are allowed for.
    """
    root = warehouse.rstrip("/")
    report: list[tuple] = []

    snapshots = land_snapshots({s.name: sources[s.name] for s in SNAPSHOT_TABLES},
                               f"{root}/snapshots", at)
    written = snapshot_report(snapshots, at).collect()
    report += [("snapshot", r.table_name, r.rows_written, True, str(r.extracted_at)) for r in written]

    readiness, ready = wait_until_ready(
        lambda: feed_readiness(feed_progress(open_heartbeats(), logs_by_source(open_logs())),
                               snapshot_cutoffs(snapshots)),
        wait_timeout_s, poll_s)
    report += [("readiness", r.source, None, bool(r.ready), str(r.last_extracted_at)) for r in readiness]

    checks_table = VersionedTable(spark, f"{root}/checks/quality_gate")
    gate = quality_gate(snapshots, open_logs(), row_count_mode=row_count_mode)
    checks = checks_table.read(checks_table.write(gate)).collect()
    report += [("check", f"{r.table_name}.{r.check_name}", r.violations, bool(r.passed), None)
               for r in checks]
    failures = [(r.table_name, r.check_name, r.violations) for r in checks if not r.passed]
    if not ready:
        failures.append(("feeds", "readiness", None))

    if failures:
        report.append(("marts", "all", None, False, "skipped: gate failed"))
    else:
        mart_root = f"{root}/marts"
        for name, rows in rebuild_marts(spark, snapshots, mart_root).items():
            report.append(("mart", name, rows, True, None))
        # The declared column tests on the stored marts are reported, not enforced.
        models = {m: mart_table(spark, mart_root, m).read() for m in ("films", "actors", "film_actors",
                                                                      "film_ratings")}
        for r in declared_model_tests(spark, models).collect():
            report.append(("model_test", f"{r.model}.{r.column_name}:{r.test_name}", r.failures,
                           bool(r.passed), None))

    out = spark.createDataFrame(report, REPORT_SCHEMA)
    VersionedTable(spark, f"{root}/runs/hourly_refresh").write(out)
    if failures and raise_on_failure:
        raise QualityGateError(failures)
    return out


def mart_overview(spark: SparkSession, warehouse: str, report: DataFrame) -> DataFrame:
    """Each stored mart with its rows and revenue, and whether the run of this report rebuilt it."""
    rebuilt = {row.name for row in report.where("step = 'mart'").select("name").collect()}

    def describe(name: str) -> DataFrame:
        mart = mart_table(spark, f"{warehouse.rstrip('/')}/marts", name).read()
        revenue = F.sum("total_revenue") if "total_revenue" in mart.columns else F.lit(None)
        return mart.agg(F.count("*").alias("row_count"), revenue.cast("decimal(27,2)").alias("total_revenue")).select(
            F.lit(name).alias("mart"), F.lit(name in rebuilt).alias("rebuilt"), "row_count", "total_revenue")

    return stack(describe(name) for name in MART_NAMES)
