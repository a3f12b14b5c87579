"""Runnable jobs: each takes a Spark session and the folder of landed tables.

These are the entry points a scheduler or a user calls.  Each reads the
landed tables it needs with their declared schemas, runs one piece of the
pipeline and returns its result as a DataFrame.  Jobs that store something
write under the session's warehouse folder (see ``warehouse_dir``) and return
what they stored, read back.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from reelflow.operators.changes import current_state, state_as_of
from reelflow.plans import cleaning, drift, logged_tables, marts, periods, quality, reconcile, refresh
from reelflow.session import scratch_path, shared_dir
from reelflow.sources.landing import refresh_snapshots
from reelflow.sources.store import CurrentStateTable, VersionedTable
from reelflow.sources.tables import LandedTables, table_path
from reelflow.specs import ALL_TABLES, LOGGED_TABLES, SNAPSHOT_TABLES, SPECS
from reelflow.streaming import outages
from reelflow.streaming.capture import capture_report, capture_tables
from reelflow.streaming.category_revenue import LiveCategoryRevenue, change_records
from reelflow.streaming.change_log import ChangeLog
from reelflow.streaming.upsert import monthly_revenue_stream, read_monthly, run_upsert

UTC = dt.timezone.utc
# Instant stamped on the snapshots by the refresh job when none is given.
REFRESH_INSTANT = dt.datetime(2026, 1, 1, 0, 0, 0, tzinfo=UTC)
# Instant at which the change log opens with a full copy of the ticket orders.
BOOTSTRAP_INSTANT = dt.datetime(2025, 1, 1, 3, 0, 0, tzinfo=UTC)
# Past instant at which the ticket-order table is rebuilt from the log.
AS_OF_INSTANT = dt.datetime(2025, 7, 1, 0, 0, 0, tzinfo=UTC)
# A pattern, since a stream opens a single file only through one; it fits a folder of part files too.
LOG_PATTERN = "ticket_orders_log.parque[t]"


def warehouse_dir(spark: SparkSession) -> str:
    """Where jobs store snapshots, marts and check results.

    ``reelflow.warehouse.dir`` when set, else a folder under the session's
    shared checkpoint folder.
    """
    configured = spark.conf.get("reelflow.warehouse.dir", None)
    return configured.rstrip("/") if configured else f"{shared_dir(spark)}/warehouse"


def _stored(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    """Replace a table under the warehouse folder and return it as stored."""
    table = VersionedTable(spark, f"{warehouse_dir(spark)}/{name}")
    return table.read(table.write(df))


def _tables(spark: SparkSession, root: str, *names: str) -> LandedTables:
    """The landed tables under ``root``, with ``names`` opened together up front."""
    tables = LandedTables(spark, root)
    if names:
        tables.many(*names)
    return tables


# ---------------------------------------------------------------- marts

def _mart(spark: SparkSession, root: str, name: str) -> DataFrame:
    # Tables are opened lazily, so a mart only lists the files it reads.
    return refresh.build_mart(spark, _tables(spark, root, *refresh.MART_INPUTS[name]),
                              f"{warehouse_dir(spark)}/marts", name)


def stg_films(spark, root):
    """Staging mart films: the films snapshot copied whole."""
    return _mart(spark, root, "films")


def stg_actors(spark, root):
    """Staging mart actors: the actors snapshot copied whole."""
    return _mart(spark, root, "actors")


def stg_film_actors(spark, root):
    """Staging mart film_actors: the cast links copied whole."""
    return _mart(spark, root, "film_actors")


def specific_movie(spark, root):
    """Films titled exactly as the job's constant title."""
    return _mart(spark, root, "specific_movie")


def film_classification(spark, root):
    """Every film with its user-rating band."""
    return _mart(spark, root, "film_classification")


def film_ratings(spark, root):
    """Every film with its band and its cast list."""
    return _mart(spark, root, "film_ratings")


def film_revenues(spark, root):
    """Paid revenue and tickets per film."""
    return _mart(spark, root, "film_revenues")


def cinema_revenues(spark, root):
    """Paid revenue and tickets per cinema."""
    return _mart(spark, root, "cinema_revenues")


def category_revenues(spark, root):
    """Paid revenue and tickets per category name (full credit per category)."""
    return _mart(spark, root, "category_revenues")


def monthly_revenue(spark, root):
    """Paid revenue and tickets per month of order time, in month order."""
    return _mart(spark, root, "monthly_revenue")


def avg_tickets(spark, root):
    """Per film: showtimes as the join counts them, paid tickets and the average."""
    return _mart(spark, root, "avg_tickets")


def customer_summary(spark, root):
    """Per customer with paid orders: orders, tickets, spend and films watched."""
    return _mart(spark, root, "customer_summary")


def top_films(spark, root):
    """The ten highest-earning films, from the stored film revenue mart."""
    return _mart(spark, root, "top_films")


def top_actors(spark, root):
    """The ten actors whose films earned most."""
    return _mart(spark, root, "top_actors")


def avg_tickets_distinct_showtimes(spark, root):
    """Per film: distinct showtimes, paid tickets and tickets per distinct showtime."""
    t = _tables(spark, root, "films", "showtimes", "ticket_orders")
    return marts.avg_tickets_distinct_showtimes(t["films"], t["showtimes"], t["ticket_orders"])


def customer_summary_approx(spark, root):
    """Customer summary with sketch-estimated distinct counts."""
    t = _tables(spark, root, "customers", "ticket_orders", "showtimes")
    return marts.customer_summary_approx(t["customers"], t["ticket_orders"], t["showtimes"])


def category_revenue_share(spark, root):
    """Paid revenue and tickets per category, split so that they add up to real revenue."""
    t = _tables(spark, root, "film_category", "films", "showtimes", "ticket_orders")
    return marts.category_revenue_share(t["film_category"], t["films"], t["showtimes"], t["ticket_orders"])


def revenue_cube(spark, root):
    """Paid revenue and tickets by film, cinema and month, by each pair of them and in total."""
    t = _tables(spark, root, "ticket_orders", "showtimes")
    return _stored(spark, "marts/revenue_cube", periods.revenue_cube(t["ticket_orders"], t["showtimes"]))


def cinema_audience_by_period(spark, root):
    """Different paying customers per cinema for every month, quarter and year, from stored months."""
    t = _tables(spark, root, "ticket_orders", "showtimes")
    monthly = _stored(spark, "marts/monthly_audience", periods.monthly_audience(t["ticket_orders"], t["showtimes"]))
    return periods.audience_by_period(monthly)


# ---------------------------------------------------------------- cleaning

def normalize_phone_numbers(spark, root):
    """Customer phone numbers reduced to at most fifteen digits."""
    return cleaning.normalize_phone_numbers(_tables(spark, root)["customers"])


def clean_film_titles(spark, root):
    """Film titles without trailing dots."""
    return cleaning.clean_film_titles(_tables(spark, root)["films"])


def order_total_audit(spark, root):
    """Stored order totals beside tickets times the film price."""
    t = _tables(spark, root, "ticket_orders", "showtimes", "films")
    return cleaning.order_total_audit(t["ticket_orders"], t["showtimes"], t["films"])


def order_price_at_sale(spark, root):
    """Stored order totals beside tickets times the film's price at the time of sale."""
    t = _tables(spark, root, "ticket_orders", "showtimes", "films_log")
    return cleaning.order_price_at_sale(t["ticket_orders"], t["showtimes"], t["films_log"])


def shift_showtimes(spark, root, days: int = cleaning.SHIFT_SHOWTIMES_DAYS, hours: int = cleaning.SHIFT_SHOWTIMES_HOURS):
    """Showtimes pushed back, by two days and six hours unless told otherwise."""
    return cleaning.shift_showtimes(_tables(spark, root)["showtimes"], days, hours)


# ---------------------------------------------------------------- checks

SNAPSHOT_NAMES = tuple(s.name for s in SNAPSHOT_TABLES)


def _snapshots(spark, root, tables: LandedTables | None = None):
    return (tables or _tables(spark, root)).many(*SNAPSHOT_NAMES)


def quality_gate(spark, root):
    """The hourly gate's check rows, stored as a result table."""
    t = _tables(spark, root, *SNAPSHOT_NAMES, "ticket_orders_log")
    results = quality.quality_gate(_snapshots(spark, root, t), {"ticket_orders": t["ticket_orders_log"]})
    table = VersionedTable(spark, f"{warehouse_dir(spark)}/checks/quality_gate")
    return table.read(table.write(results))


def _as_stored(spark: SparkSession, path: str) -> DataFrame | None:
    """A table with whatever columns it has; None where there is none."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def quality_scorecard(spark, root):
    """Scorecard of the five film tables; their sources' row counts are rebuilt from the change logs."""
    names = quality.SCORECARD_TABLES
    paths = [table_path(root, name) for name in (*names, *(f"{name}_log" for name in names))]
    with ThreadPoolExecutor(max_workers=8) as pool:
        found = list(pool.map(lambda path: _as_stored(spark, path), paths))
    targets, logs = dict(zip(names, found)), dict(zip(names, found[len(names):]))
    sources = {name: log and quality.live_keys(log, SPECS[name].key) for name, log in logs.items()}
    return quality.quality_scorecard(spark, sources, targets)


def quality_summary(spark, root):
    """Passed and failed tables per scorecard check."""
    return quality.quality_summary(quality_scorecard(spark, root))


def check_accepted_values(spark, root):
    """Ticket orders whose status is not one of the accepted values."""
    return quality.check_accepted_values(_tables(spark, root)["ticket_orders"])


def check_declared_constraints(spark, root):
    """Declared primary keys and NOT NULL columns re-checked on the snapshots."""
    return quality.check_declared_constraints(_snapshots(spark, root))


def check_foreign_keys(spark, root):
    """Orphaned references, declared and cross-source."""
    return quality.check_foreign_keys(_snapshots(spark, root))


def check_type_bounds(spark, root):
    """Text values longer than the declared column length."""
    return quality.check_type_bounds(_snapshots(spark, root))


def check_decimal_bounds(spark, root):
    """Stored numbers that do not fit their declared decimal type."""
    t = _tables(spark, root)
    return quality.check_decimal_bounds(spark, {s.name: t.path(s.name) for s in SNAPSHOT_TABLES})


def validate_landed_schemas(spark, root):
    """Declared columns and types of every landed table, checked from file metadata."""
    t = _tables(spark, root)
    return quality.validate_landed_schemas(spark, {s.name: t.path(s.name) for s in ALL_TABLES},
                                           ALL_TABLES)


def validate_and_quarantine(spark, root):
    """Split ticket orders into clean and quarantined rows; returns the quarantined ones."""
    t = _tables(spark, root, "ticket_orders", "customers", "showtimes")
    target = scratch_path(spark, "validated_ticket_orders")
    _, quarantined = quality.validate_and_quarantine(t["ticket_orders"], t["customers"],
                                                     t["showtimes"], target)
    return quarantined


def declared_model_tests(spark, root):
    """The declared column tests run on the staging marts and film_ratings."""
    t = _tables(spark, root, "films", "film_actors", "actors")
    models = {"films": marts.stg_films(t["films"]), "actors": marts.stg_actors(t["actors"]),
              "film_actors": marts.stg_film_actors(t["film_actors"]),
              "film_ratings": marts.film_ratings(t["films"], t["film_actors"], t["actors"])}
    return quality.declared_model_tests(spark, models)


def value_drift_report(spark, root):
    """Months whose prices, ratings or ticket numbers are distributed unlike the month before."""
    counts = drift.value_counts(_tables(spark, root).many(*drift.WATCHED))
    return drift.value_drift(_stored(spark, "checks/value_counts", counts))


# ---------------------------------------------------------------- change log

def reconcile_live_keys(spark, root):
    """Snapshot rows against live keys of the change log."""
    t = _tables(spark, root, "ticket_orders", "ticket_orders_log")
    return reconcile.reconcile_live_keys(t["ticket_orders"], t["ticket_orders_log"])


def snapshot_log_row_diff(spark, root):
    """Orders on which the snapshot and the log state disagree."""
    t = _tables(spark, root, "ticket_orders", "ticket_orders_log")
    return reconcile.snapshot_log_row_diff(t["ticket_orders"], t["ticket_orders_log"])


def late_changes(spark, root):
    """Log records that missed the snapshot's cutoff although committed before it."""
    t = _tables(spark, root, "ticket_orders", "ticket_orders_log")
    return reconcile.late_changes(t["ticket_orders"], t["ticket_orders_log"])


def feed_progress(spark, root):
    """How far each source's feed has been read, heartbeats included."""
    t = _tables(spark, root, "heartbeats", "ticket_orders_log")
    return reconcile.feed_progress(t["heartbeats"], {"tickets_src": t["ticket_orders_log"]})


def feed_readiness(spark, root):
    """Per source: has the feed moved past the latest snapshot?"""
    t = _tables(spark, root, *SNAPSHOT_NAMES, "heartbeats", "ticket_orders_log")
    progress = reconcile.feed_progress(t["heartbeats"], {"tickets_src": t["ticket_orders_log"]})
    return reconcile.feed_readiness(progress, reconcile.snapshot_cutoffs(_snapshots(spark, root, t)))


def apply_changes_merge(spark, root):
    """Merge the whole change log into a stored current-state table."""
    state = CurrentStateTable(spark, scratch_path(spark, "ticket_orders_current"))
    state.merge(_tables(spark, root)["ticket_orders_log"])
    return state.read()


def table_state_as_of(spark, root, instant: dt.datetime = AS_OF_INSTANT):
    """Ticket orders as they stood at a past instant, rebuilt from the log."""
    return state_as_of(_tables(spark, root)["ticket_orders_log"], instant)


def current_orders(spark, root):
    """Ticket orders after every change of the log, without storing them."""
    return current_state(_tables(spark, root)["ticket_orders_log"])


def _log_stream(spark, root, table: str = "ticket_orders"):
    return spark.readStream.schema(SPECS[f"{table}_log"].schema).parquet(f"{root.rstrip('/')}/{table}_log.parque[t]")


def live_category_revenues(spark, root, every: str | None = None):
    """Revenue per film category kept current from the change streams of orders, films and categories."""
    checkpoint = spark.conf.get("reelflow.warehouse.dir", None) or scratch_path(spark, "category_revenue")
    live = LiveCategoryRevenue(spark, f"{checkpoint}/live_category_revenues", _tables(spark, root)["showtimes"])
    live.start(change_records(*[_log_stream(spark, root, t) for t in ("ticket_orders", "films", "film_category")]), every).awaitTermination()
    return live.read()


def stream_current_orders_upsert(spark, root):
    """Stream the change log into a current-state table, batch by batch."""
    run = scratch_path(spark, "orders_upsert")
    state = CurrentStateTable(spark, f"{run}/state")
    return run_upsert(_log_stream(spark, root), state, f"{run}/checkpoint")


def monthly_revenue_from_log(spark, root):
    """Monthly paid revenue kept current from the change stream."""
    run = scratch_path(spark, "monthly_from_log")
    state = CurrentStateTable(spark, f"{run}/state")
    monthly = VersionedTable(spark, f"{run}/monthly_revenue")
    monthly_revenue_stream(_log_stream(spark, root), state, monthly,
                           f"{run}/checkpoint").awaitTermination()
    return read_monthly(monthly)


def change_log_stream_append(spark, root):
    """Capture the ticket-order change records into an append-only log."""
    run = scratch_path(spark, "change_log")
    log = ChangeLog(spark, f"{run}/log", f"{run}/checkpoint")
    return log.catch_up(f"{root.rstrip('/')}/{LOG_PATTERN}")


def change_log_bootstrap(spark, root):
    """Open a change log with a full copy of the ticket orders, through the capture stream."""
    run = scratch_path(spark, "change_log_bootstrap")
    log = ChangeLog(spark, f"{run}/log", f"{run}/checkpoint")
    feed = f"{run}/feed"
    log.bootstrap(_tables(spark, root)["ticket_orders"], BOOTSTRAP_INSTANT, feed)
    return log.catch_up(feed)


# ---------------------------------------------------------------- all change logs

def _logged(spark, root) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """The snapshots of the tables that have a change log, and these logs, by table name."""
    names = [s.name for s in LOGGED_TABLES]
    t = _tables(spark, root, *names, *(f"{name}_log" for name in names))
    return {name: t[name] for name in names}, {name: t[f"{name}_log"] for name in names}


def minutely_change_capture(spark, root, every: str | None = None):
    """Append the change records of every logged table to its log; returns what the logs hold.

    Logs and checkpoints stay under ``reelflow.warehouse.dir`` when set, so that the next run
    goes on from there; else they go to a new folder.  ``every`` such as '1 minute' keeps it running.
    """
    target = spark.conf.get("reelflow.warehouse.dir", None) or scratch_path(spark, "change_logs")
    feeds = {s.name: f"{root.rstrip('/')}/{s.name}_log.parque[t]" for s in LOGGED_TABLES}
    return capture_report(capture_tables(spark, feeds, f"{target}/change_logs", f"{target}/capture_checkpoints", every))


def quality_gate_live_keys(spark, root):
    """The hourly gate with row counts that allow for updates and deletes, stored as a result table."""
    _, logs = _logged(spark, root)
    results = quality.quality_gate(_snapshots(spark, root), logs, row_count_mode="live_keys")
    table = VersionedTable(spark, f"{warehouse_dir(spark)}/checks/quality_gate_live_keys")
    return table.read(table.write(results))


def snapshot_row_diff_all_tables(spark, root):
    """Keys on which any logged table's snapshot and log state disagree."""
    return logged_tables.snapshot_row_diff(*_logged(spark, root))


def late_change_report(spark, root):
    """Late changes per logged table, hours of delay and operation."""
    return logged_tables.late_change_report(*_logged(spark, root))


def film_history(spark, root):
    """Every past and current version of every film."""
    return logged_tables.film_history(_tables(spark, root)["films_log"])


def compact_change_log(spark, root, until: dt.datetime = AS_OF_INSTANT):
    """Store the ticket-order log with old records reduced to each order's last one."""
    table = VersionedTable(spark, f"{warehouse_dir(spark)}/compacted_logs/ticket_orders")
    return table.read(table.write(logged_tables.compacted_log(_tables(spark, root)["ticket_orders_log"], until)))


def erase_deleted_users(spark, root):
    """Store the users' change log without the personal data of deleted users.

    Only the cleared log is written.  Versions that an earlier run stored, and the landed
    log itself, are for operations to remove.
    """
    return _stored(spark, "erased_logs/users", logged_tables.erased_log(_tables(spark, root)["users_log"]))


def feed_outages(spark, root, minutes: int = 60, every: str | None = None):
    """Periods in which a source's change feed was silent for too long."""
    base = spark.conf.get("reelflow.warehouse.dir", None) or scratch_path(spark, "outages")
    signs = outages.signs_of_life(
        spark.readStream.schema(SPECS["heartbeats"].schema).parquet(f"{root.rstrip('/')}/heartbeats.parque[t]"),
        {s.name: _log_stream(spark, root, s.name) for s in LOGGED_TABLES}, {s.name: s.source for s in LOGGED_TABLES})
    table = VersionedTable(spark, f"{base}/signs_of_life")
    outages.follow_signs(signs, table, f"{base}/signs_of_life_checkpoint", minutes, every).awaitTermination()
    return outages.outages(table.read(), minutes)


# ---------------------------------------------------------------- refresh

def hourly_snapshot_refresh(spark, root, at: dt.datetime = REFRESH_INSTANT):
    """Land a fresh copy of the nine source tables with one extraction instant."""
    return refresh_snapshots(_snapshots(spark, root), f"{warehouse_dir(spark)}/snapshots", at)


def gated_hourly_refresh(spark, root, at: dt.datetime | None = None, wait_timeout_s: float = 0, poll_s: float = 30):
    """The hourly job end to end; returns its report instead of raising on a failed gate.

    Results go to ``reelflow.warehouse.dir`` when set, else to a new folder.  Without ``at`` the run
    instant is the latest extraction instant among the landed tables, i.e. the refresh that landed them.
    """
    sources = _snapshots(spark, root)
    if at is None:
        at = reconcile.snapshot_cutoffs(sources).agg({"cutoff": "max"}).first()[0]
    configured = spark.conf.get("reelflow.warehouse.dir", None)
    return refresh.gated_hourly_refresh(
        spark, sources, lambda: _logged(spark, root)[1], lambda: _tables(spark, root)["heartbeats"],
        configured or scratch_path(spark, "hourly"), at, wait_timeout_s=wait_timeout_s, poll_s=poll_s,
        raise_on_failure=False)


# ---------------------------------------------------------------- reference SQL (DuckDB)

_ORDER_COLUMNS = ("order_id, customer_id, showtime_id, number_of_tickets, total_price, order_time, "
                  "payment_status, created_at")

HOURLY_SNAPSHOT_REFRESH_SQL = "\nUNION ALL\n".join(
    f"SELECT '{s.name}' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows_written, "
    f"TIMESTAMPTZ '{REFRESH_INSTANT.isoformat()}' AS extracted_at FROM {s.name}"
    for s in SNAPSHOT_TABLES)

CHANGE_LOG_BOOTSTRAP_SQL = f"""
SELECT {_ORDER_COLUMNS}, TIMESTAMPTZ '{BOOTSTRAP_INSTANT.isoformat()}' AS _extracted_at,
       'snapshot' AS _op, CAST(-9223372036854775808 AS BIGINT) AS _position
FROM ticket_orders
"""

CHANGE_LOG_STREAM_APPEND_SQL = f"SELECT {_ORDER_COLUMNS}, _extracted_at, _op, _position FROM ticket_orders_log"

VALIDATE_AND_QUARANTINE_SQL = f"""
WITH flagged AS (
  SELECT o.*, list_filter([
    CASE WHEN o.order_id IS NULL THEN 'null_key' END,
    CASE WHEN o.order_id IN (SELECT order_id FROM ticket_orders WHERE order_id IS NOT NULL
                             GROUP BY order_id HAVING COUNT(*) > 1) THEN 'duplicate_key' END,
    CASE WHEN o.number_of_tickets IS NULL THEN 'null_tickets' END,
    CASE WHEN o.total_price IS NULL THEN 'null_price' END,
    CASE WHEN o.payment_status NOT IN ('PAID', 'PENDING', 'CANCELLED') THEN 'bad_status' END,
    CASE WHEN o.customer_id IS NOT NULL AND o.customer_id NOT IN (
      SELECT customer_id FROM customers WHERE customer_id IS NOT NULL) THEN 'unknown_customer' END,
    CASE WHEN o.showtime_id IS NOT NULL AND o.showtime_id NOT IN (
      SELECT showtime_id FROM showtimes WHERE showtime_id IS NOT NULL) THEN 'unknown_showtime' END
  ], lambda x: x IS NOT NULL) AS reasons
  FROM ticket_orders o)
SELECT {_ORDER_COLUMNS}, _extracted_at, reasons FROM flagged WHERE len(reasons) > 0
"""
