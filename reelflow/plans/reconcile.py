"""Reconciling snapshots with change logs, and reading feed progress.

The hourly snapshot and the minutely change log are filled by different
jobs.  These functions compare them fairly: up to the snapshot's cutoff,
and either by plain row counts (insert-only sources), by live keys (sources
with updates and deletes) or row by row.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelflow.operators.changes import ORDER_STATE_COLUMNS, latest_per_key, live_rows
from reelflow.operators.relational import as_of, stack
from reelflow.plans.quality import extract_cutoff
from reelflow.specs import SOURCE_TABLES, SPECS

TS = "_extracted_at"
COMPARED_COLUMNS = ("customer_id", "showtime_id", "number_of_tickets", "total_price",
                    "order_time", "payment_status", "created_at")


def reconcile_live_keys(snapshot: DataFrame, log: DataFrame, table: str = "ticket_orders",
                        key: str = "order_id") -> DataFrame:
    """Snapshot rows against live keys of the log, both up to the snapshot's cutoff.

    A key is live when its latest record (by position) is not a delete, so
    updates and deletes no longer break the comparison.
    """
    cutoff = extract_cutoff(snapshot)
    snap_rows = as_of(snapshot, cutoff).agg(F.count(F.lit(1)).alias("n"))
    live = live_rows(latest_per_key(as_of(log, cutoff), key, [key])).agg(
        F.count(F.lit(1)).alias("n"))
    # Two one-row aggregates are stacked and folded, not joined.
    zero = F.lit(0).cast("bigint")
    both = stack([snap_rows.select(F.col("n").alias("snapshot_rows"), zero.alias("log_rows")),
                  live.select(zero.alias("snapshot_rows"), F.col("n").alias("log_rows"))])
    totals = both.agg(F.sum("snapshot_rows").alias("snapshot_rows"), F.sum("log_rows").alias("log_rows"))
    violations = F.abs(F.col("snapshot_rows") - F.col("log_rows"))
    return totals.select(F.lit(table).alias("table_name"),
                         F.lit("row_count_live_keys").alias("check_name"),
                         F.col("snapshot_rows").cast("bigint").alias("snapshot_rows"),
                         F.col("log_rows").cast("bigint").alias("log_rows"),
                         violations.cast("bigint").alias("violations"),
                         (violations == 0).alias("passed"))


def snapshot_log_row_diff(snapshot: DataFrame, log: DataFrame, key: str = "order_id",
                          compared: Sequence[str] = COMPARED_COLUMNS) -> DataFrame:
    """Keys on which the snapshot and the log state (up to the cutoff) disagree.

    ``diff_kind`` is 'missing_in_log', 'missing_in_snapshot' or
    'value_mismatch'; a value mismatch compares NULL equal to NULL.

    The snapshot is reduced to one row per key holding the smallest and
    largest of its rows (as structs of the compared columns): when they
    differ, the key has two different rows and at least one must differ
    from the single log state; otherwise that one row is compared.  Exact
    repeated rows therefore count once, the reduction is partial on the
    map side (a key repeated many times costs nothing extra), and both
    sides reach the full outer join with one row per key.
    """
    cutoff = extract_cutoff(snapshot)
    row = F.struct(*[F.col(c) for c in compared])
    state = (live_rows(latest_per_key(as_of(log, cutoff), key, [key, *compared]))
             .select(key, row.alias("_state")))
    snap = snapshot.groupBy(key).agg(F.min(row).alias("_lo"), F.max(row).alias("_hi"))
    joined = snap.join(state, key, "full_outer")
    differs = ~F.col("_lo").eqNullSafe(F.col("_hi")) | ~F.col("_lo").eqNullSafe(F.col("_state"))
    kind = (F.when(F.col("_state").isNull(), "missing_in_log")
             .when(F.col("_lo").isNull(), "missing_in_snapshot")
             .when(differs, "value_mismatch"))
    return joined.select(key, kind.alias("diff_kind")).where(F.col("diff_kind").isNotNull())


def late_changes(snapshot: DataFrame, log: DataFrame) -> DataFrame:
    """Change records read after the snapshot's cutoff though committed before what was read by then.

    The horizon is the largest position among records extracted up to the
    cutoff.  A record with a position at or below it but extracted later was
    committed in time for the snapshot yet missing from the log at the
    cutoff: it is why a snapshot-against-log comparison fails and why
    waiting for the next run does not fix it.  Both bounds are single values,
    so the final scan takes them as pushed filters.
    """
    cutoff = extract_cutoff(snapshot)
    if cutoff is None:
        return log.where(F.lit(False)).select(
            "order_id", "_op", "_position", TS, F.lit(0).cast("bigint").alias("seconds_after_cutoff"))
    horizon = as_of(log, cutoff).agg(F.max("_position")).first()[0]
    late = log.where((F.col(TS) > F.lit(cutoff)) & (F.col("_position") <= F.lit(horizon)))
    lateness = (F.unix_micros(F.col(TS)) - F.unix_micros(F.lit(cutoff).cast("timestamp"))) / 1_000_000
    return late.select("order_id", "_op", "_position", TS,
                       F.floor(lateness).cast("bigint").alias("seconds_after_cutoff"))


def _no_instant(like: DataFrame, source: str) -> DataFrame:
    """One row that names a source without an instant, so that an empty source isn't lost."""
    return like.sparkSession.range(1).select(F.lit(source).alias("source"), F.lit(None).cast("timestamp").alias("at"))


def feed_progress(heartbeats: DataFrame, logs: Mapping[str, DataFrame]) -> DataFrame:
    """Latest extraction instant per source, heartbeats included so idle feeds still move.

    ``logs`` maps a source name to the change logs it feeds; such a source has a row even
    when nothing was read from it yet.
    """
    beats = (heartbeats.where(F.col("source").isNotNull())
                       .select("source", F.col(TS).alias("at")))
    parts = [beats] + [log.select(F.lit(source).alias("source"), F.col(TS).alias("at"))
                       for source, log in logs.items()] + [_no_instant(heartbeats, source) for source in logs]
    return stack(parts).groupBy("source").agg(F.max("at").alias("last_extracted_at"))


def logs_by_source(logs: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """The times of reading of all change logs of each source; ``logs`` maps table names to logs."""
    sources = sorted({SPECS[name].source for name in logs})
    return {source: stack(log.select(TS) for name, log in logs.items() if SPECS[name].source == source) for source in sources}


def snapshot_cutoffs(snapshots: Mapping[str, DataFrame],
                     sources: Mapping[str, Sequence[str]] = SOURCE_TABLES) -> DataFrame:
    """Latest snapshot extraction instant per source database."""
    parts = [snapshots[t].select(F.lit(source).alias("source"), F.col(TS).alias("at"))
             for source, tables in sources.items() for t in tables]
    parts += [_no_instant(snapshots[tables[0]], source) for source, tables in sources.items()]
    return stack(parts).groupBy("source").agg(F.max("at").alias("cutoff"))


def feed_readiness(progress: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Per snapshot source: has its feed been read past the snapshot's cutoff?

    Both inputs hold one row per source, so this join is tiny.
    """
    joined = cutoffs.join(progress, "source", "left")
    ready = F.coalesce(F.col("last_extracted_at") > F.col("cutoff"), F.lit(False))
    return joined.select("source", "cutoff", "last_extracted_at", ready.alias("ready"))


# --------------------------------------------------------------------------
# Reference SQL (DuckDB)
# --------------------------------------------------------------------------

_LOG_STATE_SQL = """
  SELECT * FROM (
    SELECT l.*, row_number() OVER (PARTITION BY order_id ORDER BY _position DESC NULLS LAST,
      _op DESC NULLS LAST, customer_id DESC NULLS LAST, showtime_id DESC NULLS LAST,
      number_of_tickets DESC NULLS LAST, total_price DESC NULLS LAST, order_time DESC NULLS LAST,
      payment_status DESC NULLS LAST, created_at DESC NULLS LAST, _extracted_at DESC NULLS LAST) AS rn
    FROM ticket_orders_log l
    WHERE order_id IS NOT NULL {scope}) r
  WHERE rn = 1 AND _op <> 'delete'
"""
_CUT = "(SELECT MAX(_extracted_at) FROM ticket_orders)"

RECONCILE_LIVE_KEYS_SQL = f"""
WITH s AS (SELECT COUNT(*) AS n FROM ticket_orders WHERE {_CUT} IS NULL OR _extracted_at <= {_CUT}),
     l AS (SELECT COUNT(*) AS n FROM ({_LOG_STATE_SQL.format(scope=f"AND ({_CUT} IS NULL OR _extracted_at <= {_CUT})")}) x)
SELECT 'ticket_orders' AS table_name, 'row_count_live_keys' AS check_name,
       CAST(s.n AS BIGINT) AS snapshot_rows, CAST(l.n AS BIGINT) AS log_rows,
       CAST(ABS(s.n - l.n) AS BIGINT) AS violations, s.n = l.n AS passed
FROM s, l
"""

_STATE_COLS = ", ".join(ORDER_STATE_COLUMNS)
APPLY_CHANGES_MERGE_SQL = f"SELECT {_STATE_COLS} FROM ({_LOG_STATE_SQL.format(scope='')}) x"

TABLE_STATE_AS_OF_INSTANT = "2025-07-01 00:00:00+00:00"
TABLE_STATE_AS_OF_SQL = (f"SELECT {_STATE_COLS} FROM ("
                         + _LOG_STATE_SQL.format(
                             scope=f"AND _extracted_at <= TIMESTAMPTZ '{TABLE_STATE_AS_OF_INSTANT}'")
                         + ") x")

_CMP = ", ".join(COMPARED_COLUMNS)
SNAPSHOT_LOG_ROW_DIFF_SQL = f"""
WITH state AS ({_LOG_STATE_SQL.format(scope=f"AND _extracted_at <= {_CUT}")}),
snap AS (SELECT DISTINCT order_id, {_CMP} FROM ticket_orders),
keys AS (SELECT order_id FROM snap UNION SELECT order_id FROM state)
SELECT k.order_id,
  CASE WHEN NOT EXISTS (SELECT 1 FROM state s WHERE s.order_id IS NOT DISTINCT FROM k.order_id) THEN 'missing_in_log'
       WHEN NOT EXISTS (SELECT 1 FROM snap p WHERE p.order_id IS NOT DISTINCT FROM k.order_id) THEN 'missing_in_snapshot'
       ELSE 'value_mismatch' END AS diff_kind
FROM keys k
WHERE NOT EXISTS (SELECT 1 FROM state s WHERE s.order_id IS NOT DISTINCT FROM k.order_id)
   OR NOT EXISTS (SELECT 1 FROM snap p WHERE p.order_id IS NOT DISTINCT FROM k.order_id)
   OR EXISTS (SELECT 1 FROM snap p JOIN state s ON p.order_id = s.order_id
              WHERE p.order_id = k.order_id AND ({" OR ".join(f"p.{c} IS DISTINCT FROM s.{c}" for c in COMPARED_COLUMNS)}))
"""

FEED_PROGRESS_SQL = """
SELECT source, MAX(ts) AS last_extracted_at FROM (
  SELECT source, _extracted_at AS ts FROM heartbeats WHERE source IS NOT NULL
  UNION ALL SELECT 'tickets_src', _extracted_at FROM ticket_orders_log) u
GROUP BY source
"""

FEED_READINESS_SQL = f"""
WITH progress AS ({FEED_PROGRESS_SQL}),
cutoffs AS (
  SELECT 'films_src' AS source, MAX(ts) AS cutoff FROM (
    SELECT _extracted_at AS ts FROM users UNION ALL SELECT _extracted_at FROM films
    UNION ALL SELECT _extracted_at FROM film_category UNION ALL SELECT _extracted_at FROM actors
    UNION ALL SELECT _extracted_at FROM film_actors) a
  UNION ALL
  SELECT 'tickets_src', MAX(ts) FROM (
    SELECT _extracted_at AS ts FROM customers UNION ALL SELECT _extracted_at FROM cinemas
    UNION ALL SELECT _extracted_at FROM showtimes UNION ALL SELECT _extracted_at FROM ticket_orders) b)
SELECT c.source, c.cutoff, p.last_extracted_at,
       COALESCE(p.last_extracted_at > c.cutoff, false) AS ready
FROM cutoffs c LEFT JOIN progress p ON c.source = p.source
"""

LATE_CHANGES_SQL = f"""
WITH h AS (SELECT MAX(_position) AS horizon FROM ticket_orders_log WHERE _extracted_at <= {_CUT})
SELECT order_id, _op, _position, _extracted_at,
       CAST(floor((epoch_us(_extracted_at) - epoch_us({_CUT})) / 1000000) AS BIGINT) AS seconds_after_cutoff
FROM ticket_orders_log, h
WHERE _extracted_at > {_CUT} AND _position <= h.horizon
"""
