"""Data-quality checks on the landed snapshots and the built marts.

Every check returns a small result DataFrame (one row per table and check)
rather than raising, so all checks run before anything is decided; only
``enforce_gate`` raises, once, listing every failure.

Plan shape.  Row rules of one table (nulls, ranges, lengths, key counts) are
fused into a single aggregation, so each table is scanned once per check
family.  Duplicate keys are found with ``groupBy(key)``, whose map-side
partial aggregation copes with one key holding a large share of the rows.
Foreign keys pre-aggregate the child column to distinct values before the
anti join, so a hot child value is one row by the time it meets the parent.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelflow.operators.relational import (BROADCAST_MAX_ROWS, any_null, as_of, keys_with_counts,
                                          out_of_range, stack, unpivot_row)
from reelflow.session import checkpointed
from reelflow.sources.tables import load_table
from reelflow.specs import OP_DELETE, PAYMENT_STATUSES, SNAPSHOT_TABLES, SPECS, TableSpec

TS = "_extracted_at"
PASS_MARK, FAIL_MARK, NA_MARK = "✅", "❌", "N/A"


class QualityGateError(RuntimeError):
    """Raised once when any gate check fails; carries every failed check."""

    def __init__(self, failures: list[tuple[str, str, int | None]]):
        self.failures = failures
        lines = ", ".join(f"{t}.{c}={v}" for t, c, v in failures)
        super().__init__(f"{len(failures)} quality check(s) failed: {lines}")


# --------------------------------------------------------------------------
# Gate: the blocking hourly rules
# --------------------------------------------------------------------------

@dataclass(frozen=True)
class RuleProfile:
    """Row rules of one table: columns that must not be NULL and ranged columns."""
    null_columns: tuple[str, ...] = ()
    ranges: tuple[tuple[str, float, float], ...] = ()


# Rules the hourly gate applies besides the duplicate-key rule every table gets.
GATE_RULES: dict[str, RuleProfile] = {
    "users": RuleProfile(null_columns=("email", "first_name", "last_name")),
    "films": RuleProfile(null_columns=("title", "user_rating"), ranges=(("user_rating", 1, 5),)),
}


def extract_cutoff(snapshot: DataFrame) -> object:
    """Latest extraction instant of a snapshot (None when it is empty), whatever zone this machine is in."""
    micros = snapshot.agg(F.unix_micros(F.max(TS))).first()[0]
    return None if micros is None else dt.datetime.fromtimestamp(0, dt.timezone.utc) + dt.timedelta(microseconds=micros)


def table_profile(df: DataFrame, key: Sequence[str], predicates: Mapping[str, Column]) -> DataFrame:
    """One row of counters for a table, computed in a single aggregation.

    Columns: ``cut`` (latest extraction instant), ``n`` (rows), one column per
    predicate (rows where it holds) and ``dup`` (key values, NULL a value,
    held by more than one row).  Each counter comes twice: ``<name>_all`` over
    every row and ``<name>_ts`` over rows that have an extraction instant,
    which are the rows at or before the table's own cutoff.  The first
    aggregation groups by the key, so a key held by many rows is reduced on
    the map side before any shuffle.
    """
    has_ts = TS in df.columns
    ts_known = F.col(TS).isNotNull() if has_ts else F.lit(True)
    aggs = [F.expr("count(1) AS n_all"),
            F.expr(f"count_if(`{TS}` IS NOT NULL) AS n_ts" if has_ts else "count(1) AS n_ts"),
            F.expr(f"max(`{TS}`) AS cut" if has_ts else "CAST(NULL AS TIMESTAMP) AS cut")]
    counters = ["n_all", "n_ts"]
    for name, pred in predicates.items():
        aggs += [F.count_if(pred).alias(f"{name}_all"), F.count_if(pred & ts_known).alias(f"{name}_ts")]
        counters += [f"{name}_all", f"{name}_ts"]
    per_key = df.groupBy(*key).agg(*aggs)
    return per_key.agg(F.expr("max(cut) AS cut"),
                       *[F.expr(f"coalesce(sum({c}), 0) AS {c}") for c in counters],
                       F.expr("count_if(n_all > 1) AS dup_all"),
                       F.expr("count_if(n_ts > 1) AS dup_ts"))


def _as_of_cutoff(stem: str) -> str:
    """A profile counter restricted to rows up to the table's cutoff (all rows when it has none)."""
    return f"CASE WHEN cut IS NULL THEN {stem}_all ELSE {stem}_ts END"


def _check_rows(profile: DataFrame, table: str, items: Sequence[tuple[str, str]]) -> DataFrame:
    rows = unpivot_row(profile, [f"'{table}' AS table_name"], items, "check_name", "violations")
    return rows.selectExpr("*", "coalesce(violations = 0, false) AS passed")


def _gate_rules(rules: RuleProfile) -> dict[str, Column]:
    preds = {}
    if rules.null_columns:
        preds["null"] = any_null(rules.null_columns)
    for i, (column, lo, hi) in enumerate(rules.ranges):
        preds[f"rng{i}"] = out_of_range(column, lo, hi)
    return preds


def _gate_table(name: str, df: DataFrame, spec: TableSpec, rules: RuleProfile,
                log_rows) -> DataFrame:
    """All gate rules of one table: one scan, one aggregation, one projection."""
    profile = table_profile(df, spec.key, _gate_rules(rules))
    items = []
    if log_rows is not None:
        items.append(("row_count", f"abs(({_as_of_cutoff('n')}) - {int(log_rows)})"))
    if rules.null_columns:
        items.append(("null_check", _as_of_cutoff("null")))
    for i, _ in enumerate(rules.ranges):
        items.append(("domain_check", _as_of_cutoff(f"rng{i}")))
    items.append(("duplicate_check", _as_of_cutoff("dup")))
    return _check_rows(profile, name, items)


def live_keys(log: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keys whose last record is not a delete; of differing records at a key's last position, a delete decides."""
    deleted = F.coalesce(F.col("_op") == OP_DELETE, F.lit(False)).alias("deleted")
    last = log.dropna(subset=list(key)).groupBy(*key).agg(F.max(F.struct("_position", deleted)).alias("last"))
    return last.where(~F.col("last.deleted")).select(*key)


def _log_rows(log: DataFrame, cutoff, spec: TableSpec, mode: str) -> int:
    """Log size up to the cutoff: all records, or keys whose latest record is not a delete."""
    scoped = as_of(log, cutoff)
    if mode == "rows":
        return scoped.count()
    if mode == "live_keys":
        return live_keys(scoped, spec.key).count()
    raise ValueError(f"unknown row count mode {mode!r}")


def quality_gate(snapshots: Mapping[str, DataFrame], logs: Mapping[str, DataFrame],
                 rules: Mapping[str, RuleProfile] = GATE_RULES,
                 row_count_mode: str = "rows") -> DataFrame:
    """Gate rows ``(table_name, check_name, violations, passed)`` for the given snapshots.

    A table with a change log also gets ``row_count``: snapshot rows against
    log rows, both up to the snapshot's cutoff.  With the default
    ``row_count_mode='rows'`` every log record counts, which only holds for
    insert-only sources; ``'live_keys'`` counts keys whose latest record is
    not a delete, so updates and deletes no longer fail the gate.
    """
    def check(name: str) -> DataFrame:
        df, log_rows = snapshots[name], None
        if name in logs:
            log_rows = _log_rows(logs[name], extract_cutoff(df), SPECS[name], row_count_mode)
        return _gate_table(name, df, SPECS[name], rules.get(name, RuleProfile()), log_rows)

    # Counting the logs takes a few small jobs per table, which run side by side.
    with ThreadPoolExecutor(max_workers=8) as pool:
        return stack(pool.map(check, snapshots))


def enforce_gate(results: DataFrame) -> list:
    """Collect the (small) check table and raise once if any check failed."""
    rows = results.collect()
    failures = [(r.table_name, r.check_name, r.violations) for r in rows if not r.passed]
    if failures:
        raise QualityGateError(failures)
    return rows


# Single checks, for use on their own ------------------------------------------

def reconcile_snapshot_log(snapshot: DataFrame, log: DataFrame, table: str) -> DataFrame:
    """Snapshot rows against log rows, both up to the snapshot's cutoff (insert-only sources)."""
    cutoff = extract_cutoff(snapshot)
    snap_rows = as_of(snapshot, cutoff).count()
    log_rows = as_of(log, cutoff).count()
    return snapshot.sparkSession.createDataFrame(
        [(table, "row_count", snap_rows, log_rows, abs(snap_rows - log_rows), snap_rows == log_rows)],
        "table_name string, check_name string, snapshot_rows bigint, log_rows bigint, "
        "violations bigint, passed boolean")


def reconcile_source_target(source: DataFrame | None, target: DataFrame | None, table: str) -> DataFrame:
    """Total row counts of a source and its landed copy; a side that cannot be read fails."""
    spark = (source if source is not None else target).sparkSession
    try:
        src, tgt = source.count(), target.count()
    except Exception:
        src = tgt = None
    ok = src is not None and src == tgt
    return spark.createDataFrame(
        [(table, "row_count", src, tgt, None if src is None else abs(src - tgt), ok)],
        "table_name string, check_name string, source_rows bigint, target_rows bigint, "
        "violations bigint, passed boolean")


def check_required_columns(df: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """Rows (not cells) with a NULL in any of ``columns``."""
    return _check_rows(df.agg(F.count_if(any_null(columns)).alias("v")), table, [("null_check", "v")])


def check_range(df: DataFrame, table: str, column: str, lo, hi) -> DataFrame:
    """Values outside the inclusive range ``[lo, hi]``; NULL passes."""
    return _check_rows(df.agg(F.count_if(out_of_range(column, lo, hi)).alias("v")), table,
                       [("domain_check", "v")])


def check_duplicate_key(df: DataFrame, table: str, key: Sequence[str]) -> DataFrame:
    """Key values (one or several columns, NULL a value) held by more than one row."""
    return _check_rows(table_profile(df, key, {}), table, [("duplicate_check", "dup_all")])


# --------------------------------------------------------------------------
# Scorecard: pass / fail / not-applicable per table and check
# --------------------------------------------------------------------------

SCORECARD_CHECKS = ("row_count_check", "null_check", "domain_check", "duplicate_check")
SCORECARD_TABLES = ("users", "films", "film_category", "actors", "film_actors")
SCORECARD_NULLS: dict[str, tuple[str, ...]] = {
    "users": ("email", "first_name", "last_name"),
    "films": ("title", "user_rating"),
    "film_category": ("category_name",),
    "actors": ("actor_name",),
}
SCORECARD_RANGES: dict[str, tuple[str, float, float]] = {"films": ("user_rating", 1, 5)}
_LONG_SCHEMA = "table_name string, check_name string, violations bigint"


def _failed_cells(spark: SparkSession, table: str, checks: Sequence[str]) -> DataFrame:
    """Failed cells for checks that cannot run (missing table or column)."""
    return spark.createDataFrame([(table, c, None) for c in checks], _LONG_SCHEMA)


def _has(df: DataFrame | None, columns: Sequence[str]) -> bool:
    return df is not None and all(c in df.columns for c in columns)


def scorecard_checks(spark: SparkSession, sources: Mapping[str, DataFrame | None],
                     targets: Mapping[str, DataFrame | None],
                     tables: Sequence[str] = SCORECARD_TABLES) -> DataFrame:
    """Long form of the scorecard: ``(table_name, check_name, violations)``.

    The target's rules come from one profile per table.  Row counts are
    compared without a join: the source contributes +n, the target -n, and
    the check fails unless they cancel.
    """
    parts = []
    for table in tables:
        src, tgt = sources.get(table), targets.get(table)
        key = SPECS[table].key
        preds, items, failed = {}, [], []
        if table in SCORECARD_NULLS:
            if _has(tgt, SCORECARD_NULLS[table]):
                preds["null"] = any_null(SCORECARD_NULLS[table])
                items.append(("null_check", "null_all"))
            else:
                failed.append("null_check")
        if table in SCORECARD_RANGES:
            column, lo, hi = SCORECARD_RANGES[table]
            if _has(tgt, [column]):
                preds["rng"] = out_of_range(column, lo, hi)
                items.append(("domain_check", "rng_all"))
            else:
                failed.append("domain_check")
        if _has(tgt, key):
            items.append(("duplicate_check", "dup_all"))
            if src is not None:
                items.append(("row_count_check", "-n_all"))
                parts.append(src.agg(F.count(F.lit(1)).alias("violations")).select(
                    F.lit(table).alias("table_name"), F.lit("row_count_check").alias("check_name"),
                    "violations"))
            else:
                failed.append("row_count_check")
            profile = table_profile(tgt, key, preds)
            parts.append(unpivot_row(profile, [f"'{table}' AS table_name"], items,
                                     "check_name", "violations"))
        else:
            failed += ["duplicate_check", "row_count_check"] + [c for c, _ in items]
        if failed:
            parts.append(_failed_cells(spark, table, failed))
    long = stack(parts)
    # Row-count parts are summed (+source, -target); every other check has one row.
    return long.groupBy("table_name", "check_name").agg(
        F.when(F.count_if(F.col("violations").isNull()) > 0, F.lit(None).cast("bigint"))
         .otherwise(F.abs(F.sum("violations"))).alias("violations"))


def quality_scorecard(spark: SparkSession, sources: Mapping[str, DataFrame | None],
                      targets: Mapping[str, DataFrame | None],
                      tables: Sequence[str] = SCORECARD_TABLES) -> DataFrame:
    """One row per table with a pass, fail or N/A mark per check."""
    long = scorecard_checks(spark, sources, targets, tables)
    marked = long.select("table_name", "check_name",
                         F.when(F.col("violations") == 0, PASS_MARK).otherwise(FAIL_MARK).alias("mark"))
    wide = marked.groupBy("table_name").pivot("check_name", list(SCORECARD_CHECKS)).agg(F.first("mark"))
    return wide.fillna(NA_MARK, subset=list(SCORECARD_CHECKS)).select("table_name", *SCORECARD_CHECKS)


def quality_summary(scorecard: DataFrame) -> DataFrame:
    """Per check: tables passed and tables failed; N/A counts as neither."""
    long = scorecard.unpivot("table_name", list(SCORECARD_CHECKS), "check_name", "mark")
    return long.groupBy("check_name").agg(
        F.count_if(F.col("mark") == PASS_MARK).cast("bigint").alias("passed_tables"),
        F.count_if(F.col("mark") == FAIL_MARK).cast("bigint").alias("failed_tables"))


# --------------------------------------------------------------------------
# Source constraints the loader does not enforce
# --------------------------------------------------------------------------

def check_accepted_values(df: DataFrame, table: str = "ticket_orders",
                          column: str = "payment_status",
                          values: Sequence[str] = PAYMENT_STATUSES) -> DataFrame:
    """Rows whose value is not exactly one of ``values``; NULL passes."""
    bad = F.coalesce(~F.col(column).isin(*values), F.lit(False))
    return df.agg(F.count_if(bad).alias("v")).select(
        F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
        F.lit("accepted_values").alias("check_name"),
        F.col("v").cast("bigint").alias("violations"), (F.col("v") == 0).alias("passed"))


def check_declared_constraints(tables: Mapping[str, DataFrame],
                               specs: Sequence[TableSpec] = SNAPSHOT_TABLES) -> DataFrame:
    """Primary keys and declared NOT NULL columns, one pass per table.

    A key violation is a distinct non-NULL key value held by more than one
    row, or a row with NULL in a key column.
    """
    parts = []
    for spec in specs:
        per_key = tables[spec.name].groupBy(*spec.key).agg(
            F.expr("count(1) AS _rows"),
            *[F.expr(f"count_if(`{c}` IS NULL) AS nn_{c}") for c in spec.not_null])
        key_null = " OR ".join(f"`{c}` IS NULL" for c in spec.key)
        totals = per_key.agg(
            F.expr(f"coalesce(sum(CASE WHEN {key_null} THEN _rows WHEN _rows > 1 THEN 1 ELSE 0 END), 0)"
                   " AS pk"),
            *[F.expr(f"coalesce(sum(nn_{c}), 0) AS nn_{c}") for c in spec.not_null])
        items = [("primary_key", "pk")] + [(f"not_null:{c}", f"nn_{c}") for c in spec.not_null]
        parts.append(_check_rows(totals, spec.name, items))
    return stack(parts)


def check_foreign_keys(tables: Mapping[str, DataFrame],
                       specs: Sequence[TableSpec] = SNAPSHOT_TABLES) -> DataFrame:
    """Child rows whose non-NULL reference matches no parent row, per declared reference."""
    parts = []
    for spec in specs:
        for column, parent, parent_column in spec.references:
            child_values = keys_with_counts(tables[spec.name], column)
            parent_values = (tables[parent].where(F.col(parent_column).isNotNull())
                             .select(F.col(parent_column).alias(column)))
            orphans = child_values.join(parent_values, column, "left_anti")
            v = F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint")
            parts.append(orphans.agg(v.alias("violations")).select(
                F.lit(spec.name).alias("child_table"), F.lit(column).alias("child_column"),
                F.lit(parent).alias("parent_table"), F.lit(parent_column).alias("parent_column"),
                "violations", (F.col("violations") == 0).alias("passed")))
    return stack(parts)


def check_type_bounds(tables: Mapping[str, DataFrame],
                      specs: Sequence[TableSpec] = SNAPSHOT_TABLES) -> DataFrame:
    """Text values longer (in code points) than the declared maximum length; one pass per table."""
    parts = []
    for spec in specs:
        if not spec.max_length:
            continue
        totals = tables[spec.name].agg(*[
            F.expr(f"count_if(char_length(`{c}`) > {n}) AS `{c}`") for c, n in spec.max_length])
        triples = ", ".join(f"'{c}', CAST({n} AS INT), CAST(`{c}` AS BIGINT)" for c, n in spec.max_length)
        rows = totals.selectExpr(
            f"'{spec.name}' AS table_name",
            f"stack({len(spec.max_length)}, {triples}) AS (column_name, max_length, violations)")
        parts.append(rows.selectExpr("*", "violations = 0 AS passed"))
    return stack(parts)


def check_decimal_bounds(spark: SparkSession, paths: Mapping[str, str],
                         specs: Sequence[TableSpec] = SNAPSHOT_TABLES) -> DataFrame:
    """Stored numbers that do not fit their declared decimal type, per column.

    Reads the stored columns as they are (not cast to the declared types), so
    a value too large for, say, ``decimal(7,2)`` is counted here instead of
    failing the job that loads the table.  One pass per table.
    """
    parts = []
    for spec in specs:
        decimals = [(c, t) for c, t in spec.columns if t.startswith("decimal")]
        if not decimals:
            continue
        stored = spark.read.parquet(paths[spec.name])
        totals = stored.agg(*[
            F.count_if(F.col(c).isNotNull() & F.col(c).try_cast(t).isNull()).alias(c)
            for c, t in decimals])
        items = [(c, c) for c, _ in decimals]
        rows = unpivot_row(totals, [f"'{spec.name}' AS table_name"], items, "column_name", "violations")
        declared = F.create_map(*[x for c, t in decimals for x in (F.lit(c), F.lit(t))])
        parts.append(rows.select("table_name", "column_name",
                                 declared[F.col("column_name")].alias("declared_type"),
                                 "violations", (F.col("violations") == 0).alias("passed")))
    return stack(parts)


# --------------------------------------------------------------------------
# Declared tests on the built marts
# --------------------------------------------------------------------------

# (model, column, test) in declaration order; two columns name nothing the
# film_ratings mart produces and are reported as failed.
DECLARED_MODEL_TESTS: tuple[tuple[str, str, str], ...] = (
    ("films", "film_id", "unique"), ("films", "film_id", "not_null"),
    ("films", "title", "not_null"), ("films", "release_date", "not_null"),
    ("films", "price", "not_null"), ("films", "rating", "not_null"),
    ("films", "user_rating", "not_null"),
    ("actors", "actor_id", "unique"), ("actors", "actor_id", "not_null"),
    ("film_actors", "film_id", "not_null"), ("film_actors", "actor_id", "not_null"),
    ("film_ratings", "film_id", "unique"), ("film_ratings", "film_id", "not_null"),
    ("film_ratings", "title", "not_null"), ("film_ratings", "release_date", "not_null"),
    ("film_ratings", "price", "not_null"), ("film_ratings", "user_rating", "not_null"),
    ("film_ratings", "actor_count", "not_null"), ("film_ratings", "avg_actor_rating", "not_null"),
)

MODEL_TEST_SCHEMA = "model string, column_name string, test_name string, failures bigint, passed boolean"


def declared_model_tests(spark: SparkSession, models: Mapping[str, DataFrame],
                         tests: Sequence[tuple[str, str, str]] = DECLARED_MODEL_TESTS) -> DataFrame:
    """Run unique / not_null tests; one aggregation per model covers all of them.

    ``unique`` ignores NULLs: it counts distinct non-NULL values held by more
    than one row.  A column the model lacks fails with NULL failures.  Each
    further unique column of a model takes an aggregation of its own.
    """
    parts = []
    by_model: dict[str, list[tuple[str, str]]] = {}
    for model, column, test in tests:
        by_model.setdefault(model, []).append((column, test))
    for model, items in by_model.items():
        df = models.get(model)
        present = [(c, t) for c, t in items if df is not None and c in df.columns]
        missing = [(c, t) for c, t in items if (c, t) not in present]
        if missing:
            parts.append(spark.createDataFrame(
                [(model, c, t, None, False) for c, t in missing], MODEL_TEST_SCHEMA))
        not_null = [c for c, t in present if t == "not_null"]
        unique = [c for c, t in present if t == "unique"]
        if present:
            parts.append(_model_test_rows(model, df, unique[0] if unique else None, not_null))
        parts += [_model_test_rows(model, df, c, []) for c in unique[1:]]
    return stack(parts)


def _model_test_rows(model: str, df: DataFrame, unique: str | None, not_null: Sequence[str]) -> DataFrame:
    """Test rows of one model, from the groups of its unique column or one group per missing one."""
    value = F.col(unique) if unique else F.lit(None).cast("string")
    groups = df.groupBy(value.alias("_value")).agg(
        F.count("*").alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in not_null])
    totals = groups.agg(F.count_if(F.col("_value").isNotNull() & (F.col("_rows") > 1)).alias("repeated"),
                        *[F.coalesce(F.sum(f"null_{c}"), F.lit(0)).alias(f"null_{c}") for c in not_null])
    items = [(c, "not_null", f"null_{c}") for c in not_null] + ([(unique, "unique", "repeated")] if unique else [])
    tests = ", ".join(f"'{c}', '{test}', `{counter}`" for c, test, counter in items)
    return totals.selectExpr(f"'{model}' AS model", f"stack({len(items)}, {tests}) AS (column_name, test_name, failures)") \
        .selectExpr("*", "failures = 0 AS passed")


# --------------------------------------------------------------------------
# Landed schemas and quarantine
# --------------------------------------------------------------------------

LANDED_SCHEMA_REPORT = ("table_name string, column_name string, declared_type string, "
                        "found boolean, type_ok boolean")


def landed_schema_report(stored: Mapping[str, T.StructType | None],
                         specs: Sequence[TableSpec]) -> list[tuple]:
    """Compare stored schemas with the declared ones (metadata only, no data read)."""
    rows = []
    for spec in specs:
        schema = stored.get(spec.name)
        fields = {f.name: f.dataType for f in schema.fields} if schema is not None else {}
        for column, declared in spec.columns:
            found = column in fields
            ok = found and fields[column].simpleString() == spec.schema[column].dataType.simpleString()
            rows.append((spec.name, column, declared, found, ok))
    return rows


def validate_landed_schemas(spark: SparkSession, paths: Mapping[str, str],
                            specs: Sequence[TableSpec]) -> DataFrame:
    """One row per declared column: is it stored, and with the declared type?

    Only file footers are read.  A table that cannot be read reports every
    column as not found.
    """
    def footer(spec: TableSpec) -> T.StructType | None:
        try:
            return spark.read.parquet(paths[spec.name]).schema
        except Exception:
            return None

    # Listings and footer reads of the tables run side by side.
    with ThreadPoolExecutor(max_workers=max(1, min(len(specs), 8))) as pool:
        stored = dict(zip((s.name for s in specs), pool.map(footer, specs)))
    return spark.createDataFrame(landed_schema_report(stored, specs), LANDED_SCHEMA_REPORT)


def require_declared_columns(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """Read a landed table with its declared columns, failing when one is absent."""
    return load_table(spark, path, spec)


# Quarantine rules for ticket orders, in reporting order.
QUARANTINE_RULES = ("null_key", "duplicate_key", "null_tickets", "null_price", "bad_status",
                    "unknown_customer", "unknown_showtime")


def _flag(column: str) -> Column:
    return F.coalesce(F.col(column), F.lit(False))


def flag_order_rules(orders: DataFrame, customers: DataFrame, showtimes: DataFrame) -> DataFrame:
    """Ticket orders with ``reasons``: the quarantine rules each row breaks, in rule order.

    Orders are joined only to the sets of *violating* values (repeated order
    ids, unknown customer ids, unknown showtime ids), each built from the
    distinct values of the orders column.  The three sets are materialised
    together and counted once; they are normally tiny and then broadcast, so
    the orders are not shuffled at all and a hot key such as the walk-in
    customer never lands in a single task.  Sets over the row bound fall
    back to shuffle joins.
    """
    columns = orders.columns
    repeated = keys_with_counts(orders, "order_id").where(F.col("_rows") > 1)
    unknown_customers = keys_with_counts(orders, "customer_id").join(
        customers.where(F.col("customer_id").isNotNull()).select("customer_id"), "customer_id", "left_anti")
    unknown_showtimes = keys_with_counts(orders, "showtime_id").join(
        showtimes.where(F.col("showtime_id").isNotNull()).select("showtime_id"), "showtime_id", "left_anti")
    violations = checkpointed(stack([
        repeated.select(F.lit("_dup").alias("rule"), F.col("order_id").alias("value")),
        unknown_customers.select(F.lit("_cust").alias("rule"), F.col("customer_id").alias("value")),
        unknown_showtimes.select(F.lit("_show").alias("rule"), F.col("showtime_id").alias("value"))]),
        "order_violations")
    small = violations.count() <= BROADCAST_MAX_ROWS
    flagged = orders
    for column, rule in (("order_id", "_dup"), ("customer_id", "_cust"), ("showtime_id", "_show")):
        keys = violations.where(F.col("rule") == rule).select(F.col("value").alias(column),
                                                                F.lit(True).alias(rule))
        flagged = flagged.join(F.broadcast(keys) if small else keys, column, "left")
    checks = {
        "null_key": F.col("order_id").isNull(),
        "duplicate_key": _flag("_dup"),
        "null_tickets": F.col("number_of_tickets").isNull(),
        "null_price": F.col("total_price").isNull(),
        "bad_status": F.col("payment_status").isNotNull() & ~F.col("payment_status").isin(*PAYMENT_STATUSES),
        "unknown_customer": _flag("_cust"),
        "unknown_showtime": _flag("_show"),
    }
    reasons = F.array_compact(F.array(*[F.when(checks[r], F.lit(r)) for r in QUARANTINE_RULES]))
    return flagged.select(*columns, reasons.alias("reasons"))


def validate_and_quarantine(orders: DataFrame, customers: DataFrame, showtimes: DataFrame,
                            target: str) -> tuple[DataFrame, DataFrame]:
    """Write clean and quarantined orders in one job; return (clean, quarantined) read back.

    Both sides come from one write partitioned by a quarantine flag, so every
    input row lands in exactly one of them even if tasks are retried.
    """
    flagged = flag_order_rules(orders, customers, showtimes)
    status = F.when(F.size("reasons") > 0, F.lit("quarantined")).otherwise(F.lit("clean"))
    (flagged.withColumn("status", status)
            .write.mode("errorifexists").partitionBy("status").parquet(target))
    spark = orders.sparkSession
    clean = spark.read.parquet(f"{target}/status=clean") if _has_rows(spark, target, "clean") \
        else flagged.limit(0)
    quarantined = spark.read.parquet(f"{target}/status=quarantined") \
        if _has_rows(spark, target, "quarantined") else flagged.limit(0)
    return clean.select(*orders.columns), quarantined.select(*orders.columns, "reasons")


def _has_rows(spark: SparkSession, target: str, status: str) -> bool:
    """Whether the partitioned write produced a folder for ``status``."""
    try:
        spark.read.parquet(f"{target}/status={status}").schema
        return True
    except Exception:
        return False


# --------------------------------------------------------------------------
# Reference SQL (DuckDB)
# --------------------------------------------------------------------------

CHECK_ACCEPTED_VALUES_SQL = """
SELECT 'ticket_orders' AS table_name, 'payment_status' AS column_name,
       'accepted_values' AS check_name,
       CAST(COUNT(*) FILTER (WHERE payment_status NOT IN ('PAID', 'PENDING', 'CANCELLED')) AS BIGINT) AS violations,
       COUNT(*) FILTER (WHERE payment_status NOT IN ('PAID', 'PENDING', 'CANCELLED')) = 0 AS passed
FROM ticket_orders
"""


def _pk_sql(spec: TableSpec) -> str:
    key = ", ".join(spec.key)
    nulls = " OR ".join(f"{c} IS NULL" for c in spec.key)
    return f"""SELECT '{spec.name}' AS table_name, 'primary_key' AS check_name,
  CAST(COALESCE(SUM(CASE WHEN {nulls} THEN n WHEN n > 1 THEN 1 ELSE 0 END), 0) AS BIGINT) AS violations
  FROM (SELECT {key}, COUNT(*) AS n FROM {spec.name} GROUP BY {key}) g"""


def _not_null_sql(spec: TableSpec, column: str) -> str:
    return f"""SELECT '{spec.name}', 'not_null:{column}',
  CAST(COUNT(*) FILTER (WHERE {column} IS NULL) AS BIGINT) FROM {spec.name}"""


CHECK_DECLARED_CONSTRAINTS_SQL = "SELECT *, violations = 0 AS passed FROM (\n" + "\nUNION ALL\n".join(
    [_pk_sql(s) for s in SNAPSHOT_TABLES]
    + [_not_null_sql(s, c) for s in SNAPSHOT_TABLES for c in s.not_null]) + "\n) t"

CHECK_FOREIGN_KEYS_SQL = "SELECT *, violations = 0 AS passed FROM (\n" + "\nUNION ALL\n".join(
    f"""SELECT '{s.name}' AS child_table, '{c}' AS child_column, '{p}' AS parent_table,
  '{pc}' AS parent_column, CAST(COUNT(*) AS BIGINT) AS violations
  FROM {s.name} ch WHERE ch.{c} IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM {p} pa WHERE pa.{pc} = ch.{c})"""
    for s in SNAPSHOT_TABLES for c, p, pc in s.references) + "\n) t"

CHECK_TYPE_BOUNDS_SQL = "SELECT *, violations = 0 AS passed FROM (\n" + "\nUNION ALL\n".join(
    f"""SELECT '{s.name}' AS table_name, '{c}' AS column_name, CAST({n} AS INTEGER) AS max_length,
  CAST(COUNT(*) FILTER (WHERE length({c}) > {n}) AS BIGINT) AS violations FROM {s.name}"""
    for s in SNAPSHOT_TABLES for c, n in s.max_length) + "\n) t"


CHECK_DECIMAL_BOUNDS_SQL = "SELECT *, violations = 0 AS passed FROM (\n" + "\nUNION ALL\n".join(
    f"""SELECT '{s.name}' AS table_name, '{c}' AS column_name, '{t}' AS declared_type,
  CAST(COUNT(*) FILTER (WHERE {c} IS NOT NULL AND TRY_CAST({c} AS {t.upper()}) IS NULL) AS BIGINT) AS violations
  FROM {s.name}"""
    for s in SNAPSHOT_TABLES for c, t in s.columns if t.startswith("decimal")) + "\n) t"


def _gate_sql_table(spec: TableSpec, rules: RuleProfile, with_log: bool) -> list[str]:
    cut = f"(SELECT MAX({TS}) FROM {spec.name})"
    scope = f"({cut} IS NULL OR {TS} <= {cut})"
    parts = []
    if with_log:
        parts.append(f"""SELECT '{spec.name}', 'row_count', CAST(ABS(
  (SELECT COUNT(*) FROM {spec.name} WHERE {scope})
  - (SELECT COUNT(*) FROM {spec.name}_log WHERE ({cut} IS NULL OR {TS} <= {cut}))) AS BIGINT)""")
    if rules.null_columns:
        pred = " OR ".join(f"{c} IS NULL" for c in rules.null_columns)
        parts.append(f"""SELECT '{spec.name}', 'null_check', CAST(COUNT(*) AS BIGINT)
  FROM {spec.name} WHERE {scope} AND ({pred})""")
    for column, lo, hi in rules.ranges:
        parts.append(f"""SELECT '{spec.name}', 'domain_check', CAST(COUNT(*) AS BIGINT)
  FROM {spec.name} WHERE {scope} AND ({column} < {lo} OR {column} > {hi})""")
    key = ", ".join(spec.key)
    parts.append(f"""SELECT '{spec.name}', 'duplicate_check', CAST(COUNT(*) AS BIGINT) FROM (
  SELECT {key} FROM {spec.name} WHERE {scope} GROUP BY {key} HAVING COUNT(*) > 1) d""")
    return parts


QUALITY_GATE_SQL = ("SELECT t.*, violations = 0 AS passed FROM (\n"
                    + "\nUNION ALL\n".join(
                        p for s in SNAPSHOT_TABLES
                        for p in _gate_sql_table(s, GATE_RULES.get(s.name, RuleProfile()),
                                                 s.name == "ticket_orders"))
                    + "\n) t(table_name, check_name, violations)")


def _mark(broken: str, table: str) -> str:
    """SQL for a scorecard cell: whether any row is broken; N/A where no rule applies."""
    return f"CASE WHEN EXISTS (SELECT 1 FROM {table} WHERE {broken}) THEN '❌' ELSE '✅' END" if broken else "'N/A'"


QUALITY_SCORECARD_SQL = "\nUNION ALL\n".join(f"""
SELECT '{table}' AS table_name,
       CASE WHEN (SELECT COUNT(*) FROM {table}) = (SELECT COUNT(*) FROM (
              SELECT {keys} FROM (SELECT *, rank() OVER (PARTITION BY {keys} ORDER BY _position DESC) AS age FROM {table}_log) l
              WHERE age = 1 GROUP BY {keys} HAVING NOT bool_or(_op = 'delete'))) THEN '✅' ELSE '❌' END AS row_count_check,
       {_mark(" OR ".join(f"{c} IS NULL" for c in SCORECARD_NULLS.get(table, ())), table)} AS null_check,
       {_mark("user_rating < 1 OR user_rating > 5" if table == "films" else "", table)} AS domain_check,
       CASE WHEN EXISTS (SELECT 1 FROM {table} GROUP BY {keys} HAVING COUNT(*) > 1) THEN '❌' ELSE '✅' END AS duplicate_check
""" for table, keys in ((t, ", ".join(SPECS[t].key)) for t in SCORECARD_TABLES))

QUALITY_SUMMARY_SQL = f"""
WITH card AS ({QUALITY_SCORECARD_SQL})
SELECT check_name, COUNT(*) FILTER (mark = '✅') AS passed_tables, COUNT(*) FILTER (mark = '❌') AS failed_tables
FROM (UNPIVOT card ON row_count_check, null_check, domain_check, duplicate_check INTO NAME check_name VALUE mark) GROUP BY check_name
"""
