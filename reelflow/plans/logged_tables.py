"""Jobs over the change logs of all logged tables, and the upkeep of one log.

Six snapshot tables have a change log.  These functions compare each snapshot
with its log, show by how much late records miss a snapshot, keep a film's past
versions readable, and shrink a log without changing any state rebuilt from it.

Records of a key are ordered by ``_position``, never by the time of reading.
Exact repeated records are one record.  If differing records share a key's last
position, a delete among them decides.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelflow.operators.relational import as_of, bounded_broadcast, stack
from reelflow.plans.quality import extract_cutoff
from reelflow.specs import LOGGED_TABLES, OP_DELETE, SPECS

TS = "_extracted_at"
MICROS_PER_HOUR = 3_600_000_000
FILM_COLUMNS = ("film_id", "title", "release_date", "price", "rating", "user_rating")


def last_states(log: DataFrame, keys: Sequence[str], compared: Sequence[str]) -> DataFrame:
    """The smallest and largest state of each live key at its last position.

    They differ only if differing records share that position.  Both come from one
    grouped aggregation, reduced before the shuffle.
    """
    row = F.struct(*compared).alias("state")
    deleted = F.coalesce(F.col("_op") == OP_DELETE, F.lit(False))
    last = log.groupBy(*keys).agg(
        F.max(F.struct("_position", deleted.alias("deleted"), row)).alias("top"),
        # ~position falls as the position rises, so this minimum is at the last position too.
        F.min(F.struct(F.bitwise_not("_position").alias("p"), (~deleted).alias("kept"), row)).alias("bottom"))
    return last.where(~F.col("top.deleted")).select(
        *keys, F.col("bottom.state").alias("state_low"), F.col("top.state").alias("state_high"))


def _row_diff(name: str, snapshot: DataFrame, log: DataFrame) -> DataFrame:
    keys = SPECS[name].key
    compared = [c for c in SPECS[name].domain_columns if c not in keys]
    row = F.struct(*compared)
    rows = snapshot.groupBy(*keys).agg(F.min(row).alias("low"), F.max(row).alias("high"))
    states = last_states(as_of(log, extract_cutoff(snapshot)), keys, compared)
    # Crosswise: both hold only if all four are equal.
    same = F.col("low").eqNullSafe(F.col("state_high")) & F.col("high").eqNullSafe(F.col("state_low"))
    kind = (F.when(F.col("state_high").isNull(), "missing_in_log")
             .when(F.col("low").isNull(), "missing_in_snapshot")
             .when(~same, "value_mismatch"))
    second = F.col(keys[1]) if len(keys) > 1 else F.lit(None)
    return (rows.join(states, list(keys), "full_outer")
                .select(F.lit(name).alias("table_name"), F.col(keys[0]).alias("key_1"),
                        second.cast("bigint").alias("key_2"), kind.alias("diff_kind"))
                .where(F.col("diff_kind").isNotNull()))


def snapshot_row_diff(snapshots: Mapping[str, DataFrame], logs: Mapping[str, DataFrame]) -> DataFrame:
    """Keys on which a snapshot and the state of its log, up to the snapshot's cutoff, disagree.

    ``logs`` maps table names to change logs.  A key is 'missing_in_log',
    'missing_in_snapshot' or has a 'value_mismatch'; NULL equals NULL.
    """
    return stack(_row_diff(name, snapshots[name], log) for name, log in logs.items())


def _late_changes(name: str, snapshot: DataFrame, log: DataFrame) -> DataFrame:
    cutoff = extract_cutoff(snapshot)
    if cutoff is None:
        late, hours = log.where(F.lit(False)), F.lit(0).cast("bigint")
    else:
        horizon = as_of(log, cutoff).agg(F.max("_position")).first()[0]
        late = log.where((F.col(TS) > F.lit(cutoff)) & (F.col("_position") < F.lit(horizon)))
        passed = cutoff - dt.datetime.fromtimestamp(0, dt.timezone.utc)
        hours = F.expr(f"(unix_micros({TS}) - {passed // dt.timedelta(microseconds=1)}) div {MICROS_PER_HOUR}")
    per_key = (late.distinct().withColumn("delay_hours", hours)
                   .groupBy("delay_hours", "_op", *SPECS[name].key).agg(F.count("*").alias("n")))
    return per_key.groupBy("delay_hours", "_op").agg(
        F.sum("n").alias("changes"), F.count("*").alias("affected_keys")).select(
        F.lit(name).alias("table_name"), "delay_hours", "_op", "changes", "affected_keys")


def late_change_report(snapshots: Mapping[str, DataFrame], logs: Mapping[str, DataFrame]) -> DataFrame:
    """Late changes per table, whole hours of delay and operation.

    A change is late if it was read after the snapshot's cutoff although a later
    commit had been read by then.  Tables with an empty snapshot have no rows.
    """
    return stack(_late_changes(name, snapshots[name], log) for name, log in logs.items())


def film_history(log: DataFrame) -> DataFrame:
    """Every version of every film, with the position at which the next change ended it.

    A deleted film keeps its versions, none of them current.  The log is dealt out by
    film once, which serves both the removal of repeated records and the window.
    """
    later = Window.partitionBy("film_id").orderBy(F.desc("_position")).rangeBetween(Window.unboundedPreceding, -1)
    return (log.repartition("film_id").distinct()
               .withColumn("to_position", F.last("_position").over(later))
               .where(F.col("_op") != OP_DELETE)
               .select(*FILM_COLUMNS, F.col(TS).alias("read_at"), F.col("_position").alias("from_position"),
                       "to_position", F.col("to_position").isNull().alias("is_current")))


def compacted_log(log: DataFrame, until: dt.datetime, key: str = "order_id") -> DataFrame:
    """The log with only the last of each key's records read up to ``until``.

    Later records all stay.  The last record stays also when it is a delete, since an
    older change may still arrive.  States as of ``until`` or later do not change.
    """
    last = F.rank().over(Window.partitionBy(key).orderBy(F.desc("_position")))
    old = log.where(F.col(TS) <= F.lit(until)).withColumn("_rank", last).where("_rank = 1").drop("_rank").distinct()
    return log.where(F.col(TS) > F.lit(until)).unionByName(old)


# Columns of a users record that say who the user is.
PERSONAL_COLUMNS = ("first_name", "last_name", "email", "date_of_birth")


def erased_log(log: DataFrame, key: str = "id", personal: Sequence[str] = PERSONAL_COLUMNS) -> DataFrame:
    """The log with the personal columns cleared in every record of a deleted user.

    Keys, times, operations and positions stay, so the state rebuilt from the log is the same.
    Records that arrive later are cleared by the next run.
    """
    deleted = F.coalesce(F.col("_op") == OP_DELETE, F.lit(False)).alias("deleted")
    gone = (log.groupBy(key).agg(F.max(F.struct("_position", deleted)).alias("last"))
               .where("last.deleted").select(key, F.lit(True).alias("_gone")))
    marked = log.join(bounded_broadcast(gone), key, "left")
    return marked.select(*[F.when(F.col("_gone").isNull(), F.col(c)).alias(c) if c in personal else F.col(c) for c in log.columns])


# --------------------------------------------------------------------------
# Reference SQL (DuckDB)
# --------------------------------------------------------------------------

def _for_each_table(template: str) -> str:
    parts = []
    for table in LOGGED_TABLES:
        others = [c for c in table.domain_columns if c not in table.key]
        parts.append("(" + template.format(
            name=table.name, keys=", ".join(table.key), first=table.key[0],
            second=table.key[1] if len(table.key) > 1 else "CAST(NULL AS BIGINT)", columns=", ".join(others),
            cutoff=f"(SELECT MAX(_extracted_at) FROM {table.name})") + ")")
    return "\nUNION ALL\n".join(parts)


SNAPSHOT_ROW_DIFF_SQL = _for_each_table("""
WITH seen AS (SELECT DISTINCT {keys}, _position, _op, row({columns}) AS state FROM {name}_log
              WHERE {cutoff} IS NULL OR _extracted_at <= {cutoff}),
     last AS (SELECT *, rank() OVER (PARTITION BY {keys} ORDER BY _position DESC) AS age FROM seen),
     logged AS (SELECT {keys}, list(DISTINCT state) AS states FROM last WHERE age = 1
                GROUP BY {keys} HAVING NOT bool_or(_op = 'delete')),
     stored AS (SELECT {keys}, list(DISTINCT row({columns})) AS states FROM {name} GROUP BY {keys})
SELECT '{name}' AS table_name, {first} AS key_1, {second} AS key_2,
       CASE WHEN logged.states IS NULL THEN 'missing_in_log' WHEN stored.states IS NULL THEN 'missing_in_snapshot'
            ELSE 'value_mismatch' END AS diff_kind
FROM stored FULL JOIN logged USING ({keys})
WHERE logged.states IS NULL OR stored.states IS NULL OR len(logged.states) > 1 OR len(stored.states) > 1
   OR logged.states[1] IS DISTINCT FROM stored.states[1]
""")

LATE_CHANGE_REPORT_SQL = _for_each_table("""
SELECT '{name}' AS table_name, CAST((epoch_us(_extracted_at) - epoch_us({cutoff})) // 3600000000 AS BIGINT) AS delay_hours,
       _op, COUNT(*) AS changes, COUNT(DISTINCT row({keys})) AS affected_keys
FROM (SELECT DISTINCT * FROM {name}_log) late
WHERE _extracted_at > {cutoff}
  AND _position < (SELECT MAX(_position) FROM {name}_log WHERE _extracted_at <= {cutoff})
GROUP BY ALL
""")

FILM_HISTORY_SQL = f"""
SELECT {", ".join(FILM_COLUMNS)}, _extracted_at AS read_at, _position AS from_position, to_position,
       to_position IS NULL AS is_current
FROM (SELECT *, (SELECT MIN(n._position) FROM films_log n
                 WHERE n.film_id = v.film_id AND n._position > v._position) AS to_position
      FROM (SELECT DISTINCT * FROM films_log) v) versions
WHERE _op <> 'delete'
"""

COMPACTED_UNTIL = "2025-07-01 00:00:00+00:00"
COMPACTED_LOG_SQL = f"""
SELECT * FROM ticket_orders_log WHERE _extracted_at > TIMESTAMPTZ '{COMPACTED_UNTIL}'
UNION ALL
SELECT DISTINCT old.* FROM ticket_orders_log old
JOIN (SELECT order_id, MAX(_position) AS _position FROM ticket_orders_log
      WHERE _extracted_at <= TIMESTAMPTZ '{COMPACTED_UNTIL}' GROUP BY order_id) newest USING (order_id, _position)
WHERE _extracted_at <= TIMESTAMPTZ '{COMPACTED_UNTIL}'
"""

ERASED_USERS_LOG_SQL = """
WITH ended AS (SELECT id, bool_or(_op = 'delete') AS gone FROM (
                 SELECT *, rank() OVER (PARTITION BY id ORDER BY _position DESC) AS age FROM users_log) l WHERE age = 1 GROUP BY id)
SELECT id, CASE WHEN NOT gone THEN first_name END AS first_name, CASE WHEN NOT gone THEN last_name END AS last_name,
       CASE WHEN NOT gone THEN email END AS email, CASE WHEN NOT gone THEN date_of_birth END AS date_of_birth,
       created_at, _extracted_at, _op, _position
FROM users_log JOIN ended USING (id)
"""
