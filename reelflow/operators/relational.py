"""Small relational building blocks shared by the marts and the checks."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def any_null(columns: Iterable[str]) -> Column:
    """True when any listed column is NULL."""
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in columns])


def out_of_range(column: str, lo, hi) -> Column:
    """True for values below ``lo`` or above ``hi``; bounds and NULL are not out of range."""
    c = F.col(column)
    return F.coalesce((c < F.lit(lo)) | (c > F.lit(hi)), F.lit(False))


def as_of(df: DataFrame, cutoff, column: str = "_extracted_at") -> DataFrame:
    """Rows extracted at or before ``cutoff`` (inclusive); every row when it is None.

    ``cutoff`` is a Python value, so the comparison reaches the Parquet scan
    as a pushed filter.
    """
    if cutoff is None:
        return df
    return df.where(F.col(column) <= F.lit(cutoff))


def multiplicity(df: DataFrame, keys: Sequence[str], name: str = "_rows",
                 join_key: str | None = None) -> DataFrame:
    """One row per distinct key tuple (NULL a value) with the number of rows carrying it.

    Joining an aggregate to this instead of to the raw rows keeps repeated
    dimension rows counting again, as a row-level join would, without
    multiplying the fact side.  With ``join_key`` (one of ``keys``) the rows
    are hash-partitioned on it first: grouping by all keys is then satisfied
    without a second exchange, and the result arrives partitioned for the
    join on ``join_key``.  Meant for dimension tables, whose ids are nearly
    unique, so there is little to pre-aggregate before that single shuffle.
    """
    if join_key is not None:
        df = df.repartition(join_key)
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows under a total order (planned as a distributed top-k)."""
    return df.orderBy(*order).limit(k)


def stack(frames: Iterable[DataFrame]) -> DataFrame:
    """Stack frames with the same columns by name."""
    return reduce(lambda a, b: a.unionByName(b), list(frames))


def keys_with_counts(df: DataFrame, column: str) -> DataFrame:
    """Distinct non-NULL values of ``column`` with how many rows carry each.

    Used before anti and semi joins: a value held by a third of all rows
    becomes one row after map-side partial aggregation, so the join that
    follows is not skewed.
    """
    return (df.where(F.col(column).isNotNull())
              .groupBy(column).agg(F.count(F.lit(1)).alias("_rows")))


def unpivot_row(df: DataFrame, keep: Sequence[str], items: Sequence[tuple[str, str]],
                label: str, value: str, value_type: str = "bigint") -> DataFrame:
    """Turn named values of each row into (label, value) rows, in one projection.

    ``keep`` and the item values are SQL expressions; ``keep`` is repeated on
    every output row.  Used to report a one-row aggregate (many counters of
    one table) as check rows without re-reading the aggregate once per check.
    """
    pairs = ", ".join(f"'{name}', CAST({expr} AS {value_type})" for name, expr in items)
    return df.selectExpr(*keep, f"stack({len(items)}, {pairs}) AS ({label}, {value})")


# Largest side, in rows, that is broadcast after being measured: a key set of
# this size is a few tens of megabytes per executor.
BROADCAST_MAX_ROWS = 2_000_000


def bounded_broadcast(small: DataFrame, max_rows: int = BROADCAST_MAX_ROWS,
                      materialise: bool = True) -> DataFrame:
    """Materialise a side expected to be small and broadcast it only if it really is.

    The side is written to the shared folder (computed once, lineage cut)
    and counted; above ``max_rows`` it is returned unmarked, so the join
    falls back to a shuffle join with adaptive skew handling instead of a
    broadcast that could exhaust executor memory.  Pass
    ``materialise=False`` for a side that is already a stored table.
    """
    from reelflow.session import checkpointed
    side = checkpointed(small) if materialise else small
    return F.broadcast(side) if side.count() <= max_rows else side


def join_spread(many: DataFrame, one: DataFrame, keys: Sequence[str], rows: str, spread_by: str) -> DataFrame:
    """Inner join of many rows with the one row of their key, splitting very common keys over several tasks.

    ``one`` is a stored table with one row per key, whose column ``rows`` tells how many rows of
    ``many`` have it.  A key with over an equal part of all rows is common: its one row is copied, and
    its many rows choose a copy by ``spread_by``, a column that differs between them.  At most as many
    keys as there are shuffle partitions can be common, so their list is small enough to broadcast.
    """
    parts = int(one.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    total = one.agg(F.sum(rows)).first()[0] or 1
    copies = F.ceil(F.col(rows) * F.lit(parts) / F.lit(total)).cast("int").alias("_copies")
    common = one.where(F.col(rows) * F.lit(parts) > F.lit(total)).select(*keys, copies)
    copied = one.select("*", F.explode(F.sequence(F.lit(1), copies)).alias("_copy"))
    chosen = F.pmod(F.xxhash64(spread_by), F.coalesce("_copies", F.lit(1))) + F.lit(1)
    dealt = many.join(F.broadcast(common), list(keys), "left").withColumn("_copy", chosen.cast("int")).drop("_copies")
    return dealt.join(copied, [*keys, "_copy"]).drop("_copy")
