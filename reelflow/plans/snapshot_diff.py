"""Comparing two full copies of a table by content, reading only the parts that differ.

With each snapshot a small tree of digests is stored: one for every range of keys, and one for every
range of such ranges.  Two snapshots are compared from the top of their trees: equal digests end the
search, so of two copies that differ in a few rows only the key ranges around these are read.  Snapshots
that were read from their source in key ranges have one range per file, which lets Spark skip the other files.

A digest is the exclusive-or of 128-bit hashes of distinct rows, so neither repeated rows nor row order matter.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelflow.operators.relational import stack
from reelflow.specs import SPECS

# Bits of a key that ranges leave out, from the smallest ranges (of 1,024 keys) to the largest.
LEVELS = (10, 18, 26, 34)
# Ranges listed in one read; where more differ, larger ones are read.
MOST_RANGES = 500


def _hashed_rows(snapshot: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Distinct rows as their keys and two hashes; a hash skips NULLs, so it also takes where they are."""
    values = [*columns, *[F.col(c).isNull() for c in columns]]
    return snapshot.select(*keys, F.xxhash64(*values).alias("a"), F.xxhash64(F.lit("second"), *values).alias("b")).distinct()


def digest_tree(snapshot: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """``level, node, a, b, n``: the digest of each key range at each level, and its distinct rows."""
    def digests(rows: DataFrame, n: Column, *by: str) -> DataFrame:
        return rows.groupBy(*by).agg(F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"), n.alias("n"))

    smallest = digests(_hashed_rows(snapshot, keys, columns).withColumn("node", F.shiftright(keys[0], LEVELS[0])), F.count("*"), "node")
    levels = F.array(*[F.struct(F.lit(k).alias("level"), F.shiftright("node", bits - LEVELS[0]).alias("node")) for k, bits in enumerate(LEVELS)])
    return digests(smallest.select("a", "b", "n", F.inline(levels)), F.sum("n"), "level", "node")


def differing_ranges(older: DataFrame, newer: DataFrame) -> list[tuple[int, int]]:
    """First and last keys of ranges that together hold all differences of two trees' snapshots."""
    both = stack([older.withColumn("n", -F.col("n")), newer])
    unequal = both.groupBy("level", "node").agg(F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"), F.sum("n").alias("n")) \
                  .where("a <> 0 OR b <> 0 OR n <> 0")
    nodes, at = None, len(LEVELS)
    while at and (nodes is None or nodes):
        level = unequal.where(F.col("level") == at - 1)
        if nodes is not None:
            level = level.where(F.shiftright("node", LEVELS[at] - LEVELS[at - 1]).isin(nodes))
        found = [row.node for row in level.select("node").limit(MOST_RANGES + 1).collect()]
        if len(found) > MOST_RANGES:
            break
        nodes, at = found, at - 1
    if nodes is None:
        return [(-(1 << 63), (1 << 63) - 1)]
    ranges: list[tuple[int, int]] = []
    for node in sorted(nodes):
        first, last = node << LEVELS[at], ((node + 1) << LEVELS[at]) - 1
        if ranges and ranges[-1][1] + 1 == first:
            ranges[-1] = ranges[-1][0], last
        else:
            ranges.append((first, last))
    return ranges


def changed_keys(older: DataFrame, newer: DataFrame, keys: Sequence[str], columns: Sequence[str],
                 ranges: Sequence[tuple[int, int]]) -> DataFrame:
    """Keys within the ranges whose sets of distinct rows differ: the key columns and ``change``."""
    within = reduce(lambda a, b: a | b, [F.col(keys[0]).between(*r) for r in ranges], F.lit(False))
    rows = stack([_hashed_rows(older.where(within), keys, columns).withColumn("side", F.lit(-1)),
                  _hashed_rows(newer.where(within), keys, columns).withColumn("side", F.lit(1))])
    per_key = rows.groupBy(*keys).agg(F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"), F.sum("side").alias("more"),
                                      F.min("side").alias("first"), F.max("side").alias("last"))
    change = F.when(F.col("first") == 1, "added").when(F.col("last") == -1, "deleted").otherwise("changed")
    return per_key.where("a <> 0 OR b <> 0 OR more <> 0").select(*keys, change.alias("change"))


def snapshot_changes(older: Mapping[str, DataFrame], newer: Mapping[str, DataFrame], older_trees: Mapping[str, DataFrame],
                     newer_trees: Mapping[str, DataFrame]) -> DataFrame:
    """Every added, changed and deleted key between two copies of the given tables.

    NULL equals NULL and text is compared exactly; the time of extraction doesn't count.
    """
    def compare(name: str) -> DataFrame:
        keys = SPECS[name].key
        ranges = differing_ranges(older_trees[name], newer_trees[name])
        second = F.col(keys[1]) if len(keys) > 1 else F.lit(None)
        return changed_keys(older[name], newer[name], keys, SPECS[name].domain_columns, ranges).select(
            F.lit(name).alias("table_name"), F.col(keys[0]).alias("key_1"), second.cast("bigint").alias("key_2"), "change")

    # The searches of the trees are small jobs of their own.
    with ThreadPoolExecutor(max_workers=8) as pool:
        return stack(pool.map(compare, older))


def table_tree(name: str, snapshot: DataFrame) -> DataFrame:
    """The digest tree of a source table's snapshot."""
    return digest_tree(snapshot, SPECS[name].key, SPECS[name].domain_columns)
