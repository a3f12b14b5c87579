"""Near-duplicate documents by SimHash fingerprints.

A bit of a document's 64-bit fingerprint is set when it is set in over half of
the hashes of its word shingles.  Documents are linked when their fingerprints
differ in few bits, and a component holds all documents that links reach.

Comparing all pairs is avoided in two steps:

1. A fingerprint is mapped to the number of set bits in each of 32 segments of
   2 bits.  The Manhattan distance of two such points is at most the number of
   differing bits, so only fingerprints with another one within that distance
   on the grid can have links.  Points at distance 2 have a grid cell within
   one step of both, which makes this range join an aggregation over cells.
2. What is left is verified exactly: fingerprints differ in at most 2 bits if
   and only if some 64-bit value is within one bit of both.  Every fingerprint
   is linked to the smallest one that shares such a value with it.

Neither step forms pairs within a group, so a large group of near copies costs
no more than as many single documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelflow.llm.components import connected_components
from reelflow.llm.storage import giving_back_memory, keyed_text, parallel_tasks, without_ids
from reelflow.session import checkpointed

SHINGLE_WORDS = 3
_SEED = 42
# Hashes whose bits are counted at once.
_COUNTED = 1 << 14


def fingerprint(text: str, shingle: int = SHINGLE_WORDS) -> int:
    """The text's fingerprint as an unsigned number; 0 without words.

    Words are what white space of ``[\\x20\\x09-\\x0D]`` separates, with A-Z in lower case.  A text
    with fewer words than a shingle is one shingle.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    count = max(1, len(words) - shingle + 1)
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], _SEED) for a, b in
                          zip(starts[:count].tolist(), ends[-count:].tolist())), np.uint64, count)
    ones = np.zeros(64, np.int64)
    for at in range(0, count, _COUNTED):
        part = hashes[at:at + _COUNTED].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = SHINGLE_WORDS, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``bits``, the fingerprint as a signed long, of every document."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint(text, shingle) for text in batch.column("text").to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(bits.view(np.int64))], ["doc_id", "bits"])

    return keyed_text(docs, id_col, text_col).mapInArrow(giving_back_memory(compute), "doc_id long, bits long")


def grid_cell(bits: Column) -> Column:
    """The numbers of set bits in the 32 segments, each in 2 bits of a long."""
    each = F.lit(0x5555555555555555)
    low, high = bits.bitwiseAND(each), F.shiftrightunsigned(bits, 1).bitwiseAND(each)
    return F.shiftleft(low.bitwiseAND(high), 1).bitwiseOR(low.bitwiseXOR(high))


def _steps(cell: str) -> Column:
    """The cell itself and all cells one step away, where a segment counts 0 to 2 bits."""
    count = f"(shiftrightunsigned({cell}, 2 * i) & 3)"
    return F.expr(f"""concat(array({cell}),
        transform(filter(sequence(0, 31), i -> {count} < 2),
                  i -> {cell} ^ shiftleft({count} ^ ({count} + 1), 2 * i)),
        transform(filter(sequence(0, 31), i -> {count} > 0),
                  i -> {cell} ^ shiftleft({count} ^ ({count} - 1), 2 * i)))""")


def _within_reach(prints: DataFrame) -> DataFrame:
    """Fingerprints with another one at Manhattan distance 2 or less on the grid."""
    cells = prints.groupBy(grid_cell(F.col("bits")).alias("cell")).agg(F.count("*").alias("n"))
    # Each cell becomes 40 rows and more, so cells are spread over all tasks first.
    spread = cells.repartition(parallel_tasks(prints.sparkSession))
    steps = spread.select("cell", "n", F.explode(_steps("cell")).alias("step"))
    shared = steps.groupBy("step").agg(F.sum("n").alias("n")).filter("n > 1").select("step")
    near = steps.join(shared, "step", "left_semi").select("cell").distinct()
    return prints.withColumn("cell", grid_cell(F.col("bits"))).join(near, "cell", "left_semi").drop("cell")


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE_WORDS, max_bits: int = 2, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Every document with its fingerprint and the smallest id that links reach from it.

    ``max_bits`` may be 0 to 2.  Null and empty texts have fingerprint 0 and are linked like any other;
    repeated ids give a row each; an empty table gives no rows; other columns are ignored.
    """
    if not 0 <= max_bits <= 2:
        raise ValueError("fingerprints are linked at 0, 1 or 2 differing bits")
    all_prints = checkpointed(fingerprints(docs, shingle, id_col, text_col), "fingerprints")
    prints = checkpointed(all_prints.groupBy("bits").agg(F.min("doc_id").alias("first_id")), "fingerprints")
    if max_bits == 0:
        labels = prints.withColumn("component_id", F.col("first_id"))
    else:
        close = _within_reach(prints).repartition(parallel_tasks(docs.sparkSession))
        flips = "transform(sequence(0, 63), i -> bits ^ shiftleft(1L, i))"
        # At 1 bit only the fingerprint itself may be shared, and not a value between two of them.
        values = close.select("first_id", "bits", F.explode(F.expr(f"concat(array(bits), {flips})")).alias("value"))
        if max_bits == 1:
            own = prints.select(F.col("bits").alias("value"))
            values = values.join(own, "value", "left_semi")
        hubs = values.groupBy("value").agg(F.min("first_id").alias("a"), F.max("first_id").alias("last")) \
            .filter("a <> last").select("value", "a")
        found = connected_components(values.join(hubs, "value").select("a", F.col("first_id").alias("b")))
        labels = prints.join(found.withColumnRenamed("node", "first_id"), "first_id", "left") \
            .withColumn("component_id", F.coalesce("component", "first_id"))
    return all_prints.join(labels.select("bits", "component_id"), "bits").select("doc_id", "bits", "component_id")


def fingerprint_components(docs: DataFrame) -> DataFrame:
    """Every document with its fingerprint as 16 hexadecimal digits and its component."""
    return near_duplicates(docs).select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"),
                                        "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One document of each component, that with the smallest id, with all its columns; ids must be unique."""
    copies = near_duplicates(docs, id_col=id_col, text_col=text_col).filter("doc_id <> component_id")
    return without_ids(docs, copies.select(F.col("doc_id").alias(id_col)), id_col)
