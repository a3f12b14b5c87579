"""Hard negatives for contrastive training: rows of another label that score nearly like a positive.

Scores are exact inner products of vectors rounded to whole numbers.  Several candidates are
multiplied at once: their components are made non-negative and packed into separate fields of one
wide number.  A product with an anchor's component then acts on all fields, and as no field ever
overflows, the sums in them are the scores of each candidate.  A double holds whole numbers of up to
53 bits exactly and has the fastest matrix product; wider fields use Python's unbounded numbers.

Anchors are a stated set of rows.  They are stored in blocks, and each task scores its own share of
all rows against one block after another, so neither anchors nor rows are ever held whole, and only
the best few of each block and share leave the task.

Rows with a null label, a null vector, or a null or non-finite component take no part; all others
need vectors of one length.  Of anchors with the same id, the smallest row counts, and none is its own
positive; other repeated rows are ranked each.  An empty table gives no rows; other columns are ignored.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelflow.llm.storage import new_file, open_file, parallel_tasks
from reelflow.llm.whitening import finite_vector
from reelflow.session import checkpointed, scratch_path

SCALE = 256
_EXACT_BITS = 53
# Anchors scored at once, and rows that a task scores against all anchors before it takes further ones.
_ANCHORS, _ROWS = 512, 1 << 15
_COLUMNS = 4096


class PackedRows:
    """Vectors packed for exact inner products with many anchors.

    ``low`` and ``high`` bound all components of anchors and rows.
    """

    def __init__(self, vectors: np.ndarray, low: int, high: int):
        dims = vectors.shape[1]
        self.low, self.count = low, len(vectors)
        self.bits = max(1, (dims * (high - low) ** 2).bit_length())
        self.exact = self.bits <= _EXACT_BITS
        self.fields = max(1, _EXACT_BITS // self.bits)
        biased = self._wide(vectors - low)
        padded = np.concatenate((biased, biased[:1].repeat(-len(biased) % self.fields, axis=0) * 0))
        self.packed = sum(padded[k::self.fields] * 2 ** (self.bits * k) for k in range(self.fields)).T
        self.sums = low * vectors.sum(axis=1)

    def _wide(self, numbers: np.ndarray) -> np.ndarray:
        return numbers.astype(float if self.exact else object)

    def scores(self, anchors: np.ndarray) -> np.ndarray:
        """A row per anchor with the inner product of every packed vector."""
        biased = anchors - self.low
        products = self._wide(biased) @ self.packed
        if self.exact:
            products = products.astype(np.int64)
        mask = 2 ** self.bits - 1
        fields = np.stack([(products >> self.bits * k) & mask for k in range(self.fields)], axis=2)
        # (a - low)(b - low) = ab - low*(a - low) - low*b, summed over all components
        exact = fields.reshape(len(anchors), -1)[:, :self.count] + self.low * biased.sum(axis=1)[:, None] + self.sums
        return exact.astype(np.int64)


def _first_of_each(group: np.ndarray, scores: np.ndarray, ids: np.ndarray, first: int) -> np.ndarray:
    """Places of the ``first`` best entries of each group: higher scores first, then smaller ids."""
    order = np.lexsort((ids, -scores, group))
    ordered = group[order]
    starts = np.searchsorted(ordered, ordered)
    return order[np.arange(len(order)) - starts < first]


def _shares(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, labels and vectors of up to ``_ROWS`` rows at a time, ordered by label."""
    held, count = [], 0
    for batch in batches:
        for at in range(0, batch.num_rows, _ROWS):
            held.append(batch.slice(at, _ROWS))
            count += held[-1].num_rows
            if count >= _ROWS:
                yield _arrays(held)
                held, count = [], 0
    if count:
        yield _arrays(held)


def _arrays(batches: list[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    table = pa.Table.from_batches(batches).combine_chunks()
    ids, labels = table["id"].to_numpy(), table["label"].to_numpy()
    vectors = table["x"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
    order = np.argsort(labels, kind="stable")
    return ids[order], labels[order], vectors[order]


def _store_anchors(anchors: DataFrame, folder: str, columns: list[str]) -> list[str]:
    """Write the anchors into files of blocks and return the files' names, one for every few thousand anchors."""
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [batch for batch in batches if batch.num_rows]
        if not rows:
            return
        table = pa.Table.from_batches(rows).combine_chunks()
        name, out = new_file(folder, ".blocks")
        with out:
            for at in range(0, len(table), _ANCHORS):
                block = table.slice(at, _ANCHORS)
                vectors = block["x"].combine_chunks().flatten().to_numpy().reshape(len(block), -1)
                pickle.dump({"x": vectors} | {c: block[c].to_pylist() for c in columns}, out)
        yield pa.RecordBatch.from_pydict({"name": [name]})

    files = -(-anchors.count() // (8 * _ANCHORS))
    stored = anchors.repartition(max(1, files)).mapInArrow(write, "name string")
    return [row.name for row in checkpointed(stored, "anchor_files").collect()]


def _blocks(folder: str, names: list[str]) -> Iterator[dict]:
    for name in names:
        with open_file(folder, name) as file:
            while file.tell() < file.size():
                yield pickle.load(file)


def hard_negatives(rows: DataFrame, anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80,
                   scale: int = SCALE, id_col: str = "vec_id", vector_col: str = "embedding",
                   label_col: str = "label") -> DataFrame:
    """For each anchor and each of its best ``positives``, the best ``negatives``, ranked from 1.

    ``anchor`` tells which rows are anchors.  A positive is another row of the anchor's label.  A negative
    has another label and scores at most as high as the positive, and at least ``least_percent`` of that.
    """
    spark = rows.sparkSession
    rounded = F.transform(vector_col, lambda c: F.floor(c.cast("double") * scale))
    usable = rows.where(F.col(label_col).isNotNull() & finite_vector(F.col(vector_col))).select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), rounded.alias("x"),
        F.coalesce(anchor, F.lit(False)).alias("is_anchor"))
    low, high, shortest, longest = usable.agg(F.min(F.array_min("x")), F.max(F.array_max("x")), F.min(F.size("x")),
                                              F.max(F.size("x"))).first()
    if shortest != longest:
        raise ValueError(f"vectors have between {shortest} and {longest} entries")
    shares = usable.select("id", "label", "x").repartition(parallel_tasks(spark))
    anchors = checkpointed(usable.where("is_anchor").groupBy("id").agg(F.min(F.struct("label", "x")).alias("row"))
                           .select("id", "row.*"), "anchors")

    folder = scratch_path(spark, "anchor_blocks")
    names = _store_anchors(anchors, folder, ["id", "label"])

    def best_positives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, labels, vectors in _shares(batches):
            present, starts = np.unique(labels, return_index=True)
            ends = dict(zip(present.tolist(), zip(starts, [*starts[1:], len(labels)])))
            packed = {label: PackedRows(vectors[a:b], low, high) for label, (a, b) in ends.items()}
            for block in _blocks(folder, names):
                anchor_ids, anchor_labels = np.array(block["id"]), np.array(block["label"])
                for label in set(block["label"]) & ends.keys():
                    own = np.flatnonzero(anchor_labels == label)
                    same = ids[slice(*ends[label])]
                    scores = packed[label].scores(block["x"][own])
                    group, at = np.nonzero(anchor_ids[own][:, None] != same)
                    found = scores[group, at]
                    best = _first_of_each(group, found, same[at], positives)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(anchor_ids[own][group[best]]), pa.array(same[at[best]]), pa.array(found[best])],
                        ["anchor_id", "positive_id", "positive_score"])

    by_anchor = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    found = shares.mapInArrow(best_positives, "anchor_id long, positive_id long, positive_score long")
    chosen = checkpointed(found.withColumn("place", F.row_number().over(by_anchor)).where(F.col("place") <= positives), "positives")

    wanted = chosen.groupBy(F.col("anchor_id").alias("id")).agg(
        F.sort_array(F.collect_list(F.struct("place", "positive_id", "positive_score"))).alias("p"))
    with_positives = anchors.join(wanted, "id").select("id", "label", "x", F.col("p.positive_id").alias("positive_ids"),
                                                       F.col("p.positive_score").alias("positive_scores"))
    second = scratch_path(spark, "anchor_blocks")
    second_names = _store_anchors(with_positives, second, ["id", "label", "positive_ids", "positive_scores"])

    def best_negatives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, labels, vectors in _shares(batches):
            parts = [(ids[a:a + _COLUMNS], labels[a:a + _COLUMNS], PackedRows(vectors[a:a + _COLUMNS], low, high))
                     for a in range(0, len(ids), _COLUMNS)]
            for block in _blocks(second, second_names):
                for part in parts:
                    yield from _negatives_of_block(block, *part, negatives, least_percent)

    schema = "anchor_id long, place int, positive_id long, negative_id long, positive_score long, negative_score long"
    by_positive = Window.partitionBy("anchor_id", "place").orderBy(F.desc("negative_score"), "negative_id")
    return (shares.mapInArrow(best_negatives, schema).withColumn("rank", F.row_number().over(by_positive))
                  .where(F.col("rank") <= negatives)
                  .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))


def _negatives_of_block(block: dict, ids: np.ndarray, labels: np.ndarray, packed: PackedRows, negatives: int,
                        least_percent: int) -> Iterator[pa.RecordBatch]:
    """The best negatives of these rows for each anchor of the block and each of its positives."""
    scores = packed.scores(block["x"])
    highest = np.array([max(p) for p in block["positive_scores"]])
    lowest = np.array([min(p) for p in block["positive_scores"]])
    near = (scores <= highest[:, None]) & (scores * 100 >= least_percent * lowest[:, None])
    anchor, at = np.nonzero(near & (np.array(block["label"])[:, None] != labels))
    found = scores[anchor, at]
    for place in range(max(map(len, block["positive_ids"]), default=0)):
        has = np.array([len(p) > place for p in block["positive_ids"]])
        score = np.array([p[place] if len(p) > place else 0 for p in block["positive_scores"]])
        wanted = score[anchor]
        fits = np.flatnonzero(has[anchor] & (found <= wanted) & (found * 100 >= least_percent * wanted))
        best = fits[_first_of_each(anchor[fits], found[fits], ids[at[fits]], negatives)]
        of = anchor[best]
        positive = np.array([p[place] if len(p) > place else 0 for p in block["positive_ids"]])
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.array(block["id"])[of]), pa.array(np.full(len(best), place + 1, np.int32)), pa.array(positive[of]),
             pa.array(ids[at[best]]), pa.array(score[of]), pa.array(found[best])],
            ["anchor_id", "place", "positive_id", "negative_id", "positive_score", "negative_score"])
