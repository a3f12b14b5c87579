"""Whitening of embeddings: uncorrelated components of equal variance.

Corpora repeat texts, so embeddings repeat too.  Vectors are first rounded to whole numbers, and
equal ones are grouped: sums, the covariance and the projection then meet each distinct vector once,
weighted by the number of its rows, and the results are joined back to the rows.

Sums and deviations from the mean are exact whole numbers.  Only centred values are multiplied, so
that a large common offset costs no precision.

Rows without a vector, or with a null or non-finite entry in it, are left out; other vectors must
have one length.  Repeated ids give their rows each; other columns are ignored.  Directions in which
the vectors don't vary have no component: a table with one distinct vector gives no rows, like an
empty one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelflow.operators.relational import join_spread
from reelflow.session import checkpointed

SCALE, OFFSET = 64, 1_000_000


def finite_vector(vector: Column) -> Column:
    """Whether a vector has entries that are all finite numbers."""
    return F.coalesce(F.forall(vector, lambda c: c.isNotNull() & (F.abs(c) < float("inf")) & ~F.isnan(c)), F.lit(False))


def _matrix(column: pa.Array, dtype=None) -> np.ndarray:
    """The lists of a column as rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(dtype, copy=False).reshape(len(column), -1)


def _gram(vectors: DataFrame, centred, dims: int) -> np.ndarray:
    """The sum of weight times the outer product of each centred vector with itself.

    Each task adds up its own vectors, and tasks' sums are added by matrix row.
    """
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dims, dims))
        for batch in batches:
            rows = centred(batch)
            total += (rows * batch.column("weight").to_numpy()[:, None]).T @ rows
        yield pa.RecordBatch.from_arrays([pa.array(range(dims), pa.int32()), pa.array(list(total))], ["i", "sums"])

    parts = vectors.mapInArrow(add, "i int, sums array<double>")
    rows = parts.groupBy("i").agg(F.array(*[F.sum(F.col("sums")[j]) for j in range(dims)]).alias("sums")).collect()
    return np.array([row.sums for row in sorted(rows)])


def whitened(embeddings: DataFrame, components: int = 32, scale: int = SCALE, offset: int = OFFSET,
             count_copies: bool = True, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One row per vector, with its values on the strongest ``components`` in ``whitened``.

    A column ``explained`` has each component's share of the variance; ``n`` is the number of fitted
    vectors, ``deviation`` the exact sum of (n*x - sum of all x)^2 over a vector's entries, and
    ``identity_error`` the largest entry by which the covariance of the whitened vectors departs from
    the identity matrix.  Copies count as often as they occur, or once if ``count_copies`` is false.
    """
    spark = embeddings.sparkSession
    rounded = F.transform(vector_col, lambda c: F.floor(c.cast("double") * scale) + offset)
    rows = embeddings.where(finite_vector(F.col(vector_col))).select(F.col(id_col).cast("long").alias("vec_id"), rounded.alias("x"))
    weight = F.col("copies") if count_copies else F.lit(1).cast("long")
    distinct = checkpointed(rows.groupBy("x").agg(F.count("*").alias("copies")).withColumn("weight", weight), "vectors")

    low, high, n = distinct.agg(F.min(F.size("x")), F.max(F.size("x")), F.sum("weight")).first()
    if low != high:
        raise ValueError(f"vectors have between {low} and {high} entries")
    dims = low or 0
    none = spark.createDataFrame([], "vec_id long, n long, deviation decimal(38,0), whitened array<double>, "
                                     "explained array<double>, identity_error double")
    if not dims:
        return none
    sums = np.array(distinct.agg(*[F.sum(F.col("x")[i] * F.col("weight")) for i in range(dims)]).first(), np.int64)

    def centred(batch: pa.RecordBatch) -> np.ndarray:
        return (n * _matrix(batch.column("x"), np.int64) - sums) / n

    covariance = _gram(distinct, centred, dims) / n
    values, directions = np.linalg.eigh(covariance)
    kept = [k for k in reversed(range(dims)) if values[k] > dims * np.finfo(float).eps * values[-1]][:components]
    if not kept or values[-1] <= 0:
        return none
    directions = directions[:, kept]
    directions *= np.sign(directions[np.abs(directions).argmax(axis=0), range(len(kept))])
    explained = (values[kept] / np.trace(covariance)).tolist()
    to_white = directions / np.sqrt(values[kept])

    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apart = n * _matrix(batch.column("x"), np.int64) - sums
            exact = (apart.astype(object) ** 2).sum(axis=1).tolist()
            yield pa.RecordBatch.from_arrays(
                [batch.column("x"), batch.column("copies"), batch.column("weight"), pa.array(exact, pa.decimal128(38, 0)),
                 pa.array(list(apart / n @ to_white), pa.list_(pa.float64()))],
                ["x", "copies", "weight", "deviation", "whitened"])

    white = checkpointed(distinct.mapInArrow(
        whiten, "x array<long>, copies long, weight long, deviation decimal(38,0), whitened array<double>"), "whitened")
    # Projections of centred vectors are centred as well.
    spread = _gram(white, lambda batch: _matrix(batch.column("whitened")), len(kept)) / n
    error = float(np.abs(spread - np.eye(len(kept))).max())
    return join_spread(rows, white, ["x"], "copies", "vec_id").select(
        "vec_id", F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.lit(explained).cast("array<double>").alias("explained"), F.lit(error).alias("identity_error"))


def whitened_components(embeddings: DataFrame) -> DataFrame:
    """A row per vector and component, numbered from 1 by falling variance."""
    one = whitened(embeddings)
    parts = one.select("*", F.posexplode(F.arrays_zip(F.col("whitened").alias("value"), F.col("explained").alias("share"))))
    return parts.select("vec_id", (F.col("pos") + 1).alias("component"), "n", F.col("deviation").cast("long").alias("deviation"),
                        F.col("col.value").alias("whitened"), F.col("col.share").alias("explained"), "identity_error")
