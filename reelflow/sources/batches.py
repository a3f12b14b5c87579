"""Stored rows of a streaming query, of whose batches each counts once.

A batch that is repeated after a stop must see the state before its first attempt, and must replace
what that attempt wrote.  So every write carries its batch number, reads take only smaller numbers,
and of several writes with one number the last counts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from reelflow.sources.store import VersionedTable


class BatchTable:
    """Rows appended batch by batch; ``fold`` reduces them without changing what they mean.

    Keep it in a folder that belongs to the query's checkpoint, since a new checkpoint counts its
    batches from 0 again.
    """

    def __init__(self, spark: SparkSession, location: str, schema: str, fold: Callable[[DataFrame], DataFrame],
                 compact_every: int = 32):
        self.spark, self.location, self.schema, self.fold, self.compact_every = spark, location, schema, fold, compact_every
        self.base = VersionedTable(spark, f"{location}/base")

    def _parts(self, before: int | None) -> tuple[VersionedTable, list[str]]:
        """Where the current batches are written, and the folders of all that count."""
        base = self.base.latest_commit()
        batches = VersionedTable(self.spark, f"{self.location}/batches/{base.version if base else 'first'}")
        last = {c.batch_id: c.version for c in batches.committed() if before is None or c.batch_id < before}
        return batches, ([self.base.data_path(base.version)] if base else []) + [batches.data_path(v) for v in last.values()]

    def rows(self, before: int | None = None) -> DataFrame:
        """The rows of all batches, or of those before the given one, not folded yet."""
        _, paths = self._parts(before)
        reader = self.spark.read.schema(self.schema)
        return reader.parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def append(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Store the rows of a batch, and return them as stored."""
        batches, paths = self._parts(batch_id)
        if len(paths) > self.compact_every:
            # Earlier batches are complete, or this one would not have begun.
            self.base.write(self.fold(self.rows(before=batch_id)), batch_id=batch_id - 1)
            batches, _ = self._parts(batch_id)
        return batches.read(batches.write(rows, batch_id=batch_id))

    def read(self) -> DataFrame:
        return self.fold(self.rows())
