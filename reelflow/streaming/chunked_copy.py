"""Opening a change log with a copy taken in chunks, while the source keeps changing.

One long read of a large table would hold a lock or a snapshot for hours.  Here the table is read in
chunks, each at its own time.  A chunk is stored with the log position at which it was read, so the
log needs no pause: of a chunk's keys it takes the copied rows and every change after that position.

Each chunk is committed on its own, and a run that was stopped goes on with the chunks that are
missing.  Only when all are stored does the log open: one stream, with one checkpoint, appends the
copy and all later changes to it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelflow.sources.jdbc import read_jdbc_parts
from reelflow.sources.store import VersionedTable
from reelflow.specs import LANDED_EXTRACTED_AT, OP_SNAPSHOT, SPECS, TICKET_ORDERS_LOG, TableSpec
from reelflow.streaming.change_log import ChangeLog, snapshot_records


class ChunkedCopy:
    """A copy in ``chunks`` parts; ``chunk_of`` maps a row to the number of its part, from 0."""

    def __init__(self, spark: SparkSession, location: str, chunks: int, chunk_of: Column, spec: TableSpec = TICKET_ORDERS_LOG):
        self.spark, self.chunks, self.chunk_of, self.spec = spark, chunks, chunk_of, spec
        self.stored = VersionedTable(spark, location)

    def _commits(self) -> dict:
        """The first commit of each stored chunk; its tag is the chunk's position."""
        return {c.batch_id: c for c in reversed(self.stored.committed())}

    def missing(self) -> list[int]:
        return sorted(set(range(self.chunks)) - self._commits().keys())

    def is_complete(self) -> bool:
        return not self.missing()

    def store(self, chunk: int, records: DataFrame, position: int) -> None:
        """Store one chunk as it stood at ``position``, the log's position just before it was read.

        A row that changes during the read may show that change already; the change itself has a
        larger position and follows in the log.
        """
        copied = records.withColumn("_op", F.lit(OP_SNAPSHOT)).select(*[F.col(c).cast(t).alias(c) for c, t in self.spec.columns])
        self.stored.write(copied, batch_id=chunk, tag=str(position))

    def copy_missing(self, read_chunk: Callable[[int], tuple[DataFrame, int]], at_once: int = 4) -> None:
        """Read and store each missing chunk; ``read_chunk`` gives its records and position."""
        with ThreadPoolExecutor(max_workers=at_once) as pool:
            for copied in [pool.submit(lambda chunk=chunk: self.store(chunk, *read_chunk(chunk))) for chunk in self.missing()]:
                copied.result()

    def records(self, feed: str) -> DataFrame:
        """The opening records and all later changes of the feed, as one stream."""
        commits = self._commits()
        if len(commits) < self.chunks:
            raise RuntimeError(f"chunks {self.missing()} of {self.stored.location} are not copied yet")
        versions = ",".join(commits[chunk].version for chunk in range(self.chunks))
        copied = self.spark.readStream.schema(self.spec.schema).parquet(f"{self.stored.location}/data/{{{versions}}}")
        changes = self.spark.readStream.schema(self.spec.schema).parquet(feed)
        positions = F.array(*[F.lit(int(commits[chunk].tag)) for chunk in range(self.chunks)])
        return copied.unionByName(changes.where(F.col("_position") > F.get(positions, self.chunk_of)))

    def open_log(self, log: ChangeLog, feed: str, processing_time: str | None = None) -> StreamingQuery:
        """Start writing the log: the whole copy, then every later change of ``feed``."""
        return log.append_stream(self.records(feed), processing_time)


def copy_from_database(spark: SparkSession, url: str, table: str, feed: str, log: ChangeLog, chunks: int = 16,
                       properties: Mapping[str, str] | None = None, processing_time: str | None = None) -> StreamingQuery:
    """Open the log of a source table with a chunked copy from its database, then go on capturing its feed.

    A chunk holds the keys with one remainder, so that all chunks are of about equal size.  Called again
    after a stop, this copies what is missing and resumes the capture.
    """
    spec, logged = SPECS[table], SPECS[f"{table}_log"]
    key = spec.key[0]
    stored = replace(spec, columns=tuple(c for c in spec.columns if c[0] != LANDED_EXTRACTED_AT))
    copy = ChunkedCopy(spark, f"{log.checkpoint}/opening_chunks", chunks, F.abs(F.col(key) % chunks).cast("int"), logged)

    def read_chunk(chunk: int) -> tuple[DataFrame, int]:
        position = log.newest_position(feed)
        rows = read_jdbc_parts(spark, url, table, stored, [f'ABS(MOD("{key}", {chunks})) = {chunk}'], dict(properties or {}))
        return snapshot_records(rows, dt.datetime.now(dt.timezone.utc), logged, position), position

    copy.copy_missing(read_chunk)
    return copy.open_log(log, feed, processing_time)
