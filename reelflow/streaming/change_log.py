"""Change capture: decoded change records stream into an append-only change log.

The capture job is a Structured Streaming query from a feed folder (where
change records land as Parquet files) to a Parquet file sink.  The sink's
own metadata log and the query checkpoint give exactly-once appends: after a
stop, a restart from the checkpoint neither loses nor repeats a record.
There is deliberately no watermark and no window: late records are kept as
they are, and consumers order changes by ``_position``.

The log opens with a full copy of the table (``bootstrap``); those records
go through the same feed, so every reader of the log sees them as part of
one table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelflow.sources.store import VersionedTable
from reelflow.specs import OP_SNAPSHOT, TICKET_ORDERS_LOG, TableSpec

# Bootstrap records get a position below every captured change unless the
# caller passes the source's position at the time of the copy.
LOWEST_POSITION = -(2 ** 63)


def snapshot_records(table: DataFrame, at: dt.datetime, spec: TableSpec = TICKET_ORDERS_LOG,
                     position: int = LOWEST_POSITION) -> DataFrame:
    """The records that open a change log: every table row as a 'snapshot' change."""
    stamped = (table.withColumn("_extracted_at", F.lit(at).cast("timestamp"))
                    .withColumn("_op", F.lit(OP_SNAPSHOT))
                    .withColumn("_position", F.lit(position).cast("bigint")))
    return stamped.select(*[F.col(c).cast(t).alias(c) for c, t in spec.columns])


class ChangeLog:
    """An append-only change log fed by a streaming capture query.

    ``feed`` is the folder change records land in, ``location`` the log
    itself and ``checkpoint`` the capture query's progress; all three must be
    on storage every executor reaches.
    """

    def __init__(self, spark: SparkSession, location: str, checkpoint: str,
                 spec: TableSpec = TICKET_ORDERS_LOG):
        self.spark = spark
        self.location = location.rstrip("/")
        self.checkpoint = checkpoint.rstrip("/")
        self.spec = spec

    def bootstrap(self, table: DataFrame, at: dt.datetime, feed: str,
                  position: int = LOWEST_POSITION) -> DataFrame:
        """Land the opening full copy in the feed, ahead of incremental changes.

        The copy counts as complete once a marker is written after it.  A retry without one lands
        only the rows that the stopped attempt left out; a retry with one adds nothing.
        """
        marker = VersionedTable(self.spark, f"{self.checkpoint}/opening_copy")
        if not marker.exists():
            landed = self._landed(feed)
            if landed is not None:
                columns = [c for c in self.spec.domain_columns if c in table.columns]
                table = table.select(*columns).exceptAll(landed.where(F.col("_op") == OP_SNAPSHOT).select(*columns))
            snapshot_records(table, at, self.spec, position).write.mode("append").parquet(feed)
            marker.write(self.spark.createDataFrame([(at,)], "copied_at timestamp"))
        return snapshot_records(table, at, self.spec, position)

    def _landed(self, feed: str) -> DataFrame | None:
        """What the feed holds already; None when there is none yet."""
        try:
            return self.spark.read.schema(self.spec.schema).parquet(feed)
        except AnalysisException as error:
            if error.getCondition() == "PATH_NOT_FOUND":
                return None
            raise

    def newest_position(self, feed: str) -> int:
        """The largest position that the feed holds by now, below any change when it is empty."""
        landed = self._landed(feed)
        newest = landed.agg(F.max("_position")).first()[0] if landed is not None else None
        return LOWEST_POSITION if newest is None else newest

    def capture(self, feed: str, file_glob: str | None = None,
                processing_time: str | None = None,
                max_files_per_trigger: int | None = None) -> StreamingQuery:
        """Start appending feed records to the log.

        With ``processing_time`` (e.g. '1 minute') the query runs on that
        trigger; otherwise it processes everything available and stops.
        """
        reader = self.spark.readStream.schema(self.spec.schema)
        if file_glob:
            reader = reader.option("pathGlobFilter", file_glob)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        return self.append_stream(reader.parquet(feed), processing_time)

    def append_stream(self, records: DataFrame, processing_time: str | None = None) -> StreamingQuery:
        """Start appending a stream of change records to the log."""
        writer = (records.writeStream.format("parquet").outputMode("append")
                        .option("checkpointLocation", f"{self.checkpoint}/capture")
                        .option("path", self.location))
        writer = (writer.trigger(processingTime=processing_time) if processing_time
                  else writer.trigger(availableNow=True))
        return writer.start()

    def catch_up(self, feed: str, file_glob: str | None = None) -> DataFrame:
        """Run the capture until the feed is consumed, then return the log."""
        query = self.capture(feed, file_glob)
        query.awaitTermination()
        return self.read()

    def read(self) -> DataFrame:
        """The log as written (only files committed by the capture query)."""
        return self.spark.read.schema(self.spec.schema).parquet(self.location)

    def read_stream(self) -> DataFrame:
        """The log as a stream, for consumers that keep state current."""
        return self.spark.readStream.schema(self.spec.schema).parquet(self.location)
