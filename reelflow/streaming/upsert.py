"""Streaming consumers of the change log that keep tables current.

Each micro-batch is folded into a ``CurrentStateTable`` (latest version per
key, deletes kept as tombstones).  The fold is idempotent and ordered by
``_position``, so batch boundaries, replays after a failure and late records
with smaller positions cannot change the result.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelflow.functions.columns import is_paid, month_bucket
from reelflow.operators.changes import latest_per_key, live_rows
from reelflow.operators.relational import bounded_broadcast
from reelflow.plans.marts import MONEY
from reelflow.sources.store import CurrentStateTable, VersionedTable


def upsert_stream(changes: DataFrame, state: CurrentStateTable, checkpoint: str,
                  processing_time: str | None = None) -> StreamingQuery:
    """Merge every micro-batch of ``changes`` into ``state``."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        state.merge(batch, batch_id=batch_id, tag=checkpoint)

    writer = (changes.writeStream.foreachBatch(merge)
                     .option("checkpointLocation", checkpoint))
    writer = (writer.trigger(processingTime=processing_time) if processing_time
              else writer.trigger(availableNow=True))
    return writer.start()


def run_upsert(changes: DataFrame, state: CurrentStateTable, checkpoint: str) -> DataFrame:
    """Process everything available, then return the current state."""
    upsert_stream(changes, state, checkpoint).awaitTermination()
    return state.read()


MONTHLY_COLUMNS = ("revenue_month", "total_revenue", "total_tickets_sold")


def _contributions(rows: DataFrame, sign: int) -> DataFrame:
    """What each live, paid order adds to its month (negated with ``sign=-1``)."""
    paid = live_rows(rows).where(is_paid())
    return paid.select(month_bucket("order_time").alias("revenue_month"),
                       (F.col("total_price") * F.lit(sign)).alias("total_revenue"),
                       (F.col("number_of_tickets").cast("bigint") * F.lit(sign)).alias("total_tickets_sold"),
                       F.lit(sign).cast("bigint").alias("paid_orders"))


def fold_month_deltas(current: DataFrame | None, deltas: DataFrame) -> DataFrame:
    """Month totals after adding signed deltas; months left with no paid order disappear."""
    combined = deltas if current is None else current.unionByName(deltas)
    return (combined.groupBy("revenue_month")
                    .agg(F.sum("total_revenue").cast(MONEY).alias("total_revenue"),
                         F.sum("total_tickets_sold").cast("bigint").alias("total_tickets_sold"),
                         F.sum("paid_orders").cast("bigint").alias("paid_orders"))
                    .where(F.col("paid_orders") > 0))


def apply_month_batch(batch: DataFrame, batch_id: int, state: CurrentStateTable,
                      monthly: VersionedTable, tag: str) -> None:
    """Apply one batch of change records to the month table, then to the state.

    The reduced batch is used several times, so it is persisted for the
    duration of the batch (its lineage is the batch's own input, and the
    reduction is deterministic) and released at the end.
    """
    incoming = latest_per_key(batch.select(*state.columns, "_position", "_op"),
                              state.key, state.columns).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        done = monthly.last_batch(tag)
        if done is None or batch_id > done:
            keys = bounded_broadcast(incoming.select(state.key), materialise=False)
            previous = state.rows_for_keys(keys)
            if previous is None:
                # Nothing stored yet: the batch is the whole state.
                deltas = _contributions(incoming, 1)
            else:
                latest = latest_per_key(previous.unionByName(incoming), state.key, state.columns)
                deltas = _contributions(latest, 1).unionByName(_contributions(previous, -1))
            current = monthly.read() if monthly.exists() else None
            monthly.write(fold_month_deltas(current, deltas), batch_id=batch_id, tag=tag)
        state.merge(incoming, batch_id=batch_id, tag=tag, reduced=True)
    finally:
        incoming.unpersist()


def monthly_revenue_stream(changes: DataFrame, state: CurrentStateTable, monthly: VersionedTable,
                           checkpoint: str, processing_time: str | None = None) -> StreamingQuery:
    """Keep monthly paid revenue of the current orders up to date at every trigger.

    Each batch changes the month table by what its keys contribute now minus
    what their previous versions contributed: the previous versions are
    looked up for the touched keys only, so the work per trigger follows the
    batch, not the whole order history.  The month table keeps a count of
    paid orders per month so a month whose last paid order is cancelled or
    deleted disappears.  The month table is committed before the state, both
    tagged with the batch id, so a batch replayed after a stop is applied to
    each exactly once; late records with older positions lose in the fold and
    change nothing.
    """
    def apply(batch: DataFrame, batch_id: int) -> None:
        # Batches count from 0 again when a checkpoint starts afresh, but then the query has another id.
        query_id = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        apply_month_batch(batch, batch_id, state, monthly, query_id)

    writer = (changes.writeStream.foreachBatch(apply)
                     .option("checkpointLocation", checkpoint))
    writer = (writer.trigger(processingTime=processing_time) if processing_time
              else writer.trigger(availableNow=True))
    return writer.start()


def read_monthly(monthly: VersionedTable) -> DataFrame:
    """The month table in month order, NULL month last."""
    return (monthly.read().select(*MONTHLY_COLUMNS)
                   .orderBy(F.col("revenue_month").asc_nulls_last()))
