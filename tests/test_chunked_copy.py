"""Logs opened by a copy in chunks, while the source keeps changing and the copy is stopped."""

from __future__ import annotations

import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F

from reelflow.operators.changes import current_state, last_records
from reelflow.streaming.change_log import ChangeLog
from reelflow.streaming.chunked_copy import ChunkedCopy
from tests.fixtures import AT, log_record, seed_tables, table

# Made-up changes of six orders between and after the chunks' reads; one record is delivered twice.
CHANGES = [log_record(n, "insert", n, AT, "PENDING") for n in range(6)] + [
    log_record(0, "update", 11, AT), log_record(1, "update", 12, AT), log_record(2, "delete", 13, AT), log_record(1, "delete", 21, AT),
    log_record(3, "update", 22, AT), log_record(3, "update", 22, AT), log_record(7, "insert", 23, AT), log_record(0, "update", 31, AT, "CANCELLED")]


def test_a_copy_stopped_between_chunks_loses_and_repeats_nothing(spark, tmp_path):
    changes, feed = table(spark, "ticket_orders_log", CHANGES), str(tmp_path / "feed")
    changes.repartition(3).write.parquet(feed)
    remainder, reads = F.col("order_id").cast("int") % 3, []

    def read_chunk(chunk):
        reads.append(chunk)
        if len(reads) == 2:
            raise ConnectionError("the database went away")
        position = 10 * (chunk + 1)
        return last_records(changes.where((remainder == chunk) & (F.col("_position") <= position)), ["order_id"]), position

    def copy():
        return ChunkedCopy(spark, str(tmp_path / "chunks"), 3, remainder)

    with pytest.raises(ConnectionError):
        copy().copy_missing(read_chunk, at_once=1)
    assert 0 not in copy().missing() and not copy().is_complete()
    with pytest.raises(RuntimeError):
        copy().records(feed)
    copy().copy_missing(read_chunk, at_once=1)
    assert copy().is_complete() and reads.count(0) == 1

    log = ChangeLog(spark, str(tmp_path / "log"), str(tmp_path / "checkpoint"))
    for _ in range(2):                                   # going on after a stop adds nothing
        copy().open_log(log, feed).awaitTermination()
    rows = Counter((r.order_id, r._op, r._position) for r in log.read().collect())
    read_at = {n: 10 * (n % 3 + 1) for n in range(8)}
    later = Counter((r[0], r[-2], r[-1]) for r in CHANGES if r[-1] > read_at[r[0]])
    assert later == Counter({k: n for k, n in rows.items() if k[1] != "snapshot"})
    assert sorted(k for k in rows if k[1] == "snapshot") == [(0, "snapshot", 0), (1, "snapshot", 12), (3, "snapshot", 3),
                                                             (4, "snapshot", 4), (5, "snapshot", 5)]
    assert Counter(current_state(log.read()).collect()) == Counter(current_state(changes).collect())


def test_an_interrupted_opening_copy_is_completed(spark, tmp_path):
    feed, orders = str(tmp_path / "feed"), seed_tables(spark)["ticket_orders"]
    first = ChangeLog(spark, str(tmp_path / "log"), str(tmp_path / "first"))
    first.bootstrap(orders.where("order_id < 4"), AT, feed)             # as if some files had been moved into place
    log = ChangeLog(spark, str(tmp_path / "log"), str(tmp_path / "checkpoint"))
    for _ in range(2):
        log.bootstrap(orders, AT, feed)
    assert sorted(r.order_id for r in log.catch_up(feed).collect()) == sorted(r.order_id for r in orders.collect())
