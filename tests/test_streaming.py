"""Change capture and streaming upserts: restarts, late records, replays."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from reelflow.operators.changes import current_state
from reelflow.plans import jobs
from reelflow.plans.marts import monthly_revenue
from reelflow.sources.store import CurrentStateTable, VersionedTable
from reelflow.streaming.change_log import LOWEST_POSITION, ChangeLog
from reelflow.streaming.upsert import (apply_month_batch, monthly_revenue_stream, read_monthly,
                                       run_upsert)
from tests.fixtures import AT, log_record, seed_tables, table

H = dt.timedelta(hours=1)


def _land(spark, feed, rows):
    table(spark, "ticket_orders_log", rows).coalesce(1).write.mode("append").parquet(feed)


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_capture_restarts_without_loss_or_repeat(spark, tmp_path):
    feed, run = str(tmp_path / "feed"), str(tmp_path / "run")
    log = ChangeLog(spark, f"{run}/log", f"{run}/ckpt")
    first = [log_record(1, "insert", 10, AT), log_record(1, "insert", 10, AT)]   # delivered twice
    _land(spark, feed, first)
    assert _rows(log.catch_up(feed)) == _rows(table(spark, "ticket_orders_log", first))
    # Restart with nothing new: unchanged.
    assert log.catch_up(feed).count() == 2
    # Restart after new records, including a late one with an old position.
    later = [log_record(2, "insert", 20, AT + H), log_record(3, "insert", 5, AT + 2 * H),
             log_record(2, "delete", 30, AT + 3 * H)]
    _land(spark, feed, later)
    assert _rows(log.catch_up(feed)) == _rows(table(spark, "ticket_orders_log", first + later))


def test_bootstrap_opens_the_log_below_every_change(spark, tmp_path):
    run = str(tmp_path / "run")
    feed = f"{run}/feed"
    orders = table(spark, "ticket_orders", [(7, 1, 1, 2, None, None, "PAID", None, AT)] * 2)
    log = ChangeLog(spark, f"{run}/log", f"{run}/ckpt")
    log.bootstrap(orders, AT, feed)
    _land(spark, feed, [log_record(7, "update", 100, AT + H, status="CANCELLED")])
    rows = log.catch_up(feed).collect()
    snaps = [r for r in rows if r._op == "snapshot"]
    assert len(snaps) == 2 and all(r._position == LOWEST_POSITION for r in snaps)
    state = current_state(log.read()).collect()
    assert [(r.order_id, r.payment_status) for r in state] == [(7, "CANCELLED")]


RECORDS = [
    [log_record(1, "insert", 1, AT, status="PENDING"), log_record(2, "insert", 2, AT, status="PAID")],
    [log_record(1, "update", 5, AT + H, status="PAID"), log_record(2, "delete", 6, AT + H)],
    # Late arrivals: an older update of key 1, and an update of key 2 older than its delete.
    [log_record(1, "update", 3, AT + 2 * H, status="CANCELLED"),
     log_record(2, "update", 4, AT + 2 * H, status="CANCELLED"),
     log_record(3, "insert", 7, AT + 2 * H), log_record(3, "insert", 7, AT + 2 * H)],
]


def test_stream_upsert_matches_batch_merge_across_restarts(spark, tmp_path):
    feed, run = str(tmp_path / "feed"), str(tmp_path / "run")
    state = CurrentStateTable(spark, f"{run}/state")
    everything = [r for batch in RECORDS for r in batch]
    for batch in RECORDS:            # one file per run: each run is a restart from the checkpoint
        _land(spark, feed, batch)
        stream = spark.readStream.schema(table(spark, "ticket_orders_log", []).schema).parquet(feed)
        got = run_upsert(stream, state, f"{run}/ckpt")
    expected = current_state(table(spark, "ticket_orders_log", everything))
    assert _rows(got) == _rows(expected)
    assert sorted((r.order_id, r.payment_status) for r in got.collect()) == [(1, "PAID"), (3, "PAID")]
    # Replaying every record again changes nothing.
    state.merge(table(spark, "ticket_orders_log", everything))
    assert _rows(state.read()) == _rows(expected)


def test_monthly_revenue_stream_tracks_current_orders(spark, tmp_path):
    feed, run = str(tmp_path / "feed"), str(tmp_path / "run")
    state = CurrentStateTable(spark, f"{run}/state")
    monthly = VersionedTable(spark, f"{run}/monthly")
    schema = table(spark, "ticket_orders_log", []).schema
    for batch in RECORDS:
        _land(spark, feed, batch)
        stream = spark.readStream.option("maxFilesPerTrigger", "1").schema(schema).parquet(feed)
        monthly_revenue_stream(stream, state, monthly, f"{run}/ckpt").awaitTermination()
    everything = [r for batch in RECORDS for r in batch]
    expected = monthly_revenue(current_state(table(spark, "ticket_orders_log", everything)))
    assert [tuple(r) for r in read_monthly(monthly).collect()] == [tuple(r) for r in expected.collect()]


def test_a_fresh_checkpoint_loses_no_batch(spark, tmp_path):
    state = CurrentStateTable(spark, str(tmp_path / "state"))
    monthly = VersionedTable(spark, str(tmp_path / "monthly"))
    schema = table(spark, "ticket_orders_log", []).schema
    for n, batch in enumerate(RECORDS[:2]):      # each stream counts its batches from 0
        _land(spark, str(tmp_path / f"feed{n}"), batch)
        stream = spark.readStream.schema(schema).parquet(str(tmp_path / f"feed{n}"))
        monthly_revenue_stream(stream, state, monthly, str(tmp_path / f"ckpt{n}")).awaitTermination()
    expected = current_state(table(spark, "ticket_orders_log", RECORDS[0] + RECORDS[1]))
    assert _rows(state.read()) == _rows(expected)
    assert _rows(read_monthly(monthly)) == _rows(monthly_revenue(expected))


def test_streams_read_a_log_of_several_files(spark, tmp_path):
    everything = [r for batch in RECORDS for r in batch]
    for name, files in (("one", 1), ("many", 3)):
        _log = table(spark, "ticket_orders_log", everything).repartition(files)
        _log.write.parquet(str(tmp_path / name / "ticket_orders_log.parquet"))
        assert _rows(jobs.change_log_stream_append(spark, str(tmp_path / name))) == _rows(_log)
        assert _rows(jobs.stream_current_orders_upsert(spark, str(tmp_path / name))) == _rows(current_state(_log))
        assert jobs.monthly_revenue_from_log(spark, str(tmp_path / name)).count() == 1


def test_state_compaction_keeps_tombstones(spark, tmp_path):
    # Compact after every second merge, so batches straddle base and deltas.
    state = CurrentStateTable(spark, str(tmp_path / "state"), compact_every=2)
    everything = []
    for i, batch in enumerate(RECORDS):
        state.merge(table(spark, "ticket_orders_log", batch), batch_id=i, tag="s")
        everything += batch
        expected = current_state(table(spark, "ticket_orders_log", everything))
        assert _rows(state.read()) == _rows(expected)
    assert state.base.exists()
    # A late update of the deleted key, older than its delete, after compaction.
    state.merge(table(spark, "ticket_orders_log", [log_record(2, "update", 5, AT + 9 * H)]),
                batch_id=9, tag="s")
    assert sorted(r.order_id for r in state.read().collect()) == [1, 3]


def test_month_batch_replayed_after_a_stop_counts_once(spark, tmp_path, monkeypatch):
    state = CurrentStateTable(spark, str(tmp_path / "state"))
    monthly = VersionedTable(spark, str(tmp_path / "monthly"))
    first, second = (table(spark, "ticket_orders_log", b) for b in RECORDS[:2])
    apply_month_batch(first, 0, state, monthly, "s")
    # Stop after the month table is committed but before the state is.
    def stop(*args, **kwargs):
        raise RuntimeError("stopped")
    monkeypatch.setattr(state, "merge", stop)
    try:
        apply_month_batch(second, 1, state, monthly, "s")
    except RuntimeError:
        pass
    monkeypatch.undo()
    apply_month_batch(second, 1, state, monthly, "s")      # the replay
    apply_month_batch(second, 1, state, monthly, "s")      # and once more
    expected = monthly_revenue(current_state(table(spark, "ticket_orders_log", RECORDS[0] + RECORDS[1])))
    assert [tuple(r) for r in read_monthly(monthly).collect()] == [tuple(r) for r in expected.collect()]


def test_a_retried_bootstrap_adds_nothing(spark, tmp_path):
    feed = str(tmp_path / "feed")
    log = ChangeLog(spark, str(tmp_path / "log"), str(tmp_path / "checkpoint"))
    orders = seed_tables(spark)["ticket_orders"]
    log.bootstrap(orders, AT, feed)
    log.bootstrap(orders, AT, feed)
    assert log.catch_up(feed).count() == orders.count()
    # A change captured later joins the same log.
    table(spark, "ticket_orders_log", [log_record(1, "update", 5, AT)]).write.mode("append").parquet(feed)
    assert log.catch_up(feed).count() == orders.count() + 1
