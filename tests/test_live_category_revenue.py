"""Category revenue kept current from three change streams, against the mart built from scratch."""

from __future__ import annotations

import random
from collections import Counter
from decimal import Decimal

from reelflow.operators.changes import last_records
from reelflow.plans import jobs, marts
from reelflow.streaming.category_revenue import LIVE_CATEGORY_REVENUES_SQL, LiveCategoryRevenue, change_records
from tests.fixtures import AT, CREATED, log_record, table
from tests.oracle import assert_same_rows, duck

TABLES = ("ticket_orders", "films", "film_category")
KEYS = {"ticket_orders": "order_id", "films": "film_id", "film_category": "category_id"}


def _film(film, op, position):
    values = (None,) * 6 if op == "delete" else ("A", None, Decimal("9.50"), "PG", None, CREATED)
    return film, *values, AT, op, position


def _link(link, film, name, op, position):
    values = (None,) * 3 if op == "delete" else (film, name, CREATED)
    return link, *values, AT, op, position


# Made-up changes: status changes, a moved order, renamed and deleted categories, a deleted film, repeats,
# and records that share a position.
CHANGES = [
    *[("ticket_orders", log_record(*r)) for r in [(1, "insert", 1, AT, "PENDING"), (1, "update", 4, AT, "PAID"),
                                                  (2, "insert", 2, AT), (2, "delete", 6, AT), (3, "insert", 3, AT), (3, "insert", 3, AT)]],
    ("ticket_orders", log_record(4, "insert", 5, AT, showtime_id=2)), ("ticket_orders", log_record(4, "update", 9, AT, showtime_id=3)),
    ("ticket_orders", log_record(5, "insert", 7, AT)), ("ticket_orders", log_record(5, "insert", 7, AT, tickets=3, price="30.00")),
    *[("films", _film(*r)) for r in [(1, "snapshot", 1), (2, "snapshot", 1), (3, "insert", 2), (2, "update", 5), (3, "delete", 8), (2, "delete", 5)]],
    *[("film_category", _link(*r)) for r in [(1, 1, "Drama", "snapshot", 1), (1, 1, "Sea", "update", 6), (2, 1, "Drama", "insert", 2),
                                             (3, 2, "Comedy", "insert", 3), (4, 3, "Comedy", "insert", 4), (2, None, None, "delete", 9), (5, 1, None, "insert", 7)]],
]


def _logs(spark, changes):
    return [table(spark, f"{name}_log", [row for of, row in changes if of == name]) for name in TABLES]


def _showtimes(spark):
    return table(spark, "showtimes", [(n, film, 1, CREATED, CREATED, AT) for n, film in [(1, 1), (1, 1), (2, 2), (3, 3), (4, None)]])


def _rebuilt(spark, changes):
    now = {name: last_records(log, [KEYS[name]]) for name, log in zip(TABLES, _logs(spark, changes))}
    return Counter(marts.category_revenues(now["film_category"], now["films"], _showtimes(spark), now["ticket_orders"]).collect())


def test_any_order_of_changes_gives_the_rebuilt_mart(spark, tmp_path):
    mixed = random.Random(3).sample(CHANGES, len(CHANGES))
    live, size = LiveCategoryRevenue(spark, str(tmp_path), _showtimes(spark), compact_every=1), 7
    for batch_id, at in enumerate(range(0, len(mixed), size)):
        batch = change_records(*_logs(spark, mixed[at:at + size]))
        live.apply(batch, batch_id)
        if batch_id == 2:
            live.apply(batch, batch_id)       # repeated after a stop
    assert Counter(live.read().collect()) == _rebuilt(spark, CHANGES) != Counter()


def test_a_batch_stopped_between_its_writes_counts_once(spark, tmp_path, monkeypatch):
    live = LiveCategoryRevenue(spark, str(tmp_path), _showtimes(spark))
    live.apply(change_records(*_logs(spark, CHANGES[:9])), 0)
    batch = change_records(*_logs(spark, CHANGES[9:]))

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(live.records, "append", stop)
        try:
            live.apply(batch, 1)
        except RuntimeError:
            pass
    live.apply(batch, 1)
    assert Counter(live.read().collect()) == _rebuilt(spark, CHANGES)


def test_streams_match_sql(spark, odd_dir):
    assert_same_rows(jobs.live_category_revenues(spark, odd_dir), duck(odd_dir), LIVE_CATEGORY_REVENUES_SQL)
