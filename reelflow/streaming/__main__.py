"""Run the change-log streams continuously.

    python -m reelflow.streaming open     --url U --table T --feed F --log L --checkpoint C [--every "1 minute"]
    python -m reelflow.streaming capture  --feed F --log L --checkpoint C [--every "1 minute"]
    python -m reelflow.streaming upsert   --log L --state S --checkpoint C [--every "1 minute"]
    python -m reelflow.streaming monthly  --log L --state S --monthly M --checkpoint C [--every ...]

``open`` copies a table from its database in chunks, without stopping changes there, and
then goes on as ``capture``, which appends decoded change records landing in the feed folder to
the change log; ``upsert`` keeps the current-state table of ticket orders;
``monthly`` keeps monthly paid revenue of the current orders (and its own
state table).  Without ``--every`` a stream processes what is available
and stops, which suits a scheduler that starts it periodically.
"""

from __future__ import annotations

import argparse
import sys

from reelflow.session import build_session
from reelflow.sources.store import CurrentStateTable, VersionedTable
from reelflow.specs import SPECS
from reelflow.streaming.change_log import ChangeLog
from reelflow.streaming.chunked_copy import copy_from_database
from reelflow.streaming.upsert import monthly_revenue_stream, upsert_stream


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="reelflow.streaming", description=__doc__.splitlines()[0])
    parser.add_argument("stream", choices=["open", "capture", "upsert", "monthly"])
    parser.add_argument("--feed")
    parser.add_argument("--log", required=True)
    parser.add_argument("--table", default="ticket_orders", help="the table whose changes are captured")
    parser.add_argument("--url", help="JDBC address of the table's database")
    parser.add_argument("--chunks", type=int, default=16)
    parser.add_argument("--state")
    parser.add_argument("--monthly")
    parser.add_argument("--checkpoint", required=True)
    parser.add_argument("--every", default=None, help="processing-time trigger, e.g. '1 minute'")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)

    spark = build_session(args.master, f"reelflow-{args.stream}",
                          extra={"spark.checkpoint.dir": f"{args.checkpoint.rstrip('/')}/stages"})
    log = ChangeLog(spark, args.log, args.checkpoint, SPECS[f"{args.table}_log"])
    if args.stream == "open":
        if not (args.feed and args.url):
            parser.error("open needs --feed and --url")
        query = copy_from_database(spark, args.url, args.table, args.feed, log, args.chunks, processing_time=args.every)
    elif args.stream == "capture":
        if not args.feed:
            parser.error("capture needs --feed")
        query = log.capture(args.feed, processing_time=args.every)
    elif args.stream == "upsert":
        if not args.state:
            parser.error("upsert needs --state")
        query = upsert_stream(log.read_stream(), CurrentStateTable(spark, args.state),
                              f"{args.checkpoint.rstrip('/')}/upsert", args.every)
    else:
        if not (args.state and args.monthly):
            parser.error("monthly needs --state and --monthly")
        query = monthly_revenue_stream(log.read_stream(), CurrentStateTable(spark, args.state),
                                       VersionedTable(spark, args.monthly),
                                       f"{args.checkpoint.rstrip('/')}/monthly", args.every)
    query.awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
