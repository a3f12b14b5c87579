"""Run one job from the command line.

    python -m reelflow --list
    python -m reelflow film_revenues /warehouse/landing --show 20
    python -m reelflow gated_hourly_refresh /warehouse/landing --warehouse /warehouse/out
    python -m reelflow customer_summary /warehouse/landing --output /exports/customer_summary
    python -m reelflow table_state_as_of /warehouse/landing --set instant=2025-07-01T00:00:00+00:00

The landed tables are read from ``<landed_root>/<table>.parquet``.  Stored
results go under ``--warehouse`` (or the session's checkpoint folder).
``--set`` gives a job's own parameters.  A run that stamps its time (``at``)
takes the present unless told otherwise.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from reelflow.plans import jobs
from reelflow.session import build_session


def available_jobs() -> dict:
    """Public functions of ``reelflow.plans.jobs`` taking (spark, root)."""
    found = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "root"]:
            found[name] = fn
    return found


def job_parameters(fn, given: list[str]) -> dict:
    """Values for the job's own parameters from NAME=VALUE texts, in the type of their defaults."""
    own = dict(list(inspect.signature(fn).parameters.items())[2:])
    values = {"at": dt.datetime.now(dt.timezone.utc)} if "at" in own else {}
    for text in given:
        name, _, value = text.partition("=")
        if name not in own:
            raise ValueError(f"{fn.__name__} has no parameter {name!r}; it has: {', '.join(own) or 'none'}")
        kind = str(own[name].annotation)
        if "datetime" in kind:
            values[name] = dt.datetime.fromisoformat(value)
            if values[name].tzinfo is None:
                values[name] = values[name].replace(tzinfo=dt.timezone.utc)
        else:
            values[name] = int(value) if "int" in kind else float(value) if "float" in kind else value
    return values


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="reelflow", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("root", nargs="?", help="folder of landed tables")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--master", default=None)
    parser.add_argument("--shuffle-partitions", type=int, default=None)
    parser.add_argument("--checkpoint-dir", default=None)
    parser.add_argument("--warehouse", default=None)
    parser.add_argument("--show", type=int, default=20, help="rows to print (0: none)")
    parser.add_argument("--output", default=None, help="also write the result as Parquet here")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="a parameter of the job")
    parser.add_argument("--wait", type=float, default=120.0, help="seconds the hourly job waits for the change log")
    args = parser.parse_args(argv)

    registry = available_jobs()
    if args.list or not args.job:
        for name, fn in sorted(registry.items()):
            print(f"{name:32s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in registry or not args.root:
        parser.error(f"unknown job {args.job!r} or missing root; see --list")

    try:
        parameters = job_parameters(registry[args.job], args.set)
    except ValueError as error:
        parser.error(str(error))

    extra = {}
    if args.checkpoint_dir:
        extra["spark.checkpoint.dir"] = args.checkpoint_dir
    if args.warehouse:
        extra["reelflow.warehouse.dir"] = args.warehouse
    spark = build_session(args.master, f"reelflow-{args.job}", args.shuffle_partitions, extra)
    fn = registry[args.job]
    if "wait_timeout_s" in inspect.signature(fn).parameters:
        parameters.setdefault("wait_timeout_s", args.wait)
    result = fn(spark, args.root, **parameters)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    if args.show:
        result.show(args.show, truncate=False)
    # A scheduler sees a failed gate by the exit code.
    failed = fn is jobs.gated_hourly_refresh and not result.filter("step = 'marts' AND NOT ok").isEmpty()
    return 1 if failed else 0


if __name__ == "__main__":
    sys.exit(main())
