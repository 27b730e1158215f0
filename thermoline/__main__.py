"""Command-line runner.

``python -m thermoline <job> <table folder> [--out PATH] [--as-of TIME] [--sql TEXT]``
    Runs one job of :mod:`thermoline.plans.jobs` or
    :mod:`thermoline.plans.streams` over a table folder. With ``--out`` the
    result is written as Parquet; otherwise its first rows are printed.
    ``--as-of`` (ISO time, UTC when no zone is given) sets the instant of
    the live reports; ``--sql`` gives ``sql_query`` its statement. ``--list``
    names every job.

``python -m thermoline ingest <landed folder> <landing folder> [--consumer NAME] [--once]``
    Lands every topic of the message log and the line feed, each decoded by
    its own format, into the readings table, quarantine and batch counts
    under the landing folder; one micro-batch per second until stopped, or
    everything available with ``--once``.

``python -m thermoline monitor <readings table> <report folder> [--every SECONDS] [--seconds N]``
    Writes the threshold report over the live readings at every tick until
    stopped (or for ``N`` seconds).
"""

from __future__ import annotations

import argparse
import inspect
import sys
from datetime import datetime

from thermoline.plans import jobs, streams
from thermoline.session import build_session


def available_jobs() -> dict:
    found = {}
    for module in (jobs, streams):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters.values())
            runnable = [p.name for p in params[:2]] == ["spark", "folder"] and all(
                p.default is not inspect.Parameter.empty for p in params[2:]
            )
            if fn.__module__ == module.__name__ and not name.startswith("_") and runnable:
                found[name] = fn
    return found


def run_job(argv: list[str]) -> None:
    parser = argparse.ArgumentParser(prog="thermoline", description="Run one job over a table folder.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("folder", nargs="?")
    parser.add_argument("--out", help="write the result as Parquet here")
    parser.add_argument("--rows", type=int, default=20, help="rows to print without --out")
    parser.add_argument("--as-of", help="instant of the live reports (ISO time)")
    parser.add_argument("--sql", help="statement text for sql_query (tables: readings, sensors)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    registry = available_jobs()
    if args.list or not args.job:
        for name, fn in sorted(registry.items()):
            print(f"{name:30s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return
    if args.job not in registry or not args.folder:
        parser.error(f"unknown job {args.job!r} or missing folder; see --list")
    job = registry[args.job]
    options = {}
    if args.as_of:
        if "as_of" not in inspect.signature(job).parameters:
            parser.error(f"{args.job} takes no --as-of")
        options["as_of"] = datetime.fromisoformat(args.as_of)
    if args.sql:
        if "text" not in inspect.signature(job).parameters:
            parser.error(f"{args.job} takes no --sql")
        options["text"] = args.sql
    spark = build_session()
    result = job(spark, args.folder, **options)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.rows, truncate=False)


def run_ingest(argv: list[str]) -> None:
    from thermoline.operators.feeds import all_feeds
    from thermoline.schemas import MESSAGES, SOCKET_LINES
    from thermoline.sources.streams import stream_table
    from thermoline.streaming.ingest import FEED_IDENTITY, Landing, start_feed_ingest

    parser = argparse.ArgumentParser(prog="thermoline ingest", description="Land every feed continuously.")
    parser.add_argument("landed", help="folder where messages and socket_lines land")
    parser.add_argument("landing", help="folder for readings, quarantine, counts and checkpoints")
    parser.add_argument("--consumer", default="all-feeds", help="consumer name (keeps its progress)")
    parser.add_argument("--once", action="store_true", help="take everything available, then stop")
    parser.add_argument(
        "--max-files", type=int, default=1000,
        help="landed files per table per micro-batch, so a backlog is taken in bounded batches",
    )
    args = parser.parse_args(argv)
    spark = build_session()
    bound = {"max_files_per_trigger": args.max_files}
    feed = all_feeds(
        stream_table(spark, args.landed, "messages", MESSAGES, **bound),
        stream_table(spark, args.landed, "socket_lines", SOCKET_LINES, **bound),
    )
    query = start_feed_ingest(feed, Landing.under(args.landing), args.consumer, FEED_IDENTITY, once=args.once)
    query.awaitTermination()


def run_monitor(argv: list[str]) -> None:
    from thermoline.sources.tables import read_readings
    from thermoline.streaming.monitor import start_monitor

    parser = argparse.ArgumentParser(prog="thermoline monitor", description="Standing threshold report.")
    parser.add_argument("readings", help="the readings table (file or folder)")
    parser.add_argument("reports", help="folder for the reports")
    parser.add_argument("--every", type=int, default=4, help="seconds between ticks")
    parser.add_argument("--seconds", type=int, help="stop after this many seconds (default: run on)")
    args = parser.parse_args(argv)
    spark = build_session()
    query = start_monitor(
        spark,
        lambda: read_readings(spark, args.readings),
        args.reports,
        f"{args.reports}/_checkpoint",
        interval=f"{args.every} seconds",
    )
    if args.seconds is None:
        query.awaitTermination()
    else:
        query.awaitTermination(args.seconds)
        query.stop()


def main(argv: list[str] | None = None) -> None:
    argv = sys.argv[1:] if argv is None else argv
    commands = {"ingest": run_ingest, "monitor": run_monitor}
    if argv and argv[0] in commands:
        commands[argv[0]](argv[1:])
    else:
        run_job(argv)


if __name__ == "__main__":
    main()
