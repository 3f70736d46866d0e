"""Command-line interface with one subcommand per job, for scheduled or manual runs.

Every load is idempotent, so a scheduler can safely retry one that failed.
"""

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from daybook.databases.base import Database
from daybook.databases.jdbc import JdbcDatabase
from daybook.databases.sqlite import SqliteDatabase
from daybook.dates import DEFAULT_LOOKBACK_DAYS, DateRange
from daybook.plans import backfill, compaction, daily, recovery, source_setup
from daybook.queries.catalog import all_queries
from daybook.reports.validation import (
    union_checks,
    build_audit_checks,
    reconcile_summary,
    build_standard_checks,
)
from daybook.session import get_cluster_session, get_local_session
from daybook.sinks import catalog
from daybook.sinks.append_only import FeedArchive
from daybook.sinks.event_store import EventStore
from daybook.sinks.ledger import Ledger
from daybook.sinks.targets import DetailTable, Targets
from daybook.sources.batch_files import read_lines
from daybook.sources.database import read_window, snapshot_feed
from daybook.sources.tables import read_any_feed, read_detail, read_run_log
from daybook.storage import checkpoint
from daybook.streaming.ingestion import HourlyIngestion, LateDateTracker
from daybook.streaming.landing import MessageLanding
from daybook.streaming.orders import EventDedup, LiveDetail, LiveSummary
from daybook.streaming.payments import PaymentTimeouts
from daybook.streaming.sessions import DeliverySessions

_MAX_DISPLAY_ROWS = 30
# The only check whose output grows with the number of orders. All others are shown in full.
_OPEN_ENDED_CHECK = "duplicate_order"

_STREAMS = {
    "events": EventDedup,
    "summary": LiveSummary,
    "hourly": HourlyIngestion,
    "late-dates": LateDateTracker,
    "payments": PaymentTimeouts,
    "sessions": DeliverySessions,
    "queue-landing": MessageLanding,
    "queue-detail": LiveDetail,
}

_DATE = {"required": True, "type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
_OPTIONS = {
    "--feed": {
        "required": True,
        "help": "Parquet file or folder with the raw or typed feed",
    },
    "--source-db": {
        "required": True,
        "help": "SQLite file or JDBC URL with the table orders_raw",
    },
    "--root": {"required": True, "help": "folder under which the job keeps its tables"},
    "--summary-db": {
        "help": "SQLite file or JDBC URL that takes the summary instead of the root"
    },
    "--date": {**_DATE, "help": "the run date, which is the last day of the window"},
    "--first": {**_DATE, "help": "the first run date"},
    "--last": {**_DATE, "help": "the last run date"},
    "--lookback": {
        "type": int,
        "default": DEFAULT_LOOKBACK_DAYS,
        "help": "days before a run date",
    },
    "--window-only": {
        "action": "store_true",
        "help": "give late dates partial figures, cheaply",
    },
    "--run-log": {
        "required": True,
        "help": "Parquet file or folder with the scheduler's log",
    },
    "--delivery": {
        "required": True,
        "help": "a name by which a repeated delivery is recognised",
    },
    "--files": {"required": True, "help": "folder of comma-separated batch files"},
    "--detail": {
        "required": True,
        "help": "folder of typed rows, partitioned by business date",
    },
    "--database": {
        "default": "orders",
        "help": "the catalog's database that gets the tables",
    },
    "--before": {
        **_DATE,
        "help": "the first date that is still being loaded, and is left alone",
    },
    "--inbox": {"required": True, "help": "folder in which new Parquet files appear"},
    "--every": {"help": "keep running at an interval such as '5 minutes'"},
    "--data": {
        "required": True,
        "help": "folder with orders_raw.parquet and the other tables",
    },
    "--out": {
        "help": "write the result to this new Parquet folder instead of showing its start"
    },
    "job": {"choices": _STREAMS},
    "query": {
        "choices": all_queries(),
        "metavar": "QUERY",
        "help": "one of: %(choices)s",
    },
}


def _run(spark: SparkSession, args: Namespace) -> None:
    """Load a run date's lookback window and repair the dates affected by late-arriving rows."""
    job = daily.run_window if args.window_only else daily.run_with_repair
    job(
        read_any_feed(spark, args.feed), _targets(spark, args), args.date, args.lookback
    )


def _run_from_db(spark: SparkSession, args: Namespace) -> None:
    """Same as run, but read from a relational source."""
    source = _database(spark, args.source_db)
    targets = _targets(spark, args)
    if args.window_only:
        window_df = read_window(source, DateRange.lookback(args.date, args.lookback))
        daily.run_window(window_df, targets, args.date, args.lookback)
    else:
        daily.run_with_repair(snapshot_feed(source), targets, args.date, args.lookback)


def _rebuild(spark: SparkSession, args: Namespace) -> None:
    """Recompute the detail and summary tables from the full feed."""
    daily.rebuild(_feed(spark, args), _targets(spark, args))


def _catch_up(spark: SparkSession, args: Namespace) -> None:
    """Execute missed runs one at a time, oldest first."""
    feed = _feed(spark, args)
    run_dates = DateRange(args.first, args.last)
    recovery.catch_up_runs(feed, _targets(spark, args), run_dates, args.lookback)


def _resume(spark: SparkSession, args: Namespace) -> None:
    """Load the windows of the run dates that never succeeded."""
    feed = _feed(spark, args)
    run_log = read_run_log(spark, args.run_log)
    completed_runs = Ledger(spark, f"{args.root}/resumed_runs")
    recovery.resume_runs(
        feed, run_log, _targets(spark, args), completed_runs, args.lookback
    )


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Compute each run date's summary from its own lookback window, in a single job."""
    feed = _feed(spark, args)
    run_dates = DateRange(args.first, args.last)
    _write_or_show(
        backfill.build_run_summaries(feed, run_dates, args.lookback), args.out
    )


def _merge(spark: SparkSession, args: Namespace) -> None:
    """Upsert one delivery into the event store and update the detail and summary tables."""
    store = EventStore(spark, f"{args.root}/events", _targets(spark, args))
    store.merge(read_any_feed(spark, args.feed), args.delivery)


def _archive(spark: SparkSession, args: Namespace) -> None:
    """Append one delivery to the archive, unless it is already archived."""
    archive = FeedArchive(spark, f"{args.root}/archive")
    archive.append(read_any_feed(spark, args.feed), args.delivery)


def _load_files(spark: SparkSession, args: Namespace) -> None:
    """Recreate the source table from batch files, quarantining malformed lines."""
    lines = read_lines(spark, args.files)
    source_setup.load_batch_files(lines, f"{args.root}/feed", f"{args.root}/malformed")


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on the files that have arrived since it last stopped."""
    _STREAMS[args.job](spark, args.root).drain(args.inbox, args.every)


def _validate(spark: SparkSession, args: Namespace) -> None:
    """Run all ten data quality checks on a stored detail table."""
    detail = read_detail(spark, args.detail)
    checks = build_standard_checks(detail) | build_audit_checks(detail)
    if args.out:
        union_checks(checks).write.parquet(args.out)
        return
    for name, check in checks.items():
        check = checkpoint(check)
        print(f"{name}: {(count := check.count())} rows")
        _show(check, _MAX_DISPLAY_ROWS if name == _OPEN_ENDED_CHECK else count)


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Register the detail and summary tables in the catalog, with only the dates that have rows."""
    catalog.publish(spark, args.root, args.database)


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact small files in date partitions that are no longer being loaded."""
    read_detail(spark, args.detail)
    compaction.compact(DetailTable(spark, args.detail), args.before)


def _reconcile(spark: SparkSession, args: Namespace) -> None:
    """Reconcile the summary and detail tables; show the mismatches and fail if there are any."""
    targets = _targets(spark, args)
    mismatches = checkpoint(
        reconcile_summary(targets.detail.read(), targets.summary.read())
    )
    if count := mismatches.count():
        _show(mismatches)
        raise SystemExit(f"the summary and the detail disagree on {count} keys")


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query on a directory of tables."""
    _write_or_show(all_queries()[args.query](spark, args.data), args.out)


_TARGET_OPTIONS = ("--root", "--summary-db")
_SINGLE_RUN_OPTIONS = ("--date", "--lookback", "--window-only")
_SOURCE_OPTION = "--feed|--source-db"
_COMMANDS: dict[
    str, tuple[Callable[[SparkSession, Namespace], None], Sequence[str]]
] = {
    "run": (_run, ["--feed", *_TARGET_OPTIONS, *_SINGLE_RUN_OPTIONS]),
    "run-from-db": (
        _run_from_db,
        ["--source-db", *_TARGET_OPTIONS, *_SINGLE_RUN_OPTIONS],
    ),
    "rebuild": (_rebuild, [_SOURCE_OPTION, *_TARGET_OPTIONS]),
    "catch-up": (
        _catch_up,
        [_SOURCE_OPTION, *_TARGET_OPTIONS, "--first", "--last", "--lookback"],
    ),
    "resume": (_resume, [_SOURCE_OPTION, "--run-log", *_TARGET_OPTIONS, "--lookback"]),
    "backfill": (
        _backfill,
        [_SOURCE_OPTION, "--first", "--last", "--lookback", "--out"],
    ),
    "merge": (_merge, ["--feed", "--delivery", *_TARGET_OPTIONS]),
    "archive": (_archive, ["--feed", "--delivery", "--root"]),
    "load-files": (_load_files, ["--files", "--root"]),
    "stream": (_stream, ["job", "--inbox", "--root", "--every"]),
    "validate": (_validate, ["--detail", "--out"]),
    "reconcile": (_reconcile, _TARGET_OPTIONS),
    "publish": (_publish, ["--root", "--database"]),
    "compact": (_compact, ["--detail", "--before"]),
    "query": (_query, ["query", "--data", "--out"]),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("daybook").setLevel(logging.INFO)
    spark = get_local_session(args.local) if args.local else get_cluster_session()
    recovery.run_with_retries(lambda: args.command(spark, args), args.retries)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="daybook", description=__doc__)
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine alone"
    )
    parser.add_argument(
        "--retries", type=int, default=0, help="further tries, two minutes apart"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (command, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for option in options:
            _add_option(subparser, option)
    return parser


def _add_option(parser: argparse.ArgumentParser, option: str) -> None:
    """Add an option, or a required mutually exclusive group for options separated by '|'."""
    if "|" not in option:
        parser.add_argument(option, **_OPTIONS[option])
        return
    group = parser.add_mutually_exclusive_group(required=True)
    for name in option.split("|"):
        group.add_argument(name, help=_OPTIONS[name]["help"])


def _feed(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.source_db:
        return snapshot_feed(_database(spark, args.source_db))
    return read_any_feed(spark, args.feed)


def _database(spark: SparkSession, location: str) -> Database:
    if location.startswith("jdbc:"):
        return JdbcDatabase(spark, location)
    return SqliteDatabase(spark, location)


def _targets(spark: SparkSession, args: Namespace) -> Targets:
    database = _database(spark, args.summary_db) if args.summary_db else None
    return Targets.under(spark, args.root, database)


def _write_or_show(result: DataFrame, output_path: str | None) -> None:
    if output_path:
        result.write.parquet(output_path)
    else:
        _show(result)


def _show(result: DataFrame, max_rows: int = _MAX_DISPLAY_ROWS) -> None:
    result.orderBy(
        *(name for name, dtype in result.dtypes if "map<" not in dtype)
    ).show(max_rows, 40)
