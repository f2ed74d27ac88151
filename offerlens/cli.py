"""Command-line interface: ``python -m offerlens COMMAND``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from offerlens.jobs import loading, report
from offerlens.jobs.compaction import compact_offers
from offerlens.jobs.history import CleanHistory
from offerlens.jobs.summary import DailySummary
from offerlens.jobs.sync import FileMirror
from offerlens.plans import get_query_catalogue
from offerlens.session import build_session
from offerlens.sources.daily_files import FOLDER_RULES, read_lines
from offerlens.sources.responses import stream_responses
from offerlens.sources.tables import stream_table
from offerlens.streaming import listings, series
from offerlens.streaming.collector import CsvCollector, TableCollector
from offerlens.streaming.live_table import POLL_INTERVAL, LiveTable
from offerlens.streaming.liveness import LivenessAlerts

COLLECTORS = {"csv": CsvCollector, "parquet": TableCollector}
LIVE_TABLES = {
    "clean-offers": listings.LiveCleanOffers,
    "listing-state": listings.LiveListingState,
    "price-moves": listings.LivePriceMoves,
    "machine-sessions": listings.LiveMachineSessions,
    "price-bands": series.LivePriceBands,
    "spread-bands": series.LiveSpreadBands,
    "sliding-supply": series.LiveSlidingSupply,
}


def _sync_files(lines: DataFrame, folder: str) -> DataFrame:
    return FileMirror(lines.sparkSession, folder).sync(lines)


def _merge_history(lines: DataFrame, folder: str) -> DataFrame:
    history = CleanHistory(lines.sparkSession, folder)
    history.merge_files(lines, FOLDER_RULES)
    return history.read()


def _refresh_summary(lines: DataFrame, folder: str) -> DataFrame:
    return DailySummary(lines.sparkSession, folder, FOLDER_RULES).refresh(lines)


_validate = partial(loading.validate_daily_csv, rules=FOLDER_RULES)
_load = partial(loading.load_daily_csv, rules=FOLDER_RULES)
_analyze = partial(report.analyze_market, rules=FOLDER_RULES)

FILE_JOBS = {
    "sync": (_sync_files, "Make a stored copy equal to the daily files."),
    "validate": (_validate, "Count the damage per file; quarantine bad lines."),
    "load": (_load, "Load the daily files into a typed table."),
    "merge": (_merge_history, "Merge the daily files into a stored clean history."),
    "summarise": (_refresh_summary, "Refresh a stored daily summary."),
    "analyze": (_analyze, "Write the market report."),
}


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="offerlens", description="GPU rental market analytics."
    )
    parser.add_argument(
        "--show", type=int, default=20, metavar="N", help="result rows to print"
    )
    commands = parser.add_subparsers(dest="command", required=True)

    commands.add_parser("list", help="List the named queries.")
    query = commands.add_parser(
        "query", help="Run a named query on a folder of tables."
    )
    query.add_argument("name", choices=get_query_catalogue(), metavar="name")
    query.add_argument("data_dir")
    query.add_argument("--output", help="a new folder for the whole result, as Parquet")

    for name, (_, help_text) in FILE_JOBS.items():
        command = commands.add_parser(name, help=help_text)
        command.add_argument(
            "files", help="a folder of daily CSV files, or a copy made by sync"
        )
        command.add_argument("output")
        if name == "load":
            command.add_argument(
                "--strict", action="store_true", help="fail on a bad timestamp"
            )
    compact = commands.add_parser(
        "compact", help="Merge a collected table's small files."
    )
    compact.add_argument("folder", help="the output of collect --format parquet")

    collect = commands.add_parser(
        "collect", help="Turn landed responses into daily offers."
    )
    collect.add_argument("--format", choices=COLLECTORS, default="csv")
    watch = commands.add_parser(
        "watch", help="Keep liveness alerts on landed responses."
    )
    for command in (collect, watch):
        command.add_argument("landing", help="the folder of landed JSON responses")
    follow = commands.add_parser(
        "follow", help="Keep a live table current on the offers table."
    )
    follow.add_argument("table", choices=LIVE_TABLES)
    follow.add_argument("data_dir")
    for command in (collect, watch, follow):
        command.add_argument("output")
        command.add_argument(
            "--every", default=POLL_INTERVAL, help="default: %(default)s"
        )
        command.add_argument("--once", action="store_true", help="catch up and stop")
    return parser


def _read_input_lines(spark: SparkSession, folder: str) -> DataFrame:
    mirror = FileMirror(spark, folder)
    return mirror.read() if mirror.table.partitions() else read_lines(spark, folder)


def _run_live_table(
    table: LiveTable, stream: DataFrame, args: argparse.Namespace
) -> DataFrame:
    table.start(stream, None if args.once else args.every).awaitTermination()
    return table.read()


def run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Execute a parsed command and return its result."""
    if args.command == "query":
        result = get_query_catalogue()[args.name](spark, args.data_dir)
        if not args.output:
            return result
        result.write.parquet(args.output)
        return spark.read.parquet(args.output)
    if args.command in FILE_JOBS:
        job, _ = FILE_JOBS[args.command]
        job_kwargs = {"strict": args.strict} if "strict" in args else {}
        return job(_read_input_lines(spark, args.files), args.output, **job_kwargs)
    if args.command == "compact":
        return compact_offers(spark, args.folder)
    if args.command == "follow":
        table = LIVE_TABLES[args.table](spark, args.output)
        return _run_live_table(
            table, stream_table(spark, args.data_dir, "offers"), args
        )
    table_cls = LivenessAlerts if args.command == "watch" else COLLECTORS[args.format]
    responses = stream_responses(spark, args.landing)
    return _run_live_table(table_cls(spark, args.output), responses, args)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in ``argv`` and print the first rows of its result."""
    args = _parser().parse_args(argv)
    if args.command == "list":
        for name, query in get_query_catalogue().items():
            print(f"{name:30}{inspect.getdoc(query)}")
        return
    spark = SparkSession.getActiveSession() or build_session()
    run(spark, args).show(args.show, truncate=False)
