"""Command-line interface for running jobs, checking job status and running predefined queries."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date
from itertools import chain

from pyspark.sql import DataFrame, SparkSession

import afterbell
from afterbell.plans.extract import run_extract
from afterbell.plans.load import LoadMode, run_load, get_tick_tables
from afterbell.plans.maintenance import compact
from afterbell.plans.nightly import run_end_of_day
from afterbell.plans.report import (
    export_report,
    preview_report,
    read_report,
    refresh_report,
    run_report,
)
from afterbell.plans.withdrawal import withdraw
from afterbell.schemas import QUOTE, TRADE
from afterbell.settings import Settings
from afterbell.sources.staging import bad_records, read_staged_events
from afterbell.sources.status import StatusTable

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_PACKAGES = ("audits", "market", "models", "plans", "sources", "streaming")
# Readers for the job output tables, keyed by the table name passed to `show`.
_TABLES: dict[str, Callable[[SparkSession, Settings], DataFrame]] = {
    "staging": lambda spark, settings: read_staged_events(spark, settings.staging),
    "bad-records": lambda spark, settings: bad_records(
        read_staged_events(spark, settings.staging)
    ),
    "trades": lambda spark, settings: get_tick_tables(spark, settings)[TRADE].read(),
    "quotes": lambda spark, settings: get_tick_tables(spark, settings)[QUOTE].read(),
    "report": read_report,
    "status": lambda spark, settings: StatusTable(spark, settings.status).read(),
}


def discover_queries() -> dict[str, Query]:
    """Find the public tick data functions that take `(spark, data_dir)`, excluding the `read_*` table readers."""
    packages = [
        importlib.import_module(f"afterbell.{name}") for name in _QUERY_PACKAGES
    ]
    queries = {}
    for module_info in chain.from_iterable(
        pkgutil.iter_modules(pkg.__path__, f"{pkg.__name__}.") for pkg in packages
    ):
        for name, function in inspect.getmembers(
            importlib.import_module(module_info.name), inspect.isfunction
        ):
            parameters = inspect.signature(function).parameters.values()
            required_params = [
                param.name for param in parameters if param.default is param.empty
            ]
            is_candidate = (
                function.__module__ == module_info.name
                and not name.startswith(("_", "read_"))
            )
            if is_candidate and required_params == ["spark", "data_dir"]:
                queries[name] = function
    return queries


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(prog="afterbell", description=afterbell.__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_job(name: str, summary: str) -> argparse.ArgumentParser:
        command = subparsers.add_parser(name, help=summary, description=summary)
        command.add_argument(
            "settings", help="TOML file with the folders and the earlier date"
        )
        return command

    run = add_job("run", "extract, load and report")
    extract = add_job("extract", "stage the landed files")
    load = add_job("load", "store the staged trades and quotes by date")
    report = add_job("report", "write the movement report")
    compaction = add_job("compact", "keep one stored row per event")
    for command in (run, extract):
        command.add_argument(
            "--resume",
            action="store_true",
            help="skip deliveries with a recorded success",
        )
    for command in (run, report, compaction):
        command.add_argument(
            "--date",
            type=date.fromisoformat,
            help="the trade date to report or compact",
        )
    load.add_argument(
        "--mode", type=LoadMode, choices=list(LoadMode), default=LoadMode.MERGE
    )
    add_job("refresh", "rebuild the report dates that changed ticks have outdated")
    add_job("withdraw", "back a faulty delivery out of all tables").add_argument(
        "label", help="such as csv_2020-08-06"
    )
    add_job("show", "print a table's schema, first rows and row count").add_argument(
        "table", choices=list(_TABLES)
    )
    add_job("preview", "show the first report rows and the row count")
    add_job("export", "write the numbered report in published order").add_argument(
        "output", help="a new folder"
    )
    add_job("status", "show the newest status of a job").add_argument("job_id")

    subparsers.add_parser("queries", help="list the ready-made queries")
    query = subparsers.add_parser(
        "query", help="run a ready-made query on a data folder"
    )
    query.add_argument("name", choices=sorted(discover_queries()), metavar="name")
    query.add_argument(
        "data_dir", help="folder that holds the tables as <table>.parquet"
    )
    query.add_argument(
        "--output",
        help="write the result to this new Parquet folder instead of showing it",
    )
    return parser


def execute(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a parsed command that requires a Spark session."""
    if args.command == "query":
        result_df = discover_queries()[args.name](spark, args.data_dir)
        if args.output:
            result_df.write.parquet(args.output)
        else:
            result_df.printSchema()
            result_df.show(truncate=False)
        return

    settings = Settings.from_toml(args.settings)
    match args.command:
        case "run":
            run_end_of_day(spark, settings, args.resume, args.date)
        case "extract":
            run_extract(spark, settings, args.resume)
        case "load":
            run_load(spark, settings, args.mode)
        case "report":
            run_report(spark, settings, args.date)
        case "refresh":
            refresh_report(spark, settings)
        case "withdraw":
            withdraw(spark, settings, args.label).show(truncate=False)
        case "compact":
            for table in get_tick_tables(spark, settings).values():
                compact(table, [args.date] if args.date else None)
        case "show":
            table_df = _TABLES[args.table](spark, settings)
            table_df.printSchema()
            table_df.show(truncate=False)
            print(f"{table_df.count()} rows")
        case "preview":
            preview_report(spark, settings).show(truncate=False)
        case "export":
            export_report(spark, settings, args.output)
        case "status":
            StatusTable(spark, settings.status).lookup(args.job_id).show(truncate=False)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Master, memory and storage credentials come from the Spark configuration."""
    args = build_parser().parse_args(argv)
    if args.command == "queries":
        for name, query in sorted(discover_queries().items()):
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("afterbell").setLevel(logging.INFO)
    with SparkSession.builder.appName(
        f"afterbell {args.command}"
    ).getOrCreate() as spark:
        execute(spark, args)
