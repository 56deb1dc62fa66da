"""Command-line interface: ``python -m courselake COMMAND --help``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from courselake.functions.dates import DayRange
from courselake.plans.bronze import history, incremental
from courselake.plans.gold import daily as gold_daily
from courselake.plans.gold.reports import search_courses
from courselake.plans.layers import run_gated_layers, run_layers, run_with_fresh_pages
from courselake.plans.pages.fetch import refetch_due_pages
from courselake.plans.quality.landing import quarantine_lines
from courselake.plans.quality.rules import course_rules
from courselake.plans.silver import daily as silver_daily
from courselake.plans.silver.compaction import compact
from courselake.session import build_session
from courselake.sources.catalogue import copy_input, read_input
from courselake.sources.lake import Lake
from courselake.sources.landing import Landing
from courselake.sources.web import with_redirects, http_get
from courselake.streaming.bronze import ingest_files

_QUERY_PACKAGES = [
    "plans.bronze",
    "plans.pages",
    "plans.silver",
    "plans.gold",
    "plans.quality",
    "plans.search",
    "plans.models",
    "streaming",
    "plans.adhoc",
]

_OPTIONS = {
    "name": {"help": "a name that the command 'list' shows"},
    "term": {"help": "the text to look for in titles"},
    "statement": {"help": "for example: SELECT * FROM gold.category_summary"},
    "--data": {"required": True, "help": "the folder of input tables"},
    "--landing": {
        "required": True,
        "help": "the landing folder, with one subfolder per source",
    },
    "--run-id": {
        "required": True,
        "help": "names the run; give it again to go on after a stop",
    },
    "--fetch": {
        "action": "store_true",
        "help": "request pages from the web, not from the log",
    },
    "--gate": {
        "type": float,
        "help": "publish only if at most this share of rows fails a rule",
    },
    "--at": {
        "required": True,
        "type": datetime.fromisoformat,
        "help": "the run's time, in UTC",
    },
    "--day": {"required": True, "type": date.fromisoformat, "help": "the load date"},
    "--through": {"type": date.fromisoformat, "help": "the last load date of a range"},
    "--table": {"default": "courses", "help": "the silver table"},
    "--output": {"help": "a new folder to write the result to, as Parquet"},
}


def get_named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all queries that run on a directory of input tables, keyed by name."""
    modules = [
        import_module(f"courselake.{package}.queries") for package in _QUERY_PACKAGES
    ]
    return {
        name: query
        for module in modules
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }


def _run(spark: SparkSession, lake: Lake, given: argparse.Namespace) -> DataFrame:
    """Build bronze, silver and gold from the CSV landing files."""
    sources = read_input(spark, given.data, "course_sources")
    if given.fetch:
        pages = with_redirects(http_get)
    else:
        pages = read_input(spark, given.data, "course_pages")
    run_args = (lake, Landing(spark, given.landing), sources, pages, given.run_id)
    if given.gate is None:
        return run_layers(*run_args)
    return run_gated_layers(*run_args, course_rules(), given.gate)


def _refresh(spark: SparkSession, lake: Lake, given: argparse.Namespace) -> DataFrame:
    """Refetch the pages referenced by the bronze table, and rebuild silver and gold."""
    return run_with_fresh_pages(lake, given.run_id, with_redirects(http_get))


def _refetch(spark: SparkSession, lake: Lake, given: argparse.Namespace) -> DataFrame:
    """Fetch missing, failed or stale pages and append them to the lake's page log."""
    copy_input(lake.bronze.table("page_log"), given.data, "course_pages")
    return refetch_due_pages(
        lake, read_input(spark, given.data, "course_loads"), given.at
    ).drop("html")


def _check_landing(
    spark: SparkSession, lake: Lake, given: argparse.Namespace
) -> DataFrame:
    """Quarantine corrupt lines from the landing files."""
    lines = Landing(spark, given.landing).numbered_lines()
    return quarantine_lines(
        lake, lines, read_input(spark, given.data, "course_sources")
    )


def _ingest(spark: SparkSession, lake: Lake, given: argparse.Namespace) -> DataFrame:
    """Append new CSV, JSON and XML landing files to bronze."""
    sources = read_input(spark, given.data, "course_sources")
    landing = Landing(spark, given.landing)
    return incremental.load_new_files(lake, landing, sources, given.day, given.run_id)


def _stream_landing(
    spark: SparkSession, lake: Lake, given: argparse.Namespace
) -> DataFrame:
    """Stream newly landed CSV files into bronze."""
    sources = read_input(spark, given.data, "course_sources")
    return ingest_files(lake, Landing(spark, given.landing), sources)


def _daily(spark: SparkSession, lake: Lake, given: argparse.Namespace) -> DataFrame:
    """Append one load date or a date range to the daily bronze, silver and gold tables."""
    days = DayRange(given.day, given.through or given.day)
    loads = history.append_days(
        lake, read_input(spark, given.data, "course_loads"), days
    )
    pages = read_input(spark, given.data, "course_pages")
    silver_daily.append_days(lake, loads, pages, given.run_id, days)
    return gold_daily.append_days(lake, loads, days)


def _compact(spark: SparkSession, lake: Lake, given: argparse.Namespace) -> DataFrame:
    """Compact a silver table by category into a few evenly sized files."""
    return compact(lake.silver.table(given.table))


def _search(spark: SparkSession, lake: Lake, given: argparse.Namespace) -> DataFrame:
    """Find the top five courses by enrollment whose title contains the search term."""
    matches = search_courses(
        lake.silver.table("courses").read(), given.term, literal=True
    )
    return matches.select("title", "author_name", "latest_enroll", "link")


def _sql(spark: SparkSession, lake: Lake, given: argparse.Namespace) -> DataFrame:
    """Run a Spark SQL statement against the lake's tables."""
    lake.refresh()
    return spark.sql(given.statement)


def _query(spark: SparkSession, lake: Lake, given: argparse.Namespace) -> DataFrame:
    """Run a named query against the input tables. Without --lake, no tables are persisted."""
    query = get_named_queries()[given.name]
    if "lake" in inspect.signature(query).parameters:
        return query(spark, given.data, lake=lake)
    return query(spark, given.data)


_COMMANDS = {
    "run": (_run, ["--data", "--landing", "--run-id", "--fetch", "--gate"]),
    "refresh": (_refresh, ["--run-id"]),
    "refetch": (_refetch, ["--data", "--at"]),
    "check-landing": (_check_landing, ["--data", "--landing"]),
    "ingest": (_ingest, ["--data", "--landing", "--day", "--run-id"]),
    "stream-landing": (_stream_landing, ["--data", "--landing"]),
    "daily": (_daily, ["--data", "--day", "--through", "--run-id"]),
    "compact": (_compact, ["--table"]),
    "search": (_search, ["term"]),
    "sql": (_sql, ["statement"]),
    "query": (_query, ["name", "--data"]),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="courselake")
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="Show the named queries.")
    for name, (action, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        subparser.add_argument(
            "--lake", required=action is not _query, help="the lake's root folder"
        )
        subparser.add_argument(
            "--prefix", default="", help="what the databases' names start with"
        )
        for option in [*options, "--output"]:
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, then preview the result or write it in full to ``--output``."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, query in get_named_queries().items():
            print(f"{name:32}{query.__doc__.splitlines()[0].replace('``', '')}")
        return
    if args.command == "query" and args.name not in get_named_queries():
        parser.error(
            f"there is no query {args.name!r}; the command 'list' shows them all"
        )
    logging.basicConfig()
    logging.getLogger("courselake").setLevel(logging.INFO)
    spark = build_session()
    lake = Lake(spark, args.lake, args.prefix) if args.lake else Lake.temporary(spark)
    result = args.action(spark, lake, args)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=60)
