"""Command-line interface: one subcommand per job, with options derived from its signature."""

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from importlib import import_module
from types import NoneType
from typing import Literal, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from shopsignal import jobs, models, plans
from shopsignal.jobs import (
    attribution,
    audience,
    behavior,
    corrections,
    ingestion,
    leaderboards,
)
from shopsignal.jobs import logins, orders, summary, topic, web
from shopsignal.jobs.console import run_print
from shopsignal.session import build_session
from shopsignal.sources.outputs import Table
from shopsignal.streaming.job import Schedule, StreamJob

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return all public functions that take exactly ``(spark, data_dir)``, keyed by name."""
    modules = (
        import_module(f"{package.__name__}.{module.name}")
        for package in (plans, jobs, models)
        for module in pkgutil.iter_modules(package.__path__)
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }


def run_query(
    spark: SparkSession, name: str, data_dir: str, *, output: str | None = None
) -> None:
    """Run a query on the tables in a directory and write the result or show its first rows."""
    queries = discover_queries()
    if name not in queries:
        raise ValueError(f"unknown query {name!r}; the command 'list' names them all")
    result = queries[name](spark, data_dir)
    if output is None:
        result.show(truncate=False)
    else:
        Table(spark, f"{output}/{name}", result.schema).replace(result)


COMMANDS = {
    "query": run_query,
    "print": run_print,
    "ingest": ingestion.run_ingest,
    "validate": ingestion.run_validation,
    "publish": topic.run_publish,
    "consume": topic.run_consumer,
    "ingest-topic": topic.run_topic_ingest,
    "hot-items": leaderboards.run_hot_items,
    "hot-items-from-topic": leaderboards.run_hot_items_from_topic,
    "refresh-hot-items": leaderboards.run_hot_items_refresh,
    "hot-urls": leaderboards.run_hot_urls,
    "consecutive-failures": logins.run_consecutive_failures,
    "failure-pairs": logins.run_failure_pairs,
    "failure-bursts": logins.run_failure_bursts,
    "new-addresses": logins.run_new_address_alerts,
    "risky-purchases": logins.run_risky_purchases,
    "order-outcomes": orders.run_order_outcomes,
    "order-deadlines": orders.run_order_deadlines,
    "corrections": corrections.run_corrections,
    "pay-match": orders.run_pay_match,
    "order-status": orders.run_order_status,
    "merge-archive": behavior.run_archive_merge,
    "deduplicate": behavior.run_deduplication,
    "item-stats": behavior.run_item_stats,
    "visits": web.run_visits,
    "url-silence": web.run_url_silence,
    "attribute-requests": attribution.run_attribution,
    "window-visitors": audience.run_window_visitors,
    "category-reach": audience.run_category_reach,
    "returning-visitors": audience.run_returning_visitors,
    "daily-summary": summary.run_daily_summary,
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="shopsignal", epilog="All durations are in seconds."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    subparsers.add_parser(
        "list", help="Name the queries that the command 'query' can run."
    )
    for name, entry_point in COMMANDS.items():
        subparser = subparsers.add_parser(
            name,
            help=_docstring_summary(entry_point).replace("%", "%%"),
            description=inspect.getdoc(entry_point),
            epilog=parser.epilog,
        )
        _add_arguments(subparser, entry_point)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    if command == "list":
        for name, query in sorted(discover_queries().items()):
            print(f"{name}: {_docstring_summary(query)}")
        return
    if "until" in options:
        schedule_params = inspect.signature(Schedule).parameters
        options["schedule"] = Schedule(
            **{name: options.pop(name) for name in schedule_params}
        )
    logging.basicConfig(level=logging.WARNING)
    result = COMMANDS[command](build_session(f"shopsignal {command}"), **options)
    if isinstance(result, StreamJob):
        result.wait()


def _docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0].replace("``", "'")


def _add_arguments(parser: argparse.ArgumentParser, function: Callable) -> None:
    for name, parameter in inspect.signature(function).parameters.items():
        annotation = parameter.annotation
        is_required = parameter.default is parameter.empty
        flag = f"--{name.replace('_', '-')}"
        if annotation is SparkSession:
            continue
        if annotation is Schedule:
            _add_arguments(parser, Schedule)
        elif annotation is bool:
            parser.add_argument(flag, action="store_true")
        elif is_required and parameter.kind is not parameter.KEYWORD_ONLY:
            parser.add_argument(name, **_argument_options(annotation))
        elif is_required:
            parser.add_argument(flag, required=True, **_argument_options(annotation))
        else:
            default_options = {
                "default": parameter.default,
                "help": "default: %(default)s",
            }
            parser.add_argument(
                flag, **default_options, **_argument_options(annotation)
            )


def _argument_options(annotation: type) -> dict:
    if NoneType in get_args(annotation):
        return _argument_options(get_args(annotation)[0])
    if get_origin(annotation) is Literal:
        return {"choices": get_args(annotation)}
    return (
        {"nargs": "+"} if get_origin(annotation) is Sequence else {"type": annotation}
    )
