"""Command-line interface: ``lakeseal <job> [options]`` and ``lakeseal query <name> [options]``."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from lakeseal.catalog import named_queries
from lakeseal.commands import COMMANDS
from lakeseal.jobs.strict import FaultyLine
from lakeseal.sources.runs import Run, new_run
from lakeseal.streaming.feeds import StreamJob

FAILURE_TABLES = ("failures", "lost", "set_aside", "stale", "still_exposed")


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("lakeseal").setLevel(logging.INFO)
    options = vars(_build_parser().parse_args(argv))
    function = options.pop("function")
    trigger_interval = options.pop("every", None)
    save_to = options.pop("save_to", None)
    fail_on_errors = options.pop("fail_on_errors", False)
    try:
        result = function(SparkSession.builder.getOrCreate(), **options)
    except FaultyLine as exc:
        print(exc, file=sys.stderr)
        return 1

    match result:
        case Run():
            _print_run_summary(result)
            return int(fail_on_errors and _has_failures(result))
        case StreamJob() if trigger_interval:
            result.start(trigger_interval).awaitTermination()
        case StreamJob():
            _output_result(result.catch_up(), save_to)
        case DataFrame():
            _output_result(result, save_to)
    return 0


def _print_run_summary(run: Run) -> None:
    if run.has("rule_counts"):
        totals = (
            run.read("rule_counts")
            .groupBy()
            .sum("selected", "ok", "failed")
            .fillna(0)
            .first()
        )
        print(
            "Processed {} objects: {} succeeded, {} failed.".format(*totals),
            file=sys.stderr,
        )
    print(run.folder)


def _has_failures(run: Run) -> bool:
    is_failed = "status NOT IN ('OK', 'WRITTEN', 'NOT_SEALED')"
    if run.has("status") and not run.read("status").where(is_failed).isEmpty():
        return True
    return any(
        run.has(table) and not run.read(table).isEmpty() for table in FAILURE_TABLES
    )


def _output_result(df: DataFrame, save_to: str | None) -> None:
    if save_to is None:
        df.drop("content", "wrapped_key").show(truncate=64)
        return
    with new_run(df.sparkSession, save_to) as run:
        run.write("result", df)
    print(run.path("result"))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="lakeseal")
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, function in COMMANDS.items():
        _add_command(subparsers, name, function)
    query_parser = subparsers.add_parser(
        "query", help="Run a named query on a folder of tables."
    )
    query_subparsers = query_parser.add_subparsers(required=True, metavar="name")
    for name, function in named_queries().items():
        _add_command(query_subparsers, name, function)
    return parser


def _add_command(subparsers, name: str, function: Callable) -> None:
    """Add a subcommand with an option per parameter after ``spark``, required unless defaulted."""
    summary = inspect.getdoc(function).partition("\n")[0]
    parser = subparsers.add_parser(
        name, help=summary, description=summary, allow_abbrev=False
    )
    parser.set_defaults(function=function)
    signature = inspect.signature(function)
    for parameter in list(signature.parameters.values())[1:]:
        parser.add_argument(
            f"--{parameter.name.replace('_', '-')}", **_option_kwargs(parameter)
        )
    if signature.return_annotation is Run:
        parser.add_argument(
            "--fail-on-errors",
            action="store_true",
            help="exit with 1 if an object was set aside",
        )
    else:
        parser.add_argument(
            "--save-to", help="write the result here instead of showing it"
        )
    if signature.return_annotation is StreamJob:
        parser.add_argument(
            "--every", help="keep following the feed, for example '1 minute'"
        )


def _option_kwargs(parameter: inspect.Parameter) -> dict:
    if parameter.annotation is bool:
        return {"action": "store_true"}
    arg_type = int if parameter.annotation in (int, int | None) else str
    if parameter.default is parameter.empty:
        return {"type": arg_type, "required": True}
    return {
        "type": arg_type,
        "default": parameter.default,
        "help": "default: %(default)r",
    }
