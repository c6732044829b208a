"""Command-line interface: `opsflow <command> --option value`.

Each command is a function in `commands` whose parameters define its options. A `DataFrame` option
accepts a Parquet path, or `<store>#<table>` for a table that a job has written to a store.
"""

import argparse
import inspect
import typing
from collections.abc import Callable, Sequence
from types import UnionType

from pyspark.sql import DataFrame, SparkSession

from opsflow.cli import commands
from opsflow.session import build_session
from opsflow.sinks.store import Store
from opsflow.storage import scratch_scope

MAX_ROWS_SHOWN = 50


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one of the operational jobs."""
    run_command(build_parser(), argv, spark)


def run_command(
    parser: argparse.ArgumentParser,
    argv: Sequence[str] | None,
    spark: SparkSession | None,
) -> None:
    """Run a command, then write its report to Parquet or show the first rows."""
    options = vars(parser.parse_args(argv))
    command = options.pop("command")
    report_path = options.pop("report")
    spark = spark or build_session(f"opsflow {command.__name__}")
    with scratch_scope(spark):
        arg_types = {
            name: _resolve_type_hint(hint)
            for name, hint in typing.get_type_hints(command).items()
        }
        kwargs = {
            name: _convert_argument(spark, arg_types[name], value)
            for name, value in options.items()
        }
        report_df = command(spark, **kwargs)
        if report_df is not None and report_path:
            report_df.write.parquet(report_path)
        elif report_df is not None:
            report_df.show(MAX_ROWS_SHOWN, truncate=80)


def build_parser(
    program: str = "opsflow", functions: Sequence[Callable] = commands.COMMANDS
) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per function."""
    parser = argparse.ArgumentParser(program, description="Run one Spark job.")
    subcommands = parser.add_subparsers(required=True, metavar="command")
    for command in functions:
        summary = inspect.getdoc(command)
        name = command.__name__.replace("_", "-")
        _add_options(
            subcommands.add_parser(name, help=summary, description=summary), command
        )
    return parser


def _add_options(parser: argparse.ArgumentParser, command: Callable) -> None:
    parser.set_defaults(command=command)
    parser.add_argument(
        "--report", help="write the whole report to this new Parquet folder"
    )
    _, *parameters = inspect.signature(command).parameters.values()
    for parameter in parameters:
        option_kwargs = {
            bool: {"action": "store_true"},
            int: {"type": int},
            float: {"type": float},
            DataFrame: {
                "metavar": "TABLE",
                "help": "a Parquet path, or <store>#<table>",
            },
            list: {"nargs": "+"},
            dict: {"nargs": "+", "metavar": "NAME=VALUE", "type": _pair},
        }.get(_resolve_type_hint(parameter.annotation), {})
        parser.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            required=parameter.default is parameter.empty,
            default=argparse.SUPPRESS,
            **option_kwargs,
        )


def _resolve_type_hint(hint: object) -> type:
    if isinstance(hint, UnionType):
        hint = typing.get_args(hint)[0]
    base_type = typing.get_origin(hint) or hint
    return list if base_type is Sequence else base_type


def _pair(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _convert_argument(spark: SparkSession, arg_type: type, value: object) -> object:
    if arg_type is DataFrame:
        path, _, table = value.partition("#")
        return (
            Store(spark, path).read_current(table)
            if table
            else spark.read.parquet(path)
        )
    return dict(value) if arg_type is dict else value
