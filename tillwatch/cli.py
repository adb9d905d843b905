"""CLI with one subcommand per job, report and stream, exposing function parameters as options."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillwatch import jobs, plans, streaming
from tillwatch.periods import validate_month, parse_day
from tillwatch.session import build_session
from tillwatch.sources.csv_files import CsvTables
from tillwatch.sources.database import Database
from tillwatch.sources.stored_table import publish, read_published
from tillwatch.streaming.feeds import Landing

COMMANDS: dict[str, Callable] = {
    name.replace("_", "-"): getattr(package, name)
    for package in (jobs, plans, streaming)
    for name in package.__all__
} | {"show": read_published}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a single command, validating its arguments before starting Spark."""
    args = vars(build_parser().parse_args(argv))
    command = COMMANDS[args.pop("command")]
    save_to = args.pop("save_to", None)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tillwatch").setLevel(logging.INFO)
    result = command(SparkSession.getActiveSession() or build_session(), **args)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif isinstance(result, DataFrame):
        (publish(result, save_to) if save_to else result).show(truncate=40)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser from the command functions' signatures and docstrings."""
    parser = argparse.ArgumentParser(
        "tillwatch", description="Merchant churn analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, function in COMMANDS.items():
        doc = inspect.getdoc(function).replace("``", "")
        signature = inspect.signature(function)
        summary = doc.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=doc)
        for parameter in signature.parameters.values():
            _add_option(subparser, parameter)
        if signature.return_annotation == "DataFrame":
            subparser.add_argument(
                "--save-to", metavar="DIR", help="store the rows that are shown"
            )
    return parser


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    name = parameter.name
    type_name = parameter.annotation.removesuffix(" | None")
    flag = "--" + name.replace("_", "-")
    if name == "source":
        group = parser.add_mutually_exclusive_group(required=True)
        group.add_argument(
            "--tables", dest=name, metavar="DIR", help="folder of Parquet tables"
        )
        group.add_argument(
            "--csv", dest=name, metavar="DIR", type=CsvTables, help="or of CSV"
        )
        group.add_argument(
            "--csv-files",
            dest=name,
            metavar="FILE",
            type=csv_file_list,
            help="or CSV by any names",
        )
        group.add_argument(
            "--from-database",
            dest=name,
            metavar="FILE",
            type=database_file,
            help="or a database",
        )
    elif type_name == "bool":
        parser.add_argument(flag, action="store_true")
    elif name.endswith(("month", "date", "week_end")):
        # A scheduled run must never fall back on a default period.
        parser.add_argument(
            flag, required=True, type=month if name.endswith("month") else day
        )
    elif type_name in _OPTION_TYPES:
        required = parameter.default is parameter.empty or name == "output_dir"
        default = None if required else parameter.default
        help_text = None if default is None else "default: %(default)s"
        parser.add_argument(
            flag,
            type=_OPTION_TYPES[type_name],
            required=required,
            default=default,
            help=help_text,
        )


def month(text: str) -> str:
    """Validate and return a ``yyyyMM`` option value."""
    return validate_month(text)


def day(text: str) -> str:
    """Validate and return a ``yyyyMMdd`` option value."""
    parse_day(text)
    return text


def database_file(path: str) -> Database:
    """Load connection settings from a JSON file, which keeps passwords out of the process list."""
    return Database(**_load_settings(path))


def csv_file_list(path: str) -> CsvTables:
    """Build a CSV source from a JSON file with its ``folder`` and upstream ``table_names``."""
    return CsvTables(**_load_settings(path))


def _load_settings(path: str) -> dict:
    try:
        return json.loads(Path(path).read_text(encoding="utf-8"))
    except OSError as error:
        raise argparse.ArgumentTypeError(error) from error


_OPTION_TYPES = {
    "str": str,
    "int": int,
    "float": float,
    "Database": database_file,
    "Landing": Landing,
}
