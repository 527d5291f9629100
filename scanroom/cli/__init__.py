"""Command-line interface with one subcommand per scheduled job."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from scanroom.cli.commands import COMMANDS
from scanroom.errors import SettingsError
from scanroom.plans.run import Run
from scanroom.session import build_session
from scanroom.sinks.output import Output
from scanroom.sources.tables import Tables, published_tables, read_tables


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command. Invalid settings exit with status 2; job errors propagate."""
    parser = _build_parser()
    settings = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("scanroom").setLevel(logging.INFO)

    spark = spark or build_session(f"scanroom {settings.command.name}")
    try:
        run = Run(_load_input_tables(spark, settings), settings.out, settings.as_of)
        result_df = settings.command.action(run, settings)
    except SettingsError as error:
        parser.error(str(error))
    if settings.show and result_df is not None:
        result_df.show(settings.show, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    add_common_arg = common_parser.add_argument_group(
        "settings of every command"
    ).add_argument
    add_common_arg("--out", required=True, help="the place that jobs publish under")
    add_common_arg(
        "--data",
        help="the folder of a Parquet extract, with one <table>.parquet per table",
    )
    add_common_arg(
        "--use",
        action="append",
        default=[],
        metavar="JOB",
        help="read the tables that this job last published under --out; a later one wins",
    )
    add_common_arg(
        "--as-of",
        type=datetime.fromisoformat,
        default=datetime.now().replace(microsecond=0),
        metavar="TIME",
        help="the clock; now by default. Repeat it to resume a stopped run",
    )
    add_common_arg(
        "--show",
        type=int,
        default=0,
        metavar="ROWS",
        help="print the result's first rows",
    )

    parser = argparse.ArgumentParser(prog="scanroom", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        subparser = subparsers.add_parser(
            command.name,
            parents=[common_parser],
            help=command.summary,
            description=command.summary,
        )
        for flag, kwargs in command.options:
            subparser.add_argument(flag, **kwargs)
        subparser.set_defaults(command=command)
    return parser


def _load_input_tables(spark: SparkSession, settings: argparse.Namespace) -> Tables:
    tables = (
        read_tables(spark, settings.data)
        if settings.data
        else Tables(spark, _raise_missing_table)
    )
    for job in settings.use:
        version = Output(spark, f"{settings.out}/{job}").current()
        if not version.number:
            raise LookupError(f"{job} has published nothing under {settings.out}")
        tables = published_tables(version, fallback=tables)
    return tables


def _raise_missing_table(table: str) -> DataFrame:
    raise LookupError(f"neither --data nor --use supplies the table {table}")
