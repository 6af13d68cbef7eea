"""Load, refresh and query a payment ledger with Spark."""

import argparse
import logging
import sys

from pyspark.sql import DataFrame, SparkSession

from spendlens.cli import jobs, queries
from spendlens.cli.options import OPTIONS
from spendlens.session import build_session
from spendlens.sources.providers import ExportError
from spendlens.storage.scratch import scratch_scope

COMMANDS = jobs.COMMANDS | queries.COMMANDS


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subparser per command."""
    parser = argparse.ArgumentParser(prog="spendlens", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, command in COMMANDS.items():
        summary = command.run.__doc__
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=command.run, rows=OPTIONS["rows"]["default"])
        for option in command.options.split():
            subparser.add_argument(f"--{option}", **OPTIONS[option])
        if choices := command.shows.split():
            subparser.add_argument("--show", choices=choices, default=choices[0])
    return parser


def main(argv: list[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("spendlens").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    with scratch_scope(spark):
        try:
            result = args.run(spark, args)
        except (ExportError, FileExistsError, FileNotFoundError, ValueError) as error:
            print(f"spendlens: {error}", file=sys.stderr)
            return 1
        if isinstance(result, DataFrame):
            result.show(args.rows, truncate=60)
        else:
            print(result)
    return 0
