"""Command-line interface with one subcommand per job. Exits with 0 only if the job or quality gate succeeds."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from clickmill.cli import files, metrics, serving, warehouse
from clickmill.cli.arguments import ARGUMENTS, Command
from clickmill.queries.catalogue import all_queries
from clickmill.session import build_session

log = logging.getLogger(__name__)

_MAX_DISPLAY_ROWS = 50


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command, show the first rows of its result, and return the exit code."""
    args = _build_parser().parse_args(argv)
    if args.command == "queries":
        for name, query in all_queries().items():
            print(f"{name:<28}{query.purpose}")
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("clickmill").setLevel(logging.INFO)
    try:
        result_df = args.run(spark or build_session(), args)
        if result_df is not None:
            result_df.show(_MAX_DISPLAY_ROWS, truncate=60)
    except Exception:
        log.exception("%s failed", args.command)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="clickmill", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for module in (files, warehouse, metrics, serving):
        for name, command in vars(module).items():
            if isinstance(command, Command):
                help_text = command.run.__doc__
                subparser = subparsers.add_parser(
                    name.replace("_", "-"), help=help_text, description=help_text
                )
                subparser.set_defaults(run=command.run)
                for argument in command.arguments:
                    subparser.add_argument(argument, **ARGUMENTS[argument])
    subparsers.add_parser("queries", help="List the ready-made queries.")
    return parser
