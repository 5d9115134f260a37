"""Run the student-record jobs from the command line."""

import argparse
import logging
import sys
from collections.abc import Sequence

from pyspark.errors import PySparkException

from rollbook.cli import documents, files, queries, streams, tables
from rollbook.session import get_or_create_session


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code. Invalid input or arguments are reported as a one-line error."""
    parser = argparse.ArgumentParser(prog="rollbook", description=__doc__)
    parser.add_argument(
        "--conf",
        nargs=2,
        action="append",
        default=[],
        metavar=("KEY", "VALUE"),
        help="Spark setting",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for module in (files, tables, documents, queries, streams):
        module.add_commands(subparsers)
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("rollbook").setLevel(logging.INFO)
    try:
        args.action(get_or_create_session(dict(args.conf)), args)
    except (ArithmeticError, OSError, ValueError, PySparkException) as error:
        print("rollbook:", str(error).strip().partition("\n")[0], file=sys.stderr)
        return 1
    return 0
