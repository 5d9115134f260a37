"""Run one corpus operator on a directory of Parquet tables and write the full result."""

import argparse
import inspect
from collections.abc import Sequence

from rollbook.cli.arguments import described
from rollbook.llm import queries
from rollbook.scratch import scratch_scope
from rollbook.session import get_or_create_session
from rollbook.sources.outputs import write_parquet


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="rollbook.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if (
            query.__module__ == queries.__name__
            and "data_dir" in inspect.signature(query).parameters
        ):
            positionals = {
                "data": "a folder of Parquet tables",
                "out": "the folder for the result",
            }
            described(subparsers, name, query, **positionals).set_defaults(query=query)
    args = parser.parse_args(argv)
    with scratch_scope():
        write_parquet(args.query(get_or_create_session(), args.data), args.out)


if __name__ == "__main__":
    main()
