"""Commands that run the built-in queries and score records with the models those queries save."""

import inspect
from collections.abc import Callable, Container
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from rollbook.cli import arguments
from rollbook.cli.arguments import (
    STUDENT_CSV_HELP,
    Commands,
    Options,
    Parser,
    add_command,
    described,
)
from rollbook.plans.models import score as score_records
from rollbook.queries import (
    documents,
    edits,
    extracts,
    intake,
    integration,
    loading,
    models,
    quality,
    repairs,
    reports,
    summaries,
)
from rollbook.schemas import RECORD_SCHEMA
from rollbook.sources.csv_files import read_csv


def _discover_queries(module: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the module's public functions with the signature `(spark, data_dir, ...)`, keyed by name."""
    public_functions = {
        name: value
        for name, value in vars(module).items()
        if inspect.isfunction(value) and name[0] != "_"
    }
    return {
        name: function
        for name, function in public_functions.items()
        if _is_query(function, module)
    }


def _is_query(function: Callable, module: ModuleType) -> bool:
    return (
        function.__module__ == module.__name__
        and "data_dir" in inspect.signature(function).parameters
    )


_MODULES = (
    intake,
    loading,
    edits,
    summaries,
    documents,
    extracts,
    integration,
    quality,
    repairs,
    reports,
    models,
)
QUERIES = {
    name: function
    for module in _MODULES
    for name, function in _discover_queries(module).items()
}


def add_commands(subparsers: Commands) -> None:
    query_subparsers = add_command(subparsers, query).add_subparsers(
        dest="name", required=True, metavar="NAME"
    )
    for name, function in QUERIES.items():
        parser = described(
            query_subparsers, name, function, data="a folder of Parquet tables"
        )
        arguments.add_output_option(parser)
        _add_query_options(parser, inspect.signature(function).parameters)

    parser = add_command(
        subparsers, score, model="the folder of a saved model", input=STUDENT_CSV_HELP
    )
    arguments.add_multiline_option(parser)
    arguments.add_output_option(parser)


def _add_query_options(parser: Parser, parameters: Container[str]) -> None:
    if "out_dir" in parameters:
        parser.add_argument(
            "--keep",
            dest="out_dir",
            metavar="FOLDER",
            help="a new folder for what the job stores",
        )
    if "statement" in parameters:
        parser.add_argument("--statement", help="the SQL query to run")
    if "store" in parameters:
        parser.add_argument("--store", help=arguments.STORE_HELP)
    if "database" in parameters:
        parser.add_argument("--database", help="the catalog database")
    if "strict" in parameters:
        parser.add_argument(
            "--strict", action="store_true", help="fail if anything is found"
        )
    if "single_file" in parameters:
        parser.add_argument(
            "--single-file",
            action="store_true",
            help="write one file, through one task",
        )
    if "rules" in parameters:
        arguments.add_rule_options(parser)


def query(spark: SparkSession, given: Options) -> None:
    """Run a built-in query on a directory of Parquet tables."""
    function, arg_values = QUERIES[given.name], vars(given) | {
        "rules": arguments.rules(given)
    }
    kwargs = {
        name: arg_values[name]
        for name in inspect.signature(function).parameters
        if arg_values.get(name) is not None
    }
    arguments.write_or_show(function(spark, given.data, **kwargs), given)


def score(spark: SparkSession, given: Options) -> None:
    """Predict grades or stress levels for a student CSV using a model saved by a query."""
    records = read_csv(spark, given.input, RECORD_SCHEMA, multiline=given.multiline)
    arguments.write_or_show(score_records(records, given.model), given)
