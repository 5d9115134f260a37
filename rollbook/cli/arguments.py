"""Helpers for registering subcommands and their shared arguments."""

import argparse
import inspect
from collections.abc import Callable
from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession

from rollbook.plans.loading import IntakeOptions
from rollbook.plans.stores import RelationalStore
from rollbook.rules import DEFAULT_EDITS, DEFAULT_RULES, Rules
from rollbook.sources.outputs import write_parquet

Commands = argparse._SubParsersAction
Options = argparse.Namespace
Parser = argparse.ArgumentParser

STUDENT_CSV_HELP = "a headed student CSV, or a folder of them with one header"
STORE_HELP = "the folder of a relational store, such as OUT/relational of a run"

_RULE_HELP = {
    "scholarship_grade": "lowest grade that earns a scholarship",
    "counseling_levels": "stress levels that call for counseling, separated by commas",
    "sports_hours": "fewest daily hours of exercise that earn a sports scholarship",
    "top_grade": "lowest grade of a top performer",
    "removal_grade": "highest grade whose documents are pruned",
    "heavy_study_hours": "study hours beyond which a day is heavy",
}


def add_command(
    subparsers: Commands,
    action: Callable[[SparkSession, Options], None],
    **positionals: str,
) -> Parser:
    """Register `action` as a subcommand, using its name and docstring.

    `positionals` maps each positional argument name to its help text.
    """
    parser = described(
        subparsers, action.__name__.replace("_", "-"), action, **positionals
    )
    parser.set_defaults(action=action)
    return parser


def described(
    subparsers: Commands, name: str, doc_source: object, **positionals: str
) -> Parser:
    """Add a subparser that uses the docstring of `doc_source` as its help text."""
    docstring = inspect.getdoc(doc_source)
    summary = docstring.partition("\n")[0].replace("%", "%%")
    parser = subparsers.add_parser(name, help=summary, description=docstring)
    for arg_name, help_text in positionals.items():
        parser.add_argument(arg_name, metavar=arg_name.upper(), help=help_text)
    return parser


def add_rule_options(parser: Parser, *names: str) -> None:
    """Add an option for each named threshold (all by default). Read the parsed values with `rules`."""
    for name in names or _RULE_HELP:
        default = getattr(DEFAULT_RULES, name)
        parse = (
            float if isinstance(default, float) else lambda text: tuple(text.split(","))
        )
        help_text = f"{_RULE_HELP[name]} (default: %(default)s)"
        parser.add_argument(
            f"--{name.replace('_', '-')}",
            type=parse,
            default=default,
            metavar="VALUE",
            help=help_text,
        )


def rules(args: Options) -> Rules:
    """Build `Rules` from the options added by `add_rule_options`, using defaults for the other thresholds."""
    return Rules(
        **{
            field.name: getattr(args, field.name, field.default)
            for field in fields(Rules)
        }
    )


def add_multiline_option(parser: Parser) -> None:
    parser.add_argument(
        "--multiline", action="store_true", help="quoted fields may hold line ends"
    )


def add_load_options(parser: Parser) -> None:
    """Add the full-load options. Read the parsed values with `get_intake_options` and the `edits` attribute."""
    add_multiline_option(parser)
    parser.add_argument(
        "--by-line",
        action="store_true",
        help="quarantine unreadable lines; let headers differ",
    )
    parser.add_argument(
        "--strict",
        action="store_true",
        help="fail on null or repeated ids; don't quarantine them",
    )
    help_text = (
        "leave out the standard edits, which relabel student 1 and delete student 2001"
    )
    parser.add_argument(
        "--no-edits",
        dest="edits",
        action="store_const",
        default=DEFAULT_EDITS,
        help=help_text,
    )


def get_intake_options(args: Options) -> IntakeOptions:
    return IntakeOptions(
        multiline=args.multiline, by_line=args.by_line, strict=args.strict
    )


def add_output_option(parser: Parser) -> None:
    parser.add_argument(
        "--out",
        help="write the whole result to this folder as Parquet; otherwise show its head",
    )


def write_or_show(df: DataFrame, args: Options) -> None:
    """Write `df` as Parquet if `--out` is set (see `add_output_option`), otherwise show its first rows."""
    if args.out:
        write_parquet(df, args.out)
    else:
        df.show(truncate=40)


def open_existing_store(spark: SparkSession, args: Options) -> RelationalStore:
    """Open the store at `args.store`. Raise if it is missing, so a wrong path is not treated as an empty store."""
    store = RelationalStore(spark, args.store)
    if not store.students.exists():
        raise FileNotFoundError(f"no relational store at {args.store}")
    return store
