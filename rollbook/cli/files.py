"""Commands that process input CSV files."""

from pyspark.sql import SparkSession

from rollbook import filesystem
from rollbook.cli import arguments
from rollbook.cli.arguments import STUDENT_CSV_HELP, Commands, Options, add_command
from rollbook.plans import csv_intake, extracts
from rollbook.plans.full_run import STAGES, FullPipeline
from rollbook.schemas import WHOLE, build_schema
from rollbook.sources.csv_files import read_csv, read_lines


def add_commands(subparsers: Commands) -> None:
    parser = add_command(
        subparsers,
        run,
        input=STUDENT_CSV_HELP,
        out="the folder for the outputs of all stages",
    )
    parser.add_argument(
        "--resume",
        action="store_true",
        help="keep the stages that an earlier run finished",
    )
    parser.add_argument(
        "--stop-after",
        choices=STAGES,
        help="leave the rest, copies included, to a run with --resume",
    )
    parser.add_argument(
        "--single-files",
        action="store_true",
        help="also copy cleaned and combined to one file each",
    )
    parser.add_argument(
        "--data-folder",
        action="store_true",
        help="also copy the stores to OUT/data, for queries",
    )
    arguments.add_load_options(parser)
    arguments.add_rule_options(parser)

    add_command(
        subparsers,
        erase,
        ids="a headed CSV with a student_id column",
        out="the folder of a finished run",
    )
    add_command(
        subparsers,
        check_csv,
        input="CSV files, each with its own header",
        out="the folder for records and rejects",
    )

    parser = add_command(
        subparsers,
        extract,
        input=STUDENT_CSV_HELP,
        out="the folder for the three extracts",
    )
    arguments.add_multiline_option(parser)
    arguments.add_rule_options(parser, "top_grade")


def run(spark: SparkSession, given: Options) -> None:
    """Run all stages from a student CSV to the dashboard datasets, and show the mean grade per stress level."""
    pipeline = FullPipeline(
        spark,
        given.input,
        given.out,
        arguments.rules(given),
        given.edits,
        arguments.get_intake_options(given),
    )
    print(
        "stages run:",
        ", ".join(pipeline.run(resume=given.resume, stop_after=given.stop_after))
        or "none",
    )
    if given.stop_after:
        return
    if given.single_files:
        pipeline.export_single_files()
    if given.data_folder:
        pipeline.export_data_folder()
    pipeline.mean_grades().drop("mean_grade").show(truncate=40)


def erase(spark: SparkSession, given: Options) -> None:
    """Erase students from every pipeline output that references them, including earlier versions.

    Input files, quarantined raw lines and averages are not modified. If the command is interrupted, rerun it.
    """
    pipeline = FullPipeline(spark, input_path="", out_dir=given.out)
    if not filesystem.exists(spark, f"{given.out}/integration"):
        raise FileNotFoundError(f"no finished run at {given.out}")
    pipeline.erase(read_csv(spark, given.ids, build_schema(student_id=WHOLE))).where(
        "removed_count > 0"
    ).show(100, False)


def check_csv(spark: SparkSession, given: Options) -> None:
    """Load CSV files line by line, quarantining invalid lines."""
    loaded, rejected = csv_intake.load_lines(read_lines(spark, given.input), given.out)
    print(f"lines loaded: {loaded.count()}, rejected: {rejected.count()}")


def extract(spark: SparkSession, given: Options) -> None:
    """Write only the three grade extracts of a student CSV: top performers, the grade feed, and all rows by grade."""
    written = extracts.extract_csv(
        spark, given.input, given.out, arguments.rules(given), multiline=given.multiline
    )
    print("extracts written:", ", ".join(written))
