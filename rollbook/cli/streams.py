"""Command that runs Structured Streaming jobs on incoming files."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from rollbook.cli import arguments
from rollbook.cli.arguments import (
    STORE_HELP,
    Commands,
    Options,
    add_command,
    described,
    open_existing_store,
)
from rollbook.plans.stores import Tables
from rollbook.schemas import (
    DAILY_ACTIVITIES_SCHEMA,
    DOC_FEED_SCHEMA,
    STUDENT_CHANGES_SCHEMA,
    STUDENT_DOCS_SCHEMA,
    STUDENT_RECORDS_SCHEMA,
)
from rollbook.streaming import runner
from rollbook.streaming.changes import StudentChangesJob
from rollbook.streaming.extracts import (
    CsvExtractsJob,
    GradeFeedJob,
    SortedSnapshotJob,
    TopPerformersJob,
)
from rollbook.streaming.intake import CsvIntakeJob
from rollbook.streaming.reports import (
    CohortListsJob,
    DailyStressReportJob,
    StressChartJob,
    StudentSummaryJob,
)


class _StreamSpec(NamedTuple):
    """A job class, its input schema (None for raw text), its rule names, and an optional selector of store tables."""

    job: type
    schema: StructType | None
    rules: tuple[str, ...] = ()
    from_store: Callable[[Tables], object] | None = None


STREAMS = {
    "top-performers": _StreamSpec(
        TopPerformersJob, STUDENT_RECORDS_SCHEMA, ("top_grade",)
    ),
    "grade-feed": _StreamSpec(GradeFeedJob, DOC_FEED_SCHEMA),
    "sorted-snapshot": _StreamSpec(SortedSnapshotJob, STUDENT_RECORDS_SCHEMA),
    "csv-extracts": _StreamSpec(CsvExtractsJob, None, ("top_grade",)),
    "csv-intake": _StreamSpec(CsvIntakeJob, None),
    "cohorts": _StreamSpec(
        CohortListsJob,
        STUDENT_DOCS_SCHEMA,
        ("scholarship_grade", "counseling_levels", "sports_hours"),
    ),
    "stress-chart": _StreamSpec(StressChartJob, STUDENT_RECORDS_SCHEMA),
    "daily-stress": _StreamSpec(
        DailyStressReportJob, DOC_FEED_SCHEMA, ("counseling_levels",)
    ),
    "changes": _StreamSpec(
        StudentChangesJob,
        STUDENT_CHANGES_SCHEMA,
        from_store=lambda tables: tables.students,
    ),
    "summary": _StreamSpec(
        StudentSummaryJob, DAILY_ACTIVITIES_SCHEMA, from_store=lambda tables: tables
    ),
}


def add_commands(subparsers: Commands) -> None:
    job_subparsers = add_command(subparsers, stream).add_subparsers(
        dest="name", required=True, metavar="JOB"
    )
    for name, spec in STREAMS.items():
        parser = described(
            job_subparsers,
            name,
            spec.job,
            inbox="where files arrive",
            out="for outputs and the checkpoint",
        )
        parser.add_argument(
            "--every",
            help='interval such as "1 minute"; without it, take what has arrived and stop',
        )
        parser.add_argument(
            "--files-per-batch",
            type=int,
            metavar="N",
            help="work through a backlog in steps",
        )
        if spec.schema:
            parser.add_argument(
                "--format",
                choices=("json", "csv", "parquet"),
                default="json",
                help="default: json",
            )
        if spec.rules:
            arguments.add_rule_options(parser, *spec.rules)
        if spec.from_store:
            parser.add_argument("--store", required=True, help=STORE_HELP)


def stream(spark: SparkSession, given: Options) -> None:
    """Stream new files from an input directory, resuming from the checkpoint in the output directory."""
    spec, rejected = STREAMS[given.name], None
    if spec.schema and given.format == "csv":
        stream_df, rejected = runner.read_csv_stream(
            spark, given.inbox, spec.schema, **_rate_limit_options(given)
        )
    elif spec.schema:
        stream_df = runner.read_file_stream(
            spark, given.inbox, spec.schema, given.format, **_rate_limit_options(given)
        )
    else:
        stream_df = runner.read_text_stream(
            spark, given.inbox, **_rate_limit_options(given)
        )

    if spec.from_store:
        job = spec.job(
            spec.from_store(open_existing_store(spark, given).read()), given.out
        )
    elif spec.rules:
        job = spec.job(spark, given.out, arguments.rules(given))
    else:
        job = spec.job(spark, given.out)
    queries = [job.start(stream_df, given.every)]
    if rejected is not None:
        queries.append(runner.start_quarantine_query(rejected, given.out, given.every))
    for query in queries:
        query.awaitTermination()


def _rate_limit_options(given: Options) -> dict[str, int]:
    return (
        {}
        if given.files_per_batch is None
        else {"maxFilesPerTrigger": given.files_per_batch}
    )
