"""Commands that load, edit, maintain and query the four tables of a relational store."""

from pyspark.sql import SparkSession

from rollbook.cli import arguments
from rollbook.cli.arguments import (
    STORE_HELP,
    STUDENT_CSV_HELP,
    Commands,
    Options,
    add_command,
    open_existing_store,
)
from rollbook.plans import edits, loading, repairs, summaries
from rollbook.rules import Student
from rollbook.schemas import STUDENT_CHANGES_SCHEMA
from rollbook.sources.catalog import publish_tables
from rollbook.sources.layout import describe_ranges


def add_commands(subparsers: Commands) -> None:
    parser = add_command(subparsers, load, input=STUDENT_CSV_HELP, store=STORE_HELP)
    arguments.add_load_options(parser)

    parser = add_command(
        subparsers, load_batch, input=STUDENT_CSV_HELP, store=STORE_HELP
    )
    parser.add_argument(
        "--batch", help="name of the batch; by default a digest of its rows"
    )
    arguments.add_multiline_option(parser)

    parser = add_command(subparsers, student, store=STORE_HELP)
    parser.add_argument("student_id", type=int, metavar="ID", help="the student's id")
    edit_group = parser.add_mutually_exclusive_group()
    edit_group.add_argument(
        "--set-stress", metavar="LEVEL", help="give the student this stress level"
    )
    edit_group.add_argument(
        "--put",
        nargs=2,
        metavar=("GENDER_ID", "LEVEL"),
        help="add or overwrite the student",
    )
    edit_group.add_argument(
        "--delete",
        action="store_true",
        help="delete the student, but not their grades and days",
    )

    add_command(
        subparsers,
        edit,
        input="a JSON Lines log of edits",
        store=STORE_HELP,
        out="the folder for the invalid edits",
    )
    add_command(
        subparsers,
        purge_orphans,
        store=STORE_HELP,
        out="a new folder for the rows that are set aside",
    )
    add_command(
        subparsers, cluster, store=STORE_HELP, out="the folder for the clustered copy"
    )
    add_command(subparsers, rebuild_layout, store=STORE_HELP)
    add_command(subparsers, superseded, store=STORE_HELP)
    add_command(
        subparsers,
        publish,
        store=STORE_HELP,
        database="the catalog database",
        location="the folder for its files",
    )
    arguments.add_output_option(
        add_command(
            subparsers, sql, store=STORE_HELP, statement="a query; names ignore case"
        )
    )


def load(spark: SparkSession, given: Options) -> None:
    """Run a full load from a student CSV, overwriting the store's four tables and their reports."""
    loading.load_csv(
        spark,
        given.input,
        given.store,
        given.edits,
        arguments.get_intake_options(given),
    )
    print("students stored:", open_existing_store(spark, given).students.count())


def load_batch(spark: SparkSession, given: Options) -> None:
    """Incrementally merge a student CSV into a relational store. The load is idempotent per batch."""
    store = open_existing_store(spark, given)
    records = loading.read_records(spark, given.input, multiline=given.multiline)
    loading.load_batch(records, store, given.store, given.batch).groupBy(
        "outcome"
    ).count().show()


def student(spark: SparkSession, given: Options) -> None:
    """Show one student's row after applying an optional update, upsert or delete."""
    students = open_existing_store(spark, given).students
    if given.set_stress is not None:
        edits.set_stress_level(students, given.student_id, given.set_stress)
    elif given.put:
        gender_id, stress_level = given.put
        edits.upsert_student(
            students, Student(given.student_id, int(gender_id), stress_level)
        )
    elif given.delete:
        edits.remove_student(students, given.student_id)
    edits.find_student(students.read(), given.student_id).show(truncate=40)


def edit(spark: SparkSession, given: Options) -> None:
    """Apply a change log of inserts, updates, replacements and deletes to the students table in event order."""
    changes = spark.read.json(given.input, STUDENT_CHANGES_SCHEMA, mode="FAILFAST")
    print(
        "students stored:",
        edits.apply_changes(
            open_existing_store(spark, given).students, changes, given.out
        ).count(),
    )


def purge_orphans(spark: SparkSession, given: Options) -> None:
    """Quarantine grades and daily activities that reference unknown students, and clear unknown gender ids."""
    repairs.purge_orphans(open_existing_store(spark, given), given.out).show()


def cluster(spark: SparkSession, given: Options) -> None:
    """Write a copy of the activities table clustered by study hours, so range scans can skip most files."""
    clustered = summaries.cluster_activities(
        open_existing_store(spark, given).daily_activities.read(), given.out
    )
    describe_ranges(clustered, "study_hours").orderBy("range_no").show()


def rebuild_layout(spark: SparkSession, given: Options) -> None:
    """Rebuild the file layout of the activities table, compacting the small files left by appends."""
    open_existing_store(spark, given).daily_activities.rebuild()


def superseded(spark: SparkSession, given: Options) -> None:
    """List the directories of superseded table versions, so your own retention process can delete them."""
    for table in open_existing_store(spark, given).tables.values():
        for version_dir in table.superseded():
            print(version_dir)


def publish(spark: SparkSession, given: Options) -> None:
    """Copy the four tables into a Spark catalog database so SQL clients can query them by name.

    Catalog entries persist only if the session has a metastore, e.g. with `spark.sql.catalogImplementation=hive`.
    """
    published = publish_tables(
        open_existing_store(spark, given).read()._asdict(),
        given.database,
        given.location,
    )
    print(
        "tables published:", ", ".join(f"{given.database}.{name}" for name in published)
    )


def sql(spark: SparkSession, given: Options) -> None:
    """Run a SQL query over the four tables of a relational store."""
    arguments.write_or_show(
        open_existing_store(spark, given).read().sql(given.statement), given
    )
