"""Commands that maintain, search, import and export a document collection."""

from pyspark.sql import SparkSession

from rollbook.cli import arguments
from rollbook.cli.arguments import STUDENT_CSV_HELP, Commands, Options, add_command
from rollbook.plans import documents, json_intake
from rollbook.plans.stores import open_document_collection
from rollbook.schemas import RECORD_SCHEMA
from rollbook.sources.csv_files import read_csv
from rollbook.sources.stored_table import StoredTable

_COLLECTION_HELP = (
    "the folder of a document collection, such as OUT/documents/collection of a run"
)


def add_commands(subparsers: Commands) -> None:
    parser = add_command(
        subparsers,
        add_documents,
        input=STUDENT_CSV_HELP,
        collection=_COLLECTION_HELP,
        out="the folder for cohorts",
    )
    arguments.add_multiline_option(parser)
    arguments.add_rule_options(
        parser,
        "scholarship_grade",
        "counseling_levels",
        "sports_hours",
        "removal_grade",
    )

    parser = add_command(
        subparsers,
        search,
        collection=_COLLECTION_HELP,
        condition="a SQL condition, such as 'grades >= 7'",
    )
    arguments.add_output_option(parser)

    parser = add_command(
        subparsers,
        import_store,
        input="store files, each one JSON object",
        out="the folder for the import",
    )
    parser.add_argument(
        "--into",
        metavar="COLLECTION",
        help="also append the documents to this collection, new or not",
    )

    add_command(
        subparsers,
        sync_documents,
        store=arguments.STORE_HELP,
        collection=_COLLECTION_HELP,
    )
    add_command(
        subparsers,
        export_store,
        collection=_COLLECTION_HELP,
        out="the folder for the store files",
    )


def add_documents(spark: SparkSession, given: Options) -> None:
    """Append a student CSV to a collection without checking keys, select the cohorts, then prune low grades."""
    collection = _open_existing_collection(spark, given)
    records = read_csv(spark, given.input, RECORD_SCHEMA, multiline=given.multiline)
    for stage, count in documents.append_and_prune(
        records, collection, given.out, arguments.rules(given)
    ).items():
        print(f"{stage}: {count}")


def search(spark: SparkSession, given: Options) -> None:
    """Filter a collection by a SQL condition. Documents missing the referenced field do not match."""
    arguments.write_or_show(
        _open_existing_collection(spark, given).read().where(given.condition), given
    )


def import_store(spark: SparkSession, given: Options) -> None:
    """Import document-store files as JSON Lines, quarantining malformed files."""
    loaded, rejected = json_intake.import_store_files(
        json_intake.read_store_files(spark, given.input), given.out
    )
    if given.into:
        open_document_collection(spark, given.into).append(
            documents.to_documents(loaded)
        )
    print(f"documents imported: {loaded.count()}, files rejected: {rejected.count()}")


def sync_documents(spark: SparkSession, given: Options) -> None:
    """Sync stress levels and genders from a relational store to a document collection."""
    tables = arguments.open_existing_store(spark, given).read()
    synced = documents.sync_with_students(
        _open_existing_collection(spark, given), tables.students, tables.genders
    )
    synced.groupBy("outcome").count().show()


def export_store(spark: SparkSession, given: Options) -> None:
    """Export a collection as document-store files that another site can import."""
    docs_with_ids = documents.with_doc_ids(_open_existing_collection(spark, given))
    print(
        "files written:",
        json_intake.export_store_files(docs_with_ids, given.out).count(),
    )


def _open_existing_collection(spark: SparkSession, given: Options) -> StoredTable:
    collection = open_document_collection(spark, given.collection)
    if not collection.exists():
        raise FileNotFoundError(f"no document collection at {given.collection}")
    return collection
