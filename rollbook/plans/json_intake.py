"""Ingest and export JSON documents, as individual messages or whole store files."""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rollbook.functions import json_text
from rollbook.operators.keys import last_per_key
from rollbook.operators.numbering import number_rows
from rollbook.plans.csv_intake import IntakeResult
from rollbook.schemas import FIELDS, RECORD_SCHEMA
from rollbook.scratch import materialize, scratch_scope
from rollbook.session import run_concurrently
from rollbook.sources.outputs import write_json_lines, write_lines, write_rejects

LOADED = "loaded"
DEFAULT_COLLECTION = "_default"


def validate_messages(messages: DataFrame, fields: Sequence[str] = FIELDS) -> DataFrame:
    """Parse `fields` from `doc_json` into typed columns and add a `status`: malformed, bad_id or loaded.

    `fields` must include `student_id`; omitting other fields skips parsing them and does not affect the status. The
    raw JSON is kept only for rejected messages. Supports streaming DataFrames.
    """
    schema = StructType([RECORD_SCHEMA[name] for name in fields])
    parsed = messages.withColumn(
        "_parsed", json_text.parse_document(F.col("doc_json"), schema)
    )
    with_document = parsed.withColumn(
        "_document", json_text.complete_object_or_null(F.col("_parsed"))
    )
    document = F.col("_document")
    typed = with_document.select(
        *messages.columns, document, *json_text.typed_fields(document, schema)
    )
    status = (
        F.when(document.isNull(), "malformed")
        .when(F.col("student_id").isNull(), "bad_id")
        .otherwise(LOADED)
    )
    validated = typed.select(*messages.columns, status.alias("status"), *fields)
    return validated.withColumn(
        "doc_json", F.when(F.col("student_id").isNull(), F.col("doc_json"))
    )


def split_validated_messages(validated: DataFrame) -> IntakeResult:
    """Split validated messages into typed documents and rejects, which keep their raw JSON."""
    is_loaded = F.col("status") == LOADED
    return IntakeResult(
        validated.where(is_loaded).drop("doc_json", "status"),
        validated.where(~is_loaded).drop(*FIELDS),
    )


@scratch_scope()
def load_messages(messages: DataFrame, out_dir: str) -> IntakeResult:
    """Deduplicate messages by id, then overwrite the `documents` JSON Lines collection and the `quarantine` table."""
    deduplicated = messages.select("message_id", "doc_json").dropDuplicates(
        ["message_id"]
    )
    validated = materialize(validate_messages(deduplicated))
    return _store(split_validated_messages(validated), out_dir)


@scratch_scope()
def import_store_files(
    files: DataFrame, out_dir: str, collection: str = DEFAULT_COLLECTION
) -> IntakeResult:
    """Import one collection from store files, given as `file_id` and `file_text`, and write it as JSON Lines.

    Each file is a single, unsplittable JSON value, so its task only explodes it into entries. The shuffle that keeps
    the last entry per key also redistributes the entries before they are parsed. Malformed files are quarantined whole.
    """
    # Store files compress so well that one Parquet split can hold gigabytes of them. Repartition by a hash of the id:
    # partitioning by the id itself would let Spark skip the later shuffle, leaving a large file to a single task.
    repartitioned = files.repartition(F.xxhash64("file_id"))
    parsed = repartitioned.withColumn(
        "_parsed", json_text.parse_store_file(F.col("file_text"), collection)
    )
    store = json_text.complete_object_or_null(F.col("_parsed"))
    validated = parsed.select(
        "file_id",
        store.alias("_store"),
        F.when(store.isNull(), F.col("file_text")).alias("_text"),
    )
    entries = F.posexplode_outer(
        json_text.store_entries(F.col("_store"), collection)
    ).alias("_place", "_entry")

    # Materialize entries rather than whole files, since thousands of files would share one buffer when read back.
    exploded = materialize(validated.select("file_id", "_text", entries))
    keyed_entries = exploded.dropna(subset=["_place"]).select(
        "file_id", "_place", "_entry"
    )
    keyed_entries = keyed_entries.withColumn(
        "doc_key", json_text.entry_key(F.col("_entry"))
    )
    latest_entries = last_per_key(
        keyed_entries, ["file_id", "doc_key"], ["_place"]
    ).where(json_text.is_document(F.col("_entry")))
    documents = latest_entries.withColumn(
        "_document", json_text.entry_document(F.col("_entry"), RECORD_SCHEMA)
    ).select(
        "file_id", "doc_key", *json_text.typed_fields(F.col("_document"), RECORD_SCHEMA)
    )
    malformed_files = exploded.select(
        "file_id", F.col("_text").alias("file_text")
    ).dropna()
    return _store(IntakeResult(documents, malformed_files), out_dir)


def export_json(records: DataFrame, out_dir: str) -> DataFrame:
    """Write records that have a student id as JSON Lines, and return them with their `doc_json`."""
    exported = records.dropna(subset=["student_id"]).withColumn(
        "doc_json", json_text.to_document(RECORD_SCHEMA)
    )
    write_lines(exported.select("doc_json"), out_dir)
    return exported


def export_store_files(
    documents: DataFrame,
    out_dir: str,
    documents_per_file: int = 2000,
    collection: str = DEFAULT_COLLECTION,
) -> DataFrame:
    """Write documents, in `doc_id` order, as store files that another site can import.

    A store file is a single JSON value, so the collection is split into files of at most `documents_per_file` entries.
    Returns `file_id`, `doc_count` and `file_text`.
    """
    numbered = number_rows(documents, "_no", ["doc_id"], start=0)
    doc_key = F.col("_no") % documents_per_file + 1
    entry = F.struct(
        doc_key,
        F.format_string('"%s":%s', doc_key, json_text.to_document(RECORD_SCHEMA)).alias(
            "text"
        ),
    )
    entries = F.array_join(F.sort_array(F.collect_list(entry))["text"], ",")
    files = numbered.groupBy(
        (F.floor(F.col("_no") / documents_per_file) + 1).alias("file_id")
    ).agg(
        F.count("*").alias("doc_count"),
        F.format_string("{%s:{%s}}", F.lit(json.dumps(collection)), entries).alias(
            "file_text"
        ),
    )
    write_lines(files.select("file_text"), out_dir, lines_per_file=1)
    return files


def read_store_files(spark: SparkSession, path: str) -> DataFrame:
    """Read store files into the schema that `import_store_files` expects, using each file's path as its id."""
    files = spark.read.text(path, wholetext=True)
    return files.select(
        F.col("_metadata.file_path").alias("file_id"), F.col("value").alias("file_text")
    )


def _store(result: IntakeResult, out_dir: str) -> IntakeResult:
    stored = run_concurrently(
        result.loaded.sparkSession,
        lambda: write_json_lines(result.loaded, f"{out_dir}/documents"),
        lambda: write_rejects(result.rejected, f"{out_dir}/quarantine"),
    )
    return IntakeResult(*stored)
