"""Ingestion queries for CSV lines, JSON messages and document-store files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.operators.headers import infer_columns
from rollbook.plans import csv_intake, json_intake
from rollbook.queries import sql_parts as sql
from rollbook.schemas import FIELDS, MEASURES
from rollbook.scratch import create_job_dir
from rollbook.sources.tables import read_table

_VALIDATED_LINES = f"""(
    SELECT *, CASE
        WHEN ({sql.header_has_columns_once(FIELDS)}) IS NOT TRUE THEN 'bad_header'
        WHEN len(fields) IS DISTINCT FROM len(header) THEN 'bad_shape'
        WHEN {sql.try_cast_integer("student_id")} IS NULL THEN 'bad_id'
        WHEN {sql.expand_template(f"(@ NOT IN {sql.NULL_MARKERS} AND {sql.try_cast_double('@')} IS NULL)", MEASURES, " OR ")}
            THEN 'bad_number' END AS reason
    FROM {sql.HEADER_MAPPED_LINES})"""


def csv_intake_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the valid lines of the incoming CSV files as typed records.

    Each file is parsed using its own header, so column order and case may vary. Invalid lines are quarantined without
    failing the file. Returns one row per valid line, with its file id and line number. Writes `records`, with valid
    rows in the `fate=accepted` partition and invalid lines in `fate=quarantine`.
    """
    return csv_intake.load_lines(
        read_table(spark, data_dir, "intake_lines"), create_job_dir(spark, out_dir)
    ).loaded


LOADED_LINES_SQL = f"""
SELECT file_id, line_no, {sql.RECORD_COLUMNS} FROM (
    SELECT * REPLACE (
        {sql.try_cast_integer("student_id")} AS student_id,
        {sql.expand_template(f"{sql.try_cast_double('@')} AS @", MEASURES)},
        {sql.expand_template(f"CASE WHEN @ NOT IN {sql.NULL_MARKERS} THEN @ END AS @", ("stress_level", "gender"))})
    FROM {_VALIDATED_LINES} WHERE reason IS NULL)
"""


def csv_intake_rejects(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the CSV lines that fail validation, so they can be fixed at the source.

    Each row has the raw text and the first failed check: bad_header, bad_shape, bad_id or bad_number. No records are
    loaded; only `quarantine` is written.
    """
    return csv_intake.quarantine_lines(
        read_table(spark, data_dir, "intake_lines"), create_job_dir(spark, out_dir)
    )


REJECTED_LINES_SQL = f"SELECT file_id, line_no, reason, line_text FROM {_VALIDATED_LINES} WHERE reason IS NOT NULL"


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column names and types of each incoming file to detect schema drift.

    Returns one row per file and header field, with the narrowest type (bigint, double or string) that fits all of its
    values. Every well-formed line is scanned, so even one non-numeric value in a numeric column is detected.
    """
    return infer_columns(read_table(spark, data_dir, "intake_lines"))


INFERRED_COLUMNS_SQL = f"""
WITH cells AS (
    SELECT file_id, line_no, len(fields) AS width, generate_subscripts(fields, 1) AS column_no, unnest(fields) AS text
    FROM {sql.SPLIT_LINES})
SELECT h.file_id, h.column_no::INT AS column_no, h.text AS column_name,
    CASE WHEN count(v.text) = 0 THEN 'string'
         WHEN count({sql.try_cast_integer("v.text")}) = count(v.text) THEN 'bigint'
         WHEN count({sql.try_cast_double("v.text")}) = count(v.text) THEN 'double'
         ELSE 'string' END AS inferred_type,
    count(v.text) AS value_count
FROM (FROM cells WHERE line_no = 1) h
LEFT JOIN (FROM cells WHERE line_no > 1 AND text NOT IN {sql.NULL_MARKERS}) v USING (file_id, width, column_no)
GROUP BY h.file_id, h.column_no, h.text
"""


def json_documents_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the JSON feed into a typed collection and return the status of each message.

    Redelivered messages are deduplicated. `status` is loaded, malformed or bad_id. In a loaded message, fields of the
    wrong type become null and the rest are preserved. Writes `documents` and `quarantine`.
    """
    loaded, rejected = json_intake.load_messages(
        read_table(spark, data_dir, "doc_feed"), create_job_dir(spark, out_dir)
    )
    documents = loaded.select(
        "message_id", F.lit(json_intake.LOADED).alias("status"), *FIELDS
    )
    return documents.unionByName(
        rejected.select("message_id", "status"), allowMissingColumns=True
    )


MESSAGE_STATUS_SQL = f"""
SELECT message_id, 'loaded' AS status, {sql.RECORD_COLUMNS} FROM {sql.MESSAGES} WHERE student_id IS NOT NULL
UNION ALL BY NAME
SELECT message_id, if(object IS NULL, 'malformed', 'bad_id') AS status FROM {sql.MESSAGES} WHERE student_id IS NULL
"""


def keyed_store_import(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Import document-store files from other sites into one typed table.

    Returns one row per document in each file's default collection, with the file id and document key. A file that isn't
    valid JSON is quarantined in full, since a partial parse is unreliable. Writes `documents` and `quarantine`.
    """
    files = read_table(spark, data_dir, "doc_store_files")
    return json_intake.import_store_files(files, create_job_dir(spark, out_dir)).loaded


IMPORTED_DOCUMENTS_SQL = f"""
WITH stores AS (
    SELECT file_id, CASE WHEN json_valid(file_text) THEN json_extract(file_text, '$._default') END AS collection
    FROM doc_store_files),
entries AS (
    SELECT file_id, entry.key AS doc_key, entry.value AS document, entry.type
    FROM stores, json_each(collection) entry
    WHERE json_type(collection) = 'OBJECT'
    QUALIFY row_number() OVER (PARTITION BY file_id, entry.key ORDER BY entry.id DESC) = 1)
SELECT file_id, doc_key, {sql.extract_json_fields("document")} FROM entries WHERE type = 'OBJECT'
"""


def records_to_json(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the records as JSON Lines that any document store can load.

    Every document has all nine keys, with null for values that JSON cannot represent. Returns one row per record with a
    non-null student id, including its `doc_json`. Writes `documents`.
    """
    records = read_table(spark, data_dir, "student_records")
    exported = json_intake.export_json(
        records, f"{create_job_dir(spark, out_dir)}/documents"
    )
    return exported.select("record_no", "student_id", "doc_json")


def keyed_store_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the full collection as document-store files for another site to import.

    The inverse of `keyed_store_import`. Store files are not splittable, so each is limited to 2,000 documents.
    Returns one row per file, with its contents. Writes `files`.
    """
    documents = read_table(spark, data_dir, "student_docs")
    return json_intake.export_store_files(
        documents, f"{create_job_dir(spark, out_dir)}/files", 2000
    )
