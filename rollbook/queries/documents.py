"""Maintenance and cohort queries over the document collection."""

from pyspark.sql import DataFrame, SparkSession

from rollbook.operators.columns import create_local_dataframe, union_with_labels
from rollbook.plans import cohorts, documents
from rollbook.plans.stores import open_document_collection
from rollbook.queries import sql_parts as sql
from rollbook.rules import DEFAULT_RULES, Rules
from rollbook.schemas import FIELDS, STUDENT_DOCS_SCHEMA, TEXT, WHOLE, build_schema
from rollbook.scratch import create_job_dir
from rollbook.sources.tables import read_table


def document_store_reload(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Reload the document collection from the records, select the three cohorts, then delete low-grade documents.

    Cohorts are selected first so that failing students are still offered counseling. Returns one row per document and
    `result_set` it belongs to (its cohorts and "remaining"). Writes `collection`, `cohorts`, `quarantine` and
    `counts.json`.
    """
    out_dir = create_job_dir(spark, out_dir)
    collection = open_document_collection(spark, f"{out_dir}/collection")
    return documents.reload_collection(
        read_table(spark, data_dir, "student_records"), collection, out_dir
    )


RELOADED_SETS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS result_set, {sql.RECORD_COLUMNS} FROM {sql.RECORDS} WHERE student_id IS NOT NULL AND ({predicate})"
    for name, predicate in (
        sql.COHORT_PREDICATES | {"remaining": "grades IS NULL OR grades > 2"}
    ).items()
)


def document_append_and_prune(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append a batch to the collection, select the cohorts and delete documents with a grade of 3 or less.

    Returns eight per-stage reconciliation counts to check for data loss: before, appended, after_append, the three
    cohorts, removed and remaining. Writes `collection`, `cohorts` and `counts.json`.
    """
    out_dir = create_job_dir(spark, out_dir)
    collection = open_document_collection(spark, f"{out_dir}/collection")
    collection.replace(
        documents.to_documents(read_table(spark, data_dir, "student_docs"))
    )
    records = read_table(spark, data_dir, "student_records")
    counts = documents.append_and_prune(
        records, collection, out_dir, Rules(removal_grade=3.0)
    )
    return create_local_dataframe(
        spark, counts.items(), build_schema(measure=TEXT, doc_count=WHOLE)
    )


_STAGE_PREDICATES = {
    "before": "doc_id IS NOT NULL",
    "appended": "doc_id IS NULL",
    "after_append": "true",
}
_STAGE_PREDICATES |= sql.COHORT_PREDICATES | {
    "removed": "grades <= 3",
    "remaining": "grades IS NULL OR grades > 3",
}
STAGE_COUNTS_SQL = (
    f"WITH grown AS (FROM {sql.DOCUMENTS} UNION ALL BY NAME FROM {sql.RECORDS}) "
    + " UNION ALL ".join(
        f"SELECT '{name}' AS measure, count(*) AS doc_count FROM grown WHERE {predicate}"
        for name, predicate in _STAGE_PREDICATES.items()
    )
)


def documents_remove_low_grades(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Delete documents with a grade of 2 or less to exclude them from downstream reports.

    Documents with a missing grade are kept. Returns the remaining documents. Writes `collection`, and its before and
    after counts to `counts.json`.
    """
    out_dir = create_job_dir(spark, out_dir)
    existing_docs = read_table(spark, data_dir, "student_docs")
    collection = open_document_collection(
        spark, f"{out_dir}/collection", STUDENT_DOCS_SCHEMA, existing_docs
    )
    return documents.prune_collection(collection, out_dir, rules).documents


PRUNED_DOCUMENTS_SQL = f"SELECT * FROM {sql.PRUNED_DOCUMENTS}"


def document_store_sync(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Sync stress levels and genders from the relational tables to the documents, so that cohorts reflect table edits.

    Returns every document with its `outcome`: unmatched, updated or kept. Writes `collection`.
    """
    existing_docs, students, genders = (
        read_table(spark, data_dir, name)
        for name in ("student_docs", "students", "genders")
    )
    collection = open_document_collection(
        spark,
        f"{create_job_dir(spark, out_dir)}/collection",
        STUDENT_DOCS_SCHEMA,
        existing_docs,
    )
    return documents.sync_with_students(collection, students, genders).select(
        "doc_id", "outcome", *FIELDS
    )


SYNCED_DOCUMENTS_SQL = f"""
SELECT doc_id, CASE WHEN NOT is_known THEN 'unmatched'
    WHEN stress_level IS DISTINCT FROM old_level OR gender IS DISTINCT FROM old_gender THEN 'updated'
    ELSE 'kept' END AS outcome, {sql.RECORD_COLUMNS}
FROM (
    SELECT d.* RENAME (stress_level AS old_level, gender AS old_gender), s.student_id IS NOT NULL AS is_known,
        if(is_known, s.stress_level, d.stress_level) AS stress_level,
        if(g.gender_id IS NULL, d.gender, g.gender_name) AS gender
    FROM {sql.DOCUMENTS} d LEFT JOIN students s ON s.student_id = d.student_id
    LEFT JOIN genders g ON g.gender_id = s.gender_id)
"""


def documents_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the feed into the collection, replacing each student's documents with their latest valid message.

    Returns the merged collection, where the lineage columns `origin` and `source_id` identify the source document or
    message. Writes `collection` and `quarantine`.
    """
    out_dir = create_job_dir(spark, out_dir)
    existing_docs = documents.with_lineage(
        read_table(spark, data_dir, "student_docs"), "stored", "doc_id"
    )
    collection = open_document_collection(
        spark, f"{out_dir}/collection", documents.LINEAGE_DOCS_SCHEMA, existing_docs
    )
    return documents.upsert_messages(
        collection, read_table(spark, data_dir, "doc_feed"), out_dir
    )


MERGED_DOCUMENTS_SQL = f"""
WITH latest AS (
    FROM {sql.MESSAGES} WHERE student_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY student_id ORDER BY sent_at DESC, message_id DESC) = 1)
SELECT 'feed' AS origin, message_id AS source_id, {sql.RECORD_COLUMNS} FROM latest
UNION ALL SELECT 'stored', * FROM {sql.DOCUMENTS} ANTI JOIN latest USING (student_id)
"""


def scholarship_cohort(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the scholarship cohort: documents with a grade of 7 or more."""
    return cohorts.select_cohort(
        read_table(spark, data_dir, "student_docs"), "scholarship", rules
    )


SCHOLARSHIP_SQL = f"SELECT doc_id, student_id, grades FROM {sql.DOCUMENTS} WHERE {sql.COHORT_PREDICATES['scholarship']}"


def counseling_cohort(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the counseling cohort: documents whose stress level is exactly Moderate or High."""
    return cohorts.select_cohort(
        read_table(spark, data_dir, "student_docs"), "counseling", rules
    )


COUNSELING_SQL = f"SELECT doc_id, student_id, stress_level FROM student_docs WHERE {sql.COHORT_PREDICATES['counseling']}"


def sports_cohort(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the sports scholarship cohort: documents with five or more hours of physical activity per day."""
    return cohorts.select_cohort(
        read_table(spark, data_dir, "student_docs"), "sports", rules
    )


SPORTS_SQL = f"""
SELECT doc_id, student_id, physical_activity_hours_per_day FROM {sql.DOCUMENTS} WHERE {sql.COHORT_PREDICATES["sports"]}
"""


def cohort_report_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the three cohorts as plain-text reports for the responsible offices.

    Returns one `report_line` per cohort and member document with a student id. Writes one text directory per cohort.
    """
    reports = cohorts.write_report_lines(
        read_table(spark, data_dir, "student_docs"), create_job_dir(spark, out_dir)
    )
    return union_with_labels(reports, "cohort").select(
        "cohort", "doc_id", "report_line"
    )


REPORT_LINES_SQL = f"""
SELECT cohort, doc_id, 'Student ID: ' || student_id || ', ' || detail AS report_line FROM (
    SELECT 'scholarship' AS cohort, doc_id, student_id, 'GPA: ' || grades AS detail FROM ({SCHOLARSHIP_SQL})
    UNION ALL SELECT 'counseling', doc_id, student_id, 'Stress Level: ' || stress_level FROM ({COUNSELING_SQL})
    UNION ALL SELECT 'sports', doc_id, student_id, 'Physical Activity: ' || physical_activity_hours_per_day || ' hours'
        FROM ({SPORTS_SQL}))
WHERE student_id IS NOT NULL
"""


def cohort_overlap(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count the students in each combination of cohorts, to show how many would be contacted by multiple offices."""
    return cohorts.compute_cohort_overlap(
        read_table(spark, data_dir, "student_docs"), rules
    )


COHORT_OVERLAP_SQL = f"""
SELECT *, count(*) AS student_count FROM (
    SELECT {", ".join(f"bool_or(({predicate}) IS TRUE) AS {name}" for name, predicate in sql.COHORT_PREDICATES.items())}
    FROM {sql.DOCUMENTS} WHERE student_id IS NOT NULL GROUP BY student_id)
GROUP BY ALL
"""


def removal_threshold_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the impact of removal thresholds of grade 2 and grade 3 as a dry run.

    Returns one row per threshold for the whole collection, the counseling cohort and the sports cohort, with counts of
    current documents, documents that would be deleted and students who would have no documents left.
    """
    return cohorts.compute_removal_impact(
        read_table(spark, data_dir, "student_docs"), thresholds=(2, 3)
    )


REMOVAL_IMPACT_SQL = " UNION ALL ".join(
    f"""
    SELECT {threshold} AS threshold, '{cohort}' AS cohort, count(*) AS doc_count,
        count(*) FILTER (grades <= {threshold}) AS removed_count,
        count(DISTINCT student_id) - count(DISTINCT student_id) FILTER (grades IS NULL OR grades > {threshold})
            AS students_lost
    FROM {sql.DOCUMENTS} WHERE {sql.COHORT_PREDICATES.get(cohort, "true")}"""
    for threshold in (2, 3)
    for cohort in ("all", "counseling", "sports")
)
