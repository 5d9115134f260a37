"""Queries that join or reconcile the relational and document stores and build the dashboard datasets."""

from pyspark.sql import DataFrame, SparkSession

from rollbook.operators.changelog import DELETE
from rollbook.operators.columns import nullify_nans
from rollbook.plans import dashboard, erasure, extracts, integration
from rollbook.plans.documents import drop_low_grades
from rollbook.plans.edits import STUDENT_CHANGE_LOG
from rollbook.plans.stores import RelationalStore, Tables, open_document_collection
from rollbook.queries import sql_parts as sql
from rollbook.queries.extracts import STACKED_EXTRACTS_SQL
from rollbook.rules import DEFAULT_RULES, Rules
from rollbook.schemas import ACTIVITY_HOURS, DAILY_HOURS, FIELDS, STUDENT_DOCS_SCHEMA
from rollbook.scratch import create_job_dir
from rollbook.session import run_concurrently
from rollbook.sources.csv_files import write_csv
from rollbook.sources.outputs import GZIP, ZSTD
from rollbook.sources.tables import read_table


def _combined_sql(documents: str, text: str = "nullif(@, '')") -> str:
    return f"""
        SELECT student_id, gender_id, {sql.expand_template(text, ["s.stress_level"])} AS stress_level, grade_id, grade_value,
            activity_id, {", ".join(ACTIVITY_HOURS + DAILY_HOURS)},
            {sql.expand_template(text, ["d.stress_level"])} AS stress_level_nosql, {sql.expand_template(text, ["gender"])} AS gender, grades,
            coalesce(student_id IN (SELECT student_id FROM {sql.RECORDS} WHERE grades >= 9.75), false) AS top_performer
        FROM students s LEFT JOIN {sql.GRADES} USING (student_id) LEFT JOIN {sql.ACTIVITIES} USING (student_id)
        FULL JOIN (FROM {documents} WHERE student_id IS NOT NULL) d USING (student_id)"""


def combined_dataset(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Join the relational tables, documents and top-performer extract into one denormalized dataset for analysis.

    Returns twenty columns read back from the output, with one row per combination of a student's grades, daily
    activities and documents. Students present in only one store are retained, with nulls for the other store's columns.
    Writes `combined` (CSV), `quarantine` and `counts.json`.
    """
    out_dir = create_job_dir(spark, out_dir)
    records = read_table(spark, data_dir, "student_records")
    write_csv(
        extracts.top_performers(records).select(*FIELDS), f"{out_dir}/top_performers"
    )
    tables = Tables.from_folder(spark, data_dir)
    documents = read_table(spark, data_dir, "student_docs")
    return integration.write_combined(
        tables, documents, f"{out_dir}/top_performers", out_dir
    )


COMBINED_SQL = _combined_sql(sql.DOCUMENTS)


def mean_grade_by_stress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean grade over the combined dataset, grouped by the relational store's stress level.

    Because of the join fan-out in that dataset, each grade counts once per combination of the student's daily
    activities and documents. `rounded_grade` is rounded to two decimal places.
    """
    documents = read_table(spark, data_dir, "student_docs")
    return integration.compute_mean_grade_by_stress(
        Tables.from_folder(spark, data_dir), documents
    )


MEAN_GRADE_BY_STRESS_SQL = f"""
SELECT stress_level, avg(grade_value) AS mean_grade, round_even(avg(grade_value) * 100, 0) / 100 AS rounded_grade
FROM ({_combined_sql(sql.DOCUMENTS, text="@")}) WHERE stress_level IS NOT NULL GROUP BY ALL
"""


def document_mean_by_stress(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the document count and mean grade per stress level for the dashboard chart, excluding low grades."""
    return dashboard.build_stress_chart(
        drop_low_grades(read_table(spark, data_dir, "student_docs"), rules)
    )


STRESS_CHART_SQL = f"""
SELECT stress_level, count(*) AS doc_count, avg(grades) AS mean_grade
FROM {sql.PRUNED_DOCUMENTS} WHERE stress_level IS NOT NULL GROUP BY ALL
"""


def dashboard_datasets(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the five dashboard datasets as Parquet, precomputed for the front end.

    Returns the chart data and the row counts of the four tables, computed from the written output. Writes the datasets
    under `dashboard`, alongside the extracts and the gzipped combined CSV they are derived from.
    """
    out_dir = create_job_dir(spark, out_dir)
    tables = Tables.from_folder(spark, data_dir)
    documents = drop_low_grades(read_table(spark, data_dir, "student_docs"))
    extracts.write_extracts(
        extracts.build_grade_extracts(read_table(spark, data_dir, "student_records")),
        out_dir,
    )
    integration.write_combined(
        tables, documents, f"{out_dir}/{extracts.TOP_PERFORMERS}", out_dir
    )
    published = dashboard.publish(
        tables.students,
        documents,
        out_dir,
        f"{out_dir}/combined",
        f"{out_dir}/dashboard",
    )
    return dashboard.build_overview(published)


DASHBOARD_OVERVIEW_SQL = f"""
SELECT 'chart' AS dataset, stress_level, doc_count AS row_count, mean_grade FROM ({STRESS_CHART_SQL})
UNION ALL SELECT 'students', NULL, count(*), NULL FROM students
UNION ALL SELECT 'documents', NULL, count(*), NULL FROM {sql.PRUNED_DOCUMENTS}
UNION ALL SELECT 'extracts', NULL, count(*), NULL FROM ({STACKED_EXTRACTS_SQL})
UNION ALL SELECT 'combined', NULL, count(*), NULL FROM ({_combined_sql(sql.PRUNED_DOCUMENTS)})
"""


def student_erasure(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Permanently erase students with a delete event in the change log from all nine stored datasets.

    Unlike a regular delete, erasure cascades to the child tables, documents, CSV exports and all previous versions.
    Returns the counts of removed rows, erased students and remaining rows per dataset. Builds the datasets from
    `data_dir` and writes them compressed, since each is written twice.
    """
    out_dir, tables = create_job_dir(spark, out_dir), Tables.from_folder(
        spark, data_dir
    )
    records, documents = (
        read_table(spark, data_dir, name)
        for name in ("student_records", "student_docs")
    )
    store = RelationalStore(spark, out_dir, compression=ZSTD)
    collection = open_document_collection(
        spark, f"{out_dir}/docs", STUDENT_DOCS_SCHEMA, compression=GZIP
    )
    run_concurrently(
        spark,
        lambda: store.reload(tables),
        lambda: collection.reload(nullify_nans(documents)),
        lambda: extracts.export_cleaned(
            records, f"{out_dir}/cleaned", compression=GZIP
        ),
        lambda: extracts.write_extracts(
            extracts.build_grade_extracts(records), out_dir, compression=GZIP
        ),
    )
    integration.write_combined(
        tables, documents, f"{out_dir}/{extracts.TOP_PERFORMERS}", out_dir
    )

    export_names = ("cleaned", *extracts.EXTRACTS, "combined")
    exports = {
        name: erasure.OutputDataset(
            f"{out_dir}/{name}", ordered=name == extracts.SORTED
        )
        for name in export_names
    }
    datasets = {**store.student_tables(), "student_docs": collection, **exports}
    erasure_requests = read_table(spark, data_dir, "student_changes").where(
        STUDENT_CHANGE_LOG.is_kind(DELETE)
    )
    return erasure.erase_students(datasets, erasure_requests, f"{out_dir}/erasing")


_ERASABLE_TABLES = {
    name: name
    for name in ("students", "student_grades", "daily_activities", "student_docs")
}
_ERASABLE_TABLES |= dict.fromkeys(
    ("cleaned", "grade_feed", "sorted"), "student_records"
)
_ERASABLE_TABLES |= {
    "top_performers": f"(FROM {sql.RECORDS} WHERE grades >= 9.75)",
    "combined": f"({COMBINED_SQL})",
}
ERASURE_COUNTS_SQL = " UNION ALL ".join(f"""
    SELECT '{name}' AS dataset, count(erased) AS removed_count, count(DISTINCT erased) AS erased_students,
        count(*) - count(erased) AS remaining_count
    FROM {relation} LEFT JOIN (SELECT DISTINCT student_id AS erased FROM student_changes WHERE change_kind = 'delete')
    ON student_id = erased""" for name, relation in _ERASABLE_TABLES.items())


def dashboard_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic stratified sample of 500 documents per stress level for display.

    Smaller groups are returned in full. `group_size` is the number of documents in the group before sampling.
    """
    return dashboard.sample_by_stress_level(
        read_table(spark, data_dir, "student_docs"), 500
    )


def store_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the relational and document stores by student id, since edits don't propagate between them.

    `status` is relational_only, documents_only, agree or differ, based on the stress level and gender in the
    student's latest document.
    """
    tables = (
        read_table(spark, data_dir, name)
        for name in ("students", "genders", "student_docs")
    )
    return integration.compare_stores(*tables)


STORE_COMPARISON_SQL = f"""
SELECT student_id,
    CASE WHEN doc_id IS NULL THEN 'relational_only' WHEN s.student_id IS NULL THEN 'documents_only'
         WHEN s.stress_level IS NOT DISTINCT FROM d.stress_level AND gender_name IS NOT DISTINCT FROM gender
             THEN 'agree' ELSE 'differ' END AS status,
    s.stress_level, d.stress_level AS stress_level_nosql, gender_name, gender,
    (SELECT count(*) FROM student_docs every WHERE every.student_id = d.student_id) AS doc_count
FROM students s LEFT JOIN genders USING (gender_id) FULL JOIN {sql.LATEST_DOCUMENTS} d USING (student_id)
"""


def document_reload_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the students that a reload of the document collection would add, drop or change.

    Compares each student's latest record with their latest document. `changed_fields` lists the fields that differ.
    """
    records = read_table(spark, data_dir, "student_records")
    documents = read_table(spark, data_dir, "student_docs")
    return integration.compute_reload_diff(records, documents)


RELOAD_DIFFERENCES_SQL = f"""
FROM (
    SELECT student_id,
        CASE WHEN doc_id IS NULL THEN 'added' WHEN record_no IS NULL THEN 'dropped' ELSE 'changed' END AS difference,
        CASE WHEN difference = 'changed' THEN
            concat_ws(',', {sql.expand_template("CASE WHEN r.@ IS DISTINCT FROM d.@ THEN '@' END", sorted(FIELDS[1:]))})
        END AS changed_fields
    FROM {sql.LATEST_RECORDS} r FULL JOIN {sql.LATEST_DOCUMENTS} d USING (student_id))
WHERE changed_fields IS DISTINCT FROM ''
"""
