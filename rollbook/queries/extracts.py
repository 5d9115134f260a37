"""Queries that export the student records as CSV and read the files back."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from rollbook.operators.columns import union_with_labels
from rollbook.operators.numbering import number_in_file_order
from rollbook.plans import extracts
from rollbook.queries import sql_parts as sql
from rollbook.scratch import create_job_dir
from rollbook.sources.tables import read_table


def select_extract_rows(written_extracts: Mapping[str, DataFrame]) -> DataFrame:
    """Union the ids and grades of the written extracts, adding `sort_position` in file order for the sorted extract."""
    dfs_by_name = {
        name: extract.select("student_id", "grades")
        for name, extract in written_extracts.items()
    }
    dfs_by_name[extracts.SORTED] = number_in_file_order(
        dfs_by_name[extracts.SORTED], "sort_position"
    )
    return union_with_labels(dfs_by_name, "extract_name")


def cleaned_csv_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Export the records for downstream tools as CSV, with lowercase column names and a gender key.

    NaN and empty strings become null; all other value fixes are left to `records_repair`. Returns the rows read back
    from the export. Writes `cleaned`, as one file if `single_file` is set.
    """
    records = read_table(spark, data_dir, "student_records")
    return extracts.export_cleaned(
        records, f"{create_job_dir(spark, out_dir)}/cleaned", single_file=single_file
    )


CLEANED_RECORDS_SQL = f"""
SELECT {sql.RECORD_COLUMNS}, dense_rank() OVER (ORDER BY first_seen) AS gender_id
FROM (SELECT *, min(record_no) OVER (PARTITION BY gender) AS first_seen FROM {sql.NULL_NORMALIZED_RECORDS})
"""


def text_extracts_headerless(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the three grade extracts from the raw input lines, for consumers that need unmodified values.

    Values remain strings, but grades are filtered and sorted numerically. Returns the output of `select_extract_rows`.
    Writes `top_performers`, `grade_feed` and `sorted` as CSV without headers.
    """
    return select_extract_rows(
        extracts.extract_text(
            read_table(spark, data_dir, "intake_lines"), create_job_dir(spark, out_dir)
        )
    )


TEXT_EXTRACTS_SQL = f"""
WITH usable AS (
    SELECT file_id, line_no, nullif(student_id, '') AS student_id, nullif(grades, '') AS grades,
        {sql.try_cast_double("grades")} AS number
    FROM {sql.HEADER_MAPPED_LINES} WHERE {sql.header_has_columns_once(["student_id", "grades"])} AND len(fields) = len(header))
SELECT 'sorted' AS extract_name, student_id, grades,
    row_number() OVER (ORDER BY number DESC NULLS LAST, file_id, line_no) AS sort_position FROM usable
UNION ALL SELECT 'top_performers', student_id, grades, NULL FROM usable WHERE number >= 9.75
UNION ALL SELECT 'grade_feed', student_id, grades, NULL FROM usable
"""


def extracts_stacked(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the three grade extracts and union their files into one DataFrame, as shown on the dashboard.

    Columns are matched by name, and missing columns are null. Each record appears once in full and once with only its
    id and grade; top performers appear a third time. Writes `top_performers`, `grade_feed` and `sorted`.
    """
    out_dir = create_job_dir(spark, out_dir)
    extracts.write_extracts(
        extracts.build_grade_extracts(read_table(spark, data_dir, "student_records")),
        out_dir,
    )
    return extracts.union_extracts(spark, out_dir)


STACKED_EXTRACTS_SQL = f"""
SELECT {sql.RECORD_COLUMNS} FROM {sql.NULL_NORMALIZED_RECORDS} WHERE grades >= 9.75
UNION ALL BY NAME SELECT student_id, grades FROM {sql.NULL_NORMALIZED_RECORDS}
UNION ALL BY NAME SELECT {sql.RECORD_COLUMNS} FROM {sql.NULL_NORMALIZED_RECORDS}
"""


def grade_preview_top20(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 records by grade, to preview the sorted extract without a full sort."""
    return extracts.get_top_records(read_table(spark, data_dir, "student_records"), 20)


RECORDS_BY_GRADE_SQL = f"""
SELECT record_no,
    row_number() OVER (ORDER BY grades DESC NULLS LAST, student_id NULLS LAST, record_no) AS sort_position,
    {sql.RECORD_COLUMNS}
FROM {sql.RECORDS}
"""
BEST_RECORDS_SQL = f"""
SELECT sort_position::INT AS sort_position, record_no, {sql.RECORD_COLUMNS}
FROM ({RECORDS_BY_GRADE_SQL}) WHERE sort_position <= 20
"""
