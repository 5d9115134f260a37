"""Data quality checks for the input records and the relational and document stores."""

from pyspark.sql import DataFrame, SparkSession

from rollbook.plans import quality
from rollbook.plans.stores import Tables
from rollbook.queries import sql_parts as sql
from rollbook.schemas import ACTIVITY_HOURS, LABELS, MEASURES
from rollbook.sources.tables import read_table

_WIDE_TABLES = ("student_records", "student_docs")
_STUDENT_TABLES = (
    "student_records",
    "students",
    "student_grades",
    "daily_activities",
    "student_docs",
)


def duplicate_key_report(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Find student ids in the records and documents that would violate a primary key constraint.

    Returns one row per table and null or duplicate id. A `version_count` of 1 means exact duplicates; a higher count
    means conflicting rows. With `strict`, any violation raises `KeyViolation`.
    """
    return quality.find_duplicate_students(
        {name: read_table(spark, data_dir, name) for name in _WIDE_TABLES},
        strict=strict,
    )


DUPLICATE_STUDENTS_SQL = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS table_name, student_id, count(*) AS row_count,
        count(DISTINCT struct_pack({sql.RECORD_COLUMNS})) AS version_count
    FROM {relation} GROUP BY student_id HAVING count(*) > 1 OR student_id IS NULL"""
    for name, relation in zip(_WIDE_TABLES, (sql.RECORDS, sql.DOCUMENTS))
)


def orphan_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphan rows that reference a missing student or gender and would be silently dropped by inner joins."""
    return quality.find_orphan_rows(Tables.from_folder(spark, data_dir))


ORPHANS_SQL = """
FROM (
    SELECT 'students' AS child_table, student_id AS child_id, gender_id AS missing_key
        FROM students ANTI JOIN genders USING (gender_id)
    UNION ALL SELECT 'student_grades', grade_id, student_id FROM student_grades ANTI JOIN students USING (student_id)
    UNION ALL SELECT 'daily_activities', activity_id, student_id
        FROM daily_activities ANTI JOIN students USING (student_id))
WHERE missing_key IS NOT NULL
"""


def store_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and distinct students in the input and each store to check load completeness."""
    return quality.count_students_by_table(
        {name: read_table(spark, data_dir, name) for name in _STUDENT_TABLES}
    )


STUDENT_COUNTS_SQL = sql.expand_template(
    """
    SELECT '@' AS table_name, count(*) AS row_count, count(*) - count(student_id) AS null_id_count,
        count(DISTINCT student_id) AS student_count FROM @""",
    _STUDENT_TABLES,
    " UNION ALL ",
)


def category_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct genders and stress levels in the input, with the surrogate keys a load would assign.

    Values are compared exactly and numbered by first appearance. Null and the empty string count as distinct values.
    """
    return quality.profile_categories(read_table(spark, data_dir, "student_records"))


CATEGORIES_SQL = sql.expand_template(
    """
    SELECT '@' AS column_name, row_number() OVER (ORDER BY min(record_no)) AS category_id, @ AS category,
        count(*) AS record_count FROM student_records GROUP BY @""",
    ("gender", "stress_level"),
    " UNION ALL ",
)


def record_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing and out-of-range values of each measure to assess a batch before loading.

    Hours are valid from 0 to 24 and grades from 0 to 10. Returns one row per measure, with its minimum, maximum and
    the mean of its valid values.
    """
    return quality.profile_measures(read_table(spark, data_dir, "student_records"))


MEASURE_PROFILE_SQL = sql.expand_template(
    f"""
    SELECT '@' AS column_name, count(*) - count(@) AS missing_count,
        count(*) FILTER (NOT {sql.IN_RANGE_TEMPLATE}) AS invalid_count, count(*) FILTER ({sql.IN_RANGE_TEMPLATE}) AS valid_count,
        min(@) AS min_value, max(@) AS max_value, avg(@) FILTER ({sql.IN_RANGE_TEMPLATE}) AS valid_mean
    FROM {sql.RECORDS}""",
    MEASURES,
    " UNION ALL ",
)


def label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find non-canonical gender and stress level labels, which fail cohort filters or get separate dimension keys."""
    return quality.find_label_variants(read_table(spark, data_dir, "student_records"))


_INVISIBLE_CHARS_PATTERN = r"[\x00-\x08\x0E-\x1F\x7F\p{Cf}]"
_NORMALIZED_LABEL_EXPR = f"lower(nfc_normalize(regexp_replace(trim(category, '{quality.WHITE_SPACE}'), '{_INVISIBLE_CHARS_PATTERN}', '', 'g')))"
LABEL_VARIANTS_SQL = f"""
SELECT column_name, category AS label, record_count,
    CASE WHEN column_name = 'stress_level' AND {_NORMALIZED_LABEL_EXPR} IN ('low', 'moderate', 'high')
        THEN upper({_NORMALIZED_LABEL_EXPR}[1]) || {_NORMALIZED_LABEL_EXPR}[2:]
        ELSE first_value(category) OVER (PARTITION BY column_name, {_NORMALIZED_LABEL_EXPR} ORDER BY record_count DESC, category)
    END AS usual_label
FROM ({CATEGORIES_SQL}) QUALIFY label <> usual_label
"""


def repeated_child_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find grades and daily activities that may have been loaded twice, which would inflate a student's totals."""
    return quality.find_duplicate_rows(Tables.from_folder(spark, data_dir))


REPEATED_ROWS_SQL = f"""
FROM (
    SELECT 'student_grades' AS table_name, student_id, min(grade_id) AS first_id, count(*) AS row_count
    FROM {sql.GRADES} GROUP BY student_id, grade_value
    UNION ALL
    SELECT 'daily_activities', student_id, min(activity_id), count(*)
    FROM {sql.ACTIVITIES} GROUP BY student_id, {", ".join(ACTIVITY_HOURS)})
WHERE row_count > 1 AND student_id IS NOT NULL
"""


def batch_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure distribution drift between a new batch and the stored documents to detect unit or label changes early.

    Returns one row per field. `moved_share` is the total variation distance: 0 for identical distributions and 1 for
    disjoint ones. `most_moved` is the value whose share changed the most.
    """
    return quality.compute_drift(
        read_table(spark, data_dir, "student_records"),
        read_table(spark, data_dir, "student_docs"),
    )


def _value_shares_sql(rows: str) -> str:
    bin_template = f"CASE WHEN @ IS NULL THEN 'missing' WHEN {sql.IN_RANGE_TEMPLATE} THEN floor(@)::INT::VARCHAR ELSE 'impossible' END"
    return " UNION ALL ".join(
        f"""
        SELECT '{name}' AS name, {sql.expand_template(bin_template, [name]) if name in MEASURES else name} AS value,
            count(*) / (SELECT count(*) FROM {rows}) AS share FROM {rows} GROUP BY value"""
        for name in (*MEASURES, *LABELS)
    )


DRIFT_SQL = f"""
SELECT column_name, sum(gap) OVER (PARTITION BY column_name) / 2 AS moved_share, most_moved, batch_share, stored_share
FROM (
    SELECT coalesce(b.name, s.name) AS column_name, coalesce(b.value, s.value) AS most_moved,
        coalesce(b.share, 0) AS batch_share, coalesce(s.share, 0) AS stored_share,
        abs(batch_share - stored_share) AS gap
    FROM ({_value_shares_sql(sql.RECORDS)}) b FULL JOIN ({_value_shares_sql(sql.DOCUMENTS)}) s
        ON b.name = s.name AND b.value IS NOT DISTINCT FROM s.value)
WHERE EXISTS (FROM student_records) AND EXISTS (FROM student_docs)
QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY gap DESC, most_moved NULLS FIRST) = 1
"""
