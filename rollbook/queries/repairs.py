"""Queries that repair issues found by the data quality checks."""

from pyspark.sql import DataFrame, SparkSession

from rollbook.plans import repairs
from rollbook.plans.stores import RelationalStore, Tables
from rollbook.queries import sql_parts as sql
from rollbook.queries.quality import LABEL_VARIANTS_SQL, ORPHANS_SQL
from rollbook.schemas import DAILY_HOURS, LABELS, MEASURES
from rollbook.scratch import create_job_dir
from rollbook.sources.tables import read_table


def records_repair(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Normalize units and labels so that, for example, a grade of 55 out of 100 doesn't qualify for a scholarship.

    Returns every record, with `repaired_fields` listing the changed fields. Writes `repaired` and `spellings`.
    """
    return repairs.repair_records(
        read_table(spark, data_dir, "student_records"), create_job_dir(spark, out_dir)
    )


_NORMALIZE_HOURS_TEMPLATE = (
    "CASE WHEN @ BETWEEN 0 AND 24 THEN @ WHEN @ > 48 AND @ <= 1440 THEN @ / 60 END AS @"
)
_NORMALIZE_LABEL_TEMPLATE = "coalesce((SELECT usual_label FROM variants WHERE column_name = '@' AND label = @), @) AS @"
_CHANGED_COLUMNS = sql.expand_template(
    "CASE WHEN given.@ IS DISTINCT FROM mended.@ THEN '@' END",
    sorted((*MEASURES, *LABELS)),
)
REPAIRED_RECORDS_SQL = f"""
WITH variants AS ({LABEL_VARIANTS_SQL}),
mended AS (
    SELECT * REPLACE (
        CASE WHEN grades BETWEEN 0 AND 10 THEN grades WHEN grades > 20 AND grades <= 100 THEN grades / 10 END AS grades,
        {sql.expand_template(_NORMALIZE_HOURS_TEMPLATE, DAILY_HOURS)}, {sql.expand_template(_NORMALIZE_LABEL_TEMPLATE, LABELS)})
    FROM {sql.RECORDS})
SELECT mended.*, concat_ws(',', {_CHANGED_COLUMNS}) AS repaired_fields FROM mended JOIN {sql.RECORDS} given USING (record_no)
"""


def orphans_purge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Restore referential integrity in the relational store after deletes.

    Orphaned grades and daily activities are quarantined, and unknown gender ids are set to null. Returns each table's
    `orphan_count` before the purge and stored `row_count` after it. Writes the three tables, `orphans` and `purged`.
    """
    out_dir = create_job_dir(spark, out_dir)
    return repairs.purge_orphans(
        RelationalStore(spark, out_dir, Tables.from_folder(spark, data_dir)), out_dir
    )


PURGE_COUNTS_SQL = sql.expand_template(
    f"""
    SELECT '@' AS table_name, count(*) AS orphan_count,
        (SELECT count(*) FROM @) - if('@' = 'students', 0, count(*)) AS row_count
    FROM ({ORPHANS_SQL}) WHERE child_table = '@'""",
    ("students", "student_grades", "daily_activities"),
    " UNION ALL ",
)
