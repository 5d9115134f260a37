"""Queries that incrementally load a batch of student records into the existing tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.operators.columns import nullify_nans
from rollbook.operators.joins import flag_members, lookup_join
from rollbook.plans import loading
from rollbook.plans.stores import RelationalStore, Tables
from rollbook.plans.summaries import with_child_totals
from rollbook.queries import sql_parts as sql
from rollbook.schemas import DAILY_ACTIVITIES_SCHEMA, DAILY_HOURS, GENDERS_SCHEMA
from rollbook.scratch import create_job_dir
from rollbook.sources.outputs import write_parquet
from rollbook.sources.stored_table import StoredTable
from rollbook.sources.tables import read_table


def gender_dimension_extend(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Assign surrogate keys to the new genders in a batch, preserving existing keys.

    New keys are assigned in order of first appearance. Returns the extended dimension, with `is_new` and the record
    count per key. Writes `genders` and the keyed `records`.
    """
    out_dir = create_job_dir(spark, out_dir)
    genders = StoredTable(spark, f"{out_dir}/genders", GENDERS_SCHEMA)
    existing_genders = genders.replace(read_table(spark, data_dir, "genders"))
    keyed_records = loading.extend_genders(
        read_table(spark, data_dir, "student_records"), genders
    )
    record_counts = (
        write_parquet(keyed_records, f"{out_dir}/records").groupBy("gender_id").count()
    )
    flagged_genders = flag_members(
        genders.read(), existing_genders, "gender_id", "_existed", row_id=["gender_id"]
    )
    return flagged_genders.join(record_counts, "gender_id", "left").select(
        *GENDERS_SCHEMA.names,
        (~F.col("_existed")).alias("is_new"),
        F.zeroifnull("count").alias("record_count"),
    )


EXTENDED_GENDERS_SQL = """
WITH extended AS (
    SELECT *, false AS is_new FROM genders
    UNION ALL
    SELECT (SELECT coalesce(max(gender_id), 0) FROM genders) + row_number() OVER (ORDER BY min(record_no)), gender, true
    FROM student_records ANTI JOIN genders ON gender IS NOT DISTINCT FROM gender_name GROUP BY gender)
SELECT *, if(gender_id = min(gender_id) OVER (PARTITION BY gender_name),
             (SELECT count(*) FROM student_records WHERE gender IS NOT DISTINCT FROM gender_name), 0) AS record_count
FROM extended
"""


def activities_append(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append a batch of records as daily activities, with ids continuing from the current maximum.

    Every record with a student id is appended in load order and assigned a consecutive id. Returns the full updated
    table. Writes `daily_activities`.
    """
    activities = StoredTable(
        spark,
        f"{create_job_dir(spark, out_dir)}/daily_activities",
        DAILY_ACTIVITIES_SCHEMA,
    )
    activities.replace(read_table(spark, data_dir, "daily_activities"))
    loading.append_activities(
        read_table(spark, data_dir, "student_records"), activities
    )
    return nullify_nans(activities.read())


ACTIVITIES_AFTER_APPEND_SQL = f"""
SELECT * FROM {sql.ACTIVITIES}
UNION ALL
SELECT (SELECT coalesce(max(activity_id), 0) FROM daily_activities) + row_number() OVER (ORDER BY record_no),
    student_id, {", ".join(DAILY_HOURS)}
FROM {sql.RECORDS} WHERE student_id IS NOT NULL
"""


def incremental_relational_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge a batch of records into the four tables, preserving existing rows that a full reload would drop.

    Upserts each student from their latest record and appends one grade and one daily activity. Returns every student
    with the upsert `outcome` and their grade and activity counts. Writes the four tables and `batch_quarantine`.
    """
    out_dir = create_job_dir(spark, out_dir)
    store = RelationalStore(spark, out_dir)
    store.reload(Tables.from_folder(spark, data_dir))
    students = loading.load_batch(
        read_table(spark, data_dir, "student_records"), store, out_dir
    )
    tables = store.read()
    students_with_gender = lookup_join(
        students, tables.genders, "gender_id", "left", row_id=["student_id"]
    )
    columns = [
        "student_id",
        "outcome",
        "gender_name",
        "stress_level",
        "grade_count",
        "activity_count",
    ]
    return with_child_totals(students_with_gender, tables).select(*columns)


STUDENTS_AFTER_BATCH_SQL = f"""
WITH batch AS {sql.LATEST_RECORDS},
merged AS (
    SELECT student_id, 'kept' AS outcome, gender_name, stress_level, 0 AS gained
    FROM students ANTI JOIN batch USING (student_id) LEFT JOIN genders USING (gender_id)
    UNION ALL
    SELECT student_id, if(student_id IN (SELECT student_id FROM students), 'replaced', 'inserted'),
        gender, stress_level, 1
    FROM batch)
SELECT student_id, outcome, gender_name, stress_level,
    gained + (SELECT count(*) FROM student_grades g WHERE g.student_id = merged.student_id) AS grade_count,
    gained + (SELECT count(*) FROM daily_activities a WHERE a.student_id = merged.student_id) AS activity_count
FROM merged
"""
