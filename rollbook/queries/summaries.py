"""Queries over the four tables: scans, joins and per-student summaries."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.operators.aggregates import row_counts
from rollbook.operators.columns import union_with_labels
from rollbook.plans import summaries
from rollbook.plans.loading import append_activities, get_latest_records
from rollbook.plans.stores import RelationalStore, Tables
from rollbook.queries import sql_parts as sql
from rollbook.queries.loading import ACTIVITIES_AFTER_APPEND_SQL
from rollbook.rules import DEFAULT_RULES, Rules
from rollbook.schemas import ACTIVITY_HOURS, DAILY_HOURS
from rollbook.scratch import create_job_dir
from rollbook.session import map_concurrently
from rollbook.sources.catalog import publish_tables
from rollbook.sources.layout import describe_ranges
from rollbook.sources.tables import read_table

# Valid in both Spark and DuckDB. The mixed-case identifiers rely on case-insensitive name resolution.
GRADES_BY_GENDER_AND_STRESS_SQL = """
WITH Graded AS (
    SELECT Student_ID, count(*) AS Grade_Rows, max(Grade_Value) AS Best
    FROM Student_Grades WHERE Grade_Value BETWEEN 0 AND 10 AND NOT isnan(Grade_Value) GROUP BY Student_ID),
Totals AS (
    SELECT Gender_ID, Stress_Level, count(*) AS Student_Rows, sum(Grade_Rows) AS Grade_Rows, max(Best) AS Best
    FROM STUDENTS JOIN Graded USING (Student_ID)
    JOIN (SELECT DISTINCT Student_ID FROM Daily_Activities) Active USING (Student_ID)
    GROUP BY Gender_ID, Stress_Level)
SELECT Gender_Name AS gender_name, Stress_Level AS stress_level, CAST(sum(Student_Rows) AS BIGINT) AS student_count,
    CAST(sum(Grade_Rows) AS BIGINT) AS grade_count, max(Best) AS best_grade
FROM Totals LEFT JOIN Genders USING (Gender_ID)
GROUP BY Gender_Name, Stress_Level
"""


def adhoc_sql_query(
    spark: SparkSession, data_dir: str, statement: str = GRADES_BY_GENDER_AND_STRESS_SQL
) -> DataFrame:
    """Run an ad hoc SQL query against the four tables.

    Table and column names are case-insensitive, and only queries are accepted. The default statement aggregates the
    grades of active students by gender and stress level.
    """
    return Tables.from_folder(spark, data_dir).sql(statement)


def heavy_study_scan(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return daily activities with more than five study hours (by default), an early indicator of overwork."""
    return read_table(spark, data_dir, "daily_activities").where(rules.is_heavy_study())


HEAVY_STUDY_DAYS_SQL = (
    "SELECT * FROM daily_activities WHERE study_hours > 5 AND NOT isnan(study_hours)"
)


def study_hours_layout(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the activities clustered by study hours so that range scans can skip most files.

    Returns the bounds and size of up to 16 ranges, computed from the written files; range 0 holds the rows with
    missing study hours. Writes `activities`.
    """
    activities = read_table(spark, data_dir, "daily_activities")
    clustered = summaries.cluster_activities(
        activities, f"{create_job_dir(spark, out_dir)}/activities"
    )
    return describe_ranges(clustered, "study_hours")


def heavy_study_clustered(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return the same rows as `heavy_study_scan` from a clustered table, pruning ranges that cannot match.

    `store` is the directory of an existing relational store, which is not modified. If omitted, the activities in
    `data_dir` are first clustered into a scratch directory.
    """
    activities = RelationalStore(
        spark, store or create_job_dir(spark, None)
    ).daily_activities
    if store is None:
        activities.reload(read_table(spark, data_dir, "daily_activities"))
    elif not activities.exists():
        raise FileNotFoundError(f"no relational store at {store}")
    return activities.read_above(rules.heavy_study_hours)


def indexed_store_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Cluster the activities once at load time, then query the clustered table before and after an append.

    Returns heavy study days labeled by `step`: "scan" before the student records are appended as new activities, and
    "join", which adds the student's stress level, after. Writes `students` and `daily_activities`.
    """
    out_dir = create_job_dir(spark, out_dir)
    target_tables = {
        name: RelationalStore(spark, out_dir).tables[name]
        for name in ("students", "daily_activities")
    }
    map_concurrently(
        spark,
        target_tables,
        lambda name, table: table.reload(read_table(spark, data_dir, name)),
    )

    store = RelationalStore(spark, out_dir)
    scan = store.daily_activities.read_above(rules.heavy_study_hours)
    append_activities(
        read_table(spark, data_dir, "student_records"), store.daily_activities
    )
    results = union_with_labels(
        {
            "scan": scan,
            "join": summaries.get_heavy_study_days_with_stress(store, rules),
        },
        "step",
    )
    return results.select(
        "step", "activity_id", "student_id", "study_hours", "stress_level"
    )


INDEXED_STEPS_SQL = f"""
SELECT 'scan' AS step, activity_id, student_id, study_hours, NULL AS stress_level FROM ({HEAVY_STUDY_DAYS_SQL})
UNION ALL SELECT 'join', activity_id, student_id, study_hours, stress_level
FROM ({ACTIVITIES_AFTER_APPEND_SQL}) JOIN students USING (student_id) WHERE study_hours > 5
"""


def catalog_publish(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Publish the four tables to the session catalog so they can be queried by name, replacing existing versions.

    `database` defaults to a name derived from the data directory, such as `rollbook_spring` for `data/spring`.
    Returns the row count of each table as read from the catalog. Writes the tables' data files.
    """
    database = database or "rollbook_" + re.sub(
        "[^0-9A-Za-z]", "_", data_dir.rstrip("/").rpartition("/")[2]
    )
    published = publish_tables(
        Tables.from_folder(spark, data_dir)._asdict(),
        database,
        create_job_dir(spark, out_dir),
    )
    return row_counts(published, "table_name")


TABLE_SIZES_SQL = sql.expand_template(
    "SELECT '@' AS table_name, count(*) AS row_count FROM @",
    Tables._fields,
    " UNION ALL ",
)


def study_stress_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join daily activities with more than five study hours to each student's stress level."""
    return summaries.query_study_and_stress(Tables.from_folder(spark, data_dir))


STUDY_AND_STRESS_SQL = f"""
SELECT student_id, study_hours, stress_level FROM ({HEAVY_STUDY_DAYS_SQL}) JOIN students USING (student_id)
"""


def _facts_sql(activities: str, grades: str) -> str:
    return f"""
        SELECT student_id, gender_name, stress_level, activity_id, study_hours, grade_id, grade_value
        FROM genders JOIN students USING (gender_id) JOIN {activities} USING (student_id)
        LEFT JOIN {grades} USING (student_id)"""


def _summary_sql(activities: str, grades: str) -> str:
    return f"""
        SELECT student_id, gender_name, stress_level,
            sum(study_hours) AS total_study_hours, avg(grade_value) AS average_grade
        FROM ({_facts_sql(activities, grades)}) GROUP BY ALL"""


def student_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalize the four tables into one fact table for tools that do not support joins.

    Returns one row per (activity, grade) pair for each student. Students without grades get one row per activity;
    students without activities or without a known gender are excluded.
    """
    return summaries.build_student_facts(Tables.from_folder(spark, data_dir))


STUDENT_FACTS_SQL = _facts_sql(sql.ACTIVITIES, sql.GRADES)


def student_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each student's total study hours, average grade, gender and stress level.

    Measures follow the grain of `student_facts`, so study hours are counted once per grade row; `student_profiles`
    avoids this fan-out. Writes `summary`, sorted by total study hours descending.
    """
    return summaries.write_summary(
        Tables.from_folder(spark, data_dir), f"{create_job_dir(spark, out_dir)}/summary"
    )


STUDENT_SUMMARY_SQL = _summary_sql(sql.ACTIVITIES, sql.GRADES)


def student_summary_top20(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the summary rows of the top 20 students by total study hours, avoiding a full sort."""
    return summaries.get_top_students_by_study_hours(
        summaries.summarize(Tables.from_folder(spark, data_dir)), 20
    )


MOST_STUDIOUS_SQL = f"""
SELECT (row_number() OVER (ORDER BY round(total_study_hours, 3) DESC NULLS LAST, student_id))::INT AS sort_position, *
FROM ({STUDENT_SUMMARY_SQL}) QUALIFY sort_position <= 20
"""


def student_summary_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally refresh a stored summary, at a cost that scales with the batch rather than the full history.

    Each student's latest record adds one grade and one activity. Returns the entire summary, equivalent to a full
    recomputation, with a `refreshed` flag. Writes `summary`.
    """
    summary = summaries.IncrementalSummary(
        spark, f"{create_job_dir(spark, out_dir)}/summary"
    )
    summary.rebuild(Tables.from_folder(spark, data_dir))
    records = read_table(spark, data_dir, "student_records")
    measures = [
        F.col("grades").alias("grade_value"),
        F.col("study_hours_per_day").alias("study_hours"),
    ]
    new_rows = get_latest_records(records.select("record_no", "student_id", *measures))
    summary.refresh(new_grades=new_rows, new_activities=new_rows, batch="records")
    return (
        summary.read()
        .withColumn("refreshed", F.col("last_batch").isNotNull())
        .drop("last_batch")
    )


REFRESHED_SUMMARY_SQL = f"""
WITH batch AS {sql.LATEST_RECORDS},
all_days AS (FROM {sql.ACTIVITIES} UNION ALL BY NAME SELECT student_id, study_hours_per_day AS study_hours FROM batch),
all_grades AS (FROM {sql.GRADES} UNION ALL BY NAME SELECT student_id, grades AS grade_value FROM batch)
SELECT *, student_id IN (SELECT student_id FROM batch) AS refreshed FROM ({_summary_sql("all_days", "all_grades")})
"""


def student_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one wide row per student with their counts, averages and mean daily hours per activity.

    Every student is included, and each grade and activity row is counted once.
    """
    return summaries.build_student_profiles(Tables.from_folder(spark, data_dir))


STUDENT_PROFILES_SQL = f"""
SELECT student_id, gender_name, stress_level, coalesce(grade_count, 0) AS grade_count,
    coalesce(activity_count, 0) AS activity_count, average_grade, total_study_hours, {", ".join(DAILY_HOURS)}
FROM students LEFT JOIN genders USING (gender_id)
LEFT JOIN (
    SELECT student_id, count(*) AS grade_count, avg(grade_value) AS average_grade FROM {sql.GRADES} GROUP BY ALL
) USING (student_id)
LEFT JOIN (
    SELECT student_id, count(*) AS activity_count, sum(study_hours) AS total_study_hours,
        {sql.expand_template("avg(@) AS @_per_day", ACTIVITY_HOURS)}
    FROM {sql.ACTIVITIES} GROUP BY ALL
) USING (student_id)
"""


def student_grade_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank students by average grade, for awarding a fixed number of scholarships.

    Only grades from 0 to 10 are valid, and students with no valid grades are excluded. Ties share a rank.
    """
    return summaries.rank_students_by_grade(
        read_table(spark, data_dir, "students"),
        read_table(spark, data_dir, "student_grades"),
    )


GRADE_RANKS_SQL = f"""
SELECT *, rank() OVER (ORDER BY average_grade DESC) AS grade_rank FROM (
    SELECT student_id, count(*) AS grade_count, sum(round_even(grade_value * 1e6, 0)) / count(*) / 1e6 AS average_grade
    FROM {sql.GRADES} SEMI JOIN students USING (student_id) WHERE grade_value BETWEEN 0 AND 10 GROUP BY student_id)
"""
