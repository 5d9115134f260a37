"""Exact and sketch-based reporting queries on hours, stress, gender and grades."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession

from rollbook.plans import estimates, reports
from rollbook.queries import sql_parts as sql
from rollbook.schemas import ACTIVITY_HOURS, DAILY_HOURS, MEASURES
from rollbook.sources.tables import read_table


def top_performer_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of top performers per gender and stress level to identify underrepresented groups."""
    tables = (
        read_table(spark, data_dir, name)
        for name in ("students", "genders", "student_records")
    )
    return reports.compute_top_performer_share(*tables)


TOP_PERFORMER_SHARE_SQL = f"""
SELECT *, top_count / student_count AS top_share FROM (
    SELECT gender_name, stress_level, count(*) AS student_count,
        count(*) FILTER (student_id IN (SELECT student_id FROM {sql.RECORDS} WHERE grades >= 9.75)) AS top_count
    FROM students LEFT JOIN genders USING (gender_id) GROUP BY gender_name, stress_level)
"""


def hours_by_gender_and_stress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean daily hours per activity, by gender and stress level.

    `breakdown` identifies the cube's grouping level: detail (both), subtotal (gender, stress) or grand total (all), so
    a dashboard can drill down without another query. Out-of-range hours are excluded from the means.
    """
    tables = (
        read_table(spark, data_dir, name)
        for name in ("students", "genders", "daily_activities")
    )
    return reports.compute_hours_by_gender_and_stress(*tables)


HOURS_BY_GENDER_AND_STRESS_SQL = f"""
SELECT ['both', 'gender', 'stress', 'all'][grouping(gender_name, stress_level) + 1] AS breakdown,
    gender_name, stress_level, count(*) AS activity_count, count(DISTINCT student_id) AS student_count,
    {sql.expand_template(f"avg(@) FILTER ({sql.IN_RANGE_TEMPLATE}) AS mean_@", ACTIVITY_HOURS)}
FROM {sql.ACTIVITIES} JOIN students USING (student_id) LEFT JOIN genders USING (gender_id)
GROUP BY CUBE (gender_name, stress_level) HAVING count(*) > 0
"""


def grade_by_daily_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean grade per activity and one-hour bin of daily hours to show diminishing returns."""
    return reports.compute_grade_by_daily_hours(
        read_table(spark, data_dir, "student_records")
    )


GRADE_BY_DAILY_HOURS_SQL = sql.expand_template(
    f"""
    SELECT '@' AS activity, floor(@)::INT AS whole_hours, count(*) AS record_count, avg(grades) AS mean_grade
    FROM {sql.RECORDS} WHERE {sql.IN_RANGE_TEMPLATE} AND grades BETWEEN 0 AND 10 GROUP BY whole_hours""",
    DAILY_HOURS,
    " UNION ALL ",
)


def hours_grade_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among the five daily-hours columns and the grade to explore trade-offs."""
    return reports.compute_correlations(read_table(spark, data_dir, "student_records"))


CORRELATIONS_SQL = " UNION ALL ".join(
    f"""
    SELECT '{a}' AS column_a, '{b}' AS column_b, count(*) AS record_count,
        CASE WHEN count(DISTINCT {a}) > 1 AND count(DISTINCT {b}) > 1 THEN corr({a}, {b}) END AS correlation
    FROM {sql.RECORDS} WHERE {sql.expand_template(sql.IN_RANGE_TEMPLATE, (a, b), " AND ")}"""
    for a, b in combinations(sorted(MEASURES), 2)
)


def approx_grade_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate grade percentiles per stress level, as a guide for choosing thresholds.

    Returns the 5th, 25th, 50th, 75th and 95th percentiles. Each is an observed grade with a rank error of at most 0.05
    percentage points.
    """
    students = read_table(spark, data_dir, "students")
    grades = read_table(spark, data_dir, "student_grades")
    return estimates.estimate_grade_percentiles(students, grades)


def approx_distinct_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct students per one-hour bin to distinguish common habits from high-volume accounts.

    Returns one row per activity and bin, with the exact count of daily activity rows. The estimate's standard error is
    0.8%.
    """
    return estimates.estimate_distinct_students(
        read_table(spark, data_dir, "daily_activities")
    )


def approx_heavy_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter student ids in the daily activities to detect shared accounts that skew totals.

    Returns every id with at least 1% of the rows and none with less than 0.5%, each with an estimated row count.
    """
    return estimates.find_heavy_hitters(
        read_table(spark, data_dir, "daily_activities"), share=0.01
    )
