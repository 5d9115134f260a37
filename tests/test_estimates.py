"""Test that sketch-based reports match exact results within their documented error bounds."""

import random
from collections import Counter

import pytest

from rollbook.plans import estimates
from rollbook.queries import reports
from rollbook.queries.sql_parts import ACTIVITIES, GRADES, expand_template
from rollbook.schemas import ACTIVITY_HOURS
from rollbook.sources.tables import read_table
from tests.support import bag, column, run_duckdb_query, create_df


def test_percentiles_are_observed_grades_within_one_percent_rank_error(spark, data_dir):
    statement = f"""
        SELECT stress_level, list(grade_value) AS grades FROM {GRADES} JOIN students USING (student_id)
        WHERE stress_level IS NOT NULL AND grade_value IS NOT NULL GROUP BY ALL"""
    grades_by_level = {
        row["stress_level"]: row["grades"]
        for row in run_duckdb_query(data_dir, statement).to_pylist()
    }
    rows = sorted(reports.approx_grade_percentiles(spark, data_dir).collect())
    assert [row[:2] for row in rows] == [
        (level, pct) for level in sorted(grades_by_level) for pct in (5, 25, 50, 75, 95)
    ]
    assert rows == sorted(rows, key=lambda row: (row.stress_level, row.grade))
    for level, percentile, count, grade in rows:
        grades = grades_by_level[level]
        assert count == len(grades) and grade in grades
        assert sum(other < grade for other in grades) <= (percentile + 1) / 100 * count
        assert sum(other <= grade for other in grades) >= (percentile - 1) / 100 * count


def test_distinct_student_estimates_are_within_five_percent(spark, data_dir):
    statement = f"""
        SELECT '@' AS activity, floor(@)::INT AS hours, count(*) AS days, count(DISTINCT student_id) AS students
        FROM {ACTIVITIES} WHERE student_id IS NOT NULL AND @ BETWEEN 0 AND 24 GROUP BY hours"""
    exact_counts = run_duckdb_query(
        data_dir, expand_template(statement, ACTIVITY_HOURS, " UNION ")
    )
    exact_rows = sorted(tuple(row.values()) for row in exact_counts.to_pylist())
    approx_rows = sorted(reports.approx_distinct_students(spark, data_dir).collect())
    assert [row[:3] for row in approx_rows] == [row[:3] for row in exact_rows]
    assert all(
        abs(row[3] - exact_row[3]) <= max(2, 0.05 * exact_row[3])
        for row, exact_row in zip(approx_rows, exact_rows)
    )


def test_distinct_estimate_is_unaffected_by_duplicates_and_row_order(spark):
    hour_exprs = [
        f"floor(log2(id + 1)) + {offset}D AS {name}"
        for offset, name in enumerate(ACTIVITY_HOURS)
    ]
    activities_df = spark.range(0, 70_000, 1, 1).selectExpr(
        "id AS student_id", *hour_exprs
    )
    baseline_df = estimates.estimate_distinct_students(activities_df)
    result_df = estimates.estimate_distinct_students(
        activities_df.union(activities_df).repartition(7)
    )
    assert bag(result_df) == bag(
        (*group, 2 * count, estimate)
        for *group, count, estimate in baseline_df.collect()
    )


def assert_heavy_hitters(result_df, ids):
    counts = Counter(student_id for student_id in ids if student_id is not None)
    total = counts.total()
    reported = {row.student_id: row for row in result_df.collect()}
    assert {
        student_id for student_id, count in counts.items() if count >= total / 100
    } <= set(reported)
    for student_id, row in reported.items():
        assert counts[student_id] >= total / 200 and row.total_rows == total
        assert row.row_estimate == pytest.approx(counts[student_id], abs=total / 200)


def test_finds_heavy_hitters_in_each_dataset(spark, data_dir):
    ids = column(read_table(spark, data_dir, "daily_activities"), "student_id")
    assert_heavy_hitters(reports.approx_heavy_students(spark, data_dir), ids)


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    ids = (
        [-1] * 60_000
        + [2**40] * 2000
        + [-3] * 999
        + list(range(137_001))
        + [None] * 5000
    )
    random.Random(5).shuffle(ids)
    assert_heavy_hitters(
        estimates.find_heavy_hitters(
            create_df(spark, zip(ids), "student_id long").repartition(5)
        ),
        ids,
    )
