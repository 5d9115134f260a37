"""Per-student facts, summaries and profiles built from the four tables.

The summary is defined over the cross product of each student's activity and grade rows, so study hours count once per
grade. That product is never materialized: each child table is pre-aggregated to one row per student, and the study
hours sum is multiplied by the grade count instead. This also removes key skew from the joins.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.values import nan_to_null
from rollbook.operators.columns import nullify_nans
from rollbook.operators.joins import (
    SALT,
    ChildTable,
    prepare_skew_join,
    join_children,
    lookup_join,
)
from rollbook.operators.numbering import top_rows
from rollbook.operators.ranking import rank_descending
from rollbook.plans.stores import RelationalStore, Tables, with_gender_name
from rollbook.rules import DEFAULT_RULES, Rules, is_plausible
from rollbook.schemas import (
    ACTIVITY_HOURS,
    DAILY_HOURS,
    NUMBER,
    TEXT,
    WHOLE,
    build_schema,
    get_column_types,
)
from rollbook.sources.layout import write_clustered
from rollbook.sources.outputs import write_parquet
from rollbook.sources.stored_table import KeyedTable

_STUDY_AND_STRESS_SQL = f"""
SELECT Student_ID AS student_id, Study_Hours AS study_hours, Stress_Level AS stress_level
FROM Daily_Activities JOIN Students USING (Student_ID, {SALT})
"""


def cluster_activities(activities: DataFrame, path: str) -> DataFrame:
    """Overwrite `path` with the activities clustered by study hours, and return them with `range_no`."""
    return write_clustered(activities, path, "study_hours", "activity_id")


def query_study_and_stress(
    tables: Tables, rules: Rules = DEFAULT_RULES, *, unique_ids: bool = False
) -> DataFrame:
    """Join each heavy study day to the student's stress level using Spark SQL.

    Skewed `student_id` keys are detected on the filtered activities only. `unique_ids` skips skew detection.
    """
    heavy_days = tables.daily_activities.where(rules.is_heavy_study())
    row_id = "student_id" if unique_ids else "activity_id"
    activities, students = prepare_skew_join(
        heavy_days, tables.students.drop("gender_id"), "student_id", [row_id]
    )
    salted_tables = tables._replace(daily_activities=activities, students=students)
    return salted_tables.sql(_STUDY_AND_STRESS_SQL)


def get_heavy_study_days_with_stress(
    store: RelationalStore, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return all columns of the stored heavy study days, joined to each student's stress level."""
    heavy_days = store.daily_activities.read_above(rules.heavy_study_hours)
    return lookup_join(
        heavy_days,
        store.students.read().drop("gender_id"),
        "student_id",
        row_id=["activity_id"],
    )


def build_student_facts(tables: Tables) -> DataFrame:
    """Build one row per (activity, grade) pair for each student. Students without grades get one row per activity."""
    activities = ChildTable(
        tables.daily_activities.select("student_id", "activity_id", "study_hours"),
        ["activity_id"],
    )
    grades = ChildTable(tables.student_grades, ["grade_id"])
    students = with_gender_name(tables.students, tables.genders, "inner")
    pairs = join_children(students, [grades, activities], "student_id").dropna(
        subset=["activity_id"]
    )
    return nullify_nans(
        pairs.select(
            *students.columns, "activity_id", "study_hours", "grade_id", "grade_value"
        )
    )


def aggregate_grades(grades: DataFrame) -> DataFrame:
    """Compute `grade_count` (all rows), `graded_count` (non-null, non-NaN values) and `grade_sum` per student."""
    grade_value = nan_to_null("grade_value")
    return grades.groupBy("student_id").agg(
        F.count("*").alias("grade_count"),
        F.count(grade_value).alias("graded_count"),
        F.sum(grade_value).alias("grade_sum"),
    )


def aggregate_activities(activities: DataFrame, *extra_aggregates: Column) -> DataFrame:
    """Compute `activity_count`, `study_sum` and any extra aggregates per student. Supports streaming DataFrames."""
    study_sum = F.sum(nan_to_null("study_hours")).alias("study_sum")
    return activities.groupBy("student_id").agg(
        F.count("*").alias("activity_count"), study_sum, *extra_aggregates
    )


def get_students_with_grade_totals(tables: Tables) -> DataFrame:
    """Return students with a known gender and their grade totals: the activity-independent part of the summary."""
    students = with_gender_name(tables.students, tables.genders, "inner")
    return students.join(aggregate_grades(tables.student_grades), "student_id", "left")


def select_summary_columns(totals: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select the summary columns from the join of `get_students_with_grade_totals` and `aggregate_activities`."""
    total_hours = (F.col("study_sum") * F.greatest("grade_count", F.lit(1))).alias(
        "total_study_hours"
    )
    return totals.select(
        "student_id",
        "gender_name",
        "stress_level",
        total_hours,
        _average_grade(),
        *extra_columns,
    )


def summarize(tables: Tables) -> DataFrame:
    """Compute total study hours and average grade for each student with a known gender and at least one activity."""
    return select_summary_columns(
        get_students_with_grade_totals(tables).join(
            aggregate_activities(tables.daily_activities), "student_id"
        )
    )


def write_summary(tables: Tables, path: str) -> DataFrame:
    """Write the summary to Parquet, sorted by total study hours descending."""
    return write_parquet(
        summarize(tables).orderBy(F.desc_nulls_last("total_study_hours"), "student_id"),
        path,
    )


def get_top_students_by_study_hours(summary: DataFrame, limit: int = 20) -> DataFrame:
    """Return the top students by study hours, compared at three decimals so that summation order cannot break ties."""
    return top_rows(
        summary,
        "sort_position",
        [F.round("total_study_hours", 3).desc_nulls_last(), "student_id"],
        limit,
    )


def with_child_totals(
    students: DataFrame, tables: Tables, *activity_aggregates: Column
) -> DataFrame:
    """Left join the grade and activity aggregates to `students` (one row per student). Missing counts default to 0."""
    with_grades = students.join(
        aggregate_grades(tables.student_grades), "student_id", "left"
    )
    with_totals = with_grades.join(
        aggregate_activities(tables.daily_activities, *activity_aggregates),
        "student_id",
        "left",
    )
    return with_totals.fillna(0, ["grade_count", "graded_count", "activity_count"])


def build_student_profiles(tables: Tables) -> DataFrame:
    """Build one wide row per student, counting each grade and activity once."""
    means = [
        F.avg(nan_to_null(name)).alias(alias)
        for name, alias in zip(ACTIVITY_HOURS, DAILY_HOURS)
    ]
    students = with_gender_name(tables.students, tables.genders)
    return with_child_totals(students, tables, *means).select(
        *students.columns,
        "grade_count",
        "activity_count",
        _average_grade(),
        F.col("study_sum").alias("total_study_hours"),
        *DAILY_HOURS,
    )


def rank_students_by_grade(students: DataFrame, grades: DataFrame) -> DataFrame:
    """Assign each graded student a global `grade_rank` based on the average of their in-range (0 to 10) grades.

    Grades are summed as fixed-point integers scaled by 1e6. Floating-point sums depend on row order, so equal averages
    could otherwise differ in the last digit and get different ranks.
    """
    scaled_grade = F.rint(F.col("grade_value") * 1e6).cast("bigint")
    average = (F.sum(scaled_grade) / F.count("*") / 1e6).alias("average_grade")
    per_student = grades.where(is_plausible("grade_value")).groupBy("student_id")
    grade_stats = per_student.agg(F.count("*").alias("grade_count"), average).join(
        students, "student_id", "left_semi"
    )
    return rank_descending(
        grade_stats, "average_grade", "grade_rank", row_id="student_id"
    )


class IncrementalSummary:
    """A summary stored as sums and counts, so that new rows can be merged without rescanning earlier ones.

    Students without activities are also stored, because their grades must be included once their first activity arrives.
    """

    _ADDITIVE = build_schema(
        grade_count=WHOLE,
        graded_count=WHOLE,
        grade_sum=NUMBER,
        activity_count=WHOLE,
        study_sum=NUMBER,
    )

    def __init__(self, spark: SparkSession, path: str):
        attribute_types = {
            "gender_name": TEXT,
            "stress_level": TEXT,
            "last_batch": TEXT,
        }
        schema = build_schema(
            student_id=WHOLE, **attribute_types, **get_column_types(self._ADDITIVE)
        )
        self._totals = KeyedTable(spark, path, schema, ["student_id"])

    def rebuild(self, tables: Tables) -> None:
        """Fully recompute the stored totals from the four tables."""
        totals = with_child_totals(
            with_gender_name(tables.students, tables.genders, "inner"), tables
        )
        self._totals.replace(totals.withColumn("last_batch", F.lit(None)))

    def refresh(
        self, new_grades: DataFrame, new_activities: DataFrame, batch: str
    ) -> None:
        """Merge new grades and activities into the totals, ignoring unknown students. Idempotent per batch."""
        names = self._ADDITIVE.names
        deltas = aggregate_grades(new_grades).join(
            aggregate_activities(new_activities), "student_id", "full"
        )
        matched = self._totals.read().join(
            deltas.select("student_id", F.struct(*names).alias("_gain")), "student_id"
        )
        sums = {
            name: F.coalesce(
                F.col(name) + F.col(f"_gain.{name}"), name, f"_gain.{name}"
            )
            for name in names
        }
        self._totals.merge(
            matched.withColumns(sums | {"last_batch": F.lit(batch)}), batch=batch
        )

    def read(self) -> DataFrame:
        """Return the summary with `last_batch`, the latest batch that updated each student (null if none has)."""
        return select_summary_columns(
            self._totals.read().where(F.col("activity_count") > 0), F.col("last_batch")
        )


def _average_grade() -> Column:
    return F.try_divide("grade_sum", "graded_count").alias("average_grade")
