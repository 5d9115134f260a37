"""Assign documents to the scholarship, counseling and sports cohorts. Each document is evaluated independently."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.values import holds
from rollbook.rules import DEFAULT_RULES, Rules
from rollbook.session import map_concurrently
from rollbook.sources.outputs import write_lines, write_parquet

# Maps each cohort to its qualifying field and report line template.
COHORT_REPORT_FORMATS = {
    "scholarship": ("grades", "Student ID: %s, GPA: %s"),
    "counseling": ("stress_level", "Student ID: %s, Stress Level: %s"),
    "sports": (
        "physical_activity_hours_per_day",
        "Student ID: %s, Physical Activity: %s hours",
    ),
}
# SQL expression that extracts the student id from a report line.
REPORT_STUDENT_ID_EXPR = "regexp_extract(value, '^Student ID: (-?[0-9]+)')"


def select_cohort(
    documents: DataFrame, cohort: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the document id, student id and qualifying field of each document in the cohort."""
    field, _ = COHORT_REPORT_FORMATS[cohort]
    return documents.where(rules.cohorts()[cohort]).select(
        "doc_id", "student_id", field
    )


def explode_cohorts(documents: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return one row per document and matching `cohort` in a single scan. Also supports streaming DataFrames."""
    cohort_names = F.array(
        *(F.when(predicate, name) for name, predicate in rules.cohorts().items())
    )
    return documents.select(F.explode(cohort_names).alias("cohort"), "*").where(
        F.col("cohort").isNotNull()
    )


def write_cohorts(
    documents: DataFrame, output_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Write the cohort members' documents as Parquet, partitioned by cohort."""
    return write_parquet(
        explode_cohorts(documents, rules), output_dir, partition_by=["cohort"]
    )


def build_report_lines(
    documents: DataFrame, rules: Rules = DEFAULT_RULES, *, label: str | None = None
) -> dict[str, DataFrame]:
    """Return each cohort's members with a formatted `report_line`, excluding those without a student id.

    If cohorts are already assigned, `label` is the column holding the cohort name. For data partitioned by cohort,
    partition pruning then lets each report read only its own partition.
    """
    valid_documents = documents.dropna(subset=["student_id"])
    predicates = (
        {cohort: F.col(label) == cohort for cohort in COHORT_REPORT_FORMATS}
        if label
        else rules.cohorts()
    )
    return {
        cohort: valid_documents.where(predicates[cohort]).withColumn(
            "report_line", F.format_string(template, "student_id", field)
        )
        for cohort, (field, template) in COHORT_REPORT_FORMATS.items()
    }


def write_report_lines(
    documents: DataFrame,
    output_dir: str,
    rules: Rules = DEFAULT_RULES,
    *,
    label: str | None = None,
) -> dict[str, DataFrame]:
    """Write one text report per cohort and return the result of `build_report_lines`."""
    reports = build_report_lines(documents, rules, label=label)
    map_concurrently(
        documents.sparkSession,
        reports,
        lambda cohort, df: write_lines(df[["report_line"]], f"{output_dir}/{cohort}"),
    )
    return reports


def compute_cohort_overlap(
    documents: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count the students in each combination of cohorts. A student is in a cohort if any of their documents is."""
    predicates = rules.cohorts()
    membership_flags = [
        F.bool_or(holds(predicate)).alias(name)
        for name, predicate in predicates.items()
    ]
    students = (
        documents.dropna(subset=["student_id"])
        .groupBy("student_id")
        .agg(*membership_flags)
    )
    return students.groupBy(*predicates).agg(F.count("*").alias("student_count"))


def compute_removal_impact(
    documents: DataFrame, thresholds: Sequence[float], rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the impact of removing documents with grades up to each threshold, for all thresholds in one pass.

    Results cover all documents and the counseling and sports cohorts. `students_lost` counts the students who would
    lose all of their documents in the cohort.
    """
    predicates = rules.cohorts()
    cohort_filters = {
        "all": F.lit(True),
        "counseling": predicates["counseling"],
        "sports": predicates["sports"],
    }
    scenarios = [
        (threshold, cohort) for threshold in thresholds for cohort in cohort_filters
    ]
    count_exprs = [
        _count_cohort_removals(
            cohort_filters[cohort], replace(rules, removal_grade=threshold)
        ).alias(f"_case_{i}")
        for i, (threshold, cohort) in enumerate(scenarios)
    ]
    impact_exprs = [
        _build_impact_row(F.col(f"_case_{i}"), threshold, cohort)
        for i, (threshold, cohort) in enumerate(scenarios)
    ]
    counts_per_student = documents.groupBy("student_id").agg(*count_exprs)
    return counts_per_student.agg(F.array(*impact_exprs).alias("_impacts")).select(
        F.inline("_impacts")
    )


def _count_cohort_removals(is_member: Column, rules: Rules) -> Column:
    """Count a student's documents in a cohort (`held`) and how many of those would be deleted (`removed`)."""
    is_removed = is_member & rules.is_low_grade()
    return F.struct(
        F.count_if(is_member).alias("held"), F.count_if(is_removed).alias("removed")
    )


def _build_impact_row(counts: Column, threshold: float, cohort: str) -> Column:
    """Aggregate per-student counts into one result row for a threshold and cohort."""
    is_fully_removed = (
        F.col("student_id").isNotNull()
        & (counts["held"] > 0)
        & (counts["removed"] == counts["held"])
    )
    return F.struct(
        F.lit(threshold).alias("threshold"),
        F.lit(cohort).alias("cohort"),
        F.zeroifnull(F.sum(counts["held"])).alias("doc_count"),
        F.zeroifnull(F.sum(counts["removed"])).alias("removed_count"),
        F.count_if(is_fully_removed).alias("students_lost"),
    )
