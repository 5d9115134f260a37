"""Approximate reports built on sketches. Each task emits a fixed-size summary, regardless of row or student count."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.operators.joins import lookup_join
from rollbook.plans.reports import unpivot_whole_hours
from rollbook.schemas import ACTIVITY_HOURS

# The relative rank error is at most 1/2000.
_PERCENTILE_ACCURACY = 2000
# 2**14 HyperLogLog registers give a standard error of 0.8%.
_REGISTER_BITS = 14
# Table-wide sketches are first merged into this many groups, so that no single task has to merge them all.
_MERGE_GROUPS = 256


def estimate_grade_percentiles(
    students: DataFrame,
    grades: DataFrame,
    percentiles: Sequence[int] = (5, 25, 50, 75, 95),
) -> DataFrame:
    """Estimate grade percentiles per stress level, with exact grade counts. Each estimate is an observed grade."""
    levels = students.select("student_id", "stress_level").dropna()
    joined = lookup_join(
        grades.dropna(subset=["student_id", "grade_value"]),
        levels,
        "student_id",
        row_id=["grade_id"],
    )
    estimates = F.percentile_approx(
        "grade_value", [pct / 100 for pct in percentiles], _PERCENTILE_ACCURACY
    )
    per_level = joined.groupBy("stress_level").agg(
        F.count("*").alias("grade_count"), estimates.alias("_grades")
    )
    exploded = F.explode(F.map_from_arrays(F.lit(list(percentiles)), "_grades")).alias(
        "percentile", "grade"
    )
    return per_level.select("*", exploded).select(
        "stress_level", "percentile", "grade_count", "grade"
    )


def estimate_distinct_students(activities: DataFrame) -> DataFrame:
    """Estimate distinct students per activity and whole-hour bucket, with the exact number of days logged."""
    binned = unpivot_whole_hours(
        activities.dropna(subset=["student_id"]), ACTIVITY_HOURS, "student_id"
    )
    partial_sketches = binned.groupBy("activity", "whole_hours", _merge_group_id()).agg(
        F.count("*").alias("_rows"),
        F.hll_sketch_agg("student_id", _REGISTER_BITS).alias("_students"),
    )
    sketches = partial_sketches.groupBy("activity", "whole_hours").agg(
        F.sum("_rows").alias("activity_count"),
        F.hll_union_agg("_students").alias("_students"),
    )
    # An unmerged sketch's estimate depends on input order. A self-union makes it depend only on the registers.
    estimate = F.hll_sketch_estimate(F.hll_union("_students", "_students"))
    return sketches.select(
        "activity", "whole_hours", "activity_count", estimate.alias("student_estimate")
    )


def find_heavy_hitters(activities: DataFrame, share: float = 0.01) -> DataFrame:
    """Return every student id with at least `share` of the rows, and none with less than half that share.

    Each group of input partitions builds a frequent-items sketch and emits its top k ids. The sizes keep the sketch
    error and the top-k truncation error each below a tenth of `share`; the reporting threshold is 75% of `share`.
    `total_rows` is exact.
    """
    max_items_tracked = math.ceil(40 / share)
    top_k = math.ceil(10 / share)
    top_ids = F.call_function(
        "approx_top_k", F.col("student_id"), F.lit(top_k), F.lit(max_items_tracked)
    )
    groups = activities.dropna(subset=["student_id"]).groupBy(_merge_group_id())
    per_group = groups.agg(top_ids.alias("_top"), F.count("*").alias("_rows"))
    merged = per_group.agg(
        F.flatten(F.collect_list("_top")).alias("_top"),
        F.sum("_rows").alias("total_rows"),
    )
    by_student = merged.select(
        F.inline("_top").alias("student_id", "_rows"), "total_rows"
    ).groupBy("student_id")
    estimates = by_student.agg(
        F.sum("_rows").alias("row_estimate"), F.max("total_rows").alias("total_rows")
    )
    return estimates.where(F.col("row_estimate") >= 0.75 * share * F.col("total_rows"))


def _merge_group_id() -> Column:
    return F.pmod(F.spark_partition_id(), _MERGE_GROUPS)
