"""Aggregate reports on the relationships between hours, stress level, gender and grades."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.operators.columns import create_local_dataframe
from rollbook.operators.joins import flag_members
from rollbook.plans.stores import with_gender_name
from rollbook.rules import DEFAULT_RULES, Rules, is_plausible, null_if_out_of_range
from rollbook.schemas import (
    ACTIVITY_HOURS,
    DAILY_HOURS,
    MEASURES,
    TEXT,
    WHOLE,
    build_schema,
)

# Indexed by the grouping_id() of cube(gender_name, stress_level).
_GROUPING_LEVELS = ["both", "gender", "stress", "all"]


def compute_top_performer_share(
    students: DataFrame,
    genders: DataFrame,
    records: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute the student count, top performer count and top performer share by gender and stress level."""
    top_records = records.where(rules.is_top_performer())
    flagged = flag_members(
        with_gender_name(students, genders),
        top_records,
        "student_id",
        "_is_top",
        row_id=["student_id"],
    )
    counts = flagged.groupBy("gender_name", "stress_level").agg(
        F.count("*").alias("student_count"), F.count_if("_is_top").alias("top_count")
    )
    return counts.withColumn("top_share", F.col("top_count") / F.col("student_count"))


def compute_hours_by_gender_and_stress(
    students: DataFrame, genders: DataFrame, activities: DataFrame
) -> DataFrame:
    """Compute mean in-range daily hours by gender and stress level, with subtotals and a grand total.

    Activities are pre-aggregated per student before the join, which removes key skew and avoids a distinct count. The
    cube runs on the aggregated groups, so its fourfold row expansion never applies to a large table.
    """
    agg_exprs = {"activity_count": F.count("*"), "student_count": F.lit(1)}
    agg_exprs |= {
        f"_sum_{name}": F.sum(null_if_out_of_range(name)) for name in ACTIVITY_HOURS
    }
    agg_exprs |= {
        f"_count_{name}": F.count(null_if_out_of_range(name)) for name in ACTIVITY_HOURS
    }
    sums = [F.sum(name).alias(name) for name in agg_exprs]

    per_student = activities.groupBy("student_id").agg(
        *(expr.alias(name) for name, expr in agg_exprs.items())
    )
    joined = with_gender_name(students, genders).join(per_student, "student_id")
    group_totals = joined.groupBy("gender_name", "stress_level").agg(*sums)
    cubed = group_totals.cube("gender_name", "stress_level").agg(
        F.grouping_id().alias("_level"), *sums
    )
    return cubed.select(
        F.get(F.lit(_GROUPING_LEVELS), F.col("_level").cast("int")).alias("breakdown"),
        "gender_name",
        "stress_level",
        "activity_count",
        "student_count",
        *(
            F.try_divide(f"_sum_{name}", f"_count_{name}").alias(f"mean_{name}")
            for name in ACTIVITY_HOURS
        ),
    )


def unpivot_whole_hours(
    df: DataFrame, hour_columns: Sequence[str], id_column: str
) -> DataFrame:
    """Floor and unpivot `hour_columns` into (`id_column`, `activity`, `whole_hours`) rows, keeping in-range hours."""
    floored = df.select(
        id_column,
        *(
            F.floor(null_if_out_of_range(name)).cast("int").alias(name)
            for name in hour_columns
        ),
    )
    return floored.unpivot(
        id_column, list(hour_columns), "activity", "whole_hours"
    ).dropna(subset=["whole_hours"])


def compute_grade_by_daily_hours(records: DataFrame) -> DataFrame:
    """Compute the mean in-range grade by activity and one-hour bin of daily hours."""
    binned = unpivot_whole_hours(
        records.where(is_plausible("grades")), DAILY_HOURS, "grades"
    )
    return binned.groupBy("activity", "whole_hours").agg(
        F.count("*").alias("record_count"), F.avg("grades").alias("mean_grade")
    )


def compute_correlations(
    records: DataFrame, columns: Sequence[str] = MEASURES
) -> DataFrame:
    """Compute pairwise Pearson correlations in a single scan, using the rows where both values are in range.

    The correlation is null if either column is constant over those rows. This is checked with min and max, because
    floating-point error can make a variance aggregated across tasks slightly nonzero.
    """
    pairs = list(combinations(sorted(columns), 2))
    pair_values = F.array(
        *(F.struct(F.col(a).alias("a"), F.col(b).alias("b")) for a, b in pairs)
    )
    cleaned = records.select(
        *(null_if_out_of_range(name).alias(name) for name in columns)
    )
    points = (
        cleaned.select(F.posexplode(pair_values).alias("_pair", "_values"))
        .select("_pair", "_values.*")
        .dropna()
    )

    has_variance = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    correlation = F.when(
        has_variance,
        F.try_divide(F.covar_pop("a", "b"), F.stddev_pop("a") * F.stddev_pop("b")),
    )
    pair_stats = points.groupBy("_pair").agg(
        F.count("*").alias("record_count"), correlation.alias("correlation")
    )

    labels = [(index, *pair) for index, pair in enumerate(pairs)]
    all_pairs = create_local_dataframe(
        records.sparkSession,
        labels,
        build_schema(_pair=WHOLE, column_a=TEXT, column_b=TEXT),
    )
    return (
        all_pairs.join(pair_stats, "_pair", "left")
        .fillna(0, ["record_count"])
        .drop("_pair")
    )
