"""Change history of the students table, derived from its initial snapshot and change log."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollbook.functions.values import holds
from rollbook.plans.edits import STUDENT_CHANGE_LOG
from rollbook.schemas import STUDENTS_SCHEMA, TIME


def build_student_history(students: DataFrame, changes: DataFrame) -> DataFrame:
    """Return every version of each student row, with the edit that produced it and its validity interval."""
    return STUDENT_CHANGE_LOG.history(students, changes)


def get_students_as_of(versions: DataFrame, as_of: datetime) -> DataFrame:
    """Return the students snapshot at `as_of`, inclusive. Like the edit timestamps, `as_of` is timezone-naive."""
    as_of_ts = F.lit(as_of.isoformat()).cast(TIME)
    return versions.where(
        ~holds(F.col("valid_from") > as_of_ts) & ~holds(F.col("valid_to") <= as_of_ts)
    ).select(*STUDENTS_SCHEMA.names)


def compute_stress_trend(versions: DataFrame) -> DataFrame:
    """Return the `net_change` and end-of-day student count per stress level, for each day on which the count changed.

    Each version contributes +1 on its start date and -1 on its end date. The running total is computed over daily
    aggregates rather than students, so window partitions stay small even when most students share one level.
    """
    start_event = F.struct(
        F.col("valid_from").cast("date").alias("day"), F.lit(1).alias("step")
    )
    end_event = F.struct(
        F.col("valid_to").cast("date").alias("day"), F.lit(-1).alias("step")
    )
    events = versions.select(
        "stress_level",
        F.inline(
            F.array(start_event, F.when(F.col("valid_to").isNotNull(), end_event))
        ),
    )
    daily_changes = events.groupBy("stress_level", "day").agg(
        F.sum("step").alias("net_change")
    )
    # Rows from the initial snapshot have a null day, so they sort first and seed the running total.
    running_total = F.sum("net_change").over(
        Window.partitionBy("stress_level").orderBy(F.asc_nulls_first("day"))
    )
    return daily_changes.withColumn("student_count", running_total).where(
        F.col("day").isNotNull() & (F.col("net_change") != 0)
    )
