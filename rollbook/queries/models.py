"""Queries that fit models to the student records."""

from pyspark.sql import DataFrame, SparkSession

from rollbook.plans import models, segments
from rollbook.scratch import create_job_dir
from rollbook.sources.tables import read_table


def daily_habit_segments(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cluster the records into four daily-habit segments for targeted advice.

    Runs k-means on the five daily-hours columns. Returns each record with valid hours and its `segment`. Writes the
    cluster centers and sizes to `segments`.
    """
    return segments.segment_records(
        read_table(spark, data_dir, "student_records"),
        create_job_dir(spark, out_dir),
        4,
    )


def counseling_odds_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic regression of counseling recommendations on daily activity hours.

    Returns one `odds_ratio` per term: the factor by which an extra daily hour multiplies the odds.
    """
    return models.fit_counseling_odds_ratios(
        read_table(spark, data_dir, "student_records")
    )


def grade_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the grade change associated with an extra daily hour of each activity, holding the others constant.

    Fits a least-squares regression on the valid records. Returns one `coefficient` per term, with the model's `r_squared`.
    """
    return models.fit_grade_coefficients(read_table(spark, data_dir, "student_records"))


def grade_prediction(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict grades from daily hours to provide estimates for students with a missing grade.

    Returns every record with a student id and valid hours. `data_role` is train, test or unlabeled. Saves the model to
    `model` and its test-set error to `figures.json`.
    """
    return models.learn_grades(
        read_table(spark, data_dir, "student_records"), create_job_dir(spark, out_dir)
    ).scored


def stress_level_classifier(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict the stress level (Low, Moderate or High) from daily hours, for records with a missing or invalid label.

    Returns every record with a student id and valid hours. `data_role` is train, test or unlabeled. Saves the model to
    `model` and its test-set accuracy to `figures.json`.
    """
    return models.learn_stress_levels(
        read_table(spark, data_dir, "student_records"), create_job_dir(spark, out_dir)
    ).scored
