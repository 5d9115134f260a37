"""Models of grades and stress based on the five daily-hours features, fitted on all valid records."""

from collections.abc import Sequence
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import IndexToString, SQLTransformer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.filesystem import exists, write_metrics
from rollbook.operators.columns import create_local_dataframe
from rollbook.operators.regression import INTERCEPT, fit_least_squares, fit_logistic
from rollbook.rules import (
    MAX_GRADE,
    DEFAULT_RULES,
    STRESS_LEVELS,
    Rules,
    is_plausible,
    null_if_out_of_range,
)
from rollbook.schemas import DAILY_HOURS, NUMBER, TEXT, WHOLE, build_schema
from rollbook.session import run_concurrently

# Hold out one in every N students. Splitting by student keeps all of a student's records in the same split.
_HOLD_OUT_EVERY = 5


class TrainingResult(NamedTuple):
    """All valid records with their `data_role` and prediction, and the model's metrics on the test set."""

    scored: DataFrame
    figures: dict[str, float | None]


def filter_valid_hours(records: DataFrame) -> DataFrame:
    """Return the records whose five daily-hours values are all in the range 0..24."""
    return records.where(reduce(and_, map(is_plausible, DAILY_HOURS)))


def fit_grade_coefficients(records: DataFrame) -> DataFrame:
    """Fit grades on daily hours by least squares. Returns grade points per daily hour, sample size and R squared."""
    fit = fit_least_squares(
        filter_valid_hours(records).where(is_plausible("grades")), DAILY_HOURS, "grades"
    )
    rows = [
        (term, coefficient, fit.row_count, fit.r_squared)
        for term, coefficient in fit.coefficients.items()
    ]
    schema = build_schema(
        term=TEXT, coefficient=NUMBER, record_count=WHOLE, r_squared=NUMBER
    )
    return create_local_dataframe(records.sparkSession, rows, schema)


def fit_counseling_odds_ratios(
    records: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the odds ratios per daily hour for a counseling recommendation, using unpenalized logistic regression."""
    labeled = filter_valid_hours(records).where(
        F.col("stress_level").isin(*STRESS_LEVELS)
    )
    fit = fit_logistic(
        labeled.withColumn("counseled", rules.cohorts()["counseling"]),
        DAILY_HOURS,
        "counseled",
    )
    rows = [
        (term, coefficient, fit.row_count)
        for term, coefficient in fit.coefficients.items()
    ]
    coefficients = create_local_dataframe(
        records.sparkSession,
        rows,
        build_schema(term=TEXT, coefficient=NUMBER, record_count=WHOLE),
    )
    return coefficients.select(
        "term", F.exp("coefficient").alias("odds_ratio"), "record_count"
    )


def learn_grades(records: DataFrame, out_dir: str) -> TrainingResult:
    """Fit a linear model of grades, save it as `model`, and add `predicted_grade` to every valid record.

    If the training set is empty, the model predicts the midpoint of the grade scale.
    """
    dataset = _with_train_test_split(records, null_if_out_of_range("grades"))
    fit = fit_least_squares(_filter_training_rows(dataset), DAILY_HOURS, "label")
    weights = fit.coefficients if fit.row_count else {INTERCEPT: MAX_GRADE / 2}
    linear_expr = " + ".join(
        f"{weight!r}D * {1 if term == INTERCEPT else term}"
        for term, weight in weights.items()
    )
    clamped_predictor = _build_sql_transformer(
        f"least(greatest({linear_expr}, 0D), {MAX_GRADE}D)", "predicted_grade"
    )
    rmse = F.sqrt(F.avg((F.col("predicted_grade") - F.col("label")) ** 2))
    return _save_and_score([clamped_predictor], dataset, rmse.alias("rmse"), out_dir)


def learn_stress_levels(records: DataFrame, out_dir: str) -> TrainingResult:
    """Fit a decision tree of stress levels, save it as `model`, and add `predicted_level` to every valid record.

    If the training set is empty, the model predicts the lowest level.
    """
    label_index = (
        F.nullif(
            F.array_position(F.lit(list(STRESS_LEVELS)), F.col("stress_level")),
            F.lit(0),
        )
        - 1
    )
    dataset = _with_train_test_split(records, label_index.cast("double"))
    assembler = VectorAssembler(inputCols=list(DAILY_HOURS), outputCol="features")
    training_set = assembler.transform(_filter_training_rows(dataset))
    classifier = DecisionTreeClassifier(maxDepth=5, maxBins=64, seed=1)
    predictor = (
        _build_sql_transformer("0D", "prediction")
        if training_set.isEmpty()
        else classifier.fit(training_set)
    )
    label_converter = IndexToString(
        inputCol="prediction", outputCol="predicted_level", labels=list(STRESS_LEVELS)
    )
    accuracy = F.avg((F.col("prediction") == F.col("label")).cast("double"))
    return _save_and_score(
        [assembler, predictor, label_converter],
        dataset,
        accuracy.alias("accuracy"),
        out_dir,
    )


def score(records: DataFrame, model_path: str) -> DataFrame:
    """Add a saved model's prediction to the records with valid hours. Saved models are never overwritten."""
    if not exists(records.sparkSession, f"{model_path}/metadata"):
        raise FileNotFoundError(f"no saved model at {model_path}")
    scored = PipelineModel.load(model_path).transform(filter_valid_hours(records))
    return scored.select(*records.columns, scored.columns[-1])


def _with_train_test_split(records: DataFrame, label: Column) -> DataFrame:
    labeled = (
        filter_valid_hours(records)
        .dropna(subset=["student_id"])
        .withColumn("label", label)
    )
    is_held_out = F.col("student_id") % _HOLD_OUT_EVERY == 0
    data_role = (
        F.when(F.col("label").isNull(), "unlabeled")
        .when(is_held_out, "test")
        .otherwise("train")
    )
    return labeled.withColumn("data_role", data_role)


def _filter_training_rows(dataset: DataFrame) -> DataFrame:
    return dataset.where(F.col("data_role") == "train")


def _build_sql_transformer(expression: str, output_col: str) -> Transformer:
    """Build a persistable pipeline stage that adds one column from a SQL expression."""
    return SQLTransformer(
        statement=f"SELECT *, {expression} AS {output_col} FROM __THIS__"
    )


def _save_and_score(
    stages: Sequence[Transformer], dataset: DataFrame, metric: Column, out_dir: str
) -> TrainingResult:
    spark = dataset.sparkSession
    model = PipelineModel(list(stages))
    scored = model.transform(dataset)
    evaluation = scored.where(F.col("data_role") == "test").agg(
        F.count("*").alias("test_count"), metric
    )
    metrics, _ = run_concurrently(
        spark,
        lambda: evaluation.first().asDict(),
        lambda: model.write().session(spark).save(f"{out_dir}/model"),
    )
    write_metrics(spark, f"{out_dir}/figures.json", **metrics)
    return TrainingResult(
        scored.select("record_no", "student_id", "data_role", scored.columns[-1]),
        metrics,
    )
