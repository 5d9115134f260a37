"""Validate model fits against NumPy on the same rows, and evaluate trained models on held-out students."""

import json
import random
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from rollbook.operators import clustering, regression
from rollbook.operators.mutations import update_where
from rollbook.plans import models, segments
from rollbook.plans.reports import compute_correlations
from rollbook.queries import models as queries
from rollbook.queries.sql_parts import IN_RANGE_TEMPLATE, RECORDS, expand_template
from rollbook.rules import STRESS_LEVELS
from rollbook.schemas import DAILY_HOURS, STUDENT_RECORDS_SCHEMA
from rollbook.sources.tables import read_table
from tests.support import bag, column, run_duckdb_query, create_df

HOUR_COLUMNS = list(DAILY_HOURS)


def load_valid_records(data_dir):
    return (
        run_duckdb_query(
            data_dir,
            f"FROM {RECORDS} WHERE {expand_template(IN_RANGE_TEMPLATE, HOUR_COLUMNS, ' AND ')}",
        )
        .to_pandas()
        .set_index("record_no")
    )


def build_design_matrix(records):
    return np.column_stack([np.ones(len(records)), records[HOUR_COLUMNS]])


def get_values_by_term(result_df, column_name):
    values = dict(result_df.select("term", column_name).collect())
    return np.array([values.pop(term) for term in ("intercept", *HOUR_COLUMNS)])


def create_student_records(spark, daily_hours, **field_generators):
    rows = [
        {
            "record_no": i,
            "student_id": i,
            **dict(zip(HOUR_COLUMNS, hours)),
            **{name: fn(hours) for name, fn in field_generators.items()},
        }
        for i, hours in enumerate(daily_hours)
    ]
    return create_df(spark, rows, STUDENT_RECORDS_SCHEMA)


def generate_collinear_hours(num_rows):
    """Generate daily hours that sum to 24, making the intercept and the five hour columns collinear."""
    rng = random.Random(6)
    return [
        (*hours, 24 - sum(hours))
        for hours in (
            [rng.randrange(1, 50) / 10 for _ in range(4)] for _ in range(num_rows)
        )
    ]


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def filled_dir(request):
    return request.getfixturevalue(request.param)


def test_regression_matches_numpy_least_squares(spark, filled_dir):
    records = load_valid_records(filled_dir).query("0 <= grades <= 10")
    result_df = queries.grade_regression(spark, filled_dir)
    coefficients, [rss], *_ = np.linalg.lstsq(
        build_design_matrix(records), records.grades
    )
    assert get_values_by_term(result_df, "coefficient") == pytest.approx(
        coefficients, abs=1e-9
    )
    r_squared = 1 - rss / len(records) / records.grades.var(ddof=0)
    assert result_df.first()[2:] == pytest.approx((len(records), r_squared), abs=1e-9)


def test_regression_handles_collinear_features(spark):
    result_df = models.fit_grade_coefficients(
        create_student_records(
            spark, generate_collinear_hours(200), grades=lambda hours: 2 + hours[0]
        )
    )
    assert np.isfinite(
        get_values_by_term(result_df, "coefficient")
    ).all() and result_df.first().r_squared == pytest.approx(1)


def test_logistic_fit_has_zero_log_likelihood_gradient(spark, filled_dir):
    records = load_valid_records(filled_dir)
    result_df = queries.counseling_odds_fit(spark, filled_dir)
    records = records[records.stress_level.isin(STRESS_LEVELS)]
    probabilities = 1 / (
        1
        + np.exp(
            -build_design_matrix(records)
            @ np.log(get_values_by_term(result_df, "odds_ratio"))
        )
    )
    assert np.abs(
        build_design_matrix(records).T
        @ ((records.stress_level != "Low") - probabilities)
    ).max() < 1e-9 * len(records)
    assert set(column(result_df, "record_count")) == {len(records)}


@pytest.mark.parametrize(
    "level", [lambda hours: "High", lambda hours: "High" if hours[0] > 2 else "Low"]
)
def test_odds_ratios_are_null_under_complete_separation(spark, level):
    result_df = models.fit_counseling_odds_ratios(
        create_student_records(spark, generate_collinear_hours(50), stress_level=level)
    )
    assert bag(result_df.drop("term")) == bag([(None, 50)] * 6)


@pytest.mark.parametrize(
    "query", [queries.counseling_odds_fit, queries.daily_habit_segments]
)
def test_fit_raises_on_non_convergence(spark, awkward_dir, monkeypatch, query):
    monkeypatch.setattr(regression, "_MOST_STEPS", 1)
    monkeypatch.setattr(clustering, "_MOST_PASSES", 1)
    with pytest.raises(ArithmeticError, match="not settled"):
        query(spark, awkward_dir)


def test_logistic_fit_handles_quasi_complete_separation(spark):
    df = create_df(
        spark,
        [(1, False), (2, False), (2, True), (2, True), (3, True), (9, True)],
        "x double, y boolean",
    )
    slope = regression.fit_logistic(df, ["x"], "y").coefficients["x"]
    assert slope is None or slope > 20


def test_correlation_with_constant_column_is_null_regardless_of_partitioning(spark):
    df = create_df(
        spark, [(i / 100, 0.1) for i in range(997)], "study_hours double, grades double"
    ).repartition(7)
    assert compute_correlations(df, df.columns).collect() == [
        ("grades", "study_hours", 997, None)
    ]


def test_segmentation_converges_and_writes_centroids(spark, filled_dir, out):
    assignments = segments.segment_records(
        read_table(spark, filled_dir, "student_records"), out
    ).toPandas()
    records = load_valid_records(filled_dir).join(
        assignments.set_index("record_no").segment, how="outer", validate="1:1"
    )
    centroids = records.groupby("segment", dropna=False)[HOUR_COLUMNS].mean()
    distances = (
        (records[HOUR_COLUMNS].to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assigned_distances = distances[np.arange(len(records)), records.segment - 1]
    assert list(centroids.index) == [1, 2, 3, 4]
    assert (assigned_distances <= distances.min(axis=1)).mean() >= 0.99
    saved_segments = spark.read.parquet(f"{out}/segments").orderBy("segment").toPandas()
    assert np.allclose(
        saved_segments[HOUR_COLUMNS], centroids
    ) and saved_segments.record_count.sum() == len(records)


def test_segments_explain_at_least_40_percent_of_variance(spark, sample_dir):
    features = load_valid_records(sample_dir)[HOUR_COLUMNS]
    assignments = (
        queries.daily_habit_segments(spark, sample_dir)
        .toPandas()
        .set_index("record_no")
        .segment
    )
    residuals = features - features.groupby(assignments).transform("mean")
    assert (residuals**2).sum().sum() <= 0.6 * (
        (features - features.mean()) ** 2
    ).sum().sum()


@pytest.mark.parametrize("rare_days", [0, 2, 3])
def test_outliers_form_separate_segments(spark, out, rare_days):
    hour_exprs = [f"greatest(id - 29999, 0.1D) AS {name}" for name in HOUR_COLUMNS]
    records_df = spark.range(30_000 + rare_days).selectExpr(
        "id AS record_no", "id AS student_id", *hour_exprs
    )
    segment_sizes_df = (
        segments.segment_records(records_df, out).groupBy("segment").count()
    )
    assert sorted(column(segment_sizes_df, "count")) == [1] * rare_days + [30_000]


def load_train_test_split(data_dir, result_df, is_labeled):
    records = load_valid_records(data_dir).dropna(subset="student_id")
    records = records.join(
        result_df.drop("student_id").toPandas().set_index("record_no"),
        how="outer",
        validate="1:1",
    )
    expected_roles = np.where(
        is_labeled(records),
        np.where(records.student_id % 5 == 0, "test", "train"),
        "unlabeled",
    )
    assert (records.data_role == expected_roles).all()
    return (
        records,
        records[records.data_role == "train"],
        records[records.data_role == "test"],
    )


def test_grade_predictions_are_comparable_to_least_squares_baseline(spark, sample_dir):
    result_df = queries.grade_prediction(spark, sample_dir)
    records, train, test = load_train_test_split(
        sample_dir, result_df, lambda pdf: pdf.grades.between(0, 10)
    )
    baseline = (
        build_design_matrix(test)
        @ np.linalg.lstsq(build_design_matrix(train), train.grades)[0]
    )
    assert records.predicted_grade.between(0, 10).all()
    assert np.linalg.norm(test.predicted_grade - test.grades) <= 1.05 * np.linalg.norm(
        baseline - test.grades
    )


def test_stress_classifier_beats_majority_class_baseline(spark, sample_dir):
    result_df = queries.stress_level_classifier(spark, sample_dir)
    records, train, test = load_train_test_split(
        sample_dir, result_df, lambda pdf: pdf.stress_level.isin(STRESS_LEVELS)
    )
    baseline = (test.stress_level == train.stress_level.mode()[0]).mean()
    assert records.predicted_level.isin(STRESS_LEVELS).all()
    assert (test.predicted_level == test.stress_level).mean() >= baseline + 0.2


@pytest.mark.parametrize("learn", [models.learn_grades, models.learn_stress_levels])
def test_saved_model_reproduces_predictions_without_test_label_leakage(
    spark, awkward_dir, out, learn
):
    records_df = read_table(spark, awkward_dir, "student_records").dropna(
        subset="student_id"
    )
    scored_df, metrics = learn(records_df, f"{out}/first")
    output_cols = ["record_no", scored_df.columns[-1]]
    assert bag(
        models.score(records_df, f"{out}/first/model").select(*output_cols)
    ) == bag(scored_df.select(*output_cols))
    assert json.loads(Path(out, "first/figures.json").read_text()) == metrics
    assert metrics["test_count"] == scored_df.where("data_role = 'test'").count()

    relabeled_df = update_where(
        records_df, F.col("student_id") % 5 == 0, {"grades": 0.0, "stress_level": "Low"}
    )
    assert bag(learn(relabeled_df, f"{out}/second").scored.select(*output_cols)) == bag(
        scored_df.select(*output_cols)
    )


@pytest.mark.parametrize("count", [1, 2, 9])
def test_models_predict_with_minimal_training_data(spark, out, count):
    records_df = create_student_records(
        spark,
        generate_collinear_hours(1) * count,
        grades=lambda _: 7.0,
        stress_level=lambda _: "Low",
    )
    assert all(
        0 <= grade <= 10
        for grade in column(
            models.learn_grades(records_df, f"{out}/a").scored, "predicted_grade"
        )
    )
    assert (
        column(
            models.learn_stress_levels(records_df, f"{out}/b").scored, "predicted_level"
        )
        == ["Low"] * count
    )


def test_empty_input_returns_no_rows_or_zero_counts(spark, empty_dir):
    for query in (
        queries.daily_habit_segments,
        queries.grade_prediction,
        queries.stress_level_classifier,
    ):
        assert query(spark, empty_dir).isEmpty()
    for query in (queries.grade_regression, queries.counseling_odds_fit):
        assert column(query(spark, empty_dir), "record_count") == [0] * 6
