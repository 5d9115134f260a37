"""A quality classifier: a linear SVM over n-grams scaled by naive Bayes log-count ratios (Wang and Manning, 2012)."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm.tables import (
    broadcast_if_small,
    broadcast_model,
    hash_bucket,
    document_id,
    document_text,
)
from rollbook.llm.texts import (
    Ragged,
    run_start_mask,
    hash_spans,
    lower_ascii,
    ngram_hashes,
    mix64,
    iter_text_slices,
    word_spans,
)
from rollbook.scratch import materialize

# A word shape keeps leading and trailing punctuation, but reduces letters to their case and digits to a single class.
_BYTE_CLASSES = np.arange(256, dtype=np.uint64)
_BYTE_CLASSES[ord("0") : ord("9") + 1] = ord("0")
_BYTE_CLASSES[ord("A") : ord("Z") + 1] = ord("A")
_BYTE_CLASSES[ord("a") : ord("z") + 1] = _BYTE_CLASSES[0x80:] = ord("a")
_WORD_WIDTHS, _SHAPE_WIDTHS = (1, 2), (1, 3, 6)
_BIAS_INPUT = 0.3
# Sigmoid slope: margins of +1 and -1 map to scores of 0.95 and 0.05.
_SLOPE = 3.0


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. N-grams are hashed to `2 ** feature_bits` features, with ratios from all labelled rows.

    The SVM is fitted in a single task on rows sampled by id hash. The sample has at most `sample_rows` rows and is
    truncated once it holds `sample_features` features. `penalty` is the C parameter of the hinge loss. Coordinate
    descent stops when no projected gradient exceeds `tolerance`.
    """

    feature_bits: int = 20
    sample_rows: int = 20_000
    sample_features: int = 16_000_000
    smoothing: float = 1.0
    penalty: float = 1.0
    tolerance: float = 0.05


@dataclass(frozen=True)
class QualityModel:
    """A fitted model: the log-count ratio and weight of each hashed n-gram, plus the bias."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def margins(self, texts: Ragged) -> np.ndarray:
        features = _extract_features(texts, len(self.ratios))
        terms = (
            _normalize_ratios(self.ratios, features.values, features.owners)
            * self.weights[features.values]
        )
        return Ragged(terms, features.offsets).reduce(np.add) + self.bias


def fit_quality_model(
    documents: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> QualityModel:
    """Fit a classifier to the 0/1 labels in (doc_id, quality), using only the text in (doc_id, text) as features.

    Labels that are null, not 0 or 1, conflicting or without a matching document are dropped, and duplicate labels
    count once. Duplicate documents all count in the ratios, but appear once in the sample. With no labels every text
    gets a margin of 0, and with a single class every text is assigned to that class.
    """
    spark = documents.sparkSession
    n_features = 1 << config.feature_bits
    valid_labels = labels.select(document_id(), F.col("quality").cast("int")).where(
        "doc_id IS NOT NULL AND quality IN (0, 1)"
    )
    valid_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.avg("quality").alias("good"))
        .where("good IN (0, 1)")
    )
    texts = documents.select(document_id(), document_text())
    valid_labels = materialize(
        valid_labels.join(texts.select("doc_id").distinct(), "doc_id")
    )
    ratios = _log_count_ratios(
        texts.join(broadcast_if_small(valid_labels), "doc_id"),
        n_features,
        config.smoothing,
    )
    broadcast_ratios = spark.sparkContext.broadcast(ratios)

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = []
        targets = []
        feature_budget = config.sample_features
        for rows, text_bytes in iter_text_slices(batches):
            features = _extract_features(text_bytes, n_features)
            for row, label in enumerate(rows.column("good").to_pylist()):
                if feature_budget > 0:
                    examples.append(features[row])
                    targets.append(2 * label - 1)
                    feature_budget -= len(features[row])
        yield pa.record_batch(
            {
                "weights": [
                    fit_linear_svm(
                        examples, targets, broadcast_ratios.value, config
                    ).tobytes()
                ]
            }
        )

    fitted = (
        _sample_training_texts(texts, valid_labels, config.sample_rows)
        .mapInArrow(fit, "weights binary")
        .collect()
    )
    weights = np.frombuffer(fitted[0].weights) if fitted else np.zeros(n_features + 1)
    return QualityModel(
        ratios, weights[:-1].astype(np.float32), float(weights[-1] * _BIAS_INPUT)
    )


def quality_score(spark: SparkSession, model: QualityModel) -> Column:
    """Return a column that scores each row's full `text` from 0 to 1, where 0.5 or more means good quality.

    Null or empty text has no n-grams and is scored by the bias alone. The score depends only on the text.
    """
    model_broadcast = broadcast_model(spark, model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        margins = [
            model_broadcast.value.margins(text_bytes)
            for _, text_bytes in iter_text_slices([pa.record_batch({"text": texts})])
        ]
        return pa.array(
            0.5 + 0.5 * np.tanh(_SLOPE / 2 * np.concatenate([[], *margins]))
        )

    return score(document_text())


def fit_linear_svm(
    examples: list[np.ndarray],
    targets: list[float],
    ratios: np.ndarray,
    config: TrainingConfig,
) -> np.ndarray:
    """Fit a hinge-loss SVM by dual coordinate descent (Hsieh et al., 2008). Return the weights, bias weight last.

    Each example is an array of feature indices. Between full passes, only examples whose dual variables changed are
    revisited.
    """
    weights = np.zeros(len(ratios) + 1)
    duals = np.zeros(len(examples))
    rng = np.random.default_rng(0)
    all_rows = range(len(examples))
    active_rows = all_rows
    while True:
        max_gradient, updated_rows = 0.0, []
        for row in rng.permutation(active_rows).tolist():
            features = examples[row].astype(np.intp)
            vector = targets[row] * _normalize_ratios(ratios, features)
            gradient = (
                weights[features] @ vector
                + weights[-1] * targets[row] * _BIAS_INPUT
                - 1
            )
            dual = min(
                max(duals[row] - gradient / (vector @ vector + _BIAS_INPUT**2), 0),
                config.penalty,
            )
            if step := dual - duals[row]:
                weights[features] += step * vector
                weights[-1] += step * targets[row] * _BIAS_INPUT
                duals[row], max_gradient = dual, max(max_gradient, abs(gradient))
                updated_rows.append(row)
        if max_gradient <= config.tolerance and active_rows is all_rows:
            return weights
        active_rows = updated_rows if max_gradient > config.tolerance else all_rows


def _sample_training_texts(
    texts: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Sample up to `max_rows` labelled ids, with one text each, into a single partition sorted in sampling order."""
    candidates = labels.withColumn(
        "draw", hash_bucket(max(labels.count(), 1), "doc_id")
    ).where(F.col("draw") < max_rows)
    sampled = texts.join(
        F.broadcast(candidates.orderBy("draw", "doc_id").limit(max_rows)), "doc_id"
    )
    deduplicated = sampled.groupBy("draw", "doc_id", "good").agg(
        F.min("text").alias("text")
    )
    return deduplicated.repartition(1).sortWithinPartitions("draw", "doc_id")


def _normalize_ratios(
    ratios: np.ndarray, features: np.ndarray, row_indices: np.ndarray | int = 0
) -> np.ndarray:
    """Return each text's feature ratios, L2-normalizing word (even) and shape (odd) features separately.

    A long text has many more distinct words than shapes, so word features would otherwise dominate its score.
    """
    values = ratios[features].astype(np.float64)
    group_ids = 2 * row_indices + (features & 1)
    norms = np.sqrt(np.bincount(group_ids, values * values))
    return values / np.where(norms > 0, norms, 1)[group_ids]


def _extract_features(texts: Ragged, n_features: int) -> Ragged:
    """Return each text's distinct hashed n-grams, using even indices for words and odd indices for word shapes.

    A shape also encodes whether its word repeats the previous one.
    """
    starts, ends = word_spans(texts)
    words = hash_spans(lower_ascii(texts).values, starts.values, ends)
    is_run_start = run_start_mask(words) | run_start_mask(starts.owners)
    boundary_classes = (
        _BYTE_CLASSES[texts.values[starts.values]] * 256
        + _BYTE_CLASSES[texts.values[ends - 1]]
    )
    shapes = mix64(2 * boundary_classes + is_run_start + 1)
    keys = []
    for feature_type, (tokens, widths) in enumerate(
        [(words, _WORD_WIDTHS), (shapes, _SHAPE_WIDTHS)]
    ):
        for width in widths:
            ngrams = ngram_hashes(Ragged(tokens, starts.offsets), width)
            keys.append(
                ngrams.owners * n_features
                + (ngrams.values.view(np.int64) & (n_features - 2))
                + feature_type
            )
    keys = np.sort(np.concatenate(keys))
    keys = keys[run_start_mask(keys)]
    return Ragged(
        (keys & (n_features - 1)).astype(np.int32),
        np.searchsorted(keys, np.arange(len(texts) + 1) * n_features),
    )


def _log_count_ratios(
    labelled: DataFrame, n_features: int, smoothing: float
) -> np.ndarray:
    """Compute each feature's log-count ratio of good to bad texts, or zero if it is unseen or a class is missing."""
    n_stripes = min(n_features, 256)

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2 * n_features, np.int64)
        for rows, texts in iter_text_slices(batches):
            features = _extract_features(texts, n_features)
            classes = np.repeat(
                rows.column("good").to_numpy().astype(np.int64), features.lengths
            )
            np.add.at(counts, 2 * features.values + classes, 1)
        if counts.any():
            chunks = [chunk.tobytes() for chunk in np.split(counts, n_stripes)]
            yield pa.record_batch({"stripe": np.arange(n_stripes), "counts": chunks})

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            total += sum(
                np.frombuffer(counts, np.int64)
                for counts in batch.column("counts").to_pylist()
            )
        yield pa.record_batch(
            {"stripe": batch.column("stripe")[:1], "counts": [total.tobytes()]}
        )

    schema = "stripe long, counts binary"
    counts = np.zeros((n_stripes, 2 * n_features // n_stripes))
    for stripe, total in (
        labelled.mapInArrow(count_features, schema)
        .groupBy("stripe")
        .applyInArrow(merge_counts, schema)
        .collect()
    ):
        counts[stripe] = np.frombuffer(total, np.int64)
    counts = counts.reshape(n_features, 2)
    ratios = np.zeros(n_features, np.float32)
    seen = counts.any(axis=1)
    if counts.any(axis=0).all():
        likelihoods = (counts[seen] + smoothing) / (counts[seen] + smoothing).sum(
            axis=0
        )
        ratios[seen] = np.log(likelihoods[:, 1] / likelihoods[:, 0])
    return ratios
