"""Detect and redact PII using weak supervision. Text is processed only by Spark SQL functions and is never shuffled."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.llm.pii_rules import (
    BASE_KINDS,
    KINDS,
    LABELERS,
    SPAN_FEATURES,
    span_evidence,
    span_features,
    labeler_votes,
)
from rollbook.llm.spans import (
    find_spans,
    drop_spans_overlapping_base,
    evaluate_once,
    replace_spans,
)
from rollbook.llm.tables import document_text
from rollbook.llm.weak_labels import estimate_accuracies, train_classifier


@dataclass(frozen=True)
class SpanClassifier:
    """Estimated labeler accuracies, and logistic regression weights for a span's votes, features and kind."""

    accuracies: dict[str, float]
    vote_weights: list[float]
    trait_weights: list[float]
    kind_weights: list[float]

    def probability(self, candidate: Column) -> Column:
        field_weights = (("votes", self.vote_weights), ("traits", self.trait_weights))
        terms = [
            candidate[name][i] * weight
            for name, weights in field_weights
            for i, weight in enumerate(weights)
        ]
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.kind_weights)[candidate["kind"]])))


def fit_span_classifier(documents: DataFrame) -> SpanClassifier:
    """Apply the labelers to all candidate spans, estimate their accuracies, and train a classifier on their votes.

    Spark counts the spans by kind, votes and features, which yields at most a few thousand combinations. Each is
    weighted by the square root of its count, so that a heavily duplicated text can't dominate training. With no
    spans, the labelers keep their prior accuracies.
    """
    patterns = (
        documents.select(F.inline(_candidate_spans(document_text())))
        .groupBy("kind", "votes", "traits")
        .count()
    )
    patterns = sorted(patterns.collect())
    votes = np.array([pattern["votes"] for pattern in patterns]).reshape(
        -1, len(LABELERS)
    )
    features = np.array([pattern["traits"] for pattern in patterns]).reshape(
        -1, len(SPAN_FEATURES)
    )
    one_hot_kinds = np.eye(len(KINDS))[[pattern["kind"] for pattern in patterns]]
    sample_weights = np.sqrt([pattern["count"] for pattern in patterns])
    known_labels = votes[:, list(LABELERS).index("form")] * (
        one_hot_kinds @ [kind.base for kind in KINDS]
    )
    accuracies = estimate_accuracies(
        votes, sample_weights, np.array(list(LABELERS.values())), known_labels
    )
    coefficients = train_classifier(
        votes, np.hstack([features, one_hot_kinds]), sample_weights, accuracies
    )
    weight_groups = np.split(
        coefficients, [len(LABELERS), len(LABELERS) + len(SPAN_FEATURES)]
    )
    return SpanClassifier(
        dict(zip(LABELERS, accuracies.tolist())),
        *(group.tolist() for group in weight_groups)
    )


def detect_pii_spans(
    text: Column, classifier: SpanClassifier, threshold: float = 0.6
) -> Column:
    """Return a text's PII spans as an array of (kind, start, end, base), sorted by `KINDS` order and then by start.

    Well-formed emails, IP addresses, card numbers and international phone numbers are the `base` spans, which are
    always included and may overlap each other. Spans of other kinds are included if the classifier scores them at least
    `threshold` and they overlap no base span. A null or empty text has no spans, and texts are never truncated.
    """

    def is_base_kind(candidate: Column) -> Column:
        return candidate["kind"].isin(
            [i for i, kind in enumerate(KINDS) if kind.name in BASE_KINDS]
        )

    def is_pii(span: Column) -> Column:
        return F.when(is_base_kind(span), span["formed"]).otherwise(
            classifier.probability(span) >= threshold
        )

    def to_output_span(span: Column) -> Column:
        return F.struct(
            *(span[name].alias(name) for name in ("kind", "start", "end")),
            is_base_kind(span).alias("base")
        )

    def with_kind_name(span: Column) -> Column:
        return span.withField(
            "kind", F.lit([kind.name for kind in KINDS])[span["kind"]]
        )

    pii_spans = F.filter(
        _candidate_spans(F.coalesce(text.cast("string"), F.lit(""))), is_pii
    )
    return F.transform(
        F.sort_array(
            drop_spans_overlapping_base(F.transform(pii_spans, to_output_span))
        ),
        with_kind_name,
    )


def add_pii_spans(documents: DataFrame, output_col: str = "spans") -> DataFrame:
    """Fit a classifier on the `text` column, and add or replace `output_col` with the result of `detect_pii_spans`.

    All rows and other columns are preserved. Duplicate rows get identical spans, and empty input returns no rows.
    """
    return documents.withColumn(
        output_col, detect_pii_spans(F.col("text"), fit_span_classifier(documents))
    )


def redact_pii(documents: DataFrame) -> DataFrame:
    """Replace each PII span in `text` with a `[KIND]` placeholder. Null texts and texts without PII are unchanged."""
    text = F.col("text").cast("string")
    spans = detect_pii_spans(text, fit_span_classifier(documents))
    return documents.withColumn(
        "text", evaluate_once(spans, lambda pii_spans: replace_spans(text, pii_spans))
    )


def _candidate_spans(text: Column) -> Column:
    """Return all candidate spans as (kind, start, end, formed, votes, traits), where kind is an index into `KINDS`."""

    def find_candidates(kind_index: Column) -> Column:
        pattern = F.lit([kind.pattern for kind in KINDS])[kind_index]
        return F.transform(
            find_spans(text, pattern), lambda span: span_evidence(kind_index, span)
        )

    def featurize(evidence: Column) -> Column:
        return F.struct(
            evidence["kind"].alias("kind"),
            evidence["span"]["start"].alias("start"),
            evidence["span"]["end"].alias("end"),
            evidence["formed"].alias("formed"),
            labeler_votes(evidence).alias("votes"),
            span_features(evidence["span"]).alias("traits"),
        )

    # Group kinds that share a prefilter, such as "contains a digit", so that it is evaluated once per text.
    kind_groups = []
    for prefilter in dict.fromkeys(kind.possible for kind in KINDS):
        kind_indices = [i for i, kind in enumerate(KINDS) if kind.possible is prefilter]
        kind_groups.append(
            F.when(prefilter(text), F.lit(kind_indices)).otherwise(F.array())
        )
    return F.transform(
        F.flatten(F.transform(F.concat(*kind_groups), find_candidates)), featurize
    )
