"""Tests for the partial matching (PPM) and unigram language models against dictionary-based references."""

import math
import random
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from rollbook.llm.partial_matching import (
    ALPHABET,
    BEFORE,
    END,
    score_by_partial_matching,
    score_by_word_counts,
)
from rollbook.llm.queries import partial_matching_scores
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, lower, generate_prose, words_of


class ReferenceLanguageModel:
    def __init__(self, texts: list[str | None], order: int):
        self.order = order
        self.trie = defaultdict(Counter)
        for text in texts:
            for context, symbol in self.steps(text):
                for start in range(order + 1):
                    self.trie[context[start:]][symbol] += 1

    def steps(self, text: str | None) -> list[tuple[bytes, int]]:
        padded = bytes([BEFORE] * self.order) + lower(text) + bytes([END])
        return [
            (padded[i - self.order : i], padded[i])
            for i in range(self.order, len(padded))
        ]

    def chance(self, context: bytes, symbol: int) -> float:
        escape_probability, excluded = 1.0, set()
        for counts in filter(
            None, (self.trie.get(context[start:]) for start in range(self.order + 1))
        ):
            total = sum(
                count for other, count in counts.items() if other not in excluded
            ) + len(counts)
            if symbol in counts:
                return escape_probability * counts[symbol] / total
            escape_probability *= len(counts) / total
            excluded |= set(counts)
        return escape_probability / (ALPHABET - len(excluded))

    def score(self, text: str | None) -> float:
        return sum(
            count * math.log10(self.chance(*step))
            for step, count in Counter(self.steps(text)).items()
        )


def compute_reference_word_scores(
    text: str | None, training_texts: list[str | None]
) -> tuple:
    counts = Counter(
        token
        for training_text in training_texts
        for token in [*words_of(training_text), None]
    )
    tokens = [*words_of(text), None]
    total = counts.total()
    score = sum(
        math.log10((counts[token] + 0.1) / (total + 0.1 * (len(counts) + 1)))
        for token in tokens
    )
    return (
        len(tokens),
        sum(token in counts for token in tokens),
        total,
        pytest.approx(score, rel=1e-8, abs=1e-8),
    )


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(2)
    texts = (
        [generate_prose(rng, rng.randint(1, 12)) for _ in range(40)]
        + EDGE_CASE_TEXTS
        + EDGE_CASE_TEXTS[::-1]
        + ["xyz?" * 200_000]
    )
    return [
        *enumerate(texts),
        (1, texts[1]),
        (1, texts[2]),
        (None, "no id"),
        (None, "no id either"),
    ]


def test_reference_model_probabilities_sum_to_one():
    model = ReferenceLanguageModel(["abracadabra", "cadabra"], 3)
    for context in (b"abr", b"xda", b"xxx"):
        assert sum(
            model.chance(context, symbol) for symbol in range(ALPHABET)
        ) == pytest.approx(1)


@pytest.mark.parametrize(("order", "common_keys"), [(2, 0), (6, 300)])
def test_byte_scores_match_reference_with_broadcast_or_joined_keys(
    spark, rows, order, common_keys
):
    rows = rows[:56]
    model = ReferenceLanguageModel([text for doc_id, text in rows if doc_id % 3], order)
    actual = score_by_partial_matching(
        documents(spark, rows), F.col("doc_id") % 3 != 0, order, common_keys
    ).collect()
    expected = {doc_id: model.score(text) for doc_id, text in rows}
    assert {row.doc_id: row.score for row in actual} == pytest.approx(
        expected, rel=1e-8
    )


def test_query_fits_on_training_folds_and_scores_every_row(spark, rows, tmp_path):
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    holdout_ids = {
        doc_id
        for doc_id, _ in rows
        if doc_id is not None and zlib.crc32(str(doc_id).encode()) % 10 == 0
    }
    training_texts = [text for doc_id, text in rows if doc_id not in holdout_ids]
    model = ReferenceLanguageModel(training_texts, 4)
    actual = sorted(
        partial_matching_scores(spark, str(tmp_path)).collect(),
        key=lambda row: (str(row[0]), row.n_bytes),
    )
    sorted_rows = sorted(rows, key=lambda row: (str(row[0]), len(lower(row[1]))))
    assert holdout_ids
    for row, (doc_id, text) in zip(actual, sorted_rows, strict=True):
        assert row[:6] == (
            doc_id,
            doc_id in holdout_ids,
            *compute_reference_word_scores(text, training_texts),
        )
        assert row.score == pytest.approx(model.score(text), rel=1e-8, abs=1e-3)


def test_symbol_distribution_is_uniform_without_training_data(spark):
    (row,) = score_by_partial_matching(
        documents(spark, [(1, "ab")]), F.lit(None).cast("boolean")
    ).collect()
    assert row.score == pytest.approx(-3 * math.log10(ALPHABET))


@pytest.mark.parametrize("score", [score_by_partial_matching, score_by_word_counts])
def test_empty_input_returns_no_scores(spark, score):
    assert score(documents(spark, []), F.lit(True)).collect() == []
