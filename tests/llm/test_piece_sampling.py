"""Tests that sampled segmentations follow the expected distribution, are reproducible and decode losslessly."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from rollbook.llm.piece_sampling import Vocabulary, decode_pieces, sample_pieces
from rollbook.llm.queries import PIECE_FILE
from rollbook.llm.tables import resolve_tokenizer_path
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_prose


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return Vocabulary.load(resolve_tokenizer_path(PIECE_FILE))


def test_sampled_pieces_decode_to_original_text(spark, vocabulary):
    texts = [
        generate_prose(random.Random(4), 30_000),
        "a" * 500_000,
        "на" * 5_000,
        " " * 300,
        "日本語🙂" * 100_000,
        *EDGE_CASE_TEXTS,
    ]
    rows = [*enumerate(texts), (1, texts[1]), (None, "no id")]
    encoded_df = sample_pieces(
        documents(spark, rows), vocabulary, keep=["doc_id", "text", "seed"]
    )
    actual = decode_pieces(encoded_df, vocabulary, keep=encoded_df.columns).collect()
    assert Counter((row.doc_id, row.decoded) for row in actual) == Counter(rows)

    model = SentencePieceProcessor(model_file=resolve_tokenizer_path(PIECE_FILE))
    for row in actual:
        assert row.seed == "clash"
        assert (
            row.piece_ids is None
            if row.text is None
            else model.decode(row.piece_ids) == row.text
        )


def test_sampling_depends_only_on_key_seed_and_text(spark, vocabulary):
    text = generate_prose(random.Random(5), 10)

    def sample_by_doc_id(rows: list[tuple], seed: int = 0) -> dict:
        return dict(
            sample_pieces(
                documents(spark, rows).coalesce(1), vocabulary, seed=seed
            ).collect()
        )

    baseline = sample_by_doc_id([(1, text), (2, text)])
    assert baseline[1] != baseline[2]
    assert (
        sample_by_doc_id([(3, "something else"), (2, text)])[2]
        == baseline[2]
        != sample_by_doc_id([(2, text)], seed=1)[2]
    )


def test_sample_frequencies_match_segmentation_weights(spark, vocabulary):
    piece_bytes = vocabulary.spellings
    non_byte_ids = set(range(len(piece_bytes))) - set(vocabulary.byte_pieces.tolist())
    piece_to_id = {
        piece_bytes[piece_id].tobytes(): piece_id for piece_id in non_byte_ids
    }

    def list_segmentations(data: bytes) -> list[tuple]:
        prefixes = [
            data[:end] for end in range(1, len(data) + 1) if data[:end] in piece_to_id
        ]
        return (
            [
                (piece_to_id[prefix], *tail)
                for prefix in prefixes
                for tail in list_segmentations(data[len(prefix) :])
            ]
            if data
            else [()]
        )

    weights = {
        ids: math.exp(0.1 * vocabulary.log_probabilities[list(ids)].sum())
        for ids in list_segmentations(b" so then")
    }
    input_df = spark.range(20_000, numPartitions=2).select(
        F.col("id").alias("doc_id"), F.lit("so then").alias("text")
    )
    observed = Counter(
        tuple(row.piece_ids)
        for row in sample_pieces(input_df, vocabulary, alpha=0.1).collect()
    )
    expected = {
        ids: 20_000 * weight / sum(weights.values()) for ids, weight in weights.items()
    }
    assert set(observed) <= set(weights) and len(weights) > 30
    assert sum(
        (observed[ids] - count) ** 2 / count for ids, count in expected.items()
    ) < 2 * len(weights)


def test_decoding_skips_special_null_and_out_of_range_ids(spark, vocabulary):
    letter_id, lead_byte_id = (
        int(vocabulary.byte_pieces[byte]) for byte in (0x41, 0xC3)
    )
    input_df = spark.createDataFrame(
        [(1, [1, letter_id, None, -5, 10**6, lead_byte_id, 2])],
        "doc_id long, piece_ids array<int>",
    )
    assert decode_pieces(input_df, vocabulary).first().decoded == "A�"


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert (
        decode_pieces(
            sample_pieces(documents(spark, []), vocabulary), vocabulary
        ).collect()
        == []
    )
