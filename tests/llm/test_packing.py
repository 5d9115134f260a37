"""Tests that sequence packing preserves every token, fills sequences and balances their costs."""

import json
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rollbook.llm.byte_pairs import CachedWordEncoder
from rollbook.llm.packing import (
    PackingConfig,
    assemble_sequences,
    assign_to_sequences,
    pack_documents,
)
from rollbook.llm.queries import BYTE_PAIR_FILE
from rollbook.llm.tables import resolve_tokenizer_path
from rollbook.llm.texts import Ragged
from rollbook.scratch import materialize
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_prose


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    reference_tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BYTE_PAIR_FILE))
    reference_tokenizer.encode_special_tokens = True
    return reference_tokenizer


@pytest.fixture(scope="module")
def encoder() -> CachedWordEncoder:
    return CachedWordEncoder.load(
        resolve_tokenizer_path(BYTE_PAIR_FILE), remembered=500
    )


@given(
    st.lists(
        st.text("sreT  \n\n\r\t\x1c\x85  　'.,_1é日🙂", max_size=30),
        min_size=1,
        max_size=20,
    )
)
@settings(deadline=None, database=None, max_examples=300)
def test_per_word_encoding_matches_full_text_encoding(tokenizer, encoder, texts):
    actual = encoder.encode(Ragged.from_strings(pa.array(texts)))
    assert [ids.tolist() for ids in actual] == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_rejects_tokenizer_with_normalizer(tmp_path):
    (tmp_path / "other.json").write_text(json.dumps({"normalizer": {"type": "NFC"}}))
    with pytest.raises(ValueError, match="byte-level"):
        CachedWordEncoder.load(str(tmp_path / "other.json"))


def test_assigns_item_to_lowest_cost_sequence_rather_than_shortest():
    # When attention dominates the cost, one 6-token piece costs more than two pieces of 4 and 3 tokens.
    pieces = assign_to_sequences(
        [3, 6, 1, 4], PackingConfig(capacity=10, hidden_size=0.01)
    )
    assert pieces == [
        (1, 0, 6, 0, 0),
        (3, 0, 4, 1, 0),
        (0, 0, 3, 1, 4),
        (2, 0, 1, 1, 7),
    ]


def test_splits_item_that_fits_in_no_sequence():
    assert assign_to_sequences([6, 6, 6], PackingConfig(capacity=10))[2:] == [
        (2, 0, 4, 0, 6),
        (2, 4, 2, 1, 6),
    ]


def test_packing_preserves_all_tokens_and_fills_sequences(spark, tokenizer):
    rng = random.Random(3)
    texts = (
        [generate_prose(rng, rng.randint(1, 25)) for _ in range(200)]
        + EDGE_CASE_TEXTS
        + [generate_prose(rng, 4_000), "a" * 50_000]
    )
    rows = [*enumerate(texts), *[(0, texts[0])] * 50, (None, "no id")]
    config = PackingConfig(capacity=256, pool_bytes=100_000)
    packed_df = materialize(
        pack_documents(
            documents(spark, rows), resolve_tokenizer_path(BYTE_PAIR_FILE), config
        )
    )
    encoded = [
        (doc_id, tokenizer.encode(text or "", add_special_tokens=False).ids + [1])
        for doc_id, text in rows
    ]

    tokens, sequences = Counter(), defaultdict(bytes)
    for piece in sorted(packed_df.collect(), key=lambda piece: piece.offset):
        ids = np.frombuffer(piece.ids, "<u4").tolist()
        assert (
            len(ids) == piece.length > 0
            and len(sequences[piece.sequence_id]) == 4 * piece.offset
        )
        tokens.update(
            (piece.doc_id, piece.doc_tokens, *token)
            for token in enumerate(ids, piece.start)
        )
        sequences[piece.sequence_id] += piece.ids
    assert tokens == Counter(
        (doc_id, len(ids), *token)
        for doc_id, ids in encoded
        for token in enumerate(ids)
    )
    assert max(
        map(len, sequences.values())
    ) == 4 * 256 and tokens.total() > 0.99 * 256 * len(sequences)
    assert {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    } == sequences
    assert (
        len(
            {
                row.sequence_id >> 32
                for row in packed_df.where("doc_id = 0 AND start = 0").collect()
            }
        )
        > 1
    )


def test_empty_input_returns_no_pieces(spark):
    assert (
        pack_documents(
            documents(spark, []), resolve_tokenizer_path(BYTE_PAIR_FILE)
        ).collect()
        == []
    )
