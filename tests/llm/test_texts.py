"""Tests for text array helpers against pure Python, and for connected components against union-find."""

import random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from rollbook.llm.components import connected_components, local_connected_components
from rollbook.llm.texts import Ragged, ngram_hashes, iter_text_slices, word_hashes
from tests.llm.corpus import find_component_roots, words_of

TEXTS = st.lists(st.none() | st.text("aAb \t\x00\x0eé", max_size=60), max_size=6)


@given(TEXTS, st.integers(1, 5))
@settings(deadline=None, database=None)
def test_ngram_hashes_are_equal_iff_ngrams_are_equal(texts, width):
    hashes = ngram_hashes(
        word_hashes(Ragged.from_strings(pa.array(texts, pa.string()))), width
    )
    pairs = set()
    for row, words in enumerate(map(words_of, texts)):
        ngrams = [
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        ]
        pairs |= set(zip(ngrams, hashes[row].tolist(), strict=True))
    assert (
        len(pairs)
        == len({ngram for ngram, _ in pairs})
        == len({hash_value for _, hash_value in pairs})
    )


def test_long_word_hash_depends_on_every_byte():
    words = ["a" * i + "b" + "a" * (40 - i) for i in range(41)] + [
        "a" * length for length in range(1, 42)
    ]
    assert len(set(word_hashes(Ragged.from_strings(pa.array(words))).values)) == len(
        words
    )


@given(TEXTS, st.integers(1, 80))
@settings(deadline=None, database=None)
def test_text_slices_do_not_drop_or_split_rows(texts, slice_size):
    slices = list(
        iter_text_slices(
            [pa.record_batch({"text": pa.array(texts, pa.string())})], slice_size
        )
    )
    assert [text for batch, _ in slices for text in batch["text"].to_pylist()] == texts
    assert [
        data[row].tobytes().decode() for _, data in slices for row in range(len(data))
    ] == [t or "" for t in texts]


def test_connected_components_match_union_find_on_chain_star_and_random_graphs(spark):
    rng = random.Random(1)
    shuffled = rng.sample(range(100, 200), 100)
    edges = [
        *zip(range(40), range(1, 41)),
        *zip(shuffled, shuffled[1:]),
        *((999, leaf) for leaf in range(300, 500)),
    ]
    edges += [(rng.randrange(-90, -1), rng.randrange(-90, -1)) for _ in range(60)] + [
        (7, 7),
        (1, 0),
        (800, 800),
    ]
    nodes = sorted({node for edge in edges for node in edge})
    expected = find_component_roots(nodes, edges)

    actual = connected_components(
        spark.createDataFrame([*edges, (None, 5)], "a long, b long")
    ).collect()
    assert sorted(map(tuple, actual)) == [
        (node, root) for node, root in expected.items() if node != root
    ]
    local_roots = local_connected_components(
        len(nodes), *np.searchsorted(nodes, np.array(edges).T)
    )
    assert [nodes[root] for root in local_roots] == list(expected.values())
