"""Tests for the parity-sketch Jaccard join against a brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from rollbook.llm.jaccard_join import drop_near_duplicates, near_duplicate_groups
from rollbook.llm.parity_sketches import JaccardSimilarity, fold_sketches
from rollbook.llm.texts import Ragged
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    find_component_roots,
    words_of,
)


def get_shingles(text: str | None, width: int) -> set[tuple]:
    words = words_of(text)
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def cluster_by_brute_force(rows: list[tuple], similarity: JaccardSimilarity) -> Counter:
    shingle_sets = [
        (doc_id, get_shingles(text, similarity.width)) for doc_id, text in rows
    ]
    linkable = [
        (doc_id, shingles)
        for doc_id, shingles in shingle_sets
        if doc_id is not None and shingles
    ]
    pairs = combinations(linkable, 2)
    links = [
        (a, b)
        for (a, left), (b, right) in pairs
        if 100 * len(left & right) >= similarity.percent * len(left | right)
    ]
    roots = find_component_roots((doc_id for doc_id, _ in rows), links)
    return Counter(
        (doc_id, len(shingles), roots[doc_id]) for doc_id, shingles in shingle_sets
    )


def build_mixed_corpus() -> list[tuple]:
    """Build a corpus with near-duplicates on both sides of the similarity threshold.

    Also includes chains of overlapping texts, shared boilerplate, many exact duplicates and edge cases.
    """
    rng, texts = random.Random(5), []
    for length, copies in [(9, 6), (14, 8), (30, 10), (70, 120), (200, 12), (900, 6)]:
        base = generate_words(rng, length)
        for _ in range(copies):
            edited = base[: length - rng.randint(0, length // 8)]
            for _ in range(rng.randint(0, 1 + length // 45)):
                edited[rng.randrange(len(edited))] = rng.choice(
                    ["x", "Y", str(rng.random())]
                )
            texts.append(edited)
    chain_words = generate_words(rng, 400)
    boilerplate = generate_words(rng, 60)
    long_text = generate_words(rng, 30_000)
    texts += [chain_words[start : start + 100] for start in range(0, 300, 10)]
    texts += [boilerplate + generate_words(rng, rng.randint(4, 30)) for _ in range(60)]
    texts += [chain_words[:3]] * 40 + [long_text, long_text[3_000:]]
    texts = (
        [" ".join(words) for words in texts]
        + EDGE_CASE_TEXTS * 2
        + ["two words", "TWO\twords"]
    )
    rows = list(zip(rng.sample(range(-50, 2**40), len(texts)), texts))
    return [*rows, rows[0], (None, texts[0]), (None, None), (rows[30][0], texts[170])]


@pytest.mark.parametrize(
    ("similarity", "block_shingles"),
    [(JaccardSimilarity(), 1_000_000), (JaccardSimilarity(3, 90), 12_000)],
)
def test_groups_match_brute_force(spark, similarity, block_shingles):
    rows = build_mixed_corpus()
    actual = near_duplicate_groups(
        documents(spark, rows), similarity, block_shingles
    ).collect()
    expected = cluster_by_brute_force(rows, similarity)
    assert Counter(map(tuple, actual)) == expected
    assert 40 < len({root for _, _, root in expected}) < len(rows) - 80


@pytest.mark.parametrize(
    ("similarity", "block_shingles"),
    [(JaccardSimilarity(), 12_000), (JaccardSimilarity(3, 90), 1_000_000)],
)
def test_link_counts_match_brute_force(spark, similarity, block_shingles):
    rows = build_mixed_corpus()
    shingle_sets = [
        set() if doc_id is None else get_shingles(text, similarity.width)
        for doc_id, text in rows
    ]
    link_counts = Counter()
    for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2):
        if left and 100 * len(left & right) >= similarity.percent * len(left | right):
            link_counts.update([a, b])
    actual = near_duplicate_groups(
        documents(spark, rows), similarity, block_shingles, count_links=True
    ).collect()
    assert Counter(row[:3] for row in actual) == cluster_by_brute_force(
        rows, similarity
    )
    expected = Counter((doc_id, link_counts[i]) for i, (doc_id, _) in enumerate(rows))
    assert Counter((row.doc_id, row.n_links) for row in actual) == expected


def test_deduplication_keeps_one_document_per_group_and_preserves_columns(spark):
    text_10, text_8, text_7 = (
        " ".join(f"w{i}" for i in range(n_shingles + 4)) for n_shingles in (10, 8, 7)
    )
    other_10 = text_10.replace("w", "v")
    other_7 = text_7.replace("w", "v")
    rows = [
        (2, text_10),
        (1, text_8),
        (1, text_8),
        (3, other_10),
        (4, other_7),
        (5, None),
        (6, None),
        (None, text_10),
    ]
    input_df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [1, 3, 4, 5, 6, None]
    )


def test_duplicate_id_tie_break_is_independent_of_row_order(spark):
    rows = [(1, None), (1, "apple"), (1, "pear"), (2, "plum"), (2, "fig"), (2, None)]
    input_df = documents(spark, rows).withColumns(
        {"row": F.create_map(F.lit(1), F.lit(2)), "a.b": F.lit(0)}
    )
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.dtypes == input_df.dtypes
    assert sorted(row[:2] for row in deduplicated_df.collect()) == [
        (1, "pear"),
        (2, "plum"),
    ]


@pytest.mark.parametrize("count_links", [False, True])
def test_empty_input_returns_no_groups(spark, count_links):
    assert (
        near_duplicate_groups(documents(spark, []), count_links=count_links).collect()
        == []
    )


@pytest.mark.parametrize("percent", [50, 80, 100])
def test_sets_at_threshold_pass_signature_and_sketch_filters(percent):
    rng = np.random.default_rng(percent)
    similarity = JaccardSimilarity(percent=percent)
    for union_size in [*range(1, 300), 1_000, 5_000]:
        hashes = rng.integers(0, 2**64, union_size, np.uint64)
        n_differing = union_size * (100 - percent) // 100
        offset = rng.choice([0, n_differing // 2])
        sets = [
            np.sort(hashes[offset:]),
            np.sort(hashes[: union_size - n_differing + offset]),
        ]
        signatures, set_ids, slack = similarity.signatures(
            Ragged.from_lengths(np.concatenate(sets), list(map(len, sets)))
        )
        shared_counts = np.bincount(
            np.intersect1d(signatures[set_ids == 0], signatures[set_ids == 1]).astype(
                int
            )
            & 1,
            minlength=2,
        )
        assert ((shared_counts > 0) & (slack + shared_counts > 0).all(axis=0)).any()
        sketches = fold_sketches(sets, 3)
        assert np.bitwise_count(sketches[0] ^ sketches[1]).sum() <= n_differing


def test_sets_with_too_few_nonempty_segments_share_the_fallback_signature():
    skewed_sets = Ragged.from_lengths(
        np.array([*range(1, 20), *range(2, 22)], np.uint64), [19, 20]
    )
    signatures, set_ids, _ = JaccardSimilarity().signatures(skewed_sets)
    assert len(np.intersect1d(signatures[set_ids == 0], signatures[set_ids == 1])) > 0
