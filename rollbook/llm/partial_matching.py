"""Score texts using prediction by partial matching (PPM; Cleary and Witten, 1984), with a word unigram baseline.

The byte context trie is stored as a table with one row per full-depth path. Each key packs `order` context bytes and,
in its lowest byte, the symbol that followed. Counts for shallower nodes are sums over keys with the same suffix. Under
a trained model a byte's code length depends only on its key, so it is computed once per distinct key and then summed
per text.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.llm.counting import MAX_BROADCAST_KEYS, count_keys, sum_over_keys
from rollbook.llm.tables import hash_bucket, get_shuffle_partitions
from rollbook.llm.texts import Ragged, lower_ascii, word_hashes
from rollbook.scratch import materialize

# Sentinel bytes that never occur in UTF-8: BEFORE pads the initial context, and END marks the end of a text.
BEFORE, END = 0xFF, 0xFE
ALPHABET = 257
_KEYS_PER_SHARD = 200_000


class _ContextLevel(NamedTuple):
    """Per-key trie counts at one context length."""

    count: np.ndarray
    total: np.ndarray
    distinct: np.ndarray
    excluded: np.ndarray


def score_by_partial_matching(
    documents: DataFrame,
    learn: Column,
    order: int = 4,
    common_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Train a PPM model on the (doc_id, text) rows where `learn` is true, and score every text by log10 probability.

    Each byte (with A-Z lowercased) and the end marker is predicted from the longest context, up to `order` bytes,
    that it followed in training. Escapes to shorter contexts are weighted by the number of distinct bytes seen in the
    current context (method C), and bytes seen in a longer context are excluded from the shorter ones.

    Returns doc_id, text_key, copies, n_bytes (including the end marker) and score, one row per distinct (doc_id, text).
    Duplicate rows each count in training. A null text is treated as empty, a null doc_id as a regular id, and a null
    `learn` as false. With no training rows, all symbols are equally likely. Texts are never truncated, other columns
    are ignored, and empty input returns no rows.
    """
    if not 2 <= order <= 6:
        raise ValueError("order must be from 2 to 6")
    extract_keys = partial(_byte_keys, order=order)
    counts = materialize(count_keys(documents, extract_keys, learn))
    bigram_stats = (
        counts.groupBy(F.col("key").bitwiseAND(0xFFFF))
        .agg(F.sum("learned"), F.count("*"))
        .toArrow()
    )
    bigrams, train_counts, key_counts = (
        column.to_numpy() for column in bigram_stats.columns
    )

    def score_shard(shard: pa.Table) -> pa.Table:
        bigram_counts = np.bincount(bigrams, train_counts, 1 << 16).reshape(256, 256)
        levels = _levels(
            shard["key"].to_numpy(), shard["learned"].to_numpy(), bigram_counts, order
        )
        return pa.table(
            {
                "key": shard["key"],
                "uses": shard["uses"],
                "score": _log_probabilities(levels),
            }
        )

    # Shards hold complete subtrees: up to 256 ** (order - 1) keys each, whose contexts end in the same two bytes.
    num_shards = max(
        4 * get_shuffle_partitions(documents), int(key_counts.sum()) // _KEYS_PER_SHARD
    )
    sharded = counts.withColumn(
        "shard", hash_bucket(num_shards, F.col("key").bitwiseAND(0xFFFF00))
    )
    key_scores = materialize(
        sharded.groupBy("shard").applyInArrow(
            score_shard, "key long, uses long, score double"
        )
    )
    return sum_over_keys(
        documents, extract_keys, key_scores, common_keys
    ).withColumnRenamed("n_keys", "n_bytes")


def score_by_word_counts(
    documents: DataFrame,
    learn: Column,
    smoothing: float = 0.1,
    common_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Compute each text's baseline log10 probability under a word unigram model with additive smoothing.

    Returns doc_id, text_key, copies, n_tokens, n_known (tokens seen in training), train_tokens and base_score. Words
    are identified by 64-bit hashes, and each text gets an end token. Nulls, duplicates and other edge cases are handled
    as in `score_by_partial_matching`.
    """
    counts = materialize(count_keys(documents, _word_keys, learn))
    is_known = F.col("learned") > 0
    train_tokens, vocab_size = counts.agg(
        F.coalesce(F.sum("learned"), F.lit(0)), F.count_if(is_known)
    ).first()
    score = F.log10(
        (F.col("learned") + smoothing) / (train_tokens + smoothing * (vocab_size + 1))
    )
    key_scores = counts.select(
        "key",
        "uses",
        is_known.cast("double").alias("n_known"),
        score.alias("base_score"),
    )
    totals = sum_over_keys(
        documents, _word_keys, key_scores, common_keys
    ).withColumnRenamed("n_keys", "n_tokens")
    return totals.withColumns(
        {
            "n_known": F.col("n_known").cast("long"),
            "train_tokens": F.lit(train_tokens).cast("long"),
        }
    )


def _word_keys(texts: Ragged) -> Ragged:
    words = word_hashes(texts)
    return Ragged.from_lengths(
        np.insert(words.values.view(np.int64), words.offsets[1:], 0), words.lengths + 1
    )


def _byte_keys(texts: Ragged, order: int) -> Ragged:
    """Pack each byte of a text, and its end marker, into an integer key with the preceding `order` bytes."""
    sentinels = np.tile(np.array([END, *[BEFORE] * order], np.uint8), len(texts))
    padded = np.insert(
        lower_ascii(texts).values, np.repeat(texts.offsets[1:], order + 1), sentinels
    )
    windows = np.ndarray(
        len(padded),
        ">i8",
        np.concatenate([np.full(7, BEFORE, np.uint8), padded]),
        strides=1,
    )
    is_target = np.ones(len(padded), bool)
    ends = texts.offsets[1:] + np.arange(len(texts)) * (order + 1)
    is_target[ends[:, None] + np.arange(1, order + 1)] = False
    return Ragged.from_lengths(
        (windows & ((1 << 8 * (order + 1)) - 1))[is_target], texts.lengths + 1
    )


def _levels(
    keys: np.ndarray, train_counts: np.ndarray, bigram_counts: np.ndarray, order: int
) -> list[_ContextLevel]:
    """Compute counts for context lengths 0 to `order`. Lengths 0 and 1 use the corpus-wide byte bigram counts."""
    symbols = keys & 0xFF
    previous = keys >> 8 & 0xFF
    unigram_counts = bigram_counts.sum(axis=0)
    ones = np.ones(len(keys))
    is_seen = bigram_counts > 0
    root = (
        unigram_counts.sum() * ones,
        np.count_nonzero(unigram_counts) * ones,
        (is_seen @ unigram_counts)[previous],
    )
    levels = [_ContextLevel(unigram_counts[symbols], *root)]
    count = bigram_counts[previous, symbols]
    total = bigram_counts.sum(axis=1)[previous]
    distinct = is_seen.sum(axis=1)[previous]
    for length in range(2, order + 1):
        nodes, first_indices, node_indices = np.unique(
            keys & ((1 << 8 * (length + 1)) - 1), return_index=True, return_inverse=True
        )
        parents = np.unique(nodes >> 8, return_inverse=True)[1]
        node_counts = np.bincount(node_indices, train_counts)
        context_indices = parents[node_indices]
        levels.append(
            _ContextLevel(
                count,
                total,
                distinct,
                np.bincount(parents, count[first_indices] * (node_counts > 0))[
                    context_indices
                ],
            )
        )
        count = node_counts[node_indices]
        total = np.bincount(parents, node_counts)[context_indices]
        distinct = np.bincount(parents, node_counts > 0)[context_indices]
    return [*levels, _ContextLevel(count, total, distinct, 0 * ones)]


def _log_probabilities(levels: list[_ContextLevel]) -> np.ndarray:
    """Compute each key's log10 probability, starting from a uniform distribution over unseen symbols.

    Each successive level either predicts the symbol or escapes to the shorter contexts.
    """
    probability = 1 / (ALPHABET - levels[0].distinct)
    for count, total, distinct, excluded in levels:
        weight = np.where(count > 0, count, distinct * probability)
        np.divide(weight, total - excluded + distinct, out=probability, where=total > 0)
    return np.log10(probability)
