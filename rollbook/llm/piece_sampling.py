"""Sample SentencePiece segmentations for subword regularization (Kudo, 2018), and decode them losslessly."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)
from sentencepiece import SentencePieceProcessor

from rollbook.llm.tables import broadcast_model
from rollbook.llm.texts import (
    ODD_MULTIPLIER,
    Ragged,
    run_start_mask,
    concat_ranges,
    mix64,
    iter_text_slices,
)

_SPACE_MARKER = "▁"
_SAMPLE_BATCH_BYTES = 1 << 20
_DECODE_BATCH_IDS = 1 << 18
MAX_RUN_BYTES = 4096


@dataclass(frozen=True)
class Vocabulary:
    """A model's pieces, indexed by id: their bytes, log probabilities, and longest proper suffix that is also a piece.

    `branches` is a trie of the reversed pieces: entry `i` is `256 * node + byte` and leads to node `i + 1`.
    `parted[256 * byte + next]` is true if no piece contains that byte pair, so every segmentation splits there.
    """

    spellings: Ragged
    log_probabilities: np.ndarray
    shorter: np.ndarray
    byte_pieces: np.ndarray
    branches: pd.Index
    node_pieces: np.ndarray
    parted: np.ndarray

    @classmethod
    def load(cls, model_path: str) -> Self:
        """Load a unigram or BPE model. The model must have byte fallback."""
        model = SentencePieceProcessor(model_file=model_path)
        byte_pieces = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        if not all(model.is_byte(piece) for piece in byte_pieces.tolist()):
            raise ValueError(
                f"{model_path} has no byte fallback, so decoding could not be lossless"
            )
        ids = range(model.get_piece_size())
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        normal_ids = [
            piece for piece in ids if not any(check(piece) for check in special_checks)
        ]
        bytes_to_id = {
            model.id_to_piece(piece).replace(_SPACE_MARKER, " ").encode(): piece
            for piece in normal_ids
        }
        is_boundary = np.ones(1 << 16, bool)
        is_boundary[
            [
                256 * byte + next_byte
                for piece_bytes in bytes_to_id
                for byte, next_byte in pairwise(piece_bytes)
            ]
        ] = False

        branches = {}
        node_pieces = [-1]
        suffix_links = np.full(len(ids), -1)
        for piece_bytes in sorted(bytes_to_id, key=len):
            node = 0
            for byte in reversed(piece_bytes):
                node = branches.setdefault(256 * node + byte, len(node_pieces))
                if node == len(node_pieces):
                    node_pieces.append(-1)
                elif node_pieces[node] >= 0:
                    suffix_links[bytes_to_id[piece_bytes]] = node_pieces[node]
            node_pieces[node] = bytes_to_id[piece_bytes]

        id_to_bytes = {piece: piece_bytes for piece_bytes, piece in bytes_to_id.items()}
        id_to_bytes |= {
            piece: bytes([byte]) for byte, piece in enumerate(byte_pieces.tolist())
        }
        vocab_bytes = Ragged.from_strings(
            pa.array([id_to_bytes.get(piece, b"") for piece in ids])
        )
        normal_log_probs = _log_probabilities(
            np.array([model.get_score(piece) for piece in normal_ids])
        )
        log_probabilities = np.full(len(ids), normal_log_probs.min())
        log_probabilities[normal_ids] = normal_log_probs
        trie = pd.Index(list(branches)), np.array(node_pieces)
        return cls(
            vocab_bytes,
            log_probabilities,
            suffix_links,
            byte_pieces,
            *trie,
            is_boundary,
        )

    def longest_pieces(self, words: Ragged) -> np.ndarray:
        """Return the longest piece ending at each byte within its word, or the byte fallback piece if there is none."""
        longest = self.byte_pieces[words.values]
        is_word_start = np.zeros(len(longest), bool)
        is_word_start[words.offsets[:-1]] = True
        positions = np.arange(len(longest))
        nodes = np.zeros(len(longest), np.int64)
        depth = 0
        while len(positions):
            nodes = self.branches.get_indexer(256 * nodes + words.values[positions]) + 1
            pieces = self.node_pieces[nodes]
            matched = np.flatnonzero(pieces >= 0)
            longest[positions[matched] + depth] = pieces[matched]
            active = np.flatnonzero((nodes > 0) & ~is_word_start[positions])
            positions = positions[active] - 1
            nodes = nodes[active]
            depth = depth + 1
        return longest


def _log_probabilities(scores: np.ndarray) -> np.ndarray:
    """Return unigram scores unchanged, or convert BPE merge ranks to log probabilities using Zipf's law."""
    if not np.array_equal(scores, np.round(scores)):
        return scores
    weights = 1 / (np.searchsorted(np.sort(-scores), -scores) + 1)
    return np.log(weights / weights.sum())


class _Lattice:
    """Segmentation lattice for distinct words. Each word has a node before its first byte and one after every byte."""

    def __init__(self, words: Ragged, vocabulary: Vocabulary, alpha: float):
        self.widths = vocabulary.spellings.lengths
        self.last_nodes = words.offsets[1:] + np.arange(len(words))
        self.longest = np.insert(
            vocabulary.longest_pieces(words), words.offsets[:-1], -1
        )
        self._weights = alpha * vocabulary.log_probabilities
        self._shorter = vocabulary.shorter
        self._forward = np.zeros(len(self.longest))
        self._filter_forward(self.last_nodes - words.lengths)

    def _filter_forward(self, nodes: np.ndarray) -> None:
        """Compute the log of the total weight of all paths to each node, advancing all words one byte per step."""
        is_last = np.zeros(len(self.longest), bool)
        is_last[self.last_nodes] = True
        while len(nodes):
            nodes = nodes + 1
            pieces = self.longest[nodes]
            log_scale = self._through(nodes, pieces)
            totals = np.ones(len(nodes))
            rows = np.arange(len(nodes))
            while len(active := np.flatnonzero((pieces := self._shorter[pieces]) >= 0)):
                rows, pieces = rows[active], pieces[active]
                totals[rows] += np.exp(
                    self._through(nodes[rows], pieces) - log_scale[rows]
                )
            self._forward[nodes] = log_scale + np.log(totals)
            nodes = nodes[~is_last[nodes]]

    def _through(self, nodes: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        return self._forward[nodes - self.widths[pieces]] + self._weights[pieces]

    def draw(self, nodes: np.ndarray, uniforms: np.ndarray) -> np.ndarray:
        """Use uniform random values to sample a piece ending at each node, in proportion to its total path weight."""
        sampled = self.longest[nodes]
        rows, pieces = np.arange(len(nodes)), sampled
        while len(rows):
            uniforms = uniforms - np.exp(
                self._through(nodes, pieces) - self._forward[nodes]
            )
            pieces = self._shorter[pieces]
            active = np.flatnonzero((uniforms >= 0) & (pieces >= 0))
            rows = rows[active]
            nodes = nodes[active]
            pieces = pieces[active]
            uniforms = uniforms[active]
            sampled[rows] = pieces
        return sampled


def sample_pieces(
    df: DataFrame,
    vocabulary: Vocabulary,
    key: str = "doc_id",
    keep: Sequence[str] = ("doc_id",),
    alpha: float = 0.5,
    seed: int = 0,
) -> DataFrame:
    """Return the `keep` columns and `piece_ids`, a segmentation of `text` sampled with weight P(segmentation) ** alpha.

    Sampling depends only on the key, seed and text, so it is deterministic across retries, partitionings and duplicate
    rows. A null key is treated as a regular key. Text isn't normalized; the usual leading space is added, and
    out-of-vocabulary characters fall back to byte pieces. A null text yields null and an empty text an empty list.
    Other columns are ignored, empty input returns no rows, and no shuffle is needed.

    Texts are never truncated. A run with no guaranteed piece boundary, such as `aaaa...`, is also split every
    `MAX_RUN_BYTES`; it would otherwise take one iteration per byte.
    """
    broadcast_vocab = broadcast_model(df.sparkSession, vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in iter_text_slices(batches, _SAMPLE_BATCH_BYTES):
            ids = _sample_segmentations(
                texts,
                batch.column("seed").to_numpy().view(np.uint64),
                broadcast_vocab.value,
                alpha,
            ).to_lists()
            ids = pa.ListArray.from_arrays(
                ids.offsets, ids.values, mask=batch.column("text").is_null()
            )
            yield pa.record_batch(
                [*batch.column("kept").flatten(), ids], [*keep, "piece_ids"]
            )

    seeds = F.xxhash64(F.col(key).cast("string"), F.lit(seed)).alias("seed")
    schema = StructType(
        [*df.select(*keep).schema, StructField("piece_ids", ArrayType(IntegerType()))]
    )
    return df.select(
        F.struct(*keep).alias("kept"), seeds, F.col("text").cast("string")
    ).mapInArrow(encode, schema)


def decode_pieces(
    df: DataFrame, vocabulary: Vocabulary, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the `keep` columns and `decoded`, the text decoded from `piece_ids` (null for a null list).

    Control pieces, null ids and out-of-vocabulary ids are skipped. Invalid UTF-8 is replaced with U+FFFD.
    """
    broadcast_vocab_bytes = broadcast_model(df.sparkSession, vocabulary.spellings)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts = batch.column("piece_ids").offsets.to_numpy()[:-1]
            bounds = [
                *np.flatnonzero(run_start_mask(starts // _DECODE_BATCH_IDS)),
                len(starts),
            ]
            for start, end in zip(bounds, bounds[1:]):
                batch_slice = batch.slice(start, end - start)
                texts = _spell(
                    batch_slice.column("piece_ids"), broadcast_vocab_bytes.value
                )
                yield pa.record_batch(
                    [*batch_slice.column("kept").flatten(), texts], [*keep, "decoded"]
                )

    schema = StructType(
        [*df.select(*keep).schema, StructField("decoded", StringType())]
    )
    return df.select(F.struct(*keep).alias("kept"), "piece_ids").mapInArrow(
        decode, schema
    )


def _word_bounds(texts: Ragged, vocabulary: Vocabulary) -> np.ndarray:
    """Return the offsets where every segmentation splits, plus character-aligned splits that limit word length."""
    is_boundary = np.ones(len(texts.values) + 1, bool)
    is_boundary[1:-1] = vocabulary.parted[
        texts.values[:-1] * np.uint16(256) + texts.values[1:]
    ]
    is_boundary[texts.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    counts = (np.diff(boundaries) - 1) // MAX_RUN_BYTES
    starts = boundaries[:-1][counts > 0]
    counts = counts[counts > 0]
    forced_splits = np.repeat(starts, counts) + MAX_RUN_BYTES * concat_ranges(
        np.ones_like(counts), counts
    )
    for _ in range(3):
        forced_splits -= texts.values[forced_splits] >> 6 == 0b10
    return np.insert(
        boundaries, np.searchsorted(boundaries, forced_splits), forced_splits
    )


def _sample_segmentations(
    texts: Ragged, seeds: np.ndarray, vocabulary: Vocabulary, alpha: float
) -> Ragged:
    """Run forward filtering once per distinct word, then vectorized backward sampling over all occurrences."""
    non_empty = texts.lengths > 0
    texts = Ragged.from_lengths(
        np.insert(texts.values, texts.offsets[:-1][non_empty], 0x20),
        texts.lengths + non_empty,
    )
    boundaries = _word_bounds(texts, vocabulary)
    words = Ragged(texts.values, boundaries).to_binary().dictionary_encode()
    lattice = _Lattice(Ragged.from_strings(words.dictionary), vocabulary, alpha)

    # Each position's random value is a hash of the row's seed and the position's offset within its own text.
    base_seeds = seeds - texts.offsets[:-1].view(np.uint64) * ODD_MULTIPLIER
    base_seeds = np.repeat(
        base_seeds, np.diff(np.searchsorted(boundaries, texts.offsets))
    )
    ends = boundaries[1:]
    nodes = lattice.last_nodes[words.indices.to_numpy()]
    ids = np.full(len(texts.values), -1, np.int32)
    while len(ends):
        random_bits = mix64(
            base_seeds + ends.view(np.uint64) * ODD_MULTIPLIER
        ) >> np.uint64(11)
        ids[ends - 1] = pieces = lattice.draw(
            nodes, random_bits.view(np.int64) * 2.0**-53
        )
        widths = lattice.widths[pieces]
        nodes = nodes - widths
        active = np.flatnonzero(lattice.longest[nodes] >= 0)
        ends = (ends - widths)[active]
        nodes = nodes[active]
        base_seeds = base_seeds[active]
    return Ragged(ids, texts.offsets).where(ids >= 0)


def _spell(id_lists: pa.Array, vocab_bytes: Ragged) -> pa.Array:
    ids = Ragged.from_lists(id_lists)
    ids = ids.where((ids.values >= 0) & (ids.values < len(vocab_bytes)))
    pieces = vocab_bytes.take(ids.values.astype(np.int64))
    text_bytes = (
        Ragged(pieces.values, pieces.offsets[ids.offsets]).to_binary().to_pylist()
    )
    texts = [data.removeprefix(b" ").decode(errors="replace") for data in text_bytes]
    return pa.array(
        texts, pa.string(), mask=id_lists.is_null().to_numpy(zero_copy_only=False)
    )
