"""Task-local operations on shingle sets and their parity sketches.

Each shingle flips the bit indexed by its 64-bit hash, so the Hamming distance between two sketches is a lower bound on
the size of the sets' symmetric difference. The bound still holds when a sketch is folded into fewer bits, or split into
segments with only the differing segments counted. A segment's signature is the XOR of the hashes it contains.
"""

import math
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np

from rollbook.llm.texts import (
    ODD_MULTIPLIER,
    Ragged,
    run_start_mask,
    ngram_hashes,
    mix64,
    word_hashes,
)

# Using more segments than the pigeonhole principle requires lets a set skip those that contain only boilerplate.
_SEGMENTS_PER_DIFFERENCE = 1.6
_MIN_SEGMENTS = 64
_FOLDED_BITS_PER_SHINGLE = 8
_HALF_WORD_BITS = np.uint64(32)


class Signatures(NamedTuple):
    """Signatures and their row indices. The lowest bit of a signature identifies which of the row's bands it is from.

    `spare[row, bit]` is the number of signatures needed to guarantee a match with any similar set, minus the number
    generated.
    """

    values: np.ndarray
    owners: np.ndarray
    spare: np.ndarray


@dataclass(frozen=True)
class JaccardSimilarity:
    """Texts are similar if the Jaccard similarity of their `width`-word shingle sets is at least `percent` / 100."""

    width: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.width < 1 or not 50 <= self.percent <= 100:
            raise ValueError("width must be positive, and percent from 50 to 100")

    def shingles(self, texts: Ragged) -> Ragged:
        """Return each text's distinct shingle hashes in ascending order.

        A text with fewer than `width` words yields one shingle, and a text with no words yields none.
        """
        return ngram_hashes(word_hashes(texts), self.width).distinct()

    def allows(self, difference: np.ndarray, size_sum: np.ndarray) -> np.ndarray:
        """Return whether two sets are similar, given their symmetric difference size and the sum of their sizes."""
        return difference * (100 + self.percent) <= size_sum * (100 - self.percent)

    def holds(self, left: np.ndarray, right: np.ndarray) -> bool:
        size_sum = len(left) + len(right)
        return self.allows(
            size_sum - 2 * len(np.intersect1d(left, right, assume_unique=True)),
            size_sum,
        )

    def signatures(self, sets: Ragged) -> Signatures:
        """Compute signatures for each set's own size band, and for the band below if it could hold a similar set."""
        sizes = sets.lengths
        own_bands = np.searchsorted(self._band_tops, sizes)
        min_bands = np.searchsorted(self._band_tops, -(-sizes * self.percent // 100))
        values = []
        row_indices = []
        spare = np.zeros((len(sets), 2), np.int64)
        for rows, bands in (
            (np.flatnonzero(sizes), own_bands),
            (np.flatnonzero(min_bands < own_bands), min_bands),
        ):
            bands = bands[rows]
            max_sizes = self._band_tops[bands]
            segment_counts = np.maximum(
                _SEGMENTS_PER_DIFFERENCE * (self._most_different(max_sizes) + 1),
                _MIN_SEGMENTS,
            )
            segments = _segment_parities(
                sets.take(rows), segment_counts.astype(np.uint64)
            )
            # Empty segments get no signature. Sets that could match only on those share a sentinel signature instead.
            max_differences = self._most_different(np.minimum(sizes[rows], max_sizes))
            needs_sentinel = segments.lengths <= max_differences
            signature_rows = np.concatenate(
                [segments.owners, np.flatnonzero(needs_sentinel)]
            )
            parities = np.concatenate(
                [segments.values, np.zeros(needs_sentinel.sum(), np.uint64)]
            )
            band = bands[signature_rows].astype(np.uint64)
            values.append(
                mix64(parities + band * ODD_MULTIPLIER) << np.uint64(1)
                | band & np.uint64(1)
            )
            row_indices.append(rows[signature_rows])
            spare[rows, bands & 1] = (
                max_differences + 1 - segments.lengths - needs_sentinel
            )
        return Signatures(np.concatenate(values), np.concatenate(row_indices), spare)

    def merge_labels(
        self,
        sets: list[np.ndarray],
        labels: np.ndarray,
        left_count: int,
        right_start: int,
    ) -> np.ndarray:
        """Return cluster labels after linking the first `left_count` sets to similar sets from `right_start` onward.

        Folded sketches prune most pairs, and pairs that already share a label are skipped.
        """
        labels = labels.copy()
        sizes = np.array([len(shingles) for shingles in sets])
        sketches = fold_sketches(sets)
        for row in range(left_count):
            start = max(row + 1, right_start)
            candidates = start + np.flatnonzero(labels[start:] != labels[row])
            distances = np.bitwise_count(sketches[candidates] ^ sketches[row]).sum(
                axis=1
            )
            for candidate in candidates[
                self.allows(distances, sizes[candidates] + sizes[row])
            ]:
                if labels[candidate] != labels[row] and self.holds(
                    sets[row], sets[candidate]
                ):
                    min_label, max_label = sorted((labels[row], labels[candidate]))
                    labels[labels == max_label] = min_label
        return labels

    def _most_different(self, smaller_size: np.ndarray) -> np.ndarray:
        return smaller_size * (100 - self.percent) // self.percent

    @cached_property
    def _band_tops(self) -> np.ndarray:
        """Upper bounds of the size bands, spaced so that similar sets fall in the same or adjacent bands."""
        upper_bounds = [4]
        while upper_bounds[-1] < 1 << 30:
            upper_bounds.append(
                math.ceil(upper_bounds[-1] * max((100 / self.percent) ** 2, 1.5))
            )
        return np.array(upper_bounds)


def fold_sketches(sets: list[np.ndarray], num_words: int | None = None) -> np.ndarray:
    """Return one sketch of `num_words` 64-bit words per set. The default size keeps the largest set's sketch sparse."""
    num_words = num_words or math.ceil(
        max(map(len, sets)) * _FOLDED_BITS_PER_SHINGLE / 64
    )
    sketches = np.zeros(len(sets) * num_words, np.uint64)
    hashes = np.concatenate(sets)
    word_indices = np.repeat(
        np.arange(len(sets)) * num_words, [len(shingles) for shingles in sets]
    )
    word_indices += (
        (hashes >> _HALF_WORD_BITS) * np.uint64(num_words) >> _HALF_WORD_BITS
    ).view(np.int64)
    np.bitwise_xor.at(sketches, word_indices, np.uint64(1) << (hashes & np.uint64(63)))
    return sketches.reshape(len(sets), num_words)


def _segment_parities(sets: Ragged, segment_counts: np.ndarray) -> Ragged:
    """Split each sorted, non-empty set into `segment_counts` equal hash ranges, and XOR each non-empty range."""
    is_start = run_start_mask(
        (sets.values >> _HALF_WORD_BITS) * np.repeat(segment_counts, sets.lengths)
        >> _HALF_WORD_BITS
    )
    is_start[sets.offsets[:-1]] = True
    starts = np.flatnonzero(is_start)
    return Ragged(
        np.bitwise_xor.reduceat(sets.values, starts),
        np.searchsorted(starts, sets.offsets),
    )
