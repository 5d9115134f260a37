"""Vectorized word and n-gram extraction over a task's texts, stored as a single array of UTF-8 bytes."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa

# Intermediate arrays are tens of times larger than the input text.
SLICE_BYTES = 1 << 19

ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], dtype=np.uint64
)


@dataclass(frozen=True)
class Ragged:
    """An array of variable-length rows, where row `i` is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> Self:
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def from_strings(cls, column: pa.Array) -> Self:
        """Build from the bytes of a string or binary column. Nulls become empty rows."""
        column = column.cast(pa.large_binary())
        column = column.fill_null(b"") if column.null_count else column
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            column.offset : column.offset + len(column) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @classmethod
    def from_lists(cls, column: pa.Array) -> Self:
        """Build from a numeric list column. Nulls become empty rows."""
        lengths = column.value_lengths().fill_null(0).to_numpy()
        return cls.from_lengths(
            column.flatten().to_numpy(zero_copy_only=False), lengths
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def take(self, indices: np.ndarray) -> "Ragged":
        starts = self.offsets[indices]
        lengths = self.offsets[1:][indices] - starts
        return Ragged.from_lengths(self.values[concat_ranges(starts, lengths)], lengths)

    def followed_by(self, other: "Ragged") -> "Ragged":
        offsets = np.concatenate([self.offsets, other.offsets[1:] + len(self.values)])
        return Ragged(np.concatenate([self.values, other.values]), offsets)

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter values with a boolean mask, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def reduce(self, ufunc: np.ufunc) -> np.ndarray:
        """Reduce each row with a NumPy ufunc. Empty rows reduce to zero."""
        result = np.zeros(len(self), self.values.dtype)
        non_empty = self.lengths > 0
        result[non_empty] = ufunc.reduceat(self.values, self.offsets[:-1][non_empty])
        return result

    def distinct(self) -> "Ragged":
        """Return each row's distinct values in ascending order."""
        sorted_rows = Ragged(self.values.copy(), self.offsets)
        for row in range(len(self)):
            sorted_rows[row].sort()
        is_first = run_start_mask(sorted_rows.values)
        is_first[self.offsets[:-1][self.lengths > 0]] = True
        return sorted_rows.where(is_first)

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(
            pa.array(self.offsets, pa.int32()), pa.array(self.values)
        )

    def to_binary(self) -> pa.Array:
        """Return an Arrow binary array holding the raw in-memory bytes of each row."""
        offsets = pa.array(self.offsets * self.values.itemsize, pa.int32()).buffers()[1]
        data = pa.py_buffer(np.ascontiguousarray(self.values))
        return pa.Array.from_buffers(pa.binary(), len(self), [None, offsets, data])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + length) for each start and length."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def iter_text_slices(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[tuple[pa.RecordBatch, Ragged]]:
    """Yield (batch slice, text bytes) pairs with about `slice_bytes` of `text` each, split on row boundaries."""
    for batch in batches:
        texts = Ragged.from_strings(batch.column("text"))
        bounds = [
            *np.flatnonzero(run_start_mask(texts.offsets[:-1] // slice_bytes)),
            len(texts),
        ]
        for start, end in zip(bounds, bounds[1:]):
            offsets = texts.offsets[start : end + 1]
            yield batch.slice(start, end - start), Ragged(
                texts.values[offsets[0] : offsets[-1]], offsets - offsets[0]
            )
        # Workers are reused across tasks, and each allocator would otherwise retain its peak memory.
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mix of unsigned 64-bit integers."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def lower_ascii(texts: Ragged) -> Ragged:
    return Ragged(
        np.frombuffer(texts.values.tobytes().lower(), np.uint8), texts.offsets
    )


def word_spans(texts: Ragged) -> tuple[Ragged, np.ndarray]:
    """Return the start and end offsets of each text's words, splitting on ASCII whitespace (bytes 9-13 and 32)."""
    in_word = (texts.values != 32) & (texts.values - np.uint8(9) > 4)
    continues_word = np.zeros(len(in_word) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[texts.offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    return (
        Ragged(starts, np.searchsorted(starts, texts.offsets)),
        np.flatnonzero(in_word & ~continues_word[1:]) + 1,
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each span, reading them in 8-byte chunks."""
    chunks = np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=1
    )

    def hash_chunks(positions: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        mixed = mix64(
            chunks[positions] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        )
        return mix64(mixed + remaining_bytes.view(np.uint64) * ODD_MULTIPLIER)

    lengths = ends - starts
    hashes = hash_chunks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    extra_chunks = (lengths[long_spans] - 1) // 8
    span_ids = np.repeat(long_spans, extra_chunks)
    offsets = 8 * concat_ranges(np.ones_like(extra_chunks), extra_chunks)
    np.add.at(
        hashes,
        span_ids,
        hash_chunks(starts[span_ids] + offsets, lengths[span_ids] - offsets),
    )
    return hashes


def word_hashes(texts: Ragged) -> Ragged:
    """Hash each text's words in order, after lowercasing ASCII letters."""
    starts, ends = word_spans(texts)
    return Ragged(
        hash_spans(lower_ascii(texts).values, starts.values, ends), starts.offsets
    )


def ngram_hashes(tokens: Ragged, n: int) -> Ragged:
    """Hash every n-gram in each row. A non-empty row with fewer than `n` tokens counts as one n-gram."""
    lengths = tokens.lengths
    padded = np.insert(tokens.values, np.repeat(tokens.offsets[1:], n - 1), 0)
    num_windows = len(padded) - n + 1
    hashes = padded[:num_windows].copy()
    for offset in range(1, n):
        hashes *= ODD_MULTIPLIER
        hashes += padded[offset : offset + num_windows]
    counts = np.maximum(lengths - n + 1, lengths > 0)
    starts = tokens.offsets[:-1] + np.arange(len(tokens)) * (n - 1)
    return Ragged.from_lengths(mix64(hashes[concat_ranges(starts, counts)]), counts)
