"""Batch byte-level BPE tokenization that encodes each distinct word only once."""

import json
import string
from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from rollbook.llm.texts import Ragged

_WORDS_PER_CALL = 256

# Whether a byte starts a character that cannot be whitespace. C2 and E1 to E3 are the lead bytes of Unicode spaces.
_IS_WORD_START = np.arange(256) > 0x20
_IS_WORD_START[[0xC2, 0xE1, 0xE2, 0xE3]] = False
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
_IS_PUNCTUATION = np.isin(np.arange(256), list(string.punctuation.encode()))


class CachedWordEncoder:
    """Encoder that produces the same ids as tokenizing whole texts. Special tokens in the input are plain text.

    Caches the token ids of the first `remembered` words it sees, which tend to be the most frequent ones.
    """

    def __init__(self, tokenizer_json: str, token_widths: np.ndarray, remembered: int):
        self._definition = tokenizer_json
        self._widths = token_widths
        self._remembered = remembered
        self.id_count = len(token_widths)
        self._words = pa.array([], pa.binary())
        self._spellings = Ragged(
            np.empty(0, np.min_scalar_type(self.id_count)), np.zeros(1, np.int64)
        )

    @classmethod
    def load(cls, path: str, remembered: int = 600_000) -> Self:
        """Load a `tokenizers` file and validate that its tokens never cross a word boundary."""
        with open(path, encoding="utf-8") as file:
            tokenizer_json = file.read()
        config = json.loads(tokenizer_json)
        pre_tokenizer = config.get("pre_tokenizer") or {}
        is_plain_byte_level = (
            pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not config["normalizer"]
        )
        if (
            not is_plain_byte_level
            or pre_tokenizer["add_prefix_space"]
            or not all(token["special"] for token in config["added_tokens"])
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        vocabulary = config["model"]["vocab"]
        token_widths = np.zeros(max(vocabulary.values()) + 1, np.int32)
        token_widths[list(vocabulary.values())] = [len(token) for token in vocabulary]
        return cls(tokenizer_json, token_widths, remembered)

    def encode(self, texts: Ragged) -> list[np.ndarray]:
        """Return one array of token ids per text."""
        split_points = _safe_split_points(texts)
        words = Ragged(texts.values, split_points).to_binary().dictionary_encode()
        cache_hits = pc.index_in(self._words, words.dictionary)
        cache_indices = np.full(len(words.dictionary), -1)
        cache_indices[cache_hits.drop_null().to_numpy()] = np.flatnonzero(
            cache_hits.is_valid()
        )
        uncached_words = words.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(uncached_words)
        )
        word_tokens = self._spellings.followed_by(
            self._spell(Ragged.from_strings(uncached_words))
        )
        if len(word_tokens) <= self._remembered:
            self._words, self._spellings = (
                pa.concat_arrays([self._words, uncached_words]),
                word_tokens,
            )
        word_indices = Ragged(
            words.indices.to_numpy(), np.searchsorted(split_points, texts.offsets)
        )
        return [
            word_tokens.take(cache_indices[word_indices[row]]).values
            for row in range(len(word_indices))
        ]

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_padding()
        tokenizer.no_truncation()
        return tokenizer

    def _spell(self, words: Ragged) -> Ragged:
        """Return each word's token ids. Space-prefixed words are encoded together, then split by token widths."""
        is_chunk_boundary = ~_spaces_before_words(words)[words.offsets]
        is_chunk_boundary[::_WORDS_PER_CALL] = True
        bounds = words.offsets[is_chunk_boundary].tolist()
        data = words.values.tobytes()
        id_chunks = [self._spellings.values[:0]]
        for start, end in zip(bounds, bounds[1:]):
            (encoding,) = self._tokenizer.encode_batch_fast(
                [data[start:end].decode()], add_special_tokens=False
            )
            id_chunks.append(np.array(encoding.ids, id_chunks[0].dtype))
        ids = np.concatenate(id_chunks)
        return Ragged(
            ids,
            np.searchsorted(np.cumsum(self._widths[ids]), words.offsets, side="right"),
        )


def _byte_mask(lookup_table: np.ndarray, texts: Ragged) -> np.ndarray:
    return np.frombuffer(texts.values.tobytes().translate(lookup_table.tobytes()), bool)


def _spaces_before_words(texts: Ragged) -> np.ndarray:
    """Return a mask over byte offsets, including the end, marking spaces followed by a word in the same text."""
    mask = np.zeros(len(texts.values) + 1, bool)
    mask[:-2] = (texts.values[:-1] == 0x20) & _byte_mask(_IS_WORD_START, texts)[1:]
    mask[texts.offsets - 1] = False
    return mask


def _safe_split_points(texts: Ragged) -> np.ndarray:
    """Return the byte offsets where the tokenizer always splits, regardless of the wider context.

    Splits occur at text boundaries, before a space that precedes a word, before punctuation that follows a letter,
    and on both sides of an isolated newline.
    """
    is_split = _spaces_before_words(texts)
    is_letter = _byte_mask(_IS_LETTER, texts)
    is_punctuation = _byte_mask(_IS_PUNCTUATION, texts)
    is_split[1:-1] |= is_letter[:-1] & is_punctuation[1:]
    newlines = np.flatnonzero(texts.values[1:-1] == 0x0A) + 1
    newlines = newlines[
        (is_letter[newlines - 1] | is_punctuation[newlines - 1])
        & _IS_WORD_START[texts.values[newlines + 1]]
    ]
    is_split[newlines] = is_split[newlines + 1] = is_split[texts.offsets] = True
    return np.flatnonzero(is_split)
