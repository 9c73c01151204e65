"""Vectorized word splitting and hashing for batches of texts, with no Python object per word."""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from smeltery.llm.arrays import (
    GOLDEN_RATIO_64,
    binary_rows,
    flatten,
    mix64,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
)

WHITESPACE = " \t\n\v\f\r"
SPACE = ord(" ")

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def _make_translation_table(separators: str, old: str = "", new: str = "") -> bytes:
    return bytes.maketrans(
        (separators + old).encode(), (" " * len(separators) + new).encode()
    )


_PRESERVE_CASE = _make_translation_table(WHITESPACE)
_ASCII_LOWER = _make_translation_table(
    WHITESPACE, string.ascii_uppercase, string.ascii_lowercase
)
_NO_PUNCTUATION = _make_translation_table(WHITESPACE + string.punctuation)
_ONLY_PUNCTUATION = bytes(
    byte if chr(byte) in string.punctuation else SPACE for byte in range(256)
)


def make_byte_mask(characters: str) -> np.ndarray:
    """Return a boolean lookup table, indexed by byte value, that marks the ASCII `characters`."""
    return np.isin(np.arange(256), list(characters.encode()))


@dataclass(frozen=True)
class WordSpans:
    """The words of a batch of texts as spans of `data`. Text `i` starts at word `offsets[i]`."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return offsets_to_row_indices(self.offsets)

    @cached_property
    def positions(self) -> np.ndarray:
        """The position of each word within its text."""
        return concat_ranges(0, self.counts)

    def values(self) -> pa.Array:
        """Return the bytes of each word."""
        return binary_rows(
            self.data[self.data != SPACE], lengths_to_offsets(self.ends - self.starts)
        )

    def hashes(self) -> np.ndarray:
        """Hash each word to 64 bits, reading it in 8-byte chunks."""
        chunks = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        lengths = self.ends - self.starts
        heads = chunks[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        hashes = mix64(heads + lengths.view(np.uint64) * GOLDEN_RATIO_64)

        long_words = np.flatnonzero(lengths > 8)
        tail_counts = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, tail_counts)
        byte_offsets = 8 * concat_ranges(1, tail_counts)
        tails = chunks[self.starts[word_indices] + byte_offsets]
        tails &= _LOW_BYTE_MASKS[np.minimum(lengths[word_indices] - byte_offsets, 8)]
        tails = mix64(mix64(tails) + byte_offsets.view(np.uint64) * GOLDEN_RATIO_64)
        hashes[long_words] += np.add.reduceat(
            tails, lengths_to_offsets(tail_counts)[:-1]
        )
        return hashes

    def ngrams(self, max_n: int) -> Iterator[np.ndarray]:
        """For n from 1 to `max_n`, yield the hash of the n-gram ending at each word.

        N-grams are truncated at the start of a text.
        """
        hashes = ngram_hashes = self.hashes()
        yield ngram_hashes
        for lag in range(1, max_n):
            extended = mix64(ngram_hashes * GOLDEN_RATIO_64 + np.roll(hashes, lag))
            ngram_hashes = np.where(self.positions >= lag, extended, ngram_hashes)
            yield ngram_hashes


def _build_text_buffer(
    texts: pa.Array, translation: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """Return the translated bytes of the texts, each padded with spaces, and their offsets."""
    empty = pa.scalar("", texts.type)
    space = pa.scalar(" ", texts.type)
    data, offsets = flatten(pc.binary_join_element_wise(empty, texts, space))
    padded = bytearray(data) + b" " * 8
    return np.frombuffer(padded.translate(translation), np.uint8), offsets


def _split_on_spaces(data: np.ndarray, text_offsets: np.ndarray) -> WordSpans:
    in_word = data != SPACE
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts = boundaries[0::2].copy()
    ends = boundaries[1::2].copy()
    return WordSpans(data, starts, ends, np.searchsorted(starts, text_offsets))


def split_words(texts: pa.Array, lower: bool = False) -> WordSpans:
    """Split on ASCII whitespace, optionally lowercasing ASCII letters."""
    return _split_on_spaces(
        *_build_text_buffer(texts, _ASCII_LOWER if lower else _PRESERVE_CASE)
    )


def split_punctuation(texts: pa.Array) -> WordSpans:
    """Return the runs of ASCII punctuation, such as `...` or `###`, as word spans."""
    return _split_on_spaces(*_build_text_buffer(texts, _ONLY_PUNCTUATION))


def split_terms(texts: pa.Array) -> WordSpans:
    """Split into lowercase words on whitespace and punctuation, dropping the punctuation."""
    data, offsets = _build_text_buffer(pc.utf8_lower(texts), _NO_PUNCTUATION)
    # In UTF-8, the typographic spaces, dashes and quotes of U+2000 to U+203F begin with E2 80.
    lead_positions = np.flatnonzero(data == 0xE2)
    data[lead_positions[data[lead_positions + 1] == 0x80, None] + np.arange(3)] = SPACE
    return _split_on_spaces(data, offsets)
