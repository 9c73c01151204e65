"""Text encoding with the `tokenizers` library, cached per distinct word."""

import string
from array import array
from functools import lru_cache
from itertools import batched

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from smeltery.llm.arrays import binary_rows, flatten, to_python_list
from smeltery.llm.word_cache import WordCache
from smeltery.llm.words import WHITESPACE, make_byte_mask

_IS_SPACE = make_byte_mask(WHITESPACE)
_IS_LETTER = make_byte_mask(string.ascii_letters)
_ENDS_CLAUSE = make_byte_mask(".,;:!?")

# Delimits words so that one call can encode many and the token ids can be split per word afterwards.
_SEPARATOR = "\x01"
_WORDS_PER_CALL = 200

_PROBE_TEXT = " It's  one,\ttwo;\r\nthree:\vfour!?\fFive... www.example.org 6.5 été. "


class WordTokenizer:
    """A tokenizer with special tokens, padding and truncation disabled.

    A tokenizer that drops whitespace and splits on punctuation produces the same ids word by word,
    so it can use a word cache. A probe text detects this; other tokenizers encode whole texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self.highest_id = max(self._tokenizer.get_vocab().values())
        self._separator = np.frombuffer(self._encode_each([_SEPARATOR])[0], np.int32)
        self._cache = WordCache(self._encode_words)
        probe_ids, _ = self._encode_by_word(pa.array([_PROBE_TEXT]))
        self.goes_by_word = [probe_ids.tobytes()] == self._encode_each([_PROBE_TEXT])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the start offset of each text."""
        if self.goes_by_word:
            return self._encode_by_word(texts)
        encoded = self._encode_each(to_python_list(texts))
        return flatten(pa.array(encoded, pa.large_binary()), np.int32)

    def _encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Split before whitespace and between a letter and clause punctuation; encode each part."""
        data, text_offsets = flatten(texts)
        is_boundary = np.append(_IS_SPACE[data], True)
        punct_positions = np.flatnonzero(_ENDS_CLAUSE[data])
        is_boundary[punct_positions[_IS_LETTER[data[punct_positions - 1]]]] = True
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        ids, word_offsets = self._cache.ids(binary_rows(data, boundaries))
        return ids, word_offsets[np.searchsorted(boundaries, text_offsets)]

    def _encode_words(self, words: list[str]) -> list[bytes]:
        encoded = []
        for batch in batched(words, _WORDS_PER_CALL):
            (joined,) = self._encode_each([f" {_SEPARATOR} ".join([*batch, ""])])
            ids = np.frombuffer(joined, np.int32)
            ends = (
                np.flatnonzero(ids == self._separator[0])
                if len(self._separator) == 1
                else ()
            )
            if len(ends) == len(batch):
                offsets = np.append(0, ends - np.arange(len(ends)))
                encoded += to_python_list(binary_rows(np.delete(ids, ends), offsets))
            else:
                encoded += self._encode_each(batch)
        return encoded

    def _encode_each(self, texts: list[str]) -> list[bytes]:
        """Encode one text at a time, since batch encoding threads would oversubscribe the task's core."""
        encode = self._tokenizer.encode_batch_fast
        return [
            array("i", encode([text], add_special_tokens=False)[0].ids).tobytes()
            for text in texts
        ]


@lru_cache(maxsize=1)
def load_tokenizer(definition: str) -> WordTokenizer:
    """Build a tokenizer from its JSON definition, cached per process."""
    return WordTokenizer(definition)
