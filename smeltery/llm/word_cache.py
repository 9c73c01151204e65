"""Word-level tokenization cache for tokenizers whose tokens never cross word boundaries."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from smeltery.llm.arrays import flatten, to_python_list

_MAX_CACHED_WORD_LENGTH = 40


class WordCache:
    """Caches token ids for up to `capacity` words. `encode` returns int32 id bytes per word."""

    def __init__(
        self, encode: Callable[[list[str]], list[bytes]], capacity: int = 600_000
    ):
        self._encode = encode
        self._capacity = capacity
        self._known: dict[bytes, bytes] = {}

    def ids(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of `words` and each word's start offset."""
        dict_array = words.dictionary_encode()
        unique_words = to_python_list(dict_array.dictionary)
        ids_per_word = list(map(self._known.get, unique_words))
        miss_indices = [index for index, ids in enumerate(ids_per_word) if ids is None]
        encoded = self._encode([unique_words[index].decode() for index in miss_indices])
        for index, ids in zip(miss_indices, encoded, strict=True):
            ids_per_word[index] = ids
            if len(unique_words[index]) <= _MAX_CACHED_WORD_LENGTH:
                self._known[unique_words[index]] = ids
        self._make_room()
        return flatten(
            pa.array(ids_per_word, pa.large_binary()).take(dict_array.indices), np.int32
        )

    def _make_room(self) -> None:
        """Evict the newest entries when over capacity, as frequent words tend to appear early."""
        if len(self._known) > self._capacity:
            for _ in range(len(self._known) - self._capacity * 3 // 4):
                self._known.popitem()
