"""Lossless filters for text positions that share many words with any of a set of indexed items."""

from collections.abc import Iterator, Sequence

import numpy as np

from smeltery.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    runs,
)

_HIT_BATCH_SIZE = 1 << 19
_PREFIX_BITS = 18

# The query for one item: (distinct keys, minimum number of hits, window size in words).
type Demand = tuple[np.ndarray, int, int]


def hash_ngrams(word_hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash every n-gram in a sequence of word hashes."""
    hashes = np.zeros(max(len(word_hashes) - n + 1, 0), np.uint64)
    for i in range(n):
        hashes *= GOLDEN_RATIO_64
        hashes += word_hashes[i : i + len(hashes)]
    return hashes


def build_ngram_query(word_hashes: np.ndarray, n: int) -> Demand:
    """Build a query that matches a text's `hash_ngrams` on any n-gram of `word_hashes`."""
    return np.unique(hash_ngrams(word_hashes, n)), 1, 1


def build_overlap_query(
    word_hashes: np.ndarray, rarity: np.ndarray, min_overlap: int, window: int
) -> Demand:
    """Build a query that matches a text with `min_overlap` of `word_hashes` in one `window`.

    The most frequent words are assumed present rather than looked up, which causes no false
    negatives.
    """
    if min_overlap > len(word_hashes):
        return word_hashes[:0], 1, window
    num_skipped = max(min_overlap - max(4, min_overlap // 4), 0)
    keys = np.unique(word_hashes[np.argsort(rarity)[num_skipped:]])
    return keys, min_overlap - np.count_nonzero(~np.isin(word_hashes, keys)), window


class WordIndex:
    """An index with one query per item. Items are identified by their position in the input."""

    def __init__(self, queries: Sequence[Demand]):
        keys, min_hits, windows = zip(*queries, strict=True)
        self._keys = np.concatenate(keys)
        self._offsets = lengths_to_offsets(np.array([*map(len, keys)]))
        self._needed = np.array(min_hits)
        self._windows = np.array(windows)
        # A lookup table of key prefixes filters out most positions before the sort.
        self._possible = np.zeros(1 << _PREFIX_BITS, bool)
        self._possible[self._keys >> 64 - _PREFIX_BITS] = True

    def matches(self, keys: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of matching item ids and the positions in `keys` where the matches start."""
        positions = np.flatnonzero(self._possible[keys >> 64 - _PREFIX_BITS])
        positions = positions[np.argsort(keys[positions])]
        sorted_keys = keys[positions]
        key_item_ids = offsets_to_row_indices(self._offsets)
        starts = np.searchsorted(sorted_keys, self._keys)
        counts = np.searchsorted(sorted_keys, self._keys, "right") - starts
        for batch in runs(
            lengths_to_offsets(counts)[self._offsets[key_item_ids]] // _HIT_BATCH_SIZE
        ):
            item_ids = np.repeat(key_item_ids[batch], counts[batch])
            hits = np.sort(
                item_ids << 32 | positions[concat_ranges(starts[batch], counts[batch])]
            )
            last_hit = np.arange(len(hits)) + self._needed[item_ids] - 1
            is_match = (last_hit < len(hits)) & (
                hits.take(last_hit, mode="clip") - hits < self._windows[item_ids]
            )
            yield item_ids[is_match], hits[is_match] & 0xFFFFFFFF
