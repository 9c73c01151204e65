"""Quality rules for repetitive text, computed with a word-level suffix array."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.llm.arrays import (
    flatten,
    mark_duplicate_runs,
    list_rows,
    to_python_list,
    row_sums,
    mark_run_starts,
)
from smeltery.llm.documents import doc_id, sanitize_text
from smeltery.llm.tasks import Columns, map_chunks
from smeltery.llm.words import WHITESPACE, WordSpans, make_byte_mask, split_words

_IS_SYMBOL = make_byte_mask("#*$%&|<>")
# Exclude UTF-8 continuation bytes (10xxxxxx) so each code point is counted once.
_STARTS_WORD_CHARACTER = ~make_byte_mask(WHITESPACE) & (np.arange(256) >> 6 != 0b10)

_METRICS_SCHEMA = (
    "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
    "n_repeat_words bigint, n_covered_words bigint, longest_repeat bigint, "
    "repeat_spans array<struct<start: bigint, end: bigint>>"
)


@dataclass(frozen=True)
class RepetitionLimits:
    """Thresholds for the repetition rules. A phrase is a short repeat; a passage is a long one."""

    min_words: int = 50
    phrase_words: int = 3
    max_phrase_percent: int = 50
    passage_words: int = 10
    max_passage_percent: int = 30
    max_repeat_words: int = 200


def apply_repetition_rules(
    docs: DataFrame, limits: RepetitionLimits = RepetitionLimits()
) -> DataFrame:
    """Return repetition metrics and pass/fail flags for each input row, without a shuffle.

    Words are split on ASCII whitespace and compared exactly. A repeat is a word sequence that
    occurs at least twice in a text. Occurrences may overlap, and the first one is counted too.

    - `n_words`, `word_chars`, `n_symbols`: counts of words, their code points, and `#*$%&|<>`.
    - `n_dup_lines`: number of non-blank lines that duplicate an earlier line.
    - `n_repeat_words`: number of words within a repeated phrase.
    - `n_covered_words`, `repeat_spans`: number of words within a repeated passage, and the union
      of those passages as end-exclusive word offsets.
    - `longest_repeat`: length of the longest repeat in words, or 0 if no word repeats.
    - `base_failed`: the text is too short or has too many words in repeated phrases.
    - `kept`: the text passes those two rules and the passage limits. Limits are inclusive.

    Null or empty text has all-zero metrics and fails. Null and duplicate ids are passed through,
    other columns are ignored, and memory use is linear in the length of the longest text.
    """
    texts_df = docs.select(doc_id(), sanitize_text())
    n_words = F.col("n_words")
    base_failed = (n_words < limits.min_words) | (
        100 * F.col("n_repeat_words") > limits.max_phrase_percent * n_words
    )
    within_limits = (F.col("longest_repeat") <= limits.max_repeat_words) & (
        100 * F.col("n_covered_words") <= limits.max_passage_percent * n_words
    )
    return map_chunks(
        texts_df, partial(_compute_metrics, limits), _METRICS_SCHEMA
    ).withColumns({"base_failed": base_failed, "kept": ~base_failed & within_limits})


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling. The last symbol must be unique.

    Each pass sorts only the suffixes that are still tied, a set that shrinks quickly for prose.
    """
    suffix_array = np.argsort(symbols)
    keys = symbols[suffix_array]
    positions = np.arange(len(symbols))
    rank, prefix_len = np.empty_like(positions), 1
    while len(positions):
        run_starts = mark_run_starts(keys)
        rank[suffix_array[positions]] = np.maximum.accumulate(
            np.where(run_starts, positions, 0)
        )
        positions = positions[mark_duplicate_runs(run_starts)]
        tied = suffix_array[positions]
        keys = rank[tied] * len(symbols) + rank[tied + prefix_len]
        key_order = np.argsort(keys)
        suffix_array[positions], keys = tied[key_order], keys[key_order]
        prefix_len *= 2
    return suffix_array


def find_maximal_repeats(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and lengths of maximal repeat occurrences that cover every repeat.

    Adjacent suffixes in the suffix array with a common prefix of length n lie in an LCP interval of
    depth n, which is a right-maximal repeat. It is maximal if their preceding symbols differ. Every
    other adjacent pair is such a pair shifted right, so its LCP does not need to be computed.
    """
    suffix_array = build_suffix_array(symbols)
    left, right = suffix_array[:-1], suffix_array[1:]
    is_maximal = (symbols[left] == symbols[right]) & (
        symbols[left - 1] != symbols[right - 1]
    )
    left, right = left[is_maximal], right[is_maximal]
    return np.concatenate([left, right]), np.tile(
        _common_prefix_lengths(symbols, left, right), 2
    )


def _common_prefix_lengths(
    symbols: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute each suffix pair's LCP length, doubling the block size while memory stays linear."""
    lengths = np.zeros(len(left), np.int64)
    pending, block_size = np.arange(len(left)), 1
    while len(pending):
        block_size = min(2 * block_size, len(symbols) // len(pending))
        offsets = lengths[pending, None] + np.arange(block_size)
        mismatches = symbols.take(
            left[pending, None] + offsets, mode="clip"
        ) != symbols.take(right[pending, None] + offsets, mode="clip")
        has_mismatch = mismatches.any(axis=1)
        lengths[pending] += np.where(
            has_mismatch, mismatches.argmax(axis=1), block_size
        )
        pending = pending[~has_mismatch]
    return lengths


def _encode_symbols(words: WordSpans) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate all texts, giving each a disjoint alphabet and a unique trailing sentinel."""
    encoded = words.values().dictionary_encode()
    alphabet_size = len(encoded.dictionary) + 1
    symbols = words.owners * alphabet_size + encoded.indices.to_numpy() + 1
    sentinels = np.arange(len(words.counts)) * alphabet_size
    offsets = words.offsets + np.arange(len(words.offsets))
    return np.insert(symbols, words.offsets[1:], sentinels), offsets


def _build_coverage_mask(
    size: int, starts: np.ndarray, lengths: np.ndarray, min_length: int
) -> np.ndarray:
    """Return a mask of the positions covered by spans of at least `min_length`."""
    selected = lengths >= min_length
    start_counts = np.bincount(starts[selected], minlength=size)
    end_counts = np.bincount((starts + lengths)[selected], minlength=size)
    return np.cumsum(start_counts - end_counts) > 0


def _mask_to_spans(mask: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    bounds = np.flatnonzero(np.diff(mask, prepend=False))
    local_bounds = bounds - offsets[np.searchsorted(offsets, bounds, "right") - 1]
    spans = pa.StructArray.from_arrays(
        [local_bounds[0::2], local_bounds[1::2]], ["start", "end"]
    )
    return list_rows(spans, np.searchsorted(bounds[0::2], offsets))


def _count_duplicate_lines(text: str) -> int:
    lines = [line for line in text.split("\n") if line.strip(WHITESPACE)]
    return len(lines) - len(set(lines))


def _compute_metrics(limits: RepetitionLimits, chunk: pa.RecordBatch) -> Columns:
    data, byte_offsets = flatten(chunk["text"])
    words = split_words(chunk["text"])
    symbols, offsets = _encode_symbols(words)
    starts, lengths = find_maximal_repeats(symbols)
    in_phrase = _build_coverage_mask(len(symbols), starts, lengths, limits.phrase_words)
    in_passage = _build_coverage_mask(
        len(symbols), starts, lengths, limits.passage_words
    )
    longest_repeat = np.zeros(len(chunk), np.int64)
    np.maximum.at(
        longest_repeat, np.searchsorted(offsets, starts, "right") - 1, lengths
    )
    return {
        "doc_id": chunk["doc_id"],
        "n_words": words.counts,
        "word_chars": row_sums(_STARTS_WORD_CHARACTER[data], byte_offsets),
        "n_symbols": row_sums(_IS_SYMBOL[data], byte_offsets),
        "n_dup_lines": [
            _count_duplicate_lines(text) for text in to_python_list(chunk["text"])
        ],
        "n_repeat_words": row_sums(in_phrase, offsets),
        "n_covered_words": row_sums(in_passage, offsets),
        "longest_repeat": longest_repeat,
        "repeat_spans": _mask_to_spans(in_passage, offsets),
    }
