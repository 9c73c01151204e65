"""Two feature views of a document for co-training, and a linear classifier for either view.

The content view captures the words and punctuation a text uses. The page view excludes those
tokens and captures only the document's source metadata, size and layout.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.llm.arrays import (
    flatten,
    flatten_lists,
    list_rows,
    offsets_to_row_indices,
    to_python_list,
    row_sums,
    mark_run_starts,
)
from smeltery.llm.documents import DOC_KEY_SCHEMA, doc_key, sanitize_text
from smeltery.llm.tasks import Columns, map_chunks
from smeltery.llm.words import WordSpans, make_byte_mask, split_punctuation, split_terms

VIEWS = ("content", "page")

_VIEW_SCHEMA = "struct<tokens: array<int>, measures: array<float>>"

# Character classes whose frequencies are page view features. All other bytes form one extra class.
_CHARACTER_CLASSES = (
    "\n",
    " \t\r",
    string.ascii_uppercase,
    string.digits,
    ".",
    ",;:",
    "!?",
    "\"'()-/",
    "#$%&*+<=>@[\\]^_`{|}~",
)
_CLASS_BY_BYTE = sum(
    np.uint8(class_id) * make_byte_mask(chars)
    for class_id, chars in enumerate(_CHARACTER_CLASSES, 1)
)

# Pseudocounts added to each text's length to smooth the ratios for very short texts.
_PRIOR_WORDS, _PRIOR_BYTES = 10, 60


def extract_views(docs: DataFrame, metadata_cols: Sequence[str]) -> DataFrame:
    """Return `doc`, `n_words` and each view's hashed `tokens` and dense features (`measures`)."""
    tags = F.array(
        *(F.hash(F.lit(name), F.col(name).cast("string")) for name in metadata_cols)
    )
    texts_df = docs.select(
        doc_key(), sanitize_text(), tags.cast("array<int>").alias("tags")
    )
    return map_chunks(
        texts_df,
        _extract_chunk_views,
        f"{DOC_KEY_SCHEMA}, n_words bigint, content {_VIEW_SCHEMA}, page {_VIEW_SCHEMA}",
    )


def _build_view(tokens: pa.ListArray, features: np.ndarray) -> pa.StructArray:
    offsets = np.arange(len(tokens) + 1) * features.shape[1]
    feature_rows = list_rows(features.astype(np.float32).ravel(), offsets)
    return pa.StructArray.from_arrays([tokens, feature_rows], ["tokens", "measures"])


def _extract_chunk_views(chunk: pa.RecordBatch) -> Columns:
    words = split_terms(chunk["text"])
    return {
        "doc": chunk["doc"],
        "n_words": words.counts,
        "content": _build_content_view(words, split_punctuation(chunk["text"])),
        "page": _build_page_view(chunk["text"], chunk["tags"]),
    }


def _build_content_view(words: WordSpans, punctuation: WordSpans) -> pa.StructArray:
    def pack_keys(tokens: WordSpans) -> np.ndarray:
        return tokens.owners << 32 | (tokens.hashes() >> 32).view(np.int64)

    def get_row_offsets(keys: np.ndarray) -> np.ndarray:
        return np.searchsorted(keys >> 32, np.arange(len(words.offsets)))

    word_keys = pack_keys(words)
    terms, term_counts = np.unique(word_keys, return_counts=True)
    tokens = np.sort(np.concatenate([terms, pack_keys(punctuation)]))
    tokens = tokens[mark_run_starts(tokens)]
    lengths = words.ends - words.starts
    smoothed_counts = words.counts + _PRIOR_WORDS
    features = [
        np.log(np.diff(get_row_offsets(terms)) + _PRIOR_WORDS)
        / np.log(smoothed_counts),
        np.sqrt(row_sums(term_counts * (term_counts - 1), get_row_offsets(terms)))
        / smoothed_counts,
        row_sums(~mark_run_starts(word_keys), words.offsets) / smoothed_counts,
        row_sums(lengths > 3, words.offsets) / smoothed_counts,
        row_sums(lengths > 20, words.offsets) / smoothed_counts,
        np.log(smoothed_counts),
    ]
    return _build_view(
        list_rows(tokens.astype(np.int32), get_row_offsets(tokens)),
        np.column_stack(features),
    )


def _build_page_view(texts: pa.Array, tags: pa.ListArray) -> pa.StructArray:
    data, offsets = flatten(texts)
    n_classes = len(_CHARACTER_CLASSES) + 1
    smoothed_sizes = np.diff(offsets) + _PRIOR_BYTES
    bin_indices = offsets_to_row_indices(offsets) * n_classes + _CLASS_BY_BYTE[data]
    counts = np.bincount(bin_indices, minlength=len(texts) * n_classes).reshape(
        -1, n_classes
    )
    compress = zstandard.ZstdCompressor(level=1).compress
    compressed_sizes = np.array(
        [len(compress(text)) for text in to_python_list(texts.cast(pa.binary()))]
    )
    features = [
        np.sqrt(counts / smoothed_sizes[:, None]),
        np.log(smoothed_sizes),
        np.log1p(counts[:, 1]),
        np.log((compressed_sizes + _PRIOR_BYTES) / smoothed_sizes),
    ]
    return _build_view(tags, np.column_stack(features))


@dataclass(frozen=True)
class ViewClassifier:
    """A logistic regression on a view's dense features and the presence of selected tokens."""

    vocabulary: np.ndarray
    token_weights: np.ndarray
    measure_weights: np.ndarray
    intercept: float

    @classmethod
    def undecided(cls) -> "ViewClassifier":
        return cls(np.zeros(0, np.int32), np.zeros(0), np.zeros(0), 0.0)

    def rescaled(self, slope: float, shift: float) -> "ViewClassifier":
        """Return a calibrated classifier whose logits are `slope * logit + shift`."""
        weights = slope * self.token_weights, slope * self.measure_weights
        return ViewClassifier(self.vocabulary, *weights, slope * self.intercept + shift)

    def logits(self, view: pa.StructArray) -> np.ndarray:
        tokens, offsets = flatten_lists(view.field("tokens"))
        positions, vocab_indices = find_tokens(self.vocabulary, tokens)
        logits = row_sums(
            self.token_weights[vocab_indices], np.searchsorted(positions, offsets)
        )
        if len(view) and len(self.measure_weights):
            logits += get_dense_features(view) @ self.measure_weights
        return logits + self.intercept


def get_dense_features(view: pa.StructArray) -> np.ndarray:
    return view.field("measures").flatten().to_numpy().reshape(len(view), -1)


def find_tokens(
    vocabulary: np.ndarray, tokens: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions of tokens found in a sorted vocabulary, and their vocabulary indices."""
    # A lookup table on the low 16 bits rules out most tokens faster than a binary search.
    prefilter = np.zeros(1 << 16, bool)
    prefilter[vocabulary & 0xFFFF] = True
    positions = np.flatnonzero(prefilter[tokens & 0xFFFF])
    vocab_indices = np.searchsorted(vocabulary[:-1], tokens[positions])
    is_match = vocabulary[vocab_indices] == tokens[positions]
    return positions[is_match], vocab_indices[is_match]
