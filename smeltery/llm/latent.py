"""Latent semantic analysis (LSA) of TF-IDF passage vectors, using a distributed randomised SVD."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from smeltery.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
)
from smeltery.llm.tasks import sum_over_chunks
from smeltery.llm.words import WordSpans, split_terms

# Words are hashed to this many features, which bounds the size of every collected or broadcast array.
# Feature 0 is reserved for padding.
NUM_FEATURES = 1 << 17

# A passage is two strides long, so any span of up to one stride is fully contained in some passage.
STRIDE = 32
PASSAGE_WORDS = 2 * STRIDE

# An isolated passage has a singular value of 1. Dividing by such small values would amplify noise.
_DAMPING = 2.0
_OVERSAMPLING = 16
_ROW_BATCH_SIZE = 256

# A term that occurs in more than one in this many strides is cheaper to multiply as a dense column.
_DENSE_ONE_IN = 32

# Diagonal shift that stops rounding errors from dominating basis directions that are
# underdetermined when there are few passages.
_SHIFT = 0.01


@dataclass(frozen=True)
class Passages:
    """Overlapping passages from a batch of texts. Each consists of two rows of `strides`.

    Features are deduplicated within each stride so that repeated words cannot dominate.
    """

    words: WordSpans
    hashes: np.ndarray
    strides: np.ndarray
    halves: np.ndarray
    owners: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Passages":
        words = split_terms(texts)
        hashes = words.hashes()
        # Pad the last stride of each text, and add an empty second stride to single-stride texts.
        stride_counts = -(-words.counts // STRIDE)
        passage_counts = np.where(
            stride_counts == 1, 1, np.maximum(stride_counts - 1, 0)
        )
        stride_offsets = lengths_to_offsets(passage_counts + (passage_counts > 0))
        strides = np.zeros(stride_offsets[-1] * STRIDE, np.int32)
        strides[concat_ranges(stride_offsets[:-1] * STRIDE, words.counts)] = (
            hashes_to_features(hashes)
        )
        stride_pairs = concat_ranges(stride_offsets[:-1], passage_counts)[
            :, None
        ] + np.arange(2)
        text_indices = offsets_to_row_indices(lengths_to_offsets(passage_counts))
        starts = concat_ranges(0, passage_counts) * STRIDE
        return cls(
            words,
            hashes,
            _mask_duplicates(strides.reshape(-1, STRIDE)),
            stride_pairs,
            text_indices,
            starts,
        )


@dataclass(frozen=True)
class LatentSpace:
    """Feature embeddings. Each occurrence adds `vectors[rows[feature]]` to a passage's vector."""

    rows: np.ndarray
    vectors: np.ndarray

    def embed(self, passages: Passages) -> np.ndarray:
        """Return a unit vector per passage, or zeros if all its words are out of vocabulary."""
        stride_vectors = _IncidenceMatrix(
            self.rows[passages.strides], len(self.vectors)
        ).times(self.vectors)
        return _normalize_rows(
            stride_vectors[passages.halves[:, 0]]
            + stride_vectors[passages.halves[:, 1]]
        )


def hashes_to_features(hashes: np.ndarray) -> np.ndarray:
    """Map word hashes to feature indices."""
    return hashes % np.uint64(NUM_FEATURES - 1) + np.uint64(1)


def count_features(texts: DataFrame) -> np.ndarray:
    """Count the strides containing each feature across all texts. Entry 0 is the total stride count."""

    def count_chunk(chunk: pa.RecordBatch) -> np.ndarray:
        strides = Passages.of(chunk["text"]).strides
        counts = np.bincount(strides.ravel(), minlength=NUM_FEATURES)
        counts[0] = len(strides)
        return counts

    return sum_over_chunks(texts.select("text"), count_chunk, (NUM_FEATURES,))


def compute_idf(counts: np.ndarray) -> np.ndarray:
    """Compute IDF weights from the output of `count_features`."""
    weights = np.log1p(counts[0] / (counts + 1))
    weights[0] = 0
    return weights


def fit_latent_space(
    texts: DataFrame,
    idf: np.ndarray,
    rank: int,
    power_steps: int = 2,
    seed: int = 0,
    queries: DataFrame | None = None,
) -> LatentSpace:
    """Fit a latent space on all passages of the (`text`, `weight`) rows, tuned to `queries` if given.

    Only features with a positive `idf` are used. Components are divided by their damped singular
    value, which downweights those common to many passages, such as a language's frequent words.
    """
    features = np.append(0, np.flatnonzero(idf))
    rows = np.zeros(NUM_FEATURES, np.int32)
    rows[features] = np.arange(len(features))
    weights = idf[features].astype(np.float32)
    singular_values, components = randomised_svd(
        texts, rows, weights, rank, power_steps, seed, queries
    )
    vectors = weights[:, None] * components / np.hypot(singular_values, _DAMPING)
    return LatentSpace(rows, np.ascontiguousarray(vectors, np.float32))


def randomised_svd(
    texts: DataFrame,
    rows: np.ndarray,
    idf: np.ndarray,
    rank: int,
    power_steps: int,
    seed: int,
    queries: DataFrame | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top singular values and right singular vectors of the passage TF-IDF matrix A.

    Uses the subspace iteration of Halko et al., "Finding Structure with Randomness" (2011). The
    executors multiply a thin basis by A^T A without materializing A. The result is derived from the
    final product by the Nyström method. If `queries` is given, the power iterations run on its
    passages instead, so the final product is the only full scan of `texts`.
    """
    sc = texts.sparkSession.sparkContext

    def compute_gram_product(
        weighted_texts: DataFrame, basis: np.ndarray
    ) -> np.ndarray:
        broadcast_arrays = sc.broadcast(
            (rows, idf**2, (idf[:, None] * basis).astype(np.float32))
        )
        try:
            product = sum_over_chunks(
                weighted_texts, partial(_multiply_gram, broadcast_arrays), basis.shape
            )
            return idf[:, None] * product
        finally:
            broadcast_arrays.destroy()

    sketch_size = min(rank + _OVERSAMPLING, len(idf))
    basis = np.random.default_rng(seed).standard_normal((len(idf), sketch_size))
    for _ in range(power_steps):
        sketch = compute_gram_product(texts if queries is None else queries, basis)
        basis = np.linalg.qr(sketch + _SHIFT * basis).Q
    sketch = compute_gram_product(texts, basis)
    singular_values, eigenvectors = _decompose_gram(basis.T @ sketch)
    factor = sketch @ (eigenvectors / singular_values)
    singular_values, eigenvectors = _decompose_gram(factor.T @ factor)
    return singular_values[:rank], factor @ (eigenvectors / singular_values)[:, :rank]


def _decompose_gram(gram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return square roots of the non-negligible eigenvalues, descending, and their eigenvectors."""
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    top_indices = np.flatnonzero(eigenvalues > 1e-6 * eigenvalues.max(initial=0))[::-1]
    return np.sqrt(eigenvalues[top_indices]), eigenvectors[:, top_indices]


def _multiply_gram(shared: Broadcast, chunk: pa.RecordBatch) -> np.ndarray:
    rows, squared_idf, basis = shared.value
    passages = Passages.of(chunk["text"])
    strides, (first_half, second_half) = rows[passages.strides], passages.halves.T
    terms = np.sort(strides[passages.halves].reshape(-1, PASSAGE_WORDS))
    is_duplicate = np.diff(terms, prepend=np.int32(0)) == 0
    squared_norms = np.einsum(
        "ij,ij->i", squared_idf[terms], 1 + np.float32(2) * is_duplicate
    )
    weights = chunk["weight"].to_numpy().astype(np.float32)[passages.owners]
    weights /= np.where(squared_norms > 0, squared_norms, 1)

    incidence = _IncidenceMatrix(strides, len(basis))
    stride_vectors = incidence.times(basis)
    projections = weights[:, None] * (
        stride_vectors[first_half] + stride_vectors[second_half]
    )
    stride_sums = np.zeros_like(stride_vectors)
    stride_sums[first_half] = projections
    stride_sums[second_half] += projections
    return incidence.transposed_times(stride_sums)


class _IncidenceMatrix:
    """A binary stride-by-term matrix with `size` columns. Term 0 is padding."""

    def __init__(self, strides: np.ndarray, size: int):
        nonzero_indices = np.flatnonzero(strides)
        stride_indices = nonzero_indices // STRIDE
        terms = strides.ravel()[nonzero_indices]
        is_frequent = np.bincount(terms, minlength=size) * _DENSE_ONE_IN > len(strides)
        is_dense = is_frequent[terms]
        self._size = size
        self._frequent = np.flatnonzero(is_frequent)
        self._dense = np.zeros((len(strides), len(self._frequent)), np.float32)
        self._dense[
            stride_indices[is_dense], (np.cumsum(is_frequent) - 1)[terms[is_dense]]
        ] = 1
        self._holders = stride_indices[~is_dense]
        self._terms = terms[~is_dense]

    def times(self, term_vectors: np.ndarray) -> np.ndarray:
        sums = self._dense @ term_vectors[self._frequent]
        _scatter_add_rows(sums, self._holders, term_vectors, self._terms)
        return sums

    def transposed_times(self, stride_vectors: np.ndarray) -> np.ndarray:
        sums = np.zeros((self._size, stride_vectors.shape[1]), np.float32)
        sums[self._frequent] = self._dense.T @ stride_vectors
        order = np.argsort(self._terms)
        _scatter_add_rows(
            sums, self._terms[order], stride_vectors, self._holders[order]
        )
        return sums


def _scatter_add_rows(
    sums: np.ndarray, dst_rows: np.ndarray, matrix: np.ndarray, src_rows: np.ndarray
) -> None:
    """Apply a faster equivalent of `np.add.at(sums, dst_rows, matrix[src_rows])` for sorted `dst_rows`."""
    counts = np.bincount(dst_rows)
    offsets = lengths_to_offsets(counts)
    rows_by_count = np.argsort(-counts)[: np.count_nonzero(counts)]
    for batch_start in range(0, len(rows_by_count), _ROW_BATCH_SIZE):
        batch_rows = rows_by_count[batch_start : batch_start + _ROW_BATCH_SIZE]
        batch_offsets = offsets[batch_rows]
        steps = np.arange(counts[batch_rows[0]])
        batch_sums = sums[batch_rows]
        for step, num_active in enumerate(
            np.searchsorted(-counts[batch_rows], -steps).tolist()
        ):
            batch_sums[:num_active] += matrix[
                src_rows[batch_offsets[:num_active] + step]
            ]
        sums[batch_rows] = batch_sums


def _mask_duplicates(strides: np.ndarray) -> np.ndarray:
    strides = np.sort(strides)
    return strides * (np.diff(strides, prepend=np.int32(0)) > 0)


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    norms = np.sqrt(np.einsum("ij,ij->i", matrix, matrix))
    return matrix / np.where(norms > 0, norms, 1)[:, None]
