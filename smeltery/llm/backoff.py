"""Score documents with Stupid Backoff (Brants et al., 2007), implemented as a join on n-grams.

The model is a hash-partitioned table of n-gram counts that is never collected on a single node.
Documents are exploded into n-grams, joined with that table partition by partition, and aggregated.
A corpus has several n-grams per word, so they are shuffled in packed binary columns at about six
bytes each, and are deduplicated within each block of documents before the shuffle.
"""

import math
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.llm.arrays import list_rows, to_python_list, row_sums, runs
from smeltery.llm.documents import doc_key, count_text_bytes, sanitize_text
from smeltery.llm.linking import hash_to_bucket
from smeltery.llm.tasks import Columns, map_chunks, map_cogroups, map_groups
from smeltery.llm.words import WordSpans, split_terms
from smeltery.llm.workspace import Workspace, workspace
from smeltery.operators.joins import lookup_join, union_by_name
from smeltery.runtime.scratch import materialize

BLOCK_BYTES = 4 << 20

# Key of the empty n-gram, whose count is the total number of words in the corpus.
_EMPTY_NGRAM_KEY = np.zeros(1, np.uint64)
_ENTRIES_PER_PAGE = 1 << 13
_REPLICATION_BATCH_SIZE = 1 << 14

_COUNTS_SCHEMA = "partition bigint, keys binary, counts binary"
_SCORES_SCHEMA = "doc_id bigint, copies bigint, n_words bigint, log10_score double, matches array<bigint>"


@dataclass(frozen=True)
class NgramCounts:
    """Counts of all n-grams up to `order`, keyed by 64-bit hash.

    Each row of `pages` holds sorted `keys` from a single partition and their `counts`.
    """

    pages: DataFrame
    order: int
    partitions: int


def count_ngrams(
    docs: DataFrame, order: int = 3, min_count: int = 1, block_bytes: int = BLOCK_BYTES
) -> NgramCounts:
    """Count n-grams across all rows. Materialize the pages before scoring with them repeatedly.

    Words are lowercased and stripped of punctuation, and n-grams do not span documents.
    """
    num_partitions = _estimate_num_blocks(docs, block_bytes)

    def count_chunk(chunk: pa.RecordBatch) -> Columns:
        words = split_terms(chunk["text"])
        keys, counts = np.unique(_compute_ngram_keys(words, order), return_counts=True)
        counts[0] = len(words.starts)
        return _encode_pages(keys, counts, num_partitions)

    def merge_counts(pages: pa.Table) -> Columns:
        partial_keys, partial_counts = _decode_pages(pages)
        keys, key_indices = np.unique(partial_keys, return_inverse=True)
        counts = np.zeros(len(keys), np.int64)
        np.add.at(counts, key_indices, partial_counts)
        return _encode_pages(
            keys[counts >= min_count], counts[counts >= min_count], num_partitions
        )

    partial_pages = map_chunks(
        docs.select(sanitize_text()), count_chunk, _COUNTS_SCHEMA, block_bytes
    )
    pages = map_groups(partial_pages.groupBy("partition"), merge_counts, _COUNTS_SCHEMA)
    return NgramCounts(pages, order, num_partitions)


def score_documents(
    docs: DataFrame,
    counts: NgramCounts | None = None,
    order: int = 3,
    backoff: float = 0.4,
    passes: int = 3,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return `doc_id`, `n_words`, `log10_score`, `perplexity` and `matches` for each input row.

    A word's score is the relative frequency of the longest known n-gram ending with it, multiplied
    by `backoff` for each context word dropped. An unknown word backs off once more, to
    1 / (corpus size + 1). `matches[n]` counts the words scored by an n-gram of length n, and
    `matches[0]` counts unknown words.

    If `counts` from a reference corpus is omitted, scoring is leave-one-out: each row is scored
    against all other rows of `docs`, including its duplicates, using n-grams up to `order`.

    Text that is null or has no words scores 0 and has a null perplexity. Null IDs are passed
    through and other columns are ignored. The join is split into `passes` sequential passes, which
    divides peak shuffle storage by that factor.
    """
    held_out = counts is None
    with workspace(docs.sparkSession, "backoff") as ws:
        if held_out:
            # An n-gram that occurs once appears in no other row, so it is safe to prune.
            counts = count_ngrams(docs, order, min_count=2, block_bytes=block_bytes)
            counts = replace(counts, pages=ws.store(counts.pages))
        num_blocks = (
            counts.partitions if held_out else _estimate_num_blocks(docs, block_bytes)
        )
        texts = _deduplicate_texts(docs, ws).withColumn(
            "block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(num_blocks))
        )
        batches = [
            texts.filter(F.col("block") % passes == pass_index)
            for pass_index in range(passes)
        ]
        scores = union_by_name(
            [materialize(_score(batch, counts, backoff, held_out)) for batch in batches]
        )
    perplexity = F.pow(10, -F.try_divide("log10_score", "n_words")).alias("perplexity")
    return _replicate_rows(scores).select(
        "doc_id", "n_words", "log10_score", perplexity, "matches"
    )


def _deduplicate_texts(docs: DataFrame, ws: Workspace) -> DataFrame:
    """Deduplicate on `doc_id` and `text` to avoid skewed blocks, counting the rows in `copies`."""
    texts = docs.select(doc_key(), sanitize_text())
    copy_counts = texts.groupBy("doc").agg(F.count("*").alias("copies"))
    duplicates, num_duplicates = ws.store_counted(copy_counts.filter("copies > 1"))
    unique_texts = texts.withColumn("copies", F.lit(1).cast("bigint"))
    if num_duplicates:
        deduplicated = ws.store(lookup_join(texts, duplicates, ["doc"]).distinct())
        unique_texts = union_by_name(
            [lookup_join(unique_texts, duplicates, ["doc"], "anti"), deduplicated]
        )
    return unique_texts.select("doc.doc_id", "text", "copies")


def _replicate_rows(df: DataFrame) -> DataFrame:
    """Repeat each row `copies` times, exploding in two stages to limit array size."""
    batch_offset = F.explode(
        F.sequence(F.lit(0), F.col("copies") - 1, F.lit(_REPLICATION_BATCH_SIZE))
    )
    copy_indices = F.sequence(
        F.lit(1), F.least(F.expr("copies - done"), F.lit(_REPLICATION_BATCH_SIZE))
    )
    return df.withColumn("done", batch_offset).withColumn(
        "copy", F.explode(copy_indices)
    )


def _estimate_num_blocks(docs: DataFrame, block_bytes: int) -> int:
    return (
        count_text_bytes(docs) // block_bytes
        + docs.sparkSession.sparkContext.defaultParallelism
    )


def _score(
    texts: DataFrame, counts: NgramCounts, backoff: float, held_out: bool
) -> DataFrame:
    order = counts.order
    num_partitions = counts.partitions

    def explode_block(block: pa.Table) -> Columns:
        words = split_terms(block["text"].combine_chunks())
        keys, _ = np.unique(_compute_ngram_keys(words, order), return_counts=True)
        partition_ids = hash_to_bucket(keys, num_partitions)
        key_slices = list(runs(partition_ids))
        return {
            "block": [block["block"][0].as_py()] * len(key_slices),
            "partition": [partition_ids[key_slice.start] for key_slice in key_slices],
            "keys": [_pack_sorted(keys[key_slice]) for key_slice in key_slices],
        }

    blocks = texts.groupBy("block")
    grams = map_groups(
        blocks, explode_block, "block bigint, partition bigint, keys binary"
    )
    joined = map_cogroups(
        grams.groupBy("partition"),
        counts.pages.groupBy("partition"),
        _lookup_counts,
        "block bigint, partition bigint, counts binary",
    )
    score_block = partial(_sum_scores, order, backoff, held_out)
    return map_cogroups(blocks, joined.groupBy("block"), score_block, _SCORES_SCHEMA)


def _compute_ngram_keys(words: WordSpans, order: int) -> np.ndarray:
    """Return the empty n-gram key, followed by all n-gram keys ordered by length and position."""
    keys_by_length = enumerate(words.ngrams(order))
    return np.concatenate(
        [_EMPTY_NGRAM_KEY, *(keys[words.positions >= n] for n, keys in keys_by_length)]
    )


def _lookup_counts(grams: pa.Table, pages: pa.Table) -> Columns:
    """Look up one partition's n-grams in its count table, preserving the input key order."""
    keys, counts = _decode_pages(pages)
    sort_indices = np.argsort(keys, kind="stable")
    keys = np.append(keys[sort_indices], ~_EMPTY_NGRAM_KEY)
    counts = np.append(counts[sort_indices], 0)
    packed_counts = []
    for lookup_keys in map(_unpack_sorted, to_python_list(grams["keys"])):
        indices = np.searchsorted(keys, lookup_keys)
        packed_counts.append(
            _pack(np.where(keys[indices] == lookup_keys, counts[indices], 0))
        )
    return {
        "block": grams["block"].to_numpy(),
        "partition": grams["partition"].to_numpy(),
        "counts": packed_counts,
    }


def _sum_scores(
    order: int, backoff: float, held_out: bool, block: pa.Table, joined: pa.Table
) -> Columns:
    words = split_terms(block["text"].combine_chunks())
    key_indices = np.unique(_compute_ngram_keys(words, order), return_inverse=True)[1]
    counts = np.concatenate(
        [*map(_unpack, to_python_list(joined.sort_by("partition")["counts"]))]
    )

    held_out_word_counts = (
        words.counts[words.owners] if held_out else np.zeros_like(words.owners)
    )
    context_counts = np.maximum(counts[0] - held_out_word_counts, 0)
    frequency = 1 / (context_counts + 1)
    match_lengths = np.zeros_like(words.owners)
    offset = len(_EMPTY_NGRAM_KEY)
    for length in range(1, order + 1):
        ends = np.flatnonzero(words.positions >= length - 1)
        ngram_indices = key_indices[offset : offset + len(ends)]
        offset = offset + len(ends)
        ngram_counts = np.zeros_like(context_counts)
        ngram_counts[ends] = counts[ngram_indices]
        if held_out:
            doc_ngrams = np.unique_all(words.owners[ends] * len(counts) + ngram_indices)
            ngram_counts[ends] -= doc_ngrams.counts[doc_ngrams.inverse_indices]
        known = np.flatnonzero(ngram_counts > 0)
        frequency[known], match_lengths[known] = (
            ngram_counts[known] / np.maximum(context_counts, ngram_counts)[known],
            length,
        )
        context_counts = np.roll(ngram_counts, 1)

    backoff_steps = np.minimum(words.positions + 1, order) - match_lengths
    scores = np.log10(frequency) + backoff_steps * math.log10(backoff)
    match_counts = np.bincount(
        words.owners * (order + 1) + match_lengths, minlength=len(block) * (order + 1)
    )
    return {
        "doc_id": block["doc_id"].combine_chunks(),
        "copies": block["copies"].combine_chunks(),
        "n_words": words.counts,
        "log10_score": row_sums(scores, words.offsets),
        "matches": list_rows(match_counts, np.arange(len(block) + 1) * (order + 1)),
    }


def _encode_pages(keys: np.ndarray, counts: np.ndarray, num_partitions: int) -> Columns:
    partition_ids = hash_to_bucket(keys, num_partitions)
    pages = list(runs(partition_ids, np.arange(len(keys)) // _ENTRIES_PER_PAGE))
    return {
        "partition": [partition_ids[page.start] for page in pages],
        "keys": [_pack_sorted(keys[page]) for page in pages],
        "counts": [_pack(counts[page]) for page in pages],
    }


def _decode_pages(pages: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    keys = map(_unpack_sorted, to_python_list(pages["keys"]))
    counts = map(_unpack, to_python_list(pages["counts"]))
    return np.concatenate([_EMPTY_NGRAM_KEY[:0], *keys]), np.concatenate(
        [np.zeros(0, int), *counts]
    )


def _pack(values: np.ndarray) -> bytes:
    """Encode 64-bit values as a byte-width header and byte planes, least significant first."""
    width = max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
    return bytes([width]) + values.view(np.uint8).reshape(-1, 8).T[:width].tobytes()


def _unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(packed, np.uint8)[1:].reshape(packed[0], -1)
    values = np.zeros((planes.shape[1], 8), np.uint8)
    for byte_index, plane in enumerate(planes):
        values[:, byte_index] = plane
    return values.view(np.int64).ravel()


def _pack_sorted(keys: np.ndarray) -> bytes:
    return keys[:1].tobytes() + _pack(np.diff(keys))


def _unpack_sorted(packed: bytes) -> np.ndarray:
    first_key = np.frombuffer(packed, np.uint64, 1)
    deltas = _unpack(packed[8:]).view(np.uint64)
    return np.cumsum(np.concatenate([first_key, deltas]))
