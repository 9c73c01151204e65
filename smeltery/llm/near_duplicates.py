"""Near-duplicate detection using a multi-index Hamming join of b-bit MinHash signatures.

A signature stores an 8-bit symbol per MinHash, and the distance between two signatures is the
number of differing symbols. Following Norouzi et al., "Fast Search in Hamming Space with
Multi-Index Hashing" (2012), signatures are split into enough chunks that any two within the radius
must have a chunk with only a few mismatches. Indexing each chunk with every combination of mismatch
positions masked out finds all such pairs. Candidates are then verified on their full shingle sets.

Pages that share a template have similar signatures without being near duplicates. Very large
candidate groups are split by their rarest shingles before verification, with no loss of recall.
"""

import math
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import accumulate, combinations, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smeltery.llm.arrays import (
    GOLDEN_RATIO_64,
    binary_rows,
    flatten,
    mix64,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    row_sums,
    mark_run_starts,
    runs,
)
from smeltery.llm.documents import (
    DOC_KEY_SCHEMA,
    doc_key,
    key_by_document,
    sanitize_text,
)
from smeltery.llm.linking import (
    PairTest,
    TaskLimits,
    group_by_shared_keys,
    link_within_groups,
)
from smeltery.llm.tasks import Columns, map_chunks
from smeltery.llm.words import split_words
from smeltery.llm.workspace import Workspace, workspace
from smeltery.operators.joins import lookup_join
from smeltery.runtime.scratch import materialize


@dataclass(frozen=True)
class HammingIndex:
    """Index for finding all pairs of `symbols`-byte signatures within Hamming distance `radius`."""

    symbols: int
    radius: int
    chunk_errors: int = 1

    @cached_property
    def chunks(self) -> list[np.ndarray]:
        """Positions per chunk. A pair within the radius has at most `chunk_errors` in some chunk."""
        return np.array_split(
            np.arange(self.symbols), self.radius // (self.chunk_errors + 1) + 1
        )

    @cached_property
    def variants(self) -> list[tuple[int, tuple[int, ...]]]:
        """All combinations of a chunk index and the positions to mask within that chunk."""
        return [
            (chunk_index, masked)
            for chunk_index, chunk in enumerate(self.chunks)
            for masked in combinations(
                chunk.tolist(), min(self.chunk_errors, len(chunk))
            )
        ]

    def postings(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return one key per variant for each row of `node` and `signature`."""
        position_salts = np.arange(1, self.symbols + 1, dtype=np.uint64)[:, None] << 8
        symbol_hashes = mix64(
            self._matrix(batch["signature"]).T.astype(np.uint64, order="C")
            + position_salts
        )
        chunk_hashes = [symbol_hashes[chunk].sum(axis=0) for chunk in self.chunks]
        keys = [
            chunk_hashes[i] - symbol_hashes[list(masked)].sum(axis=0)
            for i, masked in self.variants
        ]
        return np.concatenate(keys), np.tile(batch["node"].to_numpy(), len(keys))

    def matcher(self, signatures: pa.Array) -> PairTest:
        matrix = self._matrix(signatures)
        return (
            lambda left, right: (matrix[left] != matrix[right]).sum(axis=1)
            <= self.radius
        )

    def _matrix(self, signatures: pa.Array) -> np.ndarray:
        return flatten(signatures)[0].reshape(-1, self.symbols)


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents are linked if their word shingle sets have at least `percent` Jaccard similarity.

    `miss_rate` bounds the probability that a pair exactly at the threshold is missed because its
    signatures are too far apart. It falls steeply for more similar pairs and is 0 for equal sets.
    """

    shingle_words: int = 5
    percent: int = 80
    symbols: int = 192
    chunk_errors: int = 1
    miss_rate: float = 1e-5

    @cached_property
    def index(self) -> HammingIndex:
        mismatch_prob = (1 - self.percent / 100) * (1 - 2**-8)
        distance_probs = (
            math.comb(self.symbols, k)
            * mismatch_prob**k
            * (1 - mismatch_prob) ** (self.symbols - k)
            for k in range(self.symbols)
        )
        radius = sum(cdf < 1 - self.miss_rate for cdf in accumulate(distance_probs))
        return HammingIndex(self.symbols, radius, self.chunk_errors)


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    sizes: TaskLimits = TaskLimits(),
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each input row.

    Text is split on ASCII whitespace, with A to Z lowercased. A text shorter than the shingle size
    yields a single shingle of all its words. A text that is null or has no words has no shingles
    and is never linked. Shingles are compared by 64-bit hash. `component_id` is the minimum id in a
    document's connected component, and the document with that id is `kept`.

    Null ids sort last, so they are kept only if a component has no other id. Ties on the minimum id
    are broken by text hash. Rows with the same id and text get the same result, and other columns
    are ignored.
    """
    return _compute_dedup_decisions(docs, similarity, sizes).select(
        "doc.doc_id", "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that `find_near_duplicates` keeps, deduplicated by id and text."""
    kept_keys = (
        _compute_dedup_decisions(docs, similarity, TaskLimits())
        .filter("kept")
        .select("doc")
    )
    row_number = F.row_number().over(Window.partitionBy("doc").orderBy("doc"))
    kept_docs = key_by_document(docs).join(kept_keys, "doc", "semi")
    return kept_docs.withColumn("copy", row_number).filter("copy = 1").select("row.*")


def find_hamming_components(
    signatures: DataFrame,
    index: HammingIndex,
    space: Workspace,
    sizes: TaskLimits = TaskLimits(),
) -> DataFrame:
    """Connect all stored rows of `node` and `signature` that lie within the radius of each other.

    A very large group that shares a chunk also becomes one component, to avoid quadratic work.
    """
    num_postings = signatures.count() * len(index.variants)
    groups = group_by_shared_keys(signatures, index.postings, num_postings).toDF(
        "group", "node"
    )
    members = lookup_join(
        groups, signatures.withColumnRenamed("signature", "payload"), ["node"]
    )
    return link_within_groups(members, index.matcher, space, sizes, screening=True)


def split_by_rare_shingles(
    similarity: SimilarityConfig, space: Workspace, crowds: DataFrame
) -> DataFrame:
    """Split each `group` of texts using the prefix filter of Xiao et al., "PPJoin" (2008).

    Input and output rows have `group`, `node` and the text as `payload`. With shingles ordered by
    their frequency in the group, two similar sets must share a shingle in a short prefix of the
    smaller set and a longer prefix of the other.
    """

    def explode_shingles(chunk: pa.RecordBatch) -> Columns:
        shingles, offsets = _build_shingle_sets(
            chunk["payload"], similarity.shingle_words
        )
        groups = chunk["group"].to_numpy()
        row_indices = offsets_to_row_indices(offsets)
        return {
            "group": groups[row_indices],
            "node": chunk["node"].to_numpy()[row_indices],
            "size": np.diff(offsets)[row_indices],
            "key": (shingles + mix64(groups.astype(np.uint64))[row_indices]).view(
                np.int64
            ),
        }

    def in_prefix(numerator: int, denominator: int) -> Column:
        """Check if a shingle is in the prefix for a minimum overlap of `numerator / denominator`."""
        return denominator * (F.col("size") - F.col("rank") + 1) >= numerator * F.col(
            "size"
        )

    percent = similarity.percent
    schema = "group bigint, node bigint, size bigint, key bigint"
    exploded = space.store(map_chunks(crowds, explode_shingles, schema))
    frequency_window = Window.partitionBy("group", "node").orderBy("count", "key")
    prefixes = space.store(
        lookup_join(exploded, exploded.groupBy("key").count(), ["key"])
        .withColumn("rank", F.row_number().over(frequency_window))
        .filter(in_prefix(percent, 100) & (F.col("count") > 1))
        .select("key", "node", in_prefix(2 * percent, 100 + percent).alias("short"))
    )
    group_ids = (
        prefixes.groupBy("key")
        .agg(
            F.min("node").alias("group"),
            (F.bool_or("short") & (F.count("*") > 1)).alias("met"),
        )
        .filter("met")
    )
    members = (
        lookup_join(prefixes, group_ids, ["key"]).select("group", "node").distinct()
    )
    return lookup_join(members, crowds.select("node", "payload").distinct(), ["node"])


def _compute_dedup_decisions(
    docs: DataFrame, similarity: SimilarityConfig, sizes: TaskLimits
) -> DataFrame:
    texts = docs.select(doc_key(), sanitize_text())
    schema = (
        f"{DOC_KEY_SCHEMA}, n_shingles bigint, fingerprint binary, signature binary"
    )
    with workspace(docs.sparkSession, "near-duplicates") as space:
        sketches = space.store(
            map_chunks(texts, partial(_compute_sketches, similarity), schema)
        )
        # Collapse all documents with identical shingle sets into a single node.
        distinct_sets = space.store(
            sketches.filter("n_shingles > 0")
            .groupBy("fingerprint")
            .agg(F.min("doc").alias("doc"), F.first("signature").alias("signature"))
            .withColumn("node", F.monotonically_increasing_id())
        )
        hamming_components = find_hamming_components(
            distinct_sets.select("node", "signature"), similarity.index, space, sizes
        )
        candidates = texts.join(
            distinct_sets.select("node", "doc").join(hamming_components, "node"), "doc"
        ).selectExpr("component AS group", "node", "text AS payload")
        matcher = partial(_make_jaccard_matcher, similarity)
        regroup = partial(split_by_rare_shingles, similarity, space)
        components = link_within_groups(candidates, matcher, space, sizes, regroup)

        members = space.store(
            lookup_join(distinct_sets, components, ["node"], "left").selectExpr(
                "fingerprint", "doc", "coalesce(component, node) AS component"
            )
        )
        canonical_docs = members.groupBy("component").agg(F.min("doc").alias("leader"))
        canonical_lookup = lookup_join(
            members.drop("doc"), canonical_docs, ["component"]
        )
        canonical_doc = F.coalesce("leader", "doc")
        return materialize(
            lookup_join(sketches, canonical_lookup, ["fingerprint"], "left").select(
                "doc",
                "n_shingles",
                canonical_doc["doc_id"].alias("component_id"),
                (canonical_doc == F.col("doc")).alias("kept"),
            )
        )


def _build_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order, as values and offsets."""
    words = split_words(texts, lower=True)
    *_, ngrams = words.ngrams(shingle_words)
    is_complete = (
        words.positions >= np.minimum(words.counts, shingle_words)[words.owners] - 1
    )
    shingles = ngrams[is_complete]
    offsets = lengths_to_offsets(row_sums(is_complete, words.offsets))
    for start, stop in pairwise(offsets):
        shingles[start:stop].sort()
    is_first = mark_run_starts(shingles, offsets_to_row_indices(offsets))
    return shingles[is_first], lengths_to_offsets(row_sums(is_first, offsets))


def _compute_sketches(similarity: SimilarityConfig, chunk: pa.RecordBatch) -> Columns:
    shingles, offsets = _build_shingle_sets(chunk["text"], similarity.shingle_words)
    nonempty_rows = np.flatnonzero(np.diff(offsets))
    # Multiplying by an odd number permutes the 32-bit integers.
    multipliers = (
        mix64(np.arange(1, similarity.symbols + 1, dtype=np.uint64)).astype(np.uint32)
        | 1
    )
    values = shingles.astype(np.uint32)
    starts = offsets[nonempty_rows]
    minhashes = np.stack(
        [
            np.minimum.reduceat(values * multiplier, starts)
            for multiplier in multipliers
        ],
        axis=1,
    )
    signatures = np.zeros((len(chunk), similarity.symbols), np.uint8)
    signatures[nonempty_rows] = minhashes * GOLDEN_RATIO_64 >> 56
    return {
        "doc": chunk["doc"],
        "n_shingles": np.diff(offsets),
        "fingerprint": [
            xxhash.xxh3_128_digest(shingles[a:b]) for a, b in pairwise(offsets)
        ],
        "signature": binary_rows(
            signatures.ravel(), np.arange(len(offsets)) * similarity.symbols
        ),
    }


def _make_jaccard_matcher(similarity: SimilarityConfig, texts: pa.Array) -> PairTest:
    shingles, offsets = _build_shingle_sets(texts, similarity.shingle_words)
    distinct_shingles, shingle_ids = np.unique(shingles, return_inverse=True)
    sizes = np.diff(offsets)
    in_pivot = np.zeros(len(distinct_shingles), bool)

    def match_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        intersection_sizes = np.zeros(len(left), np.int64)
        for run in runs(left):
            pivot, candidates = left[run.start], right[run]
            pivot_shingles = shingle_ids[offsets[pivot] : offsets[pivot + 1]]
            in_pivot[pivot_shingles] = True
            is_shared = in_pivot[
                shingle_ids[concat_ranges(offsets[candidates], sizes[candidates])]
            ]
            intersection_sizes[run] = row_sums(
                is_shared, lengths_to_offsets(sizes[candidates])
            )
            in_pivot[pivot_shingles] = False
        return 100 * intersection_sizes >= similarity.percent * (
            sizes[left] + sizes[right] - intersection_sizes
        )

    return match_pairs
