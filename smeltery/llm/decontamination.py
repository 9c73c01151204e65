"""Benchmark decontamination: detect copied or paraphrased benchmark items in a corpus.

Every corpus passage is compared with the benchmark passages in a latent semantic space. Candidates
with high cosine similarity are verified by matching the surrounding words against the item.
A short leak, or one from a large benchmark, can have any similarity, so an exact word index adds
every other passage that could satisfy the rules. Recall therefore does not depend on the embeddings.
"""

import math
from bisect import bisect_left
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache, partial, reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.llm.documents import (
    DOC_KEY_SCHEMA,
    doc_key,
    sanitize_text,
    exclude_documents,
)
from smeltery.llm.latent import (
    PASSAGE_WORDS,
    STRIDE,
    LatentSpace,
    Passages,
    count_features,
    hashes_to_features,
    fit_latent_space,
    compute_idf,
)
from smeltery.llm.tasks import Columns, map_chunks
from smeltery.llm.word_index import (
    WordIndex,
    hash_ngrams,
    build_ngram_query,
    build_overlap_query,
)
from smeltery.llm.words import split_terms
from smeltery.llm.workspace import workspace
from smeltery.operators.joins import lookup_join, union_by_name
from smeltery.runtime.scratch import materialize

_QUERY_BATCH_SIZE = 1024
_EVIDENCE_COLUMNS = (
    "item_id",
    "cosine",
    "common_share",
    "answer_found",
    "start_word",
    "end_word",
)


@dataclass(frozen=True)
class RetrievalConfig:
    """Settings for candidate retrieval.

    The latent space has `rank` dimensions and is fitted on all benchmark and corpus passages.
    The benchmark is searched in blocks of about `block_bytes`, with one corpus scan per block.
    Passages below `min_cosine` are covered by the word index, so these settings do not affect recall.
    """

    rank: int = 256
    min_cosine: float = 0.4
    block_bytes: int = 4 << 20


@dataclass(frozen=True)
class LeakRules:
    """Thresholds for classifying a text span as a leak of a benchmark item.

    The span is at most `stretch` times the item's length and contains at least `min_words` of the
    item's words in order. The matched fraction of the item must reach `copy_share`, or
    `paraphrase_share` if the answer is nearby, unless `verbatim_words` consecutive words match.
    If an item has no answer, its last `closing_words` words are used instead.
    """

    copy_share: float = 0.7
    paraphrase_share: float = 0.5
    verbatim_words: int = 13
    min_words: int = 8
    closing_words: int = 4
    stretch: float = 1.5


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    retrieval: RetrievalConfig = RetrievalConfig(),
    rules: LeakRules = LeakRules(),
) -> DataFrame:
    """Return one row for each `doc` and benchmark item that it leaks.

    The benchmark has an integer `item_id`, a `text` and an optional `answer`. Matching ignores case
    and punctuation. The evidence columns are the passage's `cosine` similarity, `common_share` (the
    fraction of the item's words matched), `answer_found`, and the span [`start_word`, `end_word`).
    Items that are null or shorter than `rules.min_words` never match.
    """
    texts = docs.select(doc_key(), sanitize_text())
    answer_col = (
        sanitize_text("answer")
        if "answer" in benchmark.columns
        else F.lit("").alias("answer")
    )
    items = benchmark.select(
        F.col("item_id").cast("bigint"), sanitize_text(), answer_col
    ).distinct()
    schema = (
        f"{DOC_KEY_SCHEMA}, item_id bigint, cosine double, common_share double, answer_found boolean, "
        "start_word bigint, end_word bigint"
    )
    with workspace(docs.sparkSession, "leaks") as scratch:
        items, item_bytes = scratch.store_measured(
            items, F.sum(F.octet_length("text") + F.octet_length("answer"))
        )
        corpus_counts = count_features(texts)
        item_counts = count_features(items)
        idf = compute_idf(corpus_counts) * (item_counts > 0)
        space = _fit_benchmark_space(
            texts,
            items,
            float(item_counts[0] / max(corpus_counts[0], 1)),
            idf,
            retrieval.rank,
        )
        num_blocks = (item_bytes or 0) // retrieval.block_bytes + 1
        leak_dfs = []
        for block_id in range(num_blocks):
            block_items = items.filter(
                F.pmod(F.xxhash64(*items.columns), F.lit(num_blocks)) == block_id
            )
            index = _BenchmarkIndex(
                space, idf, block_items.toArrow(), retrieval.min_cosine, rules
            )
            broadcast_index = docs.sparkSession.sparkContext.broadcast(index)
            leak_dfs.append(
                materialize(
                    map_chunks(texts, partial(_search_chunk, broadcast_index), schema)
                )
            )
            broadcast_index.destroy()
    return union_by_name(leak_dfs)


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    retrieval: RetrievalConfig = RetrievalConfig(),
    rules: LeakRules = LeakRules(),
) -> DataFrame:
    """Return `doc_id`, `contaminated`, `item_ids` and the maximum `common_share` per input row.

    Clean, null and empty texts get empty `item_ids` and a `common_share` of 0, as do all texts if
    the benchmark is empty. Null and duplicate ids are preserved, items with identical text are all
    listed, and other columns are ignored. Texts are scanned in full and never shuffled.
    """
    leaks_by_doc = (
        find_leaks(docs, benchmark, retrieval, rules)
        .groupBy("doc")
        .agg(
            F.collect_set("item_id").alias("item_ids"),
            F.max("common_share").alias("share"),
        )
    )
    return lookup_join(docs.select(doc_key()), leaks_by_doc, ["doc"], "left").select(
        "doc.doc_id",
        F.col("share").isNotNull().alias("contaminated"),
        F.sort_array(F.coalesce("item_ids", F.array())).alias("item_ids"),
        F.coalesce("share", F.lit(0.0)).alias("common_share"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Return the rows of `docs` for which `find_leaks` reports no leaks."""
    return exclude_documents(docs, find_leaks(docs, benchmark))


def _fit_benchmark_space(
    texts: DataFrame, items: DataFrame, size_ratio: float, idf: np.ndarray, rank: int
) -> LatentSpace:
    """Fit a latent space on the benchmark vocabulary, capping total corpus weight at the benchmark's."""
    queries = items.select("text", F.lit(1.0).alias("weight"))
    corpus = texts.select("text", F.lit(min(1.0, size_ratio)).alias("weight"))
    return fit_latent_space(
        union_by_name([queries, corpus]), idf, rank, queries=queries
    )


class BenchmarkItem:
    """A benchmark item, prepared for bit-parallel comparison. Words may be any hashable values."""

    def __init__(self, words: list, answer: list, rules: LeakRules):
        self._rules, self._length = rules, len(words)
        self._answer = answer or words[-rules.closing_words :]
        self.window = math.ceil(rules.stretch * len(words))
        self.reach = self.window + len(answer)
        paraphrase_words = math.ceil(rules.paraphrase_share * len(words))
        self._fewest = max(rules.min_words, min(rules.verbatim_words, paraphrase_words))
        # Bit i of a word's mask is set if the word occurs at position i of the item.
        self._masks: dict = {}
        for pos, word in enumerate(words):
            self._masks[word] = self._masks.get(word, 0) | 1 << pos

    def resembles(self, words: list) -> bool:
        """Return whether `words` have the minimum overlap with the item required for a leak."""
        masks = list(filter(None, map(self._masks.get, words)))
        return (
            len(masks) >= self._fewest
            and self.common_subsequence(masks) >= self._fewest
        )

    def evidence(self, words: list) -> tuple[float, bool, int, int] | None:
        """Return (overlap ratio, answer found, start, end) if `words` leak the item, else None."""
        rules = self._rules
        positions = [pos for pos, word in enumerate(words) if word in self._masks]
        masks = [self._masks[words[pos]] for pos in positions]
        full_lcs = self.common_subsequence(masks)
        if full_lcs < self._fewest:
            return None
        is_verbatim = self._has_verbatim_run(positions, masks)
        if full_lcs < rules.paraphrase_share * self._length and not is_verbatim:
            return None

        window_lcs, first, last = self._best_window(positions, masks, full_lcs)
        overlap_ratio = window_lcs / self._length
        answer_found = self._has_answer(words)
        min_ratio = rules.paraphrase_share if answer_found else rules.copy_share
        if window_lcs >= rules.min_words and (
            is_verbatim or overlap_ratio >= min_ratio
        ):
            return overlap_ratio, answer_found, first, last + 1
        return None

    def common_subsequence(self, masks: Sequence[int]) -> int:
        """Return the longest common subsequence (LCS) length (Crochemore et al., 2001)."""
        full_mask = (1 << self._length) - 1
        unmatched = full_mask
        for mask in masks:
            matches = unmatched & mask
            unmatched = (unmatched + matches | unmatched - matches) & full_mask
        return self._length - unmatched.bit_count()

    def _best_window(
        self, positions: list[int], masks: list[int], full_lcs: int
    ) -> tuple[int, int, int]:
        """Return the maximum LCS length in any window, with its first and last word positions."""
        best_lcs, best_range = 0, range(0)
        for start, pos in enumerate(positions):
            stop = bisect_left(positions, pos + self.window)
            if (window_lcs := self.common_subsequence(masks[start:stop])) >= best_lcs:
                best_lcs, best_range = window_lcs, range(start, stop)
            elif best_lcs == full_lcs:
                break

        def prefix_lcs(last: int) -> int:
            return self.common_subsequence(masks[best_range.start : last + 1])

        return (
            best_lcs,
            positions[best_range.start],
            positions[best_range[bisect_left(best_range, best_lcs, key=prefix_lcs)]],
        )

    def _has_verbatim_run(self, positions: list[int], masks: list[int]) -> bool:
        run_length = self._rules.verbatim_words
        return any(
            reduce(
                and_,
                (
                    mask >> offset
                    for offset, mask in enumerate(masks[i : i + run_length])
                ),
            )
            for i, (first, last) in enumerate(
                zip(positions, positions[run_length - 1 :], strict=False)
            )
            if last - first == run_length - 1
        )

    def _has_answer(self, words: list) -> bool:
        answer_length = len(self._answer)
        return any(
            words[i : i + answer_length] == self._answer for i in range(len(words))
        )


class _BenchmarkIndex:
    """The embeddings and word indexes for one block of benchmark items."""

    def __init__(
        self,
        space: LatentSpace,
        idf: np.ndarray,
        items: pa.Table,
        min_cosine: float,
        rules: LeakRules,
    ):
        self.space = space
        self.min_cosine = min_cosine
        self.rules = rules
        self.item_ids = items["item_id"].to_pylist()
        passages = Passages.of(items["text"].combine_chunks())
        answers = split_terms(items["answer"].combine_chunks())
        self.queries = space.embed(passages)
        self.query_items = passages.owners
        self.words = np.split(passages.hashes, passages.words.offsets[1:-1])
        self.answers = np.split(answers.hashes(), answers.offsets[1:-1])

        min_ratio = min(rules.paraphrase_share, rules.copy_share)
        overlap_queries = []
        for words in self.words:
            min_overlap = max(rules.min_words, math.floor(min_ratio * len(words)), 1)
            window = math.ceil(rules.stretch * len(words))
            overlap_queries.append(
                build_overlap_query(
                    words, idf[hashes_to_features(words)], min_overlap, window
                )
            )
        self.by_words = WordIndex(overlap_queries)
        self.by_runs = WordIndex(
            [build_ngram_query(words, rules.verbatim_words) for words in self.words]
        )

    def item(self, item_idx: int) -> BenchmarkItem:
        return BenchmarkItem(
            self.words[item_idx].tolist(), self.answers[item_idx].tolist(), self.rules
        )

    def close_pairs(self, embeddings: np.ndarray) -> Iterator[tuple[float, int, int]]:
        """Yield (cosine, passage index, item index) for all pairs at or above `min_cosine`."""
        for batch_start in range(0, len(self.queries), _QUERY_BATCH_SIZE):
            cosines = (
                embeddings
                @ self.queries[batch_start : batch_start + _QUERY_BATCH_SIZE].T
            )
            matches = np.flatnonzero(cosines >= self.min_cosine)
            passage_indices, query_indices = np.divmod(matches, cosines.shape[1])
            item_indices = self.query_items[batch_start + query_indices]
            yield from zip(
                cosines.ravel()[matches].tolist(),
                passage_indices.tolist(),
                item_indices.tolist(),
                strict=True,
            )

    def indexed_pairs(
        self,
        passages: Passages,
        doc_words: list[np.ndarray],
        embeddings: np.ndarray,
        get_item: Callable[[int], BenchmarkItem],
    ) -> Iterator[tuple[float, int, int]]:
        """Yield (cosine, passage index, item index) for passages near a word index candidate."""
        candidates = set()
        for item_idx, row, start in self._indexed_strides(passages):
            item, end = get_item(item_idx), start + STRIDE
            if item.resembles(
                doc_words[row][max(start - item.window, 0) : end + item.window].tolist()
            ):
                first, stop = np.searchsorted(passages.owners, [row, row + 1])
                bounds = [start - PASSAGE_WORDS - item.reach, end + item.reach]
                low, high = first + np.searchsorted(passages.starts[first:stop], bounds)
                candidates.update(
                    (passage_idx, item_idx) for passage_idx in range(low, high)
                )
        for passage_idx, item_idx in candidates:
            first, stop = np.searchsorted(self.query_items, [item_idx, item_idx + 1])
            yield float(
                np.max(self.queries[first:stop] @ embeddings[passage_idx])
            ), passage_idx, item_idx

    def _indexed_strides(self, passages: Passages) -> Iterator[tuple[int, int, int]]:
        """Yield (item index, row, stride start) for index matches. Every leak overlaps such a stride."""
        words = passages.words
        ngram_hashes = hash_ngrams(passages.hashes, self.rules.verbatim_words)
        for index, keys in (self.by_words, passages.hashes), (
            self.by_runs,
            ngram_hashes,
        ):
            for item_indices, positions in index.matches(keys):
                rows = np.searchsorted(words.offsets, positions, "right") - 1
                starts = (positions - words.offsets[rows]) // STRIDE * STRIDE
                yield from set(
                    zip(
                        item_indices.tolist(),
                        rows.tolist(),
                        starts.tolist(),
                        strict=True,
                    )
                )


def _search_chunk(shared: Broadcast, chunk: pa.RecordBatch) -> Columns:
    index: _BenchmarkIndex = shared.value
    get_item = cache(index.item)
    passages = Passages.of(chunk["text"])
    embeddings = index.space.embed(passages)
    doc_words = np.split(passages.hashes, passages.words.offsets[1:-1])
    passage_rows = passages.owners.tolist()
    starts = passages.starts.tolist()
    candidates = [
        *index.close_pairs(embeddings),
        *index.indexed_pairs(passages, doc_words, embeddings, get_item),
    ]
    leaks = {}
    for cosine, passage_idx, item_idx in sorted(candidates, reverse=True):
        row, item = passage_rows[passage_idx], get_item(item_idx)
        if (row, item_idx) in leaks:
            continue
        context_start = max(starts[passage_idx] - item.reach, 0)
        context_end = starts[passage_idx] + PASSAGE_WORDS + item.reach
        if evidence := item.evidence(
            doc_words[row][context_start:context_end].tolist()
        ):
            overlap_ratio, answer_found, start, end = evidence
            span = context_start + start, context_start + end
            leaks[row, item_idx] = (
                index.item_ids[item_idx],
                cosine,
                overlap_ratio,
                answer_found,
                *span,
            )
    rows = pa.array([row for row, _ in leaks], pa.int64())
    columns = {
        name: [leak[i] for leak in leaks.values()]
        for i, name in enumerate(_EVIDENCE_COLUMNS)
    }
    return {"doc": chunk["doc"].take(rows), **columns}
