"""Corpus-wide removal of exact and near-duplicate lines.

Near-duplicates are found as in Li et al., "Pass-Join" (2011). A line with an edit threshold of t is
split into t + 1 segments, and any line within t edits must contain one near its original position.
This holds for any segment boundaries. They are evenly spaced at first; when many lines share a
segment, as templated lines do, those lines are resegmented at the positions where they differ.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    lengths_to_offsets,
    offsets_to_row_indices,
    to_python_list,
)
from smeltery.llm.documents import doc_key, key_by_document, sanitize_text
from smeltery.llm.edit_distance import bounded_edit_distance
from smeltery.llm.linking import (
    PairTest,
    TaskLimits,
    group_by_shared_keys,
    link_within_groups,
)
from smeltery.llm.workspace import Workspace, workspace
from smeltery.operators.joins import lookup_join
from smeltery.runtime.scratch import materialize

_FINGERPRINT_COLUMNS = ["line_hash", "line_check"]
_HISTOGRAM_BINS = 32
_LOOKUP_FLAG = 1 << 62
_NUM_ENTROPY_QUANTILES = 12

# Parallel arrays of hashed keys and their member ids.
type Postings = tuple[np.ndarray, np.ndarray]

# Computes segment boundaries from row indices, per-row lengths and a segment count.
type Cutter = Callable[[np.ndarray, np.ndarray, int], list[np.ndarray]]


@dataclass(frozen=True)
class EditThreshold:
    """Allows one edit per `chars_per_edit` characters of the shorter line, up to `max_edits`."""

    max_edits: int = 3
    chars_per_edit: int = 16

    def __post_init__(self):
        if self.max_edits < 1 or self.chars_per_edit < 2:
            raise ValueError(
                "Allow at least one edit, and at most one per two characters."
            )

    def edits(self, lengths: np.ndarray) -> np.ndarray:
        return np.minimum(lengths // self.chars_per_edit, self.max_edits)


def find_repeated_lines(
    docs: DataFrame,
    allowance: EditThreshold = EditThreshold(),
    sizes: TaskLimits = TaskLimits(),
) -> DataFrame:
    """Return the lines to remove: `doc`, `line_no`, `kept_doc_id`, `kept_line_no` and `exact`.

    Lines are split on line feeds and numbered from 0; blank lines are ignored. Lines that are
    identical or within the edit threshold are clustered transitively. Each cluster keeps its first
    line, ordered by `doc_id` (nulls last, ties broken by text hash) and then by line number.
    `exact` indicates whether a removed line equals the kept one, based on a 128-bit fingerprint.
    """
    lines = (
        docs.select(doc_key(), F.split(sanitize_text(), "\n").alias("lines"))
        .select("doc", F.posexplode("lines").alias("line_no", "line"))
        .filter(_has_word(F.col("line")))
        .withColumn("line_hash", F.pmod(F.xxhash64("line"), F.lit(_LOOKUP_FLAG)))
        .withColumn("line_check", F.xxhash64(F.lit("check"), "line"))
    )
    with workspace(docs.sparkSession, "lines") as space:
        occurrences, line_count = space.store_counted(
            lines.select(
                *_FINGERPRINT_COLUMNS, F.struct("doc", "line_no").alias("place")
            )
        )
        distinct_lines = space.store(
            occurrences.groupBy(_FINGERPRINT_COLUMNS)
            .agg(F.min("place").alias("first"), F.count("*").alias("copies"))
            .withColumn("node", F.monotonically_increasing_id())
        )
        candidates = _find_candidate_groups(
            lines, line_count, distinct_lines, allowance, space
        )
        make_matcher = partial(_make_edit_distance_matcher, allowance)
        split_groups = partial(recut_crowds, allowance, space)
        components = link_within_groups(
            candidates, make_matcher, space, sizes, split_groups
        )
        duplicates = space.store(
            lookup_join(distinct_lines, components, ["node"], "left")
            .filter("copies > 1 OR component IS NOT NULL")
            .select(
                *_FINGERPRINT_COLUMNS,
                "first",
                F.coalesce("component", "node").alias("component"),
            )
        )
        canonical_lines = duplicates.groupBy("component").agg(
            F.min("first").alias("kept")
        )
        return materialize(
            lookup_join(
                occurrences,
                lookup_join(duplicates, canonical_lines, ["component"]),
                _FINGERPRINT_COLUMNS,
            )
            .filter("place != kept")
            .selectExpr(
                "place.*",
                "kept.doc.doc_id AS kept_doc_id",
                "kept.line_no AS kept_line_no",
                "first = kept AS exact",
            )
        )


def dedup_lines(
    docs: DataFrame,
    allowance: EditThreshold = EditThreshold(),
    sizes: TaskLimits = TaskLimits(),
) -> DataFrame:
    """Return each input row's `doc_id` and `text`, with the lines from `find_repeated_lines` removed.

    `n_lines` counts non-blank input lines, `n_removed` counts removed lines, and `removed` lists each
    with the line its cluster keeps. Blank lines and null texts are preserved. Rows with the same id
    and text are one document and are not deduplicated against each other. Other columns are ignored.
    """
    return _rewrite_texts(docs, allowance, sizes).select(
        "doc.doc_id", "text", "n_lines", "n_removed", "removed"
    )


def drop_repeated_lines(
    docs: DataFrame, allowance: EditThreshold = EditThreshold()
) -> DataFrame:
    """Return `docs` with the text from `dedup_lines`, dropping documents whose lines were all removed."""
    return (
        _rewrite_texts(docs, allowance, TaskLimits())
        .filter("n_removed = 0 OR n_removed < n_lines")
        .select(F.col("row").withField("text", F.col("text")).alias("row"))
        .select("row.*")
    )


def _has_word(line: Column) -> Column:
    return line.rlike(r"[^\x20\x09-\x0D]")


def _rewrite_texts(
    docs: DataFrame, allowance: EditThreshold, sizes: TaskLimits
) -> DataFrame:
    removal_struct = F.struct("line_no", "kept_doc_id", "kept_line_no", "exact")
    removals_by_doc = (
        find_repeated_lines(docs, allowance, sizes)
        .groupBy("doc")
        .agg(F.sort_array(F.collect_set(removal_struct)).alias("removed"))
    )
    docs_with_lines = lookup_join(
        key_by_document(docs), removals_by_doc, ["doc"], "left"
    ).withColumns(
        {
            "lines": F.split("row.text", "\n"),
            "removed": F.coalesce("removed", F.array()),
        }
    )
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "removed.line_no"
    )
    return docs_with_lines.withColumns(
        {
            "text": F.array_join(
                F.transform(retained_indices, lambda i: F.get("lines", i)), "\n"
            ),
            "n_lines": F.coalesce(F.array_size(F.filter("lines", _has_word)), F.lit(0)),
            "n_removed": F.size("removed"),
        }
    )


def _find_candidate_groups(
    lines: DataFrame,
    line_count: int,
    distinct_lines: DataFrame,
    allowance: EditThreshold,
    space: Workspace,
) -> DataFrame:
    """Group distinct lines by segment key, matching indexed segments with lookups from other lines."""
    hashed_lines = lines.select("line_hash", "line")
    matches = _find_segment_matches(
        hashed_lines, line_count, partial(_build_uniform_postings, allowance), allowance
    )
    matches = space.store(matches.toDF("group", "line_hash"))
    matched_lines = lookup_join(
        distinct_lines, matches.select("line_hash"), ["line_hash"], "semi"
    )
    payloads = lines.select("doc", "line_no", F.col("line").alias("payload")).join(
        matched_lines.select("first.*", "line_hash", "node"), ["doc", "line_no"]
    )
    return lookup_join(matches, payloads, ["line_hash"]).select(
        "group", "node", "payload"
    )


def recut_crowds(
    allowance: EditThreshold, space: Workspace, crowds: DataFrame
) -> DataFrame:
    """Split each oversized `group` by resegmenting its lines into segments of equal entropy.

    Input and output columns are `group`, `node` and `payload` (the line text). Near-duplicates
    still share a group after the split.
    """
    lines, line_count = space.store_counted(
        lookup_join(crowds, _compute_entropy_boundaries(crowds), ["group"])
    )
    matches = _find_segment_matches(
        lines, line_count, partial(_build_entropy_postings, allowance), allowance
    )
    payloads = crowds.select("node", "payload").distinct()
    return lookup_join(matches.toDF("group", "node"), payloads, ["node"])


def _compute_entropy_boundaries(crowds: DataFrame) -> DataFrame:
    """Return the character positions (`marks`) that divide each group's collision entropy evenly."""
    entropy = F.log(F.sum("count") ** 2 / F.sum(F.col("count") ** 2))
    quantiles = [i / _NUM_ENTROPY_QUANTILES for i in range(_NUM_ENTROPY_QUANTILES)]
    return (
        crowds.select(
            "group", F.posexplode(F.split("payload", "")).alias("place", "character")
        )
        .groupBy("group", "place", "character")
        .count()
        .groupBy("group", "place")
        .agg((F.ceil(1e6 * entropy) + 1).alias("weight"))
        .withColumn("edge", F.explode(F.array("place", F.col("place") + 1)))
        .groupBy("group")
        .agg(
            F.percentile("edge", quantiles, F.col("weight"))
            .cast("array<bigint>")
            .alias("marks")
        )
    )


def _find_segment_matches(
    lines: DataFrame,
    line_count: int,
    build_postings: Callable[[pa.RecordBatch], Postings],
    allowance: EditThreshold,
) -> DataFrame:
    """Return a `group` for each matched segment key, with the id of each line that emitted it."""
    max_edits = allowance.max_edits
    postings_per_line = sum(
        1
        for length_diff in range(max_edits + 1)
        for _ in _iter_segment_shifts(max_edits, length_diff)
    )
    # If even the smallest member has the lookup flag, no line is indexed under that segment.
    return (
        group_by_shared_keys(lines, build_postings, line_count * postings_per_line)
        .filter(F.col("group") < _LOOKUP_FLAG)
        .select("group", (F.col("member") % _LOOKUP_FLAG).alias("member"))
        .distinct()
    )


def _iter_segment_shifts(edits: int, length_diff: int) -> Iterator[tuple[int, int]]:
    """Yield the (segment, shift) pairs to look up for a line that is `length_diff` characters longer.

    At least one matching segment has at most one edit per preceding segment before it, and at most
    one edit per following segment after it.
    """
    for segment in range(edits + 1):
        segments_after = edits - segment
        for shift in range(
            max(-segment, length_diff - segments_after),
            min(segment, length_diff + segments_after) + 1,
        ):
            yield segment, shift


def _to_code_points(lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.fromiter(map(len, lines), np.int64, len(lines))
    return np.frombuffer("".join(lines).encode("utf-32-le"), "<u4"), lengths_to_offsets(
        lengths
    )


def _make_substring_hasher(
    code_points: np.ndarray,
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Return a function that hashes any substring in constant time using polynomial prefix sums."""
    powers = np.cumprod(np.full(len(code_points) + 1, GOLDEN_RATIO_64))
    prefix_sums = np.cumulative_sum(code_points * powers[:-1], include_initial=True)
    mod_inverse = np.uint64(pow(int(GOLDEN_RATIO_64), -len(code_points), 1 << 64))
    return (
        lambda starts, ends: (prefix_sums[ends] - prefix_sums[starts])
        * powers[len(code_points) - starts]
        * mod_inverse
    )


def _build_uniform_postings(
    allowance: EditThreshold, chunk: pa.RecordBatch
) -> Postings:
    def get_boundaries(
        rows: np.ndarray, lengths: np.ndarray, num_segments: int
    ) -> list[np.ndarray]:
        return [i * lengths // num_segments for i in range(num_segments + 1)]

    hashes, rows = np.unique(chunk["line_hash"].to_numpy(), return_index=True)
    return _build_postings(
        allowance,
        chunk["line"].take(rows),
        hashes,
        np.zeros_like(hashes),
        get_boundaries,
    )


def _build_entropy_postings(
    allowance: EditThreshold, chunk: pa.RecordBatch
) -> Postings:
    def get_boundaries(
        rows: np.ndarray, lengths: np.ndarray, num_segments: int
    ) -> list[np.ndarray]:
        # Reserve one character per segment on either side so that shifted segments stay in bounds.
        inner_boundaries = [
            np.clip(
                quantile_positions[rows, i * _NUM_ENTROPY_QUANTILES // num_segments],
                i,
                lengths - num_segments + i,
            )
            for i in range(1, num_segments)
        ]
        return [np.zeros_like(lengths), *inner_boundaries, lengths]

    quantile_positions = (
        chunk["marks"].flatten().to_numpy().reshape(-1, _NUM_ENTROPY_QUANTILES)
    )
    node_ids = chunk["node"].to_numpy()
    group_ids = chunk["group"].to_numpy()
    return _build_postings(
        allowance, chunk["payload"], node_ids, group_ids, get_boundaries
    )


def _build_postings(
    allowance: EditThreshold,
    lines: pa.Array,
    line_ids: np.ndarray,
    group_ids: np.ndarray,
    get_boundaries: Cutter,
) -> Postings:
    """Return the index keys and lookup keys for each line.

    Each key is a hash of the group id, line length, segment number and segment text. Its member is
    the line id for index keys, or the line id plus `_LOOKUP_FLAG` for lookup keys.
    """
    code_points, offsets = _to_code_points(to_python_list(lines))
    hash_substrings = _make_substring_hasher(code_points)
    lengths = np.diff(offsets)
    keys, members = [], []
    for edits in range(1, allowance.max_edits + 1):
        for length_diff in range(edits + 1):
            rows = np.flatnonzero(allowance.edits(lengths - length_diff) == edits)
            target_lengths = lengths[rows] - length_diff
            boundaries = [
                offsets[rows] + pos
                for pos in get_boundaries(rows, target_lengths, edits + 1)
            ]
            key_base = group_ids[rows] + target_lengths * (allowance.max_edits + 1)
            for segment, shift in _iter_segment_shifts(edits, length_diff):
                segment_hashes = hash_substrings(
                    boundaries[segment] + shift, boundaries[segment + 1] + shift
                )
                keys.append(
                    mix64(mix64(segment_hashes) + (key_base + segment).view(np.uint64))
                )
                members.append(
                    line_ids[rows] + (_LOOKUP_FLAG if length_diff or shift else 0)
                )
    return np.concatenate(keys), np.concatenate(members)


def _make_edit_distance_matcher(
    allowance: EditThreshold, payloads: pa.Array
) -> PairTest:
    lines = to_python_list(payloads)
    code_points, offsets = _to_code_points(lines)
    lengths = np.diff(offsets)
    bins = (
        offsets_to_row_indices(offsets) * _HISTOGRAM_BINS
        + code_points % _HISTOGRAM_BINS
    )
    histograms = np.bincount(bins, minlength=len(lines) * _HISTOGRAM_BINS).reshape(
        len(lines), -1
    )

    def match_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        edit_limits = allowance.edits(np.minimum(lengths[left], lengths[right]))
        # Lower-bound prefilter: an edit changes two character counts by one, or one count and the length.
        histogram_distances = np.abs(histograms[left] - histograms[right]).sum(axis=1)
        is_match = (
            histogram_distances + np.abs(lengths[left] - lengths[right])
            <= 2 * edit_limits
        )
        for i in np.flatnonzero(is_match):
            left_line = lines[left[i]]
            right_line = lines[right[i]]
            max_edits = int(edit_limits[i])
            is_match[i] = (
                bounded_edit_distance(left_line, right_line, max_edits) <= max_edits
            )
        return is_match

    return match_pairs
