"""Test line deduplication against a brute-force comparison of all line pairs."""

import random
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from smeltery.llm.edit_distance import bounded_edit_distance
from smeltery.llm.lines import (
    EditThreshold,
    dedup_lines,
    drop_repeated_lines,
    recut_crowds,
)
from smeltery.llm.linking import TaskLimits
from smeltery.llm.workspace import workspace
from smeltery.runtime.literals import create_literal_df
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    find_connected_components,
    documents,
    make_edge_case_documents,
    get_pairs_within_groups,
    generate_text,
    words_of,
)


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, char_a in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(right):
            row.append(
                min(row[-1] + 1, prev_row[j + 1] + 1, prev_row[j] + (char_a != char_b))
            )
    return row[-1]


def add_typos(line: str, num_edits: int, rng: random.Random) -> str:
    for _ in range(num_edits):
        pos = rng.randrange(len(line) + 1)
        line = (
            line[:pos]
            + rng.choice(["", "a", "é", "😀"])
            + line[pos + rng.randrange(2) :]
        )
    return line


@given(st.text("ab😀", max_size=14), st.text("ab😀", max_size=14), st.integers(0, 6))
@settings(deadline=None, database=None, max_examples=1000)
def test_bounded_edit_distance_matches_full_dp_table(left, right, limit):
    assert bounded_edit_distance(left, right, limit) == min(
        edit_distance(left, right), limit + 1
    )


@pytest.mark.parametrize(
    ("allowance", "sizes"),
    [(EditThreshold(), TaskLimits()), (EditThreshold(2, 4), TaskLimits(block_rows=4))],
)
def test_dedup_lines_matches_brute_force(spark, allowance, sizes):
    rng = random.Random(1)
    originals = [generate_text(seed, seed) for seed in range(1, 14)] + ["ab" * 25, " "]
    lines = {
        (doc_id, i): add_typos(rng.choice(originals), rng.randrange(5), rng)
        for doc_id in range(50)
        for i in range(5)
    }

    def is_similar(left: str, right: str) -> bool:
        limit = min(
            allowance.max_edits, min(len(left), len(right)) // allowance.chars_per_edit
        )
        return (
            abs(len(left) - len(right)) <= limit and edit_distance(left, right) <= limit
        )

    canonical = find_connected_components(
        list(dict.fromkeys(filter(words_of, lines.values()))), is_similar
    )
    first_position = {line: pos for pos, line in reversed(lines.items())}
    removed = {
        pos: (pos[1], *first_position[canonical[line]], canonical[line] == line)
        for pos, line in lines.items()
        if line in canonical and first_position[canonical[line]] != pos
    }
    assert {is_exact for *_, is_exact in removed.values()} == {True, False}

    rows = [
        (doc_id, "\n".join(lines[doc_id, i] for i in range(5))) for doc_id in range(50)
    ]
    result = dedup_lines(documents(spark, rows), allowance, sizes).collect()
    assert len(result) == 50
    for row in result:
        positions = [(row.doc_id, i) for i in range(5)]
        assert row.removed == [removed[pos] for pos in positions if pos in removed]
        assert row.text == "\n".join(
            lines[pos] for pos in positions if pos not in removed
        )
        assert row.n_lines == sum(lines[pos] in canonical for pos in positions)


def generate_templated_lines(count: int) -> list[str]:
    """Return distinct lines that differ only in a random order reference, plus copies with typos."""
    rng = random.Random(1)
    lines = [
        f"Thank you for your order, whose reference is {rng.randbytes(8).hex()}. Call again."
        for _ in range(count)
    ]
    copies = [add_typos(line, rng.randint(1, 4), rng) for line in lines[::3]]
    return list(dict.fromkeys(lines + copies))


def within(threshold: EditThreshold, left: str, right: str) -> bool:
    limit = int(threshold.edits(min(len(left), len(right))))
    return bounded_edit_distance(left, right, limit) <= limit


def get_similar_and_reblocked_pairs(
    spark, threshold: EditThreshold, lines: list[str]
) -> tuple[set, set]:
    """Return the line pairs within the edit threshold and the candidate pairs after reblocking."""
    rows = [(7, node, line) for node, line in enumerate(lines)]
    group_df = create_literal_df(
        spark, rows, "group bigint, node bigint, payload string"
    ).repartition(3)
    with workspace(spark, "test") as ws:
        candidates = get_pairs_within_groups(recut_crowds(threshold, ws, group_df))
    pairs = combinations(range(len(lines)), 2)
    return {
        (a, b) for a, b in pairs if within(threshold, lines[a], lines[b])
    }, candidates


def test_reblocking_templated_lines_prunes_candidates_and_keeps_similar_pairs(spark):
    similar, candidates = get_similar_and_reblocked_pairs(
        spark, EditThreshold(), generate_templated_lines(300)
    )
    assert similar and similar <= candidates and len(candidates) < 1000


@pytest.mark.parametrize("allowance", [EditThreshold(3, 2), EditThreshold(13, 2)])
def test_reblocking_keeps_similar_pairs_when_split_points_coincide(spark, allowance):
    rng = random.Random(1)
    lines = ["x" * 27 + chr(0x4E00 + i) for i in range(100)]
    lines += [add_typos("x" * rng.randrange(2, 30), 2, rng) or "x" for _ in range(10)]
    similar, candidates = get_similar_and_reblocked_pairs(
        spark, allowance, list(dict.fromkeys(lines))
    )
    assert similar and similar <= candidates


def test_templated_lines_match_brute_force(spark):
    lines = generate_templated_lines(150)
    limits = TaskLimits(block_rows=8)
    canonical = find_connected_components(
        lines, lambda left, right: within(EditThreshold(), left, right)
    )
    result = dedup_lines(documents(spark, enumerate(lines)), sizes=limits)
    mapping_df = result.selectExpr(
        "doc_id", "coalesce(get(removed, 0).kept_doc_id, doc_id) AS kept"
    )
    assert_same_rows(
        mapping_df, [(n, lines.index(canonical[line])) for n, line in enumerate(lines)]
    )


def test_drop_repeated_lines_handles_edge_cases(spark):
    long_duplicate = (9010, "y" + "x" * 199_998 + "y")
    partial_duplicate = (9011, f"{generate_text(9005, 70)}\n\nnew")
    docs = documents(
        spark,
        [*make_edge_case_documents(), long_duplicate, partial_duplicate, (None, "new")],
    )
    deduped_df = drop_repeated_lines(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert_same_rows(
        deduped_df, documents(spark, [*make_edge_case_documents(), (9011, "\nnew")])
    )


def test_deduplicates_document_with_many_lines(spark):
    lines = [str(i % 50_000) for i in range(150_000)]
    (row,) = drop_repeated_lines(documents(spark, [(1, "\n".join(lines))])).collect()
    assert row.text == "\n".join(lines[:50_000])


def test_empty_input(spark):
    assert dedup_lines(documents(spark, [])).collect() == []
