"""Test near-duplicate detection against a brute-force comparison of all shingle sets."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from smeltery.llm.linking import TaskLimits
from smeltery.llm.near_duplicates import (
    HammingIndex,
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
    split_by_rare_shingles,
)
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


def get_shingles(text: str | None, size: int) -> set[tuple]:
    words = [word.encode().lower() for word in words_of(text)]
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    }


@pytest.mark.parametrize(
    "index", [SimilarityConfig().index, HammingIndex(50, 11, 2), HammingIndex(20, 6, 0)]
)
def test_signatures_within_hamming_radius_always_share_a_key(index):
    rng = np.random.default_rng(1)
    round_robin = sorted(
        (rank, pos) for chunk in index.chunks for rank, pos in enumerate(chunk)
    )
    worst_case = [pos for _, pos in round_robin[: index.radius]]
    for positions in [
        worst_case,
        *(rng.permutation(index.symbols)[: index.radius] for _ in range(100)),
    ]:
        left = rng.integers(256, size=index.symbols, dtype=np.uint8)
        right = left.copy()
        right[positions] += 1
        pair = pa.record_batch(
            {"node": [0, 1], "signature": [left.tobytes(), right.tobytes()]}
        )
        keys, nodes = index.postings(pair)
        assert set(keys[nodes == 0]) & set(keys[nodes == 1])
        assert index.matcher(pair["signature"])(np.array([0]), np.array([1])).all()


@pytest.mark.parametrize(
    ("similarity", "sizes"),
    [
        (SimilarityConfig(shingle_words=4), TaskLimits()),
        (SimilarityConfig(), TaskLimits(block_rows=8)),
    ],
)
def test_near_duplicates_match_brute_force(spark, similarity, sizes):
    rng = random.Random(1)
    texts = ["a b", "A\tB", "b a", "É", "é", None, "", ""]
    # Exactly at the Jaccard threshold: 8 of 10 shingles are shared.
    texts += [
        " ".join(map(str, range(similarity.shingle_words - 1 + n))) for n in (8, 10)
    ]
    for _ in range(200):
        words = generate_text(rng.choice([0, 0, 0, *range(20)]), 120).split()
        for _ in range(rng.randrange(5)):
            words[rng.randrange(120)] = f"new{rng.randrange(1000)}"
        texts.append(" ".join(words))

    sets = [get_shingles(text, similarity.shingle_words) for text in texts]
    roots = find_connected_components(
        range(len(texts)),
        lambda a, b: sets[a]
        and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]),
    )
    assert roots[9] == 8
    actual_df = find_near_duplicates(
        documents(spark, enumerate(texts)), similarity, sizes
    )
    assert_same_rows(
        actual_df, [(n, len(sets[n]), root, root == n) for n, root in roots.items()]
    )


def generate_templated_pages(count: int, own_words: int) -> list[str]:
    """Return pages sharing 100 words, near duplicates of some, and a pair exactly at the threshold."""
    pages = [
        f"{generate_text(0, 100)} {generate_text(seed, own_words)}"
        for seed in range(1, count + 1)
    ]
    duplicates = [
        f"{page} {generate_text(-1000 - n, n)}" for n, page in enumerate(pages[:40], 1)
    ]
    return (
        pages + duplicates + [" ".join(map(str, range(4 + size))) for size in (8, 10)]
    )


def find_similar_pairs(texts: list[str]) -> set[tuple[int, int]]:
    sets = [get_shingles(text, 5) for text in texts]
    pairs = combinations(range(len(texts)), 2)
    return {
        (a, b)
        for a, b in pairs
        if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
    }


def test_rare_shingles_split_templated_pages_without_losing_similar_pairs(spark):
    texts = generate_templated_pages(200, own_words=15)
    rows = [(7, node, text) for node, text in enumerate(texts)]
    group_df = create_literal_df(
        spark, rows, "group bigint, node bigint, payload string"
    ).repartition(3)
    with workspace(spark, "test") as ws:
        candidates = get_pairs_within_groups(
            split_by_rare_shingles(SimilarityConfig(), ws, group_df)
        )
    assert {(240, 241)} < find_similar_pairs(texts) <= candidates and len(
        candidates
    ) < len(texts)


@pytest.mark.parametrize("own_words", [15, 35])
def test_templated_pages_match_brute_force(spark, own_words):
    texts = generate_templated_pages(150, own_words)
    similar_pairs = find_similar_pairs(texts)
    roots = find_connected_components(
        range(len(texts)), lambda *pair: pair in similar_pairs
    )
    limits = TaskLimits(block_rows=8, stray_blocks=1)
    actual_df = find_near_duplicates(documents(spark, enumerate(texts)), sizes=limits)
    assert_same_rows(actual_df.select("doc_id", "component_id"), list(roots.items()))


def test_drop_near_duplicates_handles_edge_cases(spark):
    duplicates = [
        (9010, dict(make_edge_case_documents())[9007] + " more"),
        (None, generate_text(9006, 70)),
    ]
    docs = documents(spark, make_edge_case_documents() + duplicates)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert_same_rows(
        deduped_df, documents(spark, dict.fromkeys(make_edge_case_documents()))
    )


def test_empty_input(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []
