"""Test that linking within groups is exact at any task size and splits oversized groups."""

import random
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from smeltery.llm.linking import TaskLimits, group_by_shared_keys, link_within_groups
from smeltery.llm.workspace import workspace
from smeltery.runtime.literals import create_literal_df
from tests.llm.corpus import find_connected_components


def make_neighbour_matcher(max_candidates: int, comparisons=None):
    """Match numbers that differ by at most one, asserting at most `max_candidates` per row."""

    def matcher(payloads):
        numbers = np.array(payloads.to_pylist(), int)

        def match(left, right):
            assert np.bincount(left).max(initial=0) <= max_candidates
            if comparisons:
                comparisons.add(len(left))
            return np.abs(numbers[left] - numbers[right]) <= 1

        return match

    return matcher


@pytest.mark.parametrize("sizes", [TaskLimits(), TaskLimits(block_rows=8, links=60)])
def test_linking_matches_brute_force(spark, sizes):
    rng = random.Random(1)
    values = {node: rng.randrange(300) for node in range(150)}
    groups = {node: {rng.choice([0, 0, 1]), rng.randrange(2, 40)} for node in values}
    rows = [
        (group, node, str(values[node])) for node in values for group in groups[node]
    ]
    members_df = create_literal_df(
        spark, rows + rows[:9], "group bigint, node bigint, payload string"
    )
    with workspace(spark, "test") as ws:
        actual = link_within_groups(
            members_df, make_neighbour_matcher(200), ws, sizes
        ).collect()
    expected = find_connected_components(
        list(values),
        lambda a, b: groups[a] & groups[b] and abs(values[a] - values[b]) <= 1,
    )
    linked_roots = {root for node, root in expected.items() if root != node}
    assert sorted(actual) == [
        item for item in expected.items() if item[1] in linked_roots
    ]


def test_overlapping_posting_lists_merge_into_few_groups_without_losing_pairs(spark):
    rng = random.Random(1)
    posting_lists = [*(set(rng.sample(range(100), 70)) for _ in range(100)), {100, 101}]
    rows = [
        (key, node)
        for key, nodes in enumerate([*posting_lists, {102}])
        for node in nodes
    ]
    postings_df = create_literal_df(spark, rows, "key bigint, node bigint").repartition(
        3, "node"
    )
    actual = group_by_shared_keys(
        postings_df.withColumn("key", F.xxhash64("key")),
        lambda batch: (
            batch["key"].to_numpy().view(np.uint64),
            batch["node"].to_numpy(),
        ),
        len(rows),
    ).collect()
    groups = [
        {row.member for row in members}
        for _, members in groupby(sorted(actual), lambda r: r.group)
    ]
    assert all(any(nodes <= group for group in groups) for nodes in posting_lists)
    assert {100, 101} in groups and {102} not in groups and len(actual) < len(rows) / 5


def test_oversized_group_is_split_with_linear_comparison_count(spark):
    payload = F.when(F.col("id") < 20_000, F.col("id") % 3).otherwise(F.col("id") * 5)
    members_df = spark.range(20_003).select(
        F.lit(0).alias("group"),
        F.col("id").alias("node"),
        payload.cast("string").alias("payload"),
    )
    comparisons = spark.sparkContext.accumulator(0)
    with workspace(spark, "test") as ws:
        components_df = link_within_groups(
            members_df, make_neighbour_matcher(1000, comparisons), ws
        )
        assert components_df.groupBy("component").count().collect() == [(0, 20_000)]
    assert comparisons.value < 10 * 20_000


def test_duplicate_rows_do_not_inflate_blocks(spark):
    members_df = spark.range(20_000).selectExpr(
        "0 AS group", "id % 2 AS node", "string(id % 2) AS payload"
    )
    with workspace(spark, "test") as ws:
        actual = link_within_groups(members_df, make_neighbour_matcher(1), ws).collect()
    assert sorted(actual) == [(0, 0), (1, 0)]
