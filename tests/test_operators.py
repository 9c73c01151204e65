"""Tests comparing the generic operators with brute-force reference results."""

from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import batched, combinations, product
from math import ceil
from random import Random

import pytest
from pyspark.sql import functions as F

from smeltery.operators.expectations import (
    DROP,
    ExpectationEnforcer,
    Expectation,
    first_failed_drop_rule,
    measure,
)
from smeltery.operators.graphs import (
    connected_components,
    find_roots,
    compute_shortest_distances,
)
from smeltery.operators.joins import lookup_join, union_by_name
from smeltery.operators.longest_paths import compute_longest_paths
from smeltery.operators.near_matches import find_one_edit_pairs
from smeltery.operators.ranking import latest_per_key
from smeltery.operators.running import (
    as_of_join,
    compute_order_statistics,
    running_max,
    running_sum,
    with_running_aggregates,
)
from smeltery.operators.sampling import stratified_sample
from smeltery.operators.sketches import (
    build_daily_sketches,
    find_heavy_hitters,
    trailing_distinct,
)
from smeltery.runtime.literals import create_literal_df
from smeltery.runtime.session import settings
from tests.helpers import assert_same_rows, normalize_rows

SKEWED_KEYS = [None, None, "a", "b", "hot", "hot", "hot", "hot", "z"]


@pytest.fixture
def many_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "17"}):
        yield


def test_latest_per_key_ignores_row_order_and_duplicates(spark):
    rows = [("a", 1, "x"), ("a", 2, None), ("a", 2, "y"), ("a", 2, "y")]
    rows += [(None, 1, "p"), (None, 3, "q")]
    for input_rows in (rows, rows[::-1]):
        df = create_literal_df(
            spark, input_rows, "key string, time int, value string"
        ).repartition(4)
        latest_df = latest_per_key(df, ["key"], ["time", "value"])
        assert_same_rows(latest_df, [("a", 2, "y"), (None, 3, "q")])


def test_lookup_join_matches_null_keys_only_when_enabled(spark):
    facts_df = create_literal_df(spark, [("a",), ("",), (None,)], "key string")
    lookup_df = create_literal_df(spark, [("a", 1), (None, 2)], "key string, value int")
    assert_same_rows(
        lookup_join(facts_df, lookup_df, ["key"], "left"),
        [("a", 1), ("", None), (None, None)],
    )
    assert_same_rows(
        lookup_join(facts_df, lookup_df, ["key"], match_nulls=True),
        [("a", 1), (None, 2)],
    )
    assert_same_rows(
        lookup_join(facts_df, lookup_df, ["key"], "anti"), [("",), (None,)]
    )


@pytest.mark.parametrize(
    ("keys", "small"), [(["key"], False), ([], False), (["key"], True)]
)
def test_running_aggregates_accumulate_across_partitions(
    spark, many_partitions, keys, small
):
    rng = Random(1)
    rows = [
        (rng.choice(SKEWED_KEYS), n, rng.choice([None] * 9 + [-2, 1, n]))
        for n in range(400)
    ]
    expected, values_by_key = [], defaultdict(list)
    for key, position, value in reversed(rows):
        values = values_by_key[key if keys else None]
        previous_max = max(values, default=None)
        values += [] if value is None else [value]
        expected.append(
            (key, position, value, sum(values) if values else None, previous_max)
        )

    df = create_literal_df(spark, rows, "key string, place int, value int")
    aggregates = {
        "total": running_sum(F.col("value")),
        "before": running_max(F.col("value"), False),
    }
    assert_same_rows(
        with_running_aggregates(df, keys, [F.desc("place")], aggregates, small),
        expected,
    )


def test_as_of_join_matches_effective_version(spark, many_partitions):
    rng = Random(2)
    facts = [(rng.choice(SKEWED_KEYS), rng.randrange(60)) for _ in range(300)]
    version_keys = {
        (rng.choice(SKEWED_KEYS[:-1]), rng.randrange(60)) for _ in range(25)
    }
    versions = [
        (*version_key, rng.choice([None, "x", "y"]))
        for version_key in sorted(version_keys, key=repr)
    ]

    def get_name_as_of(key, time):
        candidates = [
            v for v in versions if key is not None and v[0] == key and v[1] <= time
        ]
        return (
            max(candidates, key=lambda version: version[1])[2] if candidates else None
        )

    joined_df = as_of_join(
        create_literal_df(spark, facts, "key string, time int"),
        create_literal_df(spark, versions, "key string, since int, name string"),
        ["key"],
        at="time",
        since="since",
    )
    assert_same_rows(
        joined_df, [(key, time, get_name_as_of(key, time)) for key, time in facts]
    )


def test_order_statistics_are_exact(spark, many_partitions):
    choice = Random(3).choice
    rows = [
        (choice(SKEWED_KEYS), choice([None, 7, choice(range(99))])) for _ in range(500)
    ]
    expected = []
    for key in set(SKEWED_KEYS):
        values = sorted(value for k, value in rows if k == key and value is not None)
        expected.append(
            (key, len(values), values[0], values[len(values) * 3 // 4 - 1], values[-1])
        )
    df = create_literal_df(
        spark, [*rows, ("only nulls", None)], "key string, value int"
    )
    positions = {"least": "1", "upper": "n * 3 div 4", "greatest": "n"}
    assert_same_rows(
        compute_order_statistics(df, ["key"], "value", positions), expected
    )


def test_expectations_fail_on_null_and_filter_only_on_drop_action(spark):
    df = create_literal_df(
        spark, [(1, "a"), (None, "a"), (-1, None), (2, "b")], "n int, text string"
    )
    rules = [
        Expectation("positive", "n > 0", DROP),
        Expectation("is_a", F.col("text") == "a"),
    ]
    expected = [("positive", "drop", 2, 2), ("is_a", "warn", 2, 2)]
    enforcer = ExpectationEnforcer(df, rules)
    assert_same_rows(enforcer.survivors, [(1, "a"), (2, "b")])
    assert_same_rows(enforcer.metrics(), expected)
    assert_same_rows(measure(df, rules), expected)
    assert_same_rows(measure(df, []), [])
    assert_same_rows(
        df.select(first_failed_drop_rule(rules)), [(None,), ("positive",)] * 2
    )
    with pytest.raises(ValueError, match="action"):
        Expectation("typo", "n > 0", "dorp")


def test_connected_components_of_chain_star_and_random_graphs(spark):
    rng = Random(4)
    chain = rng.sample(range(200), 200)
    edges = [*zip(chain, chain[1:]), *((299, n) for n in range(200, 300))]
    edges += [(rng.randrange(300, 500), rng.randrange(300, 500)) for _ in range(120)]
    components = {node: {node} for edge in edges for node in edge}
    for source, target in edges:
        merged = components[source] | components[target]
        components.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]
    assert_same_rows(
        connected_components(create_literal_df(spark, edges, "a int, b int")), expected
    )


def test_find_roots_handles_deep_trees_and_cycles(spark):
    chain = [(0, None), *((n, n - 1) for n in range(1, 130))]
    rootless = [(200, 200), (201, 202), (202, 203), (203, 201), (204, 203)]
    expected = [(n, 0, n) for n in range(130)] + [(300, 300, 0)]
    expected += [(n, None, None) for n, _ in rootless]
    parents_df = create_literal_df(
        spark, [*chain, *rootless, (300, None)], "node int, parent int"
    )
    assert_same_rows(find_roots(parents_df), expected)


def test_shortest_distances_with_shortcuts_and_cycles(spark):
    rng = Random(5)
    edges = [("ring", n, (n + 1) % 17) for n in range(17)]
    edges += [("random", rng.randrange(20), rng.randrange(20)) for _ in range(35)]
    expected = []
    for graph, source in {edge[:2] for edge in edges}:
        visited, frontier, distance = {source}, {source}, 0
        while frontier:
            frontier = {
                b for g, a, b in edges if g == graph and a in frontier
            } - visited
            visited, distance = visited | frontier, distance + 1
            expected += [(graph, source, target, distance) for target in frontier]
    edges_df = create_literal_df(spark, edges, "graph string, source int, target int")
    assert_same_rows(compute_shortest_distances(edges_df, ["graph"]), expected)


def test_longest_paths_of_small_graphs(spark):
    graphs = {
        "diamond": [
            ("a", 1, None),
            ("b", 9, ["a", "a"]),
            ("c", 2, ["a"]),
            ("d", 3, ["b", "c", None]),
        ],
        "apart": [("a", 4, []), ("b", 0, ["unknown"]), ("c", 5, None)],
        "loop": [("a", 1, ["a"])],
        "cycle": [("a", 1, []), ("b", 1, ["a", "c"]), ("c", 1, ["b"]), ("d", 9, ["a"])],
    }
    rows = [(name, *node) for name, nodes in graphs.items() for node in nodes]
    schema = "graph string, node string, weight long, upstream array<string>"
    nodes_df = create_literal_df(spark, rows, schema)
    assert_same_rows(
        compute_longest_paths(nodes_df, ["graph"]),
        [
            ("diamond", 4, 15, 13),
            ("apart", 3, 9, 5),
            ("loop", 1, 1, None),
            ("cycle", 4, 12, None),
        ],
    )


def test_longest_paths_scale_to_deep_graphs(spark):
    # The second graph is a chain of diamonds: every third node joins two branches from node id - 3.
    diamond_upstream = "if(id % 3 = 0, array(id - 1, id - 2), array(id - id % 3))"
    nodes_df = spark.range(30_000).selectExpr(
        "'chain' graph", "id node", "1L weight", "array(id - 1) upstream"
    )
    nodes_df = nodes_df.union(
        spark.range(3_001).selectExpr("'diamonds'", "id", "id % 3", diamond_upstream)
    )
    assert_same_rows(
        compute_longest_paths(nodes_df, ["graph"]),
        [("chain", 30_000, 30_000, 30_000), ("diamonds", 3_001, 3_000, 2_000)],
    )


def test_one_edit_pairs_of_very_long_strings(spark):
    random_text = "".join(Random(1).choices("abcdefgh", k=80_000))
    pairs = [(random_text, random_text + "z"), ("x" * 80_000, "x" * 80_001)]
    df = create_literal_df(
        spark, [(text,) for pair in pairs for text in pair], "text string"
    )
    assert_same_rows(find_one_edit_pairs(df), pairs)


def test_one_edit_pairs_are_complete(spark):
    texts = [
        "".join(letters)
        for size in range(5)
        for letters in product("aé😀", repeat=size)
    ]
    texts += ["x" * 3000 + "y", "x" * 3000 + "z", "y" + "x" * 3000]

    def has_edit_distance_one(left, right):
        short, long = sorted((left, right), key=len)
        if len(short) == len(long):
            return sum(a != b for a, b in zip(short, long)) == 1
        deletions = (long[:i] + long[i + 1 :] for i in range(len(long)))
        return len(long) - len(short) == 1 and short in deletions

    expected = [
        pair for pair in combinations(sorted(texts), 2) if has_edit_distance_one(*pair)
    ]
    df = create_literal_df(spark, [(text,) for text in [*texts, None]], "text string")
    assert_same_rows(find_one_edit_pairs(df), expected)


def test_stratified_sample_is_exactly_sized_uniform_and_deterministic(spark):
    sizes = {"one": 1, "ten": 10, "eleven": 11, None: 25, "hot": 5000}
    rows = [(stratum, n) for stratum, size in sizes.items() for n in range(size)]

    def draw_sample(input_rows, seed, bits):
        df = create_literal_df(spark, input_rows, "name string, n int").repartition(3)
        return normalize_rows(
            stratified_sample(df, ["name"], ["name", "n"], 10, seed, bits)
        )

    sample = draw_sample(rows, seed=1, bits=4)
    assert Counter((name, size) for name, _, size in set(sample)) == {
        (name, size): ceil(size / 10) for name, size in sizes.items()
    }
    assert 200 < sum(n < 2500 for name, n, _ in sample if name == "hot") < 300
    assert draw_sample(rows[::-1], seed=1, bits=16) == sample
    assert draw_sample(rows, seed=2, bits=4) != sample


@pytest.mark.parametrize("heavy_first", [True, False])
def test_heavy_hitters_are_found_in_any_row_order(spark, heavy_first):
    values = (
        ["hot"] * 700
        + ["just over"] * 21
        + ["just under"] * 20
        + list(map(str, range(1259)))
    )
    rows = [(value,) for value in [*(values if heavy_first else values[::-1]), None]]
    chunk_dfs = (
        create_literal_df(spark, chunk, "value string") for chunk in batched(rows, 355)
    )
    result_df = find_heavy_hitters(union_by_name(chunk_dfs), "value", share=0.01)
    assert_same_rows(result_df, [("hot", 700, 2000), ("just over", 21, 2000)])


def test_trailing_distinct_estimates_are_within_tolerance(spark):
    start_date = date(2025, 1, 1)
    values = {
        0: ["", "a", "a"],
        29: list(map(str, range(20_000))),
        30: ["b", "7"],
        70: ["a"],
    }
    rows = [
        (start_date + timedelta(day), value)
        for day, day_values in values.items()
        for value in day_values
    ]
    sketches_df = build_daily_sketches(
        create_literal_df(spark, rows, "day date, value string"), "day", "value"
    )
    estimates = sorted(trailing_distinct(sketches_df, "day", 30).collect())
    assert [row.row_count for row in estimates] == [3, 20_000, 2, 1]
    assert [row.day_distinct for row in estimates] == pytest.approx(
        [2, 20_000, 2, 1], rel=0.03
    )
    trailing_counts = [row.trailing_distinct for row in estimates]
    assert trailing_counts == pytest.approx([2, 20_002, 20_001, 1], rel=0.03)
