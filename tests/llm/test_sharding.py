"""Test that rendezvous hashing respects shard weights and minimises record reassignment."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from smeltery.llm.sharding import assign_shards, shard_for_key, write_shards
from tests.helpers import assert_same_rows
from tests.llm.corpus import documents, make_edge_case_documents


def get_shard_assignments(spark, *layouts) -> list[tuple]:
    return (
        spark.range(20_000)
        .select(*(shard_for_key(F.col("id"), w) for w in layouts))
        .collect()
    )


def test_shard_sizes_are_proportional_to_weights(spark):
    sizes = Counter(shard for (shard,) in get_shard_assignments(spark, [1, 2, 0, 5]))
    assert [sizes[n] / 20_000 for n in range(4)] == pytest.approx(
        [1 / 8, 2 / 8, 0, 5 / 8], rel=0.05
    )


def test_records_move_only_to_or_from_changed_shard(spark):
    rows = get_shard_assignments(spark, [1, 2, 1], [1, 2, 1, 1], [1, 0, 1], [3, 2, 1])
    assert {scaled_out for old, scaled_out, _, _ in rows if scaled_out != old} == {3}
    assert {old for old, _, drained, _ in rows if drained != old} == {1}
    assert {reweighted for old, _, _, reweighted in rows if reweighted != old} == {0}
    assert sum(scaled_out == 3 for _, scaled_out, _, _ in rows) == pytest.approx(
        4000, rel=0.05
    )


def test_shard_is_independent_of_key_type(spark):
    shards = [
        shard_for_key(F.col("id").cast(dtype), [1] * 7)
        for dtype in ("int", "bigint", "string")
    ]
    assert all(len(set(row)) == 1 for row in spark.range(100).select(*shards).collect())


def test_slots_are_contiguous_and_columns_are_preserved(spark, tmp_path):
    rows = (
        [(n, "same") for n in range(200)]
        + [(None, f"t{n}") for n in range(100)]
        + make_edge_case_documents()
    )
    docs = documents(spark, rows)
    sharded_df = assign_shards(
        docs.withColumns({"shard": F.lit("old"), "slot": F.lit("old")}), [1] * 4
    )
    assert sharded_df.columns == [*docs.columns, "shard", "slot"]
    assert_same_rows(sharded_df.drop("shard", "slot"), docs)

    actual = sharded_df.orderBy("shard", "doc_id", "slot").collect()
    sizes = Counter(row.shard for row in actual)
    assert [row.slot for row in actual] == [
        slot for n in range(4) for slot in range(sizes[n])
    ]
    assert len({(row.doc_id, row.shard) for row in actual}) == len(
        {row.doc_id for row in actual}
    )

    write_shards(docs, str(tmp_path / "shards"), [1] * 4)
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "shards")), sharded_df.drop("slot")
    )


def test_empty_input(spark):
    assert assign_shards(documents(spark, []), [1, 1]).collect() == []


@pytest.mark.parametrize("weights", [[], [0, 0], [1, -1], [1, float("nan")]])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError):
        shard_for_key(F.col("id"), weights)
