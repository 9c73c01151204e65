"""Weighted rendezvous hashing: each key is assigned to the shard with the lowest hash score.

A score depends only on the key and on the shard's index and weight. Adding a shard only moves
records to it, draining a shard only moves records from it, and none move between other shards.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.llm.documents import lot
from smeltery.operators.running import running_sum, with_running_aggregates


def shard_for_key(key: Column, weights: Sequence[float]) -> Column:
    """Return a key's shard. Shard `i` receives a fraction of keys proportional to `weights[i]`.

    A weight of 0 drains a shard without renumbering the rest. Keys are hashed as strings, so
    widening their type does not change assignments. Null is treated like any other key, and ties
    go to the lower shard index.
    """
    if not any(weights) or not all(0 <= weight < math.inf for weight in weights):
        raise ValueError(
            "Weights must be finite and not negative, and one must be positive."
        )
    key_str = key.cast("string")

    # Scores are exponential, so each is the minimum with probability proportional to its rate.
    def score_shard(scale: Column, shard: Column) -> Column:
        return F.struct(
            (-F.log(lot(key_str, shard)) * scale).alias("wait"), shard.alias("shard")
        )

    scales = F.lit([1 / weight if weight else math.inf for weight in weights])
    return F.array_min(F.transform(scales, score_shard))["shard"]


def assign_shards(
    df: DataFrame, weights: Sequence[float], key: str = "doc_id"
) -> DataFrame:
    """Add each row's `shard` and `slot`, its zero-based position within the shard in key order.

    Rows with equal keys, including null, share a shard and get adjacent slots in unspecified order.
    Existing `shard` and `slot` columns are replaced. Other columns pass through, and text does not
    affect the shard. Each shard is numbered in slices across multiple tasks, regardless of its
    size. Empty input produces empty output.
    """
    sharded_df = df.drop("shard", "slot").select(
        F.struct("*").alias("row"),
        F.col(key).alias("key"),
        shard_for_key(F.col(key), weights).alias("shard"),
    )
    # The secondary sort key spreads the rows of a hot key across several slices.
    order_by = ["key", F.xxhash64(F.col("row").cast("string"))]
    numbered_df = with_running_aggregates(
        sharded_df, ["shard"], order_by, {"place": running_sum(F.lit(1))}
    )
    return numbered_df.select("row.*", "shard", (F.col("place") - 1).alias("slot"))


def write_shards(
    df: DataFrame, path: str, weights: Sequence[float], key: str = "doc_id"
) -> None:
    """Write the rows as Parquet to a new directory, partitioned by shard (`shard=<n>`)."""
    sharded_df = df.withColumn("shard", shard_for_key(F.col(key), weights))
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
