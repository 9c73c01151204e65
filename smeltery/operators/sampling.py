"""Deterministic stratified sampling with an exact sample size per group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from smeltery.operators.joins import lookup_join


def stratified_sample(
    df: DataFrame,
    group_keys: Sequence[str],
    id_columns: Sequence[str],
    one_in: int,
    seed: int,
    bucket_bits: int = 16,
) -> DataFrame:
    """Sample `ceil(n / one_in)` rows from each group of `n` rows, and add `n` as `group_rows`.

    Selects the rows with the lowest hash of the seed and `id_columns`, which must be a unique key.
    To avoid sorting a whole group, its hashes are counted in `2 ** bucket_bits` buckets. Only the
    buckets that contain sampled rows are then ranked, each independently.
    """
    row_hash = F.xxhash64(F.lit(seed), *id_columns)
    hashed_df = df.withColumns(
        {"_lot": row_hash, "_bucket": F.shiftright(row_hash, 64 - bucket_bits)}
    )
    bucket_keys = [*group_keys, "_bucket"]
    group_window = Window.partitionBy(*group_keys)
    bucket_quotas = (
        hashed_df.groupBy(bucket_keys)
        .agg(F.count("*").alias("_rows"))
        .withColumn("group_rows", F.sum("_rows").over(group_window))
        .withColumn(
            "_ahead",
            F.sum("_rows").over(group_window.orderBy("_bucket")) - F.col("_rows"),
        )
        .withColumn(
            "_places", F.expr(f"(group_rows + {one_in - 1}) div {one_in} - _ahead")
        )
        .filter("_places > 0")
        .select(*bucket_keys, "group_rows", "_places")
    )
    rank_in_bucket = F.row_number().over(
        Window.partitionBy(bucket_keys).orderBy("_lot", *id_columns)
    )
    return (
        lookup_join(hashed_df, bucket_quotas, bucket_keys, match_nulls=True)
        .withColumn("_place", rank_in_bucket)
        .filter("_place <= _places")
        .select(*df.columns, "group_rows")
    )
