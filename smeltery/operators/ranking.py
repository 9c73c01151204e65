"""Top-N and latest-row selection per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int = 1,
    rank_as: str | None = None,
) -> DataFrame:
    """Keep the first `n` rows per key, with an optional rank column. Null keys form one group.

    Spark plans a filter on a row number as a window group limit that also runs before the shuffle
    (up to `spark.sql.optimizer.windowGroupLimitThreshold` rows), so each input partition shuffles
    at most `n` rows per key, regardless of skew.
    """
    rank_col = rank_as or "_rank"
    ranked_df = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    top_df = ranked_df.filter(f"{rank_col} <= {n}")
    return top_df if rank_as else top_df.drop(rank_col)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Keep the latest row per key, ordering by `version_cols` descending with nulls last."""
    return top_n_per_key(df, keys, [F.desc(column) for column in version_cols])
