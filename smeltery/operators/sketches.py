"""Fixed-size sketches for approximate distinct counts and heavy hitters."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def build_daily_sketches(
    df: DataFrame, day_col: str, value_col: str, precision: int = 14
) -> DataFrame:
    """Return each day's `row_count` and a mergeable HLL `sketch` of its distinct non-null values.

    A sketch has `2 ** precision` registers; 14 gives a standard error below 1%.
    """
    # Hash first so that empty strings are counted; the sketch would otherwise skip them.
    value_hash = F.when(F.col(value_col).isNotNull(), F.xxhash64(value_col))
    return df.groupBy(day_col).agg(
        F.count("*").alias("row_count"),
        F.hll_sketch_agg(value_hash, precision).alias("sketch"),
    )


def trailing_distinct(sketches: DataFrame, day_col: str, days: int) -> DataFrame:
    """Estimate `day_distinct` and `trailing_distinct` per day from `build_daily_sketches` output."""
    exploded_df = sketches.select(
        "row_count",
        "sketch",
        F.posexplode(F.sequence(day_col, F.date_add(day_col, days - 1))),
    ).toDF("row_count", "sketch", "age", day_col)
    return (
        exploded_df.groupBy(day_col)
        .agg(
            F.expr("max(row_count) FILTER (WHERE age = 0) AS row_count"),
            F.expr(
                "max(hll_sketch_estimate(sketch)) FILTER (WHERE age = 0) AS day_distinct"
            ),
            F.expr("hll_sketch_estimate(hll_union_agg(sketch)) AS trailing_distinct"),
        )
        .filter("row_count IS NOT NULL")
    )


def find_heavy_hitters(df: DataFrame, column: str, share: float) -> DataFrame:
    """Return the values that occur in more than `share` of a column's non-null rows.

    The first pass keeps `1 / share` counters per task and has no false negatives in any row
    order. The second pass counts only those candidates, giving `value_rows` and `total_rows`.
    The broadcast and the window therefore handle at most `1 / share + 1` rows.
    """
    values = df.select(column).filter(F.col(column).isNotNull())
    candidates = (
        values.freqItems([column], share)
        .toDF("items")
        .select(F.explode("items").alias("candidate"))
    )
    return (
        values.join(
            F.broadcast(candidates), F.col(column) == F.col("candidate"), "left"
        )
        .groupBy(F.col("candidate").alias(column))
        .agg(F.count("*").alias("value_rows"))
        .withColumn("total_rows", F.sum("value_rows").over(Window.partitionBy()))
        .filter(
            F.col(column).isNotNull()
            & (F.col("value_rows") > share * F.col("total_rows"))
        )
    )
