"""Skew-tolerant joins, key filters and unions."""

from collections.abc import Callable, Iterable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.operators.sieves import KeySieve

_HOT_KEY_FRACTION = 0.01
_MAX_LISTED_KEYS = 1_000
_PROBE_ROWS = 4 * _MAX_LISTED_KEYS


def lookup_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    match_nulls: bool = False,
) -> DataFrame:
    """Join `lookup_df` to `fact_df` (inner, left, semi or anti) so that hot keys can be split.

    Adaptive query execution broadcasts `lookup_df` if it is small at runtime, and otherwise splits
    skewed partitions of `fact_df` across tasks. Splitting requires both sides to come directly
    from the join's own shuffle, which is not the case when a side has just been grouped by the
    same keys. A null-safe comparison hashes differently, so it always forces that shuffle.
    """
    key_aliases = {key: f"_their_{key}" for key in keys}
    if not match_nulls:
        lookup_df = lookup_df.filter(
            " AND ".join(f"`{key}` IS NOT NULL" for key in keys)
        )
    join_condition = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in key_aliases.items())
    )
    return fact_df.join(
        lookup_df.withColumnsRenamed(key_aliases), join_condition, how
    ).drop(*key_aliases.values())


def salted_join(
    fact_df: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join like `lookup_join`, but salt hot keys across all tasks regardless of size in bytes.

    A first pass over `fact_df`, which should be cheap to read, finds up to 100 keys that may each
    exceed 1% of its rows. Their fact rows are salted by row hash, and their lookup rows are
    replicated for each salt.
    """
    (hot_keys,) = (
        fact_df.select(key).dropna().freqItems([key], _HOT_KEY_FRACTION).first()
    )
    num_partitions = int(fact_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_salts = F.when(F.col(key).isin(hot_keys), num_partitions).otherwise(1)
    salted_df = fact_df.withColumn("_salt", F.pmod(F.hash(*fact_df.columns), num_salts))
    replicated_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return lookup_join(salted_df, replicated_df, [key, "_salt"], how).drop("_salt")


def rows_with(
    rows: DataFrame, keys: DataFrame, sieve: KeySieve | None = None
) -> DataFrame:
    """Null-safe semi join on the columns of `keys`, prefiltered to shuffle few unmatched rows.

    Joins against the same keys can reuse one prefilter by passing it as `sieve`.
    """
    sieve = sieve or KeySieve.of(keys)
    return lookup_join(
        sieve.catches(rows), keys, keys.columns, "semi", match_nulls=True
    )


def _anti_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    return lookup_join(rows, keys, keys.columns, "anti", match_nulls=True)


def rows_without(
    rows: DataFrame,
    keys: DataFrame,
    sieve: KeySieve | None = None,
    clear: Callable[[DataFrame, DataFrame], DataFrame] = _anti_join,
) -> DataFrame:
    """Anti join counterpart of `rows_with`, at the same cost. Both inputs are read more than once.

    `clear` receives the candidate matches from `sieve` and the keys, and returns the rows to keep.
    """
    sieve = sieve or KeySieve.of(keys)
    return sieve.passes(rows).unionByName(clear(sieve.catches(rows), keys))


def build_key_filter(
    wanted: DataFrame, exact: bool = True
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that applies a null-safe semi join on the single column of `wanted`.

    Up to 1,000 keys are inlined as an IN predicate instead, which enables file skipping.
    With `exact=False`, the function shuffles no rows but may also keep all rows of false-positive
    keys. Composite keys are then allowed, with the IN predicate using only the first column.
    """
    (key,) = wanted.columns if exact else wanted.columns[:1]
    key_values = _collect_distinct_values(wanted, key)
    if key_values is None:
        return (
            partial(rows_with, keys=wanted.distinct())
            if exact
            else KeySieve.of(wanted).catches
        )
    matches_key = F.col(key).isin([value for value in key_values if value is not None])
    return lambda rows: rows.filter(
        matches_key | F.isnull(key) if None in key_values else matches_key
    )


def _collect_distinct_values(rows: DataFrame, key: str) -> list | None:
    """Return a column's distinct values, or None if there are more than `_MAX_LISTED_KEYS`.

    Skips the full scan if the first rows cover the whole input or already exceed the limit.
    """
    probe_counts = dict(rows.limit(_PROBE_ROWS).groupBy(key).count().collect())
    values = list(probe_counts)
    if sum(probe_counts.values()) == _PROBE_ROWS and len(values) <= _MAX_LISTED_KEYS:
        values = [
            value for (value,) in rows.select(key).distinct().take(_MAX_LISTED_KEYS + 1)
        ]
    return values if len(values) <= _MAX_LISTED_KEYS else None


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
