"""Running totals, lagged values, as-of joins and exact ranks over groups of any size.

A window function processes a whole group in one task. To avoid that skew, the rows are
range-partitioned by (key, order), so that a large group spans many similarly sized partitions.
The window runs within each one, and the group's aggregate over preceding partitions is merged in.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smeltery.operators.joins import lookup_join, union_by_name
from smeltery.runtime.scratch import materialize_with_metrics

MAX_SMALL_GROUP = 100_000

_RANGE_PARTITION_ID = "_slice"


@dataclass(frozen=True)
class RunningAggregate:
    """A cumulative aggregate of `value` within a group, with a function to merge partial results."""

    value: Column
    fold: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    inclusive: bool


def running_sum(value: Column, inclusive: bool = True) -> RunningAggregate:
    """Define a cumulative sum, including the current row if `inclusive`; null until a value occurs."""
    return RunningAggregate(
        value, F.sum, lambda a, b: F.coalesce(a + b, a, b), inclusive
    )


def running_max(value: Column, inclusive: bool = True) -> RunningAggregate:
    """Define a cumulative maximum of `value`.

    For a struct that begins with the ordering columns this is the last non-null value, which with
    `inclusive=False` comes from the previous row.
    """
    return RunningAggregate(value, F.max, F.greatest, inclusive)


def running_min(value: Column, inclusive: bool = True) -> RunningAggregate:
    """Define a cumulative minimum of `value`."""
    return RunningAggregate(value, F.min, F.least, inclusive)


def is_low_cardinality(rows: DataFrame, column: str) -> bool:
    """Scan `column` to check that its approximate distinct count is at most `MAX_SMALL_GROUP`."""
    return rows.agg(F.approx_count_distinct(column)).first()[0] <= MAX_SMALL_GROUP


def split_by_group_size(
    rows: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into groups that fit in one task and larger groups (None if there are none)."""
    group_sizes = rows.groupBy(*keys).count()
    large_groups, metrics = materialize_with_metrics(
        group_sizes.filter(F.col("count") > MAX_SMALL_GROUP), groups=F.count("*")
    )
    if not metrics["groups"]:
        return rows, None
    return (
        lookup_join(rows, large_groups, keys, "anti", match_nulls=True),
        lookup_join(rows, large_groups, keys, "semi", match_nulls=True),
    )


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    columns: Mapping[str, RunningAggregate],
    small_groups: bool = False,
) -> DataFrame:
    """Add running aggregates per group of `keys`, or over all rows if there are no keys.

    Rows that tie in `order` stay in one partition, so it should be unique within a group. Pass
    `small_groups` to skip range partitioning when group size is bounded, such as one row per day.
    """
    if small_groups:
        return _apply_running_window(rows, keys, order, columns)
    # Range boundaries are sampled, so materialize the partitions to keep them stable downstream.
    partitioned_df, metrics = materialize_with_metrics(
        rows.repartitionByRange(*keys, *order).withColumn(
            _RANGE_PARTITION_ID, F.spark_partition_id()
        ),
        last_slice=F.max(_RANGE_PARTITION_ID),
    )
    partition_keys = [*keys, _RANGE_PARTITION_ID]
    result = _apply_running_window(partitioned_df, partition_keys, order, columns)
    if metrics["last_slice"]:
        offsets = F.broadcast(_compute_partition_offsets(partitioned_df, keys, columns))
        types = dict(result.dtypes)
        result = lookup_join(
            result, offsets, partition_keys, "left", match_nulls=True
        ).withColumns(
            {
                name: aggregate.merge(F.col(name), F.col(f"_carried_{name}")).cast(
                    types[name]
                )
                for name, aggregate in columns.items()
            }
        )
    return result.select(*rows.columns, *columns)


def _apply_running_window(
    rows: DataFrame,
    scope: Sequence[str],
    order: Sequence[Column | str],
    columns: Mapping[str, RunningAggregate],
) -> DataFrame:
    window = Window.partitionBy(*scope).orderBy(*order)
    return rows.withColumns(
        {
            name: aggregate.fold(aggregate.value).over(
                window.rowsBetween(
                    Window.unboundedPreceding, 0 if aggregate.inclusive else -1
                )
            )
            for name, aggregate in columns.items()
        }
    )


def _compute_partition_offsets(
    partitioned_df: DataFrame,
    keys: Sequence[str],
    columns: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Return the aggregates over preceding partitions for groups at a partition boundary.

    Only a partition's first and last group qualify, so there are at most two rows per partition.
    """
    if keys:
        group_key = F.struct(*keys)
        bounds = partitioned_df.groupBy(_RANGE_PARTITION_ID).agg(
            F.min(group_key).alias("_low"), F.max(group_key).alias("_high")
        )
        is_boundary = (group_key == F.col("_low")) | (group_key == F.col("_high"))
        partitioned_df = partitioned_df.join(
            F.broadcast(bounds), _RANGE_PARTITION_ID
        ).filter(is_boundary)
    totals = partitioned_df.groupBy(*keys, _RANGE_PARTITION_ID).agg(
        *(
            aggregate.fold(aggregate.value).alias(name)
            for name, aggregate in columns.items()
        )
    )
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(_RANGE_PARTITION_ID)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset_exprs = [
        aggregate.fold(F.col(name)).over(preceding_window).alias(f"_carried_{name}")
        for name, aggregate in columns.items()
    ]
    return totals.select(*keys, _RANGE_PARTITION_ID, *offset_exprs)


def as_of_join(
    facts: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    at: str,
    since: str,
    small_groups: bool = False,
) -> DataFrame:
    """Join each fact to the value columns of its key's latest version with `since` <= `at`.

    They are null if no version matches. Null keys never match, and null timestamps sort first.
    Facts and versions are unioned into one sorted timeline, which avoids a many-to-many join.
    Duplicate facts should be aggregated first.
    """
    value_columns = [name for name in versions.columns if name not in (*keys, since)]
    changes = versions.dropna(subset=list(keys)).select(
        *keys, F.col(since).alias(at), F.struct(since, *value_columns).alias("_version")
    )
    # Versions have a null `_fact`, so they sort before facts with the same timestamp.
    timeline = union_by_name(
        [facts.withColumn("_fact", F.xxhash64(*facts.columns)), changes]
    )
    effective_version = {"_in_force": running_max(F.col("_version"))}
    return (
        with_running_aggregates(
            timeline, keys, [at, "_fact"], effective_version, small_groups
        )
        .filter("_fact IS NOT NULL")
        .select(*facts.columns, *(f"_in_force.{name}" for name in value_columns))
    )


def compute_order_statistics(
    rows: DataFrame, keys: Sequence[str], value_col: str, positions: Mapping[str, str]
) -> DataFrame:
    """Return each group's non-null values at exact 1-based positions in ascending order.

    A position is an SQL expression in `n`, the group's value count, which is also returned.
    Duplicate values are counted before the shuffle and no group is ever held in memory.
    """
    # The coarser grouping set has a null value, so a group's total count sorts before its values.
    value_counts = (
        rows.filter(F.col(value_col).isNotNull())
        .groupingSets([[*keys, value_col], list(keys)], *keys, value_col)
        .agg(F.count("*").alias("_rows"))
    )
    aggregates = {
        "n": running_max(F.col("_rows")),
        "_reached": running_sum(F.when(F.col(value_col).isNotNull(), F.col("_rows"))),
    }
    statistic_exprs = [
        F.expr(f"min(`{value_col}`) FILTER (WHERE _reached >= {position})").alias(name)
        for name, position in positions.items()
    ]
    return (
        with_running_aggregates(value_counts, keys, [value_col], aggregates)
        .groupBy(*keys, "n")
        .agg(*statistic_exprs)
    )
