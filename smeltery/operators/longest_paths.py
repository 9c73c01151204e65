"""Longest weighted paths across many dependency graphs of any size and depth."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.operators.joins import lookup_join, union_by_name
from smeltery.runtime.scratch import materialize_with_metrics


def compute_longest_paths(nodes: DataFrame, graph_keys: Sequence[str]) -> DataFrame:
    """Return each graph's `node_count`, `total_weight` and `longest_path` (null if it is cyclic).

    `nodes` has one row per `graph_keys` and `node`, with a non-negative `weight` and an `upstream`
    array of dependencies. Unknown dependencies are ignored.

    A node ends at the later of its `finish` and `lag` after any pending `source` in `waits`. Each
    iteration applies pointer jumping: unresolved nodes skip over every source that has at most
    one pending dependency. This halves the length of chains and of branches that rejoin. Every
    iteration resolves at least one node unless all remaining nodes are blocked by a cycle.
    """
    metric_exprs = {
        "done": F.count_if(F.size("waits") == 0),
        "waiting": F.count_if(F.size("waits") > 0),
    }
    dependencies = (
        "transform(array_compact(upstream), source -> struct(source, weight AS lag))"
    )
    initial = nodes.selectExpr(
        *graph_keys,
        "node",
        "weight",
        "weight AS finish",
        f"coalesce({dependencies}, array()) AS waits",
    )
    current, metrics = materialize_with_metrics(initial, **metric_exprs)
    resolved_dfs: list[DataFrame] = []
    while metrics["waiting"] and (metrics["done"] or not resolved_dfs):
        sources = union_by_name([*resolved_dfs, current])
        resolved_dfs.append(current.filter("size(waits) = 0"))
        updated = _propagate_finish_times(
            current.filter("size(waits) > 0"), sources, graph_keys
        )
        current, metrics = materialize_with_metrics(updated, **metric_exprs)
    return (
        union_by_name([*resolved_dfs, current])
        .groupBy(*graph_keys)
        .agg(
            F.count("*").alias("node_count"),
            F.sum("weight").alias("total_weight"),
            F.expr("if(bool_or(size(waits) > 0), NULL, max(finish)) AS longest_path"),
        )
    )


def _propagate_finish_times(
    unresolved: DataFrame, sources: DataFrame, graph_keys: Sequence[str]
) -> DataFrame:
    # A source with multiple pending dependencies stays a dependency itself, with no added lag.
    sources = sources.selectExpr(
        *graph_keys,
        "node AS source",
        "finish AS source_finish",
        "if(size(waits) > 1, struct(node AS source, 0L AS lag), get(waits, 0)) AS beyond",
    )
    # Lags in a cycle double without bound. They are never used, so overflowing to null is safe.
    next_dependency = "struct(beyond.source AS source, try_add(lag, beyond.lag) AS lag)"
    max_lag_per_source = (
        "filter(waits, (w, at) -> NOT w.source <=> get(waits, at + 1).source)"
    )
    edges = unresolved.selectExpr("*", "inline(waits)").drop("waits")
    return (
        lookup_join(edges, sources, [*graph_keys, "source"], "left")
        .groupBy(*graph_keys, "node", "weight")
        .agg(
            F.expr("max(greatest(finish, try_add(source_finish, lag))) AS finish"),
            F.expr(
                f"sort_array(collect_list({next_dependency}) FILTER (WHERE beyond IS NOT NULL)) AS waits"
            ),
        )
        .withColumn("waits", F.expr(max_lag_per_source))
    )
