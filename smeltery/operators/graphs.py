"""Connected components, roots and reachability, each in a logarithmic number of join iterations.

Each iteration is materialized to shared scratch storage, so query plans stay short and losing an
executor costs at most the current iteration.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.operators.joins import lookup_join, salted_join, union_by_name
from smeltery.runtime.scratch import materialize_with_metrics


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return each `node` and its `component`, given a two-column undirected edge list.

    A component is identified by its smallest node, which is omitted from the `node` column. This
    alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). A node's neighbours are aggregated, never collected into a list.
    """
    edges = (
        edge_list.toDF("a", "b")
        .filter("a != b")
        .selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
        .distinct()
    )
    edges, metrics = materialize_with_metrics(edges, moved=F.count("*"))
    while metrics["moved"]:
        edges, metrics = materialize_with_metrics(
            _small_star(_large_star(edges.select("high", "low"))),
            moved=F.count_if("moved"),
        )
    return edges.selectExpr("high AS node", "low AS component")


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = (
        edges.groupBy("high")
        .agg(F.min("low").alias("least"))
        .withColumnRenamed("high", "low")
    )
    return lookup_join(edges, min_neighbours, ["low"], "left").selectExpr(
        "high", "coalesce(least, low) AS low", "least IS NOT NULL AS moved"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("least"))
    return (
        lookup_join(edges, min_neighbours, ["high"])
        .selectExpr(
            "if(low = least, high, low) AS high",
            "least AS low",
            "moved OR low != least AS moved",
        )
        .groupBy("high", "low")
        .agg(F.bool_or("moved").alias("moved"))
    )


def find_roots(parents: DataFrame) -> DataFrame:
    """Given each `node` and its `parent` (null for a root), return its `root` and `depth`.

    Both are null for a node whose ancestors form a cycle. Uses pointer jumping: each iteration
    points unresolved nodes at their ancestor's ancestor. The unresolved node nearest to a root
    always resolves next, so an iteration without progress means the remaining nodes have no root.
    """
    metric_exprs = {
        "resolved": F.count_if("rooted"),
        "waiting": F.count_if(~F.col("rooted")),
    }
    initial = parents.selectExpr(
        "node",
        "coalesce(parent, node) AS ancestor",
        "if(parent IS NULL, 0L, 1L) AS depth",
        "parent IS NULL AS rooted",
    )
    current, metrics = materialize_with_metrics(initial, **metric_exprs)
    resolved_dfs: list[DataFrame] = []
    while metrics["resolved"] and metrics["waiting"]:
        ancestors = union_by_name([*resolved_dfs, current]).selectExpr(
            "node AS ancestor", "ancestor AS next", "depth AS further", "rooted"
        )
        resolved_dfs.append(current.filter("rooted"))
        joined = salted_join(
            current.filter("NOT rooted").drop("rooted"), ancestors, "ancestor"
        )
        current, metrics = materialize_with_metrics(
            joined.selectExpr(
                "node", "next AS ancestor", "depth + further AS depth", "rooted"
            ),
            **metric_exprs,
        )
    return union_by_name([*resolved_dfs, current]).selectExpr(
        "node", "if(rooted, ancestor, NULL) AS root", "if(rooted, depth, NULL) AS depth"
    )


def compute_shortest_distances(
    edges: DataFrame, graph_keys: Sequence[str]
) -> DataFrame:
    """Return the shortest `distance` from each `source` to every other reachable `target`.

    The `graph_keys` columns identify each graph. Uses path doubling: with all distances up to n
    known, an iteration extends only the paths of length n to cover up to 2n. Cycles are allowed.
    """
    path_keys = [*graph_keys, "source", "target"]
    direct_paths = edges.filter("source != target").select(path_keys).distinct()
    paths, metrics = materialize_with_metrics(
        direct_paths.withColumn("distance", F.lit(1)), longest=F.max("distance")
    )
    max_hops = 1
    while metrics["longest"] == max_hops:
        frontier = paths.filter(f"distance = {max_hops}").selectExpr(
            *graph_keys, "source", "target AS via"
        )
        extended_paths = (
            lookup_join(
                frontier, paths.withColumnRenamed("source", "via"), [*graph_keys, "via"]
            )
            .filter("source != target")
            .selectExpr(*path_keys, f"distance + {max_hops} AS distance")
        )
        paths, metrics = materialize_with_metrics(
            paths.unionByName(extended_paths)
            .groupBy(path_keys)
            .agg(F.min("distance").alias("distance")),
            longest=F.max("distance"),
        )
        max_hops *= 2
    return paths
