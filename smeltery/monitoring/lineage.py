"""Trigger lineage of job runs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.operators.graphs import find_roots
from smeltery.operators.joins import salted_join, union_by_name
from smeltery.runtime.scratch import materialize


def trace_trigger_chains(job_runs: DataFrame) -> DataFrame:
    """Trace each run through its triggers and retries to its root run.

    A run's parent is its smallest `parent_run_id` that also appears as a run in the log. Root,
    depth and chain size are null for a run whose ancestors form a cycle.
    """
    runs = job_runs.selectExpr("run_id AS node").distinct()
    edges = (
        job_runs.selectExpr("run_id AS node", "parent_run_id AS parent")
        .dropna()
        .distinct()
    )
    valid_edges = salted_join(materialize(edges), runs.toDF("parent"), "parent", "semi")
    roots = find_roots(
        union_by_name([runs, valid_edges])
        .groupBy("node")
        .agg(F.min("parent").alias("parent"))
    )
    return salted_join(roots, roots.groupBy("root").count(), "root", "left").selectExpr(
        "node AS run_id",
        "root AS root_run_id",
        "int(depth) AS depth",
        "count AS chain_runs",
    )
