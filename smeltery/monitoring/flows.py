"""Freshness and refresh duration metrics for flows."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.functions.dates import seconds_between
from smeltery.monitoring.definitions import get_current_names
from smeltery.operators.running import running_max, with_running_aggregates

_COMPLETED = "result_state = 'COMPLETED'"


def compute_freshness(
    flow_updates: DataFrame,
    flow_versions: DataFrame,
    as_of: datetime,
    max_age: timedelta = timedelta(hours=24),
) -> DataFrame:
    """Return each flow's last successful refresh, longest gap between successes and stale flag."""
    completions = (
        flow_updates.filter(_COMPLETED)
        .filter(F.col("period_end_time") <= as_of)
        .groupBy("pipeline_id", "update_id")
        .agg(F.max("period_end_time").alias("completed_at"))
    )
    running_aggs = {"previous": running_max(F.col("completed_at"), inclusive=False)}
    refresh_stats = (
        with_running_aggregates(
            completions, ["pipeline_id"], ["completed_at", "update_id"], running_aggs
        )
        .groupBy("pipeline_id")
        .agg(
            F.count("*").alias("completions"),
            F.max("completed_at").alias("last_completed_at"),
            F.max(seconds_between("previous", "completed_at")).alias(
                "longest_gap_seconds"
            ),
        )
    )
    return (
        get_current_names(flow_versions, "pipeline_id", "flow_name")
        .join(refresh_stats, "pipeline_id", "left")
        .fillna({"completions": 0})
        .withColumn(
            "stale",
            F.coalesce(F.col("last_completed_at") < as_of - max_age, F.lit(True)),
        )
    )


def compare_refresh_durations(flow_updates: DataFrame) -> DataFrame:
    """Compare the average duration of each flow's completed incremental and full refreshes."""
    duration_seconds = seconds_between(
        F.min("period_start_time"), F.max("period_end_time")
    )
    return (
        flow_updates.groupBy("pipeline_id", "update_id")
        .agg(
            duration_seconds.alias("seconds"),
            F.expr(f"bool_or({_COMPLETED}) AS completed"),
            F.expr("bool_or(full_refresh IS TRUE) AS in_full"),
        )
        .filter("completed")
        .groupBy("pipeline_id")
        .agg(
            F.expr("count_if(NOT in_full) AS incremental_refreshes"),
            F.expr("count_if(in_full) AS full_refreshes"),
            F.expr("avg(seconds) FILTER (WHERE NOT in_full) AS incremental_seconds"),
            F.expr("avg(seconds) FILTER (WHERE in_full) AS full_seconds"),
        )
    )
