"""Cost attribution and wasted usage reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.functions.numbers import USAGE_TYPE, sum_or_zero
from smeltery.monitoring.runs import FAILED
from smeltery.operators.running import as_of_join

_OWNER_COLUMNS = ["owner_kind", "owner_id"]


def compute_chargeback(
    usage: DataFrame, job_versions: DataFrame, flow_versions: DataFrame
) -> DataFrame:
    """Aggregate monthly usage by owner, using the owner's name as of the time of usage.

    A record with both a flow id and a job id is attributed to the flow to avoid double counting.
    """
    hourly_usage = (
        usage.select("*", "usage_metadata.*")
        .groupBy(
            F.trunc("usage_date", "month").alias("usage_month"),
            F.expr(
                "nvl2(dlt_pipeline_id, 'flow', nvl2(job_id, 'job', 'unattributed')) owner_kind"
            ),
            F.coalesce("dlt_pipeline_id", "job_id").alias("owner_id"),
            "usage_start_time",
        )
        .agg(F.count("*").alias("records"), F.sum("usage_quantity").alias("quantity"))
    )
    name_history = (
        job_versions.select(F.lit("job"), "job_id", "change_time", "name")
        .union(
            flow_versions.select(F.lit("flow"), "pipeline_id", "change_time", "name")
        )
        .toDF(*_OWNER_COLUMNS, "change_time", "owner_name")
        .distinct()
    )
    return (
        as_of_join(
            hourly_usage,
            name_history,
            _OWNER_COLUMNS,
            "usage_start_time",
            "change_time",
        )
        .groupBy("usage_month", *_OWNER_COLUMNS, "owner_name")
        .agg(
            F.sum("records").alias("records"),
            sum_or_zero("quantity", USAGE_TYPE).alias("total_usage"),
        )
    )


def compute_wasted_usage(usage: DataFrame, runs: DataFrame) -> DataFrame:
    """Return each job's total, wasted (failed or cancelled) and unresolved (no result) usage."""
    usage_per_run = (
        usage.filter("usage_metadata.job_id IS NOT NULL")
        .groupBy("usage_metadata.job_id", "run_id")
        .agg(F.sum("usage_quantity").alias("quantity"))
    )
    is_wasted = F.expr(f"{FAILED} OR result_state = 'CANCELLED'")
    quantity = F.col("quantity")
    return (
        usage_per_run.join(runs, ["job_id", "run_id"], "left")
        .groupBy("job_id")
        .agg(
            sum_or_zero(quantity, USAGE_TYPE).alias("total_usage"),
            sum_or_zero(F.when(is_wasted, quantity), USAGE_TYPE).alias("wasted_usage"),
            sum_or_zero(F.when(F.isnull(is_wasted), quantity), USAGE_TYPE).alias(
                "unresolved_usage"
            ),
            F.count_if(is_wasted).alias("wasted_runs"),
        )
    )
