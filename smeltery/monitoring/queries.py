"""Monitoring reports over the datasets in a directory, evaluated as of the end of their history."""

from collections.abc import Sequence
from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.functions.dates import utc_datetime
from smeltery.functions.numbers import USAGE_TYPE
from smeltery.monitoring import costs, dashboard, flows, lineage, runs, tasks
from smeltery.monitoring.definitions import find_keys_by_name_pattern
from smeltery.operators.joins import union_by_name
from smeltery.sources.datasets import AS_OF, TODAY, read_dataset, read_datasets
from smeltery.sources.warehouse import Warehouse

TOKYO_OFFSET_HOURS = 9

# The jobs and flows that the dashboard monitors.
MONITORED_NAME_PATTERN = "%ETL%"
ORCHESTRATION_NAME_PATTERN = "%ETL%Orchestration%"
BILLED_JOB_IDS = ("900000000000101", "900000000000202", "900000000000303")
BILLED_FLOW_IDS = ("f10a0000-0000-4000-8000-000000000001",)


def job_run_history(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Count the monitored jobs' finished runs per day and result over the last 30 days."""
    job_runs, job_versions = read_datasets(spark, data_dir, "job_runs", "job_versions")
    return dashboard.run_history(job_runs, job_versions, MONITORED_NAME_PATTERN, as_of)


def task_duration_trend(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """List the task durations of the orchestration jobs by day over the last 30 days."""
    task_runs, job_versions = read_datasets(
        spark, data_dir, "task_runs", "job_versions"
    )
    return dashboard.task_durations(
        task_runs, job_versions, ORCHESTRATION_NAME_PATTERN, as_of
    )


def daily_usage(
    spark: SparkSession,
    data_dir: str,
    job_ids: Sequence[str] = BILLED_JOB_IDS,
    flow_ids: Sequence[str] = BILLED_FLOW_IDS,
    today: date = TODAY,
) -> DataFrame:
    """Sum the billed usage of the given jobs and flows per day over the last 30 days."""
    usage = read_dataset(spark, data_dir, "billing_usage")
    return dashboard.aggregate_daily_usage(usage, job_ids, flow_ids, today)


def flow_update_history(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Count the monitored flows' finished refreshes per day and result over the last 30 days."""
    flow_updates, flow_versions = read_datasets(
        spark, data_dir, "flow_updates", "flow_versions"
    )
    return dashboard.update_history(
        flow_updates, flow_versions, MONITORED_NAME_PATTERN, as_of
    )


def monitoring_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh two dashboards with different as-of times and filters, and union their rows."""
    warehouse = Warehouse.temporary(spark)
    load_dataset = partial(read_dataset, spark, data_dir)
    etl_filters = dashboard.DashboardFilters(
        MONITORED_NAME_PATTERN,
        ORCHESTRATION_NAME_PATTERN,
        MONITORED_NAME_PATTERN,
        BILLED_JOB_IDS,
        BILLED_FLOW_IDS,
    )
    orders_filters = dashboard.DashboardFilters(
        "%Orders%",
        "%Orders%Orchestration%",
        "%Orders%",
        find_keys_by_name_pattern(
            load_dataset("job_versions"), "job_id", "%Orders%"
        ).drop("names"),
        find_keys_by_name_pattern(
            load_dataset("flow_versions"), "pipeline_id", "%Orders%"
        ).drop("names"),
    )
    as_of_times = {
        "etl": AS_OF,
        "orders": utc_datetime(2025, 4, 10, 6) + timedelta(minutes=30),
    }

    def normalize_view(dashboard_name: str, view_name: str, df: DataFrame) -> DataFrame:
        date_col, *label_cols, metric_col = df.columns
        return df.select(
            F.lit(dashboard_name).alias("dashboard"),
            F.lit(view_name).alias("dataset"),
            F.col(date_col).alias("report_date"),
            F.coalesce(*label_cols, F.lit(None).cast("string")).alias("label"),
            F.col(metric_col).cast(USAGE_TYPE).alias("figure"),
        )

    dashboards = {
        name: dashboard.refresh_dashboard(
            warehouse, name, load_dataset, filters, as_of_times[name]
        )
        for name, filters in (("etl", etl_filters), ("orders", orders_filters))
    }
    return union_by_name(
        normalize_view(name, *view)
        for name, views in dashboards.items()
        for view in views.items()
    )


def job_run_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per run with its start, end, duration and result."""
    return runs.aggregate_runs(read_dataset(spark, data_dir, "job_runs"))


def job_success_rates(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute each job's success rate and duration percentiles over the last 30 days."""
    job_versions = read_dataset(spark, data_dir, "job_versions")
    since = as_of - timedelta(days=dashboard.LOOKBACK_DAYS)
    return runs.compute_success_rates(
        job_run_durations(spark, data_dir), job_versions, since
    )


def concurrency_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the runs that started while their job was at its concurrency limit."""
    job_versions = read_dataset(spark, data_dir, "job_versions")
    return runs.find_concurrency_violations(
        job_run_durations(spark, data_dir), job_versions
    )


def missed_schedules(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Find late or missed daily runs in the 30 days before today."""
    job_runs, job_versions = read_datasets(spark, data_dir, "job_runs", "job_versions")
    start_date = today - timedelta(days=dashboard.LOOKBACK_DAYS)
    end_date = today - timedelta(days=1)
    return runs.find_missed_schedules(
        job_runs, job_versions, start_date, end_date, TOKYO_OFFSET_HOURS
    )


def failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive failures into incidents, with their time to recovery."""
    return runs.find_failure_streaks(job_run_durations(spark, data_dir))


def flow_freshness(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Report each flow's last refresh time and longest gap between refreshes."""
    flow_updates, flow_versions = read_datasets(
        spark, data_dir, "flow_updates", "flow_versions"
    )
    return flows.compute_freshness(flow_updates, flow_versions, as_of)


def flow_refresh_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the average duration of each flow's full and incremental refreshes."""
    return flows.compare_refresh_durations(
        read_dataset(spark, data_dir, "flow_updates")
    )


def run_trigger_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each run to the root of its trigger chain."""
    return lineage.trace_trigger_chains(read_dataset(spark, data_dir, "job_runs"))


def task_timeout_headroom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how close each task comes to its timeout."""
    return tasks.compute_timeout_headroom(
        *read_datasets(spark, data_dir, "task_runs", "job_tasks")
    )


def task_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report task retries, which a successful run status would otherwise hide."""
    return tasks.count_retries(read_dataset(spark, data_dir, "task_runs"))


def task_order_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the tasks that started before an upstream dependency finished."""
    return tasks.find_dependency_violations(
        *read_datasets(spark, data_dir, "task_runs", "job_tasks")
    )


def task_critical_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's critical path length, a lower bound on its duration."""
    return tasks.compute_critical_paths(
        *read_datasets(spark, data_dir, "task_runs", "job_tasks")
    )


def task_downstream_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the tasks that each task's failure would block, directly or transitively."""
    return tasks.find_downstream_tasks(read_dataset(spark, data_dir, "job_tasks"))


def task_duration_growth(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Report each task's duration trend and its projected duration in 30 days."""
    return tasks.fit_duration_trends(read_dataset(spark, data_dir, "task_runs"), today)


def usage_chargeback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute monthly usage to flows and jobs, using their point-in-time names."""
    datasets = read_datasets(
        spark, data_dir, "billing_usage", "job_versions", "flow_versions"
    )
    return costs.compute_chargeback(*datasets)


def wasted_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each job's usage from runs that failed, timed out or were cancelled."""
    usage = read_dataset(spark, data_dir, "billing_usage")
    return costs.compute_wasted_usage(usage, job_run_durations(spark, data_dir))
