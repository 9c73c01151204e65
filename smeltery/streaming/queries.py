"""Queries that run each streaming job to completion over stored datasets, in micro-batches."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from smeltery.monitoring.definitions import find_keys_by_name_pattern
from smeltery.monitoring.queries import MONITORED_NAME_PATTERN
from smeltery.sources.datasets import read_dataset
from smeltery.sources.feeds import CUSTOMERS
from smeltery.streaming import feeds, logs
from smeltery.streaming.replay import run_streaming_job

_FEED_DATASETS = ["raw_customers", "raw_orders"]


def stream_silver_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the silver customer table from rows that may arrive out of order."""
    return run_streaming_job(
        spark, data_dir, ["raw_customers"], partial(feeds.clean_table, CUSTOMERS)
    )


def stream_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the sales summary from the customer and order streams."""
    return run_streaming_job(spark, data_dir, _FEED_DATASETS, feeds.sales_summary)


def stream_drop_replays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the order stream, emitting each record only once."""
    return run_streaming_job(spark, data_dir, ["raw_orders"], feeds.distinct_records)


def stream_quality_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each two-day window in which 20% of a feed's rows are invalid."""
    return run_streaming_job(spark, data_dir, _FEED_DATASETS, feeds.quality_alerts)


def stream_early_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track orders that precede their customer record, and whether it arrives within a week."""
    return run_streaming_job(spark, data_dir, _FEED_DATASETS, feeds.early_orders)


def stream_run_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily counts of run results for the monitored jobs."""
    monitored_jobs = find_keys_by_name_pattern(
        read_dataset(spark, data_dir, "job_versions"), "job_id", MONITORED_NAME_PATTERN
    )
    return run_streaming_job(
        spark, data_dir, ["job_runs"], partial(logs.run_counts, monitored_jobs)
    )


def stream_failure_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each failed task of a failed run."""
    return run_streaming_job(
        spark, data_dir, ["job_runs", "task_runs"], logs.failure_alerts
    )


def stream_silent_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List unfinished runs that have stopped reporting."""
    return run_streaming_job(spark, data_dir, ["job_runs"], logs.silent_runs)


def stream_daily_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each job's daily usage as records and corrections arrive."""
    return run_streaming_job(spark, data_dir, ["billing_usage"], logs.daily_usage)
