"""Tests that each streaming job recovers from failures and matches its equivalent batch SQL."""

from dataclasses import replace
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from smeltery.monitoring.definitions import find_keys_by_name_pattern
from smeltery.portable_sql import get_statement
from smeltery.runtime.session import CLUSTER_SETTINGS, settings
from smeltery.sources.datasets import dataset_path, read_dataset
from smeltery.sources.feeds import CUSTOMERS
from smeltery.sources.tables import Table
from smeltery.streaming import feeds, logs
from smeltery.streaming.queries import stream_drop_replays
from smeltery.streaming.replay import replay_dataset
from tests.helpers import assert_matches_sql, split_into_batches

JOBS = {
    "silver_customers": (partial(feeds.clean_table, CUSTOMERS), ["raw_customers"]),
    "sales_summary": (feeds.sales_summary, ["raw_customers", "raw_orders"]),
    "drop_replays": (feeds.distinct_records, ["raw_orders"]),
    "quality_alerts": (feeds.quality_alerts, ["raw_customers", "raw_orders"]),
    "early_orders": (feeds.early_orders, ["raw_customers", "raw_orders"]),
    "run_counts": (logs.run_counts, ["job_runs"]),
    "failure_alerts": (logs.failure_alerts, ["job_runs", "task_runs"]),
    "silent_runs": (logs.silent_runs, ["job_runs"]),
    "daily_usage": (logs.daily_usage, ["billing_usage"]),
}


@pytest.fixture(scope="module")
def scattered_dir(spark, awkward_dir, tmp_path_factory):
    """Copy the streaming input datasets into three files each, not ordered by time."""
    output_dir = str(tmp_path_factory.mktemp("streams"))
    for name in {name for _, names in JOBS.values() for name in names}:
        for batch_df in split_into_batches(read_dataset(spark, awkward_dir, name), 3):
            batch_df.coalesce(1).write.mode("append").parquet(
                dataset_path(output_dir, name)
            )
    return output_dir


@pytest.mark.parametrize("name", JOBS)
def test_output_is_exactly_once_with_mid_batch_and_post_batch_failures(
    spark, awkward_dir, scattered_dir, tmp_path, monkeypatch, name
):
    job_factory, datasets = JOBS[name]
    if job_factory is logs.run_counts:
        versions_df = read_dataset(spark, awkward_dir, "job_versions")
        job_factory = partial(
            job_factory, find_keys_by_name_pattern(versions_df, "job_id", "%ETL%")
        )
    original_write = Table._write

    def create_job():
        streams = (
            replay_dataset(spark, scattered_dir, dataset) for dataset in datasets
        )
        return job_factory(*streams, str(tmp_path))

    def fail_after_write(table, df, mode, label):
        original_write(table, df, mode, label)
        if label == "batch-0":
            raise OSError("stopped within a batch")

    def fail_after_store(batch_df, label):
        restarted_job.store(batch_df, label)
        if label == "batch-1":
            raise OSError("stopped after a batch")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="within"
    ):
        patch.setattr(Table, "_write", fail_after_write)
        create_job().catch_up()
    restarted_job = create_job()
    with pytest.raises(StreamingQueryException, match="stopped after"):
        replace(restarted_job, store=fail_after_store).catch_up()

    assert_matches_sql(
        create_job().catch_up(), awkward_dir, get_statement(f"stream_{name}")
    )


def test_single_file_is_fully_replayed_across_micro_batches(
    spark, awkward_dir, tmp_path
):
    usage_stream = replay_dataset(spark, awkward_dir, "billing_usage", batches=3)
    query = logs.daily_usage(usage_stream, str(tmp_path)).start(availableNow=True)
    query.awaitTermination()
    assert [progress.numInputRows for progress in query.recentProgress] == [
        100,
        100,
        100,
    ]


def test_supports_off_heap_state_store(spark, awkward_dir):
    with settings(spark, CLUSTER_SETTINGS):
        deduplicated_df = stream_drop_replays(spark, awkward_dir)
    assert_matches_sql(
        deduplicated_df, awkward_dir, get_statement("stream_drop_replays")
    )
