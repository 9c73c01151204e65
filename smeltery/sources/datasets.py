"""Input datasets for the built-in queries, each stored as `<name>.parquet` in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from smeltery.functions.dates import utc_datetime
from smeltery.sources.feeds import CUSTOMERS, FEEDS, ORDERS, Feed

# The end of the recorded history, used as the default as-of time for queries.
AS_OF = utc_datetime(2025, 3, 31, 12)
TODAY = AS_OF.date()

_ARCHIVE_SCHEMA = (
    "file_name string, landed_at timestamp, line_no bigint, line_text string"
)
_PERIOD_SCHEMA = (
    "period_start_time timestamp, period_end_time timestamp, result_state string"
)

SCHEMAS = {
    "raw_customers": CUSTOMERS.raw_schema,
    "raw_orders": ORDERS.raw_schema,
    "landing_lines": _ARCHIVE_SCHEMA,
    "evolving_lines": _ARCHIVE_SCHEMA,
    "job_versions": (
        "job_id string, name string, change_time timestamp, schedule_hour int, "
        "max_concurrent_runs int"
    ),
    "job_tasks": "job_id string, task_key string, depends_on array<string>, timeout_seconds int",
    "job_runs": (
        f"run_id bigint, job_id string, {_PERIOD_SCHEMA}, trigger_type string, parent_run_id bigint"
    ),
    "task_runs": (
        f"run_id bigint, job_id string, task_key string, attempt int, {_PERIOD_SCHEMA}, "
        "execution_duration_seconds bigint"
    ),
    "flow_versions": "pipeline_id string, name string, change_time timestamp",
    "flow_updates": f"update_id bigint, pipeline_id string, {_PERIOD_SCHEMA}, full_refresh boolean",
    "billing_usage": (
        "record_id bigint, usage_date date, usage_start_time timestamp, "
        "usage_quantity decimal(18,6), "
        "usage_metadata struct<job_id: string, dlt_pipeline_id: string>, "
        "run_id bigint, record_type string, recorded_at timestamp"
    ),
}


def dataset_path(data_dir: str, name: str) -> str:
    """Return a dataset's path, which may be a single file or a folder of files."""
    return f"{data_dir}/{name}.parquet"


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(dataset_path(data_dir, name))


def read_datasets(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple datasets in the given order."""
    return [read_dataset(spark, data_dir, name) for name in names]


def read_raw(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read a feed's full history of raw rows, including lineage columns."""
    return read_dataset(spark, data_dir, f"raw_{feed.name}")


def read_feeds(spark: SparkSession, data_dir: str) -> dict[Feed, DataFrame]:
    """Read the raw rows of both feeds."""
    return {feed: read_raw(spark, data_dir, feed) for feed in FEEDS}
