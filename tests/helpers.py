"""Helpers for building small test inputs and comparing results."""

import math
import os
import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path
from typing import NamedTuple
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from smeltery.runtime.literals import create_literal_df
from smeltery.sources.datasets import SCHEMAS, dataset_path
from smeltery.sources.warehouse import Warehouse


def get_sample_dir(scale_factor: str) -> str:
    """Return the sample data directory for a scale factor such as `sf0.01`."""
    return f"{os.environ['TEST_DATA_DIR']}/{scale_factor}"


def parse_timestamp(text: str) -> datetime:
    """Parse `03-01 12:30` or `03-01` as a UTC timestamp in 2025."""
    return datetime.fromisoformat(f"2025-{text}").replace(tzinfo=UTC)


def create_dataset_df(
    spark: SparkSession, dataset_name: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame from `rows` using the named dataset's schema."""
    return create_literal_df(spark, rows, SCHEMAS[dataset_name])


def split_into_batches(df: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split a DataFrame into batches by row hash, independent of time or key order."""
    bucket = F.pmod(F.xxhash64(*df.columns), F.lit(num_batches))
    return [df.where(bucket == batch_index) for batch_index in range(num_batches)]


def stop(*_, **__):
    """Raise an error to simulate a job failure at the step this stub replaces."""
    raise OSError("stopped for the test")


def to_local_path(uri: str) -> Path:
    return Path(uri.removeprefix("file:"))


def write_landing_file(warehouse: Warehouse, file_name: str, *lines: str) -> Path:
    """Write a file to the landing directory to simulate an upstream delivery."""
    path = to_local_path(warehouse.landing) / file_name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines))
    return path


def write_datasets(folder: Path, datasets: Mapping[str, Iterable[Sequence]]) -> str:
    """Write all datasets to `folder`, empty unless rows are given. Requires an active session."""
    folder.mkdir(exist_ok=True)
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        records = [
            dict(zip(schema.names, row, strict=True)) for row in datasets.get(name, ())
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), dataset_path(str(folder), name)
        )
    return str(folder)


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run SQL in DuckDB over the datasets in `data_dir` and return the column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{dataset_path(data_dir, name)}'"
            )
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def _normalize_value(value):
    return value.astimezone(UTC) if isinstance(value, datetime) else value


def _sort_key(row: tuple) -> tuple[str, str]:
    non_floats = [value for value in row if not isinstance(value, float)]
    return repr(non_floats), repr(
        [f"{value + 0.0:.6g}" for value in row if isinstance(value, float)]
    )


def _values_equal(first, second) -> bool:
    if isinstance(first, float) and isinstance(second, float):
        both_nan = math.isnan(first) and math.isnan(second)
        return both_nan or math.isclose(first, second, rel_tol=1e-9, abs_tol=1e-9)
    return first == second


def normalize_rows(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    """Return rows as tuples in a deterministic order, with timestamps in UTC."""
    collected_rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return sorted(
        (tuple(map(_normalize_value, row)) for row in collected_rows), key=_sort_key
    )


def assert_same_rows(actual, expected) -> None:
    """Assert that two multisets of rows are equal, with a tolerance for floating-point error."""
    actual = normalize_rows(actual)
    expected = normalize_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result_df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that a result matches a SQL query, including first-column order if the query sorts."""
    columns, expected = run_sql(data_dir, sql)
    assert result_df.columns == columns
    try:
        rows = result_df.collect()
        assert_same_rows(rows, expected)
        if re.search(r"\nORDER BY [\w, ]+\n\)?$", sql):
            assert [row[0] for row in rows] == [row[0] for row in expected]
    except AssertionError as error:
        error.add_note(f"with the datasets in {data_dir}")
        raise


def get_executed_plan(df: DataFrame) -> str:
    """Run a query and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


class StageMetrics(NamedTuple):
    scanned_rows: int
    most_shuffled_rows: int
    shuffled_bytes: int


@contextmanager
def stages_run(spark: SparkSession) -> Iterator[list[StageMetrics]]:
    """Yield a list that is populated with per-stage metrics when the block exits.

    Each entry holds input rows, the maximum shuffle rows read by a task, and shuffle bytes written.
    """
    sc = spark.sparkContext
    job_group = uuid4().hex
    stages = []
    sc.setJobGroup(job_group, "measured")
    try:
        yield stages
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    for job_id in tracker.getJobIdsForGroup(job_group):
        for stage_id in tracker.getJobInfo(job_id).stageIds:
            tasks = status_store.taskList(stage_id, 0, 1_000)
            task_metrics = [
                tasks.apply(i).taskMetrics().get() for i in range(tasks.size())
            ]
            shuffle_read_rows = (
                task.shuffleReadMetrics().recordsRead() for task in task_metrics
            )
            scanned_rows = sum(
                task.inputMetrics().recordsRead() for task in task_metrics
            )
            shuffle_write_bytes = sum(
                task.shuffleWriteMetrics().bytesWritten() for task in task_metrics
            )
            stages.append(
                StageMetrics(
                    scanned_rows, max(shuffle_read_rows, default=0), shuffle_write_bytes
                )
            )
