"""Helpers for running NumPy and Arrow code in Spark tasks on chunks of bounded size."""

import io
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import cache
from pathlib import Path
from typing import Any
from zipfile import ZipFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from smeltery.llm.arrays import binary_rows, flatten, mark_run_starts, runs
from smeltery.runtime.folders import write_bytes
from smeltery.runtime.scratch import new_scratch_path

CHUNK_BYTES = 1 << 20

_VALUES_PER_SLICE = 1 << 14

type Columns = Mapping[str, Any]


@cache
def _ship_package(spark: SparkSession) -> None:
    """Ship this package to executors, unless it was imported from an archive they already have."""
    package_dir = Path(__file__).parents[1]
    if not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for source in package_dir.rglob("*.py"):
            archive.write(source, source.relative_to(package_dir.parent))
    path = f"{new_scratch_path(spark, package_dir.name)}.zip"
    write_bytes(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)


def _make_batch_builder(
    spark: SparkSession, schema: str
) -> Callable[[Columns], pa.RecordBatch]:
    _ship_package(spark)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return lambda columns: pa.record_batch(
        [columns[name] for name in arrow_schema.names], schema=arrow_schema
    )


def _estimate_row_bytes(batch: pa.RecordBatch) -> np.ndarray:
    sizes = np.full(batch.num_rows, 16)
    for column in batch.columns:
        if column.type in (
            pa.string(),
            pa.binary(),
            pa.large_string(),
            pa.large_binary(),
        ):
            sizes += pc.binary_length(column).fill_null(0).to_numpy()
        elif pa.types.is_list(column.type):
            sizes += 4 * column.value_lengths().fill_null(0).to_numpy()
    return sizes


def chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into non-empty chunks that exceed `chunk_bytes` by at most one row."""
    for batch in batches:
        for row_slice in runs(np.cumsum(_estimate_row_bytes(batch)) // chunk_bytes):
            yield batch[row_slice]


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rechunk batches sorted by `key` so that no group spans multiple chunks."""
    carryover = []
    for chunk in chunks(batches):
        chunk = pa.concat_batches([*carryover, chunk])
        last_group_start = np.flatnonzero(mark_run_starts(chunk[key].to_numpy()))[-1]
        if last_group_start:
            yield chunk[:last_group_start]
        carryover = [chunk[last_group_start:]]
    yield from carryover


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply `func` to each partition's batches. It may yield any number of column mappings."""
    to_batch = _make_batch_builder(df.sparkSession, schema)
    return df.mapInArrow(lambda batches: map(to_batch, func(batches)), schema)


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply `func` to each chunk of roughly `chunk_bytes` bytes."""
    return map_partitions(
        df, lambda batches: map(func, chunks(batches, chunk_bytes)), schema
    )


def map_groups(
    groups: GroupedData, func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Apply `func` to each group. The caller must ensure that group sizes are bounded."""
    to_batch = _make_batch_builder(groups.session, schema)
    return groups.applyInArrow(lambda group: pa.table(to_batch(func(group))), schema)


def map_cogroups(
    left: GroupedData,
    right: GroupedData,
    func: Callable[[pa.Table, pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Apply `func` to each cogroup. Both sides must be bounded in size, and either may be empty."""
    to_batch = _make_batch_builder(left.session, schema)
    return left.cogroup(right).applyInArrow(
        lambda left_group, right_group: pa.table(
            to_batch(func(left_group, right_group))
        ),
        schema,
    )


def sum_over_chunks(
    df: DataFrame, func: Callable[[pa.RecordBatch], np.ndarray], shape: tuple[int, ...]
) -> np.ndarray:
    """Apply `func` to each chunk and sum the resulting fixed-shape arrays element-wise.

    Partial sums are reduced slice by slice on the executors, so the driver collects only one array.
    """
    size = int(np.prod(shape))
    bounds = np.append(np.arange(0, size, _VALUES_PER_SLICE), size)
    schema = "slice bigint, sums binary"
    to_batch = _make_batch_builder(df.sparkSession, schema)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        total = np.zeros(shape)
        for chunk in chunks(batches):
            total += func(chunk)
        if total.any():
            yield {"slice": bounds[:-1], "sums": binary_rows(total.ravel(), bounds)}

    def sum_slice(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        parts = (
            flatten(batch["sums"], np.float64)[0].reshape(len(batch), -1)
            for batch in batches
        )
        total = sum(part.sum(axis=0) for part in parts)
        yield to_batch({"slice": [key[0].as_py()], "sums": [total.tobytes()]})

    partial_sums_df = map_partitions(df, sum_partition, schema)
    slices = (
        partial_sums_df.groupBy("slice")
        .applyInArrow(sum_slice, schema)
        .toArrow()
        .sort_by("slice")
    )
    if not slices.num_rows:
        return np.zeros(shape)
    return flatten(slices["sums"].combine_chunks(), np.float64)[0].reshape(shape)
