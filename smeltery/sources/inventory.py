"""Collect sizes and row counts for the raw files in the landing folder."""

import re
from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.operators.joins import union_by_name
from smeltery.runtime import folders
from smeltery.runtime.folders import BUFFER_BYTES
from smeltery.runtime.literals import create_literal_df

_FILES_PER_TASK = 32
_FILES_PER_BATCH = 20_000
_LINE_COUNTS_SCHEMA = "file_name string, size_bytes bigint, lines bigint"

# Checksum files that Hadoop creates next to each file Spark writes to a local disk.
_CHECKSUM_FILE_PATTERN = re.compile(r".+/\.[^/]+\.crc")
# Paths that Spark's reader skips, cannot open, or decompresses even without a Hadoop codec.
_UNREADABLE_PATH_PATTERN = re.compile(r"(^|/)[_.]|\._COPYING_$|:|(?i:\.(gzip|zstd))$")
_GLOB_CHAR_PATTERN = re.compile(r"[\\*?\[\]{}]")

type Listing = tuple[tuple[str, int], ...]


def inventory(
    spark: SparkSession, folder: str, bytes_per_task: int = 128 << 20
) -> DataFrame:
    """List every file under `folder` with its size and line count, excluding the header.

    Files in subfolders, such as daily deliveries, are identified by relative path. Empty and hidden
    files are included on every filesystem, since an inventory should surface unexpected files. Only
    hidden folders, which writers use for staging, and Hadoop checksum files are excluded.
    """
    arrow_location = folders.get_arrow_filesystem(spark, folder)
    files = (
        file
        for file in folders.list_files(spark, folder)
        if not _CHECKSUM_FILE_PATTERN.fullmatch(file[0])
    )
    count_dfs = [
        (
            _count_lines_with_arrow(spark, *arrow_location, file_batch, bytes_per_task)
            if arrow_location
            else _count_lines_with_hadoop(spark, folder, file_batch)
        )
        for file_batch in batched(files, _FILES_PER_BATCH)
    ]
    return (
        union_by_name(count_dfs or [create_literal_df(spark, [], _LINE_COUNTS_SCHEMA)])
        .groupBy("file_name", "size_bytes")
        .agg(F.expr("greatest(sum(lines) - 1, 0) AS row_count"))
    )


def _count_lines_with_arrow(
    spark: SparkSession,
    filesystem: FileSystem,
    root: str,
    files: Listing,
    bytes_per_task: int,
) -> DataFrame:
    def count_lines_in_range(file_name: str, size_bytes: int, start: int) -> int:
        end = min(start + bytes_per_task, size_bytes)
        line_count, chunk = 0, b"\n"
        with filesystem.open_input_file(f"{root}/{file_name}") as source:
            for offset in range(start, end, BUFFER_BYTES):
                chunk = source.read_at(min(BUFFER_BYTES, end - offset), offset)
                line_count += chunk.count(b"\n")
        has_unterminated_line = end == size_bytes and not chunk.endswith(b"\n")
        return line_count + has_unterminated_line

    def count_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            line_counts = [
                count_lines_in_range(**byte_range) for byte_range in batch.to_pylist()
            ]
            file_metadata = batch.select(["file_name", "size_bytes"])
            yield file_metadata.append_column(
                "lines", pa.array(line_counts, pa.int64())
            )

    num_partitions = 1 + max(
        sum(size for _, size in files) // bytes_per_task, len(files) // _FILES_PER_TASK
    )
    offsets_expr = f"explode(sequence(0L, greatest(size_bytes - 1, 0), {bytes_per_task}L)) AS start"
    return (
        create_literal_df(spark, files, "file_name string, size_bytes bigint")
        .selectExpr("*", offsets_expr)
        .repartition(num_partitions, "file_name", "start")
        .mapInArrow(count_lines, _LINE_COUNTS_SCHEMA)
    )


def _count_lines_with_hadoop(
    spark: SparkSession, folder: str, files: Listing
) -> DataFrame:
    """Count lines with Spark's reader, using a byte stream for files it cannot read as is."""
    is_compressed = folders.build_compression_predicate(spark)
    non_empty_names = (name for name, size in files if size)
    readable_names = {
        name
        for name in non_empty_names
        if not (_UNREADABLE_PATH_PATTERN.search(name) or is_compressed(name))
    }
    initial_counts = [
        (
            name,
            size,
            (
                _count_lines_from_stream(spark, folder, name)
                if size and name not in readable_names
                else 0
            ),
        )
        for name, size in files
    ]
    initial_counts_df = create_literal_df(spark, initial_counts, _LINE_COUNTS_SCHEMA)
    if not readable_names:
        return initial_counts_df
    paths = [
        _GLOB_CHAR_PATTERN.sub(r"\\\g<0>", f"{folder}/{name}")
        for name in readable_names
    ]
    lines = spark.read.text(paths, lineSep="\n")
    relative_path = F.substring_index(
        "file_path", f"{folders.encode_path(spark, folder)}/", -1
    )
    decoded_path = F.url_decode(F.replace(relative_path, F.lit("+"), F.lit("%2B")))
    reader_counts_df = lines.groupBy(
        "_metadata.file_path", "_metadata.file_size"
    ).count()
    return initial_counts_df.union(
        reader_counts_df.select(decoded_path, "file_size", "count")
    )


def _count_lines_from_stream(spark: SparkSession, folder: str, file_name: str) -> int:
    line_count, chunk = 0, b"\n"
    for chunk in folders.stream_bytes(spark, folder, file_name):
        line_count += chunk.count(b"\n")
    return line_count + (not chunk.endswith(b"\n"))
