"""Write lines to the landing folder as files with exact names."""

import shutil
from itertools import batched
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from smeltery.runtime.folders import (
    BUFFER_BYTES,
    glob,
    concat_files,
    move_file,
    get_arrow_filesystem,
    passing_folder,
)
from smeltery.runtime.session import run_concurrently


def land_files(lines: DataFrame, folder: str, lines_per_piece: int = 100_000) -> None:
    """Write `lines` as one UTF-8 file per `file_name`, in `line_no` order.

    Each file is published atomically by a rename and overwrites any file with the same name.
    """
    name = F.col("file_name")
    invalid_name_error = F.raise_error(F.concat(F.lit("Not a plain file name: "), name))
    validated_name = F.when(
        name.contains("/") | name.isin("", ".", ".."), invalid_name_error
    ).otherwise(name)
    lines = lines.select(validated_name.alias("file_name"), "line_no", "line_text")
    if arrow_location := get_arrow_filesystem(lines.sparkSession, folder):
        _write_chunks_with_arrow(lines, *arrow_location, lines_per_piece)
    else:
        _write_chunks_with_hadoop(lines, folder, lines_per_piece)


def _write_chunks_with_arrow(
    lines: DataFrame, filesystem: FileSystem, root: str, lines_per_piece: int
) -> None:
    """Sort, encode and write bounded-size chunks in parallel, regardless of file size.

    Only the final concatenation is sequential. Every task is safe to retry.
    """
    staging_dir = f"{root}/_staging-{uuid4().hex}"

    def write_chunk(chunk: pa.Table) -> pa.Table:
        path = f"{staging_dir}/{uuid4().hex}"
        text = "\n".join(chunk.sort_by("line_no")["line_text"].to_pylist()) + "\n"
        with filesystem.open_output_stream(path) as target:
            target.write(text.encode())
        return (
            chunk.select(["file_name", "piece"])
            .slice(0, 1)
            .append_column("path", [[path]])
        )

    def assemble_file(chunks: pa.Table) -> pa.Table:
        assembled_path = f"{staging_dir}/{uuid4().hex}"
        with filesystem.open_output_stream(assembled_path) as target:
            for path in chunks.sort_by("piece")["path"].to_pylist():
                with filesystem.open_input_stream(path) as source:
                    shutil.copyfileobj(source, target, BUFFER_BYTES)
        filesystem.move(assembled_path, f"{root}/{chunks['file_name'][0].as_py()}")
        return chunks.select(["file_name"]).slice(0, 1)

    filesystem.create_dir(staging_dir)
    try:
        (
            lines.withColumn("piece", F.expr(f"line_no div {lines_per_piece}"))
            .groupBy("file_name", "piece")
            .applyInArrow(write_chunk, "file_name string, piece bigint, path string")
            .groupBy("file_name")
            .applyInArrow(assemble_file, "file_name string")
            .write.format("noop")
            .mode("append")
            .save()
        )
    finally:
        filesystem.delete_dir(staging_dir)


def _write_chunks_with_hadoop(
    lines: DataFrame, folder: str, lines_per_piece: int
) -> None:
    """Write the same chunks with Spark's writer, for filesystems that Arrow cannot access."""
    spark = lines.sparkSession
    lines = lines.withColumn("file", F.sha2("file_name", 256))
    sorted_df = (
        lines.withColumn("piece", F.expr(f"line_no div {lines_per_piece}"))
        .repartition("file", "piece")
        .sortWithinPartitions("file", "piece", "line_no")
    )

    def parse_chunk_index(path: str) -> int:
        return int(path.split("/")[-2].removeprefix("piece="))

    def publish_file(file_row: Row) -> None:
        chunk_paths = glob(
            spark, f"{staging_dir}/files/file={file_row.file}/piece=*/part-*"
        )
        assembled_path = chunk_paths[0]
        if len(chunk_paths) > 1:
            assembled_path = f"{staging_dir}/{file_row.file}"
            concat_files(
                spark, sorted(chunk_paths, key=parse_chunk_index), assembled_path
            )
        move_file(spark, assembled_path, f"{folder}/{file_row.file_name}")

    with passing_folder(spark, folder, "_staging") as staging_dir:
        writer = sorted_df.select("file", "piece", "line_text").write.partitionBy(
            "file", "piece"
        )
        writer.option("maxRecordsPerFile", 0).text(f"{staging_dir}/files", lineSep="\n")
        for file_batch in batched(
            lines.select("file", "file_name").distinct().toLocalIterator(), 64
        ):
            run_concurrently(spark, publish_file, file_batch)
