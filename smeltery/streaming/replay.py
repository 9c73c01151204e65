"""Replay stored datasets through a streaming job."""

from collections.abc import Callable, Sequence
from math import ceil
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.runtime.folders import get_size_bytes
from smeltery.runtime.scratch import new_scratch_path
from smeltery.runtime.session import settings, run_concurrently
from smeltery.sources.datasets import dataset_path, read_dataset
from smeltery.streaming.jobs import StreamJob

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_MIN_BYTES_PER_PARTITION = 512 << 10
_SHUFFLE_PARTITIONS_LOCK = Lock()


def replay_dataset(
    spark: SparkSession, data_dir: str, name: str, batches: int = 3
) -> DataFrame:
    """Stream all rows of a dataset in about `batches` micro-batches, in no particular order.

    A file source cannot split a file across batches, so a dataset with too few files is first
    rewritten into more.
    """
    df = read_dataset(spark, data_dir, name)
    path = dataset_path(data_dir, name)
    options = {"recursiveFileLookup": True}
    num_files = len(df.inputFiles())
    if num_files < batches:
        path = new_scratch_path(spark, name)
        bucket = F.monotonically_increasing_id() % batches
        df.withColumn("hand", bucket).write.partitionBy("hand").parquet(path)
        num_files = len(
            spark.read.schema(df.schema).options(**options).parquet(path).inputFiles()
        )
    if not num_files:
        # An empty file triggers one empty batch, which lets the job create its tables.
        df.write.mode("append").parquet(path)
    options["maxFilesPerTrigger"] = max(1, ceil(num_files / batches))
    return spark.readStream.schema(df.schema).options(**options).parquet(path)


def run_streaming_job(
    spark: SparkSession,
    data_dir: str,
    dataset_names: Sequence[str],
    build_job: Callable[..., StreamJob],
) -> DataFrame:
    """Run `build_job(*streams, folder)` to completion over the datasets and return its result.

    Adaptive query execution cannot coalesce streaming partitions, and each partition commits
    state in every batch, so the shuffle partition count is reduced for small datasets.
    """
    streams = run_concurrently(
        spark, lambda name: replay_dataset(spark, data_dir, name), dataset_names
    )
    job = build_job(*streams, new_scratch_path(spark, "stream"))
    total_bytes = sum(
        get_size_bytes(spark, dataset_path(data_dir, name)) for name in dataset_names
    )
    with _SHUFFLE_PARTITIONS_LOCK:
        num_partitions = min(
            int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY)),
            2 + total_bytes // _MIN_BYTES_PER_PARTITION,
        )
        with settings(spark, {_SHUFFLE_PARTITIONS_KEY: str(num_partitions)}):
            query = job.start(availableNow=True)
    query.awaitTermination()
    return job.read()
