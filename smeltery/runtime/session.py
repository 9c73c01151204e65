"""Spark session setup and concurrent execution of independent jobs within a session."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording the Python call site of every column expression slows plan building severalfold.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One refresh generates more classes than the default 100, and the next would recompile them.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Streaming state grows with the number of keys, so on a cluster it is stored off-heap.
CLUSTER_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# In local mode, fixed overhead dominates. These settings avoid listing folders with a Spark
# job, zeroing large memory pages for tiny sorts, and spawning a process per checksum or rename.
LOCAL_SETTINGS = {
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
    "spark.buffer.pageSize": "2m",
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    ),
}


def _build_session(config: Mapping[str, str]) -> SparkSession:
    return (
        SparkSession.builder.appName("smeltery")
        .config(map={**SETTINGS, **config})
        .getOrCreate()
    )


def get_cluster_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Return a session on the cluster configured by `spark-submit`."""
    return _build_session({**CLUSTER_SETTINGS, **(overrides or {})})


def get_local_session(
    cores: int, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a local-mode session with one shuffle partition per core."""
    parallelism = {
        "spark.master": f"local[{cores}]",
        "spark.sql.shuffle.partitions": str(cores),
    }
    return _build_session({**LOCAL_SETTINGS, **parallelism, **(overrides or {})})


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Override session settings and restore them when the context exits."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_concurrently[T, R](
    spark: SparkSession, job: Callable[[T], R], items: Iterable[T]
) -> list[R]:
    """Run `job` on a few items in a thread pool, wait for all, and raise the first failure."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    return [future.result() for future in futures]
