"""Working space in the shared folder that the cluster names in `spark.checkpoint.dir`.

Intermediate results are written there as Parquet. They outlive any executor, and because their
size on disk is known, Spark broadcasts them only when they really are small.
"""

import tempfile
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from pathlib import Path
from typing import Any
from uuid import uuid4

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from smeltery.runtime.folders import make_temporary_folder, passing_folder

# Maps each shared folder to this process's scratch root within it.
_scratch_roots: dict[str, str] = {}


def _shared_folder(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    return Path(tempfile.gettempdir()).as_uri()


def _get_scratch_root(spark: SparkSession) -> str:
    shared_dir = _shared_folder(spark)
    if shared_dir not in _scratch_roots:
        _scratch_roots[shared_dir] = make_temporary_folder(
            spark, shared_dir, f"smeltery-{uuid4().hex}"
        )
    return _scratch_roots[shared_dir]


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in shared storage that is cleaned up when the application exits."""
    return f"{_get_scratch_root(spark)}/{purpose}-{uuid4().hex[:12]}"


def temporary_scratch_folder(
    spark: SparkSession, purpose: str
) -> AbstractContextManager[str]:
    """Return a context manager that creates a folder in shared storage and deletes it on exit."""
    return passing_folder(spark, _get_scratch_root(spark), purpose)


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to scratch storage and read them back to truncate their lineage."""
    spark = rows.sparkSession
    path = new_scratch_path(spark, "step")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `rows` and collect global aggregate metrics in the same pass."""
    observation = Observation()
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    return materialize(rows.observe(observation, *metric_cols)), observation.get


@contextmanager
def kept_on_disk(rows: DataFrame) -> Iterator[None]:
    """Eagerly persist `rows` to executor disks and unpersist them when the context exits.

    This uses no storage memory and leaves no files in shared storage. Lost partitions are
    recomputed.
    """
    rows.persist(StorageLevel.DISK_ONLY)
    try:
        # Populate the cache now so that concurrent readers do not each compute the rows.
        rows.count()
        yield
    finally:
        rows.unpersist(blocking=True)
