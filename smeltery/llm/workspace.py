"""Checkpointing for the intermediate results of a multi-step job."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from smeltery.runtime.scratch import temporary_scratch_folder
from smeltery.runtime.session import settings

# Once a step is checkpointed, its shuffle files are no longer needed.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


class Workspace:
    """Checkpoints steps to shared storage, so that losing an executor recomputes at most one step."""

    def __init__(self, folder: str):
        self._paths = (f"{folder}/step-{number}" for number in count())

    def store(self, df: DataFrame) -> DataFrame:
        """Write `df` to Parquet and read it back, truncating its lineage."""
        path = next(self._paths)
        df.write.parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)

    def store_measured(self, df: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
        """Checkpoint `df` and compute the global aggregate `metric` in the same pass."""
        observation = Observation()
        stored = self.store(df.observe(observation, metric.alias("measure")))
        return stored, observation.get["measure"]

    def store_counted(self, df: DataFrame) -> tuple[DataFrame, int]:
        return self.store_measured(df, F.count("*"))


@contextmanager
def workspace(spark: SparkSession, purpose: str) -> Iterator[Workspace]:
    """Open a temporary workspace. Results needed after the context exits must be materialized."""
    with settings(spark, _SHUFFLE_CLEANUP_CONF), temporary_scratch_folder(
        spark, purpose
    ) as folder:
        yield Workspace(folder)
