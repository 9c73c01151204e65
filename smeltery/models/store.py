"""Versioned storage for fitted models and their quality metrics."""

from pyspark.ml.util import MLWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.sources.tables import Table, new_label


class ModelRun:
    """A single training run stored in `folder`. Earlier runs and their metrics are preserved."""

    def __init__(self, spark: SparkSession, folder: str):
        self.version = new_label()
        self.path = f"{folder}/models/{self.version}"
        self.quality = Table(spark, f"{folder}/quality")

    def store[M: MLWritable](self, model: M) -> M:
        """Save a model and return the reloaded copy, so that scoring uses the persisted model."""
        model.save(self.path)
        return type(model).load(self.path)

    def report(self, metrics: DataFrame) -> None:
        """Append this run's metrics to the quality table."""
        run_metadata = {
            "version": F.lit(self.version),
            "measured_at": F.current_timestamp(),
        }
        self.quality.add(metrics.withColumns(run_metadata), self.version)
