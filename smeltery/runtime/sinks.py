"""Streaming sinks that pass micro-batches to a Python function."""

from collections.abc import Callable
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

# PySpark initializes its callbacks on the first `foreachBatch` call, which is not thread-safe.
_CALLBACK_SETUP_LOCK = Lock()


def create_foreach_batch_writer(
    stream: DataFrame, write_batch: Callable[[DataFrame, int], None], checkpoint: str
) -> DataStreamWriter:
    """Return a checkpointed writer that calls `write_batch` with each micro-batch and its ID."""
    with _CALLBACK_SETUP_LOCK:
        return stream.writeStream.foreachBatch(write_batch).option(
            "checkpointLocation", checkpoint
        )
