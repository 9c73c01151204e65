"""Shared utilities for streaming jobs."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from smeltery.operators.joins import union_by_name
from smeltery.runtime.sinks import create_foreach_batch_writer
from smeltery.sources.feeds import Feed
from smeltery.sources.tables import KeyedTable


@dataclass(frozen=True)
class StreamJob:
    """A stream of `changes`, with callbacks to `store` a labelled batch and `read` the result.

    Tables and the checkpoint are both stored in `folder`. A job recreated on the same folder
    resumes from the checkpoint, replaying at most its last batch under the same label.
    """

    folder: str
    changes: DataFrame
    store: Callable[[DataFrame, str], object]
    read: Callable[[], DataFrame]

    def start(self, **trigger_options) -> StreamingQuery:
        """Start the job with the given trigger options, such as `processingTime="1 minute"`."""

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            self.store(batch_df, f"batch-{batch_id}")

        writer = create_foreach_batch_writer(
            self.changes, write_batch, f"{self.folder}/checkpoint"
        )
        return writer.outputMode("update").trigger(**trigger_options).start()

    def catch_up(self) -> DataFrame:
        """Process all available data, stop, and return the stored result."""
        self.start(availableNow=True).awaitTermination()
        return self.read()


def upsert(
    table: KeyedTable, batch_df: DataFrame, label: str, deleted: Column | None = None
) -> None:
    """Merge the output of a stateful batch into `table`."""
    if not table.merge(batch_df, label, deleted):
        # The batch was committed before a restart, but must still be consumed to advance the state.
        batch_df.write.format("noop").mode("append").save()


def create_upsert_job(
    folder: str, changes_df: DataFrame, keys: list[str], deleted: Column | None = None
) -> StreamJob:
    """Build a job that upserts a streaming aggregate into a table, writing only changed keys."""
    table = KeyedTable(changes_df.sparkSession, f"{folder}/table", keys)
    return StreamJob(
        folder,
        changes_df,
        lambda batch_df, label: upsert(table, batch_df, label, deleted),
        table.read,
    )


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the first batch that contains it.

    `dropDuplicates` would shuffle all duplicates of a row to one task. This pre-aggregates them
    instead, and treats a row as new when all its occurrences are in the current batch.
    """
    return (
        stream_df.withColumn("_batch", F.current_timestamp())
        .groupBy(stream_df.columns)
        .agg(F.expr("min(_batch) = max(_batch) AS _is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )


def union_feed_streams(streams: Mapping[Feed, DataFrame]) -> DataFrame:
    """Union the streams of several feeds, adding each row's feed name as `entity`."""
    return union_by_name(
        df.withColumn("entity", F.lit(feed.name)) for feed, df in streams.items()
    )
