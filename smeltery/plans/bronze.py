"""Bronze: exactly-once ingestion of raw rows, with their source file and ingestion time."""

from collections.abc import Callable
from datetime import UTC, datetime
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from smeltery.operators.joins import lookup_join
from smeltery.runtime.folders import exists, make_folder
from smeltery.runtime.literals import create_literal_df
from smeltery.runtime.sinks import create_foreach_batch_writer
from smeltery.sources.feeds import INGESTED_AT, SOURCE_FILE, Feed
from smeltery.sources.tables import Table, new_label
from smeltery.sources.warehouse import CatalogTable, Warehouse

# A file stream skips files that are this much older than its newest. The default is a week.
_MAX_FILE_AGE = "36500d"


class FileSource(Protocol):
    """A format-specific reader for one feed's landing files.

    If `renames_files` is set, a rewritten delivery gets new file names and looks new to the stream.
    """

    feed: Feed
    folder: str
    renames_files: bool

    def read(self, reader: DataStreamReader) -> DataFrame:
        """Return a streaming DataFrame of the raw file contents."""

    def records(self, batch_df: DataFrame) -> DataFrame:
        """Parse a micro-batch of that stream into feed records, with `_source_file`."""


def bronze_table(warehouse: Warehouse, feed: Feed) -> CatalogTable:
    description = f"Raw {feed.name} as delivered, with source file and ingest time"
    return warehouse.table("bronze", feed.name, description)


def get_load_series_id(table: Table) -> str | None:
    """Return the ID shared by all loads since the last full refresh, or None before any load."""
    return next((label.partition("-")[0] for label in table.parts()), None)


def get_loaded_files(warehouse: Warehouse, feed: Feed) -> DataFrame:
    """Return each `_source_file` loaded since the last full refresh.

    Files are tracked in a small manifest table, so only unrecorded loads have to be scanned.
    """
    bronze = bronze_table(warehouse, feed)
    manifest = Table(
        warehouse.spark,
        f"{warehouse.checkpoints(feed.name)}/{get_load_series_id(bronze)}-files",
    )
    for label in bronze.parts().keys() - manifest.parts().keys():
        manifest.add(bronze.read_part(label).select(SOURCE_FILE).distinct(), label)
    return manifest.read()


def ingest(
    warehouse: Warehouse,
    source: FileSource,
    *,
    full_refresh: bool = False,
    ingested_at: datetime | None = None,
    after_write: Callable[[], None] | None = None,
) -> DataFrame:
    """Append all new files to the feed's bronze table, stop the stream, and return the table.

    Files are tracked by name, so a rewrite is ignored until `full_refresh` reloads everything.

    Loads are labelled `<series>-<batch>`, and the series ID also names the stream's checkpoint. A
    full refresh starts a new series, whose first load replaces the table. Data and checkpoint
    therefore switch atomically, and a full refresh that stops early changes neither.

    `after_write` is called after the write but before the checkpoint commit. If the run stops
    there, the next one replays the batch, finds its label and skips the duplicate write.
    """
    spark, feed = warehouse.spark, source.feed
    table = bronze_table(warehouse, feed)
    series_id = (
        new_label() if full_refresh else get_load_series_id(table) or new_label()
    )
    checkpoint = f"{warehouse.checkpoints(feed.name)}/{series_id}"
    has_loads = any(
        label.removeprefix(f"{series_id}-").isdigit() for label in table.parts()
    )
    if has_loads and not exists(spark, f"{checkpoint}/offsets"):
        raise FileNotFoundError(
            f"The progress of {table.name} is gone; it needs a full refresh."
        )
    ingest_time = F.lit(ingested_at or datetime.now(UTC))

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        label = f"{series_id}-{batch_id}"
        if get_load_series_id(table) != series_id:
            table.replace(
                source.records(batch_df).withColumn(INGESTED_AT, ingest_time), label
            )
        elif label not in table.parts():
            records = source.records(batch_df).withColumn(INGESTED_AT, ingest_time)
            if source.renames_files:
                records = lookup_join(
                    records, get_loaded_files(warehouse, feed), [SOURCE_FILE], "anti"
                )
            if not (source.renames_files and records.isEmpty()):
                table.add(records, label)
        if after_write:
            after_write()

    make_folder(spark, source.folder)
    stream_df = source.read(spark.readStream.option("maxFileAge", _MAX_FILE_AGE))
    create_foreach_batch_writer(stream_df, write_batch, checkpoint).trigger(
        availableNow=True
    ).start().awaitTermination()
    if get_load_series_id(table) != series_id:
        table.replace(
            create_literal_df(spark, [], feed.raw_schema), f"{series_id}-empty"
        )
    table.register()
    return table.read()
