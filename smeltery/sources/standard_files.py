"""Read landed CSV files that conform to their feed's schema, using Spark's built-in CSV reader."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamReader

from smeltery.sources.feeds import SOURCE_FILE, Feed
from smeltery.sources.landing import source_file_name, read_landed_files


@dataclass(frozen=True)
class StandardFiles:
    """Ingestion source for the `<feed>_*.csv` files in a landing folder.

    Unlike `SiteFiles`, this supports quoted fields and any line ending. However, every header must
    match the feed's schema: a mismatch fails ingestion rather than misaligning columns.
    """

    folder: str
    feed: Feed
    renames_files = False

    def read(self, reader: DataStreamReader) -> DataFrame:
        reader = reader.format("csv").options(
            header=True, escape='"', enforceSchema=False
        )
        df = read_landed_files(reader.schema(self.feed.schema), self.folder, self.feed)
        return df.withColumn(SOURCE_FILE, source_file_name())

    def records(self, batch_df: DataFrame) -> DataFrame:
        return batch_df
