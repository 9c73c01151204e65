"""Date-partitioned CSV deliveries written by Spark: `<folder>/<feed>/day=<yyyyMMdd>/part-*.csv`."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from smeltery.runtime import folders
from smeltery.sources.feeds import SOURCE_FILE, Feed

# Use standard quoting and no trimming so that all values except empty strings round-trip.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Files that average at least this many rows are not worth a shuffle to compact.
_TARGET_ROWS_PER_FILE = 5_000


@dataclass(frozen=True)
class DailyDeliveries:
    """Sink and ingestion source for one feed's daily deliveries in a landing folder."""

    landing: str
    feed: Feed
    renames_files = True

    @property
    def folder(self) -> str:
        return f"{self.landing}/{self.feed.name}"

    def write(self, df: DataFrame, day: Column) -> None:
        """Write one delivery for each `day` in `df`, overwriting only those partitions.

        Each task writes its own file per day. If that would produce small files, the rows are
        rebalanced first, so a typical day gets one file and a large day is split across many.
        """
        output_df = df.select(
            *self.feed.columns, F.date_format(day, "yyyyMMdd").alias("day")
        )
        rows_per_file = output_df.groupBy(F.spark_partition_id(), "day").count()
        if (rows_per_file.agg(F.avg("count")).first()[0] or 0) < _TARGET_ROWS_PER_FILE:
            output_df = output_df.hint("rebalance", "day")
        (
            output_df.write.options(**_CSV_OPTIONS, partitionOverwriteMode="dynamic")
            .partitionBy("day")
            .csv(self.folder, mode="overwrite")
        )

    def read(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        """Read the records, setting `_source_file` to the delivery name `<feed>_<yyyyMMdd>`."""
        return self._load(reader).select(
            *self.feed.columns, self._delivery().alias(SOURCE_FILE)
        )

    def records(self, batch: DataFrame) -> DataFrame:
        return batch

    def days(self, spark: SparkSession) -> list[str]:
        """Return the days that have a delivery, as `yyyyMMdd` in ascending order."""
        return [
            path.rsplit("=", 1)[1]
            for path in folders.glob(spark, f"{self.folder}/day=*")
        ]

    def measure(self, spark: SparkSession) -> DataFrame:
        """Return the `row_count` and `size_bytes` of each `delivery`."""
        file_cols = ["day", "_metadata.file_name", "_metadata.file_size"]
        file_stats = (
            self._load(spark.read)
            .select(file_cols)
            .groupBy("day", "file_name", "file_size")
            .count()
        )
        return file_stats.groupBy(self._delivery().alias("delivery")).agg(
            F.sum("count").alias("row_count"), F.sum("file_size").alias("size_bytes")
        )

    def preview(self, spark: SparkSession, day: str, num_rows: int = 5) -> str:
        """Return the header and first `num_rows` records of a delivery as CSV text."""
        # Use a sentinel null value to distinguish quoted empty strings from missing fields.
        df = self._load(spark.read.option("nullValue", "\0" * 8)).filter(
            F.col("day") == day
        )
        lines = df.select(F.to_csv(F.struct(*self.feed.columns), _CSV_OPTIONS)).take(
            num_rows
        )
        return "".join(
            f"{line}\n" for (line,) in [(",".join(self.feed.columns),), *lines]
        )

    def take_out(self, spark: SparkSession, day: date, target: str) -> None:
        """Move a day's delivery, if it exists, from the landing folder to `target`."""
        partition_path = f"{self.folder}/day={day:%Y%m%d}"
        if folders.exists(spark, partition_path):
            folders.make_folder(spark, target)
            folders.move_file(
                spark, partition_path, f"{target}/{self.feed.name}_{day:%Y%m%d}"
            )

    def _load(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        # Validate headers so that schema drift fails the read instead of misaligning columns.
        reader = reader.options(**_CSV_OPTIONS, multiLine=True, enforceSchema=False)
        return reader.schema(f"{self.feed.schema}, day string").csv(self.folder)

    def _delivery(self) -> Column:
        return F.concat(F.lit(f"{self.feed.name}_"), "day")
