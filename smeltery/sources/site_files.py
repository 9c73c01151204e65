"""Parse the CSV files sent by the sites, which are unquoted and each have their own header.

Spark's CSV reader applies one column order to all the files in a read, but these files reorder,
drop and add columns. They are therefore read as lines, which Spark splits across tasks at any
file size, and each line is joined to its file's header. Throughout, `lines` has the columns
`file_name`, `line_text` and a `line_no` that orders the lines of a file. A leading byte-order mark
is treated as part of the file's encoding, never as part of the first column name.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from smeltery.functions.text import parse_as
from smeltery.operators.joins import lookup_join
from smeltery.operators.ranking import top_n_per_key
from smeltery.runtime.folders import exists
from smeltery.runtime.literals import create_literal_df
from smeltery.runtime.scratch import materialize
from smeltery.sources.feeds import SOURCE_FILE, Feed
from smeltery.sources.landing import source_file_name, read_landed_files

ADDED_FIELDS = "_added"


def read_text(
    reader: DataFrameReader | DataStreamReader, folder: str, *feeds: Feed
) -> DataFrame:
    """Read the given feeds' files as lines, in batch or streaming mode; see `with_line_numbers`."""
    reader = reader.format("text").schema("line_text string").option("lineSep", "\n")
    text_df = read_landed_files(reader, folder, *feeds)
    block_start = F.col("_metadata.file_block_start").alias("block_start")
    return text_df.select(
        source_file_name().alias("file_name"), block_start, "line_text"
    )


def with_line_numbers(text_df: DataFrame) -> DataFrame:
    """Add `line_no` to a `read_text` batch: a struct of split offset and order within the split."""
    line_no = F.struct("block_start", F.monotonically_increasing_id().alias("place"))
    return text_df.select("file_name", line_no.alias("line_no"), "line_text")


def read_lines(spark: SparkSession, folder: str, *feeds: Feed) -> DataFrame:
    """Return the current `lines` of the given feeds' files, or no rows if there are no files."""
    if not exists(spark, folder):
        return create_literal_df(
            spark, [], "file_name string, line_no bigint, line_text string"
        )
    return with_line_numbers(read_text(spark.read, folder, *feeds))


def split_lines(lines: DataFrame) -> DataFrame:
    """Drop lines that are empty or all spaces, and split the rest into `fields`."""
    return lines.filter("trim(line_text) != ''").withColumn(
        "fields", F.split("line_text", ",")
    )


def extract_headers(lines: DataFrame) -> DataFrame:
    """Return each file's first non-blank line as `header_line_no` and `header`."""
    first_lines_df = top_n_per_key(
        lines.filter("trim(line_text) != ''"), ["file_name"], ["line_no"]
    )
    return first_lines_df.selectExpr(
        "file_name", "line_no AS header_line_no", "split(line_text, ',') AS header"
    )


def extract_data_lines(lines: DataFrame, headers_df: DataFrame) -> DataFrame:
    """Return the lines after each header, with their `fields` and their file's `header`."""
    return lookup_join(split_lines(lines), headers_df, ["file_name"]).filter(
        "line_no != header_line_no"
    )


def field(name: str) -> Column:
    """Return a data line's value for the first column called `name`; null if empty or missing."""
    value = F.get("fields", F.array_position("header", name).cast("int") - 1)
    return F.nullif(value, F.lit(""))


def cast_fields(feed: Feed) -> list[Column]:
    """Cast a data line's fields to the feed's schema; unparseable values become null."""
    return [
        parse_as(field(name), data_type).alias(name)
        for name, data_type in feed.layout.items()
    ]


@dataclass(frozen=True)
class SiteFiles:
    """Ingestion source for the `<feed>_*.csv` files in a landing folder."""

    folder: str
    feed: Feed
    renames_files = False

    def read(self, reader: DataStreamReader) -> DataFrame:
        return read_text(reader, self.folder, self.feed)

    def records(self, batch_df: DataFrame) -> DataFrame:
        """Parse a batch of files. Fields not in the schema go into the `_added` map as strings."""
        lines = with_line_numbers(batch_df)
        added_names = F.array_except("header", F.lit(["", *self.feed.columns]))
        added_indices = F.transform(
            "added_names", lambda name: F.array_position("header", name) - 1
        )
        headers_df = materialize(
            extract_headers(lines)
            .withColumn("added_names", added_names)
            .withColumn("added_places", added_indices)
        )
        added_values = F.transform(
            "added_places",
            lambda index: F.nullif(F.get("fields", index.cast("int")), F.lit("")),
        )
        return extract_data_lines(lines, headers_df).select(
            *cast_fields(self.feed),
            F.map_from_arrays("added_names", added_values).alias(ADDED_FIELDS),
            F.col("file_name").alias(SOURCE_FILE),
        )
