"""Read the landing folder, which holds plain text files under their original names.

An archive of the folder has one row per line of each version of a file: `file_name`,
`landed_at`, `line_no` and `line_text`.
"""

from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from smeltery.operators.joins import lookup_join
from smeltery.runtime.folders import encode_path
from smeltery.runtime.scratch import materialize
from smeltery.sources.feeds import FEEDS, Feed

_UNFILTERED_READ_OPTIONS = {
    # Without recursive lookup, a file name containing a character such as `[` makes a file stream
    # read all the other files in its batch twice.
    "recursiveFileLookup": True,
    # On a local disk Hadoop looks for a checksum file, and fails if the name has a colon.
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": True,
}


def read_landed_files(
    reader: DataFrameReader | DataStreamReader, folder: str, *feeds: Feed
) -> DataFrame:
    """Load the given feeds' `<feed>_*.csv` files from the shared folder, excluding subfolders."""
    feed_names = ",".join(feed.name for feed in feeds)
    df = reader.options(
        **_UNFILTERED_READ_OPTIONS, pathGlobFilter=f"{{{feed_names}}}_*.csv"
    ).load(folder)
    top_level_path = F.concat(
        F.lit(f"{encode_path(df.sparkSession, folder)}/"), "_metadata.file_name"
    )
    return df.filter(F.endswith("_metadata.file_path", top_level_path))


def source_file_name() -> Column:
    """Return the base name of each row's source file."""
    # Spark percent-encodes the name, but leaves plus signs unencoded.
    return F.expr("""if(contains(_metadata.file_name, '%'),
              url_decode(replace(_metadata.file_name, '+', '%2B')),
              _metadata.file_name)""")


def is_feed_file(feed: Feed) -> Column:
    """Return whether `file_name` matches `<feed>_*.csv`."""
    file_name = F.col("file_name")
    return file_name.startswith(f"{feed.name}_") & file_name.endswith(".csv")


def filter_feed_files(lines: DataFrame) -> DataFrame:
    """Keep the rows whose `file_name` belongs to a feed, and add the feed name as `entity`."""
    entity = F.coalesce(*(F.when(is_feed_file(feed), feed.name) for feed in FEEDS))
    return lines.withColumn("entity", entity).filter("entity IS NOT NULL")


def get_latest_file_versions(archive_df: DataFrame) -> DataFrame:
    """Return the lines of each file's latest version, since a rewrite replaces the whole file."""
    latest_df = archive_df.groupBy("file_name").agg(
        F.max("landed_at").alias("landed_at")
    )
    return lookup_join(
        archive_df, materialize(latest_df), ["file_name", "landed_at"], "semi"
    )


def get_latest_file_versions_without_bom(archive_df: DataFrame) -> DataFrame:
    """Like `get_latest_file_versions`, but strip the byte-order mark as a file reader would."""
    first_lines_df = archive_df.groupBy("file_name").agg(
        F.expr("max(struct(landed_at, -line_no AS up)) AS top")
    )
    first_lines_df = first_lines_df.selectExpr(
        "file_name", "top.landed_at", "-top.up AS first_line_no"
    )
    has_bom = (F.col("line_no") == F.col("first_line_no")) & F.col(
        "line_text"
    ).startswith("\ufeff")
    return (
        lookup_join(archive_df, materialize(first_lines_df), ["file_name", "landed_at"])
        .withColumn("line_text", F.substr("line_text", F.when(has_bom, 2).otherwise(1)))
        .drop("first_line_no")
    )
