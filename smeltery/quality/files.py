"""Checks on landed CSV files, before ingestion."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.functions.dates import to_utc_date
from smeltery.functions.text import parse_as
from smeltery.operators.joins import lookup_join, union_by_name
from smeltery.operators.ranking import top_n_per_key
from smeltery.runtime.scratch import materialize
from smeltery.runtime.session import run_concurrently
from smeltery.sources.feeds import FEEDS, SOURCE_FILE, Feed
from smeltery.sources.landing import is_feed_file, filter_feed_files
from smeltery.sources.site_files import (
    extract_data_lines,
    field,
    extract_headers,
    cast_fields,
)
from smeltery.sources.warehouse import Warehouse

_REASON_FOR_TYPE = {"double": "bad_amount", "date": "bad_date"}


def preview_latest(lines: DataFrame, num_rows: int = 5) -> DataFrame:
    """Return the header and first `num_rows` lines of each file from each feed's latest landing date."""
    feed_lines_df = filter_feed_files(lines).withColumn("day", to_utc_date("landed_at"))
    latest_dates_df = feed_lines_df.groupBy("entity").agg(F.max("day").alias("day"))
    latest_lines_df = lookup_join(
        feed_lines_df, F.broadcast(latest_dates_df), ["entity", "day"], "semi"
    )
    preview_df = top_n_per_key(
        latest_lines_df, ["file_name"], ["line_no"], num_rows + 1
    )
    return preview_df.select("file_name", "line_no", "entity", "line_text")


def validate_lines(lines: DataFrame, headers: DataFrame, feed: Feed) -> DataFrame:
    """Return a feed's data lines, each with its first rejection `reason`, or null if it is valid."""
    field_count_diff = F.array_size("fields") - F.array_size("header")
    reason = F.when(field_count_diff < 0, "too_few_fields").when(
        field_count_diff > 0, "too_many_fields"
    )
    for name, data_type in feed.layout.items():
        if data_type in _REASON_FOR_TYPE:
            parse_failed = (
                field(name).isNotNull() & parse_as(field(name), data_type).isNull()
            )
            reason = reason.when(parse_failed, _REASON_FOR_TYPE[data_type])
    return extract_data_lines(lines.filter(is_feed_file(feed)), headers).withColumn(
        "reason", reason
    )


def quarantine_malformed_lines(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Write each feed's valid rows to bronze, and quarantine and return the malformed lines."""
    headers = materialize(extract_headers(filter_feed_files(lines)))
    validated_by_feed = {feed: validate_lines(lines, headers, feed) for feed in FEEDS}
    quarantine_table = warehouse.table(
        "audit", "malformed_lines", "Landed lines for senders to correct"
    )
    malformed_df = union_by_name(validated_by_feed.values()).filter(
        "reason IS NOT NULL"
    )
    dfs_by_table = {
        quarantine_table: malformed_df.select(
            "file_name", "line_no", "reason", "line_text"
        )
    }
    for feed in FEEDS:
        description = f"The {feed.name} from well-formed landed lines"
        dfs_by_table[
            warehouse.table("bronze", f"accepted_{feed.name}", description)
        ] = (
            validated_by_feed[feed]
            .filter("reason IS NULL")
            .select(
                *cast_fields(feed), F.col("file_name").alias(SOURCE_FILE), "line_no"
            )
        )
    run_concurrently(
        warehouse.spark, lambda table: table.replace(dfs_by_table[table]), dfs_by_table
    )
    return quarantine_table.read()


def rewrites(archive: DataFrame) -> DataFrame:
    """Compare the first and latest versions of each rewritten feed file.

    Incremental loading ignores rewrites, so one that changes lines requires a full refresh.
    Lines are compared as multisets: order is ignored, but duplicates count.
    """
    rewritten_files_df = (
        filter_feed_files(archive)
        .groupBy("file_name")
        .agg(
            F.count_distinct("landed_at").alias("versions"),
            F.min("landed_at").alias("first_landed_at"),
            F.max("landed_at").alias("last_landed_at"),
        )
        .filter("versions > 1")
    )
    count_diff_expr = (
        "count_if(landed_at = last_landed_at) - count_if(landed_at = first_landed_at)"
    )
    return (
        lookup_join(archive, materialize(rewritten_files_df), ["file_name"])
        .groupBy(*rewritten_files_df.columns, "line_text")
        .agg(F.expr(f"{count_diff_expr} AS gained"))
        .groupBy(rewritten_files_df.columns)
        .agg(
            F.expr("sum(greatest(gained, 0)) AS added_lines"),
            F.expr("sum(greatest(-gained, 0)) AS removed_lines"),
        )
    )
