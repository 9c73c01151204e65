"""Checks on ingested deliveries, before any cleaning."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from smeltery.functions.dates import to_utc_date
from smeltery.operators.joins import lookup_join
from smeltery.operators.ranking import latest_per_key
from smeltery.runtime.literals import create_literal_df
from smeltery.sources.feeds import CUSTOMERS, INGESTED_AT, ORDERS, SOURCE_FILE, Feed

# SQL predicate that identifies a defective row in each feed.
DEFECT_CONDITIONS = {CUSTOMERS: "coalesce(email, '') = ''", ORDERS: "amount < 0"}

# Inclusive upper bounds of the amount histogram bins; two extra bins hold larger and missing amounts.
AMOUNT_BOUNDS = (0, 100, 500, 1000, 5000)


def count_defects(feed: Feed, raw: DataFrame) -> DataFrame:
    """Count each file's total rows and the rows that match the feed's defect condition."""
    return raw.groupBy(SOURCE_FILE).agg(
        F.count("*").alias("row_count"),
        F.count_if(F.expr(DEFECT_CONDITIONS[feed])).alias("defect_count"),
    )


def calendar(feed: Feed, raw: DataFrame) -> DataFrame:
    """Mark each day from a feed's first to its last file as on time, late or missing."""
    date_parts = (
        F.regexp_extract(
            SOURCE_FILE, rf"\A{feed.name}_(\d{{4}})(\d\d)(\d\d)", group_index
        )
        for group_index in (1, 2, 3)
    )
    daily_df = (
        raw.groupBy(SOURCE_FILE)
        .agg(F.count("*").alias("rows"), F.min(INGESTED_AT).alias("loaded_at"))
        .groupBy(F.concat_ws("-", *date_parts).try_cast("date").alias("day"))
        .agg(
            F.sum("rows").alias("rows"),
            to_utc_date(F.min("loaded_at")).alias("loaded_on"),
        )
        .filter("day IS NOT NULL")
    )
    # The unpartitioned window sees only one row per day. Explode each row to fill the date gap after it.
    return (
        daily_df.withColumn("next_day", F.lead("day").over(Window.orderBy("day")))
        .selectExpr(
            "*", "explode(sequence(day, coalesce(next_day - 1, day))) AS delivery_date"
        )
        .selectExpr(
            "delivery_date",
            "if(delivery_date = day, rows, 0) AS row_count",
            "if(delivery_date = day, datediff(loaded_on, day), NULL) AS delay_days",
            "if(delivery_date > day, 'missing', if(loaded_on > day, 'late', 'on_time')) AS state",
        )
    )


def count_replayed_records(feed: Feed, raw: DataFrame) -> DataFrame:
    """Count each file's distinct records that were first ingested from another file, by origin file."""
    # Deduplicate first, so each partition of both windows has at most one row per file.
    first_occurrence = F.min(F.struct("first_at", SOURCE_FILE)).over(
        Window.partitionBy(feed.columns)
    )
    return (
        raw.groupBy(*feed.columns, SOURCE_FILE)
        .agg(F.min(INGESTED_AT).alias("first_at"))
        .select(SOURCE_FILE, first_occurrence[SOURCE_FILE].alias("origin_file"))
        .groupBy(SOURCE_FILE, "origin_file")
        .agg(F.count("*").alias("shared_records"))
        .withColumn(
            "file_records",
            F.sum("shared_records").over(Window.partitionBy(SOURCE_FILE)),
        )
        .filter(f"origin_file != {SOURCE_FILE}")
        .selectExpr("*", "shared_records / file_records AS shared_share")
    )


def tie_conflicts(feed: Feed, raw: DataFrame) -> DataFrame:
    """Find the keys whose latest rows have the same ingestion timestamp but different values."""
    join_keys = [feed.key, INGESTED_AT]
    # Counting is cheap and filters out nearly all keys before any values are compared.
    counts_df = raw.groupBy(join_keys).agg(F.count("*").alias("tied_rows"))
    ties_df = latest_per_key(counts_df, [feed.key], [INGESTED_AT]).filter(
        "tied_rows > 1"
    )
    return (
        lookup_join(raw, ties_df, join_keys, match_nulls=True)
        .groupBy(F.col(feed.key).alias("record_id"), INGESTED_AT, "tied_rows")
        .agg(
            F.count_distinct(F.struct(*feed.columns)).alias("variants"),
            F.count_distinct(SOURCE_FILE).alias("files"),
        )
        .filter("variants > 1")
    )


def cells(feed: Feed, raw: DataFrame, *id_columns: str) -> DataFrame:
    """Unpivot the feed's columns into one row per field, with its `column_name` and string `value`."""
    # Adding zero normalizes -0.0 to 0.0; otherwise they would be cast to different strings.
    cast_exprs = [
        f"string({name}{' + 0.0D' if data_type == 'double' else ''}) AS {name}"
        for name, data_type in feed.layout.items()
    ]
    return raw.selectExpr(*id_columns, *cast_exprs).unpivot(
        list(id_columns), feed.columns, "column_name", "value"
    )


def profile_columns(feed: Feed, raw: DataFrame) -> DataFrame:
    """Compute exact null, blank, distinct and most-frequent-value counts for each column."""
    stats_df = (
        cells(feed, raw)
        .groupBy("column_name", "value")
        .agg(F.count("*").alias("rows"))
        .groupBy("column_name")
        .agg(
            F.expr("sum(rows) AS row_count"),
            F.expr("sum(rows) FILTER (WHERE value IS NULL) AS null_count"),
            F.expr("count(value) AS distinct_count"),
            F.expr("max(rows) FILTER (WHERE value IS NOT NULL) AS top_value_count"),
            F.expr("sum(rows) FILTER (WHERE trim(value) = '') AS blank_count"),
            F.expr("max(length(value)) AS max_length"),
        )
    )
    schema_df = create_literal_df(
        raw.sparkSession, feed.layout.items(), "column_name string, type string"
    )
    count_columns = ("row_count", "null_count", "distinct_count", "top_value_count")
    return schema_df.join(stats_df, "column_name", "left").selectExpr(
        "column_name",
        *(f"coalesce({name}, 0) AS {name}" for name in count_columns),
        "if(type = 'string', coalesce(blank_count, 0), NULL) AS blank_count",
        "if(type = 'string', max_length, NULL) AS max_length",
    )


def compute_amount_drift(raw_orders: DataFrame, threshold: float = 0.25) -> DataFrame:
    """Compute the population stability index (PSI) of each file's amounts against all other files.

    Add-one smoothing of both distributions keeps the index finite when a bin is empty.
    """
    num_bins = len(AMOUNT_BOUNDS) + 2
    bin_index_expr = " + ".join(f"int(amount > {bound})" for bound in AMOUNT_BOUNDS)
    bin_expr = (
        f"if(amount IS NULL OR isnan(amount), {num_bins - 1}, {bin_index_expr}) AS band"
    )
    bin_counts_sql = ", ".join(
        f"count_if(band = {bin_index})" for bin_index in range(num_bins)
    )
    file_bins_df = (
        raw_orders.selectExpr(SOURCE_FILE, bin_expr)
        .groupBy(SOURCE_FILE)
        .agg(
            F.count("*").alias("row_count"),
            F.expr(f"array({bin_counts_sql}) AS histogram"),
        )
        .selectExpr(
            SOURCE_FILE, "row_count", "posexplode(histogram) AS (band, in_band)"
        )
    )
    bin_totals_df = file_bins_df.groupBy("band").agg(
        F.sum("in_band").alias("all_in_band"), F.sum("row_count").alias("all_rows")
    )
    return (
        file_bins_df.join(F.broadcast(bin_totals_df), "band")
        .selectExpr(
            "*",
            f"(in_band + 1) / (row_count + {num_bins}) AS own",
            f"(all_in_band - in_band + 1) / (all_rows - row_count + {num_bins}) AS others",
        )
        .groupBy(SOURCE_FILE, "row_count")
        .agg(F.expr("sum((own - others) * ln(own / others)) AS stability_index"))
        .withColumn("drifted", F.col("stability_index") > threshold)
    )
