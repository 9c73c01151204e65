"""End-to-end table-building jobs that run against a dataset directory.

Each query writes its files and tables to a new temporary location and reads its result from there.
"""

from contextlib import suppress
from datetime import date, datetime, timedelta

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.functions.dates import utc_datetime, to_utc_date
from smeltery.operators.expectations import DROP, Expectation
from smeltery.operators.joins import lookup_join, union_by_name
from smeltery.plans.backfill import backfill_summary_history
from smeltery.plans.bronze import bronze_table, ingest
from smeltery.plans.comparison import compare_environments
from smeltery.plans.erasure import find_dormant_customers, erase_customers
from smeltery.plans.evolution import AddedColumnRegistry
from smeltery.plans.gold import store_summary, build_sales_summary, summary_table
from smeltery.plans.history import CustomerHistory
from smeltery.plans.inputs import (
    create_landed_warehouse,
    create_loaded_warehouse,
    read_clean_feeds,
)
from smeltery.plans.inspection import inspect_deliveries
from smeltery.plans.refresh import build_tables, land_deliveries, refresh, run_daily_job
from smeltery.plans.rollback import describe_order_changes, roll_back_delivery
from smeltery.plans.silver import KNOWN_STATUS, RULES, Rules, clean, store_silver
from smeltery.plans.upserts import CleanTable, SalesSummary
from smeltery.plans.validation import (
    Layers,
    ValidationError,
    get_layer_status,
    reconcile_totals,
    validate,
)
from smeltery.runtime.scratch import materialize, new_scratch_path
from smeltery.runtime.session import run_concurrently
from smeltery.sources.datasets import read_dataset, read_feeds, read_raw
from smeltery.sources.deliveries import DailyDeliveries
from smeltery.sources.feeds import (
    CUSTOMERS,
    FEEDS,
    INGESTED_AT,
    ORDERS,
    SOURCE_FILE,
    Feed,
)
from smeltery.sources.landing import get_latest_file_versions
from smeltery.sources.landing_writer import land_files
from smeltery.sources.site_files import SiteFiles
from smeltery.sources.warehouse import Warehouse

# Cutoff timestamps that split the historical data into successive runs.
FIRST_LOAD_AT = utc_datetime(2025, 3, 21)
FIRST_MERGE_AT = utc_datetime(2025, 3, 1)
SUMMARY_BUILT_AT = utc_datetime(2025, 3, 25)
LAST_DAY_STARTS_AT = utc_datetime(2025, 3, 31)
MONTHLY_LOADS_AT = (utc_datetime(2025, 2, 1), utc_datetime(2025, 3, 1))

# Trial rules: require `@` in emails, allow negative amounts as refunds, and drop unknown statuses.
TRIAL_RULES = {
    CUSTOMERS: (Expectation("valid_email", "contains(email, '@')", DROP),),
    ORDERS: (
        Expectation("valid_amount", "amount != 0", DROP),
        Expectation("valid_status", KNOWN_STATUS, DROP),
    ),
}


def _split_landing_batches(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return the files as of the first load, and the files added or modified since."""
    archive = read_dataset(spark, data_dir, "landing_lines")
    before_cutoff = F.col("landed_at") < FIRST_LOAD_AT
    return get_latest_file_versions(
        archive.filter(before_cutoff)
    ), get_latest_file_versions(archive.filter(~before_cutoff))


def daily_orchestration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job on both feeds, and return the summary with the validation result."""
    warehouse = Warehouse.temporary(spark)
    try:
        run_daily_job(warehouse, read_feeds(spark, data_dir), to_utc_date(INGESTED_AT))
        passed = True
    except ValidationError:
        passed = False
    return summary_table(warehouse).read().withColumn("gate_passed", F.lit(passed))


def medallion_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh all five tables after each of two file batches, and return the summary."""
    warehouse = Warehouse.temporary(spark)
    for batch in _split_landing_batches(spark, data_dir):
        land_files(batch, warehouse.landing)
        refresh(warehouse)
    return summary_table(warehouse).read()


def incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Produce the same summary as `medallion_refresh` by merging each batch incrementally."""
    warehouse = Warehouse.temporary(spark)
    for batch in _split_landing_batches(spark, data_dir):
        land_files(batch, warehouse.landing)
        refresh(warehouse, merge=True)
    return summary_table(warehouse).read()


def _deliver_until_last_week(warehouse: Warehouse, data_dir: str) -> None:
    raw_feeds = read_feeds(warehouse.spark, data_dir)
    before_cutoff = F.col(INGESTED_AT) < SUMMARY_BUILT_AT
    records = {feed: df.filter(before_cutoff) for feed, df in raw_feeds.items()}
    with suppress(ValidationError):
        run_daily_job(warehouse, records, to_utc_date(INGESTED_AT))


def _land_last_week(warehouse: Warehouse, data_dir: str) -> None:
    raw_feeds = read_feeds(warehouse.spark, data_dir)
    since_cutoff = F.col(INGESTED_AT) >= SUMMARY_BUILT_AT
    records = {feed: df.filter(since_cutoff) for feed, df in raw_feeds.items()}
    land_deliveries(warehouse, records, to_utc_date(INGESTED_AT))


def environment_refresh_cycle(
    spark: SparkSession, data_dir: str, removed_day: date = date(2025, 2, 12)
) -> DataFrame:
    """Report layer status after the daily job, two refreshes and a full refresh.

    The first refresh loads a week of new deliveries. Before the second, one day's orders are
    removed from the landing folder. Only the full refresh reflects that removal.
    """
    warehouse, stages = Warehouse.temporary(spark), []

    def record_status() -> None:
        status = get_layer_status(Layers.stored_in(warehouse))
        stages.append(
            materialize(status.select(F.lit(len(stages) + 1).alias("stage"), "*"))
        )

    _deliver_until_last_week(warehouse, data_dir)
    record_status()
    _land_last_week(warehouse, data_dir)
    refresh(warehouse)
    record_status()
    DailyDeliveries(warehouse.landing, ORDERS).take_out(
        spark, removed_day, f"{warehouse.home}/aside"
    )
    refresh(warehouse)
    record_status()
    refresh(warehouse, full_refresh=True)
    record_status()
    return union_by_name(stages).orderBy("stage")


def delivery_verification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the daily deliveries against bronze before the last week's files are ingested."""
    warehouse = Warehouse.temporary(spark)
    _deliver_until_last_week(warehouse, data_dir)
    _land_last_week(warehouse, data_dir)
    return inspect_deliveries(warehouse)


def environment_comparison(
    spark: SparkSession, data_dir: str, trial_rules: Rules = TRIAL_RULES
) -> DataFrame:
    """Build one environment with production rules and one with `trial_rules`, and diff them."""

    def build_environment(rules: Rules) -> Warehouse:
        warehouse = create_loaded_warehouse(spark, data_dir)
        build_tables(warehouse, rules)
        return warehouse

    return compare_environments(
        *run_concurrently(spark, build_environment, (RULES, trial_rules))
    )


def summary_history_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill each customer's daily summary history, stored as date ranges."""
    return backfill_summary_history(create_loaded_warehouse(spark, data_dir))


def customer_erasure(
    spark: SparkSession,
    data_dir: str,
    dormant_since: datetime = utc_datetime(2025, 1, 31),
) -> DataFrame:
    """Build all five tables, erase dormant customers from them, and return the erasure report."""
    warehouse = create_loaded_warehouse(spark, data_dir)
    build_tables(warehouse)
    dormant_ids = find_dormant_customers(
        *read_feeds(spark, data_dir).values(), dormant_since
    )
    return erase_customers(warehouse, dormant_ids, request="dormant")


def write_daily_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one CSV delivery per feed and day, rewrite the last day, and return file statistics."""
    warehouse = Warehouse.temporary(spark)
    raw_feeds = read_feeds(spark, data_dir)
    day = to_utc_date(INGESTED_AT)
    land_deliveries(warehouse, raw_feeds, day)
    last_day_records = {
        feed: df.filter(day == df.agg(F.max(day)).scalar())
        for feed, df in raw_feeds.items()
    }
    land_deliveries(warehouse, last_day_records, day)

    def compute_delivery_stats(feed: Feed) -> DataFrame:
        string_columns = [
            name for name, data_type in feed.layout.items() if data_type == "string"
        ]
        records = DailyDeliveries(warehouse.landing, feed).read(spark.read)
        return records.groupBy(F.col(SOURCE_FILE).alias("delivery")).agg(
            F.count("*").alias("row_count"),
            F.sum(F.length(F.concat_ws("", *string_columns))).alias("text_length"),
        )

    return union_by_name(map(compute_delivery_stats, FEEDS))


def _bronze(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    warehouse = create_landed_warehouse(spark, data_dir)
    return ingest(warehouse, SiteFiles(warehouse.landing, feed)).select(
        *feed.columns, SOURCE_FILE
    )


def bronze_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest customer files from the shared landing folder, one row per data line."""
    return _bronze(spark, data_dir, CUSTOMERS)


def bronze_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest order files from the shared landing folder, one typed row per data line."""
    return _bronze(spark, data_dir, ORDERS)


class _PlannedStop(Exception):
    """Raised right after an ingestion write to verify that restarting is safe."""


def _stop() -> None:
    raise _PlannedStop


def ingest_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per order file after three runs, the second of which crashes and restarts."""
    warehouse = Warehouse.temporary(spark)
    source = SiteFiles(warehouse.landing, ORDERS)
    first_batch, second_batch = _split_landing_batches(spark, data_dir)
    run_timestamps = {
        run: FIRST_LOAD_AT + timedelta(weeks=2 * (run - 1)) for run in (1, 2, 3)
    }

    land_files(first_batch, warehouse.landing)
    ingest(warehouse, source, ingested_at=run_timestamps[1])
    land_files(second_batch, warehouse.landing)
    try:
        ingest(warehouse, source, ingested_at=run_timestamps[2], after_write=_stop)
    except StreamingQueryException as error:
        if _PlannedStop.__name__ not in str(error):
            raise
        ingest(warehouse, source, ingested_at=run_timestamps[2])
    bronze_df = ingest(warehouse, source, ingested_at=run_timestamps[3])

    load_run = F.coalesce(
        *(F.when(F.col(INGESTED_AT) == ts, run) for run, ts in run_timestamps.items())
    )
    return bronze_df.groupBy(SOURCE_FILE, load_run.alias("load_run")).agg(
        F.count("*").alias("row_count"), F.count_distinct("order_id").alias("order_ids")
    )


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each order file's rows after two incremental loads and after a full refresh."""
    warehouse = Warehouse.temporary(spark)
    source = SiteFiles(warehouse.landing, ORDERS)
    for batch in _split_landing_batches(spark, data_dir):
        land_files(batch, warehouse.landing)
        ingest(warehouse, source)
    before_df = bronze_table(warehouse, ORDERS).read()
    ingest(warehouse, source, full_refresh=True)
    after_df = ingest(warehouse, source)

    columns = [SOURCE_FILE, *ORDERS.columns]
    return (
        before_df.selectExpr(*columns, "false AS reloaded")
        .union(after_df.selectExpr(*columns, "true AS reloaded"))
        .groupBy(columns)
        .agg(
            F.expr("count_if(NOT reloaded) AS before"),
            F.expr("count_if(reloaded) AS after"),
        )
        .groupBy(SOURCE_FILE)
        .agg(
            F.sum("before").alias("rows_before"),
            F.sum("after").alias("rows_after"),
            F.expr("bool_or(before != after) AS changed"),
        )
    )


def ingest_added_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the order files in two runs, and list the values of all columns added upstream."""
    warehouse = Warehouse.temporary(spark)
    files = get_latest_file_versions(read_dataset(spark, data_dir, "landing_lines"))
    before_cutoff = F.col("landed_at") < FIRST_LOAD_AT
    registry = AddedColumnRegistry(warehouse, ORDERS)
    for batch_filter in (before_cutoff, ~before_cutoff):
        land_files(files.filter(batch_filter), warehouse.landing)
        ingest(warehouse, SiteFiles(warehouse.landing, ORDERS))
        registry.update()
    return registry.cells(typed=False).selectExpr(
        SOURCE_FILE, "order_id", "column_name", "string_value AS column_value"
    )


def ingest_typed_added_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both feeds in three runs, and list added column values cast to their inferred types."""
    warehouse = Warehouse.temporary(spark)
    files = get_latest_file_versions(read_dataset(spark, data_dir, "evolving_lines"))
    run_index = sum(
        (F.col("landed_at") >= cutoff).cast("int") for cutoff in MONTHLY_LOADS_AT
    )

    def ingest_feed(feed: Feed) -> None:
        ingest(warehouse, SiteFiles(warehouse.landing, feed))
        AddedColumnRegistry(warehouse, feed).update()

    def get_added_fields(feed: Feed) -> DataFrame:
        registry = AddedColumnRegistry(warehouse, feed)
        return lookup_join(
            registry.cells(), registry.history(), [INGESTED_AT, "column_name"]
        ).selectExpr(
            SOURCE_FILE,
            f"{feed.key} AS record_id",
            "column_name",
            "inferred_type AS loaded_type",
            "column_type AS final_type",
            "integer_value",
            "double_value",
            "date_value",
            "string_value",
        )

    for index in range(len(MONTHLY_LOADS_AT) + 1):
        land_files(files.filter(run_index == index), warehouse.landing)
        run_concurrently(spark, ingest_feed, FEEDS)
    return union_by_name(map(get_added_fields, FEEDS))


def silver_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the latest row for each customer who has an email."""
    return store_silver(
        Warehouse.temporary(spark), CUSTOMERS, read_raw(spark, data_dir, CUSTOMERS)
    )


def silver_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the latest row for each order whose amount is positive."""
    return store_silver(
        Warehouse.temporary(spark), ORDERS, read_raw(spark, data_dir, ORDERS)
    )


def customer_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both silver tables, then build, write and return the sales summary."""
    warehouse = Warehouse.temporary(spark)
    raw_feeds = read_feeds(spark, data_dir)
    run_concurrently(
        spark, lambda feed: store_silver(warehouse, feed, raw_feeds[feed]), FEEDS
    )
    return store_summary(warehouse)


def validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all five tables and return the results of the three validation checks."""
    warehouse = Warehouse.temporary(spark)

    def write_bronze_and_silver(feed: Feed) -> None:
        bronze = bronze_table(warehouse, feed)
        bronze.replace(read_raw(spark, data_dir, feed))
        store_silver(warehouse, feed, bronze.read())

    run_concurrently(spark, write_bronze_and_silver, FEEDS)
    store_summary(warehouse)
    return validate(warehouse)


def totals_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile a stale summary, missing the last day's deliveries, against current silver."""
    before_cutoff = F.col(INGESTED_AT) < LAST_DAY_STARTS_AT
    raw_feeds = read_feeds(spark, data_dir)
    stale_summary = build_sales_summary(
        *(clean(feed, raw_feeds[feed].filter(before_cutoff)) for feed in FEEDS)
    )
    return reconcile_totals(stale_summary, *read_clean_feeds(spark, data_dir))


def silver_orders_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the orders in three batches, replay the second, and return the silver table."""
    raw_df = read_raw(spark, data_dir, ORDERS)
    ingested_at = F.col(INGESTED_AT)
    in_first_batch = ingested_at < FIRST_MERGE_AT
    in_third_batch = ingested_at >= LAST_DAY_STARTS_AT
    in_second_batch = ~in_first_batch & ~in_third_batch
    table = CleanTable(spark, new_scratch_path(spark, "orders"), ORDERS)
    for batch_filter in (
        in_first_batch,
        in_second_batch,
        in_third_batch,
        in_second_batch,
    ):
        table.merge(raw_df.filter(batch_filter))
    return table.read()


def sales_summary_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the last week's deliveries to an existing summary, and return the changed rows."""
    raw_feeds = read_feeds(spark, data_dir)
    before_cutoff = F.col(INGESTED_AT) < SUMMARY_BUILT_AT
    summary = SalesSummary(spark, new_scratch_path(spark, "summary"))
    summary.apply({feed: df.filter(before_cutoff) for feed, df in raw_feeds.items()})
    return summary.apply(
        {feed: df.filter(~before_cutoff) for feed, df in raw_feeds.items()}
    ).selectExpr(
        "customer_id",
        "change_type",
        "old.total_amount AS old_total_amount",
        "new.total_amount AS new_total_amount",
        "old.order_count AS old_order_count",
        "new.order_count AS new_order_count",
    )


def customer_history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer version history from one batch, merge a second, and return the result."""
    raw_df = read_raw(spark, data_dir, CUSTOMERS)
    in_first_batch = F.col(INGESTED_AT) < FIRST_MERGE_AT
    history = CustomerHistory(spark, new_scratch_path(spark, "history"))
    history.merge(raw_df.filter(in_first_batch))
    history.merge(raw_df.filter(~in_first_batch))
    return history.read()


def delivery_rollback(
    spark: SparkSession, data_dir: str, file_name: str = "orders_20250212.csv"
) -> DataFrame:
    """Roll back one order file from bronze and silver, and list the affected orders."""
    warehouse = Warehouse.temporary(spark)
    bronze = bronze_table(warehouse, ORDERS)
    silver = CleanTable(spark, f"{warehouse.home}/silver/merged_orders", ORDERS)
    quarantine = warehouse.table(
        "audit", "withdrawn_orders", "Rows of withdrawn order deliveries"
    )
    raw_df = read_raw(spark, data_dir, ORDERS)
    run_concurrently(spark, lambda write: write(raw_df), (bronze.replace, silver.merge))
    return describe_order_changes(
        roll_back_delivery(file_name, bronze, silver, quarantine)
    )
