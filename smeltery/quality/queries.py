"""Entry points that run the data quality reports on the datasets in a directory."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.functions.dates import utc_datetime
from smeltery.operators.expectations import Expectation, measure
from smeltery.operators.joins import union_by_name
from smeltery.plans.inputs import create_landed_warehouse, read_clean
from smeltery.plans.silver import RULES, latest, normalize_values
from smeltery.quality import deliveries, files, losses, schemas
from smeltery.quality.suggestions import evaluate_suggested_rules
from smeltery.runtime.session import run_concurrently
from smeltery.sources.datasets import read_dataset, read_raw
from smeltery.sources.feeds import (
    CUSTOMERS,
    FEEDS,
    INGESTED_AT,
    LINEAGE_COLUMNS,
    ORDERS,
    SOURCE_FILE,
    Feed,
)
from smeltery.sources.inventory import inventory
from smeltery.sources.landing import (
    filter_feed_files,
    get_latest_file_versions,
    get_latest_file_versions_without_bom,
)
from smeltery.sources.site_files import read_lines
from smeltery.sources.warehouse import Warehouse

NEW_DELIVERIES_FROM = utc_datetime(2025, 3, 1)


def _run_report_per_feed(
    spark: SparkSession,
    data_dir: str,
    report_fn: Callable[[Feed, DataFrame], DataFrame],
) -> DataFrame:
    """Run a report on each feed's raw rows and union the results, with the feed name in `entity`."""

    def run_report(feed: Feed) -> DataFrame:
        report_df = report_fn(feed, read_raw(spark, data_dir, feed))
        return report_df.select(F.lit(feed.name).alias("entity"), "*")

    return union_by_name(run_concurrently(spark, run_report, FEEDS))


def _read_landed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_latest_file_versions_without_bom(
        read_dataset(spark, data_dir, "landing_lines")
    )


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the files, infer each file's schema from its contents, and save it for later loads."""
    warehouse = create_landed_warehouse(spark, data_dir)
    schema_table = schemas.schemas_table(warehouse)
    schema_table.replace(
        schemas.infer_schemas(read_lines(spark, warehouse.landing, *FEEDS))
    )
    return schema_table.read()


def feed_layout_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer one schema per feed by merging its file schemas and widening types as needed."""
    file_schemas_df = schemas.infer_schemas(
        filter_feed_files(_read_landed_lines(spark, data_dir))
    )
    return schemas.merge_schemas(filter_feed_files(file_schemas_df), "entity")


def landing_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the files and list each with its size and row count."""
    return inventory(spark, create_landed_warehouse(spark, data_dir).landing).orderBy(
        "file_name"
    )


def batch_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the header and first five rows of the most recently landed files."""
    return files.preview_latest(
        get_latest_file_versions(read_dataset(spark, data_dir, "landing_lines"))
    )


def malformed_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine landed lines that do not match their header or types, with location and reason."""
    lines = _read_landed_lines(spark, data_dir)
    return files.quarantine_malformed_lines(Warehouse.temporary(spark), lines)


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the differences between landed file headers and the expected schemas."""
    return schemas.detect_schema_drift(_read_landed_lines(spark, data_dir))


def rewritten_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List rewritten feed files with their counts of added and removed lines."""
    return files.rewrites(read_dataset(spark, data_dir, "landing_lines"))


def defect_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each delivery's rows and its missing emails or negative amounts."""
    return _run_report_per_feed(spark, data_dir, deliveries.count_defects)


def delivery_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each feed's daily file was loaded on time, loaded late or missing."""
    return _run_report_per_feed(spark, data_dir, deliveries.calendar)


def dedup_tie_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the keys whose latest row cannot be determined by ingestion timestamp alone."""
    return _run_report_per_feed(spark, data_dir, deliveries.tie_conflicts)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every source column of both feeds."""
    return _run_report_per_feed(spark, data_dir, deliveries.profile_columns)


def replayed_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order files with replayed records, and the files where those records first appeared."""
    return deliveries.count_replayed_records(ORDERS, read_raw(spark, data_dir, ORDERS))


def amount_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag order files whose amount distribution differs from the rest, e.g. amounts sent in cents."""
    return deliveries.compute_amount_drift(read_raw(spark, data_dir, ORDERS))


def expectation_metrics(
    spark: SparkSession,
    data_dir: str,
    rules: Mapping[Feed, Sequence[Expectation]] = RULES,
) -> DataFrame:
    """Count the deduplicated rows that pass and fail each quality rule, before any are dropped."""

    def compute_metrics(feed: Feed, raw: DataFrame) -> DataFrame:
        return measure(normalize_values(feed, latest(feed, raw)), rules.get(feed, ()))

    metrics_df = _run_report_per_feed(spark, data_dir, compute_metrics)
    return metrics_df.select(
        "rule_name", "entity", "action", "passed_rows", "failed_rows"
    )


def rule_counts_by_delivery(
    spark: SparkSession,
    data_dir: str,
    rules: Mapping[Feed, Sequence[Expectation]] = RULES,
) -> DataFrame:
    """Break down each rule's counts on deduplicated rows by source file, to trace failures."""

    def compute_metrics(feed: Feed, raw: DataFrame) -> DataFrame:
        return measure(
            normalize_values(feed, latest(feed, raw)),
            rules.get(feed, ()),
            by=[SOURCE_FILE],
        )

    return _run_report_per_feed(spark, data_dir, compute_metrics)


def rejected_rows_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the raw rows excluded from silver and list them with their rejection reasons."""
    warehouse = Warehouse.temporary(spark)

    def quarantine_rows(feed: Feed, raw: DataFrame) -> DataFrame:
        rejected_df = losses.store_rejected_rows(warehouse, feed, raw)
        return rejected_df.select(
            F.col(feed.key).alias("record_id"), "reason", *LINEAGE_COLUMNS
        )

    return _run_report_per_feed(spark, data_dir, quarantine_rows)


def quarantine_rate_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the quarantine check for every past ingestion date."""
    return _run_report_per_feed(spark, data_dir, losses.quarantine_history)


def orphan_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the orders and revenue excluded from the summary because no clean customer matches."""
    return losses.summarize_orphan_orders(
        read_raw(spark, data_dir, CUSTOMERS), read_clean(spark, data_dir, ORDERS)
    )


def revenue_waterfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each order file's row count and amount by the last pipeline stage reached."""
    customers = read_clean(spark, data_dir, CUSTOMERS)
    return losses.build_revenue_waterfall(customers, read_raw(spark, data_dir, ORDERS))


def quality_rule_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer rules for every column from historical deliveries and evaluate them on new ones."""
    is_new = F.col(INGESTED_AT) >= NEW_DELIVERIES_FROM
    return _run_report_per_feed(
        spark, data_dir, lambda feed, raw: evaluate_suggested_rules(feed, raw, is_new)
    )
