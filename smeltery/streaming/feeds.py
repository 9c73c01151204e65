"""Streaming jobs over the raw customer and order feeds."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.functions.dates import seconds_between
from smeltery.operators.expectations import passes_drop_rules
from smeltery.operators.joins import lookup_join, union_by_name
from smeltery.plans.silver import RULES, normalize_values, typed
from smeltery.plans.upserts import SalesSummary
from smeltery.runtime.scratch import kept_on_disk
from smeltery.sources.feeds import (
    CUSTOMERS,
    FEEDS,
    INGESTED_AT,
    LINEAGE_COLUMNS,
    ORDERS,
    Feed,
)
from smeltery.sources.tables import AppendTable, KeyedTable, Table
from smeltery.streaming.jobs import (
    StreamJob,
    deduplicate_stream,
    create_upsert_job,
    union_feed_streams,
)

_ORDER_CUSTOMER_KEYS = ["order_id", "customer_id"]


def clean_table(feed: Feed, raw: DataFrame, folder: str) -> StreamJob:
    """Build a job that incrementally maintains a feed's silver table.

    State holds each key's latest row even if invalid, so a late older row cannot restore the key.
    """
    versions_df = typed(feed, raw)
    latest_df = (
        versions_df.groupBy(feed.key)
        .agg(F.max(F.struct(*feed.version_order)).alias("latest"))
        .select(feed.key, "latest.*")
        .select(versions_df.columns)
    )
    return create_upsert_job(
        folder,
        normalize_values(feed, latest_df),
        [feed.key],
        deleted=~passes_drop_rules(RULES[feed]),
    )


def sales_summary(
    raw_customers: DataFrame, raw_orders: DataFrame, folder: str
) -> StreamJob:
    """Build a job that updates the gold table, retracting revenue on order or customer changes."""
    combined_df = union_feed_streams({CUSTOMERS: raw_customers, ORDERS: raw_orders})
    summary = SalesSummary(combined_df.sparkSession, folder)

    def write_batch(batch_df: DataFrame, label: str) -> None:
        # Batches get no filter pushdown, so persist to avoid rescanning all columns of both feeds.
        with kept_on_disk(batch_df):
            raw_by_feed = {
                feed: batch_df.filter(F.col("entity") == feed.name) for feed in FEEDS
            }
            summary.apply(raw_by_feed, label)

    return StreamJob(folder, combined_df, write_batch, summary.read)


def distinct_records(raw: DataFrame, folder: str) -> StreamJob:
    """Build a job that appends each record once, deduplicating across files and redeliveries."""
    records_table = AppendTable(raw.sparkSession, f"{folder}/records")
    return StreamJob(
        folder,
        deduplicate_stream(raw.drop(*LINEAGE_COLUMNS)),
        records_table.add,
        records_table.read,
    )


def quality_alerts(
    raw_customers: DataFrame,
    raw_orders: DataFrame,
    folder: str,
    alert_percent: int = 20,
) -> StreamJob:
    """Build a job that tracks the drop-rule failure rate over two-day windows sliding daily."""
    validity_by_feed = {
        feed: typed(feed, raw_df).select(
            INGESTED_AT, passes_drop_rules(RULES[feed]).alias("valid")
        )
        for feed, raw_df in ((CUSTOMERS, raw_customers), (ORDERS, raw_orders))
    }
    window_metrics_df = (
        union_feed_streams(validity_by_feed)
        .groupBy("entity", F.window(INGESTED_AT, "48 hours", "24 hours"))
        .agg(
            F.count("*").alias("row_count"),
            F.expr("count_if(NOT valid) AS defect_count"),
        )
        .selectExpr(
            "entity",
            "window.start AS window_start",
            "row_count",
            "defect_count",
            "defect_count / row_count AS defect_rate",
            f"defect_count * 100 >= row_count * {alert_percent} AS alert",
        )
    )
    return create_upsert_job(folder, window_metrics_df, ["entity", "window_start"])


def _classify_early_orders(
    orders_df: DataFrame, customers_df: DataFrame, patience: timedelta
) -> DataFrame:
    """Classify orders by customer arrival time. `outcome` is null if the order was not early."""
    delay_seconds = seconds_between("seen_at", "arrival")
    outcome = F.when(delay_seconds <= 0, None).when(
        delay_seconds <= patience.total_seconds(), "matched"
    )
    return (
        lookup_join(orders_df, customers_df, ["customer_id"], "left")
        .withColumn("outcome", outcome.otherwise("unmatched"))
        .filter("outcome IS NOT NULL OR listed")
        .selectExpr(
            *_ORDER_CUSTOMER_KEYS,
            "seen_at AS order_seen_at",
            "if(outcome = 'matched', arrival, NULL) AS customer_seen_at",
            "outcome",
        )
    )


def early_orders(
    raw_customers: DataFrame,
    raw_orders: DataFrame,
    folder: str,
    patience: timedelta = timedelta(days=7),
) -> StreamJob:
    """Build a job that tracks orders ingested before their customer.

    An order is matched if its customer arrives within `patience`. Late data can only move a
    first-seen time earlier, so a batch affects only its own orders and the already tracked orders
    of its customers.
    """
    spark = raw_orders.sparkSession
    last_batch_table = Table(spark, f"{folder}/last_batch")
    customers_table = KeyedTable(spark, f"{folder}/customers", ["customer_id"])
    outcomes_table = KeyedTable(spark, f"{folder}/outcomes", _ORDER_CUSTOMER_KEYS)
    # After the union, customer arrivals are the rows with a null `order_id`.
    arrival_dfs = [
        raw_orders.select(*_ORDER_CUSTOMER_KEYS, INGESTED_AT).dropna(),
        raw_customers.select("customer_id", INGESTED_AT).dropna(),
    ]
    first_seen_df = (
        union_by_name(arrival_dfs)
        .groupBy(_ORDER_CUSTOMER_KEYS)
        .agg(F.min(INGESTED_AT).alias("seen_at"))
    )

    def write_batch(batch_df: DataFrame, label: str) -> None:
        last_batch_table.replace(batch_df, label)
        staged_df = last_batch_table.read()
        customer_arrivals_df = staged_df.filter("order_id IS NULL").selectExpr(
            "customer_id", "seen_at AS arrival"
        )
        customers_table.merge(customer_arrivals_df, label)
        orders_df = staged_df.dropna(subset="order_id").selectExpr(
            *_ORDER_CUSTOMER_KEYS, "seen_at", "false AS listed"
        )
        if outcomes_table.exists():
            tracked_orders_df = lookup_join(
                outcomes_table.read(), customer_arrivals_df, ["customer_id"], "semi"
            )
            orders_df = (
                orders_df.union(
                    tracked_orders_df.selectExpr(
                        *_ORDER_CUSTOMER_KEYS, "order_seen_at", "true"
                    )
                )
                .groupBy(_ORDER_CUSTOMER_KEYS)
                .agg(
                    F.min("seen_at").alias("seen_at"),
                    F.bool_or("listed").alias("listed"),
                )
            )
        changes_df = _classify_early_orders(orders_df, customers_table.read(), patience)
        outcomes_table.merge(changes_df, label, deleted=F.isnull("outcome"))

    return StreamJob(folder, first_seen_df, write_batch, outcomes_table.read)
