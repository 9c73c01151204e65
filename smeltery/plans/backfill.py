"""Backfill the daily history of the sales summary from bronze in one pass.

Instead of rebuilding the summary per day, each order emits daily additions and retractions,
and these deltas are accumulated. Every window partition has at most one row per calendar day.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smeltery.functions.dates import to_utc_date
from smeltery.functions.numbers import TOTAL_TYPE
from smeltery.operators.expectations import passes_drop_rules
from smeltery.operators.joins import union_by_name
from smeltery.operators.ranking import latest_per_key
from smeltery.plans.bronze import bronze_table
from smeltery.plans.gold import COMPLETED
from smeltery.plans.silver import RULES, typed
from smeltery.runtime.scratch import materialize
from smeltery.sources.feeds import CUSTOMERS, FEEDS, INGESTED_AT, ORDERS, Feed
from smeltery.sources.tables import derive_label
from smeltery.sources.warehouse import Warehouse


def backfill_summary_history(warehouse: Warehouse) -> DataFrame:
    """Rebuild the summary history table if bronze has changed, and return it."""
    bronze_tables = [bronze_table(warehouse, feed) for feed in FEEDS]
    description = (
        "Each customer's figures in the sales summary, with the days on which they held"
    )
    history_table = warehouse.table("gold", "customer_sales_history", description)
    label = derive_label(*(table.version() for table in bronze_tables))
    if label not in history_table.parts():
        history_table.replace(
            build_summary_history(*(table.read() for table in bronze_tables)), label
        )
    return history_table.read()


def build_summary_history(raw_customers: DataFrame, raw_orders: DataFrame) -> DataFrame:
    """Return the validity periods of each customer's total, order count and last order date.

    `valid_to` is exclusive, and null for the current period.
    """
    deltas = materialize(_compute_daily_sales_deltas(raw_orders))
    customer_validity = _latest_per_key_and_day(CUSTOMERS, raw_customers).select(
        "customer_id", "day", passes_drop_rules(RULES[CUSTOMERS]).alias("clean")
    )
    window = Window.partitionBy("customer_id").orderBy("day")
    active_dates = (
        "filter(dates, d -> d.since <= day AND (d.until > day OR d.until IS NULL))"
    )
    metrics = F.struct(
        F.sum("amount").over(window).cast(TOTAL_TYPE).alias("total_amount"),
        F.sum("orders").over(window).alias("order_count"),
        "last_order_date",
    )
    is_in_summary = F.last("clean", ignorenulls=True).over(window) & (
        F.sum("sales").over(window) > 0
    )
    return (
        union_by_name([deltas, customer_validity])
        .groupBy("customer_id", "day")
        .agg(*_sum_exprs(), F.bool_and("clean").alias("clean"))
        .join(_compute_sale_date_intervals(deltas), "customer_id")
        .withColumn("last_order_date", F.expr(f"array_max({active_dates}.order_date)"))
        .withColumn("figures", F.when(is_in_summary, metrics))
        .withColumn("before", F.lag("figures").over(window))
        .filter("NOT figures <=> before")
        .withColumn("valid_to", F.lead("day").over(window))
        .filter("figures IS NOT NULL")
        .selectExpr("customer_id", "day AS valid_from", "valid_to", "figures.*")
    )


def _sum_exprs() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("amount", "sales", "orders")]


def _latest_per_key_and_day(feed: Feed, raw_df: DataFrame) -> DataFrame:
    """Return the latest row per key and ingestion `day`."""
    typed_df = typed(feed, raw_df, to_utc_date(INGESTED_AT).alias("day"))
    return latest_per_key(typed_df, [feed.key, "day"], feed.version_order)


def _compute_daily_sales_deltas(raw_orders: DataFrame) -> DataFrame:
    """Return the daily net change in `amount`, `sales` and `orders` per customer and order date."""
    is_sale = passes_drop_rules(RULES[ORDERS]) & F.expr(COMPLETED)
    return (
        _latest_per_key_and_day(ORDERS, raw_orders)
        .withColumn(
            "sale", F.when(is_sale, F.struct("customer_id", "order_date", "amount"))
        )
        .withColumn(
            "before", F.lag("sale").over(Window.partitionBy("order_id").orderBy("day"))
        )
        .filter("NOT sale <=> before")
        .selectExpr("order_id", "day", "stack(2, sale, 1, before, -1) AS (sale, sales)")
        .filter("sale.customer_id IS NOT NULL")
        .selectExpr(
            "*",
            "sale.amount * sales AS amount",
            "if(order_id IS NULL, 0, sales) AS orders",
        )
        .groupBy("sale.customer_id", "sale.order_date", "day")
        .agg(*_sum_exprs())
    )


def _compute_sale_date_intervals(deltas: DataFrame) -> DataFrame:
    """Collect, per customer, the [`since`, `until`) intervals in which each order date had a sale.

    Unlike a sum, the maximum date cannot be accumulated, because a sale may be retracted.
    """
    window = Window.partitionBy("customer_id", "order_date").orderBy("day")
    return (
        deltas.withColumn("held", F.sum("sales").over(window))
        .filter("(held > 0) != (held - sales > 0)")
        .withColumn("until", F.lead("day").over(window))
        .filter("held > 0")
        .groupBy("customer_id")
        .agg(F.expr("collect_list(struct(order_date, day AS since, until)) AS dates"))
    )
