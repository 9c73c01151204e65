"""Reports on order arrival, order changes and anomalies that pass the data quality rules.

`orders` is the clean table, while `raw_orders` holds every delivered version.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from smeltery.functions.dates import to_utc_date
from smeltery.functions.numbers import TOTAL_TYPE, to_cents
from smeltery.operators.expectations import passes_drop_rules
from smeltery.operators.joins import salted_join
from smeltery.operators.ranking import latest_per_key
from smeltery.operators.running import (
    is_low_cardinality,
    compute_order_statistics,
    running_max,
    split_by_group_size,
    with_running_aggregates,
)
from smeltery.plans.gold import COMPLETED
from smeltery.plans.silver import RULES, clean_orders_with_arrival, typed
from smeltery.runtime.scratch import materialize
from smeltery.sources.feeds import INGESTED_AT, ORDERS


def count_status_transitions(raw_orders: DataFrame) -> DataFrame:
    """Count status transitions, with the mean and maximum days spent in the previous status."""
    has_few_loads = is_low_cardinality(raw_orders, INGESTED_AT)

    def with_previous_row(rows: DataFrame) -> DataFrame:
        previous = {
            "before": running_max(
                F.struct(INGESTED_AT, "status", "day"), inclusive=False
            )
        }
        rows = rows.select(
            "order_id", INGESTED_AT, "status", to_utc_date(INGESTED_AT).alias("day")
        )
        return with_running_aggregates(
            rows, ["order_id"], [INGESTED_AT], previous, has_few_loads
        )

    versions = typed(ORDERS, raw_orders).dropna(subset="order_id")
    latest_per_load = latest_per_key(
        versions, ["order_id", INGESTED_AT], ORDERS.version_order
    )
    changes = with_previous_row(latest_per_load).filter(
        "before IS NULL OR NOT before.status <=> status"
    )
    return (
        with_previous_row(changes)
        .filter("before IS NOT NULL")
        .groupBy(F.expr("before.status AS from_status"), F.expr("status AS to_status"))
        .agg(
            F.count("*").alias("transitions"),
            F.count_distinct("order_id").alias("order_count"),
            F.expr("avg(datediff(day, before.day)) AS mean_wait_days"),
            F.expr("max(datediff(day, before.day)) AS max_wait_days"),
        )
    )


def count_orders_by_arrival_lag(raw_orders: DataFrame) -> DataFrame:
    """Count clean orders by the number of days between order date and first ingestion."""
    lag_totals = (
        clean_orders_with_arrival(raw_orders)
        .dropna(subset=["order_id", "order_date"])
        .groupBy(
            F.datediff(to_utc_date("first_ingested_at"), "order_date").alias("lag_days")
        )
        .agg(F.count("*").alias("order_count"), F.sum("amount").alias("total_amount"))
    )
    # An unpartitioned window is safe here because there is only one row per lag value.
    running_window = Window.orderBy("lag_days")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    share = F.sum("order_count").over(running_window) / F.sum("order_count").over(
        full_window
    )
    return lag_totals.withColumn("cumulative_share", share)


def find_revenue_restatements(raw_orders: DataFrame) -> DataFrame:
    """List each ingest date on which the completed revenue for an order date changed.

    Each order version adds its amount on its ingest date and reverses it on the next version's
    ingest date. Both windows have at most one row per day in each partition.
    """
    versions = typed(ORDERS, raw_orders, to_utc_date(INGESTED_AT).alias("day"))
    running_total = F.sum("change").over(
        Window.partitionBy("order_date").orderBy("ingest_date")
    )
    return (
        latest_per_key(versions, ["order_id", "day"], ORDERS.version_order)
        .withColumn(
            "next_day",
            F.lead("day").over(Window.partitionBy("order_id").orderBy("day")),
        )
        .filter(passes_drop_rules(RULES[ORDERS]) & F.expr(COMPLETED))
        .selectExpr(
            "order_date",
            "stack(2, day, amount, next_day, -amount) AS (ingest_date, entry)",
        )
        .dropna()
        .groupBy("order_date", "ingest_date")
        .agg(F.sum("entry").alias("change"))
        .filter("change != 0")
        .select(
            "order_date",
            "ingest_date",
            running_total.cast(TOTAL_TYPE).alias("known_amount"),
            F.col("change").alias("change_amount"),
        )
    )


def aggregate_pending_by_age(
    customers: DataFrame, orders: DataFrame, today: date
) -> DataFrame:
    """Aggregate pending orders by age band and customer segment (null for unmatched orders)."""
    age_days = F.datediff(F.lit(today), "order_date")
    age_band = (
        F.when(age_days < 0, "future")
        .when(age_days <= 7, "0_7")
        .when(age_days <= 30, "8_30")
        .when(age_days > 30, "over_30")
        .otherwise("unknown")
    )
    return (
        orders.filter("status = 'pending'")
        .groupBy("customer_id", age_band.alias("age_band"))
        .agg(
            F.count("*").alias("orders"),
            F.sum("amount").alias("amount"),
            F.min("order_date").alias("oldest"),
        )
        .join(customers.select("customer_id", "segment"), "customer_id", "left")
        .groupBy("segment", "age_band")
        .agg(
            F.sum("orders").alias("order_count"),
            F.sum("amount").cast(TOTAL_TYPE).alias("total_amount"),
            F.min("oldest").alias("oldest_order_date"),
        )
    )


def find_suspected_duplicates(orders: DataFrame, max_days_apart: int = 2) -> DataFrame:
    """Find orders within `max_days_apart` of the previous one with the same customer and amount."""
    order_by = ["order_date", "order_id"]
    candidates = orders.select("customer_id", "amount", *order_by).dropna()
    previous = {"before": running_max(F.struct(*order_by), inclusive=False)}
    return (
        with_running_aggregates(
            candidates, ["customer_id", "amount"], order_by, previous
        )
        .selectExpr(
            "order_id",
            "before.order_id AS previous_order_id",
            "customer_id",
            "amount",
            "datediff(order_date, before.order_date) AS days_apart",
        )
        .filter(F.col("days_apart") <= max_days_apart)
    )


def _with_doubled_median_in_memory(rows: DataFrame, value: str, name: str) -> DataFrame:
    median = F.median(value).over(Window.partitionBy("customer_id"))
    return rows.withColumn(name, (2 * median).cast("long"))


def _with_doubled_median_by_rank(rows: DataFrame, value: str, name: str) -> DataFrame:
    middle_ranks = {"low": "(n + 1) div 2", "high": "n div 2 + 1"}
    middle_values = compute_order_statistics(rows, ["customer_id"], value, middle_ranks)
    doubled_medians = middle_values.selectExpr(
        "customer_id", "n AS orders", f"low + high AS {name}"
    )
    return materialize(
        salted_join(rows.drop("orders"), materialize(doubled_medians), "customer_id")
    )


def _with_median_absolute_deviation(
    rows: DataFrame, with_doubled_median: Callable[..., DataFrame]
) -> DataFrame:
    """Add the customer's `median`, the absolute deviation (`distance`) and its median (`spread`).

    Medians are doubled to keep them integers, so `median` and `distance` are in half cents and
    `spread` is in quarter cents.
    """
    with_median = with_doubled_median(rows, "cents", "median")
    deviations = with_median.withColumn("distance", F.expr("abs(2 * cents - median)"))
    return with_doubled_median(deviations, "distance", "spread")


def find_amount_outliers(
    orders: DataFrame, min_orders: int = 8, threshold: int = 10
) -> DataFrame:
    """Find orders more than `threshold` median absolute deviations from their customer's median.

    Both medians are exact. Small customer groups need one shuffle, while groups too large for
    one task use distributed ranking.
    """
    amounts = materialize(
        orders.dropna(subset="customer_id").select(
            "order_id",
            "customer_id",
            "amount",
            to_cents(F.col("amount")).alias("cents"),
        )
    )
    small_groups, large_groups = split_by_group_size(amounts, ["customer_id"])
    small_groups = small_groups.withColumn(
        "orders", F.count("*").over(Window.partitionBy("customer_id"))
    )
    has_min_orders = F.col("orders") >= min_orders
    stats = _with_median_absolute_deviation(
        small_groups.filter(has_min_orders), _with_doubled_median_in_memory
    )
    if large_groups is not None:
        large_stats = _with_median_absolute_deviation(
            large_groups, _with_doubled_median_by_rank
        )
        stats = stats.unionByName(large_stats.filter(has_min_orders))
    return stats.filter(
        f"spread > 0 AND 2 * distance > {threshold} * spread"
    ).selectExpr(
        "order_id",
        "customer_id",
        "amount",
        "median / 200 AS median_amount",
        "spread / 400 AS median_deviation",
    )
