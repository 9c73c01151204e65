"""Revenue by customer, segment and cohort.

`customers` and `orders` are the clean tables, and `summary` is the gold table. To limit skew,
orders are pre-aggregated by customer and period before any join or window, so even the largest
customer contributes at most one row per period.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from smeltery.functions.dates import to_utc_date
from smeltery.functions.numbers import TOTAL_TYPE, from_cents, to_cents
from smeltery.functions.text import title_case
from smeltery.operators.joins import lookup_join, salted_join
from smeltery.operators.ranking import latest_per_key, top_n_per_key
from smeltery.operators.running import as_of_join, running_sum, with_running_aggregates
from smeltery.plans.gold import COMPLETED, aggregate_completed_orders
from smeltery.runtime.scratch import materialize, materialize_with_metrics
from smeltery.sources.feeds import CUSTOMERS, INGESTED_AT


def aggregate_daily_sales(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Aggregate sales by customer and order date, excluding orders with a null date."""
    daily_sales = aggregate_completed_orders(
        orders.filter("order_date IS NOT NULL"), "order_date"
    )
    return daily_sales.join(customers, "customer_id", "semi")


def aggregate_segment_sales(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Aggregate sales by segment and month, with subtotals for each and a grand total."""
    monthly_sales = aggregate_completed_orders(
        orders, F.trunc("order_date", "month").alias("order_month")
    )
    # Flag one month per customer so that distinct counts reduce to sums at every grain.
    is_first = (
        F.row_number().over(Window.partitionBy("customer_id").orderBy("order_month"))
        == 1
    )
    grain = "elt(int(grouping_id()) + 1, 'segment_month', 'segment', 'month', 'all') AS grain"
    return (
        monthly_sales.join(customers.select("customer_id", "segment"), "customer_id")
        .withColumn("is_first", is_first)
        .cube("segment", "order_month")
        .agg(
            F.expr(grain),
            F.sum("sale_count").alias("sale_count"),
            F.expr(
                "if(grouping(order_month) = 1, count_if(is_first), count(*)) AS customer_count"
            ),
            F.sum("total_amount").cast(TOTAL_TYPE).alias("total_amount"),
        )
        .select(
            "grain",
            "segment",
            "order_month",
            "sale_count",
            "customer_count",
            "total_amount",
        )
    )


def rank_customers_per_segment(summary: DataFrame, top_n: int = 10) -> DataFrame:
    """Rank each segment's `top_n` customers by revenue, with their share of the segment total."""
    revenue = materialize(
        summary.select("segment", "customer_id", "name", "total_amount")
    )
    totals = revenue.groupBy("segment").agg(
        F.sum("total_amount").alias("segment_total")
    )
    order_by = [F.desc("total_amount"), "customer_id"]
    top_customers = top_n_per_key(
        revenue, ["segment"], order_by, top_n, rank_as="sales_rank"
    )
    return lookup_join(top_customers, totals, ["segment"], match_nulls=True).selectExpr(
        "segment",
        "sales_rank",
        "customer_id",
        "name",
        "total_amount",
        "double(total_amount) / double(segment_total) AS segment_share",
    )


def assign_abc_classes(
    summary: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank customers by revenue and classify each by the cumulative share of those ranked above."""
    revenue, metrics = materialize_with_metrics(
        summary.select("customer_id", "total_amount"), grand_total=F.sum("total_amount")
    )
    aggregates = {
        "sales_rank": running_sum(F.lit(1)),
        "so_far": running_sum(F.col("total_amount")),
    }
    return (
        with_running_aggregates(
            revenue, [], [F.desc("total_amount"), "customer_id"], aggregates
        )
        .withColumn("grand_total", F.lit(metrics["grand_total"]))
        .selectExpr(
            "customer_id",
            "total_amount",
            "sales_rank",
            "double(so_far) / double(grand_total) AS cumulative_share",
            f"""CASE WHEN (so_far - total_amount) * 100 < grand_total * {a_percent} THEN 'A'
                     WHEN (so_far - total_amount) * 100 < grand_total * {b_percent} THEN 'B'
                     ELSE 'C' END AS abc_class""",
        )
    )


def compute_trailing_revenue(
    customers: DataFrame, orders: DataFrame, days: int = 30
) -> DataFrame:
    """Compute daily, trailing `days`-day and cumulative revenue per customer and sale date."""
    running_window = Window.partitionBy("customer_id").orderBy("day_number")
    trailing_window = running_window.rangeBetween(1 - days, 0)
    return (
        aggregate_daily_sales(customers, orders)
        .withColumn("day_number", F.unix_date("order_date"))
        .select(
            "customer_id",
            "order_date",
            F.col("total_amount").alias("day_amount"),
            F.sum("total_amount")
            .over(trailing_window)
            .cast(TOTAL_TYPE)
            .alias("trailing_amount"),
            F.sum("sale_count").over(trailing_window).alias("trailing_sales"),
            F.sum("total_amount")
            .over(running_window)
            .cast(TOTAL_TYPE)
            .alias("running_amount"),
        )
    )


def compute_weekly_retention(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute weekly retention for cohorts defined by the week of first purchase."""
    week_start = F.date_sub("order_date", F.weekday("order_date")).alias("week")
    # Every customer is active in their cohort's first week, so the maximum is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_week"))
    return (
        aggregate_completed_orders(orders.filter("order_date IS NOT NULL"), week_start)
        .join(customers, "customer_id", "semi")
        .withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("customer_id"))
        )
        .groupBy(
            "cohort_week",
            F.expr("int(datediff(week, cohort_week) div 7) AS week_offset"),
        )
        .agg(
            F.count("*").alias("active_customers"),
            F.sum("total_amount").cast(TOTAL_TYPE).alias("total_amount"),
        )
        .withColumn("cohort_size", cohort_size)
        .selectExpr(
            "cohort_week",
            "week_offset",
            "cohort_size",
            "active_customers",
            "active_customers / cohort_size AS retention",
            "total_amount",
        )
    )


def find_customers_without_sales(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Return clean customers with no completed orders, along with their order counts by status."""
    order_counts = orders.groupBy("customer_id").agg(
        F.count("*").alias("orders"),
        F.expr(f"count_if({COMPLETED}) AS completed"),
        F.expr("count_if(status = 'pending') AS pending"),
        F.expr("count_if(status = 'cancelled') AS cancelled"),
    )
    return (
        customers.join(order_counts, "customer_id", "left")
        .filter("coalesce(completed, 0) = 0")
        .selectExpr(
            "customer_id",
            "segment",
            "coalesce(pending, 0) AS pending_orders",
            "coalesce(cancelled, 0) AS cancelled_orders",
            "coalesce(orders - pending - cancelled, 0) AS other_orders",
        )
    )


def get_daily_segments(raw_customers: DataFrame) -> DataFrame:
    """Return each customer's end-of-day segment for each `day` with a delivery.

    An additional row with a null `day` holds the segment from the customer's first load.
    """
    versions = raw_customers.withColumn("day", to_utc_date(INGESTED_AT))
    end_of_day = latest_per_key(
        versions, ["customer_id", "day"], CUSTOMERS.version_order
    )
    tiebreakers = [
        F.desc(name) for name in CUSTOMERS.version_order if name != INGESTED_AT
    ]
    initial_versions = top_n_per_key(
        raw_customers, ["customer_id"], [INGESTED_AT, *tiebreakers]
    )
    return end_of_day.unionByName(initial_versions, allowMissingColumns=True).select(
        "customer_id", "day", title_case("segment").alias("segment")
    )


def aggregate_sales_by_historical_segment(
    customers: DataFrame, orders: DataFrame, raw_customers: DataFrame
) -> DataFrame:
    """Aggregate sales by the customer's segment as of the order date and by current segment.

    Sales that have no date or predate the customer's first load use the initial segment.
    """
    sales = aggregate_completed_orders(orders, "order_date").drop(
        "order_count", "last_order_date"
    )
    segments = get_daily_segments(raw_customers).withColumnRenamed(
        "segment", "segment_then"
    )
    return (
        as_of_join(
            sales, segments, ["customer_id"], "order_date", "day", small_groups=True
        )
        .join(
            customers.selectExpr("customer_id", "segment AS segment_now"), "customer_id"
        )
        .groupBy("segment_then", "segment_now")
        .agg(
            F.sum("sale_count").alias("sale_count"),
            F.count_distinct("customer_id").alias("customer_count"),
            F.sum("total_amount").cast(TOTAL_TYPE).alias("total_amount"),
        )
    )


def estimate_amount_quantiles(
    customers: DataFrame, orders: DataFrame, accuracy: int = 2_000
) -> DataFrame:
    """Estimate each segment's p50, p90 and p99 sale amounts within a rank error of `1 / accuracy`.

    The quantile summaries are built per task and merged, and every estimate is an observed amount.
    """
    segments = customers.select("customer_id", "segment")
    sales = materialize(
        orders.filter(COMPLETED).select("order_id", "customer_id", "amount")
    )
    percentiles = (50, 90, 99)
    cents = F.percentile_approx(
        to_cents(F.col("amount")), [p / 100 for p in percentiles], accuracy
    )
    amount_cols = (
        from_cents(F.col("cents")[i]).alias(f"p{percentile}_amount")
        for i, percentile in enumerate(percentiles)
    )
    return (
        salted_join(sales, segments, "customer_id")
        .groupBy("segment")
        .agg(F.count("*").alias("sale_count"), cents.alias("cents"))
        .select("segment", "sale_count", *amount_cols)
    )
