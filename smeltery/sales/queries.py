"""Sales report queries over the datasets in a data folder."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from smeltery.operators.sampling import stratified_sample
from smeltery.operators.sketches import (
    build_daily_sketches,
    find_heavy_hitters,
    trailing_distinct,
)
from smeltery.plans.gold import build_sales_summary
from smeltery.plans.inputs import read_clean, read_clean_feeds
from smeltery.runtime.scratch import materialize, new_scratch_path
from smeltery.sales import customers, orders
from smeltery.sources.datasets import TODAY, read_raw
from smeltery.sources.feeds import CUSTOMERS, ORDERS, SOURCE_FILE
from smeltery.sources.tables import Table


def segment_sales_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales by segment and month, with subtotals and a grand total."""
    return customers.aggregate_segment_sales(*read_clean_feeds(spark, data_dir))


def top_customers_per_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten customers by revenue in each segment."""
    return customers.rank_customers_per_segment(
        build_sales_summary(*read_clean_feeds(spark, data_dir))
    )


def customer_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify customers by cumulative revenue: A (first 80%), B (next 15%) or C (the rest)."""
    return customers.assign_abc_classes(
        build_sales_summary(*read_clean_feeds(spark, data_dir))
    )


def customer_trailing_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each customer's daily, trailing 30-day and cumulative revenue."""
    return customers.compute_trailing_revenue(*read_clean_feeds(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report retention for weekly cohorts of first-time buyers."""
    return customers.compute_weekly_retention(*read_clean_feeds(spark, data_dir))


def customers_without_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """List clean customers with no completed orders."""
    return customers.find_customers_without_sales(*read_clean_feeds(spark, data_dir))


def sales_by_segment_at_order_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales by the customer's segment as of the order date and by current segment."""
    raw_customers = read_raw(spark, data_dir, CUSTOMERS)
    return customers.aggregate_sales_by_historical_segment(
        *read_clean_feeds(spark, data_dir), raw_customers
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of the sale amounts in each segment."""
    return customers.estimate_amount_quantiles(*read_clean_feeds(spark, data_dir))


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily sketches of active customers and use them to estimate 30-day distinct counts."""
    dated_orders = read_clean(spark, data_dir, ORDERS).dropna(
        subset=["customer_id", "order_date"]
    )
    sketches = Table(spark, new_scratch_path(spark, "sketches"))
    sketches.replace(build_daily_sketches(dated_orders, "order_date", "customer_id"))
    estimates = trailing_distinct(sketches.read(), "order_date", days=30)
    return estimates.toDF(
        "order_date", "order_count", "day_customers", "trailing_customers"
    )


def approx_heavy_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers with over 0.15% of all raw order rows, using bounded memory."""
    heavy_hitters = find_heavy_hitters(
        read_raw(spark, data_dir, ORDERS), "customer_id", share=0.0015
    )
    return heavy_hitters.withColumnRenamed("value_rows", "estimated_rows")


def delivery_audit_sample(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Sample 1% of each source file's clean orders, deterministically for a given seed."""
    clean_orders = read_clean(spark, data_dir, ORDERS).select(
        "order_id", SOURCE_FILE, "amount"
    )
    sample = stratified_sample(
        materialize(clean_orders), [SOURCE_FILE], ["order_id"], one_in=100, seed=seed
    )
    return sample.withColumnRenamed("group_rows", "file_orders")


def order_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report order status transition counts and the time spent in the previous status."""
    return orders.count_status_transitions(read_raw(spark, data_dir, ORDERS))


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the distribution of days between order date and first ingestion."""
    return orders.count_orders_by_arrival_lag(read_raw(spark, data_dir, ORDERS))


def revenue_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how later deliveries restated the revenue for each order date."""
    return orders.find_revenue_restatements(read_raw(spark, data_dir, ORDERS))


def pending_order_aging(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Report the count and value of pending orders by segment and age."""
    return orders.aggregate_pending_by_age(*read_clean_feeds(spark, data_dir), today)


def suspected_double_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate orders submitted under different IDs."""
    return orders.find_suspected_duplicates(read_clean(spark, data_dir, ORDERS))


def order_amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose amount is an outlier for their customer."""
    return orders.find_amount_outliers(read_clean(spark, data_dir, ORDERS))
