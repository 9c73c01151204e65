"""Entry points that train and score the models on the datasets in a directory.

Each saves its model and quality metrics to `folder`, or to scratch space if none is given.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.models.cancellations import score_cancellations
from smeltery.models.repeat_purchases import score_repeat_purchases
from smeltery.models.segments import cluster_by_value, impute_segments
from smeltery.models.store import ModelRun
from smeltery.models.usage_forecast import (
    daily_job_usage,
    compute_forecast_errors,
    forecast_usage,
)
from smeltery.plans.gold import build_sales_summary
from smeltery.plans.inputs import read_clean, read_clean_feeds
from smeltery.runtime.scratch import new_scratch_path
from smeltery.sources.datasets import TODAY, read_dataset, read_raw
from smeltery.sources.feeds import CUSTOMERS, ORDERS
from smeltery.sources.tables import Table

# Cutoff dates from which historical data is held out for model evaluation.
HOLDOUT_FROM = date(2025, 3, 1)
PREDICT_FROM = date(2025, 3, 18)


def _create_run(spark: SparkSession, folder: str | None) -> ModelRun:
    return ModelRun(spark, folder or new_scratch_path(spark, "model"))


def order_cancellation_model(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Predict the cancellation probability of pending and recently settled orders."""
    customers = read_clean(spark, data_dir, CUSTOMERS)
    raw_orders = read_raw(spark, data_dir, ORDERS)
    return score_cancellations(
        customers, raw_orders, HOLDOUT_FROM, _create_run(spark, folder)
    )


def repeat_purchase_model(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Predict each buyer's probability of a repeat purchase within 14 days."""
    customers, orders = read_clean_feeds(spark, data_dir)
    return score_repeat_purchases(
        customers, orders, PREDICT_FROM, _create_run(spark, folder)
    )


def segment_imputation_model(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Predict segments for unlabelled customers, holding out ids ending in 0 to 3 for evaluation."""
    customers, orders = read_clean_feeds(spark, data_dir)
    held_out = F.col("customer_id").rlike(r"[0-3]\z")
    return impute_segments(customers, orders, held_out, _create_run(spark, folder))


def customer_value_clusters(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Group buyers into five clusters by order size, frequency and recency."""
    summary = build_sales_summary(*read_clean_feeds(spark, data_dir))
    return cluster_by_value(summary, TODAY, _create_run(spark, folder))


def usage_forecast(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Store a 14-day forecast of each job's usage, and record its error against billed usage."""
    daily_usage = daily_job_usage(read_dataset(spark, data_dir, "billing_usage"))
    run = _create_run(spark, folder)
    forecast_table = Table(spark, run.path)
    forecast_table.replace(forecast_usage(daily_usage, PREDICT_FROM))
    run.report(compute_forecast_errors(forecast_table.read(), daily_usage))
    return forecast_table.read()
