"""Shared inputs for the predefined queries, built from a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from smeltery.plans.bronze import bronze_table
from smeltery.plans.silver import clean
from smeltery.runtime.session import run_concurrently
from smeltery.sources.datasets import read_dataset, read_raw
from smeltery.sources.feeds import CUSTOMERS, FEEDS, ORDERS, Feed
from smeltery.sources.landing import get_latest_file_versions
from smeltery.sources.landing_writer import land_files
from smeltery.sources.warehouse import Warehouse


def read_clean(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Return a feed's silver rows without writing them to a table."""
    return clean(feed, read_raw(spark, data_dir, feed))


def read_clean_feeds(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Return the cleaned customers and orders DataFrames."""
    return read_clean(spark, data_dir, CUSTOMERS), read_clean(spark, data_dir, ORDERS)


def create_loaded_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a temporary warehouse with all raw rows loaded into its bronze tables."""
    warehouse = Warehouse.temporary(spark)

    def write_bronze(feed: Feed) -> None:
        bronze_table(warehouse, feed).replace(read_raw(spark, data_dir, feed))

    run_concurrently(spark, write_bronze, FEEDS)
    return warehouse


def create_landed_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a temporary warehouse and land the latest version of each archived file in it."""
    warehouse = Warehouse.temporary(spark)
    land_files(
        get_latest_file_versions(read_dataset(spark, data_dir, "landing_lines")),
        warehouse.landing,
    )
    return warehouse
