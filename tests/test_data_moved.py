"""Tests for shuffle volume relative to one full shuffle of orders. All test data is synthetic."""

from collections.abc import Callable

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from smeltery.functions.dates import to_utc_date
from smeltery.operators.joins import lookup_join, rows_with, rows_without
from smeltery.operators.sieves import KeySieve
from smeltery.plans.bronze import bronze_table
from smeltery.plans.erasure import erase_customers
from smeltery.plans.gold import build_sales_summary
from smeltery.plans.queries import environment_comparison
from smeltery.plans.refresh import build_tables
from smeltery.plans.silver import clean, silver_table, store_silver
from smeltery.plans.upserts import CleanTable, SalesSummary
from smeltery.runtime.scratch import materialize
from smeltery.runtime.session import settings
from smeltery.sources.deliveries import DailyDeliveries
from smeltery.sources.feeds import CUSTOMERS, ORDERS
from tests.helpers import assert_same_rows, stages_run


@pytest.fixture(scope="module")
def raw(spark):
    """Return 200 customers and 40,000 order rows, the last 1,000 updating existing orders."""
    lineage = [
        "'file' _source_file",
        "timestamp_seconds(id div 10000 * 86400) _ingested_at",
    ]
    customers_df = spark.range(200).selectExpr(
        "md5(string(id)) customer_id",
        "'Ann' name",
        "'a@x' email",
        "'Smb' segment",
        *lineage,
    )
    orders_df = spark.range(0, 40_000, 1, 4).selectExpr(
        "sha2(string(id % 39000), 256) order_id",
        "md5(string(id % 200)) customer_id",
        "double(id + 1) amount",
        "'completed' status",
        "date('2025-03-01') order_date",
        *lineage,
    )
    return {CUSTOMERS: materialize(customers_df), ORDERS: materialize(orders_df)}


@pytest.fixture(scope="module")
def shuffles(spark, raw):
    """Return a function that measures a job's shuffle bytes relative to a full orders shuffle."""

    def measure_shuffle_bytes(job: Callable[[], object]) -> int:
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            with stages_run(spark) as stages:
                job()
        return sum(stage.shuffled_bytes for stage in stages)

    baseline_bytes = measure_shuffle_bytes(
        lambda: materialize(raw[ORDERS].repartition("order_id"))
    )
    return lambda job: measure_shuffle_bytes(job) / baseline_bytes


@pytest.mark.parametrize("overfull", [False, True])
def test_prefiltered_joins_are_exact_despite_false_positives(
    spark, monkeypatch, overfull
):
    df = spark.range(300).selectExpr("nullif(id % 100, 0) key", "id % 200 value")
    keys_df = df.filter("value % 10 = 0").select("key")
    if overfull:
        match_all_filter = KeySieve.of(df.select("key"))
        monkeypatch.setattr(KeySieve, "of", lambda _: match_all_filter)
    for join_fn, how in ((rows_with, "semi"), (rows_without, "anti")):
        assert_same_rows(
            join_fn(df, keys_df),
            lookup_join(df, keys_df, ["key"], how, match_nulls=True),
        )


def test_erasure_does_not_shuffle_retained_rows(warehouse, raw, shuffles):
    for feed, df in raw.items():
        bronze_table(warehouse, feed).replace(df)
    build_tables(warehouse)
    to_erase_df = raw[CUSTOMERS].filter(F.col("customer_id") == F.md5(F.lit("7")))
    assert (
        shuffles(lambda: erase_customers(warehouse, to_erase_df, "request").collect())
        < 0.3
    )
    assert bronze_table(warehouse, ORDERS).read().count() == 39_800


def test_large_deliveries_are_written_without_shuffle(spark, warehouse, raw, shuffles):
    deliveries = DailyDeliveries(warehouse.landing, ORDERS)
    assert (
        shuffles(lambda: deliveries.write(raw[ORDERS], to_utc_date("_ingested_at")))
        < 0.01
    )
    assert len(deliveries.days(spark)) == 4
    landing_df = deliveries.read(spark.read).select(ORDERS.columns)
    assert_same_rows(landing_df, raw[ORDERS].select(ORDERS.columns))


def test_silver_write_shuffles_only_duplicate_keys_and_uses_zstd(
    warehouse, raw, shuffles
):
    assert shuffles(lambda: store_silver(warehouse, ORDERS, raw[ORDERS])) < 0.4
    silver_df = silver_table(warehouse, ORDERS).read()
    assert_same_rows(silver_df, clean(ORDERS, raw[ORDERS]))
    assert (
        pq.read_metadata(silver_df.inputFiles()[0]).row_group(0).column(0).compression
        == "ZSTD"
    )


def test_incremental_summary_does_not_shuffle_existing_tables(
    spark, tmp_path, raw, shuffles
):
    per_order_customer_id = F.col("order_id")
    orders_df = raw[ORDERS].withColumn("customer_id", per_order_customer_id)
    template_df = raw[CUSTOMERS].drop("customer_id").distinct()
    customers_df = materialize(
        orders_df.select("customer_id").distinct().crossJoin(template_df)
    )
    summary = SalesSummary(spark, str(tmp_path))
    summary.apply(
        {CUSTOMERS: customers_df, ORDERS: orders_df.filter("amount <= 37000")}
    )
    batch = {
        CUSTOMERS: customers_df.limit(0),
        ORDERS: orders_df.filter("amount > 37000"),
    }
    assert shuffles(lambda: summary.apply(batch)) < 1.5
    expected_df = build_sales_summary(
        clean(CUSTOMERS, customers_df), clean(ORDERS, orders_df)
    )
    assert_same_rows(summary.read(), expected_df)


def test_merge_shuffles_batch_once(spark, tmp_path, raw, shuffles):
    table = CleanTable(spark, str(tmp_path), ORDERS)
    batch_df = raw[ORDERS].filter("amount > 20000")
    table.merge(raw[ORDERS].filter("amount <= 20000"))
    assert shuffles(lambda: table.merge(batch_df)) < 0.9
    assert shuffles(lambda: table.merge(batch_df, "replay")) < 1.5
    assert table.stored.read_part("replay").count() == 0
    assert_same_rows(table.read(), clean(ORDERS, raw[ORDERS]))


def test_environment_comparison_shuffles_orders_once_per_side(
    spark, tmp_path, raw, shuffles
):
    for feed, df in raw.items():
        df.write.parquet(f"{tmp_path}/raw_{feed.name}.parquet")
    diffs, data_dir = [], str(tmp_path)
    assert (
        shuffles(
            lambda: diffs.extend(environment_comparison(spark, data_dir).collect())
        )
        < 3
    )
    assert diffs == []
