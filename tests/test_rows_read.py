"""Tests for the number of rows scanned by table jobs. All records are synthetic."""

from collections.abc import Callable
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from smeltery.operators import joins, sieves
from smeltery.operators.joins import build_key_filter
from smeltery.plans.bronze import bronze_table
from smeltery.plans.erasure import erase_customers
from smeltery.plans.gold import build_sales_summary, summary_table
from smeltery.plans.refresh import build_tables
from smeltery.plans.silver import clean, silver_table
from smeltery.plans.upserts import SalesSummary
from smeltery.plans.validation import Layers, failures, get_layer_status, validate
from smeltery.runtime.literals import create_literal_df
from smeltery.runtime.scratch import materialize
from smeltery.runtime.session import settings
from smeltery.sources.datasets import read_feeds
from smeltery.sources.feeds import CUSTOMERS, FEEDS, ORDERS
from smeltery.streaming.feeds import sales_summary
from smeltery.streaming.replay import replay_dataset
from tests.helpers import (
    assert_same_rows,
    parse_timestamp,
    create_dataset_df,
    to_local_path,
    stages_run,
)
from tests.test_environments import write_bronze_tables

CUSTOMER_ROWS = 200
ORDER_ROWS = 40_000
ORDER_IDS = 39_000


@pytest.fixture(scope="module")
def raw(spark):
    lineage_exprs = ["'file' _source_file", "timestamp_seconds(id) _ingested_at"]
    customers_df = spark.range(CUSTOMER_ROWS).selectExpr(
        "string(id) customer_id",
        "'Ann' name",
        "'a@x' email",
        "'Smb' segment",
        *lineage_exprs,
    )
    orders_df = spark.range(ORDER_ROWS).selectExpr(
        f"string(id % {ORDER_IDS}) order_id",
        f"string(id % {CUSTOMER_ROWS}) customer_id",
        "1D amount",
        "'completed' status",
        "date('2025-03-01') order_date",
        *lineage_exprs,
    )
    return {CUSTOMERS: materialize(customers_df), ORDERS: materialize(orders_df)}


@pytest.fixture
def built(warehouse, raw):
    for feed, df in raw.items():
        bronze_table(warehouse, feed).replace(df)
    build_tables(warehouse)
    return warehouse


def count_scanned_rows(spark, job: Callable[[], object]) -> int:
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        with stages_run(spark) as stages:
            job()
    return sum(stage.scanned_rows for stage in stages)


def test_validation_scans_each_table_once_per_run(spark, built):
    total_rows = 3 * CUSTOMER_ROWS + ORDER_ROWS + ORDER_IDS
    for _ in range(2):
        assert (
            count_scanned_rows(spark, lambda: failures(validate(built))) == total_rows
        )


def test_layer_status_reuses_validation_metrics_until_next_write(spark, built):
    def get_status():
        return get_layer_status(Layers.stored_in(built)).first()

    initial_status = get_status()
    assert failures(validate(built)) == {}
    assert count_scanned_rows(spark, get_status) == 0
    assert get_status() == initial_status

    tables = [
        get_table(built, feed)
        for get_table in (bronze_table, silver_table)
        for feed in FEEDS
    ]
    for index, table in enumerate([*tables, summary_table(built)]):
        validate(built)
        table.replace(table.read().limit(7))
        assert get_status()[index] == 7


def test_layer_status_counts_all_rows_but_reconciles_only_known_customer_sales(spark):
    ids = [("once",), ("twice",), ("twice",), ("idle",), (None,)]
    customers_df = create_literal_df(spark, ids, "customer_id string")
    order_rows = [
        ("once", Decimal(1), "completed"),
        ("twice", Decimal(2), "completed"),
        ("once", None, "completed"),
        ("once", Decimal(8), "pending"),
        ("once", Decimal(16), None),
        ("unknown", Decimal(32), "completed"),
        (None, Decimal(64), "completed"),
    ]
    orders_df = create_literal_df(
        spark, order_rows, "customer_id string, amount decimal(10,2), status string"
    )
    gold_df = create_literal_df(
        spark, [(Decimal(5),), (None,)], "total_amount decimal(20,2)"
    )
    feed_dfs = {CUSTOMERS: customers_df, ORDERS: orders_df}
    assert get_layer_status(Layers(feed_dfs, feed_dfs, gold_df)).first() == (
        5,
        7,
        5,
        7,
        2,
        5,
        True,
    )
    empty_dfs = {feed: df.limit(0) for feed, df in feed_dfs.items()}
    assert get_layer_status(Layers(empty_dfs, empty_dfs, gold_df.limit(0))).first() == (
        0,
        0,
        0,
        0,
        0,
        0,
        False,
    )


def test_erasure_finds_and_counts_rows_in_same_scan(spark, built):
    ids_df = create_literal_df(spark, [("7",)], "customer_id string")
    scanned_rows = count_scanned_rows(
        spark, lambda: erase_customers(built, ids_df, "request").collect()
    )
    # The limit includes the scans that build the erasure receipt and record bronze's ingested files.
    assert scanned_rows < 5 * ORDER_ROWS + 3 * ORDER_IDS + 15 * CUSTOMER_ROWS
    assert bronze_table(built, ORDERS).read().count() == 39_800


@pytest.mark.parametrize("all_keys_collide", [False, True])
def test_erasure_is_exact_with_null_keys_and_duplicates(
    spark, warehouse, monkeypatch, all_keys_collide
):
    def erase(request_id, *ids):
        ids_df = create_literal_df(spark, [(key,) for key in ids], "customer_id string")
        return [
            row[1:3] for row in erase_customers(warehouse, ids_df, request_id).collect()
        ]

    customers = [
        ("gone", "g@x", 1),
        ("stays", "s@x", 1),
        (None, "n@x", 1),
        ("", "e@x", 1),
    ]
    retained_orders = [
        ("left", "stays", 1.0, 1, 2),
        ("nobodys", None, 1.0, 1, 1),
        ("", "", 1.0, 1, 1),
    ]
    erased_orders = [
        ("left", "gone", 1.0, 1, 1),
        ("came", None, 1.0, 1, 1),
        ("came", "gone", None, 1, 2),
        (None, "stays", 1.0, 1, 1),
        (None, "gone", 1.0, 1, 2),
    ]
    write_bronze_tables(warehouse, customers * 2, (retained_orders + erased_orders) * 2)
    build_tables(warehouse)
    if all_keys_collide:
        monkeypatch.setattr(
            sieves, "_hashed", lambda df, _: df.withColumn("_hash", F.lit(0))
        )

    assert erase("nobody") == [(0, 8), (0, 16), (0, 4), (0, 4), (0, 3)]
    assert erase("one", "gone", "gone", None) == [
        (2, 6),
        (10, 6),
        (1, 3),
        (1, 3),
        (1, 2),
    ]
    remaining_df = (
        bronze_table(warehouse, ORDERS).read().select("order_id", "customer_id")
    )
    assert_same_rows(remaining_df, [order[:2] for order in retained_orders * 2])
    assert not list(
        to_local_path(spark.conf.get("spark.checkpoint.dir")).glob("*/erasure-*")
    )


def test_sales_summary_stream_reads_each_batch_once_and_unpersists_it(
    spark, awkward_dir, tmp_path
):
    get_persisted_rdds = spark.sparkContext._jsc.getPersistentRDDs
    initial_rdd_ids = set(get_persisted_rdds())
    streams = (replay_dataset(spark, awkward_dir, f"raw_{feed.name}") for feed in FEEDS)
    query = sales_summary(*streams, str(tmp_path)).start(availableNow=True)
    query.awaitTermination()
    input_count = sum(df.count() for df in read_feeds(spark, awkward_dir).values())
    assert len(query.recentProgress) > 1
    assert (
        sum(progress.numInputRows for progress in query.recentProgress) == input_count
    )
    assert set(get_persisted_rdds()) <= initial_rdd_ids


def test_large_batch_needs_no_extra_scan_to_count_keys(spark, raw, tmp_path):
    summary = SalesSummary(spark, str(tmp_path))
    with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        summary.apply({CUSTOMERS: raw[CUSTOMERS], ORDERS: raw[ORDERS].limit(0)})
        batch = {
            CUSTOMERS: raw[CUSTOMERS].limit(0),
            ORDERS: materialize(raw[ORDERS].coalesce(1)),
        }
        assert (
            count_scanned_rows(spark, lambda: summary.apply(batch)) < 4.5 * ORDER_ROWS
        )
    assert_same_rows(
        summary.read(), build_sales_summary(*(clean(feed, raw[feed]) for feed in FEEDS))
    )


@pytest.mark.parametrize("late_keys", [0, 5, 1_500, 5_000])
def test_key_filter_includes_keys_after_many_leading_duplicates(spark, late_keys):
    keys_df = spark.range(-10_000, late_keys, 1, 1).selectExpr(
        "if(id < 0, NULL, id) key"
    )
    df = spark.range(-1, 6_000).selectExpr("nullif(id, -1) key")
    assert_same_rows(build_key_filter(keys_df)(df), keys_df.distinct())


@pytest.mark.parametrize("keys_are_listed", [True, False])
def test_sales_summary_retracts_sales_with_nulls_and_duplicates(
    spark, tmp_path, monkeypatch, keys_are_listed
):
    def create_orders(day, *rows):
        return create_dataset_df(
            spark,
            "raw_orders",
            [(*row, "file", parse_timestamp(day)) for row in rows * 2],
        )

    if not keys_are_listed:
        monkeypatch.setattr(joins, "_MAX_LISTED_KEYS", 0)
    customer_rows = [
        (key, "Ann", "a@x", None, "file", parse_timestamp("03-01"))
        for key in ("a", "b", "c", "", None)
    ]
    customers_df = create_dataset_df(spark, "raw_customers", customer_rows)
    order_date = date(2025, 3, 1)
    initial_df = create_orders(
        "03-01",
        ("moved", "a", 1.0, "completed", None),
        ("stays", "a", 2.0, "completed", None),
        (None, "b", 4.0, "completed", order_date),
        ("spoilt", "c", 8.0, "completed", order_date),
        ("claimed", None, 16.0, "completed", order_date),
        ("repaired", "", -1.0, "completed", order_date),
    )
    updates_df = create_orders(
        "03-02",
        ("moved", "b", 1.0, "completed", None),
        (None, "b", 4.0, None, order_date),
        ("spoilt", "c", None, "completed", order_date),
        ("claimed", "a", 16.0, "completed", order_date),
        ("repaired", "", 32.0, "completed", order_date),
    )
    summary = SalesSummary(spark, str(tmp_path))
    for batch_df in (initial_df, updates_df, create_orders("03-03")):
        summary.apply({CUSTOMERS: customers_df, ORDERS: batch_df})
    assert_same_rows(
        summary.read().select(
            "customer_id", "total_amount", "order_count", "last_order_date"
        ),
        [("a", 18, 2, order_date), ("b", 1, 1, None), ("", 32, 1, order_date)],
    )
