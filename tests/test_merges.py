"""Tests that merges match a full rebuild despite out-of-order batches, replays and failures."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from smeltery.plans.bronze import bronze_table
from smeltery.plans.history import CustomerHistory
from smeltery.plans.rollback import describe_order_changes, roll_back_delivery
from smeltery.plans.silver import clean
from smeltery.plans.upserts import CleanTable, SalesSummary
from smeltery.portable_sql import get_statement
from smeltery.sources.datasets import read_feeds, read_raw
from smeltery.sources.feeds import CUSTOMERS, FEEDS, ORDERS
from smeltery.sources.tables import Table
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    parse_timestamp,
    create_dataset_df,
    split_into_batches,
    stop,
)


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.name)
def test_silver_table_merges_out_of_order_batches(spark, awkward_dir, tmp_path, feed):
    batches = split_into_batches(read_raw(spark, awkward_dir, feed), 3)
    for batch_df in batches:
        CleanTable(spark, str(tmp_path), feed).merge(batch_df)
    table = CleanTable(spark, str(tmp_path), feed)
    table.stored.max_parts = 2
    assert table.merge(batches[0]).count() == 0
    assert_matches_sql(table.read(), awkward_dir, get_statement(f"silver_{feed.name}"))


def test_customer_history_merges_out_of_order_batches(spark, awkward_dir, tmp_path):
    history = CustomerHistory(spark, str(tmp_path))
    batches = split_into_batches(read_raw(spark, awkward_dir, CUSTOMERS), 3)
    for batch_df in batches:
        history.merge(batch_df)
    history.merge(batches[1], "replay")
    assert history.stored.read_part("replay").count() == 0
    assert_matches_sql(
        history.read(), awkward_dir, get_statement("customer_history_merge")
    )


def test_sales_summary_recovers_from_failure_between_silver_and_gold(
    spark, awkward_dir, tmp_path
):
    batches_by_feed = {
        feed: split_into_batches(df, 2)
        for feed, df in read_feeds(spark, awkward_dir).items()
    }
    first_batch, second_batch = (
        {feed: batches_by_feed[feed][n] for feed in FEEDS} for n in (0, 1)
    )
    failing_summary = SalesSummary(spark, str(tmp_path))
    failing_summary.apply(first_batch)
    failing_summary.stored.merge = stop
    with pytest.raises(OSError, match="stopped"):
        failing_summary.apply(second_batch)

    summary = SalesSummary(spark, str(tmp_path))
    assert summary.apply(second_batch).count() > 0
    assert summary.apply(first_batch).count() == 0
    assert_matches_sql(
        summary.read(), awkward_dir, get_statement("customer_sales_summary")
    )


def test_rollback_repairs_silver_and_rewrites_only_affected_bronze_part(
    spark, warehouse, tmp_path
):
    def create_delivery(source_file, ingested_at, amounts):
        common_values = (
            "completed",
            date(2025, 3, 1),
            source_file,
            parse_timestamp(ingested_at),
        )
        return create_dataset_df(
            spark,
            "raw_orders",
            [(key, "c", a, *common_values) for key, a in amounts.items()],
        )

    good_df = create_delivery(
        "good", "03-01", {"reverted": 1.0, "restored": 2.0, "invalid": -1.0}
    )
    bad_df = create_delivery(
        "bad", "03-02", {"reverted": 9.0, "restored": -9.0, "invalid": -9.0, None: 9.0}
    )
    later_df = create_delivery("later", "03-02", {"untouched": 3.0})
    bronze = bronze_table(warehouse, ORDERS)
    quarantine = Table(spark, f"{tmp_path}/aside")
    silver = CleanTable(spark, f"{tmp_path}/silver", ORDERS)
    bronze.add(good_df, "one")
    bronze.add(bad_df.union(later_df), "two")
    silver.merge(bronze.read())
    first_part = bronze.parts()["one"]

    changes_df = describe_order_changes(
        roll_back_delivery("bad", bronze, silver, quarantine)
    )
    assert_same_rows(
        changes_df.select("order_id", "action"),
        [("reverted", "reverted"), ("restored", "restored"), (None, "removed")],
    )
    assert roll_back_delivery("bad", bronze, silver, quarantine).count() == 0
    assert bronze.parts()["one"] == first_part
    assert_same_rows(bronze.read(), good_df.union(later_df))
    assert_same_rows(quarantine.read(), bad_df)

    older_df = create_delivery("older", "02-01", {None: 4.0})
    silver.merge(older_df)
    assert_same_rows(silver.read(), clean(ORDERS, bronze.read().union(older_df)))
    assert silver.read().filter(F.isnull("order_id")).count() == 1
