"""Tests that query plans use the optimizations that keep jobs parallel on large, skewed data."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from smeltery.catalog import get_all_queries
from smeltery.functions.dates import to_utc_date
from smeltery.monitoring.lineage import trace_trigger_chains
from smeltery.monitoring.queries import daily_usage, job_run_history
from smeltery.operators import running
from smeltery.operators.joins import lookup_join, salted_join
from smeltery.plans.gold import build_sales_summary
from smeltery.plans.inputs import read_clean, read_clean_feeds
from smeltery.plans.upserts import SalesSummary
from smeltery.portable_sql import get_statement
from smeltery.runtime.session import settings
from smeltery.sales.customers import estimate_amount_quantiles
from smeltery.sources.feeds import CUSTOMERS, ORDERS
from smeltery.sources.tables import AppendTable, KeyedTable
from smeltery.streaming.logs import failure_alerts
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    parse_timestamp,
    get_executed_plan,
    create_dataset_df,
    stages_run,
)

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
MANY_PARTITIONS_CONF = {"spark.sql.shuffle.partitions": "20"}


def create_skewed_df(spark):
    """Return 60,000 rows of which a third share one key."""
    return spark.range(0, 60_000, 1, 6).selectExpr(
        "if(id % 3 = 0, 0, id) key", "md5(string(id)) n"
    )


def test_partial_deduplication_runs_before_single_shuffle(spark, awkward_dir):
    _, before_shuffle = get_executed_plan(read_clean(spark, awkward_dir, ORDERS)).split(
        "Exchange"
    )
    assert re.search("WindowGroupLimit .*Partial", before_shuffle)


def test_orders_are_aggregated_before_customer_join(spark, awkward_dir):
    with settings(spark, NO_BROADCAST_CONF):
        plan = get_executed_plan(
            build_sales_summary(*read_clean_feeds(spark, awkward_dir))
        )
    assert plan.count("Exchange") == 3
    assert "Aggregate" not in plan.split("SortMergeJoin")[0]


def test_lookup_join_on_aggregated_table_uses_aqe_skew_join(spark):
    skew_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(spark, NO_BROADCAST_CONF | skew_conf):
        facts_df = create_skewed_df(spark)
        joined_df = lookup_join(
            facts_df, facts_df.groupBy("key").count(), ["key"], "left"
        )
        assert "skew=true" in get_executed_plan(
            joined_df.groupBy("key").agg(F.max_by("n", "count"))
        )


def test_salted_join_spreads_hot_key_across_partitions(spark):
    with settings(spark, NO_BROADCAST_CONF | MANY_PARTITIONS_CONF):
        facts_df = create_skewed_df(spark)
        lookup_df = facts_df.groupBy("key").count()
        joined_df = salted_join(facts_df, lookup_df, "key")
        partition_counts = (
            joined_df.groupBy(F.spark_partition_id()).agg(F.count("*")).collect()
        )
        assert max(row_count for _, row_count in partition_counts) < 8_000
        assert_same_rows(joined_df, lookup_join(facts_df, lookup_df, ["key"]))


def test_trigger_chains_and_quantiles_spread_hot_key_across_tasks(spark):
    runs_df = spark.range(0, 30_000, 1, 6).selectExpr(
        "id run_id", "if(id % 3 = 1, 0, NULL) parent_run_id"
    )
    order_exprs = [
        "n order_id",
        "key customer_id",
        "decimal(1) amount",
        "'completed' status",
    ]
    customers_df = spark.range(60_000).selectExpr("id customer_id", "'Smb' segment")
    with settings(spark, NO_BROADCAST_CONF | MANY_PARTITIONS_CONF):
        with stages_run(spark) as stages:
            assert trace_trigger_chains(runs_df).agg(F.max("chain_runs")).first() == (
                10_001,
            )
        assert max(stage.most_shuffled_rows for stage in stages) < 6_000
        with stages_run(spark) as stages:
            assert (
                estimate_amount_quantiles(
                    customers_df, create_skewed_df(spark).selectExpr(order_exprs)
                ).first()[1]
                == 60_000
            )
        assert max(stage.most_shuffled_rows for stage in stages) < 12_000


def test_running_sum_spreads_hot_key_evenly_across_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "20"}):
        aggregates = {"place": running.running_sum(F.lit(1))}
        numbered_df = running.with_running_aggregates(
            create_skewed_df(spark), ["key"], ["n"], aggregates
        )
    partition_counts = (
        spark.read.parquet(*numbered_df.inputFiles())
        .groupBy("_slice")
        .count()
        .collect()
    )
    assert max(row["count"] for row in partition_counts) < 6_000
    hot_key_stats_df = numbered_df.filter("key = 0").selectExpr(
        "count(DISTINCT place)", "max(place)"
    )
    assert hot_key_stats_df.first() == (20_000, 20_000)


@pytest.mark.parametrize(
    "name",
    ["customer_history_merge", "order_status_transitions", "order_amount_outliers"],
)
def test_query_matches_sql_when_groups_exceed_size_threshold(
    spark, awkward_dir, monkeypatch, name
):
    monkeypatch.setattr(running, "MAX_SMALL_GROUP", 3)
    assert_matches_sql(
        get_all_queries()[name](spark, awkward_dir), awkward_dir, get_statement(name)
    )


def test_small_merges_neither_rewrite_nor_shuffle_the_table(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"], max_parts=3)
    table.merge(spark.range(50_000), "base")
    base_part = table.parts()["base"]
    table.merge(spark.range(5), "change")
    assert "Exchange hashpartitioning" not in get_executed_plan(table.read())
    for deleted_id in range(4):
        table.merge(
            spark.range(deleted_id, deleted_id + 1),
            f"remove-{deleted_id}",
            deleted=F.lit(True),
        )
    assert len(table.parts()) == 3 and table.parts()["base"] == base_part
    assert table.read().selectExpr("min(id)", "count(*)").first() == (4, 49_996)


def test_sales_summary_avoids_full_scan_for_single_order_update(spark, tmp_path):
    lineage_exprs = ["'file' _source_file", "timestamp('2025-03-01') _ingested_at"]
    customer_exprs = [
        "string(id) customer_id",
        "'Ann' name",
        "'a@x' email",
        "'Smb' segment",
    ]
    order_exprs = [
        "string(id) order_id",
        "string(id % 2000) customer_id",
        "1D amount",
        "'completed' status",
    ]
    summary = SalesSummary(spark, str(tmp_path))
    with settings(spark, MANY_PARTITIONS_CONF):
        summary.apply(
            {
                CUSTOMERS: spark.range(2_000).selectExpr(
                    *customer_exprs, *lineage_exprs
                ),
                ORDERS: spark.range(60_000).selectExpr(
                    *order_exprs, "date('2025-03-01') order_date", *lineage_exprs
                ),
            }
        )
    updated_order = (
        "7",
        "7",
        5.0,
        "completed",
        date(2025, 3, 1),
        "file",
        parse_timestamp("03-05"),
    )
    batch = {
        CUSTOMERS: create_dataset_df(spark, "raw_customers", []),
        ORDERS: create_dataset_df(spark, "raw_orders", [updated_order]),
    }
    with stages_run(spark) as stages:
        (change,) = summary.apply(batch).collect()
    assert (change.old.total_amount, change.new.total_amount) == (30, 34)
    assert sum(stage.scanned_rows for stage in stages) < 6_000


def test_failure_alerts_scan_only_adjacent_days(spark, tmp_path):
    def create_failures(num_runs: int, task_key_expr: str):
        failed_at_expr = "timestamp_seconds(id % 200 * 86400) period_end_time"
        return spark.range(num_runs).selectExpr(
            "'job' job_id", "id run_id", failed_at_expr, f"{task_key_expr} task_key"
        )

    job = failure_alerts(
        create_dataset_df(spark, "job_runs", []),
        create_dataset_df(spark, "task_runs", []),
        str(tmp_path),
    )
    with settings(spark, MANY_PARTITIONS_CONF):
        history = AppendTable(spark, f"{tmp_path}/failures", ["day"], max_parts=2)
        for batch_id, num_runs in enumerate((20_000, 20_000, 0)):
            failures_df = create_failures(num_runs, f"'task {batch_id}'")
            history.add(
                failures_df.withColumn("day", to_utc_date("period_end_time")),
                f"batch-{batch_id}",
            )
    with stages_run(spark) as stages:
        job.store(create_failures(1, "string(NULL)"), "batch-3")
    assert job.read().count() == 2
    assert sum(stage.scanned_rows for stage in stages) < 8_000


def test_scans_use_predicate_pushdown_and_column_pruning(spark, awkward_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        runs_plan = get_executed_plan(job_run_history(spark, awkward_dir))
        usage_plan = get_executed_plan(daily_usage(spark, awkward_dir))
    assert (
        "GreaterThanOrEqual(period_start_time" in runs_plan
        and "period_end_time" not in runs_plan
    )
    assert (
        "GreaterThanOrEqual(usage_date" in usage_plan
        and "In(usage_metadata.job_id" in usage_plan
    )
