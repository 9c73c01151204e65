"""Tests for the daily job, its validation checks and the CLI. All test data is synthetic."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from smeltery.cli import main
from smeltery.plans import refresh
from smeltery.plans.bronze import bronze_table
from smeltery.plans.gold import build_sales_summary, summary_table
from smeltery.plans.publish import publish_if_valid, reports_table
from smeltery.plans.rollback import roll_back_bronze_delivery
from smeltery.plans.silver import clean, rule_counts_table
from smeltery.plans.validation import (
    Layers,
    ValidationError,
    check_layers,
    failures,
    raise_on_failed_checks,
    validate,
)
from smeltery.sources.deliveries import DailyDeliveries
from smeltery.sources.feeds import CUSTOMERS, FEEDS, ORDERS
from smeltery.sources.warehouse import Warehouse
from tests.helpers import (
    assert_same_rows,
    parse_timestamp,
    write_landing_file,
    create_dataset_df,
    stop,
)

DAY = date(2025, 3, 1)


def records(spark, amounts, first_id=0):
    """Return raw DataFrames by feed, with one customer and one completed order per amount."""
    lineage = ("file", parse_timestamp("03-01"))
    orders = [
        (f"o{order_number}", "c", amount, "completed", DAY, *lineage)
        for order_number, amount in enumerate(amounts, first_id)
    ]
    return {
        CUSTOMERS: create_dataset_df(
            spark, "raw_customers", [("c", "Ann", "ann@x.example", "SMB", *lineage)]
        ),
        ORDERS: create_dataset_df(spark, "raw_orders", orders),
    }


def build_layers(bronze):
    silver = {feed: clean(feed, df) for feed, df in bronze.items()}
    return Layers(
        bronze, silver, build_sales_summary(silver[CUSTOMERS], silver[ORDERS])
    )


def read_revenue_totals(warehouse):
    summary_df = warehouse.spark.table(summary_table(warehouse).name)
    return [row.total_amount for row in summary_df.collect()]


def test_daily_job_creates_tables_with_descriptions_only_in_target_environment(
    spark, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path), "staging")
    refresh.run_daily_job(warehouse, records(spark, [1.0] * 9 + [-1.0]), F.lit(DAY))
    assert [path.name for path in tmp_path.iterdir()] == ["staging"]
    layers = ("bronze", "silver", "gold")
    tables = [
        table
        for layer in layers
        for table in spark.catalog.listTables(f"staging_{layer}")
    ]
    assert len(tables) == 5 and all(table.description for table in tables)
    assert_same_rows(
        rule_counts_table(warehouse, ORDERS).read().drop("measured_at"),
        [("valid_amount", "drop", 9, 1), ("valid_status", "warn", 10, 0)],
    )


def test_daily_job_resumes_after_failure_without_duplicates(
    spark, warehouse, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(refresh, "store_silver", stop)
        refresh.run_daily_job(warehouse, records(spark, [5.0]), F.lit(DAY))
    assert not summary_table(warehouse).exists()

    refresh.run_daily_job(warehouse, records(spark, [5.0]), F.lit(DAY))
    next_day_batch = {ORDERS: records(spark, [7.0], first_id=1)[ORDERS]}
    refresh.run_daily_job(warehouse, next_day_batch, F.lit(date(2025, 3, 2)))
    assert [bronze_table(warehouse, feed).read().count() for feed in FEEDS] == [1, 2]
    assert read_revenue_totals(warehouse) == [Decimal(12)]


def test_batch_loads_exactly_once_when_landing_files_are_rewritten_before_retry(
    spark, warehouse, monkeypatch
):
    refresh.run_daily_job(warehouse, records(spark, [5.0]), F.lit(DAY))
    next_day_args = {ORDERS: records(spark, [7.0], first_id=1)[ORDERS]}, F.lit(
        date(2025, 3, 2)
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(DailyDeliveries, "records", stop)
        refresh.run_daily_job(warehouse, *next_day_args)
    refresh.run_daily_job(warehouse, *next_day_args)
    assert bronze_table(warehouse, ORDERS).read().count() == 2
    assert read_revenue_totals(warehouse) == [Decimal(12)]


def test_merge_refresh_handles_new_files_rollbacks_and_full_refreshes(warehouse):
    def refresh_and_get_revenue(**options):
        refresh.refresh(warehouse, merge=True, **options)
        assert "totals_match" not in failures(validate(warehouse))
        return sum(read_revenue_totals(warehouse))

    header = "order_id,customer_id,amount,status"
    write_landing_file(
        warehouse, "customers_1.csv", "customer_id,email", "c,ann@x.example"
    )
    write_landing_file(
        warehouse, "orders_2.csv", header, "a,c,1,completed", "b,c,2,completed"
    )
    assert refresh_and_get_revenue() == 3
    write_landing_file(
        warehouse, "orders_1.csv", header + ",channel", "a,c,10,completed,web"
    )
    write_landing_file(warehouse, "orders_2.csv", header)
    assert refresh_and_get_revenue() == 12
    counts_df = (
        rule_counts_table(warehouse, ORDERS).read().filter("rule_name = 'valid_amount'")
    )
    assert [row.passed_rows for row in counts_df.orderBy("measured_at").collect()] == [
        2,
        1,
    ]
    quarantine_table = warehouse.table("audit", "aside")
    roll_back_bronze_delivery(
        "orders_1.csv", bronze_table(warehouse, ORDERS), quarantine_table
    )
    assert refresh_and_get_revenue() == refresh_and_get_revenue() == 3
    assert refresh_and_get_revenue(full_refresh=True) == 10


def test_failed_validation_reports_all_failures_and_preserves_tables(spark, warehouse):
    with pytest.raises(
        ValidationError, match=r"(?s)gold_not_empty.*orders lost 100\.0%"
    ):
        refresh.run_daily_job(warehouse, records(spark, [-1.0]), F.lit(DAY))
    assert Layers.stored_in(warehouse).bronze[ORDERS].count() == 1


def test_quarantine_threshold_is_exclusive_and_uses_double_precision(spark):
    layers_at_threshold = build_layers(records(spark, [1.0, 1.0, 1.0, -1.0]))
    assert list(failures(check_layers(layers_at_threshold, max_rate=0.25))) == [
        "quarantine_rate"
    ]
    # In floating point, 1 - 80/100 is slightly less than 0.2.
    raise_on_failed_checks(
        check_layers(build_layers(records(spark, [1.0] * 80 + [-1.0] * 20)))
    )


def test_corrupted_summary_fails_totals_check(spark):
    valid_layers = build_layers(records(spark, [10.0]))
    corrupted_df = valid_layers.gold.withColumn("total_amount", F.lit(Decimal("10.02")))
    assert failures(
        check_layers(Layers(valid_layers.bronze, valid_layers.silver, corrupted_df))
    ) == {"totals_match": "gold has 10.02, silver has 10.00, the gap is 0.0200"}


def test_avg_order_amount_rounds_half_up_to_six_decimal_places(spark):
    (summary,) = build_layers(records(spark, [0.02] + [0.01] * 31)).gold.collect()
    assert summary.avg_order_amount == Decimal("0.010313")


def test_publishes_only_summaries_that_pass_validation(spark, warehouse):
    attempts = [[-1.0], [5.0], [9.0, -1.0]]
    outcomes = [
        publish_if_valid(warehouse, records(spark, amounts), attempt).first()
        for attempt, amounts in enumerate(attempts, 1)
    ]
    assert outcomes == [(1, 2, False, 0, 0), (2, 0, True, 1, 5), (3, 1, False, 1, 5)]
    assert read_revenue_totals(warehouse) == [Decimal(5)]
    assert_same_rows(
        reports_table(warehouse)
        .read()
        .filter("NOT passed")
        .select("attempt", "check_name"),
        [(1, "gold_not_empty"), (1, "quarantine_rate"), (3, "quarantine_rate")],
    )


def test_cli_runs_refresh_validate_inventory_and_list_commands(spark, tmp_path, capsys):
    warehouse = Warehouse(spark, str(tmp_path), "sites")
    warehouse_args = ["--root", str(tmp_path), "--environment", "sites"]
    write_landing_file(
        warehouse, "customers_1.csv", "customer_id,email", "c,ann@x.example"
    )
    write_landing_file(
        warehouse,
        "orders_1.csv",
        "order_id,customer_id,amount,status",
        "o,c,-4,completed",
    )
    assert main(["refresh", *warehouse_args]) == 0
    assert main(["validate", *warehouse_args]) == 1
    assert "2 check(s) failed" in capsys.readouterr().err

    write_landing_file(
        warehouse,
        "orders_1.csv",
        "order_id,customer_id,amount,status",
        "o,c,4,completed",
    )
    assert main(["refresh", "--full-refresh", *warehouse_args]) == 0
    assert (
        main(["validate", *warehouse_args])
        == main(["inventory", *warehouse_args])
        == main(["list"])
        == 0
    )
    assert "orders_1.csv\t51\t1" in capsys.readouterr().out


def test_cli_runs_daily_and_query_commands(spark, awkward_dir, tmp_path):
    input_args = [
        f"--{feed.name}={awkward_dir}/raw_{feed.name}.parquet" for feed in FEEDS
    ]
    warehouse_args = [f"--root={tmp_path}", "--environment=days"]
    assert main(["daily", "--day=2025-03-01", *warehouse_args, *input_args]) == 1
    assert (tmp_path / "days/landing/orders/day=20250301").is_dir()
    assert (
        main(["query", "expectation_metrics", awkward_dir, f"--output={tmp_path}/out"])
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/out").count() == 3
