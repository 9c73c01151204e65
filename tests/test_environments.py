"""Tests for jobs that run sequentially in a shared environment. All test data is synthetic."""

import csv
import io
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from smeltery.cli import main
from smeltery.plans import refresh
from smeltery.plans.backfill import backfill_summary_history
from smeltery.plans.bronze import bronze_table
from smeltery.plans.comparison import differences
from smeltery.plans.erasure import IncompleteErasureError, erase_customers
from smeltery.plans.queries import TRIAL_RULES, delivery_verification
from smeltery.plans.silver import clean, silver_table
from smeltery.plans.validation import Layers, get_layer_status
from smeltery.portable_sql import get_statement
from smeltery.runtime import folders
from smeltery.runtime.literals import create_literal_df
from smeltery.sources.feeds import CUSTOMERS, FEEDS, ORDERS
from smeltery.sources.warehouse import Warehouse
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    parse_timestamp,
    write_landing_file,
    create_dataset_df,
    to_local_path,
    run_sql,
    stop,
)
from tests.test_daily_job import DAY, records


def list_warehouse_files(warehouse: Warehouse) -> set[Path]:
    return {path for path in to_local_path(warehouse.home).rglob("*") if path.is_file()}


def write_bronze_tables(
    warehouse: Warehouse, customers: list[tuple], orders: list[tuple]
) -> None:
    """Overwrite the bronze tables with the given customers and orders.

    Customers are (id, email, ingest_day) and orders are
    (id, customer_id, amount, order_day, ingest_day). Days are days of the month in March.
    """
    rows_by_feed = {
        CUSTOMERS: [
            (
                customer_id,
                "Ann",
                email,
                "SMB",
                "file",
                parse_timestamp(f"03-0{ingest_day}"),
            )
            for customer_id, email, ingest_day in customers
        ],
        ORDERS: [
            (
                *order,
                "completed",
                date(2025, 3, order_day),
                "file",
                parse_timestamp(f"03-0{ingest_day}"),
            )
            for *order, order_day, ingest_day in orders
        ],
    }
    for feed in FEEDS:
        bronze_table(warehouse, feed).replace(
            create_dataset_df(warehouse.spark, f"raw_{feed.name}", rows_by_feed[feed])
        )


def test_cli_commands_read_daily_job_output(spark, tmp_path, capsys):
    warehouse = Warehouse(spark, str(tmp_path), "shared")
    warehouse_args = [f"--root={tmp_path}", "--environment=shared"]
    refresh.run_daily_job(warehouse, records(spark, [5.0, 7.0]), F.lit(DAY))
    assert main(["refresh", "--full-refresh", *warehouse_args]) == 0
    assert main(["refresh", "--full-refresh", "--format=site", *warehouse_args]) == 1
    assert get_layer_status(Layers.stored_in(warehouse)).collect() == [
        (1, 2, 1, 2, 1, 12, True)
    ]

    files_before = list_warehouse_files(warehouse)
    assert [
        main([command, *warehouse_args])
        for command in ("inventory", "deliveries", "superseded")
    ] == [0] * 3
    assert list_warehouse_files(warehouse) == files_before
    stdout = capsys.readouterr().out
    assert (
        "orders/day=20250301/part-" in stdout
        and "/gold/customer_sales_summary/000000000." in stdout
    )
    assert (
        "orders_20250301\t2\t2\t" in stdout
        and "o0,c,5.0,completed,2025-03-01" in stdout
    )


def test_refresh_is_noop_without_new_data_and_resumes_after_failure(
    warehouse, monkeypatch
):
    header = "order_id,customer_id,amount,status"
    write_landing_file(
        warehouse, "customers_1.csv", "customer_id,email", "c,ann@x.example"
    )
    write_landing_file(warehouse, "orders_1.csv", header, "a,c,10,completed")
    refresh.refresh(warehouse)
    files_before = list_warehouse_files(warehouse)
    refresh.refresh(warehouse)
    assert list_warehouse_files(warehouse) == files_before

    write_landing_file(
        warehouse, "orders_2.csv", header, "b,c,2,completed", "refund,c,-5,completed"
    )
    for step in ("store_silver", "store_summary"):
        with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
            patch.setattr(refresh, step, stop)
            refresh.refresh(warehouse, merge=True)
    assert refresh.refresh(warehouse, merge=True).first().total_amount == 12
    assert (
        refresh.refresh(warehouse, merge=True, rules=TRIAL_RULES).first().total_amount
        == 7
    )


def test_delivery_verification_counts_and_previews_csv_records(
    spark, awkward_dir, empty_dir
):
    report_df = delivery_verification(spark, awkward_dir)
    report_rows = report_df.collect()
    expected = sorted(
        row[:2] for row in run_sql(awkward_dir, get_statement("write_daily_files"))[1]
    )
    assert [row[:2] for row in report_rows] == expected
    for row in report_rows:
        feed, day = row.delivery.split("_")
        file_contents = [
            to_local_path(file).read_bytes()
            for file in report_df.inputFiles()
            if f"{feed}/day={day}" in file
        ]
        assert row.size_bytes == sum(map(len, file_contents))
        assert row.loaded_rows == (row.row_count if day < "20250325" else 0)
        assert row.is_latest == (day == "20250331") == (row.preview is not None)
        if row.is_latest:
            assert any(
                content.startswith(row.preview.encode()) for content in file_contents
            )
            assert (
                len(list(csv.reader(io.StringIO(row.preview.replace("\r", " "))))) == 6
            )
    assert delivery_verification(spark, empty_dir).collect() == []


def test_backfill_tracks_amount_changes_reassigned_orders_and_null_emails(warehouse):
    customers = [("a", "a@x", 1), ("a", None, 4), ("a", "a@y", 6), ("b", "b@x", 1)]
    orders = [
        ("o1", "a", 5.0, 1, 1),
        ("o2", "a", 2.0, 2, 2),
        ("o1", "a", 5.0, 1, 3),
        ("o2", "b", 3.0, 2, 8),
    ]
    write_bronze_tables(warehouse, customers, orders)
    history_rows = [
        (
            row.customer_id,
            row.valid_from.day,
            row.valid_to and row.valid_to.day,
            *row[3:5],
            row[5].day,
        )
        for row in backfill_summary_history(warehouse)
        .orderBy("customer_id", "valid_from")
        .collect()
    ]
    assert history_rows == [
        ("a", 1, 2, 5, 1, 1),
        ("a", 2, 4, 7, 2, 2),
        ("a", 6, 8, 7, 2, 2),
        ("a", 8, None, 5, 1, 1),
        ("b", 8, None, 3, 1, 2),
    ]
    files_before = list_warehouse_files(warehouse)
    backfill_summary_history(warehouse)
    assert list_warehouse_files(warehouse) == files_before


def test_differences_is_null_safe_for_keys_and_values(spark):
    schema = "key string, x int, y int"
    prod_df = create_literal_df(
        spark, [(None, 1, None), ("same", None, 1), ("old", 1, 1)], schema
    )
    dev_df = create_literal_df(
        spark, [(None, 2, 2), ("same", None, 1), ("new", None, None)], schema
    )
    assert_same_rows(
        differences(prod_df, dev_df, "key"),
        [
            (None, "changed", "x,y"),
            ("old", "only_prod", None),
            ("new", "only_dev", None),
        ],
    )


@pytest.fixture
def with_dormant_customer(spark, warehouse):
    reassigned_from_dormant = [("o1", "gone", 1.0, 1, 1), ("o1", "stays", 2.0, 1, 2)]
    reassigned_to_dormant = [(None, "stays", 4.0, 1, 1), (None, "gone", -4.0, 1, 2)]
    customers = [("gone", "g@x", 1), ("stays", "s@x", 1), (None, "n@x", 1)]
    write_bronze_tables(
        warehouse,
        customers,
        [*reassigned_from_dormant, *reassigned_to_dormant, ("o3", "gone", 8.0, 1, 1)],
    )
    refresh.build_tables(warehouse)
    return create_literal_df(
        spark, [("gone",), ("gone",), (None,)], "customer_id string"
    )


def test_erasure_resumes_after_failure_and_purges_customer_from_all_files(
    warehouse, with_dormant_customer, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(silver_table(warehouse, ORDERS), "replace", stop)
        erase_customers(warehouse, with_dormant_customer, "request")
    expected_receipt = [
        ("bronze_customers", 1, 2, 1, None),
        ("bronze_orders", 4, 1, 1, None),
        ("silver_customers", 1, 2, 1, None),
        ("silver_orders", 1, 1, 1, 2),
        ("customer_sales_summary", 1, 1, 1, 2),
    ]
    assert (
        erase_customers(warehouse, with_dormant_customer, "request").collect()
        == expected_receipt
    )
    files_before = list_warehouse_files(warehouse)
    assert (
        erase_customers(warehouse, with_dormant_customer, "request").collect()
        == expected_receipt
    )
    assert list_warehouse_files(warehouse) == files_before

    parquet_paths = [str(file) for file in files_before if file.suffix == ".parquet"]
    customer_ids_df = (
        warehouse.spark.read.schema("customer_id string")
        .parquet(*parquet_paths)
        .dropna()
    )
    assert customer_ids_df.distinct().collect() == [("stays",)]
    rebuilt_df = clean(ORDERS, bronze_table(warehouse, ORDERS).read())
    assert_same_rows(silver_table(warehouse, ORDERS).read(), rebuilt_df)


def test_erasure_raises_if_superseded_versions_remain(
    warehouse, with_dormant_customer, monkeypatch
):
    monkeypatch.setattr(folders, "_claimed", set())
    with pytest.raises(IncompleteErasureError) as exc_info:
        erase_customers(warehouse, with_dormant_customer, "request")
    assert sorted(exc_info.value.folders) == warehouse.superseded()
    assert len(exc_info.value.folders) == 5


def test_cli_overwrites_only_the_named_dashboard(spark, awkward_dir, tmp_path):
    common_args = [
        f"--root={tmp_path}",
        "--environment=ops",
        f"--logs={awkward_dir}",
        "--job-names=%ETL%",
    ]
    for name in ("one", "other"):
        assert (
            main(["dashboard", name, *common_args, "--as-of=2025-03-31T21:00+09:00"])
            == 0
        )
    # --as-of defaults to the current time, so all runs fall outside the lookback window.
    assert main(["dashboard", "one", *common_args]) == 0
    assert spark.table("ops_gold.one_job_run_history").isEmpty()
    other_history_df = spark.table("ops_gold.other_job_run_history").orderBy("run_date")
    assert_matches_sql(other_history_df, awkward_dir, get_statement("job_run_history"))
