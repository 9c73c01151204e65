"""Tests for the most error-prone business rules, using synthetic rows and hand-computed results."""

from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

from smeltery.monitoring.dashboard import run_history, aggregate_daily_usage
from smeltery.monitoring.flows import compare_refresh_durations
from smeltery.monitoring.runs import (
    aggregate_runs,
    find_failure_streaks,
    find_concurrency_violations,
)
from smeltery.monitoring.tasks import count_retries
from smeltery.plans.gold import build_sales_summary
from smeltery.plans.silver import clean
from smeltery.quality.files import rewrites
from smeltery.quality.losses import find_rejected_rows
from smeltery.quality.queries import rule_counts_by_delivery
from smeltery.quality.schemas import merge_schemas, infer_schemas
from smeltery.runtime.literals import create_literal_df
from smeltery.sales.customers import assign_abc_classes
from smeltery.sources.feeds import CUSTOMERS, ORDERS
from tests.helpers import (
    assert_same_rows,
    parse_timestamp,
    create_dataset_df,
    write_datasets,
)

FIRST = ("file_1", parse_timestamp("03-01"))
SECOND = ("file_2", parse_timestamp("03-02"))


def march_date(day):
    return date(2025, 3, day)


def make_run_log_row(run_id, start, end, result):
    return run_id, "job", start, end, result, None, None


def test_raw_rows_produce_expected_sales_summary_and_rejected_rows(spark):
    customers = [
        ("renamed", "Ida", "ida@x.example", "startup", *FIRST),
        ("renamed", "Ida Ek", "ida@x.example", " SMB ", *SECOND),
        ("lost email", "Jo", "jo@x.example", None, *FIRST),
        ("lost email", "Jo", "", None, *SECOND),
        ("one space", "Kai", " ", None, *FIRST),
    ]
    orders = [
        ("settled later", "renamed", 40.0, "pending", march_date(1), *FIRST),
        ("settled later", "renamed", 40.0, "completed", march_date(1), *SECOND),
        ("half a cent", "renamed", 0.005, "completed", march_date(2), *FIRST),
        ("less than that", "renamed", 0.0049, "completed", march_date(3), *FIRST),
        ("spoiled later", "renamed", 7.0, "completed", march_date(4), *FIRST),
        ("spoiled later", "renamed", 1e8, "completed", march_date(4), *SECOND),
        ("capitalised", "renamed", 9.0, "Completed", march_date(5), *FIRST),
        ("orphaned", "lost email", 3.0, "completed", march_date(1), *FIRST),
        (None, "one space", 6.0, "completed", None, *FIRST),
    ]
    raw_orders_df = create_dataset_df(spark, "raw_orders", orders)
    clean_customers_df = clean(
        CUSTOMERS, create_dataset_df(spark, "raw_customers", customers)
    )
    assert_same_rows(
        build_sales_summary(clean_customers_df, clean(ORDERS, raw_orders_df)).drop(
            "email"
        ),
        [
            (
                "renamed",
                "Ida Ek",
                "Smb",
                Decimal("40.01"),
                2,
                Decimal("20.005"),
                march_date(2),
            ),
            ("one space", "Kai", None, Decimal(6), 0, Decimal(6), None),
        ],
    )
    reasons = {0: "superseded", 3: "valid_amount", 4: "superseded", 5: "valid_amount"}
    expected_rejected = [(*orders[index], reason) for index, reason in reasons.items()]
    assert_same_rows(find_rejected_rows(ORDERS, raw_orders_df), expected_rejected)


def test_run_history_defaults_to_current_time_and_counting_per_job_name(spark):
    now = datetime.now(UTC)
    in_window = now - timedelta(days=29)
    before_window = now - timedelta(days=31)
    runs_df = create_dataset_df(
        spark,
        "job_runs",
        [make_run_log_row(1, ts, ts, "FAILED") for ts in (in_window, before_window)],
    )
    job_names = enumerate(["ETL", "ETL v2", "ETL", "other"], 1)
    versions_df = create_dataset_df(
        spark,
        "job_versions",
        [("job", name, parse_timestamp(f"01-0{day}"), 8, 1) for day, name in job_names],
    )
    assert run_history(runs_df, versions_df, "%ETL%").collect() == [
        (in_window.date(), "FAILED", 2)
    ]
    assert (
        run_history(runs_df, versions_df, "%ETL%", once_per_job=True).first().run_count
        == 1
    )


def test_usage_matching_both_job_and_flow_is_counted_once(spark):
    owners = [
        ("job", "flow"),
        ("job", None),
        (None, "flow"),
        ("other", None),
        (None, None),
    ]
    rows = [
        (
            n,
            march_date(1),
            parse_timestamp("03-01"),
            10**n,
            owner,
            None,
            None,
            parse_timestamp("03-01"),
        )
        for n, owner in enumerate(owners)
    ]
    usage_df = create_dataset_df(spark, "billing_usage", rows)
    assert aggregate_daily_usage(
        usage_df, ["job"], ["flow"], march_date(31)
    ).collect() == [(march_date(1), 111)]
    assert aggregate_daily_usage(usage_df, [], ["flow"], march_date(31)).collect() == [
        (march_date(1), 101)
    ]
    assert aggregate_daily_usage(
        usage_df, ["job"], ["flow"], march_date(31), days=29
    ).isEmpty()


def test_finds_concurrency_violations_and_failure_streaks(spark):
    periods = [
        (1, 3, "FAILED"),
        (3, 5, "CANCELLED"),
        (4, 6, "TIMED_OUT"),
        (6, 7, "SUCCEEDED"),
    ]
    periods += [(8, 9, "FAILED")]
    log_rows = [
        make_run_log_row(
            run_id,
            parse_timestamp(f"03-01 0{start}:00"),
            parse_timestamp(f"03-01 0{end}:00"),
            result,
        )
        for run_id, (start, end, result) in enumerate(periods, 1)
    ]
    runs_df = aggregate_runs(create_dataset_df(spark, "job_runs", log_rows))
    assert_same_rows(
        find_concurrency_violations(
            runs_df, create_dataset_df(spark, "job_versions", [])
        ),
        [("job", 3, parse_timestamp("03-01 04:00"), 2, 1)],
    )
    assert_same_rows(
        find_failure_streaks(runs_df).select(
            "first_run_id", "failed_runs", "recovery_seconds"
        ),
        [(1, 2, 6 * 3600.0), (5, 1, None)],
    )


def test_customer_starting_exactly_at_threshold_gets_next_abc_class(spark):
    totals = [("a", 50), ("b", 30), ("c", 15), ("d", 5)]
    summary_df = create_literal_df(
        spark, totals, "customer_id string, total_amount decimal(20,2)"
    )
    assert_same_rows(
        assign_abc_classes(summary_df).drop("total_amount"),
        [
            ("a", 1, 0.5, "A"),
            ("b", 2, 0.8, "A"),
            ("c", 3, 0.95, "B"),
            ("d", 4, 1.0, "C"),
        ],
    )


def test_file_versions_are_compared_as_multisets_of_lines(spark):
    versions = {"03-01": ["h", "a", "b"], "03-02": ["h"], "03-03": ["h", "c", "a", "a"]}
    rows = [
        ("orders_1.csv", parse_timestamp(day), line_no, text)
        for day, lines in versions.items()
        for line_no, text in enumerate(lines, 1)
    ]
    archive_df = create_dataset_df(
        spark,
        "landing_lines",
        [*rows, ("orders_2.csv", parse_timestamp("03-01"), 1, "h")],
    )
    assert_same_rows(
        rewrites(archive_df),
        [("orders_1.csv", 3, parse_timestamp("03-01"), parse_timestamp("03-03"), 2, 1)],
    )


def test_merged_column_type_ignores_files_where_column_is_empty(spark):
    lines_by_file = {
        "a.csv": ["n,day", "1,2025-03-01", "2,"],
        "b.csv": ["day,x,n", ",y,2.5"],
    }
    rows = [
        (name, line_no, text)
        for name in lines_by_file
        for line_no, text in enumerate(lines_by_file[name])
    ]
    lines_df = create_literal_df(
        spark, rows, "file_name string, line_no bigint, line_text string"
    )
    assert_same_rows(
        merge_schemas(infer_schemas(lines_df)),
        [
            ("n", "double", 2.0, 2, 3),
            ("day", "date", 1.5, 2, 1),
            ("x", "string", 2.0, 1, 1),
        ],
    )


def test_rule_counts_are_attributed_to_source_file_of_latest_record(spark, tmp_path):
    orders = [
        ("a", -1.0, FIRST),
        ("a", 1.0, SECOND),
        ("b", -1.0, FIRST),
        ("c", 1.0, FIRST),
    ]
    raw_rows = [
        (key, "c", amount, "completed", None, *lineage)
        for key, amount, lineage in orders
    ]
    counts_df = rule_counts_by_delivery(
        spark, write_datasets(tmp_path, {"raw_orders": raw_rows})
    )
    assert_same_rows(
        counts_df.filter("rule_name = 'valid_amount'").select(
            "_source_file", "passed_rows", "failed_rows"
        ),
        [("file_1", 1, 1), ("file_2", 1, 0)],
    )


def test_counts_successful_and_failed_retries(spark):
    results = {
        1: ["SUCCEEDED"],
        2: ["FAILED", "SUCCEEDED"],
        3: ["FAILED", "FAILED", "TIMED_OUT"],
    }
    log_rows = [
        (
            run_id,
            "job",
            "load",
            attempt,
            parse_timestamp("03-01"),
            parse_timestamp("03-01"),
            result,
            10 * attempt,
        )
        for run_id in results
        for attempt, result in enumerate(results[run_id], 1)
    ]
    assert count_retries(
        create_dataset_df(spark, "task_runs", log_rows + log_rows)
    ).collect() == [("job", "load", 3, 2, 1, 3, 70)]


def test_refresh_durations_include_only_completed_updates(spark):
    periods = [
        (1, 0, 1, None, True),
        (1, 1, 3, "COMPLETED", True),
        (2, 4, 5, "COMPLETED", False),
    ]
    periods += [(3, 5, 7, "COMPLETED", None), (4, 0, 9, "FAILED", True)]
    log_rows = [
        (
            update_id,
            "flow",
            parse_timestamp(f"03-01 0{start}:00"),
            parse_timestamp(f"03-01 0{end}:00"),
            result,
            is_full_refresh,
        )
        for update_id, start, end, result, is_full_refresh in periods
    ]
    assert compare_refresh_durations(
        create_dataset_df(spark, "flow_updates", log_rows)
    ).collect() == [("flow", 2, 1, 5400, 10_800)]
