"""Tests that suggested rules fit historical data and detect drift in new batches."""

from datetime import timedelta

from pyspark.sql import functions as F

from smeltery.operators.expectations import DROP
from smeltery.plans.silver import store_silver
from smeltery.quality.suggestions import suggest_rules, evaluate_suggested_rules
from smeltery.sources.feeds import ORDERS
from tests.helpers import parse_timestamp, create_dataset_df


def orders(
    ingested_at,
    order_id="o-{}",
    customer="c.{}",
    factor=1,
    statuses=("it's done", "a\\b"),
):
    """Return 100 synthetic order rows. The default statuses require escaping in SQL."""
    ingestion_date = parse_timestamp(ingested_at).date()
    return [
        (
            *(order_id.format(n), customer and customer.format(n), (n + 1.0) * factor),
            *(
                statuses[n % 2],
                ingestion_date - timedelta(n % 5),
                f"file {ingested_at}",
                parse_timestamp(ingested_at),
            ),
        )
        for n in range(100)
    ]


def verdicts(spark, new_orders):
    raw_df = create_dataset_df(spark, "raw_orders", [*orders("01-10"), *new_orders])
    results_df = evaluate_suggested_rules(
        ORDERS, raw_df, F.col("_ingested_at") >= parse_timestamp("03-01")
    )
    return {row.rule_name: row.still_holds for row in results_df.collect()}


def test_all_rules_pass_on_new_batch_without_drift(spark):
    expected_rules = ["order_id_format", "customer_id_format", "status_value_list"]
    expected_rules += ["amount_range", "amount_positive", "order_date_range"]
    expected_rules += [f"{name}_required" for name in ORDERS.columns]
    assert verdicts(spark, orders("03-10")) == dict.fromkeys(expected_rules, True)


def test_each_drift_type_fails_corresponding_rule(spark):
    drifted_orders = orders(
        "03-10", order_id="o/{}", customer=None, factor=100, statuses=("a\\b", "new")
    )
    failed_rules = {
        name for name, passed in verdicts(spark, drifted_orders).items() if not passed
    }
    expected = {
        "order_id_format",
        "customer_id_required",
        "amount_range",
        "status_value_list",
    }
    assert failed_rules == expected


def test_single_outlier_batch_in_cents_does_not_widen_amount_range(spark):
    valid_orders = [row for day in range(10, 32) for row in orders(f"01-{day}")]
    history_df = create_dataset_df(
        spark, "raw_orders", [*valid_orders, *orders("02-01", factor=100)]
    )
    conditions = {
        rule.name: rule.condition for rule in suggest_rules(ORDERS, history_df)
    }
    assert (
        conditions["amount_range"] == "amount IS NULL OR amount BETWEEN 1.0 AND 100.0"
    )


def test_suggestions_can_be_applied_as_rules(spark, warehouse):
    history_df = create_dataset_df(spark, "raw_orders", orders("01-10"))
    rules = [
        suggestion.as_rule(DROP) for suggestion in suggest_rules(ORDERS, history_df)
    ]
    new_df = create_dataset_df(
        spark, "raw_orders", orders("03-10", statuses=("it's done", "new"))
    )
    assert store_silver(warehouse, ORDERS, new_df, rules).count() == 50
