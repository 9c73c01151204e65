"""Write-audit-publish: a new sales summary is visible to readers only after passing validation."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.functions.numbers import GRAND_TOTAL_TYPE, sum_or_zero
from smeltery.plans.gold import build_sales_summary, summary_table
from smeltery.plans.silver import clean
from smeltery.plans.validation import Layers, check_layers, failures
from smeltery.runtime.scratch import materialize
from smeltery.runtime.session import run_concurrently
from smeltery.sources.feeds import CUSTOMERS, ORDERS, Feed
from smeltery.sources.warehouse import CatalogTable, Warehouse


def reports_table(warehouse: Warehouse) -> CatalogTable:
    description = "The check results of every attempt to publish the sales summary"
    return warehouse.table("audit", "publish_reports", description)


def publish_if_valid(
    warehouse: Warehouse, bronze: Mapping[Feed, DataFrame], attempt: int
) -> DataFrame:
    """Stage a candidate summary and publish it to the gold table only if it passes validation.

    The validation report is always saved. Return a single row with the outcome of the attempt
    and the gold table's resulting row count and total amount.
    """
    customers, orders = run_concurrently(
        warehouse.spark,
        lambda feed: materialize(clean(feed, bronze[feed])),
        (CUSTOMERS, ORDERS),
    )
    candidate = materialize(build_sales_summary(customers, orders))
    report = check_layers(
        Layers(bronze, {CUSTOMERS: customers, ORDERS: orders}, candidate)
    )

    audit_table = reports_table(warehouse)
    label = f"attempt-{attempt}"
    audit_table.add(report.withColumn("attempt", F.lit(attempt)), label)
    failed_checks = failures(audit_table.read_part(label))

    gold = summary_table(warehouse)
    if not failed_checks:
        gold.replace(candidate)
    published_df = gold.read() if gold.exists() else candidate.limit(0)
    return published_df.agg(
        F.lit(attempt).alias("attempt"),
        F.lit(len(failed_checks)).alias("failed_checks"),
        F.lit(not failed_checks).alias("published"),
        F.count("*").alias("published_rows"),
        sum_or_zero("total_amount", GRAND_TOTAL_TYPE).alias("published_total"),
    )
