"""Gold: sales per customer. A sale is a valid, completed order from a valid customer."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.functions.numbers import MEAN_AMOUNT_TYPE
from smeltery.operators.joins import lookup_join
from smeltery.plans.silver import silver_table
from smeltery.sources.feeds import CUSTOMERS, FEEDS
from smeltery.sources.tables import derive_label
from smeltery.sources.warehouse import CatalogTable, Warehouse

COMPLETED = "status = 'completed'"


def aggregate_completed_orders(
    orders: DataFrame, *extra_keys: Column | str
) -> DataFrame:
    """Aggregate completed orders by customer and any `extra_keys`.

    Reports join customers to this aggregate rather than to individual orders, so that even the
    largest customer contributes only a few rows and does not skew the join.
    """
    return (
        orders.filter(COMPLETED)
        .groupBy("customer_id", *extra_keys)
        .agg(
            F.sum("amount").alias("total_amount"),
            F.count("*").alias("sale_count"),
            F.count("order_id").alias("order_count"),
            F.max("order_date").alias("last_order_date"),
        )
    )


def build_sales_summary(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the sales total, count, average and last order date for each customer with sales."""
    return build_summary_from_totals(customers, aggregate_completed_orders(orders))


def build_summary_from_totals(customers: DataFrame, totals: DataFrame) -> DataFrame:
    """Build the summary from the output of `aggregate_completed_orders`."""
    # Spark averages low-precision decimals as doubles, which can make the sixth digit wrong.
    return customers.join(totals, "customer_id").selectExpr(
        *CUSTOMERS.columns,
        "total_amount",
        "order_count",
        f"CAST(total_amount / sale_count AS {MEAN_AMOUNT_TYPE}) AS avg_order_amount",
        "last_order_date",
    )


def summary_table(warehouse: Warehouse) -> CatalogTable:
    description = (
        "Total, count, mean and last date of the completed orders of each customer"
    )
    return warehouse.table("gold", "customer_sales_summary", description)


def summary_label(warehouse: Warehouse) -> str:
    """Derive the summary's label from the current versions of the silver tables."""
    return derive_label(*(silver_table(warehouse, feed).version() for feed in FEEDS))


def store_summary(
    warehouse: Warehouse, affected_ids: DataFrame | None = None
) -> DataFrame:
    """Refresh the gold table from both silver tables if it is stale, and return it.

    If `affected_ids` is given, only those customers are recomputed and other rows are carried over.
    """
    table = summary_table(warehouse)
    label = summary_label(warehouse)
    if label not in table.parts():
        silver_dfs = [silver_table(warehouse, feed).read() for feed in FEEDS]
        if affected_ids is None:
            table.replace(build_sales_summary(*silver_dfs), label)
        else:
            updated_df = build_sales_summary(
                *(
                    lookup_join(df, affected_ids, ["customer_id"], "semi")
                    for df in silver_dfs
                )
            )
            table.replace(
                updated_df.union(
                    lookup_join(table.read(), affected_ids, ["customer_id"], "anti")
                ),
                label,
            )
    return table.read()
