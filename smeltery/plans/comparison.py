"""Compare development tables with production before a change is promoted."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.operators.joins import union_by_name
from smeltery.plans.gold import summary_table
from smeltery.plans.silver import silver_table
from smeltery.sources.feeds import FEEDS
from smeltery.sources.warehouse import Warehouse


def differences(prod: DataFrame, dev: DataFrame, key: str) -> DataFrame:
    """Return a null-safe row diff, with each differing key as `record_id`.

    `difference` is `only_prod`, `only_dev` or `changed`. Changed rows also list `changed_columns`.
    """
    value_columns = prod.drop(key).columns
    prod_df, dev_df = (
        df.select(F.col(key).alias(f"{env}_key"), F.struct(*value_columns).alias(env))
        for env, df in (("prod", prod), ("dev", dev))
    )
    changed_columns = [
        F.when(~prod_df.prod[name].eqNullSafe(dev_df.dev[name]), name)
        for name in value_columns
    ]
    difference = F.expr(
        "if(dev IS NULL, 'only_prod', if(prod IS NULL, 'only_dev', 'changed'))"
    )
    return (
        prod_df.join(dev_df, F.expr("prod_key <=> dev_key"), "full")
        .filter("NOT prod <=> dev")
        .select(
            F.coalesce("prod_key", "dev_key").alias("record_id"),
            difference.alias("difference"),
            F.when(difference == "changed", F.concat_ws(",", *changed_columns)).alias(
                "changed_columns"
            ),
        )
    )


def compare_environments(prod: Warehouse, dev: Warehouse) -> DataFrame:
    """Diff both silver tables and the summary, write the result to `dev`, and return it."""
    table_pairs = {
        (f"silver_{feed.name}", feed.key): [
            silver_table(env, feed) for env in (prod, dev)
        ]
        for feed in FEEDS
    }
    table_pairs["customer_sales_summary", "customer_id"] = [
        summary_table(prod),
        summary_table(dev),
    ]
    diff_df = union_by_name(
        differences(prod_table.read(), dev_table.read(), key).select(
            F.lit(name).alias("table_name"), "*"
        )
        for (name, key), (prod_table, dev_table) in table_pairs.items()
    )
    table = dev.table(
        "audit", "differences", f"The rows that differ from those of {prod.environment}"
    )
    table.replace(diff_df)
    return table.read()
