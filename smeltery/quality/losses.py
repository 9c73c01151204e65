"""Reconciliation of the rows and revenue dropped between bronze and gold."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from smeltery.functions.dates import to_utc_date
from smeltery.functions.numbers import TOTAL_TYPE, quarantine_rate, sum_or_zero
from smeltery.operators.expectations import first_failed_drop_rule, passes_drop_rules
from smeltery.operators.joins import lookup_join, union_by_name
from smeltery.plans.gold import COMPLETED
from smeltery.plans.silver import RULES, latest, typed
from smeltery.plans.validation import MAX_QUARANTINE_RATE
from smeltery.runtime.scratch import materialize
from smeltery.sources.feeds import CUSTOMERS, INGESTED_AT, ORDERS, SOURCE_FILE, Feed
from smeltery.sources.warehouse import Warehouse


def find_rejected_rows(feed: Feed, raw: DataFrame) -> DataFrame:
    """Return each raw row excluded from silver, unchanged, with its rejection `reason`.

    Keys are counted first so that only rows with duplicate keys are ranked. Superseded rows are
    part of the output, so they cannot be aggregated away before the shuffle. Instead, ranking runs
    in two stages: per key within each input partition, then across the partitions' latest rows.
    """
    join_keys, rules = [feed.key], RULES[feed]
    raw_record = F.struct(*raw.columns).alias("_delivered")
    duplicate_keys_df = materialize(
        raw.groupBy(join_keys).count().filter("count > 1").select(join_keys)
    )
    checked_df = typed(feed, raw, raw_record).select(
        "_delivered.*", first_failed_drop_rule(rules).alias("reason")
    )
    invalid_unique_df = lookup_join(
        checked_df.filter("reason IS NOT NULL"),
        duplicate_keys_df,
        join_keys,
        "anti",
        match_nulls=True,
    )

    latest_first = [F.desc(column) for column in (*feed.version_order, "_delivered")]
    is_top_ranked = (
        F.row_number().over(
            Window.partitionBy(feed.key, "_heat").orderBy(*latest_first)
        )
        == 1
    )
    is_latest = F.col("_heat").isNull() & is_top_ranked
    return (
        typed(
            feed,
            lookup_join(raw, duplicate_keys_df, join_keys, "semi", match_nulls=True),
            raw_record,
        )
        .withColumn("_heat", F.spark_partition_id())
        .withColumn("_heat", F.when(~is_top_ranked, F.col("_heat")))
        .withColumn(
            "reason",
            F.when(is_latest, first_failed_drop_rule(rules)).otherwise("superseded"),
        )
        .filter("reason IS NOT NULL")
        .select("_delivered.*", "reason")
        .union(invalid_unique_df)
    )


def store_rejected_rows(warehouse: Warehouse, feed: Feed, raw: DataFrame) -> DataFrame:
    """Overwrite the feed's rejected rows table and return its contents."""
    description = f"Delivered {feed.name} that did not reach silver, with the reason"
    table = warehouse.table("audit", f"rejected_{feed.name}", description)
    table.replace(find_rejected_rows(feed, raw))
    return table.read()


def quarantine_history(
    feed: Feed, raw: DataFrame, max_rate: float = MAX_QUARANTINE_RATE
) -> DataFrame:
    """Return the result of the quarantine check as of the end of each ingestion date.

    Uses running totals of each key's daily count deltas instead of rebuilding silver for every
    date. Each partition of both windows has at most one row per day.
    """
    version = F.struct(*feed.version_order)
    was_valid = F.lag("valid").over(Window.partitionBy(feed.key).orderBy("ingest_date"))
    cumulative_window = Window.orderBy("ingest_date")
    return (
        typed(feed, raw)
        .groupBy(feed.key, to_utc_date(INGESTED_AT).alias("ingest_date"))
        .agg(
            F.count("*").alias("rows"),
            F.max_by(passes_drop_rules(RULES[feed]).cast("int"), version).alias(
                "valid"
            ),
        )
        .withColumn("was_valid", was_valid)
        .groupBy("ingest_date")
        .agg(
            F.sum("rows").alias("rows"),
            F.expr("count_if(was_valid IS NULL) AS new_keys"),
            F.expr("sum(valid - coalesce(was_valid, 0)) AS gained"),
        )
        .select(
            "ingest_date",
            F.sum("rows").over(cumulative_window).alias("bronze_rows"),
            F.sum("new_keys").over(cumulative_window).alias("keys"),
            F.sum("gained").over(cumulative_window).alias("silver_rows"),
        )
        .select(
            "ingest_date",
            "bronze_rows",
            F.expr("bronze_rows - keys AS superseded_rows"),
            F.expr("keys - silver_rows AS dropped_rows"),
            "silver_rows",
            quarantine_rate(F.col("bronze_rows"), F.col("silver_rows")).alias(
                "quarantine_rate"
            ),
        )
        .withColumn("passed", F.col("quarantine_rate") < max_rate)
    )


def summarize_orphan_orders(raw_customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Aggregate clean orders that have no matching clean customer by customer ID, with the reason."""
    customers = latest(CUSTOMERS, raw_customers).select(
        "customer_id", passes_drop_rules(RULES[CUSTOMERS]).alias("is_clean")
    )
    return (
        orders.groupBy("customer_id")
        .agg(
            F.count("*").alias("orphan_orders"),
            F.count_if(F.expr(COMPLETED)).alias("completed_orders"),
            sum_or_zero(F.when(F.expr(COMPLETED), F.col("amount")), TOTAL_TYPE).alias(
                "lost_amount"
            ),
        )
        .join(customers, "customer_id", "left")
        .filter("is_clean IS NOT TRUE")
        .selectExpr(
            "customer_id",
            """CASE WHEN customer_id IS NULL THEN 'null_customer'
                    WHEN is_clean IS NULL THEN 'unknown_customer'
                    ELSE 'dropped_customer' END AS reason""",
            "orphan_orders",
            "completed_orders",
            "lost_amount",
        )
    )


def build_revenue_waterfall(customers: DataFrame, raw_orders: DataFrame) -> DataFrame:
    """Break down each order file's row count and amount by the last pipeline stage reached.

    Superseded totals are derived by subtraction: all of a file's rows are first counted as
    superseded, then the latest row per key is subtracted and added to its actual stage.
    """
    aggregations = (F.count("*").alias("rows"), F.sum("amount").alias("amount"))
    drop_reason = F.when(~passes_drop_rules(RULES[ORDERS]), "invalid_amount").when(
        F.expr(f"({COMPLETED}) IS NOT TRUE"), "not_completed"
    )
    latest_totals_df = (
        latest(ORDERS, raw_orders)
        .groupBy(SOURCE_FILE, "customer_id", drop_reason.alias("stopped"))
        .agg(*aggregations)
    )
    customer_lookup_df = customers.selectExpr("customer_id", "'in_summary' AS reached")
    adjustments_df = lookup_join(
        latest_totals_df, customer_lookup_df, ["customer_id"], "left"
    ).selectExpr(
        SOURCE_FILE,
        """stack(2, coalesce(stopped, reached, 'no_customer'), rows, amount,
                    'superseded', -rows, -amount) AS (stage, rows, amount)""",
    )
    file_totals_df = (
        typed(ORDERS, raw_orders)
        .groupBy(SOURCE_FILE)
        .agg(*aggregations)
        .withColumn("stage", F.lit("superseded"))
    )
    return (
        union_by_name([file_totals_df, adjustments_df])
        .groupBy(SOURCE_FILE, "stage")
        .agg(
            F.sum("rows").alias("row_count"),
            sum_or_zero("amount", TOTAL_TYPE).alias("total_amount"),
        )
        .filter("row_count > 0")
    )
