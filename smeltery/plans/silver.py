"""Silver layer: the latest row per key, typed, normalised and checked against quality rules.

Rules apply after deduplication. A key whose latest row is invalid is dropped, because falling
back to an older row would present stale values as current.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.functions.numbers import to_amount
from smeltery.functions.text import title_case
from smeltery.operators.expectations import (
    DROP,
    WARN,
    ExpectationEnforcer,
    Expectation,
    passes_drop_rules,
)
from smeltery.operators.ranking import latest_per_key
from smeltery.operators.sieves import KeySieve
from smeltery.sources.feeds import CUSTOMERS, LINEAGE_COLUMNS, ORDERS, Feed
from smeltery.sources.tables import new_label
from smeltery.sources.warehouse import CatalogTable, Warehouse

type Rules = Mapping[Feed, Sequence[Expectation]]

KNOWN_STATUS = "status IN ('completed', 'pending', 'cancelled')"

RULES: Rules = {
    CUSTOMERS: (Expectation("valid_email", "email != ''", DROP),),
    ORDERS: (
        Expectation("valid_amount", "amount > 0", DROP),
        Expectation("valid_status", KNOWN_STATUS, WARN),
    ),
}

_DESCRIPTIONS = {
    CUSTOMERS: "The latest row of each customer who has an email, with the segment normalised",
    ORDERS: "The latest row of each order whose amount, rounded to cents, is positive",
}


def typed(feed: Feed, raw_df: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select the feed's schema, lineage and extra columns, rounding order amounts to cents."""
    df = raw_df.select(*feed.columns, *LINEAGE_COLUMNS, *extra_columns)
    return df.withColumn("amount", to_amount(F.col("amount"))) if feed == ORDERS else df


def normalize_values(feed: Feed, df: DataFrame) -> DataFrame:
    """Title-case customer segments. Apply after deduplication, which breaks ties on raw text."""
    return df.withColumn("segment", title_case("segment")) if feed == CUSTOMERS else df


def latest(feed: Feed, raw_df: DataFrame) -> DataFrame:
    """Return the latest typed row per key, without applying quality rules."""
    return latest_per_key(typed(feed, raw_df), [feed.key], feed.version_order)


def clean(feed: Feed, raw_df: DataFrame) -> DataFrame:
    """Deduplicate, normalise and filter a feed's raw rows to produce its silver rows."""
    return normalize_values(feed, latest(feed, raw_df)).filter(
        passes_drop_rules(RULES[feed])
    )


def silver_table(warehouse: Warehouse, feed: Feed) -> CatalogTable:
    return warehouse.table("silver", feed.name, _DESCRIPTIONS[feed])


def rule_counts_table(warehouse: Warehouse, feed: Feed) -> CatalogTable:
    description = f"How many of the {feed.name} that each refresh cleaned passed and failed each rule"
    return warehouse.table("audit", f"{feed.name}_rule_counts", description)


def store_silver(
    warehouse: Warehouse,
    feed: Feed,
    raw_df: DataFrame,
    rules: Sequence[Expectation] | None = None,
    label: str = "all",
    unchanged_df: DataFrame | None = None,
) -> DataFrame:
    """Overwrite the feed's silver table, record rule counts for `raw_df`, and return the table.

    `unchanged_df` holds cleaned rows for other keys, which are copied as is. Unique keys need no
    deduplication, so only duplicate keys are shuffled, at the cost of reading `raw_df` three times.
    """
    table = silver_table(warehouse, feed)
    duplicate_key_filter = KeySieve.of_repeated(raw_df, [feed.key])
    latest_df = latest(feed, duplicate_key_filter.catches(raw_df)).unionByName(
        typed(feed, duplicate_key_filter.passes(raw_df))
    )
    enforcer = ExpectationEnforcer(
        normalize_values(feed, latest_df), RULES[feed] if rules is None else rules
    )
    valid_df = enforcer.survivors
    table.replace(
        valid_df if unchanged_df is None else valid_df.unionByName(unchanged_df), label
    )
    rule_counts = enforcer.metrics().withColumn("measured_at", F.current_timestamp())
    rule_counts_table(warehouse, feed).add(rule_counts, new_label())
    return table.read()


def clean_orders_with_arrival(raw_orders: DataFrame) -> DataFrame:
    """Return cleaned orders with `first_ingested_at`, each order's earliest ingestion time."""
    return (
        typed(ORDERS, raw_orders)
        .groupBy("order_id")
        .agg(
            F.max(F.struct(*ORDERS.version_order)).alias("latest"),
            F.min("_ingested_at").alias("first_ingested_at"),
        )
        .select("order_id", "latest.*", "first_ingested_at")
        .filter(passes_drop_rules(RULES[ORDERS]))
    )
