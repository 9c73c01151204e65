"""SCD Type 2 customer history: every version of each customer with its validity period."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.functions.text import title_case
from smeltery.operators.joins import lookup_join, union_by_name
from smeltery.operators.ranking import latest_per_key
from smeltery.operators.running import (
    is_low_cardinality,
    running_max,
    running_min,
    with_running_aggregates,
)
from smeltery.plans.silver import normalize_values, typed
from smeltery.sources.feeds import CUSTOMERS, INGESTED_AT
from smeltery.sources.tables import KeyedTable, new_label

_SNAPSHOT_KEYS = ["customer_id", INGESTED_AT]


class CustomerHistory:
    """A history table that merges batches idempotently and in any order.

    It keeps one snapshot per customer and load, even if unchanged, because a late-arriving batch
    can turn that row into the start of a version. Only rows that start a version have a `period`.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.stored = KeyedTable(spark, path, _SNAPSHOT_KEYS)

    def read(self) -> DataFrame:
        """Return one row per version. A customer's validity periods have no overlaps or gaps."""
        return normalize_values(
            CUSTOMERS, self.stored.read().filter("period IS NOT NULL")
        ).selectExpr(
            "customer_id",
            "period.*",
            "name",
            "email",
            "segment",
            "period.valid_to IS NULL AS is_current",
        )

    def merge(self, raw_customers: DataFrame, label: str | None = None) -> None:
        """Close superseded versions and add new ones, upserting only new or changed rows."""
        snapshots = typed(CUSTOMERS, raw_customers).filter("customer_id IS NOT NULL")
        if self.stored.exists():
            has_few_loads = is_low_cardinality(
                union_by_name([snapshots, self.stored.read_parts()]), INGESTED_AT
            )
            customer_ids = snapshots.select("customer_id").distinct()
            existing_df = lookup_join(
                self.stored.read(), customer_ids, ["customer_id"], "semi"
            ).selectExpr(*snapshots.columns, "period AS held_period", "true AS held")
            version_order = [*CUSTOMERS.version_order, "held"]
            combined_df = latest_per_key(
                union_by_name([snapshots, existing_df]), _SNAPSHOT_KEYS, version_order
            )
            changes = (
                _with_validity_periods(combined_df, has_few_loads)
                .filter("held IS NULL OR NOT period <=> held_period")
                .drop("held", "held_period")
            )
        else:
            initial_df = latest_per_key(
                snapshots, _SNAPSHOT_KEYS, CUSTOMERS.version_order
            )
            changes = _with_validity_periods(
                initial_df, is_low_cardinality(snapshots, INGESTED_AT)
            )
        self.stored.merge(changes, label or new_label())


def _with_validity_periods(snapshots: DataFrame, has_few_loads: bool) -> DataFrame:
    """Add a validity `period` to each snapshot that differs from the customer's previous one."""
    tracked_attributes = F.struct(
        "name", "email", title_case("segment").alias("segment")
    )
    previous_snapshot = {
        "before": running_max(F.struct(INGESTED_AT, "content"), inclusive=False)
    }
    next_valid_from = {"valid_to": running_min(F.col("valid_from"), inclusive=False)}

    df = snapshots.withColumn("content", tracked_attributes)
    df = with_running_aggregates(
        df, ["customer_id"], [INGESTED_AT], previous_snapshot, has_few_loads
    )
    df = df.selectExpr(
        "*", f"if(content <=> before.content, NULL, {INGESTED_AT}) valid_from"
    )
    df = with_running_aggregates(
        df, ["customer_id"], [F.desc(INGESTED_AT)], next_valid_from, has_few_loads
    )
    period_expr = "if(valid_from IS NULL, NULL, struct(valid_from, valid_to)) AS period"
    return df.selectExpr(*snapshots.columns, period_expr)
