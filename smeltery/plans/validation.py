"""Data quality gate: three cross-layer checks that row-level rules cannot express."""

from collections.abc import Mapping
from dataclasses import dataclass, replace
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.functions.numbers import (
    GRAND_TOTAL_TYPE,
    quarantine_rate,
    sum_or_zero,
    totals_within_tolerance,
)
from smeltery.operators.joins import union_by_name
from smeltery.plans.bronze import bronze_table
from smeltery.plans.gold import COMPLETED, summary_table
from smeltery.plans.silver import silver_table
from smeltery.runtime.literals import create_literal_df
from smeltery.sources.feeds import CUSTOMERS, FEEDS, ORDERS, Feed
from smeltery.sources.tables import derive_label
from smeltery.sources.warehouse import Warehouse

MAX_QUARANTINE_RATE = 0.20
TOTALS_TOLERANCE = 0.01

# Metrics row from each environment's last validation, keyed by the version label of its input tables.
_validation_cache: WeakKeyDictionary[Warehouse, dict[str, DataFrame]] = (
    WeakKeyDictionary()
)


class ValidationError(Exception):
    """Raised when one or more checks fail. `failures` maps each check name to its detail message."""

    def __init__(self, failures: Mapping[str, str]):
        self.failures = dict(failures)
        details = "".join(f"\n  {name}: {detail}" for name, detail in failures.items())
        super().__init__(f"{len(failures)} check(s) failed:{details}")


@dataclass(frozen=True)
class Layers:
    """The five tables to validate. `figures` holds their cached metrics, if available."""

    bronze: Mapping[Feed, DataFrame]
    silver: Mapping[Feed, DataFrame]
    gold: DataFrame
    figures: DataFrame | None = None

    @classmethod
    def stored_in(cls, warehouse: Warehouse) -> "Layers":
        return cls(
            bronze={feed: bronze_table(warehouse, feed).read() for feed in FEEDS},
            silver={feed: silver_table(warehouse, feed).read() for feed in FEEDS},
            gold=summary_table(warehouse).read(),
            figures=_validation_cache.get(warehouse, {}).get(
                _combined_version_label(warehouse)
            ),
        )


def _combined_version_label(warehouse: Warehouse) -> str:
    """Return a label that changes with every write to one of the five tables."""
    tables = [
        get_table(warehouse, feed)
        for get_table in (bronze_table, silver_table)
        for feed in FEEDS
    ]
    return derive_label(
        *(table.version() for table in (*tables, summary_table(warehouse)))
    )


def _sum_metrics(*metric_dfs: DataFrame) -> DataFrame:
    """Union the partial metrics of several tables and sum each column in a single aggregation."""

    def sum_metric(name: str) -> Column:
        return (
            _grand_total(name)
            if name.endswith("_total")
            else sum_or_zero(name, "bigint")
        )

    combined_df = union_by_name(metric_dfs)
    return combined_df.agg(
        *(sum_metric(name).alias(name) for name in combined_df.columns)
    )


def _grand_total(column: str) -> Column:
    return sum_or_zero(column, GRAND_TOTAL_TYPE)


def _gold_metrics(summary: DataFrame) -> DataFrame:
    return summary.selectExpr("1 AS gold_rows", "total_amount AS gold_total")


def _silver_metrics(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Recompute each customer's revenue independently of the code that builds the summary.

    The same pass counts the rows of both tables. Orders that are not completed are grouped under
    a null customer ID, which is excluded from revenue.
    """
    customer_keys_df = customers.selectExpr("customer_id", "true AS is_customer")
    order_amounts_df = orders.selectExpr(
        f"if({COMPLETED}, customer_id, NULL) AS customer_id",
        "false AS is_customer",
        "amount",
    )
    return (
        union_by_name([customer_keys_df, order_amounts_df])
        .groupBy("customer_id")
        .agg(
            F.expr("count_if(is_customer) AS silver_customers"),
            F.expr("count_if(NOT is_customer) AS silver_orders"),
            F.sum("amount").alias("amount"),
        )
        .selectExpr(
            "silver_customers",
            "silver_orders",
            "if(customer_id IS NULL, NULL, amount * silver_customers) AS silver_total",
        )
    )


def reconcile_totals(
    summary: DataFrame,
    customers: DataFrame,
    orders: DataFrame,
    tolerance: float = TOTALS_TOLERANCE,
) -> DataFrame:
    """Reconcile summary revenue against the silver tables and report the exact difference."""
    gold = F.col("gold_total")
    silver = F.col("silver_total")
    return _sum_metrics(
        _gold_metrics(summary), _silver_metrics(customers, orders)
    ).select(
        gold,
        silver,
        F.abs(gold - silver).cast(GRAND_TOTAL_TYPE).alias("gap"),
        totals_within_tolerance(gold, silver, tolerance).alias("passed"),
    )


def _build_check_result(
    name: str, passed: Column, first: Column, second: Column, detail: Column
) -> Column:
    return F.struct(
        F.lit(name).alias("check_name"),
        passed.alias("passed"),
        first.cast("double").alias("first_value"),
        second.cast("double").alias("second_value"),
        detail.alias("detail"),
    )


def _check_not_empty() -> Column:
    count = F.col("gold_rows")
    return _build_check_result(
        "gold_not_empty",
        count > 0,
        count,
        F.lit(None),
        F.format_string("%d rows", count),
    )


def _check_quarantine(max_rate: float) -> Column:
    rates, details = [], []
    for feed in FEEDS:
        bronze_count = F.col(f"bronze_{feed.name}")
        silver_count = F.col(f"silver_{feed.name}")
        rates.append(quarantine_rate(bronze_count, silver_count))
        template = f"{feed.name} lost %.1f%% (%d of %d rows kept)"
        details.append(
            F.format_string(template, rates[-1] * 100, silver_count, bronze_count)
        )
    passed = F.greatest(*rates) < max_rate
    return _build_check_result(
        "quarantine_rate", passed, *rates, F.concat_ws(", ", *details)
    )


def _check_totals(tolerance: float) -> Column:
    gold = F.col("gold_total")
    silver = F.col("silver_total")
    abs_diff = F.abs(gold - silver).cast("double")
    detail = F.format_string(
        "gold has %s, silver has %s, the gap is %.4f", gold, silver, abs_diff
    )
    return _build_check_result(
        "totals_match",
        totals_within_tolerance(gold, silver, tolerance),
        gold,
        silver,
        detail,
    )


def check_layers(
    layers: Layers,
    max_rate: float = MAX_QUARANTINE_RATE,
    tolerance: float = TOTALS_TOLERANCE,
) -> DataFrame:
    """Evaluate all checks without short-circuiting and return one row per check.

    `gold_not_empty` requires at least one summary row. `quarantine_rate` requires each feed to lose
    less than `max_rate` of its rows between bronze and silver, including through deduplication.
    `totals_match` requires summary revenue to be within `tolerance` of silver revenue.
    """
    return _compute_layer_metrics(layers).select(
        F.inline(_build_checks(max_rate, tolerance))
    )


def get_layer_status(layers: Layers) -> DataFrame:
    """Return one row with each table's row count, the summary revenue and whether all checks passed."""
    row_counts = [
        F.col(f"{layer}_{feed.name}").alias(
            f"{layer}_{feed.name.removesuffix('s')}_rows"
        )
        for layer in ("bronze", "silver")
        for feed in FEEDS
    ]
    checks = _build_checks(MAX_QUARANTINE_RATE, TOTALS_TOLERANCE)
    return _compute_layer_metrics(layers).select(
        *row_counts,
        F.col("gold_rows").alias("summary_rows"),
        F.col("gold_total").alias("total_amount"),
        F.array_min(checks["passed"]).alias("gate_passed"),
    )


def _build_checks(max_rate: float, tolerance: float) -> Column:
    return F.array(
        _check_not_empty(), _check_quarantine(max_rate), _check_totals(tolerance)
    )


def _compute_layer_metrics(layers: Layers) -> DataFrame:
    if layers.figures is not None:
        return layers.figures
    bronze_metric_dfs = [
        df.selectExpr(f"1 AS bronze_{feed.name}") for feed, df in layers.bronze.items()
    ]
    silver_metrics_df = _silver_metrics(layers.silver[CUSTOMERS], layers.silver[ORDERS])
    return _sum_metrics(
        *bronze_metric_dfs, _gold_metrics(layers.gold), silver_metrics_df
    )


def validate(warehouse: Warehouse) -> DataFrame:
    """Run the checks on an environment's stored tables without modifying them.

    Always rereads the tables. The metrics are cached for `get_layer_status` until the next write
    to any of the tables.
    """
    _validation_cache.pop(warehouse, None)
    version_label = _combined_version_label(warehouse)
    layers = Layers.stored_in(warehouse)
    metrics_df = _compute_layer_metrics(layers)
    cached_metrics_df = create_literal_df(
        warehouse.spark, metrics_df.collect(), metrics_df.schema.toDDL()
    )
    _validation_cache[warehouse] = {version_label: cached_metrics_df}
    return check_layers(replace(layers, figures=cached_metrics_df))


def failures(report: DataFrame) -> dict[str, str]:
    """Return the detail message of each failed check in a report, keyed by check name."""
    return {
        check.check_name: check.detail for check in report.collect() if not check.passed
    }


def raise_on_failed_checks(report: DataFrame) -> None:
    """If any check failed, raise a single `ValidationError` listing all failures."""
    if failed_checks := failures(report):
        raise ValidationError(failed_checks)
