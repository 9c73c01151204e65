"""Numeric types and expressions for monetary amounts, metered usage and table validation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT_TYPE = "decimal(10,2)"
TOTAL_TYPE = "decimal(20,2)"
GRAND_TOTAL_TYPE = "decimal(30,2)"
MEAN_AMOUNT_TYPE = "decimal(14,6)"
USAGE_TYPE = "decimal(28,6)"


def to_amount(value: Column) -> Column:
    """Round half up to cents. NaN, infinite and out-of-range values become null without raising."""
    return value.try_cast(AMOUNT_TYPE)


def to_cents(amount: Column) -> Column:
    """Convert a decimal amount to integer cents."""
    return (amount * 100).cast("long")


def from_cents(cents: Column) -> Column:
    """Convert integer cents to a decimal amount."""
    return (cents.cast("decimal(12,0)") / 100).cast(AMOUNT_TYPE)


def sum_or_zero(value: Column | str, data_type: str) -> Column:
    """Sum a column and cast to `data_type`, returning 0 for empty or all-null input."""
    return F.coalesce(F.sum(value), F.lit(0)).cast(data_type)


def quarantine_rate(rows_before: Column, rows_after: Column) -> Column:
    """Return the fraction of rows dropped between two layers, or 0 if the first was empty."""
    return F.when(rows_before > 0, 1 - rows_after / rows_before).otherwise(0.0)


def totals_within_tolerance(left: Column, right: Column, tolerance: float) -> Column:
    """Check whether two totals, cast to double, differ by strictly less than `tolerance`."""
    return F.abs(left.cast("double") - right.cast("double")) < tolerance
