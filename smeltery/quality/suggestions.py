"""Infer candidate data quality rules from historical deliveries and evaluate them on new ones.

Historical data is also dirty, so rules describe typical values rather than every observed value.
Only bounded summaries are collected to the driver: a few statistics per column, and the values and
formats that each occur in at least a `min_frequency` fraction of the rows.
"""

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.functions.dates import SECONDS_PER_DAY
from smeltery.functions.text import sql_literal
from smeltery.operators.expectations import WARN, Expectation, measure
from smeltery.runtime.literals import create_literal_df
from smeltery.sources.feeds import INGESTED_AT, SOURCE_FILE, Feed

# A format mask keeps a value's punctuation and whitespace and replaces each alphanumeric run with `w`.
_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"

# Fraction of a delivery's values that a range may exclude from each tail.
_TAIL_FRACTION = 0.01

_SUGGESTIONS_SCHEMA = (
    "rule_name string, column_name string, kind string, condition string"
)


@dataclass(frozen=True)
class RuleSuggestion:
    """A candidate rule for a column. `kind` is required, value_list, format, range or positive."""

    column: str
    kind: str
    condition: str

    @property
    def name(self) -> str:
        return f"{self.column}_{self.kind}"

    def as_rule(self, action: str = WARN) -> Expectation:
        return Expectation(self.name, self.condition, action)


def _is_missing_expr(feed: Feed, column: str) -> str:
    if feed.layout[column] == "string":
        return f"coalesce(trim({column}), '') = ''"
    return f"{column} IS NULL"


def _range_value_expr(feed: Feed, column: str) -> str:
    """Return the SQL expression that a range rule checks.

    Dates advance over time, so date columns use their age in days at ingestion.
    """
    if feed.layout[column] == "date":
        return f"floor(unix_seconds({INGESTED_AT}) / {SECONDS_PER_DAY}) - unix_date({column})"
    return column


def _suggest_nullable_rule(
    feed: Feed, column: str, kind: str, condition: str
) -> RuleSuggestion:
    """Build a rule that allows missing values, so that they fail only the `required` rule."""
    return RuleSuggestion(
        column, kind, f"{_is_missing_expr(feed, column)} OR {condition}"
    )


def _build_format_regex(formats: list[str]) -> str:
    patterns = (_WORD_PATTERN.join(map(re.escape, mask.split("w"))) for mask in formats)
    return rf"\A({'|'.join(patterns)})\z"


def _count_frequent_values_and_formats(
    history_df: DataFrame, columns: list[str], min_rows: float
) -> dict[tuple[str, str], dict[str, int]]:
    """Return the row count of each frequent value and format, keyed by column and rule kind."""
    mask_expr = f"regexp_replace(value, {sql_literal(_WORD_PATTERN)}, 'w')"
    frequent_df = (
        history_df.unpivot([], columns, "column", "value")
        .filter("trim(value) != ''")
        .selectExpr(
            "column",
            f"stack(2, 'value_list', value, 'format', {mask_expr}) AS (kind, text)",
        )
        .groupBy("column", "kind", "text")
        .agg(F.count("*").alias("rows"))
        .filter(F.col("rows") >= min_rows)
    )
    frequencies: dict[tuple[str, str], dict[str, int]] = {}
    for row in frequent_df.collect():
        frequencies.setdefault((row.column, row.kind), {})[row.text] = row.rows
    return frequencies


def _suggest_text_rules(
    feed: Feed,
    column: str,
    frequencies: Mapping[tuple[str, str], dict[str, int]],
    min_rows: float,
) -> Iterator[RuleSuggestion]:
    """Suggest a value list if frequent values cover `min_rows`, else a format rule if frequent formats do."""
    value_counts = frequencies.get((column, "value_list"), {})
    format_counts = frequencies.get((column, "format"), {})
    if sum(value_counts.values()) >= min_rows:
        allowed_values = ", ".join(map(sql_literal, sorted(value_counts)))
        yield _suggest_nullable_rule(
            feed, column, "value_list", f"{column} IN ({allowed_values})"
        )
    elif sum(format_counts.values()) >= min_rows:
        pattern = sql_literal(_build_format_regex(sorted(format_counts)))
        yield _suggest_nullable_rule(
            feed, column, "format", f"{column} RLIKE {pattern}"
        )


def _suggest_range_rules(
    feed: Feed, column: str, history_df: DataFrame, coverage: float
) -> Iterator[RuleSuggestion]:
    """Suggest range and positive-value rules from a column's historical quantiles.

    The bounds are medians of per-file quantiles, so one file in the wrong unit cannot skew them.
    They are widened if necessary to include the central `coverage` fraction of all values.
    """
    value_expr = _range_value_expr(feed, column)
    excluded_fraction = 1 - coverage
    values_df = history_df.selectExpr(SOURCE_FILE, f"{value_expr} AS x").filter(
        "abs(x) < double('inf')"
    )
    probabilities = [
        _TAIL_FRACTION,
        1 - _TAIL_FRACTION,
        excluded_fraction / 2,
        1 - excluded_fraction / 2,
        excluded_fraction,
    ]
    # The rollup row with a null source file holds the quantiles across all files.
    quantiles_df = values_df.rollup(SOURCE_FILE).agg(
        F.percentile_approx("x", probabilities, 1_000).alias("q")
    )
    median_quantile = f"percentile_approx(q[{{}}], 0.5) FILTER (WHERE {SOURCE_FILE} IS NOT NULL)".format
    global_quantile = f"max(q[{{}}]) FILTER (WHERE {SOURCE_FILE} IS NULL)".format
    lower_bound, upper_bound, is_positive = quantiles_df.selectExpr(
        f"least({median_quantile(0)}, {global_quantile(2)})",
        f"greatest({median_quantile(1)}, {global_quantile(3)})",
        f"{global_quantile(4)} > 0",
    ).first()
    if lower_bound is not None:
        yield _suggest_nullable_rule(
            feed,
            column,
            "range",
            f"{value_expr} BETWEEN {lower_bound} AND {upper_bound}",
        )
    if is_positive and feed.layout[column] != "date":
        yield _suggest_nullable_rule(feed, column, "positive", f"{column} > 0")


def suggest_rules(
    feed: Feed,
    history_df: DataFrame,
    coverage: float = 0.9,
    min_frequency: float = 0.02,
) -> list[RuleSuggestion]:
    """Suggest rules for each column with a historical pass rate of roughly `coverage` or higher."""
    count_exprs = (
        f"count_if(NOT ({_is_missing_expr(feed, name)}))" for name in feed.layout
    )
    total_rows, *non_missing_counts = history_df.selectExpr(
        "count(*)", *count_exprs
    ).first()
    string_columns = [
        name for name, data_type in feed.layout.items() if data_type == "string"
    ]
    frequencies = _count_frequent_values_and_formats(
        history_df, string_columns, max(2, min_frequency * total_rows)
    )

    suggestions: list[RuleSuggestion] = []
    for name, non_missing_count in zip(feed.layout, non_missing_counts, strict=True):
        if not non_missing_count:
            continue
        if non_missing_count >= coverage * total_rows:
            suggestions.append(
                RuleSuggestion(
                    name, "required", f"NOT ({_is_missing_expr(feed, name)})"
                )
            )
        if name in string_columns:
            suggestions += _suggest_text_rules(
                feed, name, frequencies, coverage * non_missing_count
            )
        else:
            suggestions += _suggest_range_rules(feed, name, history_df, coverage)
    return suggestions


def evaluate_suggested_rules(
    feed: Feed, raw: DataFrame, is_new: Column, tolerance: float = 0.02
) -> DataFrame:
    """Infer rules from the rows where `is_new` is false and evaluate them on historical and new rows.

    `still_holds` is true unless a rule's pass rate drops by more than `tolerance` on the new rows.
    `condition` is a Spark SQL predicate that can be used directly in an `Expectation`.
    """
    suggestions = suggest_rules(feed, raw.filter(~is_new))
    rules = [suggestion.as_rule() for suggestion in suggestions]
    pass_rate_expr = "max(passed_rows / (passed_rows + failed_rows))"
    pass_rates_df = (
        measure(raw.withColumn("is_new", is_new), rules, by=["is_new"])
        .groupBy("rule_name")
        .agg(
            F.expr(f"{pass_rate_expr} FILTER (WHERE NOT is_new) AS past_pass_rate"),
            F.expr("sum(if(is_new, passed_rows + failed_rows, 0)) AS new_rows"),
            F.expr("sum(if(is_new, failed_rows, 0)) AS new_failed_rows"),
            F.expr(f"{pass_rate_expr} FILTER (WHERE is_new) AS new_pass_rate"),
        )
        .withColumn(
            "still_holds", F.col("new_pass_rate") >= F.col("past_pass_rate") - tolerance
        )
    )
    suggestion_rows = [
        (rule.name, rule.column, rule.kind, rule.condition) for rule in suggestions
    ]
    return create_literal_df(
        raw.sparkSession, suggestion_rows, _SUGGESTIONS_SCHEMA
    ).join(pass_rates_df, "rule_name")
