"""Named row-level data quality rules that either drop failing rows or only count them."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from smeltery.runtime.literals import create_literal_df

DROP = "drop"
WARN = "warn"

METRICS_SCHEMA = (
    "rule_name string, action string, passed_rows bigint, failed_rows bigint"
)


@dataclass(frozen=True, eq=False)
class Expectation:
    """A condition (SQL string or Column) that every row should meet. Null counts as a failure."""

    name: str
    condition: Column | str
    action: str = WARN

    def __post_init__(self):
        if self.action not in (DROP, WARN):
            raise ValueError(
                f"A rule's action is {DROP!r} or {WARN!r}, not {self.action!r}."
            )

    def holds(self) -> Column:
        condition = (
            F.expr(self.condition)
            if isinstance(self.condition, str)
            else self.condition
        )
        return F.coalesce(condition, F.lit(False))


def passes_drop_rules(rules: Sequence[Expectation]) -> Column:
    """Return a predicate that is true when a row passes every `DROP` rule."""
    return reduce(
        and_, (rule.holds() for rule in rules if rule.action == DROP), F.lit(True)
    )


def first_failed_drop_rule(rules: Sequence[Expectation]) -> Column:
    """Return the name of the first `DROP` rule that a row fails, or null if it passes them all."""
    failed_rule_names = [
        F.when(~rule.holds(), rule.name) for rule in rules if rule.action == DROP
    ]
    return F.coalesce(*failed_rule_names, F.lit(None).cast("string"))


def _rule_count_exprs(rules: Sequence[Expectation]) -> list[Column]:
    pass_counts = [
        F.count_if(rule.holds()).alias(f"passed_{i}") for i, rule in enumerate(rules)
    ]
    return [F.count("*").alias("all_rows"), *pass_counts]


def measure(
    rows: DataFrame, rules: Sequence[Expectation], by: Sequence[str] = ()
) -> DataFrame:
    """Count the rows that pass and fail each rule, overall or per group, in one pass."""
    rule_metrics = [
        F.struct(
            F.lit(rule.name).alias("rule_name"),
            F.lit(rule.action).alias("action"),
            F.expr(f"passed_{i} AS passed_rows"),
            F.expr(f"all_rows - passed_{i} AS failed_rows"),
        )
        for i, rule in enumerate(rules)
    ]
    metrics_array = F.array(*rule_metrics).cast(f"array<struct<{METRICS_SCHEMA}>>")
    return (
        rows.groupBy(*by)
        .agg(*_rule_count_exprs(rules))
        .select(*by, F.inline(metrics_array))
    )


class ExpectationEnforcer:
    """Apply rules during a write: write `survivors`, then read `metrics` without another scan."""

    def __init__(self, rows: DataFrame, rules: Sequence[Expectation]):
        self._rules = rules
        self._observation = Observation()
        self.survivors = rows.observe(
            self._observation, *_rule_count_exprs(rules)
        ).filter(passes_drop_rules(rules))

    def metrics(self) -> DataFrame:
        """Return the same metrics as `measure`. Blocks until `survivors` has been written."""
        observed = self._observation.get
        counts = [
            (
                rule.name,
                rule.action,
                observed[f"passed_{i}"],
                observed["all_rows"] - observed[f"passed_{i}"],
            )
            for i, rule in enumerate(self._rules)
        ]
        return create_literal_df(self.survivors.sparkSession, counts, METRICS_SCHEMA)
