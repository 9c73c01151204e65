"""Unsupervised record linkage: estimate which candidate pairs are the same party.

Implements the model of Fellegi and Sunter, "A Theory for Record Linkage" (1969), fitted by
expectation maximization. Spark aggregates the pairs to a count per agreement pattern, and the
number of patterns is bounded by the combinations of comparison levels.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from math import log, prod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.runtime.literals import create_literal_df

# The (m, u) probabilities per comparison and level: P(level | match) and P(level | non-match).
type Chances = Mapping[str, Mapping[str, tuple[float, float]]]


@dataclass(frozen=True)
class MatchModel:
    """The prior match probability, and the m and u probabilities of each agreement level.

    Pairs have one column per comparison that holds its level, or null if a value is missing. Their
    `commonness`, a power of two, is a term frequency adjustment: how many times more likely than
    usual a non-matching pair is to agree on these specific values.
    """

    match_share: float
    chances: Chances

    def fit(
        self,
        pairs: DataFrame,
        all_pairs: float,
        prior_weight: float = 20,
        iterations: int = 50,
    ) -> "MatchModel":
        """Return a model fitted to the candidate `pairs`, out of `all_pairs` possible pairs.

        The m probabilities are estimated with this model as a prior worth `prior_weight` matches.
        The u probabilities stay fixed, because candidates are a biased sample of non-matches.
        """
        pattern_counts = pairs.groupBy(*self.chances, "commonness").count()
        patterns = [row.asDict() for row in pattern_counts.collect()]
        model = self
        for _ in range(iterations):
            expected_matches = [
                (pattern, pattern["count"] * model._chance_of(pattern))
                for pattern in patterns
            ]
            model = self._updated(expected_matches, all_pairs, prior_weight)
        return model

    def probability(self) -> Column:
        """Return the probability that a pair is a match."""
        log_odds = log(self.match_share / (1 - self.match_share)) - F.log("commonness")
        for name, levels in self.chances.items():
            observed = F.col(name)
            weights = (
                F.when(observed == level, log(m / u))
                for level, (m, u) in levels.items()
            )
            log_odds += F.coalesce(*weights, F.lit(0.0))
        return 1 / (1 + F.exp(-log_odds))

    def to_rows(self, spark: SparkSession) -> DataFrame:
        """Return the model parameters as a DataFrame, for storage and review."""
        rows = [
            (name, level, *probabilities, self.match_share)
            for name, levels in self.chances.items()
            for level, probabilities in levels.items()
        ]
        schema = "comparison string, level string, if_match double, if_not double, prior double"
        return create_literal_df(spark, rows, schema)

    def _chance_of(self, pattern: Mapping) -> float:
        probabilities = [
            levels[pattern[name]]
            for name, levels in self.chances.items()
            if pattern[name]
        ]
        joint_match = self.match_share * prod(m for m, _ in probabilities)
        joint_non_match = (
            (1 - self.match_share)
            * prod(u for _, u in probabilities)
            * pattern["commonness"]
        )
        return joint_match / (joint_match + joint_non_match)

    def _updated(
        self,
        expected_matches: Sequence[tuple[Mapping, float]],
        all_pairs: float,
        prior_weight: float,
    ) -> "MatchModel":
        """Re-estimate the parameters from the expected match count per pattern (the M-step)."""

        def estimate_m_probability(name: str, level: str, prior: float) -> float:
            level_count = sum(
                count for pattern, count in expected_matches if pattern[name] == level
            )
            total_count = sum(
                count for pattern, count in expected_matches if pattern[name]
            )
            return (level_count + prior_weight * prior) / (total_count + prior_weight)

        return MatchModel(
            (sum(count for _, count in expected_matches) + prior_weight) / all_pairs,
            {
                name: {
                    level: (estimate_m_probability(name, level, m), u)
                    for level, (m, u) in levels.items()
                }
                for name, levels in self.chances.items()
            },
        )
