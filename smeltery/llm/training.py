"""Distributed training of document view classifiers.

Spark counts tokens and aggregates the terms of each Newton step over all examples. The driver
holds only the weights and the Hessian, and multiple classifiers share each pass over the data.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.llm.arrays import flatten_lists, list_rows
from smeltery.llm.logistic import NewtonSolver, logistic_sums, logistic_sums_size
from smeltery.llm.tasks import Columns, map_chunks, sum_over_chunks
from smeltery.llm.views import ViewClassifier, find_tokens, get_dense_features
from smeltery.llm.workspace import workspace
from smeltery.operators.joins import union_by_name
from smeltery.operators.ranking import top_n_per_key

# A token's G statistic must exceed this value to be selected as a feature (p < 0.0001).
_G_STATISTIC_THRESHOLD = 15.1

# Scale tokens to three standard deviations of a dense feature so that regularization does not
# suppress rare tokens.
_TOKEN_SCALE = 3

# Target rows per task, since each task emits fixed-size partial sums regardless of its row count.
_ROWS_PER_TASK = 1 << 14

# Computes `logistic_sums` for a batch at the given weights.
type Sums = Callable[[pa.RecordBatch, np.ndarray], np.ndarray]


@dataclass(frozen=True, eq=False)
class TrainingSpec:
    """Specifies a classifier that predicts a 0/1 `label` from a `view`. Null labels are skipped.

    `start` is an optional warm start. One near the solution saves passes without changing it.
    """

    view: str
    label: Column
    start: ViewClassifier | None = None


@dataclass(frozen=True)
class _FeatureEncoder:
    """Encodes one spec's rows as token indicators, standardized dense features and an intercept."""

    view: str
    label: str
    vocabulary: np.ndarray
    centre: np.ndarray
    spread: np.ndarray

    def matrix(self, view: pa.StructArray) -> np.ndarray:
        tokens, offsets = flatten_lists(view.field("tokens"))
        positions, vocab_indices = find_tokens(self.vocabulary, tokens)
        features = np.zeros(
            (len(view), len(self.vocabulary) + len(self.centre) + 1), np.float32
        )
        features[np.searchsorted(offsets, positions, "right") - 1, vocab_indices] = (
            _TOKEN_SCALE
        )
        features[:, len(self.vocabulary) : -1] = (
            get_dense_features(view) - self.centre
        ) / self.spread
        features[:, -1] = 1
        return features

    def sums(self, chunk: pa.RecordBatch, weights: np.ndarray) -> np.ndarray:
        labeled = chunk.select([self.view, self.label]).drop_null()
        if not labeled.num_rows:
            return np.zeros(logistic_sums_size(len(weights)))
        return logistic_sums(
            self.matrix(labeled[self.view]), labeled[self.label].to_numpy(), weights
        )

    def classifier(self, weights: np.ndarray) -> ViewClassifier:
        dense_weights = weights[len(self.vocabulary) : -1] / self.spread
        token_weights = _TOKEN_SCALE * weights[: len(self.vocabulary)]
        intercept = weights[-1] - dense_weights @ self.centre
        return ViewClassifier(self.vocabulary, token_weights, dense_weights, intercept)

    def weights(self, warm_start: ViewClassifier | None) -> np.ndarray:
        weights = np.zeros(len(self.vocabulary) + len(self.centre) + 1)
        if warm_start and len(warm_start.measure_weights):
            positions, vocab_indices = find_tokens(
                self.vocabulary, warm_start.vocabulary
            )
            weights[vocab_indices] = warm_start.token_weights[positions] / _TOKEN_SCALE
            weights[len(self.vocabulary) : -1] = (
                warm_start.measure_weights * self.spread
            )
            weights[-1] = (
                warm_start.intercept + warm_start.measure_weights @ self.centre
            )
        return weights


def fit_classifiers(
    examples: DataFrame, specs: Sequence[TrainingSpec], max_tokens: int
) -> list[ViewClassifier]:
    """Fit one classifier per spec on the materialized `examples`.

    A spec with no labeled examples gets a classifier whose logits are always zero.
    """
    views = sorted({spec.view for spec in specs})
    labels = [spec.label.alias(f"label_{i}") for i, spec in enumerate(specs)]
    train_df = examples.select(*views, *labels)
    encoders = _select_features(train_df, specs, max_tokens)
    solvers = {
        i: NewtonSolver(encoders[i].weights(specs[i].start), penalty=1.0)
        for i in encoders
    }
    with workspace(train_df.sparkSession, "training") as scratch:
        schema = ", ".join(f"{name} {data_type}" for name, data_type in train_df.dtypes)
        pruned_df = map_chunks(
            train_df, partial(_prune_tokens, list(encoders.values())), schema
        )
        pruned_df, n_rows = scratch.store_counted(pruned_df)
        pruned_df = pruned_df.coalesce(n_rows // _ROWS_PER_TASK + 1)
        run_solvers(
            pruned_df, [(solver, encoders[i].sums) for i, solver in solvers.items()]
        )
    return [
        (
            encoders[i].classifier(solvers[i].weights)
            if i in solvers
            else ViewClassifier.undecided()
        )
        for i in range(len(specs))
    ]


def run_solvers(df: DataFrame, solvers: Sequence[tuple[NewtonSolver, Sums]]) -> None:
    """Run all solvers to completion, sharing one pass over the materialized `df` per iteration."""
    while solvers := [
        (solver, sums_fn) for solver, sums_fn in solvers if not solver.done
    ]:
        trials = [(sums_fn, solver.weights) for solver, sums_fn in solvers]
        end_offsets = np.cumsum(
            [logistic_sums_size(len(weights)) for _, weights in trials]
        )
        totals = sum_over_chunks(
            df, partial(_compute_chunk_sums, trials), (int(end_offsets[-1]),)
        )
        for (solver, _), total in zip(
            solvers, np.split(totals, end_offsets[:-1]), strict=True
        ):
            solver.advance(total)


def _compute_chunk_sums(
    trials: Sequence[tuple[Sums, np.ndarray]], chunk: pa.RecordBatch
) -> np.ndarray:
    return np.concatenate([sums_fn(chunk, weights) for sums_fn, weights in trials])


def _prune_tokens(inputs: Sequence[_FeatureEncoder], chunk: pa.RecordBatch) -> Columns:
    """Drop the tokens that no classifier uses."""
    columns = dict(zip(chunk.schema.names, chunk.columns, strict=True))
    for view in {encoder.view for encoder in inputs}:
        vocabulary = np.unique(
            np.concatenate(
                [encoder.vocabulary for encoder in inputs if encoder.view == view]
            )
        )
        tokens, offsets = flatten_lists(chunk[view].field("tokens"))
        positions, _ = find_tokens(vocabulary, tokens)
        selected_tokens = list_rows(
            tokens[positions], np.searchsorted(positions, offsets)
        )
        fields = [selected_tokens, chunk[view].field("measures")]
        columns[view] = pa.StructArray.from_arrays(fields, ["tokens", "measures"])
    return columns


def _select_features(
    df: DataFrame, specs: Sequence[TrainingSpec], max_tokens: int
) -> dict[int, _FeatureEncoder]:
    """Return a feature encoder for each spec with labeled examples, keyed by spec index."""
    struct_exprs = [
        f"struct({i}, label_{i}, {spec.view}.measures)" for i, spec in enumerate(specs)
    ]
    struct_type = "struct<lesson: int, label: int, measures: array<double>>"
    moments_df = (
        df.select(
            F.inline(
                F.array(*(F.expr(expr).cast(struct_type) for expr in struct_exprs))
            )
        )
        .filter("label IS NOT NULL")
        .select("lesson", "label", F.posexplode("measures"))
        .groupBy("lesson", "pos")
        .agg(F.count("*"), F.sum("label"), F.avg("col"), F.stddev_pop("col"))
    )
    label_counts, scaling_stats = {}, {}
    for i, _, n_examples, n_positives, mean, stddev in sorted(moments_df.collect()):
        label_counts[i] = n_examples, n_positives
        scaling_stats.setdefault(i, []).append((mean, stddev + 0.01))
    if not label_counts:
        return {}

    def score_tokens(view: str) -> DataFrame:
        g_tests = [
            F.struct(
                F.lit(i).alias("lesson"), _g_statistic(f"label_{i}", *counts).alias("g")
            )
            for i, counts in label_counts.items()
            if specs[i].view == view
        ]
        by_token = df.withColumn("token", F.explode(f"{view}.tokens")).groupBy("token")
        return by_token.agg(F.array(*g_tests).alias("tests")).select(
            "token", F.inline("tests")
        )

    scores_df = union_by_name(
        map(score_tokens, sorted({specs[i].view for i in label_counts}))
    )
    significant_df = scores_df.filter(F.col("g") > _G_STATISTIC_THRESHOLD)
    top_tokens = top_n_per_key(
        significant_df, ["lesson"], [F.desc("g"), "token"], max_tokens
    ).collect()
    encoders = {}
    for i, stats in scaling_stats.items():
        vocabulary = np.array(
            sorted(row.token for row in top_tokens if row.lesson == i), np.int32
        )
        encoders[i] = _FeatureEncoder(
            specs[i].view, f"label_{i}", vocabulary, *np.transpose(stats)
        )
    return encoders


def _g_statistic(label: str, n_examples: int, n_positives: int) -> Column:
    """Aggregate the G-test statistic for independence between token presence and the label.

    The result is null if the token occurs in fewer than two labeled rows.
    """

    def log_likelihood(successes: Column, trials: Column) -> Column:
        return sum(
            count * F.log(F.greatest(count, F.lit(1)) / F.greatest(trials, F.lit(1)))
            for count in (successes, trials - successes)
        )

    doc_freq = F.count(label)
    positive_freq = F.sum(label)
    split_ll = log_likelihood(positive_freq, doc_freq) + log_likelihood(
        n_positives - positive_freq, n_examples - doc_freq
    )
    return F.when(
        doc_freq > 1,
        2 * (split_ll - log_likelihood(F.lit(n_positives), F.lit(n_examples))),
    )
