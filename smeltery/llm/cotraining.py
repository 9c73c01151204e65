"""A quality classifier that learns from few labels by co-training (Blum and Mitchell, 1998).

One classifier uses a document's words and the other uses its metadata and layout. In each round,
both score the whole corpus, and each is retrained on the ground-truth labels plus a growing sample
of the other's high-confidence pseudo-labels.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.llm.calibration import HoldoutSet
from smeltery.llm.documents import DOC_KEY_SCHEMA, doc_id, lot, exclude_documents
from smeltery.llm.tasks import Columns, map_chunks
from smeltery.llm.training import TrainingSpec, fit_classifiers
from smeltery.llm.views import VIEWS, ViewClassifier, extract_views
from smeltery.llm.workspace import Workspace, workspace
from smeltery.operators.joins import lookup_join, union_by_name
from smeltery.operators.ranking import top_n_per_key
from smeltery.operators.running import running_sum, with_running_aggregates
from smeltery.operators.sieves import KeySieve
from smeltery.runtime.scratch import materialize

_HOLDOUT_ONE_IN = 3

# The `teacher` value for ground-truth labels. Pseudo-labels use the name of their source view.
_GROUND_TRUTH = "given"

# Uncalibrated classifiers keyed by (label, view, whether training included the held-out rows).
type _Fitted = Mapping[tuple[str, str, bool], ViewClassifier]


@dataclass(frozen=True)
class CoTrainingConfig:
    """Target labels and hyperparameters for co-training.

    `wanted` maps each binary label to the value required to keep a document. All labelled texts are
    used, with a third held out for calibration until the final fit. `exchanges` is the number of
    rounds. In each round, a view samples about `pseudo_labels` documents per label and class from
    its predictions with a probability of at least `confidence`. Each classifier uses at most
    `max_tokens` tokens.
    """

    wanted: Mapping[str, int] = field(
        default_factory=lambda: {"quality": 1, "toxic": 0}
    )
    metadata: Sequence[str] = ("source", "lang")
    exchanges: int = 3
    pseudo_labels: int = 200
    confidence: float = 0.98
    max_tokens: int = 512


@dataclass(frozen=True)
class LabelModel:
    """The calibrated classifier for each view, and the weights and intercept that combine them."""

    views: Mapping[str, ViewClassifier]
    blend: np.ndarray


def score_quality(
    docs: DataFrame, labels: DataFrame, config: CoTrainingConfig = CoTrainingConfig()
) -> DataFrame:
    """Return `doc_id`, three scores per label and `kept` for each input row.

    `<label>_content_score` and `<label>_page_score` are the per-view probabilities that the label
    is 1, and `<label>_score` combines them. A document is kept unless any label's unwanted value
    has a probability above 0.5. Ground-truth labels only train the model and never override it.

    Text that is null or has no words is scored but never kept. Null metadata is treated as its own
    category. Null labels are ignored, and duplicates are resolved by majority vote, with ties going
    to 1. Without labels, all scores are 0.5. Null and duplicate IDs are passed through, and other
    columns are ignored.
    """
    return _scores(docs, labels, config).select("doc.doc_id", "*").drop("doc")


def drop_low_quality(
    docs: DataFrame, labels: DataFrame, config: CoTrainingConfig = CoTrainingConfig()
) -> DataFrame:
    """Return the rows of `docs` that `score_quality` marks as `kept`."""
    return exclude_documents(docs, _scores(docs, labels, config).filter("NOT kept"))


def co_train(
    views: DataFrame, labels: DataFrame, config: CoTrainingConfig, ws: Workspace
) -> dict[str, LabelModel]:
    """Fit one model per label on the materialized output of `extract_views`."""
    doc_labels = ws.store(_prepare_labels(views, labels, config, ws))
    candidates = KeySieve.of(doc_labels.select("doc")).catches(views)
    deduplicated = top_n_per_key(candidates, ["doc"], ["page.tokens"])
    ground_truth = ws.store(
        deduplicated.join(doc_labels, "doc").withColumn("teacher", F.lit(_GROUND_TRUTH))
    )
    examples, fitted = [ground_truth], {}
    for round_index in range(config.exchanges):
        fitted = _fit_view_classifiers(
            union_by_name(examples), config, fitted, final=False
        )
        models = _calibrate_models(ground_truth, config, fitted, ws, final=False)
        unlabelled = lookup_join(
            _predict_logits(views, models), doc_labels.select("doc"), ["doc"], "anti"
        )
        pseudo_labelled = _join_views(
            _sample_pseudo_labels(unlabelled, round_index, config, ws), views
        )
        label_cols = [
            F.when(F.col("name") == name, F.col("label")) for name in config.wanted
        ]
        examples.append(
            ws.store(pseudo_labelled.withColumn("labels", F.array(*label_cols)))
        )
    fitted = _fit_view_classifiers(union_by_name(examples), config, fitted, final=True)
    return _calibrate_models(ground_truth, config, fitted, ws, final=True)


def _fit_view_classifiers(
    examples: DataFrame, config: CoTrainingConfig, previous: _Fitted, final: bool
) -> _Fitted:
    """Fit each view's classifiers on the ground-truth labels and the other view's pseudo-labels.

    If `final` is set, also fit classifiers whose training data includes the calibration holdout.
    """
    specs = {}
    for (label_index, name), view in product(enumerate(config.wanted), VIEWS):
        label = F.when(F.col("teacher") != view, F.col("labels")[label_index])
        is_training_row = ~F.col("held_out")[label_index].eqNullSafe(True)
        warm_start = previous.get((name, view, False))
        specs[name, view, False] = TrainingSpec(
            view, F.when(is_training_row, label), warm_start
        )
        if final:
            specs[name, view, True] = TrainingSpec(view, label, warm_start)
    classifiers = fit_classifiers(examples, list(specs.values()), config.max_tokens)
    return dict(zip(specs, classifiers, strict=True))


def _calibrate_models(
    ground_truth: DataFrame,
    config: CoTrainingConfig,
    fitted: _Fitted,
    ws: Workspace,
    final: bool,
) -> dict[str, LabelModel]:
    """Calibrate and blend each label's view classifiers on all of its held-out rows."""
    uncalibrated = {
        name: LabelModel(
            {view: fitted[name, view, False] for view in VIEWS}, np.zeros(0)
        )
        for name in config.wanted
    }
    label_structs = [
        F.struct(
            F.lit(label_index).alias("place"),
            F.when(F.col("held_out")[label_index], F.col("labels")[label_index]).alias(
                "label"
            ),
            *(F.col(f"{name}_{view}").alias(view) for view in VIEWS),
        )
        for label_index, name in enumerate(config.wanted)
    ]
    logits = _predict_logits(
        ground_truth.filter(F.array_contains("held_out", True)),
        uncalibrated,
        "labels",
        "held_out",
    )
    holdout = HoldoutSet(
        ws.store(logits.select(F.inline(F.array(*label_structs))).dropna())
    )

    *view_axes, bias_axis = np.eye(len(VIEWS) + 1)
    label_indices = range(len(config.wanted))
    view_specs = [
        (label_index, np.column_stack([axis, bias_axis]))
        for label_index, axis in product(label_indices, view_axes)
    ]
    platt_params = np.reshape(
        holdout.calibrate(view_specs), (len(label_indices), len(VIEWS), 2)
    )
    blend_matrices = [
        np.column_stack([np.vstack([np.diag(slopes), intercepts]), bias_axis])
        for slopes, intercepts in platt_params.transpose(0, 2, 1)
    ]
    blend_weights = holdout.calibrate(list(enumerate(blend_matrices)))
    models = {}
    for label_index, name in enumerate(config.wanted):
        classifiers = {
            view: fitted[name, view, final].rescaled(slope, intercept)
            for view, (slope, intercept) in zip(
                VIEWS, platt_params[label_index], strict=True
            )
        }
        models[name] = LabelModel(classifiers, blend_weights[label_index])
    return models


def _prepare_labels(
    views: DataFrame, labels: DataFrame, config: CoTrainingConfig, ws: Workspace
) -> DataFrame:
    """Return each labelled `doc`, deduplicated by text so that duplicates cannot bias the fit.

    The `labels` and `held_out` arrays follow the order of `config.wanted`. The split is stratified,
    holding out a third of each class.
    """
    majority_votes = [
        F.round(F.avg(F.col(name).cast("int"))).cast("int").alias(name)
        for name in config.wanted
    ]
    resolved_labels = (
        labels.groupBy(doc_id())
        .agg(*majority_votes)
        .dropna("all", subset=list(config.wanted))
    )
    ground_truth = ws.store(
        lookup_join(views.select("doc", "doc.doc_id"), resolved_labels, ["doc_id"])
        .groupBy("doc.text_hash")
        .agg(F.min(F.struct("doc", *config.wanted)).alias("first"))
        .select("first.*")
        .unpivot("doc", list(config.wanted), "name", "label")
        .dropna()
        .withColumn("lot", lot("doc", "name", "label", F.lit(_GROUND_TRUTH)))
    )
    numbered = with_running_aggregates(
        ground_truth, ["name"], ["label", "lot"], {"place": running_sum(F.lit(1))}
    )

    def collect_by_label(value: Column) -> Column:
        return F.array(
            *(F.max(F.when(F.col("name") == name, value)) for name in config.wanted)
        )

    return numbered.groupBy("doc").agg(
        collect_by_label(F.col("label")).alias("labels"),
        collect_by_label((F.col("place") - 1) % _HOLDOUT_ONE_IN == 1).alias("held_out"),
    )


def _join_views(sampled_docs: DataFrame, views: DataFrame) -> DataFrame:
    """Join sampled documents with their views. The sample must be small enough to broadcast."""
    return views.join(F.broadcast(sampled_docs), "doc").dropDuplicates(
        sampled_docs.columns
    )


def _sample_pseudo_labels(
    unlabelled: DataFrame, round_index: int, config: CoTrainingConfig, ws: Workspace
) -> DataFrame:
    """Sample confident predictions from `unlabelled` logits as `doc`, `name`, `teacher` and `label`."""
    strata = list(product(config.wanted, VIEWS, (0, 1)))
    logit_threshold = math.log(config.confidence / (1 - config.confidence))
    confidence_filters = [
        F.col(f"{name}_{view}") * (1 if label else -1) >= logit_threshold
        for name, view, label in strata
    ]
    logits, totals = ws.store_measured(
        unlabelled, F.array(*map(F.count_if, confidence_filters))
    )
    candidates = [
        F.struct(
            F.lit(name).alias("name"),
            F.lit(view).alias("teacher"),
            F.lit(label).alias("label"),
            F.when(
                is_confident, lot("doc", F.lit(f"{name} {view} {round_index}")) * total
            ).alias("rank"),
        )
        for (name, view, label), is_confident, total in zip(
            strata, confidence_filters, totals, strict=True
        )
    ]
    return (
        logits.select("doc", F.inline(F.array(*candidates)))
        .filter(F.col("rank") < config.pseudo_labels)
        .distinct()
        .orderBy("rank")
        .limit(2 * config.pseudo_labels * len(strata))
        .drop("rank")
    )


def _predict_logits(
    views: DataFrame, models: Mapping[str, LabelModel], *extra_cols: str
) -> DataFrame:
    """Return `doc`, `n_words`, any `extra_cols` and a `<label>_<view>` logit per label and view."""
    fields = [
        f"{name} {data_type}" for name, data_type in views.dtypes if name in extra_cols
    ]
    fields += [f"`{name}_{view}` double" for name, view in product(models, VIEWS)]
    schema = f"{DOC_KEY_SCHEMA}, n_words bigint, {', '.join(fields)}"
    return map_chunks(views, partial(_predict_chunk, models), schema)


def _predict_chunk(models: Mapping[str, LabelModel], chunk: pa.RecordBatch) -> Columns:
    logits = {
        f"{name}_{view}": models[name].views[view].logits(chunk[view])
        for name, view in product(models, VIEWS)
    }
    return dict(zip(chunk.schema.names, chunk.columns, strict=True)) | logits


def _scores(docs: DataFrame, labels: DataFrame, config: CoTrainingConfig) -> DataFrame:
    with workspace(docs.sparkSession, "co-training") as ws:
        views = ws.store(extract_views(docs, config.metadata))
        models = co_train(views, labels, config, ws)
        logits = materialize(_predict_logits(views, models))

    logit_cols, should_keep = {}, F.col("n_words") > 0
    for name, model in models.items():
        *weights, blended_logit = map(F.lit, model.blend.tolist())
        for view, weight in zip(VIEWS, weights, strict=True):
            logit_cols[f"{name}_{view}_score"] = F.col(f"{name}_{view}")
            blended_logit += weight * F.col(f"{name}_{view}")
        logit_cols[f"{name}_score"] = blended_logit
        should_keep &= blended_logit >= 0 if config.wanted[name] else blended_logit <= 0
    probabilities = [
        (0.5 + F.tanh(logit / 2) / 2).alias(name) for name, logit in logit_cols.items()
    ]
    return logits.select("doc", *probabilities, should_keep.alias("kept"))
