"""Test the co-trained classifier on held-out labels and on features only co-training can learn."""

import random
from dataclasses import replace

import numpy as np
import pytest

from smeltery.llm.cotraining import (
    CoTrainingConfig,
    co_train,
    drop_low_quality,
    score_quality,
)
from smeltery.llm.inputs import read_corpus_table
from smeltery.llm.views import extract_views
from smeltery.llm.workspace import workspace
from smeltery.runtime.literals import create_literal_df
from tests.helpers import assert_same_rows, get_sample_dir
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    generate_text,
    words_of,
)

_LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"


def test_held_out_accuracy_and_calibration(spark):
    data_dir = get_sample_dir("sf0.1")
    labels = read_corpus_table(spark, data_dir, "labels")
    scores = score_quality(
        read_corpus_table(spark, data_dir), labels.where("doc_id % 4 != 0")
    )
    held_out = scores.join(labels.where("doc_id % 4 = 0"), "doc_id").toPandas()
    for label in ("quality", "toxic"):
        assert ((held_out[f"{label}_score"] > 0.5) == held_out[label]).mean() > 0.97
        assert held_out[f"{label}_score"].mean() == pytest.approx(
            held_out[label].mean(), abs=0.02
        )
    is_clean = (held_out.quality == 1) & (held_out.toxic == 0)
    assert (
        held_out.kept[is_clean].mean() > 0.99 and held_out.kept[~is_clean].mean() < 0.1
    )


def test_cotraining_learns_features_from_unlabelled_data(spark):
    """Synthetic spam has a single source. Only unlabelled spam uses `lotto` instead of `bingo`."""
    rng = random.Random(1)
    rows, label_rows = [], []
    for doc_id in range(600):
        is_spam, is_labelled = doc_id % 2, doc_id < 300
        marker = (
            ("bingo" if is_labelled else "lotto")
            if is_spam
            else f"w{rng.randrange(1000, 9999)}"
        )
        rows.append(
            (
                doc_id,
                f"{generate_text(doc_id, 40)} {marker}",
                "farm" if is_spam else "news",
                "xx",
            )
        )
        label_rows += [(doc_id, 1 - is_spam)] * is_labelled
    rows.append((600, f"{generate_text(600, 40)} lotto", "unseen", "xx"))
    docs = create_literal_df(
        spark, rows, "doc_id bigint, text string, source string, lang string"
    )
    labels = create_literal_df(spark, label_rows, "doc_id bigint, quality int")

    config = CoTrainingConfig(wanted={"quality": 1}, exchanges=1, confidence=0.9)
    baseline, cotrained = (
        score_quality(docs, labels, run_config).where("doc_id = 600").first()
        for run_config in (replace(config, exchanges=0), config)
    )
    assert baseline.kept and baseline.quality_content_score > 0.5
    assert not cotrained.kept and cotrained.quality_content_score < 0.2


def test_training_uses_all_labels(spark):
    """Each of 400 synthetic words marks two low-quality texts in 40,000; learning it needs both."""
    docs = spark.range(0, 40_000, 1, 4).selectExpr(
        "id AS doc_id",
        "concat('page ', 100000 + id, ' says w', if(id < 800, 1000 + id div 2, 2000 + id)) AS text",
    )
    labels = docs.selectExpr("doc_id", "int(doc_id >= 800) AS quality")
    with workspace(spark, "test") as ws:
        config = CoTrainingConfig(wanted={"quality": 1}, metadata=(), exchanges=0)
        model = co_train(ws.store(extract_views(docs, ())), labels, config, ws)[
            "quality"
        ]
    assert len(model.views["content"].vocabulary) == 400


def test_filter_handles_edge_case_documents_and_labels(spark):
    high_quality_rows = [
        (doc_id, generate_text(doc_id, 20 + 7 * doc_id)) for doc_id in range(60)
    ]
    low_quality_rows = [
        (doc_id, generate_text(doc_id, 7 * doc_id - 400).replace(" ", "### "))
        for doc_id in range(60, 120)
    ]
    label_rows = [(doc_id, int(doc_id < 60), None) for doc_id in range(10, 110)]
    labels = create_literal_df(
        spark,
        [*label_rows, *label_rows[:5], (10, 0, None), (None, 0, 1), (777, 0, 1)],
        _LABELS_SCHEMA,
    )
    docs = documents(
        spark,
        [
            *high_quality_rows,
            *low_quality_rows,
            *make_edge_case_documents(),
            (None, low_quality_rows[-1][1]),
        ],
    )
    filtered_docs = drop_low_quality(docs, labels, CoTrainingConfig(exchanges=1))
    assert filtered_docs.dtypes == docs.dtypes
    # Two edge-case texts are unlike any labelled example, so either prediction is acceptable.
    outlier_ids = (9008, -9009)
    readable_rows = [
        (doc_id, text)
        for doc_id, text in make_edge_case_documents()
        if words_of(text) and doc_id not in outlier_ids
    ]
    assert_same_rows(
        [row for row in filtered_docs.collect() if row.doc_id not in outlier_ids],
        documents(spark, high_quality_rows + readable_rows),
    )


def test_no_labels_or_no_documents(spark):
    empty_labels = create_literal_df(spark, [], _LABELS_SCHEMA)
    config = CoTrainingConfig(exchanges=1)
    ((doc_id, *scores, is_kept),) = score_quality(
        documents(spark, [(1, "text")]), empty_labels, config
    ).collect()
    assert doc_id == 1 and is_kept and np.allclose(scores, 0.5)
    assert score_quality(documents(spark, []), empty_labels, config).collect() == []
