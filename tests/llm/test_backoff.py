"""Test Stupid Backoff scores against an in-memory reference model."""

import math
import random
import re
import string
from collections import Counter

import pytest

from smeltery.llm.backoff import count_ngrams, score_documents
from tests.helpers import assert_same_rows, stages_run
from tests.llm.corpus import documents, make_edge_case_documents

_TOKEN_PATTERN = re.compile(rf"[^\x20\x09-\x0D -‿{re.escape(string.punctuation)}]+")


def terms(text: str | None) -> tuple[str, ...]:
    return tuple(_TOKEN_PATTERN.findall((text or "").lower()))


def ngrams(*texts: str | None, order: int) -> Counter:
    counts = Counter()
    for tokens in map(terms, texts):
        counts[()] += len(tokens)
        counts.update(
            tokens[start : start + n]
            for n in range(1, order + 1)
            for start in range(len(tokens) - n + 1)
        )
    return counts


def compute_expected_row(
    doc_id, text, counts: Counter, held_out_counts: Counter, order: int
) -> tuple:
    tokens = terms(text)
    log10_score = 0.0
    matches = [0] * (order + 1)
    for end in range(1, len(tokens) + 1):
        ngram = tokens[max(0, end - order) : end]
        weight = 1.0
        while ngram and counts[ngram] == held_out_counts[ngram]:
            ngram, weight = ngram[1:], weight * 0.4
        context_count = counts[ngram[:-1]] - held_out_counts[ngram[:-1]]
        log10_score += math.log10(
            weight
            * (
                (counts[ngram] - held_out_counts[ngram]) / context_count
                if ngram
                else 1 / (context_count + 1)
            )
        )
        matches[len(ngram)] += 1
    return (
        doc_id,
        len(tokens),
        log10_score,
        10 ** (-log10_score / len(tokens)) if tokens else None,
        matches,
    )


def generate_random_rows(seed: int) -> list[tuple[int, str]]:
    rng = random.Random(seed)

    def make_word() -> str:
        return rng.choice(
            ["The", "the,", "of", f"w{rng.randrange(20)}", f"r{rng.randrange(900)}"]
        )

    return [
        (doc_id, " ".join(make_word() for _ in range(rng.randrange(40))))
        for doc_id in range(80)
    ]


def test_score_matches_hand_computed_example(spark):
    counts = count_ngrams(documents(spark, [(1, "a b c"), (2, "a b d b")]))
    (row,) = score_documents(
        documents(spark, [(3, "a b c b z")]), counts, passes=1
    ).collect()
    assert 10**row.log10_score == pytest.approx(
        2 / 7 * 2 / 2 * 1 / 2 * (0.4**2 * 3 / 7) * (0.4**3 / 8)
    )
    assert row.matches == [1, 2, 1, 1]


def test_leave_one_out_scores_match_reference(spark):
    rows = generate_random_rows(1) + make_edge_case_documents()
    counts = ngrams(*(text for _, text in rows), order=3)
    expected = [
        compute_expected_row(doc_id, text, counts, ngrams(text, order=3), 3)
        for doc_id, text in rows
    ]
    assert_same_rows(
        score_documents(documents(spark, rows), block_bytes=20_000), expected
    )


def test_scores_with_counts_from_another_corpus(spark):
    training_rows = generate_random_rows(2)
    rows = generate_random_rows(3)
    counts = ngrams(*(text for _, text in training_rows), order=4)
    scores = score_documents(
        documents(spark, rows),
        count_ngrams(documents(spark, training_rows), 4),
        passes=1,
    )
    assert_same_rows(
        scores,
        [
            compute_expected_row(doc_id, text, counts, Counter(), 4)
            for doc_id, text in rows
        ],
    )


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, "alone")]])
def test_scores_without_training_data(spark, rows):
    expected = [
        compute_expected_row(doc_id, text, Counter(), Counter(), 3)
        for doc_id, text in rows
    ]
    assert_same_rows(score_documents(documents(spark, rows), passes=1), expected)


def test_duplicate_rows_are_scored_once_and_preserved(spark):
    docs = spark.range(0, 40_000, 1, 4).selectExpr(
        "bigint(NULL) doc_id", "'one two' text"
    )
    with stages_run(spark) as stages:
        (row,) = (
            score_documents(docs).groupBy("doc_id", "log10_score").count().collect()
        )
    assert tuple(row) == (None, pytest.approx(math.log10(0.5)), 40_000)
    assert max(stage.most_shuffled_rows for stage in stages) < 100
