"""Test the repetition rules against brute-force n-gram counting."""

import random
from collections import Counter
from itertools import groupby

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from smeltery.llm.repetition import apply_repetition_rules, build_suffix_array
from tests.helpers import assert_same_rows
from tests.llm.corpus import documents, make_edge_case_documents, words_of


def find_repeated_ngram_positions(words: list[str], n: int) -> set[int]:
    ngrams = [tuple(words[i : i + n]) for i in range(len(words) - n + 1)]
    counts = Counter(ngrams)
    return {
        i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(n)
    }


def compute_expected_row(doc_id: int | None, text: str | None) -> tuple:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    longest_repeat = 0
    while find_repeated_ngram_positions(words, longest_repeat + 1):
        longest_repeat += 1
    phrase_positions = find_repeated_ngram_positions(words, 3)
    passage_positions = find_repeated_ngram_positions(words, 10)
    repeated_spans = [
        list(run)
        for is_repeated, run in groupby(
            range(len(words)), passage_positions.__contains__
        )
        if is_repeated
    ]
    failed = len(words) < 50 or 2 * len(phrase_positions) > len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text or ""),
        len(lines) - len(set(lines)),
        len(phrase_positions),
        len(passage_positions),
        longest_repeat,
        [(run[0], run[-1] + 1) for run in repeated_spans],
        failed,
        not failed
        and longest_repeat <= 200
        and 100 * len(passage_positions) <= 30 * len(words),
    )


@given(st.lists(st.integers(1, 3), max_size=80))
@settings(deadline=None, database=None)
def test_suffix_array_sorts_suffixes(symbols):
    with_sentinel = [*symbols, 0]
    assert build_suffix_array(np.array(with_sentinel)).tolist() == sorted(
        range(len(with_sentinel)), key=lambda i: with_sentinel[i:]
    )


def test_metrics_match_brute_force(spark):
    rng = random.Random(1)
    parts = ["a ", "b ", "A ", "é#\n", "<|>\t", "a b a b a b ", " \n"]
    rows = [(n, "".join(rng.choices(parts, k=rng.randrange(90)))) for n in range(150)]
    rows += make_edge_case_documents()
    assert_same_rows(
        apply_repetition_rules(documents(spark, rows)),
        [compute_expected_row(*row) for row in rows],
    )


def test_thresholds_are_inclusive(spark):
    def make_text_with_repeat(repeat_len: int, total_len: int) -> str:
        passage = [f"r{n}" for n in range(repeat_len)]
        return " ".join(
            [*passage, *(f"w{n}" for n in range(total_len - 2 * repeat_len)), *passage]
        )

    cases = [(0, 50), (0, 49), (15, 100), (16, 100), (200, 2000), (201, 2000)]
    rows = [
        (doc_id, make_text_with_repeat(*lengths))
        for doc_id, lengths in enumerate(cases)
    ]
    rows.append((6, "ha " * 300_000))
    report = apply_repetition_rules(documents(spark, rows)).orderBy("doc_id").collect()
    assert [row.kept for row in report] == [
        True,
        False,
        True,
        False,
        True,
        False,
        False,
    ]
    assert [row.base_failed for row in report] == [
        False,
        True,
        False,
        False,
        False,
        False,
        True,
    ]
    assert report[6].longest_repeat == 299_999


def test_empty_input(spark):
    assert apply_repetition_rules(documents(spark, [])).collect() == []
