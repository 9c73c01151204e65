"""Test contamination detection against injected copies, paraphrases and a brute-force search."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from smeltery.llm import latent
from smeltery.llm.decontamination import (
    BenchmarkItem,
    LeakRules,
    RetrievalConfig,
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from smeltery.llm.inputs import read_corpus_table
from smeltery.llm.latent import NUM_FEATURES, Passages, randomised_svd
from smeltery.runtime.literals import create_literal_df
from tests.helpers import assert_same_rows, get_sample_dir
from tests.llm.corpus import documents, make_edge_case_documents, generate_text


def benchmark(spark, rows):
    return create_literal_df(spark, rows, "item_id bigint, text string")


def replace_every_nth_word(text: str, n: int) -> str:
    return " ".join(
        f"other{i}" if i % n == 1 else word for i, word in enumerate(text.split())
    )


@given(st.text("abc", max_size=12), st.text("abcd", max_size=20))
@settings(deadline=None, database=None)
def test_common_subsequence_matches_full_dp_table(item, text):
    row = [0] * (len(item) + 1)
    for char in text:
        prev_row, row = row, [0]
        for i, item_char in enumerate(item):
            row.append(
                prev_row[i] + 1 if item_char == char else max(row[-1], prev_row[i + 1])
            )
    masks = [
        sum(1 << i for i, item_char in enumerate(item) if item_char == char)
        for char in text
    ]
    assert (
        BenchmarkItem(list(item), [], LeakRules()).common_subsequence(masks) == row[-1]
    )


def test_randomised_svd_matches_exact_svd(spark):
    rng = random.Random(1)
    texts = [
        " ".join(f"t{n % 4}w{rng.randrange(15)}" for _ in range(30)) for n in range(90)
    ]
    passages = Passages.of(pa.array(texts))
    features, columns = np.unique(
        passages.strides[passages.halves].reshape(90, -1), return_inverse=True
    )
    idf = np.linspace(1, 2, len(features), dtype=np.float32) * (features > 0)
    matrix = np.array(
        [np.bincount(row, minlength=len(features)) * idf for row in columns]
    )
    _, exact_values, vt = np.linalg.svd(
        matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    )

    feature_index = np.zeros(NUM_FEATURES, np.int32)
    feature_index[features] = np.arange(len(features))
    weighted_df = documents(spark, enumerate(texts)).select(
        "text", F.lit(1.0).alias("weight")
    )
    values, vectors = randomised_svd(
        weighted_df, feature_index, idf, rank=4, power_steps=2, seed=0
    )
    assert values == pytest.approx(exact_values[:4], rel=1e-3)
    assert np.linalg.norm(vt[:4] @ vectors, axis=0) == pytest.approx(1, rel=1e-3)


def test_every_document_contributes_to_latent_space(spark, monkeypatch):
    """Each of 20 words is the only word in one of 5,000 documents and gets an SVD component."""
    svd_results = []

    def svd_spy(*args):
        svd_results.append(randomised_svd(*args))
        return svd_results[-1]

    monkeypatch.setattr(latent, "randomised_svd", svd_spy)
    words = [f"word{n}" for n in range(20)]
    docs = documents(spark, enumerate(words + ["filler"] * 4980))
    assert find_leaks(docs, benchmark(spark, [(1, " ".join(words))])).count() == 0
    ((values, _),) = svd_results
    assert values**2 == pytest.approx([1 + 1 / 5000] + [1 / 5000] * 19, rel=1e-2)


def test_detects_copies_paraphrases_and_answers(spark):
    item = generate_text(1, 40)
    long_item = generate_text(2, 300)
    question = generate_text(3, 30)
    items = [
        (1, item, None),
        (2, long_item, None),
        (3, question, "Forty two"),
        (4, "of the", None),
    ]
    injected = {
        1: item.upper().replace(" ", ",\n"),
        2: replace_every_nth_word(item, 4),
        3: " ".join(long_item.split()[100:140]),
        4: replace_every_nth_word(question, 3) + " so: forty-two",
        5: replace_every_nth_word(question, 3) + " so: seven",
        6: " ".join(reversed(item.split())),
    }
    rows = [
        (
            n,
            f"{generate_text(100 + n, 90)} {injected.get(n, '')} {generate_text(900 + n, 50)}",
        )
        for n in range(60)
    ]
    items_df = create_literal_df(
        spark, items, "item_id bigint, text string, answer string"
    )
    leaks_df = find_leaks(
        documents(spark, rows), items_df, RetrievalConfig(block_bytes=1000)
    )
    leaks = {row.doc.doc_id: row for row in leaks_df.collect()}
    assert {n: row.item_id for n, row in leaks.items()} == {1: 1, 2: 1, 3: 2, 4: 3}
    assert (leaks[1].common_share, leaks[1].start_word, leaks[1].end_word) == (
        1.0,
        90,
        130,
    )
    # A frequent word in the surrounding text may match one that was replaced.
    assert 0.75 <= leaks[2].common_share < 0.8 and leaks[4].answer_found


def test_retrieval_matches_brute_force(spark):
    folder = get_sample_dir("sf0.01")
    items_df = read_corpus_table(spark, folder, "benchmark")
    items = dict(items_df.select("item_id", "text").collect())
    rows = read_corpus_table(spark, folder).select("doc_id", "text").collect()
    rows += [
        (-1 - n, f"{rows[n].text} {replace_every_nth_word(text, 5)} {rows[n + 1].text}")
        for n, text in items.items()
    ]

    prepared = {
        n: BenchmarkItem(re.findall(r"\w+", text.lower()), [], LeakRules())
        for n, text in items.items()
    }
    texts = {n: re.findall(r"\w+", text.lower()) for n, text in rows}
    expected = {
        (n, i)
        for n, words in texts.items()
        for i, item in prepared.items()
        if item.evidence(words)
    }
    flags = flag_contaminated(documents(spark, rows), items_df).collect()
    assert {
        (row.doc_id, item_id) for row in flags for item_id in row.item_ids
    } == expected
    assert len(expected) > len(items) and len(flags) == len(rows)
    assert all(row.contaminated == bool(row.item_ids) for row in flags)


def test_detects_borderline_leaks_when_benchmark_size_far_exceeds_svd_rank(spark):
    items = {n: generate_text(n, 40) for n in range(4000)}

    # Synthetic leaks at a rule's threshold: 13 consecutive words, or half the words plus the answer.
    def make_leak(n: int) -> str:
        words = items[n].split()
        half_replaced = [
            word if i % 2 else f"other{i}" for i, word in enumerate(words[:32])
        ]
        return " ".join(words[n % 27 :][:13] if n % 2 else half_replaced + words[-4:])

    rows = [
        (
            n,
            f"{generate_text(5000 + n, n)} {make_leak(n)} {generate_text(6000 + n, n % 70)}",
        )
        for n in range(200)
    ]
    leaks = find_leaks(
        documents(spark, rows), benchmark(spark, items.items())
    ).collect()
    assert {(row.doc.doc_id, row.item_id) for row in leaks} == {(n, n) for n, _ in rows}


def test_word_index_matches_full_passage_scan(spark):
    rng = random.Random(2)

    def random_text(num_words: int) -> str:
        return " ".join(rng.choices("abcdefghijkl", range(1, 13), k=num_words))

    items = [
        (n, random_text(rng.randint(6, 30)), random_text(n % 3)) for n in range(30)
    ]
    items_df = create_literal_df(
        spark, items, "item_id bigint, text string, answer string"
    )
    docs = documents(spark, [(n, random_text(5 * n)) for n in range(60)])
    indexed_df, full_scan_df = (
        find_leaks(docs, items_df, RetrievalConfig(min_cosine=cosine)).select(
            "doc.doc_id", "item_id"
        )
        for cosine in (2, -2)
    )
    assert 100 < full_scan_df.count() < 1500
    assert_same_rows(indexed_df, full_scan_df)


def test_drop_contaminated_handles_edge_cases(spark):
    leak = generate_text(1, 25)
    contaminated = [
        (None, leak),
        (1, f"{generate_text(2, 50_000)} {leak}"),
        (9005, leak),
        (9005, leak),
    ]
    docs = documents(spark, make_edge_case_documents() + contaminated)
    clean_df = drop_contaminated(
        docs, benchmark(spark, [(None, leak), (None, leak), (2, None), (3, "")])
    )
    assert clean_df.dtypes == docs.dtypes
    assert_same_rows(clean_df, documents(spark, make_edge_case_documents()))


def test_empty_corpus_or_benchmark(spark):
    rows = [(1, generate_text(1, 30))]
    assert (
        flag_contaminated(documents(spark, []), benchmark(spark, rows)).collect() == []
    )
    assert flag_contaminated(
        documents(spark, rows), benchmark(spark, [])
    ).collect() == [(1, False, [], 0)]
