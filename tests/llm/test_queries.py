"""Test the digests that the built-in corpus queries compute from their operators' results."""

import zlib
from hashlib import sha256

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from smeltery.llm import queries
from smeltery.llm.inputs import (
    SENTENCEPIECE_MODEL_FILE,
    WORD_TOKENIZER_FILE,
    read_corpus_table,
    get_tokenizer_path,
)
from tests.helpers import assert_same_rows, get_sample_dir
from tests.llm.test_credentials import find_high_confidence_spans


@pytest.fixture(scope="module")
def folder():
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="module")
def texts(spark, folder):
    return dict(
        sorted(read_corpus_table(spark, folder).select("doc_id", "text").collect())
    )


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def test_rendezvous_shards(spark, folder, texts):
    rows = queries.rendezvous_shards(spark, folder).collect()
    expected = [
        (n, len(text.encode()) + 1, zlib.crc32(text.encode()), "key")
        for n, text in texts.items()
    ]
    assert_same_rows([row[:4] for row in rows], expected)
    assert {row.shard for row in rows} == set(range(16))
    assert {row.grown_shard for row in rows if row.grown_shard != row.shard} == {16}


def test_sentencepiece_round_trip(spark, folder, texts):
    reference = SentencePieceProcessor(
        model_file=get_tokenizer_path(SENTENCEPIECE_MODEL_FILE)
    )
    encoded = {n: reference.encode(text, add_eos=True) for n, text in texts.items()}
    expected = [
        (n, len(ids), digest(" ".join(map(str, ids))), digest(reference.decode(ids)))
        for n, ids in encoded.items()
    ]
    assert_same_rows(queries.sentencepiece_round_trip(spark, folder), expected)


def test_secret_scan(spark, folder, texts):
    rows = queries.secret_scan(spark, folder).collect()
    assert sorted(row.doc_id for row in rows) == list(texts) and any(
        row.spans for row in rows
    )
    for row in rows:
        spans = find_high_confidence_spans(texts[row.doc_id])
        formatted_spans = [":".join(map(str, span)) for span in spans]
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        assert row[1:5] == (*counts, digest(",".join(formatted_spans)))
        assert set(formatted_spans) <= set(row.spans.split(","))


def test_token_archive_round_trip(spark, folder, texts):
    reference = Tokenizer.from_file(get_tokenizer_path(WORD_TOKENIZER_FILE))
    expected, offset = [], 0
    for n, text in texts.items():
        ids = np.array(
            [*reference.encode(text, add_special_tokens=False).ids, 2], "<u4"
        )
        expected.append((n, offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert_same_rows(queries.token_archive_round_trip(spark, folder), expected)
