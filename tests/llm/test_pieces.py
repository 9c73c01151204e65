"""Test encoding and decoding against the sentencepiece library."""

import random
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from smeltery.llm.inputs import SENTENCEPIECE_MODEL_FILE, get_tokenizer_path
from smeltery.llm.piece_model import read_model
from smeltery.llm.pieces import PieceCodec, decode, encode, round_trip
from smeltery.llm.word_cache import WordCache
from smeltery.runtime.literals import create_literal_df
from tests.helpers import assert_same_rows
from tests.llm.corpus import documents, make_edge_case_documents


@pytest.fixture(scope="module")
def model_file():
    return get_tokenizer_path(SENTENCEPIECE_MODEL_FILE)


@pytest.fixture(scope="module")
def library(model_file):
    return SentencePieceProcessor(model_file=model_file)


@pytest.fixture(scope="module")
def codec(model_file):
    return PieceCodec(read_model(Path(model_file).read_bytes()))


@given(
    st.lists(
        st.text(max_size=30) | st.text("  ▁the=-.\r\n\x01é", max_size=60),
        min_size=1,
        max_size=5,
    )
)
@settings(deadline=None, database=None, max_examples=300)
def test_encodes_arbitrary_text(codec, library, texts):
    assert codec.encode(pa.array(texts), add_end=False).to_pylist() == library.encode(
        texts
    )


def test_encodes_concatenated_pieces_and_tied_merges(codec, library):
    rng = random.Random(1)
    pieces = [library.id_to_piece(token_id) for token_id in range(library.vocab_size())]
    texts = pieces + [
        "".join(rng.choices(pieces, k=6)).replace("▁", "") for _ in range(5000)
    ]
    texts += [char * n + "x" for char in " a=-*.\r" for n in range(70)]
    assert codec.encode(pa.array(texts), add_end=False).to_pylist() == library.encode(
        texts
    )


_SPECIAL_IDS = st.sampled_from([0, 1, 2, 35, 172, 198, 258, 259, 28705])


@given(
    st.lists(_SPECIAL_IDS | st.integers(0, 300) | st.integers(0, 31_999), max_size=10)
)
@settings(deadline=None, database=None, max_examples=500)
def test_decodes_arbitrary_ids(codec, library, ids):
    assert codec.decode(pa.array([ids], pa.list_(pa.int32()))) == [library.decode(ids)]


def test_round_trip_handles_edge_cases(spark, library, model_file):
    docs = documents(spark, make_edge_case_documents())
    encoded = [
        (n, library.encode(text or "", add_eos=True))
        for n, text in make_edge_case_documents()
    ]
    expected = [(n, tokens, library.decode(tokens)) for n, tokens in encoded]
    assert_same_rows(round_trip(docs, model_file), expected)
    assert_same_rows(
        decode(encode(docs, model_file), model_file), [(n, t) for n, _, t in expected]
    )


def test_null_ids_and_empty_input(spark, model_file):
    null_ids_df = create_literal_df(spark, [(1, None)], "doc_id bigint, ids array<int>")
    assert decode(null_ids_df, model_file).collect() == [(1, "")]
    assert round_trip(documents(spark, []), model_file).collect() == []


def test_rejects_non_bpe_models():
    with pytest.raises(ValueError, match="not of the merge type"):
        read_model(b"")


def test_full_cache_returns_correct_ids():
    cache = WordCache(
        lambda words: [int(word).to_bytes(4, "little") for word in words], capacity=4
    )
    for numbers in ([*range(10)], [9, 0, 9, 11, 3]):
        assert (
            cache.ids(pa.array([str(n).encode() for n in numbers]))[0].tolist()
            == numbers
        )
