"""Test that token archives round-trip the exact token IDs produced by the tokenizers library."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from py4j.protocol import Py4JJavaError
from tokenizers import Tokenizer

from smeltery.llm.arrays import list_rows
from smeltery.llm.inputs import WORD_TOKENIZER_FILE, get_tokenizer_path
from smeltery.llm.token_archive import (
    CompressionConfig,
    TokenArchive,
    write_token_archive,
)
from smeltery.llm.word_tokenizer import WordTokenizer
from tests.helpers import assert_same_rows
from tests.llm.corpus import documents, make_edge_case_documents, generate_text

_TEXT_FRAGMENTS = [
    "<|endoftext|>",
    "It's",
    "'LL",
    " ",
    "\n",
    "\x01",
    "́",
    "J",
    "Σ",
    ".",
    ",",
    "7",
    " ",
]


@pytest.fixture(scope="module", params=[WORD_TOKENIZER_FILE, "byte_bpe_50k.json"])
def tokenizers(request):
    tokenizer_json = Path(get_tokenizer_path(request.param)).read_text(encoding="utf-8")
    word_tokenizer = WordTokenizer(tokenizer_json)
    assert word_tokenizer.goes_by_word == (request.param == WORD_TOKENIZER_FILE)
    return word_tokenizer, Tokenizer.from_str(tokenizer_json)


def write(spark, rows, folder: Path, **options) -> TokenArchive:
    docs = documents(spark, rows)
    tokenizer_path = get_tokenizer_path(WORD_TOKENIZER_FILE)
    return write_token_archive(
        docs, str(folder), tokenizer_path, 2, CompressionConfig(**options)
    )


@given(
    st.lists(
        st.text(max_size=20) | st.lists(st.sampled_from(_TEXT_FRAGMENTS)).map("".join),
        min_size=1,
    )
)
@settings(deadline=None, database=None, max_examples=300)
def test_word_tokenizer_matches_reference(tokenizers, texts):
    word_tokenizer, reference = tokenizers
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    assert list_rows(*word_tokenizer.encode(pa.array(texts))).to_pylist() == expected


def test_round_trip_is_ordered_by_doc_id(spark, tmp_path):
    rows = [
        (n, generate_text(n, n)) for n in range(100, 0, -1)
    ] + make_edge_case_documents()
    reference = Tokenizer.from_file(get_tokenizer_path(WORD_TOKENIZER_FILE))
    write(spark, rows, tmp_path)
    archive = TokenArchive(spark, str(tmp_path))
    stored = archive.read().orderBy("start").collect()
    expected = [
        (n, [*reference.encode(text or "", add_special_tokens=False).ids, 2])
        for n, text in rows
    ]
    assert_same_rows([(row.doc_id, row.ids) for row in stored], expected)
    assert [row.doc_id for row in stored] == [
        *sorted(n for n, _ in rows if n),
        None,
        None,
    ]
    end_offsets = [row.start + len(row.ids) for row in stored]
    assert [row.start for row in stored] == [0, *end_offsets[:-1]]

    filtered = (
        archive.read("doc_id IN (3, 4, 50)", as_bytes=True)
        .select("doc_id", "ids")
        .collect()
    )
    assert {n: np.frombuffer(ids, "<u4").tolist() for n, ids in filtered} == {
        n: dict(expected)[n] for n in (3, 4, 50)
    }


def test_short_document_compresses_to_one_small_frame(spark, tmp_path):
    rows = [(n, f"{generate_text(n % 20, 30)} {n}") for n in range(600)]
    archive = write(spark, rows, tmp_path, dictionary_bytes=8192, sample_documents=300)
    entry = archive.index.filter("doc_id = 77").first()
    frame = (tmp_path / "frames" / entry.file).read_bytes()[entry.offset :][
        : entry.length
    ]
    dictionary = zstandard.ZstdCompressionDict(archive.dictionary)
    token_bytes = zstandard.ZstdDecompressor(dictionary).decompress(frame)
    assert len(token_bytes) == 2 * entry.n_tokens
    assert zstandard.get_frame_parameters(frame).dict_id == dictionary.dict_id() != 0
    assert len(frame) < len(zstandard.compress(token_bytes)) / 3


@pytest.mark.parametrize("texts", [["the " * 3000], [""], ["the " * 200] * 500])
def test_handles_degenerate_dictionary_training_samples(spark, tmp_path, texts):
    stored = write(spark, enumerate(texts), tmp_path).read().collect()
    assert [len(row.ids) for row in stored] == [len(text.split()) + 1 for text in texts]


def test_empty_archive_rejects_overwrite_and_mismatched_dictionary(spark, tmp_path):
    assert write(spark, [], tmp_path).read().collect() == []
    with pytest.raises(Py4JJavaError, match="FileAlreadyExists"):
        write(spark, [(1, "text")], tmp_path)
    (tmp_path / "dictionary.zstd").write_bytes(b"another")
    with pytest.raises(ValueError, match="does not match"):
        TokenArchive(spark, str(tmp_path))
