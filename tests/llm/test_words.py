"""Test vectorised word splitting and hashing against a word-by-word reference."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from smeltery.llm.words import split_terms, split_words
from tests.llm.corpus import words_of


@given(st.lists(st.text("aab\x00é \n", max_size=40), max_size=6))
@settings(deadline=None, database=None)
def test_hashes_are_equal_iff_words_are_equal(texts):
    words = split_words(pa.array(["sliced off", *texts], pa.string())[1:])
    expected = [word.encode() for text in texts for word in words_of(text)]
    assert words.values().to_pylist() == expected
    assert words.counts.tolist() == [len(words_of(text)) for text in texts]
    hashes = words.hashes().tolist()
    assert len(set(zip(hashes, expected))) == len(set(hashes)) == len(set(expected))


def test_split_terms_lowercases_and_strips_punctuation():
    terms = split_terms(pa.array(["“Été,” he said—OK? (yes)"]))
    assert [
        term.decode() for term in terms.values().to_pylist()
    ] == "été he said ok yes".split()
