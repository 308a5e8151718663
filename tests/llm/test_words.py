"""Tests that the tokenization and array helpers match pure Python equivalents."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from footfall.llm.arrays import lookup_hashes, build_hash_index, mix64, slice_by_weight
from footfall.llm.words import Words


@settings(deadline=None, database=None)
@given(st.lists(st.text("ab \n\té\x00", max_size=60), max_size=6))
def test_hashes_are_equal_iff_words_are_equal(texts):
    encoded = [text.encode() for text in texts]
    words = Words(encoded)
    expected = [word for text in encoded for word in text.split()]
    assert [
        words.data[start:end] for start, end in zip(words.starts, words.ends)
    ] == expected
    assert words.counts.tolist() == [len(text.split()) for text in encoded]
    pairs = set(zip(expected, words.hashes.tolist()))
    assert len(pairs) == len(set(expected)) == len(set(words.hashes.tolist()))


def test_long_word_hash_depends_on_block_order():
    assert len(set(Words([b"aaaaaaaabbbbbbbb bbbbbbbbaaaaaaaa"]).hashes.tolist())) == 2


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 50)), st.lists(st.integers(0, 50)))
def test_lookup_hashes_returns_first_matching_index(stored, queries):
    stored, queries = np.sort(mix64(np.array(stored, np.uint64))), mix64(
        np.array(queries, np.uint64)
    )
    expected = [
        stored.tolist().index(value) if value in stored else -1 for value in queries
    ]
    assert lookup_hashes(stored, build_hash_index(stored), queries).tolist() == expected


def test_slice_by_weight_covers_all_items_including_oversized():
    assert list(slice_by_weight(np.array([2, 3, 9, 1, 1]), 5)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
    ]
