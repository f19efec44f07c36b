"""Test word splitting on text batches against a regular expression reference."""

import re

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.samples import as_texts
from tillhouse.llm.arrays import coverage_mask
from tillhouse.llm.texts import Words

TEXTS = st.lists(st.text("ab É\n\t 中.", max_size=12), max_size=6)


def to_word_lists(words: Words) -> list[list[bytes]]:
    vocabulary = words.vocabulary.to_list()
    return [
        [vocabulary[i] for i in ids]
        for ids in np.split(words.ids, words.offsets[1:])[:-1]
    ]


@given(TEXTS)
def test_words_are_split_on_ascii_whitespace(texts):
    assert to_word_lists(as_texts(texts).words()) == [
        re.findall(rb"\S+", text.encode()) for text in texts
    ]


@given(TEXTS)
def test_spaced_words_round_trip_without_splitting_whitespace_runs(texts):
    for text, words in zip(
        texts, to_word_lists(as_texts(texts).spaced_words()), strict=True
    ):
        assert b"".join(words) == text.encode()
        assert not any(word.decode()[-1].isspace() for word in words[:-1])
        assert all(word[:1].isspace() for word in words[1:])


@given(st.lists(st.tuples(st.integers(0, 20), st.integers(1, 5))))
def test_coverage_mask_marks_positions_within_spans(spans):
    starts, lengths = np.array(spans, np.int64).reshape(-1, 2).T
    expected = [
        any(start <= position < start + length for start, length in spans)
        for position in range(25)
    ]
    assert coverage_mask(starts, starts + lengths, 25).tolist() == expected
