"""Test shared-prefix Viterbi segmentation against brute force and an independent unigram tokenizer."""

import re
from collections.abc import Iterator

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers.models import Unigram

from tests.llm.samples import as_texts, as_multiset, make_edge_case_documents
from tillhouse.llm.queries import COUNTING_VOCABULARY, document_token_counts
from tillhouse.llm.token_counts import (
    UnigramVocabulary,
    count_tokens,
    build_trie_levels,
)
from tillhouse.llm.token_ids import resolve_vocabulary_path

WORDS = st.text("abé", min_size=1, max_size=5).map(str.encode)


def enumerate_segmentations(
    word: bytes, scores: dict[bytes, int]
) -> Iterator[tuple[int, int]]:
    """Yield the cost and token count of every possible segmentation of a word."""
    if not word:
        yield 0, 0
    for end in range(1, len(word) + 1):
        if word[:end] in scores:
            yield from (
                (cost - scores[word[:end]], n_tokens + 1)
                for cost, n_tokens in enumerate_segmentations(word[end:], scores)
            )


def test_trie_merges_shared_prefixes():
    levels = list(build_trie_levels(as_texts(["tea", "ten", "te", "in"]), np.arange(4)))
    assert [bytes(level.last_bytes.tolist()) for level in levels] == [
        b"it",
        b"ne",
        b"an",
    ]
    assert [level.ending.tolist() for level in levels] == [[], [2, 3], [0, 1]]


@settings(deadline=None)
@given(
    st.dictionaries(WORDS, st.integers(-4, -1), min_size=1, max_size=25),
    st.lists(WORDS, max_size=12, unique=True),
)
def test_segmentation_minimizes_cost_then_token_count(scores, words):
    token_counts, log_probabilities = UnigramVocabulary(scores).divide(as_texts(words))
    scores_with_fallback = {
        bytes([byte]): min(scores.values()) - 10 for byte in range(256)
    } | scores
    assert list(zip(-log_probabilities, token_counts, strict=True)) == [
        min(enumerate_segmentations(word, scores_with_fallback)) for word in words
    ]


def test_long_pre_token_counts_match_hugging_face_unigram():
    rng = np.random.default_rng(0)
    pieces = {"".join(rng.choice(list("abc"), rng.integers(1, 6))) for _ in range(200)}
    scores = {piece: -rng.integers(1 << 12, 1 << 16) / 4096 for piece in sorted(pieces)}
    words = [
        "".join(rng.choice(list("abc"), length)) for length in (20, 127, 128, 129, 5000)
    ]
    token_counts, _ = UnigramVocabulary(
        {piece.encode(): score for piece, score in scores.items()}
    ).divide(as_texts(words))
    reference_tokenizer = Unigram(list(scores.items()))
    assert token_counts.tolist() == [
        len(reference_tokenizer.tokenize(word)) for word in words
    ]


def test_count_tokens_handles_edge_case_rows_and_empty_corpus(corpus):
    vocabulary = UnigramVocabulary({b" ka": -1.0, b"xx": -1.0})
    encoded = [
        (doc_id, (text or "").encode()) for doc_id, text in make_edge_case_documents()
    ]
    expected = [
        (doc_id, len(text), len(re.findall(rb"(?s) ka|xx|.", text and b" " + text)))
        for doc_id, text in encoded
    ]
    counts_df = count_tokens(corpus(make_edge_case_documents()), vocabulary)
    assert as_multiset(
        counts_df.select("doc_id", "n_bytes", "n_tokens")
    ) == as_multiset(expected)
    assert count_tokens(corpus([]), vocabulary).count() == 0


def test_sample_token_counts_approximate_sentencepiece_bpe(
    spark, smallest, sample_documents
):
    reference_tokenizer = SentencePieceProcessor(
        model_file=str(resolve_vocabulary_path(COUNTING_VOCABULARY))
    )
    counts = dict(
        document_token_counts(spark, smallest).select("doc_id", "n_tokens").collect()
    )
    assert counts.keys() == dict(sample_documents).keys()
    assert sum(counts.values()) == pytest.approx(
        sum(len(reference_tokenizer.encode(text)) for _, text in sample_documents),
        rel=0.05,
    )
