"""Test suffix arrays against a naive sort, and contamination detection against a brute-force n-gram search."""

import re
from collections import defaultdict
from hashlib import sha256
from itertools import product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.samples import as_multiset, make_edge_case_documents, generate_text
from tillhouse.llm import decontamination
from tillhouse.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    find_longest_matches,
)
from tillhouse.llm.queries import benchmark_contamination, read_corpus_table
from tillhouse.llm.suffix_array import SuffixArray
from tillhouse.sources.tables import create_small_df

BENCHMARK_SCHEMA = "item_id long, text string"

QUESTION = " ".join(f"q{n}" for n in range(25))

BENCHMARK = [
    *[
        (2, QUESTION),
        (10, QUESTION),
        (10, QUESTION),
        (3, "Short, ÉTÉ!"),
        (4, "la " * 40),
    ],
    *[
        (5, ""),
        (6, None),
        (7, "?!"),
        (None, "nameless item"),
        (8, generate_text(1, 5000)),
    ],
]

DOCUMENTS = [
    (1, f"{generate_text(1, 20)} {QUESTION.upper().replace(' ', '-')}"),
    (2, " ".join(QUESTION.split()[3:13]) + " and short ÉtÉ"),
    (3, " ".join(QUESTION.split()[:9]) + " short été"),
    (4, " ".join(QUESTION.split()[9:18])),
    (5, "la " * 500),
    (6, "a nameless item"),
    (None, generate_text(7, 20_000) + " short ÉTÉ"),
    *make_edge_case_documents(),
]


def tokenize_words(text: str | None) -> tuple[bytes, ...]:
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def compute_expected_contamination(documents, benchmark):
    items_by_ngram = defaultdict(set)
    for item_id, text in benchmark:
        words = tokenize_words(text)
        for start in range(max(len(words) - 9, min(len(words), 1))):
            items_by_ngram[words[start : start + 10]].add(item_id)
    ngram_sizes = set(map(len, items_by_ngram))
    for doc_id, text in documents:
        words = tokenize_words(text)
        matched_positions = set()
        matched_items = set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if item_ids := items_by_ngram.get(words[start : start + size]):
                    matched_positions.update(range(start, start + size))
                    matched_items |= item_ids
        yield doc_id, len(words), len(matched_positions), ",".join(
            sorted(map(str, matched_items - {None}))
        )


@given(st.lists(st.integers(0, 2), max_size=60))
def test_suffixes_are_sorted(symbols):
    symbols = [*symbols, 3]
    assert SuffixArray(np.array(symbols)).order.tolist() == sorted(
        range(len(symbols)), key=lambda n: symbols[n:]
    )


@given(
    st.lists(st.integers(0, 1), max_size=30),
    st.lists(st.integers(-1, 1), max_size=15),
    st.integers(1, 3),
)
def test_search_returns_all_short_and_maximal_matches(
    symbols, patterns, max_short_length
):
    symbols, patterns = [*symbols, 2], [*patterns, -1]
    suffix_array = SuffixArray(np.array(symbols))
    actual = set()
    for length, *ranges in suffix_array.search(np.array(patterns), max_short_length):
        for start, low, high in zip(*ranges, strict=True):
            actual |= {
                (start, position, length) for position in suffix_array.order[low:high]
            }
    candidates = product(
        range(len(patterns)), range(len(symbols)), range(1, len(patterns))
    )
    matches = {
        (a, b, length)
        for a, b, length in candidates
        if patterns[a : a + length] == symbols[b : b + length]
    }
    assert (
        matches
        >= actual
        >= {
            (a, b, n)
            for a, b, n in matches
            if n <= max_short_length or (a - 1, b - 1, 1) not in matches
        }
    )


@pytest.mark.parametrize("broadcast_bytes", [decontamination.BROADCAST_BYTES, 0])
def test_contamination_matches_reference(spark, corpus, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(decontamination, "BROADCAST_BYTES", broadcast_bytes)
    rows = find_contamination(
        corpus(DOCUMENTS), create_small_df(spark, BENCHMARK, BENCHMARK_SCHEMA)
    ).collect()
    assert as_multiset(
        (*row[:3], ",".join(row.item_ids)) for row in rows
    ) == as_multiset(compute_expected_contamination(DOCUMENTS, BENCHMARK))
    longest_matches = {row.doc_id: (row.longest_match, row.match_start) for row in rows}
    assert [longest_matches[n] for n in range(1, 7)] == [
        (25, 20),
        (10, 0),
        (0, None),
        (0, None),
        (40, 0),
        (2, 1),
    ]


def test_drops_contaminated_documents(spark, corpus):
    docs = corpus(DOCUMENTS[:6] + make_edge_case_documents())
    decontaminated_df = drop_contaminated(
        docs, create_small_df(spark, BENCHMARK, BENCHMARK_SCHEMA)
    )
    assert as_multiset(decontaminated_df) == as_multiset(
        row for row in docs.collect() if row.doc_id not in (1, 2, 5, 6, 9006)
    )


def test_longest_matches_across_shards(spark, corpus):
    matches_df = find_longest_matches(
        corpus(DOCUMENTS[1:4]), create_small_df(spark, BENCHMARK, BENCHMARK_SCHEMA)
    )
    assert as_multiset(matches_df) == as_multiset(
        [("2", 10, 3, 2, 0), ("10", 10, 3, 2, 0), ("3", 2, 0, 2, 11)]
    )


def test_empty_tables(spark, corpus):
    assert (
        find_contamination(
            corpus([]), create_small_df(spark, BENCHMARK, BENCHMARK_SCHEMA)
        ).count()
        == 0
    )
    assert drop_contaminated(
        corpus(DOCUMENTS), create_small_df(spark, [], BENCHMARK_SCHEMA)
    ).count() == len(DOCUMENTS)


def test_sample_tables_match_reference(spark, smallest, sample_documents):
    expected = compute_expected_contamination(
        sample_documents, read_corpus_table(spark, smallest, "benchmark").collect()
    )
    expected_rows = [
        (doc_id, n_words, n_hit, sha256(item_ids.encode()).hexdigest(), n_hit > 0)
        for doc_id, n_words, n_hit, item_ids in expected
    ]
    actual_df = benchmark_contamination(spark, smallest)
    assert as_multiset(
        actual_df.select("doc_id", "n_words", "n_hit", "items_sha256", "contaminated")
    ) == as_multiset(expected_rows)
    assert any(contaminated for *_, contaminated in expected_rows)
