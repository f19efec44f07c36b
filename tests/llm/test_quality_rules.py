"""Test document statistics against brute-force counts, and the boosted trees trained on those statistics."""

import re
from collections import Counter

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.samples import (
    as_texts,
    as_multiset,
    make_labelled_documents,
    make_edge_case_documents,
)
from tillhouse.llm.boosting import BoostingTrainer
from tillhouse.llm.quality_rules import (
    QualityRules,
    drop_low_quality,
    fit_quality_trees,
    evaluate_quality,
)
from tillhouse.llm.queries import quality_verdicts
from tillhouse.sources.tables import create_small_df

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)

LABEL_SCHEMA = "doc_id long, quality int"

REPETITIVE_TEXTS = st.lists(
    st.sampled_from(["a ", "é ", "#\n", "\n", " ", "a\r\n"]), max_size=30
).map("".join)


def by_hand(text: str | None) -> tuple:
    word_pattern = re.compile(r"[^\x20\x09-\x0D]+")
    words = word_pattern.findall(text or "")
    lines = list(filter(word_pattern.search, (text or "").split("\n")))
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + n
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for n in range(5)
        }
    )
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    base_failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


@given(st.lists(REPETITIVE_TEXTS, min_size=1))
def test_repetitive_text_statistics_match_reference(texts):
    results = QualityRules(
        BoostingTrainer().fit(np.zeros((0, 1)), np.zeros(0), [0])
    ).judge(as_texts(texts))
    assert list(zip(*(results[name] for name in COUNT_COLUMNS), strict=True)) == list(
        map(by_hand, texts)
    )


def test_trees_learn_feature_interaction():
    features = np.random.default_rng(0).random((3000, 3))
    labels = (features[:, 0] > 0.3) ^ (features[:, 1] > 0.6)
    trees = BoostingTrainer().fit(features[:2000], labels[:2000].astype(int), [0, 0, 0])
    assert ((trees.probabilities(features[2000:]) > 0.5) == labels[2000:]).mean() > 0.97


def test_monotonic_constraints_hold_on_non_monotonic_data():
    rng = np.random.default_rng(1)
    features = rng.random((3000, 3))
    labels = (
        np.sin(9 * features[:, 0]) + np.cos(7 * features[:, 1]) + features[:, 2] > 0.5
    ).astype(int)

    def compute_probability_deltas(
        constraints: list[int], feature_index: int
    ) -> np.ndarray:
        grid = np.repeat(rng.random((40, 1, 3)), 50, axis=1)
        grid[:, :, feature_index] = np.linspace(0, 1, 50)
        return np.diff(
            BoostingTrainer()
            .fit(features, labels, constraints)
            .probabilities(grid.reshape(-1, 3))
            .reshape(40, 50)
        )

    assert compute_probability_deltas([0, 0, 0], 0).min() < -0.1
    assert compute_probability_deltas([1, -1, 0], 0).min() >= -1e-12
    assert compute_probability_deltas([1, -1, 0], 1).max() <= 1e-12


def test_drops_unlabelled_low_quality_documents_and_handles_edge_cases(spark, corpus):
    documents, labels = make_labelled_documents(200)
    edge_case_labels = [(None, 0), (1, None), (2, 1), (2, 1), (7777, 0), (9001, 0)]
    docs = corpus(documents + make_edge_case_documents())
    rules = QualityRules(
        fit_quality_trees(
            docs, create_small_df(spark, labels[:120] + edge_case_labels, LABEL_SCHEMA)
        )
    )
    results_df = evaluate_quality(docs, rules)
    assert as_multiset(results_df.select("doc_id", *COUNT_COLUMNS)) == as_multiset(
        (n, *by_hand(text)) for n, text in documents + make_edge_case_documents()
    )
    assert as_multiset(
        results_df.where("doc_id BETWEEN 120 AND 199").select("doc_id", "kept")
    ) == as_multiset(labels[120:])

    retained_ids = {row.doc_id for row in results_df.where("kept").collect()}
    assert as_multiset(drop_low_quality(docs, rules)) == as_multiset(
        row for row in docs.collect() if row.doc_id in retained_ids
    )


def test_falls_back_to_heuristic_rules_without_labels(spark, corpus):
    rules = QualityRules(
        fit_quality_trees(corpus([]), create_small_df(spark, [], LABEL_SCHEMA))
    )
    assert all(
        row.kept != row.base_failed
        for row in evaluate_quality(corpus(make_edge_case_documents()), rules).collect()
    )
    assert (
        evaluate_quality(corpus([]), rules).count()
        == drop_low_quality(corpus([]), rules).count()
        == 0
    )


def test_sample_tables_match_reference(spark, smallest, sample_documents):
    results_df = quality_verdicts(spark, smallest)
    assert as_multiset(results_df.select("doc_id", *COUNT_COLUMNS)) == as_multiset(
        (n, *by_hand(text)) for n, text in sample_documents
    )
    assert results_df.where("kept AND base_failed").count() == 0
