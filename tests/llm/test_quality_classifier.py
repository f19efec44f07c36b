"""Test the FTRL learner against its published update rule, and the quality classifier on held-out data."""

import math

import numpy as np
import pytest

from tests.llm.samples import (
    as_texts,
    as_multiset,
    make_labelled_documents,
    make_edge_case_documents,
)
from tillhouse.llm.ftrl import FtrlLearner
from tillhouse.llm.quality_classifier import (
    fit_quality_classifier,
    score_quality,
    word_ngrams,
)
from tillhouse.llm.queries import read_corpus_table, quality_scores
from tillhouse.sources.tables import create_small_df

LABEL_SCHEMA = "doc_id long, quality int"


def test_ftrl_updates_match_scalar_reference():
    learner = FtrlLearner(l1=0.3)
    rng = np.random.default_rng(0)
    state = np.zeros((8, 2, 1))
    z = [0.0] * 8
    n = [0.0] * 8

    def compute_weight(i: int) -> float:
        if abs(z[i]) <= learner.l1:
            return 0.0
        return -(z[i] - math.copysign(learner.l1, z[i])) / (
            (learner.smoothing + math.sqrt(n[i])) / learner.learning_rate + learner.l2
        )

    for _ in range(50):
        features, values, label = rng.permutation(8)[:3], rng.random(3), rng.integers(2)
        learner.update(state, features, values, np.array([label]))
        error = (
            1
            / (
                1
                + math.exp(
                    -sum(
                        compute_weight(i) * x
                        for i, x in zip(features, values, strict=True)
                    )
                )
            )
            - label
        )
        for i, gradient in zip(features, error * values, strict=True):
            z[i] += (
                gradient
                - compute_weight(i)
                * (math.sqrt(n[i] + gradient**2) - math.sqrt(n[i]))
                / learner.learning_rate
            )
            n[i] += gradient**2
    assert learner.weights(state)[:, 0] == pytest.approx(
        [compute_weight(i) for i in range(8)]
    )


def test_features_are_independent_of_batching():
    weights = np.random.default_rng(0).normal(size=(1 << 10, 1))
    texts = [text or "" for _, text in make_edge_case_documents()]
    unbatched_scores = [
        word_ngrams(as_texts([text]), 10).dot(weights)[0] for text in texts
    ]
    assert word_ngrams(as_texts(texts), 10).dot(weights) == pytest.approx(
        np.array(unbatched_scores)
    )


def test_scores_unlabelled_and_edge_case_rows(spark, corpus):
    documents, labels = make_labelled_documents(200)
    docs = corpus(documents + make_edge_case_documents())
    train_labels_df = create_small_df(
        spark, [*labels[:120], (None, 0), (1, None), (7777, 1), (9001, 0)], LABEL_SCHEMA
    )
    rows = score_quality(docs, fit_quality_classifier(docs, train_labels_df)).collect()
    scores = dict(rows)
    assert len(rows) == docs.count() and all(0 <= score <= 1 for _, score in rows)
    assert [(n, scores[n] >= 0.5) for n in range(120, 200)] == labels[120:]
    assert scores[9001] == scores[9002]


def test_empty_training_set(spark, corpus):
    model = fit_quality_classifier(corpus([]), create_small_df(spark, [], LABEL_SCHEMA))
    assert as_multiset(score_quality(corpus([(1, "text")]), model)) == as_multiset(
        [(1, 0.5)]
    )
    assert score_quality(corpus([]), model).count() == 0


def test_held_out_accuracy(spark, sample):
    held_out_df = (
        quality_scores(spark, sample)
        .where("held_out")
        .join(read_corpus_table(spark, sample, "labels"), "doc_id")
    )
    hits_df = held_out_df.selectExpr("quality", "int(predicted = quality) AS hit")
    recall_by_class = dict(hits_df.groupBy("quality").avg("hit").collect())
    assert recall_by_class[0] >= 0.8 and recall_by_class[1] >= 0.97
