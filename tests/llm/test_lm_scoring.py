"""Test language model scoring.

Covers the log-bilinear model's gradient and normalisation, the unigram baseline against brute-force counts, and
both models on held-out text.
"""

import math
from collections import Counter

import numpy as np
import pytest

from tests.llm.samples import make_edge_case_documents, generate_text
from tillhouse.llm.lm_scoring import fit_language_model, score_documents
from tillhouse.llm.log_bilinear import LogBilinear
from tillhouse.llm.queries import language_model_scores

TINY_MODEL = LogBilinear(symbols=6, context=2, width=3, noise_samples=4)


def tokenize_text(text: str | None) -> list[bytes | None]:
    return [*(text or "").encode().lower().split(), None]


def compute_expected_scores(train_documents, documents) -> list[tuple]:
    counts = Counter(
        token for _, text in train_documents for token in tokenize_text(text)
    )
    smoothed_total = counts.total() + len(counts) + 1
    scores = (
        [
            math.log10((counts[token] + 1) / smoothed_total)
            for token in tokenize_text(text)
        ]
        for _, text in documents
    )
    known_counts = (
        sum(token in counts for token in tokenize_text(text)) for _, text in documents
    )
    return sorted(
        (len(log_probs), n_known, math.fsum(log_probs))
        for log_probs, n_known in zip(scores, known_counts, strict=True)
    )


def assert_baseline(rows, expected) -> None:
    actual = sorted((row.n_tokens, row.n_known, row.base_score) for row in rows)
    assert np.array(actual) == pytest.approx(np.array(expected), rel=1e-11)


def random_parameters() -> np.ndarray:
    return np.random.default_rng(0).normal(
        size=TINY_MODEL.initial_state(np.full(6, 1 / 6)).shape[1]
    )


def test_contexts_do_not_cross_document_boundaries():
    contexts = TINY_MODEL.contexts(np.array([0, 1, 2, 3, 4]), np.array([0, 3, 5]))
    assert contexts.tolist() == [[6, 6], [0, 6], [1, 0], [6, 6], [3, 6]]


def test_probabilities_sum_to_one():
    log_probs = TINY_MODEL.log_probabilities(
        TINY_MODEL.unpack(random_parameters()), np.tile([2, 6], (6, 1)), np.arange(6)
    )
    assert np.exp(log_probs).sum() == pytest.approx(1)


def test_contrastive_loss_gradient_matches_finite_differences():
    contexts = np.array([[6, 6], [1, 6], [1, 1]])
    targets = np.array([1, 1, 4])
    noise = np.array([0, 1, 1, 5])
    log_noise = np.linspace(-1, 1, 6)
    params = random_parameters()

    def compute_loss(values: np.ndarray) -> float:
        model = TINY_MODEL.unpack(values)
        logits = (
            model.embed(contexts) @ model.mixing @ model.outputs.T
            + model.biases
            - log_noise
        )
        return (
            np.logaddexp(0, -logits[np.arange(3), targets]).sum()
            + np.logaddexp(0, logits[:, noise]).sum()
        )

    numerical_gradient = [
        (compute_loss(params + step) - compute_loss(params - step)) / 2e-6
        for step in 1e-6 * np.eye(len(params))
    ]
    assert TINY_MODEL.gradient(
        TINY_MODEL.unpack(params), contexts, targets, noise, log_noise
    ) == pytest.approx(numerical_gradient, abs=1e-6)


def test_model_learns_word_order(corpus):
    forward_text = "one two three four five " * 40
    model = fit_language_model(corpus((n, forward_text) for n in range(600)))
    reversed_text = " ".join(reversed(forward_text.split()))
    forward_row, reversed_row = (
        score_documents(corpus([(1, forward_text), (2, reversed_text)]), model)
        .orderBy("doc_id")
        .collect()
    )
    assert forward_row.base_score == pytest.approx(reversed_row.base_score)
    assert reversed_row.score < forward_row.base_score < forward_row.score < 0


def test_rare_and_broadcast_tokens_are_scored_consistently(corpus):
    documents = [
        *make_edge_case_documents(),
        *((n, generate_text(n, 50).title() + f" new{n}") for n in range(20)),
    ]
    train_documents = documents[:-10]
    network = LogBilinear(symbols=12)
    results = []
    for broadcast_limit in (1 << 22, 200):
        model = fit_language_model(
            corpus(train_documents),
            network=network,
            shapes=4,
            most_common_tokens=broadcast_limit,
        )
        rows = score_documents(corpus(documents), model).collect()
        assert_baseline(rows, compute_expected_scores(train_documents, documents))
        results.append(sorted(row.score for row in rows))
    assert len(model.lexicon.hashes) < model.distinct_tokens / 10
    assert results[0] == pytest.approx(results[1], rel=1e-4)


def test_empty_training_set(corpus):
    model = fit_language_model(corpus([]))
    [row] = score_documents(corpus([(1, "a b")]), model).collect()
    assert row[1:] == (3, 0, 0, pytest.approx(-3 * math.log10(model.network.symbols)))
    assert score_documents(corpus([]), model).count() == 0


def test_model_outperforms_baseline_on_held_out_documents(
    spark, smallest, sample_documents
):
    rows = language_model_scores(spark, smallest).collect()
    held_out_ids = {row.doc_id for row in rows if row.held_out}
    train_documents = [
        document for document in sample_documents if document[0] not in held_out_ids
    ]
    assert_baseline(rows, compute_expected_scores(train_documents, sample_documents))
    assert {row.train_tokens for row in rows} == {
        sum(len(tokenize_text(text)) for _, text in train_documents)
    }
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0
