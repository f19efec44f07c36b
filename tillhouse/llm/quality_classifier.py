"""A quality classifier: logistic regression on hashed word n-grams, scored as sparse dot products."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from tillhouse.llm.ftrl import FEATURE_BLOCK_BYTES, FtrlLearner, SparseRows, sigmoid
from tillhouse.llm.tasks import Columns, map_texts
from tillhouse.llm.texts import NOT_SPACE, Texts, build_byte_mask
from tillhouse.llm.training import sample_labelled_documents

NGRAM_WIDTHS = (1, 2)

# Each text is normalised to a unit vector, so feature values are small; the high learning rate compensates.
DEFAULT_LEARNER = FtrlLearner(hash_bits=20, learning_rate=20.0, smoothing=0.3, l1=0.03)

# Runs of ASCII punctuation are tokenised as separate words.
_WORD_KINDS = NOT_SPACE.astype(np.uint8) + build_byte_mask(rb"[!-/:-@\[-`{-~]")

# Start-of-text and end-of-text markers; these bytes never occur in valid UTF-8.
_OPENING, _CLOSING = b"\xfe ", b" \xff"

# Replaces any word equal to the previous one, so that consecutive repetition is learned once rather than per word.
_REPEAT_MARKER = 1


def word_ngrams(texts: Texts, hash_bits: int) -> SparseRows:
    words = texts.wrap(_OPENING, _CLOSING).words(_WORD_KINDS)
    hashes = words.hashes()
    hashes[1:][words.ids[1:] == words.ids[:-1]] = _REPEAT_MARKER
    return SparseRows.of_ngrams(
        hashes, words.owners, len(texts), NGRAM_WIDTHS, hash_bits
    )


@dataclass(frozen=True)
class QualityClassifier:
    weights: np.ndarray
    hash_bits: int

    def scores(self, texts: Texts) -> Columns:
        margins = word_ngrams(texts, self.hash_bits).dot(self.weights)
        return {"score": sigmoid(margins[:, 0].astype(np.float64))}


def fit_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    *,
    sample_rows: int = 20_000,
    learner: FtrlLearner = DEFAULT_LEARNER,
) -> QualityClassifier:
    """Train a classifier for ``labels.quality`` on the full text of at most ``sample_rows`` labelled documents."""
    train_df = sample_labelled_documents(docs, labels, sample_rows).selectExpr(
        "doc_id", "text", "array(quality) AS targets"
    )
    weights = learner.fit(
        train_df, partial(word_ngrams, hash_bits=learner.hash_bits), classifiers=1
    )
    return QualityClassifier(weights, learner.hash_bits)


def score_quality(docs: DataFrame, model: QualityClassifier) -> DataFrame:
    """Return ``doc_id`` and ``score``, the probability of high quality, for every row.

    Null and empty texts are scored as having no words. A model trained on no labels always returns 0.5.
    """
    return map_texts(
        docs, model.scores, "score double", block_bytes=8 * FEATURE_BLOCK_BYTES
    )
