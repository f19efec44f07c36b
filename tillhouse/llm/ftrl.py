"""Logistic regression on hashed n-grams, trained with follow-the-regularised-leader (FTRL) updates.

See McMahan et al., "Ad Click Prediction: a View from the Trenches" (KDD 2013), algorithm 1.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, xxhash64

from tillhouse.llm.arrays import (
    list_array,
    ngram_hashes,
    lengths_to_offsets,
    run_offsets,
    segment_sums,
)
from tillhouse.llm.tasks import Batches, Columns, map_texts
from tillhouse.llm.texts import Texts
from tillhouse.llm.training import train_and_average
from tillhouse.sources.files import materialize, scratch_scope

# Every row has this feature with value 1; its weight is the intercept.
_INTERCEPT = 0

# Each byte of text yields several n-grams, so blocks are kept small enough to fit in the CPU cache.
FEATURE_BLOCK_BYTES = 128 << 10


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


@dataclass(frozen=True)
class SparseRows:
    """A compressed sparse row (CSR) matrix with no empty rows."""

    offsets: np.ndarray
    features: np.ndarray
    values: np.ndarray

    @classmethod
    def of_ngrams(
        cls,
        tokens: np.ndarray,
        row_ids: np.ndarray,
        num_rows: int,
        widths: Iterable[int],
        hash_bits: int,
    ) -> SparseRows:
        """Build a unit vector per row from the square roots of the relative frequencies of its hashed n-grams."""
        row_keys = np.arange(num_rows + 1) << hash_bits
        key_arrays = [row_keys[:-1] | _INTERCEPT]
        for width in widths:
            starts, hashes = ngram_hashes(tokens, row_ids, width)
            features = np.maximum(
                (hashes >> (64 - hash_bits)).view(np.int64), _INTERCEPT + 1
            )
            key_arrays.append(row_ids[starts] << hash_bits | features)
        keys = np.sort(
            np.concatenate(
                key_arrays, dtype=np.min_scalar_type(row_keys[-1]), casting="unsafe"
            )
        )
        runs = run_offsets(keys)
        keys = keys[runs[:-1]].astype(np.int64)
        counts = np.diff(runs)
        offsets = np.searchsorted(keys, row_keys)
        values = np.sqrt(
            counts / np.repeat(segment_sums(counts, offsets), np.diff(offsets)),
            dtype=np.float32,
        )
        values[offsets[:-1]] = 1
        return cls(offsets, keys & ((1 << hash_bits) - 1), values)

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Multiply by a weight matrix with one row per feature and one column per classifier."""
        return np.add.reduceat(
            weights.take(self.features, axis=0) * self.values[:, None],
            self.offsets[:-1],
        )


@dataclass(frozen=True)
class FtrlLearner:
    """FTRL hyperparameters. Up to ``shards`` tasks train in parallel; their states are averaged after each epoch."""

    hash_bits: int = 18
    learning_rate: float = 0.5
    smoothing: float = 0.05
    l1: float = 0.001
    l2: float = 0.01
    epochs: int = 4
    shards: int = 4

    def fit(
        self,
        examples: DataFrame,
        featurise: Callable[[Texts], SparseRows],
        classifiers: int,
    ) -> np.ndarray:
        """Fit a feature-by-classifier weight matrix to ``doc_id``, ``text`` and ``targets`` (0 or 1 per classifier).

        The examples are shuffled once so that each shard gets a representative sample, then reordered in each epoch.
        """

        def vectorise(texts: Texts) -> Columns:
            rows = featurise(texts)
            return {
                name: list_array(getattr(rows, name), rows.offsets)
                for name in ("features", "values")
            }

        state = np.zeros((1 << self.hash_bits, 2, classifiers), np.float32)
        passthrough_columns = [
            "targets",
            xxhash64("doc_id", "text", "targets").alias("turn"),
        ]
        schema = "features array<int>, values array<float>"
        with scratch_scope(examples.sparkSession):
            featurised = map_texts(
                examples,
                vectorise,
                schema,
                carried=passthrough_columns,
                block_bytes=FEATURE_BLOCK_BYTES,
            )
            shards = materialize(featurised.repartition("turn")).coalesce(self.shards)
            for epoch in range(self.epochs):
                state = train_and_average(
                    shards.sortWithinPartitions(xxhash64("turn", lit(epoch))),
                    state,
                    self._learn,
                )
        return self.weights(state)

    def weights(self, state: np.ndarray) -> np.ndarray:
        """Compute the FTRL weights from each feature's adjusted gradient sum and sum of squared gradients."""
        grad_sum = state[:, 0]
        squared_grad_sum = state[:, 1]
        denominator = (
            self.smoothing + np.sqrt(squared_grad_sum)
        ) / self.learning_rate + self.l2
        return (np.clip(grad_sum, -self.l1, self.l1) - grad_sum) / denominator

    def update(
        self,
        state: np.ndarray,
        features: np.ndarray,
        values: np.ndarray,
        targets: np.ndarray,
    ) -> None:
        """Update ``state`` in place with one training example."""
        feature_state = state.take(features, axis=0)
        weights = self.weights(feature_state)
        gradient = np.outer(values, sigmoid(values @ weights) - targets)
        squared_grad_sum = feature_state[:, 1] + gradient**2
        feature_state[:, 0] += (
            gradient
            - weights
            * (np.sqrt(squared_grad_sum) - np.sqrt(feature_state[:, 1]))
            / self.learning_rate
        )
        feature_state[:, 1] = squared_grad_sum
        state[features] = feature_state

    def _learn(self, state: np.ndarray, batches: Batches) -> int:
        num_examples = 0
        for batch in batches:
            features, values, targets = (
                batch[name].flatten().to_numpy()
                for name in ("features", "values", "targets")
            )
            spans = pairwise(
                lengths_to_offsets(batch["features"].value_lengths().to_numpy())
            )
            for (start, end), row_targets in zip(
                spans, targets.astype(np.float32).reshape(len(batch), -1), strict=True
            ):
                self.update(state, features[start:end], values[start:end], row_targets)
            num_examples += len(batch)
        return num_examples
