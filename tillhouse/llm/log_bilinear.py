"""A log-bilinear language model over a small vocabulary, trained with noise-contrastive estimation (NCE).

The context tokens predict an embedding, and a token's logit is the dot product of that prediction and its output
embedding, plus a bias. See Mnih and Teh, "A Fast and Simple Algorithm for Training Neural Probabilistic Language
Models" (ICML 2012).
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tillhouse.llm.arrays import concat_ranges
from tillhouse.llm.ftrl import sigmoid

# Scoring chunks are sized to fit in the CPU cache.
_CONTEXTS_PER_MATMUL = 24
_POSITIONS_PER_CHUNK = 4096

# Initial AdaGrad accumulator value, which limits the first updates to rarely seen parameters.
_INITIAL_ACCUMULATOR = 1.0


class Parameters(NamedTuple):
    """Model weights. ``inputs`` has an extra padding row for positions before the start of a text."""

    inputs: np.ndarray
    mixing: np.ndarray
    outputs: np.ndarray
    biases: np.ndarray

    def embed(self, contexts: np.ndarray) -> np.ndarray:
        return self.inputs.take(contexts, axis=0).reshape(
            len(contexts), len(self.mixing)
        )


@dataclass(frozen=True)
class LogBilinear:
    """Model hyperparameters. A *state* has two rows: the flattened parameters and their AdaGrad accumulators."""

    symbols: int = 2048
    context: int = 2
    width: int = 16
    noise_samples: int = 32
    batch_tokens: int = 1024
    learning_rate: float = 0.15

    def __post_init__(self) -> None:
        if (self.symbols + 1) ** self.context >= 2**63:
            raise ValueError("the possible contexts must be countable in 63 bits")

    @property
    def _shapes(self) -> list[tuple[int, ...]]:
        dim = self.width
        return [
            (self.symbols + 1, dim),
            (self.context * dim, dim),
            (self.symbols, dim),
            (self.symbols,),
        ]

    def unpack(self, flat_params: np.ndarray) -> Parameters:
        """Split one row of a state into reshaped parameter views."""
        parts = np.split(
            flat_params, np.cumsum([math.prod(shape) for shape in self._shapes[:-1]])
        )
        return Parameters(*map(np.reshape, parts, self._shapes))

    def initial_state(self, unigram: np.ndarray) -> np.ndarray:
        """Return a state that predicts exactly the given unigram distribution for every context."""
        state = np.zeros((2, sum(map(math.prod, self._shapes))), np.float32)
        state[1] = _INITIAL_ACCUMULATOR
        params = self.unpack(state[0])
        rng = np.random.default_rng(0)
        params.inputs[:] = rng.normal(0, 0.1, params.inputs.shape)
        params.mixing[:] = rng.normal(
            0, len(params.mixing) ** -0.5, params.mixing.shape
        )
        params.biases[:] = np.log(unigram)
        return state

    def contexts(self, token_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the tokens preceding each position within the same text, nearest first."""
        positions = concat_ranges(np.zeros_like(offsets[1:]), np.diff(offsets))
        lags = range(1, self.context + 1)
        return np.column_stack(
            [
                np.where(positions >= lag, np.roll(token_ids, lag), self.symbols)
                for lag in lags
            ]
        )

    def train(
        self,
        state: np.ndarray,
        contexts: np.ndarray,
        targets: np.ndarray,
        unigram: np.ndarray,
        seed: int,
    ) -> None:
        """Run one AdaGrad epoch over shuffled examples. Noise samples are shared within each batch."""
        rng = np.random.default_rng(seed)
        batches = np.array_split(
            rng.permutation(len(targets)), -(-len(targets) // self.batch_tokens)
        )
        noise_batches = rng.choice(
            self.symbols, (len(batches), self.noise_samples), p=unigram
        )
        log_noise = np.log(self.noise_samples * unigram).astype(np.float32)
        params = self.unpack(state[0])
        for batch, noise in zip(batches, noise_batches, strict=True):
            gradient = self.gradient(
                params, contexts.take(batch, axis=0), targets[batch], noise, log_noise
            )
            state[1] += gradient**2
            state[0] -= self.learning_rate * gradient / np.sqrt(state[1])

    def gradient(
        self,
        params: Parameters,
        contexts: np.ndarray,
        targets: np.ndarray,
        noise: np.ndarray,
        log_noise: np.ndarray,
    ) -> np.ndarray:
        """Compute the gradient of the logistic loss for distinguishing target tokens from noise samples."""
        embedded = params.embed(contexts)
        predicted = embedded @ params.mixing
        target_vectors = params.outputs.take(targets, axis=0)
        noise_vectors = params.outputs[noise]
        logit_offsets = params.biases - log_noise
        target_errors = (
            sigmoid(np.vecdot(predicted, target_vectors) + logit_offsets[targets]) - 1
        )
        noise_errors = sigmoid(predicted @ noise_vectors.T + logit_offsets[noise])
        predicted_grads = (
            target_errors[:, None] * target_vectors + noise_errors @ noise_vectors
        )

        output_ids = np.concatenate([targets, noise])
        output_grads = np.concatenate(
            [target_errors[:, None] * predicted, noise_errors.T @ predicted]
        )
        gradient = Parameters(
            inputs=self._sum_rows(
                contexts.ravel(), predicted_grads @ params.mixing.T, self.symbols + 1
            ),
            mixing=(embedded.T @ predicted_grads).ravel(),
            outputs=self._sum_rows(output_ids, output_grads, self.symbols),
            biases=np.bincount(
                output_ids,
                np.concatenate([target_errors, noise_errors.sum(axis=0)]),
                self.symbols,
            ),
        )
        return np.concatenate(gradient, dtype=params.biases.dtype)

    def _sum_rows(
        self, row_indices: np.ndarray, vectors: np.ndarray, num_rows: int
    ) -> np.ndarray:
        flat_indices = row_indices[:, None] * self.width + np.arange(self.width)
        return np.bincount(flat_indices.ravel(), vectors.ravel(), num_rows * self.width)

    def log_probabilities(
        self, params: Parameters, contexts: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return natural-log probabilities, computing the full softmax normaliser once per distinct context."""
        context_dims = (self.symbols + 1,) * self.context
        unique_contexts, inverse = np.unique(
            np.ravel_multi_index(contexts.T, context_dims), return_inverse=True
        )
        predicted = (
            params.embed(
                np.column_stack(np.unravel_index(unique_contexts, context_dims))
            )
            @ params.mixing
        )
        predicted = np.pad(predicted, ((0, 0), (0, 1)), constant_values=1)
        outputs = np.column_stack([params.outputs, params.biases])

        # NCE keeps each normaliser near 1, so the logits can be exponentiated without subtracting their maximum.
        outputs_t = np.ascontiguousarray(outputs.T)
        ones = np.ones(self.symbols, outputs.dtype)
        normalizers = [
            np.exp(rows @ outputs_t) @ ones
            for rows in _split_into_chunks(predicted, _CONTEXTS_PER_MATMUL)
        ]
        logits = [
            np.vecdot(predicted.take(rows, axis=0), outputs.take(token_ids, axis=0))
            for rows, token_ids in zip(
                _split_into_chunks(inverse, _POSITIONS_PER_CHUNK),
                _split_into_chunks(targets, _POSITIONS_PER_CHUNK),
                strict=True,
            )
        ]
        return (
            np.concatenate(logits)
            - np.log(np.concatenate(normalizers), dtype=np.float64)[inverse]
        )


def _split_into_chunks(rows: np.ndarray, chunk_size: int) -> list[np.ndarray]:
    return np.split(rows, range(chunk_size, len(rows), chunk_size))
