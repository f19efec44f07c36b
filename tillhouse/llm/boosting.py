"""Gradient-boosted trees for binary classification, with monotonic constraints, stored in flat node arrays.

Splits are chosen by second-order gain on histograms; see Chen and Guestrin, "XGBoost" (KDD 2016). A split on a
constrained feature must have child values in the required order, and their midpoint bounds the leaves of both subtrees.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tillhouse.llm.ftrl import sigmoid

# A row goes to node ``left`` if its feature is at most the threshold, else to ``left + 1``. A leaf points to itself.
_NODE = np.dtype(
    [
        ("feature", np.intp),
        ("threshold", np.float64),
        ("left", np.intp),
        ("value", np.float64),
    ]
)


@dataclass(frozen=True)
class BoostedTrees:
    prior: float
    nodes: np.ndarray
    roots: np.ndarray
    depth: int

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Predict positive-class probabilities with a level-by-level traversal vectorised over rows and trees."""
        feature, threshold, left, value = (self.nodes[name] for name in _NODE.names)
        node_ids = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            node_ids = left[node_ids] + (
                np.take_along_axis(features, feature[node_ids], axis=1)
                > threshold[node_ids]
            )
        return sigmoid(self.prior + value[node_ids].sum(axis=1))


class _NodeState(NamedTuple):
    """The rows assigned to a node, and the bounds that monotonic constraints impose on its value."""

    rows: np.ndarray
    level: int
    lowest: float
    highest: float


@dataclass(frozen=True)
class BoostingTrainer:
    """Trains each tree on a random ``feature_share`` of the features, so no prediction relies on a single feature."""

    trees: int = 100
    feature_share: float = 0.5
    depth: int = 4
    learning_rate: float = 0.2
    l2: float = 1.0
    bins: int = 128
    least_gain: float = 0.1

    def fit(
        self, features: np.ndarray, labels: np.ndarray, constraints: Sequence[int]
    ) -> BoostedTrees:
        """Fit with per-feature monotonic ``constraints``: 1 (non-decreasing), -1 (non-increasing) or 0 (none)."""
        prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
        nodes, roots = [], []
        if len(labels):
            bin_edges = [self._cuts(column) for column in features.T]
            binned = np.array(
                [
                    np.searchsorted(*pair)
                    for pair in zip(bin_edges, features.T, strict=True)
                ],
                np.uint16,
            )
            margins = np.full(len(labels), prior)
            rng = np.random.default_rng(0)
            for _ in range(self.trees):
                feature_mask = rng.permutation(
                    len(bin_edges)
                ) < self.feature_share * len(bin_edges)
                roots.append(len(nodes))
                self._grow(
                    nodes,
                    margins,
                    labels,
                    binned * feature_mask[:, None],
                    bin_edges,
                    np.array(constraints),
                )
        return BoostedTrees(
            prior, np.array(nodes, _NODE), np.array(roots, np.intp), self.depth
        )

    def _cuts(self, column: np.ndarray) -> np.ndarray:
        """Return bin edges halfway between each quantile and the next larger value."""
        values = np.unique(column)
        quantiles = np.quantile(
            column, np.linspace(0, 1, self.bins - 1), method="lower"
        )
        lower_indices = np.unique(np.searchsorted(values, quantiles))[:-1]
        return (values[lower_indices] + values[lower_indices + 1]) / 2

    def _grow(
        self,
        nodes: list[tuple],
        margins: np.ndarray,
        labels: np.ndarray,
        binned: np.ndarray,
        bin_edges: list[np.ndarray],
        constraints: np.ndarray,
    ) -> None:
        """Append one tree to ``nodes`` in breadth-first order and add its leaf values to ``margins``."""
        predictions = sigmoid(margins)
        grad_hess = np.stack([predictions - labels, predictions * (1 - predictions)])
        queue = deque([_NodeState(np.arange(len(labels)), 0, -np.inf, np.inf)])
        while queue:
            node = queue.popleft()
            node_grad_hess = grad_hess[:, node.rows]
            split = (
                self._best_split(node, binned, node_grad_hess, constraints)
                if node.level < self.depth
                else None
            )
            if split is None:
                value = (
                    self.learning_rate * self._leaf(node_grad_hess.sum(axis=1), node)[0]
                )
                margins[node.rows] += value
                nodes.append((0, np.inf, len(nodes), value))
                continue
            feature, split_bin, midpoint = split
            nodes.append(
                (
                    feature,
                    bin_edges[feature][split_bin],
                    len(nodes) + len(queue) + 1,
                    0.0,
                )
            )
            left_mask = binned[feature, node.rows] <= split_bin
            for rows, side in ((node.rows[left_mask], -1), (node.rows[~left_mask], 1)):
                lower_bound = (
                    midpoint if side * constraints[feature] > 0 else node.lowest
                )
                upper_bound = (
                    midpoint if side * constraints[feature] < 0 else node.highest
                )
                queue.append(_NodeState(rows, node.level + 1, lower_bound, upper_bound))

    def _leaf(
        self, sums: np.ndarray, node: _NodeState
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the optimal bounded leaf value and its loss reduction, given gradient and Hessian sums."""
        gradient, hessian = sums[0], sums[1] + self.l2
        value = np.clip(-gradient / hessian, node.lowest, node.highest)
        return value, -value * (gradient + 0.5 * hessian * value)

    def _best_split(
        self,
        node: _NodeState,
        binned: np.ndarray,
        grad_hess: np.ndarray,
        constraints: np.ndarray,
    ) -> tuple[int, int, float] | None:
        """Return the best split's feature, last left bin and child-value midpoint; None if the gain is too small."""
        columns = binned.take(node.rows, axis=1)
        cum_hist = np.array(
            [
                [np.bincount(bins, stat, self.bins) for bins in columns]
                for stat in grad_hess
            ]
        ).cumsum(2)
        left_value, left_gain = self._leaf(cum_hist, node)
        right_value, right_gain = self._leaf(cum_hist[:, :, -1:] - cum_hist, node)
        gain = left_gain + right_gain - left_gain[:, -1:]
        gain[constraints[:, None] * (right_value - left_value) < 0] = 0
        feature = gain.max(axis=1).argmax()
        tied_bins = np.flatnonzero(gain[feature] == gain.max())
        best = feature, tied_bins[len(tied_bins) // 2]
        return (
            (*best, (left_value[best] + right_value[best]) / 2)
            if gain[best] > self.least_gain
            else None
        )
