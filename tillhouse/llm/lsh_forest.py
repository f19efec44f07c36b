"""A MinHash LSH forest over word shingles; see Bawa, Condie and Ganesan, "LSH Forest" (WWW 2005).

In each tree a set has a *label* of eight one-byte symbols, each from one MinHash value, packed into a 64-bit
integer. Sorted labels are the leaves of the tree's prefix trie, so scanning outward from a leaf visits the others in
order of decreasing common prefix length. Each scan stops at the prefix length needed to reach the target recall.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from typing import NamedTuple

import numpy as np

from tillhouse.llm.arrays import (
    ngram_hashes,
    lengths_to_offsets,
    offsets_to_segment_ids,
    run_offsets,
    mix64,
)
from tillhouse.llm.texts import Texts

TREE_HEIGHT = 8

# Maximum number of incidence matrix cells per multiplication.
_MAX_MATRIX_CELLS = 1 << 22


def meets_similarity_threshold(
    intersection: np.ndarray, union: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Check ``intersection / union >= threshold`` using exact integer arithmetic."""
    return intersection * np.int64(threshold.denominator) >= union * np.int64(
        threshold.numerator
    )


class ShingleSets(NamedTuple):
    """Set ``i`` is the sorted, distinct 64-bit hashes ``members[offsets[i]:offsets[i + 1]]``."""

    members: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: Texts, width: int) -> ShingleSets:
        """Build ASCII-lowercased shingles of ``width`` words. A shorter text yields one, or none if it has no words."""
        words = texts.lower_ascii().words()
        pad_counts = np.where(words.counts > 0, np.maximum(width - words.counts, 0), 0)
        padded = np.insert(words.hashes(), np.repeat(words.offsets[1:], pad_counts), 0)
        padded_offsets = lengths_to_offsets(words.counts + pad_counts)
        starts, shingles = ngram_hashes(
            padded, offsets_to_segment_ids(padded_offsets), width
        )
        offsets = np.searchsorted(starts, padded_offsets)
        for text_shingles in np.split(shingles, offsets[1:-1]):
            text_shingles.sort()
        unique_indices = run_offsets(shingles, offsets_to_segment_ids(offsets))[:-1]
        return cls(shingles[unique_indices], np.searchsorted(unique_indices, offsets))

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def at(self, index: int) -> np.ndarray:
        return self.members[self.offsets[index] : self.offsets[index + 1]]

    def overlaps(self) -> np.ndarray:
        """Compute exact intersection sizes for all pairs of different sets by multiplying incidence matrices."""
        num_sets = len(self.sizes)
        order = np.argsort(self.members)
        doc_freqs = np.diff(run_offsets(self.members[order]))
        set_ids = offsets_to_segment_ids(self.offsets)[
            order[np.repeat(doc_freqs > 1, doc_freqs)]
        ]
        offsets = lengths_to_offsets(doc_freqs[doc_freqs > 1])
        intersections = np.zeros((num_sets, num_sets), np.int32)
        chunk_size = max(1, _MAX_MATRIX_CELLS // num_sets)
        for start in range(0, len(offsets) - 1, chunk_size):
            chunk_offsets = offsets[start : start + chunk_size + 1]
            incidence = np.zeros((num_sets, len(chunk_offsets) - 1), np.float32)
            incidence[
                set_ids[chunk_offsets[0] : chunk_offsets[-1]],
                offsets_to_segment_ids(chunk_offsets),
            ] = 1
            intersections += (incidence @ incidence.T).astype(np.int32)
        return intersections


class Leaves(NamedTuple):
    """Leaf entries of the forest, each assigning a set to a tile of a subtree.

    Two leaves in a tile can form a pair if their ``side`` values sum to 0 and their ``circle`` values differ.
    """

    tile: np.ndarray
    tree: np.ndarray
    side: np.ndarray
    set_no: np.ndarray
    circle: np.ndarray
    size: np.ndarray
    depth: np.ndarray
    labels: np.ndarray


@dataclass(frozen=True)
class LshForest:
    """Finds each pair with Jaccard similarity at or above ``threshold`` with probability at least ``recall``.

    More ``trees`` allow longer prefixes and therefore fewer false positives; a low threshold needs many more trees.
    """

    threshold: Fraction = Fraction(4, 5)
    shingle_words: int = 5
    recall: float = 0.99999
    trees: int = 40

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or not self._is_enough(1):
            raise ValueError(
                f"{self.trees} trees cannot reach a recall of {self.recall} at {self.threshold}"
            )

    def _is_enough(self, depth: int) -> bool:
        return (1 - float(self.threshold) ** depth) ** self.trees <= 1 - self.recall

    @cached_property
    def root_depth(self) -> int:
        """The prefix length used to partition subtrees across tasks: one symbol shorter than a typical set needs."""
        return max(1, sum(map(self._is_enough, range(1, TREE_HEIGHT + 1))) - 1)

    def is_similar(self, intersection: np.ndarray, union: np.ndarray) -> np.ndarray:
        return meets_similarity_threshold(intersection, union, self.threshold)

    def plant(self, sets: ShingleSets) -> tuple[np.ndarray, np.ndarray]:
        """Compute each set's label in every tree and the minimum prefix length it must search."""
        non_empty = sets.sizes > 0
        keys = (sets.members >> 32).astype(np.uint32)
        starts = sets.offsets[:-1][non_empty]
        coeffs = mix64(np.arange(self.trees * TREE_HEIGHT)).astype(np.uint32) | 1
        minhashes = np.zeros((len(non_empty), len(coeffs)), np.uint32)
        minhashes[non_empty] = np.transpose(
            [np.minimum.reduceat(keys * coeff, starts) for coeff in coeffs]
        )
        labels = mix64(minhashes).astype(np.uint8).view(">u8").astype(np.uint64)
        return labels, self._search_depths(
            minhashes.reshape(-1, self.trees, TREE_HEIGHT), np.maximum(sets.sizes, 1)
        )

    def _search_depths(self, minhashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Choose a prefix length for each set that meets the target recall even for its worst-case matches.

        These are its smallest subset and largest superset that still meet the threshold. A subset matches on a symbol
        if it retains the member with the minimum hash. A superset matches if none of its extra members hashes lower,
        which is more likely when this set's MinHash value is small.
        """
        sizes = sizes[:, None, None]
        numerator, denominator = self.threshold.as_integer_ratio()
        subset_prob = np.broadcast_to(
            -(-sizes * numerator // denominator) / sizes, minhashes.shape
        )
        superset_prob = (1 - minhashes / 2**32) ** (
            sizes * denominator // numerator - sizes
        )
        miss_prob = np.maximum(
            *(
                np.prod(1 - prob.cumprod(axis=2), axis=1)
                for prob in (subset_prob, superset_prob)
            )
        )
        return np.maximum(self.root_depth, np.sum(miss_prob <= 1 - self.recall, axis=1))

    @cached_property
    def _fewest_equal_symbols(self) -> float:
        """Hoeffding cutoff on matching symbols; similar pairs miss it with probability <= ``(1 - recall) / 1000``."""
        num_symbols = self.trees * TREE_HEIGHT
        return num_symbols * self.threshold - math.sqrt(
            num_symbols * math.log(1000 / (1 - self.recall)) / 2
        )

    def candidates(self, leaves: Leaves) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of candidate leaf pairs for exact comparison.

        The smaller set in a pair acts as the query. A pair is emitted only for the first tree in which it matches,
        so there are no duplicates across tiles.
        """
        tile, tree, side, set_id, group_id, size, depth, labels = leaves
        tree_labels = labels[np.arange(len(tile)), tree]
        suffix_masks = (
            np.uint64(1) << (8 * (TREE_HEIGHT - depth)).astype(np.uint64)
        ) - 1
        size_rank = np.argsort(np.lexsort((set_id, size)))
        for query, neighbour in _iter_prefix_neighbours(
            tile, tree_labels, suffix_masks
        ):
            is_eligible = (size_rank[query] < size_rank[neighbour]) & (
                side[query] + side[neighbour] == 0
            )
            is_eligible &= (group_id[query] != group_id[neighbour]) & self.is_similar(
                size[query], size[neighbour]
            )
            query = query[is_eligible]
            neighbour = neighbour[is_eligible]
            label_diffs = labels.take(query, axis=0) ^ labels.take(neighbour, axis=0)
            is_first_tree = (label_diffs <= suffix_masks[query, None]).argmax(
                axis=1
            ) == tree[query]
            is_close = (label_diffs[is_first_tree].view(np.uint8) == 0).sum(
                axis=1
            ) >= self._fewest_equal_symbols
            yield query[is_first_tree][is_close], neighbour[is_first_tree][is_close]


def _iter_prefix_neighbours(
    tiles: np.ndarray, labels: np.ndarray, suffix_masks: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Scan outward from all leaves in sorted order, yielding the neighbours that share each leaf's tile and prefix."""
    order = np.lexsort((labels, tiles))
    for direction in (1, -1):
        query = order
        position = np.arange(len(order)) + direction
        while len(query):
            neighbour = order.take(position, mode="clip")
            is_match = (
                (0 <= position)
                & (position < len(order))
                & (tiles[query] == tiles[neighbour])
            )
            is_match &= (labels[query] ^ labels[neighbour]) <= suffix_masks[query]
            query = query[is_match]
            position = position[is_match] + direction
            if len(query):
                yield query, neighbour[is_match]
