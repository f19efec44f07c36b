"""A suffix array over an integer sequence, with vectorized binary search for multiple patterns."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np

from tillhouse.llm.arrays import run_offsets


class Matches(NamedTuple):
    """The patterns at ``starts`` share a prefix of ``length`` symbols with the suffixes ranked in ``[low, high)``."""

    length: int
    starts: np.ndarray
    low: np.ndarray
    high: np.ndarray


class SuffixArray:
    """``order`` lists the suffixes of ``symbols`` in lexicographic order. The last symbol must be a unique sentinel."""

    def __init__(self, symbols: np.ndarray) -> None:
        """Sort by prefix doubling, re-sorting only tied suffixes in each round (Larsson and Sadakane, 2007)."""
        self.symbols = symbols
        self.order = np.arange(len(symbols))
        ranks = np.empty_like(self.order)
        tied = self.order.copy()
        keys = symbols
        for iteration in count():
            sort_indices = np.argsort(keys)
            suffixes = self.order[tied] = self.order[tied][sort_indices]
            runs = run_offsets(keys[sort_indices])
            run_lengths = np.diff(runs)
            ranks[suffixes] = np.repeat(tied[runs[:-1]], run_lengths)
            is_tied = np.repeat(run_lengths > 1, run_lengths)
            tied, suffixes = tied[is_tied], suffixes[is_tied]
            if not len(tied):
                return
            keys = ranks[suffixes] << 32 | ranks[suffixes + (1 << iteration)]

    def search(self, patterns: np.ndarray, prune_after: int) -> Iterator[Matches]:
        """Search for every suffix of ``patterns``, yielding the matches at each prefix length, starting from 1.

        Beyond length ``prune_after``, a suffix is pruned once all its matches are contained in matches of the suffix
        one position earlier. Negative symbols never match, and ``patterns`` must end with one.
        """
        starts = np.arange(len(patterns))
        low = np.zeros_like(starts)
        high = np.full_like(starts, len(self.order))
        for depth in count():
            targets = patterns[starts + depth]
            prev_match_counts = high - low
            low = self._first_at_least(targets, depth, low, high)
            high = self._first_at_least(targets + 1, depth, low, high)
            is_active = low < high
            if depth >= prune_after:
                is_active[1:] &= (np.diff(starts) > 1) | (
                    prev_match_counts[1:] > (high - low)[:-1]
                )
            if not is_active.any():
                return
            starts = starts[is_active]
            low = low[is_active]
            high = high[is_active]
            yield Matches(depth + 1, starts, low, high)

    def _first_at_least(
        self, targets: np.ndarray, depth: int, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Find each target's lower bound by the next symbol, in ranges of suffixes that share ``depth`` symbols."""
        low, high = low.copy(), high.copy()
        active = np.flatnonzero(low < high)
        while len(active):
            middle = (low[active] + high[active]) >> 1
            is_less = self.symbols[self.order[middle] + depth] < targets[active]
            low[active[is_less]] = middle[is_less] + 1
            high[active[~is_less]] = middle[~is_less]
            active = active[low[active] < high[active]]
        return low
