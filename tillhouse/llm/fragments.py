"""Split texts into short overlapping fragments so that identical windows always get the same fragment anchor.

A window's *anchor* is a substring of just over half its length, determined only by the window's content; this is the
mod-minimizer of Groot Koerkamp and Pibiri (WABI 2024). Consecutive windows usually share an anchor, and each such run
forms a *fragment*. Partitioning fragments by anchor splits one global suffix sort into independent sorts.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tillhouse.llm.arrays import (
    GOLDEN_RATIO,
    extend_hashes,
    lengths_to_offsets,
    run_offsets,
    mix64,
)
from tillhouse.llm.texts import Texts

GRAM_BYTES = 8

# Number of windows processed per chunk, sized so that the working arrays fit in the CPU cache.
_STRETCH = 1 << 15


class Fragments(NamedTuple):
    """Each fragment spans ``windows`` windows from byte ``start`` of text ``owner``; ``anchor`` is a 64-bit hash."""

    owner: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray

    @classmethod
    def of(cls, texts: Texts, window: int) -> Fragments:
        """Split ``texts`` so that every window belongs to exactly one fragment."""
        chunks = [
            np.zeros((3, 0), np.int64),
            *map(np.stack, _find_minimizer_runs(texts.data, window)),
        ]
        starts, ends, anchors = np.concatenate(chunks, axis=1)

        # Every window in a run covers the run's last start byte, so any window that does not cross a text boundary
        # belongs to the text containing that byte.
        text_indices = np.searchsorted(texts.offsets, ends - 1, side="right") - 1
        starts = np.maximum(starts, texts.offsets[text_indices])
        window_counts = (
            np.minimum(ends, texts.offsets[text_indices + 1] - window + 1) - starts
        )
        return cls(
            text_indices, starts - texts.offsets[text_indices], window_counts, anchors
        ).select(window_counts > 0)

    def select(self, chosen: np.ndarray | slice) -> Fragments:
        return Fragments(*(column[chosen] for column in self))

    def content(self, texts: Texts, window: int) -> Texts:
        return extract_substrings(
            texts.data,
            texts.offsets[self.owner] + self.start,
            self.windows + window - 1,
        )


def extract_substrings(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> Texts:
    """Copy the given byte ranges out of ``data``. Intended for short ranges."""
    max_length = lengths.max(initial=1)
    rows = sliding_window_view(np.pad(data, (0, max_length)), max_length)[starts]
    return Texts(
        rows[np.arange(max_length) < lengths[:, None]], lengths_to_offsets(lengths)
    )


def _find_minimizer_runs(
    data: np.ndarray, window: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield half-open ranges of window starts that share an anchor, with its hash. Text boundaries are ignored."""
    grams_per_window = window - GRAM_BYTES + 1
    period = -(-grams_per_window // 2)
    anchor_bytes = window - period + 1
    for chunk_start in range(0, len(data) - window + 1, _STRETCH):
        chunk = data[chunk_start : chunk_start + _STRETCH + window - 1]
        grams = np.ndarray(
            len(chunk) - GRAM_BYTES + 1, "<u8", chunk, strides=(1,)
        ).copy()
        positions = np.arange(len(grams), dtype=np.uint32)
        min_positions = _sliding_minima(
            (grams + 1) * GOLDEN_RATIO >> 32 << 32 | positions, grams_per_window
        ).astype(np.uint32)
        anchors = min_positions - np.uint32(period) * (
            min_positions - positions[: len(min_positions)] >= period
        )

        runs = run_offsets(anchors)
        anchors = anchors[runs[:-1]].astype(np.intp)
        hashes = np.full(len(runs) - 1, GOLDEN_RATIO)
        for offset in (
            *range(0, anchor_bytes - GRAM_BYTES, GRAM_BYTES),
            anchor_bytes - GRAM_BYTES,
        ):
            hashes = extend_hashes(hashes, grams[anchors + offset])
        yield chunk_start + runs[:-1], chunk_start + runs[1:], mix64(hashes).view(
            np.int64
        )


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values
