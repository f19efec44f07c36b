"""External-memory suffix sorting for a string collection, column by column, using only sequential file reads.

Each step inserts the next longer suffix of every string, which adds one symbol per string to the collection's
Burrows-Wheeler transform (BWT) and one entry to its longest common prefix (LCP) array. The step streams the
previous step's file, merges in the new entries and writes the next file. The same scan uses last-to-first (LF)
mapping to compute the ranks of the next suffixes and their LCPs with their neighbours. See Bauer, Cox, Rosone and
Sciortino, "Lightweight LCP Construction for Next-Generation Sequencing Datasets" (WABI 2012).

Strings are left-aligned and columns are processed from right to left. Shorter strings are therefore added later,
which minimises how often their entries are copied between files.

Each file *entry* represents one suffix: the low byte is the preceding symbol, and the remaining bits are the
length of its LCP with the previous suffix in sorted order.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs

from tillhouse.llm.texts import Texts

# Sentinel preceding each string. This byte never occurs in UTF-8 and must not appear in the input.
NO_SYMBOL = 255

# Number of entries held in memory at once.
PAGE_ENTRIES = 1 << 17

_ALPHABET = np.arange(NO_SYMBOL + 1, dtype=np.uint8)


class SortedSuffixes(NamedTuple):
    """Suffixes in ascending order, with ties broken by string index.

    ``starts`` holds offsets into the collection's data. ``common`` holds each suffix's LCP with its predecessor in
    the full suffix array, even if that predecessor is not included here.
    """

    starts: np.ndarray
    preceding: np.ndarray
    common: np.ndarray


class _StepUpdates(NamedTuple):
    """File updates for one step: the ranks to insert and the ranks whose LCP must be set, both sorted."""

    inserted: np.ndarray
    revised: np.ndarray
    common: np.ndarray

    def with_empty_suffixes(self, ranks: np.ndarray) -> _StepUpdates:
        """Prepend updates for empty suffixes, which sort first and have an LCP of 0."""
        lcp = np.zeros(len(ranks), self.common.dtype)
        return _StepUpdates(
            np.append(ranks, self.inserted),
            np.append(ranks, self.revised),
            np.append(lcp, self.common),
        )


def sort_suffixes(
    strings: Texts, temp_fs: fs.FileSystem, shortest: int = 0
) -> SortedSuffixes:
    """Sort the suffixes of at least ``shortest`` bytes (one must exist), using ``temp_fs`` for temporary files."""
    max_length = int(strings.lengths.max())
    entry_dtype = np.dtype(np.uint16 if max_length < 255 else np.uint32)
    empty = np.zeros(0, np.int64)
    active_ids = empty
    updates = _StepUpdates(empty, empty, empty.astype(entry_dtype))
    ranks = empty
    starts = empty
    symbol_counts = np.zeros(NO_SYMBOL + 1, np.int64)

    temp_fs.open_output_stream(_file_name(max_length + 1)).close()
    for column in range(max_length, -1, -1):
        eligible_ids = np.flatnonzero(strings.lengths >= column)
        new_ranks = np.flatnonzero(strings.lengths[eligible_ids] == column)
        active_ids = np.append(eligible_ids[new_ranks], active_ids)
        updates = updates.with_empty_suffixes(new_ranks)
        new_starts = strings.offsets[active_ids] + column
        symbols = (
            strings.data[new_starts - 1]
            if column
            else np.full(len(active_ids), NO_SYMBOL, np.uint8)
        )
        symbol_counts += np.bincount(symbols, minlength=len(symbol_counts))
        if max_length - column >= shortest:
            is_tracked = strings.lengths[active_ids] - column >= shortest
            ranks, starts = _merge_tracked_suffixes(
                ranks, starts, updates.inserted, new_starts, is_tracked
            )

        lf_mapping = _LastToFirst(
            np.sum(strings.lengths >= column - 1)
            + np.cumsum(symbol_counts)
            - symbol_counts,
            entry_dtype,
        )
        with (
            temp_fs.open_input_stream(_file_name(column + 1)) as source,
            temp_fs.open_output_stream(_file_name(column)) as sink,
        ):
            for page, is_new in _merge(source, updates, symbols, symbol_counts.sum()):
                sink.write(page)
                lf_mapping.scan(page, is_new)
        temp_fs.delete_file(_file_name(column + 1))
        active_ids = active_ids[np.argsort(symbols, kind="stable")]
        updates = lf_mapping.changes()

    with temp_fs.open_input_stream(_file_name(0)) as final_file:
        entries = np.concatenate(
            list(_read_entries_at_ranks(final_file, ranks, entry_dtype))
        )
    temp_fs.delete_file(_file_name(0))
    return SortedSuffixes(starts, entries.astype(np.uint8), entries >> 8)


def _file_name(column: int) -> str:
    return f"from-column-{column}"


def _merge_tracked_suffixes(
    ranks: np.ndarray,
    starts: np.ndarray,
    inserted: np.ndarray,
    new_starts: np.ndarray,
    is_tracked: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Merge in the new suffixes selected by ``is_tracked``, shifting each existing rank by the insertions before it."""
    positions = np.searchsorted(ranks, inserted - np.arange(len(inserted)))
    shifted = ranks + np.repeat(
        np.arange(len(positions) + 1), np.diff(positions, prepend=0, append=len(ranks))
    )
    positions = positions[is_tracked]
    return np.insert(shifted, positions, inserted[is_tracked]), np.insert(
        starts, positions, new_starts[is_tracked]
    )


def _locate_ranks_in_page(ranks: np.ndarray, first: int) -> tuple[slice, np.ndarray]:
    """Return the slice of sorted ``ranks`` in the page starting at rank ``first``, and their in-page positions."""
    rank_slice = slice(*np.searchsorted(ranks, [first, first + PAGE_ENTRIES]))
    return rank_slice, ranks[rank_slice] - first


def _merge(
    source: pa.NativeFile, updates: _StepUpdates, symbols: np.ndarray, size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each page of the next file with a mask of its newly inserted entries."""
    entry_dtype = updates.common.dtype
    for page_start in range(0, size, PAGE_ENTRIES):
        page = np.empty(min(PAGE_ENTRIES, size - page_start), entry_dtype)
        rank_slice, positions = _locate_ranks_in_page(updates.inserted, page_start)
        is_new = np.zeros(len(page), bool)
        is_new[positions] = True
        page[~is_new] = np.frombuffer(
            source.read((len(page) - len(positions)) * entry_dtype.itemsize),
            entry_dtype,
        )
        page[positions] = symbols[rank_slice]
        rank_slice, positions = _locate_ranks_in_page(updates.revised, page_start)
        page[positions] = page[positions] & 255 | updates.common[rank_slice] << 8
        yield page, is_new


def _read_entries_at_ranks(
    file: pa.NativeFile, ranks: np.ndarray, dtype: np.dtype
) -> Iterator[np.ndarray]:
    for page_start in range(0, ranks[-1] + 1, PAGE_ENTRIES):
        yield np.frombuffer(file.read(PAGE_ENTRIES * dtype.itemsize), dtype)[
            _locate_ranks_in_page(ranks, page_start)[1]
        ]


class _LastToFirst:
    """Computes the next step's updates by applying LF mapping to the pages of the current file.

    Suffixes that start with a symbol have the same order as that symbol's occurrences in the BWT. The LCP of two
    adjacent ones is one plus the minimum LCP between the corresponding occurrences.
    """

    def __init__(self, first_ranks: np.ndarray, entry_dtype: np.dtype) -> None:
        self._next_ranks = first_ranks
        # Upper bound on the LCP between each symbol's previous and next occurrences; 0 until the symbol is first seen.
        self._carried = np.zeros(len(first_ranks), entry_dtype)
        self._found: list[tuple[np.ndarray, ...]] = []

    def scan(self, page: np.ndarray, is_new: np.ndarray) -> None:
        symbols = page.astype(np.uint8)
        sort_order = np.argsort(symbols, kind="stable")
        bounds = np.searchsorted(symbols, _ALPHABET, sorter=sort_order)
        unique_symbols = np.flatnonzero(np.diff(bounds))
        bucket_starts = bounds[unique_symbols]
        bucket_ends = bounds[unique_symbols + 1]

        # Inserting a suffix updates its own LCP and that of its successor, which may be on a later page.
        is_new = is_new.take(sort_order[: bounds[-1]])
        needs_update = is_new.copy()
        needs_update[1:] |= is_new[:-1]
        needs_update[bucket_starts] = True
        update_indices = np.flatnonzero(needs_update)
        update_offsets = np.searchsorted(update_indices, bucket_starts)

        starts = sort_order[update_indices - 1] + 1
        starts[update_offsets] = 0
        starts = np.concatenate([starts, sort_order[bucket_ends - 1] + 1, [0]])
        ends = np.concatenate(
            [sort_order[update_indices], np.full(len(unique_symbols) + 1, len(page))]
        )
        lcp, tail_lcp, [page_lcp] = np.split(
            _lcp_after_extension(page, starts, ends), [len(update_indices), -1]
        )
        lcp[update_offsets] = np.minimum(
            lcp[update_offsets], self._carried[unique_symbols]
        )
        np.minimum(self._carried, page_lcp, out=self._carried)
        self._carried[unique_symbols] = tail_lcp

        update_counts = np.diff(update_offsets, append=len(update_indices))
        ranks = update_indices + np.repeat(
            self._next_ranks[unique_symbols] - bucket_starts, update_counts
        )
        self._next_ranks[unique_symbols] += bucket_ends - bucket_starts
        self._found.append(
            (
                np.repeat(_ALPHABET[unique_symbols], update_counts),
                ranks,
                lcp,
                is_new[update_indices],
            )
        )

    def changes(self) -> _StepUpdates:
        symbols, *columns = map(np.concatenate, zip(*self._found, strict=True))
        sort_order = np.argsort(symbols, kind="stable")
        ranks, lcp, is_new = (column.take(sort_order) for column in columns)
        return _StepUpdates(ranks[is_new], ranks, lcp)


def _lcp_after_extension(
    page: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return one plus the minimum LCP in each inclusive range, treating the position past the page as unbounded."""
    padded = np.append(page, np.full(2, np.iinfo(page.dtype).max - 256, page.dtype))
    minima = np.minimum(padded.take(starts), padded.take(ends))
    # Process long ranges in descending order so the gaps between them are empty and add no work to reduceat.
    long_ranges = np.flatnonzero(ends - starts > 1)[::-1]
    minima[long_ranges] = np.minimum.reduceat(
        padded, np.column_stack([starts[long_ranges], ends[long_ranges] + 1]).ravel()
    )[::2]
    return (minima >> 8) + 1
