"""Pack tokenised documents into training sequences using best-fit decreasing bin packing.

Only documents longer than a sequence are split. See Ding et al., "Fewer Truncations Improve Language Modeling"
(ICML 2024). The segment tree is indexed by free capacity, so its size does not grow with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_sort, col, collect_list, struct

from tillhouse.llm.arrays import list_array, lengths_to_offsets, concat_ranges
from tillhouse.llm.tasks import (
    Batches,
    Columns,
    batch_to_columns,
    map_batches,
    columns_to_numpy,
    iter_text_blocks,
    prepare_text_rows,
)
from tillhouse.llm.token_ids import TOKEN_ID, Encoder
from tillhouse.operators.ordering import number_rows_without_shuffle
from tillhouse.sources.files import Location, materialize

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"


class PlacementRun(NamedTuple):
    """A run of equal-length pieces assigned to ``sequences`` in order, ``each`` per sequence, from ``offset``."""

    sequences: range
    each: int
    offset: int


class BestFitPacker:
    """Indexes open sequences by free capacity, with a segment tree that tracks which capacities are available."""

    def __init__(self, capacity: int) -> None:
        self.capacity = capacity
        self.opened = 0
        self._first_leaf = 1 << capacity.bit_length()
        self._occurs = [False] * (2 * self._first_leaf)
        self._with_room: dict[int, list[range]] = {}

    def place(self, length: int) -> tuple[int, int]:
        """Place a piece in the fullest sequence it fits, or a new one, and return the sequence ID and offset."""
        [run] = self.place_all(length, 1)
        return run.sequences[0], run.offset

    def place_all(self, length: int, count: int) -> list[PlacementRun]:
        """Place ``count`` pieces as if one at a time, updating sequences with identical placements as one range."""
        runs = []
        while count:
            free_capacity = self._tightest(length) or self.capacity
            pieces_per_sequence = min(count, free_capacity // length)
            sequences = self._take(free_capacity, count // pieces_per_sequence)
            self._put(free_capacity - pieces_per_sequence * length, sequences)
            runs.append(
                PlacementRun(
                    sequences, pieces_per_sequence, self.capacity - free_capacity
                )
            )
            count -= pieces_per_sequence * len(sequences)
        return runs

    def _take(self, free_capacity: int, limit: int) -> range:
        """Pop up to ``limit`` sequences with the given free capacity, in LIFO order."""
        if free_capacity == self.capacity:
            self.opened += limit
            return range(self.opened - limit, self.opened)
        latest = self._with_room[free_capacity].pop()
        self._refresh(free_capacity)
        self._put(free_capacity, latest[:-limit])
        return latest[-limit:][::-1]

    def _put(self, free_capacity: int, sequences: range) -> None:
        if free_capacity and sequences:
            self._with_room.setdefault(free_capacity, []).append(sequences)
            self._refresh(free_capacity)

    def _tightest(self, length: int) -> int | None:
        """Find the smallest free capacity >= ``length``: ascend to the next marked subtree, then descend leftmost."""
        node = self._first_leaf + length
        while not self._occurs[node]:
            while node & 1:
                node >>= 1
            if node == 0:
                return None
            node += 1
        while node < self._first_leaf:
            node = 2 * node if self._occurs[2 * node] else 2 * node + 1
        return node - self._first_leaf

    def _refresh(self, free_capacity: int) -> None:
        node = self._first_leaf + free_capacity
        is_available = bool(self._with_room[free_capacity])
        while node and self._occurs[node] != is_available:
            self._occurs[node] = is_available
            is_available = is_available or self._occurs[node ^ 1]
            node >>= 1


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_file: Location,
    capacity: int,
    *,
    eos_id: int = 0,
    with_ids: bool = True,
) -> DataFrame:
    """Tokenise each row, append ``eos_id`` and split into ``capacity``-token pieces; only the first may be shorter.

    Each piece has ``doc_id``, its index ``piece``, ``start`` and ``length`` in tokens, the checksum ``ids_crc32`` and,
    if ``with_ids`` is set, its token ``ids``. A null or empty text produces only the EOS token.
    """
    encoder = Encoder(tokenizer_file)
    eos_bytes = np.array(eos_id, TOKEN_ID).tobytes()

    def split_documents(batches: Batches) -> Iterator[Columns]:
        for block, texts in iter_text_blocks(batches, 4 << 20):
            encoded = encoder.encode(texts).wrap(after=eos_bytes)
            token_ids, doc_lengths = (
                encoded.data.view(TOKEN_ID),
                encoded.lengths // TOKEN_ID.itemsize,
            )
            counts = -(-doc_lengths // capacity)
            doc_idx = np.repeat(np.arange(len(texts)), counts)
            piece_idx = concat_ranges(np.zeros_like(counts), counts)
            ends = doc_lengths[doc_idx] - (counts[doc_idx] - 1 - piece_idx) * capacity
            lengths = np.minimum(ends, capacity)
            offsets = lengths_to_offsets(lengths)
            yield {
                "doc_id": block["doc_id"].take(doc_idx),
                "piece": piece_idx,
                "start": ends - lengths,
                "length": lengths,
                "ids_crc32": [
                    crc32(piece) for piece in np.split(token_ids, offsets[1:-1])
                ],
                "ids": list_array(token_ids, offsets),
            }

    return map_batches(
        prepare_text_rows(docs, "doc_id"),
        split_documents,
        _PIECE_SCHEMA + (", ids array<int>" if with_ids else ""),
    )


def pack_pieces(
    pieces: DataFrame, capacity: int, *, pool_pieces: int = 100_000
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to the result of :func:`tokenize_and_split`.

    Runs best-fit decreasing over all pieces, longest first with ties broken by ``doc_id``. The packing depends only on
    the histogram of piece lengths, so it is planned from at most ``capacity`` counts, and each piece looks up its
    placement by row number. Tasks sort partitions of about ``pool_pieces`` rows; this size does not affect the result.
    """
    pieces_df = materialize(pieces)
    packer = BestFitPacker(capacity)
    length_counts = sorted(pieces_df.groupBy("length").count().collect(), reverse=True)
    runs = [
        run
        for length, count in length_counts
        for run in packer.place_all(length, count)
    ]
    plan = np.array(
        [
            (run.sequences.start, run.sequences.step, run.each, run.offset)
            for run in runs
        ],
        np.int64,
    )
    run_starts = lengths_to_offsets(
        np.array([len(run.sequences) * run.each for run in runs], np.int64)
    )

    def assign_sequences(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            row_numbers, lengths = columns_to_numpy(batch, "_number", "length")
            run_idx = np.searchsorted(run_starts, row_numbers, side="right") - 1
            first_id, step, pieces_per_sequence, offset = plan[run_idx].T
            seq_idx, slot = np.divmod(
                row_numbers - run_starts[run_idx], pieces_per_sequence
            )
            yield {
                **batch_to_columns(batch),
                "sequence_id": first_id + step * seq_idx,
                "offset": offset + slot * lengths,
            }

    num_partitions = max(1, -(-int(run_starts[-1]) // pool_pieces))
    sort_cols = ["_room", "doc_id", "piece", "ids_crc32"]
    partitioned_df = pieces_df.withColumn(
        "_room", capacity - col("length")
    ).repartitionByRange(num_partitions, *sort_cols)
    numbered_df = number_rows_without_shuffle(
        partitioned_df, sort_cols, "_number", after=-1
    ).drop("_room")
    return map_batches(
        numbered_df,
        assign_sequences,
        f"{pieces_df.schema.toDDL()}, sequence_id long, offset long",
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence: its ``ids``, plus its pieces' ``doc_ids`` and ``offsets`` for attention masks."""
    sorted_pieces = array_sort(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    columns = [
        "sequence_id",
        "flatten(pieces.ids) AS ids",
        "pieces.doc_id AS doc_ids",
        "pieces.offset AS offsets",
    ]
    return packed_df.groupBy("sequence_id").agg(sorted_pieces).selectExpr(*columns)
