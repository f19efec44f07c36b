"""Detect and remove training documents that overlap with a benchmark.

The corpus is split into shards of whole documents. Each task builds a word-level suffix array per shard and
binary-searches it for every suffix of every benchmark item, so the corpus is read once and never shuffled.

Words are runs of ASCII letters, ASCII digits and non-ASCII characters, with A to Z lowercased. An item's
*windows* are its n-grams of ``window`` words; a shorter item is a single window, and an item without words has none.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tillhouse.functions.sql import aliased_columns
from tillhouse.llm.arrays import (
    coverage_mask,
    offsets_to_segment_ids,
    concat_ranges,
    reduce_segments,
    segment_sums,
)
from tillhouse.llm.shared_files import open_location
from tillhouse.llm.suffix_array import Matches, SuffixArray
from tillhouse.llm.tasks import (
    SANITIZED_TEXT_SQL,
    Batches,
    Columns,
    filter_texts,
    map_batches,
    map_texts,
    iter_text_blocks,
    prepare_text_rows,
)
from tillhouse.llm.texts import Texts, build_byte_mask
from tillhouse.sources.files import materialize

WINDOW_WORDS = 10

SHARD_BYTES = 4 << 20

# Benchmarks above this size are written to shared storage and read in batches instead of being broadcast.
BROADCAST_BYTES = 32 << 20

_WORD_BYTES = build_byte_mask(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]")

_CONTAMINATION_SCHEMA = "n_words long, n_hit long, item_ids array<string>, longest_match long, match_start long"

type _Items = Callable[[], Iterable[pa.RecordBatch]]


class _WordSequence:
    """The words of several texts concatenated into one sequence, with a separator position after each text."""

    def __init__(self, texts: Texts) -> None:
        self.words = texts.lower_ascii().words(_WORD_BYTES)
        self.offsets = self.words.offsets + np.arange(len(texts) + 1)
        self.owners = offsets_to_segment_ids(self.offsets)

    def spell(self, symbols: np.ndarray, separators: np.ndarray | int) -> np.ndarray:
        return np.insert(symbols, self.words.offsets[1:], separators)

    def word_numbers(self, positions: np.ndarray) -> np.ndarray:
        return positions - self.offsets[self.owners[positions]]


class _Shard(_WordSequence):
    def __init__(self, texts: Texts) -> None:
        super().__init__(texts)
        self.suffixes = SuffixArray(
            self.spell(
                self.words.ids, len(self.words.vocabulary) + np.arange(len(texts))
            )
        )

    def search(self, items: _WordSequence, all_up_to: int = 1) -> Iterator[Matches]:
        shard_word_ids = pc.index_in(
            items.words.vocabulary.to_arrow(), self.words.vocabulary.to_arrow()
        ).fill_null(-1)
        return self.suffixes.search(
            items.spell(shard_word_ids.to_numpy()[items.words.ids], -1), all_up_to
        )


@dataclass(frozen=True)
class _ContaminationDetector:
    items: _Items
    window: int

    def inspect(self, texts: Texts) -> Columns:
        shard = _Shard(texts)
        match_lengths = np.zeros(len(shard.owners), np.int64)
        item_ids_by_doc: list[set[str]] = [set() for _ in range(len(texts))]
        for block, item_texts in iter_text_blocks(self.items()):
            item_ids = block["item_id"].to_pylist()
            for item_index, doc_indices in self._mark(
                shard, _WordSequence(item_texts), match_lengths
            ):
                for doc_index in doc_indices:
                    item_ids_by_doc[doc_index].add(item_ids[item_index])

        positions = np.flatnonzero(match_lengths)
        max_lengths = reduce_segments(np.maximum, match_lengths, shard.offsets)
        best_positions = positions[
            match_lengths[positions] == max_lengths[shard.owners[positions]]
        ]
        doc_indices, first_indices = np.unique(
            shard.owners[best_positions], return_index=True
        )
        match_start = np.zeros_like(max_lengths)
        match_start[doc_indices] = shard.word_numbers(best_positions[first_indices])
        return {
            "n_words": shard.words.counts,
            "n_hit": segment_sums(
                coverage_mask(
                    positions, positions + match_lengths[positions], len(match_lengths)
                ),
                shard.offsets,
            ),
            "item_ids": [sorted(item_ids - {None}) for item_ids in item_ids_by_doc],
            "longest_match": max_lengths,
            "match_start": pa.array(match_start, mask=max_lengths == 0),
        }

    def _mark(
        self, shard: _Shard, items: _WordSequence, match_lengths: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield ``(item index, document indices)`` for matches of at least one window.

        Also updates ``match_lengths`` in place with the longest such match starting at each position.
        """
        window_sizes = np.minimum(items.words.counts, self.window)[items.owners]
        for length, starts, low, high in shard.search(items, self.window):
            is_hit = length >= window_sizes[starts]
            range_starts, unique_indices = np.unique(low[is_hit], return_index=True)
            positions = shard.suffixes.order[
                concat_ranges(range_starts, high[is_hit][unique_indices] - range_starts)
            ]
            match_lengths[positions] = np.maximum(match_lengths[positions], length)
            window_matches = np.column_stack([items.owners[starts], low, high])[
                length == window_sizes[starts]
            ]
            for item_index, start, end in np.unique(window_matches, axis=0):
                yield item_index, np.unique(
                    shard.owners[shard.suffixes.order[start:end]]
                )


def _make_benchmark_reader(benchmark: DataFrame) -> _Items:
    """Return a function that any task can call to iterate over the benchmark items."""
    items = benchmark.select(
        *aliased_columns(item_id="string(item_id)", text=SANITIZED_TEXT_SQL)
    )
    [(size_bytes,)] = items.selectExpr(
        "coalesce(sum(octet_length(concat_ws('', item_id, text)) + 8), 0)"
    ).collect()
    if size_bytes > BROADCAST_BYTES:
        return partial(
            _read_items, [unquote(uri) for uri in materialize(items).inputFiles()]
        )
    broadcast_table = items.sparkSession.sparkContext.broadcast(
        items.toArrow().combine_chunks()
    )
    return lambda: broadcast_table.value.to_batches()


def _read_items(files: Iterable[str]) -> Batches:
    for filesystem, path in map(open_location, files):
        with pq.ParquetFile(path, filesystem=filesystem) as file:
            yield from file.iter_batches(batch_size=1024, use_threads=False)


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Count the words in each row that are covered by a window of ``benchmark`` (columns ``item_id`` and ``text``).

    Returns ``doc_id``, ``n_words``, ``n_hit``, the sorted distinct ``item_ids`` as strings, and the document's
    ``longest_match`` in words with its first ``match_start`` (0 and null if it has no hit). A null text has no words.
    Items with a null ID still produce hits but are omitted from ``item_ids``.
    """
    return map_texts(
        docs,
        _ContaminationDetector(_make_benchmark_reader(benchmark), window).inspect,
        _CONTAMINATION_SCHEMA,
        block_bytes=SHARD_BYTES,
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Return the rows in which :func:`find_contamination` finds no hit, preserving all columns."""
    detector = _ContaminationDetector(_make_benchmark_reader(benchmark), window)
    return filter_texts(
        docs, lambda texts: detector.inspect(texts)["n_hit"] == 0, SHARD_BYTES
    )


def find_longest_matches(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Find the longest exact match across all shards for each item that shares a word with the corpus.

    Returns ``item_id``, the match length ``n_matched`` in words, its ``item_start``, and the ``doc_id`` and
    ``doc_start`` of an arbitrary occurrence. Ties in length go to the match that starts earliest in the item.
    """
    read_benchmark = _make_benchmark_reader(benchmark)

    def search_shards(batches: Batches) -> Iterator[Columns]:
        for doc_block, texts in iter_text_blocks(batches, SHARD_BYTES):
            shard = _Shard(texts)
            for item_block, item_texts in iter_text_blocks(read_benchmark()):
                items = _WordSequence(item_texts)
                lengths, item_positions, shard_positions = np.zeros(
                    (3, len(item_block)), np.int64
                )
                for length, starts, low, _ in shard.search(items):
                    matched_items, first_indices = np.unique(
                        items.owners[starts], return_index=True
                    )
                    lengths[matched_items], item_positions[matched_items] = (
                        length,
                        starts[first_indices],
                    )
                    shard_positions[matched_items] = shard.suffixes.order[
                        low[first_indices]
                    ]
                matched_items = np.flatnonzero(lengths)
                yield {
                    "item_id": item_block["item_id"].take(matched_items),
                    "n_matched": lengths[matched_items],
                    "item_start": items.word_numbers(item_positions[matched_items]),
                    "doc_id": doc_block["doc_id"].take(
                        shard.owners[shard_positions[matched_items]]
                    ),
                    "doc_start": shard.word_numbers(shard_positions[matched_items]),
                }

    schema = (
        "item_id string, n_matched long, item_start long, doc_id long, doc_start long"
    )
    location_columns = "item_start, doc_id, doc_start"
    by_item = map_batches(
        prepare_text_rows(docs, "doc_id"), search_shards, schema
    ).groupBy("item_id")
    best_matches = by_item.agg(
        *aliased_columns(
            best=f"min_by(struct(n_matched, {location_columns}), struct(-n_matched, {location_columns}))"
        )
    )
    return best_matches.select("item_id", "best.*")
