"""Exact substring deduplication: use suffix sorting to remove passages that occur in an earlier document.

A *window* is a substring of ``window`` bytes in a document's UTF-8 text. A byte is removed if it is covered by a
window that also occurs in a document with a smaller ``doc_id``. See Lee et al., "Deduplicating Training Data Makes
Language Models Better" (ACL 2022).

1. Split the texts into anchored fragments. Shuffle only the anchor hashes to find anchors that occur in more than
   one document; only their fragments can contain a shared window.
2. Partition those fragments into collections of bounded size. To avoid skew, the fragments of a hot anchor are first
   split into individual windows, which are partitioned by their own hash.
3. Build each collection's BWT and LCP array column by column. Suffixes that share a full window sort next to each
   other, and all but those with the smallest ``doc_id`` are marked. Hashes are used only for routing; duplicates are
   confirmed by comparing bytes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, desc, expr, struct
from pyspark.sql.types import StructType
from zstandard import ZstdCompressor, ZstdDecompressor

from tillhouse.functions.sql import aliased_columns
from tillhouse.llm.arrays import (
    coverage_mask,
    list_array,
    merge_spans,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    run_offsets,
    mix64,
    segment_sums,
)
from tillhouse.llm.collection_bwt import sort_suffixes
from tillhouse.llm.fragments import GRAM_BYTES, Fragments, extract_substrings
from tillhouse.llm.shared_files import work_folder
from tillhouse.llm.tasks import (
    TEXT_HASH_SQL,
    SANITIZED_TEXT_SQL,
    Batches,
    Columns,
    batch_to_columns,
    repartition_and_sort,
    groups,
    map_batches,
    columns_to_numpy,
    pack_records_by_key,
    materialize_with_shuffle_cleanup,
    iter_text_blocks,
    prepare_text_rows,
    unpack,
)
from tillhouse.llm.texts import Texts
from tillhouse.sources.files import get_checkpoint_root

_BLOCK_BYTES = 4 << 20

_DOCUMENT_COLUMNS = {
    "doc_id": "bigint(doc_id)",
    "tag": TEXT_HASH_SQL,
    "text": SANITIZED_TEXT_SQL,
}


@dataclass(frozen=True)
class PartitionSizes:
    """Partition sizing and skew thresholds. These settings do not affect the results.

    A task compares the anchors of about ``text_per_bucket`` bytes, or sorts about ``fragments_per_collection``
    fragments, at a time. An anchor is treated as hot if it occurs in at least ``crowded_documents`` documents and is
    among the top ``most_crowded`` by document count. Hot anchors are broadcast.
    """

    text_per_bucket: int = 8 << 20
    fragments_per_collection: int = 60_000
    crowded_documents: int = 5000
    most_crowded: int = 1 << 20


def find_repeated_spans(
    docs: DataFrame, window: int = 50, sizes: PartitionSizes = PartitionSizes()
) -> DataFrame:
    """Return ``doc_id``, the text hash ``tag``, and ``starts`` and ``ends`` of possibly overlapping spans to remove."""
    if window < GRAM_BYTES:
        raise ValueError(f"a window needs at least {GRAM_BYTES} bytes")
    spark = docs.sparkSession
    valid_docs = docs.where("doc_id IS NOT NULL").select(
        *aliased_columns(**_DOCUMENT_COLUMNS)
    )
    [(total_bytes,)] = docs.selectExpr("coalesce(sum(octet_length(text)), 0)").collect()
    finder = _SharedAnchorFinder(
        window,
        sizes,
        _choose_partition_count(docs, total_bytes / sizes.text_per_bucket),
    )
    anchors_df = map_batches(
        _order_deterministically(prepare_text_rows(valid_docs, "doc_id", "tag")),
        finder.ask,
        _SharedAnchorFinder.QUESTIONS,
    )
    packed_shared_df = map_batches(
        repartition_and_sort(anchors_df, "bucket"),
        finder.answer,
        _SharedAnchorFinder.ANSWERS,
    )
    shared_df = _materialize_by_document(
        packed_shared_df, "doc_id long, key array<int>, crowd array<long>"
    )

    [(num_shared,)] = shared_df.selectExpr("coalesce(sum(size(key)), 0)").collect()
    hot_keys_df = (
        shared_df.where("array_max(crowd) > 0")
        .selectExpr("inline(arrays_zip(key, crowd))")
        .where("crowd > 0")
    )
    marker = _RepeatedWindowMarker(
        window,
        sizes,
        _choose_partition_count(docs, num_shared / sizes.fragments_per_collection),
        finder.buckets,
        hot_keys_df.orderBy(desc("crowd"))
        .limit(sizes.most_crowded)
        .toArrow()["key"]
        .to_numpy(),
        get_checkpoint_root(spark).qualified(),
    )
    candidate_docs = valid_docs.join(
        shared_df.selectExpr("doc_id", "key AS keys"), "doc_id"
    )
    fragments_df = map_batches(
        _order_deterministically(candidate_docs),
        marker.deal,
        _RepeatedWindowMarker.FRAGMENTS,
    )
    spans_df = map_batches(
        repartition_and_sort(fragments_df, "bucket"),
        marker.mark,
        _RepeatedWindowMarker.SPANS,
    )
    return _materialize_by_document(
        spans_df, "doc_id long, tag long, starts array<int>, ends array<int>"
    )


def _order_deterministically(docs: DataFrame) -> DataFrame:
    """Sort each partition so a retried task forms the same blocks, since a block's output depends on its documents."""
    return docs.sortWithinPartitions("doc_id", "tag")


def _materialize_by_document(packed_df: DataFrame, schema: str) -> DataFrame:
    """Regroup records packed by document bucket into one row per document, and materialize the result."""
    key_columns = [name for name in ("doc_id", "tag") if name in packed_df.columns]

    def regroup(batches: Batches) -> Iterator[Columns]:
        for bucket in groups(batches, "bucket"):
            yield pack_records_by_key(
                pa.concat_batches([unpack(batch) for batch in bucket]), *key_columns
            )

    return materialize_with_shuffle_cleanup(
        map_batches(repartition_and_sort(packed_df, "bucket"), regroup, schema)
    )


def remove_repeated_spans(
    docs: DataFrame, window: int = 50, sizes: PartitionSizes = PartitionSizes()
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the ``kept`` bytes and the removed ``spans`` for each input row.

    Spans are maximal, sorted and half-open. Windows are matched against the original input, and repeats within one
    ``doc_id`` do not trigger removal, so duplicate rows produce identical output. A text shorter than a window is
    unchanged, and a null text is treated as empty. Rows with a null ``doc_id`` are excluded from matching.
    """

    def remove_spans(batches: Batches) -> Iterator[Columns]:
        for block, texts in iter_text_blocks(batches):
            spans = _Spans.of(block, texts)
            deduplicated = _remove_masked_bytes(
                texts, coverage_mask(spans.starts, spans.ends, len(texts.data))
            )
            text_starts = texts.offsets[offsets_to_segment_ids(spans.offsets)]
            relative_spans = pa.StructArray.from_arrays(
                [spans.starts - text_starts, spans.ends - text_starts], ["start", "end"]
            )
            span_lists = list_array(relative_spans, spans.offsets)
            yield {
                "doc_id": block["doc_id"],
                "n_bytes": texts.lengths,
                "kept": deduplicated,
                "spans": span_lists,
            }

    joined_df = docs.select(*aliased_columns(**_DOCUMENT_COLUMNS)).join(
        find_repeated_spans(docs, window, sizes), ["doc_id", "tag"], "left"
    )
    return map_batches(
        joined_df,
        remove_spans,
        "doc_id long, n_bytes long, kept binary, spans array<struct<start long, end long>>",
    )


def drop_repeated_passages(
    docs: DataFrame, window: int = 50, sizes: PartitionSizes = PartitionSizes()
) -> DataFrame:
    """Deduplicate ``text`` as in :func:`remove_repeated_spans`, preserving all other columns.

    Spans are widened to UTF-8 character boundaries. Rows whose text is removed entirely are dropped; null and empty
    texts pass through unchanged.
    """

    def remove_spans(batches: Batches) -> Iterator[Columns]:
        for block, texts in iter_text_blocks(batches):
            spans = _Spans.of(block, texts)
            char_offsets = np.append(
                np.flatnonzero(texts.data & 0xC0 != 0x80), len(texts.data)
            )
            starts = char_offsets[
                np.searchsorted(char_offsets, spans.starts, side="right") - 1
            ]
            deduplicated = _remove_masked_bytes(
                texts,
                coverage_mask(
                    starts,
                    char_offsets[np.searchsorted(char_offsets, spans.ends)],
                    len(texts.data),
                ),
            )
            yield {"row": block["row"], "n_bytes": texts.lengths, "kept": deduplicated}

    # Empty the text in the row struct to avoid carrying it twice, but preserve nulls.
    rows = docs.select(
        struct("*").withField("text", expr("left(text, 0)")).alias("row"),
        *aliased_columns(**_DOCUMENT_COLUMNS),
    )
    joined_df = rows.join(
        find_repeated_spans(docs, window, sizes), ["doc_id", "tag"], "left"
    )
    schema = StructType(
        [rows.schema["row"], *StructType.fromDDL("n_bytes long, kept string")]
    )
    deduplicated_df = map_batches(joined_df, remove_spans, schema).where(
        "kept != '' OR n_bytes = 0"
    )
    return deduplicated_df.select(
        col("row").withField("text", concat("row.text", "kept")).alias("row")
    ).select("row.*")


class _Spans(NamedTuple):
    """Merged spans to remove, as byte positions in a block's data; ``offsets`` delimits the spans of each text."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, block: pa.RecordBatch, texts: Texts) -> _Spans:
        # Leave a one-byte gap between consecutive texts so that spans never merge across texts.
        padded_offsets = texts.offsets + np.arange(len(texts) + 1)
        shifts = np.repeat(
            padded_offsets[:-1], block["starts"].value_lengths().fill_null(0).to_numpy()
        )
        starts, ends = merge_spans(
            *(block[name].flatten().to_numpy() + shifts for name in ("starts", "ends"))
        )
        offsets = np.searchsorted(starts, padded_offsets)
        return cls(
            starts - offsets_to_segment_ids(offsets),
            ends - offsets_to_segment_ids(offsets),
            offsets,
        )


def _remove_masked_bytes(texts: Texts, is_removed: np.ndarray) -> pa.Array:
    return Texts(
        texts.data[~is_removed],
        lengths_to_offsets(segment_sums(~is_removed, texts.offsets)),
    ).to_arrow()


def _choose_partition_count(docs: DataFrame, estimate: float) -> int:
    """Round up a size-based partition count, raising it to use more cores if each partition still gets enough data."""
    return max(
        1,
        math.ceil(estimate),
        min(
            math.ceil(32 * estimate), docs.sparkSession.sparkContext.defaultParallelism
        ),
    )


def _hash_to_bucket(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Assign buckets from the high 32 bits of each hash; the low 32 bits are its ``key`` within the bucket."""
    return ((hashes.view(np.uint64) >> 32) % num_buckets).astype(np.int32)


@dataclass(frozen=True)
class _SharedAnchorFinder:
    """Finds the anchors that each document shares with another.

    Counts are pre-aggregated per block: the first document with an anchor carries the block's document count in
    ``holders``. The block's other documents with that anchor are already known to share it, so they are bucketed by
    ``doc_id`` instead, which keeps hot anchors from skewing a bucket.
    """

    QUESTIONS = "bucket int, key array<int>, doc_id array<long>, holders array<int>"
    ANSWERS = "bucket int, doc_id array<long>, key array<int>, crowd array<long>"

    window: int
    sizes: PartitionSizes
    buckets: int

    def ask(self, batches: Batches) -> Iterator[Columns]:
        for block, texts in iter_text_blocks(batches, _BLOCK_BYTES):
            fragments = Fragments.of(texts, self.window)
            order = np.argsort(fragments.anchor, kind="stable")
            order = order[
                run_offsets(fragments.anchor[order], fragments.owner[order])[:-1]
            ]
            runs = run_offsets(fragments.anchor[order])
            doc_counts = np.full(len(fragments.anchor), -1, np.int32)
            doc_counts[order], doc_counts[order[runs[:-1]]] = 0, np.diff(runs)

            distinct = fragments.select(doc_counts >= 0)
            doc_counts = doc_counts[doc_counts >= 0]
            doc_ids = block["doc_id"].to_numpy()[distinct.owner]
            bucket = _hash_to_bucket(
                np.where(
                    doc_counts > 0, distinct.anchor.view(np.uint64), mix64(doc_ids)
                ),
                self.buckets,
            )
            columns = {
                "bucket": bucket,
                "key": distinct.anchor.astype(np.int32),
                "doc_id": doc_ids,
                "holders": doc_counts,
            }
            yield pack_records_by_key(pa.record_batch(columns), "bucket")

    def answer(self, batches: Batches) -> Iterator[Columns]:
        """Yield each document's shared keys. One record per hot key also carries its document count in ``crowd``."""
        for bucket in groups(batches, "bucket"):
            records = pa.concat_batches([unpack(batch) for batch in bucket])
            keys, doc_counts = columns_to_numpy(records, "key", "holders")
            _, first_indices, inverse = np.unique(
                keys, return_index=True, return_inverse=True
            )
            totals = np.bincount(inverse, doc_counts)
            hot_key_counts = np.zeros(len(keys), np.int64)
            hot_key_counts[first_indices] = totals * (
                totals >= self.sizes.crowded_documents
            )
            results = records.select(["doc_id", "key"]).append_column(
                "crowd", pa.array(hot_key_counts)
            )
            yield _pack_by_document_bucket(
                results.filter((totals[inverse] > 1) | (doc_counts == 0)), self.buckets
            )


@dataclass(frozen=True)
class _RepeatedWindowMarker:
    """Partitions fragments into collections and marks their repeated windows.

    Empty ``content`` marks a fragment for removal in full, because its block has an identical fragment from an earlier
    document. Only the earlier fragment's content is shuffled, so a large group of duplicates cannot overload one task.
    """

    FRAGMENTS = """bucket int, doc_id array<long>, tag array<long>, start array<int>, length array<short>,
        has_content array<boolean>, contents binary"""
    SPANS = "bucket int, doc_id array<long>, tag array<long>, starts array<int>, ends array<int>"

    window: int
    sizes: PartitionSizes
    buckets: int
    document_buckets: int
    crowded: np.ndarray
    scratch_uri: str

    def deal(self, batches: Batches) -> Iterator[Columns]:
        for block, texts in iter_text_blocks(batches, _BLOCK_BYTES):
            fragments = Fragments.of(texts, self.window)
            fragments = fragments.select(
                _is_in(fragments.anchor.astype(np.int32), block["keys"].flatten())
            )
            for offset in range(
                0, len(fragments.owner), self.sizes.fragments_per_collection
            ):
                chunk = fragments.select(
                    slice(offset, offset + self.sizes.fragments_per_collection)
                )
                records = _build_fragment_records(
                    block, chunk.owner, chunk.start, chunk.content(texts, self.window)
                )
                is_hot = _is_in(
                    chunk.anchor.astype(np.int32), self.crowded
                ) & _has_content(records)
                yield self._address(records.filter(~is_hot), chunk.anchor[~is_hot])
                windows = self._single_windows(records.filter(is_hot))
                yield self._address(windows, Texts.of(windows["content"]).hashes())

    def _single_windows(self, records: pa.RecordBatch) -> pa.RecordBatch:
        contents = Texts.of(records["content"])
        counts = contents.lengths - self.window + 1
        row_indices = np.repeat(np.arange(len(records)), counts)
        window_offsets = concat_ranges(np.zeros_like(counts), counts)
        windows = extract_substrings(
            contents.data,
            contents.offsets[row_indices] + window_offsets,
            np.full(len(row_indices), self.window),
        )
        return _build_fragment_records(
            records,
            row_indices,
            records["start"].to_numpy()[row_indices] + window_offsets,
            windows,
        )

    def _address(self, records: pa.RecordBatch, hashes: np.ndarray) -> Columns:
        """Pack records and compress their contents per bucket, since fragments overlap and dominate the shuffle."""
        partition_hashes = np.where(
            _has_content(records),
            hashes.view(np.uint64),
            mix64(records["doc_id"].to_numpy()),
        )
        extra_columns = {
            "bucket": _hash_to_bucket(partition_hashes, self.buckets),
            "has_content": _has_content(records),
        }
        packed = pack_records_by_key(
            pa.record_batch(batch_to_columns(records) | extra_columns), "bucket"
        )
        contents = Texts.of(packed["content"].values)
        bucket_contents = Texts(
            contents.data, contents.offsets[packed["content"].offsets.to_numpy()]
        )
        return {
            **packed,
            "contents": list(
                map(ZstdCompressor(level=1).compress, bucket_contents.to_list())
            ),
        }

    def mark(self, batches: Batches) -> Iterator[Columns]:
        for bucket in groups(batches, "bucket"):
            buffered = []
            buffer_limit = 2 * self.sizes.fragments_per_collection
            for records in map(_decompress_records, bucket):
                if len(records) + sum(map(len, buffered)) > buffer_limit:
                    buffered, records = [], _strip_duplicate_contents(
                        pa.concat_batches([*buffered, records])
                    )
                    buffer_limit = max(buffer_limit, 2 * _has_content(records).sum())
                duplicates = records.filter(~_has_content(records))
                starts, lengths = columns_to_numpy(duplicates, "start", "length")
                yield self._spans(duplicates, starts, starts + lengths)
                buffered.append(records.filter(_has_content(records)))
            if len(collection := pa.concat_batches(buffered)):
                with work_folder(self.scratch_uri) as scratch_fs:
                    yield self._repeats(collection, scratch_fs)

    def _repeats(
        self, collection: pa.RecordBatch, scratch_fs: fs.FileSystem
    ) -> Columns:
        """Return the spans of the collection's fragments that are covered by windows from an earlier document."""
        contents, content_ids, min_doc_ids = _deduplicate_contents(collection)
        suffixes = sort_suffixes(contents, scratch_fs, shortest=self.window)
        group_starts = np.flatnonzero(suffixes.common < self.window)
        # Windows are indexed consecutively across strings; each string has window - 1 more bytes than windows.
        suffix_content_ids = offsets_to_segment_ids(contents.offsets)[suffixes.starts]
        window_min_doc_ids = np.empty(len(suffix_content_ids), np.int64)
        window_min_doc_ids[suffixes.starts - suffix_content_ids * (self.window - 1)] = (
            np.repeat(
                np.minimum.reduceat(min_doc_ids[suffix_content_ids], group_starts),
                np.diff(group_starts, append=len(suffix_content_ids)),
            )
        )

        counts = contents.lengths[content_ids] - self.window + 1
        first_window_ids = contents.offsets[content_ids] - content_ids * (
            self.window - 1
        )
        doc_ids, starts = columns_to_numpy(collection, "doc_id", "start")
        repeated = np.flatnonzero(
            window_min_doc_ids[concat_ranges(first_window_ids, counts)]
            < np.repeat(doc_ids, counts)
        )
        row_indices = np.repeat(np.arange(len(counts)), counts)[repeated]
        window_starts = concat_ranges(starts, counts)[repeated]
        runs = run_offsets(row_indices, repeated - np.arange(len(repeated)))
        doc_keys = collection.select(["doc_id", "tag"]).take(row_indices[runs[:-1]])
        return self._spans(
            doc_keys,
            window_starts[runs[:-1]],
            window_starts[runs[1:] - 1] + self.window,
        )

    def _spans(
        self, documents: pa.RecordBatch, starts: np.ndarray, ends: np.ndarray
    ) -> Columns:
        spans = {
            "doc_id": documents["doc_id"],
            "tag": documents["tag"],
            "starts": starts,
            "ends": ends,
        }
        return _pack_by_document_bucket(pa.record_batch(spans), self.document_buckets)


def _decompress_records(packed: pa.RecordBatch) -> pa.RecordBatch:
    records = unpack(packed)
    data = b"".join(map(ZstdDecompressor().decompress, packed["contents"].to_pylist()))
    lengths, has_content = columns_to_numpy(records, "length", "has_content")
    contents = Texts(
        np.frombuffer(data, np.uint8), lengths_to_offsets(lengths * has_content)
    )
    return records.drop_columns("has_content").append_column(
        "content", contents.to_arrow()
    )


def _is_in(keys: np.ndarray, value_set: np.ndarray | pa.Array) -> np.ndarray:
    return pc.is_in(keys, pa.array(value_set, pa.int32())).to_numpy(
        zero_copy_only=False
    )


def _has_content(records: pa.RecordBatch) -> np.ndarray:
    return Texts.of(records["content"]).lengths > 0


def _build_fragment_records(
    source: pa.RecordBatch, row_indices: np.ndarray, starts: np.ndarray, contents: Texts
) -> pa.RecordBatch:
    doc_keys = {name: source[name].take(row_indices) for name in ("doc_id", "tag")}
    return _strip_duplicate_contents(
        pa.record_batch(
            {
                **doc_keys,
                "start": starts,
                "length": contents.lengths,
                "content": contents.to_arrow(),
            }
        )
    )


def _deduplicate_contents(
    records: pa.RecordBatch,
) -> tuple[Texts, np.ndarray, np.ndarray]:
    """Return the distinct contents, each record's index into them, and the minimum ``doc_id`` for each content."""
    encoded = records["content"].dictionary_encode()
    content_ids = encoded.indices.to_numpy().astype(np.intp)
    min_doc_ids = np.full(len(encoded.dictionary), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, content_ids, records["doc_id"].to_numpy())
    return Texts.of(encoded.dictionary), content_ids, min_doc_ids


def _strip_duplicate_contents(records: pa.RecordBatch) -> pa.RecordBatch:
    _, content_ids, min_doc_ids = _deduplicate_contents(records)
    is_earliest_doc = records["doc_id"].to_numpy() == min_doc_ids[content_ids]
    contents = pc.if_else(
        is_earliest_doc, records["content"], pa.scalar(b"", records["content"].type)
    )
    return records.drop_columns("content").append_column("content", contents)


def _pack_by_document_bucket(records: pa.RecordBatch, num_buckets: int) -> Columns:
    bucket = _hash_to_bucket(mix64(records["doc_id"].to_numpy()), num_buckets)
    return pack_records_by_key(
        records.append_column("bucket", pa.array(bucket)), "bucket"
    )
