"""Run NumPy code on the partitions of a corpus in row blocks of bounded size."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from itertools import groupby, islice, pairwise
from operator import itemgetter
from threading import Event

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.llm.arrays import list_array, run_offsets
from tillhouse.llm.texts import Texts
from tillhouse.operators.sizing import repartition_small_input
from tillhouse.shipping import ship_library
from tillhouse.sources.files import materialize

type Batches = Iterator[pa.RecordBatch]

type Columns = Mapping[str, np.ndarray | pa.Array | list]

# Bytes of text processed per block. Temporary arrays use tens of times as much memory.
BLOCK_BYTES = 1 << 20

# Per-row overhead added to the text size, so that a block of empty texts is also bounded.
_ROW_BYTES = 128

_STALLED_SECONDS = 1.0

_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

SANITIZED_TEXT_SQL = "coalesce(make_valid_utf8(string(text)), '')"

# Distinguishes rows with the same doc_id but different text.
TEXT_HASH_SQL = f"xxhash64({SANITIZED_TEXT_SQL})"


def batch_to_columns(batch: pa.RecordBatch) -> dict[str, pa.Array]:
    return dict(zip(batch.schema.names, batch.columns, strict=True))


def columns_to_numpy(batch: pa.RecordBatch, *names: str) -> list[np.ndarray]:
    return [batch[name].to_numpy(zero_copy_only=False) for name in names]


def map_batches(
    rows: DataFrame,
    work: Callable[[Batches], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Apply ``mapInArrow`` with a function that yields columns by name. Columns not in ``schema`` are ignored.

    Several copies of a batch are in memory at once, so the batch size is capped unless the session already sets it.
    """
    spark = rows.sparkSession
    ship_library(spark)
    spark.conf.set(_MAX_BATCH_BYTES_CONF, spark.conf.get(_MAX_BATCH_BYTES_CONF, "16MB"))
    spark_schema = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    ).toNullable()
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(batches: Batches) -> Batches:
        for columns in work(batches):
            yield pa.record_batch(
                [pa.array(columns[field.name], field.type) for field in arrow_schema],
                schema=arrow_schema,
            )

    return rows.mapInArrow(partial(keep_reading, process_partition), spark_schema)


def keep_reading[T, R](
    work: Callable[[Iterator[T]], Iterable[R]], inputs: Iterator[T]
) -> Iterator[R]:
    """Yield the results of ``work(inputs)``, prefetching one input at a time while the consumer is stalled.

    This avoids a deadlock: a task's input and output share a socket. If both buffers fill up, some kernels never
    notify the writer that space is available again, and the task hangs until its input is read.
    """
    prefetched: deque[T] = deque()

    def iter_inputs() -> Iterator[T]:
        while (
            item := prefetched.popleft() if prefetched else next(inputs, None)
        ) is not None:
            yield item

    def prefetch_until(consumed: Event) -> None:
        while not consumed.wait(_STALLED_SECONDS):
            prefetched.extend(islice(inputs, 1))

    with ThreadPoolExecutor(1) as pool:
        for result in work(iter_inputs()):
            future = pool.submit(prefetch_until, consumed := Event())
            try:
                yield result
            finally:
                consumed.set()
            future.result()


def prepare_text_rows(docs: DataFrame, *carried: str | Column) -> DataFrame:
    """Select the ``carried`` columns and a sanitized, non-null ``text``, in enough partitions to use all cores."""
    return repartition_small_input(
        docs.select(*carried, expr(SANITIZED_TEXT_SQL).alias("text"))
    )


def iter_text_blocks(
    batches: Batches, block_bytes: int = BLOCK_BYTES
) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Split batches into ``(block, texts)`` pairs. A block exceeds ``block_bytes`` by at most one text."""
    for batch in batches:
        cumulative_bytes = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy() + np.int64(_ROW_BYTES)
        )
        for start, end in pairwise(run_offsets(cumulative_bytes // block_bytes)):
            block = batch.slice(start, end - start)
            yield block, Texts.of(block["text"])


def map_texts(
    docs: DataFrame,
    compute_columns: Callable[[Texts], Columns],
    schema: str,
    *,
    carried: Sequence[str | Column] = ("doc_id",),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return one row per document: the ``carried`` columns, then those ``compute_columns`` derives from the text."""

    def process_partition(batches: Batches) -> Iterator[Columns]:
        for block, texts in iter_text_blocks(batches, block_bytes):
            yield {**batch_to_columns(block), **compute_columns(texts)}

    rows = prepare_text_rows(docs, *carried)
    return map_batches(
        rows,
        process_partition,
        StructType([*rows.drop("text").schema, *StructType.fromDDL(schema)]),
    )


def filter_texts(
    docs: DataFrame,
    predicate: Callable[[Texts], np.ndarray],
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the rows whose text satisfies ``predicate``, preserving all columns."""
    row_struct = [struct("*").alias("row")]
    flagged_df = map_texts(
        docs,
        lambda texts: {"kept": predicate(texts)},
        "kept boolean",
        carried=row_struct,
        block_bytes=block_bytes,
    )
    return flagged_df.where("kept").select("row.*")


def materialize_with_shuffle_cleanup(rows: DataFrame) -> DataFrame:
    """Run :func:`materialize` with eager cleanup of shuffle files, which are not needed once the table is stored."""
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, True)
    try:
        return materialize(rows)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def repartition_and_sort(rows: DataFrame, key: str, *order: str | Column) -> DataFrame:
    """Shuffle and sort so that each key's rows are contiguous in one partition, as :func:`groups` requires."""
    return rows.repartition(key).sortWithinPartitions(key, *order)


def groups(batches: Batches, key: str) -> Iterator[Batches]:
    """Yield an iterator of batches for each run of consecutive rows with the same integer key."""

    def iter_keyed_slices() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            keys = batch[key].to_numpy()
            for start, end in pairwise(run_offsets(keys)):
                yield keys[start], batch.slice(start, end - start)

    for _, group in groupby(iter_keyed_slices(), itemgetter(0)):
        yield map(itemgetter(1), group)


def pack_records_by_key(records: pa.RecordBatch, *address: str) -> Columns:
    """Group by ``address``, collecting the other columns into lists, which Spark shuffles far faster than tiny rows."""
    records = records.take(np.lexsort(columns_to_numpy(records, *address)))
    offsets = run_offsets(*columns_to_numpy(records, *address))
    return {
        name: (
            column.take(offsets[:-1])
            if name in address
            else list_array(column, offsets)
        )
        for name, column in batch_to_columns(records).items()
    }


def unpack(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Flatten a batch packed by :func:`pack_records_by_key` into records, dropping the key columns."""
    list_columns = {
        name: column
        for name, column in batch_to_columns(batch).items()
        if pa.types.is_list(column.type)
    }
    return pa.record_batch(
        {name: column.flatten() for name, column in list_columns.items()}
    )
