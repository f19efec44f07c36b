"""Helpers for reading tables as streams and writing streams to tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from tillhouse.sources.files import Location, SharedPath, scratch_scope
from tillhouse.sources.stored import KeyedTable
from tillhouse.sources.tables import SCHEMAS, find_table, get_table_path
from tillhouse.sources.warehouse import Warehouse

CHECKPOINT_FOLDER = "checkpoints"
TABLE_FOLDER = "live"

STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STORE = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@dataclass(frozen=True)
class Pace:
    """Trigger and rate limit settings for a stream.

    Attributes:
        files_per_batch: maximum number of source files per micro-batch; defaults to all available files.
        interval: processing-time interval, such as ``"1 minute"``; if unset, the stream stops once it has caught up.
    """

    files_per_batch: int | None = None
    interval: str | None = None


DEFAULT_TRIGGER = Pace()


def _build_stream_reader(
    spark: SparkSession, schema: str, trigger: Pace
) -> DataStreamReader:
    reader = spark.readStream.schema(schema)
    return (
        reader.option("maxFilesPerTrigger", trigger.files_per_batch)
        if trigger.files_per_batch
        else reader
    )


def read_stream(
    spark: SparkSession,
    base_dir: Location,
    name: str,
    trigger: Pace,
    schema: str | None = None,
) -> DataFrame:
    """Stream the table's files, oldest first, using its declared schema by default."""
    # A glob pattern allows the path to be either a single file or a directory.
    return _build_stream_reader(spark, schema or SCHEMAS[name], trigger).parquet(
        get_table_path(base_dir, f"{{{name}}}")
    )


def read_fact_stream(
    spark: SparkSession, source: Location | Warehouse, trigger: Pace, is_resuming: bool
) -> DataFrame:
    """Stream sales facts from a directory, or from a warehouse's seed data and subsequent appends.

    A warehouse's appended files must be retained until the stream has read them. Its dimensions grow with
    every load but are only read at stream startup, so rerun the stream after each load.
    """
    if not isinstance(source, Warehouse):
        return read_stream(spark, source, "fact_sales", trigger)
    if trigger.interval:
        raise ValueError(
            "follow a warehouse without an interval, by running the stream after each load"
        )
    fact_table = source.facts()
    if not is_resuming and not all(
        fact_table.place(label).exists() for label in fact_table.labels()
    ):
        raise ValueError(
            "a new stream cannot follow a warehouse whose earlier appends have been expired"
        )
    appended_df = _build_stream_reader(spark, SCHEMAS["fact_sales"], trigger).parquet(
        (fact_table.place("*") / "*.parquet").uri
    )
    if source.seed is None or find_table(spark, source.seed, "fact_sales") is None:
        return appended_df
    return read_fact_stream(spark, source.seed, trigger, is_resuming).unionByName(
        appended_df
    )


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store for streams started in this context, unless a provider is already configured."""
    if spark.conf.get(STATE_STORE_SETTING, None) is not None:
        yield
        return
    spark.conf.set(STATE_STORE_SETTING, ROCKSDB_STORE)
    try:
        yield
    finally:
        spark.conf.unset(STATE_STORE_SETTING)


def run_stream(
    stream_df: DataFrame,
    root: SharedPath,
    name: str,
    trigger: Pace,
    write_batch: Callable[[DataFrame, str], object],
    is_committed: Callable[[str], bool],
) -> None:
    """Run the stream, calling ``write_batch(batch_df, label)`` for each micro-batch not yet committed.

    On restart, Spark replays an interrupted micro-batch with the same label. The checkpoint is stored under
    ``root`` alongside the tables, so both are retained or deleted together.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        label = f"{name}-{batch_id:09d}"
        if is_committed(label):
            # Force evaluation with a no-op write: Spark only commits state for fully computed micro-batches.
            batch_df.write.format("noop").mode("append").save()
        else:
            with scratch_scope(root.spark):
                write_batch(batch_df, label)

    trigger_options = (
        {"processingTime": trigger.interval}
        if trigger.interval
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger_options)
    )
    query = writer.start(checkpointLocation=(root / CHECKPOINT_FOLDER / name).uri)
    try:
        query.awaitTermination()
    finally:
        query.stop()


@dataclass(frozen=True)
class LiveTable:
    """A stored table with one row per key, maintained by upserts from a streaming aggregation."""

    name: str
    schema: str
    key: tuple[str, ...]

    def _stored(self, root: SharedPath) -> KeyedTable:
        return KeyedTable(root / TABLE_FOLDER / self.name, self.schema, self.key)

    def has_run(self, root: SharedPath) -> bool:
        return (root / CHECKPOINT_FOLDER / self.name).exists()

    def read(self, spark: SparkSession, out_dir: Location) -> DataFrame:
        """Read the table as of the last completed micro-batch. Safe to call from any session while the stream runs."""
        return self._stored(SharedPath(spark, out_dir)).read()

    def maintain(
        self, aggregated_df: DataFrame, root: SharedPath, trigger: Pace
    ) -> DataFrame:
        table = self._stored(root)
        run_stream(aggregated_df, root, self.name, trigger, table.upsert, table.has)
        return table.read()
