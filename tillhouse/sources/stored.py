"""Parquet tables with atomic, idempotent writes that are safe to retry after a crash.

Each write has a label identifying its unit of work, such as a load or a micro-batch. Data is written to a hidden
staging folder and renamed into place when complete, so readers never see partial output. Writes with an existing
label are skipped, and nothing is overwritten. Each table supports only one writer at a time.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import lit, row_number
from pyspark.sql.types import StructType

from tillhouse.sources.files import SharedPath, expire
from tillhouse.sources.tables import create_small_df, union_all

# Folder suffix marking a keyed table write as a full snapshot rather than a delta.
_WHOLE = ".whole"


class _StoredTable:
    """A folder of labelled writes, on top of an optional read-only ``seed`` that is never copied."""

    _write_options: Mapping[str, str] = {}

    def __init__(
        self,
        folder: SharedPath,
        schema: str | StructType,
        seed: DataFrame | None = None,
    ) -> None:
        self.folder = folder
        self.schema = (
            StructType.fromDDL(schema)
            if isinstance(schema, str)
            else schema.toNullable()
        )
        self._seed = seed

    def _conform(self, rows: DataFrame, *extra_columns: str) -> DataFrame:
        """Cast the rows to the table schema, filling missing columns with nulls."""
        input_columns = set(rows.columns)
        cast_exprs = (
            f"cast({f.name if f.name in input_columns else 'NULL'} AS {f.dataType.simpleString()}) AS {f.name}"
            for f in self.schema
        )
        return rows.selectExpr(*cast_exprs, *extra_columns)

    def _write(self, name: str, rows: DataFrame) -> None:
        with self.folder.draft() as staging_dir:
            self._conform(rows).write.options(**self._write_options).parquet(
                staging_dir.uri
            )
            staging_dir.publish_as(self.folder / name)

    def _scan(self, *names: str) -> DataFrame:
        return self.folder.spark.read.schema(self.schema).parquet(
            *((self.folder / name).uri for name in names)
        )

    def initial(self) -> DataFrame:
        """Return the table's state before the first write: the seed, or an empty DataFrame."""
        if self._seed is None:
            return create_small_df(self.folder.spark, [], self.schema)
        return self._conform(self._seed)


class AppendTable(_StoredTable):
    """An append-only table. Each write is stored as a ``part=<label>`` partition."""

    def labels(self) -> list[str]:
        return [name.removeprefix("part=") for name in self.folder.names()]

    def place(self, label: str) -> SharedPath:
        return self.folder / f"part={label}"

    def has(self, label: str) -> bool:
        return self.place(label).exists()

    def part(self, label: str) -> DataFrame:
        return self._scan(f"part={label}")

    def append(self, rows: DataFrame, label: str | None = None) -> DataFrame:
        """Append the rows unless the label already exists, and return the rows stored under it."""
        label = label or uuid4().hex
        if not self.has(label):
            self._write(f"part={label}", rows)
        return self.part(label)

    def append_parts(self, rows: DataFrame) -> None:
        """Append rows in one pass, partitioned by the label in their ``part`` column. Existing labels are skipped."""
        with self.folder.draft() as staging_dir:
            self._conform(rows, "part").write.options(
                **self._write_options
            ).partitionBy("part").parquet(staging_dir.uri)
            for name in set(staging_dir.names()) - set(self.folder.names()):
                (staging_dir / name).publish_as(self.folder / name)

    def append_new(
        self, rows: DataFrame, key: Sequence[str], label: str | None = None
    ) -> None:
        """Append only rows whose key is absent from earlier writes. Idempotent even without a label."""
        self.append(rows.join(self.appended(), list(key), "left_anti"), label)

    def appended(self) -> DataFrame:
        """Return all appended rows, excluding the seed."""
        if not self.folder.names():
            return create_small_df(self.folder.spark, [], self.schema)
        return self.folder.spark.read.schema(self.schema).parquet(
            self.folder.uri, recursiveFileLookup=True
        )

    def read(self) -> DataFrame:
        return (
            self.appended()
            if self._seed is None
            else self.initial().unionByName(self.appended())
        )


class AuditTable(AppendTable):
    """An append-only table with stronger compression, since entries are rarely read and may hold full JSON records."""

    _write_options = {
        "compression": "zstd",
        "parquet.compression.codec.zstd.level": "1",
    }


class _OrderedTable(_StoredTable):
    """A table that tracks write order. Each write is stored in a ``<number>-<label>`` folder."""

    def _labels(self) -> dict[str, str]:
        return {
            name.partition("-")[2].removesuffix(_WHOLE): name
            for name in self.folder.names()
        }

    def _next_name(self, label: str) -> str:
        sequence_no = 1 + max(
            (int(name.partition("-")[0]) for name in self.folder.names()), default=0
        )
        return f"{sequence_no:09d}-{label}"

    def labels(self) -> list[str]:
        """Return the labels in write order."""
        return list(self._labels())

    def has(self, label: str) -> bool:
        return label in self._labels()

    def parts(self, labels: Iterable[str]) -> DataFrame:
        """Return the rows written under any of the given labels."""
        name_by_label = self._labels()
        return self._scan(
            *(name_by_label[label] for label in labels if label in name_by_label)
        )

    def _add(self, rows: DataFrame, label: str) -> DataFrame:
        if not self.has(label):
            self._write(self._next_name(label), rows)
        return self.parts([label])


class ChangeLog(_OrderedTable):
    """An append-only table that tracks write order."""

    def append(self, rows: DataFrame, label: str) -> DataFrame:
        """Append the rows unless the label already exists, and return the rows stored under it."""
        return self._add(rows, label)

    def read(self) -> DataFrame:
        return self.parts(self.labels())


class SnapshotTable(_OrderedTable):
    """A table where each write is a full snapshot and reads return the latest one."""

    def _last_of(self, names: Sequence[str]) -> DataFrame:
        return self._scan(names[-1]) if names else self.initial()

    def replace(self, rows: DataFrame, label: str | None = None) -> DataFrame:
        """Write a new snapshot unless the label already exists, and return the rows stored under it."""
        return self._add(rows, label or uuid4().hex)

    def before(self, label: str) -> DataFrame:
        """Return the table's state before the write with this label, or its current state if the label is new."""
        name_by_label = self._labels()
        return self._last_of(
            [
                name
                for name in name_by_label.values()
                if label not in name_by_label or name < name_by_label[label]
            ]
        )

    def read(self) -> DataFrame:
        return self._last_of(self.folder.names())

    def expire(self, keep: int) -> list[str]:
        """Expire all snapshots except the current one and the ``keep`` before it; see :func:`files.expire`."""
        return expire(self.folder / name for name in self.folder.names()[: -keep - 1])


def get_latest_snapshot_path(folder: SharedPath) -> SharedPath | None:
    """Return the latest snapshot path of a :class:`SnapshotTable`, for readers that do not know its schema."""
    names = folder.names()
    return folder / names[-1] if names else None


class KeyedTable(_OrderedTable):
    """A merge-on-read table with one row per key, maintained by streaming upserts.

    Each micro-batch writes only its changed rows. Every ``compact_every`` writes, the table is compacted into
    a full snapshot instead, so readers never merge more than that many writes.
    """

    def __init__(
        self,
        folder: SharedPath,
        schema: str | StructType,
        key: Sequence[str],
        compact_every: int = 16,
    ) -> None:
        super().__init__(folder, schema)
        self.key = list(key)
        self.compact_every = compact_every

    def _live_writes(self) -> list[str]:
        names = self.folder.names()
        return names[
            max(
                (i for i, name in enumerate(names) if name.endswith(_WHOLE)), default=0
            ) :
        ]

    def _merge(self, dfs: Sequence[DataFrame]) -> DataFrame:
        if len(dfs) == 1:
            return dfs[0]
        versions_df = union_all(
            df.withColumn("_age", lit(age)) for age, df in enumerate(reversed(dfs))
        )
        recency_rank = row_number().over(Window.partitionBy(*self.key).orderBy("_age"))
        return (
            versions_df.withColumn("_age", recency_rank).where("_age = 1").drop("_age")
        )

    def upsert(self, updates_df: DataFrame, label: str) -> None:
        """Insert or replace rows by key, skipping the write if the label already exists."""
        if self.has(label):
            return
        live_writes = self._live_writes()
        if len(live_writes) < self.compact_every:
            self._write(self._next_name(label), updates_df)
        else:
            compacted_df = self._merge(
                [*map(self._scan, live_writes), self._conform(updates_df)]
            )
            self._write(self._next_name(label) + _WHOLE, compacted_df)

    def read(self) -> DataFrame:
        return self._merge(
            [self._scan(name) for name in self._live_writes()] or [self.initial()]
        )
