"""Sources of incoming batches: feed tables, or CSV files named ``<entity>/<entity>_<YYYYMMDD_HHMMSS>.csv``.

A *batch* is the set of files that share a delivery timestamp. It is *complete* when all three entities are present.
"""

from __future__ import annotations

import csv
import re
from collections import defaultdict
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from itertools import pairwise
from typing import Protocol

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import broadcast

from tillhouse.entities import ENTITIES, ENTITY_BY_NAME, Entity
from tillhouse.functions.sql import case_when, literal, aliased_columns, is_in, quoted
from tillhouse.functions.times import format_precise_stamp
from tillhouse.operators.joins import skew_join
from tillhouse.session import map_concurrently
from tillhouse.sources.files import SharedPath, materialize
from tillhouse.sources.tables import (
    Feeds,
    build_feed_schema,
    create_small_df,
    union_all,
)

# Quotes are escaped by doubling, backslashes are literal and whitespace is preserved.
CSV_OPTIONS = {
    "header": True,
    "multiLine": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# SQL expression for the timestamp in a file name. Fractional seconds are kept so batch names never collide.
FILE_STAMP = format_precise_stamp("batch_ts")

# Up to this many batches, a CASE lookup is cheaper than formatting each row's timestamp.
MAX_LISTED_STAMPS = 32

_PATH_STAMP_PATTERN = (
    r"\A.*?_(\d{4})(\d\d)(\d\d)_(\d\d)(\d\d)([\d.]+)\.csv(?:/[^/]*)?\z"
)
_PART_NUMBER_PATTERN = "^part-([0-9]{1,9})"

# Row order is checked in blocks of 4,096 row IDs. Above MAX_CHECKED_BLOCKS, skip the check and do a full sort.
_BLOCK_ID_SQL = "shiftright(row_id, 12)"
MAX_CHECKED_BLOCKS = 100_000

# Part files are not splittable on read, so cap the number of blocks in each.
BLOCKS_PER_PART = 32

type File = tuple[datetime, Entity]


@dataclass(frozen=True)
class BatchExtract:
    """Records extracted for a set of batches, plus the header of each file delivered as CSV."""

    feeds: Feeds
    headers: Mapping[File, Sequence[str]] = field(default_factory=dict)

    def header(self, batch: datetime, entity: Entity) -> set[str]:
        return set(self.headers.get((batch, entity), entity.fields))


class DeliverySource(Protocol):
    spark: SparkSession

    def arrivals(self) -> dict[datetime, set[Entity]]:
        """Return the entities delivered in each batch, oldest batch first."""

    def fingerprints(self) -> dict[File, str]:
        """Return a fingerprint of each file for change detection."""

    def extract(self, batches: Collection[datetime]) -> BatchExtract: ...


def get_complete_batches(arrivals: Mapping[datetime, set[Entity]]) -> list[datetime]:
    return [batch for batch, entities in arrivals.items() if entities == set(ENTITIES)]


def group_entities_by_batch(files: Iterable[File]) -> dict[datetime, set[Entity]]:
    entities_by_batch = defaultdict(set)
    for batch, entity in files:
        entities_by_batch[batch].add(entity)
    return dict(sorted(entities_by_batch.items()))


class FeedTables:
    """A delivery source backed by feed tables."""

    def __init__(self, spark: SparkSession, feeds: Feeds) -> None:
        self.spark = spark
        self._feeds = feeds

    def arrivals(self) -> dict[datetime, set[Entity]]:
        files_df = union_all(
            df.select("batch_ts", *aliased_columns(entity=literal(entity.name)))
            for entity, df in self._feeds.items()
        )
        return group_entities_by_batch(
            [
                (batch, ENTITY_BY_NAME[name])
                for batch, name in files_df.distinct().collect()
            ]
        )

    def fingerprints(self) -> dict[File, str]:
        """Fingerprint each file by hashing its rows. ``xxhash64`` skips nulls, so null flags are hashed too."""

        def hash_rows(entity: Entity) -> DataFrame:
            hash_sql = f"xxhash64(row_id, {', '.join(f'{name}, {name} IS NULL' for name in entity.fields)})"
            return self._feeds[entity].select(
                "batch_ts", *aliased_columns(entity=literal(entity.name), hash=hash_sql)
            )

        hashes_by_file = union_all(map(hash_rows, self._feeds)).groupBy(
            "batch_ts", "entity"
        )
        digests = hashes_by_file.agg(
            *aliased_columns(digest="count(*) || ':' || bit_xor(hash)")
        ).collect()
        return {
            (batch, ENTITY_BY_NAME[name]): digest for batch, name, digest in digests
        }

    def extract(self, batches: Collection[datetime]) -> BatchExtract:
        return BatchExtract(
            {
                entity: df.where(is_in("batch_ts", batches))
                for entity, df in self._feeds.items()
            }
        )


class LandingZone:
    """A delivery source backed by CSV files in a folder. Objects that do not match the naming pattern are ignored.

    Multiline CSV is not splittable, so a large file should be delivered as a folder of ``part-<number>``
    files with the same header. Parts are read in parallel, and the ingestion gate publishes in the same layout.
    Only the fields of ``entities`` are read, so pass the entities declared by the contracts.
    """

    def __init__(
        self, folder: SharedPath, entities: Sequence[Entity] = ENTITIES
    ) -> None:
        self.spark = folder.spark
        self._folder = folder
        self._entities = entities

    def _files(self) -> dict[File, SharedPath]:
        return {
            (batch, entity): self._folder / entity.name / name
            for entity in ENTITIES
            for name in (self._folder / entity.name).names()
            if (batch := parse_file_timestamp(name, f"{entity.name}_", ".csv"))
        }

    def arrivals(self) -> dict[datetime, set[Entity]]:
        return group_entities_by_batch(self._files())

    def fingerprints(self) -> dict[File, str]:
        """Fingerprint each file by size and modification time, without opening it."""
        files = self._files()
        return map_concurrently(
            self.spark,
            lambda file: str(
                [part.size_and_time() for part in _list_part_files(files[file])]
            ),
            files,
        )

    def extract(self, batches: Collection[datetime]) -> BatchExtract:
        """Read each file using its own header, with all fields as strings. Files with the same header share a scan."""
        files = {
            file: path for file, path in self._files().items() if file[0] in batches
        }
        headers = map_concurrently(
            self.spark, lambda file: _read_header(files[file]), files
        )
        paths_by_layout = {entity: defaultdict(list) for entity in ENTITIES}
        for (batch, entity), header in headers.items():
            paths_by_layout[entity][header].append(files[batch, entity])

        def read_entity(entity: Entity) -> DataFrame:
            scans = [
                self._scan(entity, header, paths)
                for header, paths in paths_by_layout[entity].items()
                if header
            ]
            return (
                _add_batch_ts_and_row_id(union_all(scans))
                if scans
                else create_small_df(self.spark, [], build_feed_schema(entity))
            )

        return BatchExtract(
            map_concurrently(self.spark, read_entity, self._entities), headers
        )

    def _scan(
        self, entity: Entity, header: Sequence[str], paths: Sequence[SharedPath]
    ) -> DataFrame:
        # For duplicate column names, use the last. Spark validates each part's header unless columns need renaming.
        field_indexes = {
            name: i for i, name in enumerate(header) if name in entity.fields
        }
        is_scannable = _is_scannable_header(header)
        columns = [
            name if is_scannable or field_indexes.get(name) == i else f"ignored_{i}"
            for i, name in enumerate(header)
        ]
        schema = ", ".join(f"{quoted(column)} string" for column in columns)
        options = {**CSV_OPTIONS, "enforceSchema": not is_scannable}
        field_exprs = {
            name: f"coalesce({name}, '')" if name in field_indexes else "string(NULL)"
            for name in entity.fields
        }
        return self.spark.read.csv(
            [path.uri for path in paths], schema, **options
        ).select(
            *aliased_columns(
                _path="_metadata.file_path",
                _place="monotonically_increasing_id()",
                **field_exprs,
            )
        )

    def publish(self, entity: Entity, df: DataFrame) -> None:
        """Write one file per batch, ordered by ``row_id`` and containing only the entity's fields.

        Rows are shuffled only if their partitions do not already hold disjoint ``row_id`` ranges.
        """
        parts = _group_blocks_into_parts(df)
        if parts is not None and self._publish_in_place(entity, df, parts):
            return
        sorted_df = (
            df.repartitionByRange("batch_ts", "row_id")
            .select(
                "row_id",
                *entity.fields,
                *aliased_columns(file=f"'{entity.name}_' || {FILE_STAMP} || '.csv'"),
            )
            .sortWithinPartitions("file", "row_id")
        )
        write_csv_files(sorted_df.drop("row_id"), self._folder / entity.name)

    def _publish_in_place(
        self, entity: Entity, df: DataFrame, parts: Sequence[Sequence[Row]]
    ) -> bool:
        """Write the parts without a shuffle. Return False and publish nothing unless each yields exactly one file."""
        block_ranges = (
            (b.batch_ts, b.block, b.low, b.high, part_no)
            for part_no, blocks in enumerate(parts)
            for b in blocks
        )
        schema = "batch_ts timestamp_ntz, _block bigint, _low bigint, _high bigint, _part int"
        output_df = (
            df.select("*", *aliased_columns(_block=_BLOCK_ID_SQL))
            .join(
                broadcast(create_small_df(self.spark, block_ranges, schema)),
                ["batch_ts", "_block"],
            )
            .where("row_id BETWEEN _low AND _high")
            .sortWithinPartitions("_part", "row_id")
            .select(*entity.fields, "_part")
        )
        folder = self._folder / entity.name
        file_names = [f"{entity.name}_{file_stamp(p[0].batch_ts)}.csv" for p in parts]
        with folder.draft() as staging_dir:
            output_df.write.partitionBy("_part").options(
                **CSV_OPTIONS, maxRecordsPerFile=0
            ).csv(staging_dir.uri)
            for part_no, name in enumerate(file_names):
                if len(part_files := (staging_dir / f"_part={part_no}").names()) != 1:
                    return False
                (staging_dir / f"_part={part_no}" / part_files[0]).move_to(
                    staging_dir / name / f"part-{part_no:06d}.csv"
                )
            for name in sorted(set(file_names) - set(folder.names())):
                (staging_dir / name).publish_as(folder / name)
        return True


def _group_blocks_into_parts(df: DataFrame) -> list[list[Row]] | None:
    """Group ``row_id`` blocks, in feed order, into parts that each belong to a single partition.

    Return None if the ranges overlap, contain nulls, or number more than :data:`MAX_CHECKED_BLOCKS`.
    """
    row_blocks_df = df.select(
        "batch_ts",
        "row_id",
        *aliased_columns(block=_BLOCK_ID_SQL, task="spark_partition_id()"),
    )
    ranges_df = row_blocks_df.groupBy("batch_ts", "block", "task").agg(
        *aliased_columns(low="min(row_id)", high="max(row_id)")
    )
    blocks = ranges_df.orderBy("batch_ts", "low").take(MAX_CHECKED_BLOCKS + 1)
    if len(blocks) > MAX_CHECKED_BLOCKS or any(
        None in tuple(block) for block in blocks
    ):
        return None
    parts = [[first_block] for first_block in blocks[:1]]
    for previous, block in pairwise(blocks):
        if block.batch_ts == previous.batch_ts and block.low <= previous.high:
            return None
        if (block.batch_ts, block.task) != (previous.batch_ts, previous.task) or len(
            parts[-1]
        ) == BLOCKS_PER_PART:
            parts.append([])
        parts[-1].append(block)
    return parts


def _add_batch_ts_and_row_id(scanned_df: DataFrame) -> DataFrame:
    """Add ``batch_ts`` and ``row_id``, the record's row number within its file.

    Each part is read sequentially by one task, so its ``_place`` values are consecutive. Materializing the scan
    keeps those values stable and avoids parsing the CSV again in later passes.
    """
    records_df = materialize(scanned_df)
    part_stats_df = records_df.groupBy("_path").agg(
        *aliased_columns(
            batch_ts=batch_ts_from_path_sql("_path"),
            part_no=f"try_cast(regexp_extract(substring_index(_path, '/', -1), {literal(_PART_NUMBER_PATTERN)}) AS int)",
            records="count(*)",
            last_place="max(_place)",
        )
    )
    last_row_id_sql = "sum(records) OVER (PARTITION BY batch_ts ORDER BY part_no)"
    offsets_df = materialize(
        part_stats_df.select(
            "_path",
            "batch_ts",
            *aliased_columns(_shift=f"{last_row_id_sql} - last_place"),
        )
    )
    joined_df = skew_join(records_df, offsets_df, ["_path"], spread_by=["_place"])
    return joined_df.select(
        *aliased_columns(row_id="_place + _shift"),
        "batch_ts",
        *records_df.drop("_path", "_place").columns,
    )


def write_csv_files(df: DataFrame, folder: SharedPath) -> None:
    """Write each row to the CSV file named in its ``file`` column, skipping files that already exist."""
    with folder.draft() as staging_dir:
        df.write.partitionBy("file").options(**CSV_OPTIONS, maxRecordsPerFile=0).csv(
            staging_dir.uri
        )
        for name, partition_dir in staging_dir.new_partitions(folder):
            partition_dir.publish_as(folder / name)


def batch_ts_from_path_sql(path_sql: str) -> str:
    """Return SQL that parses the batch timestamp from the path of a CSV file or one of its parts."""
    return f"to_timestamp_ntz(regexp_replace({path_sql}, {literal(_PATH_STAMP_PATTERN)}, '$1-$2-$3 $4:$5:$6'))"


def file_stamp(batch: datetime) -> str:
    """Format a batch timestamp for a file name, matching :data:`FILE_STAMP`."""
    return (
        re.sub("[-:]", "", batch.isoformat("_", "microseconds"))
        .rstrip("0")
        .removesuffix(".")
    )


def file_stamp_for_batches(batches: Collection[datetime]) -> str:
    """Return SQL equivalent to :data:`FILE_STAMP`, provided every row belongs to one of ``batches``."""
    if not 0 < len(batches) <= MAX_LISTED_STAMPS:
        return FILE_STAMP
    return case_when(
        (f"batch_ts = {literal(batch)}", file_stamp(batch)) for batch in sorted(batches)
    )


def parse_file_timestamp(name: str, prefix: str, suffix: str) -> datetime | None:
    """Parse the timestamp from a ``<prefix><FILE_STAMP><suffix>`` file name, or return None for any other name."""
    match = re.fullmatch(
        re.escape(prefix) + r"(\d{8})_(\d{6}(?:\.\d{1,6})?)" + re.escape(suffix),
        name,
        re.ASCII,
    )
    try:
        return match and datetime.fromisoformat("T".join(match.groups()))
    except ValueError:
        return None


def _list_part_files(path: SharedPath) -> list[SharedPath]:
    """List the parts of a delivered file. Part numbers determine record order, so they must be unique."""
    names = path.names()
    part_numbers = {
        int(match[1]) if (match := re.match(_PART_NUMBER_PATTERN, name)) else 0
        for name in names
    }
    if len(part_numbers) < len(names):
        raise ValueError(
            f"the files in {path.uri} must be named part-<number>, each with a number of its own"
        )
    return [path / name for name in names] or [path]


def _is_scannable_header(header: Sequence[str]) -> bool:
    """Return whether the header's column names can be used in a read schema without renaming."""
    return len(
        {
            name.lower()
            for name in header
            if re.fullmatch(r"[A-Za-z][\w -]*", name, re.ASCII)
        }
    ) == len(header)


def _read_header(path: SharedPath) -> tuple[str, ...]:
    """Read the column names. If Spark cannot validate that all part headers match, open and check each part here."""
    lines = filter(
        None,
        (
            part.first_line().removeprefix("\N{BYTE ORDER MARK}")
            for part in _list_part_files(path)
        ),
    )
    headers = (tuple(next(csv.reader([line]))) for line in lines)
    header = next(headers, ())
    if not _is_scannable_header(header) and any(other != header for other in headers):
        raise ValueError(f"the parts of {path.uri} have different headers")
    return header
