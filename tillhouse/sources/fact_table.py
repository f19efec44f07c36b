"""Fact table storage: one append per load, compacted into a few files per sale month.

Each compaction writes a numbered *generation*: the month partitions that received new rows, and a state file listing
the appends compacted so far and each month's generation. Publishing that directory commits it for all readers.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Mapping
from dataclasses import asdict, dataclass, field
from datetime import date

from pyspark.sql import DataFrame

from tillhouse.functions.sql import array, literal, aliased_columns, is_in
from tillhouse.functions.times import date_from_key, is_date_key_between
from tillhouse.operators.calendar import DateRange
from tillhouse.operators.sizing import total_file_bytes
from tillhouse.sources.files import SharedPath, expire
from tillhouse.sources.stored import AppendTable
from tillhouse.sources.tables import union_all

# Month partition value for facts whose date is invalid or outside the calendar range.
UNDATED = "undated"

_STATE_FILE = "_state.json"


@dataclass(frozen=True)
class _FactTableState:
    absorbed: list[str] = field(default_factory=list)
    generations: dict[str, str] = field(default_factory=dict)


class FactTable(AppendTable):
    def __init__(
        self, table_dir: SharedPath, schema: str, seed: DataFrame | None
    ) -> None:
        super().__init__(table_dir, schema, seed)
        self._compacted = SharedPath(table_dir.spark, f"{table_dir.uri}_compacted")

    def _states(self, count: int = 1) -> list[_FactTableState]:
        """Return the latest ``count`` states, oldest first. The initial empty state counts as one."""
        state_files = (
            self._compacted / name / _STATE_FILE
            for name in self._compacted.names()[-count:]
        )
        return [
            _FactTableState(),
            *(_FactTableState(**json.loads(file.first_line())) for file in state_files),
        ][-count:]

    def _month_folder(self, generation: str, month: str) -> SharedPath:
        return self._compacted / generation / f"month={month}"

    def _files(self, paths: Iterable[SharedPath]) -> DataFrame:
        """Read facts from ``paths``, with each row's original append label (``part``) and current ``data_file``."""
        reader = self.folder.spark.read.schema(f"{self.schema.toDDL()}, part string")
        part_from_path = "regexp_extract(_metadata.file_path, '/part=([^/]*)/[^/]*$')"
        return reader.parquet(
            *(path.uri for path in paths), recursiveFileLookup=True
        ).select(
            *self.schema.names,
            *aliased_columns(
                part=f"coalesce(part, {part_from_path})",
                data_file="_metadata.file_path",
            ),
        )

    def _pending(self, state: _FactTableState) -> list[str]:
        return sorted(set(super().labels()) - set(state.absorbed))

    def _live(self, state: _FactTableState, months: Iterable[str]) -> DataFrame:
        """Read the compacted partitions for ``months`` and all uncompacted appends."""
        partition_dirs = (
            self._month_folder(state.generations[m], m)
            for m in months
            if m in state.generations
        )
        return self._files([*partition_dirs, *map(self.place, self._pending(state))])

    def labels(self) -> list[str]:
        return sorted({*super().labels(), *self._states()[0].absorbed})

    def has(self, label: str) -> bool:
        return super().has(label) or label in self._states()[0].absorbed

    def part(self, label: str) -> DataFrame:
        if super().has(label):
            return super().part(label)
        return (
            self.with_origin()
            .where(f"part = {literal(label)}")
            .select(self.schema.names)
        )

    def with_origin(self) -> DataFrame:
        """Return the appended facts with the ``part`` and ``data_file`` lineage columns."""
        [state] = self._states()
        return self._live(state, state.generations)

    def appended(self) -> DataFrame:
        return (
            self.with_origin().select(self.schema.names)
            if self._compacted.names()
            else super().appended()
        )

    def month(self, month_start: date) -> DataFrame:
        """Return the appended facts for one sale month. Other compacted partitions are pruned before file listing."""
        [state], start_key = self._states(), int(f"{month_start:%Y%m01}")
        facts_df = self._live(state, [str(month_start)]).select(self.schema.names)
        return facts_df.where(f"date_key BETWEEN {start_key} AND {start_key + 30}")

    def compact(self, date_range: DateRange, target_file_bytes: int) -> None:
        """Rewrite month partitions that have new facts into files of about ``target_file_bytes``, sorted by date."""
        [state] = self._states()
        if not (pending_labels := self._pending(state)):
            return
        month_cols = aliased_columns(
            month=f"coalesce(string({sale_month(date_range)}), '{UNDATED}')"
        )
        months = [
            row.month
            for row in self._live(state, []).select(*month_cols).distinct().collect()
        ]
        facts_df = self._live(state, months).drop("data_file").select("*", *month_cols)
        row_counts = dict(facts_df.groupBy("month").count().collect())
        files_per_row = (
            total_file_bytes(facts_df)
            / target_file_bytes
            / max(1, sum(row_counts.values()))
        )
        sorted_df = _repartition_for_write(
            facts_df,
            {name: count * files_per_row for name, count in row_counts.items()},
        )

        generation = f"{1 + max(map(int, self._compacted.names()), default=0):09d}"
        new_state = _FactTableState(
            state.absorbed + pending_labels,
            state.generations | dict.fromkeys(months, generation),
        )
        with self._compacted.draft() as staging_dir:
            sorted_df.write.partitionBy("month").parquet(staging_dir.uri)
            (staging_dir / _STATE_FILE).write_bytes(
                json.dumps(asdict(new_state)).encode()
            )
            staging_dir.publish_as(self._compacted / generation)

    def expire(self, keep: int) -> list[str]:
        """Expire data not referenced by the current state or the previous ``keep`` states; see :func:`files.expire`."""
        states = self._states(keep + 1)
        referenced_uris = {
            self._month_folder(g, month).uri
            for state in states
            for month, g in state.generations.items()
        }
        stored_paths = (
            self._compacted / g / name
            for g in self._compacted.names()
            for name in (self._compacted / g).names()
        )
        compacted_appends = map(
            self.place, sorted(set(super().labels()) & set(states[0].absorbed))
        )
        return expire(
            [
                *compacted_appends,
                *(path for path in stored_paths if path.uri not in referenced_uris),
            ]
        )


def _repartition_for_write(
    facts_df: DataFrame, files_per_month: Mapping[str, float]
) -> DataFrame:
    """Repartition and sort facts for writing, based on each month's estimated file count.

    A month that fits in one file gets its own partition. Larger months are split into ranges of about one file each.
    """
    sort_cols = ("month", "date_key", "sale_key")
    small_months = sorted(
        month for month in files_per_month if files_per_month[month] <= 1
    )
    is_small_month = is_in("month", small_months)
    repartitioned_dfs = []
    if small_months:
        [partition_id] = aliased_columns(
            task=f"int(array_position({array(map(literal, small_months))}, month)) - 1"
        )
        repartitioned_dfs.append(
            facts_df.where(is_small_month)
            .select("*", partition_id)
            .repartitionById(len(small_months), "task")
            .drop("task")
        )
    if num_range_partitions := math.ceil(
        sum(count for count in files_per_month.values() if count > 1)
    ):
        repartitioned_dfs.append(
            facts_df.where(f"NOT {is_small_month}").repartitionByRange(
                num_range_partitions, *sort_cols
            )
        )
    return union_all(repartitioned_dfs or [facts_df]).sortWithinPartitions(*sort_cols)


def sale_month(date_range: DateRange) -> str:
    """Return SQL for the first day of a fact's sale month, or null if its date is invalid or outside ``date_range``."""
    return f"if({is_date_key_between('date_key', *date_range)}, trunc({date_from_key('date_key')}, 'month'), NULL)"
