"""Dimension table storage: a change log of the SCD2 versions added by each merge, plus full snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse.entities import Entity
from tillhouse.operators.scd2 import merge_versions
from tillhouse.sources.files import SharedPath
from tillhouse.sources.stored import ChangeLog, SnapshotTable

_CHANGE_COLUMNS = (
    "source_file string, row_id bigint, is_update boolean, until timestamp_ntz"
)


class DimensionTable:
    """A dimension table in which each merge is committed by a single write to ``changes``.

    Readers replay the changes made since the latest snapshot, so writers can choose how often to take one.
    Each snapshot uses the label of the last change log entry it includes.
    """

    def __init__(
        self, base_dir: SharedPath, entity: Entity, schema: str, seed: DataFrame | None
    ) -> None:
        self.entity = entity
        self.snapshots = SnapshotTable(base_dir / entity.table, schema, seed)
        self.changes = ChangeLog(
            base_dir / f"{entity.table}_changes", f"{schema}, {_CHANGE_COLUMNS}"
        )

    def initial(self) -> DataFrame:
        return self.snapshots.initial()

    def _state(self) -> tuple[list[str], list[str]]:
        """Return the latest snapshot's label, if any, and the labels of subsequent change log entries."""
        latest_snapshot = self.snapshots.labels()[-1:]
        change_labels = self.changes.labels()
        return latest_snapshot, (
            change_labels[change_labels.index(latest_snapshot[0]) + 1 :]
            if latest_snapshot
            else change_labels
        )

    def read(self) -> DataFrame:
        latest_snapshot, pending_labels = self._state()
        versions_df = (
            self.snapshots.parts(latest_snapshot) if latest_snapshot else self.initial()
        )
        for label in pending_labels:
            versions_df = merge_versions(
                self.entity, versions_df, self.changes.parts([label])
            )
        return versions_df

    def take_snapshot(self, min_merges: int = 1) -> None:
        """Write a full snapshot if at least ``min_merges`` merges have been committed since the last one."""
        _, pending_labels = self._state()
        if len(pending_labels) >= min_merges:
            self.snapshots.replace(self.read(), pending_labels[-1])
