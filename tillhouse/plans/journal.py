"""Track load state so that each batch is processed exactly once, even if a run is interrupted at any step.

A run first persists its *plan*: the batches it will load. Every write is tagged with the run's label, which makes
it idempotent. The final write records the batches' files in the *archive*. A plan missing from the archive is
unfinished and is resumed with the same batches before a new run starts. Source files are never moved:
a file is pending until the archive lists it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import astuple, dataclass, fields
from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame

from tillhouse.clock import now
from tillhouse.functions.identifiers import audit_id
from tillhouse.functions.sql import literal, aliased_columns
from tillhouse.operators.staging import source_file
from tillhouse.sources.landing import FILE_STAMP
from tillhouse.sources.tables import create_small_df
from tillhouse.sources.warehouse import FILE_OUTCOME_SCHEMA, Warehouse

WAREHOUSE_LOAD = "warehouse_load"


@dataclass(frozen=True)
class Run:
    label: str
    batches: Sequence[datetime]


@dataclass(frozen=True)
class FileOutcome:
    """Load metrics for one source file. ``unresolved`` counts new sales with no matching customer or product."""

    batch_ts: datetime
    entity: str
    rows_read: int | None = None
    rows_rejected: int | None = None
    inserted: int = 0
    updated: int = 0
    unresolved: int = 0
    net_added: Decimal = Decimal(0)
    seconds: float | None = None


class Journal:
    """Manages the load plans, file archive and run log for one warehouse job."""

    def __init__(self, warehouse: Warehouse, job: str) -> None:
        self._spark = warehouse.spark
        self._job = job
        self._plans = warehouse.audit("load_plans")
        self._archive = warehouse.audit("archived_files")
        self._run_log = warehouse.audit("etl_runs")

    def archived(self) -> DataFrame:
        """Return one :class:`FileOutcome` row per file archived by this job."""
        job_files_df = self._archive.read().where(f"job = {literal(self._job)}")
        return job_files_df.select(*(field.name for field in fields(FileOutcome)))

    def waiting(self, batches: Iterable[datetime]) -> list[datetime]:
        """Return the given batches that are not yet archived, oldest first."""
        if self.is_empty():
            return sorted(set(batches))
        batches_df = create_small_df(self._spark, zip(set(batches)), self._plans.schema)
        return sorted(
            row.batch_ts
            for row in batches_df.join(
                self.archived(), "batch_ts", "left_anti"
            ).collect()
        )

    def untouched(self, batches: Iterable[datetime]) -> list[datetime]:
        """Return the given batches that are pending and not part of an interrupted run."""
        interrupted = self.unfinished()
        return self.waiting(
            set(batches).difference(interrupted.batches if interrupted else ())
        )

    def _labels(self) -> list[str]:
        return [
            label
            for label in self._plans.labels()
            if label.rpartition("-")[0] == self._job
        ]

    def is_empty(self) -> bool:
        return not self._labels()

    def unfinished(self) -> Run | None:
        labels = self._labels()
        if not labels or self._archive.has(labels[-1]):
            return None
        return Run(
            labels[-1],
            sorted(row.batch_ts for row in self._plans.part(labels[-1]).collect()),
        )

    def begin(self, batches: Sequence[datetime]) -> Run:
        run = Run(f"{self._job}-{len(self._labels()) + 1:09d}", batches)
        self._plans.append(
            create_small_df(self._spark, zip(batches), self._plans.schema).coalesce(1),
            run.label,
        )
        return run

    def finish(self, run: Run, outcomes: Sequence[FileOutcome]) -> None:
        """Log the run's files as successful and record them in the archive."""
        self.log(outcomes, "success", label=run.label)
        archived_df = self._files(outcomes).select(
            "*", *aliased_columns(job=literal(self._job), archived_at=literal(now()))
        )
        self._archive.append(archived_df, run.label)

    def log(
        self,
        outcomes: Sequence[FileOutcome],
        status: str,
        error: str | None = None,
        label: str | None = None,
    ) -> None:
        """Append one row per file to ``etl_runs``."""
        entries_df = self._files(outcomes).select(
            "source_file",
            *aliased_columns(
                run_date=literal(now()),
                created_at="run_date",
                run_id=audit_id("source_file", "run_date"),
                job_name="'load_' || entity",
                dag_id=literal(self._job),
                status=literal(status),
                records_processed="rows_read",
                records_inserted="inserted",
                records_updated="updated",
                records_rejected="rows_rejected",
                error_message=literal(error),
                execution_time_seconds="seconds",
            ),
        )
        self._run_log.append(entries_df, label)

    @contextmanager
    def logging_failure(self, outcomes: Sequence[FileOutcome]) -> Iterator[None]:
        """Log the files as failed if the block raises, then re-raise the exception."""
        try:
            yield
        except Exception as error:
            self.log(outcomes, "failed", f"{type(error).__name__}: {error}")
            raise

    def _files(self, outcomes: Sequence[FileOutcome]) -> DataFrame:
        outcomes_df = create_small_df(
            self._spark, map(astuple, outcomes), FILE_OUTCOME_SCHEMA
        )
        return outcomes_df.select(
            "*", *aliased_columns(source_file=source_file("entity", FILE_STAMP))
        ).coalesce(1)
