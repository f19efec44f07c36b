"""Warehouse load: extract, validate, stage, version the dimensions, append facts, run quality checks and archive.

Complete batches are processed oldest first, and a batch that fails validation blocks all later ones. Multiple
batches share one pass over the dimensions and facts, with the same result as loading them sequentially. A
late-arriving batch is inserted at its position in the history, and the newer values remain current.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import astuple, dataclass
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics.models import register_views
from tillhouse.clock import REPORT_DATE, now
from tillhouse.entities import DIMENSIONS, ENTITIES, SALES
from tillhouse.functions.numbers import money_total, total
from tillhouse.functions.sql import case_when, literal, aliased_columns
from tillhouse.functions.times import truncate_stamp_to_seconds
from tillhouse.plans.audit import check_loaded_warehouse, check_staging
from tillhouse.plans.gate import QualityGate
from tillhouse.plans.journal import WAREHOUSE_LOAD, FileOutcome, Journal, Run
from tillhouse.plans.ledger import FactQualityLedger
from tillhouse.plans.preload import (
    ValidationResult,
    get_previously_halted_batches,
    record_validation,
    stage,
    validate_batches,
)
from tillhouse.plans.steps import extend_calendar, load_staged
from tillhouse.session import map_concurrently, run_concurrently
from tillhouse.settings.model import (
    DEFAULT_POLICY,
    ColumnContract,
    Policy,
    resolve_entities,
    read_contracts,
    read_rules,
)
from tillhouse.sources.files import Location, scratch_scope
from tillhouse.sources.landing import (
    DeliverySource,
    FeedTables,
    LandingZone,
    get_complete_batches,
    file_stamp_for_batches,
)
from tillhouse.sources.objects import RAW_BUCKET
from tillhouse.sources.tables import Source, read_feeds, create_small_df
from tillhouse.sources.warehouse import FILE_OUTCOME_SCHEMA, Warehouse


@dataclass(frozen=True)
class LoadProgress:
    """Outcomes for the loaded files and for the files of the halted batch, if any."""

    loaded: Sequence[FileOutcome] = ()
    halted: Sequence[FileOutcome] = ()

    def files(self, spark: SparkSession) -> DataFrame:
        """Return one row per file, with ``status`` set to loaded or halted."""
        rows = [(*astuple(file), "loaded") for file in self.loaded]
        rows += [(*astuple(file), "halted") for file in self.halted]
        return create_small_df(spark, rows, f"{FILE_OUTCOME_SCHEMA}, status string")


class Loader:
    """Loads deliveries into a warehouse, processing each batch exactly once.

    ``after_load`` is called once a pass has written its facts; the batches are archived only if it succeeds.
    """

    def __init__(
        self,
        deliveries: DeliverySource,
        contracts: Sequence[ColumnContract],
        warehouse: Warehouse,
        after_load: Callable[[], object] = lambda: None,
        policy: Policy = DEFAULT_POLICY,
    ) -> None:
        self.deliveries = deliveries
        self.contracts = contracts
        self.warehouse = warehouse
        self.after_load = after_load
        self.policy = policy
        self._journal = Journal(warehouse, WAREHOUSE_LOAD)

    def load_next(self, max_batches: int | None = 1) -> LoadProgress:
        """Resume the interrupted pass if there is one; otherwise load the oldest pending batches."""
        if interrupted := self._journal.unfinished():
            return self._load(interrupted.batches, interrupted)
        return self._load(
            self._journal.waiting(get_complete_batches(self.deliveries.arrivals()))[
                :max_batches
            ]
        )

    def backfill(self, batches: Iterable[datetime]) -> LoadProgress:
        """Load valid rows from the given batches that are still pending, even if they are incomplete or halted."""
        if interrupted := self._journal.unfinished():
            self._load(interrupted.batches, interrupted)
        pending = self._journal.waiting(batches)
        return (
            self._load(pending, self._journal.begin(pending))
            if pending
            else LoadProgress()
        )

    def load_backlog(self, batches_per_pass: int | None = None) -> DataFrame:
        """Load pending batches until none remain or one halts, and return the status of every batch so far.

        The status is loaded, halted, blocked (by a halted batch) or incomplete. Loaded and halted batches have
        one row per file; the others have a single row with null entity and counts.
        """
        if batches_per_pass is not None and batches_per_pass < 1:
            raise ValueError("a pass takes at least one batch")
        if interrupted := self._journal.unfinished():
            self._load(interrupted.batches, interrupted)
        arrivals = self.deliveries.arrivals()
        complete = get_complete_batches(arrivals)
        pending = self._journal.waiting(complete)
        halted = ()
        while pending and not halted:
            # A previously halted batch will likely halt again, so retry it alone to avoid validating later batches.
            progress = self._load(
                pending[
                    : (
                        1
                        if pending[0] in get_previously_halted_batches(self.warehouse)
                        else batches_per_pass
                    )
                ]
            )
            processed = {file.batch_ts for file in (*progress.loaded, *progress.halted)}
            pending = pending[len(processed) :]
            halted = progress.halted

        spark = self.warehouse.spark
        loaded_df = self._journal.archived().selectExpr("*", "'loaded' AS status")
        statuses = dict.fromkeys(
            arrivals.keys() - complete, "incomplete"
        ) | dict.fromkeys(pending, "blocked")
        statuses_df = create_small_df(
            spark, statuses.items(), "batch_ts timestamp_ntz, status string"
        )
        outcomes_df = loaded_df.unionByName(LoadProgress(halted=halted).files(spark))
        return outcomes_df.unionByName(
            statuses_df.join(loaded_df, "batch_ts", "left_anti"),
            allowMissingColumns=True,
        )

    def _load(
        self, batches: Sequence[datetime], planned_run: Run | None = None
    ) -> LoadProgress:
        if not batches:
            return LoadProgress()
        with scratch_scope(self.warehouse.spark):
            validation = validate_batches(
                self.deliveries, batches, self.contracts, self.policy
            )
            return self._load_validated(batches, validation, planned_run)

    def _load_validated(
        self,
        batches: Sequence[datetime],
        validation: ValidationResult,
        planned_run: Run | None,
    ) -> LoadProgress:
        verdicts = sorted(
            validation.files.collect(), key=lambda file: (file.batch_ts, file.entity)
        )
        files = [
            FileOutcome(f.batch_ts, f.entity, f.total_rows, f.rejected_rows)
            for f in verdicts
        ]
        # Ignore halts for a planned run: its batches were accepted when it began and may be partially written.
        halted_batch = (
            None
            if planned_run
            else next((f.batch_ts for f in verdicts if f.halt_cause), None)
        )
        accepted_batches = [
            batch for batch in batches if halted_batch is None or batch < halted_batch
        ]
        write_audit = partial(
            record_validation,
            validation.only([*accepted_batches, halted_batch]),
            self.warehouse,
        )

        loaded = []
        if accepted_batches:
            run = planned_run or self._journal.begin(accepted_batches)
            accepted_files = [
                file for file in files if file.batch_ts in accepted_batches
            ]
            with self._journal.logging_failure(accepted_files):
                write_batches = partial(
                    self._store, run, validation.only(accepted_batches), accepted_files
                )
                loaded, _ = run_concurrently(
                    self.warehouse.spark, write_batches, write_audit
                )
            self._journal.finish(run, loaded)
        else:
            write_audit()

        halted = [file for file in files if file.batch_ts == halted_batch]
        if halted:
            causes = (
                f"{f.entity}: {f.halt_cause}"
                for f in verdicts
                if f.batch_ts == halted_batch and f.halt_cause
            )
            self._journal.log(
                halted, "failed", f"halted by validation ({', '.join(causes)})"
            )
        return LoadProgress(loaded, halted)

    def _store(
        self, run: Run, validation: ValidationResult, files: Sequence[FileOutcome]
    ) -> list[FileOutcome]:
        warehouse = self.warehouse
        spark = self.warehouse.spark
        staged = stage(
            validation.checked,
            warehouse,
            run.label,
            truncate_stamp_to_seconds(file_stamp_for_batches(run.batches)),
        )
        load_tasks = {
            e: partial(load_staged, warehouse, e, staged[e], run.label, files)
            for e in ENTITIES
        }
        customers, products, *_ = run_concurrently(
            spark,
            *(load_tasks[entity] for entity in DIMENSIONS),
            partial(
                check_staging, warehouse, staged, self.contracts, run.batches, run.label
            ),
            partial(extend_calendar, warehouse),
            FactQualityLedger(warehouse).totals,
        )
        sales = load_tasks[SALES]()
        run_concurrently(
            spark,
            partial(check_loaded_warehouse, warehouse, now(), run.label),
            self.after_load,
        )
        return [*customers, *products, *sales]


def load_oldest_batch(
    deliveries: DeliverySource,
    contracts: Sequence[ColumnContract],
    warehouse: Warehouse,
    as_of: date = REPORT_DATE,
) -> DataFrame:
    """Load the oldest complete pending batch and refresh the session's analytics views.

    Returns one row per entity, or no rows if nothing is pending. A halted batch leaves the warehouse tables
    unchanged and remains pending.
    """
    spark = warehouse.spark
    refresh_views = partial(register_views, spark, warehouse, as_of)
    outcomes_df = (
        Loader(deliveries, contracts, warehouse, refresh_views).load_next().files(spark)
    )
    counters = {
        SALES: FactQualityLedger(warehouse).row_count,
        **{e: warehouse[e.table].count for e in DIMENSIONS},
    }
    row_counts = map_concurrently(spark, lambda entity: counters[entity](), counters)
    table_rows = case_when(
        (f"entity = {literal(entity.name)}", count)
        for entity, count in row_counts.items()
    )
    count_columns = (
        "rows_read",
        "rows_rejected",
        "inserted",
        "updated",
        *aliased_columns(table_rows=f"bigint({table_rows})"),
    )
    return outcomes_df.select(
        "entity", "batch_ts", "status", *count_columns, "unresolved"
    )


def _rows_added_sql(entity_name: str) -> str:
    return total(f"if(entity = {literal(entity_name)}, inserted + updated, 0)")


def warehouse_backlog_load(
    spark: SparkSession, source: Source, out_dir: Location | None = None
) -> DataFrame:
    """Load the backlog from the feed tables and return each batch's status and load metrics."""
    contracts = read_contracts(spark, source)
    deliveries = FeedTables(
        spark, read_feeds(spark, source, resolve_entities(contracts))
    )
    outcomes_df = Loader(
        deliveries, contracts, Warehouse(spark, out_dir, source)
    ).load_backlog()
    return outcomes_df.groupBy("batch_ts", "status").agg(
        *aliased_columns(
            customer_versions=_rows_added_sql("customers"),
            product_versions=_rows_added_sql("products"),
            sales_added=_rows_added_sql("sales"),
            net_added=money_total("net_added"),
        )
    )


def gated_warehouse_load(
    spark: SparkSession, source: Source, out_dir: Location | None = None
) -> DataFrame:
    """Run the end-to-end pipeline: publish clean CSV files through the quality gate, then load complete batches.

    The load reads only published rows, so a sale whose customer or product was quarantined is rejected.
    """
    warehouse = Warehouse(spark, out_dir, source)
    contracts = read_contracts(spark, source)
    entities = resolve_entities(contracts)
    verdicts_df = QualityGate(read_rules(spark, source), warehouse).run(
        FeedTables(spark, read_feeds(spark, source, entities))
    )
    outcomes_df = Loader(
        LandingZone(warehouse.root / RAW_BUCKET, entities), contracts, warehouse
    ).load_backlog()
    return (
        verdicts_df.select("batch_ts", "total_rows", "clean_rows")
        .unionByName(outcomes_df, allowMissingColumns=True)
        .groupBy("batch_ts")
        .agg(
            *aliased_columns(
                status="coalesce(max(status), 'incomplete')",
                rows_received=total("total_rows"),
                rows_published=total("clean_rows"),
                rows_rejected=total("rows_rejected"),
                sales_added=_rows_added_sql("sales"),
            )
        )
    )
