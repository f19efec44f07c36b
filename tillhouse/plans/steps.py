"""Individual load steps, and standalone jobs that run one step on all valid rows of a feed.

These jobs ignore halts and are intended for backfills and independently scheduled feeds. Do not mix them with
the end-to-end load on the same warehouse, because each tracks its completed batches separately.
"""

from __future__ import annotations

import time
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.clock import now
from tillhouse.entities import CUSTOMERS, DIMENSIONS, PRODUCTS, SALES, Entity
from tillhouse.functions.numbers import money_total
from tillhouse.functions.sql import literal, aliased_columns
from tillhouse.operators import scd2
from tillhouse.operators.calendar import FIRST_DAY, LAST_DAY, calendar
from tillhouse.operators.contracts import apply_contracts
from tillhouse.operators.facts import build_key_timeline, build_new_facts
from tillhouse.plans.journal import FileOutcome, Journal, Run
from tillhouse.plans.ledger import FactQualityLedger
from tillhouse.plans.preload import stage
from tillhouse.session import run_concurrently
from tillhouse.settings.model import read_contracts, get_required_entities
from tillhouse.sources.files import Location, scratch_scope
from tillhouse.sources.landing import FeedTables
from tillhouse.sources.stored import SnapshotTable
from tillhouse.sources.tables import Source, read_feeds, read_table
from tillhouse.sources.warehouse import Warehouse


def merge_dimension(
    warehouse: Warehouse,
    entity: Entity,
    staged: DataFrame,
    label: str,
    snapshot_interval: int = 1,
) -> DataFrame:
    """Merge staged rows into an SCD2 dimension, once per label, and return the new versions.

    Late-arriving rows are inserted at the correct position in the version history.
    """
    dimension = warehouse.dimension(entity)
    if not dimension.changes.has(label):
        newer_df = _find_newer_merged_rows(
            warehouse.staging(entity), dimension.changes.labels(), staged
        )
        if newer_df is None:
            new_versions_df = scd2.build_new_versions(
                dimension.entity, staged, dimension.read()
            )
        else:
            history = dimension.initial(), dimension.changes.read()
            new_versions_df = scd2.build_late_arriving_versions(
                dimension.entity, staged, newer_df, *history
            )
        dimension.changes.append(new_versions_df, label)
    dimension.take_snapshot(snapshot_interval)
    return dimension.changes.parts([label])


def _find_newer_merged_rows(
    staging_table: SnapshotTable, merged_labels: Sequence[str], staged: DataFrame
) -> DataFrame | None:
    """Return merged rows newer than the oldest staged row, or None if no staged rows are late.

    The footers of earlier staging files are enough to rule out late arrivals.
    """
    if not merged_labels:
        return None
    [(min_batch_ts,)] = staged.selectExpr("min(batch_ts)").collect()
    newer_df = staging_table.parts(merged_labels).where(
        f"batch_ts > {literal(min_batch_ts)}"
    )
    return None if newer_df.isEmpty() else newer_df


def append_facts(
    warehouse: Warehouse,
    staged: DataFrame,
    label: str,
    min_batch_ts: datetime | None = None,
) -> DataFrame:
    """Append staged sales to the fact table, once per label, and return the new facts.

    If a dimension was merged under the same label, each sale references the version as of its own batch, with
    ``min_batch_ts`` giving the earliest batch. Otherwise it references the current version.
    """

    def build_timeline(entity: Entity) -> DataFrame:
        dimension = warehouse.dimension(entity)
        if dimension.changes.has(label):
            return build_key_timeline(
                entity, dimension.initial(), dimension.changes.read(), min_batch_ts
            )
        return build_key_timeline(entity, dimension.read())

    fact_table = warehouse.facts()
    if not fact_table.has(label):
        timelines = {entity: build_timeline(entity) for entity in DIMENSIONS}
        fact_table.append(
            build_new_facts(
                staged,
                fact_table.read(),
                FactQualityLedger(warehouse).last_key(),
                timelines,
                now(),
            ),
            label,
        )
    return fact_table.part(label)


def extend_calendar(
    warehouse: Warehouse, first: date = FIRST_DAY, last: date = LAST_DAY
) -> None:
    """Add any missing dates from ``first`` through ``last`` to the date dimension."""
    warehouse.calendar().append_new(
        calendar(warehouse.spark, first, last), ["date_key"], f"{first}_{last}"
    )


def load_staged(
    warehouse: Warehouse,
    entity: Entity,
    staged: DataFrame,
    label: str,
    files: Sequence[FileOutcome],
) -> list[FileOutcome]:
    """Load an entity's staged rows, and return its entries from ``files`` updated with load metrics.

    The files are loaded in one pass, so the elapsed time is split evenly among them.
    """
    start_time = time.monotonic()
    entity_files = [file for file in files if file.entity == entity.name]
    if entity == SALES:
        min_batch_ts = min((file.batch_ts for file in entity_files), default=None)
        grouped_by_batch = append_facts(warehouse, staged, label, min_batch_ts).groupBy(
            "batch_ts"
        )
        agg_exprs = aliased_columns(
            inserted="count(*)",
            unresolved="count_if(customer_key IS NULL OR product_key IS NULL)",
            net_added=money_total("net_amount"),
        )
    else:
        grouped_by_batch = merge_dimension(warehouse, entity, staged, label).groupBy(
            *aliased_columns(batch_ts="effective_date")
        )
        agg_exprs = aliased_columns(
            inserted="count_if(NOT is_update)", updated="count_if(is_update)"
        )
    metrics_by_batch = {
        row.batch_ts: row.asDict() for row in grouped_by_batch.agg(*agg_exprs).collect()
    }
    elapsed_seconds = time.monotonic() - start_time
    return [
        replace(
            file,
            **metrics_by_batch.get(file.batch_ts, {}),
            seconds=round(elapsed_seconds / len(entity_files), 2),
        )
        for file in entity_files
    ]


def _run_staging_load(
    spark: SparkSession, source: Source, out_dir: Location | None, entity: Entity
) -> DataFrame:
    contracts = read_contracts(spark, source)
    checked = apply_contracts(
        entity,
        read_feeds(spark, source, get_required_entities(contracts, entity)),
        contracts,
    )
    staged = stage({entity: checked}, Warehouse(spark, out_dir))[entity]
    return staged.select("row_id", "source_id", *entity.attributes, "source_file")


def customer_staging_load(
    spark: SparkSession, source: Source, out_dir: Location | None = None
) -> DataFrame:
    """Overwrite the customer staging table with the valid customer records, cleaned, typed and hashed."""
    return _run_staging_load(spark, source, out_dir, CUSTOMERS)


def product_staging_load(
    spark: SparkSession, source: Source, out_dir: Location | None = None
) -> DataFrame:
    """Overwrite the product staging table with the valid product records, cleaned, typed and hashed."""
    return _run_staging_load(spark, source, out_dir, PRODUCTS)


def sales_staging_load(
    spark: SparkSession, source: Source, out_dir: Location | None = None
) -> DataFrame:
    """Overwrite the sales staging table with the sales that have valid types, foreign keys and totals."""
    return _run_staging_load(spark, source, out_dir, SALES)


def load_entity(
    warehouse: Warehouse,
    entity: Entity,
    feed: DataFrame,
    stage_run: Callable[[Run], DataFrame],
) -> None:
    """Load an entity's feed files that are not yet archived, using ``stage_run`` to stage each run's rows."""
    spark = warehouse.spark
    journal = Journal(warehouse, f"{entity.name}_load")
    row_counts = _count_rows_by_batch(feed)

    def execute_run(run: Run) -> None:
        files = [
            FileOutcome(batch, entity.name, row_counts[batch]) for batch in run.batches
        ]
        with journal.logging_failure(files), scratch_scope(spark):
            staged = stage_run(run)
            load_task = partial(
                load_staged, warehouse, entity, staged, run.label, files
            )
            outcomes, valid_counts = run_concurrently(
                spark, load_task, partial(_count_rows_by_batch, staged)
            )
        journal.finish(
            run,
            [
                replace(
                    file, rows_rejected=file.rows_read - valid_counts[file.batch_ts]
                )
                for file in outcomes
            ],
        )

    if interrupted_run := journal.unfinished():
        execute_run(interrupted_run)
    # The first run also refreshes the seed data's derived columns, so it runs even with no pending batches.
    if (pending_batches := journal.waiting(row_counts)) or journal.is_empty():
        execute_run(journal.begin(pending_batches))


def _count_rows_by_batch(rows: DataFrame) -> Counter[datetime]:
    return Counter(dict(rows.groupBy("batch_ts").count().collect()))


def _load_feed(
    spark: SparkSession, source: Source, out_dir: Location | None, entity: Entity
) -> Warehouse:
    warehouse = Warehouse(spark, out_dir, seed=source)
    contracts = read_contracts(spark, source)
    feeds = read_feeds(spark, source, get_required_entities(contracts, entity))

    def stage_run(run: Run) -> DataFrame:
        run_feeds = FeedTables(spark, feeds).extract(run.batches).feeds
        return stage(
            {entity: apply_contracts(entity, run_feeds, contracts)},
            warehouse,
            run.label,
        )[entity]

    load_entity(warehouse, entity, feeds[entity], stage_run)
    return warehouse


def customer_scd2_merge(
    spark: SparkSession, source: Source, out_dir: Location | None = None
) -> DataFrame:
    """Merge the customer feed into its SCD2 dimension, preserving version history, and return the dimension."""
    return _load_feed(spark, source, out_dir, CUSTOMERS)[CUSTOMERS.table]


def product_scd2_merge(
    spark: SparkSession, source: Source, out_dir: Location | None = None
) -> DataFrame:
    """Merge the product feed into its SCD2 dimension, refresh margin and stock status, and return the dimension."""
    return _load_feed(spark, source, out_dir, PRODUCTS)[PRODUCTS.table].drop(
        "created_at", "updated_at"
    )


def sales_fact_incremental_load(
    spark: SparkSession, source: Source, out_dir: Location | None = None
) -> DataFrame:
    """Append each new sale to the fact table exactly once, and return all appended facts, excluding seed data."""
    appended_df = _load_feed(spark, source, out_dir, SALES).facts().appended()
    return appended_df.select(
        "sale_id", *appended_df.drop("sale_id", "created_at", "batch_ts").columns
    )


def date_dimension_build(
    spark: SparkSession,
    source: Source,
    out_dir: Location | None = None,
    first: date = FIRST_DAY,
    last: date = LAST_DAY,
) -> DataFrame:
    """Extend the date dimension and return it with a ``has_sales`` flag for each date."""
    warehouse = Warehouse(spark, out_dir)
    extend_calendar(warehouse, first, last)
    sale_dates_df = (
        read_table(spark, source, SALES.table)
        .select("date_key", *aliased_columns(has_sales="true"))
        .distinct()
    )
    return (
        warehouse["dim_date"]
        .join(sale_dates_df, "date_key", "left")
        .fillna({"has_sales": False})
    )
