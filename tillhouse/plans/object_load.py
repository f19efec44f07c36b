"""Merge pending customer and product files from an object store, including any columns declared by contracts."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillhouse.entities import DIMENSIONS, Entity
from tillhouse.functions.sql import case_when, literal, aliased_columns, is_in
from tillhouse.functions.times import parse_batch_stamp_clamped, parse_batch_stamp
from tillhouse.operators.columns import with_computed_columns
from tillhouse.operators.contracts import apply_contracts, rejection_reasons
from tillhouse.operators.staging import source_file
from tillhouse.plans.journal import Run
from tillhouse.plans.preload import keep_rejections, build_rejection_entries, stage
from tillhouse.plans.steps import load_entity
from tillhouse.session import map_concurrently
from tillhouse.settings.model import ColumnContract, Severity, with_contract_fields
from tillhouse.sources import objects
from tillhouse.sources.files import materialize
from tillhouse.sources.warehouse import Warehouse


def merge_stored_files(
    store_objects: DataFrame, contracts: Sequence[ColumnContract], warehouse: Warehouse
) -> DataFrame:
    """Validate, stage and merge each pending file once, in batch stamp order, ignoring batch completeness and halts.

    Returns one row per record with its typed ``business_id``, contract-added fields, ``rejection_reasons`` and
    ``outcome``: rejected, inserted, updated or unchanged.
    """
    entities = (with_contract_fields(entity, contracts) for entity in DIMENSIONS)
    merge_entity = partial(_merge, store_objects, contracts, warehouse)
    customers_df, products_df = map_concurrently(
        warehouse.spark, merge_entity, entities
    ).values()
    return customers_df.unionByName(products_df, allowMissingColumns=True)


def _merge(
    store_objects: DataFrame,
    contracts: Sequence[ColumnContract],
    warehouse: Warehouse,
    entity: Entity,
) -> DataFrame:
    timestamp_exprs = {
        "batch_ts": parse_batch_stamp("batch_stamp"),
        "merged_at": parse_batch_stamp_clamped("batch_stamp"),
    }
    files_df = with_computed_columns(
        objects.filter_batch_files(store_objects, [objects.RAW_BUCKET], [entity.name]),
        timestamp_exprs,
    )
    records_df = objects.parse_csv_records(
        objects.with_header(files_df),
        entity.fields,
        keep=["batch_stamp", *timestamp_exprs],
    )
    feed_df = materialize(records_df.withColumnRenamed("record_no", "row_id"))
    checked = apply_contracts(
        entity, {entity: feed_df}, contracts, "batch_stamp"
    ).stored()
    # An invalid batch stamp cannot be used for future-date checks, but its versions still need an effective date.
    checked = checked.with_rows(checked.rows.withColumn("batch_ts", col("merged_at")))

    def stage_run(run: Run) -> DataFrame:
        run_rows = checked.where(is_in("batch_ts", run.batches))
        keep_rejections(
            warehouse, build_rejection_entries([run_rows], stamp="batch_stamp")
        )
        return stage({entity: run_rows}, warehouse, run.label, stamp="batch_stamp")[
            entity
        ]

    load_entity(warehouse, entity, checked.rows, stage_run)

    versions_df = (
        warehouse.dimension(entity)
        .changes.read()
        .select("source_file", "row_id", "is_update")
    )
    outcome_cases = [
        (checked.has(Severity.HIGH), "rejected"),
        ("is_update", "updated"),
        ("NOT is_update", "inserted"),
    ]
    source_rows_df = checked.rows.select(
        "*",
        *aliased_columns(source_file=source_file(literal(entity.name), "batch_stamp")),
    )
    return source_rows_df.join(versions_df, ["source_file", "row_id"], "left").select(
        *aliased_columns(
            entity=literal(entity.name),
            batch_stamp="batch_stamp",
            record_no="row_id",
            business_id=entity.own_id,
        ),
        *entity.added,
        *aliased_columns(
            outcome=case_when(outcome_cases, "unchanged"),
            rejection_reasons=f"array_join({rejection_reasons(checked)}, ',')",
        ),
    )
