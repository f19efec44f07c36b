"""Pre-load validation: check batches against the column contracts, log rejected rows and stage valid rows."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from itertools import product, starmap

from pyspark.sql import DataFrame, SparkSession

from tillhouse.clock import now
from tillhouse.entities import ENTITIES, Entity
from tillhouse.functions.identifiers import audit_id
from tillhouse.functions.numbers import percent
from tillhouse.functions.sql import (
    any_of,
    array,
    literal,
    aliased_columns,
    is_in,
    struct,
)
from tillhouse.functions.times import batch_stamp, parse_batch_stamp
from tillhouse.operators.contracts import (
    apply_contracts,
    apply_contracts_to_feeds,
    evaluate_batches,
    list_violations,
    rejected_rows,
)
from tillhouse.operators.findings import MarkedRows
from tillhouse.operators.joins import skew_join
from tillhouse.operators.rules import SAMPLE_LENGTH
from tillhouse.operators.staging import build_staged_rows
from tillhouse.plans.halts import raise_on_halt
from tillhouse.session import map_concurrently, run_concurrently
from tillhouse.settings.model import (
    DEFAULT_POLICY,
    ColumnContract,
    Policy,
    resolve_entities,
    filter_by_entity,
    read_contracts,
)
from tillhouse.sources import objects
from tillhouse.sources.files import Location, materialize, scratch_scope
from tillhouse.sources.landing import (
    FILE_STAMP,
    DeliverySource,
    FeedTables,
    parse_file_timestamp,
)
from tillhouse.sources.reports import write_reports
from tillhouse.sources.tables import (
    Feeds,
    Source,
    read_feeds,
    read_table,
    materialize_summary,
    create_small_df,
    union_all,
)
from tillhouse.sources.warehouse import Warehouse

REPORT_FOLDER = "processed-data/schema-validation"

# Maximum number of violations reported per file; the audit table stores every rejected row.
REPORTED_VIOLATIONS = 50

_FILE_KEY = ["batch_ts", "entity"]
_FILE_STRUCTURE_SCHEMA = """batch_ts timestamp_ntz, entity string, lacks_required boolean, missing_columns array<string>,
    extra_columns array<string>"""


@dataclass(frozen=True)
class ValidationResult:
    """Contract validation results for a set of batches: the flagged rows and the status of each file."""

    checked: Mapping[Entity, MarkedRows]
    files: DataFrame

    def only(self, batches: Iterable[datetime]) -> ValidationResult:
        batch_filter = is_in("batch_ts", batches)
        return ValidationResult(
            {e: rows.where(batch_filter) for e, rows in self.checked.items()},
            self.files.where(batch_filter),
        )


def _validate_and_materialize(
    spark: SparkSession,
    feeds: Feeds,
    contracts: Sequence[ColumnContract],
    batch: str = "batch_ts",
) -> dict[Entity, MarkedRows]:
    return map_concurrently(
        spark,
        lambda entity: apply_contracts(entity, feeds, contracts, batch).stored(),
        feeds,
    )


def _get_required_columns(
    contracts: Sequence[ColumnContract], entity: Entity
) -> set[str]:
    return {
        contract.column_name
        for contract in filter_by_entity(contracts, entity)
        if contract.is_required
    }


def validate_batches(
    delivery_source: DeliverySource,
    batches: Sequence[datetime],
    contracts: Sequence[ColumnContract],
    policy: Policy = DEFAULT_POLICY,
) -> ValidationResult:
    """Validate batches in one pass. Missing files are treated as empty; undeclared columns are ignored."""
    spark = delivery_source.spark
    extract = delivery_source.extract(batches)
    checked = _validate_and_materialize(spark, extract.feeds, contracts)

    def check_header(batch: datetime, entity: Entity) -> tuple:
        header = extract.header(batch, entity)
        missing_cols = entity.fields.keys() - header
        required_cols = _get_required_columns(contracts, entity)
        reported_missing_cols = (
            missing_cols
            if policy.report_missing_optional
            else missing_cols & required_cols
        )
        extra_cols = header - entity.fields.keys() if policy.report_undeclared else ()
        return (
            batch,
            entity.name,
            bool(missing_cols & required_cols),
            sorted(reported_missing_cols),
            sorted(extra_cols),
        )

    files_df = create_small_df(
        spark,
        starmap(check_header, product(batches, resolve_entities(contracts))),
        _FILE_STRUCTURE_SCHEMA,
    )
    return ValidationResult(
        checked,
        materialize_summary(
            evaluate_batches(checked.values(), files_df, policy=policy)
        ),
    )


def build_rejection_entries(
    checked: Iterable[MarkedRows], stamp: str = batch_stamp("batch_ts")
) -> DataFrame:
    """Convert rejected rows into unreviewed entries for the ``rejected_rows`` audit table."""
    return union_all(map(rejected_rows, checked)).select(
        "*",
        *aliased_columns(
            report_id=f"'schema_val_' || {stamp}",
            rejection_id=audit_id("report_id", "entity", "row_id", "source_data"),
            stage="'pre_load'",
            rejected_at=literal(now()),
            reviewed="false",
        ),
    )


def keep_rejections(warehouse: Warehouse, entries: DataFrame) -> None:
    """Append rejection entries that are not already in the audit table."""
    warehouse.audit("rejected_rows").append_new(
        entries, ["report_id", "row_id", "rejection_id"]
    )


def record_validation(validation: ValidationResult, warehouse: Warehouse) -> None:
    """Log the rejected rows and write one report per batch. This operation is idempotent."""
    run_concurrently(
        warehouse.spark,
        lambda: keep_rejections(
            warehouse, build_rejection_entries(validation.checked.values())
        ),
        lambda: write_reports(
            _build_reports(validation), warehouse.root / REPORT_FOLDER
        ),
    )


def get_previously_halted_batches(warehouse: Warehouse) -> set[datetime]:
    """Return the batches reported as halted, including any that have since been corrected."""
    file_names = (warehouse.root / REPORT_FOLDER).names()
    return {
        batch
        for file_name in file_names
        if (batch := parse_file_timestamp(file_name, "schema_val_", "_halted.json"))
    }


def stage(
    checked: Mapping[Entity, MarkedRows],
    warehouse: Warehouse,
    label: str | None = None,
    stamp: str = batch_stamp("batch_ts"),
) -> dict[Entity, DataFrame]:
    """Overwrite the staging tables with the valid rows."""
    loaded_at = now()

    def overwrite_staging_table(entity: Entity) -> DataFrame:
        warehouse.declare(checked[entity].entity)
        return warehouse.staging(entity).replace(
            build_staged_rows(checked[entity], loaded_at, stamp), label
        )

    return map_concurrently(warehouse.spark, overwrite_staging_table, checked)


def _build_reports(validation: ValidationResult) -> DataFrame:
    """Build one report per batch. Halted reports get a file name suffix so the corrected batch can have its own."""
    violations_df = union_all(map(list_violations, validation.checked.values()))
    counts_df = (
        violations_df.selectExpr(
            *_FILE_KEY, "stack(2, true, phase, false, column_name) AS (is_phase, name)"
        )
        .groupBy(*_FILE_KEY, "is_phase", "name")
        .count()
    )
    count_map_template = "map_from_entries(sort_array(collect_list(struct(name, count)) FILTER (WHERE {})))"
    totals_df = counts_df.groupBy(*_FILE_KEY).agg(
        *aliased_columns(
            violations="sum(count) FILTER (WHERE is_phase)",
            by_phase=count_map_template.format("is_phase"),
            by_column=count_map_template.format("NOT is_phase"),
        )
    )
    detail_struct = struct(
        number="number",
        row_id="row_id",
        rule="rule_name",
        phase="phase",
        severity="severity",
        column="column_name",
        value=f"left(actual_value, {SAMPLE_LENGTH})",
        message="description",
    )
    row_number_expr = (
        "row_number() OVER (PARTITION BY batch_ts, entity ORDER BY row_id, finding_no)"
    )
    # The limit is applied before the shuffle too: each task emits only its first N violations per file.
    details_df = (
        violations_df.select("*", *aliased_columns(number=row_number_expr))
        .where(f"number <= {REPORTED_VIOLATIONS}")
        .groupBy(*_FILE_KEY)
        .agg(*aliased_columns(details=f"sort_array(collect_list({detail_struct}))"))
    )
    summary_cols = (
        "entity",
        "total_rows",
        "valid_rows",
        "rejected_rows",
        "pass_rate",
        "rejection_rate",
    )
    summary_struct = struct(
        **{col_name: col_name for col_name in summary_cols},
        total_violations="coalesce(violations, 0)",
        coercions_applied="coercions_applied",
        batch_halted="halt_cause IS NOT NULL",
        halt_reason="coalesce(halt_cause, '')",
        missing_columns="missing_columns",
        extra_columns="extra_columns",
        violations_by_phase="coalesce(by_phase, map())",
        violations_by_column="coalesce(by_column, map())",
    )
    entity_report_struct = struct(
        summary=summary_struct, violation_details="coalesce(details, array())"
    )
    batch_totals_struct = struct(
        total_rows="sum(total_rows)",
        total_valid="sum(valid_rows)",
        total_rejected="sum(rejected_rows)",
        total_violations="coalesce(sum(violations), 0)",
        total_coercions="sum(coercions_applied)",
        overall_pass_rate=f"coalesce({percent('sum(valid_rows)', 'sum(total_rows)')}, 100.00)",
    )
    return (
        validation.files.join(totals_df, _FILE_KEY, "left")
        .join(details_df, _FILE_KEY, "left")
        .groupBy(
            *aliased_columns(report_id=f"'schema_val_' || {FILE_STAMP}"),
            "overall_status",
        )
        .agg(
            *aliased_columns(
                validated_at=literal(now().isoformat()),
                totals=batch_totals_struct,
                entities=f"map_from_entries(collect_list(struct(entity, {entity_report_struct})))",
            )
        )
        .select(
            "*",
            *aliased_columns(
                file="report_id || if(overall_status = 'HALT', '_halted', '') || '.json'"
            ),
        )
    )


def preload_validation_gate(
    spark: SparkSession,
    source: Source,
    out_dir: Location | None = None,
    fail_on_halt: bool = False,
) -> DataFrame:
    """Assign PASS, WARN or HALT to each batch and stage the valid rows of non-halted batches.

    If ``fail_on_halt`` is set, a halt raises ``BatchHalted`` after all output is written.
    """
    warehouse = Warehouse(spark, out_dir)
    delivery_source = FeedTables(spark, read_feeds(spark, source))
    with scratch_scope(spark):
        validation = validate_batches(
            delivery_source,
            list(delivery_source.arrivals()),
            read_contracts(spark, source),
        )
        passed_batches = {
            file.batch_ts
            for file in validation.files.where("overall_status != 'HALT'").collect()
        }
        run_concurrently(
            spark,
            partial(record_validation, validation, warehouse),
            partial(stage, validation.only(passed_batches).checked, warehouse),
        )
    if fail_on_halt:
        raise_on_halt(validation.files)
    count_cols = ("total_rows", "valid_rows", "rejected_rows", "coercions_applied")
    return validation.files.select(
        *_FILE_KEY, *count_cols, "pass_rate", "halt_cause", "overall_status"
    )


def preload_rejection_log(
    spark: SparkSession, source: Source, out_dir: Location | None = None
) -> DataFrame:
    """Log each record rejected by the contracts as JSON with its rejection reasons, and return the log."""
    warehouse = Warehouse(spark, out_dir)
    checked = apply_contracts_to_feeds(
        spark, read_feeds(spark, source), read_contracts(spark, source)
    )
    keep_rejections(warehouse, build_rejection_entries(checked))
    array_join_exprs = {
        col_name: f"array_join({col_name}, ',')"
        for col_name in ("violated_rules", "rejection_reasons")
    }
    return warehouse["rejected_rows"].select(
        "entity",
        "row_id",
        "report_id",
        *aliased_columns(**array_join_exprs),
        "source_data",
    )


def landed_batch_validation(
    spark: SparkSession, source: Source, out_dir: Location | None = None
) -> DataFrame:
    """Validate the headers and values of all complete batches pending in ``store_objects``.

    Valid rows of non-halted batches are staged and rejected records are logged. The number of batches is
    unbounded, so they are identified by the ``batch_stamp`` column and never enumerated on the driver.
    """
    warehouse = Warehouse(spark, out_dir)
    contracts = read_contracts(spark, source)
    pending_df = objects.filter_batch_files(
        read_table(spark, source, "store_objects"), [objects.RAW_BUCKET]
    )
    complete_batches_df = (
        pending_df.groupBy("batch_stamp").count().where(f"count = {len(ENTITIES)}")
    )
    batches_df = materialize(
        complete_batches_df.select(
            "batch_stamp", *aliased_columns(batch_ts=parse_batch_stamp("batch_stamp"))
        )
    )
    missing_required_expr = any_of(
        f"entity = '{entity.name}' AND NOT array_contains(header, {literal(field)})"
        for entity in ENTITIES
        for field in sorted(_get_required_columns(contracts, entity))
    )
    files_df = (
        objects.with_header(pending_df)
        .join(batches_df, "batch_stamp")
        .select("*", *aliased_columns(lacks_required=missing_required_expr))
    )

    # Parse the file contents once for all entities. A file with no records halts regardless of its header.
    entities = resolve_entities(contracts)
    file_cols = ["batch_stamp", "entity", "lacks_required"]
    fields = dict.fromkeys(field for entity in entities for field in entity.fields)
    records_df = materialize(
        objects.parse_csv_records(files_df, fields, keep=[*file_cols, "batch_ts"])
    )
    feeds = {
        e: records_df.where(f"entity = '{e.name}'").selectExpr(
            *batches_df.columns, "record_no AS row_id", *e.fields
        )
        for e in entities
    }
    checked = _validate_and_materialize(spark, feeds, contracts, "batch_stamp")
    expected_files_df = batches_df.selectExpr(
        "batch_stamp", f"explode({array(literal(e.name) for e in entities)}) AS entity"
    )
    header_checks_df = expected_files_df.join(
        records_df.select(file_cols).distinct(), file_cols[:2], "left"
    ).fillna(False)
    file_status_df = materialize(
        evaluate_batches(checked.values(), header_checks_df, "batch_stamp")
    )

    def filter_by_file_status(entity: Entity, condition: str) -> MarkedRows:
        batch_stamps_df = file_status_df.where(
            f"entity = '{entity.name}' AND {condition}"
        ).select("batch_stamp")
        flagged = checked[entity]
        return flagged.with_rows(
            skew_join(
                flagged.rows, batch_stamps_df, ["batch_stamp"], spread_by=["row_id"]
            )
        )

    rows_to_stage = {
        entity: filter_by_file_status(entity, "overall_status != 'HALT'")
        for entity in ENTITIES
    }
    rejected_df = build_rejection_entries(
        (filter_by_file_status(e, "NOT lacks_required") for e in ENTITIES),
        stamp="batch_stamp",
    )
    run_concurrently(
        spark,
        partial(keep_rejections, warehouse, rejected_df),
        partial(stage, rows_to_stage, warehouse, stamp="batch_stamp"),
    )
    return file_status_df.select(
        "batch_stamp",
        "entity",
        "total_rows",
        "valid_rows",
        "rejected_rows",
        "halt_cause",
    )
