"""Reports on the object store's contents: CSV files, their batches and quality gate reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.entities import ENTITIES, ENTITY_BY_NAME, SALES, Entity
from tillhouse.functions.sql import array, literal, aliased_columns, struct
from tillhouse.functions.text import is_blank, to_boolean
from tillhouse.operators.ordering import number_rows
from tillhouse.settings.model import (
    DEFAULT_POLICY,
    Policy,
    Severity,
    filter_by_entity,
    read_contracts,
)
from tillhouse.sources import objects, reports
from tillhouse.sources.tables import Source, read_table


def store_csv_inventory(spark: SparkSession, source: Source) -> DataFrame:
    """List every CSV object with its size, plus the entity and batch timestamp of validly named batch files."""
    files_df = objects.add_object_metadata(
        read_table(spark, source, "store_objects").where(objects.IS_CSV)
    )
    return files_df.select(
        "object_path",
        "bucket",
        "object_name",
        *aliased_columns(size_bytes="bigint(octet_length(content))"),
        "last_modified",
        "content_type",
        "entity",
        "batch_stamp",
    )


def complete_batch_queue(spark: SparkSession, source: Source) -> DataFrame:
    """List pending batches with their missing entities and, for complete batches, their load order."""
    missing_exprs = (
        f"if(any(entity = {literal(name)}), NULL, {literal(name)})"
        for name in sorted(ENTITY_BY_NAME)
    )
    batches_df = (
        objects.filter_batch_files(
            read_table(spark, source, "store_objects"), [objects.RAW_BUCKET]
        )
        .groupBy("batch_stamp")
        .agg(
            *aliased_columns(
                file_count="int(count(*))",
                missing_entities=f"concat_ws(',', {', '.join(missing_exprs)})",
            )
        )
    )
    # Complete batches sort first because their missing_entities is an empty string.
    return number_rows(batches_df, ["missing_entities", "batch_stamp"], "place").select(
        *batches_df.columns,
        *aliased_columns(
            is_complete="missing_entities = ''",
            queue_position="if(is_complete, place, NULL)",
        ),
    )


def csv_record_extract(
    spark: SparkSession, source: Source, entity: Entity = SALES
) -> DataFrame:
    """Extract all of an entity's CSV records as strings, with file path and record number, regardless of header."""
    files_df = objects.filter_batch_files(
        read_table(spark, source, "store_objects"), entities=[entity.name]
    )
    return objects.parse_csv_records(
        objects.with_header(files_df), entity.fields, keep=["object_path"]
    )


def schema_drift_report(
    spark: SparkSession, source: Source, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Report empty files and schema drift between file headers and the column contracts.

    Missing optional and extra columns are reported only if the policy enables it and the file has no critical finding.
    """
    contracts = read_contracts(spark, source)

    def declared_columns_sql(only_required: bool) -> str:
        def entity_columns_sql(entity: Entity) -> str:
            selected = (
                c
                for c in filter_by_entity(contracts, entity)
                if c.is_required or not only_required
            )
            return array(literal(contract.column_name) for contract in selected)

        return f"map({', '.join(f'{literal(entity.name)}, {entity_columns_sql(entity)}' for entity in ENTITIES)})[entity]"

    def finding_sql(names: str, finding: str, severity: Severity) -> str:
        return struct(names=names, finding=literal(finding), severity=literal(severity))

    missing_optional = (
        "array_except(declared, header)"
        if policy.report_missing_optional
        else "array()"
    )
    undeclared = (
        "array_except(header, declared)" if policy.report_undeclared else "array()"
    )
    findings = f"""CASE
        WHEN NOT has_records THEN array({finding_sql("array('*')", "empty_dataset", Severity.CRITICAL)})
        WHEN size(lacking) > 0 THEN array({finding_sql("lacking", "missing_required_column", Severity.CRITICAL)})
        ELSE array(
            {finding_sql(missing_optional, "missing_optional_column", Severity.LOW)},
            {finding_sql(undeclared, "schema_drift_extra_column", Severity.LOW)})
        END"""
    return (
        objects.with_header(
            objects.filter_batch_files(read_table(spark, source, "store_objects"))
        )
        .select(
            "*",
            *aliased_columns(
                declared=declared_columns_sql(False),
                lacking=f"array_except({declared_columns_sql(True)}, header)",
            ),
        )
        .selectExpr("object_path", "entity", f"inline({findings})")
        .selectExpr(
            "object_path",
            "explode(names) AS column_name",
            "entity",
            "finding",
            "severity",
        )
    )


def csv_flag_coercion(
    spark: SparkSession, source: Source, column: str = "opt_in"
) -> DataFrame:
    """Count the true, false, blank and invalid values of the boolean ``column`` in each file that contains it."""
    batch_files_df = objects.filter_batch_files(
        read_table(spark, source, "store_objects")
    )
    files_df = objects.with_header(batch_files_df).where(
        f"array_contains(header, {literal(column)})"
    )
    # Keep the header as record 0 so that files with no data records still appear in the output.
    records_df = objects.parse_csv_records(
        files_df, [column], keep=["object_path", "entity"], first_record=0
    )
    return (
        records_df.withColumnRenamed(column, "text")
        .select("*", *aliased_columns(flag=to_boolean("text"), blank=is_blank("text")))
        .groupBy("object_path", "entity")
        .agg(
            *aliased_columns(
                true_rows="count_if(record_no > 0 AND flag)",
                false_rows="count_if(record_no > 0 AND NOT flag)",
                null_rows="count_if(record_no > 0 AND blank)",
                invalid_rows="count_if(record_no > 0 AND flag IS NULL AND NOT blank)",
            )
        )
    )


def quality_report_violations(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per violated rule in each parseable quality gate report."""
    runs_df = reports.extract_report_runs(
        reports.filter_gate_reports(read_table(spark, source, "store_objects"))
    )
    return reports.extract_run_violations(runs_df).drop("description")
