"""Write JSON reports, one file per row, and read the ingestion gate's reports."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse.functions.identifiers import audit_id
from tillhouse.functions.sql import literal, aliased_columns
from tillhouse.functions.text import parse_json_object
from tillhouse.functions.times import to_timestamp
from tillhouse.operators.columns import with_computed_columns
from tillhouse.sources.files import SharedPath

GATE_REPORT_FOLDER = "processed-data/dq-reports"

# Join key between a flattened report's violations and their validation run.
VALIDATION_ID = audit_id("object_path", "entity")

# Each entity's section is first read as a JSON string because the audit table stores it in full.
_REPORT_SCHEMA = """report_id string, timestamp string, overall_status string,
    totals struct<overall_pass_rate decimal(5,2)>, entities map<string,string>"""
_ENTITY_REPORT_SCHEMA = """
    summary struct<total_rows bigint, clean_rows bigint, quarantined_rows bigint, warnings_count bigint,
        pass_rate decimal(5,2), batch_halted boolean, halt_reason string>,
    violation_details array<struct<rule string, type string, severity string, description string,
        count bigint, sample_value string>>"""


def write_reports(reports_df: DataFrame, folder: SharedPath) -> None:
    """Write each row to the JSON file named in its ``file`` column, skipping files that already exist."""
    fields_sql = ", ".join(column for column in reports_df.columns if column != "file")
    options_sql = "map('pretty', 'true', 'ignoreNullFields', 'false')"
    json_df = reports_df.selectExpr(
        "file", f"to_json(struct({fields_sql}), {options_sql})"
    )
    with folder.draft() as staging_dir:
        json_df.write.partitionBy("file").text(staging_dir.uri)
        for name, partition_dir in staging_dir.new_partitions(folder):
            [part_file] = partition_dir.names()
            (partition_dir / part_file).publish_as(folder / name)


def filter_gate_reports(objects_df: DataFrame) -> DataFrame:
    """Return the objects that are ingestion gate reports, including malformed ones."""
    return objects_df.where(
        f"startswith(object_path, '{GATE_REPORT_FOLDER}/') AND endswith(object_path, '.json')"
    )


def get_latest_report_path(reports_df: DataFrame) -> str | None:
    """Return the latest report's path without reading any content.

    Report names end in their batch timestamp, so the latest path sorts last.
    """
    [(path,)] = reports_df.selectExpr("max(object_path)").collect()
    return path


def parse_reports(reports_df: DataFrame) -> DataFrame:
    """Return ``object_path`` and the parsed ``report`` struct, which is null unless the content is a JSON object."""
    return with_computed_columns(
        reports_df, {"report": parse_json_object("content", _REPORT_SCHEMA)}
    ).select("object_path", "report")


def extract_report_runs(reports_df: DataFrame) -> DataFrame:
    """Return one row per parseable report and entity, with defaults for missing fields."""
    entities_df = parse_reports(reports_df).selectExpr(
        "object_path",
        "report.report_id",
        "report.overall_status",
        "report.timestamp AS written_at",
        "explode(report.entities) AS (entity, report_json)",
    )
    count_columns = ("total_rows", "clean_rows", "quarantined_rows", "warnings_count")
    return with_computed_columns(
        entities_df,
        {"part": f"from_json(report_json, {literal(_ENTITY_REPORT_SCHEMA)})"},
    ).select(
        "object_path",
        "entity",
        *aliased_columns(
            report_id="coalesce(report_id, '')",
            overall_status="coalesce(overall_status, 'UNKNOWN')",
            **{
                column: f"coalesce(part.summary.{column}, 0)"
                for column in count_columns
            },
            pass_rate="coalesce(part.summary.pass_rate, 0.00)",
            batch_halted="coalesce(part.summary.batch_halted, false)",
            halt_reason="coalesce(part.summary.halt_reason, '')",
            violation_rules="coalesce(array_size(part.violation_details), 0)",
            validated_at=to_timestamp("written_at"),
        ),
        "report_json",
    )


def extract_run_violations(runs_df: DataFrame) -> DataFrame:
    """Explode the output of :func:`extract_report_runs` into one row per violation detail, numbered from 1 per run."""
    details_sql = (
        f"from_json(report_json, {literal(_ENTITY_REPORT_SCHEMA)}).violation_details"
    )
    return runs_df.selectExpr(
        "object_path",
        "entity",
        "report_id",
        f"posexplode({details_sql}) AS (n, detail)",
    ).select(
        "object_path",
        "entity",
        *aliased_columns(
            detail_no="n + 1",
            report_id="report_id",
            rule_name="coalesce(detail.rule, '')",
            rule_type="coalesce(detail.type, '')",
            severity="coalesce(detail.severity, '')",
            violation_count="coalesce(detail.count, 0)",
            sample_value="detail.sample_value",
            description="detail.description",
        ),
    )
