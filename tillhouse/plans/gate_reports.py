"""Build the quality gate's per-batch JSON reports and read their verdicts back."""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal
from functools import partial, reduce
from itertools import groupby, starmap
from operator import attrgetter, itemgetter

from pyspark.sql import DataFrame, Row

from tillhouse.clock import now
from tillhouse.entities import Entity
from tillhouse.functions.numbers import total
from tillhouse.functions.sql import aliased_columns, is_in
from tillhouse.operators.findings import MarkedRows
from tillhouse.operators.profile import column_profile
from tillhouse.operators.rules import summarize_breaches
from tillhouse.settings.model import Severity
from tillhouse.sources.files import SharedPath
from tillhouse.sources.landing import (
    CSV_OPTIONS,
    batch_ts_from_path_sql,
    file_stamp,
    parse_file_timestamp,
)
from tillhouse.sources.objects import QUARANTINE_BUCKET, RAW_BUCKET
from tillhouse.sources.reports import GATE_REPORT_FOLDER
from tillhouse.sources.tables import Feeds, union_all

VERDICT_SCHEMA = """batch_ts timestamp_ntz, entity string, total_rows bigint, clean_rows bigint,
    quarantined_rows bigint, warning_rows bigint, failing_rows bigint, pass_rate decimal(5,2), halt_cause string,
    overall_status string, uploaded boolean, fingerprint string"""

_REPORT_VERDICTS_SCHEMA = """batch_ts string, overall_status string, uploaded boolean, fingerprint string,
    entities map<string, struct<summary struct<total_rows bigint, clean_rows bigint, quarantined_rows bigint,
        warnings_count bigint, failing_rows bigint, pass_rate decimal(5,2), halt_cause string>>>"""

_REPORT_PROFILES_SCHEMA = "batch_ts string, entities map<string, struct<file_fingerprint string, profile string>>"

type FileName = tuple[datetime, str]


def report_name(batch: datetime) -> str:
    return f"dq_report_{file_stamp(batch)}.json"


def _read_reports(
    root: SharedPath, batches: Iterable[datetime], schema: str
) -> DataFrame:
    folder = root / GATE_REPORT_FOLDER
    paths = [
        (folder / name).uri
        for name in set(folder.names()).intersection(map(report_name, batches))
    ]
    return root.spark.read.json(paths, schema, multiLine=True)


def read_stored_verdicts(root: SharedPath, batches: Iterable[datetime]) -> DataFrame:
    """Return per-file verdicts as :data:`VERDICT_SCHEMA`, skipping batches that have no report."""
    reports_df = _read_reports(root, batches, _REPORT_VERDICTS_SCHEMA).where(
        "fingerprint IS NOT NULL"
    )
    return (
        reports_df.selectExpr("*", "explode(entities) AS (entity, part)")
        .selectExpr(
            "to_timestamp_ntz(batch_ts) AS batch_ts",
            "entity",
            "part.summary.*",
            *reports_df.columns[1:4],
        )
        .withColumnRenamed("warnings_count", "warning_rows")
    )


def reconcile_stored_output(root: SharedPath) -> DataFrame:
    """Return the actual row counts of each batch's clean and quarantine files alongside its reported totals.

    For an uploaded batch, ``published_rows`` and ``quarantined_rows`` sum to ``report_rows``.
    """
    batches = [
        parse_file_timestamp(name, "dq_report_", ".json")
        for name in (root / GATE_REPORT_FOLDER).names()
    ]
    dfs = [
        read_stored_verdicts(root, filter(None, batches)).select(
            "batch_ts", "overall_status", "total_rows"
        )
    ]
    for bucket, count_column in (
        (RAW_BUCKET, "published"),
        (QUARANTINE_BUCKET, "quarantined"),
    ):
        folders = [(root / bucket).uri] if (root / bucket).exists() else []
        records_df = root.spark.read.csv(
            folders, "first_field string", recursiveFileLookup=True, **CSV_OPTIONS
        )
        row_counts_df = records_df.groupBy(
            *aliased_columns(path="_metadata.file_path")
        ).count()
        dfs.append(
            row_counts_df.select(
                *aliased_columns(
                    batch_ts=batch_ts_from_path_sql("path"), **{count_column: "count"}
                )
            )
        )
    aggregations = aliased_columns(
        published_rows=total("published"),
        quarantined_rows=total("quarantined"),
        report_status="max(overall_status)",
        report_rows=total("total_rows"),
    )
    return (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
        .groupBy("batch_ts")
        .agg(*aggregations)
    )


def read_stored_profiles(
    root: SharedPath, fingerprints: Mapping[FileName, str]
) -> dict[FileName, dict[str, dict]]:
    """Return the stored column profiles of files whose fingerprint has not changed since profiling."""
    reports_df = _read_reports(
        root, (batch for batch, _ in fingerprints), _REPORT_PROFILES_SCHEMA
    )
    entity_rows = reports_df.selectExpr(
        "to_timestamp_ntz(batch_ts)", "explode(entities)"
    ).collect()
    return {
        (batch, entity): json.loads(profile)
        for batch, entity, (fingerprint, profile) in entity_rows
        if profile and fingerprint and fingerprint == fingerprints.get((batch, entity))
    }


def profile_feed_columns(
    feeds: Feeds, known: Mapping[FileName, dict[str, dict]]
) -> dict[FileName, dict[str, dict]]:
    """Profile every column of each file, reusing any profile in ``known`` that covers the same columns."""
    fields = {entity.name: entity.fields.keys() for entity in feeds}
    cached_profiles = {
        file: profile
        for file, profile in known.items()
        if profile.keys() == fields.get(file[1])
    }

    def profile_uncached_files(entity: Entity, df: DataFrame) -> DataFrame:
        is_cached = is_in(
            "batch_ts",
            (batch for batch, name in cached_profiles if name == entity.name),
        )
        return column_profile(entity, df.where(f"NOT {is_cached}"))

    profiles_df = union_all(starmap(profile_uncached_files, feeds.items()))
    metric_columns = ", ".join(
        profiles_df.drop("batch_ts", "entity", "column_name").columns
    )
    json_sql = f"to_json(struct({metric_columns}), map('ignoreNullFields', 'false'))"
    profile_rows = profiles_df.selectExpr(
        "batch_ts", "entity", "column_name", json_sql
    ).collect()
    profiles = defaultdict(dict, cached_profiles)
    for batch, entity, field, profile_json in sorted(profile_rows):
        profiles[batch, entity][field] = json.loads(profile_json)
    return profiles


def row_rule_details(marked: Iterable[MarkedRows]) -> dict[FileName, list[dict]]:
    """Return each file's violation details, with one entry per violated row-level rule."""
    details = defaultdict(list)
    for violation in union_all(map(summarize_breaches, marked)).collect():
        details[violation.batch_ts, violation.entity].append(
            _build_violation_detail(violation, violation.violation_count)
        )
    return details


def _build_violation_detail(violation: Row, count: int) -> dict:
    rule = {
        "rule": violation.rule_name,
        "type": violation.rule_type,
        "severity": violation.severity,
    }
    return {
        **rule,
        "description": violation.description,
        "count": count,
        "sample_value": violation.sample_value,
    }


def build_report(
    files: Sequence[Row],
    details: Mapping[FileName, list[dict]],
    profiles: Mapping[FileName, dict] | None,
) -> str:
    """Build a batch's JSON report from its file verdicts, listing violations per rule and profiles per column."""

    def build_file_section(file: Row) -> dict:
        file_key = file.batch_ts, file.entity
        rule_groups = (
            list(group)
            for _, group in groupby(
                sorted(file.file_breaches or ()), attrgetter("rule_name")
            )
        )
        violations = [
            *details.get(file_key, ()),
            *(_build_violation_detail(group[0], len(group)) for group in rule_groups),
        ]
        section = {
            "summary": _build_file_summary(file),
            "violation_details": sorted(violations, key=itemgetter("rule")),
        }
        if profiles is None:
            return section
        return {
            **section,
            "profile": profiles.get(file_key, {}),
            "file_fingerprint": file.file_fingerprint,
        }

    batch = files[0]
    total_rows = sum(file.total_rows for file in files)
    clean_rows = sum(file.clean_rows for file in files)
    report = {
        "report_id": f"dq-report-{file_stamp(batch.batch_ts)}",
        "timestamp": now().isoformat(),
        "batch_ts": batch.batch_ts.isoformat(),
        **{name: batch[name] for name in ("fingerprint", "uploaded", "overall_status")},
        "totals": {
            "total_rows": total_rows,
            "total_clean": clean_rows,
            "total_quarantined": total_rows - clean_rows,
            "overall_pass_rate": (
                _percent(clean_rows, total_rows) if total_rows else 100
            ),
        },
        "entities": {file.entity: build_file_section(file) for file in files},
    }
    return json.dumps(report, indent=2, default=float)


def _build_file_summary(file: Row) -> dict:
    count_columns = (
        "total_rows",
        "rules_evaluated",
        "clean_rows",
        "quarantined_rows",
        "failing_rows",
    )
    halt_location = file.halt_rule and f"{file.halt_rule} in row {file.halt_row_id}"
    return {
        **{
            name: file[name]
            for name in ("entity", *count_columns, "pass_rate", "halt_cause")
        },
        "warnings_count": file.warning_rows,
        "quarantine_rate": _percent(file.quarantined_rows, file.total_rows or 1),
        "batch_halted": file.halt_cause is not None,
        "halt_reason": ": ".join(filter(None, (file.halt_cause, halt_location))),
        "violations_by_severity": {
            severity: file[f"{severity.lower()}_count"] for severity in Severity
        },
    }


def _percent(part: int, whole: int) -> Decimal:
    return (Decimal(100 * part) / whole).quantize(Decimal("0.01"), ROUND_HALF_UP)
