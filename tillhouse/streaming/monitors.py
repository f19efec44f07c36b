"""Streaming monitors for data quality and batch completion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.entities import ENTITY_BY_NAME, SALES
from tillhouse.functions.numbers import percent
from tillhouse.functions.sql import array, literal, aliased_columns
from tillhouse.operators.findings import FINDINGS_COLUMN
from tillhouse.operators.rules import apply_rules
from tillhouse.settings.model import read_rules
from tillhouse.sources.files import Location, resolve_output_folder
from tillhouse.sources.objects import RAW_BUCKET, filter_batch_files
from tillhouse.sources.stored import AppendTable
from tillhouse.streaming.runner import (
    DEFAULT_TRIGGER,
    TABLE_FOLDER,
    LiveTable,
    Pace,
    read_stream,
    run_stream,
)

RULE_COUNTS = LiveTable(
    "rule_counts",
    """batch_ts timestamp_ntz, rule_name string, severity string, rows_seen bigint, violation_count bigint,
    violation_pct decimal(5,2)""",
    key=("batch_ts", "rule_name"),
)


def stream_rule_monitor(
    spark: SparkSession,
    source: Location,
    out_dir: Location | None = None,
    pace: Pace = DEFAULT_TRIGGER,
) -> DataFrame:
    """Maintain running violation counts per batch for the row-level sales quality rules."""
    rules = [rule for rule in read_rules(spark, source) if rule.judges_row_alone]
    validated = apply_rules(
        SALES, {SALES: read_stream(spark, source, SALES.feed, pace)}, rules
    )
    violation_counts_sql = array(
        f"count_if(array_contains({FINDINGS_COLUMN}, {i}))"
        for i in range(len(validated.findings))
    )
    counts_df = (
        validated.rows.groupBy("batch_ts")
        .agg(
            *aliased_columns(
                rows_seen="count(*)",
                breaches=f"cast({violation_counts_sql} AS array<bigint>)",
            )
        )
        .selectExpr(
            "batch_ts",
            "rows_seen",
            "posexplode(breaches) AS (finding_no, violation_count)",
        )
        .select(
            "*",
            *aliased_columns(
                rule_name=validated.describe("rule_name", "finding_no"),
                severity=validated.describe("severity", "finding_no"),
                violation_pct=percent("violation_count", "rows_seen"),
            ),
        )
    )
    return RULE_COUNTS.maintain(counts_df, resolve_output_folder(spark, out_dir), pace)


def stream_batch_completion(
    spark: SparkSession,
    source: Location,
    out_dir: Location | None = None,
    pace: Pace = DEFAULT_TRIGGER,
) -> DataFrame:
    """Append each batch to a queue table exactly once, as soon as all three of its files have arrived.

    The streaming state is one small row per batch, so there is no limit on the delay between its files.
    """
    files_df = filter_batch_files(
        read_stream(spark, source, "store_objects", pace), [RAW_BUCKET]
    )
    arrival_times_sql = ", ".join(
        f"min(if(entity = {literal(name)}, last_modified, NULL))"
        for name in ENTITY_BY_NAME
    )
    size_exprs = (
        f"max(if(entity = {literal(name)}, bigint(octet_length(content)), NULL))"
        for name in ENTITY_BY_NAME
    )
    # total_bytes is null until every file in the batch has arrived.
    complete_batches_df = (
        files_df.groupBy("batch_stamp")
        .agg(
            *aliased_columns(
                first_landed_at=f"least({arrival_times_sql})",
                completed_at=f"greatest({arrival_times_sql})",
                wait_seconds="(completed_at - first_landed_at) DIV INTERVAL 1 SECOND",
                total_bytes=" + ".join(size_exprs),
            )
        )
        .where("total_bytes IS NOT NULL")
    )
    root = resolve_output_folder(spark, out_dir)
    queue = AppendTable(root / TABLE_FOLDER / "batch_queue", complete_batches_df.schema)

    def enqueue_batches(batches_df: DataFrame, label: str) -> None:
        queue.append_new(batches_df, ["batch_stamp"], label)

    run_stream(
        complete_batches_df, root, "batch_queue", pace, enqueue_batches, queue.has
    )
    return queue.read()
