"""ETL and data quality metrics from the audit logs. Log entries are not deduplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.entities import ENTITY_BY_NAME
from tillhouse.functions.numbers import mean, money_total, percent, to_decimal, total
from tillhouse.functions.sql import array, literal, aliased_columns, struct
from tillhouse.functions.text import parse_json_object
from tillhouse.operators.columns import with_computed_columns
from tillhouse.sources.tables import Source, read_table

TASK_TIME_LIMIT_SECONDS = 3600


def run_health(spark: SparkSession, source: Source) -> DataFrame:
    """Return every logged ETL run with its status, record counts and error message."""
    return read_table(spark, source, "etl_runs").select(
        "run_id",
        "run_date",
        "job_name",
        "dag_id",
        "status",
        "records_processed",
        "records_inserted",
        "records_updated",
        "records_rejected",
        "execution_time_seconds",
        "error_message",
    )


def etl_run_reliability(
    spark: SparkSession, source: Source, limit_seconds: int = TASK_TIME_LIMIT_SECONDS
) -> DataFrame:
    """Return success rate, row counts, durations and the number of runs over the time limit by job and month."""
    return (
        read_table(spark, source, "etl_runs")
        .groupBy(
            *aliased_columns(run_month="trunc(date(run_date), 'month')"), "job_name"
        )
        .agg(
            *aliased_columns(
                runs="count(*)",
                succeeded="count_if(status = 'success')",
                failed="count_if(status = 'failed')",
                success_pct=percent("count_if(status = 'success')", "count(*)"),
                rows_written=f"{total('records_inserted')} + {total('records_updated')}",
                rows_rejected=total("records_rejected"),
                avg_seconds=mean(
                    "sum(execution_time_seconds)", "count(execution_time_seconds)"
                ),
                max_seconds="max(execution_time_seconds)",
                over_limit=f"count_if(execution_time_seconds > {literal(limit_seconds)})",
            )
        )
    )


def quarantine_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize quarantined records and their review status by entity, including entities with no records."""

    def build_summary(entity: str) -> str:
        matches_entity = f"entity = {literal(entity)}"
        return struct(
            entity=literal(entity),
            total_quarantined=f"count_if({matches_entity})",
            pending_review=f"count_if({matches_entity} AND NOT reviewed)",
            fixed=f"count_if({matches_entity} AND resolution = 'fixed')",
            discarded=f"count_if({matches_entity} AND resolution = 'discarded')",
            earliest=f"min(rejected_at) FILTER (WHERE {matches_entity})",
            latest=f"max(rejected_at) FILTER (WHERE {matches_entity})",
        )

    quarantined = read_table(spark, source, "rejected_rows").where(
        "stage = 'quarantine'"
    )
    return quarantined.agg(
        *aliased_columns(entities=array(map(build_summary, ENTITY_BY_NAME)))
    ).selectExpr("inline(entities)")


def dq_trends(spark: SparkSession, source: Source) -> DataFrame:
    """Return the validation pass rate and counts of quarantined rows and halted batches by day and entity."""
    return (
        read_table(spark, source, "validation_runs")
        .groupBy(*aliased_columns(validation_date="date(validated_at)"), "entity")
        .agg(
            *aliased_columns(
                validation_runs="count(*)",
                avg_pass_rate=mean("sum(pass_rate)", "count(pass_rate)"),
                total_rows_processed="sum(total_rows)",
                total_quarantined="sum(quarantined_rows)",
                batches_halted="count_if(batch_halted)",
            )
        )
    )


def preload_rejection_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize data contract rejections and their review status by day and entity."""
    return (
        read_table(spark, source, "rejected_rows")
        .where("stage = 'pre_load'")
        .groupBy(*aliased_columns(rejection_date="date(rejected_at)"), "entity")
        .agg(
            *aliased_columns(
                rejected_rows="count(*)",
                pending_review="count_if(NOT reviewed)",
                reviewed_rows="count_if(reviewed)",
            )
        )
    )


def rejection_rule_hotspots(spark: SparkSession, source: Source) -> DataFrame:
    """Return rejection counts and the sales amount pending review for each validation rule.

    A record is counted once per rule it violates, so shares may sum to more than 100%.
    """
    rejected_records = with_computed_columns(
        read_table(spark, source, "rejected_rows"),
        {
            "rules": "array_distinct(array_compact(violated_rules))",
            "amount": f"if(NOT reviewed, {parse_json_object('source_data', 'total_amount string')}.total_amount, NULL)",
        },
    )
    rule_totals = (
        rejected_records.selectExpr(
            "*",
            "posexplode(if(size(rules) > 0, rules, array('unknown'))) AS (n, rule_name)",
        )
        .groupBy("stage", "entity", "rule_name")
        .agg(
            *aliased_columns(
                rejected_rows="count(*)",
                listed_first="count_if(n = 0)",
                pending_review="count_if(NOT reviewed)",
                pending_amount=money_total(to_decimal("amount", 12)),
            )
        )
    )
    # Each record has exactly one rule at position 0, so summing listed_first gives the record count.
    record_count = "sum(listed_first) OVER (PARTITION BY stage, entity)"
    return rule_totals.select(
        "stage",
        "entity",
        "rule_name",
        "rejected_rows",
        *aliased_columns(share_pct=percent("rejected_rows", record_count)),
        "pending_review",
        "pending_amount",
    )
