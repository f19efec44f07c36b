"""Row-level and file-level reports of quality rule and column contract violations in the feeds."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.sql import case_when, literal, aliased_columns
from tillhouse.operators import rules as rule_ops
from tillhouse.operators.contracts import (
    apply_contracts_to_feeds,
    list_violations,
    summarize_violations,
)
from tillhouse.operators.findings import MarkedRows
from tillhouse.operators.joins import skew_join
from tillhouse.session import map_concurrently
from tillhouse.settings.model import (
    SEVERITY_ACTIONS,
    Rule,
    Severity,
    read_contracts,
    read_rules,
)
from tillhouse.sources.files import materialize
from tillhouse.sources.tables import Source, read_feeds, union_all


def _union_feed_reports(
    spark: SparkSession,
    source: Source,
    report: Callable[[MarkedRows, Sequence[Rule]], DataFrame],
) -> DataFrame:
    rules = read_rules(spark, source)
    feeds = read_feeds(spark, source)
    entity_reports = map_concurrently(
        spark,
        lambda entity: report(rule_ops.apply_rules(entity, feeds, rules), rules),
        feeds,
    )
    return union_all(entity_reports.values())


def rule_violation_records(spark: SparkSession, source: Source) -> DataFrame:
    """Return every row-level rule violation with its severity, quality gate action and untruncated value."""
    action_expr = case_when(
        (f"severity = {literal(severity)}", action)
        for severity, action in SEVERITY_ACTIONS.items()
    )
    return _union_feed_reports(
        spark, source, lambda flagged, _: flagged.violations()
    ).select(
        "entity",
        "row_id",
        "rule_name",
        "batch_ts",
        "rule_type",
        "severity",
        *aliased_columns(action=action_expr),
        "column_name",
        "actual_value",
    )


def rule_row_routing(spark: SparkSession, source: Source) -> DataFrame:
    """Report whether the quality gate would publish each row, quarantine it or hold it with its file, and why."""

    def build_routing_report(flagged: MarkedRows, rules: Sequence[Rule]) -> DataFrame:
        # Materialize the rows because they are read twice, keeping only the fields critical file-level rules need.
        critical_rules = [rule for rule in rules if rule.severity == Severity.CRITICAL]
        materialized = flagged.stored(
            "batch_ts",
            "row_id",
            *rule_ops.get_completeness_fields(flagged.entity, critical_rules),
        )
        halt_causes_df = materialize(
            rule_ops.judge_files(materialized, critical_rules).select(
                "batch_ts", "halt_cause"
            )
        )
        rows_with_halt_cause = materialized.with_rows(
            skew_join(
                materialized.rows, halt_causes_df, ["batch_ts"], spread_by=["row_id"]
            )
        )
        routed_df = rule_ops.route_rows(rows_with_halt_cause, "halt_cause IS NOT NULL")
        return routed_df.select(
            "entity", "row_id", "batch_ts", "route", "quarantine_reasons", "warnings"
        )

    return _union_feed_reports(spark, source, build_routing_report)


def rule_violation_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Count violations of each row-level rule per file, with the first offending row and its value."""
    return _union_feed_reports(
        spark, source, lambda flagged, _: rule_ops.summarize_breaches(flagged)
    ).drop("description")


def rule_breach_explanations(spark: SparkSession, source: Source) -> DataFrame:
    """Explain each violated rule to data producers: what it requires and which values were expected.

    Unparseable values are counted separately from values outside the lower or upper bound.
    """
    rules = read_rules(spark, source)
    feeds = read_feeds(spark, source)
    entity_reports = map_concurrently(
        spark, lambda entity: rule_ops.explain_violations(entity, feeds, rules), feeds
    )
    return union_all(entity_reports.values())


def rule_severity_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Count each file's violations by severity and report the first critical violation, which halts the file."""
    return _union_feed_reports(spark, source, rule_ops.judge_files).select(
        "batch_ts",
        "entity",
        "total_rows",
        "rules_evaluated",
        *(f"{severity.lower()}_count" for severity in Severity),
        "halt_row_id",
        "halt_rule",
    )


def batch_completeness_check(spark: SparkSession, source: Source) -> DataFrame:
    """Measure the completeness of each file's critical columns against the rule thresholds."""
    rules = read_rules(spark, source)
    return union_all(
        rule_ops.measure_completeness(*feed, rules)
        for feed in read_feeds(spark, source).items()
    )


def contract_violation_records(spark: SparkSession, source: Source) -> DataFrame:
    """Return every column contract violation with its value, including warnings that do not reject the row."""
    checked = apply_contracts_to_feeds(
        spark, read_feeds(spark, source), read_contracts(spark, source)
    )
    detail_cols = (
        "column_name",
        "rule_name",
        "batch_ts",
        "phase",
        "severity",
        "actual_value",
    )
    return union_all(map(list_violations, checked)).select(
        "entity", "row_id", *detail_cols
    )


def contract_violation_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Count the rows in each file that violate the column contracts, by column, violation and phase."""
    checked = apply_contracts_to_feeds(
        spark, read_feeds(spark, source), read_contracts(spark, source)
    )
    return union_all(map(summarize_violations, checked))
