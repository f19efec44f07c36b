"""Dry-run proposed validation settings against pending batches. Nothing is published, quarantined or loaded."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.entities import Entity
from tillhouse.functions.numbers import percent
from tillhouse.functions.sql import any_of, literal, aliased_columns
from tillhouse.operators.contracts import apply_contracts, typed_value
from tillhouse.operators.rules import apply_rules, get_completeness_fields, judge_files
from tillhouse.session import run_concurrently
from tillhouse.settings.model import Settings, Severity, filter_by_entity
from tillhouse.sources.tables import Feeds, union_all

_ROW_KEY = ["batch_ts", "row_id"]


@dataclass(frozen=True)
class _ValidationOutcome:
    """Validation results: ``rows`` has a ``fails`` flag and any compared columns; ``files`` has a ``halts`` flag."""

    rows: DataFrame
    files: DataFrame


def compare_settings(
    spark: SparkSession, feeds: Feeds, before: Settings, after: Settings
) -> DataFrame:
    """Report how a settings change affects row failures and halts for each file, at the gate and pre-load stages.

    ``retyped_rows`` counts rows where a field declared in both settings is cast to a different value.
    """

    def compare_stage(
        stage: str,
        evaluate: Callable[[Settings], _ValidationOutcome],
        entity: Entity,
        fields: list[str],
    ) -> DataFrame:
        old, new = run_concurrently(
            spark, partial(evaluate, before), partial(evaluate, after)
        )
        old_df = old.rows.selectExpr(*_ROW_KEY, "struct(*) AS old")
        joined_df = old_df.join(
            new.rows.selectExpr(*_ROW_KEY, "struct(*) AS new"), _ROW_KEY
        )
        count_cols = aliased_columns(
            total_rows="count(*)",
            failed_before="count_if(old.fails)",
            newly_failed="count_if(new.fails AND NOT old.fails)",
            newly_passed="count_if(old.fails AND NOT new.fails)",
            retyped_rows=f"count_if({any_of(f'NOT old.{field} <=> new.{field}' for field in fields)})",
        )
        return (
            joined_df.groupBy("batch_ts")
            .agg(*aliased_columns(entity=literal(entity.name)), *count_cols)
            .join(old.files.withColumnRenamed("halts", "halted_before"), "batch_ts")
            .join(new.files.withColumnRenamed("halts", "halted_after"), "batch_ts")
            .select(*aliased_columns(stage=literal(stage)), "*")
        )

    comparisons = []
    for entity in feeds:
        fields = _find_retyped_fields(entity, before, after)
        comparisons.append(
            partial(
                compare_stage,
                "gate",
                partial(_evaluate_gate, entity, feeds),
                entity,
                [],
            )
        )
        comparisons.append(
            partial(
                compare_stage,
                "pre_load",
                partial(_evaluate_preload, entity, feeds, fields),
                entity,
                fields,
            )
        )
    return union_all(run_concurrently(spark, *comparisons))


def _find_retyped_fields(
    entity: Entity, before: Settings, after: Settings
) -> list[str]:
    old_casts, new_casts = (
        {
            c.column_name: typed_value(c)
            for c in filter_by_entity(settings.contracts, entity)
        }
        for settings in (before, after)
    )
    return [
        field
        for field in old_casts
        if old_casts[field] != new_casts.get(field, old_casts[field])
    ]


def _evaluate_gate(
    entity: Entity, feeds: Feeds, settings: Settings
) -> _ValidationOutcome:
    critical_rules = [
        rule for rule in settings.rules if rule.severity == Severity.CRITICAL
    ]
    validated = apply_rules(entity, feeds, settings.rules).stored(
        *_ROW_KEY, *get_completeness_fields(entity, critical_rules)
    )
    failure_cols = aliased_columns(
        fails=f"{validated.has(Severity.CRITICAL)} OR {validated.has(Severity.HIGH)}"
    )
    files_df = judge_files(validated, critical_rules, settings.policy).select(
        "batch_ts", *aliased_columns(halts="halt_cause IS NOT NULL")
    )
    return _ValidationOutcome(validated.rows.select(*_ROW_KEY, *failure_cols), files_df)


def _evaluate_preload(
    entity: Entity, feeds: Feeds, compared: list[str], settings: Settings
) -> _ValidationOutcome:
    validated = apply_contracts(entity, feeds, settings.contracts).stored(
        *_ROW_KEY, *compared
    )
    rows_df = validated.rows.select(
        *_ROW_KEY, *compared, *aliased_columns(fails=validated.has(Severity.HIGH))
    )
    exceeds_threshold = f"{percent('count_if(fails)', 'count(*)')} > {literal(settings.policy.max_rejected_pct)}"
    return _ValidationOutcome(
        rows_df,
        rows_df.groupBy("batch_ts").agg(*aliased_columns(halts=exceeds_threshold)),
    )
