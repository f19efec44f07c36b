"""Resolve rejected rows through data steward review or by replaying sales with late-arriving dimensions.

Rejection entries are immutable. Each decision is appended to ``rejection_reviews`` and merged into ``rejected_rows``
on read. Only pending entries are resolved, so a rerun never overrides an earlier decision.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tillhouse.clock import now
from tillhouse.entities import DIMENSIONS, SALES
from tillhouse.functions.identifiers import audit_id, fingerprint
from tillhouse.functions.sql import any_of, case_when, literal, aliased_columns, is_in
from tillhouse.functions.text import matches
from tillhouse.operators.joins import look_up, prefilter_by_keys
from tillhouse.plans.journal import Journal, Run
from tillhouse.plans.load import Loader
from tillhouse.plans.steps import append_facts
from tillhouse.settings.model import resolve_entities, read_contracts
from tillhouse.sources.files import Location, materialize, scratch_scope
from tillhouse.sources.landing import FeedTables
from tillhouse.sources.tables import Source, read_feeds
from tillhouse.sources.warehouse import Warehouse

RESOLUTIONS = ("fixed", "discarded", "overridden")

REPLAY_JOB = "sales_replay"


@dataclass(frozen=True)
class Decision:
    """A resolution for entries listed in ``rejection_ids``, violating ``any_rule``, or violating only ``only_rules``.

    Rule patterns are regular expressions that must match the full rule name.
    """

    resolution: str
    rejection_ids: Collection[int] = ()
    any_rule: str | None = None
    only_rules: str | None = None

    def __post_init__(self) -> None:
        if self.resolution not in RESOLUTIONS:
            raise ValueError(f"the resolution must be one of {', '.join(RESOLUTIONS)}")

    def condition(self) -> str:
        def build_rule_predicate(quantifier: str, pattern: str) -> str:
            return f"{quantifier}(array_compact(violated_rules), name -> {matches('name', rf'(?s:{pattern})\z')})"

        conditions = [is_in("rejection_id", self.rejection_ids)]
        if self.any_rule is not None:
            conditions.append(build_rule_predicate("exists", self.any_rule))
        if self.only_rules is not None:
            conditions.append(
                f"{build_rule_predicate('exists', self.only_rules)} AND {build_rule_predicate('forall', self.only_rules)}"
            )
        return any_of(conditions)


def review(
    warehouse: Warehouse,
    decisions: Sequence[Decision],
    reviewer: str,
    reviewed_at: datetime,
    stage: str = "quarantine",
) -> DataFrame:
    """Resolve each pending entry of a stage with the first matching decision, and return the new review records."""
    pending_df = warehouse["rejected_rows"].where(
        f"stage = {literal(stage)} AND NOT reviewed"
    )
    resolution = case_when(
        (decision.condition(), decision.resolution) for decision in decisions
    )
    return _resolve_rejections(warehouse, pending_df, resolution, reviewer, reviewed_at)


def _resolve_rejections(
    warehouse: Warehouse,
    entries_df: DataFrame,
    resolution: str,
    reviewer: str,
    reviewed_at: datetime,
    label: str | None = None,
) -> DataFrame:
    review_cols = aliased_columns(
        resolution=resolution,
        reviewed_by=literal(reviewer),
        reviewed_at=literal(reviewed_at),
    )
    resolved_df = entries_df.select("rejection_id", *review_cols).where(
        "resolution IS NOT NULL"
    )
    return warehouse.audit("rejection_reviews").append(resolved_df, label)


def replay_rejected_sales(warehouse: Warehouse) -> DataFrame:
    """Retry the pending sales rejected by this warehouse's loads, and return the ``outcome`` of each.

    A sale is *invalid* if it was rejected for any reason other than a foreign key, and *waiting* if its customer or
    product has no current version; both stay pending. It is *discarded* if its ID duplicates a stored fact or an
    earlier sale reprocessed in this run. Otherwise it is *reprocessed* into a fact that references the current
    dimension versions, and the fact's columns are included in the result.
    """
    journal = Journal(warehouse, REPLAY_JOB)
    run = journal.unfinished() or journal.begin([])
    with scratch_scope(warehouse.spark):
        sales = materialize(_get_pending_sales(warehouse))
        outcomes_df = warehouse.audit("replay_outcomes").append(
            _compute_replay_outcomes(warehouse, sales), run.label
        )
        recovered_df = sales.join(
            outcomes_df.where("outcome = 'reprocessed'"), "rejection_id", "left_semi"
        )
        facts_df = append_facts(warehouse, recovered_df, run.label)
    resolution = "if(outcome IN ('reprocessed', 'discarded'), outcome, NULL)"
    _resolve_rejections(
        warehouse, outcomes_df, resolution, REPLAY_JOB, now(), run.label
    )
    _log_replay(warehouse, run, outcomes_df, facts_df.count())
    journal.finish(run, [])

    is_reprocessed = "outcome = 'reprocessed'"
    reprocessed_df = outcomes_df.where(is_reprocessed).join(facts_df, "sale_id", "left")
    return reprocessed_df.unionByName(
        outcomes_df.where(f"NOT {is_reprocessed}"), allowMissingColumns=True
    )


def _get_pending_sales(warehouse: Warehouse) -> DataFrame:
    """Parse pending rejected sales into the staged sales schema."""
    entity = warehouse.entity(SALES)
    is_pending = "stage = 'pre_load' AND entity = 'sales' AND NOT reviewed AND row_id IS NOT NULL"
    record_expr = f"from_json(source_data, '{', '.join(f'{field} string' for field in entity.fields)}')"
    # Fields that failed type validation were logged as raw text; treat them as null.
    type_error_template = (
        "exists(rejection_reasons, reason -> startswith(reason, '{}:type_'))"
    )
    cast_exprs = {
        f: f"try_cast(if({type_error_template.format(f)}, NULL, record.{f}) AS {data_type})"
        for f, data_type in entity.fields.items()
    }
    has_only_fk_violations = (
        "forall(rejection_reasons, reason -> endswith(reason, ':foreign_key'))"
    )
    return (
        warehouse["rejected_rows"]
        .where(is_pending)
        .select("*", *aliased_columns(record=record_expr))
        .select(
            "rejection_id",
            "batch_ts",
            "row_id",
            *aliased_columns(lacks_only_parents=has_only_fk_violations, **cast_exprs),
        )
        .withColumn(
            "row_hash", expr(f"coalesce(row_hash, {fingerprint(entity.hashed_fields)})")
        )
        .withColumnRenamed(entity.own_id, "source_id")
    )


def _compute_replay_outcomes(warehouse: Warehouse, sales: DataFrame) -> DataFrame:
    def build_key_lookup(df: DataFrame, join_key: str) -> tuple[DataFrame, list[str]]:
        return df.select(
            join_key, *aliased_columns(**{f"has_{join_key}": "true"})
        ).distinct(), [join_key]

    sales = sales.withColumnRenamed("source_id", "sale_id")
    existing_ids_df = prefilter_by_keys(
        warehouse[SALES.table].select("sale_id"), sales.select("sale_id"), "sale_id"
    )
    dimension_lookups = [
        build_key_lookup(warehouse[entity.table].where("is_current"), entity.own_id)
        for entity in DIMENSIONS
    ]
    ineligible_cases = [
        ("NOT lacks_only_parents", "invalid"),
        ("has_customer_id IS NULL OR has_product_id IS NULL", "waiting"),
        ("has_sale_id", "discarded"),
    ]
    # Only eligible sales are deduplicated by sale_id; each file has at most one eligible sale per ID.
    row_number_expr = "row_number() OVER (PARTITION BY nvl2(obstacle, string(rejection_id), sale_id) ORDER BY batch_ts, row_id)"
    return (
        look_up(
            sales,
            ["rejection_id"],
            [*dimension_lookups, build_key_lookup(existing_ids_df, "sale_id")],
        )
        .select("*", *aliased_columns(obstacle=case_when(ineligible_cases)))
        .select(
            "*",
            *aliased_columns(
                outcome=f"coalesce(obstacle, if({row_number_expr} = 1, 'reprocessed', 'discarded'))"
            ),
        )
    )


def _log_replay(
    warehouse: Warehouse, run: Run, outcomes_df: DataFrame, inserted: int
) -> None:
    audit_cols = aliased_columns(
        run_id=audit_id(literal(run.label)),
        job_name="'replay_sales'",
        dag_id=literal(REPLAY_JOB),
        status="'success'",
        records_processed="count(*)",
        records_inserted=literal(inserted),
        records_updated="0",
        records_rejected="count_if(outcome IN ('invalid', 'waiting'))",
        **dict.fromkeys(("run_date", "created_at"), literal(now())),
    )
    warehouse.audit("etl_runs").append(outcomes_df.agg(*audit_cols), run.label)


def rejected_sales_replay(
    spark: SparkSession, source: Source, out_dir: Location | None = None
) -> DataFrame:
    """Load all valid feed rows, then replay sales rejected only for a missing parent record in their own batch."""
    warehouse = Warehouse(spark, out_dir, source)
    contracts = read_contracts(spark, source)
    delivery_source = FeedTables(
        spark, read_feeds(spark, source, resolve_entities(contracts))
    )
    Loader(delivery_source, contracts, warehouse).backfill(delivery_source.arrivals())
    fact_cols = ("customer_key", "product_key", "date_key", "net_amount")
    return replay_rejected_sales(warehouse).select(
        "row_id", "sale_id", "outcome", *fact_cols
    )
