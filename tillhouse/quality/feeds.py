"""Data quality reports on the raw feeds: profiling, duplicates, orphans, dates, IDs and change detection."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tillhouse.entities import CUSTOMERS, DIMENSIONS, PRODUCTS, SALES, Entity
from tillhouse.functions import identifiers, times
from tillhouse.functions.numbers import money_total
from tillhouse.functions.sql import case_when, literal, aliased_columns
from tillhouse.functions.text import is_blank
from tillhouse.operators.columns import with_computed_columns
from tillhouse.operators.contracts import typed_value
from tillhouse.operators.joins import skew_join
from tillhouse.operators.keys import KeyTests
from tillhouse.operators.ordering import with_previous_row
from tillhouse.operators.profile import column_profile, compute_approx_profile
from tillhouse.session import map_concurrently
from tillhouse.settings.model import filter_by_entity, read_contracts
from tillhouse.sources.files import materialize
from tillhouse.sources.tables import Source, read_feeds, read_table, union_all

# Fields expected to be unique within a file.
KEY_FIELDS = {
    CUSTOMERS: ("customer_id", "email"),
    PRODUCTS: ("product_id",),
    SALES: ("sale_id",),
}

ID_FIELDS = {
    CUSTOMERS: ("customer_id",),
    PRODUCTS: ("product_id",),
    SALES: ("sale_id", "customer_id", "product_id"),
}

DATE_FIELDS = {CUSTOMERS: ("date_of_birth", "registration_date"), SALES: ("sale_date",)}

# Business-relevant fields tracked for change detection.
TRACKED_FIELDS = {
    CUSTOMERS: ("first_name", "last_name", "email", "phone", "city", "state"),
    PRODUCTS: ("product_name", "category", "brand", "unit_price", "cost_price"),
}


def _unpivot_fields(
    spark: SparkSession, source: Source, fields: dict[Entity, Iterable[str]]
) -> DataFrame:
    """Unpivot the given feed fields into rows of ``entity``, ``row_id``, ``column_name`` and ``raw_value``."""
    return union_all(
        feed_df.select("*", *aliased_columns(entity=literal(entity.name))).unpivot(
            ["entity", "row_id"], list(fields[entity]), "column_name", "raw_value"
        )
        for entity, feed_df in read_feeds(spark, source, fields).items()
    )


def feed_column_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile each column of each file: missing and distinct counts, and min/max values or lengths."""
    return union_all(
        column_profile(*feed) for feed in read_feeds(spark, source).items()
    )


def feed_profile_approx(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct counts per column across all batches, as a cheaper alternative to the exact profile."""
    return union_all(
        compute_approx_profile(*feed) for feed in read_feeds(spark, source).items()
    )


def duplicate_key_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Find IDs and email addresses that are duplicated within a file.

    ``distinct_records`` is 1 for exact duplicates and higher for conflicting records. Duplicate keys are found
    first, so only their rows are compared field by field.
    """
    feeds = read_feeds(spark, source)

    def find_duplicates(entity: Entity) -> DataFrame:
        key_checks = KeyTests()
        stack_args = [
            f"{literal(f)}, if({key_checks.first_copy(f)} IS NULL, NULL, {f})"
            for f in KEY_FIELDS[entity]
        ]
        group_cols = ("entity", "batch_ts", "column_name", "key_value")
        return (
            key_checks.add_to(feeds[entity])
            .select("*", *aliased_columns(entity=literal(entity.name)))
            .selectExpr(
                "*",
                f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (column_name, key_value)",
            )
            .where("key_value IS NOT NULL")
            .groupBy(*group_cols, *entity.fields)
            .agg(
                *aliased_columns(
                    copies="count(*)",
                    first_row_id="min(row_id)",
                    last_row_id="max(row_id)",
                )
            )
            .groupBy(*group_cols)
            .agg(
                *aliased_columns(
                    occurrences="sum(copies)",
                    distinct_records="count(*)",
                    first_row_id="min(first_row_id)",
                    last_row_id="max(last_row_id)",
                )
            )
        )

    return union_all(map_concurrently(spark, find_duplicates, feeds).values())


def orphan_sale_references(spark: SparkSession, source: Source) -> DataFrame:
    """Find customer and product IDs that sales reference but their batch lacks, and report where else they exist.

    IDs are compared in canonical form. Batches without a file for the parent entity report no orphans.
    """
    feeds = read_feeds(spark, source)

    def find_orphans(parent: Entity) -> DataFrame:
        typed_id = {"missing_id": identifiers.to_uuid4(parent.own_id)}
        ids_df = union_all(
            with_computed_columns(feeds[entity], typed_id).select(
                "batch_ts",
                "missing_id",
                *aliased_columns(in_sale=literal(entity == SALES)),
            )
            for entity in (SALES, parent)
        )
        window_spec = "PARTITION BY missing_id ORDER BY batch_ts DESC"
        current_df = read_table(spark, source, parent.table).where("is_current")
        warehouse_ids_df = current_df.select(
            *aliased_columns(missing_id=parent.own_id, known="true")
        ).distinct()
        # Aggregating first leaves one row per ID and batch, which bounds the window partition size.
        orphans_df = (
            ids_df.where("missing_id IS NOT NULL")
            .groupBy("missing_id", "batch_ts")
            .agg(
                *aliased_columns(
                    sale_rows="count_if(in_sale)", delivered="any(NOT in_sale)"
                )
            )
            .select(
                "*",
                *aliased_columns(
                    next_batch_ts=f"min(if(delivered, batch_ts, NULL)) OVER ({window_spec})"
                ),
            )
            .where("NOT delivered")
            .join(warehouse_ids_df, "missing_id", "left")
        )
        parent_batches_df = materialize(feeds[parent].select("batch_ts").distinct())
        return skew_join(
            orphans_df, parent_batches_df, ["batch_ts"], spread_by=["missing_id"]
        ).select(
            "batch_ts",
            *aliased_columns(ref_entity=literal(parent.name)),
            "missing_id",
            "sale_rows",
            *aliased_columns(in_warehouse="known IS NOT NULL"),
            "next_batch_ts",
        )

    return union_all(map(find_orphans, DIMENSIONS))


def lenient_date_parsing(spark: SparkSession, source: Source) -> DataFrame:
    """Parse each date field as the quality gate does and report its detected format."""
    dates_df = _unpivot_fields(spark, source, DATE_FIELDS).where(
        "raw_value IS NOT NULL"
    )
    return dates_df.select(
        "entity",
        "row_id",
        "column_name",
        *aliased_columns(
            parsed_date=times.leading_day("raw_value"),
            layout=f"if(parsed_date IS NULL, NULL, {times.detect_date_format('raw_value')})",
            parsed_time=times.parse_timestamp_prefix("raw_value"),
        ),
    )


def uuid_normalization(spark: SparkSession, source: Source) -> DataFrame:
    """Report IDs that are not canonical version-4 UUIDs, normalizing those that differ only in formatting."""
    verdict_cases = [
        (is_blank("raw_value"), "blank"),
        ("normalized_id IS NULL", "malformed"),
        (identifiers.is_canonical_uuid4("normalized_id"), "repaired"),
    ]
    return (
        _unpivot_fields(spark, source, ID_FIELDS)
        .where(f"{identifiers.is_canonical_uuid4('raw_value')} IS NOT TRUE")
        .select(
            "*", *aliased_columns(normalized_id=identifiers.normalize_uuid("raw_value"))
        )
        .select(
            "*", *aliased_columns(verdict=case_when(verdict_cases, "other_version"))
        )
    )


def row_hash_change_detection(spark: SparkSession, source: Source) -> DataFrame:
    """Hash each customer and product record and classify the change from the previous record with the same ID."""
    feeds = read_feeds(spark, source, TRACKED_FIELDS)

    def detect_changes(entity: Entity) -> DataFrame:
        hashes = {
            "full_hash": identifiers.fingerprint(
                sorted(entity.fields.keys() - {"row_hash"})
            ),
            "tracked_hash": identifiers.fingerprint(sorted(TRACKED_FIELDS[entity])),
        }
        change_cases = [
            (f"{entity.own_id} IS NULL OR previous IS NULL", "new"),
            ("tracked_hash != previous.tracked_hash", "tracked"),
            ("full_hash != previous.full_hash", "untracked"),
        ]
        hashed_df = feeds[entity].select(
            entity.own_id, "batch_ts", "row_id", *aliased_columns(**hashes)
        )
        return with_previous_row(
            hashed_df, entity.own_id, ["batch_ts", "row_id"], list(hashes)
        ).select(
            *aliased_columns(entity=literal(entity.name)),
            "row_id",
            *hashes,
            *aliased_columns(change_kind=case_when(change_cases, "same")),
        )

    return union_all(map_concurrently(spark, detect_changes, feeds).values())


def feed_fact_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile each batch of the sales feed against the fact table.

    The load is insert-only, so corrections to a sale are silently ignored; ``changed_rows`` counts them.
    If the fact table has duplicate IDs, the first row loaded is used.
    """
    compared_cols = ("quantity", "unit_price", "total_amount")
    contracts = filter_by_entity(read_contracts(spark, source), SALES)
    cast_exprs = {
        c.column_name: typed_value(c)
        for c in contracts
        if c.column_name in ("sale_id", *compared_cols)
    }
    feed_df = read_table(spark, source, SALES.feed).select(
        "batch_ts", "row_id", *aliased_columns(**cast_exprs)
    )
    facts_df = (
        read_table(spark, source, SALES.table)
        .groupBy("sale_id")
        .agg(
            *aliased_columns(
                is_stored="true",
                **{f"stored_{f}": f"min_by({f}, sale_key)" for f in compared_cols},
            )
        )
    )
    is_same = " AND ".join(f"{field} <=> stored_{field}" for field in compared_cols)
    is_changed = f"is_stored AND NOT ({is_same})"
    amount_diff = "coalesce(total_amount, 0) - coalesce(stored_total_amount, 0)"
    return (
        skew_join(feed_df, facts_df, ["sale_id"], "left", spread_by=["row_id"])
        .groupBy("batch_ts")
        .agg(
            *aliased_columns(
                total_rows="count(*)",
                unreadable_rows="count_if(sale_id IS NULL)",
                new_rows="count_if(sale_id IS NOT NULL AND is_stored IS NULL)",
                same_rows=f"count_if(is_stored AND {is_same})",
                changed_rows=f"count_if({is_changed})",
                amount_difference=money_total(f"if({is_changed}, {amount_diff}, NULL)"),
            )
        )
    )
