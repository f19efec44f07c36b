"""Build fact table rows from staged sales."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame

from tillhouse.entities import SALES, Entity
from tillhouse.functions.retail import discount_amount
from tillhouse.functions.sql import literal, aliased_columns
from tillhouse.functions.times import date_key
from tillhouse.operators.joins import prefilter_by_keys, skew_join
from tillhouse.operators.ordering import number_rows_without_shuffle


def build_key_timeline(
    entity: Entity,
    dimension: DataFrame,
    new_versions: DataFrame | None = None,
    earliest_batch_ts: datetime | None = None,
) -> DataFrame:
    """Return each natural key's surrogate keys from ``earliest_batch_ts`` onward, with the batch each takes effect in.

    The timeline holds the key that was current in the earliest batch and the keys of any later ``new_versions``.
    Each natural key has at most one new version per batch.
    """
    natural_key = entity.own_id
    surrogate_key = entity.surrogate_key
    keys = dimension.where("is_current").select(
        natural_key,
        *aliased_columns(since="cast(NULL AS timestamp_ntz)", key=surrogate_key),
    )
    if new_versions is None:
        return keys.groupBy(natural_key).agg(
            *aliased_columns(
                **{
                    f"{surrogate_key}s": "array(struct(max(since) AS since, max(key) AS key))"
                }
            )
        )
    is_later = f"(since > {literal(earliest_batch_ts)}) IS TRUE"
    initial_version = f"max(struct(since, key)) FILTER (WHERE NOT {is_later})"
    timeline = f"array_append(collect_list(struct(since, key)) FILTER (WHERE {is_later}), {initial_version})"
    keys = keys.unionByName(
        new_versions.select(
            natural_key, *aliased_columns(since="effective_date", key=surrogate_key)
        )
    )
    return keys.groupBy(natural_key).agg(
        *aliased_columns(**{f"{surrogate_key}s": timeline})
    )


def build_new_facts(
    staged_sales: DataFrame,
    existing_facts: DataFrame,
    last_key: int,
    timelines: Mapping[Entity, DataFrame],
    loaded_at: datetime,
) -> DataFrame:
    """Build fact rows for staged sales that are not yet loaded, keeping the earliest record of any duplicate sale.

    Each fact references the customer and product versions current in its batch, or null if there are none. Rows
    are sorted by date within each partition so that date filters can skip most of a written file.
    """
    extra_columns = [
        name
        for name in staged_sales.columns
        if name in existing_facts.columns and name not in (*SALES.fields, "batch_ts")
    ]
    sales = staged_sales.select(
        *aliased_columns(sale_id="source_id", date_key=date_key("sale_date")),
        *(entity.own_id for entity in timelines),
        "quantity",
        "unit_price",
        "total_amount",
        *aliased_columns(discount_percent="coalesce(discount_percent, 0.00)"),
        "payment_method",
        "store_location",
        "row_hash",
        *extra_columns,
        "batch_ts",
        "row_id",
    )
    for entity, timeline in timelines.items():
        sales = _with_version_key(sales, entity, timeline)
    # Prefilter existing ids so that only those that may match a staged sale are shuffled.
    existing_ids = prefilter_by_keys(
        existing_facts.select("sale_id"),
        staged_sales.selectExpr("source_id AS sale_id"),
        "sale_id",
    ).distinct()
    new_sales = (
        sales.selectExpr(
            "*",
            "row_number() OVER (PARTITION BY sale_id ORDER BY batch_ts, row_id) AS delivery_no",
        )
        .where("delivery_no = 1 AND sale_id IS NOT NULL")
        .drop("row_id", "delivery_no")
        .join(existing_ids, "sale_id", "left_anti")
    )
    return number_rows_without_shuffle(
        new_sales, ["date_key", "sale_id"], SALES.surrogate_key, last_key
    ).select(
        "*",
        *aliased_columns(
            discount_amount=discount_amount("total_amount", "discount_percent"),
            net_amount="cast(total_amount - discount_amount AS decimal(12,2))",
            created_at=literal(loaded_at),
        ),
    )


def _with_version_key(
    sales: DataFrame, entity: Entity, timeline: DataFrame
) -> DataFrame:
    """Replace a dimension's natural key with its surrogate key as of each sale's batch.

    Sales rows are too narrow to benefit from resolving the keys separately and joining them back.
    """
    surrogate_key = entity.surrogate_key
    key_as_of_batch = f"array_max(filter({surrogate_key}s, k -> k.since IS NULL OR k.since <= batch_ts)).key"
    joined_df = skew_join(
        sales, timeline, [entity.own_id], "left", spread_by=["batch_ts", "row_id"]
    )
    return joined_df.select(
        "*", *aliased_columns(**{surrogate_key: key_as_of_batch})
    ).drop(entity.own_id, f"{surrogate_key}s")
