"""Type 2 slowly changing dimensions (SCD2), which keep every version of a customer or product.

A business key's *live version* is its current version with the highest surrogate key. A corrupt history may have
several current versions or none.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from tillhouse.entities import CUSTOMERS, PRODUCTS, Entity
from tillhouse.functions import retail
from tillhouse.functions.sql import literal, aliased_columns
from tillhouse.operators.joins import prefilter_by_keys, skew_join
from tillhouse.operators.ordering import highest_key, number_rows

# Sentinel expiration_date for a version that has not expired.
OPEN_END = datetime(9999, 12, 31, 23, 59, 59)

# Columns that identify a version's source row.
_LINEAGE_COLUMNS = ("source_file", "row_id")

# Columns that are recomputed for current versions on every merge.
_REFRESHED_COLUMNS = {
    CUSTOMERS: {},
    PRODUCTS: {
        "profit_margin": retail.profit_margin("unit_price", "cost_price"),
        "stock_status": retail.stock_status("stock_quantity"),
    },
}

# Columns that are computed once, when a version is inserted.
_DERIVED_COLUMNS = {
    CUSTOMERS: {
        "full_name": retail.full_name("first_name", "last_name"),
        "age_group": retail.age_group("date_of_birth", "batch_ts"),
    },
    PRODUCTS: {},
}


def get_current_versions(
    entity: Entity, dimension: DataFrame, **columns: str
) -> DataFrame:
    """Return the given ``columns`` of the live version for each business key that has a current version."""
    aggregates = {
        name: f"max_by({column}, {entity.surrogate_key})"
        for name, column in columns.items()
    }
    return (
        dimension.where("is_current")
        .groupBy(entity.own_id)
        .agg(*aliased_columns(**aggregates))
    )


def build_new_versions(
    entity: Entity, staged: DataFrame, dimension: DataFrame
) -> DataFrame:
    """Build the versions that staged rows add to a dimension; ``is_update`` flags those that replace another.

    Multiple batches are merged in one pass, with the same result as merging them sequentially: an unchanged row
    has the live version's hash, so comparing each row with the previous row for its business key is enough. Each
    business key has at most one staged row per batch, which bounds the window size. Surrogate keys are assigned
    in delivery order.
    """
    return _build_versions(
        entity,
        _select_incoming_rows(entity, staged),
        dimension,
        highest_key(dimension, entity.surrogate_key),
    )


def build_late_arriving_versions(
    entity: Entity,
    staged: DataFrame,
    newer_rows: DataFrame,
    initial_versions: DataFrame,
    added_versions: DataFrame,
) -> DataFrame:
    """Like :func:`build_new_versions`, for rows that arrive after ``newer_rows`` have been merged.

    The dimension is passed as its ``initial_versions`` plus the subsequent ``added_versions``. All stored versions are
    retained. A newer row that was originally a no-op now gets a version if it reverts a change made by the late rows.
    History for business keys that are absent from the late rows is filtered out before any shuffle.
    """
    late_rows = _select_incoming_rows(entity, staged)
    stored_versions = added_versions.selectExpr(
        "effective_date AS batch_ts",
        *_LINEAGE_COLUMNS,
        entity.own_id,
        "row_hash",
        "true AS is_stored",
    )
    existing_history = _select_incoming_rows(entity, newer_rows).unionByName(
        stored_versions, allowMissingColumns=True
    )
    late_ids = late_rows.select(entity.own_id)
    # Use an inner join: Spark would push a semi-join, and its shuffle, down below the prefilter.
    history = late_rows.unionByName(
        prefilter_by_keys(existing_history, late_ids, entity.own_id).join(
            late_ids.distinct(), entity.own_id
        )
    )
    surrogate_keys = initial_versions.select(entity.surrogate_key).union(
        added_versions.select(entity.surrogate_key)
    )
    return _build_versions(
        entity,
        history,
        prefilter_by_keys(initial_versions, late_ids, entity.own_id),
        highest_key(surrogate_keys, entity.surrogate_key),
    )


def _select_incoming_rows(entity: Entity, staged: DataFrame) -> DataFrame:
    columns = (
        "batch_ts",
        *_LINEAGE_COLUMNS,
        f"source_id AS {entity.own_id}",
        *entity.attributes,
        "false AS is_stored",
    )
    return staged.where("source_id IS NOT NULL").selectExpr(*columns)


def _build_versions(
    entity: Entity, history: DataFrame, initial_versions: DataFrame, max_key: int
) -> DataFrame:
    """Build a version per change. ``until`` is the next stored version's start, where the superseded one currently ends."""
    business_key = entity.own_id
    surrogate_key = entity.surrogate_key
    order = ("batch_ts", *_LINEAGE_COLUMNS, "NOT is_stored")
    window_asc = f"OVER (PARTITION BY {business_key} ORDER BY {', '.join(order)})"
    window_desc = f"OVER (PARTITION BY {business_key} ORDER BY {', '.join(f'{column} DESC' for column in order)})"
    changes = (
        history.join(
            get_current_versions(
                entity, initial_versions, live_key=surrogate_key, live_hash="row_hash"
            ),
            business_key,
            "left",
        )
        .select("*", *aliased_columns(previous_hash=f"lag(row_hash) {window_asc}"))
        .where("is_stored OR NOT row_hash <=> coalesce(previous_hash, live_hash)")
        .select(
            "*",
            *aliased_columns(
                is_update="previous_hash IS NOT NULL OR live_key IS NOT NULL",
                replaced_at=f"lead(batch_ts) {window_asc}",
                until=f"min(if(is_stored, batch_ts, {literal(OPEN_END)})) {window_desc}",
            ),
        )
        .where("NOT is_stored")
        .drop("live_key", "live_hash", "previous_hash")
    )
    return number_rows(
        changes, ["batch_ts", *_LINEAGE_COLUMNS], surrogate_key, after=max_key
    ).select(
        surrogate_key,
        *entity.fields,
        *aliased_columns(
            **_DERIVED_COLUMNS[entity],
            **_REFRESHED_COLUMNS[entity],
            effective_date="batch_ts",
            expiration_date=f"coalesce(replaced_at, {literal(OPEN_END)})",
            is_current="replaced_at IS NULL",
            created_at="batch_ts",
            updated_at="coalesce(replaced_at, batch_ts)",
        ),
        *_LINEAGE_COLUMNS,
        "is_update",
        "until",
    )


def merge_versions(
    entity: Entity, dimension: DataFrame, new_versions: DataFrame
) -> DataFrame:
    """Return the full dimension with new versions inserted and superseded versions expired.

    For each business key, the first new version after all stored versions expires every current version. Likewise,
    the first new version between two stored versions shortens the earlier one, which a previous merge already expired.
    """
    expirations = new_versions.groupBy(
        entity.own_id, *aliased_columns(_until="until")
    ).agg(*aliased_columns(_ends_at="min(effective_date)"))
    until_sql = f"CASE WHEN is_current THEN {literal(OPEN_END)} WHEN updated_at = expiration_date THEN updated_at END"
    updates = {
        "expiration_date": "coalesce(_ends_at, expiration_date)",
        "updated_at": "coalesce(_ends_at, updated_at)",
        "is_current": "is_current AND _ends_at IS NULL",
        **{
            name: f"if(is_current AND _ends_at IS NULL, {sql}, {name})"
            for name, sql in _REFRESHED_COLUMNS[entity].items()
        },
    }
    stored_versions = dimension.select("*", *aliased_columns(_until=until_sql))
    joined = skew_join(
        stored_versions,
        expirations,
        [entity.own_id, "_until"],
        "left",
        spread_by=[entity.surrogate_key],
    )
    updated = joined.select(
        *aliased_columns(
            **{name: updates.get(name, name) for name in dimension.columns}
        )
    )
    return updated.unionByName(new_versions.select(*dimension.columns))


def effective_at_sql(as_of: str) -> str:
    """Build a SQL predicate for whether a version is effective at ``as_of``, regardless of ``is_current``."""
    return f"(effective_date <= {as_of} AND (expiration_date IS NULL OR expiration_date > {as_of}))"
