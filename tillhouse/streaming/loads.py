"""Streaming jobs that load the warehouse as files arrive.

A source file must contain complete deliveries, since duplicates are detected within a delivery. The streams keep
no state outside the stored tables, so a previously loaded sale or version is recognised regardless of its age.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillhouse.clock import now
from tillhouse.entities import PRODUCTS, SALES
from tillhouse.operators.contracts import apply_contracts
from tillhouse.operators.ordering import highest_key
from tillhouse.operators.staging import build_staged_rows
from tillhouse.plans.preload import build_rejection_entries, stage
from tillhouse.plans.steps import append_facts, merge_dimension
from tillhouse.session import run_concurrently
from tillhouse.settings.model import (
    ColumnContract,
    with_contract_fields,
    read_contracts,
    get_required_entities,
)
from tillhouse.sources.files import Location
from tillhouse.sources.landing import FeedTables
from tillhouse.sources.tables import Feeds, build_feed_schema, read_feeds
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.runner import DEFAULT_TRIGGER, Pace, read_stream, run_stream

# Number of micro-batches between full snapshots of the product dimension. Only changes are written in between.
SNAPSHOT_EVERY = 8


def get_sales_with_parent_feeds(
    sales: DataFrame, source: Location, contracts: Sequence[ColumnContract]
) -> Feeds:
    """Return the sales and the parent feeds they reference, limited to the batches present in ``sales``."""
    spark = sales.sparkSession
    batch_timestamps = [
        row.batch_ts for row in sales.select("batch_ts").distinct().collect()
    ]
    parent_feeds = FeedTables(
        spark, read_feeds(spark, source, get_required_entities(contracts, SALES))
    )
    return {**parent_feeds.extract(batch_timestamps).feeds, SALES: sales}


def stream_sales_fact_append(
    spark: SparkSession,
    source: Location,
    out_dir: Location | None = None,
    pace: Pace = DEFAULT_TRIGGER,
) -> DataFrame:
    """Validate incoming sales, append valid rows to the fact table exactly once, and quarantine rejected rows."""
    warehouse = Warehouse(spark, out_dir, seed=source)
    contracts = read_contracts(spark, source)
    entity = with_contract_fields(SALES, contracts)
    warehouse.declare(entity)
    fact_table = warehouse.facts()
    quarantine_table = warehouse.audit("rejected_rows")

    def write_batch(sales: DataFrame, label: str) -> None:
        validated = apply_contracts(
            SALES, get_sales_with_parent_feeds(sales, source, contracts), contracts
        ).stored()
        run_concurrently(
            spark,
            lambda: quarantine_table.append(
                build_rejection_entries([validated]), label
            ),
            lambda: append_facts(warehouse, build_staged_rows(validated, now()), label),
        )

    def is_committed(label: str) -> bool:
        return fact_table.has(label) and quarantine_table.has(label)

    stream_df = read_stream(spark, source, entity.feed, pace, build_feed_schema(entity))
    run_stream(
        stream_df, warehouse.root, "sales_stream", pace, write_batch, is_committed
    )
    dimension_keys = ("customer_key", "product_key", "date_key")
    return fact_table.appended().select(
        "sale_id", "batch_ts", *dimension_keys, "quantity", "net_amount"
    )


def stream_product_scd2(
    spark: SparkSession,
    source: Location,
    out_dir: Location | None = None,
    pace: Pace = DEFAULT_TRIGGER,
) -> DataFrame:
    """Merge incoming products into the SCD Type 2 dimension and return the versions added so far.

    A running stream retains its two most recent snapshots.
    """
    warehouse = Warehouse(spark, out_dir, seed=source)
    contracts = read_contracts(spark, source)
    dimension = warehouse.dimension(PRODUCTS)

    def write_batch(products_df: DataFrame, label: str) -> None:
        staged = stage(
            {PRODUCTS: apply_contracts(PRODUCTS, {PRODUCTS: products_df}, contracts)},
            warehouse,
            label,
        )
        merge_dimension(warehouse, PRODUCTS, staged[PRODUCTS], label, SNAPSHOT_EVERY)
        dimension.snapshots.expire(keep=1)

    stream_df = read_stream(
        spark,
        source,
        PRODUCTS.feed,
        pace,
        build_feed_schema(with_contract_fields(PRODUCTS, contracts)),
    )
    run_stream(
        stream_df,
        warehouse.root,
        "product_stream",
        pace,
        write_batch,
        dimension.changes.has,
    )
    new_versions_df = dimension.read().where(
        f"product_key > {highest_key(dimension.initial(), 'product_key')}"
    )
    validity_columns = ("effective_date", "expiration_date", "is_current")
    return new_versions_df.select(
        "product_id",
        *validity_columns,
        "unit_price",
        "cost_price",
        "stock_quantity",
        "row_hash",
    )
