"""The analytics models that dashboards query by name, as views or as stored tables."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import customers, forecast, operations, products, sales
from tillhouse.analytics.star import read_orders
from tillhouse.clock import REPORT_DATE
from tillhouse.session import map_concurrently
from tillhouse.sources.files import Location, SharedPath, resolve_output_folder
from tillhouse.sources.stored import SnapshotTable, get_latest_snapshot_path
from tillhouse.sources.tables import OverlaySource, Source, create_small_df

MODEL_FOLDER = "models"

_DATE_INDEPENDENT_MODELS = (
    sales.daily_sales_summary,
    sales.sales_by_category,
    sales.monthly_trends,
    sales.revenue_profit_trends,
    sales.revenue_sales_time_grains,
    sales.discount_effectiveness,
    sales.payment_mix,
    customers.customer_segments,
    customers.customer_retention_cohorts,
    customers.geo_performance,
    products.top_products,
    products.product_performance,
    products.inventory_health,
    operations.run_health,
    operations.quarantine_summary,
    operations.dq_trends,
    operations.preload_rejection_summary,
)
_AS_OF_MODELS = (
    sales.executive_kpis,
    customers.customer_ltv,
    forecast.revenue_orders_forecast_30d,
    forecast.revenue_orders_actual_vs_forecast,
    forecast.revenue_orders_forecast_summary,
)


def get_model_builders(
    spark: SparkSession, source: Source, as_of: date
) -> dict[str, Callable[[], DataFrame]]:
    """Return a builder function for each model, keyed by model name."""
    return {
        **{
            model.__name__: partial(model, spark, source)
            for model in _DATE_INDEPENDENT_MODELS
        },
        **{
            model.__name__: partial(model, spark, source, as_of)
            for model in _AS_OF_MODELS
        },
    }


def prepare_shared_source(spark: SparkSession, source: Source) -> Source:
    """Return a source to share across models, so that duplicate sale IDs are detected only once."""
    return OverlaySource(spark, source, fact_sales=read_orders(spark, source))


def register_views(
    spark: SparkSession, source: Source, as_of: date = REPORT_DATE
) -> None:
    """Register each model as a temporary view that is recomputed on every query."""
    builders = get_model_builders(spark, prepare_shared_source(spark, source), as_of)
    map_concurrently(
        spark, lambda name: builders[name]().createOrReplaceTempView(name), builders
    )


def analytics_models_publish(
    spark: SparkSession,
    source: Source,
    out_dir: Location | None = None,
    as_of: date = REPORT_DATE,
) -> DataFrame:
    """Compute and store every model, so that dashboards do not need to scan the fact table.

    Each model replaces its previous snapshot and is registered as a temporary view; other sessions can load
    them with :func:`read_published_models`. Returns the row count read back from each stored model.
    """
    folder = resolve_output_folder(spark, out_dir) / MODEL_FOLDER
    builders = get_model_builders(spark, prepare_shared_source(spark, source), as_of)

    def publish(name: str) -> int:
        model = builders[name]()
        snapshot = SnapshotTable(folder / name, model.schema).replace(model)
        snapshot.createOrReplaceTempView(name)
        return snapshot.count()

    return create_small_df(
        spark,
        map_concurrently(spark, publish, builders).items(),
        "model string, row_count bigint",
    )


def read_published_models(
    spark: SparkSession, out_dir: Location
) -> dict[str, DataFrame]:
    """Read the latest snapshot of each model published to ``out_dir``."""
    folder = SharedPath(spark, out_dir) / MODEL_FOLDER
    snapshots = {
        name: get_latest_snapshot_path(folder / name) for name in folder.names()
    }
    return {
        name: spark.read.parquet(snapshot.uri)
        for name, snapshot in snapshots.items()
        if snapshot
    }
