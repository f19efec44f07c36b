"""Evaluate dashboard cards, either all at once or individually from the source tables."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import customers, operations, products, sales
from tillhouse.analytics.cards import CARDS, DASHBOARDS, GRAIN_KPIS, Card
from tillhouse.analytics.filters import NO_FILTERS, Filters
from tillhouse.analytics.models import get_model_builders, prepare_shared_source
from tillhouse.analytics.star import (
    read_dated_facts,
    read_dated_orders,
    mark_as_distinct_orders,
)
from tillhouse.clock import REPORT_DATE
from tillhouse.functions.sql import any_of, literal, aliased_columns
from tillhouse.session import map_concurrently
from tillhouse.sources.files import materialize
from tillhouse.sources.tables import OverlaySource, Source, TableSource, union_all

type Selections = Mapping[str, Filters]

# Default selections (named filter presets) for three of the cards. Callers can override them.
MARGIN_TREND_SELECTIONS = {
    "all": NO_FILTERS,
    "filtered": Filters(
        date_from=date(2024, 3, 15),
        date_to=date(2025, 6, 1),
        categories=("Electronics", "Clothing"),
    ),
}
GRAIN_KPI_SELECTIONS = {
    "unfiltered": NO_FILTERS,
    "month": Filters(grain="month"),
    "week_range": Filters(
        grain="week", date_from=date(2025, 1, 1), date_to=date(2025, 6, 30)
    ),
    "quarter_category": Filters(
        grain="quarter", date_from=date(2024, 2, 1), categories=("Electronics",)
    ),
}
LEADERBOARD_SELECTIONS = {
    "all": NO_FILTERS,
    "filtered": Filters(states=("QA", "QB"), segments=("Premium", "Regular")),
}


def evaluate_dashboards(
    models: TableSource, filters: Filters = NO_FILTERS
) -> DataFrame:
    """Evaluate all cards on prebuilt models, returning one JSON ``row`` per ``dashboard``, ``card`` and ``position``."""

    def evaluate_card(dashboard: str, name: str, card: Card) -> DataFrame:
        result = card.numbered(models[card.model], filters)
        display_columns = ", ".join(
            column for column in result.columns if column != "position"
        )
        row_json = (
            f"to_json(struct({display_columns}), map('ignoreNullFields', 'false'))"
        )
        return result.select(
            *aliased_columns(
                dashboard=literal(dashboard),
                card=literal(name),
                position="position",
                row=row_json,
            )
        )

    return union_all(
        evaluate_card(dashboard, name, card)
        for dashboard, cards in DASHBOARDS.items()
        for name, card in cards.items()
    )


def dashboard_suite_refresh(
    spark: SparkSession,
    source: Source,
    filters: Filters = NO_FILTERS,
    as_of: date = REPORT_DATE,
) -> DataFrame:
    """Evaluate every dashboard card with the given filters, computing each required model once."""
    shared_source = prepare_shared_source(spark, source)
    model_refs = [card.model for card in CARDS.values()]
    monthly_grains = dict.fromkeys(
        ("revenue_profit_trends", "discount_effectiveness", "payment_mix"), ["month"]
    )
    grains_by_model = {**monthly_grains, "revenue_sales_time_grains": filters.grains}

    def build_model(name: str) -> DataFrame:
        facts = shared_source["fact_sales"].where(
            filters.fact_condition(*grains_by_model[name])
            if name in grains_by_model
            else "true"
        )
        model = get_model_builders(
            spark, OverlaySource(spark, shared_source, fact_sales=facts), as_of
        )[name]()
        return materialize(model) if model_refs.count(name) > 1 else model

    return evaluate_dashboards(
        map_concurrently(spark, build_model, dict.fromkeys(model_refs)), filters
    )


def _evaluate_selections(
    card: Card, model: DataFrame, selections: Selections
) -> DataFrame:
    return union_all(
        card.answer(model, filters).select(
            *aliased_columns(selection=literal(name)), "*"
        )
        for name, filters in selections.items()
    )


def _move_columns_first(rows: DataFrame, *first: str) -> DataFrame:
    return rows.select(
        *first, *(column for column in rows.columns if column not in first)
    )


def _build_monthly_category_totals(
    spark: SparkSession, source: Source, *selections: Filters
) -> DataFrame:
    """Build ``revenue_profit_trends`` without the distinct counts, which no card displays."""
    facts = read_dated_facts(spark, source).where(
        any_of(filters.fact_condition("month") for filters in selections)
    )
    return sales.aggregate_by_category_month(facts, source)


def _build_period_category_totals(
    spark: SparkSession, source: Source, filters: Filters = NO_FILTERS
) -> DataFrame:
    """Build ``revenue_sales_time_grains``, counting each fact row as a distinct sale."""
    facts = read_dated_facts(spark, source).where(
        filters.fact_condition(*filters.grains)
    )
    return sales.aggregate_by_category_period(mark_as_distinct_orders(facts), source)


def revenue_margin_trend(
    spark: SparkSession,
    source: Source,
    selections: Selections = MARGIN_TREND_SELECTIONS,
) -> DataFrame:
    """Return monthly revenue, profit and mean category margin for each selection."""
    monthly_totals = _build_monthly_category_totals(spark, source, *selections.values())
    return _evaluate_selections(
        CARDS["revenue_margin_trend"], materialize(monthly_totals), selections
    )


def category_demand_trend(
    spark: SparkSession, source: Source, filters: Filters = NO_FILTERS
) -> DataFrame:
    """Return monthly units and revenue by category."""
    monthly_totals = _build_monthly_category_totals(spark, source, filters)
    return CARDS["category_demand_trend"].answer(monthly_totals, filters)


def grain_kpi_totals(
    spark: SparkSession, source: Source, selections: Selections = GRAIN_KPI_SELECTIONS
) -> DataFrame:
    """Return total revenue, sales, units and profit per selection, summed over all five grains if none is set."""
    orders = read_dated_orders(
        spark,
        source,
        any_of(
            filters.fact_condition(*filters.grains) for filters in selections.values()
        ),
    )
    period_totals = materialize(sales.aggregate_by_category_period(orders, source))
    return _evaluate_selections(
        Card("revenue_sales_time_grains", "", GRAIN_KPIS), period_totals, selections
    )


def sales_by_time_grain(
    spark: SparkSession, source: Source, filters: Filters = NO_FILTERS
) -> DataFrame:
    """Return sales, units, revenue, profit and mean category margin by time grain and period."""
    period_totals = _build_period_category_totals(spark, source, filters)
    return CARDS["sales_by_time_grain"].answer(period_totals, filters)


def category_performance_by_grain(
    spark: SparkSession, source: Source, filters: Filters = NO_FILTERS
) -> DataFrame:
    """Return totals and mean period margin by category and time grain."""
    period_totals = _build_period_category_totals(spark, source, filters)
    return CARDS["category_performance_by_grain"].answer(period_totals, filters)


def repeat_rate_by_geography(
    spark: SparkSession, source: Source, filters: Filters = NO_FILTERS
) -> DataFrame:
    """Return the top 100 cities by repeat customer rate."""
    top_cities = CARDS["repeat_rate_by_geography"].answer(
        customers.geo_performance(spark, source), filters
    )
    return _move_columns_first(top_cities, "position")


def customer_ltv_leaderboard(
    spark: SparkSession,
    source: Source,
    selections: Selections = LEADERBOARD_SELECTIONS,
    as_of: date = REPORT_DATE,
) -> DataFrame:
    """Return the top 100 customers by lifetime value for each selection."""
    card = CARDS["customer_ltv_leaderboard"]
    lifetime_values = customers.customer_ltv(spark, source, as_of).select(
        *card.columns.split()
    )
    return _move_columns_first(
        _evaluate_selections(card, lifetime_values, selections),
        "selection",
        "customer_key",
        "position",
    )


def customer_segment_distribution(spark: SparkSession, source: Source) -> DataFrame:
    """Return customer count and lifetime value by value segment."""
    return CARDS["customer_segment_distribution"].answer(
        customers.customer_ltv(spark, source)
    )


def top_product_performance(
    spark: SparkSession, source: Source, filters: Filters = NO_FILTERS
) -> DataFrame:
    """Return the top 100 products by revenue."""
    top_products = CARDS["top_product_performance"].answer(
        products.product_performance(spark, source), filters
    )
    return _move_columns_first(top_products, "product_key", "position")


def inventory_risk_monitor(
    spark: SparkSession, source: Source, filters: Filters = NO_FILTERS
) -> DataFrame:
    """Return the 150 products with the lowest stock, breaking ties by highest inventory value."""
    low_stock_products = CARDS["inventory_risk_monitor"].answer(
        products.inventory_health(spark, source), filters
    )
    return _move_columns_first(low_stock_products, "product_key", "position")


def latest_etl_runs(spark: SparkSession, source: Source) -> DataFrame:
    """Return the 100 most recent ETL runs with their status, record counts and errors."""
    return _move_columns_first(
        CARDS["latest_etl_runs"].answer(operations.run_health(spark, source)),
        "run_id",
        "position",
    )


def recent_dq_trends(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest 180 rows of the daily data quality trend."""
    return CARDS["recent_dq_trends"].answer(operations.dq_trends(spark, source))


def recent_preload_rejections(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest 180 rows of the daily data contract rejection summary."""
    return CARDS["recent_preload_rejections"].answer(
        operations.preload_rejection_summary(spark, source)
    )
