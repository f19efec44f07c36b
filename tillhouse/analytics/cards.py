"""Dashboard and card definitions. Each card filters, aggregates and sorts one analytics model."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc_nulls_last, desc_nulls_first, lit, row_number

from tillhouse.analytics.filters import NO_FILTERS, Filters
from tillhouse.functions.numbers import mean, money_total, total
from tillhouse.functions.sql import aliased_columns
from tillhouse.operators.ordering import get_top_rows


@dataclass(frozen=True)
class Card:
    """Query definition for a dashboard card.

    Attributes:
        model: name of the source analytics model.
        columns: space-separated columns to select, or to group by when ``measures`` is set.
        order: space-separated sort columns, prefixed with ``-`` for descending. Nulls sort as the largest value.
        limit: maximum row count for a top-N card. When set, the result includes a ``position`` column.
        filtered: whether the user's dashboard filters apply.
    """

    model: str
    columns: str = "*"
    measures: Mapping[str, str] = field(default_factory=dict)
    order: str = ""
    limit: int | None = None
    filtered: bool = True

    def _sort_keys(self) -> list[Column]:
        return [
            desc_nulls_first(name[1:]) if name.startswith("-") else asc_nulls_last(name)
            for name in self.order.split()
        ]

    def _rows(self, model_df: DataFrame, filters: Filters) -> DataFrame:
        df = filters.apply(model_df) if self.filtered else model_df
        columns = self.columns.split()
        return (
            df.groupBy(*columns).agg(*aliased_columns(**self.measures))
            if self.measures
            else df.select(*columns)
        )

    def answer(self, model_df: DataFrame, filters: Filters = NO_FILTERS) -> DataFrame:
        """Return the card's rows with its sort order and limit applied."""
        df = self._rows(model_df, filters)
        if self.limit:
            return get_top_rows(df, self._sort_keys(), self.limit)
        return df.orderBy(*self._sort_keys()) if self.order else df

    def numbered(self, model_df: DataFrame, filters: Filters = NO_FILTERS) -> DataFrame:
        """Return the card's rows with a row number in the ``position`` column.

        An unpartitioned window is safe because the result is small enough for one task: a top-N list,
        a single row, or totals per period, category or state.
        """
        if self.limit:
            return self.answer(model_df, filters)
        position = (
            row_number().over(Window.orderBy(*self._sort_keys()))
            if self.order
            else lit(1)
        )
        return self._rows(model_df, filters).withColumn("position", position)


def _unweighted_mean(column: str) -> str:
    """Return SQL for the mean of ``column``. Cards average the model's per-row percentages without weighting."""
    return mean(f"sum({column})", f"count({column})")


_REVENUE = {"net_revenue": money_total("net_revenue")}
_PROFIT = {
    "gross_profit": money_total("gross_profit"),
    "gross_margin_pct": _unweighted_mean("gross_margin_pct"),
}
_VOLUME = {
    "total_sales": total("total_sales"),
    "total_units_sold": total("total_units_sold"),
}

# Without a time grain filter, these KPIs sum across all five grains and count every sale five times.
GRAIN_KPIS = {
    "total_revenue": money_total("net_revenue"),
    **_VOLUME,
    "total_gross_profit": money_total("gross_profit"),
}

DASHBOARDS = {
    "executive": {
        "kpi_snapshot": Card("executive_kpis"),
        "revenue_margin_trend": Card(
            "revenue_profit_trends", "period_month", _REVENUE | _PROFIT, "period_month"
        ),
        "revenue_by_state": Card(
            "geo_performance",
            "state",
            {
                **_REVENUE,
                "total_orders": total("total_orders"),
                "repeat_customer_rate_pct": _unweighted_mean(
                    "repeat_customer_rate_pct"
                ),
            },
            "-net_revenue state",
        ),
        "load_health": Card(
            "run_health",
            "run_id run_date job_name status records_inserted records_updated records_rejected "
            "execution_time_seconds",
            order="-run_date -run_id",
            limit=50,
        ),
    },
    "revenue": {
        **{
            name: Card("revenue_sales_time_grains", "", {name: sql})
            for name, sql in GRAIN_KPIS.items()
        },
        "sales_by_time_grain": Card(
            "revenue_sales_time_grains",
            "time_grain period_start",
            _VOLUME | _REVENUE | _PROFIT,
            "period_start time_grain",
        ),
        "category_performance_by_grain": Card(
            "revenue_sales_time_grains",
            "time_grain category",
            _VOLUME | _REVENUE | _PROFIT,
            "-net_revenue time_grain category",
        ),
        "discount_effectiveness": Card(
            "discount_effectiveness", order="period_month discount_band"
        ),
        "payment_mix": Card(
            "payment_mix", order="period_month -net_revenue payment_method"
        ),
    },
    "customers": {
        "customer_ltv_leaderboard": Card(
            "customer_ltv",
            "customer_key customer_id full_name state value_segment total_orders lifetime_value "
            "avg_order_value recency_days",
            order="-lifetime_value customer_key",
            limit=100,
        ),
        "cohort_retention_matrix": Card(
            "customer_retention_cohorts",
            "cohort_month cohort_age_months retention_pct active_customers cohort_customers",
            order="cohort_month cohort_age_months",
        ),
        "customer_segment_distribution": Card(
            "customer_ltv",
            "value_segment",
            {
                "customers": "count(*)",
                "total_value": money_total("lifetime_value"),
                "avg_value": _unweighted_mean("lifetime_value"),
            },
            "-total_value value_segment",
            filtered=False,
        ),
        "repeat_rate_by_geography": Card(
            "geo_performance",
            "state city total_orders net_revenue repeat_customer_rate_pct",
            order="-repeat_customer_rate_pct state city",
            limit=100,
        ),
    },
    "products": {
        "top_product_performance": Card(
            "product_performance",
            "product_key product_id product_name category brand total_orders units_sold net_revenue "
            "gross_profit",
            order="-net_revenue product_key",
            limit=100,
        ),
        "inventory_risk_monitor": Card(
            "inventory_health",
            "product_key product_id product_name category stock_quantity stock_risk_band "
            "inventory_cost_value inventory_sales_value",
            order="stock_quantity -inventory_cost_value product_key",
            limit=150,
        ),
        "category_demand_trend": Card(
            "revenue_profit_trends",
            "period_month category",
            {"total_units": total("total_units"), **_REVENUE},
            "period_month -net_revenue category",
        ),
    },
    "operations": {
        "latest_etl_runs": Card("run_health", order="-run_date -run_id", limit=100),
        "recent_dq_trends": Card(
            "dq_trends", order="-validation_date entity", limit=180
        ),
        "recent_preload_rejections": Card(
            "preload_rejection_summary", order="-rejection_date entity", limit=180
        ),
    },
    "planning": {
        "revenue_forecast": Card(
            "revenue_orders_forecast_30d",
            "forecast_date projected_revenue projected_revenue_lower projected_revenue_upper",
            order="forecast_date",
        ),
        "orders_forecast": Card(
            "revenue_orders_forecast_30d",
            "forecast_date projected_orders projected_orders_lower projected_orders_upper",
            order="forecast_date",
        ),
        "actual_vs_forecast": Card(
            "revenue_orders_actual_vs_forecast", order="metric_date series_type"
        ),
        "forecast_vs_baseline": Card("revenue_orders_forecast_summary"),
    },
}

CARDS = {name: card for cards in DASHBOARDS.values() for name, card in cards.items()}
