"""Linear-trend forecasts of revenue, orders and product demand.

Revenue and order trends are fitted to the days with sales in the history window, indexed 1 to n. The forecast
interval is +/- 1.96 sample standard deviations of the daily values, not of the residuals. Forecasts are clamped
at zero, and sales after the as-of date are ignored.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics.star import read_dated_facts
from tillhouse.clock import REPORT_DATE
from tillhouse.entities import PRODUCTS
from tillhouse.functions.numbers import to_money, percent, ratio, total
from tillhouse.functions.sql import literal, aliased_columns, struct
from tillhouse.functions.trend import trend_fraction, trend_aggregates, trend_value
from tillhouse.operators.scd2 import get_current_versions
from tillhouse.sources.tables import Source, read_table

HISTORY_DAYS = 120
HORIZON_DAYS = 30
INTERVAL_Z_SCORE = 1.96

_DAYS_AHEAD = f"sequence(1, {HORIZON_DAYS})"


def _aggregate_daily_totals(
    spark: SparkSession, source: Source, first: date, last: date
) -> DataFrame:
    """Return the order count and revenue in cents for each day with sales."""
    facts = read_dated_facts(spark, source, first, last)
    return facts.groupBy("sale_day").agg(
        *aliased_columns(
            orders="count(DISTINCT sale_id)",
            cents=f"bigint(100 * {total('net_amount')})",
        )
    )


def _fit_aggregates(series: str, value: str) -> dict[str, str]:
    half_width = f"{INTERVAL_Z_SCORE}D * coalesce(stddev_samp({value}), 0)"
    return {**trend_aggregates(series, value, "step"), f"{series}_band": half_width}


def _fit_history(spark: SparkSession, source: Source, as_of: date) -> DataFrame:
    """Return one row with the fitted order and revenue trends and the ``recent`` daily totals used as a baseline."""
    history = _aggregate_daily_totals(
        spark, source, as_of - timedelta(HISTORY_DAYS), as_of
    )
    is_recent = f"sale_day >= {literal(as_of - timedelta(HORIZON_DAYS))}"
    # The unpartitioned window and collect_list are bounded to one row per day of history.
    return history.select(
        "*", *aliased_columns(step="row_number() OVER (ORDER BY sale_day)")
    ).agg(
        *aliased_columns(
            n="count(*)",
            **_fit_aggregates("orders", "orders"),
            **_fit_aggregates("cents", "cents"),
            recent=f"collect_list(struct(sale_day, orders, cents)) FILTER (WHERE {is_recent})",
        )
    )


def _forecast_value(series: str, band_offset: int = 0) -> str:
    """Return SQL for the integer forecast at day ``ahead``, shifted by ``band_offset`` interval half-widths."""
    return f"greatest(bigint(round({trend_value(series, 'n', 'ahead')} + {band_offset} * {series}_band)), 0)"


def _forecast_days(as_of: date) -> str:
    """Return SQL for an array of daily forecasts with the same schema as ``recent``."""
    daily_forecast = struct(
        sale_day=f"date_add({literal(as_of)}, ahead)",
        orders=_forecast_value("orders"),
        cents=_forecast_value("cents"),
    )
    return f"transform({_DAYS_AHEAD}, ahead -> {daily_forecast})"


def revenue_orders_forecast_30d(
    spark: SparkSession, source: Source, as_of: date = REPORT_DATE
) -> DataFrame:
    """Forecast daily orders and revenue for the next 30 days, with lower and upper bounds."""
    horizon = _fit_history(spark, source, as_of).selectExpr(
        "*", f"explode({_DAYS_AHEAD}) AS ahead"
    )
    return horizon.select(
        *aliased_columns(
            forecast_date=f"date_add({literal(as_of)}, ahead)",
            projected_orders=_forecast_value("orders"),
            projected_revenue=f"{_forecast_value('cents')} / 100",
            projected_orders_lower=_forecast_value("orders", -1),
            projected_orders_upper=_forecast_value("orders", 1),
            projected_revenue_lower=f"{_forecast_value('cents', -1)} / 100",
            projected_revenue_upper=f"{_forecast_value('cents', 1)} / 100",
        )
    )


def revenue_orders_actual_vs_forecast(
    spark: SparkSession, source: Source, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return a daily series of the trailing month's actuals (days with sales only) and the 30-day forecast."""
    series_expr = f"explode(map('actual', recent, 'forecast', {_forecast_days(as_of)})) AS (series_type, days)"
    return (
        _fit_history(spark, source, as_of)
        .selectExpr(series_expr)
        .selectExpr("series_type", "inline(days)")
        .select(
            *aliased_columns(metric_date="sale_day"),
            "series_type",
            *aliased_columns(orders_count="orders", revenue_amount="cents / 100"),
        )
    )


def revenue_orders_forecast_summary(
    spark: SparkSession, source: Source, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return one row comparing the 30-day forecast totals with the trailing month's actuals."""
    series = _fit_history(spark, source, as_of).select(
        "recent", *aliased_columns(coming=_forecast_days(as_of))
    )
    totals = series.selectExpr(
        *(
            f"aggregate({period}.{measure}, 0L, (so_far, x) -> so_far + x) AS {period}_{measure}"
            for period in ("recent", "coming")
            for measure in ("orders", "cents")
        )
    )

    def pct_change(measure: str) -> str:
        return f"double({percent(f'coming_{measure} - recent_{measure}', f'recent_{measure}', 18)})"

    return totals.select(
        *aliased_columns(
            as_of_date=literal(as_of),
            baseline_revenue_30d=to_money("recent_cents * 0.01"),
            forecast_revenue_30d="coming_cents / 100",
            revenue_delta_pct_vs_last_30d=pct_change("cents"),
            baseline_orders_30d="recent_orders",
            forecast_orders_30d="coming_orders",
            orders_delta_pct_vs_last_30d=pct_change("orders"),
            avg_daily_forecast_revenue=f"double({ratio('coming_cents * 0.01', str(HORIZON_DAYS))})",
            avg_daily_forecast_orders=f"double({ratio('coming_orders', str(HORIZON_DAYS))})",
        )
    )


def forecast_backtest(
    spark: SparkSession,
    source: Source,
    first_origin: date = date(2024, 1, 1),
    last_origin: date = date(2025, 10, 1),
) -> DataFrame:
    """Backtest the revenue forecast from monthly origins, measuring error and interval coverage against actuals.

    The facts are aggregated by day once. All origins reuse the resulting map, which is bounded by the date range.
    """
    daily_totals = _aggregate_daily_totals(
        spark,
        source,
        first_origin - timedelta(HISTORY_DAYS),
        last_origin + timedelta(HORIZON_DAYS),
    )
    origins = (
        f"sequence({literal(first_origin)}, {literal(last_origin)}, INTERVAL 1 MONTH)"
    )
    backtest_days = (
        daily_totals.agg(
            *aliased_columns(
                cents_by_day="map_from_entries(collect_list(struct(sale_day, cents)))"
            )
        )
        .selectExpr("cents_by_day", f"explode({origins}) AS origin_date")
        .selectExpr("*", f"explode(sequence(-{HISTORY_DAYS}, {HORIZON_DAYS})) AS ahead")
        .select(
            "origin_date",
            "ahead",
            *aliased_columns(cents="cents_by_day[date_add(origin_date, ahead)]"),
        )
        .select("*", *aliased_columns(known="if(ahead <= 0, cents, NULL)"))
        .select(
            "*",
            *aliased_columns(
                step="count(known) OVER (PARTITION BY origin_date ORDER BY ahead)"
            ),
        )
    )
    actuals = "collect_list(struct(ahead, coalesce(cents, 0) AS actual)) FILTER (WHERE ahead > 0)"
    predictions = (
        backtest_days.groupBy("origin_date")
        .agg(
            *aliased_columns(
                n="count(known)", **_fit_aggregates("cents", "known"), outcome=actuals
            )
        )
        .selectExpr("*", "inline(outcome)")
        .select("*", *aliased_columns(line=trend_value("cents", "n", "ahead")))
    )
    in_interval = "actual >= greatest(line - cents_band, 0) AND actual <= greatest(line + cents_band, 0)"
    return predictions.groupBy("origin_date").agg(
        *aliased_columns(
            history_days="int(max(n))",
            forecast_revenue="sum(greatest(line, 0)) / 100",
            actual_revenue=to_money("sum(actual) * 0.01"),
            mean_abs_error="avg(abs(greatest(line, 0) - actual)) / 100",
            days_in_band=f"int(count_if({in_interval}))",
        )
    )


def product_demand_forecast(
    spark: SparkSession, source: Source, as_of: date = REPORT_DATE
) -> DataFrame:
    """Forecast each product's demand and stock shortfall for the next 30 days.

    Every day of history is a time step here, with 0 for days without sales. The regression sums are additive
    across facts and versions, which avoids building a dense product-by-day grid.
    """
    history_start = as_of - timedelta(HISTORY_DAYS)
    products = read_table(spark, source, "dim_products")
    trends = (
        read_dated_facts(spark, source, history_start, as_of)
        .groupBy("product_key")
        .agg(
            *aliased_columns(
                **trend_aggregates(
                    "units",
                    "quantity",
                    f"(datediff(sale_day, {literal(history_start)}) + 1)",
                )
            )
        )
        .join(products.select("product_key", "product_id"), "product_key")
        .groupBy("product_id")
        .agg(
            *aliased_columns(
                units_sum="sum(units_sum)", units_moment="sum(units_moment)"
            )
        )
    )
    numerator, denominator = trend_fraction("units", str(HISTORY_DAYS + 1), "ahead")
    demand_numerator = f"aggregate({_DAYS_AHEAD}, cast(0 AS decimal(38,0)), (s, ahead) -> s + greatest({numerator}, 0))"
    stock_with_trends = get_current_versions(
        PRODUCTS, products, stock_quantity="stock_quantity"
    ).join(trends, "product_id", "left")
    return stock_with_trends.select(
        "*", *aliased_columns(demand=ratio(demand_numerator, denominator))
    ).select(
        "product_id",
        "stock_quantity",
        *aliased_columns(
            history_units="bigint(coalesce(units_sum, 0))",
            projected_units="double(demand)",
            shortfall_units="double(if(demand < stock_quantity, 0, demand - stock_quantity))",
        ),
    )
