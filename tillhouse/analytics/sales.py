"""Sales, revenue and profit over time."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics.filters import NO_FILTERS, Filters
from tillhouse.analytics.star import (
    ORDER_COUNT,
    ORDER_COUNT_FROM_SUBTOTALS,
    SALE_MONTH,
    SINGLE_ROW_ORDER_COUNT,
    read_dated_facts,
    read_dated_orders,
    join_products,
    with_category,
)
from tillhouse.clock import REPORT_DATE
from tillhouse.functions import times
from tillhouse.functions.numbers import (
    mean,
    to_money,
    money_total,
    percent,
    ratio,
    total,
)
from tillhouse.functions.retail import discount_band, gross_margin
from tillhouse.functions.sql import literal, aliased_columns
from tillhouse.sources.tables import Source, read_table

# The relative rank error of percentile_approx is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000

_MEAN_ORDER_VALUE = mean("sum(net_amount)", "count(net_amount)")
_ROUNDED_MEAN_ORDER_VALUE = (
    f"coalesce({ratio('sum(net_amount)', 'count(net_amount)')}, 0.00)"
)
_CUSTOMER_VERSION_COUNT = "count(DISTINCT customer_key)"
_MONTH_COLUMNS = {
    "year": "year(period_month)",
    "month": "month(period_month)",
    "month_name": times.month_name("period_month"),
}


def daily_sales_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Return orders, customers, units, discounts and revenue for each day with sales.

    Each customer version is counted separately, as in the monthly reports and the KPIs.
    """
    orders = read_dated_orders(spark, source).withColumnRenamed("sale_day", "full_date")
    return orders.groupBy("full_date").agg(
        *aliased_columns(
            year="year(full_date)",
            quarter="quarter(full_date)",
            month="month(full_date)",
            month_name=times.month_name("full_date"),
            day_name=times.day_name("full_date"),
            is_weekend=times.is_weekend("full_date"),
            total_orders=ORDER_COUNT,
            unique_customers=_CUSTOMER_VERSION_COUNT,
            total_units_sold="sum(quantity)",
            gross_sales=to_money("sum(total_amount)"),
            total_discounts=to_money("sum(discount_amount)"),
            net_sales=to_money("sum(net_amount)"),
            avg_order_value=_MEAN_ORDER_VALUE,
        )
    )


def _with_period_month(facts: DataFrame) -> DataFrame:
    return facts.select("*", *aliased_columns(period_month=SALE_MONTH))


def monthly_trends(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly sales and their growth over the most recent prior month with sales."""
    monthly_totals = (
        _with_period_month(read_dated_orders(spark, source))
        .groupBy("period_month")
        .agg(
            *aliased_columns(
                **_MONTH_COLUMNS,
                total_orders=ORDER_COUNT,
                unique_customers=_CUSTOMER_VERSION_COUNT,
                net_sales=to_money("sum(net_amount)"),
                units_sold="sum(quantity)",
                avg_order_value=_MEAN_ORDER_VALUE,
            )
        )
    )
    growth_pct = percent("net_sales - prev_month_sales", "prev_month_sales", 18)
    # The unpartitioned window is safe because there is only one row per calendar month.
    return (
        monthly_totals.select(
            "*",
            *aliased_columns(
                prev_month_sales="lag(net_sales) OVER (ORDER BY period_month)"
            ),
        )
        .select(
            "*",
            *aliased_columns(
                mom_growth_pct=f"if(prev_month_sales > 0, {growth_pct}, NULL)"
            ),
        )
        .drop("period_month")
    )


def sales_by_category(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly sales, cost and profit by sub-category, for current product versions only.

    Sales of historical versions are excluded; ``revenue_profit_trends`` includes them.
    """
    products = read_table(spark, source, "dim_products").where("is_current")
    product_lookup = products.select(
        "product_key", "category", "sub_category", "cost_price"
    )
    return (
        join_products(
            _with_period_month(read_dated_orders(spark, source)),
            source,
            product_lookup,
            "inner",
        )
        .groupBy("category", "sub_category", "period_month")
        .agg(
            *aliased_columns(
                **_MONTH_COLUMNS,
                total_orders=ORDER_COUNT,
                total_units_sold="sum(quantity)",
                net_sales=to_money("sum(net_amount)"),
                avg_order_value=_MEAN_ORDER_VALUE,
                total_cost=to_money("sum(quantity * cost_price)"),
            )
        )
        .select("*", *aliased_columns(gross_profit=to_money("net_sales - total_cost")))
        .drop("period_month")
    )


def executive_kpis(
    spark: SparkSession, source: Source, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return one row of KPIs: lifetime totals and month-, quarter- and year-to-date revenue."""

    def revenue_to_date(period: str) -> str:
        in_period = f"sale_day >= trunc({literal(as_of)}, '{period}') AND sale_day <= {literal(as_of)}"
        return money_total(f"if({in_period}, net_amount, NULL)")

    return read_dated_orders(spark, source).agg(
        *aliased_columns(
            as_of_date=literal(as_of),
            lifetime_orders=ORDER_COUNT,
            lifetime_customers=_CUSTOMER_VERSION_COUNT,
            lifetime_revenue=money_total("net_amount"),
            lifetime_aov=_ROUNDED_MEAN_ORDER_VALUE,
            revenue_mtd=revenue_to_date("month"),
            revenue_qtd=revenue_to_date("quarter"),
            revenue_ytd=revenue_to_date("year"),
        )
    )


def aggregate_by_category_month(
    facts: DataFrame, source: Source, **extra_aggregates: str
) -> DataFrame:
    """Aggregate dated facts by month and category: ``extra_aggregates``, units, revenue, cost, profit and margin."""
    totals = (
        with_category(_with_period_month(facts), source)
        .groupBy("period_month", "category")
        .agg(
            *aliased_columns(
                **extra_aggregates,
                total_units=total("quantity"),
                net_revenue=money_total("net_amount"),
                cogs=money_total("quantity * cost_price"),
            )
        )
    )
    profit = to_money("net_revenue - cogs")
    return totals.select(
        "*",
        *aliased_columns(
            gross_profit=profit, gross_margin_pct=gross_margin(profit, "net_revenue")
        ),
    )


def revenue_profit_trends(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly revenue, cost of goods sold, gross profit and margin for each product category."""
    return aggregate_by_category_month(
        read_dated_orders(spark, source),
        source,
        year="year(period_month)",
        month="month(period_month)",
        month_short="date_format(period_month, 'MMM')",
        total_orders=ORDER_COUNT,
        unique_customers=_CUSTOMER_VERSION_COUNT,
    )


def aggregate_by_category_period(orders: DataFrame, source: Source) -> DataFrame:
    """Aggregate sales, units, revenue and profit by category and period, at all five time grains.

    The dated orders are pre-aggregated by day, so only the daily subtotals are exploded across grains.
    """
    daily_totals = (
        with_category(orders, source)
        .groupBy("sale_day", "category", "repeated_id")
        .agg(
            *aliased_columns(
                single_orders=SINGLE_ROW_ORDER_COUNT,
                units="sum(quantity)",
                revenue="sum(net_amount)",
                cost="sum(quantity * cost_price)",
            )
        )
    )
    period_totals = (
        daily_totals.selectExpr("*", times.explode_periods("sale_day"))
        .groupBy("time_grain", "period_start", "category")
        .agg(
            *aliased_columns(
                period_label=times.period_label("time_grain", "period_start"),
                total_sales=ORDER_COUNT_FROM_SUBTOTALS,
                total_units_sold=total("units"),
                net_revenue=money_total("revenue"),
                gross_profit=to_money(
                    f"{money_total('revenue')} - {money_total('cost')}"
                ),
            )
        )
    )
    return period_totals.select(
        "*",
        *aliased_columns(gross_margin_pct=gross_margin("gross_profit", "net_revenue")),
    )


def revenue_sales_time_grains(spark: SparkSession, source: Source) -> DataFrame:
    """Return sales, units, revenue and profit by category for every day, week, month, quarter and year."""
    return aggregate_by_category_period(read_dated_orders(spark, source), source)


def discount_effectiveness(
    spark: SparkSession, source: Source, filters: Filters = NO_FILTERS
) -> DataFrame:
    """Return monthly orders, revenue and average order value by discount band."""
    band_totals = (
        _with_period_month(
            read_dated_orders(spark, source, filters.fact_condition("month"))
        )
        .groupBy(
            "period_month",
            *aliased_columns(discount_band=discount_band("discount_percent")),
        )
        .agg(
            *aliased_columns(
                total_orders=ORDER_COUNT,
                net_revenue=money_total("net_amount"),
                discount_amount=money_total("discount_amount"),
                avg_order_value=_ROUNDED_MEAN_ORDER_VALUE,
            )
        )
    )
    return filters.apply(band_totals)


def payment_mix(
    spark: SparkSession, source: Source, filters: Filters = NO_FILTERS
) -> DataFrame:
    """Return monthly orders and revenue by payment method, without normalizing the method names."""
    method_totals = (
        _with_period_month(
            read_dated_orders(spark, source, filters.fact_condition("month"))
        )
        .groupBy("period_month", "payment_method")
        .agg(
            *aliased_columns(
                total_orders=ORDER_COUNT, net_revenue=money_total("net_amount")
            )
        )
    )
    return filters.apply(method_totals)


def order_value_quantiles_approx(spark: SparkSession, source: Source) -> DataFrame:
    """Return approximate p50, p90 and p99 order values by month and category.

    Quantiles are useful because bulk orders distort the mean. They are estimated from mergeable sketches,
    which avoids sorting a whole month's amounts in one partition.
    """
    facts = _with_period_month(
        read_dated_facts(spark, source).where("net_amount IS NOT NULL")
    )
    quantiles = (
        f"percentile_approx(net_amount, array(0.5, 0.9, 0.99), {QUANTILE_ACCURACY})"
    )
    return (
        with_category(facts, source)
        .groupBy("period_month", "category")
        .agg(*aliased_columns(total_orders="count(*)", quantiles=quantiles))
        .select(
            "*",
            *aliased_columns(
                p50="quantiles[0]", p90="quantiles[1]", p99="quantiles[2]"
            ),
        )
        .drop("quantiles")
    )
