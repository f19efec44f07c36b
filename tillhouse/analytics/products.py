"""Product performance and inventory reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics.star import (
    ORDER_COUNT_FROM_SUBTOTALS,
    read_orders,
    aggregate_by_dimension,
)
from tillhouse.functions.numbers import mean, to_money, ratio
from tillhouse.functions.retail import stock_risk_band
from tillhouse.functions.sql import aliased_columns
from tillhouse.operators.joins import skew_join
from tillhouse.sources.tables import Source, read_table


def _aggregate_sales_by_version(
    spark: SparkSession, source: Source, versions: DataFrame
) -> DataFrame:
    return aggregate_by_dimension(
        read_orders(spark, source),
        versions,
        "product_key",
        units="sum(quantity)",
        revenue="sum(net_amount)",
        price_sum="sum(unit_price)",
        priced="count(unit_price)",
    )


def top_products(spark: SparkSession, source: Source) -> DataFrame:
    """Return orders, units, revenue, margin and stock for each current product version with sales.

    Sales of historical versions are excluded; ``product_performance`` includes them.
    """
    current_products = read_table(spark, source, "dim_products").where("is_current")
    product_columns = ("product_id", "product_name", "category", "brand")
    return (
        _aggregate_sales_by_version(spark, source, current_products)
        .groupBy(
            *product_columns,
            "cost_price",
            "profit_margin",
            "stock_quantity",
            "stock_status",
        )
        .agg(
            *aliased_columns(
                times_ordered=ORDER_COUNT_FROM_SUBTOTALS,
                total_units_sold="sum(units)",
                total_revenue=to_money("sum(revenue)"),
                avg_selling_price=mean("sum(price_sum)", "sum(priced)"),
            )
        )
    )


def product_performance(spark: SparkSession, source: Source) -> DataFrame:
    """Return each current product with its revenue, cost and profit summed across all versions.

    Each sale uses the cost price of the version it references. Products with no sales show zeros.
    """
    products = read_table(spark, source, "dim_products")
    lifetime_totals = (
        _aggregate_sales_by_version(
            spark, source, products.select("product_key", "product_id", "cost_price")
        )
        .groupBy("product_id")
        .agg(
            *aliased_columns(
                orders=ORDER_COUNT_FROM_SUBTOTALS,
                cost=to_money("sum(units * cost_price)"),
                units="sum(units)",
                revenue=to_money("sum(revenue)"),
                mean_price=ratio("sum(price_sum)", "sum(priced)"),
            )
        )
    )
    product_columns = (
        "product_key",
        "product_id",
        "product_name",
        "category",
        "sub_category",
        "brand",
    )
    current_products = products.where("is_current").select(
        *product_columns, "stock_quantity", "stock_status"
    )
    return skew_join(
        current_products,
        lifetime_totals,
        ["product_id"],
        "left",
        spread_by=["product_key"],
    ).select(
        *product_columns,
        *aliased_columns(
            total_orders="coalesce(orders, 0)",
            units_sold="coalesce(units, 0)",
            net_revenue="coalesce(revenue, 0.00)",
            avg_selling_price="coalesce(mean_price, 0.00)",
            cogs="coalesce(cost, 0.00)",
            gross_profit=to_money("net_revenue - cogs"),
        ),
        "stock_quantity",
        "stock_status",
    )


def inventory_health(spark: SparkSession, source: Source) -> DataFrame:
    """Return the stock level, cost value, sales value and risk band of each current product version."""
    current_products = read_table(spark, source, "dim_products").where("is_current")
    return current_products.select(
        "product_key",
        "product_id",
        "product_name",
        "category",
        "brand",
        "stock_quantity",
        "unit_price",
        "cost_price",
        *aliased_columns(
            inventory_cost_value=to_money("stock_quantity * cost_price"),
            inventory_sales_value=to_money("stock_quantity * unit_price"),
            stock_risk_band=stock_risk_band("stock_quantity"),
        ),
    )
