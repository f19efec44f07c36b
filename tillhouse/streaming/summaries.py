"""Streaming aggregations over the sales fact table.

Dimensions are read at stream startup. If a dimension is too large to broadcast, its skewed join keys are
detected from the fact rows available at that time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics.star import filter_by_sale_day, with_category, with_customer_id
from tillhouse.functions.numbers import money_total, total
from tillhouse.functions.retail import value_segment
from tillhouse.functions.sql import aliased_columns
from tillhouse.sources.files import Location, resolve_output_folder
from tillhouse.sources.tables import read_table
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.runner import (
    DEFAULT_TRIGGER,
    LiveTable,
    Pace,
    read_fact_stream,
    state_on_disk,
)

DAILY_REVENUE = LiveTable(
    "daily_revenue",
    """full_date date, category string, total_sales bigint, total_units_sold bigint,
    net_revenue decimal(18,2), gross_profit decimal(18,2)""",
    key=("full_date", "category"),
)

CUSTOMER_VALUE = LiveTable(
    "customer_value",
    """customer_id string, total_orders bigint, lifetime_value decimal(18,2), first_order_date date,
    last_order_date date, value_segment string""",
    key=("customer_id",),
)


def stream_daily_revenue(
    spark: SparkSession,
    source: Location | Warehouse,
    out_dir: Location | None = None,
    pace: Pace = DEFAULT_TRIGGER,
) -> DataFrame:
    """Maintain daily revenue and profit per category. Late-arriving sales update the totals for their sale date."""
    root = resolve_output_folder(spark, out_dir)
    facts_df = filter_by_sale_day(
        read_fact_stream(spark, source, pace, DAILY_REVENUE.has_run(root)), source
    )
    daily_revenue_df = (
        with_category(facts_df, source)
        .groupBy(*aliased_columns(full_date="sale_day"), "category")
        .agg(
            *aliased_columns(
                total_sales="count(*)",
                total_units_sold=total("quantity"),
                net_revenue=money_total("net_amount"),
                gross_profit=f"net_revenue - {money_total('quantity * cost_price')}",
            )
        )
    )
    return DAILY_REVENUE.maintain(daily_revenue_df, root, pace)


def stream_customer_value(
    spark: SparkSession,
    source: Location | Warehouse,
    out_dir: Location | None = None,
    pace: Pace = DEFAULT_TRIGGER,
) -> DataFrame:
    """Maintain each customer's lifetime value and segment across all SCD2 versions. State grows with customer count."""
    root = resolve_output_folder(spark, out_dir)
    facts_df = filter_by_sale_day(
        read_fact_stream(spark, source, pace, CUSTOMER_VALUE.has_run(root)), source
    )
    customer_value_df = (
        with_customer_id(
            facts_df,
            read_table(spark, source, "dim_customers"),
            read_table(spark, source, "fact_sales"),
        )
        .groupBy("customer_id")
        .agg(
            *aliased_columns(
                total_orders="count(*)",
                lifetime_value=money_total("net_amount"),
                first_order_date="min(sale_day)",
                last_order_date="max(sale_day)",
                value_segment=value_segment("lifetime_value"),
            )
        )
    )
    with state_on_disk(spark):
        return CUSTOMER_VALUE.maintain(customer_value_df, root, pace)
