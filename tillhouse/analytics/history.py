"""Point-in-time queries over the SCD Type 2 dimensions.

If a corrupt history has overlapping versions, the one with the latest ``effective_date`` is used,
with ties broken by the highest surrogate key.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics.star import SALE_MONTH, read_dated_facts
from tillhouse.clock import REPORT_DATE
from tillhouse.functions.months import (
    MONTHS_PER_BITMAP,
    bitmap_index,
    has_month,
    month_no,
    month_range_bitmap,
    month_start,
)
from tillhouse.functions.numbers import to_money, money_total, total
from tillhouse.functions.retail import category_or_unknown
from tillhouse.functions.sql import literal, aliased_columns
from tillhouse.operators.calendar import FIRST_DAY
from tillhouse.operators.joins import skew_join
from tillhouse.operators.scd2 import effective_at_sql
from tillhouse.operators.sizing import repartition_small_input
from tillhouse.sources.files import materialize
from tillhouse.sources.tables import Source, read_table


def customer_as_of_snapshot(
    spark: SparkSession, source: Source, moment: datetime = datetime(2025, 1, 1)
) -> DataFrame:
    """Return each customer's version as of ``moment``, with the number of later versions."""
    output_columns = ("customer_key", "full_name", "email", "city", "state", "country")
    effective_version = f"if({effective_at_sql(literal(moment))}, struct(effective_date, {', '.join(output_columns)}), NULL)"
    return (
        read_table(spark, source, "dim_customers")
        .groupBy("customer_id")
        .agg(
            *aliased_columns(
                version=f"max({effective_version})",
                later_versions=f"count_if(effective_date > {literal(moment)})",
            )
        )
        .where("version IS NOT NULL")
        .select(
            "customer_id",
            *(f"version.{name}" for name in output_columns),
            "version.effective_date",
            "later_versions",
        )
    )


def _with_effective_days(versions: DataFrame, first: date, last: date) -> DataFrame:
    """Add ``starts`` and ``ends``: the first and last dates in range when a version is effective at midnight.

    Versions with no such date are dropped.
    """

    def last_date_before(timestamp: str) -> str:
        return f"date({timestamp} - INTERVAL 1 MICROSECOND)"

    start_date = (
        f"greatest(date_add({last_date_before('effective_date')}, 1), {literal(first)})"
    )
    end_date = f"least({last_date_before('expiration_date')}, {literal(last)})"
    return versions.select(
        "*", *aliased_columns(starts=start_date, ends=end_date)
    ).where("starts <= ends")


def monthly_inventory_value(
    spark: SparkSession,
    source: Source,
    first: date = date(2023, 7, 1),
    last: date = REPORT_DATE,
) -> DataFrame:
    """Reconstruct start-of-month inventory by category from the product history.

    Each version's effective months are encoded as a bitmap, with months covered by a later version masked out.
    Totals are aggregated by category and bitmap before being exploded into monthly rows.
    """
    first_month = f"({month_no('starts - 1')} + 1)"
    last_month = month_no("ends")
    version = "struct(effective_date, product_key, category, stock_quantity, cost_price, unit_price)"
    # Only the latest version per bitmap can apply, so deduplicate first to bound the window partition size.
    version_bitmaps = (
        _with_effective_days(read_table(spark, source, "dim_products"), first, last)
        .where(f"{first_month} <= {last_month}")
        .selectExpr(
            "*",
            f"explode(sequence({bitmap_index(first_month)}, {bitmap_index(last_month)})) AS era",
        )
        .groupBy(
            "product_id",
            "era",
            *aliased_columns(months=month_range_bitmap(first_month, last_month, "era")),
        )
        .agg(*aliased_columns(version=f"max({version})"))
        .select("product_id", "era", "months", "version.*")
    )
    superseded_months = """bit_or(months) OVER (PARTITION BY product_id, era ORDER BY effective_date DESC, product_key DESC
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
    subtotals = (
        version_bitmaps.select(
            "*", *aliased_columns(held=f"months & ~coalesce({superseded_months}, 0)")
        )
        .groupBy(
            "era", "held", *aliased_columns(category=category_or_unknown("category"))
        )
        .agg(
            *aliased_columns(
                products="count(*)",
                units="sum(stock_quantity)",
                at_cost="sum(stock_quantity * cost_price)",
                at_price="sum(stock_quantity * unit_price)",
                stockouts="count_if(stock_quantity <= 0)",
            )
        )
    )
    return (
        subtotals.selectExpr(
            "*",
            f"explode(sequence({MONTHS_PER_BITMAP} * era, {MONTHS_PER_BITMAP} * (era + 1) - 1)) AS month_no",
        )
        .where(has_month("held", "month_no"))
        .groupBy(*aliased_columns(snapshot_date=month_start("month_no")), "category")
        .agg(
            *aliased_columns(
                products="sum(products)",
                stock_units=total("units"),
                cost_value=money_total("at_cost"),
                sales_value=money_total("at_price"),
                stockouts="sum(stockouts)",
            )
        )
    )


def _spans_by_month(products: DataFrame, first: date, last: date) -> DataFrame:
    """Per product and ``period_month``, the ``spans`` of days that its versions cover, each with its latest."""
    months = f"explode(sequence({month_no('starts')}, {month_no('ends')})) AS month_no"
    span_bounds = aliased_columns(
        from_day="greatest(starts, period_month)",
        to_day="least(ends, last_day(period_month))",
    )
    return (
        _with_effective_days(
            repartition_small_input(products, "product_key"), first, last
        )
        .selectExpr("*", months)
        .select("*", *aliased_columns(period_month=month_start("month_no")))
        .groupBy("product_id", "period_month", *span_bounds)
        .agg(
            *aliased_columns(
                version="max(struct(effective_date, product_key, cost_price))"
            )
        )
        .groupBy("product_id", "period_month")
        .agg(*aliased_columns(spans="collect_list(struct(version, from_day, to_day))"))
    )


def point_in_time_cost_restatement(spark: SparkSession, source: Source) -> DataFrame:
    """Compare booked COGS with COGS restated using the product version effective on the sale date.

    A late-arriving sale is booked against the version current at load time, which may have a different cost.
    The point-in-time lookup searches only the product's date spans in the month of the sale. A month has at
    most 496 distinct spans, regardless of the length of the product's history.
    """
    products = read_table(spark, source, "dim_products")
    facts = read_dated_facts(spark, source).select(
        "sale_key", "product_key", "quantity", "sale_day"
    )
    [(min_date, max_date)] = facts.selectExpr(
        "min(sale_day)", "max(sale_day)"
    ).collect()
    spans = materialize(
        _spans_by_month(products, min_date or FIRST_DAY, max_date or FIRST_DAY)
    )
    booked_versions = products.select(
        "product_key",
        "product_id",
        "cost_price",
        *aliased_columns(category=category_or_unknown("category")),
    )
    booked_sales = skew_join(
        facts, booked_versions, ["product_key"], spread_by=["sale_key"]
    )
    sales_with_month = booked_sales.select(
        "*", *aliased_columns(period_month=SALE_MONTH)
    )
    effective_version = "array_max(filter(spans, s -> s.from_day <= sale_day AND sale_day <= s.to_day)).version"
    return (
        skew_join(
            sales_with_month,
            spans,
            ["product_id", "period_month"],
            "left",
            spread_by=["sale_key"],
        )
        .select("*", *aliased_columns(restated=effective_version))
        .groupBy("period_month", "category")
        .agg(
            *aliased_columns(
                total_orders="count(*)",
                restated_orders="count_if(restated.product_key != product_key)",
                booked_cogs=money_total("quantity * cost_price"),
                restated_cogs=money_total(
                    "quantity * if(restated IS NULL, cost_price, restated.cost_price)"
                ),
            )
        )
        .select(
            "*", *aliased_columns(cogs_change=to_money("restated_cogs - booked_cogs"))
        )
    )
