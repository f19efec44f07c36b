"""Customer value, retention and geography.

``customer_key`` is the surrogate key of one customer version; ``customer_id`` is the business key across versions.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics.filters import NO_FILTERS, Filters
from tillhouse.analytics.star import (
    ORDER_COUNT,
    ORDER_COUNT_FROM_SUBTOTALS,
    SALE_MONTH,
    read_dated_facts,
    read_dated_orders,
    read_orders,
    aggregate_by_dimension,
    with_customer_id,
)
from tillhouse.clock import REPORT_DATE
from tillhouse.functions.numbers import mean, to_money, money_total, percent, ratio
from tillhouse.functions.retail import value_segment
from tillhouse.functions.sketches import (
    distinct_sketch,
    estimate_distinct,
    merge_sketches,
)
from tillhouse.functions.sql import literal, aliased_columns
from tillhouse.functions.times import explode_periods
from tillhouse.operators.joins import skew_join
from tillhouse.sources.tables import Source, read_table

_PROFILE_COLUMNS = ("customer_id", "full_name", "city", "state", "country", "age_group")
_SPENDING_AGGREGATES = {"spent": "sum(net_amount)", "priced": "count(net_amount)"}
_REPEAT_RATE = percent("count_if(orders > 1)", "count(orders)", 6)


def _aggregate_spending_by_version(
    spark: SparkSession, source: Source, versions: DataFrame
) -> DataFrame:
    date_bounds = {"first_day": "min(sale_day)", "last_day": "max(sale_day)"}
    return aggregate_by_dimension(
        read_dated_orders(spark, source),
        versions,
        "customer_key",
        **_SPENDING_AGGREGATES,
        **date_bounds,
    )


def customer_segments(spark: SparkSession, source: Source) -> DataFrame:
    """Return spending and the value segment for each customer's current version.

    Sales linked to earlier versions are excluded; ``customer_ltv`` includes them.
    """
    current_customers = read_table(spark, source, "dim_customers").where("is_current")
    return (
        _aggregate_spending_by_version(spark, source, current_customers)
        .groupBy(*_PROFILE_COLUMNS)
        .agg(
            *aliased_columns(
                total_orders=ORDER_COUNT_FROM_SUBTOTALS,
                total_spent=to_money("sum(spent)"),
                avg_order_value=mean("sum(spent)", "sum(priced)"),
                first_purchase_date="min(first_day)",
                last_purchase_date="max(last_day)",
                customer_segment=value_segment("sum(spent)"),
            )
        )
    )


def customer_ltv(
    spark: SparkSession, source: Source, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return current customer records with lifetime value, recency and segment computed across all versions."""
    customers = read_table(spark, source, "dim_customers")
    lifetime_totals = (
        _aggregate_spending_by_version(
            spark, source, customers.select("customer_key", "customer_id")
        )
        .groupBy("customer_id")
        .agg(
            *aliased_columns(
                orders=ORDER_COUNT_FROM_SUBTOTALS,
                spent=to_money("sum(spent)"),
                priced="sum(priced)",
                first_order_date="min(first_day)",
                last_order_date="max(last_day)",
            )
        )
    )
    current_customers = customers.where("is_current").select(
        "customer_key", *_PROFILE_COLUMNS
    )
    return skew_join(
        current_customers,
        lifetime_totals,
        ["customer_id"],
        "left",
        spread_by=["customer_key"],
    ).select(
        "customer_key",
        *_PROFILE_COLUMNS,
        *aliased_columns(
            total_orders="coalesce(orders, 0)",
            lifetime_value="coalesce(spent, 0.00)",
            avg_order_value=f"coalesce({ratio('spent', 'priced')}, 0.00)",
        ),
        "first_order_date",
        "last_order_date",
        *aliased_columns(
            recency_days=f"datediff({literal(as_of)}, last_order_date)",
            value_segment=value_segment("spent"),
        ),
    )


def customer_retention_cohorts(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly active customers and retention for each first-purchase-month cohort."""
    customer_ids = read_table(spark, source, "dim_customers").select(
        "customer_key", "customer_id"
    )
    # Deduplicate to one row per version and month before the join, then to one per customer and month.
    monthly_activity = (
        read_dated_facts(spark, source)
        .select("customer_key", *aliased_columns(activity_month=SALE_MONTH))
        .distinct()
        .join(customer_ids, "customer_key")
        .select("customer_id", "activity_month")
        .distinct()
    )
    return (
        monthly_activity.select(
            *aliased_columns(
                cohort_month="min(activity_month) OVER (PARTITION BY customer_id)"
            ),
            "activity_month",
        )
        .groupBy("cohort_month", "activity_month")
        .agg(*aliased_columns(active_customers="count(*)"))
        # Every member is active in the cohort's first month, so the maximum active count is the cohort size.
        .select(
            "*",
            *aliased_columns(
                cohort_customers="max(active_customers) OVER (PARTITION BY cohort_month)"
            ),
        )
        .select(
            "cohort_month",
            "activity_month",
            "cohort_customers",
            "active_customers",
            *aliased_columns(
                retention_pct=percent("active_customers", "cohort_customers", 6),
                cohort_age_months="int(months_between(activity_month, cohort_month))",
            ),
        )
    )


def _aggregate_spending_with_location(spark: SparkSession, source: Source) -> DataFrame:
    locations = read_table(spark, source, "dim_customers").select(
        "customer_key", "state", "city"
    )
    return aggregate_by_dimension(
        read_orders(spark, source),
        locations,
        "customer_key",
        **_SPENDING_AGGREGATES,
        orders=ORDER_COUNT,
    )


def geo_performance(spark: SparkSession, source: Source) -> DataFrame:
    """Return orders, revenue and repeat customer rate by state and city, including undated sales."""
    return (
        _aggregate_spending_with_location(spark, source)
        .groupBy("state", "city")
        .agg(
            *aliased_columns(
                total_orders=ORDER_COUNT_FROM_SUBTOTALS,
                active_customers="count(orders)",
                net_revenue=money_total("spent"),
                avg_order_value=f"coalesce({ratio('sum(spent)', 'sum(priced)')}, 0.00)",
                repeat_customer_rate_pct=_REPEAT_RATE,
            )
        )
    )


def revenue_by_state(
    spark: SparkSession, source: Source, filters: Filters = NO_FILTERS
) -> DataFrame:
    """Return revenue and orders by state, with the unweighted mean of the city repeat rates."""
    state_totals = (
        _aggregate_spending_with_location(spark, source)
        .groupBy("state", "city", "repeated_id")
        .agg(
            *aliased_columns(
                single_orders="sum(single_orders)",
                spent="sum(spent)",
                rate=_REPEAT_RATE,
            )
        )
        .groupBy("state")
        .agg(
            *aliased_columns(
                net_revenue=money_total("spent"),
                total_orders=ORDER_COUNT_FROM_SUBTOTALS,
                repeat_customer_rate_pct=mean("sum(rate)", "count(rate)"),
            )
        )
    )
    return filters.apply(state_totals)


def active_customers_approx(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the distinct count of purchasing customers at all five time grains.

    Daily distinct counts are not additive, but their sketches can be merged, so the facts are scanned once.
    """
    facts = read_dated_facts(spark, source)
    daily_sketches = (
        with_customer_id(facts, read_table(spark, source, "dim_customers"))
        .groupBy("sale_day")
        .agg(
            *aliased_columns(
                orders="count(*)", customers=distinct_sketch("xxhash64(customer_id)")
            )
        )
    )
    return (
        daily_sketches.selectExpr("*", explode_periods("sale_day"))
        .groupBy("time_grain", "period_start")
        .agg(
            *aliased_columns(
                total_orders="sum(orders)",
                approx_customers=estimate_distinct(merge_sketches("customers")),
            )
        )
    )
