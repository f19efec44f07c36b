"""Test reports on a synthetic star schema small enough to verify manually."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.support.by_hand import OPEN_END_TIMESTAMP
from tests.support.compare import assert_rows
from tillhouse.analytics import customers, dashboards, history, products, star

JANUARY, FEBRUARY, MARCH = (date(2024, month, 1) for month in (1, 2, 3))

EXPIRED_VERSION = {
    "effective_date": datetime(2023, 1, 1),
    "expiration_date": datetime(2024, 2, 1),
    "is_current": False,
}
CURRENT_VERSION = {
    "effective_date": datetime(2024, 2, 1),
    "expiration_date": OPEN_END_TIMESTAMP,
    "is_current": True,
}

# SCD Type 2 changes: Ann moved from Ash to Elm, and the lamp's cost rose from 4 to 6.
CUSTOMERS = [
    {
        "customer_key": 1,
        "customer_id": "ann",
        "state": "QA",
        "city": "Ash",
        **EXPIRED_VERSION,
    },
    {
        "customer_key": 2,
        "customer_id": "ann",
        "state": "QA",
        "city": "Elm",
        **CURRENT_VERSION,
    },
    {
        "customer_key": 3,
        "customer_id": "bo",
        "state": "QA",
        "city": "Elm",
        **CURRENT_VERSION,
    },
    {
        "customer_key": 4,
        "customer_id": "cy",
        "state": "QA",
        "city": "Elm",
        **CURRENT_VERSION,
    },
]
PRODUCTS = [
    {"product_key": 1, "product_id": "lamp", "cost_price": 4, **EXPIRED_VERSION},
    {"product_key": 2, "product_id": "lamp", "cost_price": 6, **CURRENT_VERSION},
    {"product_key": 3, "product_id": "rug", "cost_price": 10, **CURRENT_VERSION},
    {"product_key": 4, "product_id": "mat", "cost_price": 1, **CURRENT_VERSION},
]

# Columns: sale_id, customer_key, product_key, date_key, quantity, net_amount.
# Sale c is duplicated; sale e falls outside the date dimension.
FACTS = [
    ("a", 1, 1, 20240110, 1, 300),
    ("b", 2, 1, 20240305, 2, 200),
    ("c", 3, 2, 20240120, 1, 100),
    ("c", 3, 2, 20240120, 1, 100),
    ("d", 3, 3, 20240210, 5, 300),
    ("e", 4, 3, 20310101, 1, 400),
]


@pytest.fixture(scope="module")
def shop(write_tables):
    columns = (
        "sale_key",
        "sale_id",
        "customer_key",
        "product_key",
        "date_key",
        "quantity",
        "net_amount",
    )
    facts = [
        dict(zip(columns, (key, *fact), strict=True)) for key, fact in enumerate(FACTS)
    ]
    return write_tables(
        dim_customers=CUSTOMERS, dim_products=PRODUCTS, fact_sales=facts
    )


@pytest.mark.parametrize("most_listed", [star.MOST_LISTED_REPEATS, 0])
def test_lifetime_value_spans_versions_and_counts_distinct_orders(
    spark, shop, monkeypatch, most_listed
):
    monkeypatch.setattr(star, "MOST_LISTED_REPEATS", most_listed)
    ltv_df = customers.customer_ltv(spark, shop, as_of=date(2024, 3, 10))
    assert_rows(
        ltv_df.select(
            "customer_key",
            "total_orders",
            "lifetime_value",
            "recency_days",
            "value_segment",
        ),
        [(2, 2, 500, 5, "Regular"), (3, 2, 500, 29, "Regular"), (4, 0, 0, None, "New")],
    )
    current_segments_df = customers.customer_segments(spark, shop)
    assert_rows(
        current_segments_df.select("customer_id", "total_spent"),
        [("ann", 200), ("bo", 500)],
    )


def test_cohorts_track_customers_across_versions(spark, shop):
    assert_rows(
        customers.customer_retention_cohorts(spark, shop),
        [
            (JANUARY, JANUARY, 2, 2, 100, 0),
            (JANUARY, FEBRUARY, 2, 1, 50, 1),
            (JANUARY, MARCH, 2, 1, 50, 2),
        ],
    )


def test_repeat_rates_count_customer_versions_and_use_unweighted_average(spark, shop):
    cities_df = customers.geo_performance(spark, shop).select(
        "city", "total_orders", "repeat_customer_rate_pct"
    )
    assert_rows(cities_df, [("Ash", 1, 0), ("Elm", 4, Decimal("33.33"))])
    assert_rows(customers.revenue_by_state(spark, shop), [("QA", 1400, 5, 16.665)])


def test_rankings_break_ties_by_lowest_key(spark, shop):
    top_products_df = dashboards.top_product_performance(spark, shop).select(
        "position", "product_id", "net_revenue"
    )
    assert_rows(top_products_df, [(1, "lamp", 700), (2, "rug", 700), (3, "mat", 0)])
    top_customers_df = (
        dashboards.customer_ltv_leaderboard(spark, shop)
        .select("position", "customer_id")
        .distinct()
    )
    assert_rows(top_customers_df, [(1, "ann"), (2, "bo"), (3, "cy")])


def test_booked_and_point_in_time_costs(spark, shop):
    booked_df = products.product_performance(spark, shop).select("product_id", "cogs")
    assert_rows(booked_df, [("lamp", 3 * 4 + 2 * 6), ("rug", 60), ("mat", 0)])
    by_month = history.point_in_time_cost_restatement(spark, shop).groupBy(
        "period_month"
    )
    assert_rows(
        by_month.sum("booked_cogs", "restated_cogs"),
        [(JANUARY, 16, 12), (FEBRUARY, 50, 50), (MARCH, 8, 12)],
    )
