"""Tests for published models, dashboard cards, filters, as-of dates and approximate reports."""

import json
import math
from collections import defaultdict
from datetime import date
from decimal import Decimal

import pytest

from tests.support.compare import assert_matches_sql, run_sql
from tillhouse.analytics import customers, dashboards, forecast, models, sales
from tillhouse.analytics.filters import Filters
from tillhouse.catalog import QUERIES
from tillhouse.restated import get_sql_report_queries

STATEMENTS = get_sql_report_queries()

FILTERS = Filters(
    date_from=date(2024, 12, 30),
    date_to=date(2025, 4, 1),
    grain="quarter",
    categories=["Electronics", "Unknown", "it's ${not} there\\"],
    states=["QA"],
    segments=["VIP"],
    payment_methods=["Cash", "PayPal"],
)
DATE_FILTER_SQL = "BETWEEN '2024-12-30' AND '2025-04-01'"
CATEGORY_FILTER_SQL = "category IN ('Electronics', 'Unknown')"
DATED_FACTS_SQL = "(SELECT *, try_strptime(date_key::VARCHAR, '%Y%m%d') AS d FROM fact_sales WHERE year(d) BETWEEN 2020 AND 2030)"


def facts(amounts_by_date_key):
    return [
        {
            "sale_key": date_key,
            "sale_id": str(date_key),
            "date_key": date_key,
            "net_amount": Decimal(amount),
        }
        for date_key, amount in amounts_by_date_key.items()
    ]


def group_by_card(cards_df):
    cards = defaultdict(list)
    for card_row in sorted(cards_df.collect()):
        cards[card_row.card].append(json.loads(card_row.row, parse_float=Decimal))
        assert card_row.position == len(cards[card_row.card])
    return cards


@pytest.mark.parametrize(
    ("name", "condition"),
    [
        ("discount_effectiveness", f"period_month {DATE_FILTER_SQL}"),
        (
            "payment_mix",
            f"period_month {DATE_FILTER_SQL} AND payment_method IN ('Cash', 'PayPal')",
        ),
        (
            "category_demand_trend",
            f"period_month {DATE_FILTER_SQL} AND {CATEGORY_FILTER_SQL}",
        ),
        ("revenue_by_state", "state = 'QA'"),
    ],
)
def test_filtered_report_matches_sql(spark, sample, name, condition):
    filtered_df = QUERIES[name](spark, sample, FILTERS)
    assert not filtered_df.isEmpty()
    assert_matches_sql(
        filtered_df, sample, f"SELECT * FROM ({STATEMENTS[name]}) WHERE {condition}"
    )


def test_period_starting_in_date_range_is_fully_included(spark, sample):
    periods_df = dashboards.sales_by_time_grain(spark, sample, FILTERS).select(
        "period_start", "net_revenue"
    )
    expected_sql = f"""
        SELECT period_start, sum(net_revenue) AS net_revenue FROM ({STATEMENTS["revenue_sales_time_grains"]})
        WHERE time_grain = 'quarter' AND period_start {DATE_FILTER_SQL} AND {CATEGORY_FILTER_SQL} GROUP BY 1"""
    assert periods_df.count() == 2
    assert_matches_sql(periods_df, sample, expected_sql)


def test_invalid_filters_are_rejected():
    with pytest.raises(ValueError):
        Filters(grain="fortnight")
    with pytest.raises(TypeError):
        Filters(states="QA")


def test_period_to_date_kpis_end_on_as_of_date(spark, write_tables):
    folder = write_tables(
        fact_sales=facts(
            {20231231: 1, 20240101: 2, 20240401: 4, 20240501: 8, 20240511: 16}
        )
    )
    [kpis] = sales.executive_kpis(spark, folder, as_of=date(2024, 5, 10)).collect()
    assert (
        kpis.revenue_mtd,
        kpis.revenue_qtd,
        kpis.revenue_ytd,
        kpis.lifetime_revenue,
    ) == (8, 12, 14, 31)


@pytest.mark.parametrize(
    ("history", "first_days"),
    [
        ({20240301: "7.5"}, [(7.5, 7.5, 7.5)] * 3),
        (
            {20240201: 40, 20240205: 30, 20240301: 20, 20240311: 900},
            [(10.0, 0, 29.6), (0, 0, 19.6), (0, 0, 9.6)],
        ),
        ({20231110: 900, 20231111: 5, 20240310: 5}, [(5.0, 5.0, 5.0)] * 3),
    ],
    ids=[
        "one day is flat",
        "gaps are skipped and later sales ignored",
        "the history ends after 120 days",
    ],
)
def test_forecast_extrapolates_sales_history(spark, write_tables, history, first_days):
    forecast_df = forecast.revenue_orders_forecast_30d(
        spark, write_tables(fact_sales=facts(history)), date(2024, 3, 10)
    )
    forecast_columns = (
        "projected_revenue",
        "projected_revenue_lower",
        "projected_revenue_upper",
    )
    assert (
        forecast_df.orderBy("forecast_date").select(*forecast_columns).take(3)
        == first_days
    )


def test_approx_customer_counts_are_within_tolerance(spark, folder):
    _, exact = run_sql(
        folder,
        f"""SELECT grain, date_trunc(grain, d)::DATE, count(*), count(DISTINCT customer_id)
        FROM (SELECT *, unnest(['day', 'week', 'month', 'quarter', 'year']) AS grain FROM {DATED_FACTS_SQL})
        JOIN dim_customers USING (customer_key) GROUP BY 1, 2""",
    )
    estimates = {
        row[:3]: row[3]
        for row in customers.active_customers_approx(spark, folder).collect()
    }
    assert estimates.keys() == {row[:3] for row in exact}
    assert all(abs(estimates[row[:3]] - row[3]) <= 0.05 * row[3] for row in exact)


def test_approx_quantiles_are_within_rank_tolerance(spark, folder):
    _, groups = run_sql(
        folder,
        f"""SELECT date_trunc('month', d)::DATE, coalesce(category, 'Unknown'), list(net_amount ORDER BY net_amount)
        FROM {DATED_FACTS_SQL} LEFT JOIN dim_products USING (product_key) WHERE net_amount IS NOT NULL GROUP BY 1, 2""",
    )
    estimates = {
        row[:2]: row[2:]
        for row in sales.order_value_quantiles_approx(spark, folder).collect()
    }
    assert len(estimates) == len(groups)
    for month, category, amounts in groups:
        n, *quantiles = estimates[month, category]
        assert n == len(amounts) and quantiles == sorted(quantiles)
        for q, amount in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert (
                amount
                in amounts[
                    max(math.floor((q - 0.005) * n) - 1, 0) : math.ceil((q + 0.005) * n)
                    + 1
                ]
            )
