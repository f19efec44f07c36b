"""Test query plan properties that affect performance at scale."""

import re
from datetime import date

import pytest

from tests.support.events import logged_events
from tillhouse.analytics import dashboards, forecast, sales
from tillhouse.analytics.filters import Filters
from tillhouse.entities import ENTITIES, SALES
from tillhouse.operators.contracts import apply_contracts, valid_rows
from tillhouse.operators.rules import apply_rules
from tillhouse.plans.preload import landed_batch_validation
from tillhouse.settings.files import load_contracts, load_rules
from tillhouse.sources.tables import read_feeds
from tillhouse.streaming.loads import stream_sales_fact_append

# The JVM does not JIT-compile methods larger than this.
MAX_JIT_METHOD_BYTES = 8000


@pytest.fixture
def explain(capsys):
    def capture_plan(df, mode="formatted"):
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


def test_forecast_pushes_down_date_range_and_prunes_columns(spark, sample, explain):
    plan = explain(forecast.revenue_orders_forecast_summary(spark, sample))
    assert (
        "GreaterThanOrEqual(date_key,20250721), LessThanOrEqual(date_key,20251118)"
        in plan
    )
    assert re.findall("ReadSchema: (.*)", plan) == [
        "struct<sale_id:string,date_key:int,net_amount:decimal(12,2)>"
    ]


def test_month_filter_is_pushed_down_to_fact_scans(spark, sample, tmp_path):
    march = Filters(date_from=date(2025, 3, 1), date_to=date(2025, 3, 1), grain="month")
    date_filter = (
        "GreaterThanOrEqual(date_key,20250301), LessThanOrEqual(date_key,20250331)"
    )
    with logged_events(spark, tmp_path / "report") as events:
        sales.payment_mix(spark, sample, march).collect()
    assert [
        date_filter in scan["PushedFilters"] for scan in events.scans("fact_sales")
    ] == [True, True]
    with logged_events(spark, tmp_path / "suite") as events:
        dashboards.dashboard_suite_refresh(spark, sample, march).collect()
    assert (
        sum(date_filter in scan["PushedFilters"] for scan in events.scans("fact_sales"))
        == 4
    )


def test_pending_files_are_read_at_most_twice(spark, sample, tmp_path):
    with logged_events(spark, tmp_path / "events") as events:
        landed_batch_validation(spark, sample).collect()
    assert (
        0
        < sum(
            "content:" in scan["ReadSchema"] for scan in events.scans("store_objects")
        )
        <= 2
    )


def test_sales_stream_pushes_down_batch_filter_to_parent_feeds(spark, sample, tmp_path):
    with logged_events(spark, tmp_path / "events") as events:
        stream_sales_fact_append(spark, sample)
    scans = events.scans("customer_feed") + events.scans("product_feed")
    assert scans and all("In(batch_ts" in scan["PushedFilters"] for scan in scans)


def test_five_time_grains_share_one_scan_plus_sale_id_scan(
    spark, sample, explain, tmp_path
):
    with logged_events(spark, tmp_path / "events") as events:
        plan = explain(sales.revenue_sales_time_grains(spark, sample))
    assert [scan["ReadSchema"] for scan in events.scans("fact_sales")] == [
        "struct<sale_id:string>"
    ]
    assert len(re.findall("Location: .*fact_sales", plan)) == 1
    assert "distinct" not in plan and "sale_id" not in plan


def test_validation_avoids_shuffle_with_few_violations(spark, sample, explain):
    plan = explain(
        valid_rows(apply_contracts(SALES, read_feeds(spark, sample), load_contracts()))
    )
    assert "hashpartitioning" not in plan and "Python" not in plan


def test_validation_shuffles_full_rows_once_with_many_violations(
    spark, sample, as_if_large, explain
):
    plan = explain(
        valid_rows(apply_contracts(SALES, read_feeds(spark, sample), load_contracts()))
    )
    full_row_shuffles = re.findall(
        r"\) Exchange\nInput .*payment_method.*\nArguments: (.*)", plan
    )
    assert len(full_row_shuffles) == 1 and "row_id" in full_row_shuffles[0]
    assert "Broadcast" not in plan


@pytest.mark.parametrize("entity", ENTITIES, ids=lambda entity: entity.name)
def test_validation_codegen_stays_below_jit_limit(spark, sample, explain, entity):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    feeds = read_feeds(session, sample)
    for result in (
        apply_rules(entity, feeds, load_rules()),
        apply_contracts(entity, feeds, load_contracts()),
    ):
        method_sizes = re.findall(
            r"maxMethodCodeSize:(\d+)", explain(result.rows, "codegen")
        )
        assert max(map(int, method_sizes)) < MAX_JIT_METHOD_BYTES
