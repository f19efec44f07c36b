"""Test that validation and loading shuffle and copy only the necessary rows. All test records are synthetic."""

import json
from dataclasses import replace
from datetime import timedelta

import pytest

from tests.support.compare import assert_rows
from tests.support.events import logged_events
from tests.support.made_up import BATCHES, customer, feed, product, sale
from tillhouse.entities import DIMENSIONS, PRODUCTS, SALES
from tillhouse.functions.sql import literal, aliased_columns
from tillhouse.operators import findings, joins
from tillhouse.operators.facts import build_key_timeline, build_new_facts
from tillhouse.operators.keys import KeyTests
from tillhouse.operators.profile import column_profile
from tillhouse.operators.rules import apply_rules
from tillhouse.operators.scd2 import build_late_arriving_versions
from tillhouse.plans import gate_reports
from tillhouse.plans.gate import QualityGate
from tillhouse.settings.files import load_rules
from tillhouse.sources.files import SharedPath
from tillhouse.sources.landing import (
    FILE_STAMP,
    MAX_LISTED_STAMPS,
    FeedTables,
    LandingZone,
    file_stamp_for_batches,
)
from tillhouse.sources.tables import read_feeds, create_small_df
from tillhouse.sources.warehouse import Warehouse

PAYMENT_RULES = [
    rule for rule in load_rules() if rule.rule_name == "payment_method_enum"
]


@pytest.fixture
def little_is_broadcast(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize(
    "words", [joins.SCREEN_WORDS, 16], ids=["roomy filter", "crowded filter"]
)
def test_key_checks_shuffle_only_candidate_violations(
    spark, little_is_broadcast, tmp_path, monkeypatch, words
):
    monkeypatch.setattr(joins, "SCREEN_WORDS", words)
    key_expr = "if(id % 100 = 1, id - 1, id) AS own"
    foreign_key_expr = "if(id % 100 = 7, id, nullif(id % 5, 4)) AS parent"
    df = spark.range(4000).selectExpr(
        "id AS row_id", "id DIV 3000 AS batch", key_expr, foreign_key_expr
    )
    checks = KeyTests("batch")
    result_cols = checks.first_copy("own"), checks.orphan(
        "parent", spark.range(5).selectExpr("0L AS batch", "id"), "id"
    )
    with logged_events(spark, tmp_path / "events") as events:
        actual = checks.add_to(df).select("row_id", *result_cols).collect()

    def expected_orphan_flag(n):
        return None if n % 5 == 4 else False if n >= 3000 else n % 100 == 7 or None

    assert sorted(actual) == [
        (n, n - n % 100 if n % 100 < 2 else None, expected_orphan_flag(n))
        for n in range(4000)
    ]
    assert events.shuffled_rows() < 5000


@pytest.mark.parametrize(
    "odd_row_id", [1000, 7, None], ids=["unique", "repeated", "missing"]
)
def test_valid_rows_are_copied_only_if_row_ids_are_duplicate_or_null(
    spark, write_tables, tmp_path, monkeypatch, odd_row_id
):
    monkeypatch.setattr(findings, "COPIED_FEED_BYTES", 0)
    *valid_rows, invalid_row = feed(
        [*map(sale, range(100)), sale(100, payment_method="Shells")]
    )
    feeds = read_feeds(
        spark,
        write_tables(sales_feed=[*valid_rows, invalid_row | {"row_id": odd_row_id}]),
    )
    validated = apply_rules(SALES, feeds, PAYMENT_RULES)
    with logged_events(spark, tmp_path / "events") as events:
        materialized = validated.stored_beside(feeds[SALES])
    assert_rows(materialized.rows, validated.rows.collect())
    assert (events.written_rows() < 5) == (odd_row_id == 1000)


def test_superseded_batch_profiles_only_changed_files(
    spark, write_tables, tmp_path, monkeypatch
):
    def column_profile_spy(entity, rows):
        profiled_counts[entity.name] = rows.count()
        return column_profile(entity, rows)

    def run_gate_and_read_profiles(rules, sales):
        folder = write_tables(
            customer_feed=feed([customer(1)]),
            product_feed=feed([product(1)]),
            sales_feed=sales,
        )
        QualityGate(rules, Warehouse(spark, tmp_path)).run(
            FeedTables(spark, read_feeds(spark, folder))
        )
        [report_path] = tmp_path.glob("processed-data/dq-reports/*.json")
        return {
            name: section["profile"]
            for name, section in json.loads(report_path.read_text())["entities"].items()
        }

    profiled_counts = {}
    monkeypatch.setattr(gate_reports, "column_profile", column_profile_spy)
    before = run_gate_and_read_profiles(PAYMENT_RULES, feed([sale(1)]))
    after = run_gate_and_read_profiles(
        [replace(rule, severity="MEDIUM") for rule in PAYMENT_RULES],
        feed([sale(1), sale(2)]),
    )
    assert profiled_counts == {"customers": 0, "products": 0, "sales": 2}
    assert [
        profiles.pop("sales")["sale_id"]["unique_count"] for profiles in (before, after)
    ] == [1, 2]
    assert json.dumps(after) == json.dumps(before)


@pytest.mark.parametrize(
    "row_id", ["(id + 7000) % 30000", "id * 7 % 30000"], ids=["separate", "interleaved"]
)
def test_publish_shuffles_only_if_partition_ranges_overlap(spark, tmp_path, row_id):
    fields = dict.fromkeys(SALES.fields, "string(row_id)")
    df = spark.range(0, 30_000, 1, 3).select(
        *aliased_columns(row_id=row_id, batch_ts=literal(BATCHES[0]), **fields)
    )
    landing = LandingZone(SharedPath(spark, tmp_path / "landing"))
    with logged_events(spark, tmp_path / "events") as events:
        landing.publish(SALES, df)
    assert (events.shuffled_rows() < 100) == ("7000" in row_id)
    extracted_df = landing.extract(BATCHES).feeds[SALES]
    assert_rows(
        extracted_df.selectExpr("count(*)", "count_if(row_id = int(sale_id) + 1)"),
        [(30_000, 30_000)],
    )


@pytest.mark.parametrize("count", [MAX_LISTED_STAMPS, MAX_LISTED_STAMPS + 1])
def test_file_stamps_skip_per_row_formatting_for_few_batches(spark, count):
    batches = [BATCHES[0] + timedelta(seconds=2.5 * n) for n in range(count)]
    df = create_small_df(spark, zip(batches), "batch_ts timestamp_ntz")
    assert (
        df.where(f"{file_stamp_for_batches(batches)} = {FILE_STAMP}").count() == count
    )
    assert (FILE_STAMP in file_stamp_for_batches(batches)) == (
        count > MAX_LISTED_STAMPS
    )


def test_sales_are_shuffled_once_per_dimension_and_once_by_sale_id(
    spark, as_if_large, tmp_path
):
    def make_timeline(entity):
        columns = {entity.own_id: "string(id)", entity.surrogate_key: "id + 100"}
        return build_key_timeline(
            entity,
            spark.range(40).select(*aliased_columns(**columns, is_current="true")),
        )

    warehouse = Warehouse(spark, tmp_path / "root")
    id_cols = aliased_columns(
        row_id="id",
        source_id="string(id)",
        customer_id="string(id % 50)",
        product_id="string(id % 40)",
    )
    sales_df = spark.range(2000).select(
        *id_cols,
        *aliased_columns(
            total_amount="20", discount_percent="5", batch_ts=literal(BATCHES[0])
        ),
    )
    staged_df = warehouse.staging(SALES).replace(sales_df)
    with logged_events(spark, tmp_path / "events") as events:
        facts_df = build_new_facts(
            staged_df,
            warehouse[SALES.table],
            0,
            {e: make_timeline(e) for e in DIMENSIONS},
            BATCHES[0],
        )
    expected = [
        (str(n), n % 50 + 100 if n % 50 < 40 else None, n % 40 + 100, 19)
        for n in range(2000)
    ]
    assert_rows(
        facts_df.select("sale_id", "customer_key", "product_key", "net_amount"),
        expected,
    )
    assert events.shuffled_rows() < 4 * 2000


def test_late_arriving_versions_shuffle_only_history_of_affected_ids(
    spark, as_if_large, tmp_path
):
    def stage_products(count, batch, row_hash):
        columns = aliased_columns(
            row_id="id",
            source_id="id",
            row_hash=literal(row_hash),
            batch_ts=literal(BATCHES[batch]),
        )
        return warehouse.staging(PRODUCTS).replace(spark.range(count).select(*columns))

    seed_df = spark.range(5000).select(
        *aliased_columns(
            product_key="id", product_id="id", row_hash="'old'", is_current="true"
        )
    )
    warehouse = Warehouse(spark, tmp_path / "root", {PRODUCTS.table: seed_df})
    late_df = stage_products(3, 0, "new")
    newer_df = stage_products(5000, 1, "old")
    dimension = warehouse.dimension(PRODUCTS)
    with logged_events(spark, tmp_path / "events") as events:
        new_versions_df = build_late_arriving_versions(
            PRODUCTS, late_df, newer_df, dimension.initial(), dimension.changes.read()
        )
    expected = [
        (5000 + 3 * batch + n, str(n), BATCHES[batch], batch == 1)
        for batch in range(2)
        for n in range(3)
    ]
    assert_rows(
        new_versions_df.select(
            "product_key", "product_id", "effective_date", "is_current"
        ),
        expected,
    )
    assert events.shuffled_rows() < 100
