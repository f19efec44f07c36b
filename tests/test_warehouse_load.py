"""Test dimension and fact loads against a row-by-row, batch-by-batch reference implementation."""

import json
from itertools import count

import pytest

from tests.support import by_hand
from tests.support.compare import assert_records, assert_rows, table
from tests.support.events import logged_events
from tests.support.made_up import (
    BATCHES,
    RECORD_FACTORIES,
    csv_text,
    feed,
    product,
    sale,
    uuid,
)
from tests.support.stops import SimulatedCrash, crash_before_commit
from tillhouse.clock import now
from tillhouse.entities import CUSTOMERS, DIMENSIONS, ENTITIES, PRODUCTS, SALES
from tillhouse.plans import steps
from tillhouse.plans.load import (
    gated_warehouse_load,
    load_oldest_batch,
    warehouse_backlog_load,
)
from tillhouse.settings.files import load_contracts
from tillhouse.sources.files import SharedPath
from tillhouse.sources.landing import FeedTables, LandingZone
from tillhouse.sources.tables import read_feeds
from tillhouse.sources.warehouse import Warehouse

MERGES = {CUSTOMERS: steps.customer_scd2_merge, PRODUCTS: steps.product_scd2_merge}


def compute_expected_load(folder, raw_rows=None):
    star_schema = by_hand.star_schema(folder)
    batches = {row["batch_ts"] for row in by_hand.read_feed_rows(folder)}
    return star_schema, by_hand.load_backlog(
        star_schema, by_hand.contracted_rows(folder, raw_rows), batches
    )


def assert_star_schema(warehouse, expected_tables):
    for entity in DIMENSIONS:
        assert_records(warehouse[entity.table], expected_tables[entity.table])
    facts_df = warehouse["fact_sales"]
    assert_records(
        facts_df.drop("sale_key", "created_at", "batch_ts"),
        expected_tables["fact_sales"],
    )
    assert facts_df.select("sale_key").distinct().count() == len(
        expected_tables["fact_sales"]
    )


@pytest.mark.parametrize("entity", DIMENSIONS, ids=lambda entity: entity.name)
def test_scd2_merge_preserves_history(spark, folder, entity, tmp_path):
    dimension = table(folder, entity.table)
    counts = by_hand.merge(entity, dimension, by_hand.contracted_rows(folder))
    for _ in range(2):
        assert_records(MERGES[entity](spark, folder, tmp_path), dimension)
    etl_runs = Warehouse(spark, tmp_path)["etl_runs"].collect()
    assert sum(run.records_inserted for run in etl_runs) == counts["inserted"]
    assert sum(run.records_updated for run in etl_runs) == counts["updated"]
    assert sum(run.records_processed for run in etl_runs) == len(
        table(folder, entity.feed)
    )
    valid_rows = by_hand.filter_valid_rows(by_hand.contracted_rows(folder), entity)
    assert sum(run.records_processed - run.records_rejected for run in etl_runs) == len(
        valid_rows
    )


def test_incremental_merge_processes_only_new_batches(spark, write_tables, tmp_path):
    files = [[product(1, unit_price=price)] for price in ("10", "12", "10")]
    steps.product_scd2_merge(
        spark, write_tables(product_feed=feed(*files[:2])), tmp_path
    )
    merged_df = steps.product_scd2_merge(
        spark, write_tables(product_feed=feed(*files)), tmp_path
    )
    versions_df = merged_df.select("product_key", "unit_price", "is_current")
    assert_rows(versions_df, [(1, 10, False), (2, 12, False), (3, 10, True)])


def test_margins_are_refreshed_when_feed_is_empty(spark, awkward, write_tables):
    dimension = table(awkward, "dim_products")
    merged_df = steps.product_scd2_merge(spark, write_tables(dim_products=dimension))
    by_hand.merge(PRODUCTS, dimension, [])
    assert_records(merged_df, dimension)


def test_incremental_sales_load_is_idempotent(spark, folder, tmp_path):
    max_sale_key = max(
        (fact["sale_key"] for fact in table(folder, "fact_sales")), default=0
    )
    expected = by_hand.append_sales(
        by_hand.star_schema(folder), by_hand.contracted_rows(folder)
    )
    for _ in range(2):
        appended_df = steps.sales_fact_incremental_load(spark, folder, tmp_path)
        assert_records(appended_df.drop("sale_key"), expected)
    assert_rows(
        appended_df.select("sale_key"),
        [(key,) for key, _ in zip(count(max_sale_key + 1), expected)],
    )
    assert sum(
        run.records_inserted for run in Warehouse(spark, tmp_path)["etl_runs"].collect()
    ) == len(expected)


def test_backlog_is_loaded_in_order(spark, folder, tmp_path):
    expected_tables, batches = compute_expected_load(folder)
    assert_records(warehouse_backlog_load(spark, folder, tmp_path), batches)
    assert_star_schema(Warehouse(spark, tmp_path, seed=folder), expected_tables)

    warehouse = Warehouse(spark, tmp_path)
    statuses = [batch["status"] for batch in batches]
    assert warehouse["etl_runs"].where(
        "status = 'success'"
    ).count() == 3 * statuses.count("loaded")
    assert warehouse["rejected_rows"].count() == sum(
        batch["rows_rejected"] for batch in batches
    )
    assert len(list(tmp_path.rglob("schema_val_*.json"))) == statuses.count(
        "loaded"
    ) + statuses.count("halted")


def test_incremental_load_scans_only_ids_of_existing_facts(
    spark, write_tables, as_if_large, tmp_path
):
    seed_count = 20_000
    folder = write_tables(
        fact_sales=[
            {"sale_key": n, "sale_id": uuid(n), "date_key": 20250101}
            for n in range(seed_count)
        ],
        sales_feed=feed(
            [sale(seed_count)], [sale(5), sale(seed_count), sale(seed_count + 1)]
        ),
        **{
            entity.feed: feed(
                [RECORD_FACTORIES[entity](1)], [RECORD_FACTORIES[entity](1)]
            )
            for entity in DIMENSIONS
        },
    )
    load_args = (
        FeedTables(spark, read_feeds(spark, folder)),
        load_contracts(),
        Warehouse(spark, tmp_path, folder),
    )
    load_oldest_batch(*load_args)
    with logged_events(spark, tmp_path / "events") as events:
        [sales_summary] = (
            load_oldest_batch(*load_args).where("entity = 'sales'").collect()
        )
    assert (sales_summary.inserted, sales_summary.table_rows) == (1, seed_count + 2)
    assert 0 < events.shuffled_rows() < seed_count / 2
    assert [scan["ReadSchema"] for scan in events.scans("fact_sales")] == [
        "struct<sale_id:string>"
    ]


def test_load_recovers_from_crash_at_every_step(spark, awkward, tmp_path, monkeypatch):
    crash_points = [
        "audit/load_plans",
        "staging/sales",
        "star/dim_customers_changes",
        "star/dim_customers/",
    ]
    for crash_point in [
        *crash_points,
        "star/fact_sales",
        "audit/etl_runs",
        "audit/archived_files",
    ]:
        with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
            crash_before_commit(patch, crash_point)
            warehouse_backlog_load(spark, awkward, tmp_path)

    expected_tables, batches = compute_expected_load(awkward)
    assert_records(warehouse_backlog_load(spark, awkward, tmp_path), batches)
    assert_star_schema(Warehouse(spark, tmp_path, seed=awkward), expected_tables)
    warehouse = Warehouse(spark, tmp_path)
    assert warehouse["etl_runs"].where("status = 'success'").count() == 9
    assert warehouse["etl_runs"].where("error_message LIKE 'Stopped%'").count() > 0
    assert warehouse["rejected_rows"].count() == sum(
        batch["rows_rejected"] for batch in batches
    )
    assert not list(tmp_path.rglob("_draft-*"))


def test_interrupted_run_completes_before_new_batches_are_loaded(
    spark, write_tables, tmp_path, monkeypatch
):
    files = [[product(1, unit_price=price)] for price in ("10", "12", "11")]
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        crash_before_commit(patch, "audit/archived_files")
        steps.product_scd2_merge(
            spark, write_tables(product_feed=feed(*files[:2])), tmp_path
        )
    merged_df = steps.product_scd2_merge(
        spark, write_tables(product_feed=feed(*files)), tmp_path
    )
    assert_rows(
        merged_df.select("product_key", "unit_price"), [(1, 10), (2, 12), (3, 11)]
    )


def test_loads_only_rows_published_by_quality_gate(spark, folder, tmp_path):
    received_rows = [row for file in by_hand.gate_files(folder) for row in file["rows"]]
    published_rows = [row for row in received_rows if row["route"] == "clean"]
    expected_tables, batches = compute_expected_load(folder, published_rows)
    for batch in batches:
        batch["rows_received"] = sum(
            row["batch_ts"] == batch["batch_ts"] for row in received_rows
        )
        batch["rows_published"] = sum(
            row["batch_ts"] == batch["batch_ts"] for row in published_rows
        )
    for _ in range(2):
        assert_records(gated_warehouse_load(spark, folder, tmp_path), batches)
    assert_star_schema(Warehouse(spark, tmp_path, seed=folder), expected_tables)


def test_landing_zone_files_are_loaded_one_batch_at_a_time(spark, tmp_path):
    def write_csv(entity, batch, records, header=None):
        path = (
            tmp_path
            / "in box"
            / entity.name
            / f"{entity.name}_{BATCHES[batch]:%Y%m%d_%H%M%S}.csv"
        )
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(
            csv_text(records, header or ["opt_in", *reversed(entity.fields)]).encode()
        )

    def load_next_batch():
        result_df = load_oldest_batch(
            LandingZone(SharedPath(spark, tmp_path / "in box")),
            load_contracts(),
            warehouse,
        )
        return {row.entity: row[1:] for row in result_df.collect()}

    warehouse = Warehouse(spark, tmp_path / "warehouse")
    write_csv(SALES, 0, [RECORD_FACTORIES[SALES](9)])
    for entity in ENTITIES:
        write_csv(entity, 1, [RECORD_FACTORIES[entity](1)])
        write_csv(
            entity,
            2,
            [
                RECORD_FACTORIES[entity](1, row_hash="changed"),
                RECORD_FACTORIES[entity](2),
            ],
        )
    write_csv(PRODUCTS, 2, [product(1)], header=["product_id", "brand"])
    (tmp_path / "in box/sales/sales_20259999_000000.csv").write_text("not a batch")

    assert load_next_batch() == dict.fromkeys(
        ("customers", "products", "sales"), (BATCHES[1], "loaded", 1, 0, 1, 0, 1, 0)
    )
    assert spark.table("executive_kpis").first().lifetime_revenue == 27
    assert warehouse["quality_checks"].count() == 48

    for _ in range(2):
        assert load_next_batch()["customers"] == (
            BATCHES[2],
            "halted",
            2,
            0,
            0,
            0,
            1,
            0,
        )
    assert (
        "missing_required_columns"
        in warehouse["etl_runs"].where("status = 'failed'").first().error_message
    )
    [report_path] = tmp_path.rglob("schema_val_*_halted.json")
    summaries = {
        name: section["summary"]
        for name, section in json.loads(report_path.read_text())["entities"].items()
    }
    assert "unit_price" in summaries["products"]["missing_columns"]
    assert summaries["sales"]["extra_columns"] == ["opt_in"]

    write_csv(PRODUCTS, 2, [product(1)])
    retry_result = load_next_batch()
    assert retry_result["customers"] == (BATCHES[2], "loaded", 2, 0, 1, 1, 3, 0)
    assert retry_result["products"] == (BATCHES[2], "loaded", 1, 0, 0, 0, 1, 0)
    assert retry_result["sales"] == (BATCHES[2], "loaded", 2, 0, 1, 0, 2, 0)
    assert load_next_batch() == {}


def test_date_dimension_extends_without_duplicates(spark, empty, tmp_path):
    start_date, overlap_date, end_date = (
        batch.date() for batch in (BATCHES[0], BATCHES[3], BATCHES[7])
    )
    steps.date_dimension_build(spark, empty, tmp_path, start_date, overlap_date)
    dates_df = steps.date_dimension_build(
        spark, empty, tmp_path, overlap_date, end_date
    )
    assert_rows(dates_df.select("date_key"), [(20251118,), (20251119,), (20251120,)])
