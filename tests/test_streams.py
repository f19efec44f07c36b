"""Streams end up the same however their files are grouped, and wherever they are stopped."""

import os
import shutil
import time
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest

from tests.support import by_hand
from tests.support.compare import assert_records, assert_rows, table
from tests.support.made_up import RECORD_FACTORIES, arrow_table, feed, sale
from tillhouse.entities import ENTITIES, PRODUCTS
from tillhouse.plans.load import Loader
from tillhouse.plans.upkeep import compact_facts
from tillhouse.settings.files import load_contracts
from tillhouse.sources.landing import FeedTables
from tillhouse.sources.tables import read_feeds
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming import loads, monitors, summaries
from tillhouse.streaming.runner import Pace


def expected_appended_sales(folder):
    return by_hand.append_sales(
        by_hand.star_schema(folder), by_hand.contracted_rows(folder)
    )


def expected_new_versions(folder):
    dimension = table(folder, "dim_products")
    known = len(dimension)
    by_hand.merge(PRODUCTS, dimension, by_hand.contracted_rows(folder))
    return dimension[known:]


def expected_rule_counts(folder):
    skipped = ("unique", "referential", "row_count", "completeness")
    rules = [
        r
        for r in table(folder, "quality_rules")
        if r["entity"] == "sales" and r["rule_type"] not in skipped
    ]
    for (batch, entity), rows in by_hand.group_rows(
        by_hand.apply_quality_rules(folder), "batch_ts", "entity"
    ).items():
        for rule in rules if entity == "sales" else ():
            found = sum(rule in row["broken"] for row in rows)
            yield batch, rule["rule_name"], rule["severity"], len(
                rows
            ), found, by_hand.percent(found, len(rows))


@pytest.fixture
def trickle(spark, awkward, tmp_path):
    """Runs a stream while its table arrives in pieces, with a stop that loses the last commit on the way."""

    def run(stream, name):
        source = tmp_path / "source"
        out_dir = tmp_path / "out"
        shutil.copytree(
            awkward, source, ignore=shutil.ignore_patterns(f"{name}.parquet")
        )
        (source / f"{name}.parquet").mkdir()
        rows = table(awkward, name)
        if stream.__module__ == loads.__name__:
            pieces = [
                file for _, file in sorted(by_hand.group_rows(rows, "batch_ts").items())
            ]
        else:
            pieces = [rows[start::5] for start in range(5)]

        def deliver(numbers):
            for number in numbers:
                path = source / f"{name}.parquet" / f"{number}.parquet"
                pq.write_table(arrow_table(name, pieces[number]), path)
                os.utime(path, (number + 1, number + 1))

        deliver(range(2))
        stream(spark, source, out_dir, Pace(files_per_batch=1))
        # As if the stream had stopped after writing its second micro-batch, but before noting that.
        [commits] = out_dir.glob("checkpoints/*/commits")
        for commit in ("1", ".1.crc"):
            (commits / commit).unlink()
        deliver(range(2, len(pieces)))
        return stream(spark, source, out_dir, Pace(files_per_batch=2))

    return run


def test_sales_are_appended(spark, folder):
    assert_records(
        loads.stream_sales_fact_append(spark, folder), expected_appended_sales(folder)
    )


def test_product_versions_are_added(spark, folder):
    assert_records(
        loads.stream_product_scd2(spark, folder), expected_new_versions(folder)
    )


def test_breaches_are_counted(spark, folder):
    assert_rows(
        monitors.stream_rule_monitor(spark, folder), expected_rule_counts(folder)
    )


def test_sales_stream_resumes(spark, awkward, trickle, tmp_path):
    assert_records(
        trickle(loads.stream_sales_fact_append, "sales_feed"),
        expected_appended_sales(awkward),
    )
    rejected = [
        row
        for row in by_hand.contracted_rows(awkward)
        if row["entity"] == "sales" and not row["valid"]
    ]
    assert_records(
        Warehouse(spark, tmp_path / "out")["rejected_rows"].select("row_id"), rejected
    )


def test_product_stream_resumes_and_writes_only_changes(awkward, trickle, tmp_path):
    assert_records(
        trickle(loads.stream_product_scd2, "product_feed"),
        expected_new_versions(awkward),
    )
    assert [path.name for path in (tmp_path / "out/star").iterdir()] == [
        "dim_products_changes"
    ]


def test_product_stream_keeps_its_latest_two_snapshots(
    awkward, trickle, tmp_path, monkeypatch
):
    monkeypatch.setattr(loads, "SNAPSHOT_EVERY", 1)
    assert_records(
        trickle(loads.stream_product_scd2, "product_feed"),
        expected_new_versions(awkward),
    )
    assert sorted(
        int(path.name[:9]) for path in (tmp_path / "out/star/dim_products").iterdir()
    ) == [3, 4]


def test_long_numbers_are_judged_exactly_in_a_stream(spark, write_tables):
    two_cents_off = sale(
        1, quantity="1", unit_price="10.000000001", total_amount="10.020000001"
    )
    folder = write_tables(sales_feed=feed([two_cents_off]))
    broken = monitors.stream_rule_monitor(spark, folder).where("violation_count > 0")
    assert_rows(broken.select("rule_name"), [("total_amount_consistency",)])


def test_customer_values_follow_a_warehouse_with_their_state_on_disk(
    spark, write_tables, tmp_path
):
    feeds = {
        entity.feed: feed(
            [RECORD_FACTORIES[entity](1)], [RECORD_FACTORIES[entity](n) for n in (1, 2)]
        )
        for entity in ENTITIES
    }
    seeded = {
        "sale_key": 1,
        "sale_id": "old",
        "customer_key": 7,
        "date_key": 20240101,
        "net_amount": 5,
    }
    folder = write_tables(
        **feeds,
        fact_sales=[seeded],
        dim_customers=[{"customer_key": 7, "customer_id": "old"}],
    )
    warehouse = Warehouse(spark, tmp_path, folder)
    loader = Loader(
        FeedTables(spark, read_feeds(spark, folder)), load_contracts(), warehouse
    )
    for loaded in ([], [(1, 27)], [(2, 54)]):
        values = summaries.stream_customer_value(spark, warehouse, tmp_path)
        assert_rows(values.select("total_orders", "lifetime_value"), [(1, 5), *loaded])
        loader.load_next()
    assert "RocksDB" in (tmp_path / "checkpoints/customer_value/offsets/0").read_text()

    compact_facts(warehouse, keep_states=0)
    assert_rows(
        summaries.stream_customer_value(spark, warehouse, tmp_path), values.collect()
    )
    with pytest.raises(ValueError, match="expired"):
        summaries.stream_daily_revenue(spark, warehouse, tmp_path)


def test_rule_monitor_resumes_and_can_be_read_from_outside(
    spark, awkward, trickle, tmp_path
):
    trickle(monitors.stream_rule_monitor, "sales_feed")
    assert_rows(
        monitors.RULE_COUNTS.read(spark, tmp_path / "out"),
        expected_rule_counts(awkward),
    )


def test_counts_can_be_read_while_the_stream_keeps_running(spark, awkward, tmp_path):
    with ThreadPoolExecutor(1) as pool:
        running = pool.submit(
            monitors.stream_rule_monitor,
            spark,
            awkward,
            tmp_path,
            Pace(interval="1 second"),
        )
        try:
            while not spark.streams.active and not running.done():
                time.sleep(0.1)
            [stream] = spark.streams.active
            stream.processAllAvailable()
            assert_rows(
                monitors.RULE_COUNTS.read(spark, tmp_path),
                expected_rule_counts(awkward),
            )
            assert stream.isActive
        finally:
            for stream in spark.streams.active:
                stream.stop()
    assert_rows(running.result(), expected_rule_counts(awkward))
