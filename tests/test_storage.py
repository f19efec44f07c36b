"""Tests for stored tables, scratch storage and the CSV landing zone."""

from datetime import datetime
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from tests.support import made_up
from tests.support.compare import assert_rows
from tillhouse.entities import CUSTOMERS, SALES
from tillhouse.session import SPARK_ERRORS, run_concurrently
from tillhouse.sources.files import (
    SharedPath,
    get_checkpoint_root,
    materialize,
    scratch_scope,
)
from tillhouse.sources.landing import LandingZone
from tillhouse.sources.stored import AppendTable, KeyedTable, SnapshotTable
from tillhouse.sources.tables import read_table, create_small_df
from tillhouse.sources.warehouse import Warehouse

SCHEMA = "key int, value string"


@pytest.fixture
def place(spark, tmp_path):
    return SharedPath(spark, tmp_path)


@pytest.fixture
def rows(spark):
    return lambda *values: create_small_df(spark, values, SCHEMA)


def test_append_is_idempotent_per_label(place, rows):
    table = AppendTable(place, SCHEMA, seed=rows((0, "seed")))
    table.append(rows((1, "first")), "a")
    assert_rows(table.append(rows((1, "again")), "a"), [(1, "first")])
    table.append_new(rows((1, "known"), (2, "new")), ["key"])
    assert_rows(table.read(), [(0, "seed"), (1, "first"), (2, "new")])


def test_snapshot_table_retains_previous_versions(place, rows):
    table = SnapshotTable(place, SCHEMA, seed=rows((0, "seed")))
    for key, label in enumerate(("z", "a", "z"), 1):
        table.replace(rows((key, label)), label)
    assert_rows(table.read(), [(2, "a")])
    assert_rows(table.before("a"), [(1, "z")])
    assert_rows(table.before("z"), [(0, "seed")])


def test_failed_write_leaves_table_unchanged(spark, place, rows, tmp_path):
    table = SnapshotTable(place, SCHEMA)
    table.replace(rows((1, "kept")), "good")
    with pytest.raises(SPARK_ERRORS):
        table.replace(
            spark.range(0, 8, 1, 1).selectExpr(
                "id AS key", "if(id < 7, 'x', raise_error('lost')) AS value"
            )
        )
    assert_rows(table.read(), [(1, "kept")])
    assert [path.name for path in tmp_path.iterdir()] == ["000000001-good"]


def test_upsert_keeps_one_row_per_key_across_compactions(place, rows):
    table = KeyedTable(place, SCHEMA, ["key"], compact_every=3)
    expected = {}
    for step in range(8):
        updates = {step % 3: f"v{step}", 10 + step: "new"}
        expected |= updates
        table.upsert(rows(*updates.items()), f"step{step}")
        table.upsert(rows((0, "replayed")), f"step{step}")
        assert_rows(table.read(), expected.items())
    assert len({Path(file).parent for file in table.read().inputFiles()}) <= 3


def test_warehouse_persists_and_validates_seed_path(spark, awkward, empty, tmp_path):
    with pytest.raises(FileNotFoundError):
        Warehouse.open(spark, tmp_path, tmp_path / "mistyped")
    seed_count = Warehouse.open(spark, tmp_path, awkward)["fact_sales"].count()
    assert Warehouse.open(spark, tmp_path)["fact_sales"].count() == seed_count > 0
    with pytest.raises(ValueError, match="did not start from"):
        Warehouse.open(spark, tmp_path, empty)


def test_materialize_writes_under_checkpoint_root(spark, rows):
    [file] = materialize(rows((1, "a"))).inputFiles()
    assert Path(urlparse(file).path).is_relative_to(
        urlparse(get_checkpoint_root(spark).uri).path
    )


def test_scratch_scope_deletes_only_its_own_files(spark, rows):
    unscoped_df = materialize(rows((1, "a")))
    with scratch_scope(spark):
        [[file]] = run_concurrently(
            spark, lambda: materialize(rows((2, "b"))).inputFiles()
        )
        assert Path(urlparse(file).path).exists()
    assert not Path(urlparse(file).path).exists()
    assert_rows(unscoped_df, [(1, "a")])


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(cluster_session)


def test_rejects_unnumbered_part_files(place, tmp_path):
    csv_dir = tmp_path / "sales/sales_20251118_060000.csv"
    csv_dir.mkdir(parents=True)
    for name in ("east.csv", "west.csv"):
        (csv_dir / name).write_text("sale_id\n1\n")
    landing = LandingZone(place)
    with pytest.raises(ValueError, match="part-<number>"):
        landing.extract(landing.arrivals())


@pytest.mark.parametrize("undeclared", ["opt_in", "opt?in"])
def test_rejects_part_files_with_mismatched_column_order(place, tmp_path, undeclared):
    csv_dir = tmp_path / "products/products_20251118_060000.csv"
    csv_dir.mkdir(parents=True)
    (csv_dir / "part-0").write_text(f"{undeclared},unit_price,cost_price\nyes,10,6\n")
    (csv_dir / "part-1").write_text(f"{undeclared},cost_price,unit_price\nyes,6,10\n")
    landing = LandingZone(place)
    with pytest.raises((ValueError, *SPARK_ERRORS), match="header"):
        landing.extract(landing.arrivals())


def test_strips_byte_order_mark_from_header(place, tmp_path):
    (tmp_path / "sales").mkdir()
    (tmp_path / "sales/sales_20251118_060000.csv").write_text(
        "sale_id,quantity\r\na,1\r\n", encoding="utf-8-sig"
    )
    landing = LandingZone(place)
    assert_rows(
        landing.extract(landing.arrivals()).feeds[SALES].select("sale_id", "quantity"),
        [("a", "1")],
    )


def test_csv_round_trip_preserves_strings_and_row_order(
    spark, as_if_large, write_tables, place
):
    values = (
        made_up.TEXTS
        + made_up.BLANKS
        + ["\r", "ends\r", '""', '"a"', "\x00", "a\tb ", "\ufeff"]
    )
    batches = [datetime(2025, 3, 9, 2, 30), datetime(2025, 3, 9, 2, 30, 0, 250_000)]
    records = [
        {
            "row_id": n,
            "batch_ts": batches[n % 2],
            **dict.fromkeys(CUSTOMERS.fields, value),
            "email": str(n),
        }
        for n, value in enumerate(values * 5)
    ]
    landing = LandingZone(place)
    landing.publish(
        CUSTOMERS,
        read_table(spark, write_tables(customer_feed=records[::-1]), "customer_feed"),
    )

    assert landing.arrivals() == {batch: {CUSTOMERS} for batch in batches}
    expected = [
        (
            row["row_id"] // 2 + 1,
            row["batch_ts"],
            *(row[f] or "" for f in CUSTOMERS.fields),
        )
        for row in records
    ]
    assert_rows(landing.extract(batches).feeds[CUSTOMERS], expected)
    assert_rows(landing.extract(batches[1:]).feeds[CUSTOMERS], expected[1::2])


def test_row_ids_restart_per_file_when_task_reads_multiple_files(place, tmp_path):
    (tmp_path / "sales").mkdir()
    for minute in range(40):
        (tmp_path / f"sales/sales_20251118_06{minute:02d}00.csv").write_text(
            "quantity\n1\n2\n3\n"
        )
    landing = LandingZone(place)
    extracted_df = landing.extract(landing.arrivals()).feeds[SALES]
    assert_rows(
        extracted_df.select("row_id", "quantity"), [(1, "1"), (2, "2"), (3, "3")] * 40
    )
