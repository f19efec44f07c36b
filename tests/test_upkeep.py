"""Test that compaction preserves fact rows and deletes only files written by the current run."""

import shutil
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support.compare import assert_rows
from tests.support.events import logged_events
from tests.support.stops import SimulatedCrash, crash_before_commit
from tillhouse.plans.upkeep import compact_facts, summarize_facts_by_month
from tillhouse.sources.tables import create_small_df
from tillhouse.sources.warehouse import Warehouse

MAY, JUNE = date(2024, 5, 1), date(2024, 6, 1)


def append(warehouse, label, *facts):
    warehouse.facts().append(
        create_small_df(
            warehouse.spark, facts, "sale_key long, date_key int, net_amount int"
        ),
        label,
    )


@pytest.fixture
def warehouse(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path / "root")
    append(warehouse, "first", (1, 20240531, 5), (2, 20240601, 7), (3, None, None))
    append(warehouse, "second", (4, 20240501, -1), (5, 20240631, 2))
    return warehouse


def test_only_months_with_new_facts_are_rewritten(warehouse, tmp_path, monkeypatch):
    facts = warehouse["fact_sales"].collect()
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        crash_before_commit(patch, "fact_sales_compacted")
        compact_facts(warehouse)
    for _ in range(2):
        assert_rows(warehouse["fact_sales"], facts)
        assert compact_facts(warehouse, keep_states=0) == []
    assert_rows(
        summarize_facts_by_month(warehouse),
        [(MAY, 2, 2, 1, 4, 4, 1), (JUNE, 1, 1, 2, 2, 7, 1), (None, 2, 2, 3, 5, 2, 1)],
    )
    [june_file] = warehouse.facts().month(JUNE).inputFiles()

    append(warehouse, "first", (9, 20240502, 9))
    append(warehouse, "third", (6, 20240502, 1))
    assert_rows(warehouse.facts().month(MAY).select("sale_key"), [(1,), (4,), (6,)])
    compact_facts(warehouse, keep_states=0)
    assert_rows(warehouse["fact_sales"].select("sale_key"), zip(range(1, 7)))
    assert_rows(warehouse.facts().part("second").select("sale_key"), [(4,), (5,)])
    assert warehouse.facts().month(JUNE).inputFiles() == [june_file]
    assert len(list(tmp_path.rglob("*.parquet"))) == 3


def test_retained_snapshot_stays_readable_and_target_file_size_is_configurable(
    warehouse,
):
    original_df = warehouse["fact_sales"]
    compact_facts(warehouse, file_bytes=500, keep_states=1)
    assert_rows(warehouse["fact_sales"], original_df.collect())
    assert summarize_facts_by_month(warehouse).where("data_files > 1").count() > 0


def test_obsolete_files_from_other_runs_are_reported_but_not_deleted(
    spark, warehouse, tmp_path
):
    copied_warehouse = Warehouse(
        spark, shutil.copytree(tmp_path / "root", tmp_path / "inherited")
    )
    obsolete_dirs = compact_facts(copied_warehouse, keep_states=0)
    assert [Path(folder).name for folder in obsolete_dirs if Path(folder).exists()] == [
        "part=first",
        "part=second",
    ]
    assert_rows(copied_warehouse["fact_sales"], warehouse["fact_sales"].collect())


def test_small_month_partitions_are_compacted_in_separate_tasks(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path / "root")
    append(warehouse, "year", *((n, 20240101 + n % 12 * 100, 1) for n in range(1200)))
    with logged_events(spark, tmp_path / "events") as events:
        compact_facts(warehouse)
    assert events.most_rows_received() == 100
    assert_rows(
        summarize_facts_by_month(warehouse).select("fact_rows", "data_files"),
        [(100, 1)] * 12,
    )


def test_only_oversized_months_are_split_and_every_file_is_sorted(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    append(
        warehouse,
        "both",
        *((n, (20240628 if n < 50 else 20240528) - n % 28, 1) for n in range(3000))
    )
    total_bytes = sum(file.stat().st_size for file in tmp_path.rglob("*.parquet"))
    compact_facts(warehouse, file_bytes=total_bytes // 3, keep_states=0)
    assert_rows(
        summarize_facts_by_month(warehouse).select(
            "sale_month", "fact_rows", "data_files"
        ),
        [(MAY, 2950, 3), (JUNE, 50, 1)],
    )
    for file in tmp_path.rglob("*.parquet"):
        date_keys = pq.ParquetFile(file).read()["date_key"].to_pylist()
        assert date_keys == sorted(date_keys)
