"""Test column contracts, staging and pre-load validation against the row-by-row reference implementation."""

import json
import re
from functools import cache

import pytest

from tests.support import by_hand
from tests.support.compare import assert_records, assert_rows, table
from tests.support.made_up import customer, feed, sale
from tillhouse.entities import CUSTOMERS, ENTITIES, PRODUCTS, SALES
from tillhouse.plans import steps
from tillhouse.plans.halts import BatchHalted
from tillhouse.plans.preload import preload_rejection_log, preload_validation_gate
from tillhouse.quality.breaches import (
    contract_violation_records,
    contract_violation_summary,
)
from tillhouse.settings.files import load_contracts, load_rules
from tillhouse.settings.model import read_contracts, read_rules
from tillhouse.sources.warehouse import Warehouse

cached_contract_rows = cache(by_hand.contracted_rows)

STAGING_LOADS = {
    CUSTOMERS: steps.customer_staging_load,
    PRODUCTS: steps.product_staging_load,
    SALES: steps.sales_staging_load,
}


def get_validation_phase(column, rule):
    if rule in ("foreign_key", "fk_reference_unavailable"):
        return "referential_integrity"
    return (
        "cross_column"
        if column == "*"
        else "type_coercion" if rule.startswith("type_") else "constraint_check"
    )


def violation_counts(folder):
    row_ids = {}
    for row in cached_contract_rows(folder):
        for column, rule, severity in row["violations"]:
            key = (
                row["batch_ts"],
                row["entity"],
                column,
                rule,
                get_validation_phase(column, rule),
                severity,
            )
            row_ids.setdefault(key, []).append(row["row_id"])
    return [(*key, len(ids), min(ids)) for key, ids in row_ids.items()]


def test_default_settings_match_settings_tables(spark, sample):
    assert load_rules() == read_rules(spark, sample)
    assert load_contracts() == read_contracts(spark, sample)


def test_every_violation_is_recorded_with_its_value(spark, folder):
    def get_reported_value(row, column):
        if row.get(column) is not None:
            return by_hand.as_text(row[column])
        return (
            row["texts"][column]
            if by_hand.trim(row["texts"].get(column) or "")
            else None
        )

    expected = [
        (
            row["entity"],
            row["row_id"],
            column,
            rule,
            row["batch_ts"],
            get_validation_phase(column, rule),
            severity,
            get_reported_value(row, column),
        )
        for row in cached_contract_rows(folder)
        for column, rule, severity in row["violations"]
    ]
    assert_rows(contract_violation_records(spark, folder), expected)


def test_violations_are_counted(spark, folder):
    assert_rows(contract_violation_summary(spark, folder), violation_counts(folder))


@pytest.mark.parametrize(
    "changes",
    [
        dict.fromkeys(
            ("max_length", "min_value", "regex", "allowed_values", "cross_rule")
        ),
        {
            "is_required": False,
            "is_unique": False,
            "ref_entity": None,
            "coercions": [],
            "expression": None,
        },
        {"is_required": True, "coercions": ["trim", "uppercase"], "max_value": None},
    ],
)
def test_contracts_are_read_from_settings_table(spark, awkward, write_tables, changes):
    feeds = {entity.feed: table(awkward, entity.feed) for entity in ENTITIES}
    folder = write_tables(
        **feeds,
        column_contracts=[c | changes for c in table(awkward, "column_contracts")],
    )
    assert_rows(contract_violation_summary(spark, folder), violation_counts(folder))


@pytest.mark.parametrize("entity", ENTITIES, ids=lambda entity: entity.name)
def test_valid_rows_are_staged(spark, folder, entity):
    expected = [
        {
            **row,
            "source_id": row[entity.own_id],
            "row_hash": row["change_hash"],
            "source_file": f"{entity.name}/{entity.name}_{row['batch_ts']:%Y%m%d_%H%M%S}.csv",
        }
        for row in by_hand.filter_valid_rows(cached_contract_rows(folder), entity)
    ]
    assert_records(STAGING_LOADS[entity](spark, folder), expected)


def test_staging_overwrites_previous_load(spark, write_tables, tmp_path):
    for n in (1, 2):
        steps.customer_staging_load(
            spark, write_tables(customer_feed=feed([customer(n)])), tmp_path
        )
    [staged] = Warehouse(spark, tmp_path).staging(CUSTOMERS).read().collect()
    assert staged.email == "ada2@shop.example" and staged.loaded_at is not None


def test_rejected_rows_are_logged_with_their_reasons(spark, folder):
    expected = [
        {
            **row,
            "report_id": f"schema_val_{row['batch_ts']:%Y%m%d_%H%M%S}",
            "violated_rules": ",".join(
                sorted({rule for _, rule, _ in row["violations"]})
            ),
            "rejection_reasons": ",".join(
                sorted(f"{c}:{rule}" for c, rule, s in row["violations"] if s == "HIGH")
            ),
        }
        for row in cached_contract_rows(folder)
        if not row["valid"]
    ]
    assert_records(preload_rejection_log(spark, folder).drop("source_data"), expected)


def test_rejection_log_stores_full_record_and_is_idempotent(
    spark, write_tables, tmp_path
):
    folder = write_tables(
        sales_feed=feed(
            [sale(1, quantity=" two", unit_price="1e1", store_location=" Eastby ")]
        )
    )
    for _ in range(2):
        preload_rejection_log(spark, folder, tmp_path)
    [entry] = Warehouse(spark, tmp_path)["rejected_rows"].collect()
    assert (entry.stage, entry.reviewed, entry.rejection_reasons) == (
        "pre_load",
        False,
        ["quantity:type_integer"],
    )
    coerced_record = sale(1, discount_percent="10.00", sale_date="2025-06-15 14:30:00")
    assert json.loads(entry.source_data) == coerced_record | {"quantity": " two"}


def test_preload_gate_validates_reports_and_stages_batches(spark, folder, tmp_path):
    rows = cached_contract_rows(folder)
    file_results = by_hand.get_preload_results(rows)
    assert_records(preload_validation_gate(spark, folder, tmp_path), file_results)

    warehouse = Warehouse(spark, tmp_path)
    assert warehouse["rejected_rows"].count() == sum(
        result["rejected_rows"] for result in file_results
    )
    passed_batches = {
        result["batch_ts"]
        for result in file_results
        if result["overall_status"] != "HALT"
    }
    for entity in ENTITIES:
        expected_staged = [
            row
            for row in by_hand.filter_valid_rows(rows, entity)
            if row["batch_ts"] in passed_batches
        ]
        assert_records(
            warehouse.staging(entity).read().select("row_id"), expected_staged
        )

    rows_by_file = by_hand.group_rows(rows, "batch_ts", "entity")
    for result in file_results:
        [path] = tmp_path.rglob(f"schema_val_{result['batch_ts']:%Y%m%d_%H%M%S}*.json")
        entity_report = json.loads(path.read_text())["entities"][result["entity"]]
        file_rows = rows_by_file.get((result["batch_ts"], result["entity"]), [])
        violation_row_ids = [
            row["row_id"] for row in file_rows for _ in row["violations"]
        ]
        assert [
            detail["row_id"] for detail in entity_report["violation_details"]
        ] == violation_row_ids[:50]
        assert entity_report["summary"]["total_violations"] == len(violation_row_ids)
        assert sum(entity_report["summary"]["violations_by_column"].values()) == len(
            violation_row_ids
        )


def test_fail_on_halt_raises_after_writing_report(spark, write_tables, tmp_path):
    with pytest.raises(BatchHalted, match="products of .*: empty_dataset"):
        preload_validation_gate(
            spark, write_tables(sales_feed=feed([sale(1)])), tmp_path, fail_on_halt=True
        )
    assert len(list(tmp_path.rglob("schema_val_*.json"))) == 1
