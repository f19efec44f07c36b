"""Test parsing of object store CSV files and JSON reports against Python's standard library parsers."""

import json
from collections import Counter
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import by_hand
from tests.support.compare import assert_records, assert_rows, table
from tests.support.made_up import csv_text
from tillhouse.entities import ENTITIES, ENTITY_BY_NAME
from tillhouse.plans.preload import landed_batch_validation
from tillhouse.quality import store
from tillhouse.sources.objects import parse_csv_records, scan_objects, with_header
from tillhouse.sources.tables import OverlaySource, create_small_df
from tillhouse.sources.warehouse import Warehouse


def get_contract_columns(folder, entity, only_required=False):
    contracts = table(folder, "column_contracts")
    return {
        c["column_name"]
        for c in contracts
        if c["entity"] == entity and (c["is_required"] or not only_required)
    }


def get_file_records(file):
    fields = ENTITY_BY_NAME[file["entity"]].fields
    return [
        {
            **file,
            "record_no": record_no,
            **{field: record.get(field) or None for field in fields},
        }
        for record_no, record in enumerate(file["records"], 1)
    ]


def iter_report_sections(folder):
    objects = {
        obj["object_path"]: obj["content"] for obj in table(folder, "store_objects")
    }
    paths = [
        path
        for path in objects
        if path.startswith("processed-data/dq-reports/") and path.endswith(".json")
    ]
    for path in paths:
        try:
            report = json.loads(objects[path], parse_float=Decimal)
        except ValueError:
            continue
        if isinstance(report, dict):
            for entity, section in (report.get("entities") or {}).items():
                yield path, entity, report, section or {}, path == max(paths)


@pytest.mark.parametrize("entity", ENTITIES, ids=lambda entity: entity.name)
def test_records_are_parsed_using_per_file_headers(spark, folder, entity):
    files = [
        file
        for file in by_hand.read_stored_files(folder)
        if file["entity"] == entity.name
    ]
    assert_records(
        store.csv_record_extract(spark, folder, entity),
        [row for file in files for row in get_file_records(file)],
    )


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(*[st.text('a,"\r\n \\\u00e9', max_size=5)] * 3),
        min_size=40,
        max_size=60,
    )
)
def test_csv_round_trip_preserves_cell_values(spark, rows):
    records = [dict(zip("xyz", row, strict=True)) for row in rows]
    contents = [
        csv_text(records, "xyz"),
        csv_text(records, "zxy", "\n"),
        csv_text(records, "xyz").removesuffix("\r\n"),
    ]
    files_df = with_header(
        create_small_df(spark, enumerate(contents), "file int, content string")
    )
    expected = [
        (file, n, *(cell or None for cell in row))
        for file in range(3)
        for n, row in enumerate(rows, 1)
    ]
    assert_rows(parse_csv_records(files_df, "xyz", keep=["file"]), expected)


def test_schema_drift_is_reported(spark, folder):
    expected = []
    for file in by_hand.read_stored_files(folder):
        entity, header = file["entity"], set(file["header"])
        if not file["records"]:
            findings = [({"*"}, "empty_dataset", "CRITICAL")]
        elif (
            missing_required := get_contract_columns(folder, entity, only_required=True)
            - header
        ):
            findings = [(missing_required, "missing_required_column", "CRITICAL")]
        else:
            findings = [
                (
                    get_contract_columns(folder, entity) - header,
                    "missing_optional_column",
                    "LOW",
                ),
                (
                    header - get_contract_columns(folder, entity),
                    "schema_drift_extra_column",
                    "LOW",
                ),
            ]
        expected += [
            (file["object_path"], name, entity, *finding)
            for names, *finding in findings
            for name in names
        ]
    assert_rows(store.schema_drift_report(spark, folder), expected)


def test_flags_are_coerced_to_booleans(spark, folder):
    tokens_by_flag = {"yes": "true 1 yes t y", "no": "false 0 no f n", "null": ""}
    flag_by_token = {
        token: flag
        for flag, tokens in tokens_by_flag.items()
        for token in tokens.split(" ")
    }
    expected = []
    for file in by_hand.read_stored_files(folder):
        if "opt_in" in file["header"]:
            counts = Counter(
                flag_by_token.get(by_hand.trim(record["opt_in"]).lower())
                for record in file["records"]
            )
            expected.append(
                (
                    file["object_path"],
                    file["entity"],
                    *(counts[f] for f in ("yes", "no", "null", None)),
                )
            )
    assert_rows(store.csv_flag_coercion(spark, folder), expected)


def test_pending_batches_are_validated(spark, folder, tmp_path):
    pending = by_hand.group_rows(
        (f for f in by_hand.read_stored_files(folder) if f["bucket"] == "raw-data"),
        "batch_stamp",
    )
    files = {
        (f["batch_stamp"], f["entity"]): f
        for group in pending.values()
        if len(group) == 3
        for f in group
    }
    raw_rows = []
    for (stamp, _), file in files.items():
        batch_ts = by_hand.iso_time(
            f"{stamp[:4]}-{stamp[4:6]}-{stamp[6:8]} {stamp[9:11]}:{stamp[11:13]}:{stamp[13:]}"
        )
        raw_rows += [
            {**row, "row_id": row["record_no"], "batch_ts": batch_ts}
            for row in get_file_records(file)
        ]
    rows = by_hand.contracted_rows(folder, raw_rows, "batch_stamp")
    results = by_hand.get_preload_results(
        rows, {stamp for stamp, _ in files}, "batch_stamp"
    )
    for result in results:
        header = files[result["batch_stamp"], result["entity"]]["header"]
        if result["total_rows"] and get_contract_columns(
            folder, result["entity"], only_required=True
        ) - set(header):
            result.update(
                valid_rows=0, rejected_rows=0, halt_cause="missing_required_columns"
            )
    assert_records(landed_batch_validation(spark, folder, tmp_path), results)

    warehouse = Warehouse(spark, tmp_path)
    assert warehouse["rejected_rows"].count() == sum(
        result["rejected_rows"] for result in results
    )
    halted = {result["batch_stamp"] for result in results if result["halt_cause"]}
    for entity in ENTITIES:
        valid_rows = [
            row
            for row in by_hand.filter_valid_rows(rows, entity)
            if row["batch_stamp"] not in halted
        ]
        expected = [
            (row["object_path"].removeprefix("raw-data/"), row["row_id"])
            for row in valid_rows
        ]
        assert_rows(
            warehouse.staging(entity).read().select("source_file", "row_id"), expected
        )


def test_report_details_are_unnested(spark, folder):
    expected = [
        (
            *(path, entity, position, report.get("report_id") or ""),
            *(detail.get(key) or "" for key in ("rule", "type", "severity")),
            *(detail.get("count") or 0, detail.get("sample_value")),
        )
        for path, entity, report, section, _ in iter_report_sections(folder)
        for position, detail in enumerate(section.get("violation_details") or [], 1)
    ]
    assert_rows(store.quality_report_violations(spark, folder), expected)


def test_local_directories_can_serve_as_object_store(spark, tmp_path):
    path = tmp_path / "raw-data/sales/sales_20251101_000000.csv"
    path.parent.mkdir(parents=True)
    path.write_text("quantity,sale_id\n3,é\n", encoding="utf-8")
    (path.parent / "a note.txt").write_text("hello")
    source = {
        "store_objects": scan_objects(spark, tmp_path, ["raw-data", "archive-data"])
    }

    files_df = store.store_csv_inventory(spark, source).select(
        "bucket", "size_bytes", "content_type", "batch_stamp"
    )
    assert_rows(files_df, [("raw-data", 22, "text/csv", "20251101_000000")])
    assert_rows(
        store.csv_record_extract(spark, source).select("sale_id", "quantity"),
        [("é", "3")],
    )
    assert scan_objects(spark, tmp_path, ["archive-data"]).isEmpty()


def test_zero_byte_files_count_as_present(spark, sample, tmp_path):
    for entity in ENTITIES:
        path = (
            tmp_path
            / f"my store/raw-data/{entity.name}/{entity.name}_20251101_000000.csv"
        )
        path.parent.mkdir(parents=True)
        path.write_text(
            "" if entity.name == "sales" else f"{','.join(entity.fields)}\nx\n"
        )
    source = OverlaySource(
        spark,
        sample,
        store_objects=scan_objects(spark, tmp_path / "my store", ["raw-data"]),
    )
    assert_rows(
        store.store_csv_inventory(spark, source)
        .where("size_bytes = 0")
        .select("entity"),
        [("sales",)],
    )
    assert_rows(
        store.complete_batch_queue(spark, source).select("file_count", "is_complete"),
        [(3, True)],
    )
    assert_rows(
        store.schema_drift_report(spark, source).select("entity", "finding"),
        [("sales", "empty_dataset")],
    )
