"""Test that the quality gate's stored output stays consistent after late files, corrections and rule changes."""

import json
from dataclasses import replace

import pytest

from tests.support.compare import assert_rows
from tests.support.made_up import BATCHES, RECORD_FACTORIES, write_batch_file, sale
from tests.support.stops import SimulatedCrash, crash_before_commit
from tillhouse.analytics.operations import dq_trends, quarantine_summary
from tillhouse.entities import DIMENSIONS, ENTITIES, SALES
from tillhouse.plans.gate import QualityGate
from tillhouse.plans.gate_reports import reconcile_stored_output
from tillhouse.settings.files import load_rules
from tillhouse.sources.files import SharedPath
from tillhouse.sources.landing import LandingZone
from tillhouse.sources.warehouse import Warehouse

SALES_WITH_INVALID_PAYMENT = [
    *map(sale, range(1, 10)),
    sale(10, payment_method="Shells"),
]


@pytest.fixture
def inbox(spark, tmp_path):
    """Return a landing zone with one complete, valid batch and a second batch missing its sales file."""
    for batch_index, entities in enumerate((ENTITIES, DIMENSIONS)):
        for entity in entities:
            write_batch_file(
                tmp_path / "inbox", entity, batch_index, [RECORD_FACTORIES[entity](1)]
            )
    return LandingZone(SharedPath(spark, tmp_path / "inbox"))


@pytest.fixture
def gate(spark, tmp_path):
    return QualityGate(
        load_rules(), Warehouse(spark, tmp_path / "root"), with_profiles=False
    )


def assert_stored(gate, inbox, expected_actions, expected_second_batch):
    """Run the gate and assert that its result, output files, reports and audit rows agree on the second batch."""
    results_df = gate.run(inbox)
    warehouse = gate.warehouse
    assert_rows(
        results_df.select("batch_ts", "action").distinct(),
        zip(BATCHES, expected_actions, strict=False),
    )
    assert_rows(
        reconcile_stored_output(warehouse.root),
        [(BATCHES[0], 3, 0, "PASS", 3), (BATCHES[1], *expected_second_batch)],
    )
    audit_columns = ("entity", "total_rows", "quarantined_rows", "overall_status")
    assert_rows(
        warehouse["validation_runs"].select(*audit_columns),
        results_df.select(*audit_columns).collect(),
    )
    assert warehouse["rejected_rows"].count() == expected_second_batch[1]


@pytest.mark.parametrize("all_or_nothing", [False, True])
def test_only_changed_batches_are_reprocessed(gate, inbox, tmp_path, all_or_nothing):
    def get_first_batch_mtimes():
        return {
            path: path.stat().st_mtime_ns
            for path in (tmp_path / "root").rglob(f"*{BATCHES[0]:%Y%m%d_%H%M%S}*")
        }

    gate = replace(gate, all_or_nothing=all_or_nothing)
    assert_stored(gate, inbox, ["new", "new"], (2, 0, "PASS", 2))
    original_mtimes = get_first_batch_mtimes()

    write_batch_file(tmp_path / "inbox", SALES, 1, [sale(1), sale(1)])
    assert_stored(
        gate,
        inbox,
        ["skipped", "superseded"],
        (0, 0, "FAIL", 4) if all_or_nothing else (2, 2, "FAIL", 4),
    )

    write_batch_file(tmp_path / "inbox", SALES, 1, SALES_WITH_INVALID_PAYMENT)
    assert_stored(
        gate,
        inbox,
        ["skipped", "superseded"],
        (0, 0, "WARN", 12) if all_or_nothing else (11, 1, "WARN", 12),
    )

    relaxed_rules = [
        replace(r, severity="MEDIUM") if r.rule_name == "payment_method_enum" else r
        for r in gate.rules
    ]
    assert_stored(
        replace(gate, rules=relaxed_rules),
        inbox,
        ["superseded", "superseded"],
        (12, 0, "PASS", 12),
    )
    assert sorted(get_first_batch_mtimes().values())[: len(original_mtimes)] == sorted(
        original_mtimes.values()
    ), "set aside, not lost"


def test_rerun_recovers_from_crash_while_superseding(
    gate, inbox, tmp_path, monkeypatch
):
    gate.run(inbox)
    write_batch_file(tmp_path / "inbox", SALES, 1, SALES_WITH_INVALID_PAYMENT)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        crash_before_commit(patch, "dq-reports/")
        gate.run(inbox)
    assert_stored(gate, inbox, ["skipped", "new"], (11, 1, "WARN", 12))
    assert not list(tmp_path.glob(f"root/superseded/**/*{BATCHES[0]:%Y%m%d_%H%M%S}*"))


def test_zero_byte_file_is_validated_and_reported(gate, inbox, tmp_path):
    write_batch_file(tmp_path / "inbox", SALES, 1, []).write_bytes(b"")
    empty_files_df = (
        replace(gate, with_profiles=True).run(inbox).where("total_rows = 0")
    )
    assert_rows(
        empty_files_df.select("batch_ts", "entity", "pass_rate", "halt_cause"),
        [(BATCHES[1], "sales", 100, None)],
    )
    report = json.loads(max(tmp_path.rglob("dq_report_*.json")).read_text())
    assert report["entities"]["sales"]["summary"]["total_rows"] == 0
