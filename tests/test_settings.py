"""Test that each setting takes effect and that a column can be added through configuration alone."""

import json
from dataclasses import replace
from decimal import Decimal

import pytest

from tests.support.compare import assert_rows
from tests.support.made_up import (
    BATCHES,
    RECORD_FACTORIES,
    customer,
    write_batch_file,
    feed,
    product,
    sale,
    uuid,
)
from tillhouse import cli
from tillhouse.entities import CUSTOMERS, ENTITIES, SALES
from tillhouse.operators.rules import apply_rules, explain_violations, judge_files
from tillhouse.plans.preload import validate_batches
from tillhouse.quality.impact import compare_settings
from tillhouse.settings.files import STANDARD_CONTRACTS, load_contracts, load_settings
from tillhouse.settings.model import (
    DEFAULT_POLICY,
    ColumnContract,
    Policy,
    Rule,
    Settings,
    with_contract_fields,
)
from tillhouse.sources.files import SharedPath
from tillhouse.sources.landing import LandingZone
from tillhouse.sources.tables import read_feeds
from tillhouse.sources.warehouse import Warehouse


def test_default_config_files_match_default_policy():
    assert load_settings().policy == DEFAULT_POLICY


def test_column_added_to_contract_is_loaded_into_warehouse(
    spark, tmp_path, monkeypatch
):
    def run_gate_and_load(batch, opt_in_values, *cli_args):
        for entity in ENTITIES:
            records = [
                RECORD_FACTORIES[entity](1 + n, opt_in=value)
                for n, value in enumerate(opt_in_values)
            ]
            write_batch_file(
                tmp_path / "inbox", entity, batch, records, ["opt_in", *entity.fields]
            )
        assert (
            cli.main(
                [
                    "gate",
                    f"{tmp_path}/inbox",
                    f"{tmp_path}/root",
                    "--no-profiles",
                    *cli_args,
                ]
            )
            == 0
        )
        assert cli.main(["load", f"{tmp_path}/root", *cli_args]) == 0

    monkeypatch.setattr(cli, "build_session", lambda: spark)
    contracts = STANDARD_CONTRACTS.read_text().replace(
        "row_hash =", 'opt_in = { data_type = "boolean" }\nrow_hash ='
    )
    (tmp_path / "contracts.toml").write_text(
        contracts.replace("max_rejected_pct = 5", "max_rejected_pct = 25.0")
    )
    run_gate_and_load(0, ["yes"])
    run_gate_and_load(
        1, ["yes", " Y", "0", "maybe"], "--contracts", f"{tmp_path}/contracts.toml"
    )

    warehouse = Warehouse(spark, tmp_path / "root")
    for entity in ENTITIES:
        loaded_df = warehouse[entity.table].select(entity.own_id, "opt_in")
        assert_rows(loaded_df, [(uuid(1), None), (uuid(2), True), (uuid(3), False)])
    rejected = warehouse["rejected_rows"].collect()
    reasons = [
        (*entry.rejection_reasons, json.loads(entry.source_data)["opt_in"])
        for entry in rejected
    ]
    assert reasons == [("opt_in:type_boolean", "maybe")] * 3
    report = json.loads(max(tmp_path.rglob("schema_val_*.json")).read_text())
    [detail] = report["entities"]["sales"]["violation_details"]
    assert (detail["value"], detail["message"]) == (
        "maybe",
        "opt_in must be readable as boolean.",
    )
    with pytest.raises(ValueError, match="cannot become"):
        warehouse.declare(SALES.with_fields({"opt_in": "int"}))


def test_contract_column_name_must_be_valid_identifier():
    with pytest.raises(ValueError, match="plain"):
        with_contract_fields(
            SALES,
            [ColumnContract(entity="sales", column_name="a, b", data_type="varchar")],
        )


def test_critical_file_rule_halts_only_when_enabled_by_policy(spark, write_tables):
    feeds = read_feeds(spark, write_tables(sales_feed=feed([sale(1)])))
    rule = Rule(
        entity="sales",
        rule_name="few",
        rule_type="row_count",
        severity="CRITICAL",
        min_value="2",
    )
    result = apply_rules(SALES, feeds, [rule])
    for should_halt, expected_cause in ((True, "critical"), (False, None)):
        file_result = judge_files(
            result, [rule], Policy(halt_on_critical_file_rule=should_halt)
        ).first()
        assert (file_result.critical_count, file_result.halt_cause) == (
            1,
            expected_cause,
        )
    explanations_df = explain_violations(
        SALES, feeds, [replace(rule, description="Send more.")]
    )
    assert_rows(
        explanations_df,
        [
            (
                BATCHES[0],
                "sales",
                "few",
                "*",
                ">= 2 rows",
                "CRITICAL",
                1,
                None,
                "Send more.",
            )
        ],
    )


@pytest.mark.parametrize(
    ("policy", "reported"),
    [
        (Policy(report_missing_optional=False), (["email"], ["colour"])),
        (Policy(report_undeclared=False), (["email", "phone"], [])),
    ],
)
def test_schema_drift_reporting_respects_policy(spark, tmp_path, policy, reported):
    write_batch_file(
        tmp_path,
        CUSTOMERS,
        0,
        [customer(1)],
        ["colour", *(CUSTOMERS.fields.keys() - {"email", "phone"})],
    )
    files_df = validate_batches(
        LandingZone(SharedPath(spark, tmp_path)), BATCHES[:1], load_contracts(), policy
    ).files
    assert_rows(
        files_df.where("entity = 'customers'").select(
            "missing_columns", "extra_columns"
        ),
        [reported],
    )


def test_compare_settings_reports_impact_of_proposed_changes(spark, write_tables):
    folder = write_tables(
        customer_feed=feed(
            [customer(1), customer(2, customer_id=uuid(2).replace("-4", "-1"))]
        ),
        product_feed=feed(
            [
                product(1),
                product(2, cost_price="10.004"),
                product(3, cost_price="6.500"),
            ]
        ),
        sales_feed=feed(
            [
                sale(1),
                sale(2),
                sale(3),
                sale(4, product_id=uuid(7)),
                sale(5, product_name="Torch"),
            ]
        ),
    )
    baseline = load_settings()
    overrides = {"column_name": "product_name", "ref_column": "product_name"}
    proposed = Settings(
        [
            (
                replace(rule, **overrides)
                if rule.rule_name == "product_id_referential"
                else rule
            )
            for rule in baseline.rules
        ],
        [replace(contract, uuid_version=0, scale=3) for contract in baseline.contracts],
        Policy(max_quarantine_pct=Decimal(20), max_rejected_pct=Decimal(30)),
    )
    assert_rows(
        compare_settings(spark, read_feeds(spark, folder), baseline, proposed).drop(
            "batch_ts"
        ),
        [
            ("gate", "customers", 2, 1, 0, 0, 0, True, True),
            ("gate", "products", 3, 1, 0, 0, 0, True, True),
            ("gate", "sales", 5, 1, 1, 1, 0, True, False),
            ("pre_load", "customers", 2, 1, 0, 1, 1, True, False),
            ("pre_load", "products", 3, 0, 1, 0, 1, False, True),
            ("pre_load", "sales", 5, 1, 0, 0, 0, True, False),
        ],
    )
