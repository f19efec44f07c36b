"""Test the quality rules and the ingestion gate against the row-by-row reference implementation."""

import csv
import json
from collections import Counter
from datetime import date
from decimal import Decimal
from fractions import Fraction
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import by_hand
from tests.support.compare import assert_records, assert_rows, table
from tests.support.made_up import BATCHES, customer, feed, product, sale, uuid
from tillhouse.entities import ENTITY_BY_NAME, SALES
from tillhouse.operators.rules import apply_rules
from tillhouse.plans.gate import ingestion_gate_all_or_nothing, ingestion_quality_gate
from tillhouse.plans.halts import BatchHalted
from tillhouse.quality import breaches
from tillhouse.settings.model import Rule, Severity
from tillhouse.sources.tables import read_feeds

gate_files = cache(by_hand.gate_files)


def violations(folder):
    actions = {
        "CRITICAL": "halt_batch",
        "HIGH": "quarantine_row",
        "MEDIUM": "flag_warning",
        "LOW": "log_only",
    }
    return [
        {
            **row,
            **rule,
            "action": actions[rule["severity"]],
            "actual_value": row.get(rule["column_name"]),
        }
        for file in gate_files(folder)
        for row in file["rows"]
        for rule in row["broken"]
    ]


def routed_rows(folder):
    severities = {"quarantine_reasons": "HIGH", "warnings": "MEDIUM"}
    rows = (row for file in gate_files(folder) for row in file["rows"])
    return [
        row
        | {
            name: ",".join(by_hand.get_violated_rules(row, level))
            for name, level in severities.items()
        }
        for row in rows
    ]


def read_csv(path):
    records = []
    for part in sorted(path.glob("part-*")):
        with part.open(newline="", encoding="utf-8") as csv_file:
            records += csv.DictReader(csv_file)
    return records


def test_every_violation_is_recorded(spark, folder):
    assert_records(breaches.rule_violation_records(spark, folder), violations(folder))


def test_rows_are_routed(spark, folder):
    assert_records(breaches.rule_row_routing(spark, folder), routed_rows(folder))


def test_violations_are_counted_by_rule(spark, folder):
    expected = []
    for group in by_hand.group_rows(
        violations(folder), "batch_ts", "entity", "rule_name"
    ).values():
        first = group[0]
        sample = {
            "first_row_id": first["row_id"],
            "sample_value": (first["actual_value"] or "")[:200] or None,
        }
        expected.append({**first, **sample, "violation_count": len(group)})
    assert_records(breaches.rule_violation_summary(spark, folder), expected)


def test_violations_are_counted_by_severity(spark, folder):
    assert_records(breaches.rule_severity_summary(spark, folder), gate_files(folder))


def test_completeness_is_measured(spark, folder):
    expected = [
        result for file in gate_files(folder) for result in file["completeness"]
    ]
    assert_records(breaches.batch_completeness_check(spark, folder), expected)


@pytest.mark.parametrize(
    "changes",
    [
        dict.fromkeys(
            ("min_value", "regex", "allowed_values", "ref_entity", "expression")
        ),
        dict.fromkeys(("column_name", "column_list")),
        {"severity": "LOW", "max_value": None},
        {"severity": "CRITICAL", "column_name": None, "expression": None},
    ],
)
def test_rules_are_loaded_from_table(spark, awkward, write_tables, changes):
    feeds = {
        entity.feed: table(awkward, entity.feed) for entity in ENTITY_BY_NAME.values()
    }
    folder = write_tables(
        **feeds,
        quality_rules=[rule | changes for rule in table(awkward, "quality_rules")][
            ::-1
        ],
    )
    assert_records(breaches.rule_severity_summary(spark, folder), gate_files(folder))
    assert_records(breaches.rule_row_routing(spark, folder), routed_rows(folder))


@pytest.mark.parametrize(
    "members",
    [
        {"rule_type": "statistical", "column_name": "quantity"},
        {"rule_type": "not_null", "column_name": "colour"},
        {
            "rule_type": "cross_field",
            "expression": "reflect('java.lang.System', 'exit', 1)",
        },
        {"rule_type": "cross_field", "expression": "quantity > (SELECT 1)"},
    ],
)
def test_invalid_rules_are_rejected(spark, empty, members):
    rule = Rule(entity="sales", rule_name="odd", severity="HIGH", **members)
    with pytest.raises(ValueError):
        apply_rules(SALES, read_feeds(spark, empty), [rule])


FORMULAS = {
    "abs(total_amount - unit_price * quantity) < 0.02": lambda t, p, q: abs(t - p * q)
    < Fraction(2, 100),
    "total_amount / quantity * quantity == total_amount": lambda t, p, q: q != 0,
    "unit_price * unit_price * unit_price > 1 or -quantity in (-1, 0.5)": lambda t, p, q: p
    ** 3
    > 1
    or q == 1,
}

BOUNDARY_NUMBERS = st.from_regex(
    r"(0|1|10|1\.02|0\.98|(1\.|1\.02|10\.)0{5,45}1|0\.9{7,45})(e-?(0|1|60))?",
    fullmatch=True,
)


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(BOUNDARY_NUMBERS, BOUNDARY_NUMBERS, BOUNDARY_NUMBERS),
        min_size=40,
        max_size=60,
    )
)
def test_formulas_are_exact_at_arbitrary_precision(spark, write_tables, amounts):
    amounts = [
        *amounts,
        ("10.020000001", "10.000000001", "1"),
        ("1", "1", "3"),
        ("1.01" + "9" * 5000, "1", "1"),
    ]
    fields = ("total_amount", "unit_price", "quantity")
    sales = feed(
        [sale(1, **dict(zip(fields, values, strict=True))) for values in amounts]
    )
    rules = [
        Rule(
            entity="sales",
            rule_name=f,
            rule_type="cross_field",
            severity="LOW",
            expression=f,
        )
        for f in FORMULAS
    ]
    result = apply_rules(
        SALES, read_feeds(spark, write_tables(sales_feed=sales)), rules
    )
    assert_rows(
        result.violations().select("row_id", "rule_name"),
        [
            (row["row_id"], formula)
            for row in sales
            for formula, predicate in FORMULAS.items()
            if not predicate(
                *(Fraction(by_hand.number(row[field])) for field in fields)
            )
        ],
    )


def test_cost_just_above_price_is_flagged(spark, write_tables):
    costs = ("10.00000000000000000001", "10.00000000000000000000")
    folder = write_tables(
        product_feed=feed([product(n, cost_price=cost) for n, cost in enumerate(costs)])
    )
    violations_df = breaches.rule_violation_records(spark, folder)
    assert_rows(
        violations_df.select("row_id", "rule_name"), [(7, "cost_less_than_price")]
    )


def expected_text(violation):
    """Return the `expected` message for a violation, given a dict of the rule's settings and the row's fields."""
    text = violation["actual_value"]
    formula = violation["expression"]
    parent = ENTITY_BY_NAME.get(violation["ref_entity"])

    def format_bound(value, parse):
        below_min = violation["min_value"] is not None and value < parse(
            violation["min_value"]
        )
        return (
            f">= {violation['min_value']}"
            if below_min
            else f"<= {violation['max_value']}"
        )

    match violation["rule_type"]:
        case "range":
            return (
                "numeric value"
                if by_hand.number(text) is None
                else format_bound(by_hand.number(text), Decimal)
            )
        case "date_range":
            return (
                format_bound(day, date.fromisoformat)
                if (day := by_hand.parse_date_prefix(text)[0])
                else "valid date"
            )
        case "length":
            return f"{format_bound(len(text), int)} chars"
        case "date_not_future":
            return (
                "not in the future"
                if by_hand.parse_timestamp_prefix(text)
                else "valid datetime"
            )
        case "cross_field":
            fields, _ = by_hand.FORMULAS[formula]
            values = [
                (by_hand.iso_time if "date" in field else by_hand.number)(
                    violation[field]
                )
                for field in fields
            ]
            return f"{formula} evaluable" if None in values else f"{formula} == True"
        case "referential":
            return f"exists in {parent.name}.{parent.own_id}"
    static_messages = {
        "not_null": "NOT NULL",
        "unique": "UNIQUE",
        "date_format": "date format %Y-%m-%d",
    }
    formatted_messages = {
        "regex": f"matches /{violation['regex']}/",
        "enum": f"one of {violation['allowed_values']}",
    }
    return (static_messages | formatted_messages)[violation["rule_type"]]


def test_every_violation_is_explained(spark, folder):
    rows = breaches.rule_breach_explanations(spark, folder).collect()
    expected = [
        v | {"column_name": v["column_name"] or "*", "expected": expected_text(v)}
        for v in violations(folder)
    ]
    groups = by_hand.group_rows(
        expected,
        "batch_ts",
        "entity",
        "rule_name",
        "column_name",
        "expected",
        "severity",
    )
    row_level_explanations = (row[:-1] for row in rows if row.first_row_id is not None)
    assert_rows(
        row_level_explanations,
        [(*key, len(group), group[0]["row_id"]) for key, group in groups.items()],
    )

    actual_counts = Counter()
    expected_counts = Counter()
    for row in rows:
        assert row.expected and row.description
        actual_counts[row.batch_ts, row.entity, row.severity] += row.breaches
    for file in gate_files(folder):
        expected_counts.update(
            {
                (file["batch_ts"], file["entity"], s): file[f"{s.lower()}_count"]
                for s in Severity
            }
        )
    assert actual_counts == expected_counts


def test_explanations_distinguish_unparseable_from_out_of_range_values(
    spark, write_tables
):
    invalid = [
        {"quantity": "x"},
        {"quantity": "0"},
        {"sale_date": "soon"},
        {"sale_date": "2031-01-01"},
    ]
    sales = [
        sale(n, **changes)
        for n, changes in enumerate(
            [*invalid, {"quantity": "0", "customer_id": uuid(9)}]
        )
    ]
    folder = write_tables(sales_feed=feed(sales), customer_feed=feed([customer(1)]))
    explanations_df = breaches.rule_breach_explanations(spark, folder).where(
        "NOT startswith(expected, 'date format')"
    )
    formula = "abs(total_amount - (unit_price * quantity)) < 0.02"
    assert_rows(
        explanations_df.select("column_name", "expected", "breaches", "first_row_id"),
        [
            *[("quantity", "numeric value", 1, 7), ("quantity", ">= 1", 2, 14)],
            *[("*", f"{formula} evaluable", 1, 7), ("*", f"{formula} == True", 2, 14)],
            *[
                ("sale_date", "valid date", 1, 21),
                ("sale_date", "valid datetime", 1, 21),
            ],
            *[
                ("sale_date", "<= 2030-12-31", 1, 28),
                ("sale_date", "not in the future", 1, 28),
            ],
            ("customer_id", "exists in customers.customer_id", 1, 35),
        ],
    )


def test_gate_writes_every_row_once_and_generates_reports(spark, folder, tmp_path):
    files = gate_files(folder)
    assert_records(ingestion_quality_gate(spark, folder, tmp_path), files)

    for file in files:
        entity = file["entity"]
        stamp = f"{file['batch_ts']:%Y%m%d_%H%M%S}"
        routes, fields = (
            by_hand.group_rows(file["rows"], "route"),
            ENTITY_BY_NAME[entity].fields,
        )
        clean_rows = read_csv(tmp_path / f"raw-data/{entity}/{entity}_{stamp}.csv")
        assert clean_rows == [
            {field: row[field] or "" for field in fields}
            for row in routes.get(("clean",), [])
        ]
        for route in ("quarantined", "halted"):
            quarantined_rows = read_csv(
                tmp_path / f"quarantine-data/{entity}/{route}_{entity}_{stamp}.csv"
            )
            assert_rows(
                [
                    (
                        int(row["row_id"]),
                        row["quarantine_reasons"],
                        *map(row.get, fields),
                    )
                    for row in quarantined_rows
                ],
                [
                    (
                        row["row_id"],
                        ",".join(by_hand.get_violated_rules(row, "HIGH")),
                        *(row[field] or "" for field in fields),
                    )
                    for row in routes.get((route,), [])
                ],
            )

        report = json.loads(
            (tmp_path / f"processed-data/dq-reports/dq_report_{stamp}.json").read_text()
        )
        section = report["entities"][entity]
        assert report["overall_status"] == file["overall_status"]
        assert section["summary"]["clean_rows"] == file["clean_rows"]
        assert section["profile"].keys() == fields.keys()
        by_severity = section["summary"]["violations_by_severity"]
        assert sum(detail["count"] for detail in section["violation_details"]) == sum(
            by_severity.values()
        )
        assert report["totals"]["total_rows"] == sum(
            s["summary"]["total_rows"] for s in report["entities"].values()
        )


def test_gate_raises_after_writing_and_rerun_is_idempotent(spark, awkward, tmp_path):
    with pytest.raises(BatchHalted, match="critical"):
        ingestion_quality_gate(spark, awkward, tmp_path, fail_on_halt=True)
    output_paths = sorted(tmp_path.rglob("*"))
    assert len(list(tmp_path.rglob("dq_report_*.json"))) == 6

    assert_records(
        ingestion_quality_gate(spark, awkward, tmp_path), gate_files(awkward)
    )
    assert sorted(tmp_path.rglob("*")) == output_paths


def test_file_halts_only_when_quarantine_rate_exceeds_fifteen_percent(
    spark, write_tables
):
    def make_customers(invalid_email_count):
        return [
            customer(n, email=f"nobody {n}") if n < invalid_email_count else customer(n)
            for n in range(20)
        ]

    folder = write_tables(customer_feed=feed(make_customers(3), make_customers(4)))
    results_df = ingestion_quality_gate(spark, folder).select(
        "clean_rows", "halt_cause", "overall_status"
    )
    assert_rows(results_df, [(17, None, "WARN"), (0, "quarantine_rate", "FAIL")])


def test_strict_gate_publishes_whole_batches_or_nothing(spark, write_tables, tmp_path):
    sales_with_orphan = [*map(sale, range(1, 20)), sale(20, customer_id=uuid(9))]
    folder = write_tables(
        customer_feed=feed(
            [customer(1, country="XX")], [customer(1)], [customer(1), customer(1)]
        ),
        product_feed=feed([], [product(1)], [product(1, unit_price="0")]),
        sales_feed=feed([sale(1)], sales_with_orphan),
    )
    assert_rows(
        ingestion_gate_all_or_nothing(spark, folder, tmp_path),
        [
            (BATCHES[0], 2, 0, "", True, 2),
            (BATCHES[1], 22, 1, "sales", False, 0),
            (BATCHES[2], 3, 3, "customers,products", False, 0),
        ],
    )
    published = sorted(path.name for path in tmp_path.glob("*/*/*.csv"))
    assert published == ["customers_20251118_060001.csv", "sales_20251118_060001.csv"]
    reports = [
        json.loads(path.read_text())
        for path in sorted(tmp_path.rglob("dq_report_*.json"))
    ]
    assert [report["uploaded"] for report in reports] == [True, False, False]
