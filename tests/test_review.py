"""Test data steward review decisions and the replay of sales rejected for missing dimension records."""

from datetime import datetime

import pytest

from tests.support import by_hand
from tests.support.compare import assert_rows
from tests.support.made_up import customer, feed, product, sale, uuid
from tests.support.stops import SimulatedCrash, crash_before_commit
from tillhouse.entities import DIMENSIONS
from tillhouse.plans.review import (
    Decision,
    rejected_sales_replay,
    replay_rejected_sales,
    review,
)
from tillhouse.sources.warehouse import Warehouse


def test_first_matching_decision_permanently_resolves_pending_entry(
    spark, write_tables, tmp_path
):
    cases = [
        (False, ["colour", "sale_id_not_null"], "discarded"),
        (False, ["colour", None, "size"], "overridden"),
        (False, ["colour", "sizes"], None),
        (False, [None], None),
        (False, None, "fixed"),
        (None, ["colour"], None),
        (True, ["colour"], None),
    ]
    entries = [
        {
            "rejection_id": n,
            "stage": "quarantine",
            "reviewed": reviewed,
            "violated_rules": rules,
        }
        for n, (reviewed, rules, _) in enumerate(cases)
    ]
    warehouse = Warehouse(spark, tmp_path, write_tables(rejected_rows=entries))
    review_ts = datetime(2025, 1, 1)
    decisions = [
        Decision("discarded", any_rule=".*_id_not_null"),
        Decision("overridden", only_rules="colour|size"),
    ]
    assert (
        review(
            warehouse, [*decisions, Decision("fixed", [0, 4])], "kim", review_ts
        ).count()
        == 3
    )
    assert review(warehouse, [Decision("fixed", [0, 1])], "lee", review_ts).count() == 0
    assert_rows(
        warehouse["rejected_rows"].select(
            "rejection_id", "reviewed", "resolution", "reviewed_by", "reviewed_at"
        ),
        [
            (
                (n, True, outcome, "kim", review_ts)
                if outcome
                else (n, reviewed, None, None, None)
            )
            for n, (reviewed, _, outcome) in enumerate(cases)
        ],
    )
    with pytest.raises(ValueError):
        Decision("forgotten")


def test_rejected_sales_are_replayed_in_feed_order(spark, folder):
    star = by_hand.star_schema(folder)
    rows = by_hand.contracted_rows(folder)
    expected = []
    for entity in DIMENSIONS:
        by_hand.merge(entity, star[entity.table], rows)
    by_hand.append_sales(star, rows)
    for row in (row for row in rows if row["entity"] == "sales" and not row["valid"]):
        fact = {}
        if any(
            severity == "HIGH" and name != "foreign_key"
            for _, name, severity in row["violations"]
        ):
            outcome = "invalid"
        elif any(
            row[e.own_id] not in by_hand.get_current_versions(e, star[e.table])
            for e in DIMENSIONS
        ):
            outcome = "waiting"
        else:
            [fact] = by_hand.append_sales(star, [row | {"valid": True}]) or [{}]
            outcome = "reprocessed" if fact else "discarded"
        fact_values = map(
            fact.get, ("customer_key", "product_key", "date_key", "net_amount")
        )
        expected.append((row["row_id"], row["sale_id"], outcome, *fact_values))
    assert_rows(rejected_sales_replay(spark, folder), expected)


def test_replay_recovers_sales_with_late_arriving_dimensions(
    spark, write_tables, tmp_path, monkeypatch
):
    def make_orphan_sale(n, **overrides):
        return sale(n, customer_id=uuid(2).upper(), **overrides)

    folder = write_tables(
        customer_feed=feed([customer(1)], [customer(1)], [customer(2)]),
        product_feed=feed([product(1)], [], [product(1, unit_price="11")]),
        sales_feed=feed(
            [
                *map(make_orphan_sale, (1, 2)),
                make_orphan_sale(3, quantity="x"),
                sale(4, customer_id=uuid(9)),
            ],
            [make_orphan_sale(1, discount_percent="50"), sale(2)],
        ),
    )
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        crash_before_commit(patch, "audit/rejection_reviews")
        rejected_sales_replay(spark, folder, tmp_path)

    null_fact_values = (None,) * 4
    assert_rows(
        rejected_sales_replay(spark, folder, tmp_path).drop("row_id"),
        [
            (uuid(1), "reprocessed", 2, 2, 20250615, 27),
            *[
                (uuid(1), "discarded", *null_fact_values),
                (uuid(2), "discarded", *null_fact_values),
            ],
            *[
                (uuid(3), "invalid", *null_fact_values),
                (uuid(4), "waiting", *null_fact_values),
            ],
        ],
    )
    warehouse = Warehouse(spark, tmp_path)
    assert_rows(
        replay_rejected_sales(warehouse).select("outcome"), [("invalid",), ("waiting",)]
    )
    assert_rows(warehouse["fact_sales"].select("sale_id"), [(uuid(1),), (uuid(2),)])
    assert_rows(
        warehouse["etl_runs"]
        .where("job_name = 'replay_sales'")
        .select("records_inserted"),
        [(1,), (0,)],
    )
