"""Tests for the raw feed diagnostics that have no SQL equivalent."""

from collections import Counter, defaultdict

from tests.support import by_hand
from tests.support.compare import assert_records, assert_rows, table
from tillhouse.entities import DIMENSIONS, ENTITIES
from tillhouse.quality import feeds


def test_dates_are_parsed_in_all_supported_formats(spark, folder):
    expected = [
        (
            row["entity"],
            row["row_id"],
            column,
            *by_hand.parse_date_prefix(text),
            by_hand.parse_timestamp_prefix(text),
        )
        for row in by_hand.read_feed_rows(folder)
        for column in ("date_of_birth", "registration_date", "sale_date")
        if (text := row.get(column)) is not None
    ]
    assert_rows(feeds.lenient_date_parsing(spark, folder), expected)


def test_orphan_sale_references_are_reported(spark, folder):
    expected = []
    for dimension in DIMENSIONS:
        ids_by_batch = defaultdict(set)
        for row in table(folder, dimension.feed):
            ids_by_batch[row["batch_ts"]].add(
                by_hand.normalize_uuid4(row[dimension.own_id])
            )
        current_versions = by_hand.get_current_versions(
            dimension, table(folder, dimension.table)
        )
        reference_counts = Counter(
            (row["batch_ts"], by_hand.normalize_uuid4(row[dimension.own_id]))
            for row in table(folder, "sales_feed")
        )
        for (batch_ts, natural_key), sale_count in reference_counts.items():
            if (
                natural_key
                and batch_ts in ids_by_batch
                and natural_key not in ids_by_batch[batch_ts]
            ):
                next_seen_ts = min(
                    (
                        ts
                        for ts, ids in ids_by_batch.items()
                        if ts > batch_ts and natural_key in ids
                    ),
                    default=None,
                )
                expected.append(
                    (
                        batch_ts,
                        dimension.name,
                        natural_key,
                        sale_count,
                        natural_key in current_versions,
                        next_seen_ts,
                    )
                )
    assert_rows(feeds.orphan_sale_references(spark, folder), expected)


def test_sales_feed_is_reconciled_with_fact_table(spark, folder):
    contracts = {
        c["column_name"]: c
        for c in table(folder, "column_contracts")
        if c["entity"] == "sales"
    }
    facts = {
        f["sale_id"]: f
        for f in sorted(table(folder, "fact_sales"), key=lambda fact: -fact["sale_key"])
    }
    counts_by_batch = defaultdict(Counter)
    for row in table(folder, "sales_feed"):
        feed_values = {
            c: by_hand.cast_value(contracts[c], row[c])
            for c in ("sale_id", "quantity", "unit_price", "total_amount")
        }
        counts, fact = counts_by_batch[row["batch_ts"]], facts.get(
            feed_values["sale_id"]
        )
        counts["batch_ts"] = row["batch_ts"]
        counts["total_rows"] += 1
        if fact is None:
            counts["new_rows" if feed_values["sale_id"] else "unreadable_rows"] += 1
        elif feed_values.items() <= fact.items():
            counts["same_rows"] += 1
        else:
            counts["changed_rows"] += 1
            counts["amount_difference"] += (feed_values["total_amount"] or 0) - (
                fact["total_amount"] or 0
            )
    assert_records(
        feeds.feed_fact_reconciliation(spark, folder), counts_by_batch.values()
    )


def test_approx_profile_is_within_tolerance(spark, folder):
    estimates = {
        row[:2]: row[2:] for row in feeds.feed_profile_approx(spark, folder).collect()
    }
    for entity in ENTITIES:
        rows = table(folder, entity.feed)
        for field in entity.fields if rows else ():
            values = [
                row[field] for row in rows if row[field] not in (None, "", "None")
            ]
            row_count, non_null_count, distinct_count = estimates.pop(
                (entity.name, field)
            )
            assert (row_count, non_null_count) == (len(rows), len(values))
            assert abs(distinct_count - len(set(values))) <= 0.05 * len(set(values))
    assert not estimates
