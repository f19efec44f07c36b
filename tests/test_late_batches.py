"""Test that a batch completed after newer ones is backfilled into the SCD Type 2 history."""

from itertools import pairwise

import pytest

from tests.support.by_hand import OPEN_END_TIMESTAMP
from tests.support.compare import assert_rows
from tests.support.made_up import (
    BATCHES,
    customer,
    write_batch_file,
    product,
    sale,
    uuid,
)
from tests.support.stops import SimulatedCrash, crash_before_commit
from tillhouse.entities import CUSTOMERS, PRODUCTS, SALES
from tillhouse.plans.load import Loader
from tillhouse.settings.files import load_contracts
from tillhouse.sources.files import SharedPath
from tillhouse.sources.landing import LandingZone
from tillhouse.sources.warehouse import Warehouse

# Per product: its price in three batches (the second arrives late) and the batches expected to create a version.
HISTORIES = {
    1: (("10", "11", "12"), (0, 1, 2)),
    2: (("10", "11", "10"), (0, 1, 2)),
    3: (("10", "12", "12"), (0, 1, 2)),
    4: (("10", "10", "12"), (0, 2)),
    5: (("10", "11", None), (0, 1)),
    6: ((None, "11", "12"), (1, 2)),
}


def test_late_batch_keeps_newer_versions_current_without_duplicating_sales(
    spark, tmp_path, monkeypatch
):
    inbox = tmp_path / "inbox"
    warehouse = Warehouse(spark, tmp_path / "root")
    loader = Loader(LandingZone(SharedPath(spark, inbox)), load_contracts(), warehouse)
    for batch_index in range(3):
        prices = {
            n: history[batch_index]
            for n, (history, _) in HISTORIES.items()
            if history[batch_index]
        }
        write_batch_file(
            inbox,
            PRODUCTS,
            batch_index,
            [product(n, unit_price=price) for n, price in prices.items()],
        )
        write_batch_file(inbox, CUSTOMERS, batch_index, [customer(1)])
    write_batch_file(inbox, SALES, 0, [sale(1)])
    write_batch_file(inbox, SALES, 2, [sale(3)])
    loader.load_backlog()
    original_keys = (
        warehouse["dim_products"]
        .select("product_key", "product_id", "effective_date")
        .collect()
    )

    write_batch_file(inbox, SALES, 1, [sale(2), sale(3)])
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        crash_before_commit(patch, "star/dim_products/")
        loader.load_backlog()
    for _ in range(2):
        assert {result.status for result in loader.load_backlog().collect()} == {
            "loaded"
        }

    versions_df = warehouse["dim_products"]
    boundaries = [*BATCHES[:3], OPEN_END_TIMESTAMP]
    assert_rows(
        versions_df.select(
            "product_id",
            "unit_price",
            "effective_date",
            "expiration_date",
            "is_current",
        ),
        [
            (uuid(n), int(prices[start]), boundaries[start], boundaries[end], end == 3)
            for n, (prices, version_starts) in HISTORIES.items()
            for start, end in pairwise([*version_starts, 3])
        ],
    )
    assert set(original_keys) < set(
        versions_df.select("product_key", "product_id", "effective_date").collect()
    )
    assert versions_df.select("product_key").distinct().count() == versions_df.count()
    joined_sales_df = (
        warehouse["fact_sales"]
        .join(versions_df, "product_key")
        .select("sale_id", "effective_date")
    )
    assert_rows(
        joined_sales_df,
        [(uuid(batch_index + 1), BATCHES[batch_index]) for batch_index in range(3)],
    )
