"""Shared Spark session and dataset fixtures."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.support import made_up
from tests.support.compare import table
from tillhouse.operators import findings, joins, ordering
from tillhouse.session import build_session
from tillhouse.sources import objects


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    # Use a zone with daylight saving time to expose results that depend on the session time zone.
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session(
        "local[*]",
        {
            **settings,
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds the sample tables sf0.001 and sf0.01"
        )
    return Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"


@pytest.fixture(scope="session")
def write_tables(
    spark: SparkSession, sample: Path, tmp_path_factory: pytest.TempPathFactory
) -> Callable[..., Path]:
    """Return a function that writes the given tables to a new directory.

    Quality rules and column contracts default to the sample data; all other tables default to empty.
    """

    def write(**tables: list[dict]) -> Path:
        return made_up.write_tables(tmp_path_factory.mktemp("tables"), **tables)

    return partial(
        write,
        **{name: table(sample, name) for name in ("quality_rules", "column_contracts")},
    )


@pytest.fixture(scope="session")
def awkward(write_tables: Callable[..., Path]) -> Path:
    return write_tables(**made_up.make_edge_case_tables())


@pytest.fixture(scope="session")
def empty(write_tables: Callable[..., Path]) -> Path:
    return write_tables()


@pytest.fixture
def as_if_large(spark: SparkSession, monkeypatch: pytest.MonkeyPatch) -> Iterator[None]:
    """Force the large-table code paths on small inputs: no broadcast joins, salted keys and many partitions."""
    monkeypatch.setattr(findings, "COPIED_FEED_BYTES", 0)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 10)
    monkeypatch.setattr(ordering, "BLOCK_ROWS", 7)
    monkeypatch.setattr(objects, "LARGE_OBJECT_BYTES", 2000)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.fixture
def awkward_as_if_large(awkward: Path, as_if_large: None) -> Path:
    return awkward


@pytest.fixture(params=["sample", "awkward_as_if_large", "empty"])
def folder(request: pytest.FixtureRequest) -> Path:
    """Parametrize a test over the sample, edge-case and empty datasets."""
    return request.getfixturevalue(request.param)
