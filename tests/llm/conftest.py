"""Corpus fixtures for the training-data operator tests."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.llm.samples import Document
from tillhouse.sources.tables import create_small_df

# Column names that the operators use internally, plus one that needs quoting.
CLASHING_COLUMNS = (
    *(
        "row",
        "kept",
        "score",
        "tag",
        "bucket",
        "tile",
        "size",
        "labels",
        "quality",
        "targets",
        "pool",
        "length",
    ),
    *(
        "class_id",
        "starts",
        "keys",
        "copy",
        "n_words",
        "n_bytes",
        "item_id",
        "token",
        "odd.name",
    ),
)


@pytest.fixture(scope="session")
def corpus(spark: SparkSession) -> Callable[..., DataFrame]:
    """Return a factory for three-partition DataFrames with extra columns that expose name collisions."""

    def make_corpus(
        rows: Iterable[tuple], schema: str = "doc_id long, text string"
    ) -> DataFrame:
        extra_columns = (lit(f"my {name}").alias(name) for name in CLASHING_COLUMNS)
        return (
            create_small_df(spark, rows, schema)
            .select("*", *extra_columns)
            .repartition(3)
        )

    return make_corpus


@pytest.fixture(scope="session")
def smallest(sample: Path) -> Path:
    return sample.with_name("sf0.001")


@pytest.fixture(scope="session")
def sample_documents(smallest: Path) -> list[Document]:
    table = pq.read_table(smallest / "documents.parquet")
    return list(
        zip(table["doc_id"].to_pylist(), table["text"].to_pylist(), strict=True)
    )
