"""Test the skew-resistant operators against their standard equivalents."""

from itertools import pairwise
from random import Random

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.support.compare import assert_rows
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import (
    build_hot_key_predicate,
    look_up,
    prefilter_by_keys,
    skew_join,
)
from tillhouse.operators.ordering import number_rows, with_previous_row
from tillhouse.operators.sizing import fits_broadcast
from tillhouse.sources.tables import create_small_df


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which half of the rows share one key and a quarter have a null key."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 4 = 1 THEN id % 997 END AS key"
    return spark.range(4000).selectExpr("id", key_expr, "hash(id) % 50 AS rank")


def test_only_small_dataframes_fit_broadcast(spark):
    assert fits_broadcast(spark.range(1000))
    assert not fits_broadcast(spark.range(10**9).where("id < 5"))


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skew_join_matches_standard_join_and_balances_partitions(
    spark, as_if_large, skewed, how
):
    right_df = spark.range(0, 900, 3).selectExpr("id AS key", "id * 2 AS value")
    joined_df = skew_join(skewed, right_df, ["key"], how, spread_by=["id"])
    assert_rows(joined_df, skewed.join(right_df, "key", how).collect())
    partition_sizes = [
        size for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < 0.4 * sum(partition_sizes)


def test_hot_keys_are_detected_from_precomputed_counts(spark, as_if_large, skewed):
    counts_df = skewed.groupBy("key").count()
    joined_df = skew_join(
        skewed,
        counts_df,
        ["key"],
        spread_by=["id"],
        typical_rows=counts_df,
        weight="count",
    )
    partition_sizes = [
        size for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 3000 and max(partition_sizes) < 0.4 * sum(
        partition_sizes
    )


def test_hot_key_threshold_is_average_partition_size(spark, as_if_large, skewed):
    assert_rows(
        skewed.where(build_hot_key_predicate(skewed, ["key"])).select("key").distinct(),
        [(0,), (None,)],
    )
    assert build_hot_key_predicate(skewed, ["rank"]) is None


def test_prefilter_keeps_all_matches_with_few_false_positives(spark, as_if_large):
    actual_ids = {
        row.id
        for row in prefilter_by_keys(
            spark.range(200_000), spark.range(0, 200_000, 10), "id"
        ).collect()
    }
    assert actual_ids >= set(range(0, 200_000, 10)) and len(actual_ids) < 20_100


def test_look_up_matches_left_joins(spark, as_if_large, skewed):
    key_df = spark.range(500).selectExpr("id AS key", "-id AS a")
    rank_df = spark.range(20).selectExpr("int(id) AS rank", "string(id) AS b")
    actual = look_up(skewed, ["id"], [(key_df, ["key"]), (rank_df, ["rank"])])
    assert_rows(
        actual,
        skewed.join(key_df, "key", "left")
        .join(rank_df, "rank", "left")
        .select(actual.columns)
        .collect(),
    )


def test_rows_are_numbered_across_partitions(as_if_large, skewed):
    numbered_df = number_rows(skewed, ["rank", "id"], "number", after=2**40)
    sorted_rows = sorted(skewed.collect(), key=lambda row: (row.rank, row.id))
    assert_rows(
        numbered_df, [(*row, 2**40 + n) for n, row in enumerate(sorted_rows, 1)]
    )


def test_with_previous_row_matches_lag(as_if_large, skewed):
    actual = with_previous_row(skewed, "key", ["rank", "id"], ["id"]).select(
        "id", "previous.id"
    )
    assert_rows(
        actual,
        skewed.selectExpr(
            "id", "lag(id) OVER (PARTITION BY key ORDER BY rank, id)"
        ).collect(),
    )


def test_connected_components_on_path_star_and_random_graphs(spark, as_if_large):
    rng = Random(3)
    edges = [*pairwise(range(130)), *pairwise(rng.sample(range(200, 400), 200))]
    edges += [(599, leaf) for leaf in range(500, 599)] + [
        rng.sample(range(600, 900), 2) for _ in range(170)
    ]
    labels = {node: node for edge in edges for node in edge}
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])

    actual = connected_components(
        create_small_df(
            spark, [(max(edge), min(edge)) for edge in edges], "node int, lower int"
        )
    )
    assert_rows(actual, [(node, root) for node, root in labels.items() if node != root])
