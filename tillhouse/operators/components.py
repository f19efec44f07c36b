"""Connected components using the alternating large-star/small-star algorithm.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). Each iteration halves chain lengths
and never increases the edge count. Every iteration is materialized to truncate lineage and survive executor loss.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse.functions.sql import aliased_columns
from tillhouse.operators.joins import skew_join
from tillhouse.sources.files import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges ``(node, lower)`` with ``lower < node``, map each node to the minimum node of its component.

    The minimum node has no row of its own.
    """
    edges = materialize(edges.distinct())
    while True:
        needs_large_star, needs_small_star = _check_pending_star_steps(edges)
        if not needs_large_star and not needs_small_star:
            return edges
        if needs_large_star:
            edges = materialize(_large_star(edges))
        if needs_small_star:
            edges = materialize(_small_star(edges))


def _check_pending_star_steps(edges: DataFrame) -> tuple[bool, bool]:
    """Return whether any node has both a lower and a higher neighbour, and whether any has multiple lower ones."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, lower, false) AS (node, points_down)"
    )
    degrees = endpoints.groupBy("node").agg(
        *aliased_columns(down="count_if(points_down)", up="count_if(NOT points_down)")
    )
    [(needs_large_star, needs_small_star)] = degrees.selectExpr(
        "any(down > 0 AND up > 0)", "any(down > 1)"
    ).collect()
    return bool(needs_large_star), bool(needs_small_star)


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(*aliased_columns(least="min(lower)"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's minimum lower neighbour, if it has one."""
    min_neighbours = _get_min_neighbours(edges).withColumnRenamed("node", "lower")
    joined_df = skew_join(edges, min_neighbours, ["lower"], "left", spread_by=["node"])
    return joined_df.selectExpr("node", "coalesce(least, lower) AS lower").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other lower neighbours to its minimum neighbour."""
    joined_df = skew_join(
        edges, _get_min_neighbours(edges), ["node"], spread_by=["lower"]
    )
    return joined_df.selectExpr(
        "if(lower = least, node, lower) AS node", "least AS lower"
    ).distinct()
