"""Cluster large near-duplicate groups in linear time by comparing each shingle set with a central set, its *hub*.

Sets that are similar enough to the same hub form a *hub cluster*. Jaccard distance obeys the triangle inequality, so
if every set is within half the distance threshold of the hub, all pairs are linked without pairwise comparison.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame

from tillhouse.functions.sql import aliased_columns
from tillhouse.llm.lsh_forest import ShingleSets, meets_similarity_threshold
from tillhouse.llm.tasks import (
    Batches,
    Columns,
    batch_to_columns,
    map_batches,
    iter_text_blocks,
)
from tillhouse.llm.texts import Texts
from tillhouse.operators.joins import skew_join
from tillhouse.sources.files import materialize

HUB_CLUSTER_SCHEMA = "set_no long, doc_id long, copies long, hub long, hub_doc_id long"


def choose_hubs(subtree_members: DataFrame) -> DataFrame:
    """Assign a ``hub`` to each ``set_no``, given one row per set in each oversized ``subtree`` (of size ``sets``).

    A set's centrality is the total size of its subtrees across all trees. Each set picks the most central set that
    shares a subtree with it, so near-duplicates of the same text select the same hub.
    """
    rank = "struct(sum(sets) OVER (PARTITION BY set_no) AS company, set_no)"
    ranked = materialize(
        subtree_members.select("set_no", "subtree", *aliased_columns(rank=rank))
    )
    centres = materialize(
        ranked.groupBy("subtree").agg(
            *aliased_columns(centre="max(rank)", sets="count(*)")
        )
    )
    candidates = skew_join(
        ranked,
        centres,
        ["subtree"],
        spread_by=["set_no"],
        typical_rows=centres,
        weight="sets",
    )
    return candidates.groupBy("set_no").agg(*aliased_columns(hub="max(centre).set_no"))


def build_hub_clusters(
    members: DataFrame, shingle_size: int, threshold: Fraction
) -> DataFrame:
    """Return the ``members`` whose ``text`` has an exact Jaccard similarity of at least ``threshold`` to their hub.

    Expects one row per ``set_no``, including a row for every hub.
    """

    def filter_by_similarity(batches: Batches) -> Iterator[Columns]:
        for block, texts in iter_text_blocks(batches):
            hub_texts = block["hub_text"].dictionary_encode()
            hub_indices = hub_texts.indices.to_numpy()
            member_sets, hub_sets = (
                ShingleSets.of(docs, shingle_size)
                for docs in (texts, Texts.of(hub_texts.dictionary))
            )
            intersections = (
                np.intersect1d(member_sets.at(i), hub_sets.at(hub), assume_unique=True)
                for i, hub in enumerate(hub_indices)
            )
            overlap = np.fromiter(map(len, intersections), np.int64)
            yield batch_to_columns(
                block.filter(
                    meets_similarity_threshold(
                        overlap,
                        member_sets.sizes + hub_sets.sizes[hub_indices] - overlap,
                        threshold,
                    )
                )
            )

    hub_candidates = members.select(
        *aliased_columns(hub="set_no", hub_doc_id="doc_id", hub_text="text")
    )
    hubs = materialize(
        hub_candidates.join(members.select("hub").distinct(), "hub", "left_semi")
    )
    member_hub_pairs = skew_join(members, hubs, ["hub"], spread_by=["set_no"])
    return materialize(
        map_batches(member_hub_pairs, filter_by_similarity, HUB_CLUSTER_SCHEMA)
    )


def build_hub_cluster_links(clusters: DataFrame) -> DataFrame:
    """Return each set's hub edge ``(node, lower)`` and ``links``, the document count of its cluster's other sets."""
    sizes = materialize(
        clusters.groupBy("hub").agg(
            *aliased_columns(sets="count(*)", documents="sum(copies)")
        )
    )
    with_sizes = skew_join(
        clusters,
        sizes,
        ["hub"],
        spread_by=["set_no"],
        typical_rows=sizes,
        weight="sets",
    )
    edge = aliased_columns(
        node="greatest(doc_id, hub_doc_id)", lower="least(doc_id, hub_doc_id)"
    )
    return with_sizes.select(
        "set_no", *edge, *aliased_columns(links="documents - copies")
    )
