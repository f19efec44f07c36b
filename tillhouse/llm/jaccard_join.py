"""Self-join a corpus on the Jaccard similarity of its word shingles, and cluster the linked documents.

1. Documents with identical shingles are deduplicated into one *set*, so duplicates add no further work.
2. Sets in oversized subtrees are grouped into :mod:`hub clusters <tillhouse.llm.circles>`, whose members do not
   need to be compared with each other.
3. Each LSH forest subtree that still has pairs to compare is split into blocks of bounded size. A *tile* of one or
   two blocks is the unit of work, which spreads the remaining work of a skewed subtree over many tasks.
4. Candidate pairs are generated per tile from LSH labels alone, and only sets with a candidate are joined to texts.
5. Candidates are verified exactly. Each tile emits a link count per set and a spanning forest instead of the pairs,
   and connected components over those forests give the clusters.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    expr,
    monotonically_increasing_id,
    row_number,
    xxhash64,
)
from xxhash import xxh3_128_digest

from tillhouse.functions.sql import aliased_columns
from tillhouse.llm.arrays import list_array, run_offsets
from tillhouse.llm.circles import (
    HUB_CLUSTER_SCHEMA,
    choose_hubs,
    build_hub_cluster_links,
    build_hub_clusters,
)
from tillhouse.llm.lsh_forest import TREE_HEIGHT, LshForest, Leaves, ShingleSets
from tillhouse.llm.tasks import (
    TEXT_HASH_SQL,
    SANITIZED_TEXT_SQL,
    Batches,
    Columns,
    batch_to_columns,
    repartition_and_sort,
    groups,
    map_batches,
    map_texts,
    columns_to_numpy,
    materialize_with_shuffle_cleanup,
)
from tillhouse.llm.texts import Texts
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import prefilter_by_keys, skew_join
from tillhouse.sources.files import materialize
from tillhouse.sources.tables import create_small_df

# A subtree is split into blocks of about this many sets or shingles, whichever gives more blocks.
BLOCK_SETS = 768
MAX_SHINGLES_PER_BLOCK = 1_000_000

_WORKLOAD_AGGREGATES = {"sets": "count(*)", "shingles": "sum(size)"}


def cluster_by_jaccard(docs: DataFrame, forest: LshForest = LshForest()) -> DataFrame:
    """Cluster documents by Jaccard similarity, returning ``doc_id``, ``class_id`` and ``n_links`` for every row.

    ``n_links`` counts the other rows that meet the forest's threshold, including duplicate texts and rows. A cluster
    is a connected component of links, and ``class_id`` is its minimum ``doc_id``; rows that share a ``doc_id`` may
    merge their clusters. A row with no words or a null ``doc_id`` has no links, and its ``class_id`` is its ``doc_id``.
    """
    return _assign_clusters(docs, forest, (1 + forest.threshold) / 2)


def drop_near_duplicates(docs: DataFrame, forest: LshForest = LshForest()) -> DataFrame:
    """Keep the row with the minimum ``doc_id`` in each :func:`cluster_by_jaccard` cluster, preserving all columns.

    If several rows share that ``doc_id``, one is kept per distinct text. All rows with a null ``doc_id`` are kept.
    """
    # A link to the hub is enough to put a set in the hub's component, so hub clusters can have twice the radius.
    canonical_ids = (
        _assign_clusters(docs, forest, forest.threshold)
        .where("doc_id = class_id")
        .select("doc_id")
    )
    rows = docs.select(
        "doc_id", *aliased_columns(tag=TEXT_HASH_SQL, row="struct(*)")
    ).join(canonical_ids, "doc_id", "left_semi")
    numbered = rows.withColumn(
        "copy", row_number().over(Window.partitionBy("doc_id", "tag").orderBy("tag"))
    )
    return (
        numbered.where("copy = 1").select("row.*").union(docs.where("doc_id IS NULL"))
    )


def _assign_clusters(
    docs: DataFrame, forest: LshForest, hub_threshold: Fraction
) -> DataFrame:
    """Compute cluster IDs and link counts. Sets that meet ``hub_threshold`` for the same hub all count as linked."""
    sketches = materialize(_compute_sketches(docs, forest))
    sets = materialize_with_shuffle_cleanup(_deduplicate_shingle_sets(sketches))
    subtrees = materialize_with_shuffle_cleanup(
        _build_forest_entries(sets, forest)
        .groupBy("subtree")
        .agg(*aliased_columns(**_WORKLOAD_AGGREGATES))
        .where("sets > 1")
    )
    hub_clusters = _find_hub_groups(docs, sets, subtrees, forest, hub_threshold)
    leaves = _leaves(sets, subtrees, hub_clusters, forest)
    candidate_sets = materialize_with_shuffle_cleanup(
        map_batches(
            repartition_and_sort(leaves, "tile"),
            partial(_filter_candidate_sets, forest),
            leaves.schema,
        )
    )
    tiles = repartition_and_sort(_join_texts(candidate_sets, docs), "tile", "doc_id")
    verified_links = map_batches(
        tiles,
        partial(_verify_candidates, forest),
        "set_no long, node long, lower long, links long",
    )
    links = materialize_with_shuffle_cleanup(
        verified_links.unionByName(build_hub_cluster_links(hub_clusters))
    )

    components = connected_components(
        links.where("lower < node").select("node", "lower")
    )
    clusters = (
        sets.join(
            links.groupBy("set_no").agg(*aliased_columns(links="sum(links)")),
            "set_no",
            "left",
        )
        .where("copies > 1 OR links > 0")
        .join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .select(
            "fingerprint",
            *aliased_columns(
                class_id="coalesce(lower, doc_id)",
                n_links="copies - 1 + coalesce(links, 0)",
            ),
        )
    )
    doc_fingerprints = sketches.select("doc_id", "fingerprint")
    return skew_join(
        doc_fingerprints,
        materialize(clusters),
        ["fingerprint"],
        "left",
        spread_by=["doc_id"],
    ).select(
        "doc_id",
        *aliased_columns(
            class_id="coalesce(class_id, doc_id)", n_links="coalesce(n_links, 0)"
        ),
    )


def _compute_sketches(docs: DataFrame, forest: LshForest) -> DataFrame:
    def sketch_texts(texts: Texts) -> Columns:
        sets = ShingleSets.of(texts, forest.shingle_words)
        labels, depths = forest.plant(sets)
        return {
            "fingerprint": [
                xxh3_128_digest(shingles)
                for shingles in np.split(sets.members, sets.offsets[1:-1])
            ],
            "size": sets.sizes,
            "depth": depths,
            "labels": list_array(
                labels.view(np.int64).ravel(), np.arange(len(texts) + 1) * forest.trees
            ),
        }

    schema = "fingerprint binary, size long, depth int, labels array<long>"
    sketches = map_texts(
        docs,
        sketch_texts,
        schema,
        carried=["doc_id", *aliased_columns(tag=TEXT_HASH_SQL)],
        block_bytes=512 << 10,
    )
    return sketches.withColumn(
        "fingerprint", expr("if(size > 0 AND doc_id IS NOT NULL, fingerprint, NULL)")
    )


def _deduplicate_shingle_sets(sketches: DataFrame) -> DataFrame:
    """Return one row per distinct shingle set, represented by its minimum ``doc_id``, with a ``copies`` count."""
    by_fingerprint = sketches.where("fingerprint IS NOT NULL").groupBy("fingerprint")
    sets = by_fingerprint.agg(
        *aliased_columns(
            copies="count(*)", first="min(struct(doc_id, tag, size, depth, labels))"
        )
    )
    return sets.select(
        "fingerprint",
        "copies",
        "first.*",
        monotonically_increasing_id().alias("set_no"),
    )


def _build_forest_entries(sets: DataFrame, forest: LshForest) -> DataFrame:
    """Explode each set into one row per ``tree``, with the ``subtree`` that contains it."""
    prefix = f"shiftrightunsigned(label, {8 * (TREE_HEIGHT - forest.root_depth)})"
    entries = sets.selectExpr("*", "posexplode(labels) AS (tree, label)")
    return entries.select(
        "*", *aliased_columns(subtree=f"xxhash64(tree, {prefix})")
    ).drop("labels", "label")


def _block_count_sql(sets: str, shingles: str) -> str:
    return f"least({sets}, ceil(greatest(({sets}) / {BLOCK_SETS}, ({shingles}) / {MAX_SHINGLES_PER_BLOCK})))"


def _join_subtrees(entries: DataFrame, subtrees: DataFrame) -> DataFrame:
    return skew_join(
        entries,
        subtrees,
        ["subtree"],
        spread_by=["set_no"],
        typical_rows=subtrees,
        weight="sets",
    )


def _join_texts(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """Add ``text`` by joining on ``doc_id`` and ``tag``. The corpus is prefiltered to avoid shuffling all of it."""
    filtered_docs = prefilter_by_keys(
        docs.select("doc_id", "text"),
        materialize(rows.select("doc_id").distinct()),
        "doc_id",
    )
    texts = filtered_docs.select(
        "doc_id", *aliased_columns(tag=TEXT_HASH_SQL, text=SANITIZED_TEXT_SQL)
    ).dropDuplicates(["doc_id", "tag"])
    return rows.join(texts, ["doc_id", "tag"])


def _find_hub_groups(
    docs: DataFrame,
    sets: DataFrame,
    subtrees: DataFrame,
    forest: LshForest,
    hub_threshold: Fraction,
) -> DataFrame:
    """Build hub clusters from the sets in subtrees larger than one block."""
    oversized_subtrees = subtrees.where(f"{_block_count_sql('sets', 'shingles')} > 1")
    if oversized_subtrees.isEmpty():
        return create_small_df(docs.sparkSession, [], HUB_CLUSTER_SCHEMA)
    hubs = choose_hubs(
        _join_subtrees(
            _build_forest_entries(sets, forest), materialize(oversized_subtrees)
        )
    )
    members = materialize(
        hubs.join(sets.select("set_no", "doc_id", "tag", "copies"), "set_no")
    )
    return build_hub_clusters(
        materialize_with_shuffle_cleanup(_join_texts(members, docs)),
        forest.shingle_words,
        hub_threshold,
    )


def _plan_block_layouts(subtrees: DataFrame, clustered_entries: DataFrame) -> DataFrame:
    """Plan the blocks of each subtree with pairs to compare. Its largest hub cluster, ``core``, gets its own blocks."""
    hub_cluster_sizes = clustered_entries.groupBy("subtree", "hub").agg(
        *aliased_columns(**_WORKLOAD_AGGREGATES)
    )
    cores = hub_cluster_sizes.groupBy("subtree").agg(
        *aliased_columns(largest="max(struct(sets, shingles, hub))")
    )
    layout_columns = aliased_columns(
        core="largest.hub",
        core_blocks=f"coalesce({_block_count_sql('largest.sets', 'largest.shingles')}, 0)",
        loose_blocks=_block_count_sql(
            "sets - coalesce(largest.sets, 0)",
            "shingles - coalesce(largest.shingles, 0)",
        ),
    )
    return (
        subtrees.join(cores, "subtree", "left")
        .select("subtree", "sets", *layout_columns)
        .where("loose_blocks > 0")
    )


def _leaves(
    sets: DataFrame, subtrees: DataFrame, circles: DataFrame, forest: LshForest
) -> DataFrame:
    """Return one row per set per tile. ``side`` is 1 or -1 in a two-block tile and 0 in a single-block tile.

    Core blocks are paired only with non-core blocks (``loose_blocks``), which are numbered first. A set without a
    hub is treated as a singleton hub cluster in the ``circle`` column.
    """
    sets = sets.drop("fingerprint").join(
        circles.select("set_no", "hub"), "set_no", "left"
    )
    layouts = materialize(
        _plan_block_layouts(
            subtrees, _build_forest_entries(sets.where("hub IS NOT NULL"), forest)
        )
    )
    block_pair_columns = aliased_columns(
        block="if(hub = core, loose_blocks + pmod(lot, core_blocks), pmod(lot, loose_blocks))",
        other="explode(sequence(0, loose_blocks - 1 + if(hub = core, 0, core_blocks)))",
    )
    tile_columns = aliased_columns(
        tile="xxhash64(subtree, least(block, other), greatest(block, other))",
        side="int(sign(other - block))",
    )
    entries = _join_subtrees(_build_forest_entries(sets, forest), layouts).withColumn(
        "lot", xxhash64("set_no")
    )
    tile_assignments = entries.select(
        "set_no", "tree", "subtree", *block_pair_columns
    ).select("set_no", "tree", *tile_columns)
    return (
        tile_assignments.join(sets, "set_no")
        .select("*", *aliased_columns(circle="coalesce(hub, -1 - set_no)"))
        .drop("hub")
    )


def _batch_to_leaves(batch: pa.RecordBatch) -> Leaves:
    labels = (
        batch["labels"].flatten().to_numpy().view(np.uint64).reshape(len(batch), -1)
    )
    return Leaves(*columns_to_numpy(batch, *Leaves._fields[:-1]), labels)


def _align_batches_to_tiles(batches: Batches) -> Batches:
    """Rebatch the rows so that no tile is split across batches."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        last_tile_start = run_offsets(combined["tile"].to_numpy())[-2]
        pending = [combined.slice(last_tile_start)]
        if last_tile_start:
            yield combined.slice(0, last_tile_start)
    yield from pending


def _filter_candidate_sets(forest: LshForest, batches: Batches) -> Iterator[Columns]:
    for batch in _align_batches_to_tiles(batches):
        is_candidate = np.zeros(len(batch), bool)
        for left, right in forest.candidates(_batch_to_leaves(batch)):
            is_candidate[left] = is_candidate[right] = True
        yield batch_to_columns(batch.filter(is_candidate))


def _verify_candidates(forest: LshForest, batches: Batches) -> Iterator[Columns]:
    """Verify each tile's candidate pairs, yielding each set's link count and minimum reachable ``doc_id`` in it."""
    for tile_batches in groups(batches, "tile"):
        tile = pa.concat_batches(list(tile_batches))
        sets = ShingleSets.of(Texts.of(tile["text"]), forest.shingle_words)
        left, right = np.concatenate(
            [np.stack(pairs) for pairs in forest.candidates(_batch_to_leaves(tile))],
            axis=1,
        )
        intersection_sizes = sets.overlaps()[left, right]
        is_link = forest.is_similar(
            intersection_sizes,
            sets.sizes[left] + sets.sizes[right] - intersection_sizes,
        )
        ends = np.append(left[is_link], right[is_link])
        neighbours = np.append(right[is_link], left[is_link])
        link_counts = np.zeros(len(tile), np.int64)
        np.add.at(link_counts, ends, tile["copies"].to_numpy()[neighbours])
        min_doc_ids = tile["doc_id"].take(
            _min_reachable_nodes(ends, neighbours, len(tile))
        )
        yield {
            "set_no": tile["set_no"],
            "node": tile["doc_id"],
            "lower": min_doc_ids,
            "links": link_counts,
        }


def _min_reachable_nodes(
    ends: np.ndarray, neighbours: np.ndarray, num_nodes: int
) -> np.ndarray:
    component_ids = np.arange(num_nodes)
    while (component_ids[ends] != component_ids[neighbours]).any():
        np.minimum.at(component_ids, ends, component_ids[neighbours])
        component_ids = component_ids[component_ids]
    return component_ids
