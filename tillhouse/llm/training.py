"""Shared helpers for model-based operators: labelled data sampling and training by iterative parameter mixing.

See McDonald, Hall and Mann, "Distributed Training Strategies for the Structured Perceptron" (NAACL 2010).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, xxhash64

from tillhouse.llm.tasks import (
    Batches,
    Columns,
    repartition_and_sort,
    groups,
    map_batches,
)

_SLICE_SCHEMA = "slice int, seen long, values binary"
_VALUES_PER_SLICE = 1 << 15
_PARTITIONS_PER_GROUP = 1024


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, sample_size: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``quality`` for up to ``sample_size`` labels, sampled by a hash of their id.

    Labels with a null id or a quality other than 0 or 1 are ignored. Duplicate labels are removed, while
    conflicting labels for a document are both retained.
    """
    valid_labels = labels.selectExpr("doc_id", "int(quality) AS quality").where(
        "doc_id IS NOT NULL AND quality IN (0, 1)"
    )
    sampled_labels = (
        valid_labels.distinct()
        .orderBy(xxhash64("doc_id"), "quality")
        .limit(sample_size)
    )
    return docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")


def train_and_average(
    examples: DataFrame,
    state: np.ndarray,
    train_fn: Callable[[np.ndarray, Batches], int],
) -> np.ndarray:
    """Train a copy of ``state`` on each partition and return the weighted average of the copies.

    ``train_fn`` updates its copy in place and returns the number of examples processed, which is the copy's weight.
    The copies are averaged slice by slice, first within groups of partitions, so only one state reaches the driver.
    """
    dtype = state.dtype

    def train_partition(batches: Batches) -> Iterator[Columns]:
        local_state = state.copy()
        if example_count := train_fn(local_state, batches):
            slices = np.split(
                local_state.ravel(),
                range(_VALUES_PER_SLICE, local_state.size, _VALUES_PER_SLICE),
            )
            yield {
                "slice": range(len(slices)),
                "seen": [example_count] * len(slices),
                "values": [s.tobytes() for s in slices],
            }

    def average_slices(batches: Batches) -> Iterator[Columns]:
        for group in groups(batches, "key"):
            example_count, weighted_sum = 0, 0.0
            for row in chain.from_iterable(batch.to_pylist() for batch in group):
                example_count += row["seen"]
                weighted_sum += np.float64(row["seen"]) * np.frombuffer(
                    row["values"], dtype
                )
            yield {
                "slice": [row["slice"]],
                "seen": [example_count],
                "values": [(weighted_sum / example_count).astype(dtype).tobytes()],
            }

    state_slices = map_batches(examples, train_partition, _SLICE_SCHEMA)
    for key in (
        f"xxhash64(slice, spark_partition_id() DIV {_PARTITIONS_PER_GROUP})",
        "slice",
    ):
        state_slices = map_batches(
            repartition_and_sort(state_slices.withColumn("key", expr(key)), "key"),
            average_slices,
            _SLICE_SCHEMA,
        )
    averaged_bytes = b"".join(
        state_slices.toArrow().sort_by("slice")["values"].to_pylist()
    )
    return (
        np.frombuffer(averaged_bytes, dtype).reshape(state.shape)
        if averaged_bytes
        else state
    )
