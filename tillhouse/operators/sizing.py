"""Size estimates for broadcast and repartitioning decisions."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Inputs larger than this are assumed to have enough partitions already.
SMALL_INPUT_BYTES = 256 << 20

# Minimum input size that justifies a separate task.
SMALLEST_TASK_BYTES = 512 << 10


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate. It is based on file sizes and ignores reductions from filters or grouping."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def total_file_bytes(df: DataFrame) -> int:
    """Return the total file size of a single scan, regardless of column pruning."""
    return int(
        str(
            df._jdf.queryExecution()
            .optimizedPlan()
            .collectLeaves()
            .head()
            .stats()
            .sizeInBytes()
        )
    )


def get_broadcast_threshold(df: DataFrame) -> int:
    """The session's ``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if broadcasts are turned off."""
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def fits_broadcast(df: DataFrame) -> bool:
    return estimated_bytes(df) <= get_broadcast_threshold(df)


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_small_input(df: DataFrame, *unique_columns: str) -> DataFrame:
    """Repartition a small input by ``unique_columns`` if it would leave most cores idle during expensive work.

    Each Parquet row group is read by one task, and a small table has only a few. Large inputs are never repartitioned.
    """
    size_bytes = 0 if df.isStreaming else estimated_bytes(df)
    target_partitions = min(
        size_bytes // SMALLEST_TASK_BYTES,
        df.sparkSession.sparkContext.defaultParallelism,
    )
    if target_partitions < 3 or size_bytes > SMALL_INPUT_BYTES:
        return df
    non_empty_partitions = len(
        df.selectExpr("spark_partition_id()").distinct().collect()
    )
    return (
        df.repartition(target_partitions, *unique_columns)
        if 3 * non_empty_partitions <= target_partitions
        else df
    )
