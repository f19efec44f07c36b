"""Order-dependent operations that avoid processing a whole table or a hot key in a single task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import expr, lag, row_number, struct

from tillhouse.functions.sql import array, aliased_columns
from tillhouse.operators.joins import build_hot_key_predicate
from tillhouse.sources.files import materialize

# monotonically_increasing_id() is the partition ID times this value, plus the row's position in the partition.
PARTITION_ID_STEP = 1 << 33

# Number of consecutive hot-key rows per window partition.
BLOCK_ROWS = 10_000


def highest_key(table: DataFrame, key: str) -> int:
    """Return the maximum key, after which new keys are assigned, or 0 for an empty table."""
    [(max_key,)] = table.selectExpr(f"coalesce(max({key}), 0)").collect()
    return max_key


def number_rows(
    rows: DataFrame, order: Sequence[str], name: str, after: int = 0
) -> DataFrame:
    """Add consecutive row numbers as column ``name``, starting at ``after + 1``. ``order`` must have no ties."""
    return number_rows_without_shuffle(
        rows.repartitionByRange(*order), order, name, after
    )


def number_rows_without_shuffle(
    rows: DataFrame, order: Sequence[str], name: str, after: int = 0
) -> DataFrame:
    """Like :func:`number_rows`, but without a shuffle: ``order`` applies only within each partition.

    Rows are numbered per partition, then offset by the row counts of the preceding partitions. The rows are
    materialized between these steps, since Spark may partition them differently if they are recomputed.
    """
    indexed = materialize(
        rows.sortWithinPartitions(*order).selectExpr(
            "*", "monotonically_increasing_id() AS _place"
        )
    )
    partition_id_sql = f"int(_place DIV {PARTITION_ID_STEP})"
    partition_sizes = dict(indexed.groupBy(expr(partition_id_sql)).count().collect())
    offsets = accumulate(
        (partition_sizes.get(n, 0) for n in range(max(partition_sizes, default=0))),
        initial=after + 1,
    )
    row_number_sql = f"{array(f'{offset}L' for offset in offsets)}[{partition_id_sql}] + _place % {PARTITION_ID_STEP}"
    return indexed.select(*rows.columns, *aliased_columns(**{name: row_number_sql}))


def get_top_rows(rows: DataFrame, order: Sequence[Column], limit: int) -> DataFrame:
    """Return the top ``limit`` rows with a 1-based ``position``. Each task emits only its local top rows."""
    top_rows = rows.orderBy(*order).limit(limit)
    return top_rows.withColumn("position", row_number().over(Window.orderBy(*order)))


def with_previous_row(
    rows: DataFrame, key: str, order: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add ``previous``: a struct of ``columns`` from the key's preceding row, or null for its first row.

    Equivalent to ``lag`` over a window, except that hot keys are processed in blocks to avoid skew.
    """
    lag_struct = struct(key, *columns)
    previous = lag(lag_struct).over(Window.partitionBy(key).orderBy(*order))
    is_hot = build_hot_key_predicate(rows, [key])
    if is_hot is None:
        return rows.withColumn("previous", previous)

    # The last row of each block is copied into the next block, where it only supplies the lag value.
    block_id_sql = f"_number DIV {BLOCK_ROWS}"
    hot_rows = (
        number_rows(rows.where(is_hot), [key, *order], "_number")
        .select(
            "*",
            *aliased_columns(
                _block=f"explode(sequence({block_id_sql}, (_number + 1) DIV {BLOCK_ROWS}))"
            ),
        )
        .withColumn(
            "_before",
            lag(lag_struct).over(Window.partitionBy("_block").orderBy("_number")),
        )
        .where(f"_block = {block_id_sql}")
        .select(
            *rows.columns,
            *aliased_columns(previous=f"if(_before.{key} <=> {key}, _before, NULL)"),
        )
    )
    return (
        rows.where(f"NOT {is_hot}")
        .withColumn("previous", previous)
        .unionByName(hot_rows)
    )
