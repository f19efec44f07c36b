"""Warehouse maintenance to limit file counts: fact table compaction and snapshot expiration."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse.entities import DIMENSIONS, SALES
from tillhouse.functions.numbers import money_total
from tillhouse.functions.sql import aliased_columns
from tillhouse.sources.fact_table import sale_month
from tillhouse.sources.warehouse import Warehouse

TARGET_FILE_BYTES = 512 << 20


def compact_facts(
    warehouse: Warehouse, file_bytes: int = TARGET_FILE_BYTES, keep_states: int = 1
) -> list[str]:
    """Compact the appended facts into files by month, retaining ``keep_states`` previous snapshots of each table.

    Files not referenced by a retained snapshot are deleted if this run wrote them. Other unreferenced files are
    returned, because only the storage owner can confirm that no reader or stream still uses them.
    """
    if keep_states < 0 or file_bytes < 1:
        raise ValueError(
            "the number of states cannot be negative, and files need a size"
        )
    fact_table = warehouse.facts()
    fact_table.compact(warehouse.days, file_bytes)
    tables = (
        fact_table,
        warehouse.staging(SALES),
        *(warehouse.dimension(entity).snapshots for entity in DIMENSIONS),
    )
    return [path for table in tables for path in table.expire(keep_states)]


def summarize_facts_by_month(warehouse: Warehouse) -> DataFrame:
    """Summarize appended facts by sale month (null if undated), including source append and data file counts."""
    facts_df = warehouse.facts().with_origin()
    agg_exprs = aliased_columns(
        facts="count(*)",
        first_key="min(sale_key)",
        last_key="max(sale_key)",
        revenue="sum(net_amount)",
    )
    return (
        facts_df.groupBy(
            *aliased_columns(sale_month=sale_month(warehouse.days)), "part", "data_file"
        )
        .agg(*agg_exprs)
        .groupBy("sale_month")
        .agg(
            *aliased_columns(
                fact_rows="sum(facts)",
                source_appends="count(DISTINCT part)",
                first_sale_key="min(first_key)",
                last_sale_key="max(last_key)",
                net_revenue=money_total("revenue"),
                data_files="count(DISTINCT data_file)",
            )
        )
    )
