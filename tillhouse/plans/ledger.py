"""Incrementally maintained fact table statistics that let a load avoid a full table scan.

Stored facts are immutable, so statistics are computed once per *partition*: the seed data or a single append.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from tillhouse.entities import SALES
from tillhouse.functions.numbers import total
from tillhouse.functions.sql import literal, aliased_columns
from tillhouse.operators import checks
from tillhouse.operators.checks import Check, CheckGroup
from tillhouse.operators.ordering import highest_key
from tillhouse.quality.suites import FACT_ROW_CHECKS, MAX_AGE, fact_parents
from tillhouse.session import map_concurrently, run_concurrently
from tillhouse.sources.tables import union_all
from tillhouse.sources.warehouse import SEED_LABEL, Warehouse

# Number of best-selling product versions recorded per partition, so reports can identify potential hot keys.
FREQUENT_PRODUCTS = 1000


class FactQualityLedger:
    def __init__(self, warehouse: Warehouse) -> None:
        self._warehouse = warehouse

    def totals(self) -> DataFrame:
        """Return one row of aggregate statistics per fact partition."""
        violations_sql = f"map({', '.join(f'{_check_name_sql(check)}, {check.offending}' for check in FACT_ROW_CHECKS)})"
        aggregations = aliased_columns(
            fact_rows="count(*)",
            highest_key="max(sale_key)",
            created_at="max(created_at)",
        )
        return self._measured(
            "fact_totals",
            lambda df, _: df.agg(
                *aggregations, *aliased_columns(offending=violations_sql)
            ),
        )

    def last_key(self) -> int:
        return highest_key(self.totals(), "highest_key")

    def row_count(self) -> int:
        return self.totals().selectExpr(total("fact_rows")).first()[0]

    def suite(self, checked_at: datetime) -> list[CheckGroup]:
        """Build checks equivalent to :func:`suites.fact_suite` from the stored statistics."""
        totals_df, key_counts_df = run_concurrently(
            self._warehouse.spark, self.totals, self._suspects
        )
        row_checks = [
            replace(check, offending=f"sum(offending[{_check_name_sql(check)}])")
            for check in FACT_ROW_CHECKS
        ]
        table_checks = [
            checks.at_least(1, where="fact_rows > 0"),
            checks.fresh("created_at", checked_at, MAX_AGE),
        ]

        def get_value_counts(column: str, data_type: str = "bigint") -> DataFrame:
            return key_counts_df.where(f"column_name = '{column}'").selectExpr(
                f"{data_type}(value) AS {column}", "count"
            )

        uniqueness_check = Check("uniqueness", SALES.own_id, "sum(count - 1)")
        return [
            CheckGroup(SALES.table, lambda: totals_df, row_checks + table_checks),
            CheckGroup(
                SALES.table,
                partial(get_value_counts, SALES.own_id, "string"),
                [uniqueness_check],
            ),
            *(
                checks.refers_to(
                    SALES.table,
                    partial(get_value_counts, key),
                    key,
                    read_parent,
                    key,
                    weight="count",
                )
                for key, read_parent in self._parents().items()
            ),
        ]

    def _parents(self) -> dict[str, Callable[[], DataFrame]]:
        return fact_parents(self._warehouse.spark, self._warehouse)

    def _measured(
        self, table: str, compute_stats: Callable[[DataFrame, bool], DataFrame]
    ) -> DataFrame:
        """Return the audit table after appending ``compute_stats(df, is_seed)`` for each missing partition."""
        facts = self._warehouse.facts()
        stats_table = self._warehouse.audit(table)

        def append_stats(label: str) -> None:
            is_seed = label == SEED_LABEL
            stats_table.append(
                compute_stats(
                    facts.initial() if is_seed else facts.part(label), is_seed
                ),
                label,
            )

        map_concurrently(
            self._warehouse.spark,
            append_stats,
            {SEED_LABEL, *facts.labels()}.difference(stats_table.labels()),
        )
        return stats_table.read()

    def _suspects(self) -> DataFrame:
        """Return counts of keys that were orphaned or frequent when profiled, and of duplicate IDs in the seed."""

        def count_suspect_keys(partition_df: DataFrame, is_seed: bool) -> DataFrame:
            parents = self._parents()
            join_keys = ["column_name", "value"]
            stack_args = ", ".join(f"'{key}', bigint({key})" for key in parents)
            foreign_keys_df = partition_df.selectExpr(
                f"stack({len(parents)}, {stack_args}) AS (column_name, value)"
            ).dropna()
            parent_keys_df = union_all(
                read_parent().select(
                    *aliased_columns(column_name=f"'{key}'", value=key)
                )
                for key, read_parent in parents.items()
            )
            counts_df = foreign_keys_df.groupBy(join_keys).count()
            frequent_df = (
                counts_df.where("column_name = 'product_key'")
                .orderBy(desc("count"))
                .limit(FREQUENT_PRODUCTS)
            )
            suspect_dfs = [
                counts_df.join(parent_keys_df, join_keys, "left_anti")
                .union(frequent_df)
                .distinct()
            ]
            if is_seed:
                id_counts_df = partition_df.groupBy(
                    *aliased_columns(
                        column_name=literal(SALES.own_id), value=SALES.own_id
                    )
                ).count()
                suspect_dfs.append(
                    id_counts_df.where("count > 1 AND value IS NOT NULL")
                )
            return union_all(
                df.selectExpr("column_name", "string(value) AS value", "count")
                for df in suspect_dfs
            )

        return self._measured("fact_suspects", count_suspect_keys)


def _check_name_sql(check: Check) -> str:
    return literal(f"{check.check_type}:{check.column_name}")
