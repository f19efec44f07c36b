"""Cross-row checks: uniqueness within a file and referential integrity."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr

from tillhouse.functions.sql import array, aliased_columns, is_in
from tillhouse.operators.joins import split_by_candidate_keys, skew_join
from tillhouse.operators.sizing import get_broadcast_threshold, fits_broadcast
from tillhouse.sources.files import materialize
from tillhouse.sources.tables import union_all


class KeyTests:
    """Collects the key checks for one feed and evaluates them together.

    Registering a check returns the name of the result column that :meth:`add_to` will add. The column is null
    where the value is null or valid. ``batch_column`` names the column that identifies each file.
    """

    def __init__(self, batch_column: str = "batch_ts") -> None:
        self._batch = batch_column
        self._values: list[str] = []
        self._parents: dict[int, DataFrame] = {}

    def first_copy(self, value: str) -> str:
        """Register a uniqueness check. For a value duplicated within its file, the result is its lowest ``row_id``."""
        self._values.append(f"string({value})")
        return f"_outcome_{len(self._values) - 1}"

    def orphan(self, value: str, parent: DataFrame, parent_value: str) -> str:
        """Register a per-batch foreign key check. An unmatched value yields true, or false if the parent file is missing."""
        check_id = len(self._values)
        self._values.append(f"string({value})")
        key_columns = aliased_columns(
            row_id="bigint(NULL)", test=str(check_id), value=f"string({parent_value})"
        )
        self._parents[check_id] = parent.select(self._batch, *key_columns)
        return f"_outcome_{check_id}"

    def add_to(self, df: DataFrame) -> DataFrame:
        """Add a result column for each registered check.

        A single aggregation over the key columns finds the violating values for all checks; partial aggregation
        reduces hot keys before the shuffle. A small set of violations is broadcast. A large set is turned into a
        Bloom filter, and only candidate rows are shuffled: once, and without skew, on their unique ``row_id``.
        """
        if not self._values:
            return df
        has_parent_file = self._parent_files()
        # If the parent file is missing, the result depends only on the batch, so its values need not be compared.
        values = [
            f"if({has_parent_file.get(check_id, 'true')}, {value}, NULL)"
            for check_id, value in enumerate(self._values)
        ]
        violations = self._offenders(self._uses(df, values))
        if fits_broadcast(violations):
            checked = self._join_by_value(df, violations)
        elif get_broadcast_threshold(df) < 0:
            checked = self._join_by_row(df, violations)
        else:
            key_exprs = [
                (str(check_id), self._batch, value)
                for check_id, value in enumerate(self._values)
            ]
            candidates, non_candidates = split_by_candidate_keys(
                df, violations.select("test", self._batch, "value"), key_exprs
            )
            checked = self._join_by_row(
                materialize(candidates), violations
            ).unionByName(non_candidates, allowMissingColumns=True)

        def flag_missing_parent_file(check_id: int) -> Column:
            is_not_null = (
                f"{self._values[check_id]} IS NOT NULL AND {self._batch} IS NOT NULL"
            )
            return expr(
                f"if({is_not_null} AND NOT {has_parent_file[check_id]}, false, _outcome_{check_id})"
            )

        return checked.withColumns(
            {
                f"_outcome_{check_id}": flag_missing_parent_file(check_id)
                for check_id in self._parents
            }
        )

    def _uses(self, df: DataFrame, values: Sequence[str]) -> DataFrame:
        return df.selectExpr(
            self._batch, "row_id", f"posexplode({array(values)}) AS (test, value)"
        )

    def _offenders(self, occurrences: DataFrame) -> DataFrame:
        is_violation = f"if({is_in('test', self._parents)}, NOT has_parent, uses > 1)"
        # Parent keys are included as occurrences with a null row_id. Null values are dropped after the aggregation,
        # because Spark would otherwise evaluate every key expression again for the filter.
        return materialize(
            union_all([occurrences, *self._parents.values()])
            .groupBy("test", self._batch, "value")
            .agg(
                *aliased_columns(
                    uses="count(row_id)",
                    first_row_id="min(row_id)",
                    has_parent="any(row_id IS NULL)",
                )
            )
            .where(f"if(value IS NULL, NULL, {is_violation}) IS TRUE")
            .drop("uses", "has_parent")
        )

    def _parent_files(self) -> dict[int, str]:
        """Map each foreign key check to a SQL predicate for whether a row's batch includes the parent file."""
        if not self._parents:
            return {}
        files = sorted(
            union_all(self._parents.values())
            .select("test", self._batch)
            .dropna()
            .distinct()
            .collect()
        )
        return {
            check_id: is_in(
                self._batch,
                (batch for file_check_id, batch in files if file_check_id == check_id),
            )
            for check_id in self._parents
        }

    def _outcome(self, check_id: int) -> str:
        return "true" if check_id in self._parents else "first_row_id"

    def _join_by_value(self, df: DataFrame, violations: DataFrame) -> DataFrame:
        for check_id, value in enumerate(self._values):
            result_sql = f"{self._outcome(check_id)} AS _outcome_{check_id}"
            lookup = violations.where(f"test = {check_id}").selectExpr(
                self._batch, "value AS _value", result_sql
            )
            keyed = df.selectExpr("*", f"{value} AS _value")
            df = keyed.join(broadcast(lookup), [self._batch, "_value"], "left").drop(
                "_value"
            )
        return df

    def _join_by_row(self, df: DataFrame, violations: DataFrame) -> DataFrame:
        occurrences = self._uses(df, self._values)
        row_violations = skew_join(
            occurrences,
            violations,
            ["value", "test", self._batch],
            spread_by=["row_id"],
        )
        aggregates = {
            f"_outcome_{check_id}": f"max({self._outcome(check_id)}) FILTER (WHERE test = {check_id})"
            for check_id in range(len(self._values))
        }
        row_key = ["row_id", self._batch]
        return df.join(
            row_violations.groupBy(*row_key).agg(*aliased_columns(**aggregates)),
            row_key,
            "left",
        )
