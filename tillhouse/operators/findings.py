"""Rows flagged with validation findings: the shared result type of quality rules and column contracts.

Each row stores only the indices of its findings. Names, types and severities are literals in the query plan, so
flagged rows are barely wider than the input, and all checks are evaluated in a single pass.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from operator import attrgetter

from pyspark.sql import DataFrame

from tillhouse.entities import Entity
from tillhouse.functions.sql import array, literal, aliased_columns
from tillhouse.operators.columns import with_computed_columns
from tillhouse.operators.joins import bitmap_anti_join
from tillhouse.operators.sizing import total_file_bytes
from tillhouse.settings.model import Severity
from tillhouse.sources.files import materialize

FINDINGS_COLUMN = "_findings"

# Up to this size, materializing the whole feed is cheaper than recovering its clean rows with an anti join.
COPIED_FEED_BYTES = 8 << 20


def is_large(feed: DataFrame) -> bool:
    return total_file_bytes(feed) > COPIED_FEED_BYTES


@dataclass(frozen=True)
class Finding:
    """A possible row-level violation; ``condition`` is the SQL predicate that is true for violating rows.

    ``description`` states the requirement in one sentence.
    """

    rule_name: str
    rule_type: str
    severity: Severity
    column_name: str | None
    condition: str
    description: str


@dataclass(frozen=True)
class MarkedRows:
    """An entity's rows, each flagged with the indices of the ``findings`` that apply to it.

    Methods that return strings produce SQL expressions over ``rows``.
    """

    entity: Entity
    rows: DataFrame
    findings: Sequence[Finding]

    @classmethod
    def mark(
        cls,
        entity: Entity,
        rows: DataFrame,
        findings: Sequence[Finding],
        keep: Sequence[str],
    ) -> MarkedRows:
        """Evaluate every finding on every row, retaining the columns listed in ``keep``."""
        evaluated_df = with_computed_columns(
            rows,
            {f"_found_{n}": finding.condition for n, finding in enumerate(findings)},
        )
        indices = array(
            ["-1", *(f"if(_found_{n}, {n}, -1)" for n in range(len(findings)))]
        )
        flagged_df = with_computed_columns(
            evaluated_df, {FINDINGS_COLUMN: f"array_remove({indices}, -1)"}
        )
        return cls(entity, flagged_df.select(*keep, FINDINGS_COLUMN), findings)

    def with_rows(self, rows: DataFrame) -> MarkedRows:
        return replace(self, rows=rows)

    def stored(self, *columns: str) -> MarkedRows:
        """Materialize the rows for reuse. If ``columns`` are given, keep only those and the findings column."""
        return self.with_rows(
            materialize(
                self.rows.select(*columns, FINDINGS_COLUMN) if columns else self.rows
            )
        )

    def stored_beside(self, feed: DataFrame) -> MarkedRows:
        """Like :meth:`stored`, for rows that are identical to ``feed`` apart from the findings column.

        For a large feed, only rows with findings are written. Clean rows are read from the feed itself.
        """
        if not is_large(feed):
            return self.stored()
        violating_df = materialize(self.rows.where(f"size({FINDINGS_COLUMN}) > 0"))
        if (
            clean_df := bitmap_anti_join(feed, violating_df, "batch_ts", "row_id")
        ) is None:
            return self.stored()
        return self.with_rows(
            violating_df.unionByName(
                clean_df.select(
                    "*", *aliased_columns(**{FINDINGS_COLUMN: self._numbers()})
                )
            )
        )

    def where(self, condition: str) -> MarkedRows:
        return self.with_rows(self.rows.where(condition))

    def _numbers(self, *severities: Severity) -> str:
        indices = (
            str(n)
            for n, finding in enumerate(self.findings)
            if finding.severity in severities
        )
        return f"cast({array(indices)} AS array<int>)"

    def _constants(self, value: Callable[[Finding], str | None]) -> str:
        return f"cast({array(literal(value(finding)) for finding in self.findings)} AS array<string>)"

    def _found(self, *severities: Severity) -> str:
        return f"array_intersect({FINDINGS_COLUMN}, {self._numbers(*severities)})"

    def has(self, severity: Severity) -> str:
        return f"arrays_overlap({FINDINGS_COLUMN}, {self._numbers(severity)})"

    def count(self, severity: Severity) -> str:
        return f"if({self.has(severity)}, size({self._found(severity)}), 0)"

    def first(self, severity: Severity) -> str:
        """Return SQL for the index of the row's first finding with the given severity, or null if it has none."""
        return f"if({self.has(severity)}, array_min({self._found(severity)}), NULL)"

    def describe(self, attribute: str, number: str) -> str:
        """Return SQL that looks up an attribute, such as ``rule_name``, of the finding at index ``number``."""
        return f"get({self._constants(attrgetter(attribute))}, {number})"

    def labels(
        self,
        *severities: Severity,
        label: Callable[[Finding], str] = attrgetter("rule_name"),
    ) -> str:
        """Return SQL for an array of labels of the row's findings with the given severities, in declaration order."""
        labels = self._constants(
            lambda finding: label(finding) if finding.severity in severities else None
        )
        # Spark interprets lambdas instead of compiling them, so short-circuit for the many rows without findings.
        return f"if(size({FINDINGS_COLUMN}) = 0, array(), array_compact(transform({FINDINGS_COLUMN}, n -> {labels}[n])))"

    def violations(
        self, format_field: Callable[[str], str] = str, **extra_columns: str
    ) -> DataFrame:
        """Return one row per input row and finding, with its description and ``actual_value`` from ``format_field``.

        Expressions in ``extra_columns`` may reference the row's fields and ``finding_no``.
        """
        attributes = (
            "rule_name",
            "rule_type",
            "severity",
            "column_name",
            "description",
        )
        when_clauses = " ".join(
            f"WHEN {literal(field)} THEN {format_field(field)}"
            for field in self.entity.fields
        )
        return self.rows.selectExpr(
            "*", f"explode({FINDINGS_COLUMN}) AS finding_no"
        ).select(
            "batch_ts",
            "row_id",
            "finding_no",
            *aliased_columns(
                entity=literal(self.entity.name),
                **{
                    attribute: self.describe(attribute, "finding_no")
                    for attribute in attributes
                },
                actual_value=f"CASE column_name {when_clauses} END",
                **extra_columns,
            ),
        )
