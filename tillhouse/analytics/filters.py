"""Optional filters for dashboards and reports."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from tillhouse.functions.sql import array, literal, is_in, is_out_of_range
from tillhouse.functions.times import GRAINS, date_key, period_end


@dataclass(frozen=True, kw_only=True)
class Filters:
    """Report filters, ignored when unset or empty. Date bounds are inclusive and apply to the period start date."""

    date_from: date | None = None
    date_to: date | None = None
    grain: str | None = None
    categories: Collection[str] = ()
    states: Collection[str] = ()
    segments: Collection[str] = ()
    payment_methods: Collection[str] = ()

    def __post_init__(self) -> None:
        if self.grain not in (None, *GRAINS):
            raise ValueError(f"the grain must be one of {', '.join(GRAINS)}")
        if any(isinstance(values, str) for values in self._choices().values()):
            raise TypeError("give filter values as a list, not as one text")

    def _choices(self) -> dict[str, Collection[str]]:
        return {
            "time_grain": [self.grain] if self.grain else [],
            "category": self.categories,
            "state": self.states,
            "value_segment": self.segments,
            "payment_method": self.payment_methods,
        }

    def apply(self, report: DataFrame) -> DataFrame:
        """Apply the filters whose columns exist in the report."""
        conditions = {
            column: is_in(column, values)
            for column, values in self._choices().items()
            if values
        }
        if self.date_from or self.date_to:
            for period_column in ("period_month", "period_start"):
                conditions[period_column] = (
                    f"NOT {is_out_of_range(period_column, self.date_from, self.date_to)}"
                )
        applicable = [
            condition
            for column, condition in conditions.items()
            if column in report.columns
        ]
        return report.where(" AND ".join(applicable)) if applicable else report

    def fact_condition(self, *grains: str) -> str:
        """Return a SQL pushdown predicate on ``date_key`` covering the selected periods at all given grains."""
        conditions = ["true"]
        if self.date_from:
            conditions.append(f"date_key >= {date_key(literal(self.date_from))}")
        if self.date_to:
            period_ends = array(
                period_end(grain, literal(self.date_to)) for grain in grains
            )
            conditions.append(f"date_key <= {date_key(f'array_max({period_ends})')}")
        return " AND ".join(conditions)

    @property
    def grains(self) -> Sequence[str]:
        return [self.grain] if self.grain else GRAINS


NO_FILTERS = Filters()
