"""Evaluate formulas over numeric strings with exact, arbitrary-precision arithmetic."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from decimal import Decimal
from fractions import Fraction
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr

from tillhouse.functions.formulas import (
    formula_to_sql,
    fits_decimal_precision,
    evaluate_exact,
)
from tillhouse.functions.sql import any_of, struct
from tillhouse.functions.text import matches
from tillhouse.shipping import ship_library

# The product of two numbers of this size fits Spark's 38-digit decimal precision without rounding.
WHOLE_DIGITS, DECIMALS = 10, 8

_SHORT_NUMBER_PATTERN = rf"[+-]?[0-9]{{0,{WHOLE_DIGITS}}}(?:\.[0-9]{{0,{DECIMALS}}})?\z"


class ExactFormulas:
    """Collects the formulas of one feed.

    Rows whose numbers fit Spark's decimal precision are evaluated natively. Only the remaining rows' values are
    passed to a Python UDF that uses fractions; :meth:`add_to` adds the columns holding those results.
    """

    def __init__(self) -> None:
        self._answers: dict[str, Callable[[], Column]] = {}

    def holds(
        self, formula: str, values: Mapping[str, str], numbers: Collection[str]
    ) -> str:
        """Return SQL that is true if no value is null and the formula holds. ``numbers`` names the numeric strings."""
        has_null = any_of(f"{value} IS NULL" for value in values.values())
        decimal_casts = {
            name: f"try_cast({values[name]} AS decimal({WHOLE_DIGITS + DECIMALS},{DECIMALS}))"
            for name in numbers
        }
        result_sql = formula_to_sql(formula, {**values, **decimal_casts})
        if numbers:
            exceeds_precision = any_of(
                f"NOT {matches(values[name], _SHORT_NUMBER_PATTERN)}"
                for name in numbers
            )
            needs_fallback = (
                exceeds_precision
                if fits_decimal_precision(formula, WHOLE_DIGITS, DECIMALS)
                else "true"
            )
            fallback_column = f"_exact_{len(self._answers)}"
            operands = expr(
                f"if(NOT {has_null} AND {needs_fallback}, {struct(**values)}, NULL)"
            )
            self._answers[fallback_column] = partial(
                _evaluate_with_fractions, formula, operands, tuple(numbers)
            )
            result_sql = f"coalesce({fallback_column}, {result_sql})"
        return f"(NOT {has_null} AND {result_sql} IS TRUE)"

    def add_to(self, df: DataFrame) -> DataFrame:
        if not self._answers:
            return df
        # Ship the library first: a UDF only captures files added before it is created.
        ship_library(df.sparkSession)
        return df.withColumns(
            {name: build_column() for name, build_column in self._answers.items()}
        )


def _evaluate_with_fractions(
    formula: str, operands: Column, numbers: Collection[str]
) -> Column:
    def evaluate(rows: pa.Array) -> pa.Array:
        parsed_rows = (
            row | {name: Fraction(Decimal(row[name])) for name in numbers}
            for row in rows.drop_null().to_pylist()
        )
        results = pa.array(
            [evaluate_exact(formula, values) for values in parsed_rows], pa.bool_()
        )
        return pc.replace_with_mask(
            pa.nulls(len(rows), pa.bool_()), rows.is_valid(), results
        )

    return arrow_udf(evaluate, "boolean")(operands)
