"""Helpers for safely building Spark SQL expressions from identifiers and values."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import expr

type Value = str | bool | int | Decimal | date | datetime | None


def literal(value: Value) -> str:
    """Render a Python value as a SQL literal. All config values and parameters are escaped through this function."""
    match value:
        case None:
            return "NULL"
        case bool() | int():
            return str(value)
        case Decimal():
            return f"{value:f}BD"
        case datetime():
            return f"TIMESTAMP_NTZ '{value.isoformat()}'"
        case date():
            return f"DATE '{value.isoformat()}'"
        case str():
            # Spark applies variable substitution to "${name}" even inside quotes.
            escaped = (
                value.replace("\\", "\\\\")
                .replace("'", "\\'")
                .replace("${", "$\\u007B")
            )
            return f"'{escaped}'"
    raise TypeError(f"no SQL literal for {type(value).__name__}")


def quoted(name: str) -> str:
    """Quote a column name so that it can contain any character."""
    return "`" + name.replace("`", "``") + "`"


def aliased_columns(**expressions: str) -> list[Column]:
    """Return one aliased column per keyword argument, for ``select``, ``groupBy`` and ``agg``."""
    return [expr(f"{sql} AS {quoted(name)}") for name, sql in expressions.items()]


def array(items: Iterable[str]) -> str:
    return f"array({', '.join(items)})"


def struct(**fields: str) -> str:
    return f"named_struct({', '.join(f'{literal(name)}, {sql}' for name, sql in fields.items())})"


def any_of(conditions: Iterable[str]) -> str:
    """Combine conditions with OR; false if there are none."""
    return f"({' OR '.join(conditions) or 'false'})"


def is_in(value: str, allowed: Iterable[Value]) -> str:
    """Build an IN predicate over a list of constants; false if the list is empty."""
    constants = ", ".join(literal(item) for item in allowed if item is not None)
    return f"({value} IN ({constants}))" if constants else "false"


def is_out_of_range(value: str, min_value: Value, max_value: Value) -> str:
    """Check whether a value is outside the inclusive bounds. A bound of ``None`` is ignored."""
    limits = (("<", min_value), (">", max_value))
    return any_of(
        f"{value} {op} {literal(limit)}" for op, limit in limits if limit is not None
    )


def case_when(cases: Iterable[tuple[str, Value]], otherwise: Value = None) -> str:
    """Build a CASE expression that returns the label of the first matching ``(condition, label)`` pair."""
    branches = " ".join(
        f"WHEN {condition} THEN {literal(label)}" for condition, label in cases
    )
    return (
        f"CASE {branches} ELSE {literal(otherwise)} END"
        if branches
        else literal(otherwise)
    )
