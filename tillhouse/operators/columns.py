"""Add many expensive computed columns without slowing down the stage."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tillhouse.functions.sql import struct

# Approximate limit on SQL length that keeps the generated method small enough for the JVM to JIT-compile.
MAX_SQL_CHARS_PER_STEP = 2000


def with_computed_columns(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Add columns in small chunks, evaluating each expression exactly once per row.

    A plain ``select`` has two costs here. Predicate pushdown duplicates its expressions into every filter,
    and codegen emits one method for all of them, which the JVM will not JIT-compile if it is too long. A
    single-row generator blocks the pushdown and starts a new method without breaking whole-stage codegen.
    """
    chunks: list[dict[str, str]] = []
    for name, sql in columns.items():
        if (
            not chunks
            or sum(map(len, chunks[-1].values())) + len(sql) > MAX_SQL_CHARS_PER_STEP
        ):
            chunks.append({})
        chunks[-1][name] = sql
    for chunk in chunks:
        df = df.selectExpr("*", f"inline(array({struct(**chunk)}))")
    return df
