"""Column profiles of the raw feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse.entities import Entity
from tillhouse.functions.numbers import number_text, percent
from tillhouse.functions.sketches import distinct_sketch, estimate_distinct
from tillhouse.functions.sql import array, literal, aliased_columns, is_in, struct
from tillhouse.operators.sizing import repartition_small_input

# Strings that a profile counts as missing, in addition to null. Values are not trimmed.
MISSING_VALUE_MARKERS = ("", "None")


def _null_if_missing(field: str) -> str:
    return f"if({is_in(field, MISSING_VALUE_MARKERS)}, NULL, {field})"


def column_profile(entity: Entity, df: DataFrame) -> DataFrame:
    """Return one row per file and field with null counts, distinct counts, and numeric or length statistics.

    Value counts are computed first, so every statistic needs just one shuffle and each distinct value is parsed
    only once. Length statistics are reported only for fields with no numeric values.
    """
    value_counts = (
        repartition_small_input(df, "row_id")
        .selectExpr(
            "batch_ts",
            f"posexplode({array(map(_null_if_missing, entity.fields))}) AS (field_no, value)",
        )
        .groupBy("batch_ts", "field_no", "value")
        .agg(*aliased_columns(copies="count(*)"))
        .select(
            "*",
            *aliased_columns(
                number=f"double({number_text('value')})", size="length(value)"
            ),
        )
    )
    field_stats = value_counts.groupBy("batch_ts", "field_no").agg(
        *aliased_columns(
            total_rows="sum(copies)",
            non_null_count="sum(if(value IS NULL, 0, copies))",
            unique_count="count(value)",
            min_value="min(number)",
            max_value="max(number)",
            mean="sum(number * copies) / sum(if(number IS NULL, NULL, copies))",
            shortest="min(size)",
            longest="max(size)",
            characters="sum(size * copies)",
        )
    )
    return field_stats.select(
        "batch_ts",
        *aliased_columns(
            entity=literal(entity.name),
            column_name=f"{array(map(literal, entity.fields))}[field_no]",
            non_null_count="non_null_count",
            null_count="total_rows - non_null_count",
            null_pct=percent("null_count", "total_rows"),
            unique_count="unique_count",
            uniqueness_pct=percent("unique_count", "total_rows"),
            min_value="min_value",
            max_value="max_value",
            # The inner round removes floating-point summation error, which would make ties round nondeterministically.
            mean_value="round(round(mean, 10), 4)",
            min_length="if(mean IS NULL, shortest, NULL)",
            max_length="if(mean IS NULL, longest, NULL)",
            avg_length="if(mean IS NULL, cast(characters * 1.0 / non_null_count AS decimal(12,1)), NULL)",
        ),
    )


def compute_approx_profile(entity: Entity, df: DataFrame) -> DataFrame:
    """Return one row per field with its approximate distinct count. Only sketches are shuffled, not values."""
    profiles = (
        struct(
            column_name=literal(field),
            total_rows="count(*)",
            non_null_count=f"count({field})",
            approx_unique_count=estimate_distinct(distinct_sketch(field)),
        )
        for field in entity.fields
    )
    normalized = df.select(
        *aliased_columns(**{field: _null_if_missing(field) for field in entity.fields})
    )
    aggregated = normalized.agg(*aliased_columns(profiles=array(profiles)))
    return aggregated.selectExpr(
        f"{literal(entity.name)} AS entity", "inline(profiles)"
    ).where("total_rows > 0")
