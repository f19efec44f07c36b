"""Star schema helpers for reading facts, counting orders and joining dimensions.

A fact is *dated* if its ``date_key`` is a valid date in the calendar. Time-series reports use only dated facts.

An *order* is a distinct ``sale_id``. The load never writes duplicate ids, but a legacy table may contain them,
and handling that with ``count(DISTINCT sale_id)`` would send every fact row through every shuffle. Instead, the
duplicate ids are identified first: a warehouse already tracks them, and other sources need one pass over the
8-byte id hashes of the selected facts. ``repeated_id`` is set only for those ids. When there are no duplicates
the column is a constant null, and Spark optimizes away the distinct count.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tillhouse.functions.retail import category_or_unknown
from tillhouse.functions.sql import aliased_columns, is_in
from tillhouse.functions.times import date_from_key, is_date_key_between
from tillhouse.operators.joins import skew_join
from tillhouse.sources.tables import Source, get_calendar_days, find_table, read_table
from tillhouse.sources.warehouse import Warehouse

# Above this many duplicate ids, fall back to a distinct count over all ids. The result is the same.
MOST_LISTED_REPEATS = 10_000

SINGLE_ROW_ORDER_COUNT = "count_if(repeated_id IS NULL)"

# Order count expressions for fact rows, and for subtotals with a ``single_orders`` column.
ORDER_COUNT = f"{SINGLE_ROW_ORDER_COUNT} + count(DISTINCT repeated_id)"
ORDER_COUNT_FROM_SUBTOTALS = "sum(single_orders) + count(DISTINCT repeated_id)"

SALE_MONTH = "trunc(sale_day, 'month')"


def mark_as_distinct_orders(facts: DataFrame) -> DataFrame:
    """Set ``repeated_id`` to null so that each fact row counts as a separate order."""
    return facts.withColumn("repeated_id", expr("string(NULL)"))


def read_orders(
    spark: SparkSession, source: Source, condition: str = "true"
) -> DataFrame:
    """Read the facts matching ``condition`` and add ``repeated_id``. Facts shared between reports already have it."""
    facts = read_table(spark, source, "fact_sales").where(condition)
    if "repeated_id" in facts.columns:
        return facts
    # A hash collision can flag a unique id as a duplicate, which does not affect the counts.
    id_hash = aliased_columns(id_hash="xxhash64(sale_id)")
    tracked = (
        find_table(spark, source, "repeated_sale_ids")
        if isinstance(source, Warehouse)
        else None
    )
    duplicates = (
        facts.groupBy(*id_hash).count().where("count > 1")
        if tracked is None
        else tracked.select(*id_hash)
    )
    hashes = [row.id_hash for row in duplicates.take(MOST_LISTED_REPEATS + 1)]
    maybe_duplicate = (
        "true"
        if len(hashes) > MOST_LISTED_REPEATS
        else is_in("xxhash64(sale_id)", hashes)
    )
    return facts.select(
        "*", *aliased_columns(repeated_id=f"if({maybe_duplicate}, sale_id, NULL)")
    )


def filter_by_sale_day(
    facts: DataFrame, source: Source, first: date = date.min, last: date = date.max
) -> DataFrame:
    """Filter facts to dates in the source's calendar from ``first`` to ``last`` inclusive, and add ``sale_day``."""
    calendar = get_calendar_days(source)
    in_range = is_date_key_between(
        "date_key", max(first, calendar.first), min(last, calendar.last)
    )
    return facts.where(in_range).select(
        "*", *aliased_columns(sale_day=date_from_key("date_key"))
    )


def read_dated_facts(
    spark: SparkSession, source: Source, first: date = date.min, last: date = date.max
) -> DataFrame:
    return filter_by_sale_day(
        read_table(spark, source, "fact_sales"), source, first, last
    )


def read_dated_orders(
    spark: SparkSession, source: Source, condition: str = "true"
) -> DataFrame:
    return filter_by_sale_day(read_orders(spark, source, condition), source)


def aggregate_by_dimension(
    orders: DataFrame, dimension: DataFrame, key: str, /, **measures: str
) -> DataFrame:
    """Aggregate ``measures`` per dimension version and join the dimension's columns.

    Aggregating first reduces each hot key to one row before the join. Each duplicate sale id for a key adds a
    row with null measures, for use by :data:`ORDER_COUNT_FROM_SUBTOTALS`.
    """
    totals = (
        orders.groupBy(key)
        .agg(*aliased_columns(single_orders=SINGLE_ROW_ORDER_COUNT, **measures))
        .join(dimension, key)
    )
    duplicates = (
        orders.where("repeated_id IS NOT NULL").select(key, "repeated_id").distinct()
    )
    enriched_duplicates = skew_join(
        duplicates, dimension, [key], spread_by=["repeated_id"]
    )
    return totals.unionByName(enriched_duplicates, allowMissingColumns=True)


def join_products(
    facts: DataFrame, source: Source, products: DataFrame, how: str
) -> DataFrame:
    """Join product versions to facts. A warehouse stores its hot keys, so detecting skew needs no fact scan."""
    spark = facts.sparkSession
    key_counts = find_table(spark, source, "frequent_product_keys")
    if key_counts is None:
        skew_options = {
            "typical_rows": (
                read_table(spark, source, "fact_sales") if facts.isStreaming else facts
            )
        }
    else:
        skew_options = {"typical_rows": key_counts, "weight": "count"}
    return skew_join(
        facts, products, ["product_key"], how, spread_by=["sale_key"], **skew_options
    )


def with_category(facts: DataFrame, source: Source) -> DataFrame:
    """Add ``category`` and ``cost_price`` from the product version each fact references, current or historical."""
    products = read_table(facts.sparkSession, source, "dim_products")
    product_lookup = products.select(
        "product_key", *aliased_columns(booked_category="category"), "cost_price"
    )
    joined = join_products(facts, source, product_lookup, "left")
    return joined.select(
        "*", *aliased_columns(category=category_or_unknown("booked_category"))
    )


def with_customer_id(
    facts: DataFrame, customers: DataFrame, skew_sample: DataFrame | None = None
) -> DataFrame:
    """Add the ``customer_id`` business key, dropping facts with no matching customer version."""
    customer_lookup = customers.select("customer_key", "customer_id")
    return skew_join(
        facts,
        customer_lookup,
        ["customer_key"],
        spread_by=["sale_key"],
        typical_rows=skew_sample,
    )
