"""The named input tables and their declared schemas."""

from __future__ import annotations

import os
from collections.abc import Iterable, Sequence
from functools import reduce
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.entities import ENTITIES, Entity
from tillhouse.operators.calendar import DateRange
from tillhouse.sources.files import Location, SharedPath

_VERSION_COLUMNS = """effective_date timestamp_ntz, expiration_date timestamp_ntz, is_current boolean,
    created_at timestamp_ntz, updated_at timestamp_ntz"""


def build_feed_schema(entity: Entity) -> str:
    return "row_id bigint, batch_ts timestamp_ntz, " + ", ".join(
        f"{field} string" for field in entity.fields
    )


SCHEMAS = {
    **{entity.feed: build_feed_schema(entity) for entity in ENTITIES},
    "dim_customers": f"""customer_key bigint, customer_id string, first_name string, last_name string,
        full_name string, email string, phone string, address string, city string, state string,
        country string, zip_code string, date_of_birth date, age_group string,
        registration_date timestamp_ntz, row_hash string, {_VERSION_COLUMNS}""",
    "dim_products": f"""product_key bigint, product_id string, product_name string, category string,
        sub_category string, brand string, unit_price decimal(12,2), cost_price decimal(12,2),
        profit_margin decimal(5,2), supplier string, stock_quantity int, stock_status string,
        row_hash string, {_VERSION_COLUMNS}""",
    "fact_sales": """sale_key bigint, sale_id string, customer_key bigint, product_key bigint, date_key int,
        quantity int, unit_price decimal(12,2), total_amount decimal(12,2), discount_percent decimal(5,2),
        discount_amount decimal(12,2), net_amount decimal(12,2), payment_method string,
        store_location string, row_hash string, created_at timestamp_ntz""",
    "store_objects": "object_path string, last_modified timestamp_ntz, content_type string, content string",
    "etl_runs": """run_id bigint, job_name string, dag_id string, run_date timestamp_ntz, status string,
        records_processed int, records_inserted int, records_updated int, records_rejected int,
        source_file string, error_message string, execution_time_seconds decimal(10,2),
        created_at timestamp_ntz""",
    "validation_runs": """validation_id bigint, report_id string, entity string, total_rows int,
        clean_rows int, quarantined_rows int, warnings_count int, pass_rate decimal(5,2),
        overall_status string, batch_halted boolean, halt_reason string, validated_at timestamp_ntz""",
    "rejected_rows": """rejection_id bigint, stage string, entity string, source_data string,
        rejection_reasons array<string>, violated_rules array<string>, report_id string,
        rejected_at timestamp_ntz, reviewed boolean, reviewed_by string, reviewed_at timestamp_ntz,
        resolution string""",
    "quality_rules": """rule_id bigint, entity string, rule_name string, rule_type string, severity string,
        column_name string, column_list array<string>, min_value string, max_value string, regex string,
        allowed_values array<string>, ref_entity string, expression string""",
    "column_contracts": """column_id bigint, entity string, column_name string, data_type string,
        is_required boolean, is_unique boolean, not_future boolean, coercions array<string>, min_length int,
        max_length int, max_digits int, min_value string, max_value string, regex string,
        allowed_values array<string>, ref_entity string, cross_rule string, expression string""",
}


class TableSource(Protocol):
    """Any object that maps a table name to a DataFrame, such as a dict or a ``Warehouse``."""

    def __getitem__(self, name: str, /) -> DataFrame: ...


# A job's input tables: either a directory of ``<name>.parquet`` tables or a mapping of names to DataFrames.
type Source = Location | TableSource

type Feeds = dict[Entity, DataFrame]


def get_table_path(base_dir: Location, name: str) -> str:
    return f"{os.fspath(base_dir).rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, source: Source, name: str, schema: str | None = None
) -> DataFrame:
    if isinstance(source, str | os.PathLike):
        return spark.read.schema(schema or SCHEMAS[name]).parquet(
            get_table_path(source, name)
        )
    return source[name]


def get_calendar_days(source: Source) -> DateRange:
    """Return the reporting date range: the source's ``days`` if defined, otherwise the default calendar range."""
    return getattr(source, "days", DateRange())


class OverlaySource(dict[str, DataFrame]):
    """A source that overrides selected tables or the calendar date range of another source."""

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        days: DateRange | None = None,
        **overrides: DataFrame,
    ) -> None:
        super().__init__(overrides)
        self.days = days or get_calendar_days(source)
        self._spark = spark
        self._source = source

    def __missing__(self, name: str) -> DataFrame:
        return read_table(self._spark, self._source, name)


def find_table(spark: SparkSession, source: Source, name: str) -> DataFrame | None:
    """Return the table, or None if it does not exist in the source."""
    if (
        isinstance(source, str | os.PathLike)
        and not SharedPath(spark, get_table_path(source, name)).exists()
    ):
        return None
    try:
        return read_table(spark, source, name)
    except KeyError:
        return None


def read_feeds(
    spark: SparkSession, source: Source, entities: Iterable[Entity] = ENTITIES
) -> Feeds:
    """Read each entity's raw, unvalidated records: ``row_id``, ``batch_ts`` and every field as a string."""
    return {
        entity: read_table(spark, source, entity.feed, build_feed_schema(entity))
        for entity in entities
    }


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def materialize_summary(summary_df: DataFrame) -> DataFrame:
    """Collect a small summary (one row per input file) to the driver and return it as a local DataFrame."""
    return create_small_df(
        summary_df.sparkSession, summary_df.collect(), summary_df.schema.toNullable()
    )


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from a few metadata rows, using Arrow to avoid starting Python workers."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )
