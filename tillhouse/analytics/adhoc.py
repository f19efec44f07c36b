"""Ad hoc Spark SQL queries against the warehouse."""

from __future__ import annotations

from datetime import date

from tillhouse.analytics.models import register_views
from tillhouse.clock import REPORT_DATE
from tillhouse.entities import ENTITIES
from tillhouse.functions.identifiers import is_uuid
from tillhouse.sources.warehouse import AUDIT_SCHEMAS, Warehouse


def register_sql_views(warehouse: Warehouse, as_of: date = REPORT_DATE) -> None:
    """Register temp views over the current state of every table and model, plus the ``is_valid_uuid`` SQL function."""
    for name in (*(entity.table for entity in ENTITIES), "dim_date", *AUDIT_SCHEMAS):
        warehouse[name].createOrReplaceTempView(name)
    for entity in ENTITIES:
        warehouse.staging(entity).read().createOrReplaceTempView(
            f"staging_{entity.name}"
        )
    register_views(warehouse.spark, warehouse, as_of)
    warehouse.spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION is_valid_uuid(value string) RETURN {is_uuid('value')}"
    )
