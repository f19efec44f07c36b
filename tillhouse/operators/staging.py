"""Conversion of valid rows to the staging schema for the warehouse load."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from tillhouse.functions.identifiers import fingerprint
from tillhouse.functions.sql import literal, aliased_columns
from tillhouse.functions.times import batch_stamp
from tillhouse.operators.contracts import valid_rows
from tillhouse.operators.findings import MarkedRows


def source_file(entity: str, stamp: str) -> str:
    """Build SQL for the relative path of a source file."""
    return f"concat({entity}, '/', {entity}, '_', {stamp}, '.csv')"


def build_staged_rows(
    flagged: MarkedRows, loaded_at: datetime, stamp: str = batch_stamp("batch_ts")
) -> DataFrame:
    """Return the valid rows with lineage columns, renaming the business key to ``source_id``.

    ``row_hash`` is used for change detection. It is the sender's hash if present, otherwise a hash of the typed values.
    """
    entity = flagged.entity
    column_exprs = {
        field: f"try_cast({field} AS {entity.fields[field]})"
        for field in entity.attributes
    }
    column_exprs["row_hash"] = (
        f"coalesce(row_hash, {fingerprint(entity.hashed_fields)})"
    )
    return valid_rows(flagged).select(
        "row_id",
        *aliased_columns(
            source_id=entity.own_id,
            **column_exprs,
            source_file=source_file(literal(entity.name), stamp),
            batch_ts="batch_ts",
            hash_was_sent="row_hash IS NOT NULL",
            loaded_at=literal(loaded_at),
        ),
    )
