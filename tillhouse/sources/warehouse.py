"""Warehouse table definitions and their storage layout under the root directory."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.entities import (
    CUSTOMERS,
    DIMENSIONS,
    ENTITY_BY_NAME,
    PRODUCTS,
    SALES,
    Entity,
)
from tillhouse.functions.sql import aliased_columns
from tillhouse.operators.calendar import DateRange
from tillhouse.sources import objects
from tillhouse.sources.dimension_table import DimensionTable
from tillhouse.sources.fact_table import FactTable
from tillhouse.sources.files import Location, SharedPath, resolve_output_folder
from tillhouse.sources.stored import AppendTable, AuditTable, SnapshotTable
from tillhouse.sources.tables import SCHEMAS, Source, find_table, create_small_df

_DIMENSION_SCHEMAS = {
    CUSTOMERS: SCHEMAS[CUSTOMERS.table],
    # A recomputed margin has no lower bound: a historical version's cost may far exceed its price.
    PRODUCTS: SCHEMAS[PRODUCTS.table].replace(
        "profit_margin decimal(5,2)", "profit_margin decimal(18,2)"
    ),
}

_CALENDAR_SCHEMA = """date_key int, full_date date, year int, quarter int, month int, month_name string,
    week int, day_of_month int, day_of_week int, day_name string, is_weekend boolean, is_holiday boolean,
    fiscal_year int, fiscal_quarter int"""

FILE_OUTCOME_SCHEMA = """batch_ts timestamp_ntz, entity string, rows_read bigint, rows_rejected bigint,
    inserted bigint, updated bigint, unresolved bigint, net_added decimal(18,2), seconds double"""


def _schema_with_bigint_counts(name: str) -> str:
    """Return a seed audit table's schema with counts widened to bigint, since a file may exceed 2^31 rows."""
    return SCHEMAS[name].replace(" int,", " bigint,")


AUDIT_SCHEMAS = {
    "etl_runs": _schema_with_bigint_counts("etl_runs"),
    "rejected_rows": SCHEMAS["rejected_rows"]
    + ", row_id bigint, batch_ts timestamp_ntz",
    "rejection_reviews": "rejection_id bigint, resolution string, reviewed_by string, reviewed_at timestamp_ntz",
    "replay_outcomes": "rejection_id bigint, row_id bigint, sale_id string, outcome string",
    "validation_runs": _schema_with_bigint_counts("validation_runs")
    + ", object_path string, violation_rules int, report_json string",
    "validation_violations": """validation_id bigint, object_path string, entity string, detail_no int,
        rule_name string, rule_type string, severity string, violation_count bigint, sample_value string,
        description string""",
    "quality_checks": """suite string, batch_ts timestamp_ntz, table_name string, check_type string,
        column_name string, offending bigint, passed boolean, error string, checked_at timestamp_ntz""",
    "fact_totals": """fact_rows bigint, highest_key bigint, created_at timestamp_ntz,
        offending map<string, bigint>""",
    "fact_suspects": "column_name string, value string, count bigint",
    "load_plans": "batch_ts timestamp_ntz",
    "archived_files": f"job string, source_file string, {FILE_OUTCOME_SCHEMA}, archived_at timestamp_ntz",
}

# Write label for the seed data's entries in the fact statistics tables.
SEED_LABEL = "seed"


def _format_column_ddl(fields: Mapping[str, str]) -> str:
    return "".join(f", {name} {data_type}" for name, data_type in fields.items())


class Warehouse:
    """Staging, star-schema and audit tables under one directory. Can be used as the source for any report.

    Args:
        root: the root directory; defaults to a new directory under ``spark.checkpoint.dir``.
        seed: read-only tables that provide the initial data. Tables missing from the seed start empty.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: Location | None = None,
        seed: Source | None = None,
    ) -> None:
        self.spark = spark
        self.root = resolve_output_folder(spark, root)
        self.seed = seed

    @classmethod
    def open(
        cls, spark: SparkSession, root: Location, seed: Location | None = None
    ) -> Warehouse:
        """Open a warehouse and persist its seed path, so ``seed`` only needs to be passed the first time."""
        seed_metadata = AppendTable(SharedPath(spark, root) / "seed", "folder string")
        stored_seed = next((row.folder for row in seed_metadata.read().collect()), None)
        requested_seed = (
            stored_seed if seed is None else SharedPath(spark, seed).qualified()
        )
        if requested_seed != stored_seed:
            if stored_seed is not None or cls(spark, root).facts().labels():
                raise ValueError(f"the warehouse {root} did not start from {seed}")
            if not SharedPath(spark, seed).exists():
                raise FileNotFoundError(seed)
            seed_metadata.append(
                create_small_df(spark, [(requested_seed,)], seed_metadata.schema)
            )
        return cls(spark, root, requested_seed)

    def _seeded(self, name: str) -> DataFrame | None:
        return (
            None
            if self.seed is None or name not in SCHEMAS
            else find_table(self.spark, self.seed, name)
        )

    def declare(self, entity: Entity) -> None:
        """Evolve the entity's table schemas to include its added fields. New columns are null for existing rows."""
        declared_types = self.entity(entity).added
        for name, data_type in entity.added.items():
            if name not in declared_types:
                (self.root / "declared" / entity.name / name).publish_text(data_type)
            elif declared_types[name] != data_type:
                raise ValueError(
                    f"{entity.name}.{name} is stored as {declared_types[name]}, and cannot become {data_type}"
                )

    def entity(self, entity: Entity) -> Entity:
        """Return the entity with all fields declared for it in this warehouse."""
        fields_dir = self.root / "declared" / entity.name
        return ENTITY_BY_NAME[entity.name].with_fields(
            {name: (fields_dir / name).first_line() for name in fields_dir.names()}
        )

    def staging(self, entity: Entity) -> SnapshotTable:
        """Return the table of valid rows from the latest load. Older snapshots are used to merge late batches."""
        entity = self.entity(entity)
        fields_ddl = _format_column_ddl(
            {name: entity.fields[name] for name in entity.attributes}
        )
        lineage_ddl = "source_file string, batch_ts timestamp_ntz, hash_was_sent boolean, loaded_at timestamp_ntz"
        return SnapshotTable(
            self.root / "staging" / entity.name,
            f"row_id bigint, source_id string{fields_ddl}, {lineage_ddl}",
        )

    def dimension(self, entity: Entity) -> DimensionTable:
        entity = self.entity(entity)
        schema = _DIMENSION_SCHEMAS[entity] + _format_column_ddl(entity.added)
        return DimensionTable(
            self.root / "star", entity, schema, self._seeded(entity.table)
        )

    def facts(self) -> FactTable:
        """Return the sales fact table. Non-seed rows also record their source batch in ``batch_ts``."""
        schema = f"{SCHEMAS[SALES.table]}, batch_ts timestamp_ntz{_format_column_ddl(self.entity(SALES).added)}"
        return FactTable(
            self.root / "star" / SALES.table, schema, self._seeded(SALES.table)
        )

    def calendar(self) -> AppendTable:
        """Return the date dimension table. Each write is labelled with its start and end dates."""
        return AppendTable(self.root / "star" / "dim_date", _CALENDAR_SCHEMA)

    @property
    def days(self) -> DateRange:
        """The date range covering the default calendar and any extensions."""
        bounds = [
            *DateRange(),
            *(
                date.fromisoformat(day)
                for label in self.calendar().labels()
                for day in label.split("_")
            ),
        ]
        return DateRange(min(bounds), max(bounds))

    def audit(self, name: str) -> AuditTable:
        return AuditTable(
            self.root / "audit" / name, AUDIT_SCHEMAS[name], self._seeded(name)
        )

    def _noted(self, column: str, data_type: str) -> DataFrame:
        """Return a fact column's value counts from ``fact_suspects``. Raises KeyError before the first load."""
        counts_table = self.audit("fact_suspects")
        if not counts_table.has(SEED_LABEL):
            raise KeyError(column)
        return (
            counts_table.read()
            .where(f"column_name = '{column}'")
            .selectExpr(f"{data_type}(value) AS {column}", "count")
        )

    def _rejections(self) -> DataFrame:
        """Return the rejected rows with their reviews applied. Each row has at most one review."""
        rejected_df = self.audit("rejected_rows").read()
        reviews = self.audit("rejection_reviews")
        if not reviews.labels():
            return rejected_df
        joined_df = rejected_df.join(
            reviews.read().selectExpr("rejection_id", "struct(*) AS review"),
            "rejection_id",
            "left",
        )
        overrides = {
            "reviewed": "true",
            **{name: f"review.{name}" for name in reviews.schema.names[1:]},
        }
        columns = {
            c: f"if(review IS NULL, {c}, {overrides[c]})" if c in overrides else c
            for c in rejected_df.columns
        }
        return joined_df.select(*aliased_columns(**columns))

    def _objects(self) -> DataFrame:
        buckets = (
            *objects.DELIVERY_BUCKETS,
            objects.QUARANTINE_BUCKET,
            objects.REPORT_BUCKET,
        )
        scanned_df = objects.scan_objects(self.spark, self.root.uri, buckets)
        seed_df = self._seeded("store_objects")
        return scanned_df if seed_df is None else seed_df.unionByName(scanned_df)

    def __getitem__(self, name: str) -> DataFrame:
        for entity in DIMENSIONS:
            if name == entity.table:
                return self.dimension(entity).read()
        match name:
            case SALES.table:
                return self.facts().read()
            case "dim_date":
                return self.calendar().read()
            case "rejected_rows":
                return self._rejections()
            case "repeated_sale_ids":
                return self._noted(SALES.own_id, "string")
            case "frequent_product_keys":
                return self._noted(PRODUCTS.surrogate_key, "bigint")
            case "store_objects":
                return self._objects()
        return self.audit(name).read()
