"""Quality rules and column contracts, read from their settings tables. A null setting disables its check."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field
from decimal import Decimal
from enum import StrEnum

from pyspark.sql import SparkSession

from tillhouse.entities import ENTITIES, Entity
from tillhouse.sources.tables import Source, read_table


class Severity(StrEnum):
    CRITICAL = "CRITICAL"
    HIGH = "HIGH"
    MEDIUM = "MEDIUM"
    LOW = "LOW"


# The action the quality gate takes for a violation of each severity.
SEVERITY_ACTIONS = {
    Severity.CRITICAL: "halt_batch",
    Severity.HIGH: "quarantine_row",
    Severity.MEDIUM: "flag_warning",
    Severity.LOW: "log_only",
}

FILE_RULE_TYPES = ("row_count", "completeness")
KEY_RULE_TYPES = ("unique", "referential")

# Default decimal precision: the largest that can be multiplied by any integer without overflow.
MAX_DECIMAL_PRECISION = 27

_STORED_TYPES = {
    "integer": "int",
    "timestamp": "timestamp_ntz",
    "date": "date",
    "boolean": "boolean",
}


@dataclass(frozen=True, kw_only=True)
class Policy:
    """Halt conditions and schema drift reporting options.

    Attributes:
        max_quarantine_pct: the quality gate halts a file whose percentage of invalid rows exceeds this threshold.
        halt_on_critical_file_rule: whether a CRITICAL file-level violation halts. A CRITICAL row-level one always does.
        max_rejected_pct: a batch halts before loading if a file's percentage of rejected rows exceeds this threshold.
    """

    max_quarantine_pct: Decimal = Decimal(15)
    halt_on_critical_file_rule: bool = True
    max_rejected_pct: Decimal = Decimal(5)
    report_missing_optional: bool = True
    report_undeclared: bool = True


DEFAULT_POLICY = Policy()


@dataclass(frozen=True, kw_only=True)
class ConstraintSpec:
    """Entity constraints shared by quality rules and column contracts.

    ``time_format`` is a Spark datetime pattern for sources with non-ISO timestamps. ``ref_column`` is the referenced
    column of the parent entity and defaults to its natural key. The settings tables have neither column.
    """

    entity: str
    min_value: str | None = None
    max_value: str | None = None
    regex: str | None = None
    allowed_values: Sequence[str] | None = None
    ref_entity: str | None = None
    ref_column: str | None = None
    expression: str | None = None
    time_format: str | None = None

    def limits[T](self, parse: Callable[[str], T]) -> tuple[T | None, T | None]:
        """Return the inclusive lower and upper bounds, parsed as numbers or dates."""
        lower, upper = (
            None if limit is None else parse(limit)
            for limit in (self.min_value, self.max_value)
        )
        return lower, upper


@dataclass(frozen=True, kw_only=True)
class Rule(ConstraintSpec):
    """An ingestion quality gate rule that validates either a row's raw string values or a whole file."""

    rule_name: str
    rule_type: str
    severity: str
    column_name: str | None = None
    column_list: Sequence[str] | None = None
    description: str | None = None

    @property
    def judges_file(self) -> bool:
        return self.rule_type in FILE_RULE_TYPES

    @property
    def judges_row_alone(self) -> bool:
        return self.rule_type not in FILE_RULE_TYPES + KEY_RULE_TYPES


@dataclass(frozen=True, kw_only=True)
class ColumnContract(ConstraintSpec):
    """A column's declared data type and the constraints on its value after casting.

    Decimals are rounded to ``scale`` places. A ``uuid_version`` of 0 accepts any 32 hex digits.
    """

    column_name: str
    data_type: str
    is_required: bool = False
    is_unique: bool = False
    not_future: bool = False
    coercions: Sequence[str] = field(default_factory=list)
    min_length: int | None = None
    max_length: int | None = None
    max_digits: int | None = None
    scale: int = 2
    uuid_version: int = 4
    cross_rule: str | None = None

    @property
    def digits(self) -> int:
        return self.max_digits or MAX_DECIMAL_PRECISION

    @property
    def stored_type(self) -> str:
        if self.data_type == "decimal":
            return f"decimal({self.digits},{self.scale})"
        return _STORED_TYPES.get(self.data_type, "string")


@dataclass(frozen=True)
class Settings:
    """The rules, contracts and policy used to validate incoming data."""

    rules: Sequence[Rule]
    contracts: Sequence[ColumnContract]
    policy: Policy = DEFAULT_POLICY


def _read_settings_rows(
    spark: SparkSession, source: Source, table: str, sort_col: str
) -> list[dict]:
    """Collect a settings table sorted by ``sort_col``. This is safe as configuration does not grow with the data."""
    rows = sorted(
        read_table(spark, source, table).collect(), key=lambda row: row[sort_col]
    )
    return [
        {name: value for name, value in row.asDict().items() if name != sort_col}
        for row in rows
    ]


def read_rules(spark: SparkSession, source: Source) -> list[Rule]:
    return [
        Rule(**row)
        for row in _read_settings_rows(spark, source, "quality_rules", "rule_id")
    ]


def read_contracts(spark: SparkSession, source: Source) -> list[ColumnContract]:
    return [
        ColumnContract(**row)
        for row in _read_settings_rows(spark, source, "column_contracts", "column_id")
    ]


def filter_by_entity[S: ConstraintSpec](
    settings: Iterable[S], entity: Entity
) -> list[S]:
    return [setting for setting in settings if setting.entity == entity.name]


def with_contract_fields(entity: Entity, contracts: Iterable[ColumnContract]) -> Entity:
    """Return the entity extended with any additional fields declared in its contracts."""
    extra_fields = {
        c.column_name: c.stored_type
        for c in filter_by_entity(contracts, entity)
        if c.column_name not in entity.fields
    }
    if invalid_names := [
        name for name in extra_fields if not re.fullmatch("[a-z][a-z0-9_]*", name)
    ]:
        raise ValueError(
            f"declared columns need plain lower-case names, unlike {invalid_names}"
        )
    return entity.with_fields(extra_fields)


def resolve_entities(contracts: Sequence[ColumnContract]) -> list[Entity]:
    return [with_contract_fields(entity, contracts) for entity in ENTITIES]


def get_required_entities(
    contracts: Sequence[ColumnContract], entity: Entity
) -> list[Entity]:
    """Return the entities whose feeds are needed to validate ``entity``: itself and those its contracts reference."""
    names = {
        entity.name,
        *(contract.ref_entity for contract in filter_by_entity(contracts, entity)),
    }
    return [
        candidate
        for candidate in resolve_entities(contracts)
        if candidate.name in names
    ]
