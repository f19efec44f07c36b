"""Column contracts: cast fields to their declared types, validate the values, and decide which files can be loaded.

A row with a HIGH violation is *rejected*; any other row is *valid*. Contracts intentionally differ from the quality
gate's rules: they run on cleaned values, the first occurrence of a duplicate passes, and a condition on a null
value is not a violation.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from datetime import date
from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.entities import ENTITY_BY_NAME, Entity
from tillhouse.functions import identifiers, numbers, text, times
from tillhouse.functions.formulas import formula_to_sql
from tillhouse.functions.sql import (
    case_when,
    literal,
    aliased_columns,
    is_in,
    is_out_of_range,
    struct,
)
from tillhouse.operators.columns import with_computed_columns
from tillhouse.operators.findings import Finding, MarkedRows
from tillhouse.operators.keys import KeyTests
from tillhouse.operators.sizing import repartition_small_input
from tillhouse.session import run_concurrently
from tillhouse.settings.model import (
    DEFAULT_POLICY,
    ColumnContract,
    Policy,
    Severity,
    with_contract_fields,
    filter_by_entity,
)
from tillhouse.settings.wording import describe_limits, get_referenced_column
from tillhouse.sources.tables import Feeds, union_all

COERCIONS = {
    "trim": text.trim,
    "lowercase": text.lowercase,
    "uppercase": text.uppercase,
    "title_case": text.title_case,
}


def coerced_text(contract: ColumnContract) -> str:
    """Return SQL that applies the declared coercions to the field's text."""
    value = contract.column_name
    for name in filter(None, contract.coercions):
        if name not in COERCIONS:
            raise ValueError(
                f"{contract.entity}.{contract.column_name} has the unknown coercion {name!r}"
            )
        value = COERCIONS[name](value)
    return value


def typed_value(contract: ColumnContract) -> str:
    """Return SQL that coerces the field and casts it to its type, giving null if it is blank or the cast fails."""
    return _cast_to_contract_type(contract, coerced_text(contract))


def _cast_to_contract_type(contract: ColumnContract, value: str) -> str:
    match contract.data_type:
        case "uuid":
            return identifiers.to_uuid(value, contract.uuid_version)
        case "integer":
            return numbers.to_integer(value)
        case "decimal":
            return numbers.to_decimal(value, contract.digits, contract.scale)
        case "timestamp":
            return times.to_timestamp(value, contract.time_format)
        case "date":
            return times.to_date(value, contract.time_format)
        case "boolean":
            return text.to_boolean(value)
    too_long = is_out_of_range(f"length({value})", None, contract.max_length)
    return f"if({text.is_blank(value)} OR {too_long}, NULL, {value})"


def apply_contracts(
    entity: Entity,
    feeds: Feeds,
    contracts: Sequence[ColumnContract],
    batch: str = "batch_ts",
) -> MarkedRows:
    """Cast the fields of the entity's feed and flag each row with its violations.

    Foreign keys are checked against all rows of the other ``feeds``, valid or not. ``batch`` names the column that
    identifies each file. Non-field columns pass through, and declared fields missing from the feed are null.
    """
    entity = with_contract_fields(entity, contracts)
    df, field_contracts = feeds[entity], _declared_fields(entity, contracts)
    if missing_fields := [field for field in entity.added if field not in df.columns]:
        df = df.select(
            "*", *aliased_columns(**dict.fromkeys(missing_fields, "string(NULL)"))
        )
    key_checks = KeyTests(batch)
    findings = [
        *(
            finding
            for c in field_contracts.values()
            for finding in _field_findings(c, key_checks)
        ),
        *(
            finding
            for c in field_contracts.values()
            for finding in _foreign_key_findings(c, key_checks, feeds, contracts)
        ),
        *_cross_field_findings(field_contracts),
    ]
    output_columns = [
        *df.columns,
        "_coercions",
        *(f"_misfit_{field}" for field in field_contracts),
    ]
    # The key checks rescan the feed, so defer casting the fields they do not need.
    key_contracts = {
        field: c for field, c in field_contracts.items() if c.is_unique or c.ref_entity
    }
    non_key_contracts = {
        field: c for field, c in field_contracts.items() if field not in key_contracts
    }
    raw_df = repartition_small_input(df, batch, "row_id").selectExpr(
        "*", "0 AS _coercions"
    )
    typed_df = _cast_fields(
        key_checks.add_to(_cast_fields(raw_df, key_contracts)), non_key_contracts
    )
    return MarkedRows.mark(entity, typed_df, findings, output_columns)


def apply_contracts_to_feeds(
    spark: SparkSession, feeds: Feeds, contracts: Sequence[ColumnContract]
) -> list[MarkedRows]:
    """Call :func:`apply_contracts` on every feed, running their key checks concurrently."""
    return run_concurrently(
        spark, *(partial(apply_contracts, entity, feeds, contracts) for entity in feeds)
    )


def _cast_fields(
    df: DataFrame, field_contracts: dict[str, ColumnContract]
) -> DataFrame:
    """Coerce each declared field and cast it to its contract type.

    Text that fails the cast is preserved in ``_misfit_<field>``; ``_coercions`` counts the fields whose
    text the coercions changed.
    """
    coercion_exprs = {
        field: coerced_text(contract)
        for field, contract in field_contracts.items()
        if contract.coercions
    }
    text_columns = {
        field: f"_text_{field}" if field in coercion_exprs else field
        for field in field_contracts
    }
    typed_df = with_computed_columns(
        with_computed_columns(
            df, {text_columns[field]: sql for field, sql in coercion_exprs.items()}
        ),
        {
            f"_typed_{field}": _cast_to_contract_type(contract, text_columns[field])
            for field, contract in field_contracts.items()
        },
    )
    cast_failure_exprs = {
        f"_misfit_{field}": f"if(_typed_{field} IS NOT NULL OR {text.is_blank(value)}, NULL, {value})"
        for field, value in text_columns.items()
    }
    replacements = {field: f"_typed_{field}" for field in field_contracts}
    replacements["_coercions"] = " + ".join(
        ["_coercions", *(f"int(NOT {text_columns[f]} <=> {f})" for f in coercion_exprs)]
    )
    columns = (
        f"{replacements.get(column, column)} AS {column}" for column in df.columns
    )
    return with_computed_columns(typed_df, cast_failure_exprs).selectExpr(
        *columns, *cast_failure_exprs
    )


def _declared_fields(
    entity: Entity, contracts: Sequence[ColumnContract]
) -> dict[str, ColumnContract]:
    field_contracts = {
        contract.column_name: contract
        for contract in filter_by_entity(contracts, entity)
    }
    if undeclared_fields := entity.fields.keys() - field_contracts.keys():
        raise ValueError(
            f"the contracts of {entity.name} lack {sorted(undeclared_fields)}"
        )
    return field_contracts


def _field_findings(
    contract: ColumnContract, key_checks: KeyTests
) -> Iterator[Finding]:
    field = contract.column_name
    data_type = contract.data_type
    range_requirement = f"be {describe_limits(contract)}"

    def build_finding(
        name: str, severity: Severity, condition: str, requirement: str
    ) -> Finding:
        return Finding(
            name,
            "constraint_check",
            severity,
            field,
            condition,
            f"{field} must {requirement}.",
        )

    declared_type = (
        f"{data_type}({contract.max_length})" if contract.max_length else data_type
    )
    cast_failed = f"_misfit_{field} IS NOT NULL"
    description = f"{field} must be readable as {declared_type}."
    yield Finding(
        f"type_{data_type}",
        "type_coercion",
        Severity.HIGH,
        field,
        cast_failed,
        description,
    )
    if contract.is_required:
        yield build_finding(
            "not_null",
            Severity.HIGH,
            f"{field} IS NULL AND _misfit_{field} IS NULL",
            "have a value",
        )
    if contract.is_unique:
        yield build_finding(
            "unique",
            Severity.HIGH,
            f"{key_checks.first_copy(field)} < row_id",
            "not repeat an earlier row's",
        )
    if data_type in ("integer", "decimal"):
        yield build_finding(
            "range_check",
            Severity.HIGH,
            is_out_of_range(field, *contract.limits(Decimal)),
            range_requirement,
        )
    if data_type in ("date", "timestamp"):
        yield build_finding(
            "date_range",
            Severity.MEDIUM,
            is_out_of_range(field, *contract.limits(date.fromisoformat)),
            range_requirement,
        )
        if contract.not_future:
            yield build_finding(
                "not_future",
                Severity.HIGH,
                f"{field} > batch_ts",
                "not be after the delivery",
            )
    if contract.regex is not None:
        regex_mismatch = f"NOT {text.matches(f'string({field})', contract.regex)}"
        yield build_finding(
            "regex",
            Severity.MEDIUM,
            regex_mismatch,
            f"match the pattern {contract.regex}",
        )
    if contract.allowed_values is not None:
        is_disallowed = f"{field} IS NOT NULL AND NOT {is_in(f'string({field})', contract.allowed_values)}"
        yield build_finding(
            "enum",
            Severity.MEDIUM,
            is_disallowed,
            f"be one of {list(contract.allowed_values)}",
        )
    if (min_length := contract.min_length) is not None:
        yield build_finding(
            "min_length",
            Severity.MEDIUM,
            f"length({field}) < {min_length}",
            f"be at least {min_length} long",
        )


def _foreign_key_findings(
    contract: ColumnContract,
    key_checks: KeyTests,
    feeds: Feeds,
    contracts: Sequence[ColumnContract],
) -> Iterator[Finding]:
    if contract.ref_entity is None:
        return
    field = contract.column_name
    parent = ENTITY_BY_NAME.get(contract.ref_entity)
    ref_column = get_referenced_column(contract)
    if parent in feeds:
        is_orphan = key_checks.orphan(
            field,
            feeds[parent],
            typed_value(_declared_fields(parent, contracts)[ref_column]),
        )
        description = (
            f"{field} must be the {ref_column} of one of the batch's {parent.name}."
        )
        yield Finding(
            "foreign_key",
            "referential_integrity",
            Severity.HIGH,
            field,
            is_orphan,
            description,
        )
        ref_unavailable = f"NOT {is_orphan}"
    else:
        ref_unavailable = f"{field} IS NOT NULL"
    description = f"{field} needs a file of {contract.ref_entity} in its batch to be checked against."
    yield Finding(
        "fk_reference_unavailable",
        "referential_integrity",
        Severity.MEDIUM,
        field,
        ref_unavailable,
        description,
    )


def _cross_field_findings(
    field_contracts: dict[str, ColumnContract],
) -> Iterator[Finding]:
    # Cast integers to decimal to avoid overflow when a formula multiplies them.
    values = {
        field: f"decimal({field})" if c.data_type == "integer" else field
        for field, c in field_contracts.items()
    }
    for contract in field_contracts.values():
        if contract.cross_rule is not None and contract.expression is not None:
            is_violated = f"NOT {formula_to_sql(contract.expression, values)}"
            description = f"The fields must satisfy {contract.expression}."
            yield Finding(
                contract.cross_rule,
                "cross_column",
                Severity.HIGH,
                "*",
                is_violated,
                description,
            )


def valid_rows(checked: MarkedRows) -> DataFrame:
    """Return the valid rows with their typed fields; ``row_hash`` keeps its source value."""
    columns = [column for column in checked.rows.columns if not column.startswith("_")]
    return checked.rows.where(f"NOT {checked.has(Severity.HIGH)}").select(*columns)


def _display_value_sql(field: str) -> str:
    """Return SQL for the field's typed value as a string, or its coerced text if the cast failed."""
    return f"coalesce(string({field}), _misfit_{field})"


def rejection_reasons(checked: MarkedRows) -> str:
    """Return SQL for the sorted array of a row's HIGH violations, each formatted as ``column:violation``."""
    reasons = checked.labels(
        Severity.HIGH,
        label=lambda finding: f"{finding.column_name}:{finding.rule_name}",
    )
    return f"sort_array(array_distinct({reasons}))"


def rejected_rows(checked: MarkedRows) -> DataFrame:
    """Return the rejected rows, with their fields as JSON in ``source_data`` and their violations as sorted arrays."""
    fields = checked.entity.fields
    record = struct(**{field: _display_value_sql(field) for field in fields})
    return checked.rows.where(checked.has(Severity.HIGH)).select(
        *(
            column
            for column in checked.rows.columns
            if not column.startswith("_") and column not in fields
        ),
        *aliased_columns(
            entity=literal(checked.entity.name),
            violated_rules=f"sort_array(array_distinct({checked.labels(*Severity)}))",
            rejection_reasons=rejection_reasons(checked),
            source_data=f"to_json({record}, map('ignoreNullFields', 'false'))",
        ),
    )


def list_violations(checked: MarkedRows) -> DataFrame:
    """Return one row per input row and violation, with the validation ``phase`` that detected it."""
    return checked.violations(_display_value_sql).withColumnRenamed(
        "rule_type", "phase"
    )


def summarize_violations(checked: MarkedRows) -> DataFrame:
    """Aggregate violations by file, column and rule, returning the count and the first affected row id."""
    return (
        list_violations(checked)
        .groupBy("batch_ts", "entity", "column_name", "rule_name", "phase", "severity")
        .agg(*aliased_columns(violation_count="count(*)", first_row_id="min(row_id)"))
    )


def evaluate_batches(
    checked: Iterable[MarkedRows],
    files: DataFrame,
    batch: str = "batch_ts",
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Add row counts, ``halt_cause`` and the batch status (PASS, WARN or HALT) to each expected file.

    ``files`` has one row per batch and ``entity``, including empty files. Its ``lacks_required`` column flags
    files whose header is missing a required column. Such files report zero valid and zero rejected rows.
    """
    counts = union_all(
        flagged.rows.groupBy(batch).agg(
            *aliased_columns(
                entity=literal(flagged.entity.name),
                _rows="count(*)",
                _rejected=f"count_if({flagged.has(Severity.HIGH)})",
                _coerced="sum(_coercions)",
            )
        )
        for flagged in checked
    )
    halt_causes = [
        ("total_rows = 0", "empty_dataset"),
        ("lacks_required", "missing_required_columns"),
        (f"rejection_rate > {literal(policy.max_rejected_pct)}", "max_rejection_rate"),
    ]
    statuses = [
        (f"count(halt_cause) OVER (PARTITION BY {batch}) > 0", "HALT"),
        (f"sum(rejected_rows) OVER (PARTITION BY {batch}) > 0", "WARN"),
    ]
    file_results = files.join(counts, [batch, "entity"], "left").select(
        *files.columns,
        *aliased_columns(
            total_rows="coalesce(_rows, 0)",
            valid_rows="if(lacks_required, 0, coalesce(_rows - _rejected, 0))",
            rejected_rows="if(lacks_required, 0, coalesce(_rejected, 0))",
            coercions_applied="coalesce(_coerced, 0)",
            pass_rate=f"coalesce({numbers.percent('valid_rows', 'total_rows')}, 100.00)",
            rejection_rate=f"coalesce({numbers.percent('rejected_rows', 'total_rows')}, 0.00)",
            halt_cause=case_when(halt_causes),
        ),
    )
    return file_results.select(
        "*", *aliased_columns(overall_status=case_when(statuses, "PASS"))
    )
