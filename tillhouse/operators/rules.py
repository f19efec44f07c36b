"""Data quality rules for the ingestion gate, applied to the raw strings of whole feeds.

A *file* is the set of rows in one feed that share a ``batch_ts``. Every rule is evaluated on every row, even after
a critical violation, so that all problems can be reported to the sender at once.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame

from tillhouse.entities import ENTITY_BY_NAME, Entity
from tillhouse.functions import numbers, text, times
from tillhouse.functions.formulas import extract_formula_names
from tillhouse.functions.sql import (
    any_of,
    array,
    case_when,
    literal,
    aliased_columns,
    is_in,
    is_out_of_range,
    quoted,
    struct,
)
from tillhouse.operators.columns import with_computed_columns
from tillhouse.operators.exact import ExactFormulas
from tillhouse.operators.findings import Finding, MarkedRows
from tillhouse.operators.keys import KeyTests
from tillhouse.operators.sizing import repartition_small_input
from tillhouse.settings.model import (
    DEFAULT_POLICY,
    Policy,
    Rule,
    Severity,
    filter_by_entity,
)
from tillhouse.settings.wording import describe_rule, get_referenced_column
from tillhouse.sources.tables import Feeds

# Placeholders that senders use for missing values. The not_null rule trims first; completeness compares exactly.
NULL_MARKERS = ("None", "null", "NaN")
UNFILLED_MARKERS = ("", "None", "null")

# Maximum number of characters of an invalid value shown in a report.
SAMPLE_LENGTH = 200

# Parsers for non-numeric formula operands, by field type.
_PARSERS_BY_TYPE = {
    "string": str,
    "boolean": text.to_boolean,
    "date": times.to_timestamp,
    "timestamp_ntz": times.to_timestamp,
}


def apply_rules(entity: Entity, feeds: Feeds, rules: Sequence[Rule]) -> MarkedRows:
    """Flag each row of the entity's feed with the row-level rules that it violates.

    The other ``feeds`` serve as parent tables for referential rules. The feed may be a streaming DataFrame if
    there are no unique or referential rules.
    """
    df = feeds[entity]
    compiler = _RowRuleCompiler(entity, feeds)
    findings = [
        Finding(
            r.rule_name,
            r.rule_type,
            Severity(r.severity),
            r.column_name,
            compiler.breach(r),
            describe_rule(r),
        )
        for r in _row_rules(entity, rules)
    ]
    prepared = with_computed_columns(
        compiler.keys.add_to(repartition_small_input(df, "row_id")), compiler.readings
    )
    return MarkedRows.mark(
        entity, compiler.formulas.add_to(prepared), findings, keep=df.columns
    )


def _row_rules(entity: Entity, rules: Sequence[Rule]) -> list[Rule]:
    return [rule for rule in filter_by_entity(rules, entity) if not rule.judges_file]


def _get_operand_parsers(
    entity: Entity, formula: str
) -> dict[str, Callable[[str], str]]:
    """Map each field referenced by a formula to the parser for its data type."""
    fields = sorted(extract_formula_names(formula) & entity.fields.keys())
    return {
        field: _PARSERS_BY_TYPE.get(entity.fields[field], numbers.number_text)
        for field in fields
    }


class _RowRuleCompiler:
    """Compiles rules into SQL predicates and tracks the key checks and parsed columns that they depend on."""

    def __init__(self, entity: Entity, feeds: Feeds) -> None:
        self.entity = entity
        self.feeds = feeds
        self.keys = KeyTests()
        self.formulas = ExactFormulas()
        self.readings: dict[str, str] = {}

    def breach(self, rule: Rule) -> str:
        if rule.rule_type == "cross_field":
            return (
                "false"
                if rule.expression is None
                else f"NOT {self._formula(rule.expression)}"
            )
        field = rule.column_name
        if field is None:
            return "false"
        if field not in self.entity.fields:
            raise ValueError(
                f"rule {rule.rule_name!r} names {field!r}, which is not a field of {self.entity.name}"
            )
        if rule.rule_type == "not_null":
            return text.is_blank(field, NULL_MARKERS)
        return f"({field} IS NOT NULL AND {self._value_breach(rule, field)})"

    def _value_breach(self, rule: Rule, field: str) -> str:
        match rule.rule_type:
            case "regex":
                return (
                    "false"
                    if rule.regex is None
                    else f"NOT {text.matches(field, rule.regex)}"
                )
            case "enum":
                return (
                    "false"
                    if rule.allowed_values is None
                    else f"NOT {is_in(field, rule.allowed_values)}"
                )
            case "length":
                return is_out_of_range(f"length({field})", *rule.limits(Decimal))
            case "range":
                number = self._read(numbers.number_text, field)
                return f"({number} IS NULL OR {numbers.is_number_out_of_range(number, *rule.limits(Decimal))})"
            case "date_format" if rule.time_format:
                return f"{times.parse_formatted_timestamp(field, rule.time_format)} IS NULL"
            case "date_format":
                return f"{times.parse_iso_date_prefix(field)} IS NULL"
            case "date_range":
                parsed_date = self._read(times.leading_day, field)
                return f"({parsed_date} IS NULL OR {is_out_of_range(parsed_date, *rule.limits(date.fromisoformat))})"
            case "date_not_future":
                return (
                    f"({times.parse_timestamp_prefix(field)} <= batch_ts) IS NOT TRUE"
                )
            case "unique":
                return f"{self.keys.first_copy(field)} IS NOT NULL"
            case "referential":
                parent = ENTITY_BY_NAME.get(rule.ref_entity)
                if parent not in self.feeds:
                    return "false"
                return self.keys.orphan(
                    field, self.feeds[parent], quoted(get_referenced_column(rule))
                )
        raise ValueError(
            f"rule {rule.rule_name!r} has the unknown type {rule.rule_type!r}"
        )

    def _formula(self, formula: str) -> str:
        parsers = _get_operand_parsers(self.entity, formula)
        operands = {
            field: self._read(parser, field) for field, parser in parsers.items()
        }
        return self.formulas.holds(
            formula, operands, [f for f in parsers if parsers[f] is numbers.number_text]
        )

    def _read(self, parser: Callable[[str], str], field: str) -> str:
        """Register a column for the parsed field and return its name, so that rules reuse the parsed value."""
        name = f"_{parser.__name__}_{field}"
        self.readings[name] = parser(field)
        return name


def _completeness_targets(
    entity: Entity, rules: Sequence[Rule]
) -> list[tuple[Rule, str]]:
    return [
        (rule, field)
        for rule in filter_by_entity(rules, entity)
        if rule.rule_type == "completeness"
        for field in entity.fields
        if field in (rule.column_list or ())
    ]


def get_completeness_fields(entity: Entity, rules: Sequence[Rule]) -> list[str]:
    """Return the fields covered by the entity's completeness rules."""
    return list(
        dict.fromkeys(field for _, field in _completeness_targets(entity, rules))
    )


def _file_rule_aggregates(entity: Entity, rules: Sequence[Rule]) -> dict[str, str]:
    """Return the aggregate expressions needed to evaluate the file-level rules."""
    fields = get_completeness_fields(entity, rules)
    filled_counts = {
        f"filled_{field}": f"count_if(NOT {is_in(field, UNFILLED_MARKERS)})"
        for field in fields
    }
    return {"total_rows": "count(*)", **filled_counts}


def _below_completeness_sql(rule: Rule, field: str) -> str:
    min_pct, _ = rule.limits(Decimal)
    return (
        "false"
        if min_pct is None
        else f"(100 * filled_{field} < {literal(min_pct)} * total_rows)"
    )


def _file_violations_sql(entity: Entity, rules: Sequence[Rule]) -> str:
    """Build a SQL array with an entry per violated row_count rule and per column that fails a completeness rule."""

    def build_entry(
        rule: Rule, is_violated: str, column: str, expected: str, sample: str
    ) -> str:
        constants = (
            rule.rule_name,
            rule.rule_type,
            rule.severity,
            describe_rule(rule),
            column,
            expected,
        )
        return f"if({is_violated}, struct({', '.join(map(literal, constants))}, {sample}), NULL)"

    entries = [
        build_entry(
            rule,
            _below_completeness_sql(rule, field),
            field,
            f">= {rule.min_value}%",
            literal(field),
        )
        for rule, field in _completeness_targets(entity, rules)
    ]
    for rule in filter_by_entity(rules, entity):
        if rule.rule_type == "row_count":
            too_few_rows = is_out_of_range("total_rows", rule.limits(Decimal)[0], None)
            entries.append(
                build_entry(
                    rule,
                    too_few_rows,
                    "*",
                    f">= {rule.min_value} rows",
                    "string(total_rows)",
                )
            )
    struct_fields = (
        "rule_name",
        "rule_type",
        "severity",
        "description",
        "column_name",
        "expected",
        "sample_value",
    )
    return f"array_compact(cast({array(entries)} AS array<struct<{', '.join(f'{name} string' for name in struct_fields)}>>))"


def measure_completeness(
    entity: Entity, df: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    """Return one row per file, completeness rule and column, with its completeness and pass/fail result."""
    results = (
        struct(
            rule_name=literal(rule.rule_name),
            column_name=literal(field),
            filled_rows=f"filled_{field}",
            passed=f"NOT {_below_completeness_sql(rule, field)}",
        )
        for rule, field in _completeness_targets(entity, rules)
    )
    result_type = "struct<rule_name string, column_name string, filled_rows bigint, passed boolean>"
    return (
        df.groupBy("batch_ts")
        .agg(*aliased_columns(**_file_rule_aggregates(entity, rules)))
        .selectExpr(
            "batch_ts",
            "total_rows",
            f"inline(cast({array(results)} AS array<{result_type}>))",
        )
        .select(
            "batch_ts",
            *aliased_columns(entity=literal(entity.name)),
            "rule_name",
            "column_name",
            "total_rows",
            "filled_rows",
            *aliased_columns(
                completeness_pct=numbers.percent("filled_rows", "total_rows")
            ),
            "passed",
        )
    )


def judge_files(
    marked: MarkedRows, rules: Sequence[Rule], policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return one row per file with violation counts by severity, the halt cause if any, and row counts by route.

    A row is bad if it violates a HIGH rule. A file halts on a CRITICAL violation (for file-level rules, only if
    the policy enables it) or on too many bad rows, and the entire file is then quarantined.
    """
    entity = marked.entity
    has_critical = marked.has(Severity.CRITICAL)
    has_high = marked.has(Severity.HIGH)
    file_rule_count = sum(rule.judges_file for rule in filter_by_entity(rules, entity))
    file_stats = marked.rows.groupBy("batch_ts").agg(
        *aliased_columns(
            **_file_rule_aggregates(entity, rules),
            **{
                f"rows_{severity}": f"sum({marked.count(severity)})"
                for severity in Severity
            },
            bad_rows=f"count_if({has_high})",
            failing_rows=f"count_if({has_critical} OR {has_high})",
            warned_rows=f"count_if({marked.has(Severity.MEDIUM)} AND NOT {has_high})",
            halt_row_id=f"min(if({has_critical}, row_id, NULL))",
            halt_finding=f"min_by({marked.first(Severity.CRITICAL)}, if({has_critical}, row_id, NULL))",
        )
    )
    violation_counts = {
        f"{severity.lower()}_count": f"rows_{severity} + size(filter(file_breaches, b -> b.severity = '{severity}'))"
        for severity in Severity
    }
    exceeds_quarantine_limit = f"{numbers.percent('bad_rows', 'total_rows')} > {literal(policy.max_quarantine_pct)}"
    is_critical = (
        "critical_count > 0"
        if policy.halt_on_critical_file_rule
        else "halt_row_id IS NOT NULL"
    )
    return file_stats.select(
        "batch_ts",
        "total_rows",
        "failing_rows",
        "halt_row_id",
        *aliased_columns(
            entity=literal(entity.name),
            rules_evaluated=f"{file_rule_count} + total_rows * {len(marked.findings)}",
            file_breaches=_file_violations_sql(entity, rules),
            **violation_counts,
            halt_rule=marked.describe("rule_name", "halt_finding"),
            halt_cause=case_when(
                [
                    (is_critical, "critical"),
                    (exceeds_quarantine_limit, "quarantine_rate"),
                ]
            ),
            clean_rows="if(halt_cause IS NULL, total_rows - bad_rows, 0)",
            quarantined_rows="total_rows - clean_rows",
            warning_rows="if(halt_cause IS NULL, warned_rows, 0)",
            pass_rate=numbers.percent("clean_rows", "total_rows"),
        ),
    )


def route_rows(marked: MarkedRows, is_halted: str) -> DataFrame:
    """Add each row's ``route`` (clean, quarantined or halted) and the names of the rules that it violates.

    ``is_halted`` is a SQL predicate for whether the row's file is halted.
    """
    routes = [(is_halted, "halted"), (marked.has(Severity.HIGH), "quarantined")]
    return marked.rows.select(
        "*",
        *aliased_columns(
            entity=literal(marked.entity.name),
            route=case_when(routes, "clean"),
            halt_reasons=f"array_join({marked.labels(Severity.CRITICAL)}, ',')",
            quarantine_reasons=f"array_join({marked.labels(Severity.HIGH)}, ',')",
            warnings=f"array_join({marked.labels(Severity.MEDIUM)}, ',')",
        ),
    )


def summarize_breaches(marked: MarkedRows) -> DataFrame:
    """Return the violation count, first failing row and its value for each file and violated row-level rule."""
    return (
        marked.violations()
        .groupBy(
            "batch_ts", "entity", "rule_name", "rule_type", "severity", "description"
        )
        .agg(
            *aliased_columns(
                violation_count="count(*)",
                first_row_id="min(row_id)",
                sample_value=f"nullif(min_by(left(actual_value, {SAMPLE_LENGTH}), row_id), '')",
            )
        )
    )


def explain_violations(
    entity: Entity, feeds: Feeds, rules: Sequence[Rule]
) -> DataFrame:
    """Return one row per file, violated rule, column and ``expected`` text, with the rule's ``description``."""
    marked = apply_rules(entity, feeds, rules)
    when_clauses = " ".join(
        f"WHEN {n} THEN {_expected_value_sql(rule, entity)}"
        for n, rule in enumerate(_row_rules(entity, rules))
    )
    row_violations = marked.violations(
        expected=(
            f"CASE finding_no {when_clauses} END" if when_clauses else "string(NULL)"
        )
    )
    file_stats = (
        feeds[entity]
        .groupBy("batch_ts")
        .agg(*aliased_columns(**_file_rule_aggregates(entity, rules)))
    )
    file_violations = file_stats.selectExpr(
        "batch_ts", f"inline({_file_violations_sql(entity, rules)})"
    )
    rule_columns = aliased_columns(
        entity=literal(entity.name),
        rule_name="rule_name",
        column_name="nvl(column_name, '*')",
    )
    return (
        row_violations.unionByName(file_violations, allowMissingColumns=True)
        .groupBy("batch_ts", *rule_columns, "expected", "severity")
        .agg(
            *aliased_columns(
                breaches="count(*)",
                first_row_id="min(row_id)",
                description="min(description)",
            )
        )
    )


def _expected_value_sql(rule: Rule, entity: Entity) -> str:
    """Build SQL that describes the value a rule expected. The field is parsed again, but only for failing rows."""
    field = rule.column_name or "string(NULL)"
    min_message = f">= {rule.min_value}"
    max_message = f"<= {rule.max_value}"
    match rule.rule_type:
        case "range":
            number = numbers.number_text(field)
            too_low = numbers.is_number_out_of_range(
                number, rule.limits(Decimal)[0], None
            )
            return case_when(
                [(f"{number} IS NULL", "numeric value"), (too_low, min_message)],
                max_message,
            )
        case "date_range":
            parsed_date = times.leading_day(field)
            too_early = is_out_of_range(
                parsed_date, rule.limits(date.fromisoformat)[0], None
            )
            return case_when(
                [(f"{parsed_date} IS NULL", "valid date"), (too_early, min_message)],
                max_message,
            )
        case "length":
            too_short = is_out_of_range(
                f"length({field})", rule.limits(Decimal)[0], None
            )
            return case_when(
                [(too_short, f"{min_message} chars")], f"{max_message} chars"
            )
        case "date_not_future":
            return case_when(
                [(f"{times.parse_timestamp_prefix(field)} IS NULL", "valid datetime")],
                "not in the future",
            )
        case "cross_field" if rule.expression:
            has_null_operand = any_of(
                f"{parser(f)} IS NULL"
                for f, parser in _get_operand_parsers(entity, rule.expression).items()
            )
            return case_when(
                [(has_null_operand, f"{rule.expression} evaluable")],
                f"{rule.expression} == True",
            )
    messages_by_type = {
        "not_null": "NOT NULL",
        "unique": "UNIQUE",
        "regex": f"matches /{rule.regex}/",
        "enum": f"one of {list(rule.allowed_values or ())}",
        "date_format": f"date format {rule.time_format or '%Y-%m-%d'}",
        "referential": f"exists in {rule.ref_entity}.{get_referenced_column(rule)}",
    }
    return literal(messages_by_type.get(rule.rule_type))
