"""Slow reference implementation of validation and loading: row by row, with exact arithmetic and no Spark."""

from __future__ import annotations

import csv
import hashlib
import io
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Context, Decimal
from fractions import Fraction
from itertools import pairwise
from pathlib import Path

import regex

from tests.support.compare import table
from tillhouse.entities import ENTITIES, ENTITY_BY_NAME, Entity

OPEN_END_TIMESTAMP = datetime(9999, 12, 31, 23, 59, 59)

DATE_FORMATS = {
    "YYYY-MM-DD": "%Y-%m-%d",
    "MM/DD/YYYY": "%m/%d/%Y",
    "DD-MM-YYYY": "%d-%m-%Y",
    "YYYY/MM/DD": "%Y/%m/%d",
}

FORMULAS = {
    "registration_date > date_of_birth": (
        ("registration_date", "date_of_birth"),
        lambda a, b: a > b,
    ),
    "cost_price <= unit_price": (("cost_price", "unit_price"), lambda a, b: a <= b),
    "abs(total_amount - (unit_price * quantity)) < 0.02": (
        ("total_amount", "unit_price", "quantity"),
        lambda total, price, quantity: abs(
            Fraction(total) - Fraction(price) * Fraction(quantity)
        )
        < Fraction(2, 100),
    ),
}


def group_rows(rows: Iterable[dict], *keys: str) -> dict[tuple, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[key] for key in keys)].append(row)
    return dict(groups)


def round_to_cents(value: Decimal) -> Decimal:
    return value.quantize(Decimal("0.01"), ROUND_HALF_UP, Context(prec=500)) + 0


def percent(numerator: int | Decimal, denominator: int | Decimal) -> Decimal:
    return round_to_cents(Decimal(100) * numerator / denominator)


def trim(text: str) -> str:
    return regex.sub(r"\A\p{White_Space}+|\p{White_Space}+\Z", "", text)


def title_case(text: str) -> str:
    return "".join(
        char.lower() if prev.isalpha() else char.upper()
        for prev, char in pairwise(" " + text)
    )


def number(text: str | None) -> Decimal | None:
    text = trim(text or "")
    return (
        Decimal(text)
        if re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d\d?)?", text, re.ASCII)
        else None
    )


def iso_time(text: str | None) -> datetime | None:
    text = trim(text or "")
    if not re.fullmatch(
        r"\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?)?", text, re.ASCII
    ):
        return None
    try:
        return datetime.fromisoformat(text)
    except ValueError:
        return None


def parse_date_prefix(text: str) -> tuple[date | None, str | None]:
    for format_name, pattern in DATE_FORMATS.items():
        if re.fullmatch(re.sub("[YMD]", "[0-9]", format_name), text[:10]):
            try:
                return datetime.strptime(text[:10], pattern).date(), format_name
            except ValueError:
                break
    return None, None


def parse_timestamp_prefix(text: str) -> datetime | None:
    prefixes = (prefix for prefix in (text[:19], text[:10]) if prefix == trim(prefix))
    return next(filter(None, map(iso_time, prefixes)), None)


def normalize_uuid4(text: str | None) -> str | None:
    text = trim(text or "").lower().removeprefix("urn:uuid:")
    digits = (text[1:-1] if text[:1] + text[-1:] == "{}" else text).replace("-", "")
    if (
        not re.fullmatch("[0-9a-f]{32}", digits)
        or digits[12] != "4"
        or digits[16] not in "89ab"
    ):
        return None
    return "-".join(
        digits[start:end] for start, end in pairwise((0, 8, 12, 16, 20, 32))
    )


def read_feed_rows(folder: Path) -> list[dict]:
    """Read all feed rows in delivery order, tagging each with its ``entity``."""
    rows = [
        {**row, "entity": entity.name}
        for entity in ENTITIES
        for row in table(folder, entity.feed)
    ]
    return sorted(rows, key=lambda row: (row["batch_ts"], row["row_id"]))


def _is_in_range(value: object, bounds: dict, parse: Callable) -> bool:
    low = bounds["min_value"]
    high = bounds["max_value"]
    return (
        value is not None
        and (low is None or value >= parse(low))
        and (high is None or value <= parse(high))
    )


def _violates_rule(rule: dict, row: dict, value_counts: dict[tuple, Counter]) -> bool:
    rule_type = rule["rule_type"]
    column = rule["column_name"]
    if rule_type == "cross_field":
        if rule["expression"] is None:
            return False
        fields, predicate = FORMULAS[rule["expression"]]
        values = [
            iso_time(row[field]) if "date" in field else number(row[field])
            for field in fields
        ]
        return None in values or not predicate(*values)
    if column is None:
        return False
    text = row[column]
    if text is None:
        return rule_type == "not_null"
    match rule_type:
        case "not_null":
            return trim(text) in ("", "None", "null", "NaN")
        case "unique":
            return value_counts[row["entity"], row["batch_ts"], column][text] > 1
        case "regex":
            return rule["regex"] is not None and not re.match(rule["regex"], text)
        case "enum":
            return (
                rule["allowed_values"] is not None
                and text not in rule["allowed_values"]
            )
        case "length":
            return not _is_in_range(len(text), rule, Decimal)
        case "range":
            return not _is_in_range(number(text), rule, Decimal)
        case "date_format":
            return parse_date_prefix(text)[1] != "YYYY-MM-DD"
        case "date_range":
            return not _is_in_range(
                parse_date_prefix(text)[0], rule, date.fromisoformat
            )
        case "date_not_future":
            return (
                parse_timestamp_prefix(text) is None
                or parse_timestamp_prefix(text) > row["batch_ts"]
            )
    parent = ENTITY_BY_NAME.get(rule["ref_entity"])
    parent_ids = parent and value_counts.get(
        (parent.name, row["batch_ts"], parent.own_id)
    )
    return bool(parent_ids) and text not in parent_ids


def apply_quality_rules(folder: Path) -> list[dict]:
    """Return the feed rows, each with its violated row-level rules listed under ``broken``."""
    rules = sorted(table(folder, "quality_rules"), key=lambda rule: rule["rule_id"])
    rules = [
        rule for rule in rules if rule["rule_type"] not in ("row_count", "completeness")
    ]
    rows = read_feed_rows(folder)
    value_counts = defaultdict(Counter)
    for row in rows:
        for column, text in row.items():
            value_counts[row["entity"], row["batch_ts"], column][text] += 1
    return [
        {
            **row,
            "broken": [
                r
                for r in rules
                if r["entity"] == row["entity"] and _violates_rule(r, row, value_counts)
            ],
        }
        for row in rows
    ]


def get_violated_rules(row: dict, *severities: str) -> list[str]:
    return [
        rule["rule_name"] for rule in row["broken"] if rule["severity"] in severities
    ]


def gate_files(folder: Path) -> list[dict]:
    """Return the quality gate result for each file, including its ``rows`` and ``completeness`` results."""
    all_rules = table(folder, "quality_rules")
    files = []
    for (batch, entity), rows in group_rows(
        apply_quality_rules(folder), "batch_ts", "entity"
    ).items():
        rules = [rule for rule in all_rules if rule["entity"] == entity]
        file_rules = [
            rule for rule in rules if rule["rule_type"] in ("row_count", "completeness")
        ]
        file = {"batch_ts": batch, "entity": entity, "total_rows": len(rows)}
        severity_counts, completeness = (
            Counter(rule["severity"] for row in rows for rule in row["broken"]),
            [],
        )
        for rule in file_rules:
            if rule["rule_type"] == "row_count":
                severity_counts[rule["severity"]] += not _is_in_range(
                    len(rows), rule, Decimal
                )
            for column in rule["column_list"] or ():
                n_populated = sum(
                    row[column] not in (None, "", "None", "null") for row in rows
                )
                passed = _is_in_range(
                    Fraction(100 * n_populated, len(rows)), rule, Fraction
                )
                severity_counts[rule["severity"]] += not passed
                result = {
                    "filled_rows": n_populated,
                    "completeness_pct": percent(n_populated, len(rows)),
                    "passed": passed,
                }
                completeness.append({**rule, **file, **result, "column_name": column})
        n_invalid = sum(bool(get_violated_rules(row, "HIGH")) for row in rows)
        halt_cause = (
            "critical"
            if severity_counts["CRITICAL"]
            else "quarantine_rate" if percent(n_invalid, len(rows)) > 15 else None
        )
        for row in rows:
            row["route"] = (
                "halted"
                if halt_cause
                else "quarantined" if get_violated_rules(row, "HIGH") else "clean"
            )
        clean_rows = [row for row in rows if row["route"] == "clean"]
        first_critical_row = next(
            (row for row in rows if get_violated_rules(row, "CRITICAL")), None
        )
        files.append(
            {
                **file,
                **{
                    f"{level.lower()}_count": severity_counts[level]
                    for level in ("CRITICAL", "HIGH", "MEDIUM", "LOW")
                },
                "rows": rows,
                "completeness": completeness,
                "rules_evaluated": len(file_rules)
                + len(rows) * (len(rules) - len(file_rules)),
                "halt_cause": halt_cause,
                "halt_row_id": first_critical_row and first_critical_row["row_id"],
                "halt_rule": first_critical_row
                and get_violated_rules(first_critical_row, "CRITICAL")[0],
                "clean_rows": len(clean_rows),
                "quarantined_rows": len(rows) - len(clean_rows),
                "warning_rows": sum(
                    bool(get_violated_rules(row, "MEDIUM")) for row in clean_rows
                ),
                "pass_rate": percent(len(clean_rows), len(rows)),
            }
        )
    return _with_status(files, "batch_ts", "FAIL", "quarantined_rows")


def _with_status(
    files: list[dict], batch: str, halt_status: str, rejected_count_key: str
) -> list[dict]:
    for batch_files in group_rows(files, batch).values():
        status = (
            "WARN" if any(file[rejected_count_key] for file in batch_files) else "PASS"
        )
        for file in batch_files:
            file["overall_status"] = (
                halt_status
                if any(other["halt_cause"] for other in batch_files)
                else status
            )
    return files


def coerce(contract: dict, text: str | None) -> str | None:
    coercions = {
        "trim": trim,
        "lowercase": str.lower,
        "uppercase": str.upper,
        "title_case": title_case,
    }
    for name in contract["coercions"]:
        text = text and coercions[name](text)
    return text


def cast_value(contract: dict, text: str | None) -> object:
    if not trim(text or ""):
        return None
    match contract["data_type"]:
        case "uuid":
            return normalize_uuid4(text)
        case "timestamp":
            return iso_time(text)
        case "date":
            return iso_time(text) and iso_time(text).date()
        case "integer":
            return (
                int(number(text))
                if number(text) is not None and -(2**31) <= int(number(text)) < 2**31
                else None
            )
        case "decimal":
            fits_precision = number(text) is not None and abs(
                round_to_cents(number(text))
            ) < 10 ** (contract["max_digits"] - 2)
            return round_to_cents(number(text)) if fits_precision else None
    return (
        text
        if contract["max_length"] is None or len(text) <= contract["max_length"]
        else None
    )


def _as_datetime(value: object) -> object:
    return (
        datetime(value.year, value.month, value.day) if type(value) is date else value
    )


def _find_violations(
    contract: dict, row: dict, seen_values: set, parent_ids: set | None
) -> Iterable[tuple[str, str]]:
    column = contract["column_name"]
    value = row[column]
    if value is None:
        if trim(row["texts"][column] or ""):
            yield f"type_{contract['data_type']}", "HIGH"
        elif contract["is_required"]:
            yield "not_null", "HIGH"
        return
    if contract["is_unique"] and value in seen_values:
        yield "unique", "HIGH"
    seen_values.add(value)
    if (
        contract["not_future"]
        and row["batch_ts"]
        and _as_datetime(value) > row["batch_ts"]
    ):
        yield "not_future", "HIGH"
    if isinstance(value, int | Decimal) and not _is_in_range(value, contract, Decimal):
        yield "range_check", "HIGH"
    if isinstance(value, date) and not _is_in_range(
        _as_datetime(value), contract, datetime.fromisoformat
    ):
        yield "date_range", "MEDIUM"
    if contract["regex"] and not re.match(contract["regex"], value):
        yield "regex", "MEDIUM"
    if (
        contract["allowed_values"] is not None
        and value not in contract["allowed_values"]
    ):
        yield "enum", "MEDIUM"
    if contract["min_length"] and len(value) < contract["min_length"]:
        yield "min_length", "MEDIUM"
    if contract["ref_entity"] and parent_ids is None:
        yield "fk_reference_unavailable", "MEDIUM"
    elif contract["ref_entity"] and value not in parent_ids:
        yield "foreign_key", "HIGH"


def contracted_rows(
    folder: Path, raw_rows: list[dict] | None = None, batch: str = "batch_ts"
) -> list[dict]:
    """Apply column contracts to cast rows and add ``violations`` (column, name, severity), ``valid`` and ``change_hash``."""
    contracts = group_rows(table(folder, "column_contracts"), "entity")
    rows = []
    ids_by_file = defaultdict(set)
    seen_values = defaultdict(set)
    for raw in read_feed_rows(folder) if raw_rows is None else raw_rows:
        coerced = {
            c["column_name"]: coerce(c, raw[c["column_name"]])
            for c in contracts[raw["entity"],]
        }
        values = {
            c["column_name"]: cast_value(c, coerced[c["column_name"]])
            for c in contracts[raw["entity"],]
        }
        rows.append(
            {
                **raw,
                **values,
                "texts": coerced,
                "coercions": sum(coerced[f] != raw[f] for f in coerced),
            }
        )
        ids_by_file[raw["entity"], raw[batch]].add(
            values[ENTITY_BY_NAME[raw["entity"]].own_id]
        )
    for row in rows:
        entity, violations = ENTITY_BY_NAME[row["entity"]], []
        for contract in contracts[entity.name,]:
            column, parent_ids = contract["column_name"], ids_by_file.get(
                (contract["ref_entity"], row[batch])
            )
            column_violations = _find_violations(
                contract, row, seen_values[entity.name, row[batch], column], parent_ids
            )
            violations += [(column, *violation) for violation in column_violations]
            if contract["cross_rule"] and contract["expression"]:
                fields, predicate = FORMULAS[contract["expression"]]
                values = [_as_datetime(row[field]) for field in fields]
                if None not in values and not predicate(*values):
                    violations.append(("*", contract["cross_rule"], "HIGH"))
        hash_input = "|".join(as_text(row[field]) for field in entity.hashed_fields)
        row["change_hash"] = (
            row["row_hash"] or hashlib.md5(hash_input.encode()).hexdigest()
        )
        row["violations"], row["valid"] = violations, all(
            severity != "HIGH" for _, _, severity in violations
        )
    return rows


def as_text(value: object) -> str:
    if isinstance(value, datetime) and value.microsecond:
        return str(value).rstrip("0")
    return "" if value is None else str(value)


def filter_valid_rows(rows: Iterable[dict], entity: Entity) -> list[dict]:
    return [row for row in rows if row["valid"] and row["entity"] == entity.name]


def get_preload_results(
    rows: list[dict], batches: Iterable | None = None, batch: str = "batch_ts"
) -> list[dict]:
    """Return the pre-load validation results for the three entity files in each batch."""
    rows_by_file = group_rows(rows, batch, "entity")
    files = []
    for batch_key in {row[batch] for row in rows} if batches is None else batches:
        for entity in ENTITY_BY_NAME:
            file_rows = rows_by_file.get((batch_key, entity), [])
            n_rejected = sum(not row["valid"] for row in file_rows)
            exceeds_threshold = file_rows and percent(n_rejected, len(file_rows)) > 5
            files.append(
                {
                    batch: batch_key,
                    "entity": entity,
                    "total_rows": len(file_rows),
                    "valid_rows": len(file_rows) - n_rejected,
                    "rejected_rows": n_rejected,
                    "coercions_applied": sum(row["coercions"] for row in file_rows),
                    "pass_rate": (
                        percent(len(file_rows) - n_rejected, len(file_rows))
                        if file_rows
                        else 100
                    ),
                    "halt_cause": (
                        "max_rejection_rate"
                        if exceeds_threshold
                        else None if file_rows else "empty_dataset"
                    ),
                }
            )
    return _with_status(files, batch, "HALT", "rejected_rows")


def get_current_versions(entity: Entity, dimension: list[dict]) -> dict[str, dict]:
    sorted_versions = sorted(
        dimension, key=lambda version: version[entity.surrogate_key]
    )
    return {
        version[entity.own_id]: version
        for version in sorted_versions
        if version["is_current"]
    }


def _add_derived_columns(version: dict) -> None:
    if "product_id" in version:
        price = version["unit_price"]
        cost = version["cost_price"]
        stock = version["stock_quantity"]
        has_positive_price = price is not None and price > 0
        version["profit_margin"] = (
            0
            if not has_positive_price
            else None if cost is None else percent(price - cost, price)
        )
        statuses = (("Out of Stock", 0), ("Low Stock", 10), ("Medium Stock", 50))
        version["stock_status"] = next(
            (s for s, limit in statuses if stock is not None and stock <= limit),
            "In Stock",
        )
        return
    version["full_name"] = f"{version['first_name']} {version['last_name']}"
    birth_date, as_of, version["age_group"] = (
        version["date_of_birth"],
        version["effective_date"],
        "Unknown",
    )
    if birth_date:
        age = (
            as_of.year
            - birth_date.year
            - ((as_of.month, as_of.day) < (birth_date.month, birth_date.day))
        )
        age_groups = ("18-24", "25-34", "35-44", "45-54", "55-64")
        version["age_group"] = next(
            (group for group in age_groups if age <= int(group[-2:])), "65+"
        )


def merge(entity: Entity, dimension: list[dict], rows: Iterable[dict]) -> Counter:
    """Merge each valid row into the SCD Type 2 dimension in place and return ``inserted`` and ``updated`` counts."""
    key, counts = entity.surrogate_key, Counter()
    for row in filter_valid_rows(rows, entity):
        current_versions = [
            v
            for v in dimension
            if v["is_current"] and v[entity.own_id] == row[entity.own_id]
        ]
        if (
            current_versions
            and max(current_versions, key=lambda v: v[key])["row_hash"]
            == row["change_hash"]
        ):
            continue
        batch_ts = row["batch_ts"]
        for version in current_versions:
            version.update(
                is_current=False, expiration_date=batch_ts, updated_at=batch_ts
            )
        version = {
            **row,
            key: max((v[key] for v in dimension), default=0) + 1,
            "row_hash": row["change_hash"],
        }
        version.update(
            effective_date=batch_ts,
            created_at=batch_ts,
            updated_at=batch_ts,
            expiration_date=OPEN_END_TIMESTAMP,
            is_current=True,
        )
        _add_derived_columns(version)
        dimension.append(version)
        counts["updated" if current_versions else "inserted"] += 1
    for version in dimension:
        if entity.name == "products" and version["is_current"]:
            _add_derived_columns(version)
    return counts


def append_sales(tables: dict[str, list[dict]], rows: Iterable[dict]) -> list[dict]:
    """Append valid sales to the fact table in place, skipping duplicate sale IDs, and return the new facts."""
    existing_ids = {fact["sale_id"] for fact in tables["fact_sales"]}
    new_facts = []
    current_versions = {
        entity: get_current_versions(entity, tables[entity.table])
        for entity in ENTITIES[:2]
    }
    for row in filter_valid_rows(rows, ENTITY_BY_NAME["sales"]):
        if row["sale_id"] in existing_ids:
            continue
        existing_ids.add(row["sale_id"])
        discount_pct = row["discount_percent"] or Decimal(0)
        discount = round_to_cents(row["total_amount"] * discount_pct / 100)
        fact = {
            **row,
            "discount_percent": discount_pct,
            "discount_amount": discount,
            "row_hash": row["change_hash"],
        }
        fact.update(
            net_amount=row["total_amount"] - discount,
            date_key=int(f"{row['sale_date']:%Y%m%d}"),
        )
        for entity, versions in current_versions.items():
            fact[entity.surrogate_key] = versions.get(row[entity.own_id], {}).get(
                entity.surrogate_key
            )
        new_facts.append(fact)
    tables["fact_sales"] += new_facts
    return new_facts


def star_schema(folder: Path) -> dict[str, list[dict]]:
    return {entity.table: table(folder, entity.table) for entity in ENTITIES}


def load_backlog(
    tables: dict[str, list[dict]], rows: list[dict], batches: Iterable[datetime]
) -> list[dict]:
    """Load contract-checked rows into the star schema in place, in batch order, and return each batch's result."""
    results, is_halted = [], False
    for batch in sorted(batches):
        batch_rows = [row for row in rows if row["batch_ts"] == batch]
        files = get_preload_results(batch_rows, [batch])
        metric_names = (
            "customer_versions",
            "product_versions",
            "sales_added",
            "net_added",
            "rows_rejected",
        )
        result = {"batch_ts": batch, "files": files, **dict.fromkeys(metric_names, 0)}
        results.append(result)
        if any(file["total_rows"] == 0 for file in files):
            result["status"] = "incomplete"
        elif is_halted:
            result["status"] = "blocked"
        else:
            is_halted = files[0]["overall_status"] == "HALT"
            result.update(
                status="halted" if is_halted else "loaded",
                rows_rejected=sum(not r["valid"] for r in batch_rows),
            )
        if result["status"] == "loaded":
            for entity, metric_name in zip(ENTITIES, metric_names[:2], strict=False):
                result[entity.name] = merge(entity, tables[entity.table], batch_rows)
                result[metric_name] = result[entity.name].total()
            facts = append_sales(tables, batch_rows)
            n_unresolved = sum(
                None in (fact["customer_key"], fact["product_key"]) for fact in facts
            )
            result.update(
                sales_added=len(facts),
                net_added=sum(fact["net_amount"] for fact in facts),
            )
            result["sales"] = Counter(inserted=len(facts), unresolved=n_unresolved)
    return results


def read_stored_files(folder: Path) -> list[dict]:
    """Parse the batch CSV files in the object store, returning each with its ``header`` and ``records`` (dicts)."""
    files = []
    for obj in table(folder, "store_objects"):
        path_pattern = (
            r"(raw-data|archive-data)/(customers|products|sales)/\2_(\d{8}_\d{6})\.csv"
        )
        if match := re.fullmatch(path_pattern, obj["object_path"], re.ASCII):
            header, *lines = list(
                filter(None, csv.reader(io.StringIO(obj["content"], newline="")))
            ) or [[]]
            records = [
                dict(zip(header, line + [""] * len(header), strict=False))
                for line in lines
            ]
            path_fields = dict(
                zip(("bucket", "entity", "batch_stamp"), match.groups(), strict=True)
            )
            files.append({**obj, **path_fields, "header": header, "records": records})
    return files
