"""Human-readable descriptions of quality rules, to help data producers fix their files."""

from __future__ import annotations

from tillhouse.entities import ENTITY_BY_NAME
from tillhouse.settings.model import Rule, ConstraintSpec


def get_referenced_column(constraint: ConstraintSpec) -> str | None:
    """Return the parent column that a foreign key references, or None if the parent entity does not exist."""
    parent = ENTITY_BY_NAME.get(constraint.ref_entity)
    return parent and (constraint.ref_column or parent.own_id)


def describe_limits(constraint: ConstraintSpec) -> str:
    limits = (("at least", constraint.min_value), ("at most", constraint.max_value))
    return (
        " and ".join(
            f"{prefix} {limit}" for prefix, limit in limits if limit is not None
        )
        or "any value"
    )


def describe_rule(rule: Rule) -> str:
    """Return the rule's description, falling back to a default for its rule type."""
    field = rule.column_name
    limits = describe_limits(rule)
    default_descriptions = {
        "not_null": f"{field} must have a value.",
        "unique": f"{field} must not occur twice in a file.",
        "regex": f"{field} must match the pattern {rule.regex}.",
        "enum": f"{field} must be one of: {', '.join(filter(None, rule.allowed_values or ()))}.",
        "range": f"{field} must be a number of {limits}.",
        "length": f"{field} must have a length of {limits}.",
        "date_format": f"{field} must be a real date written as {rule.time_format or 'YYYY-MM-DD'}.",
        "date_range": f"{field} must be a real date of {limits}.",
        "date_not_future": f"{field} must be a real time that is not after the delivery.",
        "referential": f"{field} must be the {get_referenced_column(rule)} of one of the batch's {rule.ref_entity}.",
        "cross_field": f"The fields must be readable and satisfy {rule.expression}.",
        "row_count": f"The number of rows in the file must be at least {rule.min_value}.",
        "completeness": f"At least {rule.min_value}% of the rows must fill each of: "
        f"{', '.join(filter(None, rule.column_list or ()))}.",
    }
    return rule.description or default_descriptions.get(
        rule.rule_type, f"The rule {rule.rule_name} must hold."
    )
