"""Cross-field conditions such as ``cost_price <= unit_price``, as rules and contracts state them.

A formula is written like a Python expression and evaluated by Spark. It may use fields, constants, arithmetic,
comparisons, ``in``, ``and``, ``or``, ``not`` and a few functions. Anything else is refused, since settings must
not be able to run subqueries or code.
"""

from __future__ import annotations

import ast
import math
import operator as python
from collections.abc import Mapping
from decimal import Decimal
from fractions import Fraction

from tillhouse.functions.sql import literal

_FUNCTIONS = {"abs": "abs", "len": "length", "min": "least", "max": "greatest"}
_ARITHMETIC = {
    ast.Add: "({} + {})",
    ast.Sub: "({} - {})",
    ast.Mult: "({} * {})",
    ast.Div: "try_divide({}, {})",
    ast.Mod: "try_mod({}, {})",
}
_COMPARISONS = {
    ast.Eq: "=",
    ast.NotEq: "!=",
    ast.Lt: "<",
    ast.LtE: "<=",
    ast.Gt: ">",
    ast.GtE: ">=",
    ast.In: "IN",
    ast.NotIn: "NOT IN",
}

# Python equivalents of the functions and operators, for numbers that exceed Spark's decimal precision.
_EXACT_FUNCTIONS = {"abs": abs, "len": len, "min": min, "max": max}
_EXACT_OPERATORS = {
    ast.Add: python.add,
    ast.Sub: python.sub,
    ast.Mult: python.mul,
    ast.Div: Fraction,
    ast.Mod: lambda a, b: a - b * math.trunc(Fraction(a, b)),
    ast.USub: python.neg,
    ast.Not: python.not_,
    ast.And: all,
    ast.Or: any,
    ast.Eq: python.eq,
    ast.NotEq: python.ne,
    ast.Lt: python.lt,
    ast.LtE: python.le,
    ast.Gt: python.gt,
    ast.GtE: python.ge,
    ast.In: lambda a, b: a in b,
    ast.NotIn: lambda a, b: a not in b,
}

SPARK_DECIMAL_DIGITS = 38


def _parse_formula(formula: str) -> ast.expr:
    try:
        return ast.parse(formula.strip(), mode="eval").body
    except SyntaxError as error:
        raise ValueError(f"the formula {formula!r} is not an expression") from error


def extract_formula_names(formula: str) -> set[str]:
    """Return the field and function names referenced in a formula."""
    return {
        node.id
        for node in ast.walk(_parse_formula(formula))
        if isinstance(node, ast.Name)
    }


def formula_to_sql(formula: str, field_exprs: Mapping[str, str]) -> str:
    """Translate a formula to Spark SQL, substituting fields from ``field_exprs``. Division by zero yields null."""

    def to_sql(node: ast.expr) -> str:
        match node:
            case ast.Name(field) if field in field_exprs:
                return field_exprs[field]
            case ast.Constant(value):
                return literal(
                    Decimal(str(value)) if isinstance(value, float) else value
                )
            case ast.Tuple(items) | ast.List(items):
                return f"({', '.join(map(to_sql, items))})"
            case ast.Call(ast.Name(name), arguments, []) if name in _FUNCTIONS:
                return f"{_FUNCTIONS[name]}({', '.join(map(to_sql, arguments))})"
            case ast.BinOp(left, operator, right) if type(operator) in _ARITHMETIC:
                return _ARITHMETIC[type(operator)].format(to_sql(left), to_sql(right))
            case ast.UnaryOp(ast.USub(), operand):
                return f"(-{to_sql(operand)})"
            case ast.UnaryOp(ast.Not(), operand):
                return f"(NOT {to_sql(operand)})"
            case ast.BoolOp(operator, conditions):
                return f"({(' AND ' if isinstance(operator, ast.And) else ' OR ').join(map(to_sql, conditions))})"
            case ast.Compare(first, operators, comparators) if all(
                type(op) in _COMPARISONS for op in operators
            ):
                terms = zip([first, *comparators], operators, comparators, strict=False)
                return f"({' AND '.join(f'{to_sql(a)} {_COMPARISONS[type(op)]} {to_sql(b)}' for a, op, b in terms)})"
        raise ValueError(
            f"{ast.unparse(node)!r} is not allowed in the formula {formula!r}"
        )

    return to_sql(_parse_formula(formula))


def fits_decimal_precision(formula: str, integer_digits: int, scale: int) -> bool:
    """Return whether Spark can evaluate the formula without rounding, given the inputs' integer digits and scale."""

    def estimate_digits(node: ast.AST) -> tuple[float, int]:
        if isinstance(node, ast.Name):
            return integer_digits, scale
        if isinstance(node, ast.Constant) and type(node.value) in (int, float):
            integer_part, _, fractional_part = (
                f"{Decimal(str(node.value)):f}".partition(".")
            )
            return max(integer_digits, len(integer_part)), len(fractional_part)
        child_integer_digits, child_scales = zip(
            (0, 0), *map(estimate_digits, ast.iter_child_nodes(node)), strict=True
        )
        match node:
            case ast.BinOp(op=ast.Div()):
                return math.inf, 0
            case ast.BinOp(op=ast.Mult()):
                return sum(child_integer_digits) + 1, sum(child_scales)
        return max(child_integer_digits) + isinstance(node, ast.BinOp), max(
            child_scales
        )

    return sum(estimate_digits(_parse_formula(formula))) <= SPARK_DECIMAL_DIGITS


def evaluate_exact(formula: str, field_values: Mapping[str, object]) -> bool:
    """Evaluate a formula using exact rational arithmetic. Return False on division by zero.

    The formula must be one that :func:`formula_to_sql` accepts.
    """

    def evaluate(node: ast.expr) -> object:
        match node:
            case ast.Name(field):
                return field_values[field]
            case ast.Constant(constant):
                return (
                    Fraction(str(constant)) if isinstance(constant, float) else constant
                )
            case ast.Call(ast.Name(name), arguments):
                return _EXACT_FUNCTIONS[name](*map(evaluate, arguments))
            case ast.BinOp(left, operator, right):
                return _EXACT_OPERATORS[type(operator)](evaluate(left), evaluate(right))
            case ast.UnaryOp(operator, operand):
                return _EXACT_OPERATORS[type(operator)](evaluate(operand))
            case ast.BoolOp(operator, conditions):
                return _EXACT_OPERATORS[type(operator)](map(evaluate, conditions))
            case ast.Compare(first, operators, comparators):
                terms = zip([first, *comparators], operators, comparators, strict=False)
                return all(
                    _EXACT_OPERATORS[type(op)](evaluate(a), evaluate(b))
                    for a, op, b in terms
                )
        return [evaluate(item) for item in node.elts]

    try:
        return bool(evaluate(_parse_formula(formula)))
    except ZeroDivisionError:
        return False
