"""SQL expressions for numeric parsing and decimal arithmetic that rounds half-up exactly once."""

from __future__ import annotations

from decimal import Decimal

from tillhouse.functions.sql import any_of, literal
from tillhouse.functions.text import trimmed_match

NUMBER_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]{1,2})?"


def number_text(text: str) -> str:
    """Return the trimmed text if it is numeric, else null. Rejects ``NaN``, ``$5`` and ``1,299.00``."""
    return trimmed_match(text, NUMBER_PATTERN)


def number_as_decimal(number: str, precision: int, scale: int) -> str:
    """Cast a :func:`number_text` result to ``decimal(precision, scale)``, rounding half-up; null on overflow."""
    # The cast treats zero with a large exponent as an overflow.
    return f"coalesce(try_cast({number} AS decimal({precision},{scale})), if(double({number}) = 0, 0BD, NULL))"


def to_decimal(text: str, precision: int, scale: int = 2) -> str:
    return number_as_decimal(number_text(text), precision, scale)


def _mantissa_digits(number: str) -> str:
    """Extract the digits before the exponent, if any."""
    return f"regexp_replace({number}, '(?s)[eE].*|[^0-9]', '')"


def to_integer(text: str) -> str:
    """Parse a 32-bit integer, truncating toward zero; null on overflow. Truncates the string to avoid rounding."""
    sign = f"regexp_extract({text}, '^[^0-9.-]*(-?)')"
    exponent = (
        f"coalesce(try_cast(regexp_extract({text}, '[eE]([+-]?[0-9]+)') AS int), 0)"
    )
    int_length = f"length(regexp_extract({text}, '^[^0-9.]*([0-9]*)')) + {exponent}"
    int_part = f"if({number_text(text)} IS NULL, NULL, {sign} || '0' || rpad({_mantissa_digits(text)}, {int_length}, '0'))"
    return rf"try_cast(if({text} RLIKE r'\A[0-9]{{1,9}}\z', {text}, {int_part}) AS int)"


def is_number_out_of_range(
    number: str, min_value: Decimal | None, max_value: Decimal | None
) -> str:
    """Check whether a :func:`number_text` result of any length is outside the inclusive bounds."""
    limits = (("<", min_value), (">", max_value))
    return any_of(
        _exceeds_limit(number, op, limit) for op, limit in limits if limit is not None
    )


def _exceeds_limit(number: str, op: str, limit: Decimal) -> str:
    """Compare as doubles, which preserves ordering, and break ties by comparing significant digits as strings."""
    digits = f"btrim({_mantissa_digits(number)}, '0')"
    limit_digits = "".join(map(str, limit.as_tuple().digits)).strip("0")
    if not limit_digits:
        tiebreak = f"{digits} != '' AND startswith({number}, '-') = {op == '<'}"
    else:
        # Numbers this close differ in order of magnitude only if one starts with 9 and the other with 1.
        magnitude_differs = {"1": f"{digits} > '9'", "9": f"{digits} < '2'"}.get(
            limit_digits[0], "false"
        )
        tiebreak = f"{digits} != '{limit_digits}' AND (({digits} > '{limit_digits}') != ({magnitude_differs})) = {(op == '>') == (limit > 0)}"
    return f"if(double({number}) = {literal(limit)}, {tiebreak}, double({number}) {op} {literal(limit)})"


def to_money(amount: str) -> str:
    return f"cast({amount} AS decimal(18,2))"


def total(value: str) -> str:
    """Build a sum aggregate that returns 0 when there are no non-null values."""
    return f"coalesce(sum({value}), 0)"


def money_total(amount: str) -> str:
    return to_money(total(amount))


def ratio(numerator: str, denominator: str, precision: int = 18) -> str:
    """Return ``numerator / denominator`` rounded half-up to two decimal places; null if ``denominator`` is 0.

    The operands are narrowed first because Spark keeps only six decimal places when dividing wide decimals, and
    double rounding would give incorrect results near ties.
    """
    quotient = f"try_divide(cast({numerator} AS decimal(20,2)), cast({denominator} AS decimal(18,2)))"
    return f"cast({quotient} AS decimal({precision},2))"


def percent(numerator: str, denominator: str, precision: int = 5) -> str:
    return ratio(f"100 * ({numerator})", denominator, precision)


def mean(value_sum: str, value_count: str) -> str:
    """Return the mean of two-decimal amounts as the nearest double, independent of row order."""
    return f"try_divide(double(100 * {value_sum}), 100 * {value_count})"
