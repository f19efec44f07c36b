"""Month bitmaps, which let one row hold a set of months through a shuffle instead of one row per month.

Months are numbered from the start of year 0. Each bitmap covers five years and fits in a 64-bit integer.
"""

MONTHS_PER_BITMAP = 60


def month_no(date_expr: str) -> str:
    return f"(12 * year({date_expr}) + month({date_expr}) - 1)"


def month_start(month_number: str) -> str:
    return f"make_date({month_number} DIV 12, {month_number} % 12 + 1, 1)"


def bitmap_index(month_number: str) -> str:
    return f"int({month_number} DIV {MONTHS_PER_BITMAP})"


def month_range_bitmap(first_month: str, last_month: str, index: str) -> str:
    """Build the bitmap at ``index`` for an inclusive month range. The range must overlap that bitmap."""
    low_bit = f"greatest({first_month} - {MONTHS_PER_BITMAP} * {index}, 0)"
    high_bit = (
        f"least({last_month} - {MONTHS_PER_BITMAP} * {index}, {MONTHS_PER_BITMAP - 1})"
    )
    return f"(shiftleft(2L, {high_bit}) - shiftleft(1L, {low_bit}))"


def has_month(bitmap: str, month_number: str) -> str:
    """Check whether a month's bit is set. The month must fall within the bitmap's five-year range."""
    return f"(getbit({bitmap}, {month_number} % {MONTHS_PER_BITMAP}) = 1)"
