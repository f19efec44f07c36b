"""SQL expressions for date and timestamp parsing, date keys, batch stamps and reporting periods.

Timestamps are timezone-naive, and nothing here depends on the session time zone.
"""

from __future__ import annotations

from datetime import date

from tillhouse.functions.sql import array, case_when, literal, struct
from tillhouse.functions.text import matches, trim, trimmed_match

_YEAR = "(?<year>(?!0000)[0-9]{4})"
_MONTH = "(?<month>[0-9]{2})"
_DAY = "(?<day>[0-9]{2})"
_ISO_DAY = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_OF_DAY = "[T ][0-9]{2}:[0-9]{2}:[0-9]{2}"

# Date formats used by source systems. The patterns are mutually exclusive.
DATE_FORMAT_PATTERNS = {
    "YYYY-MM-DD": _ISO_DAY,
    "MM/DD/YYYY": f"{_MONTH}/{_DAY}/{_YEAR}",
    "DD-MM-YYYY": f"{_DAY}-{_MONTH}-{_YEAR}",
    "YYYY/MM/DD": f"{_YEAR}/{_MONTH}/{_DAY}",
}

GRAINS = ("day", "week", "month", "quarter", "year")


def parse_formatted_timestamp(text: str, time_format: str) -> str:
    """Text read by a Spark datetime pattern such as ``dd.MM.yyyy HH:mm``."""
    # Parse as UTC to avoid DST gaps in the session time zone.
    instant = f"try_to_timestamp({text} || ' Z', {literal(f'{time_format} X')})"
    return (
        f"timestampadd(MICROSECOND, unix_micros({instant}), TIMESTAMP_NTZ '1970-01-01')"
    )


def to_timestamp(text: str, time_format: str | None = None) -> str:
    """Parse with ``time_format``, falling back to an ISO date or timestamp (up to six fractional digits, no zone)."""
    iso_text = trimmed_match(text, rf"{_ISO_DAY}(?:{_TIME_OF_DAY}(?:\.[0-9]{{1,6}})?)?")
    iso_ts = f"try_cast({iso_text} AS timestamp_ntz)"
    return (
        f"coalesce({parse_formatted_timestamp(trim(text), time_format)}, {iso_ts})"
        if time_format
        else iso_ts
    )


def to_date(text: str, time_format: str | None = None) -> str:
    return f"cast({to_timestamp(text, time_format)} AS date)"


def parse_iso_date_prefix(text: str) -> str:
    """Parse a leading ``YYYY-MM-DD`` date, ignoring trailing text; null if invalid."""
    return f"if({matches(text, _ISO_DAY)}, try_cast(left({text}, 10) AS date), NULL)"


def leading_day(text: str) -> str:
    """Parse a leading date in any of :data:`DATE_FORMAT_PATTERNS`; null if invalid."""
    prefix = f"left({text}, 10)"
    iso_replacement = literal("${year}-${month}-${day}")
    branches = " ".join(
        f"WHEN {matches(text, pattern)} THEN regexp_replace({prefix}, {literal(pattern)}, {iso_replacement})"
        for pattern in DATE_FORMAT_PATTERNS.values()
        if pattern != _ISO_DAY
    )
    return f"try_cast(CASE WHEN {matches(text, _ISO_DAY)} THEN {prefix} {branches} END AS date)"


def detect_date_format(text: str) -> str:
    """Return the name of the date format that matches the start of the text, without validating the date."""
    return case_when(
        (matches(text, pattern), name) for name, pattern in DATE_FORMAT_PATTERNS.items()
    )


def parse_timestamp_prefix(text: str) -> str:
    """Parse a leading ISO timestamp to second precision, falling back to midnight on the leading ISO date."""
    timestamp = f"if({matches(text, _ISO_DAY + _TIME_OF_DAY)}, try_cast(left({text}, 19) AS timestamp_ntz), NULL)"
    return (
        f"coalesce({timestamp}, cast({parse_iso_date_prefix(text)} AS timestamp_ntz))"
    )


def date_key(date_expr: str) -> str:
    """Convert a date to an integer yyyymmdd key."""
    return f"(year({date_expr}) * 10000 + month({date_expr}) * 100 + day({date_expr}))"


def date_from_key(key: str) -> str:
    """Convert a date key to a date. An invalid key such as 20250230 rolls over; see :func:`is_date_key_between`."""
    months = f"int({key} DIV 10000 - 2000) * 12 + int({key} DIV 100 % 100) - 1"
    return f"date_add(add_months(DATE '2000-01-01', {months}), {key} % 100 - 1)"


def is_date_key_between(key: str, start_date: date, end_date: date) -> str:
    """Check that a date key is valid and in the inclusive range. The range predicate is pushed down to Parquet."""
    in_range = f"{key} >= {date_key(literal(start_date))} AND {key} <= {date_key(literal(end_date))}"
    return f"({in_range} AND {key} DIV 100 % 100 = month({date_from_key(key)}))"


def format_precise_stamp(timestamp: str) -> str:
    """Format a timestamp as ``YYYYMMDD_HHMMSS``, followed by any fractional seconds."""
    return f"replace(replace(replace(string({timestamp}), '-'), ':'), ' ', '_')"


def batch_stamp(timestamp: str) -> str:
    """Format a timestamp as ``YYYYMMDD_HHMMSS``."""
    return truncate_stamp_to_seconds(format_precise_stamp(timestamp))


def truncate_stamp_to_seconds(stamp: str) -> str:
    """Drop the fractional seconds from a :func:`format_precise_stamp` result."""
    return f"left({stamp}, 15)"


def parse_batch_stamp(stamp: str) -> str:
    """Parse a batch stamp into a timestamp; null if invalid."""
    return to_timestamp(
        f"regexp_replace({stamp}, '^(....)(..)(..)_(..)(..)(..)$', '$1-$2-$3 $4:$5:$6')"
    )


def parse_batch_stamp_clamped(stamp: str) -> str:
    """Parse any stamp, preserving sort order by clamping an invalid field to the start or end of its period."""
    candidates = [parse_batch_stamp(stamp)]
    for unit, length in (
        ("MINUTE", 13),
        ("HOUR", 11),
        ("DAY", 9),
        ("MONTH", 6),
        ("YEAR", 4),
    ):
        start = parse_batch_stamp(
            f"left({stamp}, {length}) || '{'00010101_000000'[length:]}'"
        )
        is_overflow = f"int(substr({stamp}, {length + 1}, 2) != '00')"
        candidates.append(
            f"timestampadd(SECOND, -{is_overflow}, timestampadd({unit}, {is_overflow}, {start}))"
        )
    return f"coalesce({', '.join(candidates)}, TIMESTAMP_NTZ '0001-01-01')"


def period_end(grain: str, date_expr: str) -> str:
    """Return the last day of the period containing the date, at the given grain."""
    if grain in ("day", "week"):
        return (
            date_expr if grain == "day" else f"date_add(trunc({date_expr}, 'week'), 6)"
        )
    months = {"month": 1, "quarter": 3, "year": 12}[grain]
    return f"last_day(add_months(trunc({date_expr}, '{grain}'), {months - 1}))"


def explode_periods(date_expr: str) -> str:
    """Explode a date into one ``(time_grain, period_start)`` row per grain. Weeks start on Monday."""
    starts = {
        grain: date_expr if grain == "day" else f"trunc({date_expr}, '{grain}')"
        for grain in GRAINS
    }
    return f"inline({array(struct(time_grain=literal(g), period_start=start) for g, start in starts.items())})"


def period_label(grain: str, start: str) -> str:
    """Format a period as ``2025-03-09``, ``2025-W07`` (ISO week), ``2025-03``, ``2025-Q1`` or ``2025``."""
    return f"""CASE {grain}
        WHEN 'day' THEN string({start})
        WHEN 'week' THEN extract(YEAROFWEEK FROM {start}) || '-W' || lpad(weekofyear({start}), 2, '0')
        WHEN 'month' THEN left(string({start}), 7)
        WHEN 'quarter' THEN year({start}) || '-Q' || quarter({start})
        ELSE string(year({start})) END"""


def month_name(date_expr: str) -> str:
    return f"date_format({date_expr}, 'MMMM')"


def day_name(date_expr: str) -> str:
    return f"date_format({date_expr}, 'EEEE')"


def is_weekend(date_expr: str) -> str:
    return f"(weekday({date_expr}) >= 5)"


def age_in_years(birth_date: str, as_of: str) -> str:
    """Return the age in completed years. In non-leap years, a 29 February birthday falls on 1 March."""
    return f"(({date_key(as_of)} - {date_key(birth_date)}) DIV 10000)"
