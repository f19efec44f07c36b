"""Default reference times and the system clock.

Reports take their date as a parameter instead of reading the clock, so results are reproducible. The constants
are the defaults; the CLI passes the current date or time. Only load and log timestamps use :func:`now`.
"""

from datetime import UTC, date, datetime

REPORT_DATE = date(2025, 11, 18)
CHECK_TIME = datetime(2025, 11, 20)


def now() -> datetime:
    """Return the current UTC time as a naive datetime, matching all warehouse timestamps."""
    return datetime.now(UTC).replace(tzinfo=None)
