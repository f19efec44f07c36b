"""DuckDB SQL versions of the reports, used as independent reference implementations in tests.

Each query is named after its report and stored in the ``sql`` directory next to the report's code. It reads the
input tables through views with the same names.
"""

from importlib.resources import files

_PACKAGES = (
    "tillhouse.analytics",
    "tillhouse.plans",
    "tillhouse.quality",
    "tillhouse.streaming",
)


def get_sql_report_queries() -> dict[str, str]:
    """Return the reference SQL queries, keyed by report name."""
    sql_files = (
        file for package in _PACKAGES for file in (files(package) / "sql").iterdir()
    )
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in sql_files
    }
