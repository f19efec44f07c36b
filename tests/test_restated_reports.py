"""Test each report that has an equivalent SQL query against DuckDB's result for that query."""

import pytest

from tests.support.compare import assert_matches_sql
from tillhouse.catalog import QUERIES
from tillhouse.restated import get_sql_report_queries

STATEMENTS = get_sql_report_queries()


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_report_matches_reference_sql(spark, folder, name):
    assert_matches_sql(QUERIES[name](spark, folder), folder, STATEMENTS[name])
