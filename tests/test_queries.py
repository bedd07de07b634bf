"""Tests that each query with a reference SQL statement returns the same rows as that statement."""

import pytest

from ledgerloom.queries.catalog import QUERIES
from tests.comparing import assert_matches_sql

QUERY_SQL_CASES = [
    pytest.param(query, sql, id=name)
    for name, query in QUERIES.items()
    if (sql := query.__globals__.get(f"{name.upper()}_SQL"))
]


@pytest.mark.parametrize(("query", "sql"), QUERY_SQL_CASES)
def test_query_matches_sql_on_synthetic_data(spark, bank, query, sql):
    assert_matches_sql(query(spark, bank), sql, bank)


@pytest.mark.parametrize(("query", "sql"), QUERY_SQL_CASES)
def test_query_matches_sql_on_edge_cases_and_hot_keys(
    spark, crowded, unruly, query, sql
):
    assert_matches_sql(query(spark, unruly), sql, unruly)
