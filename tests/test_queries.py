"""Tests that compare query results with their reference SQL."""

import pytest

from tests.comparing import assert_matches_sql
from tripstar.queries import discover_queries, get_reference_sql

QUERIES = discover_queries()
WITH_SQL = [name for name, query in QUERIES.items() if get_reference_sql(query)]
WITHOUT_SQL = [name for name in QUERIES if name not in WITH_SQL]


@pytest.mark.parametrize("data", ["small", "odd", "empty"])
@pytest.mark.parametrize("name", WITH_SQL)
def test_result_matches_sql(spark, data_dirs, name, data):
    query = QUERIES[name]
    assert_matches_sql(
        query(spark, data_dirs[data]), get_reference_sql(query), data_dirs[data]
    )


@pytest.mark.parametrize("name", WITHOUT_SQL)
def test_empty_input_returns_empty_result(spark, data_dirs, name):
    assert QUERIES[name](spark, data_dirs["empty"]).collect() == []
