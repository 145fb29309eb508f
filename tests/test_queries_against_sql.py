"""Compare each query with its reference SQL, where available, on a warehouse containing edge cases."""

import importlib

import pytest

from demandcycles.cli import get_available_queries
from tests.support import assert_matches_sql

QUERIES = get_available_queries()
SQL_BY_QUERY = {
    name: sql
    for name, query in QUERIES.items()
    if (
        sql := getattr(
            importlib.import_module(f"{query.__module__}_sql"), name.upper(), None
        )
    )
}


@pytest.mark.parametrize("name", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, warehouse, name):
    result = QUERIES[name](spark, warehouse).toArrow()
    assert result.num_rows > 0
    assert_matches_sql(result, SQL_BY_QUERY[name], warehouse)
