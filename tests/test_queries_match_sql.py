"""Test that every query with an exact result matches its equivalent SQL run in DuckDB."""

import pytest

from blotter.catalog import QUERIES, get_equivalent_sql
from tests.comparison import assert_equals_sql

QUERIES_WITH_SQL = [
    name for name, query in QUERIES.items() if get_equivalent_sql(query)
]


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_query_matches_equivalent_sql(result, query, tables, data_dirs):
    assert_equals_sql(result, get_equivalent_sql(QUERIES[query]), data_dirs[tables])
