"""Compare each dataset query with its reference SQL, including on a dataset with no trips."""

import pytest

from flagfall.catalog import QUERIES
from flagfall.statements import get_query_sql
from tests.comparison import assert_matches_sql

QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if get_query_sql(query)]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, data_dir, name):
    assert_matches_sql(spark, QUERIES[name], data_dir)
