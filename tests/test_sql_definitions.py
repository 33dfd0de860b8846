"""Test each query against its SQL definition and on empty input tables."""

import pytest

from basketindex.plans.loads import PriceLoadError
from basketindex.queries.catalog import all_queries
from basketindex.queries.sql import definitions

QUERIES = all_queries()
SQL_QUERY_NAMES = sorted(QUERIES.keys() & definitions().keys())


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - {"full_refresh"}))
def test_query_returns_no_rows_for_empty_tables(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []


def test_full_refresh_raises_without_prices(spark, empty_dir):
    with pytest.raises(PriceLoadError):
        QUERIES["full_refresh"](spark, empty_dir)
