"""Point-in-time correctness: the index does not depend on data from after the as-of date."""

from datetime import date

import pytest

from basketindex.queries.index import index_as_known
from tests.support import query_duckdb, assert_same_rows, to_sorted_tuples, write_tables


@pytest.mark.parametrize("day", [date(2025, 1, 1), date(2025, 2, 10), date(2025, 7, 1)])
def test_ignores_data_after_as_of_date(spark, sample_dir, tmp_path, day):
    def query_before_cutoff(table, column):
        return query_duckdb(
            sample_dir, f"SELECT * FROM {table} WHERE {column} < '{day}'"
        )

    snapshot_dir = write_tables(
        tmp_path,
        transactions_raw=query_before_cutoff("transactions_raw", "loaded_at"),
        price_responses=query_before_cutoff("price_responses", "fetched_at"),
    )
    expected = to_sorted_tuples(index_as_known(spark, snapshot_dir, date(2100, 1, 1)))
    assert expected and all(month < day for _, month, _ in expected)
    assert_same_rows(index_as_known(spark, sample_dir, day), expected)


def test_as_of_date_before_price_archive_raises(spark, sample_dir):
    with pytest.raises(ValueError, match="no price"):
        index_as_known(spark, sample_dir, date(2021, 1, 1))
