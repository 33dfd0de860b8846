"""The monthly update matches a full rebuild, regardless of input batching or interruptions."""

import pytest

from basketindex.operators import timeline
from basketindex.operators.forecast import seasonal_forecast
from basketindex.plans.monthly import MonthlyStore
from basketindex.queries.dataset import Dataset
from basketindex.queries.incremental import monthly_update
from tests.support import (
    INDEX_SCHEMA,
    query_duckdb,
    assert_same_rows,
    make_df,
    to_sorted_tuples,
    write_tables,
)


def recompute_expected(spark, data_dir, tmp_dir):
    """Rebuild the index in SQL from existing and new rows, adding its forecast and prior values."""
    transactions_sql = """SELECT trans_date, cc_num, category, amt FROM transactions_raw
                    UNION ALL SELECT * FROM load_transactions"""
    prices_sql = "SELECT obs_month, series_id, category, obs_value FROM upsert_prices"
    merged_dir = write_tables(
        tmp_dir / "merged",
        transactions_raw=query_duckdb(data_dir, transactions_sql),
        cpi_series=query_duckdb(data_dir, prices_sql),
    )
    index = make_df(
        spark, INDEX_SCHEMA, query_duckdb(merged_dir, "SELECT * FROM personal_index")
    )
    old_cpi_by_key = {
        row[:2]: row[2]
        for row in query_duckdb(data_dir, "SELECT * FROM personal_index")
    }
    rows = to_sorted_tuples(
        timeline.union_index_and_forecast(index, seasonal_forecast(index), "method")
    )
    return [(*row[:3], old_cpi_by_key.get(row[:2]), *row[3:]) for row in rows]


def test_sample_update_matches_full_rebuild(spark, sample_dir, tmp_path):
    actual = monthly_update(spark, sample_dir)
    assert actual.columns[:5] == ["cc_num", "month", "kind", "old_cpi", "personal_cpi"]
    assert_same_rows(actual, recompute_expected(spark, sample_dir, tmp_path))


def test_interruptions_and_stale_or_duplicate_inputs_do_not_affect_result(
    spark, odd_dir, tmp_path, stopped_before_commit
):
    dataset = Dataset(spark, odd_dir)
    path = str(tmp_path / "store")
    lines = dataset.table("export_lines")
    responses = dataset.table("price_responses")
    with pytest.raises(RuntimeError, match="history"):
        MonthlyStore(spark, path).update(lines, responses)
    MonthlyStore(spark, path).start_from(
        dataset.transactions, dataset.table("cpi_series")
    )
    store = MonthlyStore(spark, path)
    initial_version = store.edition()
    initial_rows = to_sorted_tuples(store.read())

    latest_responses = responses.orderBy(
        responses.fetched_at.desc(), "response_id"
    ).limit(responses.count() // 2)
    for table in ("cpi_series", "personal_index", "baskets", "personal_forecast"):
        with stopped_before_commit(table):
            MonthlyStore(spark, path).update(
                lines.filter("file_name > 'm'"), latest_responses
            )
        assert store.edition() == initial_version
    assert to_sorted_tuples(store.read()) == initial_rows

    store.update(lines, responses.exceptAll(latest_responses))
    final_version = store.edition()
    store.start_from(dataset.transactions, dataset.table("cpi_series"))
    store.update(lines, responses)
    store.update(lines.limit(0), responses.filter("http_status >= 400"))
    assert store.edition() == final_version
    assert_same_rows(
        store.read(compared_with=initial_version),
        recompute_expected(spark, odd_dir, tmp_path),
    )
