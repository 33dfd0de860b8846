"""Incrementally updated stores match a full rebuild, regardless of batch order or retries."""

import pytest
from pyspark.sql.functions import expr

from basketindex.operators.forecast import seasonal_forecast
from basketindex.operators.index import classify_changes, personal_index
from basketindex.operators.spending import bucketize, categorize
from basketindex.plans.forecasts import refresh_forecast
from basketindex.plans.index_store import IndexStore
from basketindex.plans.transaction_store import CurrentTransactions, TransactionLog
from basketindex.queries.dataset import Dataset
from basketindex.queries.incremental import incremental_forecast
from basketindex.queries.sql import get_definition_sql
from basketindex.sources.tables import Table
from tests.support import (
    query_duckdb,
    assert_matches_sql,
    assert_same_rows,
    at,
    make_df,
    to_sorted_tuples,
)


@pytest.fixture
def odd(spark, odd_dir):
    return Dataset(spark, odd_dir)


@pytest.mark.parametrize("table", ["loaded_files", "transactions"])
def test_files_are_appended_exactly_once(
    spark, odd, tmp_path, stopped_before_commit, table
):
    lines = odd.table("export_lines")
    log = TransactionLog(spark, str(tmp_path))
    log.start_from(odd.transactions)
    assert log.add_files(lines.filter("file_name = 'times.csv'")) == 1
    with stopped_before_commit(table):
        log.add_files(lines.filter("file_name = 'amounts.csv'"))

    restarted_log = TransactionLog(spark, str(tmp_path))
    restarted_log.start_from(odd.transactions)
    assert [restarted_log.add_files(lines), restarted_log.add_files(lines)] == [5, 0]
    assert_matches_sql(
        restarted_log.monthly_summary(),
        get_definition_sql("append_exports"),
        odd.data_dir,
    )
    line_counts = restarted_log.loaded_files().select("file_name", "lines")
    assert_same_rows(line_counts, lines.groupBy("file_name").count())


def test_upsert_keeps_latest_version_regardless_of_load_order(
    spark, tmp_path, stopped_before_commit
):
    header = "trans_num,trans_date_trans_time,amt"
    rows = [
        (5, "old", at("2020-01-01"), header, "t,2020-01-01,1"),
        (1, "new", at("2020-02-01"), header, "t,2020-01-01,-2"),
        (9, "bad", at("2020-03-01"), header, "t,2020-01-01,x"),
    ]
    for ordered_rows in (rows, rows[::-1]):
        store = CurrentTransactions(spark, str(tmp_path / ordered_rows[0][1]))
        with stopped_before_commit("transactions"):
            store.add_files(make_df(spark, "export_lines", rows))
        for batch in (ordered_rows[:1], ordered_rows[1:], ordered_rows):
            store.add_files(make_df(spark, "export_lines", batch))
        assert_same_rows(
            store.read().select("line_id", "amt", "versions"), [(1, -2.0, 2)]
        )


@pytest.mark.parametrize("table", ["baskets", "personal_index"])
def test_stored_index_matches_full_rebuild(
    spark, odd, tmp_path, stopped_before_commit, table
):
    def add_batch(year_filter):
        batch = odd.transactions.filter(f"year(trans_date) {year_filter}")
        batch_id = f"batch-{ord(year_filter[0])}"
        IndexStore(spark, str(tmp_path)).add_transactions(batch, batch_id)

    IndexStore(spark, str(tmp_path)).set_prices(odd.prices)
    add_batch("> 2020")
    with stopped_before_commit(table):
        add_batch("= 2020")
    for year_filter in ("< 2020", "= 2020", "> 2020"):
        add_batch(year_filter)
    assert_same_rows(IndexStore(spark, str(tmp_path)).read(), odd.index)


@pytest.fixture
def store(spark, odd, tmp_path):
    index_store = IndexStore(spark, str(tmp_path / "index"))
    index_store.set_prices(odd.prices)
    index_store.add_transactions(odd.transactions, "history")
    return index_store


def make_late_purchase(spark, trans_date="2018-03-01"):
    return make_df(spark, "transactions_raw", [(at(trans_date), "200", "travel", 9.0)])


def test_changes_since_version_zero_cover_entire_index(store):
    inserted = store.changes(since=0).filter("change_kind = 'inserted'")
    assert_same_rows(inserted.select("cc_num", "month", "new_cpi"), store.read())


def test_batch_writes_only_changed_cards(spark, odd, store):
    previous_version = store.version()
    store.add_transactions(make_late_purchase(spark), "late")
    assert {
        row.cc_num for row in store.index.changes_after(previous_version).collect()
    } == {"200"}
    all_spending = bucketize(
        categorize(odd.transactions.union(make_late_purchase(spark)))
    )
    old_index = odd.index.withColumnRenamed("personal_cpi", "old_cpi")
    new_index = personal_index(all_spending, odd.prices).withColumnRenamed(
        "personal_cpi", "new_cpi"
    )
    expected = classify_changes(old_index.join(new_index, ["cc_num", "month"], "full"))
    assert {row.change_kind for row in expected.collect()} == {
        "inserted",
        "updated",
        "deleted",
    }
    assert_same_rows(store.changes(previous_version), expected)


def test_restatement_matches_full_rebuild_and_is_reversible(odd, store):
    previous_version = store.version()
    store.index.compact_after = 1
    revised_prices = odd.prices.filter("month != '2020-03-01'")
    revised_prices = revised_prices.withColumn("cpi_index", expr("month(month)"))
    store.set_prices(revised_prices)
    assert_same_rows(store.read(), personal_index(odd.spending, revised_prices))
    assert (
        not store.changes(previous_version).filter("change_kind = 'deleted'").isEmpty()
    )
    store.set_prices(odd.prices)
    assert store.changes(previous_version).isEmpty()


def test_interrupted_restatement_completes_before_next_batch(
    spark, odd, store, stopped_before_commit
):
    doubled_prices = odd.prices.withColumn("cpi_index", expr("2 * cpi_index"))
    with stopped_before_commit("personal_index"):
        store.set_prices(doubled_prices)
    store.add_transactions(make_late_purchase(spark), "late")
    all_spending = bucketize(
        categorize(odd.transactions.union(make_late_purchase(spark)))
    )
    assert_same_rows(store.read(), personal_index(all_spending, doubled_prices))


def test_forecast_refresh_is_atomic(spark, odd, store, tmp_path, stopped_before_commit):
    path = str(tmp_path / "forecast")
    previous_rows = to_sorted_tuples(refresh_forecast(store, path))
    store.add_transactions(make_late_purchase(spark, "2024-10-01"), "late")
    with stopped_before_commit("forecast"):
        refresh_forecast(store, path)
    assert_same_rows(Table(spark, path, key=["cc_num"]).read(), previous_rows)

    for steps in (12, 12, 3, 12):
        refreshed = refresh_forecast(store, path, steps).drop("index_version")
        assert_same_rows(refreshed, seasonal_forecast(store.read(), steps))


@pytest.mark.parametrize("folder", ["odd_dir", "sample_dir"])
def test_only_changed_cards_are_refitted(spark, request, folder):
    dataset = Dataset(spark, request.getfixturevalue(folder))
    refreshed = incremental_forecast(spark, dataset.data_dir)
    changed_cards = query_duckdb(
        dataset.data_dir,
        "SELECT cc_num FROM incremental_index INTERSECT SELECT cc_num FROM personal_index",
    )
    assert_same_rows(
        refreshed.filter("refitted").select("cc_num").distinct(), changed_cards
    )
    actual = refreshed.drop("refitted")
    assert_same_rows(
        actual, seasonal_forecast(dataset.index).select(*actual.columns), tolerance=0
    )
