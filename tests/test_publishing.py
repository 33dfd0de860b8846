"""Tests for dashboard publishing, the chart export and the ordered index export."""

from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from basketindex.operators import reports
from basketindex.operators.forecast import seasonal_forecast
from basketindex.operators.spending import categorize
from basketindex.plans.publishing import Charts, Dashboard, export_ordered_index
from basketindex.queries import dashboard
from basketindex.queries.dataset import Dataset
from basketindex.sources.tables import Table
from basketindex.taxonomy import BUCKET_COLUMNS
from tests.support import (
    query_duckdb,
    assert_same_rows,
    make_index_df,
    to_sorted_tuples,
)


def test_lookups_read_only_fully_published_versions(
    spark, odd_dir, tmp_path, stopped_before_commit
):
    dataset = Dataset(spark, odd_dir)
    published = Dashboard(spark, str(tmp_path)).publish(
        dataset.purchases, dataset.prices
    )
    directory_rows = to_sorted_tuples(published.directory())
    card_purchases = reports.filter_by_card(dataset.purchases, "4'2")
    with stopped_before_commit("personal_forecast"):
        published.publish(card_purchases, dataset.prices)
    assert to_sorted_tuples(published.directory()) == directory_rows

    assert published.publish(card_purchases, dataset.prices).directory().count() == 1
    view = published.card("4'2")
    assert view.index.collect() == sorted(
        reports.filter_by_card(dataset.index, "4'2").collect()
    )
    assert view.forecast.count() == 12
    timestamps = [row.trans_date for row in view.purchases.collect()]
    assert timestamps == sorted(row.trans_date for row in card_purchases.collect())
    assert all(df.isEmpty() for df in published.card("200"))


@pytest.mark.usefixtures("like_a_cluster")
def test_lookup_prunes_partitions_and_hot_key_spans_files(spark, sample_dir, tmp_path):
    dataset = Dataset(spark, sample_dir)
    card_expr = "if(pmod(hash(trans_date), 3) = 0, 'busy', cc_num) AS cc_num"
    purchases = categorize(
        dataset.transactions.selectExpr("trans_date", card_expr, "category", "amt")
    )
    published = Dashboard(spark, str(tmp_path)).publish(purchases, dataset.prices)
    files = list(tmp_path.glob("*/_versions/*/card_shard=*/*.parquet"))
    hot_key_files = [
        file
        for file in files
        if "busy" in pq.ParquetFile(file).read()["cc_num"].to_pylist()
    ]
    (partition,) = {file.parent.name for file in hot_key_files}
    assert sum("transactions" in file.parts for file in hot_key_files) >= 3

    for file in files:
        if file.parent.name != partition:
            file.write_text("Corrupted on purpose, so that opening it fails.")
    view = published.card("busy")
    assert all(df.collect() for df in view)
    assert_same_rows(view.purchases, reports.filter_by_card(purchases, "busy"))


def test_empty_dashboard_is_readable_from_new_instance(spark, empty_dir, tmp_path):
    dataset = Dataset(spark, empty_dir)
    Dashboard(spark, str(tmp_path)).publish(dataset.purchases, dataset.prices)
    assert all(df.isEmpty() for df in Dashboard(spark, str(tmp_path)).card("1"))


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_charts_match_reports_and_exclude_card_numbers(
    spark, request, tables, tmp_path
):
    data_dir = request.getfixturevalue(tables)
    dataset = Dataset(spark, data_dir)
    charts = Charts(spark, str(tmp_path / "new")).publish(
        dataset.purchases, dataset.prices
    )
    points = charts.side_by_side()

    def select_chart(*columns):
        return points.select("user_id", "month", *columns).dropna(
            "all", subset=list(columns)
        )

    def query_with_user_id(columns, view_name):
        query = f"SELECT user_id, month, {columns} FROM {view_name}"
        return query_duckdb(data_dir, f"{query} JOIN user_ordinal USING (cc_num)")

    weight_exprs = ", ".join(f"coalesce({name}, 0)" for name in BUCKET_COLUMNS)
    assert_same_rows(
        select_chart(*BUCKET_COLUMNS), query_with_user_id(weight_exprs, "weights_pivot")
    )
    comparison = query_with_user_id("personal_cpi, cpi_index", "personal_vs_headline")
    assert_same_rows(select_chart("personal_cpi", "cpi_index"), comparison)
    forecast_chart = select_chart("forecast", "lower", "upper")
    forecast = seasonal_forecast(dataset.index).join(
        reports.card_ordinals(dataset.index), "cc_num"
    )
    assert_same_rows(forecast_chart, forecast.select(*forecast_chart.columns))

    schemas = [pq.read_schema(file) for file in tmp_path.rglob("*.parquet")]
    dtypes = {str(dtype) for schema in schemas for dtype in schema.types}
    assert dtypes == {"int64", "date32[day]", "double"}


@pytest.mark.usefixtures("like_a_cluster")
def test_export_is_globally_sorted_in_file_name_order(spark, sample_dir, tmp_path):
    exported = export_ordered_index(Dataset(spark, sample_dir).index, str(tmp_path))
    files = sorted(Path(Table(spark, str(tmp_path)).location(1)).glob("*.parquet"))
    seq_numbers = [
        seq for file in files for seq in pq.ParquetFile(file).read()["seq"].to_pylist()
    ]
    assert len(files) > 1
    assert seq_numbers == list(range(1, exported.count() + 1))


@pytest.mark.parametrize(
    "card, purchases", [("ties", 60), ("ties ", 0), ("' OR '1' = '1", 0)]
)
def test_card_lookup_treats_input_as_literal(spark, odd_dir, card, purchases):
    seq_numbers = [
        row.seq for row in dashboard.user_slice(spark, odd_dir, card).collect()
    ]
    assert sorted(seq_numbers) == list(range(1, purchases + 1))


def test_card_sampling_is_reproducible_and_independent_of_history_length(spark):
    index = make_index_df(spark, {"1": [100] * 60, "2": [100], "3": [100]}).checkpoint()
    samples = [reports.pick_card(index, seed).first() for seed in range(45)]
    assert {(sample.cards, sample.default_card) for sample in samples} == {(3, "1")}
    sample_counts = Counter(sample.random_card for sample in samples)
    assert all(7 <= sample_counts[card] <= 23 for card in "123")
    assert reports.pick_card(index.repartition(5), 7).first() == samples[7]


def test_only_cards_with_an_index_are_sampled(spark, odd_dir):
    cards = {
        card for (card,) in query_duckdb(odd_dir, "SELECT cc_num FROM personal_index")
    }
    (sample,) = dashboard.sample_user(spark, odd_dir).collect()
    assert (sample.cards, sample.default_card) == (len(cards), min(cards))
    assert sample.random_card in cards
