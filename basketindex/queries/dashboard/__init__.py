"""Queries for the dashboard and its charts."""

from pyspark.sql import DataFrame, SparkSession

from basketindex.operators import reports
from basketindex.plans import publishing
from basketindex.queries.dataset import Dataset
from basketindex.sources.workspace import new_work_folder


def card_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the five dashboard tables and list the selectable cards."""
    data = Dataset(spark, data_dir)
    dashboard = publishing.Dashboard(spark, new_work_folder(spark, "dashboard"))
    return dashboard.publish(data.purchases, data.prices).directory()


def chart_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the comparison, weights and forecast charts for all cards, without card numbers."""
    data = Dataset(spark, data_dir)
    charts = publishing.Charts(spark, new_work_folder(spark, "charts"))
    return charts.publish(data.purchases, data.prices).side_by_side()


def ordered_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the full index sorted by card and month."""
    index = Dataset(spark, data_dir).index
    return publishing.export_ordered_index(
        index, new_work_folder(spark, "ordered_index")
    )


def personal_vs_headline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each card's index with the official headline index over the card's date range."""
    data = Dataset(spark, data_dir)
    return reports.compare_to_headline(data.index, data.prices)


def weights_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot mean weights by bucket for each card and month."""
    return reports.weights_pivot(Dataset(spark, data_dir).weights)


def weights_pivot_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot mean weights and fill nulls with 0, as required for a stacked area chart."""
    return reports.weights_pivot(Dataset(spark, data_dir).weights, fill=0.0)


def distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cards that have an index and are therefore selectable."""
    return Dataset(spark, data_dir).indexed_cards


def user_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct buckets in which each card has spend."""
    return reports.card_buckets(Dataset(spark, data_dir).spending)


def user_ordinal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign an ordinal to each card with an index, to label output without card numbers."""
    return reports.card_ordinals(Dataset(spark, data_dir).indexed_cards)


def user_slice(
    spark: SparkSession, data_dir: str, card: str | None = None
) -> DataFrame:
    """Return a card's purchases in time order with weights and index (default: the first card)."""
    data = Dataset(spark, data_dir)
    selected_card = reports.default_card(data.indexed_cards) if card is None else card
    return reports.card_statement(data.purchases, data.prices, selected_card)


def first_transactions(
    spark: SparkSession, data_dir: str, count: int = 50
) -> DataFrame:
    """Return each card's earliest purchases for the preview."""
    return reports.purchase_preview(Dataset(spark, data_dir).purchases, count)


def latest_transactions(
    spark: SparkSession, data_dir: str, count: int = 50
) -> DataFrame:
    """Return each card's most recent purchases for the preview."""
    return reports.purchase_preview(
        Dataset(spark, data_dir).purchases, count, latest=True
    )


def sample_user(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Sample one card reproducibly and return it alongside the default card."""
    return reports.pick_card(Dataset(spark, data_dir).indexed_cards, seed)
