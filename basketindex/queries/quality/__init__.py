"""Queries that detect data quality issues in the inputs and measure their impact on the index."""

from pyspark.sql import DataFrame, SparkSession

from basketindex.operators import quality
from basketindex.queries.dataset import Dataset


def price_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing prices that lower or remove index values, and the cards each gap affects."""
    data = Dataset(spark, data_dir)
    return quality.find_price_gaps(data.spending, data.prices)


def index_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each basket's monthly price coverage and the coverage-adjusted index."""
    data = Dataset(spark, data_dir)
    return quality.index_coverage(data.spending, data.prices)


def basket_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each fixed basket's sample size and how much later spend it does not cover."""
    return quality.basket_quality(Dataset(spark, data_dir).spending)


def basket_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift between each card's trailing-year spending and its fixed basket."""
    return quality.basket_drift(Dataset(spark, data_dir).spending)


def unmapped_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw codes missing from the category mapping, with their spend."""
    return quality.find_unmapped_codes(Dataset(spark, data_dir).transactions)


def repeated_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate transactions. Every copy counts toward the weights."""
    return quality.find_duplicate_transactions(Dataset(spark, data_dir).transactions)


def heavy_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cards with at least 0.2% of all transactions, an unlikely volume for one person."""
    return quality.heavy_cards(Dataset(spark, data_dir).transactions)
