"""Cohort queries: spend rollups, active cards, peers, segments and category imputation."""

from pyspark.sql import DataFrame, SparkSession

from basketindex.operators import exports, imputation, peers, population, segments
from basketindex.queries.dataset import Dataset


def spend_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up spend across all cards by category hierarchy, with subtotals and a grand total."""
    return population.spend_rollup(Dataset(spark, data_dir).spending)


def approx_active_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct active cards in each bucket, per month and trailing year."""
    return population.active_cards(Dataset(spark, data_dir).spending)


def similar_baskets(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Find each card's nearest neighbours by spending profile."""
    return peers.find_nearest_peers(
        peers.build_spending_profiles(Dataset(spark, data_dir).purchases), count
    )


def basket_segments(spark: SparkSession, data_dir: str, count: int = 6) -> DataFrame:
    """Cluster cards into segments with similar spending profiles."""
    return segments.segment(
        segments.build_bucket_profiles(Dataset(spark, data_dir).spending), count
    )


def category_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute categories from merchant names for purchases without a usable category code."""
    lines = exports.get_valid_lines(
        Dataset(spark, data_dir).table("export_lines"), ["merchant"]
    )
    return imputation.impute_categories(lines)
