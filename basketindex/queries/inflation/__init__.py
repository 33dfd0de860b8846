"""Per-card and population-level inflation queries."""

from pyspark.sql import DataFrame, SparkSession

from basketindex.operators import inflation, population
from basketindex.queries.dataset import Dataset


def inflation_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each card's monthly and yearly inflation alongside the headline rate."""
    data = Dataset(spark, data_dir)
    return inflation.inflation_rates(data.index, data.prices)


def inflation_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank buckets by their contribution to each card's inflation over its latest year."""
    data = Dataset(spark, data_dir)
    return inflation.inflation_drivers(data.spending, data.prices)


def headline_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the sensitivity of each card's monthly inflation to the headline rate."""
    data = Dataset(spark, data_dir)
    return inflation.headline_sensitivity(data.index, data.prices)


def real_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each card's yearly spend in constant prices."""
    data = Dataset(spark, data_dir)
    return inflation.real_spend(data.spending, data.prices)


def population_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute equal-weighted and spend-weighted indexes across all cards."""
    data = Dataset(spark, data_dir)
    return population.population_index(data.spending, data.prices)


def top_inflation_cards(
    spark: SparkSession, data_dir: str, count: int = 20
) -> DataFrame:
    """Return the cards with the highest yearly inflation in each month."""
    data = Dataset(spark, data_dir)
    return population.top_inflation_cards(data.spending, data.prices, count)


def inflation_by_spend_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly inflation by spend decile and month."""
    data = Dataset(spark, data_dir)
    return population.inflation_by_spend_decile(data.spending, data.prices)


def approx_inflation_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of yearly inflation across cards for each month."""
    return population.inflation_quantiles(Dataset(spark, data_dir).index)
