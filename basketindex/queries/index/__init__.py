"""Spending weights, the personal index and its variants."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from basketindex.operators import index, responses, spending, variants
from basketindex.plans import views
from basketindex.queries.dataset import Dataset


def monthly_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the ``monthly_weights`` view: spend and share by card, month and fine category."""
    return views.define_weights(Dataset(spark, data_dir).purchases)


def base_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the ``base_weights`` view: each card's fixed basket, based on its first month."""
    monthly_weights(spark, data_dir)
    return views.define_baskets(spark)


def base_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the ``base_month`` view: each card's first month with a purchase."""
    base_weights(spark, data_dir)
    return spark.table("base_month")


def bucket_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate purchases, spend and share to exactly one row per card, month and price bucket."""
    return spending.bucket_weights(Dataset(spark, data_dir).spending)


def personal_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the ``personal_index`` view: each card's basket valued at rebased prices, by month."""
    data = Dataset(spark, data_dir)
    views.define_weights(data.purchases)
    views.define_prices(data.table("cpi_series"))
    return views.define_index(spark)


def priced_basket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the contribution of each basket line to each index value."""
    data = Dataset(spark, data_dir)
    return index.priced_basket(data.purchases, data.prices)


def index_as_known(
    spark: SparkSession, data_dir: str, known_on: date = date(2025, 3, 1)
) -> DataFrame:
    """Compute the point-in-time index from data loaded and fetched before ``known_on``."""
    data = Dataset(spark, data_dir)
    return variants.compute_index_as_of(
        data.transactions, data.table("price_responses"), known_on
    )


def net_spend_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly bucket weights net of refunds, alongside the gross weights."""
    return spending.compute_net_weights(Dataset(spark, data_dir).transactions)


def household_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one index per household from the combined purchases of its cards."""
    data = Dataset(spark, data_dir)
    return variants.compute_household_index(
        data.spending, data.prices, data.table("card_holders")
    )


def regional_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean card index per area, using area-level prices where available."""
    data = Dataset(spark, data_dir)
    area_prices = variants.compute_area_prices(
        responses.observations(data.table("price_responses"))
    )
    return variants.compute_regional_index(
        data.spending, data.prices, data.table("card_holders"), area_prices
    )


def index_formulas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Laspeyres, Paasche and Fisher indexes per card to show fixed-basket bias."""
    data = Dataset(spark, data_dir)
    return variants.index_formulas(data.spending, data.prices)


def chained_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a chain-linked index per card, updating basket weights as spending changes."""
    data = Dataset(spark, data_dir)
    return variants.chained_index(data.spending, data.prices)


def remapped_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each index under the proposed and current category mappings."""
    data = Dataset(spark, data_dir)
    return variants.compute_remapped_index(
        data.transactions, data.prices, data.table("bucket_overrides")
    )
