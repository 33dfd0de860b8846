"""Queries that transform saved price API responses into rebased monthly prices."""

from pyspark.sql import DataFrame, SparkSession

from basketindex.operators import responses
from basketindex.plans import loads, views
from basketindex.queries.dataset import Dataset
from basketindex.sources.tables import Table
from basketindex.sources.workspace import new_work_folder


def payload_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each saved response, count its records and quarantine rejected responses."""
    responses_df = Dataset(spark, data_dir).table("price_responses")
    return loads.check_responses(
        responses_df, new_work_folder(spark, "rejected_responses")
    )


def price_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract monthly observations for all series and years from the archived responses."""
    return responses.observations(Dataset(spark, data_dir).table("price_responses"))


def load_price_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the latest monthly prices for the five buckets."""
    responses_df = Dataset(spark, data_dir).table("price_responses")
    return loads.load_prices(responses_df, new_work_folder(spark, "cpi_series"))


def price_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revision history of each price, with validity intervals."""
    return responses.build_revision_history(price_observations(spark, data_dir))


def upsert_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the responses into a stored copy of the price table and report the changes."""
    data = Dataset(spark, data_dir)
    price_table = Table(spark, new_work_folder(spark, "cpi_series")).replace(
        data.table("cpi_series")
    )
    return loads.merge_price_release(data.table("price_responses"), price_table.path)


def cpi_norm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the ``cpi_norm`` view: each bucket's prices, rebased to 100 in its own first month."""
    return views.define_prices(Dataset(spark, data_dir).table("cpi_series"))
