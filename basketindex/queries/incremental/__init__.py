"""Incremental updates to stored tables, with batches defined by load time."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from basketindex.functions.months import is_before
from basketindex.operators import forecast, prices, responses
from basketindex.operators.index import personal_index
from basketindex.operators.pooled import pooled_coefficients
from basketindex.operators.spending import bucketize, categorize
from basketindex.plans.forecasts import refresh_forecast, write_models
from basketindex.plans.index_store import IndexStore
from basketindex.plans.monthly import MonthlyStore
from basketindex.plans.transaction_store import CurrentTransactions, TransactionLog
from basketindex.queries.dataset import Dataset
from basketindex.sources.workspace import new_work_folder

# Data that arrived before this date forms the initial load; the rest is applied incrementally.
DEFAULT_CUTOFF = date(2024, 7, 1)


def _get_transactions_loaded_before(data: Dataset, cutoff: date) -> DataFrame:
    return data.transactions.filter(is_before("loaded_at", cutoff))


def _build_index_store_as_of(data: Dataset, cutoff: date) -> IndexStore:
    store = IndexStore(data.spark, new_work_folder(data.spark, "index_store"))
    store.set_prices(data.prices)
    store.add_transactions(_get_transactions_loaded_before(data, cutoff), "history")
    return store


def _add_later_loads(store: IndexStore, data: Dataset, cutoff: date) -> None:
    later_loads = data.transactions.filter(~is_before("loaded_at", cutoff))
    in_next_quarter = is_before("loaded_at", cutoff + timedelta(weeks=13))
    store.add_transactions(later_loads.filter(in_next_quarter), "next-quarter")
    store.add_transactions(later_loads.filter(~in_next_quarter), "remaining-loads")


def append_exports(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Append each export file to the transaction log exactly once and return a monthly summary."""
    data = Dataset(spark, data_dir)
    store = TransactionLog(spark, new_work_folder(spark, "transaction_log"))
    store.start_from(data.transactions)
    store.add_files(data.table("export_lines"), arrived_before=cutoff)
    store.add_files(data.table("export_lines"))
    return store.monthly_summary()


def upsert_transactions(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Upsert the export files into a table holding the current version of each transaction."""
    lines = Dataset(spark, data_dir).table("export_lines")
    store = CurrentTransactions(spark, new_work_folder(spark, "current_transactions"))
    store.add_files(lines, arrived_before=cutoff)
    store.add_files(lines)
    return store.read()


def incremental_index(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Store the index as of ``cutoff``, merge the later loads, and return the changes."""
    data = Dataset(spark, data_dir)
    store = _build_index_store_as_of(data, cutoff)
    initial_version = store.version()
    _add_later_loads(store, data, cutoff)
    return store.changes(since=initial_version)


def incremental_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Store the forecast as of ``cutoff``, then refit only the cards changed by later loads."""
    data = Dataset(spark, data_dir)
    store = _build_index_store_as_of(data, cutoff)
    path = new_work_folder(spark, "personal_forecast")
    initial_version = store.version()
    refresh_forecast(store, path)
    _add_later_loads(store, data, cutoff)
    refitted = (col("index_version") > initial_version).alias("refitted")
    return refresh_forecast(store, path).select(
        "cc_num", "month", refitted, "last_cpi", "forecast", "lower", "upper", "method"
    )


def forecast_from_stored_models(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Store the models as of ``cutoff`` and forecast the current index without refitting them."""
    data = Dataset(spark, data_dir)
    cutoff_index = personal_index(
        bucketize(categorize(_get_transactions_loaded_before(data, cutoff))),
        data.prices,
    )
    models = write_models(cutoff_index, new_work_folder(spark, "models"))
    return forecast.forecast_with_models(
        data.index, models, pooled_coefficients(cutoff_index)
    )


def restated_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the index, restate it with the newly fetched prices, and return the changes."""
    data = Dataset(spark, data_dir)
    store = IndexStore(spark, new_work_folder(spark, "index_store"))
    store.set_prices(data.prices)
    store.add_transactions(data.transactions, "history")
    initial_version = store.version()
    release = responses.build_price_series(data.table("price_responses"))
    store.set_prices(
        prices.rebase(prices.upsert_prices(data.table("cpi_series"), release))
    )
    return store.changes(since=initial_version)


def monthly_update(
    spark: SparkSession, data_dir: str, first_run_on: date = date(2025, 3, 1)
) -> DataFrame:
    """Ingest new exports and price responses, then publish the index and forecast."""
    data = Dataset(spark, data_dir)
    store = MonthlyStore(spark, new_work_folder(spark, "monthly"))
    store.start_from(data.transactions, data.table("cpi_series"))
    initial_edition = store.edition()
    for arrived_before in (first_run_on, None):
        store.update(
            data.table("export_lines"), data.table("price_responses"), arrived_before
        )
    return store.read(compared_with=initial_edition)
