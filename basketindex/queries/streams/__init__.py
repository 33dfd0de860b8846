"""Queries that replay a full input table through a streaming job and return its final output."""

from pyspark.sql import DataFrame, SparkSession

from basketindex.queries.dataset import Dataset
from basketindex.sources.tables import Table
from basketindex.sources.workspace import new_work_folder
from basketindex.streaming import cards, loads, requests
from basketindex.streaming.replay import run_until_caught_up


def stream_load_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load export lines exactly once as they arrive, quarantining invalid lines."""
    output_path = new_work_folder(spark, "loaded_lines")
    run_until_caught_up(
        loads.load_lines(Dataset(spark, data_dir).stream("export_lines"), output_path)
    )
    return loads.loaded_lines(spark, output_path)


def stream_latest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest published value of every price series as responses arrive."""
    output_path = new_work_folder(spark, "latest_prices")
    run_until_caught_up(
        loads.keep_latest_prices(
            Dataset(spark, data_dir).stream("price_responses"), output_path
        )
    )
    return Table(spark, output_path).read()


def stream_monthly_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each card's monthly spend and weights per bucket as transactions arrive."""
    output_path = new_work_folder(spark, "bucket_weights")
    run_until_caught_up(
        cards.keep_weights(
            Dataset(spark, data_dir).stream("transactions_raw"), output_path
        )
    )
    return Table(spark, output_path).read()


def stream_personal_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each card's basket and latest index value as transactions arrive."""
    data = Dataset(spark, data_dir)
    output_path = new_work_folder(spark, "latest_index")
    run_until_caught_up(
        cards.keep_index(data.stream("transactions_raw"), data.prices, output_path)
    )
    return cards.latest_index(spark, output_path)


def stream_recent_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each card's 50 most recent purchases as transactions arrive."""
    output_path = new_work_folder(spark, "recent_purchases")
    run_until_caught_up(
        cards.keep_recent_purchases(
            Dataset(spark, data_dir).stream("transactions_raw"), output_path
        )
    )
    return cards.recent_purchases(spark, output_path)


def stream_scenario_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each incoming scenario request once, using the card's latest index month."""
    data = Dataset(spark, data_dir)
    output_path = new_work_folder(spark, "answers")
    request_stream = data.stream("shock_requests")
    run_until_caught_up(
        requests.answer_requests(request_stream, data.weights, data.prices, output_path)
    )
    return Table(spark, output_path).read()
