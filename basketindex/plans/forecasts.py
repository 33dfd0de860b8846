"""Write forecasts and fitted models, and refresh stored forecasts incrementally."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from basketindex.operators import forecast
from basketindex.plans.index_store import IndexStore
from basketindex.sources.tables import Table
from basketindex.sources.workspace import materialize


def write_forecast(
    index: DataFrame,
    output_path: str,
    steps: int = forecast.HORIZON,
    estimator: str = forecast.DEFAULT_ESTIMATOR,
) -> DataFrame:
    """Overwrite the table at ``output_path`` with every card's forecast for ``steps`` months."""
    forecast_df = forecast.seasonal_forecast(index, steps, estimator=estimator)
    return Table(index.sparkSession, output_path).replace(forecast_df).read()


def write_models(index: DataFrame, output_path: str) -> DataFrame:
    """Overwrite the table at ``output_path`` with every card's fitted coefficients."""
    return (
        Table(index.sparkSession, output_path)
        .replace(forecast.fit_models(index))
        .read()
    )


def write_price_forecast(
    prices: DataFrame, output_path: str, steps: int = forecast.HORIZON
) -> DataFrame:
    """Overwrite the table at ``output_path`` with the price forecast for every bucket."""
    forecast_df = forecast.price_forecast(prices, steps)
    return Table(prices.sparkSession, output_path).replace(forecast_df).read()


def refresh_forecast(
    store: IndexStore,
    path: str,
    steps: int = forecast.HORIZON,
    estimator: str = forecast.DEFAULT_ESTIMATOR,
) -> DataFrame:
    """Refresh the forecast at ``path`` from the stored index, refitting only changed cards.

    The first call, or a change of horizon or estimator, fits all cards. Each row records its
    source ``index_version``. Changed cards are upserted in a single commit, and forecasts are
    deleted for cards that no longer have an index.
    """
    store.catch_up()
    table = Table(store.spark, path, key=["cc_num"])
    version = store.version()
    last_commit = next(table.batches(), None)
    settings = f"-{estimator}-steps-{steps}-index-"
    label = f"after-{last_commit.version if last_commit else 0}{settings}{version}"

    def build_forecast(index: DataFrame) -> DataFrame:
        forecast_df = forecast.seasonal_forecast(index, steps, estimator=estimator)
        return forecast_df.withColumn("index_version", lit(version).cast("bigint"))

    if not last_commit or settings not in last_commit.label:
        table.replace(build_forecast(store.read(version)), label)
    elif (processed_version := get_last_refresh_versions(table)[1]) < version:
        cards = materialize(
            store.changes(since=processed_version).select("cc_num").distinct()
        )
        updates = build_forecast(store.read_cards(cards))
        table.upsert(
            cards.join(updates, "cc_num", "left"), label, delete=col("month").isNull()
        )
    return table.read()


def get_last_refresh_versions(table: Table) -> tuple[int, int]:
    """Return the last version written by :func:`refresh_forecast` and its source index version."""
    last_commit = next(table.batches(), None)
    if not last_commit:
        raise FileNotFoundError(f"no forecast has been published to {table.path}")
    return last_commit.version, int(last_commit.label.rpartition("-")[2])
