"""Full refresh of the stored index and forecast from raw exports and saved price responses."""

import hashlib

from pyspark.sql import DataFrame, SparkSession

from basketindex.operators import forecast, responses, spending, timeline
from basketindex.plans import loads, views
from basketindex.plans.together import run_concurrently
from basketindex.sources.folders import Folder
from basketindex.sources.price_files import read_price_responses
from basketindex.sources.tables import Table
from basketindex.sources.workspace import materialize

STAGES = (
    "transactions_raw",
    "transactions",
    "cpi_series",
    "personal_index",
    "personal_forecast",
)
_RUNS = "_runs"


def _resume_or_start_run(output_dir: Folder, last_stage: Table, run_args: tuple) -> str:
    """Resume the last run if it is incomplete and its arguments match, or start a new one."""
    fingerprint = hashlib.sha256(repr(run_args).encode()).hexdigest()[:12]
    run_ids = output_dir.markers_in(_RUNS)
    if (
        run_ids
        and run_ids[-1].endswith(fingerprint)
        and not last_stage.labelled(run_ids[-1])
    ):
        return run_ids[-1]
    run_id = f"run-{len(run_ids) + 1:06d}-{fingerprint}"
    output_dir.touch(f"{_RUNS}/{run_id}")
    return run_id


def full_refresh(
    spark: SparkSession,
    csv_path: str,
    price_path: str,
    output_path: str,
    steps: int = forecast.HORIZON,
    prices_saved_as: str = "archive",
    estimator: str = forecast.DEFAULT_ESTIMATOR,
) -> DataFrame:
    """Rebuild all ``STAGES`` under ``output_path``, register the views, and return the timeline.

    Each stage labels its commit with the run ID. The next call with the same arguments resumes an
    interrupted run, skipping stages already committed under that ID. After a completed run, the
    next call rebuilds everything.
    """
    raw, purchases, series, index, forecasts = (
        Table(spark, f"{output_path}/{stage}") for stage in STAGES
    )
    run_args = (csv_path, price_path, steps, prices_saved_as, estimator)
    run_id = _resume_or_start_run(Folder(spark, output_path), forecasts, run_args)

    def load_purchases() -> None:
        if not raw.labelled(run_id):
            loads.load_transactions(spark, csv_path, raw.path, run_id)
        purchases.replace(spending.categorize(raw.read()), run_id)

    def load_prices() -> None:
        if not series.labelled(run_id):
            responses_df = read_price_responses(spark, price_path, prices_saved_as)
            series_df = materialize(responses.build_price_series(responses_df))
            if (
                series_df.isEmpty()
                and responses.validate_responses(responses_df)
                .filter("verdict = 'ok'")
                .isEmpty()
            ):
                raise loads.PriceLoadError(f"no response in {price_path} is usable")
            series.replace(series_df, run_id)

    run_concurrently(spark, load_purchases, load_prices)
    index_df = index.replace(
        views.define_all(purchases.read(), series.read()), run_id
    ).read()
    forecast_df = forecast.seasonal_forecast(index_df, steps, estimator=estimator)
    return timeline.union_index_and_forecast(
        index_df, forecasts.replace(forecast_df, run_id).read(), "method"
    )
