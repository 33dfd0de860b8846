"""Personal index forecasts, model fitting and forecast evaluation."""

from pyspark.sql import DataFrame, SparkSession

from basketindex.operators import forecast, pooled, series, short_histories, timeline
from basketindex.plans import forecasts
from basketindex.queries.dataset import Dataset
from basketindex.sources.workspace import new_work_folder


def forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill each card's index into a monthly series without gaps."""
    return series.forward_fill(Dataset(spark, data_dir).index)


def forecast_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each card's history and report whether it is long enough to fit a model."""
    return forecast.route(Dataset(spark, data_dir).index)


def forecast_naive(
    spark: SparkSession, data_dir: str, steps: int = forecast.HORIZON
) -> DataFrame:
    """Return a naive (flat) baseline forecast for every card."""
    return forecast.flat_forecast(Dataset(spark, data_dir).index, steps)


def personal_forecast(
    spark: SparkSession, data_dir: str, steps: int = forecast.HORIZON
) -> DataFrame:
    """Write each card's seasonal forecast and 95% interval, or a flat forecast if no model fits."""
    index = Dataset(spark, data_dir).index
    return forecasts.write_forecast(
        index, new_work_folder(spark, "personal_forecast"), steps
    )


def history_with_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine each card's index history and forecast interval into one timeline."""
    index = Dataset(spark, data_dir).index
    return timeline.build_timeline(index, forecast.seasonal_forecast(index))


def forecast_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute chart bounds for each card's history and forecast interval, padded by 10%."""
    index = Dataset(spark, data_dir).index
    return timeline.compute_chart_bounds(index, forecast.seasonal_forecast(index))


def sarima_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save each card's seasonal model for inspection and reuse."""
    index = Dataset(spark, data_dir).index
    return forecasts.write_models(index, new_work_folder(spark, "sarima_coefficients"))


def sarima_likelihood_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-card coefficients and forecast intervals by unconstrained maximum likelihood."""
    return forecast.likelihood_forecast(Dataset(spark, data_dir).index)


def forecast_from_coefficients(
    spark: SparkSession,
    data_dir: str,
    phi: float = 0.5,
    theta: float = 0.3,
    seasonal_theta: float = -0.6,
) -> DataFrame:
    """Forecast every card with the given coefficients, without fitting."""
    return forecast.forecast_with(
        Dataset(spark, data_dir).index, (phi, theta, seasonal_theta)
    )


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each card's forecast on a holdout year and compare it with the flat baseline."""
    return forecast.backtest(Dataset(spark, data_dir).index)


def forecast_accuracy_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report error and interval coverage on the holdout year by forecast horizon."""
    return forecast.accuracy_by_horizon(Dataset(spark, data_dir).index)


def pooled_sarima(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit pooled coefficients across all cards as a stable default for short histories."""
    return pooled.fit_pooled_model(Dataset(spark, data_dir).index)


def short_history_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast cards with 6 to 27 months of history using the pooled seasonal model."""
    data = Dataset(spark, data_dir)
    return short_histories.forecast_short_histories(data.spending, data.prices)


def basket_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write bucket price forecasts and value every basket at the forecast prices."""
    data = Dataset(spark, data_dir)
    price_forecast = forecasts.write_price_forecast(
        data.prices, new_work_folder(spark, "price_forecast")
    )
    return forecast.basket_forecast(data.spending, price_forecast)
