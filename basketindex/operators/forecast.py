"""Seasonal forecasts of each card's index.

Gap filling, routing, naive forecasts and prediction intervals run in Spark SQL. Only series that
need a model are sent to Python, where fitting is vectorised over thousands of cards per Arrow
batch.
"""

from collections.abc import Sequence
from functools import partial
from statistics import NormalDist

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    lit,
    months_between,
    size,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from basketindex.functions.buckets import bucket_sum
from basketindex.functions.lookups import constant_array
from basketindex.models import likelihood, sarima
from basketindex.models.batches import Estimator, estimate
from basketindex.operators.baskets import basket_state
from basketindex.operators.prices import with_prices
from basketindex.operators.series import (
    build_filled_series,
    forward_fill,
    summarise_history,
)
from basketindex.skew import shuffle_partitions

HORIZON = 12
CONFIDENCE_LEVEL = 0.95

# Series shorter than this after gap filling are not routed to the model.
MIN_ROUTED_MONTHS = 6

COEFFICIENTS = ("phi", "theta", "seasonal_theta")
_FORECAST_COLUMNS = ("cc_num", "month", "horizon", "forecast", "lower", "upper")
_PATH_FIELDS = ("mean", "error")
_FIELD_TYPES = {
    **dict.fromkeys(_PATH_FIELDS, pa.list_(pa.float64())),
    "converged": pa.bool_(),
}

# Estimator name -> (forecast function, minimum history in months).
ESTIMATORS = {
    "least_squares": (sarima.forecast, sarima.MIN_MONTHS),
    "likelihood": (likelihood.settled_forecast, likelihood.min_months()),
}
DEFAULT_ESTIMATOR = "least_squares"


def _model_column(
    estimator: Estimator,
    fields: Sequence[str],
    min_months: int,
    coefficients: Column | None = None,
) -> Column:
    """Return a struct of the estimator's ``fields``; null below ``min_months`` or if the fit fails.

    Passing ``coefficients`` skips fitting. Rows with an empty coefficient array get a null struct.
    """
    is_eligible = col("n_months") >= min_months
    inputs = ["series"]
    if coefficients is not None:
        is_eligible = is_eligible & (size(coefficients) > 0)
        inputs = ["series", coefficients.alias("given")]
    result_type = pa.struct(
        {name: _FIELD_TYPES.get(name, pa.float64()) for name in fields}
    )

    @arrow_udf(from_arrow_type(result_type))
    def seasonal_model(cards: pa.Array) -> pa.Array:
        return estimate(cards, estimator, result_type)

    return seasonal_model(when(is_eligible, struct(*inputs)))


def _series_with_min_history(index: DataFrame) -> DataFrame:
    return build_filled_series(index).where(col("n_months") >= sarima.MIN_MONTHS)


def _explode_future_months(cards: DataFrame, steps: int) -> DataFrame:
    if steps < 1:
        raise ValueError(f"the horizon must be at least 1 month, not {steps}")
    exploded = cards.withColumn("horizon", expr(f"explode(sequence(1L, {steps:d}))"))
    return exploded.withColumn("month", expr("add_months(last_month, int(horizon))"))


def _with_prediction_interval(cards: DataFrame, steps: int, level: float) -> DataFrame:
    """Expand ``model`` into monthly forecasts and intervals, using ``last_cpi`` if it is null."""
    if not 0 < level < 1:
        raise ValueError(f"the level of a band lies between 0 and 1, not {level}")
    z_score = round(NormalDist().inv_cdf((1 + level) / 2), 6)
    point_forecast = "coalesce(model.mean[horizon - 1], last_cpi)"
    margin = f"coalesce({z_score}D * model.error[horizon - 1], 0)"
    return _explode_future_months(cards, steps).selectExpr(
        "*",
        f"{point_forecast} AS forecast",
        f"{point_forecast} - {margin} AS lower",
        f"{point_forecast} + {margin} AS upper",
    )


def _forecast_series(
    cards: DataFrame,
    steps: int,
    level: float,
    min_months: int,
    estimator: str = DEFAULT_ESTIMATOR,
) -> DataFrame:
    if estimator not in ESTIMATORS:
        raise ValueError(
            f"the estimator is one of {', '.join(ESTIMATORS)}, not {estimator!r}"
        )
    forecast_fn, min_fit_months = ESTIMATORS[estimator]
    model = _model_column(
        partial(forecast_fn, steps=steps), _PATH_FIELDS, max(min_months, min_fit_months)
    )
    method = f"""CASE WHEN n_months < {min_months:d} THEN 'naive'
                      WHEN model IS NULL THEN 'naive_fallback' ELSE 'sarima' END"""
    return _with_prediction_interval(
        cards.withColumn("model", model), steps, level
    ).withColumn("method", expr(method))


def route(index: DataFrame, min_months: int = MIN_ROUTED_MONTHS) -> DataFrame:
    """Summarise each card's history and choose a forecast method from its gap-filled length."""
    method = when(col("n_months") < min_months, "naive").otherwise("sarima")
    return summarise_history(index).withColumn("route", method)


def flat_forecast(index: DataFrame, steps: int = HORIZON) -> DataFrame:
    """Return a naive forecast that repeats each card's last value, with a zero-width interval."""
    forecast_exprs = (f"last_cpi AS {name}" for name in ("forecast", "lower", "upper"))
    return _explode_future_months(summarise_history(index), steps).selectExpr(
        "cc_num", "month", "horizon", *forecast_exprs
    )


def seasonal_forecast(
    index: DataFrame,
    steps: int = HORIZON,
    level: float = CONFIDENCE_LEVEL,
    min_months: int = MIN_ROUTED_MONTHS,
    estimator: str = DEFAULT_ESTIMATOR,
) -> DataFrame:
    """Fit a separate model per card using one of ``ESTIMATORS``, and forecast from it.

    ``method`` is ``sarima`` for a model forecast, ``naive`` below ``min_months``, or
    ``naive_fallback`` if the fit fails, does not converge or has too little history. Both naive
    methods repeat the last value. Least squares needs 17 months and maximum likelihood needs 31.
    """
    return _forecast_series(
        build_filled_series(index), steps, level, min_months, estimator
    ).select(
        "cc_num",
        "month",
        "forecast",
        "lower",
        "upper",
        "method",
        "n_months",
        "last_cpi",
    )


def fit_models(index: DataFrame) -> DataFrame:
    """Return fitted coefficients and fit statistics for each card with enough history.

    ``sse`` is the sum of squared residuals and ``sse_zero`` is that sum with all coefficients set
    to 0. A card whose fit fails keeps its row, with nulls.
    """
    fields = (*COEFFICIENTS, "sse", "sse_zero")
    model = _model_column(partial(sarima.forecast, steps=1), fields, sarima.MIN_MONTHS)
    return (
        _series_with_min_history(index)
        .withColumn("model", model)
        .select("cc_num", "n_months", "model.*")
    )


def continue_series(
    cards: DataFrame,
    coefficients: Column | Sequence[float] | None,
    steps: int,
    level: float,
) -> DataFrame:
    """Forecast each row of :func:`build_filled_series` using fixed ``coefficients``.

    Without coefficients or with too few months, ``model`` is null and the forecast is naive.
    """
    if not isinstance(coefficients, Column):
        coefficients = constant_array(coefficients or (), "double")
    model = _model_column(
        partial(sarima.forecast, steps=steps),
        _PATH_FIELDS,
        sarima.MIN_MONTHS,
        coefficients,
    )
    return _with_prediction_interval(cards.withColumn("model", model), steps, level)


def forecast_with(
    index: DataFrame,
    coefficients: Sequence[float],
    steps: int = HORIZON,
    level: float = CONFIDENCE_LEVEL,
) -> DataFrame:
    """Forecast each card with enough history using a shared phi, theta and seasonal_theta."""
    return continue_series(
        _series_with_min_history(index), coefficients, steps, level
    ).select(*_FORECAST_COLUMNS)


def forecast_with_models(
    index: DataFrame,
    models: DataFrame,
    default: Sequence[float] | None,
    steps: int = HORIZON,
    level: float = CONFIDENCE_LEVEL,
) -> DataFrame:
    """Forecast each card from its stored coefficients, without refitting.

    Cards with coefficients in ``models`` (from :func:`fit_models`) have ``method`` ``own``. Other
    cards use the ``default`` coefficients, such as the pooled ones, and have ``method``
    ``default``. Cards with neither, or with fewer than 17 months, get a naive forecast and have
    ``method`` ``naive_fallback``.
    """
    fitted = models.dropna(subset=COEFFICIENTS)
    stored = fitted.select("cc_num", array(*COEFFICIENTS).alias("own"))
    cards = build_filled_series(index).join(stored, "cc_num", "left")
    coefficients = coalesce("own", constant_array(default or (), "double"))
    method = "if(model IS NULL, 'naive_fallback', if(own IS NULL, 'default', 'own')) AS method"
    return continue_series(cards, coefficients, steps, level).selectExpr(
        *_FORECAST_COLUMNS, method
    )


def likelihood_forecast(
    index: DataFrame,
    steps: int = HORIZON,
    level: float = CONFIDENCE_LEVEL,
    burn_in: int = likelihood.BURN_IN,
) -> DataFrame:
    """Forecast each card by unconstrained maximum likelihood and include the fitted model.

    The likelihood excludes the first ``burn_in`` months and needs four more, one per parameter.
    The default of 27 is standard for diffuse initialisation; the minimum of 14 allows fitting
    cards with at least 18 months. Shorter histories and failed fits use the naive methods of
    :func:`seasonal_forecast`.

    The coefficients are unbounded, so the forecast can diverge when ``is_stationary`` is false,
    and the likelihood can increase indefinitely, in which case ``converged`` is false. Fitting
    dominates the cost, so the cards are repartitioned first.
    """
    model_fields = (*COEFFICIENTS, "variance", "log_likelihood", "converged")
    estimator = partial(likelihood.forecast, steps=steps, burn_in=burn_in)
    cards = (
        build_filled_series(index)
        .repartition(shuffle_partitions(index.sparkSession), "cc_num")
        .withColumn(
            "model",
            _model_column(
                estimator,
                (*model_fields, *_PATH_FIELDS),
                likelihood.min_months(burn_in),
            ),
        )
    )
    return _with_prediction_interval(cards, steps, level).selectExpr(
        *_FORECAST_COLUMNS,
        f"""CASE WHEN model IS NOT NULL THEN 'likelihood'
                 WHEN n_months < {MIN_ROUTED_MONTHS} THEN 'naive'
                 ELSE 'naive_fallback' END AS method""",
        "n_months",
        *(f"model.{name}" for name in model_fields),
        "abs(model.phi) < 1 AS is_stationary",
    )


def _held_out_forecasts(
    index: DataFrame, holdout_months: int, min_months: int, level: float
) -> DataFrame:
    """Forecast the holdout period of each card with enough history and add the ``actual`` value.

    Models are trained on the preceding months. Forward-filled holdout months have no actual value
    and are dropped.
    """
    months_sql = "sort_array(collect_list(struct(month, personal_cpi, is_filled)))"
    training = (
        forward_fill(index)
        .groupBy("cc_num")
        .agg(
            expr(f"{months_sql} AS months"),
            expr(f"int(count(*)) - {holdout_months:d} AS n_months"),
        )
        .where(col("n_months") >= max(min_months - holdout_months, 1))
        .selectExpr(
            "cc_num",
            "n_months",
            "element_at(months, n_months).month AS last_month",
            "element_at(months, n_months).personal_cpi AS last_cpi",
            "slice(months.personal_cpi, 1, n_months) AS series",
            f"slice(months, n_months + 1, {holdout_months:d}) AS unseen",
        )
    )
    return (
        _forecast_series(training, holdout_months, level, MIN_ROUTED_MONTHS)
        .where("NOT unseen[horizon - 1].is_filled")
        .withColumn("actual", expr("unseen[horizon - 1].personal_cpi"))
    )


def _scores() -> list[Column]:
    return [
        expr("count(*) AS scored_months"),
        expr("avg(abs(actual - last_cpi)) AS flat_mae"),
        expr("avg(abs(actual - forecast)) AS model_mae"),
        expr("count_if(actual BETWEEN lower AND upper) AS covered"),
        expr("avg(upper - lower) AS mean_width"),
    ]


def backtest(
    index: DataFrame,
    holdout_months: int = HORIZON,
    min_months: int = 48,
    level: float = CONFIDENCE_LEVEL,
) -> DataFrame:
    """Score each card's forecast of its last ``holdout_months``, trained on data up to ``origin``.

    ``flat_mae`` is the error of the naive baseline, which repeats the value at ``origin``.
    """
    predictions = _held_out_forecasts(index, holdout_months, min_months, level)
    return predictions.groupBy("cc_num", col("last_month").alias("origin")).agg(
        *_scores()
    )


def accuracy_by_horizon(
    index: DataFrame,
    holdout_months: int = HORIZON,
    min_months: int = 48,
    level: float = CONFIDENCE_LEVEL,
) -> DataFrame:
    """Compute the :func:`backtest` metrics across all cards, grouped by forecast horizon."""
    predictions = _held_out_forecasts(index, holdout_months, min_months, level)
    return predictions.groupBy("horizon").agg(*_scores())


def price_forecast(prices: DataFrame, steps: int = HORIZON) -> DataFrame:
    """Forecast each bucket's price for the months after the latest month in ``prices``.

    Each bucket is modelled like a card. Series that end early are forecast further ahead, so all
    buckets cover the same months.
    """
    last_months = prices.groupBy("category").agg(F.max("month").alias("last_month"))
    latest_month, max_lag = last_months.selectExpr(
        "max(last_month)",
        "coalesce(int(months_between(max(last_month), min(last_month))), 0)",
    ).first()
    bucket_series = prices.selectExpr(
        "category AS cc_num", "month", "cpi_index AS personal_cpi"
    )
    months_ahead = months_between("month", lit(latest_month).cast("date"))
    return (
        seasonal_forecast(bucket_series, steps + max_lag)
        .where(months_ahead.between(1, steps))
        .selectExpr(
            "cc_num AS category",
            "month",
            "forecast AS cpi_index",
            "lower",
            "upper",
            "method",
        )
    )


def basket_forecast(spending: DataFrame, future_prices: DataFrame) -> DataFrame:
    """Value each basket at forecast prices, without requiring an index history for the card.

    ``coverage`` is the share of the basket that has a forecast price.
    """
    future_months = future_prices.select(collect_set("month")).scalar()
    months = basket_state(spending).withColumn("month", explode(future_months))
    base_spend = bucket_sum("base_buckets.{b}")
    priced_spend = bucket_sum("if(price.{b} IS NOT NULL, base_buckets.{b}, NULL)")
    return (
        with_prices(months, future_prices)
        .where(priced_spend > 0)
        .select(
            "cc_num",
            "month",
            (priced_spend / base_spend).alias("coverage"),
            (bucket_sum("base_buckets.{b} * price.{b}") / base_spend).alias("forecast"),
        )
    )
