"""Seasonal forecasts for cards with too little history to fit a per-card model."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, explode, lit, months_between, when

from basketindex.functions.buckets import bucket_count
from basketindex.operators import forecast
from basketindex.operators.index import index_value, compute_indexed_months
from basketindex.operators.pooled import pooled_coefficients
from basketindex.operators.prices import with_prices
from basketindex.operators.series import build_filled_series
from basketindex.operators.spending import aggregate_card_months
from basketindex.sources.workspace import materialize

# A likelihood fit excludes the first 27 months as burn-in.
MAX_MONTHS = 27


def forecast_short_histories(
    spending: DataFrame,
    prices: DataFrame,
    steps: int = forecast.HORIZON,
    confidence_level: float = forecast.CONFIDENCE_LEVEL,
) -> DataFrame:
    """Forecast cards with 6 to 27 months of history using coefficients pooled across all cards.

    A fixed basket can be priced before its card existed, so the history is first backfilled with
    every earlier month in which the whole basket has prices. ``model_months`` is the resulting
    length. If it is at least 17 and pooled coefficients are available, ``method`` is ``pooled``.
    Otherwise it is ``naive_fallback``, with a flat forecast and null coefficients.
    """
    index = materialize(
        compute_indexed_months(aggregate_card_months(spending), prices).select(
            "cc_num", "month", "personal_cpi", "basket"
        )
    )
    card_window = Window.partitionBy("cc_num")
    first_month = F.min("month").over(card_window)
    last_month = F.max("month").over(card_window)
    short_histories = index.withColumns(
        {
            "first_month": first_month,
            "own_months": months_between(last_month, first_month).cast("bigint") + 1,
        }
    ).filter(col("own_months").between(forecast.MIN_ROUTED_MONTHS, MAX_MONTHS))

    priced_months = prices.select(collect_set("month")).scalar()
    candidate_months = short_histories.filter("month = first_month").withColumn(
        "month", explode(priced_months)
    )
    backfilled = (
        with_prices(candidate_months.filter("month < first_month"), prices)
        .filter(bucket_count("basket.{b} IS NOT NULL AND price.{b} IS NULL") == 0)
        .withColumn("personal_cpi", index_value())
    )
    card_series = build_filled_series(
        short_histories.unionByName(backfilled.drop("price")), "own_months"
    )

    coefficients = pooled_coefficients(index)
    has_model = col("model").isNotNull()
    named_coefficients = zip(
        forecast.COEFFICIENTS, coefficients or [None] * len(forecast.COEFFICIENTS)
    )
    return forecast.continue_series(
        card_series, coefficients, steps, confidence_level
    ).select(
        "cc_num",
        "month",
        col("own_months").alias("n_months"),
        col("n_months").alias("model_months"),
        when(has_model, "pooled").otherwise("naive_fallback").alias("method"),
        *(
            when(has_model, lit(value).cast("double")).alias(name)
            for name, value in named_coefficients
        ),
        "forecast",
        "lower",
        "upper",
    )
