"""Combine each card's index history and forecast into a single timeline."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, least, when


def filter_future_forecast(forecast: DataFrame, index: DataFrame) -> DataFrame:
    """Filter a possibly stale forecast to rows after each card's ``last_month`` in the index."""
    last_months = index.groupBy("cc_num").agg(F.max("month").alias("last_month"))
    return forecast.join(last_months, "cc_num").filter("month > last_month")


def union_index_and_forecast(
    index: DataFrame, forecast: DataFrame, *extra_cols: str
) -> DataFrame:
    """Union index and forecast rows, labelling the source of each in ``kind``."""
    history_rows = index.selectExpr(
        "cc_num", "month", "'history' AS kind", "personal_cpi"
    )
    forecast_rows = forecast.selectExpr(
        "cc_num",
        "month",
        "'forecast' AS kind",
        "forecast",
        "lower",
        "upper",
        *extra_cols
    )
    return history_rows.unionByName(forecast_rows, allowMissingColumns=True)


def build_timeline(index: DataFrame, forecast: DataFrame) -> DataFrame:
    """Build a timeline for each card that has both a history and a forecast beyond it."""
    card_window = Window.partitionBy("cc_num")
    last_history_month = F.max(when(col("kind") == "history", col("month"))).over(
        card_window
    )
    return (
        union_index_and_forecast(index, forecast)
        .withColumns(
            {
                "last_history": last_history_month,
                "last_month": F.max("month").over(card_window),
            }
        )
        .filter(
            "last_month > last_history AND (kind = 'history' OR month > last_history)"
        )
        .drop("last_history", "last_month")
    )


def compute_chart_bounds(
    index: DataFrame, forecast: DataFrame, padding: float = 0.1
) -> DataFrame:
    """Compute the month and value axis limits for each card's forecast chart."""
    y_min = least("history_low", "band_low")
    y_max = greatest("history_high", "band_high")
    margin = padding * (y_max - y_min)
    return (
        build_timeline(index, forecast)
        .groupBy("cc_num")
        .agg(
            expr("min(month) AS first_month"),
            expr("max(month) AS last_month"),
            expr("min(personal_cpi) AS history_low"),
            expr("max(personal_cpi) AS history_high"),
            expr("min(lower) AS band_low"),
            expr("max(upper) AS band_high"),
        )
        .withColumns({"low": y_min - margin, "high": y_max + margin})
    )
