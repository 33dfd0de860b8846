"""Rebase price series, upsert new releases and join prices to card data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import broadcast, col, first, lag

from basketindex.functions.buckets import bucket_struct
from basketindex.functions.numbers import is_positive
from basketindex.taxonomy import BUCKETS, HEADLINE_BUCKET


def rebase(series: DataFrame, by: Sequence[str] = ("category",)) -> DataFrame:
    """Rebase each bucket's prices to 100 in its first month.

    Non-finite and non-positive values are treated as missing. Duplicate prices for a month would
    double-count the bucket in every index, so they raise an error when the result is evaluated.
    """
    series_window = Window.partitionBy(*by).orderBy("month")
    return (
        series.filter(is_positive("obs_value"))
        .withColumnRenamed("obs_month", "month")
        .withColumns(
            {
                "base_month": first("month").over(series_window),
                "base_val": first("obs_value").over(series_window),
                "previous_month": lag("month").over(series_window),
            }
        )
        .filter(
            "assert_true(NOT month <=> previous_month, "
            "concat('bucket ', category, ' has two prices for ', month)) IS NULL"
        )
        .selectExpr(
            *by,
            "month",
            "base_month",
            "base_val",
            "100 * (obs_value / base_val) AS cpi_index"
        )
    )


def pivot_prices(prices: DataFrame, by: Sequence[str] = ("month",)) -> DataFrame:
    """Pivot rebased prices to one row per month, with a ``price`` struct field for each bucket."""
    price_struct = bucket_struct("max(if(category = {bucket}, cpi_index, NULL))")
    return prices.groupBy(*by).agg(price_struct.alias("price"))


def with_prices(
    df: DataFrame,
    prices: DataFrame,
    output_col: str = "price",
    month: Column | None = None,
) -> DataFrame:
    """Add bucket prices as the struct ``output_col``, for each row's month or the given ``month``.

    The lookup table has one fixed-width row per calendar month regardless of data volume, so it
    is always safe to broadcast.
    """
    price_lookup = pivot_prices(prices).toDF("priced_month", output_col)
    join_condition = col("priced_month") == (col("month") if month is None else month)
    return df.join(broadcast(price_lookup), join_condition, "left").drop("priced_month")


def get_bucket_prices(prices: DataFrame) -> DataFrame:
    """Return the five buckets' prices with a broadcast hint (at most five rows per month)."""
    bucket_prices = prices.filter(col("category").isin(*BUCKETS))
    return broadcast(bucket_prices.select("category", "month", "cpi_index"))


def get_headline_index(prices: DataFrame) -> DataFrame:
    """Return the official all-items index (at most one row per month)."""
    return prices.filter(col("category") == HEADLINE_BUCKET).select(
        "month", "cpi_index"
    )


def with_headline(
    df: DataFrame,
    prices: DataFrame,
    output_col: str = "cpi_index",
    month: Column | None = None,
) -> DataFrame:
    """Add the headline CPI for each row's month or the given ``month``; null if missing."""
    headline = get_headline_index(prices).toDF("priced_month", output_col)
    join_condition = col("priced_month") == (col("month") if month is None else month)
    return df.join(broadcast(headline), join_condition, "left").drop("priced_month")


def upsert_prices(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert new and revised prices, setting ``change_kind`` on each row. No rows are deleted."""
    existing = stored.selectExpr(
        "category", "obs_month", "series_id AS old_series", "obs_value AS old_value"
    )
    return existing.join(incoming, ["category", "obs_month"], "full").selectExpr(
        "obs_month",
        "coalesce(series_id, old_series) AS series_id",
        "category",
        "coalesce(obs_value, old_value) AS obs_value",
        "old_value",
        """CASE WHEN old_value IS NULL THEN 'inserted'
                WHEN obs_value != old_value THEN 'updated'
                ELSE 'unchanged' END AS change_kind""",
    )
