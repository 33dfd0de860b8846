"""Per-card inflation metrics derived from the personal CPI."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, expr, lead, row_number, year

from basketindex.functions.buckets import explode_buckets
from basketindex.functions.months import lag_months
from basketindex.functions.numbers import percent_change
from basketindex.operators.index import compute_indexed_months
from basketindex.operators.prices import with_headline, with_prices
from basketindex.operators.spending import aggregate_card_months

# Rate differences below this threshold, in percentage points, are floating-point noise.
_RATE_TOLERANCE = 1e-11


def _with_headline_rate(
    df: DataFrame, prices: DataFrame, months: int, output_col: str
) -> DataFrame:
    df = with_headline(df, prices, "headline_now")
    df = with_headline(df, prices, "headline_then", add_months("month", -months))
    rate = percent_change("headline_now", "headline_then")
    return df.withColumn(output_col, rate).drop("headline_now", "headline_then")


def with_rates(index: DataFrame) -> DataFrame:
    """Add month-over-month (``mom_pct``) and year-over-year (``yoy_pct``) inflation rates.

    A rate is null if the card has no index value exactly 1 or 12 months earlier, respectively.
    """
    return index.withColumns(
        {
            "mom_pct": percent_change("personal_cpi", lag_months("personal_cpi", 1)),
            "yoy_pct": percent_change("personal_cpi", lag_months("personal_cpi", 12)),
        }
    )


def inflation_rates(index: DataFrame, prices: DataFrame) -> DataFrame:
    """Return each card's monthly and yearly inflation rates with the yearly headline rate."""
    return _with_headline_rate(with_rates(index), prices, 12, "headline_yoy_pct")


def headline_sensitivity(
    index: DataFrame, prices: DataFrame, min_pairs: int = 6
) -> DataFrame:
    """Regress each card's monthly inflation rate on the headline rate using least squares."""
    rate_pairs = _with_headline_rate(
        with_rates(index), prices, 1, "x"
    ).withColumnRenamed("mom_pct", "y")
    x_varies, y_varies = (
        f"max({col_name}) - min({col_name}) > {_RATE_TOLERANCE}" for col_name in "xy"
    )
    correlation = "try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))"
    return (
        rate_pairs.filter("x IS NOT NULL AND y IS NOT NULL")
        .groupBy("cc_num")
        .agg(
            expr("count(*) AS pairs"),
            expr(f"if({x_varies}, regr_slope(y, x), NULL) AS slope"),
            expr(f"if({x_varies}, regr_intercept(y, x), NULL) AS intercept"),
            expr(f"if({x_varies} AND {y_varies}, {correlation}, NULL) AS correlation"),
        )
        .filter(col("pairs") >= min_pairs)
    )


def inflation_drivers(spending: DataFrame, prices: DataFrame) -> DataFrame:
    """Rank each card's basket buckets by index points contributed over its latest 12 months."""
    card_window = Window.partitionBy("cc_num")
    latest_months = (
        compute_indexed_months(aggregate_card_months(spending), prices)
        .withColumn("next_month", lead("month").over(card_window.orderBy("month")))
        .filter("next_month IS NULL")
    )
    bucket_rows = explode_buckets(
        basket_share="basket.{b}", price_change="price.{b} - year_before.{b}"
    )
    rank = row_number().over(
        card_window.orderBy(F.round("points", 9).desc(), "category")
    )
    return (
        with_prices(latest_months, prices, "year_before", add_months("month", -12))
        .select("cc_num", "month", bucket_rows)
        .withColumn("points", expr("basket_share * price_change"))
        .filter("points IS NOT NULL")
        .withColumn("place", rank.cast("bigint"))
    )


def real_spend(spending: DataFrame, prices: DataFrame) -> DataFrame:
    """Deflate each card's annual spend by its personal CPI and by the headline CPI.

    Only months with both indexes are included, so all three sums cover the same purchases.
    """
    return (
        with_headline(
            compute_indexed_months(aggregate_card_months(spending), prices), prices
        )
        .filter("personal_cpi > 0 AND cpi_index IS NOT NULL")
        .groupBy("cc_num", year("month").alias("spend_year"))
        .agg(
            expr("count(*) AS usable_months"),
            expr("sum(total_month) AS nominal_spend"),
            expr("sum(total_month * 100 / personal_cpi) AS real_spend"),
            expr("sum(total_month * 100 / cpi_index) AS headline_real_spend"),
        )
    )
