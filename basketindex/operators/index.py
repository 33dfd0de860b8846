"""The personal price index: each card's first-month basket valued at official prices.

Three behaviours may look like bugs but are intentional:

- Prices are based at 100 in each bucket's own first month, so an index need not start at 100.
- A missing price lowers the index; the remaining shares are not renormalised.
- A card has an index value only for months in which it made a purchase.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, first

from basketindex.functions.buckets import (
    bucket_count,
    bucket_sum_sql,
    format_bucket_sql,
    bucket_struct,
)
from basketindex.functions.numbers import round_cents_sql
from basketindex.operators.prices import get_bucket_prices, with_prices
from basketindex.operators.spending import expand_basket_by_month, aggregate_card_months


def with_basket(months: DataFrame, key: str = "cc_num") -> DataFrame:
    """Add ``base_month`` and ``basket`` (the first month's spending shares) to each row."""
    window = Window.partitionBy(key).orderBy("month")
    return months.withColumns(
        {
            "base_month": first("month").over(window),
            "basket": first("share").over(window),
        }
    )


def index_value(basket_col: str = "basket", price_col: str = "price") -> Column:
    """Compute the index from spend (or share) and price structs; null if no bucket has both."""
    weight = f"{basket_col}.{{b}}"
    weighted_price = f"{weight} * {price_col}.{{b}}"
    value = f"try_divide({bucket_sum_sql(weighted_price)}, {bucket_sum_sql(weight)})"
    is_priced = " OR ".join(format_bucket_sql(f"{weighted_price} IS NOT NULL"))
    return expr(f"if({is_priced}, {round_cents_sql(value)}, NULL)")


def compute_monthly_values(
    months: DataFrame, prices: DataFrame, key: str = "cc_num"
) -> DataFrame:
    """Compute the basket's value for each month, keeping months that cannot be priced.

    Adds ``base_month``, ``basket``, ``price``, ``priced_buckets`` and ``personal_cpi``.
    """
    return with_prices(with_basket(months, key), prices).withColumns(
        {
            "priced_buckets": bucket_count("basket.{b} * price.{b} IS NOT NULL"),
            "personal_cpi": index_value(),
        }
    )


def compute_indexed_months(
    months: DataFrame, prices: DataFrame, key: str = "cc_num"
) -> DataFrame:
    """Return the rows of :func:`compute_monthly_values` that have an index value."""
    return compute_monthly_values(months, prices, key).filter("priced_buckets > 0")


def personal_index(spending: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute each card's monthly price index.

    Requires one scan and two shuffles, the second over one row per card and month. The only join
    is a broadcast join with prices.
    """
    return compute_indexed_months(aggregate_card_months(spending), prices).select(
        "cc_num", "month", "personal_cpi"
    )


def cards_with_index(spending: DataFrame, prices: DataFrame) -> DataFrame:
    """Find the cards that have an index without building it, in one shuffle of one row per card.

    A bucket is in the basket if its first purchase falls in the card's first month. It yields an
    index value if it has a price in any month in which the card made a purchase.
    """
    return (
        with_prices(spending, prices)
        .groupBy("cc_num")
        .agg(
            F.min("month").alias("base_month"),
            bucket_struct("min(if(category = {bucket}, month, NULL))").alias(
                "first_bought"
            ),
            bucket_struct("bool_or(price.{b} IS NOT NULL)").alias("priced"),
        )
        .filter(bucket_count("first_bought.{b} = base_month AND priced.{b}") > 0)
        .select("cc_num")
    )


def priced_basket(purchases: DataFrame, prices: DataFrame) -> DataFrame:
    """Break down each index value into the contributions of its priced basket items."""
    return (
        expand_basket_by_month(purchases)
        .join(get_bucket_prices(prices), ["category", "month"])
        .select("cc_num", "month", "category", "fine_category", "w0", "cpi_index")
        .withColumn("contribution", expr("w0 * cpi_index"))
    )


def classify_changes(cpi_pairs: DataFrame) -> DataFrame:
    """Keep rows where ``old_cpi`` and ``new_cpi`` differ, labelled inserted, deleted or updated."""
    return cpi_pairs.filter("NOT old_cpi <=> new_cpi").selectExpr(
        "cc_num",
        "month",
        """CASE WHEN old_cpi IS NULL THEN 'inserted'
                WHEN new_cpi IS NULL THEN 'deleted'
                ELSE 'updated' END AS change_kind""",
        "old_cpi",
        "new_cpi",
    )
