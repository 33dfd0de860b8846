"""Reporting tables for the dashboard and its charts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    asc,
    broadcast,
    col,
    count,
    desc,
    expr,
    lit,
    min_by,
    row_number,
    size,
    sort_array,
    struct,
    xxhash64,
)

from basketindex.functions.buckets import bucket_columns, bucket_struct
from basketindex.functions.months import month_of, months_until_next_row
from basketindex.operators.index import personal_index
from basketindex.operators.prices import with_headline
from basketindex.operators.spending import monthly_weights
from basketindex.skew import top_n_per_group, with_global_row_number


def compare_to_headline(index: DataFrame, prices: DataFrame) -> DataFrame:
    """Align personal and headline CPI over each card's date range, without filling missing values."""
    calendar = (
        index.withColumn("stretch", months_until_next_row("cc_num"))
        .selectExpr(
            "cc_num", "month AS indexed", "personal_cpi", "explode(stretch) AS month"
        )
        .selectExpr(
            "cc_num", "month", "if(month = indexed, personal_cpi, NULL) AS personal_cpi"
        )
    )
    return with_headline(calendar, prices).filter(
        "coalesce(personal_cpi, cpi_index) IS NOT NULL"
    )


def weight_aggregates(combine: str = "mean") -> list[Column]:
    """Build one aggregate expression per bucket over a card-month's weights."""
    if combine not in ("mean", "sum"):
        raise ValueError(f"combine must be 'mean' or 'sum', not {combine!r}")
    return bucket_columns(f"{combine}(if(category = {{bucket}}, weight, NULL))")


def weights_pivot(
    weights: DataFrame, combine: str = "mean", fill: float | None = None
) -> DataFrame:
    """Pivot each card's weights to a month-by-bucket matrix, replacing nulls with ``fill`` if set.

    The dashboard shows the ``mean`` over a bucket's fine categories, so its rows can add up to
    less than 1. With ``sum`` they add up to 1.
    """
    pivoted = weights.groupBy("cc_num", "month").agg(*weight_aggregates(combine))
    return pivoted if fill is None else pivoted.fillna(fill)


def card_buckets(spending: DataFrame) -> DataFrame:
    """Return the sorted buckets each card has spent in, used as options for what-if price shocks."""
    bucket_names = array(*bucket_columns("if(bought.{b}, {bucket}, NULL)"))
    return (
        spending.groupBy("cc_num")
        .agg(bucket_struct("bool_or(category = {bucket})").alias("bought"))
        .select("cc_num", sort_array(array_compact(bucket_names)).alias("categories"))
        .withColumn("bucket_count", size("categories").cast("bigint"))
    )


def card_ordinals(cards: DataFrame) -> DataFrame:
    """Assign each distinct card a zero-based ``user_id`` in lexicographic order.

    The IDs are used to label output without exposing card numbers.
    """
    return with_global_row_number(
        cards.select("cc_num").distinct(), ["cc_num"], "user_id"
    )


def default_card(cards: DataFrame) -> str | None:
    """Return the default selection: the lexicographically smallest card, or None if empty."""
    return cards.agg(F.min("cc_num")).first()[0]


def pick_card(cards: DataFrame, seed: int = 42) -> DataFrame:
    """Return the distinct card count, the default card and one sampled uniformly using ``seed``."""
    sample_key = struct(xxhash64(lit(seed).cast("bigint"), "cc_num"), "cc_num")
    return (
        cards.select("cc_num")
        .distinct()
        .agg(
            count("*").alias("cards"),
            F.min("cc_num").alias("default_card"),
            min_by("cc_num", sample_key).alias("random_card"),
        )
        .filter("cards > 0")
    )


def filter_by_card(df: DataFrame, card_number: str | None) -> DataFrame:
    """Filter to one card by exact string match; the predicate is pushed down to the Parquet scan."""
    return df.filter(col("cc_num") == lit(card_number).cast("string"))


def card_statement(
    purchases: DataFrame, prices: DataFrame, card_number: str | None
) -> DataFrame:
    """Return one card's purchases, numbered chronologically, with their monthly weight and index.

    A placeholder card number may have billions of rows, so numbering uses a distributed sort.
    The weights and index have at most a dozen rows per calendar month and are broadcast.
    """
    card_purchases = with_global_row_number(
        filter_by_card(purchases, card_number),
        ["trans_date", "category", "spend"],
        "seq",
        1,
    )
    weights = monthly_weights(card_purchases)
    weight_lookup = weights.selectExpr("month AS line_month", "fine_category", "weight")
    index = personal_index(weights, prices).drop("cc_num")
    return (
        card_purchases.withColumn("month", month_of("trans_date"))
        .join(
            broadcast(weight_lookup),
            expr("month = line_month AND category <=> fine_category"),
        )
        .join(broadcast(index), "month", "left")
        .select(
            "cc_num", "seq", "trans_date", "category", "spend", "weight", "personal_cpi"
        )
    )


def purchase_preview(
    purchases: DataFrame, limit: int = 50, latest: bool = False
) -> DataFrame:
    """Return each card's earliest (or ``latest``) purchases, breaking ties by category, then spend."""
    date_order = desc("trans_date") if latest else asc("trans_date")
    preview = top_n_per_group(
        purchases, "cc_num", [date_order, "category", "spend"], limit, "seq"
    )
    return preview.select("cc_num", "seq", "trans_date", "category", "spend")


def ordered_index(index: DataFrame) -> DataFrame:
    """Sort the index by card and month, adding global and per-card row numbers."""
    card_seq = row_number().over(Window.partitionBy("cc_num").orderBy("month"))
    numbered = index.withColumn("card_seq", card_seq.cast("bigint"))
    return with_global_row_number(numbered, ["cc_num", "month"], "seq", 1).select(
        "seq", "cc_num", "month", "card_seq", "personal_cpi"
    )


def card_directory(
    index: DataFrame,
    prices: DataFrame,
    weights: DataFrame,
    forecast: DataFrame,
    purchases: DataFrame,
) -> DataFrame:
    """Return one row per selectable card with its date range, latest CPI values and row counts."""
    directory = index.groupBy("cc_num").agg(
        expr("min(month) AS first_month"),
        expr("max(month) AS last_month"),
        expr("max_by(personal_cpi, month) AS last_cpi"),
        expr("count(*) AS index_rows"),
    )
    row_count_sources = {
        "weight_rows": weights,
        "forecast_rows": forecast,
        "purchase_rows": purchases,
    }
    for count_col, df in row_count_sources.items():
        directory = directory.join(
            df.groupBy("cc_num").agg(count("*").alias(count_col)), "cc_num"
        )
    return with_headline(directory, prices, "headline_cpi", col("last_month")).select(
        "cc_num",
        "first_month",
        "last_month",
        "last_cpi",
        "headline_cpi",
        "index_rows",
        *row_count_sources,
        (col("cc_num") == index.select(F.min("cc_num")).scalar()).alias("is_default"),
    )
