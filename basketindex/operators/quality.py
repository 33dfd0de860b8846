"""Data quality checks for the index: missing prices, sparse baskets and dirty input."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, least, lit, try_divide, when

from basketindex.functions.buckets import (
    bucket_count,
    explode_buckets,
    bucket_sum,
    bucket_struct,
)
from basketindex.functions.lookups import map_lookup
from basketindex.functions.months import calendar_window
from basketindex.functions.numbers import is_positive
from basketindex.operators.index import (
    compute_indexed_months,
    compute_monthly_values,
    with_basket,
)
from basketindex.operators.spending import aggregate_card_months
from basketindex.skew import aggregate_high_cardinality, sketch_merge_key
from basketindex.taxonomy import CODE_TO_FINE_CATEGORY


def find_price_gaps(spending: DataFrame, prices: DataFrame) -> DataFrame:
    """Find missing prices that cause understated or missing index values; count affected cards."""
    bucket_rows = explode_buckets(basket_share="basket.{b}", cpi_index="price.{b}")
    return (
        compute_monthly_values(aggregate_card_months(spending), prices)
        .select("month", "priced_buckets", bucket_rows)
        .filter("basket_share IS NOT NULL AND cpi_index IS NULL")
        .groupBy("category", "month")
        .agg(
            expr("count(*) AS cards"),
            expr("avg(basket_share) AS mean_share"),
            expr("count_if(priced_buckets = 0) AS cards_without_index"),
        )
    )


def index_coverage(spending: DataFrame, prices: DataFrame) -> DataFrame:
    """Return each index value with its basket's priced share and a coverage-adjusted value."""
    coverage = bucket_sum("if(price.{b} IS NOT NULL, basket.{b}, NULL)")
    return compute_indexed_months(aggregate_card_months(spending), prices).select(
        "cc_num",
        "month",
        "personal_cpi",
        bucket_count("basket.{b} IS NOT NULL").alias("basket_buckets"),
        "priced_buckets",
        coverage.alias("coverage"),
        try_divide(bucket_sum("basket.{b} * price.{b}"), coverage).alias(
            "rescaled_cpi"
        ),
    )


def basket_quality(spending: DataFrame) -> DataFrame:
    """Report each fixed basket's base-month sample size and the share of later spend outside it.

    ``spending`` must have one row per purchase. Purchase days are stored in a bitmask per month,
    which gives an exact distinct count without a second shuffle.
    """
    card_months = aggregate_card_months(
        spending,
        expr("count(*) AS purchases"),
        expr("bit_count(bit_or(shiftleft(1L, day(trans_date)))) AS days"),
    )
    monthly_metrics = with_basket(card_months).withColumns(
        {
            "buckets": bucket_count("spend.{b} IS NOT NULL"),
            "missed": bucket_sum("if(basket.{b} IS NULL, spend.{b}, NULL)"),
            "later": expr("if(month > base_month, total_month, 0)"),
        }
    )
    return monthly_metrics.groupBy("cc_num").agg(
        expr("min(month) AS base_month"),
        expr("min_by(purchases, month) AS base_purchases"),
        expr("bigint(min_by(days, month)) AS base_days"),
        expr("min_by(buckets, month) AS base_buckets"),
        expr("min_by(total_month, month) AS base_spend"),
        expr("sum(later) AS later_spend"),
        expr("try_divide(sum(missed), sum(later)) AS missed_share"),
    )


def basket_drift(spending: DataFrame, window_months: int = 12) -> DataFrame:
    """Measure the drift between each card's trailing spending mix and its fixed basket."""
    trailing_window = calendar_window("cc_num", window_months - 1)
    overlap = bucket_sum(
        "least(coalesce(recent.{b} / trailing_spend, 0), coalesce(basket.{b}, 0))"
    )
    outside_share = bucket_sum("if(basket.{b} IS NULL, recent.{b}, NULL)") / col(
        "trailing_spend"
    )
    return (
        with_basket(aggregate_card_months(spending))
        .withColumns(
            {
                "active_months": expr(f"count(*) OVER {trailing_window}"),
                "recent": bucket_struct(f"sum(spend.{{b}}) OVER {trailing_window}"),
            }
        )
        .withColumn("trailing_spend", bucket_sum("recent.{b}"))
        .select(
            "cc_num",
            "month",
            "active_months",
            "trailing_spend",
            least(overlap, lit(1.0)).alias("overlap"),
            outside_share.alias("outside_share"),
        )
    )


def find_unmapped_codes(transactions: DataFrame) -> DataFrame:
    """Find unmapped category codes and the spend that falls back to the default bucket."""
    purchases = transactions.filter(is_positive("amt"))
    total_spend = purchases.select(F.sum("amt")).scalar()
    return (
        purchases.filter(map_lookup("category", CODE_TO_FINE_CATEGORY).isNull())
        .groupBy(col("category").alias("raw_code"))
        .agg(
            expr("count(*) AS purchases"),
            expr("count(DISTINCT cc_num) AS cards"),
            expr("sum(amt) AS spend"),
            expr("min(trans_date) AS first_seen"),
            expr("max(trans_date) AS last_seen"),
        )
        .withColumn("spend_share", col("spend") / total_spend)
        .select(
            "raw_code",
            "purchases",
            "cards",
            "spend",
            "spend_share",
            "first_seen",
            "last_seen",
        )
    )


def find_duplicate_transactions(transactions: DataFrame) -> DataFrame:
    """Find duplicate transactions and the excess spend they add."""
    excess_spend = when(is_positive("amt"), expr("(copies - 1) * amt")).otherwise(0.0)
    return (
        aggregate_high_cardinality(
            transactions,
            ["trans_date", "cc_num", "category", "amt"],
            expr("count(*) AS copies"),
            expr("min(loaded_at) AS first_loaded"),
            expr("max(loaded_at) AS last_loaded"),
        )
        .filter("copies > 1")
        .withColumn("excess_spend", excess_spend)
    )


def heavy_cards(transactions: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find cards with at least ``min_share`` of all rows, such as shared accounts or placeholders.

    A single scan builds a fixed-size frequent-items sketch, avoiding a shuffle by card. The sketch
    overestimates a card's share by less than ``min_share / 4``. Every card at or above
    ``min_share`` is reported, and none below ``min_share / 2``.
    """
    if not 0 < min_share <= 1:
        raise ValueError(f"share must be above 0 and at most 1, not {min_share}")
    max_items_tracked = math.ceil(10 / min_share)
    top_k = math.ceil(2 / min_share)
    partial_sketches = (
        transactions.select("cc_num", sketch_merge_key())
        .groupBy("lane")
        .agg(
            expr(f"approx_top_k_accumulate(cc_num, {max_items_tracked}) AS sketch"),
            expr("count(*) AS lane_rows"),
        )
    )
    # Grouping by a constant skips empty partitions, on which approx_top_k_combine fails.
    return (
        partial_sketches.groupBy(lit("all"))
        .agg(
            expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
            expr("sum(lane_rows) AS total_rows"),
        )
        .selectExpr(f"inline(approx_top_k_estimate(sketch, {top_k}))", "total_rows")
        .toDF("cc_num", "row_estimate", "total_rows")
        .filter(col("row_estimate") >= 0.75 * min_share * col("total_rows"))
    )
