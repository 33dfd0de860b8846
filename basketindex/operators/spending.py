"""Derive purchases, monthly spending weights and fixed baskets from transactions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    expr,
    first,
    get,
    lit,
    rank,
)

from basketindex.functions.buckets import explode_buckets, bucket_sum, bucket_struct
from basketindex.functions.lookups import constant_array, map_lookup
from basketindex.functions.months import month_of
from basketindex.functions.numbers import is_finite, is_positive, round_cents_sql
from basketindex.taxonomy import (
    FINE_CATEGORY_TO_BUCKET,
    DEFAULT_BUCKET,
    CODE_TO_FINE_CATEGORY,
)


def categorize(
    transactions: DataFrame, code_to_category: Mapping[str, str] = CODE_TO_FINE_CATEGORY
) -> DataFrame:
    """Filter transactions to purchases and map their raw codes to fine categories.

    Refunds and zero amounts are dropped, not netted. Unknown codes map to a null category.
    """
    return transactions.filter(is_positive("amt")).select(
        "trans_date",
        "cc_num",
        map_lookup("category", code_to_category).alias("category"),
        col("amt").alias("spend"),
    )


def bucketize(
    purchases: DataFrame,
    category_to_bucket: Mapping[str, str] = FINE_CATEGORY_TO_BUCKET,
) -> DataFrame:
    """Add the month and price bucket to produce ``spending``, with one row per purchase."""
    return purchases.withColumns(
        {
            "month": month_of("trans_date"),
            "fine_category": col("category"),
            "category": map_lookup("category", category_to_bucket, DEFAULT_BUCKET),
        }
    )


def map_code_to_bucket(code_col: str) -> Column:
    """Map a raw merchant code column to its price bucket."""
    return map_lookup(
        map_lookup(code_col, CODE_TO_FINE_CATEGORY),
        FINE_CATEGORY_TO_BUCKET,
        DEFAULT_BUCKET,
    )


def category_slot(category_col: str, categories: Sequence[str]) -> Column:
    """Return a fine category's 1-based position in ``categories``, or 0 if unlisted or null."""
    return coalesce(
        array_position(constant_array(categories), col(category_col)), lit(0)
    )


def sum_spend_by_slot(categories: Sequence[str]) -> Column:
    """Aggregate spend per ``slot`` into the ``spends`` array, with null for empty slots.

    One wide row per group shuffles far less than a row per category, and unlike a collected list
    it stays within Spark's fast hash aggregation.
    """
    sums_sql = ", ".join(
        f"sum(if(slot = {slot}, spend, NULL))" for slot in range(len(categories) + 1)
    )
    return expr(f"array({sums_sql}) AS spends")


def aggregate_fine_spend(
    purchases: DataFrame, categories: Sequence[str], *group_cols: Column | str
) -> DataFrame:
    """Aggregate each group's ``total`` spend and its ``spends`` array by fine category slot."""
    with_slots = purchases.withColumn("slot", category_slot("category", categories))
    return with_slots.groupBy(*group_cols).agg(
        expr("sum(spend) AS total"), sum_spend_by_slot(categories)
    )


def _aggregate_monthly_fine_spend(
    purchases: DataFrame, category_to_bucket: Mapping[str, str]
) -> DataFrame:
    return aggregate_fine_spend(
        purchases,
        list(category_to_bucket),
        "cc_num",
        month_of("trans_date").alias("month"),
    )


def _explode_weights(
    monthly_spend: DataFrame, category_to_bucket: Mapping[str, str]
) -> DataFrame:
    exploded = monthly_spend.selectExpr("*", "posexplode(spends) AS (slot, spend)")
    return exploded.filter("spend IS NOT NULL").select(
        "cc_num",
        "month",
        get(
            constant_array([DEFAULT_BUCKET, *category_to_bucket.values()]), "slot"
        ).alias("category"),
        get(constant_array([None, *category_to_bucket]), "slot").alias("fine_category"),
        "spend",
        expr("total AS total_month"),
        expr("spend / total AS weight"),
    )


def monthly_weights(
    purchases: DataFrame,
    category_to_bucket: Mapping[str, str] = FINE_CATEGORY_TO_BUCKET,
) -> DataFrame:
    """Compute spend and share of spend per card, month and fine category in one shuffle.

    ``category`` is the price bucket, so it can repeat within a card's month. Fine categories
    missing from ``category_to_bucket`` are treated as uncategorised.
    """
    return _explode_weights(
        _aggregate_monthly_fine_spend(purchases, category_to_bucket), category_to_bucket
    )


def expand_basket_by_month(
    purchases: DataFrame,
    category_to_bucket: Mapping[str, str] = FINE_CATEGORY_TO_BUCKET,
) -> DataFrame:
    """Repeat each card's fixed basket weights for every month in which it has a purchase."""
    card_window = Window.partitionBy("cc_num").orderBy("month")
    base_month_cols = {
        name: first(name).over(card_window) for name in ("spends", "total")
    }
    weights = _explode_weights(
        _aggregate_monthly_fine_spend(purchases, category_to_bucket).withColumns(
            base_month_cols
        ),
        category_to_bucket,
    )
    return weights.selectExpr(
        "cc_num", "month", "category", "fine_category", "weight AS w0"
    )


def base_month(weights: DataFrame) -> DataFrame:
    """Return each card's first month with a purchase."""
    return weights.groupBy("cc_num").agg(F.min("month").alias("month"))


def base_weights(weights: DataFrame) -> DataFrame:
    """Return each card's fixed basket of first-month weights. Later categories are never added."""
    month_rank = rank().over(Window.partitionBy("cc_num").orderBy("month"))
    return (
        weights.withColumn("age", month_rank)
        .filter("age = 1")
        .selectExpr(
            "cc_num", "month AS base_month", "category", "fine_category", "weight AS w0"
        )
    )


def _with_shares(totals: DataFrame) -> DataFrame:
    share = bucket_struct("spend.{b} / total_month")
    return totals.withColumn("total_month", bucket_sum("spend.{b}")).withColumn(
        "share", share
    )


def aggregate_card_months(spending: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate by card and month into per-bucket ``spend`` and ``share``, and ``total_month``.

    A bucket without purchases is null in both structs. ``extra_aggs`` are additional aggregates
    computed in the same pass.
    """
    spend = bucket_struct("sum(if(category = {bucket}, spend, NULL))").alias("spend")
    return _with_shares(spending.groupBy("cc_num", "month").agg(spend, *extra_aggs))


def pool_card_months(
    card_months: DataFrame, group_key: str, *extra_aggs: Column
) -> DataFrame:
    """Roll up :func:`aggregate_card_months` by ``group_key`` and month, recomputing the shares."""
    spend = bucket_struct("sum(spend.{b})").alias("spend")
    return _with_shares(card_months.groupBy(group_key, "month").agg(spend, *extra_aggs))


def bucket_weights(spending: DataFrame) -> DataFrame:
    """Compute the weight and input row count per card, month and bucket."""
    counts = bucket_struct("count_if(category = {bucket})").alias("counts")
    bucket_rows = explode_buckets(
        purchases="counts.{b}",
        spend="spend.{b}",
        total_month="total_month",
        weight="share.{b}",
    )
    return (
        aggregate_card_months(spending, counts)
        .select("cc_num", "month", bucket_rows)
        .filter("purchases > 0")
    )


def compute_net_weights(transactions: DataFrame) -> DataFrame:
    """Compute monthly bucket weights both gross and net of refunds.

    A refund applies to its own month and bucket, and net spend is floored at 0.
    """
    amount = col("amt")
    valid_transactions = transactions.filter(is_finite(amount) & (amount != 0)).select(
        "cc_num",
        month_of("trans_date").alias("month"),
        map_code_to_bucket("category").alias("category"),
        "amt",
    )
    net_spend_sql = round_cents_sql("paid.{b} - returned.{b}")
    bucket_rows = explode_buckets(
        spend="paid.{b}",
        refunded="returned.{b}",
        net_spend="net.{b}",
        weight="try_divide(paid.{b}, total_paid)",
        net_weight="try_divide(net.{b}, total_net)",
    )
    return (
        valid_transactions.groupBy("cc_num", "month")
        .agg(
            bucket_struct("sum(if(category = {bucket} AND amt > 0, amt, 0))").alias(
                "paid"
            ),
            bucket_struct("sum(if(category = {bucket} AND amt < 0, -amt, 0))").alias(
                "returned"
            ),
        )
        .withColumn("net", bucket_struct(f"greatest({net_spend_sql}, 0D)"))
        .withColumns(
            {"total_paid": bucket_sum("paid.{b}"), "total_net": bucket_sum("net.{b}")}
        )
        .select("cc_num", "month", bucket_rows)
        .filter("spend > 0 OR refunded > 0")
    )
