"""Incrementally mergeable state, with one row per card holding the inputs to its index.

``baskets`` has the columns cc_num, base_month, ``base_buckets`` (the spend per bucket in that
month) and ``active_months``. A base month can only move earlier, so spend from later months is
never needed. ``active_months`` has at most one entry per calendar month.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, struct, when

from basketindex.functions.buckets import bucket_sum, format_bucket_sql, bucket_struct
from basketindex.functions.evaluation import with_pushdown_barrier
from basketindex.operators.index import classify_changes, index_value
from basketindex.operators.prices import pivot_prices, with_prices
from basketindex.operators.spending import aggregate_card_months


def basket_state(spending: DataFrame) -> DataFrame:
    """Aggregate spending into one row of basket state per card."""
    return (
        aggregate_card_months(spending)
        .groupBy("cc_num")
        .agg(
            expr("min(month) AS base_month"),
            bucket_struct("min_by(spend.{b}, month)").alias("base_buckets"),
            expr("sort_array(collect_list(month)) AS active_months"),
        )
    )


def merge_baskets(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Merge each card in ``incoming`` with its stored state, keeping the old state as ``before``.

    An earlier base month replaces the basket, and the same month adds to it.
    """
    state = struct("base_month", "base_buckets", "active_months")
    new = "if(base_month > before.base_month, NULL, base_buckets.{b})"
    old = "if(before.base_month > base_month, NULL, before.base_buckets.{b})"
    months_sql = "array_union(active_months, coalesce(before.active_months, array()))"
    return incoming.join(
        stored.select("cc_num", state.alias("before")), "cc_num", "left"
    ).select(
        "cc_num",
        expr("least(base_month, before.base_month) AS base_month"),
        bucket_struct(f"coalesce({new} + {old}, {new}, {old})").alias("base_buckets"),
        expr(f"sort_array({months_sql}) AS active_months"),
        "before",
    )


def index_changes_from_merge(merged: DataFrame, prices: DataFrame) -> DataFrame:
    """Return the index changes caused by :func:`merge_baskets`.

    If a card's basket is unchanged, only its new months are computed. Otherwise, all of its
    active months are recomputed.
    """
    months_sql = """if(base_buckets <=> before.base_buckets,
                   array_except(active_months, before.active_months), active_months)"""
    rows = with_prices(
        merged.withColumn("month", expr(f"explode({months_sql})")), prices
    )
    was_active = expr("array_contains(before.active_months, month)")
    values = with_pushdown_barrier(
        old_cpi=when(was_active, index_value("before.base_buckets")),
        new_cpi=index_value("base_buckets"),
    )
    return classify_changes(rows.select("cc_num", "month", values))


def build_index_from_baskets(baskets: DataFrame, prices: DataFrame) -> DataFrame:
    """Build the full personal index for the cards in ``baskets``."""
    rows = with_prices(baskets.withColumn("month", explode("active_months")), prices)
    values = rows.select(
        "cc_num",
        "month",
        with_pushdown_barrier(personal_cpi=index_value("base_buckets")),
    )
    return values.filter("personal_cpi IS NOT NULL")


def index_changes_from_prices(
    baskets: DataFrame, old_prices: DataFrame, new_prices: DataFrame
) -> DataFrame:
    """Return the index changes caused by replacing ``old_prices`` with ``new_prices``."""
    rows = baskets.withColumn("month", explode("active_months"))
    rows = with_prices(with_prices(rows, new_prices), old_prices, "old_price")
    values = with_pushdown_barrier(
        old_cpi=index_value("base_buckets", "old_price"),
        new_cpi=index_value("base_buckets"),
    )
    return classify_changes(rows.select("cc_num", "month", values))


def with_latest_index(baskets: DataFrame, prices: DataFrame) -> DataFrame:
    """Add ``base_spend``, and the ``month`` and ``personal_cpi`` of each card's latest index value.

    Prices are collected into an array with one entry per calendar month to keep one row per card.
    """
    price_history = pivot_prices(prices).selectExpr(
        "sort_array(collect_list(struct(month, price)), false)"
    )
    is_priced = " OR ".join(
        format_bucket_sql("base_buckets.{b} * entry.price.{b} IS NOT NULL")
    )
    candidates = f"filter(board, entry -> array_contains(active_months, entry.month) AND ({is_priced}))"
    return (
        baskets.withColumn("board", price_history.scalar())
        .withColumn("latest", expr(f"get({candidates}, 0)"))
        .select(
            "cc_num",
            "base_month",
            bucket_sum("base_buckets.{b}").alias("base_spend"),
            "latest.month",
            index_value("base_buckets", "latest.price").alias("personal_cpi"),
            "base_buckets",
            "active_months",
        )
    )
