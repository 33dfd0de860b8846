"""Per-card tables updated incrementally from a transaction stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamWriter

from basketindex.operators.baskets import basket_state, merge_baskets, with_latest_index
from basketindex.operators.reports import purchase_preview
from basketindex.operators.spending import bucket_weights, bucketize, categorize
from basketindex.sources.tables import Table
from basketindex.sources.workspace import materialize
from basketindex.streaming.sinks import merge_batches, upsert_updates


def keep_weights(transactions: DataFrame, output_path: str) -> DataStreamWriter:
    """Maintain each card's monthly spend and weights per bucket.

    The state has one row per card and month containing all buckets, so a purchase updates every
    weight it affects.
    """
    weights_df = bucket_weights(bucketize(categorize(transactions)))
    table = Table(transactions.sparkSession, output_path, key=["cc_num", "month"])
    return upsert_updates(weights_df, table)


def keep_index(
    transactions: DataFrame, prices: DataFrame, output_path: str
) -> DataStreamWriter:
    """Maintain one row per card with its basket and latest index value.

    Uses a snapshot of the prices taken at stream start.
    """
    prices = materialize(prices)

    def merge_state(incoming_df: DataFrame, existing_df: DataFrame) -> DataFrame:
        return with_latest_index(merge_baskets(incoming_df, existing_df), prices)

    spending_df = bucketize(categorize(transactions)).select(
        "cc_num", "month", "category", "spend"
    )
    table = Table(transactions.sparkSession, output_path, key=["cc_num"])
    return merge_batches(spending_df, table, basket_state, merge_state)


def latest_index(spark: SparkSession, output_path: str) -> DataFrame:
    """Read the output of :func:`keep_index`, dropping the state columns used only for merging."""
    return Table(spark, output_path).read().drop("base_buckets", "active_months")


def keep_recent_purchases(
    transactions: DataFrame, output_path: str, count: int = 50
) -> DataStreamWriter:
    """Maintain each card's most recent purchases, by event time rather than arrival time.

    Each card has one row with a sorted array of at most ``count`` purchases, so a batch can be
    merged without sorting the table. Read the output with :func:`recent_purchases`.
    """
    purchase_expr = "struct(TIMESTAMP_NTZ '1970-01-01' - trans_date AS age, category, spend, trans_date)"

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        latest_df = purchase_preview(batch_df, count, latest=True)
        return latest_df.groupBy("cc_num").agg(
            expr(f"collect_list({purchase_expr}) AS purchases")
        )

    def merge_state(incoming_df: DataFrame, existing_df: DataFrame) -> DataFrame:
        merged_expr = "sort_array(concat(purchases, coalesce(earlier, array())))"
        joined_df = incoming_df.join(
            existing_df.withColumnRenamed("purchases", "earlier"), "cc_num", "left"
        )
        return joined_df.selectExpr(
            "cc_num", f"slice({merged_expr}, 1, {count:d}) AS purchases"
        )

    table = Table(transactions.sparkSession, output_path, key=["cc_num"])
    return merge_batches(categorize(transactions), table, aggregate_batch, merge_state)


def recent_purchases(spark: SparkSession, output_path: str) -> DataFrame:
    """Read :func:`keep_recent_purchases` output as one row per purchase, numbered newest first."""
    exploded_df = (
        Table(spark, output_path).read().selectExpr("cc_num", "posexplode(purchases)")
    )
    return exploded_df.selectExpr(
        "cc_num", "pos + 1L AS seq", "col.trans_date", "col.category", "col.spend"
    )
