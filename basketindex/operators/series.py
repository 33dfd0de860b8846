"""Convert each card's index to a gap-filled monthly time series."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, size

from basketindex.functions.months import months_until_next_row


def forward_fill(index: DataFrame) -> DataFrame:
    """Forward-fill missing months between each card's first and last index month."""
    return (
        index.withColumn("stretch", months_until_next_row("cc_num"))
        .selectExpr(
            "cc_num",
            "personal_cpi",
            "month AS source_month",
            "explode(stretch) AS month",
        )
        .selectExpr(
            "cc_num",
            "month",
            "personal_cpi",
            "month != source_month AS is_filled",
            "source_month",
        )
    )


def summarise_history(index: DataFrame) -> DataFrame:
    """Return each card's date range, latest value, and month counts before and after filling."""
    return index.groupBy("cc_num").agg(
        expr("min(month) AS first_month"),
        expr("max(month) AS last_month"),
        expr("max_by(personal_cpi, month) AS last_cpi"),
        expr("count(*) AS observed_months"),
        expr("bigint(months_between(max(month), min(month))) + 1 AS n_months"),
    )


def build_filled_series(index: DataFrame, *extra_cols: str) -> DataFrame:
    """Collect each card's forward-filled values into a ``series`` array for modelling.

    The array has one value per calendar month, regardless of transaction volume.
    ``extra_cols`` are additional columns to keep; each must be constant per card.
    """
    sorted_runs_sql = "sort_array(collect_list(struct(month, array_repeat(personal_cpi, held_for) AS held)))"
    return (
        index.withColumn("held_for", size(months_until_next_row("cc_num")))
        .groupBy("cc_num", *extra_cols)
        .agg(
            expr("max(month) AS last_month"),
            expr(f"flatten({sorted_runs_sql}.held) AS series"),
        )
        .selectExpr(
            "*",
            "bigint(size(series)) AS n_months",
            "element_at(series, -1) AS last_cpi",
        )
    )
