"""Monthly statistics across all cards.

Each month has a row for most cards, so these operators never collect or sort a whole month in a
single task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_set,
    count,
    desc,
    expr,
    get,
    percentile_approx,
    sort_array,
    struct,
    when,
    xxhash64,
)

from basketindex.functions.buckets import bucket_count, explode_buckets, bucket_struct
from basketindex.functions.lookups import constant_array
from basketindex.functions.months import calendar_window
from basketindex.functions.numbers import round_cents
from basketindex.operators.index import compute_indexed_months
from basketindex.operators.inflation import with_rates
from basketindex.operators.prices import with_headline
from basketindex.operators.spending import aggregate_card_months
from basketindex.skew import sketch_merge_key, top_n_per_group, with_global_row_number
from basketindex.sources.workspace import materialize


def population_index(spending: DataFrame, prices: DataFrame) -> DataFrame:
    """Return the monthly mean, exact median and spend-weighted personal CPI with the headline CPI.

    Index values have two decimal places, so a month has at most 100 distinct values per index
    point regardless of the number of cards. The median is computed from that histogram.
    """
    histogram = (
        compute_indexed_months(aggregate_card_months(spending), prices)
        .groupBy("month", "personal_cpi")
        .agg(expr("count(*) AS holders"), expr("sum(total_month) AS spend"))
    )
    averages = histogram.groupBy("month").agg(
        expr("sum(holders) AS cards"),
        expr("sum(personal_cpi * holders) / sum(holders) AS mean_cpi"),
        expr("percentile(personal_cpi, 0.5, holders) AS median_cpi"),
        expr("sum(personal_cpi * spend) / sum(spend) AS spend_weighted_cpi"),
    )
    return with_headline(averages, prices, "headline_cpi")


def top_inflation_cards(
    spending: DataFrame, prices: DataFrame, limit: int = 20
) -> DataFrame:
    """Return the ``limit`` cards with the highest year-over-year inflation in each month.

    Baskets must be fully priced in both months, so missing prices cannot distort the ranking.
    """
    is_fully_priced = bucket_count("basket.{b} IS NOT NULL AND price.{b} IS NULL") == 0
    candidates = (
        with_rates(
            compute_indexed_months(aggregate_card_months(spending), prices).filter(
                is_fully_priced
            )
        )
        .filter("yoy_pct IS NOT NULL")
        .selectExpr(
            "month", "cc_num", "personal_cpi", "yoy_pct", "round(yoy_pct, 9) AS rate"
        )
    )
    top_cards = top_n_per_group(
        candidates, "month", [desc("rate"), "cc_num"], limit, "place"
    )
    return top_cards.select("month", "place", "cc_num", "personal_cpi", "yoy_pct")


def inflation_by_spend_decile(spending: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute mean year-over-year inflation for each exact decile of monthly spend.

    A single distributed sort numbers all rows by month and spend. A card's rank within a month is
    its offset from that month's first row number, which is broadcast as one row per month.
    """
    card_rates = (
        with_rates(compute_indexed_months(aggregate_card_months(spending), prices))
        .filter("yoy_pct IS NOT NULL")
        .select("month", round_cents("total_month").alias("spend"), "cc_num", "yoy_pct")
    )
    ranked = with_global_row_number(
        card_rates, ["month", "spend", "cc_num"], "position"
    )
    month_stats = ranked.groupBy("month").agg(
        expr("min(position) AS first_position"), expr("count(*) AS month_cards")
    )
    return (
        ranked.join(broadcast(month_stats), "month")
        .withColumn(
            "decile", expr("10 * (position - first_position) DIV month_cards + 1")
        )
        .groupBy("month", "decile")
        .agg(
            expr("count(*) AS cards"),
            expr("min(spend) AS min_spend"),
            expr("max(spend) AS max_spend"),
            expr("avg(yoy_pct) AS mean_yoy_pct"),
        )
    )


def inflation_quantiles(
    index: DataFrame,
    percentiles: Sequence[int] = (10, 25, 50, 75, 90),
    accuracy: int = 1000,
) -> DataFrame:
    """Estimate yearly inflation quantiles per month, with relative rank error <= ``1 / accuracy``."""
    quantiles = percentile_approx(
        "yoy_pct", [pct / 100 for pct in percentiles], accuracy
    )
    quantile_exprs = (f"quantiles[{i}] AS p{pct}" for i, pct in enumerate(percentiles))
    return (
        with_rates(index)
        .filter("yoy_pct IS NOT NULL")
        .groupBy("month")
        .agg(count("*").alias("cards"), quantiles.alias("quantiles"))
        .selectExpr("month", "cards", *quantile_exprs)
    )


def spend_rollup(spending: DataFrame) -> DataFrame:
    """Roll up purchases, spend and exact card counts by fine category, bucket, month and overall.

    The first scan counts purchases across all cards and finds the distinct categories. Each
    card's first row in each group is then flagged. Summing the flags gives the distinct card
    counts, so the rollup does not shuffle card numbers.
    """
    rollup_cols = ("month", "category", "fine_category")
    purchase_counts = materialize(
        spending.groupBy(*rollup_cols).agg(
            expr("count(*) AS purchases"), expr("count(spend) AS amounts")
        )
    )
    categories = purchase_counts.agg(
        sort_array(collect_set(struct(*rollup_cols[1:])))
    ).first()[0]
    flagged_spend = _card_category_spend(spending, categories).selectExpr(
        *rollup_cols,
        "spend",
        "NOT (previous_month <=> month AND previous_category <=> category) AS opens_bucket",
        "NOT previous_month <=> month AS opens_month",
        "previous_month IS NULL AS opens_card",
    )
    totals = (
        flagged_spend.unionByName(purchase_counts, allowMissingColumns=True)
        .rollup(*rollup_cols)
        .agg(
            expr(
                "int(grouping(month) + grouping(category) + grouping(fine_category)) AS depth"
            ),
            expr("sum(purchases) AS purchases"),
            expr("if(sum(amounts) > 0, sum(spend), NULL) AS spend"),
            expr("""array(count(spend), count_if(opens_bucket), count_if(opens_month),
                         count_if(opens_card)) AS cards"""),
        )
    )
    return totals.filter("purchases > 0").selectExpr(
        "array('fine', 'bucket', 'month', 'total')[depth] AS grain",
        *rollup_cols,
        "purchases",
        "spend",
        "cards[depth] AS cards",
    )


def _card_category_spend(spending: DataFrame, categories: Sequence[Row]) -> DataFrame:
    """Aggregate spend by card, month and fine category, with the previous row's month and bucket.

    ``categories`` holds the sorted (bucket, fine category) pairs. Each card-month is shuffled as
    one row with an array element per pair, and is exploded only after partitioning by card.
    """
    conditions = (
        col("category").eqNullSafe(bucket)
        & col("fine_category").eqNullSafe(fine_category)
        for bucket, fine_category in categories
    )
    spends = array(
        *(
            F.sum(when(condition, expr("coalesce(spend, 0D)")))
            for condition in conditions
        )
    )
    buckets = constant_array(bucket for bucket, _ in categories)
    fine_categories = constant_array(fine_category for _, fine_category in categories)
    non_null_indices = (
        "filter(sequence(0, size(spends) - 1), slot -> spends[slot] IS NOT NULL)"
    )
    return (
        spending.groupBy("cc_num", "month")
        .agg(spends.alias("spends"))
        .selectExpr(
            "month",
            "spends",
            "lag(month) OVER (PARTITION BY cc_num ORDER BY month) AS previous_month",
        )
        .withColumn("slots", expr(non_null_indices))
        .selectExpr("*", "posexplode_outer(slots) AS (place, slot)")
        .select(
            "month",
            get(buckets, "slot").alias("category"),
            get(fine_categories, "slot").alias("fine_category"),
            expr("spends[slot] AS spend"),
            expr("if(place = 0, previous_month, month) AS previous_month"),
            get(buckets, expr("get(slots, place - 1)")).alias("previous_category"),
        )
    )


def active_cards(spending: DataFrame, lg_nom_entries: int = 13) -> DataFrame:
    """Estimate distinct active cards per bucket (and ``All``), monthly and over a trailing year.

    A single scan builds a theta sketch per month and bucket; the rest is computed by sketch union.
    Counts are exact up to ``2 ** lg_nom_entries`` cards. Above that, the standard error is 1.1% at
    the default size. Row order and duplicate rows do not affect the card counts.
    """
    sketch_sql = (
        f"theta_sketch_agg(if(category = {{bucket}}, card, NULL), {lg_nom_entries})"
    )
    union_sql = f"theta_union_agg(sketch, {lg_nom_entries})"
    return (
        spending.select(
            "month", "category", xxhash64("cc_num").alias("card"), sketch_merge_key()
        )
        .groupBy("month", "lane")
        .agg(
            bucket_struct("count_if(category = {bucket})").alias("counts"),
            bucket_struct(sketch_sql).alias("sketches"),
        )
        .select("month", explode_buckets(purchases="counts.{b}", sketch="sketches.{b}"))
        .filter("purchases > 0")
        .withColumn("category", expr("explode(array(category, 'All'))"))
        .groupBy("month", "category")
        .agg(expr("sum(purchases) AS purchases"), expr(f"{union_sql} AS sketch"))
        .selectExpr(
            "month",
            "category",
            "purchases",
            "theta_sketch_estimate(sketch) AS cards",
            f"theta_sketch_estimate({union_sql} OVER {calendar_window('category', 11)}) AS cards_12m",
        )
    )
