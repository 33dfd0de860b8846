"""Index variants by household, area, formula and category mapping."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    exp,
    explode,
    expr,
    first,
    lag,
    lit,
    log,
    regexp_extract,
    struct,
    try_divide,
    when,
)

from basketindex.functions.buckets import bucket_count, bucket_sum, bucket_struct
from basketindex.functions.lookups import map_lookup
from basketindex.functions.months import is_before, month_of
from basketindex.functions.numbers import is_positive, round_cents
from basketindex.operators.index import (
    compute_indexed_months,
    personal_index,
    with_basket,
)
from basketindex.operators.prices import pivot_prices, rebase, with_prices
from basketindex.operators.responses import (
    filter_fetched_before,
    in_year_range,
    get_latest_values,
    build_price_series,
)
from basketindex.operators.spending import (
    map_code_to_bucket,
    bucketize,
    aggregate_card_months,
    categorize,
    pool_card_months,
)
from basketindex.skew import join_lookup
from basketindex.sources.workspace import materialize
from basketindex.taxonomy import SERIES_TO_BUCKET, NATIONAL_AREA, SERIES_PREFIX


def get_current_attribute(holders: DataFrame, column: str) -> DataFrame:
    """Return ``column`` from each card's latest holder record.

    Cards whose latest value is null are dropped, with no fallback to older records.
    """
    latest_value = F.max(struct("updated_at", "record_id", column))[column]
    return (
        holders.groupBy("cc_num")
        .agg(latest_value.alias(column))
        .filter(col(column).isNotNull())
    )


def compute_household_index(
    spending: DataFrame, prices: DataFrame, holders: DataFrame
) -> DataFrame:
    """Compute an index per household from the pooled purchases of its current cards.

    Map-side aggregation handles households with millions of cards, as it does high-volume cards.
    """
    card_months = aggregate_card_months(spending).join(
        get_current_attribute(holders, "household_id"), "cc_num"
    )
    household_months = pool_card_months(
        card_months, "household_id", count("*").alias("active_cards")
    )
    return compute_indexed_months(household_months, prices, "household_id").selectExpr(
        "household_id", "month", "active_cards", "personal_cpi AS household_cpi"
    )


def compute_area_prices(price_observations: DataFrame) -> DataFrame:
    """Compute rebased bucket prices per ``area_code`` from series that differ only by area."""
    item_to_bucket = {
        series_id.removeprefix(SERIES_PREFIX + NATIONAL_AREA): bucket
        for series_id, bucket in SERIES_TO_BUCKET.items()
    }
    series_pattern = rf"(?s)\A{SERIES_PREFIX}(.*)({'|'.join(item_to_bucket)})\z"
    series = get_latest_values(
        price_observations.filter(
            in_year_range() & col("series_id").rlike(series_pattern)
        )
    )
    area_series = series.withColumns(
        {
            "area_code": regexp_extract("series_id", series_pattern, 1),
            "category": map_lookup(
                regexp_extract("series_id", series_pattern, 2), item_to_bucket
            ),
        }
    )
    return rebase(area_series, by=["area_code", "category"])


def compute_regional_index(
    spending: DataFrame, prices: DataFrame, holders: DataFrame, local_prices: DataFrame
) -> DataFrame:
    """Compute the mean index of each area's cards, using local prices where available.

    The mean is linear in the baskets, so they are pre-aggregated before the price join to avoid
    skew from large areas. Baskets are grouped by the set of buckets they contain, because that
    determines whether a card has an index in a given month.
    """
    baskets = (
        with_basket(aggregate_card_months(spending))
        .join(get_current_attribute(holders, "area_code"), "cc_num")
        .groupBy(
            "area_code", "month", bucket_struct("basket.{b} IS NOT NULL").alias("holds")
        )
        .agg(
            count("*").alias("cards"), bucket_struct("sum(basket.{b})").alias("basket")
        )
    )
    local_prices_wide = pivot_prices(
        local_prices, by=["area_code", "month"]
    ).withColumnRenamed("price", "local")
    weighted_price_sql = "basket.{b} * coalesce(local.{b}, price.{b})"
    local_share_sql = "if(local.{b} IS NOT NULL, basket.{b}, NULL)"
    return (
        with_prices(
            baskets.join(local_prices_wide, ["area_code", "month"], "left"), prices
        )
        .filter(bucket_count(f"{weighted_price_sql} IS NOT NULL") > 0)
        .groupBy("area_code", "month")
        .agg(
            F.sum("cards").alias("cards"),
            (F.sum(bucket_sum(weighted_price_sql)) / F.sum("cards")).alias("mean_cpi"),
            (F.sum(bucket_sum(local_share_sql)) / F.sum("cards")).alias("local_share"),
        )
    )


def index_formulas(spending: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute Laspeyres, Paasche and Fisher indexes, based at 100 in each card's first month.

    The gap between them shows the bias of a fixed basket. An index is null if a required bucket
    has no price in the current or base month.
    """
    card_months = with_prices(with_basket(aggregate_card_months(spending)), prices)
    card_months = with_prices(card_months, prices, "base_price", col("base_month"))
    basket_is_priced = (
        bucket_count("basket.{b} IS NOT NULL AND relative.{b} IS NULL") == 0
    )
    month_is_priced = (
        bucket_count("share.{b} IS NOT NULL AND relative.{b} IS NULL") == 0
    )
    laspeyres = when(basket_is_priced, 100 * bucket_sum("basket.{b} * relative.{b}"))
    paasche = when(
        month_is_priced,
        try_divide(lit(100), bucket_sum("try_divide(share.{b}, relative.{b})")),
    )
    return (
        card_months.withColumn(
            "relative", bucket_struct("try_divide(price.{b}, base_price.{b})")
        )
        .select(
            "cc_num",
            "month",
            "base_month",
            laspeyres.alias("laspeyres"),
            paasche.alias("paasche"),
        )
        .withColumn("fisher", expr("sqrt(laspeyres * paasche)"))
    )


def chained_index(spending: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute a chain-linked index using the basket from each card's previous link month.

    Link months are those with a purchase and a price for all five buckets.
    """
    card_window = Window.partitionBy("cc_num").orderBy("month")
    link_factor = bucket_sum(
        "previous_share.{b} * try_divide(price.{b}, previous_price.{b})"
    )
    cumulative_growth = exp(F.sum(log("link")).over(card_window))
    return (
        with_prices(aggregate_card_months(spending), prices)
        .filter(bucket_count("price.{b} IS NULL") == 0)
        .withColumns(
            {
                f"previous_{name}": lag(name).over(card_window)
                for name in ("month", "share", "price")
            }
        )
        .withColumn("link", when(col("previous_month").isNotNull(), link_factor))
        .withColumn("chained_cpi", 100 * coalesce(cumulative_growth, lit(1.0)))
        .select("cc_num", "month", "previous_month", "link", "chained_cpi")
    )


def compute_remapped_index(
    transactions: DataFrame, prices: DataFrame, overrides: DataFrame
) -> DataFrame:
    """Compute each card's index under the current mapping and with code-to-bucket overrides.

    Both come from one scan. A new bucket may be any label: it is priced if ``prices`` has a
    series for it, and otherwise keeps its basket weight but contributes nothing to the index.
    """
    purchases = transactions.filter(is_positive("amt")).withColumnRenamed(
        "category", "raw_code"
    )
    monthly_spend = (
        join_lookup(
            purchases, overrides, ["raw_code"], struct("cc_num", "trans_date"), "left"
        )
        .withColumns(
            {
                "month": month_of("trans_date"),
                "old_bucket": map_code_to_bucket("raw_code"),
            }
        )
        .groupBy("cc_num", "month", "old_bucket", "new_bucket")
        .agg(F.sum("amt").alias("spend"))
    )

    # A card's first-month rows form its basket. Attach the card's months to each to explode later.
    card_window = Window.partitionBy("cc_num").orderBy("month")
    unbounded_window = card_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    basket = monthly_spend.withColumns(
        {
            "w0": col("spend") / F.sum("spend").over(card_window),
            "base_month": first("month").over(card_window),
            "months": collect_set("month").over(unbounded_window),
        }
    ).filter("month = base_month")
    stacked_baskets = basket.selectExpr(
        "cc_num",
        "months",
        "w0",
        "stack(2, false, old_bucket, true, coalesce(new_bucket, old_bucket)) AS (is_new, category)",
    ).withColumn("month", explode("months"))
    price_series = materialize(prices.select("category", "month", "cpi_index"))
    return (
        join_lookup(
            stacked_baskets, price_series, ["category", "month"], spread_by="cc_num"
        )
        .groupBy("cc_num", "month")
        .agg(
            round_cents("sum(if(is_new, NULL, w0 * cpi_index))").alias("old_cpi"),
            round_cents("sum(if(is_new, w0 * cpi_index, NULL))").alias("new_cpi"),
        )
    )


def compute_index_as_of(
    transactions: DataFrame, responses: DataFrame, cutoff_date: date
) -> DataFrame:
    """Compute the index from transactions loaded and responses fetched before ``cutoff_date``.

    The stored price table is not used because it does not record when its values became known.
    Raises ``ValueError`` if there are transactions but no archived prices before the cutoff.
    """
    loaded_transactions = transactions.filter(is_before("loaded_at", cutoff_date))
    price_series = materialize(
        build_price_series(filter_fetched_before(responses, cutoff_date))
    )
    if price_series.isEmpty() and not loaded_transactions.isEmpty():
        raise ValueError(
            f"the archive holds no price that was fetched before {cutoff_date}"
        )
    return personal_index(
        bucketize(categorize(loaded_transactions)), rebase(price_series)
    )
