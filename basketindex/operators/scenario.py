"""What-if scenarios that apply a percentage price shock to one bucket of the index.

A shock scales each month's index by the bucket's weight in that month, not in the fixed basket,
and does not compound from month to month.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, get, lead, lit, struct, when

from basketindex.functions.buckets import explode_buckets, bucket_sum, bucket_struct
from basketindex.functions.lookups import constant_array
from basketindex.functions.months import month_of
from basketindex.functions.numbers import format_two_decimals
from basketindex.operators.index import compute_indexed_months
from basketindex.operators.spending import (
    aggregate_card_months,
    category_slot,
    sum_spend_by_slot,
)
from basketindex.skew import fits_broadcast, salted_join, with_salt
from basketindex.taxonomy import FINE_CATEGORY_TO_BUCKET, BUCKETS

MAX_SHOCK_PCT = 50
NO_BUCKET = "(none)"


def _scenario_cpi(shock_pct: Column) -> Column:
    return col("personal_cpi") * (1 + col("weight") * shock_pct / 100)


def shock(
    spending: DataFrame,
    prices: DataFrame,
    bucket: str | None,
    shock_pct: int,
    apart: Sequence[str] | None = None,
) -> DataFrame:
    """Compute each card's index history with a price shock applied to one bucket.

    Each index month yields a row per purchased fine category in the bucket, or one row with weight
    0 if there are none. ``apart`` limits which fine categories get their own row; the rest are
    combined. An empty ``apart`` yields one row per month. No bucket or a zero shock yields no rows.
    """
    if bucket not in (*BUCKETS, NO_BUCKET, None):
        raise ValueError(f"{bucket!r} is none of the buckets {BUCKETS}")
    if abs(shock_pct) > MAX_SHOCK_PCT:
        raise ValueError(
            f"a shock must lie within {MAX_SHOCK_PCT} percent, not {shock_pct}"
        )

    if apart is None:
        apart = [
            name
            for name, mapped_bucket in FINE_CATEGORY_TO_BUCKET.items()
            if mapped_bucket == bucket
        ]
    slot = when(col("category") == lit(bucket), category_slot("fine_category", apart))
    return (
        compute_indexed_months(
            aggregate_card_months(
                spending.withColumn("slot", slot), sum_spend_by_slot(apart)
            ),
            prices,
        )
        .filter(lit(bucket in BUCKETS and shock_pct != 0))
        .selectExpr("*", "posexplode(spends) AS (slot, shocked)")
        .filter("shocked IS NOT NULL OR (slot = 0 AND array_max(spends) IS NULL)")
        .select(
            "cc_num",
            "month",
            get(constant_array([None, *apart]), "slot").alias("fine_category"),
            "personal_cpi",
            expr("coalesce(shocked / total_month, 0) AS weight"),
        )
        .withColumn("scenario_cpi", _scenario_cpi(lit(shock_pct)))
        .withColumn("delta", expr("scenario_cpi - personal_cpi"))
    )


def get_latest_shock(
    spending: DataFrame, prices: DataFrame, bucket: str | None, shock_pct: int
) -> DataFrame:
    """Return the shock result for each card's latest month, with formatted dashboard labels.

    If that month has several rows, the one with the largest weight is returned.
    """
    latest_record = F.max(
        struct("month", "weight", "personal_cpi", "scenario_cpi", "delta")
    )
    return (
        shock(spending, prices, bucket, shock_pct)
        .groupBy("cc_num")
        .agg(latest_record.alias("latest"))
        .select("cc_num", "latest.*")
        .select(
            "cc_num",
            "month",
            "personal_cpi",
            "weight",
            "scenario_cpi",
            "delta",
            format_two_decimals("personal_cpi").alias("baseline_text"),
            format_two_decimals("scenario_cpi").alias("scenario_text"),
            format_two_decimals("delta", signed=True).alias("delta_text"),
            lit(f"{bucket} {shock_pct:+d}%").alias("shock_label"),
        )
    )


def sweep_shocks(spending: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute the monthly effect across all cards of every allowed shock to every bucket.

    The effect is linear in the shock, so cards are aggregated once and only the monthly summary
    is exploded by bucket and shock size.
    """
    monthly_summary = (
        compute_indexed_months(aggregate_card_months(spending), prices)
        .groupBy("month")
        .agg(
            expr("count(*) AS cards"),
            expr("avg(personal_cpi) AS mean_cpi"),
            bucket_struct("count_if(share.{b} > 0)").alias("exposed"),
            bucket_struct("avg(personal_cpi * coalesce(share.{b}, 0))").alias("mean"),
            bucket_struct("max(personal_cpi * coalesce(share.{b}, 0))").alias(
                "largest"
            ),
        )
    )
    bucket_rows = explode_buckets(
        exposed_cards="exposed.{b}",
        mean_points="mean.{b}",
        largest_points="largest.{b}",
    )
    shocks = expr(
        f"explode(array_remove(sequence(-{MAX_SHOCK_PCT}, {MAX_SHOCK_PCT}), 0))"
    )
    return (
        monthly_summary.select("month", "cards", "mean_cpi", bucket_rows)
        .withColumn("shock_pct", shocks)
        .selectExpr(
            "month",
            "category",
            "shock_pct",
            "cards",
            "exposed_cards",
            "mean_cpi",
            "if(exposed_cards > 0, mean_points * shock_pct / 100, 0) AS mean_delta",
            "if(exposed_cards > 0, largest_points * shock_pct / 100, 0) AS largest_delta",
        )
    )


def compute_exposures(weights: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute the inputs for evaluating scenario requests, per card and index month.

    ``top_weight`` is the largest weight in each bucket. ``next_month`` is the card's next index
    month, or null for its latest month.
    """
    top_weight = bucket_struct("max(if(category = {bucket}, weight, NULL))").alias(
        "top_weight"
    )
    next_month = lead("month").over(Window.partitionBy("cc_num").orderBy("month"))
    return compute_indexed_months(
        aggregate_card_months(weights, top_weight), prices
    ).select(
        "cc_num", "month", "personal_cpi", "top_weight", next_month.alias("next_month")
    )


def _is_active() -> Column:
    in_range = expr(
        f"shock_pct BETWEEN -{MAX_SHOCK_PCT} AND {MAX_SHOCK_PCT} AND shock_pct != 0"
    )
    return (col("category").isin(*BUCKETS) & in_range).eqNullSafe(True)


def _with_scenario_result(joined: DataFrame) -> DataFrame:
    weight = bucket_sum("if(category = {bucket}, top_weight.{b}, NULL)")
    return joined.withColumn(
        "weight", when(col("month").isNotNull(), weight)
    ).withColumn("scenario_cpi", _scenario_cpi(col("shock_pct")))


def evaluate_requests_as_of(requests: DataFrame, exposures: DataFrame) -> DataFrame:
    """Evaluate each request against its card's latest index month before the request month.

    ``exposures`` comes from :func:`compute_exposures`. The as-of join runs once per card, month
    and salt, so requests for a hot card are spread across tasks.
    """
    join_keys = ["asked_card", "asked_month", "salt"]
    card_key = when(_is_active(), col("cc_num"))
    salted_requests = with_salt(requests.distinct(), "request_id").withColumns(
        {"asked_card": card_key, "asked_month": month_of("requested_at")}
    )
    as_of_condition = expr(
        "asked_card = cc_num AND month < asked_month "
        "AND (next_month IS NULL OR next_month >= asked_month)"
    )
    matches = (
        salted_requests.select(*join_keys)
        .distinct()
        .join(exposures, as_of_condition)
        .drop("cc_num")
    )
    status = (
        when(~_is_active(), "inactive")
        .when(col("month").isNull(), "no_index")
        .otherwise("ok")
    )
    return _with_scenario_result(
        salted_requests.join(matches, join_keys, "left")
    ).select(
        "request_id",
        status.alias("status"),
        "month",
        "personal_cpi",
        "weight",
        "scenario_cpi",
    )


def evaluate_requests_latest(requests: DataFrame, exposures: DataFrame) -> DataFrame:
    """Evaluate active requests against their card's latest index month, dropping unmatched ones.

    ``exposures`` comes from :func:`compute_exposures`. ``requests`` should be checkpointed: if small
    enough, it is broadcast to avoid shuffling the exposures.
    """
    latest_exposures = exposures.filter("next_month IS NULL")
    active_requests = requests.filter(_is_active())
    if fits_broadcast(active_requests):
        joined = latest_exposures.join(broadcast(active_requests), "cc_num")
    else:
        joined = salted_join(
            active_requests, latest_exposures, ["cc_num"], spread_by="request_id"
        )
    return _with_scenario_result(joined).select(
        "request_id", "cc_num", "month", "personal_cpi", "weight", "scenario_cpi"
    )
