"""Index invariants that must hold for any transactions and prices."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from basketindex.functions.numbers import round_cents, format_two_decimals
from basketindex.operators import inflation, variants
from basketindex.operators.index import personal_index
from basketindex.operators.prices import rebase
from basketindex.operators.spending import categorize, monthly_weights
from basketindex.taxonomy import SERIES_TO_BUCKET
from tests.odd_tables import CODES
from tests.support import assert_same_rows, at, make_df, month

TRANSACTIONS = st.lists(
    st.tuples(
        st.datetimes(at("2019-01-01"), at("2019-12-31 23:59:59")),
        st.sampled_from(["1", "01", "nan"]),
        st.sampled_from(CODES),
        st.integers(1, 10**6).map(lambda cents: cents / 100),
    ),
    min_size=5,
    max_size=60,
)
property_test_settings = settings(
    max_examples=5, deadline=None, derandomize=True, database=None
)


def make_prices(spark, price_fn):
    rows = [
        (month("2019-01", offset), series_id, bucket, float(price_fn(bucket, offset)))
        for series_id, bucket in SERIES_TO_BUCKET.items()
        for offset in range(12)
    ]
    return rebase(make_df(spark, "cpi_series", rows))


def make_weights(spark, rows):
    return monthly_weights(categorize(make_df(spark, "transactions_raw", rows)))


@property_test_settings
@given(TRANSACTIONS)
def test_weights_sum_to_one(spark, rows):
    totals = (
        make_weights(spark, rows)
        .groupBy("cc_num", "month")
        .agg(F.sum("weight").alias("total"))
    )
    assert all(row.total == pytest.approx(1) for row in totals.collect())


@property_test_settings
@given(TRANSACTIONS)
def test_index_is_100_for_constant_prices(spark, rows):
    index = personal_index(
        make_weights(spark, rows), make_prices(spark, lambda bucket, _: len(bucket))
    )
    assert {row.personal_cpi for row in index.collect()} == {100.0}


@property_test_settings
@given(TRANSACTIONS, st.floats(0.01, 1000))
def test_index_is_invariant_to_scale_and_row_order(spark, rows, factor):
    def compute_index(transactions, price_scale):
        prices = make_prices(
            spark, lambda bucket, offset: price_scale * (97 + len(bucket) * offset)
        )
        return personal_index(make_weights(spark, transactions), prices)

    scaled_rows = [(*row[:3], row[3] * factor) for row in reversed(rows)]
    assert_same_rows(compute_index(scaled_rows, factor), compute_index(rows, 1))


def test_single_bucket_index_tracks_bucket_price_for_all_formulas(spark):
    rows = [
        (at(f"2019-{month_num:02d}-09"), "1", "travel", 3.0 * month_num)
        for month_num in (2, 3, 7)
    ]
    weights = make_weights(spark, rows)
    prices = make_prices(spark, lambda _, offset: 49 + offset)
    expected = [
        (month("2019-02"), 100.0),
        (month("2019-03"), 102.0),
        (month("2019-07"), 110.0),
    ]
    assert_same_rows(
        variants.chained_index(weights, prices).select("month", "chained_cpi"), expected
    )
    for formula in ("laspeyres", "paasche", "fisher"):
        assert_same_rows(
            variants.index_formulas(weights, prices).select("month", formula), expected
        )


def test_sensitivity_is_null_for_constant_headline_rate(spark):
    rows = [
        (at(f"2019-{month_num:02d}-09"), "1", "home", 1.0) for month_num in range(1, 13)
    ]
    prices = make_prices(spark, lambda _, offset: 1.01**offset)
    index = personal_index(make_weights(spark, rows), prices)
    assert_same_rows(
        inflation.headline_sensitivity(index, prices), [("1", 11, None, None, None)]
    )


def test_duplicate_monthly_prices_raise_even_on_count(spark):
    rows = [(month("2019-01"), series_id, "Other", 1.0) for series_id in ("A", "B")]
    with pytest.raises(
        SparkRuntimeException, match="Other has two prices for 2019-01-01"
    ):
        rebase(make_df(spark, "cpi_series", rows)).count()


def test_rounds_half_away_from_zero_despite_floating_point_error(spark):
    cases = [
        (1.005, 1.01, "+1.01"),
        (100.125, 100.13, "+100.13"),
        (2.675 - 5e-10, 2.68, "+2.68"),
        (2.675 - 5e-9, 2.67, "+2.67"),
        (-1.005, -1.01, "-1.01"),
        (-0.001, 0.0, "+0.00"),
        (1234567.891, 1234567.89, "+1234567.89"),
    ]
    df = make_df(spark, "x double", cases)
    assert_same_rows(
        df.select("x", round_cents("x"), format_two_decimals("x", signed=True)),
        cases,
        0,
    )
