"""End-to-end tests from CSV to reports for two synthetic cards, with hand-calculated results."""

import pytest

from basketindex.operators import (
    forecast,
    reports,
    responses,
    scenario,
    series,
    timeline,
)
from basketindex.operators.index import personal_index
from basketindex.operators.prices import rebase
from basketindex.operators.spending import (
    base_month,
    base_weights,
    bucket_weights,
    bucketize,
    categorize,
    monthly_weights,
)
from basketindex.plans.loads import load_transactions
from tests.odd_tables import body
from tests.support import assert_same_rows, at, make_df, month

CSV = """\
row,trans_date_trans_time,cc_num,merchant,category,amt
1,2019-01-05 10:00:00,1000,"Shop ""A"", Inc",grocery_pos,30
2,2019-01-06 11:00:00,1000,m,grocery_net,10
3,2019-01-10 08:00:00,1000,m,gas_transport,20
4,2019-01-15 09:00:00,1000,m,travel,10
5,2019-01-20 12:00:00,1000,m,home,25
6,2019-01-31 23:59:59,1000,m,unmapped,5
7,2019-02-01 00:00:00,1000,m,food_dining,50
8,2019-02-10 10:00:00,1000,m,grocery_pos,-15
9,2019-04-02 10:00:00,1000,m,gas_transport,60
10,2019-04-03 10:00:00,1000,m,travel,20
11,2019-04-04 10:00:00,1000,m,grocery_pos,20
12,2019-02-14 10:00:00,200,m,health_fitness,40
13,2019-02-15 10:00:00,200,m,,60
14,2019-03-01 10:00:00,200,m,shopping_net,10
15,2019-03-02 10:00:00,200,m,misc_pos,0
16,2019-05-01 10:00:00,200,m,kids_pets,10
17,not-a-date,200,m,home,10
18,2019-03-05 10:00:00,200,m,home,abc
19,2019-03-06 10:00:00,200,m,home,NaN
20,2019-01-09 10:00:00,30,m,home,-5
"""
PRICES_FROM_DECEMBER_2018 = {
    "CUUR0000SA0": ["250", "252.5", "255", "257.5", "260"],
    "CUUR0000SAF11": ["200", "204", "206", "208", "210"],
    "CUUR0000SAM": ["500", "505", "510", "-", "520"],
    "CUUR0000SEFV": ["280", "280", "282.8", "285.6", "288.4"],
    "CUUR0000SETB01": ["200", "220", "180", "200", "240"],
}
JAN, FEB, MAR, APR, MAY = (month("2019-01", offset) for offset in range(5))
GAS = "Gas & Transport"
EXPECTED_INDEX = [
    ("1000", JAN, 104.1),
    ("1000", FEB, 98.8),
    ("1000", APR, 109.2),
    ("200", FEB, 102.0),
    ("200", MAR, 61.8),
]


def make_price_response_body() -> str:
    months = [month("2018-12", offset) for offset in range(5)]
    return body(
        *(
            (
                series_id,
                [
                    (f"{period:%Y}", f"M{period:%m}", value)
                    for period, value in zip(months, values)
                ],
            )
            for series_id, values in PRICES_FROM_DECEMBER_2018.items()
        )
    )


@pytest.fixture(scope="module")
def transactions(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("example")
    (data_dir / "export.csv").write_text(CSV)
    return load_transactions(
        spark, str(data_dir / "export.csv"), str(data_dir / "loaded")
    )


@pytest.fixture(scope="module")
def prices(spark):
    responses_df = make_df(
        spark,
        "price_responses",
        [(1, at("2019-06-01"), 200, make_price_response_body())],
    )
    return rebase(responses.build_price_series(responses_df)).checkpoint()


@pytest.fixture(scope="module")
def weights(transactions):
    return monthly_weights(categorize(transactions))


@pytest.fixture(scope="module")
def index(weights, prices):
    return personal_index(weights, prices)


def test_load_drops_invalid_rows_and_categorize_drops_refunds(transactions, weights):
    assert (
        transactions.count(),
        categorize(transactions).count(),
        weights.count(),
    ) == (17, 14, 13)


def test_base_weights_use_first_month_per_card(weights):
    assert_same_rows(base_month(weights), [("1000", JAN), ("200", FEB)])
    assert_same_rows(
        base_weights(weights),
        [
            ("1000", JAN, "Groceries", "Groceries", 0.4),
            ("1000", JAN, GAS, GAS, 0.2),
            ("1000", JAN, GAS, "Travel", 0.1),
            ("1000", JAN, "Other", "Home", 0.25),
            ("1000", JAN, "Other", None, 0.05),
            ("200", FEB, "Health & Fitness", "Health & Fitness", 0.4),
            ("200", FEB, "Other", None, 0.6),
        ],
    )


def test_index_skips_inactive_months_and_decreases_when_price_is_missing(index):
    assert_same_rows(index, EXPECTED_INDEX)


def test_index_is_consistent_across_spending_grains(transactions, prices):
    spending_df = bucketize(categorize(transactions))
    assert_same_rows(personal_index(spending_df, prices), EXPECTED_INDEX)
    assert_same_rows(
        personal_index(bucket_weights(spending_df), prices), EXPECTED_INDEX
    )


def test_supports_custom_category_and_bucket_mappings(transactions, prices):
    purchases_df = categorize(transactions, {"travel": "Trips"})
    index_df = personal_index(monthly_weights(purchases_df, {"Trips": GAS}), prices)
    assert_same_rows(
        index_df.filter(index_df.month == JAN), [("1000", JAN, 0.1 * 110 + 0.9 * 101)]
    )


def test_shock_returns_one_row_per_fine_category(weights, prices):
    assert_same_rows(
        reports.filter_by_card(scenario.shock(weights, prices, GAS, 20), "1000").drop(
            "cc_num"
        ),
        [
            (JAN, GAS, 104.1, 0.2, 108.264, 4.164),
            (JAN, "Travel", 104.1, 0.1, 106.182, 2.082),
            (FEB, None, 98.8, 0.0, 98.8, 0.0),
            (APR, GAS, 109.2, 0.6, 122.304, 13.104),
            (APR, "Travel", 109.2, 0.2, 113.568, 4.368),
        ],
    )


def test_bucket_level_shock_returns_one_row_per_month(weights, prices):
    shocked_df = scenario.shock(weights, prices, GAS, 20, apart=())
    assert_same_rows(
        reports.filter_by_card(shocked_df, "1000").select("month", "scenario_cpi"),
        [(JAN, 110.346), (FEB, 98.8), (APR, 126.672)],
    )


def test_default_bucket_shock_includes_uncategorized_spend(weights, prices):
    shocked_df = reports.filter_by_card(
        scenario.shock(weights, prices, "Other", 50), "1000"
    )
    assert_same_rows(
        shocked_df.select("month", "fine_category", "weight"),
        [(JAN, "Home", 0.25), (JAN, None, 0.05), (FEB, None, 0.0), (APR, None, 0.0)],
    )


def test_formats_labels_for_negative_shock(weights, prices):
    latest_df = scenario.get_latest_shock(weights, prices, GAS, -20)
    assert_same_rows(
        latest_df.select(
            "cc_num", "baseline_text", "scenario_text", "delta_text", "shock_label"
        ),
        [
            ("1000", "109.20", "96.10", "-13.10", "Gas & Transport -20%"),
            ("200", "61.80", "61.80", "+0.00", "Gas & Transport -20%"),
        ],
    )


@pytest.mark.parametrize("bucket, shock_pct", [(None, 20), ("(none)", 20), (GAS, 0)])
def test_shock_returns_no_rows_for_missing_bucket_or_zero_pct(
    weights, prices, bucket, shock_pct
):
    assert scenario.shock(weights, prices, bucket, shock_pct).isEmpty()


@pytest.mark.parametrize("bucket, shock_pct", [("Travel", 20), (GAS, 51), (GAS, -51)])
def test_shock_rejects_unknown_bucket_or_out_of_range_pct(
    weights, prices, bucket, shock_pct
):
    with pytest.raises(ValueError):
        scenario.shock(weights, prices, bucket, shock_pct)


@pytest.mark.parametrize(
    "options, cells",
    [
        ({}, (0.4, None, 0.15, None, 0.15)),
        ({"fill": 0.0}, (0.4, 0.0, 0.15, 0.0, 0.15)),
        ({"combine": "sum"}, (0.4, None, 0.3, None, 0.3)),
    ],
)
def test_weights_pivot_applies_fill_and_aggregation_options(weights, options, cells):
    pivot_df = reports.weights_pivot(weights, **options)
    assert_same_rows(pivot_df.filter(pivot_df.month == JAN), [("1000", JAN, *cells)])


def test_headline_comparison_includes_inactive_months(index, prices):
    headline_by_month = {JAN: 101.0, FEB: 102.0, MAR: 103.0, APR: 104.0}
    expected = [
        (*row, headline_by_month[row[1]])
        for row in [*EXPECTED_INDEX, ("1000", MAR, None)]
    ]
    assert_same_rows(reports.compare_to_headline(index, prices), expected)


def test_card_ordinals_use_lexicographic_order(index):
    assert_same_rows(reports.card_ordinals(index), [("1000", 0), ("200", 1)])


def test_forward_fills_missing_months(index):
    filled_df = series.forward_fill(index).filter("is_filled")
    assert_same_rows(filled_df, [("1000", MAR, 98.8, True, FEB)])


def test_short_history_falls_back_to_naive_forecast(index):
    history_summaries = [("1000", "2019-04", 109.2, 4), ("200", "2019-03", 61.8, 2)]
    expected = [
        (
            card,
            month(last_month, step),
            value,
            value,
            value,
            "naive",
            history_length,
            value,
        )
        for card, last_month, value, history_length in history_summaries
        for step in range(1, 13)
    ]
    assert_same_rows(forecast.seasonal_forecast(index), expected)


def test_chart_bounds_are_padded_by_ten_percent(index):
    bounds_df = timeline.compute_chart_bounds(index, forecast.seasonal_forecast(index))
    assert_same_rows(
        bounds_df.select("cc_num", "first_month", "last_month", "low", "high"),
        [
            ("1000", JAN, month("2020-04"), 97.76, 110.24),
            ("200", FEB, month("2020-03"), 57.78, 106.02),
        ],
    )


def test_stale_forecast_keeps_only_months_after_history(index):
    stale_df = forecast.flat_forecast(index.filter(index.month == JAN), steps=4)
    assert_same_rows(
        timeline.filter_future_forecast(stale_df, index).select("cc_num", "month"),
        [("1000", MAY)],
    )
    assert_same_rows(
        timeline.build_timeline(index, stale_df).select("cc_num", "month", "kind"),
        [
            *(("1000", period, "history") for period in (JAN, FEB, APR)),
            ("1000", MAY, "forecast"),
        ],
    )
