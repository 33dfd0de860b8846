"""Check physical plans for scans, shuffles, broadcasts and Python UDF evaluation."""

import re

import pytest

from basketindex.operators import reports
from basketindex.operators.forecast import seasonal_forecast
from basketindex.queries.catalog import all_queries
from basketindex.queries.dataset import Dataset

# Expected number of shuffles by card. Each query scans transactions once and has no large join.
# The backtest needs a third shuffle (one row per card) because Spark loses partitioning
# information across a Python UDF.
CARD_SHUFFLES = {
    "approx_active_cards": 0,
    "base_weights": 2,
    "basket_drift": 2,
    "basket_quality": 2,
    "chained_index": 2,
    "distinct_users": 1,
    "first_transactions": 1,
    "forecast_backtest": 3,
    "forecast_naive": 2,
    "forward_fill": 2,
    "headline_sensitivity": 2,
    "heavy_cards": 0,
    "index_formulas": 2,
    "inflation_drivers": 2,
    "inflation_rates": 2,
    "monthly_weights": 1,
    "net_spend_weights": 1,
    "personal_index": 2,
    "personal_vs_headline": 2,
    "population_index": 2,
    "priced_basket": 2,
    "real_spend": 2,
    "scenario_latest": 2,
    "scenario_sweep": 2,
    "weights_pivot": 1,
}


@pytest.fixture
def plan_of(capsys, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    configure({"spark.sql.maxMetadataStringLength": "999"})

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name, shuffles", CARD_SHUFFLES.items())
def test_single_scan_and_expected_shuffle_count(
    spark, sample_dir, plan_of, name, shuffles
):
    plan = plan_of(all_queries()[name](spark, sample_dir))
    (scan,) = re.findall(r"FileScan.*transactions_raw.*", plan)
    assert "loaded_at" not in scan
    assert plan.count("Exchange hashpartitioning(cc_num") == shuffles
    assert not re.search(
        "SortMergeJoin|CartesianProduct|NestedLoop|BatchEvalPython", plan
    )
    assert plan.count("ArrowEvalPython") == (name == "forecast_backtest")


def test_index_uses_predicate_pushdown_and_partial_aggregation(
    spark, sample_dir, plan_of
):
    plan = plan_of(Dataset(spark, sample_dir).index)
    assert re.search(r"PushedFilters: .*GreaterThan\(amt,0.0\)", plan)
    assert re.search(
        r"Exchange hashpartitioning\(cc_num\S+ month.*\n.*partial_sum", plan
    )


def test_card_filter_is_pushed_down_through_forecast(spark, sample_dir, plan_of):
    card_forecast = reports.filter_by_card(
        seasonal_forecast(Dataset(spark, sample_dir).index), "42"
    )
    assert re.search(r"PushedFilters: .*EqualTo\(cc_num,42\)", plan_of(card_forecast))


@pytest.mark.parametrize(
    "name", ["first_transactions", "top_inflation_cards", "base_weights"]
)
def test_window_group_limit_is_applied_before_shuffle(spark, sample_dir, plan_of, name):
    plan = plan_of(all_queries()[name](spark, sample_dir))
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


@pytest.mark.parametrize(
    "name, parser",
    [
        ("price_observations", "StructField(misfit"),
        ("load_reconciliation", "split(line_text"),
    ],
)
def test_text_is_parsed_once(spark, sample_dir, plan_of, name, parser):
    assert plan_of(all_queries()[name](spark, sample_dir)).count(parser) == 1
