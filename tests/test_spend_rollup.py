"""Tests for the spend rollup: exact counts for arbitrary categories, and shuffle behaviour."""

import re

import pytest

from basketindex.operators.population import spend_rollup
from tests.support import assert_same_rows, make_df, month

SPENDING_SCHEMA = (
    "cc_num string, month date, category string, fine_category string, spend double"
)
JANUARY = month("2024-01")
FEBRUARY = month("2024-02")


def test_card_level_shuffles_exclude_category_columns(spark, capsys):
    rows = [
        ("a", JANUARY, "Other", "Home", 1.0),
        ("a", JANUARY, "Other", "Shopping", 2.0),
    ]
    spend_rollup(make_df(spark, SPENDING_SCHEMA, rows)).explain("formatted")
    exchanges = re.findall(
        r"\) Exchange\nInput \[\d+\]: \[(.*)\]", capsys.readouterr().out
    )
    card_exchanges = [columns for columns in exchanges if "cc_num" in columns]
    assert card_exchanges
    assert not [columns for columns in card_exchanges if "category" in columns]


@pytest.mark.usefixtures("like_a_cluster")
def test_handles_duplicates_nulls_and_custom_categories(spark):
    rows = [
        ("a", JANUARY, "Kid's", "Toys", 1.0),
        ("a", JANUARY, "Kid's", "Toys", 1.0),
        ("a", JANUARY, "Kid's", None, 2.0),
        ("a", FEBRUARY, "Gifts", "Toys", 4.0),
        ("b", FEBRUARY, "Gifts", "Toys", 8.0),
        ("b", FEBRUARY, None, "", None),
        (None, JANUARY, "Kid's", "Toys", 16.0),
        (None, JANUARY, "Kid's", "Toys", 32.0),
    ]
    expected = [
        ("fine", JANUARY, "Kid's", "Toys", 4, 50.0, 2),
        ("fine", JANUARY, "Kid's", None, 1, 2.0, 1),
        ("fine", FEBRUARY, "Gifts", "Toys", 2, 12.0, 2),
        ("fine", FEBRUARY, None, "", 1, None, 1),
        ("bucket", JANUARY, "Kid's", None, 5, 52.0, 2),
        ("bucket", FEBRUARY, "Gifts", None, 2, 12.0, 2),
        ("bucket", FEBRUARY, None, None, 1, None, 1),
        ("month", JANUARY, None, None, 5, 52.0, 2),
        ("month", FEBRUARY, None, None, 3, 12.0, 2),
        ("total", None, None, None, 8, 64.0, 3),
    ]
    assert_same_rows(spend_rollup(make_df(spark, SPENDING_SCHEMA, rows)), expected)


def test_null_months_are_grouped_separately(spark):
    rows = [
        ("a", None, "Other", "Home", 1.0),
        ("a", None, "Other", "Shopping", 2.0),
        ("a", JANUARY, "Other", "Home", 4.0),
    ]
    expected = [
        ("fine", None, "Other", "Home", 1, 1.0, 1),
        ("fine", None, "Other", "Shopping", 1, 2.0, 1),
        ("fine", JANUARY, "Other", "Home", 1, 4.0, 1),
        ("bucket", None, "Other", None, 2, 3.0, 1),
        ("bucket", JANUARY, "Other", None, 1, 4.0, 1),
        ("month", None, None, None, 2, 3.0, 0),
        ("month", JANUARY, None, None, 1, 4.0, 1),
        ("total", None, None, None, 3, 7.0, 3),
    ]
    assert_same_rows(spend_rollup(make_df(spark, SPENDING_SCHEMA, rows)), expected)


def test_empty_input_returns_no_total_row(spark):
    assert spend_rollup(make_df(spark, SPENDING_SCHEMA, [])).collect() == []
