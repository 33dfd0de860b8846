"""Duplicate counts are exact, and the number of groups per task stays bounded as input grows."""

import math
import re

import pytest
from pyspark.sql.functions import spark_partition_id

from basketindex.operators.quality import find_duplicate_transactions
from tests.support import assert_same_rows, at, make_df

# All card numbers and transactions in this module are synthetic.
NOON = at("2024-01-01 12:00")
EARLY = at("2024-01-02")
LATE = at("2024-03-01")


def make_duplicate_transactions(spark, num_pairs):
    return spark.range(0, 2 * num_pairs, numPartitions=4).selectExpr(
        f"timestamp_ntz '{NOON}' AS trans_date",
        "'one card' AS cc_num",
        "'home' AS category",
        f"double(id % {num_pairs}) AS amt",
        f"timestamp_ntz '{EARLY}' AS loaded_at",
    )


@pytest.mark.parametrize("count", [4_000, 20_000])
def test_partition_size_stays_bounded_as_input_grows(spark, configure, count):
    configure({"spark.basketindex.rowsPerTask": "1000"})
    duplicates = find_duplicate_transactions(make_duplicate_transactions(spark, count))
    partition_sizes = [
        row["count"]
        for row in duplicates.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == count
    assert max(partition_sizes) < 650


def test_no_partial_aggregation_before_shuffle(spark, capsys):
    find_duplicate_transactions(make_duplicate_transactions(spark, 1000)).explain()
    plan_nodes = re.findall("HashAggregate|Exchange", capsys.readouterr().out)
    assert plan_nodes == ["HashAggregate", "HashAggregate", "Exchange"]


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize("zeros", [1, 2000])
def test_duplicate_counts_are_exact_for_edge_case_values_and_hot_keys(spark, zeros):
    edge_cases = [
        ("1", None, 5.0),
        ("1", "", 5.0),
        ("1", "home", -5.0),
        (None, "home", None),
    ]
    edge_cases += [("1", "home", math.nan), ("1", "home", math.inf)]
    rows = [
        (NOON, *values, loaded_at)
        for loaded_at in (LATE, EARLY)
        for values in edge_cases
    ]
    rows += [(NOON, "2", None, 0.0, EARLY), (NOON, "2", None, -0.0, LATE)] * zeros
    rows += [(NOON, "1", "Home", float(amt), EARLY) for amt in range(-500, 500)]
    expected = [
        (NOON, *values, 2, EARLY, LATE, 5.0 * (values[2] == 5.0))
        for values in edge_cases
    ]
    expected.append((NOON, "2", None, 0.0, 2 * zeros, EARLY, LATE, 0.0))
    duplicates = find_duplicate_transactions(
        make_df(spark, "transactions_raw", rows).repartition(7)
    )
    assert_same_rows(duplicates, expected)
