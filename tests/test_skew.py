"""Skew helpers match the equivalent standard operations and spread hot keys across partitions."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, lit, spark_partition_id

from basketindex.skew import (
    aggregate_high_cardinality,
    join_lookup,
    salted_join,
    top_n_per_group,
    with_global_row_number,
    with_running_counts,
)
from tests.support import assert_same_rows

pytestmark = pytest.mark.usefixtures("like_a_cluster")


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where about 75% of rows have key 0 and some have a null key."""
    key_expr = "CASE WHEN id % 4 > 0 THEN 0 WHEN id % 100 > 0 THEN id % 97 END AS k"
    return spark.range(0, 8000, numPartitions=16).selectExpr("id", key_expr)


def largest_partition_share(df):
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join(spark, skewed, how):
    lookup = spark.range(100).selectExpr("id % 50 AS k", "id AS v")
    joined = salted_join(skewed, lookup, ["k"], "id", how)
    assert_same_rows(joined, skewed.join(lookup, "k", how))
    assert largest_partition_share(joined) < 0.3


@pytest.mark.parametrize("limit, broadcast", [("100000", True), ("100", False)])
def test_lookup_is_broadcast_only_within_threshold(
    spark, configure, skewed, limit, broadcast, capsys
):
    configure({"spark.basketindex.broadcastBytes": limit})
    lookup = spark.range(50).selectExpr("id AS k", "id AS v")
    joined = join_lookup(skewed, lookup, ["k"], "id")
    assert_same_rows(joined, skewed.join(lookup, "k"))
    joined.explain()
    assert ("BroadcastHashJoin" in capsys.readouterr().out) == broadcast


def test_hot_key_is_pre_aggregated_before_shuffle(skewed, monkeypatch):
    original_repartition = type(skewed).repartitionById
    shuffled_dfs = []

    def repartition_spy(df, *args):
        shuffled_dfs.append(original_repartition(df, *args))
        return shuffled_dfs[-1]

    monkeypatch.setattr(type(skewed), "repartitionById", repartition_spy)
    aggregates = F.count("*"), F.min("id")
    grouped = aggregate_high_cardinality(skewed, ["k"], *aggregates)
    assert_same_rows(grouped, skewed.groupBy("k").agg(*aggregates))
    (unaggregated,) = shuffled_dfs
    assert largest_partition_share(unaggregated) < 0.3


@pytest.mark.parametrize("count", [3, 1500])
def test_top_n_per_group(skewed, count):
    ids_by_key = {}
    for row in skewed.collect():
        ids_by_key.setdefault(row.k, []).append(row.id)
    expected = [
        (row_id, key, rank)
        for key, ids in ids_by_key.items()
        for rank, row_id in enumerate(sorted(ids, reverse=True)[:count], 1)
    ]
    assert_same_rows(
        top_n_per_group(skewed, "k", [desc("id")], count, "place"), expected
    )


def test_row_numbers_are_consecutive_and_hot_key_spans_partitions(skewed):
    numbered = with_global_row_number(
        skewed.select("k").fillna(-1), ["k"], "position", first=1
    )
    keys = sorted(-1 if row.k is None else row.k for row in skewed.collect())
    assert [tuple(row) for row in numbered.collect()] == [
        (k, n) for n, k in enumerate(keys, 1)
    ]
    assert largest_partition_share(numbered) < 0.3


def test_running_counts_accumulate_across_partitions(spark):
    df = spark.range(1000).repartition(5)
    actual = with_running_counts(df, ["id"], thirds=expr("id % 3 = 0"), every=lit(True))
    assert_same_rows(actual, [(i, i // 3 + 1, i + 1) for i in range(1000)])
