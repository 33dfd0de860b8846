"""Test sketches, peers, segments and category imputation against brute force and held-out rows."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import expr

from basketindex.functions.lookups import map_lookup
from basketindex.operators import exports, peers, population, quality, segments
from basketindex.operators.imputation import impute_categories
from basketindex.queries import cohorts, inflation
from basketindex.queries.dataset import Dataset
from basketindex.taxonomy import BUCKET_COLUMNS, FINE_CATEGORIES, CODE_TO_FINE_CATEGORY
from tests.support import (
    query_duckdb,
    assert_same_rows,
    at,
    make_df,
    to_sorted_tuples,
    write_tables,
)

PROFILES_SCHEMA = "cc_num string, " + ", ".join(
    f"{name} double" for name in BUCKET_COLUMNS
)
LINES_SCHEMA = "line_id bigint, merchant string, category string, amt double"


@pytest.fixture(params=["sample_dir", "odd_dir"])
def folder(request):
    if request.param == "odd_dir":
        request.getfixturevalue("like_a_cluster")
    return request.getfixturevalue(request.param)


def test_active_card_counts_are_exact_at_low_cardinality(spark, folder):
    expected = query_duckdb(
        folder,
        """WITH buys AS (
               SELECT month, cc_num, unnest([category, 'All']) AS category FROM purchase_facts)
           SELECT month, category, count(*), count(DISTINCT cc_num), (
               SELECT count(DISTINCT cc_num) FROM buys e WHERE e.category = b.category
               AND date_diff('month', e.month, b.month) BETWEEN 0 AND 11)
           FROM buys b GROUP BY month, category""",
    )
    assert_same_rows(cohorts.approx_active_cards(spark, folder), expected)


def test_high_cardinality_card_counts_are_within_tolerance_and_ignore_duplicates(spark):
    spending = spark.range(14 * 30_000).selectExpr(
        "string(id) AS cc_num",
        "add_months('2020-01-01', int(id % 14)) AS month",
        "'Other' AS category",
    )
    estimates = population.active_cards(spending).drop("purchases")
    for offset, row in enumerate(
        sorted(estimates.filter("category = 'All'").collect())
    ):
        assert row.cards == pytest.approx(30_000, rel=0.05)
        assert row.cards_12m == pytest.approx(30_000 * min(offset + 1, 12), rel=0.05)
    with_duplicates = population.active_cards(spending.union(spending).repartition(3))
    assert_same_rows(with_duplicates.drop("purchases"), estimates)


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize("position", ["id", "499999 - id", "id * 7919 % 500000"])
def test_detects_heavy_hitters_when_cardinality_exceeds_sketch_capacity(
    spark, position
):
    card = """CASE WHEN n < 150000 THEN 'hot' WHEN n < 151000 THEN ''
                   WHEN n < 151499 THEN 'below' ELSE string(n) END AS cc_num"""
    df = (
        spark.range(0, 500_000, numPartitions=3)
        .selectExpr(f"{position} AS n")
        .selectExpr(card)
    )
    actual = {row.cc_num: row for row in quality.heavy_cards(df).collect()}
    assert actual.keys() == {"hot", ""}
    assert actual["hot"].row_estimate == pytest.approx(150_000, abs=500)
    assert actual[""].row_estimate == pytest.approx(1000, abs=500)
    assert actual[""].total_rows == 500_000


def test_heavy_hitter_estimates_are_close_to_exact_counts(spark, folder):
    counts = dict(
        query_duckdb(folder, "SELECT cc_num, count(*) FROM transactions_raw GROUP BY 1")
    )
    total = sum(counts.values())
    actual = quality.heavy_cards(Dataset(spark, folder).transactions).collect()
    heavy_hitters = {card for card, count in counts.items() if count >= 0.002 * total}
    assert heavy_hitters <= {row.cc_num for row in actual}
    for card, estimate, total_rows in actual:
        assert total_rows == total and counts[card] >= 0.001 * total
        assert abs(estimate - counts[card]) <= 0.001 * total


def test_quantile_rank_error_is_within_one_percent(spark, folder):
    query = """SELECT month, list(yoy_pct ORDER BY yoy_pct) FROM inflation_rates
                WHERE yoy_pct IS NOT NULL GROUP BY month"""
    rates = dict(query_duckdb(folder, query))
    estimates = inflation.approx_inflation_quantiles(spark, folder).collect()
    assert {row.month: row.cards for row in estimates} == {
        m: len(v) for m, v in rates.items()
    }
    for row in estimates:
        for percentile in (10, 25, 50, 75, 90):
            min_rank = max(math.floor((percentile - 1) / 100 * row.cards), 1)
            max_rank = min(math.ceil((percentile + 1) / 100 * row.cards) + 1, row.cards)
            low = rates[row.month][min_rank - 1]
            high = rates[row.month][max_rank - 1]
            assert low - 1e-9 <= row[f"p{percentile}"] <= high + 1e-9


def measure_peer_accuracy(profiles, peers_df, stretch):
    """Validate a peer table's structure and score it against a brute-force search.

    Return the fraction of peers within ``stretch`` times the exact distance at the same rank.
    """
    points = np.array(list(profiles.values()))
    hits = []
    peers_by_card = {}
    for card, rank, peer, distance in sorted(to_sorted_tuples(peers_df)):
        peers_by_card.setdefault(card, []).append((rank, peer, distance))
    assert peers_by_card.keys() == profiles.keys()
    for card, card_peers in peers_by_card.items():
        ranks, peer_ids, distances = zip(*card_peers)
        assert ranks == tuple(range(1, min(6, len(profiles))))
        assert len({card, *peer_ids}) == len(peer_ids) + 1 and list(
            distances
        ) == sorted(distances)
        expected_distances = [
            math.dist(profiles[card], profiles[peer_id]) for peer_id in peer_ids
        ]
        assert np.allclose(distances, expected_distances, rtol=0, atol=1e-12)
        nearest_distances = np.sort(np.linalg.norm(points - profiles[card], axis=1))[
            1:6
        ]
        hits += list(np.array(distances) <= stretch * nearest_distances + 1e-9)
    return np.mean(hits)


def load_profiles(folder):
    spend = {}
    query = "SELECT cc_num, fine_category, sum(spend) FROM purchase_facts GROUP BY ALL"
    for card, category, amount in query_duckdb(folder, query):
        spend.setdefault(card, np.zeros(12))[
            [*FINE_CATEGORIES, None].index(category)
        ] = amount
    return {card: amounts / amounts.sum() for card, amounts in spend.items()}


def test_peers_are_exact_for_few_cards(spark, folder):
    actual = cohorts.similar_baskets(spark, folder)
    assert measure_peer_accuracy(load_profiles(folder), actual, stretch=1) == 1


def test_similar_baskets_are_accurate_across_multiple_blocks(spark, tmp_path):
    amounts = np.random.default_rng(0).exponential(
        size=(4200, len(CODE_TO_FINE_CATEGORY))
    )
    rows = [
        (at("2020-01-01"), str(card), code, amount)
        for card, card_amounts in enumerate(amounts)
        for code, amount in zip(CODE_TO_FINE_CATEGORY, card_amounts)
    ]
    folder = write_tables(tmp_path, transactions_raw=rows)
    actual = cohorts.similar_baskets(spark, folder)
    assert measure_peer_accuracy(load_profiles(folder), actual, stretch=1.1) > 0.99


def test_segmentation_raises_when_not_converged(spark, sample_dir):
    profiles = segments.build_bucket_profiles(Dataset(spark, sample_dir).spending)
    with pytest.raises(RuntimeError, match="not settled"):
        segments.segment(profiles, max_passes=1)


def test_peers_are_accurate_with_many_duplicate_profiles(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    points = np.random.default_rng(0).dirichlet(np.ones(12), 6000)
    points[:2000] = np.eye(12)[3]
    profiles = {str(i): point.tolist() for i, point in enumerate(points)}
    profiles_df = make_df(
        spark, "cc_num string, profile array<double>", profiles.items()
    )
    actual = peers.find_nearest_peers(profiles_df, block_size=256)
    assert measure_peer_accuracy(profiles, actual, stretch=1.1) > 0.97


@pytest.mark.parametrize("cards", [1, 2, 4])
def test_all_other_cards_are_peers_in_small_populations(spark, cards):
    rows = [(str(i), [1.0, 0.0]) for i in range(cards)]
    actual = peers.find_nearest_peers(
        make_df(spark, "cc_num string, profile array<double>", rows)
    )
    assert actual.count() == cards * (cards - 1)


def within_cluster_sum_of_squares(points, labels):
    clusters = (points[labels == label] for label in set(labels))
    return sum(len(cluster) * cluster.var(axis=0).sum() for cluster in clusters)


def test_segments_are_stable_and_outperform_largest_bucket_baseline(spark, folder):
    rows = to_sorted_tuples(cohorts.basket_segments(spark, folder))
    points = np.array([row[1:6] for row in rows])
    labels, distances = (np.array([row[column] for row in rows]) for column in (6, 7))
    assert set(labels) == set(range(6))
    assert points.sum(axis=1) == pytest.approx(1)

    centroids = np.array([points[labels == label].mean(axis=0) for label in range(6)])
    centroid_distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert distances == pytest.approx(
        centroid_distances[range(len(rows)), labels], abs=1e-9
    )
    assert np.mean(centroid_distances.argmin(axis=1) == labels) >= 0.98
    assert within_cluster_sum_of_squares(
        points, labels
    ) <= within_cluster_sum_of_squares(points, points.argmax(axis=1))

    shuffled = segments.build_bucket_profiles(
        Dataset(spark, folder).spending
    ).repartition(3)
    assert_same_rows(segments.segment(shuffled), rows)


@pytest.mark.parametrize("distinct", [1, 3, 6])
def test_few_distinct_profiles_get_separate_segments(spark, distinct):
    shares = [0.9 + i % distinct / 70 for i in range(30)]
    rows = [(str(i), share, 1 - share, 0.0, 0.0, 0.0) for i, share in enumerate(shares)]
    actual = segments.segment(make_df(spark, PROFILES_SCHEMA, rows)).collect()
    assert len({row.segment for row in actual}) == distinct
    assert max(row.distance for row in actual) < 1e-9


def test_every_unlabelled_purchase_gets_a_category(spark, folder):
    actual = cohorts.category_imputation(spark, folder)
    unlabelled_query = """SELECT line_id, merchant FROM parsed_lines WHERE reason IS NULL AND amt > 0
                    AND category NOT IN (SELECT code FROM code_hierarchy)"""
    assert_same_rows(
        actual.select("line_id", "merchant"), query_duckdb(folder, unlabelled_query)
    )
    for row in actual.collect():
        assert row.predicted in FINE_CATEGORIES and 0 <= row.confidence <= 1


@pytest.mark.parametrize(
    "hidden_by, accuracy", [("line_id", 0.85), ("lower(merchant)", 0.6)]
)
def test_imputation_recovers_masked_categories(spark, sample_dir, hidden_by, accuracy):
    lines = exports.get_valid_lines(
        Dataset(spark, sample_dir).table("export_lines"), ["merchant"]
    )
    masked = lines.withColumn(
        "category", expr(f"if(hash({hidden_by}) % 5 = 0, NULL, category)")
    )
    labels = lines.select(
        "line_id", map_lookup("category", CODE_TO_FINE_CATEGORY).alias("truth")
    )
    scored = impute_categories(masked).join(labels.dropna(), "line_id")
    assert scored.selectExpr("avg(int(predicted = truth))").first()[0] >= accuracy


def test_imputation_prefers_merchant_labels_then_name_tokens_then_prior(spark):
    # Merchant names are synthetic.
    examples = [
        *[("Große Fuel", "food_dining")] * 16,
        *[("Große Fuel", "gas_transport")] * 4,
        *[(f"{name} Fuel", "gas_transport") for name in "ABCDEFGH"],
        *[("Bazaar", "home")] * 40,
    ]
    unlabelled = [
        (name, "?") for name in ("GROSSE FUEL", "New fuel", "Unheard Of", None)
    ]
    rows = [(line_id, *line, 1.0) for line_id, line in enumerate(examples + unlabelled)]
    actual = impute_categories(make_df(spark, LINES_SCHEMA, rows)).select(
        "merchant", "predicted"
    )
    assert dict(actual.collect()) == {
        "GROSSE FUEL": "Restaurants & Dining",
        "New fuel": "Gas & Transport",
        "Unheard Of": "Home",
        None: "Home",
    }
    assert impute_categories(make_df(spark, LINES_SCHEMA, rows[-4:])).isEmpty()
