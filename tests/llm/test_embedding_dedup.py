"""Test the pigeonhole similarity join against brute-force pairwise cosine similarity."""

from collections import defaultdict

import numpy as np
import pytest

from basketindex.llm import queries
from basketindex.llm.embedding_dedup import find_near_duplicate_vectors
from tests.llm.support import (
    read_sample_rows,
    reference_components,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, make_df


def brute_force_dedup(rows, min_cosine=0.98):
    groups = defaultdict(list)
    edges = []
    neighbor_counts = [0] * len(rows)
    for idx, (_, vector, label) in enumerate(rows):
        values = np.array(vector or [], float)
        if label is not None and np.isfinite(values).all() and values.any():
            values /= np.abs(values).max()
            groups[label, len(values)].append((idx, values / np.linalg.norm(values)))
    for members in groups.values():
        indices, unit_vectors = map(np.array, zip(*members))
        for i, j in indices[
            np.argwhere(unit_vectors @ unit_vectors.T >= min_cosine)
        ].tolist():
            neighbor_counts[i] += i != j
            edges.append((rows[i][0], rows[j][0]))
    roots = reference_components([row[0] for row in rows], edges)
    return [
        (row[0], n, roots[row[0]], row[0] == roots[row[0]])
        for row, n in zip(rows, neighbor_counts)
    ]


def table(spark, rows):
    vectors_df = make_df(
        spark, "vec_id bigint, embedding array<double>, label int", rows
    )
    return with_conflicting_columns(vectors_df.repartition(3))


def generate_clustered_embeddings(dims, min_cosine, count=600):
    """Generate clustered embeddings with pairwise similarities close to the threshold.

    One skewed cluster holds about a third of the rows, and the other clusters are small.
    """
    rng = np.random.default_rng(dims)
    centroids = rng.normal(size=(60, dims))
    centroids /= np.linalg.norm(centroids, axis=1, keepdims=True)
    cluster_ids = rng.integers(0, 60, count) * (np.arange(count) % 3 > 0)
    vectors = centroids[cluster_ids] + rng.normal(size=(count, dims)) * np.sqrt(
        (1 - min_cosine) / dims
    )
    vectors[-50:] = vectors[0]
    return [
        (idx, vector.tolist(), int(idx % 7 == 0)) for idx, vector in enumerate(vectors)
    ]


def test_matches_brute_force_on_sample_data(spark, sample_dir):
    expected = brute_force_dedup(
        read_sample_rows(sample_dir, "embeddings", "vec_id", "embedding", "label")
    )
    assert_same_rows(queries.embedding_components(spark, sample_dir), expected)


@pytest.mark.parametrize(
    "dims, min_cosine, settings",
    [
        (64, 0.98, {}),
        (64, 0.98, {"cell_rows": 64, "tile_rows": 100}),
        (11, 0.9, {"blocks": 3, "cell_rows": 4}),
        (3, 0.999, {}),
    ],
)
def test_counts_each_similar_pair_exactly_once(spark, dims, min_cosine, settings):
    rows = generate_clustered_embeddings(dims, min_cosine)
    expected = brute_force_dedup(rows, min_cosine)
    assert sum(row[1] for row in expected) > 10_000
    assert_same_rows(
        find_near_duplicate_vectors(table(spark, rows), min_cosine, **settings),
        expected,
    )


@pytest.mark.usefixtures("like_a_cluster")
def test_matches_brute_force_on_edge_cases(spark):
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("-inf")],
    ]
    valid = [
        [1.0, 0.0],
        [1.0, -0.0],
        [1e300, 1e298],
        [1e-300, 0.0],
        [1.0],
        [1.0, 0.0, 0.0],
    ]
    rows = [
        (idx, vector, 1)
        for idx, vector in enumerate([*invalid, *invalid, *valid, [-1.0]])
    ]
    rows += [
        (50, [1.0, 0.0], None),
        (51, [1.0, 0.0], None),
        (52, [2.0], 2),
        (52, [2.0], 2),
    ]
    actual_df = find_near_duplicate_vectors(
        table(spark, [*rows, (None, [1.0, 0.0], 1)])
    )
    assert_same_rows(actual_df, brute_force_dedup(rows))


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_vectors(table(spark, [])).collect() == []
