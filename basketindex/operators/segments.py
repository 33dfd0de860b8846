"""Cluster cards into segments with a similar spending mix, and so similar inflation exposure.

This is k-means, where each iteration aggregates the checkpointed profiles to one row per segment.
MLlib initialises from a sample that depends on the partitioning. This implementation initialises
from each card's largest bucket, so results are reproducible and never worse than that grouping.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, get, sqrt, struct

from basketindex.functions.buckets import (
    bucket_columns,
    bucket_sum,
    bucket_sum_sql,
    format_bucket_sql,
    bucket_struct,
)
from basketindex.sources.workspace import materialize
from basketindex.taxonomy import BUCKET_COLUMNS

Centroids = Sequence[Sequence[float]]

# A variance below this is floating-point noise between equal profiles.
_VARIANCE_EPSILON = 1e-24


def build_bucket_profiles(spending: DataFrame) -> DataFrame:
    """Compute each bucket's share of total spend per card."""
    shares = bucket_columns("sum(if(category = {bucket}, spend, 0)) / sum(spend)")
    return spending.groupBy("cc_num").agg(*shares)


def _squared_distances(centroids: Centroids) -> Column:
    """Return an array of squared distances, one per centroid.

    Centroids are passed as data so that all iterations reuse the same generated code.
    """
    records = [
        {name: round(x, 14) for name, x in zip(BUCKET_COLUMNS, centroid)}
        for centroid in centroids
    ]
    fields = ", ".join(format_bucket_sql("{b}: double"))
    squared_distance_sql = bucket_sum_sql("({b} - centre.{b}) * ({b} - centre.{b})")
    centroids_sql = f"from_json('{json.dumps(records)}', 'array<struct<{fields}>>')"
    return expr(f"transform({centroids_sql}, centre -> {squared_distance_sql})")


def _assign_segments(
    profiles: DataFrame, centroids: Centroids, output_col: str = "segment"
) -> DataFrame:
    return (
        profiles.withColumn("squares", _squared_distances(centroids))
        .withColumn(
            output_col, expr("int(array_position(squares, array_min(squares))) - 1")
        )
        .drop("squares")
    )


def _summarise_segments(
    profiles: DataFrame, centroids: Centroids, previous_centroids: Centroids
) -> list[Row]:
    """Collect stats per non-empty segment; ``moved`` counts cards whose assignment changed."""
    return sorted(
        _assign_segments(
            _assign_segments(profiles, previous_centroids, "earlier"), centroids
        )
        .groupBy("segment")
        .agg(
            expr("count(*) AS cards"),
            bucket_struct("avg({b})").alias("mean"),
            bucket_sum("var_pop({b})").alias("variance"),
            expr("count_if(segment != earlier) AS moved"),
        )
        .collect()
    )


def _find_split_centroid(
    profiles: DataFrame, centroids: Centroids, cluster: Row
) -> list[float]:
    """Return a centroid that splits a segment, offset from its mean towards its farthest card."""
    distance_and_profile = struct(
        _squared_distances([cluster.mean]).alias("square"),
        array(*BUCKET_COLUMNS).alias("profile"),
    )
    members = _assign_segments(profiles, centroids).filter(
        col("segment") == cluster.segment
    )
    farthest_profile = members.agg(F.max(distance_and_profile)["profile"]).first()[0]
    return [
        mean + (share - mean) / 10
        for mean, share in zip(cluster.mean, farthest_profile)
    ]


def segment(
    profiles: DataFrame,
    num_segments: int = 6,
    tolerance: float = 0.01,
    max_passes: int = 1000,
) -> DataFrame:
    """Add each card's ``segment`` and its ``distance`` to that segment's mean profile.

    While there are fewer than ``num_segments`` segments, the one with the largest sum of squared
    errors is split. Iteration stops once at most a ``tolerance`` fraction of cards is closer to
    another segment's mean. Raises ``RuntimeError`` if it does not converge within ``max_passes``.
    """
    if num_segments < len(BUCKET_COLUMNS):
        raise ValueError(
            f"there must be at least one segment per bucket, not {num_segments} in all"
        )
    profiles = materialize(profiles)
    centroids = [
        [float(name == bucket) for name in BUCKET_COLUMNS] for bucket in BUCKET_COLUMNS
    ]
    clusters = _summarise_segments(profiles, centroids, centroids)

    for _ in range(max_passes):
        if not clusters:
            break
        means = [cluster.mean for cluster in clusters]
        splittable = [
            cluster for cluster in clusters if cluster.variance > _VARIANCE_EPSILON
        ]
        should_split = len(clusters) < num_segments and splittable
        if should_split:
            cluster_to_split = max(
                splittable, key=lambda cluster: cluster.cards * cluster.variance
            )
            means.append(_find_split_centroid(profiles, centroids, cluster_to_split))
        new_clusters = _summarise_segments(profiles, means, centroids)
        reassigned_fraction = sum(cluster.moved for cluster in new_clusters) / sum(
            cluster.cards for cluster in new_clusters
        )
        if reassigned_fraction <= tolerance and not should_split:
            break
        centroids, clusters = means, new_clusters
    else:
        raise RuntimeError(f"the segments have not settled after {max_passes} passes")

    means = dict(enumerate(centroids)) | {
        cluster.segment: cluster.mean for cluster in clusters
    }
    distance = sqrt(get(_squared_distances(list(means.values())), "segment"))
    return _assign_segments(profiles, centroids).withColumn("distance", distance)
