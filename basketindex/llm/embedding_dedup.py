"""Near-duplicate detection for embeddings using a subspace pigeonhole join.

Unit vectors with cosine similarity at least ``t`` have squared distance at most ``2 - 2t``. When
the dimensions are split into blocks, at least one block must be within its proportional share of
that bound. The union of one low-dimensional range join per block therefore contains every match.
A random rotation first balances variance across blocks. Each range join is partitioned by a grid:
a vector is assigned to one home cell and replicated to the higher-numbered cells within its radius.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise
from math import ceil, sqrt
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exists,
    explode,
    forall,
    greatest,
    inline,
    least,
    lit,
    log2,
    pmod,
    sequence,
    size,
    xxhash64,
)

from basketindex.llm.batches import list_array
from basketindex.llm.components import connected_components, reduce_to_star_edges
from basketindex.skew import join_lookup, salted_join
from basketindex.sources.workspace import materialize

# Rotated coordinates are quantised to integers on this scale, so that every task computes exactly
# the same block distances and agrees on which block reports a pair.
_SCALE = 1 << 14
# Each axis is split into at most 4 bins. Narrower bins would cost more in replication than they save.
_SLAB_BITS = 2
_STRIP_ROWS = 256
_ASSIGNMENT_BATCH_ROWS = 2048
_CELL_ASSIGNMENTS_TYPE = "array<struct<block: int, cell: bigint, resident: boolean>>"
_CELL_KEY_COLUMNS = ["label", "dims", "block", "cell"]


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    min_cosine: float = 0.98,
    blocks: int = 8,
    cell_rows: int = 1024,
    tile_rows: int = 4096,
) -> DataFrame:
    """Return ``vec_id, n_links, component_id, kept`` for each ``vec_id, embedding, label`` row.

    Two vectors match if they have the same label and dimension and their double-precision cosine
    similarity is at least ``min_cosine``. The result is exact for all settings. Each component is
    identified by its smallest id, which is the one kept. A vector has no matches if its label is
    null, or if it is null, empty, all zeros or contains a null or non-finite value. Duplicate rows
    count as separate vectors. Rows with a null id are dropped, extra columns are ignored, and
    empty input produces empty output.

    Exact duplicates are searched only once. Each label's grid has about ``cell_rows`` vectors per
    cell. Cells with more than ``tile_rows``, such as dense clusters, are split into tiles across
    tasks. Tasks emit only match counts and spanning star edges, not all matching pairs.
    """
    if not -1 < min_cosine < 1:
        raise ValueError(f"min_cosine must lie between -1 and 1, not {min_cosine}")
    vectors = embeddings.filter(col("vec_id").isNotNull()).select(
        col("vec_id").cast("bigint"), "label", "embedding"
    )
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_nonzero = exists("embedding", lambda value: value != 0)
    distinct_vectors = materialize(
        vectors.filter(col("label").isNotNull() & is_finite & is_nonzero)
        .groupBy("label", "embedding")
        .agg(F.min("vec_id").alias("node"), count("*").alias("copies"))
        .withColumn("dims", size("embedding"))
    )

    def join_tile(key: tuple[pa.Scalar, ...], tile: pa.Table) -> pa.Table:
        _, dims, block, _, low_shard, high_shard = (part.as_py() for part in key)
        blocks_to_check = _split_dimensions(dims, blocks, min_cosine)[: block + 1]
        return _join_tile(tile, blocks_to_check, low_shard < high_shard, min_cosine)

    tiles = _split_into_tiles(
        _with_cell_assignments(distinct_vectors, blocks, min_cosine, cell_rows),
        tile_rows,
    )
    matches = materialize(
        tiles.groupBy(*_CELL_KEY_COLUMNS, "low", "high").applyInArrow(
            join_tile, "node bigint, parent bigint, links bigint"
        )
    )
    component_lookup = (
        distinct_vectors.join(
            matches.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        .join(connected_components(matches.filter("parent < node")), "node", "left")
        .select(
            "label",
            "embedding",
            (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links"),
            coalesce("component_id", "node").alias("root"),
        )
    )
    component_id = coalesce("root", "vec_id")
    return salted_join(
        vectors, component_lookup, ["label", "embedding"], "vec_id", "left"
    ).select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        (col("vec_id") == component_id).alias("kept"),
    )


def _split_dimensions(
    dims: int, blocks: int, min_cosine: float
) -> list[tuple[slice, int]]:
    """Return each block's dimension slice and search radius, padded for quantisation error."""
    boundaries = sorted({dims * block // blocks for block in range(blocks + 1)})
    radius_per_dim = _SCALE * sqrt((2 - 2 * min_cosine) / dims) + 1
    return [
        (slice(start, stop), ceil(radius_per_dim * sqrt(stop - start)) + 1)
        for start, stop in pairwise(boundaries)
    ]


def _to_matrix(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy().astype(float).reshape(len(lists), -1)


def _to_unit_vectors(embeddings: pa.Array) -> np.ndarray:
    vectors = _to_matrix(embeddings)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _with_cell_assignments(
    vectors: DataFrame, blocks: int, min_cosine: float, cell_rows: int
) -> DataFrame:
    """Add each vector's ``rotated`` coordinates and its grid cells (``places``) for all blocks."""
    grid_depth = greatest(F.ceil(log2(count("*") / cell_rows)), lit(1)).cast("int")
    depths = materialize(
        vectors.groupBy("label", "dims").agg(grid_depth.alias("depth"))
    )
    with_depth = join_lookup(vectors, depths, ["label", "dims"], "node")
    schema = f"{with_depth.schema.toDDL()}, rotated array<smallint>, places {_CELL_ASSIGNMENTS_TYPE}"
    return materialize(
        with_depth.mapInArrow(partial(_assign_cells, blocks, min_cosine), schema)
    )


def _assign_cells(
    blocks: int, min_cosine: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        grid_shapes = np.column_stack([batch["dims"], batch["depth"]])
        for dims, depth in np.unique(grid_shapes, axis=0).tolist():
            rotation, _ = np.linalg.qr(
                np.random.default_rng(dims).normal(size=(dims, dims))
            )
            group = batch.filter((grid_shapes == (dims, depth)).all(axis=1))
            for start in range(0, len(group), _ASSIGNMENT_BATCH_ROWS):
                rows = group.slice(start, _ASSIGNMENT_BATCH_ROWS)
                points = np.rint(
                    _to_unit_vectors(rows["embedding"]) @ rotation * _SCALE
                )
                offsets = np.arange(len(rows) + 1) * dims
                rotated = list_array(points.astype(np.int16).ravel(), offsets)
                cells = _find_candidate_cells(
                    points, _split_dimensions(dims, blocks, min_cosine), depth
                )
                yield rows.append_column("rotated", rotated).append_column(
                    "places", cells
                )


def _find_candidate_cells(
    points: np.ndarray, blocks: list[tuple[slice, int]], depth: int
) -> pa.Array:
    """Return each point's home cell and the higher-numbered cells within its radius, per block."""
    distribution = NormalDist(0, _SCALE / sqrt(points.shape[1]))
    candidates = []
    for block, (columns, radius) in enumerate(blocks):
        coordinates = points[:, columns].T
        row = np.arange(len(points))
        home_cell = np.zeros(len(points), np.int64)
        cell, sq_dist = home_cell, np.zeros(len(points))
        for axis, values in enumerate(coordinates):
            num_bins = 1 << min(_SLAB_BITS, len(range(axis, depth, len(coordinates))))
            bin_edges = np.rint(
                [distribution.inv_cdf(i / num_bins) for i in range(1, num_bins)]
            )
            nearest = np.clip(
                values[:, None], [-np.inf, *bin_edges], [*bin_edges, np.inf]
            )
            bin_sq_dist = sq_dist[:, None] + np.square(values[:, None] - nearest)[row]
            in_range, bin_idx = np.nonzero(bin_sq_dist <= radius**2)
            row = row[in_range]
            cell = cell[in_range] * num_bins + bin_idx
            sq_dist = bin_sq_dist[in_range, bin_idx]
            home_cell = home_cell * num_bins + np.searchsorted(bin_edges, values)
        row, cell = row[cell >= home_cell[row]], cell[cell >= home_cell[row]]
        candidates.append(
            (row, np.full(len(row), block, np.int32), cell, cell == home_cell[row])
        )
    row, *fields = map(np.concatenate, zip(*candidates))
    order = np.argsort(row, kind="stable")
    assignments = pa.StructArray.from_arrays(
        fields, ["block", "cell", "resident"]
    ).take(order)
    return list_array(
        assignments, np.searchsorted(row[order], np.arange(len(points) + 1))
    )


def _split_into_tiles(vectors: DataFrame, tile_rows: int) -> DataFrame:
    """Hash-partition each cell into shards of bounded size and build one tile per shard pair."""
    assignments = vectors.select("*", inline("places")).drop("places", "depth")
    shard_counts = assignments.groupBy(*_CELL_KEY_COLUMNS).agg(
        F.ceil(count("*") / tile_rows).alias("shares")
    )
    with_counts = join_lookup(
        assignments,
        materialize(shard_counts.filter("shares > 1")),
        _CELL_KEY_COLUMNS,
        "node",
        "left",
    )
    num_shards = coalesce("shares", lit(1))
    return (
        with_counts.withColumn("share", pmod(xxhash64("node"), num_shards))
        .withColumn("partner", explode(sequence(lit(0), num_shards - 1)))
        .withColumns(
            {"low": least("share", "partner"), "high": greatest("share", "partner")}
        )
        .drop("shares", "partner")
    )


def _within_radius(left: np.ndarray, right: np.ndarray, radius: int) -> np.ndarray:
    sq_norm_sums = np.square(left).sum(axis=1)[:, None] + np.square(right).sum(axis=1)
    return sq_norm_sums - 2 * left @ right.T <= radius**2


def _join_tile(
    tile: pa.Table,
    blocks: list[tuple[slice, int]],
    is_cross_shard: bool,
    min_cosine: float,
) -> pa.Table:
    """Range-join a tile on the last of ``blocks`` and verify pairs not found by earlier blocks.

    Rows are sorted along one axis, and each batch of home-cell rows is compared only with rows
    within the radius on that axis. Returns each matched node with the smallest node of its local
    component and its match count.
    """
    *prev_blocks, (columns, radius) = blocks
    points = _to_matrix(tile["rotated"].combine_chunks())
    order = np.argsort(points[:, columns.stop - 1])
    tile, points = tile.take(order), points[order]
    sort_key = points[:, columns.stop - 1]
    unit_vectors = _to_unit_vectors(tile["embedding"].combine_chunks())
    node, copies, shard, in_home_cell = (
        tile[name].to_numpy() for name in ("node", "copies", "share", "resident")
    )

    match_counts = np.zeros(len(tile), np.int64)
    star_edges = (node[:0], node[:0])
    home_rows = np.flatnonzero(in_home_cell)
    for start in range(0, len(home_rows), _STRIP_ROWS):
        left = home_rows[start : start + _STRIP_ROWS]
        right = np.arange(
            *np.searchsorted(sort_key, sort_key[left[[0, -1]]] + (-radius, radius + 1))
        )
        pairs = _within_radius(points[left, columns], points[right, columns], radius)
        pairs &= ~in_home_cell[right] | (left[:, None] < right)
        pairs &= (shard[left, None] != shard[right]) == is_cross_shard
        left_mask = pairs.any(axis=1)
        right_mask = pairs.any(axis=0)
        left = left[left_mask]
        right = right[right_mask]
        pairs = pairs[left_mask][:, right_mask]
        for prev_columns, prev_radius in prev_blocks:
            pairs &= ~_within_radius(
                points[left, prev_columns], points[right, prev_columns], prev_radius
            )
        pairs &= unit_vectors[left] @ unit_vectors[right].T >= min_cosine
        match_counts[left] += pairs @ copies[right]
        match_counts[right] += copies[left] @ pairs
        left_idx, right_idx = np.nonzero(pairs)
        star_edges = reduce_to_star_edges(
            *map(np.append, star_edges, (node[left[left_idx]], node[right[right_idx]]))
        )

    matched_nodes = node[match_counts > 0]
    parent_by_node = dict(zip(*star_edges))
    parent = np.array(
        [parent_by_node.get(node_id, node_id) for node_id in matched_nodes], np.int64
    )
    return pa.table(
        {
            "node": matched_nodes,
            "parent": parent,
            "links": match_counts[match_counts > 0],
        }
    )
