"""Partition a corpus to co-locate identical byte windows, without shuffling the windows.

A window's anchor is the minimum hash of its n-grams (winnowing; Schleimer, Wilkerson and Aiken,
2003). Identical windows have the same anchor, and about a dozen adjacent windows share one.
A window whose anchor occurs in no other document cannot be a duplicate, so it is not indexed. The
others get a routing key, derived from their anchor's first occurrence in the corpus. Adjacent
anchors of a duplicated passage share a routing key, so the passage is shuffled in long segments.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketindex.llm.batches import (
    binary_array,
    flatten_bytes,
    with_arrow_batch_limit,
    split_batches_by_bytes,
    concat_ranges,
    runs,
    splitmix64,
    iter_sorted_groups,
)
from basketindex.skew import shuffle_partitions

# Consecutive windows of one document. The key holds their anchor, and later their routing key.
SEGMENT_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("key", "<i8"), ("start", "<i4"), ("windows", "<u2")]
)
# Routing key for hot anchors, which occur too often for one task.
HOT_KEY_ROUTE = 0

_PACKED_SCHEMA = "bucket bigint, stretches binary"
_ANCHOR_RATIO = 0.56
# Longer anchors produce far fewer false positives, but there are too many of them to shuffle.
_LONG_ANCHOR_RATIO = 0.84
_ROUTE_WINDOWS = 72
_MAX_WINDOWS = 96
_HASH_CHUNK_SIZE = 1 << 15
_BATCH_BYTES = 4 << 20
_BUCKET_BYTES = 8 << 20
_HELD_STRETCHES = 1 << 20
# Most anchors are not shared, so the shuffle back to documents needs fewer buckets.
_ANCHOR_BUCKETS_PER_DOC_BUCKET = 4
# An anchor this frequent in one batch is a hot key in any large corpus, so it bypasses its bucket.
_BATCH_HOT_KEY_THRESHOLD = 32


def find_candidate_segments(
    texts_df: DataFrame, total_bytes: int, window: int, crowd: int
) -> DataFrame:
    """Find the windows that may occur in another document, packed as `SEGMENT_DTYPE` records.

    ``texts_df`` has ``doc_id`` and a binary ``bytes`` column, at most ``total_bytes`` in total.
    The result has the columns ``doc_id, stretches, crowded``. Identical windows get the same
    routing key. An anchor that occurs more than ``crowd`` times is assigned `HOT_KEY_ROUTE`, and
    ``crowded`` counts a document's windows with that key.
    """
    min_buckets = _ANCHOR_BUCKETS_PER_DOC_BUCKET * shuffle_partitions(
        texts_df.sparkSession
    )
    buckets = max(min_buckets, ceil(total_bytes / _BUCKET_BYTES))

    def shuffle_by_bucket(df: DataFrame) -> DataFrame:
        return df.repartition("bucket").sortWithinPartitions("bucket")

    # Hot keys are detected per batch, so a retried task must see the same batches.
    sorted_df = with_arrow_batch_limit(texts_df).sortWithinPartitions("doc_id")
    anchored_df = sorted_df.mapInArrow(
        partial(_segment_by_anchor, window, crowd, buckets), _PACKED_SCHEMA
    )
    routed_df = shuffle_by_bucket(anchored_df).mapInArrow(
        partial(_route_shared_anchors, crowd, buckets), _PACKED_SCHEMA
    )
    return shuffle_by_bucket(routed_df).mapInArrow(
        _merge_adjacent_segments, "doc_id bigint, stretches binary, crowded bigint"
    )


def unpack_segments(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the `SEGMENT_DTYPE` records in a binary column and the record count per row."""
    data, offsets = flatten_bytes(column)
    return data.view(SEGMENT_DTYPE), np.diff(offsets) // SEGMENT_DTYPE.itemsize


def compute_window_anchors(
    data: np.ndarray, window: int, share: float = _ANCHOR_RATIO
) -> np.ndarray:
    """Compute the anchor of every window in ``data``, building hashes and minima by doubling."""
    hashes = data.astype(np.uint64)
    span = 1
    ngram_size = ceil(window * share)
    while span < ngram_size:
        step = min(span, ngram_size - span)
        left_factor, right_factor = splitmix64(np.array([span, -span])) | np.uint64(1)
        hashes = hashes[:-step] * left_factor + hashes[step:] * right_factor
        span = span + step
    while span < window:
        step = min(span - ngram_size + 1, window - span)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        span = span + step
    return hashes


def narrow_candidates(
    data: np.ndarray, offsets: np.ndarray, doc_ids: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Trim each candidate to the range that may also occur in another document.

    Returns candidate indices, offsets into ``data`` and lengths. With the candidates co-located
    in one task, a longer anchor prunes more windows from their ends, and drops candidates that
    share only a common phrase with the others.
    """
    anchors = np.empty(len(data), np.uint64)
    for chunk_start in range(0, len(data) - window + 1, _HASH_CHUNK_SIZE):
        chunk = data[chunk_start : chunk_start + _HASH_CHUNK_SIZE + window - 1]
        chunk_anchors = compute_window_anchors(chunk, window, _LONG_ANCHOR_RATIO)
        anchors[chunk_start : chunk_start + len(chunk_anchors)] = chunk_anchors
    counts = np.maximum(np.diff(offsets) - window + 1, 0)
    positions = concat_ranges(offsets[:-1], counts)
    row_idx = np.repeat(np.arange(len(counts)), counts)
    run_bounds = runs(anchors[positions], row_idx)
    keys = anchors[positions[run_bounds[:-1]]]
    order = np.argsort(keys)
    key_bounds = runs(keys[order])
    run_doc_ids = doc_ids[row_idx[run_bounds[order]]]
    is_shared = np.minimum.reduceat(run_doc_ids, key_bounds[:-1]) < np.maximum.reduceat(
        run_doc_ids, key_bounds[:-1]
    )
    shared_runs = np.sort(order[np.repeat(is_shared, np.diff(key_bounds))])
    row_bounds = runs(row_idx[run_bounds[shared_runs]])
    starts = run_bounds[shared_runs[row_bounds[:-1]]]
    ends = run_bounds[shared_runs[row_bounds[1:] - 1] + 1]
    return row_idx[starts], positions[starts], ends - starts + window - 1


def _pack_segments(
    key_col: str, keys: np.ndarray, segments: np.ndarray
) -> pa.RecordBatch:
    bounds = runs(keys)
    packed = binary_array(segments.view(np.uint8), bounds * SEGMENT_DTYPE.itemsize)
    return pa.record_batch(
        {key_col: keys[bounds[:-1]], "stretches": packed.cast(pa.binary())}
    )


def _route_to_doc_buckets(segments: np.ndarray, anchor_buckets: int) -> pa.RecordBatch:
    """Hash-partition routed segments into document buckets, which have negative ids."""
    doc_buckets = np.uint64(anchor_buckets // _ANCHOR_BUCKETS_PER_DOC_BUCKET)
    bucket_ids = ~(splitmix64(segments["doc_id"]) % doc_buckets).astype(np.int64)
    order = np.argsort(bucket_ids)
    return _pack_segments("bucket", bucket_ids[order], segments.take(order))


def _split_hot_anchors(
    segments: np.ndarray, crowd: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort segments by anchor and split off hot anchors, leaving a zero-window marker for each."""
    segments = segments.take(np.argsort(segments["key"]))
    bounds = runs(segments["key"])
    counts = np.diff(bounds)
    is_hot = counts > crowd
    is_hot[
        np.searchsorted(bounds, np.flatnonzero(segments["windows"] == 0), "right") - 1
    ] = True
    remove_mask = np.repeat(is_hot, counts)
    hot_segments = segments.compress(remove_mask & (segments["windows"] > 0))
    hot_segments["key"] = HOT_KEY_ROUTE
    marker_idx = bounds[:-1][is_hot]
    segments["windows"][marker_idx], remove_mask[marker_idx] = 0, False
    return segments.compress(~remove_mask), hot_segments


def _segment_by_anchor(
    window: int, crowd: int, buckets: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split texts into single-anchor segments and assign each to its anchor's bucket."""
    for batch in split_batches_by_bytes(batches, "bytes", _BATCH_BYTES):
        data, offsets = flatten_bytes(batch["bytes"])
        num_windows = len(data) - window + 1
        if num_windows <= 0:
            continue
        is_start = np.zeros(len(data) + 1, bool)
        is_start[offsets] = is_start[np.maximum(offsets - window + 1, 0)] = is_start[
            ::_HASH_CHUNK_SIZE
        ] = True
        key_chunks = []
        for chunk_start in range(0, num_windows, _HASH_CHUNK_SIZE):
            anchors = compute_window_anchors(
                data[chunk_start : chunk_start + _HASH_CHUNK_SIZE + window - 1], window
            )
            chunk_mask = is_start[chunk_start : chunk_start + len(anchors)]
            chunk_mask[1:] |= anchors[1:] != anchors[:-1]
            key_chunks.append(
                splitmix64(anchors.compress(chunk_mask)) % np.uint64(buckets << 32)
            )
        starts = np.flatnonzero(is_start[:num_windows])
        row_idx = np.repeat(
            np.arange(len(batch)), np.diff(np.searchsorted(starts, offsets))
        )
        segments = np.empty(len(starts), SEGMENT_DTYPE)
        segments["doc_id"] = batch["doc_id"].to_numpy()[row_idx]
        segments["key"] = np.concatenate(key_chunks)
        segments["start"] = starts - offsets[row_idx]
        segments["windows"] = np.diff(starts, append=num_windows)
        segments = segments.compress(starts + window <= offsets[row_idx + 1])
        segments, hot_segments = _split_hot_anchors(
            segments, min(crowd, _BATCH_HOT_KEY_THRESHOLD)
        )
        yield _pack_segments("bucket", segments["key"] >> 32, segments)
        yield _route_to_doc_buckets(hot_segments, buckets)


def _route_shared_anchors(
    crowd: int, buckets: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Route each bucket's shared anchors, flushing hot anchors incrementally to limit memory."""
    empty = np.empty(0, SEGMENT_DTYPE)
    routed = [empty]
    for bucket_batches in iter_sorted_groups(batches, "bucket"):
        buffered = [empty]
        for batch in bucket_batches:
            if batch["bucket"][0].as_py() < 0:
                yield batch
                continue
            buffered.append(unpack_segments(batch["stretches"])[0])
            if sum(map(len, buffered[1:])) > _HELD_STRETCHES:
                remaining, hot_segments = _split_hot_anchors(
                    np.concatenate(buffered), crowd
                )
                buffered = [remaining]
                routed = [*routed, hot_segments]
            if sum(map(len, routed)) > _HELD_STRETCHES:
                yield _route_to_doc_buckets(np.concatenate(routed), buckets)
                routed = [empty]
        remaining, hot_segments = _split_hot_anchors(np.concatenate(buffered), crowd)
        routed += [hot_segments, _route_to_first_occurrence(remaining)]
    yield _route_to_doc_buckets(np.concatenate(routed), buckets)


def _route_to_first_occurrence(segments: np.ndarray) -> np.ndarray:
    """Keep segments whose anchor occurs in multiple documents and assign their routing keys.

    ``segments`` must be sorted by anchor.
    """
    bounds = runs(segments["key"])
    run_starts = bounds[:-1]
    counts = np.diff(bounds)
    doc_ids = segments["doc_id"].copy()
    first_doc_ids = np.minimum.reduceat(doc_ids, run_starts)
    is_shared = np.maximum.reduceat(doc_ids, run_starts) > first_doc_ids
    first_doc_starts = np.where(
        doc_ids == np.repeat(first_doc_ids, counts),
        segments["start"],
        np.iinfo("i4").max,
    )
    block_idx = (
        np.minimum.reduceat(first_doc_starts, run_starts)[is_shared] // _ROUTE_WINDOWS
    )
    routing_keys = (
        splitmix64(
            splitmix64(first_doc_ids[is_shared]) + block_idx.astype(np.uint64)
        ).view(np.int64)
        | 1
    )
    routed = segments.compress(np.repeat(is_shared, counts))
    routed["key"] = np.repeat(routing_keys, counts[is_shared])
    return routed


def _merge_adjacent_segments(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Merge each document's adjacent segments that share a routing key, up to a maximum length."""
    for bucket_batches in iter_sorted_groups(batches, "bucket"):
        segments = np.concatenate(
            [unpack_segments(batch["stretches"])[0] for batch in bucket_batches]
        )
        segments = segments.take(np.lexsort((segments["start"], segments["doc_id"])))
        window_counts = segments["windows"].astype(np.int64)
        gap_offsets = segments["start"] + window_counts - np.cumsum(window_counts)
        running_hot_count = np.cumsum(segments["key"] == HOT_KEY_ROUTE)
        run_starts = runs(
            segments["doc_id"], segments["key"], gap_offsets, running_hot_count
        )[:-1]
        run_windows = np.add.reduceat(window_counts, run_starts)
        num_chunks = -(-run_windows // _MAX_WINDOWS)
        merged = segments.take(np.repeat(run_starts, num_chunks))
        chunk_offsets = concat_ranges(0, num_chunks) * _MAX_WINDOWS
        merged["start"] += chunk_offsets
        merged["windows"] = np.minimum(
            np.repeat(run_windows, num_chunks) - chunk_offsets, _MAX_WINDOWS
        )
        doc_ids = merged["doc_id"].copy()
        hot_windows = merged["windows"] * (merged["key"] == HOT_KEY_ROUTE)
        doc_hot_windows = np.add.reduceat(
            hot_windows, runs(doc_ids)[:-1], dtype=np.int64
        )
        yield _pack_segments("doc_id", doc_ids, merged).append_column(
            "crowded", pa.array(doc_hot_windows)
        )
