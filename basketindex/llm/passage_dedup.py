"""Cross-document passage deduplication with a sharded suffix array.

`anchors` splits the corpus into short pieces such that identical windows share a partition key
(``route``). Each task builds a suffix array over its pieces with `collection_bwt`. Suffixes with a
common prefix of at least one window are adjacent in that array, and the window is removed from
every document except the one with the smallest id.

Two steps prevent skew from very frequent text. Identical documents are indexed only once, and each
route accepts a bounded number of occurrences. Hot-key pieces over that limit are deduplicated both
before and after the shuffle, and the remainder are compared window by window in a second pass.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count,
    get,
    lit,
    make_valid_utf8,
    octet_length,
    size,
    struct,
    when,
    xxhash64,
)

from basketindex.llm.anchors import (
    HOT_KEY_ROUTE,
    narrow_candidates,
    find_candidate_segments,
    unpack_segments,
    compute_window_anchors,
)
from basketindex.llm.batches import (
    binary_array,
    lengths_to_offsets,
    flatten_bytes,
    split_batches_by_bytes,
    concat_ranges,
    runs,
    splitmix64,
    iter_sorted_groups,
)
from basketindex.llm.collection_bwt import MAX_PREFIX, suffix_array
from basketindex.skew import fits_broadcast, salted_join, shuffle_partitions
from basketindex.sources.workspace import (
    materialize,
    new_work_folder,
    materialize_and_clean_shuffles,
)

# Rows with a piece are candidates still to be checked. A null piece marks a byte span to remove.
_PIECE_SCHEMA = "route bigint, doc_id bigint, start bigint, length bigint, piece binary"
_SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"
_BATCH_BYTES = 1 << 20
_COLLECTION_BYTES = 2 << 20
_BUCKET_WINDOWS = 1 << 18


def find_duplicate_spans(
    docs: DataFrame,
    window: int = 50,
    crowd: int = 1024,
    index_folder: str | None = None,
) -> DataFrame:
    """Return ``doc_id, spans`` for documents with duplicate text, as sorted maximal byte ranges.

    A byte is in a span if it lies in ``window`` consecutive bytes that also occur in a document
    with a smaller id. ``crowd`` is the hot-key threshold: the number of times an anchor may occur
    before its pieces are spread across tasks. The result is exact for any threshold. Each task
    writes temporary index files to ``index_folder``, by default a new folder in the shared folder.
    """
    if not 1 <= window <= MAX_PREFIX:
        raise ValueError(f"window must be from 1 to {MAX_PREFIX} bytes, not {window}")
    texts = docs.filter(col("doc_id").isNotNull()).select(
        col("doc_id").cast("bigint"), _to_utf8_bytes(col("text")).alias("bytes")
    )
    digest_exprs = (
        "unhex(sha2(bytes, 256)) AS digest",
        "bigint(octet_length(bytes)) AS length",
    )
    digests = materialize(texts.selectExpr("doc_id", *digest_exprs))
    exact_duplicates = materialize_and_clean_shuffles(
        _exact_duplicate_spans(digests.filter(col("length") >= window))
    )
    duplicate_lookup = (
        broadcast(exact_duplicates)
        if fits_broadcast(exact_duplicates)
        else exact_duplicates
    )
    texts = texts.join(duplicate_lookup, "doc_id", "left_anti")
    total_bytes = digests.select(F.sum("length")).first()[0] or 0
    segments = materialize_and_clean_shuffles(
        find_candidate_segments(texts, total_bytes, window, crowd)
    )

    # Map-side deduplication depends on row order. Sort so that a retried task produces exactly
    # the same output as the original attempt.
    candidate_docs = texts.join(segments, "doc_id").sortWithinPartitions("doc_id")
    rows = candidate_docs.mapInArrow(partial(_extract_pieces, window), _PIECE_SCHEMA)

    folder = index_folder or new_work_folder(docs.sparkSession, "suffix-array")
    shard_key = (
        when(col("piece").isNull(), col("doc_id"))
        .when(col("route") == HOT_KEY_ROUTE, xxhash64("piece"))
        .otherwise(col("route"))
    )
    num_hot_windows = segments.select(F.sum("crowded")).first()[0] or 0
    buckets = shuffle_partitions(docs.sparkSession) + num_hot_windows // _BUCKET_WINDOWS
    rows = (
        rows.withColumn("shard", shard_key)
        .repartition("shard")
        .sortWithinPartitions("shard", "doc_id", "start")
        .mapInArrow(
            partial(_find_partition_duplicates, window, folder, buckets), _PIECE_SCHEMA
        )
        .repartition("route")
        .withColumn("bucket", when(col("piece").isNull(), -1).otherwise(col("route")))
        .sortWithinPartitions("bucket")
        .mapInArrow(partial(_find_hot_window_duplicates, window), _PIECE_SCHEMA)
    )

    spans_by_doc = (
        rows.select(*exact_duplicates.columns)
        .union(exact_duplicates)
        .repartition("doc_id")
    )
    spans = spans_by_doc.sortWithinPartitions("doc_id", "start").mapInArrow(
        _merge_spans, f"doc_id bigint, spans {_SPANS_TYPE}"
    )
    return materialize_and_clean_shuffles(spans)


def remove_duplicate_spans(docs: DataFrame, window: int = 50, **kwargs) -> DataFrame:
    """Return each row's ``doc_id, n_bytes``, `find_duplicate_spans` result and ``kept`` bytes.

    Texts are UTF-8, with invalid bytes replaced by U+FFFD. Null is treated as empty, and long texts
    are never truncated. Windows are matched against the original input and never cross document
    boundaries. Duplicates within a document are kept. Rows that share an id are one document, and
    its spans are removed from all of them. Rows with a null id are left intact and excluded from
    matching. Other columns are ignored, and empty input produces empty output.
    """
    rows = _with_spans(docs, window, **kwargs).select(
        "doc_id", _to_utf8_bytes(col("row.text")).alias("bytes"), "spans"
    )
    return rows.select(
        "doc_id",
        octet_length("bytes").cast("bigint").alias("n_bytes"),
        "spans",
        _strip_spans(col("bytes"), col("spans"), whole_characters=False).alias("kept"),
    )


def drop_duplicate_passages(docs: DataFrame, window: int = 50, **kwargs) -> DataFrame:
    """Remove duplicate passages as in `remove_duplicate_spans`, preserving all input columns.

    A character partially covered by a span is removed entirely. ``n_chars`` is recomputed if
    present. Fully duplicated documents are dropped, and those with no duplicates are unchanged.
    """
    row = col("row")
    is_unchanged = size("spans") == 0
    remaining_bytes = _strip_spans(
        when(~is_unchanged, _to_utf8_bytes(row["text"])),
        col("spans"),
        whole_characters=True,
    )
    updated_row = row.withField("text", col("rest"))
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", F.length("rest").cast(docs.schema["n_chars"].dataType)
        )
    is_full_duplicate = get("spans", 0) == struct(
        lit(0), octet_length(row["text"])
    ).cast("struct<start: bigint, end: bigint>")
    return (
        _with_spans(docs, window, **kwargs)
        .filter(~is_full_duplicate.eqNullSafe(True))
        .withColumn("rest", remaining_bytes.cast("string"))
        .select(when(is_unchanged, row).otherwise(updated_row).alias("row"))
        .select("row.*")
    )


def _to_utf8_bytes(text: Column) -> Column:
    return make_valid_utf8(coalesce(text, lit(""))).cast("binary")


def _exact_duplicate_spans(digests: DataFrame) -> DataFrame:
    """Return a full-length span for each exact duplicate of a document with a smaller id."""
    groups = digests.groupBy("digest").agg(
        F.min("doc_id").alias("first"), count("*").alias("n")
    )
    joined = salted_join(digests, groups.filter("n > 1"), ["digest"], "doc_id")
    return joined.filter("doc_id > first").selectExpr("doc_id", "0L AS start", "length")


def _with_spans(docs: DataFrame, window: int, **kwargs) -> DataFrame:
    rows = docs.select(col("doc_id").cast("bigint"), struct("*").alias("row"))
    joined = rows.join(find_duplicate_spans(docs, window, **kwargs), "doc_id", "left")
    return joined.withColumn("spans", coalesce("spans", array().cast(_SPANS_TYPE)))


def _build_piece_batch(
    route, doc_id, start, length, data: np.ndarray, positions: np.ndarray
) -> pa.RecordBatch:
    piece = binary_array(
        data[concat_ranges(positions, length)], lengths_to_offsets(length)
    ).cast(pa.binary())
    int_columns = [
        np.array(column, np.int64) for column in (route, doc_id, start, length)
    ]
    return pa.record_batch(
        [*int_columns, piece], ["route", "doc_id", "start", "length", "piece"]
    )


def _merged(
    doc_id: np.ndarray, start: np.ndarray, length: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Sort spans and merge those that are adjacent or overlapping within each document."""
    order = np.lexsort((start, doc_id))
    doc_id, start, end = doc_id[order], start[order], (start + length)[order]
    span_counts = np.diff(runs(doc_id))
    doc_offset = np.repeat(np.arange(len(span_counts)) << 32, span_counts)
    is_first = np.ones(len(start), bool)
    is_first[1:] = (start + doc_offset)[1:] > np.maximum.accumulate(end + doc_offset)[
        :-1
    ]
    first_idx = np.flatnonzero(is_first)
    return (
        doc_id[first_idx],
        start[first_idx],
        np.maximum.reduceat(end, first_idx) - start[first_idx],
    )


def _build_span_batch(
    doc_id: np.ndarray, start: np.ndarray, length: np.ndarray
) -> pa.RecordBatch:
    doc_id, start, length = _merged(doc_id, start, length)
    columns = [doc_id, doc_id, start, length, pa.nulls(len(start), pa.binary())]
    return pa.record_batch(columns, ["route", "doc_id", "start", "length", "piece"])


def _get_span_arrays(rows: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    return tuple(rows[name].to_numpy() for name in ("doc_id", "start", "length"))


def _has_earlier_duplicate(texts: pa.Array, doc_id: np.ndarray) -> np.ndarray:
    """Return a mask of the texts that also occur in a document with a smaller id."""
    text_codes = texts.dictionary_encode().indices.to_numpy()
    min_doc_id = np.full(len(texts), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_id, text_codes, doc_id)
    return doc_id > min_doc_id[text_codes]


def _deduplicate_hot_pieces(
    pieces: pa.RecordBatch,
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Drop hot-key pieces found in an earlier document. Return the rest and the duplicate spans."""
    doc_id, start, length = _get_span_arrays(pieces)
    is_dup = _has_earlier_duplicate(pieces["piece"], doc_id) & (
        pieces["route"].to_numpy() == HOT_KEY_ROUTE
    )
    return pieces.filter(~is_dup), _build_span_batch(
        doc_id[is_dup], start[is_dup], length[is_dup]
    )


def _extract_pieces(
    window: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def extract_from_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        data, bounds = flatten_bytes(batch["bytes"])
        segments, segment_counts = unpack_segments(batch["stretches"])
        positions = np.repeat(bounds[:-1], segment_counts) + segments["start"]
        max_length = np.maximum(np.repeat(bounds[1:], segment_counts) - positions, 0)
        length = np.minimum(segments["windows"] + window - 1, max_length)
        route, doc_id, start = (segments[name] for name in ("key", "doc_id", "start"))
        return _build_piece_batch(route, doc_id, start, length, data, positions)

    for large_batch in split_batches_by_bytes(batches, "bytes", 8 * _BATCH_BYTES):
        sub_batches = split_batches_by_bytes([large_batch], "bytes", _BATCH_BYTES)
        yield from _deduplicate_hot_pieces(
            pa.concat_batches(map(extract_from_batch, sub_batches))
        )


def _find_partition_duplicates(
    window: int, folder: str, buckets: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Index a partition's pieces in bounded-size collections, without splitting any shard."""
    buffer = None
    for batch in split_batches_by_bytes(batches, "piece", _BATCH_BYTES):
        is_span = batch["piece"].is_null()
        yield batch.filter(is_span).drop_columns("shard")
        pieces, spans = _deduplicate_hot_pieces(batch.filter(pc.invert(is_span)))
        yield spans
        is_hot = pieces["route"].to_numpy() == HOT_KEY_ROUTE
        yield from _bucket_windows(pieces.filter(is_hot), window, buckets)
        pieces = pieces.filter(~is_hot)
        buffer = pa.concat_batches([buffer, pieces]) if buffer else pieces
        if buffer["piece"].nbytes >= _COLLECTION_BYTES:
            last_shard_start = runs(buffer["shard"].to_numpy())[-2]
            yield _find_shard_duplicates(buffer[:last_shard_start], window, folder)
            buffer = buffer[last_shard_start:]
    if buffer:
        yield _find_shard_duplicates(buffer, window, folder)


def _window_dtype(window: int) -> np.dtype:
    return np.dtype([("text", f"V{window}"), ("doc_id", "<i8"), ("start", "<i4")])


def _deduplicate_windows(
    records: np.ndarray, window: int
) -> tuple[np.ndarray, pa.RecordBatch]:
    """Return indices of the records not found in an earlier document, and spans for the rest."""
    doc_id = records["doc_id"].copy()
    length = np.full(len(records), window)
    texts = binary_array(
        records["text"].copy().view(np.uint8), lengths_to_offsets(length)
    )
    is_dup = _has_earlier_duplicate(texts, doc_id)
    start = records["start"][is_dup].astype(np.int64)
    return np.flatnonzero(~is_dup), _build_span_batch(
        doc_id[is_dup], start, length[is_dup]
    )


def _bucket_windows(
    pieces: pa.RecordBatch, window: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    """Deduplicate the pieces' windows and assign the remaining ones to buckets by content hash.

    All window records for a bucket are packed into the ``piece`` column of a single row.
    """
    for batch in split_batches_by_bytes([pieces], "piece", _BUCKET_WINDOWS):
        data, bounds = flatten_bytes(batch["piece"])
        doc_id, start, length = _get_span_arrays(batch)
        counts = np.maximum(length - window + 1, 0)
        if not counts.any():
            continue
        positions = concat_ranges(bounds[:-1], counts)
        records = np.empty(len(positions), _window_dtype(window))
        records["text"] = (
            sliding_window_view(data, window)[positions].view(f"V{window}").ravel()
        )
        records["doc_id"], records["start"] = np.repeat(doc_id, counts), concat_ranges(
            start, counts
        )
        keep_idx, spans = _deduplicate_windows(records, window)
        yield spans

        bucket = splitmix64(
            compute_window_anchors(data, window, share=1)[positions[keep_idx]]
        ) % np.uint64(buckets)
        order = np.argsort(bucket, kind="stable")
        bucket_bounds = runs(bucket[order])
        route = bucket[order[bucket_bounds[:-1]]].astype(np.int64)
        packed = binary_array(
            records.take(keep_idx[order]).view(np.uint8),
            bucket_bounds * records.itemsize,
        )
        unused = np.zeros_like(route)
        yield pa.record_batch(
            [route, unused, unused, unused, packed], schema=spans.schema
        )


def _find_hot_window_duplicates(
    window: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Deduplicate each bucket's windows incrementally so duplicates do not accumulate in memory."""
    record_dtype = _window_dtype(window)
    for bucket in iter_sorted_groups(batches, "bucket"):
        buffer = [np.empty(0, record_dtype)]
        for batch in bucket:
            if batch["piece"].null_count:
                yield batch.drop_columns("bucket")
                continue
            buffer.append(flatten_bytes(batch["piece"])[0].view(record_dtype))
            if sum(map(len, buffer[1:])) > _BUCKET_WINDOWS:
                records = np.concatenate(buffer)
                keep_idx, spans = _deduplicate_windows(records, window)
                buffer = [records.take(keep_idx)]
                yield spans
        yield _deduplicate_windows(np.concatenate(buffer), window)[1]


def _find_shard_duplicates(
    pieces: pa.RecordBatch, window: int, folder: str
) -> pa.RecordBatch:
    """Return the spans of duplicate windows in complete shards, skipping single-document shards."""
    shard_bounds = runs(pieces["shard"].to_numpy())
    doc_id = pieces["doc_id"].to_numpy()
    has_multiple_docs = np.minimum.reduceat(
        doc_id, shard_bounds[:-1]
    ) < np.maximum.reduceat(doc_id, shard_bounds[:-1])
    pieces = pieces.filter(np.repeat(has_multiple_docs, np.diff(shard_bounds)))

    data, bounds = flatten_bytes(pieces["piece"])
    doc_id, start, _ = _get_span_arrays(pieces)
    row_idx, positions, length = narrow_candidates(data, bounds, doc_id, window)
    doc_id = doc_id[row_idx]
    start = start[row_idx] + positions - bounds[row_idx]
    data = data[concat_ranges(positions, length)]
    bounds = lengths_to_offsets(length)
    piece_idx = np.repeat(np.arange(len(row_idx), dtype=np.int32), length)
    suffixes, lcp = suffix_array(data, bounds, folder, shortest=window)

    matches_previous = lcp >= window
    has_match = matches_previous | np.roll(matches_previous, -1)
    positions = suffixes[has_match]
    group_starts = np.flatnonzero(~matches_previous[has_match])
    suffix_doc_id = doc_id[piece_idx[positions]]
    min_doc_id = np.repeat(
        np.minimum.reduceat(suffix_doc_id, group_starts),
        np.diff(group_starts, append=len(positions)),
    )
    is_dup = np.zeros(len(data), bool)
    is_dup[positions[suffix_doc_id > min_doc_id]] = True

    run_bounds = runs(is_dup, piece_idx)
    positions = run_bounds[:-1][is_dup[run_bounds[:-1]]]
    window_counts = np.diff(run_bounds)[is_dup[run_bounds[:-1]]]
    row_idx = piece_idx[positions]
    return _build_span_batch(
        doc_id[row_idx],
        start[row_idx] + positions - bounds[row_idx],
        window_counts + window - 1,
    )


def _merge_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one row of merged spans per document. The input must be sorted by document."""

    def collect_spans(rows: pa.RecordBatch) -> pa.RecordBatch:
        doc_id, start, length = _merged(*_get_span_arrays(rows))
        bounds = runs(doc_id)
        spans = pa.StructArray.from_arrays([start, start + length], ["start", "end"])
        span_lists = pa.ListArray.from_arrays(bounds.astype(np.int32), spans)
        return pa.record_batch({"doc_id": doc_id[bounds[:-1]], "spans": span_lists})

    buffer = None
    for batch in batches:
        buffer = pa.concat_batches([buffer, batch]) if buffer else batch
        last_doc_start = runs(buffer["doc_id"].to_numpy())[-2]
        yield collect_spans(buffer[:last_doc_start])
        buffer = buffer[last_doc_start:]
    if buffer:
        yield collect_spans(buffer)


def _strip_spans(text: Column, spans: Column, whole_characters: bool) -> Column:
    def remove_spans(data: bytes, doc_spans: list[dict]) -> bytes:
        bounds = [
            0,
            *(pos for span in doc_spans for pos in (span["start"], span["end"])),
            len(data),
        ]
        parts = [data[start:end] for start, end in zip(bounds[::2], bounds[1::2])]
        if whole_characters:
            parts = [part.decode(errors="ignore").encode() for part in parts]
        return b"".join(parts)

    @arrow_udf("binary")
    def remove_spans_udf(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        rows = (
            remove_spans(data.as_py() or b"", doc_spans.as_py())
            for data, doc_spans in zip(texts, span_lists)
        )
        return pa.array(rows, pa.binary(), size=len(texts))

    return remove_spans_udf(text, spans)
