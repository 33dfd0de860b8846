"""Near-duplicate detection using SimHash fingerprints and vantage-point trees.

The top levels of the tree partition the distinct fingerprints into shards. Each fingerprint has one
primary shard and is replicated (flagged ``visitor``) to later shards within its search radius. Each
shard builds a subtree over its primary rows and runs an exact range search for both primary rows
and replicas.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, repeat
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    lit,
    lower,
    lpad,
    pmod,
    struct,
    xxhash64,
)

from basketindex.llm.batches import with_arrow_batch_limit, iter_sorted_groups
from basketindex.llm.components import connected_components, reduce_to_star_edges
from basketindex.llm.vantage_tree import VantagePointTree, hamming_distance
from basketindex.skew import fits_broadcast, salted_join
from basketindex.sources.workspace import materialize

HASH_SEED = 42

_MIN_SHARDS = 16
_MAX_SHARDS = 16_384
_SAMPLE_PER_SHARD = 64
_MIN_SAMPLING_STEP = 16
_LEAF_SIZE = 256


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash: the bits set in more than half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A text shorter than a shingle
    is treated as a single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shifted_words = (words[offset:] for offset in range(min(shingle_words, len(words))))
    shingles = map(b" ".join, zip(*shifted_words))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)
    majority_bits = bits.sum(axis=0, dtype=np.uint32) > len(hashes) // 2
    return int.from_bytes(np.packbits(majority_bits).tobytes(), "little")


def compute_fingerprints(docs_df: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return ``doc_id`` and the signed `fingerprint` as ``bits``, treating null text as empty."""

    def hash_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = (
                fingerprint(text.as_py() or b"", shingle_words)
                for text in batch["text"]
            )
            bits = np.fromiter(hashes, np.uint64).view(np.int64)
            yield pa.record_batch({"doc_id": batch["doc_id"], "bits": bits})

    texts_df = docs_df.select(
        F.col("doc_id").cast("bigint"), F.col("text").cast("binary")
    )
    return with_arrow_batch_limit(texts_df).mapInArrow(
        hash_batches, "doc_id bigint, bits bigint"
    )


def find_near_duplicates(
    docs_df: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    shard_size: int = 200_000,
) -> DataFrame:
    """Return ``doc_id``, the hex ``fingerprint`` and ``component_id`` for each document.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits, and each
    component is identified by its smallest id. Fingerprints are deduplicated before the search.
    Null and blank texts share fingerprint 0, and long texts are not truncated. Rows with duplicate
    ids are each returned with their own fingerprint. Rows with a null id are dropped, other columns
    are ignored, and empty input returns an empty DataFrame.

    Each shard has about ``shard_size`` primary rows. The partition tree is built from a sample of
    64 fingerprints per shard, about a million at most. It affects shard balance but not the result.
    """
    if shingle_words < 1 or max_distance < 0:
        raise ValueError(
            "shingle_words must be positive and max_distance must not be negative"
        )
    hashed_df = materialize(
        compute_fingerprints(docs_df.filter(F.col("doc_id").isNotNull()), shingle_words)
    )
    distinct_df = materialize(
        hashed_df.groupBy("bits").agg(F.min("doc_id").alias("node"))
    )
    edges_df = (
        distinct_df.mapInArrow(
            partial(
                _assign_shards,
                _build_partition_tree(distinct_df, shard_size),
                max_distance,
            ),
            "bits bigint, node bigint, shard int, visitor boolean",
        )
        .repartition("shard")
        .sortWithinPartitions("shard", "visitor", "bits")
        .mapInArrow(partial(_search_shards, max_distance), "node bigint, parent bigint")
    )
    components_df = distinct_df.join(
        connected_components(edges_df), "node", "left"
    ).select("bits", coalesce("component_id", "node").alias("component_id"))
    return salted_join(hashed_df, components_df, ["bits"], "doc_id").select(
        "doc_id",
        lower(lpad(F.hex("bits"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def drop_near_duplicates(
    docs_df: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return the original rows with the smallest id in each near-duplicate component."""
    components_df = find_near_duplicates(docs_df, shingle_words, max_distance)
    duplicates_df = materialize(
        components_df.filter("doc_id != component_id").select("doc_id")
    )
    duplicates_df = (
        broadcast(duplicates_df) if fits_broadcast(duplicates_df) else duplicates_df
    )
    valid_df = docs_df.filter(F.col("doc_id").isNotNull()).select(
        "doc_id", struct("*").alias("row")
    )
    return valid_df.join(duplicates_df, "doc_id", "left_anti").select("row.*")


def _unsigned_bits(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    return rows["bits"].to_numpy().view(np.uint64)


def _build_partition_tree(distinct_df: DataFrame, shard_size: int) -> VantagePointTree:
    n_fingerprints = distinct_df.count()
    n_shards = min(_MAX_SHARDS, max(_MIN_SHARDS, ceil(n_fingerprints / shard_size)))
    step = max(
        _MIN_SAMPLING_STEP, ceil(n_fingerprints / (n_shards * _SAMPLE_PER_SHARD))
    )
    sample = (
        distinct_df.filter(pmod(xxhash64("bits"), lit(step)) == 0)
        .select("bits")
        .toArrow()
    )
    return VantagePointTree(
        np.sort(_unsigned_bits(sample)), ceil(len(sample) / n_shards)
    )


def _assign_shards(
    tree: VantagePointTree, max_distance: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Assign each fingerprint to its primary shard and replicate it to later shards in range.

    Replicating only to later shards ensures that each pair is compared in a single shard.
    """
    for batch in batches:
        bits = _unsigned_bits(batch)
        primary_shards = np.empty(len(bits), np.int32)
        for shard, primary_idx in tree.reach(bits, 0):
            primary_shards[primary_idx] = shard
        for shard, candidate_idx in tree.reach(bits, max_distance):
            row_idx = candidate_idx[primary_shards[candidate_idx] <= shard]
            shard_cols = [
                np.full(len(row_idx), shard, np.int32),
                primary_shards[row_idx] != shard,
            ]
            columns = [*batch.take(row_idx).columns, *shard_cols]
            yield pa.record_batch(columns, [*batch.column_names, "shard", "visitor"])


def _search_shards(
    max_distance: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Index each shard's primary rows, which sort first, then stream all its rows as queries."""
    for shard_batches in iter_sorted_groups(batches, "shard"):
        buffered_batches = []
        for batch in shard_batches:
            buffered_batches.append(batch)
            if batch["visitor"][-1].as_py():
                break
        primary_rows = pa.Table.from_batches(buffered_batches).filter(
            ~pc.field("visitor")
        )
        points = _unsigned_bits(primary_rows)
        nodes = primary_rows["node"].to_numpy()
        tree = VantagePointTree(points, _LEAF_SIZE)
        star_edges = nodes[:0], nodes[:0]
        for batch in chain(buffered_batches, shard_batches):
            queries = _unsigned_bits(batch)
            query_nodes = batch["node"].to_numpy()
            edges = [star_edges]
            for leaf, query_idx in tree.reach(queries, max_distance):
                point_idx = tree.leaves[leaf]
                is_match = (
                    hamming_distance(queries[query_idx, None], points[point_idx])
                    <= max_distance
                )
                row, col = np.nonzero(is_match)
                edges.append(
                    reduce_to_star_edges(
                        query_nodes[query_idx[row]], nodes[point_idx[col]]
                    )
                )
            star_edges = reduce_to_star_edges(*map(np.concatenate, zip(*edges)))
        yield pa.record_batch(list(star_edges), ["node", "parent"])
