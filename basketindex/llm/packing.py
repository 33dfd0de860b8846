"""Packing documents into training sequences using bin completion.

Only documents longer than a sequence are split. Each full-length piece is its own sequence. The
rest are sorted by length and assigned to shards round-robin, so every shard matches the corpus's
length distribution and can be packed independently with almost no loss of efficiency. Only lengths
and checksums are shuffled, unless the caller requests token ids.
"""

import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_sort,
    coalesce,
    col,
    collect_list,
    flatten,
    lit,
    struct,
)

from basketindex.llm.batches import (
    lengths_to_offsets,
    with_arrow_batch_limit,
    list_array,
    concat_ranges,
)
from basketindex.llm.bin_completion import pack_bins
from basketindex.llm.byte_bpe import ByteBpe
from basketindex.llm.word_cache import cache_per_worker
from basketindex.skew import shuffle_partitions, with_global_row_number
from basketindex.sources.workspace import materialize

_PIECES_SCHEMA = (
    "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
)
_PLACEMENT_SCHEMA = (
    "rank bigint, sequence_id bigint, offset bigint, shard_optimal boolean"
)


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    capacity: int,
    with_ids: bool = False,
) -> DataFrame:
    """Tokenise each document, append ``eos_id`` and split into pieces of up to ``capacity`` tokens.

    Returns ``doc_id, piece, start, length, ids_crc32``, plus ``ids`` if ``with_ids`` is set. Only a
    document's first piece can be shorter than ``capacity``. The checksum is over little-endian
    32-bit ids. Null and empty texts produce only ``eos_id``. Every row is treated as a separate
    document, even if its id is null or duplicated.
    """
    tokenizer = ByteBpe(tokenizer_path)
    get_tokenizer = cache_per_worker(docs.sparkSession, lambda: tokenizer)

    def tokenize_and_split(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, encoded in get_tokenizer().encode(batches):
            token_counts = encoded.value_lengths().to_numpy().astype(np.int64)
            ids = np.insert(
                encoded.flatten().to_numpy(), np.cumsum(token_counts), eos_id
            ).astype("<i4")
            piece_counts = token_counts // capacity + 1
            row_idx = np.repeat(np.arange(len(token_counts)), piece_counts)
            piece_idx = concat_ranges(0, piece_counts)
            length = np.where(
                piece_idx == 0, token_counts[row_idx] % capacity + 1, capacity
            )
            bounds = lengths_to_offsets(length)
            columns = {
                "doc_id": batch["doc_id"].take(row_idx),
                "piece": piece_idx.astype(np.int32),
                "start": bounds[:-1] - lengths_to_offsets(token_counts + 1)[row_idx],
                "length": length,
                "ids_crc32": [
                    zlib.crc32(ids[start:end]) for start, end in pairwise(bounds)
                ],
            }
            yield pa.record_batch(
                columns | ({"ids": list_array(ids, bounds)} if with_ids else {})
            )

    texts = docs.select(col("doc_id").cast("bigint"), col("text").cast("string"))
    schema = _PIECES_SCHEMA + (", ids array<int>" if with_ids else "")
    return with_arrow_batch_limit(texts).mapInArrow(tokenize_and_split, schema)


def pack_pieces(
    pieces: DataFrame, capacity: int, shard_size: int = 8192, steps_per_piece: int = 40
) -> DataFrame:
    """Assign each `tokenize_into_pieces` row a ``sequence_id`` and an ``offset`` in that sequence.

    Each shard has at most ``shard_size`` pieces and a search budget of ``steps_per_piece`` steps
    per piece. If the budget is exhausted, the best packing so far is used; it includes every piece
    and is never worse than best-fit decreasing. ``shard_optimal`` indicates whether the shard's
    packing is proven optimal.
    """
    ranked = with_global_row_number(
        materialize(pieces), ["length", "doc_id", "piece", "ids_crc32"], "rank"
    )
    short_pieces = ranked.filter(col("length") < capacity).select("rank", "length")
    num_shards = max(1, ceil(short_pieces.count() / shard_size))

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("rank", "descending")])
        lengths = shard["length"].to_pylist()
        ranks_by_length = defaultdict(list)
        for length, rank in zip(lengths, shard["rank"].to_pylist()):
            ranks_by_length[length].append(rank)
        bins, is_optimal = pack_bins(lengths, capacity, steps_per_piece * len(lengths))
        ranks = np.array(
            [ranks_by_length[length].pop() for items in bins for length in items]
        )
        starts = lengths_to_offsets([length for items in bins for length in items])[:-1]
        piece_counts = [len(items) for items in bins]
        first_idx = np.repeat(lengths_to_offsets(piece_counts)[:-1], piece_counts)
        return pa.table(
            [
                ranks,
                ranks[first_idx],
                starts - starts[first_idx],
                np.full(len(ranks), is_optimal),
            ],
            ["rank", "sequence_id", "offset", "shard_optimal"],
        )

    # The search is CPU-heavy despite its small input, so Spark must not coalesce these partitions.
    num_partitions = min(num_shards, shuffle_partitions(pieces.sparkSession))
    sharded = short_pieces.withColumn("shard", col("rank") % num_shards).repartition(
        num_partitions, "shard"
    )
    placements = sharded.groupBy("shard").applyInArrow(pack_shard, _PLACEMENT_SCHEMA)
    return ranked.join(placements, "rank", "left").select(
        *pieces.columns,
        coalesce("sequence_id", "rank").alias("sequence_id"),
        coalesce("offset", lit(0)).alias("offset"),
        coalesce("shard_optimal", lit(True)).alias("shard_optimal"),
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    capacity: int = 1024,
    with_ids: bool = False,
) -> DataFrame:
    """Run `tokenize_into_pieces` and `pack_pieces`, returning every piece with its placement.

    Null and empty texts produce one piece, and long texts are never truncated. Rows with a null or
    duplicate id are packed like any other, and ties in length are broken by ``doc_id``. Other
    columns are ignored, and empty input produces empty output.
    """
    if capacity < 1:
        raise ValueError(f"capacity must be at least 1, not {capacity}")
    return pack_pieces(
        tokenize_into_pieces(docs, tokenizer_path, eos_id, capacity, with_ids), capacity
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate pieces packed ``with_ids`` into ``sequence_id, doc_ids, offsets, ids`` rows."""
    parts = array_sort(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    return (
        packed.groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
            flatten("parts.ids").alias("ids"),
        )
    )
