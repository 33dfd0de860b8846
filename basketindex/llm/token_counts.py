"""Count tokens per document in flat, unindexed token files.

Each file is an array of little-endian token ids, with an end-of-document id after each document.
Files are split into blocks and each block is searched for that id in one vectorised operation, so
many tasks can read a large file in parallel. A prefix scan over per-block summaries then computes
the number of documents before each block and the start offset of its first document.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    arrays_zip,
    coalesce,
    col,
    concat,
    explode,
    expr,
    least,
    lit,
    posexplode,
    sequence,
    size,
    zeroifnull,
)

from basketindex.llm.batches import list_array
from basketindex.skew import shuffle_partitions
from basketindex.sources.task_files import resolve_filesystem
from basketindex.sources.workspace import materialize

# The prefix scan has two levels, so no single task processes every block summary of a large file.
_BLOCKS_PER_SPAN = 1024


def count_document_tokens(
    spark: SparkSession,
    input_dir: str,
    end_id: int,
    id_bytes: int = 2,
    block_tokens: int = 1 << 22,
    file_pattern: str = "*.bin",
) -> DataFrame:
    """Return ``file, document, start, n_tokens, terminated`` for each document in a directory.

    ``document`` is zero-based within each file, ``start`` is a token offset, and ``n_tokens``
    excludes the end id. Consecutive end ids delimit an empty document, and a document may span any
    number of blocks. Tokens after a file's last end id form a document that is not ``terminated``.
    Empty files and directories produce no rows. A file truncated mid-id raises an error.
    """
    if id_bytes not in (1, 2, 4, 8) or not 0 <= end_id < 1 << 8 * id_bytes:
        raise ValueError(f"{end_id} is not an id of {id_bytes} bytes")
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files_df = (
        reader.option("pathGlobFilter", file_pattern)
        .load(input_dir)
        .filter("length > 0")
    )
    last_block = expr(f"(length - 1) div {block_tokens * id_bytes}")
    span_end = least(col("span") + _BLOCKS_PER_SPAN - 1, last_block)
    blocks_df = (
        files_df.select(col("path").alias("file"), "length")
        .withColumn(
            "span", explode(sequence(lit(0), last_block, lit(_BLOCKS_PER_SPAN)))
        )
        .withColumn("block", explode(sequence("span", span_end)))
        .repartition(shuffle_partitions(spark), "file", "block")
    )

    def scan_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for idx, row in enumerate(batch.to_pylist()):
                start = row["block"] * block_tokens
                ends = _find_document_ends(
                    row["file"], row["length"], start, block_tokens, end_id, id_bytes
                )
                yield batch.slice(idx, 1).append_column(
                    "ends", list_array(ends, [0, len(ends)])
                )

    ends_df = blocks_df.mapInArrow(
        scan_blocks, f"{blocks_df.schema.toDDL()}, ends array<bigint>"
    )
    ends_df = materialize(ends_df.filter(size("ends") > 0))
    prev_ends = F.slice(concat(array("end_before"), "ends"), 1, size("ends"))
    return (
        ends_df.join(_prefix_scan(ends_df), ["file", "block"])
        .withColumn("previous", prev_ends)
        .select(
            "file", "length", "ends_before", posexplode(arrays_zip("previous", "ends"))
        )
        .select(
            "file",
            (col("ends_before") + col("pos")).alias("document"),
            (col("col.previous") + 1).alias("start"),
            (col("col.ends") - col("col.previous") - 1).alias("n_tokens"),
            (col("col.ends") * id_bytes < col("length")).alias("terminated"),
        )
    )


def _find_document_ends(
    file: str, length: int, first: int, n_tokens: int, end_id: int, id_bytes: int
) -> np.ndarray:
    """Find document end offsets in ``n_tokens`` tokens from ``first``. EOF also ends a document."""
    if length % id_bytes:
        raise ValueError(f"{file} does not hold whole ids of {id_bytes} bytes")
    filesystem, path = resolve_filesystem(file)
    with filesystem.open_input_file(path) as source:
        ids = np.frombuffer(
            source.read_at(n_tokens * id_bytes, first * id_bytes), f"<u{id_bytes}"
        )
    is_end = ids == end_id
    is_unterminated = (first + len(ids)) * id_bytes == length and not is_end[-1]
    return first + np.flatnonzero(np.append(is_end, is_unterminated))


def _prefix_scan(ends_df: DataFrame) -> DataFrame:
    """Return the count and last offset (or -1) of document ends before each block in its file."""
    blocks_df = ends_df.select(
        "file",
        "span",
        "block",
        size("ends").alias("count"),
        array_max("ends").alias("last"),
    )
    preceding_rows = (Window.unboundedPreceding, -1)
    file_window = (
        Window.partitionBy("file").orderBy("span").rowsBetween(*preceding_rows)
    )
    span_window = (
        Window.partitionBy("file", "span").orderBy("block").rowsBetween(*preceding_rows)
    )
    spans_df = blocks_df.groupBy("file", "span").agg(
        F.sum(F.sum("count")).over(file_window).alias("carried_count"),
        F.max(F.max("last")).over(file_window).alias("carried_last"),
    )
    n_prev_ends = zeroifnull(F.sum("count").over(span_window)) + zeroifnull(
        "carried_count"
    )
    prev_end = coalesce(F.max("last").over(span_window), "carried_last", lit(-1))
    return blocks_df.join(spans_df, ["file", "span"]).select(
        "file", "block", n_prev_ends.alias("ends_before"), prev_end.alias("end_before")
    )
