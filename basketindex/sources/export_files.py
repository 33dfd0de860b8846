"""Readers and writers for the card feeds' CSV export files.

Every feed has its own column order. Spark's CSV reader applies one file's header to all files,
so the files are read as text and each line is paired with the header of its own file.
"""

from collections.abc import Iterable, Iterator
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    md5,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    url_decode,
    when,
)

from basketindex.skew import join_lookup
from basketindex.sources.folders import Folder
from basketindex.sources.task_files import read_first_line
from basketindex.sources.workspace import materialize


def read_export_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines of all CSV files under ``path`` using the ``export_lines`` schema.

    Large files are split across tasks. ``file_name`` is relative to the input folder, so it does
    not depend on that folder's location. ``received_at`` is the file's modification time, and
    ``line_id`` is unique within one read and increases within a file. The line ending (LF or CRLF)
    is detected from each file's header. Header lines, including repeated ones, are excluded.
    """
    lines = join_lookup(
        _text(spark, path), _read_headers(spark, path), ["file"], spread_by="line_text"
    )
    return lines.filter("line_text != header_text").select(
        "line_id",
        "file_name",
        "received_at",
        _strip_carriage_return("header_text"),
        _strip_carriage_return("line_text"),
    )


def read_export_headers(spark: SparkSession, path: str) -> DataFrame:
    """Return the ``file_name`` and ``header_text`` of every non-empty CSV file under ``path``."""
    return _read_headers(spark, path).select(
        "file_name", _strip_carriage_return("header_text")
    )


def _text(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path, lineSep="\n", recursiveFileLookup=True).selectExpr(
        "monotonically_increasing_id() AS line_id",
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS split_start",
        "convert_timezone('UTC', _metadata.file_modification_time) AS received_at",
        "value AS line_text",
    )


def _read_headers(spark: SparkSession, path: str) -> DataFrame:
    """Read the first line of each file, distributing the file list across tasks.

    Falls back to scanning each file's first split if only Spark supports the filesystem or codec.
    """

    def read_first_lines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first_lines = [
                read_first_line(unquote(file)) for file in batch["file"].to_pylist()
            ]
            yield batch.append_column("header_text", pa.array(first_lines, pa.binary()))

    listing = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    files = listing.selectExpr("_metadata.file_path AS file")
    headers = materialize(
        files.mapInArrow(read_first_lines, "file string, header_text binary")
    )
    if headers.filter("header_text IS NULL").count():
        first_splits = _text(spark, path).filter("split_start = 0").groupBy("file")
        headers = materialize(
            first_splits.agg(expr("min_by(line_text, line_id) AS header_text"))
        )

    # Strip the input folder prefix. If the path points to a single file, keep its base name.
    prefix_pattern = (
        rf"\A[^/]*(?://[^/]*)?+/(?:[^/]+/){{0,{Folder(spark, path).fixed_depth()}}}"
    )
    file_name = url_decode(
        replace(regexp_replace("file", prefix_pattern, ""), lit("+"), lit("%2B"))
    )
    return headers.select(
        "file", file_name.alias("file_name"), col("header_text").cast("string")
    )


def _strip_carriage_return(column: str) -> Column:
    trimmed = when(
        col("header_text").endswith("\r"), regexp_replace(column, r"\r\z", "")
    )
    return trimmed.otherwise(col(column)).alias(column)


def write_export_files(lines: DataFrame, path: str) -> None:
    """Restore archived ``export_lines`` as CSV files in a new folder so they can be reloaded.

    Lines are written verbatim. Each input split produces one file per header layout, which avoids
    a shuffle and keeps the write parallel even when one feed dominates the archive.
    """

    def prepend_headers(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen_layouts = set()
        for batch in batches:
            for layout in pc.unique(batch["layout"]).to_pylist():
                rows = batch.filter(pc.equal(batch["layout"], layout))
                if layout not in seen_layouts:
                    seen_layouts.add(layout)
                    yield pa.record_batch(
                        {"layout": [layout], "text": rows["header_text"][:1]}
                    )
                yield pa.record_batch(
                    {"layout": rows["layout"], "text": rows["line_text"]}
                )

    (
        lines.withColumn("layout", md5("header_text"))
        .sortWithinPartitions("layout", "line_id")
        .select("layout", "header_text", "line_text")
        .mapInArrow(prepend_headers, "layout string, text string")
        .withColumn("place", monotonically_increasing_id())
        .sortWithinPartitions("layout", "place")
        .drop("place")
        .write.option("maxRecordsPerFile", 0)
        .partitionBy("layout")
        .text(path)
    )
