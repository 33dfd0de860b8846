"""Replay a stored table through a streaming job to backfill its output."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from basketindex.sources.folders import Folder
from basketindex.sources.inputs import BYTES_PER_BATCH, read_input, stream_input
from basketindex.sources.workspace import new_work_folder

_MAX_ROWS_PER_FILE = 500_000


def replay(
    spark: SparkSession,
    table_name: str,
    path: str,
    min_batches: int = 3,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Stream the entire input table at ``path`` in micro-batches of at most ``bytes_per_batch``.

    A file cannot span micro-batches, so the table is first staged as small files in the shared
    directory. If the files are known to be small, use ``stream_input`` to stream them in place.
    """
    df = read_input(spark, table_name, path)
    staging_dir = new_work_folder(spark, f"{table_name}-replay")
    rows_per_file = min(math.ceil(df.count() / min_batches), _MAX_ROWS_PER_FILE)
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(staging_dir)
    target_batch_bytes = math.ceil(Folder(spark, staging_dir).size() / min_batches)
    return stream_input(
        spark, table_name, staging_dir, min(target_batch_bytes, bytes_per_batch)
    )


def run_until_caught_up(writer: DataStreamWriter) -> None:
    """Run a streaming query until it has processed all available data."""
    writer.trigger(availableNow=True).start().awaitTermination()
