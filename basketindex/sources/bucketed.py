"""Parquet I/O in Spark's bucketed layout, which allows shuffle-free joins on the bucket key.

Spark supports bucketing only for catalog tables, so a folder is temporarily registered as an
external table while writing it or planning a read. Dropping the table leaves its files intact.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from basketindex.sources.folders import Folder


def write_bucketed(
    df: DataFrame,
    path: str,
    bucket_cols: Sequence[str],
    num_buckets: int,
    sort_cols: Sequence[str],
) -> None:
    """Write one file per bucket of ``bucket_cols``, sorted by ``sort_cols``, to a new folder."""
    writer = (
        df.repartition(num_buckets, *bucket_cols)
        .write.bucketBy(num_buckets, *bucket_cols)
        .sortBy(*sort_cols)
    )
    location = Folder(df.sparkSession, path).absolute_path()
    with _temporary_table_name(df.sparkSession) as table_name:
        writer.saveAsTable(table_name, format="parquet", path=location)


def read_bucketed(
    spark: SparkSession,
    path: str,
    schema: StructType,
    bucket_cols: Sequence[str],
    num_buckets: int,
) -> DataFrame:
    """Read a bucketed Parquet folder written by :func:`write_bucketed`."""
    columns = ", ".join(f"`{column}`" for column in bucket_cols)
    location = (
        Folder(spark, path).absolute_path().replace("\\", "\\\\").replace("'", "\\'")
    )
    with _temporary_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) USING parquet "
            f"CLUSTERED BY ({columns}) INTO {num_buckets:d} BUCKETS LOCATION '{location}'"
        )
        return spark.table(table_name)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"basketindex_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
