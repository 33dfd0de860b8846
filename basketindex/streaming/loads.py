"""Streaming ingestion of export lines and price responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from basketindex.operators import exports, responses
from basketindex.sources.tables import Table
from basketindex.streaming.sinks import upsert_updates, create_stream_writer

_CLASSIFIED_LINES_SCHEMA = (
    "line_id bigint, file_name string, trans_date timestamp_ntz, cc_num string, category string, "
    "amt double, reason string, line_text string, outcome string"
)


def load_lines(lines: DataFrame, output_path: str) -> DataStreamWriter:
    """Append valid lines to ``outcome=loaded`` and rejected lines to ``outcome=quarantined``.

    Both are partitions of the same file sink, so each line is parsed once and a batch's loaded
    and quarantined rows are committed atomically.
    """
    classified_df = exports.parse_lines(lines).selectExpr(
        "line_id",
        "file_name",
        *exports.TRANSACTION_COLUMNS,
        "reason",
        "if(reason IS NULL, NULL, line_text) AS line_text",
        "if(reason IS NULL, 'loaded', 'quarantined') AS outcome",
    )
    writer = (
        create_stream_writer(classified_df, output_path)
        .format("parquet")
        .option("path", output_path)
    )
    return writer.partitionBy("outcome")


def loaded_lines(spark: SparkSession, output_path: str) -> DataFrame:
    """Read the transactions committed by :func:`load_lines`."""
    loaded_df = (
        spark.read.schema(_CLASSIFIED_LINES_SCHEMA)
        .parquet(output_path)
        .filter("outcome = 'loaded'")
    )
    return loaded_df.select("line_id", "file_name", *exports.TRANSACTION_COLUMNS)


def read_quarantined_lines(spark: SparkSession, output_path: str) -> DataFrame:
    """Read the lines quarantined by :func:`load_lines`, with their rejection reasons."""
    quarantined_df = (
        spark.read.schema(_CLASSIFIED_LINES_SCHEMA)
        .parquet(output_path)
        .filter("outcome != 'loaded'")
    )
    return quarantined_df.select("line_id", "file_name", "reason", "line_text")


def keep_latest_prices(responses_df: DataFrame, output_path: str) -> DataStreamWriter:
    """Maintain the latest value of each series. The state holds one observation per series."""
    latest_df = responses.get_latest_per_series(responses.observations(responses_df))
    return upsert_updates(
        latest_df, Table(responses_df.sparkSession, output_path, key=["series_id"])
    )
