"""Schemas and readers for the seven input tables."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "transactions_raw": (
        "trans_date timestamp_ntz, cc_num string, category string, amt double, "
        "loaded_at timestamp_ntz"
    ),
    "export_lines": (
        "line_id bigint, file_name string, received_at timestamp_ntz, header_text string, "
        "line_text string"
    ),
    "price_responses": (
        "response_id bigint, fetched_at timestamp_ntz, http_status int, body_text string"
    ),
    "cpi_series": "obs_month date, series_id string, category string, obs_value double",
    "card_holders": (
        "record_id bigint, cc_num string, household_id bigint, area_code string, "
        "holder_name string, city string, updated_at timestamp_ntz"
    ),
    "shock_requests": (
        "request_id bigint, cc_num string, category string, shock_pct int, "
        "requested_at timestamp_ntz"
    ),
    "bucket_overrides": "raw_code string, new_bucket string",
}

BYTES_PER_BATCH = 64 << 30
# By default, Spark silently skips files more than a week older than the latest file it has seen.
_MAX_FILE_AGE = "365000d"


def input_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table's Parquet file or directory under ``data_dir``."""
    return f"{data_dir}/{table_name}.parquet"


def read_input(spark: SparkSession, table_name: str, path: str) -> DataFrame:
    """Read Parquet data at ``path`` with the schema of input table ``table_name``."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(path)


def stream_input(
    spark: SparkSession,
    table_name: str,
    path: str,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files from a directory with the schema of input table ``table_name``.

    Files are processed regardless of modification time. Each micro-batch has at least one file.
    """
    options = {"maxBytesPerTrigger": bytes_per_batch, "maxFileAge": _MAX_FILE_AGE}
    return spark.readStream.schema(SCHEMAS[table_name]).options(**options).parquet(path)
