"""Reader for saved price API responses."""

from pyspark.sql import DataFrame, SparkSession

from basketindex.sources.inputs import read_input

FORMATS = ("archive", "json")


def read_price_responses(
    spark: SparkSession, path: str, file_format: str = "archive"
) -> DataFrame:
    """Read saved responses into the ``price_responses`` schema.

    The ``archive`` format is Parquet with the HTTP status and fetch time of each response body.
    The ``json`` format is a directory with one document per file. Each file is treated as a
    successful response fetched at its modification time, with its path added as ``file_name``.
    """
    if file_format not in FORMATS:
        raise ValueError(
            f"responses are saved as one of {FORMATS}, not {file_format!r}"
        )
    if file_format == "archive":
        return read_input(spark, "price_responses", path)
    return spark.read.text(path, wholetext=True, recursiveFileLookup=True).selectExpr(
        "xxhash64(_metadata.file_path) AS response_id",
        "convert_timezone('UTC', _metadata.file_modification_time) AS fetched_at",
        "200 AS http_status",
        "value AS body_text",
        "_metadata.file_path AS file_name",
    )
