"""Spark session setup for the CLI and scripts."""

from pyspark.sql import SparkSession


def get_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Return the active Spark session, or create one.

    The library works in any session. Set resource sizing and the shared ``spark.checkpoint.dir``
    directory in the cluster configuration or through ``settings``.
    """
    builder = SparkSession.builder.appName("basketindex").config(map=settings or {})
    return (builder.master(master) if master else builder).getOrCreate()
