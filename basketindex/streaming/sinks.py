"""Streaming sinks that write to stored tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from basketindex.sources.tables import Table
from basketindex.sources.workspace import cached

_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_CHANGELOG_CHECKPOINT_SETTING = (
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
)


def create_stream_writer(stream_df: DataFrame, output_path: str) -> DataStreamWriter:
    """Create a stream writer with its checkpoint location under ``output_path``."""
    return stream_df.writeStream.option("checkpointLocation", f"{output_path}/_stream")


def create_stateful_writer(stream_df: DataFrame, output_path: str) -> DataStreamWriter:
    """Create a writer for a stream whose state is unbounded and must be stored off-heap.

    The state store is a session-level setting. This enables RocksDB and changelog checkpointing
    on the session, without overriding values that are already set.
    """
    conf = stream_df.sparkSession.conf
    for key, value in {
        _STATE_STORE_SETTING: _ROCKSDB_PROVIDER,
        _CHANGELOG_CHECKPOINT_SETTING: "true",
    }.items():
        if conf.get(key, None) is None:
            conf.set(key, value)
    return create_stream_writer(stream_df, output_path)


def upsert_updates(aggregated_df: DataFrame, table: Table) -> DataStreamWriter:
    """Upsert the changed groups of a streaming aggregation into a keyed table.

    Updates contain totals rather than increments, so replaying a batch on restart is idempotent.
    """

    def upsert_batch(updates_df: DataFrame, _batch_id: int) -> None:
        table.upsert(updates_df)

    return (
        create_stateful_writer(aggregated_df, table.path)
        .outputMode("update")
        .foreachBatch(upsert_batch)
    )


def merge_batches(
    stream_df: DataFrame,
    table: Table,
    aggregate_fn: Callable[[DataFrame], DataFrame],
    merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataStreamWriter:
    """Merge each micro-batch into a keyed table exactly once, using the table itself as state.

    ``aggregate_fn`` reduces a batch to one row per key with map-side partial aggregation. A
    stateful Python operator would instead send all rows of a hot key to one task. ``merge_fn``
    takes the aggregated batch and the existing rows for its keys, and returns the rows to upsert.
    """

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(aggregate_fn(batch_df)) as aggregated_df:
            table.upsert(
                merge_fn(aggregated_df, table.matching(aggregated_df)),
                f"batch-{batch_id}",
            )

    return create_stream_writer(stream_df, table.path).foreachBatch(upsert_batch)
