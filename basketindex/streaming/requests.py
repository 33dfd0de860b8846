"""Streaming evaluation of what-if scenario requests."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from basketindex.operators import scenario
from basketindex.sources.tables import Table
from basketindex.sources.workspace import cached, materialize
from basketindex.streaming.sinks import create_stateful_writer


def answer_requests(
    requests: DataFrame, weights: DataFrame, prices: DataFrame, output_path: str
) -> DataStreamWriter:
    """Evaluate each request once, using its card's latest index month as of stream start.

    The state store retains every request ID, so duplicates are dropped however late they arrive
    and no batch has to read stored results. A restart with newer data does not recompute results.
    """
    latest_exposures_df = materialize(
        scenario.compute_exposures(weights, prices).filter("next_month IS NULL")
    )
    table = Table(requests.sparkSession, output_path, key=["request_id"])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as cached_df:
            # State is only committed if the whole batch is consumed, even when the write is skipped.
            cached_df.count()
            table.append(
                scenario.evaluate_requests_latest(cached_df, latest_exposures_df),
                f"batch-{batch_id}",
            )

    deduplicated_df = requests.dropDuplicates(["request_id"])
    return create_stateful_writer(deduplicated_df, output_path).foreachBatch(
        process_batch
    )
