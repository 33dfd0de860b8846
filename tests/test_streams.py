"""Tests for streaming jobs: micro-batch replay, state storage and checkpoint cleanup."""

import os
import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from basketindex.queries.dataset import Dataset
from basketindex.sources.inputs import input_path
from basketindex.sources.tables import Table, read_stored
from basketindex.streaming import cards, loads, requests
from basketindex.streaming.replay import run_until_caught_up, replay

# Result name -> (input table, stream writer factory, output reader).
JOBS = {
    "stream_monthly_weights": (
        "transactions_raw",
        lambda stream, data, out: cards.keep_weights(stream, out),
        read_stored,
    ),
    "stream_personal_index": (
        "transactions_raw",
        lambda stream, data, out: cards.keep_index(stream, data.prices, out),
        cards.latest_index,
    ),
    "stream_recent_transactions": (
        "transactions_raw",
        lambda stream, data, out: cards.keep_recent_purchases(stream, out),
        cards.recent_purchases,
    ),
    "stream_latest_prices": (
        "price_responses",
        lambda stream, data, out: loads.keep_latest_prices(stream, out),
        read_stored,
    ),
    "stream_scenario_requests": (
        "shock_requests",
        lambda stream, data, out: requests.answer_requests(
            stream, data.weights, data.prices, out
        ),
        read_stored,
    ),
}


def write_landing_files(data_dir, table_name, landing_dir, parts, days_back=0):
    """Split a table into five interleaved parts and write the selected ones to `landing_dir`."""
    table = pq.read_table(input_path(data_dir, table_name))
    landing_dir.mkdir(exist_ok=True)
    for part in parts:
        pq.write_table(
            table.take(list(range(part, len(table), 5))),
            landing_dir / f"{part}.parquet",
        )
        os.utime(
            landing_dir / f"{part}.parquet", (time.time() - days_back * 86_400,) * 2
        )


def collect_batch_sizes(stream, tmp_path):
    batch_sizes = []
    writer = stream.writeStream.option(
        "checkpointLocation", str(tmp_path / "checkpoint")
    )
    run_until_caught_up(
        writer.foreachBatch(lambda batch_df, _: batch_sizes.append(batch_df.count()))
    )
    return batch_sizes


@pytest.mark.parametrize("in_parts, batches", [(False, 3), (True, 5)])
def test_replay_delivers_all_rows_across_multiple_batches(
    spark, configure, odd_dir, tmp_path, in_parts, batches
):
    configure({"spark.sql.files.minPartitionNum": "5"})
    path = input_path(odd_dir, "shock_requests")
    if in_parts:
        write_landing_files(odd_dir, "shock_requests", tmp_path / "parts", range(5))
        path = str(tmp_path / "parts")
    batch_sizes = collect_batch_sizes(replay(spark, "shock_requests", path), tmp_path)
    assert len(batch_sizes) == batches and sum(batch_sizes) == 400


def test_replay_limits_batch_size_by_bytes(spark, odd_dir, tmp_path, monkeypatch):
    monkeypatch.setattr("basketindex.streaming.replay._MAX_ROWS_PER_FILE", 40)
    path = input_path(odd_dir, "shock_requests")
    stream = replay(spark, "shock_requests", path, bytes_per_batch=1)
    assert collect_batch_sizes(stream, tmp_path) == [40] * 10


@pytest.mark.parametrize("result", JOBS)
def test_uses_rocksdb_state_store_and_cleans_up_batch_checkpoints(
    spark, odd_dir, tmp_path, result
):
    source_table, build_writer, _ = JOBS[result]
    spark.conf.unset("spark.sql.streaming.stateStore.providerClass")
    data = Dataset(spark, odd_dir)
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    writer = build_writer(data.stream(source_table), data, str(tmp_path))
    paths_before = set(checkpoint_dir.glob("*/*"))
    run_until_caught_up(writer)
    assert set(checkpoint_dir.glob("*/*")) == paths_before
    if (tmp_path / "_stream" / "state").exists():
        assert (
            "RocksDBStateStoreProvider"
            in (tmp_path / "_stream" / "offsets" / "0").read_text()
        )
