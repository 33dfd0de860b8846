"""Tests for file ingestion, named views, and running and resuming a full refresh."""

import gzip
import zlib

import pytest

from basketindex.operators.exports import get_rejected_lines
from basketindex.plans import loads, refresh, views
from basketindex.plans.transaction_store import CurrentTransactions, TransactionLog
from basketindex.queries import ingest
from basketindex.queries.sql import get_definition_sql
from basketindex.sources.export_files import read_export_files, read_export_headers
from basketindex.sources.tables import Table
from tests.odd_tables import body
from tests.support import (
    query_duckdb,
    assert_matches_sql,
    assert_same_rows,
    at,
    make_df,
    month,
    to_sorted_tuples,
    write_tables,
)
from tests.test_worked_example import CSV, EXPECTED_INDEX, make_price_response_body

HEADLINE_SERIES_ID = "CUUR0000SA0"


def test_each_file_is_parsed_with_its_own_header(spark, configure, tmp_path):
    configure({"spark.sql.files.maxPartitionBytes": "2048"})
    feeds_dir = tmp_path / "feeds"
    (feeds_dir / "nested").mkdir(parents=True)
    csv_body = "".join(f"2020-01-01,{i:05d},home,1\n" for i in range(1000))
    (feeds_dir / "split.csv").write_text(
        f"trans_date_trans_time,cc_num,category,amt\n{csv_body}"
    )
    (feeds_dir / "windows.csv").write_bytes(
        "﻿amt,trans_date_trans_time,cc_num\r\n2,2020-01-02,w\r\nbroken\r\n".encode()
    )
    compressed = gzip.compress(
        b'"cc_num","amt","trans_date_trans_time"\nz,3,2020-01-03'
    )
    (feeds_dir / "nested" / "packed ü.csv.gz").write_bytes(compressed)
    (feeds_dir / "empty.csv").write_text("")

    expected = [(at("2020-01-01"), f"{i:05d}", "home", 1.0) for i in range(1000)]
    expected += [
        (at("2020-01-02"), "w", "nan", 2.0),
        (at("2020-01-03"), "z", "nan", 3.0),
    ]
    for _ in range(2):
        assert_same_rows(
            loads.load_transactions(spark, str(feeds_dir), str(tmp_path / "t")),
            expected,
        )
    rejected = get_rejected_lines(read_export_files(spark, str(feeds_dir)))
    assert_same_rows(rejected.select("reason", "line_text"), [("bad_date", "broken")])


HEADER = "trans_date_trans_time,cc_num,category,amt"


def test_header_is_read_without_scanning_entire_file(spark, tmp_path):
    csv_body = "".join(f"2020-01-01,{i**3},home,1\n" for i in range(300_000))
    # Truncate the gzip stream so that reading the whole file would fail.
    (tmp_path / "cut.csv.gz").write_bytes(
        gzip.compress(f"{HEADER}\n{csv_body}".encode(), 1)[:-999]
    )
    assert_same_rows(
        read_export_headers(spark, str(tmp_path)), [("cut.csv.gz", HEADER)]
    )


def test_reads_compression_codec_supported_only_by_spark(spark, tmp_path):
    (tmp_path / "a.csv.deflate").write_bytes(
        zlib.compress(f"{HEADER}\nline\n".encode())
    )
    lines = read_export_files(spark, str(tmp_path)).select("header_text", "line_text")
    assert_same_rows(lines, [(HEADER, "line")])


@pytest.mark.parametrize("kind", [TransactionLog, CurrentTransactions])
def test_same_file_from_another_directory_is_skipped(spark, tmp_path, kind):
    file_names = ["east/may.csv", "west/may.csv", "a+b 100%.csv"]
    for file in (
        tmp_path / folder / name for folder in ("in", "kept/in") for name in file_names
    ):
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_text(f"{HEADER}\n2020-01-01,1,home,1\n")
    store = kind(spark, str(tmp_path / "store"))
    input_paths = ["in", "kept/in/", "kept/in/a+b 100%.csv", "in/*/may.csv"]
    added_counts = [
        store.add_files(read_export_files(spark, f"{tmp_path}/{path}"))
        for path in input_paths
    ]
    assert (added_counts, store.read().count()) == ([3, 0, 0, 0], 3)
    assert_same_rows(store.loaded_files().select("file_name"), zip(file_names))


def test_strict_load_rejects_renamed_column(spark, tmp_path):
    export_path = tmp_path / "export.csv"
    table_path = str(tmp_path / "table")
    export_path.write_text(f"{HEADER}\r\n2020-01-01,1,home,1\r\n")
    previous_rows = to_sorted_tuples(
        loads.load_transactions(spark, str(export_path), table_path, strict=True)
    )
    export_path.write_text(HEADER.replace("amt", "amount") + "\n2020-01-01,1,home,1\n")
    with pytest.raises(loads.ExportLoadError, match="export.csv has no column amt"):
        loads.load_transactions(spark, str(export_path), table_path, strict=True)
    assert to_sorted_tuples(Table(spark, table_path).read()) == previous_rows != []


def test_quarantine_is_idempotent(spark, tmp_path):
    lines = make_df(spark, "export_lines", [(n, "f", None, "amt", "1") for n in (1, 2)])
    for _ in range(2):
        assert loads.quarantine_lines(lines, str(tmp_path)).count() == 2


def make_responses(spark, *bodies, status=200):
    rows = [
        (response_id, at("2025-01-01"), status, text)
        for response_id, text in enumerate(bodies)
    ]
    return make_df(spark, "price_responses", rows)


def test_price_load_filters_by_series_and_year_range(spark, tmp_path):
    loaded = loads.load_prices(
        make_responses(spark, make_price_response_body()),
        str(tmp_path),
        [HEADLINE_SERIES_ID],
        2000,
        2018,
    )
    assert_same_rows(loaded, [(month("2018-12"), HEADLINE_SERIES_ID, "Other", 250.0)])


@pytest.mark.parametrize(
    "text, status, fault",
    [
        (body(), 503, "http_error"),
        ("{", 200, "bad_json"),
        ("{}", 200, "no_results"),
        (body((HEADLINE_SERIES_ID, [("2020", "M02", "-")])), 200, "bad value"),
    ],
)
def test_failed_strict_load_preserves_existing_table(
    spark, tmp_path, text, status, fault
):
    valid_body = body(
        (
            HEADLINE_SERIES_ID,
            [("2020", "M01", "5"), ("2020", "M13", "-"), ("2001", "M01", "-")],
        )
    )
    previous_rows = to_sorted_tuples(
        loads.load_prices(make_responses(spark, valid_body), str(tmp_path), strict=True)
    )
    with pytest.raises(loads.PriceLoadError, match=fault):
        loads.load_prices(
            make_responses(spark, text, status=status), str(tmp_path), strict=True
        )
    assert to_sorted_tuples(Table(spark, str(tmp_path)).read()) == previous_rows != []


def test_rejected_responses_are_stored_without_truncation(spark, tmp_path):
    html_body = "<html>" + "x" * 200_000
    loads.check_responses(
        make_responses(spark, make_price_response_body(), html_body), str(tmp_path)
    )
    quarantined = (
        Table(spark, str(tmp_path)).read().select("response_id", "verdict", "body_text")
    )
    assert_same_rows(quarantined, [(1, "bad_json", html_body)])


def test_price_release_merge_is_idempotent(spark, tmp_path, stopped_before_commit):
    existing_rows = [
        (month("2020-01", offset), HEADLINE_SERIES_ID, "Other", 1.0)
        for offset in range(2)
    ]
    table = Table(spark, str(tmp_path / "prices")).replace(
        make_df(spark, "cpi_series", existing_rows)
    )
    observations = [("2020", "M01", "-"), ("2020", "M02", "2"), ("2020", "M03", "3")]
    release = make_responses(spark, body((HEADLINE_SERIES_ID, observations)))

    with stopped_before_commit("prices"):
        loads.merge_price_release(release, table.path)
    assert_same_rows(table.read(), existing_rows)
    for expected_changes in (["unchanged", "updated", "inserted"], ["unchanged"] * 3):
        report = loads.merge_price_release(release, table.path).orderBy("obs_month")
        assert [row.change_kind for row in report.collect()] == expected_changes
        assert [row[-1] for row in to_sorted_tuples(table.read())] == [1.0, 2.0, 3.0]


def test_rebuild_replaces_transactions_view(spark, tmp_path):
    spark.range(1).createOrReplaceTempView("transactions")
    for amount in (1.0, 2.0):
        raw_df = make_df(
            spark, "transactions_raw", [(at("2020-01-01"), "1", "home", amount)]
        )
        views.rebuild_purchases(raw_df, str(tmp_path))
        assert_same_rows(
            spark.sql("SELECT category, spend FROM transactions"), [("Home", amount)]
        )


@pytest.fixture
def run_refresh(spark, tmp_path):
    (tmp_path / "export.csv").write_text(CSV)
    (tmp_path / "answer.json").write_text(make_price_response_body())
    paths = (str(tmp_path / name) for name in ("export.csv", "answer.json", "out"))
    args = (spark, *paths)
    return lambda steps=2: refresh.full_refresh(*args, steps, prices_saved_as="json")


def count_commits_per_stage(spark, tmp_path):
    return [
        len(Table(spark, f"{tmp_path}/out/{stage}").commits())
        for stage in refresh.STAGES
    ]


@pytest.mark.parametrize("stage", refresh.STAGES)
def test_interrupted_refresh_resumes(
    spark, tmp_path, run_refresh, stopped_before_commit, stage
):
    with stopped_before_commit(stage):
        run_refresh()
    assert Table(spark, f"{tmp_path}/out/{stage}").commits() == []

    result = run_refresh()
    assert count_commits_per_stage(spark, tmp_path) == [1] * 5
    history = result.filter("kind = 'history'").select(
        "cc_num", "month", "personal_cpi"
    )
    assert_same_rows(history, EXPECTED_INDEX)
    assert result.filter("kind = 'forecast' AND method = 'naive'").count() == 4


def test_rerun_after_completed_refresh_rebuilds_stages_and_views(
    spark, tmp_path, run_refresh
):
    run_refresh()
    (tmp_path / "export.csv").write_text(CSV.replace(",200,", ",,"))
    run_refresh()
    assert count_commits_per_stage(spark, tmp_path) == [2] * 5
    for view in ("monthly_weights", "base_month", "base_weights", "personal_index"):
        assert_same_rows(
            spark.sql(f"SELECT DISTINCT cc_num FROM {view}"), [("1000",), ("nan",)]
        )
    assert spark.table("cpi_norm").count() == 24


def test_refresh_restarts_when_arguments_change(
    spark, tmp_path, run_refresh, stopped_before_commit
):
    with stopped_before_commit("personal_forecast"):
        run_refresh(steps=2)
    run_refresh(steps=3)
    assert count_commits_per_stage(spark, tmp_path) == [2, 2, 2, 2, 1]


def test_refresh_without_valid_prices_fails_before_index_stage(
    spark, tmp_path, run_refresh
):
    (tmp_path / "answer.json").write_text('{"status": "refused"}')
    with pytest.raises(loads.PriceLoadError):
        run_refresh()
    assert count_commits_per_stage(spark, tmp_path) == [1, 1, 0, 0, 0]


def test_refresh_with_only_unmapped_series_returns_no_rows(tmp_path, run_refresh):
    (tmp_path / "answer.json").write_text(body(("UNMAPPED", [("2020", "M01", "5")])))
    assert run_refresh().collect() == []


def test_sample_refresh_matches_reference_sql_on_loaded_data(
    spark, sample_dir, tmp_path
):
    loaded_dir = write_tables(
        tmp_path,
        transactions_raw=query_duckdb(sample_dir, "SELECT * FROM load_transactions"),
        cpi_series=query_duckdb(sample_dir, "SELECT * FROM load_price_series"),
    )
    result = ingest.full_refresh(spark, sample_dir)
    history = result.filter(
        "kind = 'history' AND coalesce(forecast, lower, upper) IS NULL"
    )
    assert_matches_sql(
        history.select("cc_num", "month", "personal_cpi"),
        get_definition_sql("personal_index"),
        loaded_dir,
    )
    forecast = result.filter("kind = 'forecast' AND forecast BETWEEN lower AND upper")
    expected_keys = query_duckdb(loaded_dir, "SELECT cc_num, month FROM forecast_naive")
    assert_same_rows(forecast.select("cc_num", "month"), expected_keys)
