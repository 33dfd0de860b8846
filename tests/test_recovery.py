"""Compare rejected-line recovery with a sequential, line-by-line reference implementation.

The input lines are synthetic, and most are deliberately malformed.
"""

import random
import re
from datetime import datetime
from itertools import groupby

import pytest

from basketindex.operators.recovery import recover_lines
from basketindex.plans import loads
from basketindex.queries import ingest
from basketindex.sources.tables import read_stored
from tests.support import query_duckdb, assert_same_rows, at, make_df, write_tables
from tests.test_parsing import parse_csv_strict

HEADER = "trans_date_trans_time,amt,cc_num,category"
DATE_PATTERN = r"(?:(\d{4})-(\d\d)-(\d\d)|(\d\d?)/(\d\d?)/(\d{4}))"
TIME_PATTERN = r"(?:[ T](\d\d):(\d\d)(?::(\d\d)(?:\.(\d+))?)?)?"


def parse_record(header, text):
    columns = parse_csv_strict(header)
    fields = parse_csv_strict(text)
    if not fields or len(fields) > len(columns):
        return None
    record = dict(reversed([*zip(columns, fields)]))
    ts_match = re.fullmatch(
        DATE_PATTERN + TIME_PATTERN,
        record.get("trans_date_trans_time", "").strip(" "),
        re.ASCII,
    )
    amount = record.get("amt", "").strip(" ")
    if not ts_match or not re.fullmatch(
        r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", amount, re.ASCII
    ):
        return None
    parts = [
        *(ts_match.group(1, 2, 3) if ts_match[1] else ts_match.group(6, 4, 5)),
        *ts_match.group(7, 8, 9),
    ]
    parts.append((ts_match[10] or "").ljust(6, "0")[:6])
    try:
        timestamp = datetime(*(int(part or 0) for part in parts))
    except ValueError:
        return None
    row = (
        timestamp,
        record.get("cc_num") or "nan",
        record.get("category") or "nan",
        float(amount),
    )
    return row if abs(row[-1]) < float("inf") else None


def reference_recovery(data_dir):
    query = """SELECT line_id, file_name, header_text, line_text, reason IS NULL
                FROM export_lines JOIN (SELECT line_id, reason FROM parsed_lines) USING (line_id)"""
    sorted_lines = sorted(
        query_duckdb(data_dir, query), key=lambda row: (row[1], row[0])
    )
    for _, file_lines in groupby(sorted_lines, lambda row: row[1]):
        lines, pos = list(file_lines), 0
        while pos < len(lines):
            end, (*line_key, header, text, is_valid) = pos, lines[pos]
            if text.count('"') % 2:
                lookahead = range(pos + 1, len(lines))
                boundary = next(
                    (n for n in lookahead if lines[n][4] or lines[n][3].count('"') % 2),
                    pos,
                )
                end = pos if lines[boundary][4] else boundary
            record_lines = lines[pos : end + 1]
            if not is_valid and (
                row := parse_record(header, "\n".join(line[3] for line in record_lines))
            ):
                yield *line_key, "recovered", *row
                yield from (
                    (*line[:2], "continuation", *[None] * 4)
                    for line in record_lines[1:]
                )
                pos = end
            elif not is_valid:
                yield *line_key, "rejected", *[None] * 4
            pos += 1


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_recovery_matches_reference_on_fixture_tables(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    assert_same_rows(
        ingest.recover_rejected_lines(spark, data_dir), reference_recovery(data_dir)
    )


@pytest.mark.usefixtures("like_a_cluster")
def test_recovery_matches_reference_on_fuzzed_unbalanced_quotes(spark, tmp_path):
    rng, header = random.Random(0), f"note,{HEADER}"
    timestamps = "2020-01-01|1/2/2020|01/02/2020 03:04|2020-01-01T03:04:05.1234569|13/1/2020|2/30/2020"
    timestamps += (
        "|2020-1-2|1/2/20|2020-01-01 24:00|2020-01-01 03:04.5|1/2/0000|2020-01-01 3:04"
    )
    candidate_lines = [f",{ts},1,c,x" for ts in timestamps.split("|")] + [
        "",
        "inner",
        'a ""b""',
        'end"',
    ]
    candidate_lines += [
        ',2020-01-01,2,c,"open',
        '",2020-01-01,3',
        '",2020-01-01,3',
        '"',
    ] * 4
    rows = [
        (n, rng.choice("aaab"), None, header, rng.choice(candidate_lines))
        for n in range(4000)
    ]
    data_dir = write_tables(tmp_path, export_lines=rng.sample(rows, len(rows)))
    expected = list(reference_recovery(data_dir))
    assert sum(row[2] == "continuation" for row in expected) > 300
    assert_same_rows(ingest.recover_rejected_lines(spark, data_dir), expected)


LINES = ["2020-01-01,1,a,x", '1/2/2020 03:04,2,b,"two', 'lines"', "2020-01-01,none,c,x"]
RECOVERED = (at("2020-01-02 03:04"), "b", "two\nlines", 2.0)


def test_recovery_is_idempotent(spark, tmp_path):
    rows = [(line_id, "f", None, HEADER, text) for line_id, text in enumerate(LINES)]
    lines = make_df(spark, "export_lines", rows)
    table_path = str(tmp_path / "table")
    quarantine_path = str(tmp_path / "quarantine")
    for _ in range(2):
        assert loads.recover_rejected(lines, table_path, quarantine_path).count() == 3
        assert_same_rows(read_stored(spark, table_path), [(1, "f", *RECOVERED)])
        assert_same_rows(
            read_stored(spark, quarantine_path), [(3, "f", "bad_amount", LINES[3])]
        )
    assert recover_lines(lines.limit(1)).isEmpty()


def test_loader_recovers_records_across_input_splits_when_enabled(
    spark, configure, tmp_path
):
    configure({"spark.sql.files.maxPartitionBytes": "500"})
    export_path = tmp_path / "export.csv"
    table_path = str(tmp_path / "table")
    export_path.write_text("\n".join([HEADER, *LINES * 100]))
    valid_rows = [(at("2020-01-01"), "a", "x", 1.0)] * 100
    assert_same_rows(
        loads.load_transactions(spark, str(export_path), table_path), valid_rows
    )
    actual = loads.load_transactions(spark, str(export_path), table_path, recover=True)
    assert_same_rows(actual, valid_rows + [RECOVERED] * 100)
