"""Test exact deduplication against SQL and pure-Python reference implementations."""

import hashlib
import re
from pathlib import Path

import duckdb
import pytest
from pyspark.sql.functions import md5, substring

from basketindex.llm import exact_dedup, queries
from basketindex.sources.inputs import input_path
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import assert_same_rows

LONG_TEXT = generate_text(200_000, 0)
ROWS = [
    *enumerate(
        [
            *EDGE_CASE_TEXTS,
            "one two",
            "One\ntwo",
            " one",
            "one ",
            LONG_TEXT,
            LONG_TEXT + ".",
            LONG_TEXT,
        ]
    ),
    *((doc_id, "a copy\t" if doc_id % 2 else "a  copy ") for doc_id in range(100, 400)),
    (-5, "one"),
    (-5, "one"),
    (None, "one"),
]


def reference_exact_dedup(rows):
    ids_by_text = {}
    for doc_id, text in rows:
        if doc_id is not None:
            ids_by_text.setdefault(
                re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []
            ).append(doc_id)
    return [
        (
            doc_id,
            min(ids),
            len(ids),
            doc_id == min(ids),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, ids in ids_by_text.items()
        for doc_id in ids
    ]


def test_sample_matches_reference_sql(spark, sample_dir):
    statement = Path(exact_dedup.__file__).with_name("exact_duplicates.sql").read_text()
    with duckdb.connect() as connection:
        connection.read_parquet(input_path(sample_dir, "documents")).create_view(
            "documents"
        )
        expected = connection.sql(statement).fetchall()
    assert_same_rows(queries.exact_duplicates(spark, sample_dir), expected)


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize("partitions_per_salt", [1, 3, 50])
def test_handles_edge_cases_and_skewed_key(spark, partitions_per_salt):
    actual = exact_dedup.exact_duplicates(
        documents(spark, ROWS, 7), partitions_per_salt
    )
    assert_same_rows(actual, reference_exact_dedup(ROWS))


def test_hash_collisions_do_not_merge_distinct_texts(spark, monkeypatch):
    monkeypatch.setattr(
        exact_dedup, "digest", lambda content: substring(md5(content), 1, 0)
    )
    actual = exact_dedup.exact_duplicates(documents(spark, ROWS)).drop("text_sha256")
    assert_same_rows(actual, [row[:-1] for row in reference_exact_dedup(ROWS)])


def test_drop_duplicates_keeps_one_unchanged_row_per_text(spark):
    docs = documents(spark, ROWS)
    deduplicated = exact_dedup.drop_exact_duplicates(docs)
    canonical_ids = {row[1] for row in reference_exact_dedup(ROWS)}
    assert deduplicated.columns == docs.columns
    assert_same_rows(
        deduplicated.select("doc_id", "text"),
        {row for row in ROWS if row[0] in canonical_ids},
    )


def test_empty_input(spark):
    assert exact_dedup.drop_exact_duplicates(documents(spark, [])).collect() == []


def test_plan_has_single_scan_and_no_python_udfs(spark, sample_dir, capsys):
    result = queries.exact_duplicates(spark, sample_dir)
    result.collect()
    result.explain()
    plan = capsys.readouterr().out.split("Initial Plan")[0]
    assert plan.count("FileScan") == 1
    assert not re.search("Python|Pandas|Arrow", plan)
