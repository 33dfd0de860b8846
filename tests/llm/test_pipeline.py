"""Test the five-stage pipeline on sample data with injected cases, edge cases and empty input."""

import pytest

import corpus_pipeline
from basketindex.llm import queries
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.llm.test_packing import assert_valid_packing
from tests.support import data_dir, make_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
ENGLISH_SYLLABLES = "the and ing er on th re an st ou"


def test_each_stage_removes_injected_case_and_keeps_clean_documents(spark, tmp_path):
    input_dir = data_dir("sf0.001")
    clean_text = generate_text(4000, 1, ENGLISH_SYLLABLES)
    other_text = generate_text(100, 2, ENGLISH_SYLLABLES)
    injected = {
        9000: clean_text,
        9001: "12345 67890",
        9002: clean_text.replace(" ", "\n", 5),
        9003: clean_text + " the",
        9004: f"{other_text}[{clean_text[1000:1500]}]",
    }
    rows = read_sample_rows(
        input_dir, "documents", "doc_id", "text", "lang", "source", "n_chars"
    )
    rows += [
        (doc_id, text, None, "planted", len(text)) for doc_id, text in injected.items()
    ]
    docs = make_df(spark, DOCUMENTS_SCHEMA, rows)
    remaining_ids = set(injected)
    for (name, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [{9001}, {9002}, {9003}, set()]
    ):
        stage(spark, docs, input_dir).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        remaining_ids = remaining_ids - dropped_ids
        texts = dict(docs.select("doc_id", "text").collect())
        assert docs.dtypes == queries.read_table(spark, input_dir).dtypes
        assert texts.keys() & injected.keys() == remaining_ids
        assert name != "language_id" or len(texts) == len(rows) - 1
    assert (texts[9000], texts[9004]) == (clean_text, f"{other_text}[]")
    assert docs.filter("n_chars != length(text)").isEmpty()
    assert_valid_packing(
        corpus_pipeline.STAGES[-1][1](spark, docs, input_dir), texts.items(), 1024
    )


@pytest.mark.parametrize("label", ["xx", None])
def test_handles_edge_cases_and_extra_columns(spark, tmp_path, label):
    rows = [*enumerate(EDGE_CASE_TEXTS), (4, "one"), (None, "no id")]
    docs = with_conflicting_columns(
        make_df(spark, DOCUMENTS_SCHEMA, [(*row, label) for row in rows])
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    expected = [(doc_id, EDGE_CASE_TEXTS[doc_id]) for doc_id in (4, 5, 6, 7, 8, 10)]
    assert_valid_packing(corpus_pipeline.run(spark, str(tmp_path)), expected, 1024)


def test_empty_input(spark, tmp_path):
    make_df(spark, DOCUMENTS_SCHEMA, []).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
