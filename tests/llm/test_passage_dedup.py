"""Test the column-wise suffix array and passage deduplication against naive implementations."""

import hashlib
import random
from itertools import groupby, pairwise
from os.path import commonprefix

import numpy as np
import pytest

from basketindex.llm import passage_dedup, queries
from basketindex.llm.anchors import narrow_candidates, compute_window_anchors
from basketindex.llm.batches import lengths_to_offsets
from basketindex.llm.collection_bwt import suffix_array
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_sample_rows,
)
from tests.support import assert_same_rows, make_df


def reference_passage_dedup(rows, window):
    """Return (doc_id, byte count, maximal duplicate spans, retained bytes) for each row."""
    seen, results = set(), []
    for doc_id, doc_rows in groupby(
        sorted(rows, key=lambda row: row[0]), lambda row: row[0]
    ):
        doc_rows = list(doc_rows)
        data = (doc_rows[0][1] or "").encode()
        ngrams = [data[i : i + window] for i in range(len(data) - window + 1)]
        is_duplicate = np.zeros(len(data), bool)
        for i, ngram in enumerate(ngrams):
            if ngram in seen:
                is_duplicate[i : i + window] = True
        seen.update(ngrams)
        span_bounds = np.flatnonzero(
            np.diff(is_duplicate, prepend=False, append=False)
        ).reshape(-1, 2)
        spans = [{"start": start, "end": end} for start, end in span_bounds.tolist()]
        retained = np.frombuffer(data, np.uint8)[~is_duplicate].tobytes()
        results += [(doc_id, len(data), spans, retained)] * len(doc_rows)
    return results


@pytest.mark.parametrize("block_size", [1, 5, 1000])
def test_suffix_and_lcp_arrays_match_naive_sort(tmp_path, block_size):
    rng = random.Random(block_size)
    for _ in range(40):
        lengths = rng.choices(range(11), k=rng.randrange(8))
        strings = [bytes(rng.choices(b"\0ab\xfe", k=length)) for length in lengths]
        strings += strings[:2]
        offsets = lengths_to_offsets([len(string) for string in strings])
        data = np.frombuffer(b"".join(strings), np.uint8)
        positions, lcp = suffix_array(data, offsets, str(tmp_path), block_size)
        expected = sorted(
            (string[i:], start + i)
            for string, start in zip(strings, offsets)
            for i in range(len(string))
        )
        suffixes = [suffix for suffix, _ in expected]
        assert positions.tolist() == [position for _, position in expected]
        assert lcp.tolist() == [
            len(commonprefix(pair)) for pair in pairwise([b"", *suffixes])
        ]
    assert list(tmp_path.iterdir()) == []


@pytest.mark.parametrize("shortest", [2, 5, 9])
def test_suffix_array_excludes_suffixes_below_min_length(tmp_path, shortest):
    strings = [b"abab", b"bababab", b"", b"abab", b"aababbab", b"bababab", b"abab"]
    offsets = lengths_to_offsets([len(string) for string in strings])
    data = np.frombuffer(b"".join(strings), np.uint8)
    positions, lcp = suffix_array(data, offsets, str(tmp_path), shortest=shortest)
    expected = sorted(
        (string[i:], start + i)
        for string, start in zip(strings, offsets)
        for i in range(len(string) - shortest + 1)
    )
    suffixes = [suffix for suffix, _ in expected]
    assert positions.tolist() == [position for _, position in expected]
    assert lcp.tolist() == [
        len(commonprefix(pair)) for pair in pairwise([b"", *suffixes])
    ]


def test_lcp_values_are_capped_at_uint8_max(tmp_path):
    _, lcp = suffix_array(np.full(300, 97, np.uint8), np.array([0, 300]), str(tmp_path))
    assert lcp.tolist() == [min(length, 255) for length in range(300)]


@pytest.mark.parametrize("window", [1, 2, 7, 50, 255])
def test_anchor_depends_only_on_window_contents(window):
    data = np.frombuffer(generate_text(200, 0).encode(), np.uint8)
    per_window_anchors = [
        compute_window_anchors(data[i : i + window], window)
        for i in range(len(data) - window + 1)
    ]
    assert np.array_equal(
        np.concatenate(per_window_anchors), compute_window_anchors(data, window)
    )


@pytest.mark.parametrize("window", [1, 7, 50])
def test_narrow_candidates_keeps_all_windows_shared_across_documents(window):
    passage = generate_text(30, 0)
    texts = [
        generate_text(9, seed) + passage[seed : 9 * seed] + generate_text(9, 50 + seed)
        for seed in range(20)
    ]
    segments = [text.encode() for text in ["", *texts, "#" * 80]]
    data = b"".join(segments)
    offsets = lengths_to_offsets([len(segment) for segment in segments])
    doc_ids = np.arange(len(segments)) // 2
    rows, positions, lengths = narrow_candidates(
        np.frombuffer(data, np.uint8), offsets, doc_ids, window
    )
    candidates = {
        i
        for start, size in zip(positions, lengths)
        for i in range(start, start + size - window + 1)
    }
    for row, (start, end) in enumerate(pairwise(offsets)):
        other_segments = [
            segment
            for segment, doc_id in zip(segments, doc_ids)
            if doc_id != doc_ids[row]
        ]
        for i in range(start, end - window + 1):
            assert i in candidates or not any(
                data[i : i + window] in segment for segment in other_segments
            )
    assert len(segments) - 1 not in rows


def test_sample_matches_reference(spark, sample_dir):
    expected = [
        (
            doc_id,
            size,
            size - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for doc_id, size, spans, retained in reference_passage_dedup(
            read_sample_rows(sample_dir, "documents", "doc_id", "text"), 50
        )
    ]
    assert_same_rows(queries.repeated_passages(spark, sample_dir), expected)


def generate_edge_case_rows():
    rng = random.Random(0)
    passage = generate_text(60, 1)
    long_text = generate_text(40_000, 2)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        long_text[1000:90_000].replace("kalo ", "é"),
        "ab" * 40_000,
        "ba" * 30,
    ]
    texts += [
        "x" * 49,
        "x" * 50,
        "y" * 25,
        "y" * 25,
        "y" * 50,
        generate_text(30, 3) * 2,
    ]
    for seed in range(150):
        excerpt = passage[rng.randrange(100) : -rng.randrange(1, 100)]
        texts += [
            generate_text(8, 100 + seed) + excerpt + generate_text(8, 300 + seed),
            generate_text(20, 4),
        ]
    ids = rng.sample(range(-(10**15), 10**15), len(texts))
    return [*zip(ids, texts), (ids[-2], texts[-2])]


@pytest.mark.parametrize("window, crowd", [(50, 64), (50, 1), (50, 10**6), (23, 4)])
def test_handles_edge_cases_and_high_frequency_passage(spark, configure, window, crowd):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "501"})
    actual = passage_dedup.remove_duplicate_spans(
        documents(spark, generate_edge_case_rows()), window, crowd=crowd
    )
    assert_same_rows(actual, reference_passage_dedup(generate_edge_case_rows(), window))


def test_low_memory_limits_do_not_change_results(spark, configure, monkeypatch):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"})
    monkeypatch.setattr(passage_dedup, "_COLLECTION_BYTES", 3000)
    monkeypatch.setattr("basketindex.llm.anchors._HELD_STRETCHES", 5)
    rows = generate_edge_case_rows()[-60:]
    actual = passage_dedup.remove_duplicate_spans(documents(spark, rows), crowd=25)
    assert_same_rows(actual, reference_passage_dedup(rows, 50))


def test_drop_duplicate_passages_preserves_utf8_boundaries_and_schema(spark):
    shared = "0123456789" * 3 + "abcdefghijklmnopqrstuvwxyz"
    rows = [(1, f"<{shared}é"), (2, f"[{shared}è]"), (3, shared)]
    rows += [(4, None), (5, ""), (None, shared)]
    docs = documents(spark, rows).selectExpr("*", "-1 AS n_chars")
    deduplicated = passage_dedup.drop_duplicate_passages(docs)
    expected = [(2, "[]", 2), *((*row, -1) for row in rows if row[0] not in (2, 3))]
    assert deduplicated.dtypes == docs.dtypes
    assert_same_rows(deduplicated.select("doc_id", "text", "n_chars"), expected)


def test_handles_invalid_utf8_and_conflicting_texts_for_same_id(spark):
    # Intentionally corrupt: 0xFF is not valid UTF-8.
    text = b"\xff" + generate_text(30, 0).encode()
    docs = make_df(
        spark, "doc_id int, text binary", [(1, text), (2, text), (2, b"short")]
    )
    actual = passage_dedup.remove_duplicate_spans(
        docs.selectExpr("doc_id", "string(text) AS text")
    )
    expected = [(1, text.decode(errors="replace").encode()), (2, b""), (2, b"")]
    assert_same_rows(actual.select("doc_id", "kept"), expected)


def test_empty_input(spark):
    assert passage_dedup.drop_duplicate_passages(documents(spark, [])).collect() == []


def test_duplicate_detection_depends_on_lcp_array(spark, monkeypatch):
    def zero_lcp_stub(data, offsets, directory, shortest):
        return np.arange(len(data)), np.zeros(len(data), np.uint8)

    docs = documents(
        spark, [(doc_id, f"{generate_text(99, 0)} {doc_id}") for doc_id in range(9)]
    )
    assert passage_dedup.find_duplicate_spans(docs).count() == 8
    monkeypatch.setattr(passage_dedup, "suffix_array", zero_lcp_stub)
    assert passage_dedup.find_duplicate_spans(docs).count() == 0
