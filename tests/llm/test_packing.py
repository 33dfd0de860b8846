"""Test token pieces against the tokenizers library, and bin completion against exhaustive search."""

import struct
import zlib
from collections import defaultdict
from functools import cache
from itertools import accumulate

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from basketindex.llm import packing, queries
from basketindex.llm.bin_completion import (
    best_fit_decreasing,
    bin_count_lower_bound,
    pack_bins,
)
from basketindex.llm.byte_bpe import ByteBpe, resolve_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_random_strings,
    generate_text,
    read_sample_rows,
)
from tests.support import assert_same_rows

BPE_PATH = resolve_tokenizer_path(queries.BPE_FILE)
REFERENCE_TOKENIZER = Tokenizer.from_file(BPE_PATH)


def library_ids(text):
    return REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids


def assert_valid_packing(packed, rows, capacity):
    """Assert that pieces match the reference and sequences are contiguous and within capacity."""
    expected = []
    for doc_id, text in rows:
        ids = [*library_ids(text), 2]
        ends = sorted(range(len(ids), 0, -capacity))
        for piece_index, (start, end) in enumerate(zip([0, *ends], ends)):
            checksum = zlib.crc32(struct.pack(f"<{end - start}I", *ids[start:end]))
            expected.append((doc_id, piece_index, start, end - start, checksum))
    actual = packed.collect()
    sequences = defaultdict(list)
    assert_same_rows([row[:5] for row in actual], expected)
    for row in actual:
        sequences[row.sequence_id].append((row.offset, row.length))
    for pieces in sequences.values():
        offsets, lengths = zip(*sorted(pieces))
        assert offsets == (0, *accumulate(lengths[:-1])) and sum(lengths) <= capacity
    return len(sequences), [row[3] for row in expected]


def test_sample_uses_no_more_sequences_than_best_fit(spark, sample_dir):
    rows = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    n_sequences, lengths = assert_valid_packing(
        queries.packed_sequences(spark, sample_dir), rows, 1024
    )
    assert n_sequences <= len(best_fit_decreasing(lengths, 1024))


@pytest.mark.usefixtures("like_a_cluster")
def test_handles_edge_cases_and_boundary_lengths_across_shards(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *(" a" * n for n in (30, 31, 32, 62, 63, 64)),
        generate_text(30_000, 0),
    ]
    texts += [generate_text(seed % 17, seed) for seed in range(600)] + ["a tie"] * 200
    rows = [*enumerate(texts), (4, "one"), (None, "no id")]
    pieces = packing.tokenize_into_pieces(documents(spark, rows), BPE_PATH, 2, 32)
    n_sequences, lengths = assert_valid_packing(
        packing.pack_pieces(pieces, 32, shard_size=200), rows, 32
    )
    assert n_sequences <= bin_count_lower_bound(lengths, 32) + 5


def test_assembled_sequences_contain_document_token_ids(spark):
    rows = [(1, "a b c"), (2, "d"), (3, "e f g h i")]
    packed = packing.pack_documents(
        documents(spark, rows), BPE_PATH, 2, capacity=6, with_ids=True
    )
    doc1_tokens, doc2_tokens, doc3_tokens = (
        [*library_ids(text), 2] for _, text in rows
    )
    expected = [([1, 2], [0, 4], doc1_tokens + doc2_tokens), ([3], [0], doc3_tokens)]
    assert_same_rows(packing.assemble_sequences(packed).drop("sequence_id"), expected)


def test_empty_input(spark):
    assert packing.pack_documents(documents(spark, []), BPE_PATH, 2).collect() == []


def test_per_word_encoding_matches_full_text_encoding():
    fragments = [
        *"aZs1.,'!\n\n\t   é  😀",
        "'ll",
        "<|endoftext|>",
        "the",
        "\r\n",
        "...",
    ]
    texts = generate_random_strings(fragments, 20_000)
    encoded = ByteBpe(BPE_PATH).encode([pa.record_batch({"text": texts})])
    assert [ids for _, id_lists in encoded for ids in id_lists.to_pylist()] == [
        *map(library_ids, texts)
    ]


def test_encoding_handles_non_latin_scripts_and_cache_overflow(monkeypatch):
    monkeypatch.setattr("basketindex.llm.word_cache._MAX_WORDS", 40)
    texts = generate_random_strings(
        [*"   aяΩ漢क×\n\x85\xa0\u1680\u2003\u3000\ufeff"], 5000
    )
    encoded = ByteBpe(BPE_PATH).encode(pa.table({"text": texts}).to_batches(50))
    assert [ids for _, id_lists in encoded for ids in id_lists.to_pylist()] == [
        *map(library_ids, texts)
    ]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        ByteBpe(resolve_tokenizer_path("word_bpe_49k.json"))


def optimal_bin_count(lengths, capacity):
    @cache
    def solve(remaining):
        """Return the minimum (bin count, last bin load) over all item orderings."""
        if not remaining:
            return 0, capacity
        candidates = []
        for i, length in enumerate(remaining):
            n_bins, load = solve(remaining[:i] + remaining[i + 1 :])
            fits = load + length <= capacity
            candidates.append((n_bins, load + length) if fits else (n_bins + 1, length))
        return min(candidates)

    return solve(tuple(sorted(lengths)))[0]


@settings(max_examples=400, deadline=None)
@given(
    st.lists(st.integers(1, 40) | st.integers(8, 19), max_size=11),
    st.sampled_from([40, 41]),
)
def test_bin_completion_finds_optimal_packing(lengths, capacity):
    bins, proven_optimal = pack_bins(lengths, capacity, steps=10**6)
    assert sorted(length for items in bins for length in items) == sorted(lengths)
    assert all(sum(items) <= capacity for items in bins)
    assert proven_optimal and len(bins) == optimal_bin_count(lengths, capacity)


def test_bin_completion_beats_best_fit_and_falls_back_at_step_limit():
    lengths = [51] * 6 + [27] * 6 + [26] * 6 + [23] * 12
    assert (
        len(pack_bins(lengths, 100, steps=2000)[0]),
        pack_bins(lengths, 100, steps=2000)[1],
    ) == (9, True)
    assert pack_bins(lengths, 100, steps=3) == (
        best_fit_decreasing(lengths, 100),
        False,
    )
    assert len(best_fit_decreasing(lengths, 100)) == 11
