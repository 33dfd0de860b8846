"""Test separator-based token counting on files with known document lengths."""

import numpy as np
import pytest
from pyspark.errors import PythonException

from basketindex.llm import token_counts
from tests.support import assert_same_rows

END_TOKEN_ID = 0x0102


def write_file(path, lengths, dtype="<u2", tail=0):
    """Write a token file with the given document lengths and return the expected scan rows."""
    # When adjacent, these two IDs contain the end token's bytes at an unaligned offset.
    filler = [0x0207, 0x0701]
    ids = [
        token
        for length in lengths
        for token in [*np.resize(filler, length), END_TOKEN_ID]
    ]
    path.parent.mkdir(exist_ok=True)
    np.array([*ids, *[7] * tail], dtype).tofile(path)
    sizes = [*lengths, tail] if tail else lengths
    offsets = np.cumsum([0, *(size + 1 for size in sizes)]).tolist()
    return [
        (path.name, i, offsets[i], size, i < len(lengths))
        for i, size in enumerate(sizes)
    ]


def scan(spark, input_dir, **kwargs):
    counts = token_counts.count_document_tokens(
        spark, str(input_dir), END_TOKEN_ID, **kwargs
    )
    return counts.selectExpr("substring_index(file, '/', -1)", *counts.columns[1:])


@pytest.mark.parametrize(
    "block_tokens, id_bytes", [(1, 2), (7, 2), (8, 4), (1 << 22, 2)]
)
def test_counts_document_tokens_across_block_and_span_boundaries(
    spark, tmp_path, monkeypatch, block_tokens, id_bytes
):
    monkeypatch.setattr(token_counts, "_BLOCKS_PER_SPAN", 4)
    dtype = f"<u{id_bytes}"
    lengths = np.random.default_rng(0).integers(0, 20, 40).tolist()
    expected = [
        *write_file(tmp_path / "many.bin", [0, 0, 6, 7, 200, *lengths, 0], dtype),
        *write_file(tmp_path / "with space ü" / "cut.bin", [3, 3], dtype, tail=90),
        *write_file(tmp_path / "endless.bin", [], dtype, tail=8),
        *write_file(tmp_path / "empty.bin", [], dtype),
    ]
    write_file(tmp_path / "other.idx", [5], dtype)
    assert_same_rows(
        scan(spark, tmp_path, block_tokens=block_tokens, id_bytes=id_bytes), expected
    )


def test_empty_directory(spark, tmp_path):
    assert scan(spark, tmp_path).collect() == []


def test_rejects_truncated_file_and_out_of_range_end_token(spark, tmp_path):
    (tmp_path / "torn.bin").write_bytes(b"abc")
    with pytest.raises(PythonException, match="whole ids"):
        scan(spark, tmp_path)
    with pytest.raises(ValueError, match="not an id"):
        scan(spark, tmp_path, id_bytes=1)
