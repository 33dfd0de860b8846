"""SentencePiece encoding and decoding of a corpus, using the transducers in `piece_transducer`.

Both run in a single pass without a shuffle. The model is read on the driver and compiled in each
worker, which encodes each distinct word once.
"""

import re
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8

from basketindex.llm.batches import (
    lengths_to_offsets,
    flatten_bytes,
    with_arrow_batch_limit,
    split_batches_by_bytes,
)
from basketindex.llm.piece_model import (
    BYTE,
    CONTROL,
    UNKNOWN,
    PieceModel,
    read_piece_model,
)
from basketindex.llm.piece_transducer import SPACE_MARK, Normalizer, Segmenter
from basketindex.llm.word_cache import BATCH_BYTES, WordCache, cache_per_worker

_UNKNOWN_TEXT = " ⁇ "
# Sentinel for control ids. It is invalid UTF-8, so adjacent bytes decode separately; it is then
# removed from the output.
_SEPARATOR = b"\xff\xfe\xff"
_INVALID_BYTE_PATTERN = re.compile("[\udc80-\udcff]")
_DECODE_BATCH_ROWS = 256


def encode_documents(docs_df: DataFrame, model_path: str) -> DataFrame:
    """Encode each row as ``doc_id, ids, round_trip``. The ids match the SentencePiece library's.

    ``round_trip`` is true if the ids decode to the original text; a lossy normaliser or a literal
    "▁" prevents this. Null and empty texts produce no tokens, and long texts are not truncated.
    Invalid bytes are read as U+FFFD. Null document ids and duplicate rows are preserved, other
    columns are ignored, and empty input returns an empty DataFrame.
    """
    model = read_piece_model(model_path)

    def compile_model() -> tuple[Normalizer, Segmenter, Decoder, WordCache]:
        segmenter = Segmenter(model)
        ids_type = pa.list_(pa.int32())
        cache = WordCache(
            lambda words: pa.array(map(segmenter.shortest_path, words), ids_type)
        )
        return Normalizer(model), segmenter, Decoder(model), cache

    get_compiled_model = cache_per_worker(docs_df.sparkSession, compile_model)

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        normalizer, segmenter, decoder, cache = get_compiled_model()
        for batch in split_batches_by_bytes(batches, "text", BATCH_BYTES):
            segmenter.bound_memory()
            data, offsets = flatten_bytes(normalizer.apply(batch["text"]))
            is_space = data == ord(" ")
            split_mask = is_space & ~np.roll(is_space, 1) & segmenter.splits_at_spaces
            for start_row, ids in cache.encode(data, offsets, split_mask):
                rows = batch.slice(start_row, len(ids))
                matches = pc.equal(decoder.apply(ids), rows["text"])
                yield pa.record_batch(
                    {"doc_id": rows["doc_id"], "ids": ids, "round_trip": matches}
                )

    text_col = make_valid_utf8(coalesce("text", lit(""))).alias("text")
    texts_df = with_arrow_batch_limit(docs_df).select(
        col("doc_id").cast("bigint"), text_col
    )
    return texts_df.mapInArrow(
        encode_batches, "doc_id bigint, ids array<int>, round_trip boolean"
    )


def decode_documents(encoded_df: DataFrame, model_path: str) -> DataFrame:
    """Decode each ``doc_id, ids`` row to ``doc_id, text``.

    Null and empty lists decode to an empty string, and control ids produce no text. Unknown, null
    and out-of-vocabulary ids decode to " ⁇ ". Each invalid UTF-8 byte becomes U+FFFD.
    """
    model = read_piece_model(model_path)

    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(model)
        for batch in batches:
            for start_row in range(0, len(batch), _DECODE_BATCH_ROWS):
                rows = batch.slice(start_row, _DECODE_BATCH_ROWS)
                yield rows.drop_columns("ids").append_column(
                    "text", decoder.apply(rows["ids"])
                )

    ids_df = encoded_df.select(
        col("doc_id").cast("bigint"), col("ids").cast("array<bigint>")
    )
    return ids_df.mapInArrow(decode_batches, "doc_id bigint, text string")


class Decoder:
    """The inverse of the segmenter: a single-state transducer with one arc per token id."""

    def __init__(self, model: PieceModel):
        special = {CONTROL: _SEPARATOR, UNKNOWN: _UNKNOWN_TEXT.encode()}
        outputs = [
            (
                bytes([int(piece[1:-1], 16)])
                if kind == BYTE
                else special.get(kind, piece.encode())
            )
            for piece, kind in zip(model.pieces, model.kinds)
        ]
        self._outputs = pa.array(outputs, pa.large_binary())
        self._unknown = model.kinds.index(UNKNOWN)
        self._prefix = SPACE_MARK * model.dummy_prefix

    def apply(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to text."""
        ids = pc.fill_null(id_lists.flatten(), self._unknown).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._outputs)), ids, self._unknown)
        data, offsets = flatten_bytes(self._outputs.take(ids))
        row_offsets = offsets[
            lengths_to_offsets(pc.fill_null(id_lists.value_lengths(), 0).to_numpy())
        ]
        texts = [
            self._text(data[start:end].tobytes())
            for start, end in pairwise(row_offsets)
        ]
        return pa.array(texts, pa.string())

    def _text(self, raw: bytes) -> str:
        try:
            text = raw.decode()
        except UnicodeDecodeError:
            parts = (
                part.decode(errors="surrogateescape") for part in raw.split(_SEPARATOR)
            )
            text = _INVALID_BYTE_PATTERN.sub(
                "\N{REPLACEMENT CHARACTER}", "".join(parts)
            )
        return text.removeprefix(self._prefix).replace(SPACE_MARK, " ")
