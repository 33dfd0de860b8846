"""Test the transducers against the SentencePiece library, including encode/decode round trips."""

import random
import struct

import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from basketindex.llm import piece_model, queries
from basketindex.llm.byte_bpe import resolve_tokenizer_path
from basketindex.llm.sentence_pieces import decode_documents, encode_documents
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_random_strings,
    generate_text,
    read_sample_rows,
)
from tests.support import assert_same_rows, make_df

MODEL_PATH = resolve_tokenizer_path(queries.PIECE_FILE)
REFERENCE_TOKENIZER = SentencePieceProcessor(model_file=MODEL_PATH)
TEXT_FRAGMENTS = [
    *"abet1.\n\t   ▁é😀漢́ ﬁＡ\x01",
    "the",
    "ing",
    "<s>",
    "<0x41>",
    " " * 9,
    "=" * 7,
]


def encode_protobuf_field(field_number, payload):
    """Encode a length-delimited protobuf field."""
    assert len(payload) < 128
    return bytes([field_number << 3 | 2, len(payload)]) + payload


def write_model(path, algorithm, byte_fallback, normalizer=b"", extra=()):
    """Write a model with a synthetic vocabulary. Scores are integers, so sums are exact."""
    vocab = (
        "▁ a b e t h i n g f A ▁a ab ba aba th he the ▁t ▁the in ing fi ▁▁ et é".split()
    )
    scores = random.Random(0).sample(range(-9000, -1000), len(vocab))
    pieces = [
        ("<unk>", 0, piece_model.UNKNOWN),
        ("<s>", 0, piece_model.CONTROL),
        *extra,
    ]
    pieces += [
        (f"<0x{byte:02X}>", 0, piece_model.BYTE) for byte in range(256 * byte_fallback)
    ]
    pieces += [
        (token, score, piece_model.NORMAL) for token, score in zip(vocab, scores)
    ]
    entries = (
        encode_protobuf_field(
            1,
            encode_protobuf_field(1, text.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )
        for text, score, piece_type in pieces
    )
    trainer_spec = encode_protobuf_field(
        2, bytes([24, algorithm, 0x98, 0x02, byte_fallback])
    )
    path.write_bytes(b"".join(entries) + trainer_spec + normalizer)
    return str(path)


def assert_matches_sentencepiece(spark, rows, model_path):
    reference = SentencePieceProcessor(model_file=model_path)
    expected = []
    for doc_id, text in rows:
        ids = reference.encode(text or "")
        expected.append((doc_id, ids, (reference.decode(ids) or "") == (text or "")))
    assert_same_rows(encode_documents(documents(spark, rows), model_path), expected)


def test_sample_matches_sentencepiece_and_round_trips(spark, sample_dir):
    rows = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    encoded = queries.piece_encodings(spark, sample_dir).checkpoint()
    expected_ids = [(doc_id, REFERENCE_TOKENIZER.encode(text)) for doc_id, text in rows]
    assert_same_rows(
        encoded, [(doc_id, ids, True, len(ids)) for doc_id, ids in expected_ids]
    )
    assert_same_rows(decode_documents(encoded, MODEL_PATH), rows)


def test_handles_edge_cases_and_random_strings(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(30_000, 0),
        "ab" * 20_000,
        " " * 100,
        *generate_random_strings(TEXT_FRAGMENTS, 10_000),
    ]
    assert_matches_sentencepiece(
        spark, [*enumerate(texts), (4, "one"), (None, "no id")], MODEL_PATH
    )


@pytest.mark.parametrize("algorithm", [piece_model.UNIGRAM, piece_model.BPE])
@pytest.mark.parametrize(
    "byte_fallback, rules", [(True, "nmt_nfkc"), (False, "identity")]
)
def test_matches_sentencepiece_across_algorithms_and_normalizers(
    spark, tmp_path, algorithm, byte_fallback, rules
):
    normalizer = SentencePieceNormalizer(
        rule_name=rules,
        add_dummy_prefix=True,
        escape_whitespaces=True,
        remove_extra_whitespaces=True,
    ).serialized_model_proto()
    path = write_model(tmp_path / "m", algorithm, byte_fallback, normalizer)
    assert_matches_sentencepiece(
        spark,
        list(
            enumerate(
                [*EDGE_CASE_TEXTS, *generate_random_strings(TEXT_FRAGMENTS, 5000)]
            )
        ),
        path,
    )


def test_decoding_arbitrary_ids_matches_sentencepiece(spark):
    rng = random.Random(0)
    id_lists = [
        [*map(rng.randrange, rng.choices([3, 300, 32_000], k=n % 7))]
        for n in range(3000)
    ]
    invalid_rows = [(-1, None), (-2, [None, -1, 10**6])]
    encoded = make_df(
        spark, "doc_id int, ids array<int>", [*enumerate(id_lists), *invalid_rows]
    )
    expected = [
        (doc_id, REFERENCE_TOKENIZER.decode(ids) or "")
        for doc_id, ids in enumerate(id_lists)
    ]
    assert_same_rows(
        decode_documents(encoded, MODEL_PATH), [*expected, (-1, ""), (-2, " ⁇ " * 3)]
    )


def test_rejects_model_with_user_defined_pieces(tmp_path):
    extra = [("<mask>", 0, piece_model.USER_DEFINED)]
    path = write_model(tmp_path / "m", piece_model.BPE, False, extra=extra)
    with pytest.raises(ValueError, match="user-defined"):
        piece_model.read_piece_model(path)


def test_empty_input(spark):
    assert (
        decode_documents(
            encode_documents(documents(spark, []), MODEL_PATH), MODEL_PATH
        ).collect()
        == []
    )
