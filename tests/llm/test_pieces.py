"""Tests for SentencePiece encoding and decoding, validated against the sentencepiece library."""

import struct
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from quarterwatt.llm import piece_model, pieces
from quarterwatt.llm.piece_model import PieceType, PieceModel
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    documents,
    sort_by_doc_id,
    table,
)

EDGE_CASE_FRAGMENTS = st.lists(
    st.sampled_from([*"  ▁\nabcé😀=-.", " " * 9, "<s>", "<0x41>", "ab", "the"])
)


def field(field_number: int, value: int | float | bytes) -> bytes:
    def encode_varint(n: int) -> bytes:
        return (
            bytes([n]) if n < 128 else bytes([n % 128 + 128]) + encode_varint(n // 128)
        )

    if isinstance(value, bytes):
        return encode_varint(8 * field_number + 2) + encode_varint(len(value)) + value
    if isinstance(value, float):
        return encode_varint(8 * field_number + 5) + struct.pack("<f", value)
    return encode_varint(8 * field_number) + encode_varint(value)


def build_unigram_model(
    byte_fallback: bool, *extra_pieces: tuple[str, PieceType]
) -> bytes:
    """Build a small serialized unigram model with synthetic pieces and scores."""
    rng = Random(1)
    vocab = [
        ("<unk>", PieceType.UNKNOWN),
        ("<s>", PieceType.CONTROL),
        ("</s>", PieceType.CONTROL),
        *extra_pieces,
    ]
    vocab += [
        (f"<0x{byte:02X}>", PieceType.BYTE) for byte in range(256 * byte_fallback)
    ]
    vocab += [
        (text, PieceType.NORMAL)
        for text in [*"▁abcthes<>0x41", "▁a", "ab", "bc", "▁the", "he"]
    ]
    piece_protos = (
        field(
            1,
            field(1, text.encode())
            + field(2, rng.uniform(-9, -2))
            + field(3, piece_type),
        )
        for text, piece_type in vocab
    )
    return (
        b"".join(piece_protos)
        + field(2, field(3, 1) + field(35, byte_fallback))
        + field(3, b"")
    )


@pytest.fixture(
    scope="module", params=["bpe", "unigram", "unigram without bytes", "across words"]
)
def codecs(request, tokenizer_dir):
    model_proto = {
        "bpe": (tokenizer_dir / pieces.DEFAULT_MODEL).read_bytes(),
        "unigram": build_unigram_model(True),
        "unigram without bytes": build_unigram_model(False),
        "across words": build_unigram_model(True, ("b▁a", PieceType.NORMAL)),
    }[request.param]
    return pieces.PieceCodec(model_proto), SentencePieceProcessor(
        model_proto=model_proto
    )


@given(texts=st.lists(EDGE_CASE_FRAGMENTS.map("".join) | st.text(), min_size=1))
@settings(deadline=None, database=None, derandomize=True, max_examples=200)
def test_encode_matches_sentencepiece(codecs, texts):
    codec, reference = codecs
    ids, parity = codec.encode(pa.array(texts))
    assert ids.to_pylist() == reference.encode(texts, num_threads=1) and parity.all()


@given(data=st.data())
@settings(deadline=None, database=None, derandomize=True, max_examples=200)
def test_decode_matches_sentencepiece(codecs, data):
    codec, reference = codecs
    id_strategy = st.integers(0, min(len(reference) - 1, 300)) | st.just(
        reference.piece_to_id("▁")
    )
    ids = data.draw(st.lists(id_strategy))
    assert codec.decode(pa.array([ids], pa.list_(pa.int32())))[
        0
    ].as_py() == reference.decode(ids)


def test_charsmap_normalization_matches_sentencepiece():
    spec = SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_normalizer_spec()
    model_proto = build_unigram_model(True) + field(
        3, spec + field(3, 1) + field(4, 1) + field(5, 1)
    )
    texts = ["ａｂｃ　ﬁ\tthe  ①", "é"]
    ids, parity = pieces.PieceCodec(model_proto).encode(pa.array(texts))
    assert ids.to_pylist() == SentencePieceProcessor(model_proto=model_proto).encode(
        texts
    )
    assert parity.all()


def test_parity_check_detects_tokenizer_mismatch(monkeypatch):
    unigram = piece_model.models.Unigram

    def build_penalized_unigram(vocab, *args):
        return unigram(
            [(text, -99 if text == "ab" else score) for text, score in vocab], *args
        )

    monkeypatch.setattr(piece_model.models, "Unigram", build_penalized_unigram)
    _, parity = pieces.PieceCodec(build_unigram_model(True)).encode(
        pa.array(["the", "the sab", ""])
    )
    assert parity.tolist() == [True, False, True]


@pytest.mark.parametrize(
    "content",
    [
        build_unigram_model(True)[:100],
        build_unigram_model(True, ("<sep>", PieceType.USER_DEFINED)),
    ],
)
def test_rejects_corrupt_or_unsupported_model(content):
    with pytest.raises(ValueError):
        PieceModel.parse(content)


def test_encodes_and_decodes_edge_case_documents(spark, tokenizer_dir):
    reference = SentencePieceProcessor(
        model_file=str(tokenizer_dir / pieces.DEFAULT_MODEL)
    )
    texts = [
        "a marker ▁ itself",
        *EDGE_CASE_TEXTS,
        "twice",
        "twice",
        TextGenerator().text(100_000),
    ]
    encoded_df = pieces.encode_pieces(
        documents(spark, texts, "piece_ids", "decoded_text")
    )
    rows = sort_by_doc_id(pieces.decode_pieces(encoded_df))

    assert [row.piece_ids for row in rows] == [
        reference.encode(text or "") for text in texts
    ]
    assert all(row.parity and row.n_pieces == len(row.piece_ids) for row in rows)
    assert [row.round_trip for row in rows] == [False] + [True] * (len(texts) - 1)
    assert [row.decoded_text for row in rows[1:]] == [text or "" for text in texts[1:]]


def test_handles_edge_case_ids_and_empty_input(spark):
    id_lists = [None, [], [1, 2], [None], [-1], [10**6]]
    df = table(spark, "doc_id long, piece_ids array<int>", list(enumerate(id_lists)))
    decoded = sort_by_doc_id(pieces.decode_pieces(df))
    assert [row.decoded_text for row in decoded] == [""] * 3 + [" ⁇ "] * 3
    assert (
        pieces.decode_pieces(pieces.encode_pieces(documents(spark, []))).collect() == []
    )
