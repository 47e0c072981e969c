"""Test that token IDs match the SentencePiece library and that decoding restores the text."""

import struct
from random import Random

import pytest
from sentencepiece import SentencePieceProcessor

from creditloom.errors import InvalidSettingError, MissingInputError
from creditloom.llm.pieces import SentencePieceTokenizer
from creditloom.llm.queries import PIECE_MODEL
from creditloom.llm.tasks import read_tokenizer_file
from creditloom.sources.tables import create_small_dataframe
from tests.llm.corpus import make_documents, make_edge_case_rows


def generate_texts(fragments):
    rng = Random(0)
    return list(
        enumerate(
            ("".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(1500)),
            100,
        )
    )


def encode_protobuf_field(field_number, payload):
    return bytes([field_number << 3 | 2, len(payload)]) + payload


def make_unigram_model(scores, byte_fallback=True):
    """Serialize a unigram model from piece scores. By default, the model adds a dummy prefix and collapses whitespace."""
    pieces = [("<unk>", 0, 2), *((text, score, 1) for text, score in scores.items())]
    pieces += [(f"<0x{byte:02X}>", 0, 6) for byte in range(256 * byte_fallback)]
    piece_messages = (
        encode_protobuf_field(1, text.encode())
        + struct.pack("<BfBB", 21, score, 24, piece_type)
        for text, score, piece_type in pieces
    )
    piece_fields = (encode_protobuf_field(1, piece) for piece in piece_messages)
    return (
        b"".join(piece_fields)
        + encode_protobuf_field(2, b"\x98\x02" + bytes([byte_fallback]))
        + encode_protobuf_field(3, encode_protobuf_field(1, b"identity"))
    )


@pytest.fixture(scope="module")
def pieces(spark):
    return SentencePieceTokenizer(spark, PIECE_MODEL)


def test_bpe_ids_match_sentencepiece_and_round_trip(spark, pieces):
    reference = SentencePieceProcessor(model_proto=read_tokenizer_file(PIECE_MODEL))
    rows = make_edge_case_rows() + generate_texts(
        [*"  \n\r;=a1é梦\U0001d518▁\xa0", "     ", "aa", "the", "tion", "ing"]
    )
    rows.append((99, "a" * 50_001 + "".join(Random(0).choices("aeinrst", k=50_000))))
    actual = pieces.round_trip(make_documents(spark, rows)).collect()
    assert len(actual) == len(rows)
    text_by_id = {doc_id: text or "" for doc_id, text in rows}
    for doc_id, n_tokens, ids, restored in actual:
        assert ids == reference.encode(text_by_id[doc_id]) and n_tokens == len(ids)
        assert restored == ("▁" not in text_by_id[doc_id])


def test_unigram_model_selects_most_probable_segmentation(spark, tmp_path):
    rng = Random(1)
    vocabulary = [
        "▁",
        "a",
        "b",
        "c",
        "ab",
        "bc",
        "abc",
        "ca",
        "▁a",
        "▁ab",
        "c▁",
        "bcab",
        "ad",
    ]
    (tmp_path / "own.model").write_bytes(
        make_unigram_model({text: -rng.randrange(64, 512) / 64 for text in vocabulary})
    )
    tokenizer = SentencePieceTokenizer(spark, f"{tmp_path}/own.model")
    reference = SentencePieceProcessor(f"{tmp_path}/own.model")
    rows = [(0, None), (1, "abc" * 300), *generate_texts("aabbcc dé")]
    encoded_df = make_documents(spark, rows).select(
        "text", tokenizer.encode("text").alias("ids")
    )
    for text, ids, decoded in encoded_df.select("*", tokenizer.decode("ids")).collect():
        assert ids == reference.encode(text or "") and decoded == " ".join(
            (text or "").split()
        )


def test_decode_handles_null_special_and_invalid_ids(spark, pieces):
    hello_id = SentencePieceProcessor(
        model_proto=read_tokenizer_file(PIECE_MODEL)
    ).encode("Hello")[0]
    lead_byte_id = 3 + 0xC3
    cases = [
        (None, ""),
        ([], ""),
        ([1, hello_id, None, -1, 10**6, hello_id, 2], "Hello Hello"),
        ([lead_byte_id], "\ufffd"),
    ]
    decoded = (
        create_small_dataframe(spark, cases, "ids array<int>, text string")
        .select("text", pieces.decode("ids"))
        .collect()
    )
    assert all(expected == text for expected, text in decoded)


def test_rejects_unsupported_or_missing_models(spark, tmp_path):
    (tmp_path / "plain.model").write_bytes(
        make_unigram_model({"▁": -1.0}, byte_fallback=False)
    )
    with pytest.raises(InvalidSettingError, match="no byte fallback"):
        SentencePieceTokenizer(spark, f"{tmp_path}/plain.model")
    with pytest.raises(MissingInputError, match="TOKENIZER_DIR"):
        SentencePieceTokenizer(spark, "absent.model")


def test_handles_empty_input_and_empty_text(spark, pieces):
    assert pieces.round_trip(make_documents(spark, [])).collect() == []
    assert pieces.round_trip(make_documents(spark, [(1, "")])).collect() == [
        (1, 0, [], True)
    ]
