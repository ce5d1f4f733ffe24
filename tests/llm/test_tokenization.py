"""Tests that token IDs match the SentencePiece library and that decoding restores the original text."""

import os
import random
import struct
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from curbside.errors import CurbsideError
from curbside.execution import create_local_dataframe
from curbside.llm.piece_lattice import PieceEncoder
from curbside.llm.piece_model import BPE, BYTE, NORMAL, UNIGRAM, UNKNOWN, PieceModel
from curbside.llm.tokenization import (
    DEFAULT_MODEL,
    decode_documents,
    encode_documents,
    load_model,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import make_numbered_documents, generate_prose

TEXTS = [
    "",
    " ",
    "  two  spaces " + " " * 37,
    "Die Größe, l'été, el niño; Привет, 世界 😀 ① \0",
    "def f(x):\n\treturn x ** 2  # 1234567890\r\n",
    "<s> and <unk> and <0x41> are plain text",
    generate_prose(1, 3_000),
]


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=str(Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_MODEL)
    )


@pytest.fixture(scope="module")
def encoder():
    return PieceEncoder(load_model())


def make_synthetic_model(algorithm, seed, trims_spaces=False):
    """Return a serialized SentencePiece model with random pieces and scores."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    rng = random.Random(seed)
    multi_char_pieces = sorted(
        {"".join(rng.choices("▁abc", k=rng.randint(2, 5))) for _ in range(150)}
    )
    entries = [("<unk>", UNKNOWN), *((f"<0x{byte:02X}>", BYTE) for byte in range(256))]
    entries += [(piece, NORMAL) for piece in [*"▁abc", *multi_char_pieces]]
    pieces = (
        encode_field(
            1,
            encode_field(1, piece.encode())
            + b"\x15"
            + struct.pack("<f", -rng.randint(1, 12))
            + bytes([0x18, piece_type]),
        )
        for piece, piece_type in entries
    )
    byte_fallback_spec = bytes([0x18, algorithm, 0x98, 0x02, 1])
    return (
        b"".join(pieces)
        + encode_field(2, byte_fallback_spec)
        + encode_field(3, bytes([0x20, trims_spaces]))
    )


def encode_texts(encoder, texts):
    return [ids.tolist() for ids in encoder.encode(texts)]


@settings(deadline=None, max_examples=60)
@given(st.lists(st.text() | st.text("aeinrst -=▁\n"), max_size=30))
def test_ids_match_sentencepiece_for_arbitrary_text(encoder, library, texts):
    assert encode_texts(encoder, texts) == [library.encode(text) for text in texts]


def test_ids_match_sentencepiece_for_full_vocabulary_and_long_words(encoder, library):
    texts = [
        *encoder.model.pieces,
        "a" * 30_001,
        " " * 5_000,
        "".join(random.Random(1).choices("erstn", k=20_000)),
    ]
    assert encode_texts(encoder, texts) == library.encode(texts)


@pytest.mark.parametrize("algorithm", [UNIGRAM, BPE])
@pytest.mark.parametrize("seed", range(3))
def test_tie_breaking_matches_sentencepiece(algorithm, seed):
    model_proto = make_synthetic_model(algorithm, seed)
    rng = random.Random(seed)
    texts = ["".join(rng.choices("aabbcc é", k=rng.randrange(40))) for _ in range(300)]
    expected = SentencePieceProcessor(model_proto=model_proto).encode(texts)
    assert (
        encode_texts(PieceEncoder(PieceModel.from_bytes(model_proto)), texts)
        == expected
    )


def test_rejects_model_with_text_normalization():
    with pytest.raises(CurbsideError, match="no normalisation"):
        PieceModel.from_bytes(make_synthetic_model(UNIGRAM, 0, trims_spaces=True))


def test_documents_round_trip(spark, encoder, library):
    tokens = encode_documents(make_numbered_documents(spark, TEXTS), encoder.model)
    assert_same_rows(
        tokens,
        [
            (doc_id, ids, len(ids), True)
            for doc_id, ids in enumerate(library.encode(TEXTS))
        ],
    )
    assert_same_rows(decode_documents(tokens, encoder.model), enumerate(TEXTS))


def test_literal_whitespace_marker_is_flagged_as_failed_round_trip(spark, encoder):
    assert (
        not encode_documents(make_numbered_documents(spark, ["a▁b"]), encoder.model)
        .first()
        .round_trip
    )


def test_decoding_handles_null_special_and_invalid_ids(spark, encoder, library):
    word_id = library.piece_to_id("▁the")
    lead_byte_id = library.piece_to_id("<0xE2>")
    rows = [
        (1, None),
        (2, []),
        (3, [1, word_id, word_id, 2]),
        (4, [None, -5, 10**6]),
        (5, [lead_byte_id]),
    ]
    decoded = decode_documents(
        create_local_dataframe(spark, rows, "doc_id bigint, token_ids array<int>"),
        encoder.model,
    )
    assert_same_rows(
        decoded, [(1, None), (2, ""), (3, "the the"), (4, " ⁇ " * 3), (5, "�")]
    )
