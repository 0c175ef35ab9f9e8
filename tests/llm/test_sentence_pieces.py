"""Tests that shortest-path transducer encoding matches the SentencePiece library."""

from __future__ import annotations

import random
import struct
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from loanmart.llm.character_map import CharacterMap
from loanmart.llm.piece_model import PieceType, PieceModel
from loanmart.llm.queries import PIECE_MODEL, get_tokenizer_path
from loanmart.llm.sentence_pieces import PieceCodec, decode_pieces, encode_pieces
from loanmart.llm.word_memo import WordTokenCache
from tests.llm.samples import EDGE_CASE_TEXTS, make_documents_df, generate_text
from tests.support import assert_rows


def encode_varint(value):
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + encode_varint(value >> 7)
    )


def encode_bytes_field(field_number, payload):
    return bytes([field_number << 3 | 2]) + encode_varint(len(payload)) + payload


def make_random_model(
    is_bpe, dummy_prefix, squeeze_spaces, byte_fallback=True, rules=None, symbols=()
):
    """Build a serialized model with random scores. Pieces may span words, and BPE models have many tied scores."""
    rng = random.Random(9)
    ngrams = [
        "".join(letters)
        for size in (2, 3, 4)
        for letters in product("ab▁é", repeat=size)
    ]
    pieces = [
        ("<unk>", 0, PieceType.UNKNOWN),
        *(
            (f"<0x{byte:02X}>", 0, PieceType.BYTE)
            for byte in range(256 * byte_fallback)
        ),
    ]
    pieces += [(symbol, 0, PieceType.USER_DEFINED) for symbol in symbols]
    for text in [*"ab▁é", *(text for text in ngrams if rng.random() < 1.5 / len(text))]:
        pieces.append(
            (
                text,
                -rng.randint(1, 9) if is_bpe else -rng.uniform(1, 9),
                PieceType.NORMAL,
            )
        )
    entries = (
        encode_bytes_field(1, text.encode())
        + struct.pack("<BfBB", 0x15, score, 0x18, piece_type)
        for text, score, piece_type in pieces
    )
    trainer_spec = bytes([0x18, 1 + is_bpe, 0x98, 2, byte_fallback])
    normalizer_spec = bytes([0x18, dummy_prefix, 0x20, squeeze_spaces, 0x28, True])
    character_map = (
        SentencePieceNormalizer(rule_name=rules).serialized_model_proto()
        if rules
        else b""
    )
    return b"".join(
        [
            *(encode_bytes_field(1, entry) for entry in entries),
            character_map,
            encode_bytes_field(2, trainer_spec),
            encode_bytes_field(3, normalizer_spec),
        ]
    )


def test_codec_matches_sentencepiece_on_random_piece_sequences():
    model_proto = Path(get_tokenizer_path(PIECE_MODEL)).read_bytes()
    rng = random.Random(10)
    model = PieceModel.parse(model_proto)
    reference = SentencePieceProcessor(model_proto=model_proto)
    surface_forms = [piece.text.replace("▁", " ") for piece in model.pieces]
    pools = [
        surface_forms,
        surface_forms[259:900],
        [" ", "▁", "\n", "-", "=", ".", "a", "😀", "࿿"],
    ]
    texts = [
        "".join(rng.choice(rng.choice(pools)) for _ in range(rng.randrange(25)))
        for _ in range(3000)
    ]
    texts += [character * length + "x" for character in " -a." for length in range(70)]
    codec = PieceCodec(model)
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == reference.encode(texts)
    assert codec.decode(ids).to_pylist() == [
        reference.decode(token_ids) for token_ids in ids.to_pylist()
    ]


@pytest.mark.parametrize(
    ("is_bpe", "dummy_prefix", "squeeze_spaces"), [*product([True, False], repeat=3)]
)
def test_encoding_matches_sentencepiece_across_model_and_normalizer_options(
    is_bpe, dummy_prefix, squeeze_spaces
):
    model_proto = make_random_model(is_bpe, dummy_prefix, squeeze_spaces)
    rng = random.Random(11)
    reference = SentencePieceProcessor(model_proto=model_proto)
    texts = ["".join(rng.choices("aabb  é?ü", k=rng.randrange(20))) for _ in range(500)]
    ids = PieceCodec(PieceModel.parse(model_proto)).encode(pa.array(texts)).to_pylist()
    for actual, expected in zip(ids, reference.encode(texts), strict=True):
        # Unigram paths with the same pieces in a different order have equal cost.
        assert actual == expected or (not is_bpe and sorted(actual) == sorted(expected))


@pytest.mark.parametrize("rules", ["nmt_nfkc", "nfkc_cf"])
def test_character_map_matches_sentencepiece_normalization(rules):
    model_proto = make_random_model(
        True, dummy_prefix=False, squeeze_spaces=False, rules=rules
    )
    rng = random.Random(12)
    reference = SentencePieceProcessor(model_proto=model_proto)
    character_map = CharacterMap(PieceModel.parse(model_proto).character_map)
    characters = [
        chr(code_point)
        for code_point in range(0x20000)
        if not 0xD800 <= code_point < 0xE000
    ]
    combining_chars = "aeAｶﾞ\u0301\u0302\u0323\u1100\u1161\u11a8"
    for text in [
        "",
        "".join(characters),
        "".join(rng.choices(combining_chars, k=20_000)),
    ]:
        assert character_map.rewrite(text.encode()).decode().replace(
            " ", "▁"
        ) == reference.normalize(text)


@pytest.mark.parametrize("rules", [None, "nmt_nfkc_cf"])
@pytest.mark.parametrize(
    ("is_bpe", "squeeze_spaces", "byte_fallback"), [*product([True, False], repeat=3)]
)
def test_handles_normalization_rules_user_symbols_and_unknown_characters(
    is_bpe, squeeze_spaces, byte_fallback, rules
):
    model_proto = make_random_model(
        is_bpe, True, squeeze_spaces, byte_fallback, rules, symbols=["<B>", "<B>>", "Z"]
    )
    reference = SentencePieceProcessor(model_proto=model_proto)
    codec = PieceCodec(PieceModel.parse(model_proto))
    fragments = [*"aabb  éAＢ?ü▁\t\x01ﬁ¨Z<>", "e\u0301", "<B>"]
    rng = random.Random(13)
    texts = [
        "\x01",
        "?",
        "?",
        "",
        *("".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(1000)),
    ]
    ids = codec.encode(pa.array(texts))
    for actual, expected in zip(ids.to_pylist(), reference.encode(texts), strict=True):
        assert actual == expected or (not is_bpe and sorted(actual) == sorted(expected))
    # SentencePiece drops leading literal space markers (U+2581) when it collapses whitespace.
    marker_free_ids = ids.filter(["▁" not in text for text in texts])
    assert codec.decode(marker_free_ids).to_pylist() == [
        reference.decode(token_ids) for token_ids in marker_free_ids.to_pylist()
    ]


def test_rejects_model_with_denormalization_rules():
    with pytest.raises(ValueError, match="rules for decoding"):
        PieceModel.parse(
            make_random_model(True, True, False)
            + encode_bytes_field(5, encode_bytes_field(2, b"rules"))
        )


def test_full_cache_still_encodes_new_words():
    cache = WordTokenCache(lambda words: map(list, words), capacity=20)
    for text in (b"", b" ab ab", b"c" * 40 + b" ab d", b" e d ab", b" f e f"):
        content = np.frombuffer(text, np.uint8)
        assert cache.encode(
            content, content == ord(" "), np.array([0, 0, len(text)])
        ).to_pylist() == [[], list(text)]


def test_encodes_and_decodes_documents(spark):
    model_path = get_tokenizer_path(PIECE_MODEL)
    reference = SentencePieceProcessor(model_file=model_path)
    rows = [
        *enumerate(
            [*EDGE_CASE_TEXTS, "a▁b", generate_text("long", 2000) * 40, "th" * 20_000]
        ),
        (None, "same"),
        (None, "same"),
    ]
    encoded_df = encode_pieces(make_documents_df(spark, rows), model_path)
    expected = [
        (doc_id, reference.encode(text or ""), text != "a▁b") for doc_id, text in rows
    ]
    assert_rows(
        encoded_df,
        [(doc_id, ids, len(ids), round_trip) for doc_id, ids, round_trip in expected],
    )
    assert_rows(
        decode_pieces(encoded_df, model_path),
        [(doc_id, (text or "").replace("▁", " ")) for doc_id, text in rows],
    )


def test_decodes_control_tokens_nulls_and_invalid_bytes(spark):
    edge_case_df = spark.sql(
        "VALUES (1, array(1, 264, NULL, 2)), (2, NULL), (3, array(258)) AS rows (doc_id, ids)"
    )
    assert_rows(
        decode_pieces(edge_case_df, get_tokenizer_path(PIECE_MODEL)),
        [(1, "a"), (2, ""), (3, "�")],
    )
