"""Tests that token files round-trip the tokenizer's IDs in order and that corruption is detected."""

from __future__ import annotations

import random
import struct
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from loanmart.llm.queries import WORD_TOKENIZER, get_tokenizer_path
from loanmart.llm.range_coder import MAX_VOCABULARY_SIZE, compress, decompress
from loanmart.llm.token_blocks import CorruptBlockError, pack_block, unpack_block
from loanmart.llm.token_files import read_token_files, write_token_files
from loanmart.llm.tokenization import TextEncoder, TokenizerConfig
from loanmart.session import configured
from tests.llm.samples import EDGE_CASE_TEXTS, make_documents_df, generate_text
from tests.support import assert_rows


@pytest.mark.parametrize("vocabulary", [1, 2, 49_408, MAX_VOCABULARY_SIZE])
@pytest.mark.parametrize("count", [0, 1, 1025, 60_000])
def test_range_coder_round_trips_token_ids(vocabulary, count):
    rng = np.random.default_rng(count)
    skewed_ids = np.minimum(rng.zipf(1.3, count), vocabulary) - 1
    ids = np.where(
        np.arange(count) % 3000 < 500, rng.integers(0, vocabulary, count), skewed_ids
    )
    assert np.array_equal(decompress(compress(ids, vocabulary), count, vocabulary), ids)


def test_range_coder_learns_each_context_order():
    rng, count = np.random.default_rng(8), 120_000

    def bits_per_id(ids):
        compressed = compress(ids, 50_000)
        assert np.array_equal(decompress(compressed, count, 50_000), ids)
        return 8 * len(compressed) / count

    order0_ids = rng.integers(0, 16, count)
    first, second = order0_ids[::3], order0_ids[1::3]
    order1_ids = np.column_stack([order0_ids[::2], order0_ids[::2] + 16]).ravel()
    order2_ids = np.column_stack(
        [first, second + 16, (first + second) % 16 + 32]
    ).ravel()
    assert bits_per_id(order0_ids) < 4.3
    assert bits_per_id(order1_ids) < bits_per_id(rng.permutation(order1_ids)) - 2
    assert bits_per_id(order2_ids) < bits_per_id(rng.permutation(order2_ids)) - 1.5


def test_rejects_block_corrupted_or_truncated_at_any_byte():
    block = pack_block([(None, np.array([3, 1])), (-7, np.array([1]))], 10)
    assert [(doc_id, list(ids)) for doc_id, ids in unpack_block(block)] == [
        (None, [3, 1]),
        (-7, [1]),
    ]
    for offset in range(len(block)):
        for corrupted in (
            block[:offset],
            block[:offset] + bytes([block[offset] ^ 1]) + block[offset + 1 :],
        ):
            with pytest.raises(CorruptBlockError):
                unpack_block(corrupted)


def test_per_word_tokenization_matches_full_text_tokenization():
    tokenizer = Tokenizer.from_file(get_tokenizer_path(WORD_TOKENIZER))
    rng = random.Random(13)
    special_cases = ["<|endoftext|>", "<|EndOfText|>", "'LL", " "]
    pools = [
        [chr(code_point) for code_point in range(0x400)],
        "aenst",
        "aenSZ",
        " \n.,'|7",
        special_cases,
    ]
    texts = [
        "".join(rng.choice(rng.choice(pools)) for _ in range(rng.randrange(20)))
        for _ in range(5000)
    ]
    texts += [f"a{character}b {character}{character}." for character in pools[0]]
    actual = TextEncoder(
        tokenizer.to_str(), TokenizerConfig("", 1, by_words=True)
    ).encode(pa.array(texts))
    assert list(map(list, actual)) == [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 1] for text in texts
    ]


@pytest.mark.parametrize(
    ("name", "by_words"), [(WORD_TOKENIZER, True), ("byte_bpe_50k.json", False)]
)
def test_token_files_round_trip_in_doc_id_order(spark, tmp_path, name, by_words):
    texts = [
        *EDGE_CASE_TEXTS,
        "It's ΟΔΟΣ ́x <|endoftext|>a 12.5!?",
        generate_text("long", 20_000),
    ]
    texts += [generate_text(seed, 100) for seed in range(30)]
    rows = [(-1, "twice"), (-1, "twice"), *enumerate(texts), (None, "nameless")]
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        tokenizer_config = TokenizerConfig(get_tokenizer_path(name), 1, by_words)
        write_token_files(
            make_documents_df(spark, rows[::-1]),
            str(tmp_path),
            tokenizer_config,
            block_tokens=2500,
        )

    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    expected = []
    token_offset = 0
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected.append(
            (
                doc_id,
                token_offset,
                len(ids),
                zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)),
                ids,
            )
        )
        token_offset += len(ids)
    assert_rows(read_token_files(spark, str(tmp_path)), expected)

    _, corrupted_file, *_ = sorted(tmp_path.glob("*.tok"))
    corrupted_file.write_bytes(corrupted_file.read_bytes()[:-1])
    with pytest.raises(Exception, match=f"{corrupted_file.name} at byte"):
        read_token_files(spark, str(tmp_path)).collect()
