"""Tests that the column-wise suffix index matches a naive suffix sort and that duplicate substrings are removed."""

from __future__ import annotations

import os
import random
import re
from collections import Counter
from itertools import pairwise

import pytest

from loanmart.llm.collection_bwt import build_suffix_index
from loanmart.llm.substring_dedup import remove_duplicate_substrings
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    generate_text,
)
from tests.support import assert_rows


def brute_force_substring_dedup(rows, window):
    contents = [(text or "").encode() for _, text in rows]
    counts = Counter(
        content[start : start + window]
        for content in contents
        for start in range(len(content) - window + 1)
    )
    for (doc_id, _), content in zip(rows, contents, strict=True):
        duplicate_mask = bytearray(len(content))
        for start in range(len(content) - window + 1):
            if counts[content[start : start + window]] > 1:
                duplicate_mask[start : start + window] = b"\1" * window
        retained = bytes(
            byte
            for byte, is_duplicate in zip(content, duplicate_mask, strict=True)
            if not is_duplicate
        )
        yield doc_id, len(content), [
            run.span() for run in re.finditer(b"\1+", duplicate_mask)
        ], retained


def assert_matches_brute_force(spark, rows, window, **options):
    result_rows = remove_duplicate_substrings(
        make_documents_df(spark, rows), window, **options
    ).collect()
    actual = [
        (doc_id, size, list(map(tuple, spans)), bytes(retained))
        for doc_id, size, spans, retained in result_rows
    ]
    assert_rows(actual, brute_force_substring_dedup(rows, window))


@pytest.mark.parametrize("stretch_rows", [1, 5, 1000])
def test_suffix_index_matches_naive_sort_and_removes_temp_files(tmp_path, stretch_rows):
    rng = random.Random(stretch_rows)
    for _ in range(20):
        strings = [
            bytes(rng.choices(b"\0ab\xfe", k=rng.randrange(12)))
            for _ in range(rng.randint(1, 6))
        ] * 2
        index = build_suffix_index(strings, tmp_path.as_uri(), stretch_rows)
        suffixes = [
            (text[offset:], string_id, offset)
            for string_id, text in enumerate(strings)
            for offset in range(len(text) + 1)
        ]
        suffixes.sort(key=lambda suffix: (suffix[0], -suffix[2]))
        lcp_lengths = [
            len(os.path.commonprefix([previous[0], current[0]]))
            for previous, current in pairwise(suffixes)
        ]
        assert list(zip(index.string, index.offset, strict=True)) == [
            suffix[1:] for suffix in suffixes
        ]
        assert list(index.lcp) == [0, *lcp_lengths]
        assert list(index.bwt) == [
            strings[string_id][offset - 1] + 1 if offset else 0
            for _, string_id, offset in suffixes
        ]
    assert not list(tmp_path.iterdir())


def test_removes_window_length_duplicates_and_keeps_shorter_ones(spark):
    long_enough, too_short, split_text = (
        generate_text(seed, 200).replace("é", "e")
        for seed in ("enough", "short", "halves")
    )
    long_text = generate_text("long", 25_000)
    texts = [
        f"1{long_enough[:400]}2{too_short[:399]}3",
        f"é{long_enough[:400]}è{too_short[:399]}4",
        *(split_text[:300], split_text[300:600], split_text[:600]),
        *(
            long_text,
            apply_random_edits(long_text[30_000:90_000], 80, random.Random(1)),
        ),
        *(
            "a" * 400,
            "b" * 401,
            "ab " * 30_000,
            "5" + "😀" * 150 + "😁",
            generate_text("twice", 80) * 2,
        ),
        *EDGE_CASE_TEXTS,
    ]
    id_edge_cases = [
        (None, generate_text("nameless", 100)),
        (1, generate_text("same id", 100)),
        *[(99, generate_text("same row", 100))] * 2,
    ]
    assert_matches_brute_force(spark, [*enumerate(texts), *id_edge_cases], 400)


def test_splitting_skewed_anchors_does_not_change_result(spark):
    rng = random.Random(2)
    shared_text = generate_text("common", 12)

    def make_noise():
        return "".join(rng.choices("ab", k=rng.randrange(40)))

    texts = [
        make_noise()
        + shared_text[rng.randrange(20) : -rng.randrange(1, 20)]
        + make_noise()
        for _ in range(150)
    ]
    assert_matches_brute_force(spark, list(enumerate(texts)), 50, collection_size=12)
