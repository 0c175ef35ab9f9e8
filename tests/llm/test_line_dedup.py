"""Tests that a line is removed if and only if it is an exact or fuzzy match of an earlier line, regardless of bucketing."""

from __future__ import annotations

import random
import string

import pytest

from loanmart.llm import line_dedup
from loanmart.llm.edit_distance import (
    FuzzyLineIndex,
    to_code_points,
    is_within_edit_distance,
)
from loanmart.llm.line_dedup import remove_duplicate_lines
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    edit_distance,
    apply_random_edits,
    generate_text,
    split_on_whitespace,
)
from tests.support import assert_rows


def brute_force_line_dedup(texts, max_edits, min_chars):
    seen_lines = []

    def is_duplicate(line):
        comparable = [
            other for other in seen_lines if min(len(line), len(other)) >= min_chars
        ]
        candidates = [
            other for other in comparable if abs(len(line) - len(other)) <= max_edits
        ]
        has_match = line in seen_lines or any(
            edit_distance(line, other) <= max_edits for other in candidates
        )
        seen_lines.append(line)
        return has_match

    for doc_id, text in enumerate(texts):
        lines = [] if text is None else text.split("\n")
        retained_lines = [
            line
            for line in lines
            if not split_on_whitespace(line) or not is_duplicate(line)
        ]
        yield doc_id, None if text is None else "\n".join(retained_lines), len(
            lines
        ), len(lines) - len(retained_lines)


@pytest.mark.parametrize("limit", [0, 1, 2, 3, 6])
def test_banded_bit_vector_edit_distance_matches_full_dp_table(limit):
    rng = random.Random(limit)
    for _ in range(1500):
        original = "".join(rng.choices("xyé", k=rng.randrange(16)))
        edited = apply_random_edits(original, rng.randrange(limit + 4), rng)
        expected = edit_distance(original, edited) <= limit
        index = FuzzyLineIndex(limit)
        index.add(original)
        assert (
            is_within_edit_distance(
                to_code_points(original), to_code_points(edited), limit
            )
            == index.has_close(edited)
            == expected
        )


@pytest.mark.parametrize(("max_edits", "tile_lines"), [(2, 4096), (3, 5)])
def test_line_dedup_matches_brute_force(spark, max_edits, tile_lines):
    rng = random.Random(max_edits)
    originals = [generate_text(seed, 4)[: rng.randint(10, 24)] for seed in range(25)]
    lines = [
        apply_random_edits(rng.choice(originals), rng.randrange(6), rng)
        for _ in range(320)
    ]
    texts = [
        "\n".join(lines[i : i + 8]) for i in range(0, len(lines), 8)
    ] + EDGE_CASE_TEXTS * 2
    result_df = remove_duplicate_lines(
        make_documents_df(spark, enumerate(texts)), max_edits, 12, tile_lines
    )
    assert_rows(
        result_df.select("doc_id", "text", "n_lines", "n_removed_lines"),
        brute_force_line_dedup(texts, max_edits, 12),
    )


def test_rare_segment_bucketing_finds_all_near_duplicates(spark, monkeypatch):
    rng = random.Random(21)
    monkeypatch.setattr(line_dedup, "_MOST_TILED_PARTS", 0)
    fields = ["".join(rng.choices("xy \ré😀", k=rng.randrange(5))) for _ in range(100)]
    templates = ["{}aaaaaaaaaaaa{}", "Dear {}, thanks{}"]
    texts = [
        apply_random_edits(
            rng.choice(templates).format(*rng.sample(fields, 2)), rng.randrange(3), rng
        )
        for _ in range(220)
    ]
    result_df = remove_duplicate_lines(
        make_documents_df(spark, enumerate(texts)), 2, 12, tile_lines=2
    )
    assert_rows(
        result_df.select("doc_id", "text", "n_lines", "n_removed_lines"),
        brute_force_line_dedup(texts, 2, 12),
    )


def test_templated_lines_avoid_all_pairs_comparison(spark, monkeypatch):
    rng = random.Random(22)
    probe_counts = []
    original_search = line_dedup._search_tiles

    def spy_search_tiles(indexed_df, probe_df, max_edits):
        probe_counts.append(probe_df.count())
        return original_search(indexed_df, probe_df, max_edits)

    monkeypatch.setattr(line_dedup, "_search_tiles", spy_search_tiles)
    codes = ("".join(rng.choices(string.ascii_letters, k=14)) for _ in range(5000))
    lines = [
        f"Your parcel has left our depot under the number {code} today."
        for code in codes
    ]
    texts = lines + [apply_random_edits(line, 2, rng) for line in lines[:200]]
    result_df = remove_duplicate_lines(
        make_documents_df(spark, enumerate(texts)), tile_lines=50
    )
    assert_rows(
        result_df.filter("n_removed_lines > 0").select("doc_id"),
        [(doc_id,) for doc_id in range(5000, 5200)],
    )
    # The first search is local to each partition. With tiling alone, each line would then probe 100 partitions per bucket.
    assert sum(probe_counts[1:]) < 5 * len(texts)


def test_handles_long_lines_null_ids_and_duplicate_rows(spark):
    long_line = generate_text("long", 30_000, 30_000)
    many_lines = generate_text("many", 30_000, 5)
    rows = [
        (None, "shared\nlast"),
        (2, "shared\n\nshared"),
        (2, "shared\n\nshared"),
        (-5, long_line),
    ]
    rows += [(7, f"x{long_line}y\n{many_lines}"), (8, many_lines)]
    docs_df = make_documents_df(spark, rows)
    result_df = remove_duplicate_lines(docs_df)
    assert set(result_df.columns) == {*docs_df.columns, "n_removed_lines"}
    expected = [
        (None, "last", 1),
        (2, "shared\n", 1),
        (2, "shared\n", 1),
        (-5, long_line, 0),
        (7, many_lines, 1),
    ]
    expected.append((8, "", 6000))
    assert_rows(
        result_df.select("doc_id", "text", "n_removed_lines", "line"),
        [(*row, "extra") for row in expected],
    )


def test_rejects_max_edits_that_would_produce_empty_segments(spark):
    with pytest.raises(ValueError, match="max_edits"):
        remove_duplicate_lines(make_documents_df(spark, []), max_edits=3, min_chars=3)
