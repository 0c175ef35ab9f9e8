"""Tests that similar pairs and clusters match an exact all-pairs comparison."""

from __future__ import annotations

import random

import numpy as np
import pytest

from loanmart.llm import jaccard_join
from loanmart.llm.jaccard_join import drop_near_duplicates, find_similarity_clusters
from loanmart.llm.minhash import JaccardSimilarity
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    split_on_whitespace,
)
from tests.support import assert_rows


def shingles(text):
    words = split_on_whitespace(text)
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}


def brute_force_clusters(texts):
    shingle_sets = list(map(shingles, texts))
    adjacency = [
        {
            j
            for j, right in enumerate(shingle_sets)
            if 5 * len(left & right) >= 4 * len(left | right)
        }
        for left in shingle_sets
    ]
    for i, neighbors in enumerate(adjacency):
        members = neighbors
        while members != (
            expanded := set().union(*(adjacency[member] for member in members))
        ):
            members = expanded
        yield i, min(members), len(neighbors) - 1, len(members)


def mutate_words(text, num_changes, rng):
    words = text.split()
    for i in rng.sample(range(len(words)), num_changes):
        words[i] = f"w{rng.random()}"
    return " ".join(words)


@pytest.mark.parametrize("block_weight", [1 << 19, 2500])
def test_clusters_match_brute_force(spark, block_weight):
    rng = random.Random(3)
    chain_words = generate_text("chain", 300).split()
    boundary_words = generate_text("edge", 104).split()
    long_text = generate_text("long", 12_000)
    texts = [
        mutate_words(generate_text(rng.randrange(3), 150), rng.randrange(5), rng)
        for _ in range(70)
    ]
    texts += [
        " ".join(chain_words[start : start + 100])
        for start in rng.sample(range(0, 200, 8), 25)
    ]
    texts += [
        " ".join(boundary_words),
        " ".join(boundary_words[:84]),
        " ".join(boundary_words[21:]),
        long_text,
        mutate_words(long_text, 100, rng),
    ]
    texts += EDGE_CASE_TEXTS * 2
    assert_rows(
        find_similarity_clusters(
            make_documents_df(spark, enumerate(texts)), block_weight=block_weight
        ),
        brute_force_clusters(texts),
    )


def test_dense_cluster_skips_pairwise_comparison(spark, monkeypatch):
    rng = random.Random(14)
    row_counts = []
    original_compare = jaccard_join._compare_tiles

    def spy_compare_tiles(tiles_df, similarity):
        row_counts.append(tiles_df.count())
        return original_compare(tiles_df, similarity)

    monkeypatch.setattr(jaccard_join, "_compare_tiles", spy_compare_tiles)
    docs_df = make_documents_df(
        spark,
        [
            (doc_id, mutate_words(generate_text("crowd", 150), 1, rng))
            for doc_id in range(600)
        ],
    )
    assert_rows(
        find_similarity_clusters(docs_df, block_weight=10_000),
        [(doc_id, 0, 599, 600) for doc_id in range(600)],
    )
    assert row_counts == [0]


def test_outliers_are_not_compared_with_entire_cluster(spark, monkeypatch):
    rng = random.Random(8)
    partner_counts = []
    original_compare = jaccard_join._compare_tiles

    def spy_compare_tiles(tiles_df, similarity):
        partner_counts.append(tiles_df.selectExpr("sum(size(partners))").first()[0])
        return original_compare(tiles_df, similarity)

    monkeypatch.setattr(jaccard_join, "_compare_tiles", spy_compare_tiles)
    texts = [
        mutate_words(generate_text("crowd", 150), rng.randint(1, 16), rng)
        for _ in range(600)
    ]
    assert_rows(
        find_similarity_clusters(make_documents_df(spark, enumerate(texts))),
        brute_force_clusters(texts),
    )
    assert partner_counts[0] < 15 * len(texts)


def test_large_core_blocks_pair_only_with_blocks_outside_the_core(spark):
    num_blocks = 500_000
    no_core_block = -5
    other_core_block = -6
    core_df = spark.range(num_blocks).selectExpr(
        "1L AS band", "id AS block", "0L AS core"
    )
    external_df = spark.createDataFrame(
        [(1, no_core_block, jaccard_join._NO_CORE), (1, other_core_block, 7)],
        core_df.schema,
    )
    pairs_df = jaccard_join._find_block_pairs(core_df.union(external_df)).selectExpr(
        "least(block, 0) a", "least(partner, 0) b"
    )
    core_pairs = [
        (*pair, num_blocks)
        for block in (no_core_block, other_core_block)
        for pair in ((0, block), (block, 0))
    ]
    external_pairs = [
        (no_core_block, no_core_block, 1),
        (no_core_block, other_core_block, 1),
        (other_core_block, no_core_block, 1),
    ]
    assert_rows(pairs_df.groupBy("a", "b").count(), core_pairs + external_pairs)


def test_keeps_one_row_per_cluster_with_duplicate_rows_and_null_ids(spark):
    text, other_text, null_id_text = (generate_text(seed, 200) for seed in range(3))
    docs_df = make_documents_df(
        spark,
        [
            (None, text),
            (4, text + " more"),
            (4, text + " more"),
            (4, other_text),
            (None, null_id_text),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows(
        deduplicated_df.select("doc_id", "text"),
        [(4, text + " more"), (4, other_text), (None, null_id_text)],
    )


def test_posterior_matches_beta_tail_probability():
    grid = (np.arange(100_000) + 0.5) / 100_000
    for matches, posterior in enumerate(JaccardSimilarity().posteriors(32)):
        density = grid**matches * (1 - grid) ** (32 - matches)
        assert posterior == pytest.approx(
            density[grid >= 0.8].sum() / density.sum(), rel=1e-4
        )


def test_pruning_drops_dissimilar_pairs_and_keeps_pairs_at_threshold():
    similarity = JaccardSimilarity()
    band_collisions = {49: 0, 84: 0}
    candidate_counts = {49: 0, 84: 0}
    for seed in range(300):
        words = generate_text(seed, 104).split()
        full_sketch = similarity.sketch(" ".join(words).encode())
        for length in band_collisions:
            prefix_sketch = similarity.sketch(" ".join(words[:length]).encode())
            band_collisions[length] += (full_sketch.bands == prefix_sketch.bands).any()
            candidate_counts[length] += len(
                similarity.candidates([full_sketch], [prefix_sketch])[0]
            )
    assert band_collisions[49] > 40
    assert candidate_counts == {49: 0, 84: 300}
