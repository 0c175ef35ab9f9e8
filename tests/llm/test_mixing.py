"""Tests that per-source targets match iterative redistribution and that the sample meets those targets."""

from __future__ import annotations

import random
from collections import Counter
from dataclasses import replace
from itertools import cycle

import pytest

from loanmart.llm.mixing import (
    MixConfig,
    mix_documents,
    plan_mix,
    allocate_source_targets,
)
from loanmart.sources.scratch import create_local_df
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    split_on_whitespace,
)
from tests.support import assert_rows

RECIPE = MixConfig((5, 2, 1), total_share=1.5, max_epochs=2)


def expected_target_sizes(sizes, config):
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = (
        config.weights
        if isinstance(config.weights, dict)
        else dict(zip(names, cycle(config.weights)))
    )
    targets = dict.fromkeys(names, 0.0)
    unclamped = [name for name in names if weights.get(name)]
    unallocated = config.total_share * sum(sizes.values())
    while unallocated and unclamped:
        share = unallocated / sum(weights[name] for name in unclamped)
        unallocated = 0
        for name in list(unclamped):
            targets[name] += share * weights[name]
            if (excess := targets[name] - config.max_epochs * sizes[name]) > 0:
                targets[name], unallocated = (
                    targets[name] - excess,
                    unallocated + excess,
                )
                unclamped.remove(name)
    return targets


@pytest.mark.parametrize(
    "recipe",
    [
        RECIPE,
        replace(RECIPE, total_share=3),
        MixConfig((1,), 0.1),
        MixConfig({"a": 1, None: 9, "Z": 0}, 0.3, 1.5),
    ],
)
def test_targets_match_iterative_redistribution(spark, recipe):
    sizes = {
        "a": 1000,
        "b": 10,
        "Z": 300,
        "": 0,
        "\uffff": 450,
        "😀": 90,
        None: 200,
        "c": 5000,
    }
    sources_df = create_local_df(
        spark, sizes.items(), {"source": "STRING", "source_size": "BIGINT"}
    )
    assert_rows(
        allocate_source_targets(sources_df, recipe).drop("source_size"),
        expected_target_sizes(sizes, recipe).items(),
    )


def test_sample_meets_targets_and_is_deterministic_across_partitionings(spark):
    rng = random.Random(6)
    sources = ["hot"] * 6 + ["a", "b", "b", "", None, None]
    rows = [
        (doc_id, generate_text(doc_id, rng.randint(1, 40)), None, rng.choice(sources))
        for doc_id in range(600)
    ]
    rows += [(None, text, None, "a") for text in EDGE_CASE_TEXTS] + [
        (700, None, None, "silent"),
        (701, "x", None, "b"),
    ] * 2
    docs_df = make_documents_df(spark, rows)
    plan = plan_mix(docs_df, RECIPE).collect()

    source_sizes, sampled_sizes = Counter(), Counter()
    for row in plan:
        source_sizes[row.source] += len(split_on_whitespace(row.text))
        sampled_sizes[row.source] += row.taken
    targets = expected_target_sizes(source_sizes, RECIPE)
    assert len(plan) == len(rows)
    assert all(
        abs(sampled_sizes[name] - target) <= 20 for name, target in targets.items()
    )
    for row in plan:
        assert (row.size, row.source_size) == (
            len(split_on_whitespace(row.text)),
            source_sizes[row.source],
        )
        assert row.taken == row.size * row.copies
        assert row.target == pytest.approx(targets[row.source])
        assert abs(row.copies - row.target / max(row.source_size, 1)) < 1

    mixed_df = mix_documents(docs_df.repartition(7), RECIPE)
    expected = [(row.doc_id, "extra") for row in plan for _ in range(row.copies)]
    assert mixed_df.columns == docs_df.columns
    assert_rows(mixed_df.select("doc_id", "copies"), expected)
    assert Counter(
        mix_documents(docs_df, replace(RECIPE, seed=1))
        .select("doc_id", "copies")
        .collect()
    ) != Counter(expected)


def test_rejects_negative_weights():
    with pytest.raises(ValueError, match="negative"):
        MixConfig((1, -1))
