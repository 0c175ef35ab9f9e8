"""Test the generic operators against brute-force reference implementations."""

from __future__ import annotations

import math
import random
from datetime import date

import numpy as np
import pytest

from loanmart.operators.asof import asof_join
from loanmart.operators.components import connected_components
from loanmart.operators.moments import compute_pairwise_moments
from loanmart.operators.ranks import (
    quantile_bin,
    separation,
    value_band,
    with_running_totals,
)
from loanmart.operators.skew import NO_HOT_KEYS, HotKeys
from loanmart.session import configured
from loanmart.sources.scratch import create_local_df
from tests.support import assert_rows


def nulls_lowest(values: tuple) -> list[tuple]:
    return [(value is not None, value) for value in values]


@pytest.mark.parametrize(
    "hot", [NO_HOT_KEYS, HotKeys(["key"], {"a": 5, "": 3})], ids=["plain", "salted"]
)
def test_asof_join_matches_brute_force(spark, hot):
    rng = random.Random(2)
    keys = [None, *"aaaabcdefghij"]
    days = [date(2023, month, 1) for month in range(1, 13)]
    events = [
        (event_id, rng.choice(keys), rng.choice([None, *days]))
        for event_id in range(300)
    ]
    versions = [
        (rng.choice(keys), rng.choice([None, *days]), *rng.choices([None, 1, 2], k=2))
        for _ in range(60)
    ]

    def get_latest_version(key, day):
        matches = [
            row[1:]
            for row in versions
            if None not in (key, day, row[1]) and row[0] == key and row[1] <= day
        ]
        return max(matches, key=nulls_lowest, default=(None, None, None))

    left = create_local_df(spark, events, {"id": "INT", "key": "STRING", "day": "DATE"})
    right = create_local_df(
        spark, versions, {"key": "STRING", "day": "DATE", "x": "INT", "y": "INT"}
    )
    joined = asof_join(left, right, "key", "day", "matched", hot)
    assert_rows(joined, [(*event, *get_latest_version(*event[1:])) for event in events])


def test_connected_components_handles_long_chains_and_hubs(spark):
    rng = random.Random(3)
    chain = rng.sample(range(100, 300), 200)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((500, leaf) for leaf in range(400, 600)),
        (7, 7),
    ]
    edges += [(rng.randrange(100), rng.randrange(100)) for _ in range(60)]
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    actual = connected_components(
        create_local_df(spark, edges, {"a": "INT", "b": "INT"})
    )
    assert_rows(
        actual,
        [
            (node, min(component))
            for node, component in components.items()
            if node != min(component)
        ],
    )


def generate_wide_range_values(count: int) -> list[float]:
    """Generate float32 values of both signs and widely varying magnitude, with many ties."""
    rng = random.Random(4)
    extremes = [0.0, -0.0, 1e-45, -1e-45, 3e38, -3e38, 1.0, 1.0, 1.0000001]
    return np.float32(
        [rng.choice([*extremes, *[rng.gauss(0, 3)] * 9]) for _ in range(count)]
    ).tolist()


def test_value_bands_are_non_decreasing(spark):
    df = create_local_df(
        spark,
        [[value] for value in [*generate_wide_range_values(2000), math.inf, -math.inf]],
        {"x": "DOUBLE"},
    )
    bands = [band for _, band in sorted(df.select("x", value_band("x")).collect())]
    assert bands == sorted(bands)


def test_quantile_bins_count_the_cut_points_below_each_value(spark):
    values = sorted(generate_wide_range_values(503))
    cut_points = [values[math.ceil(k * len(values) / 10) - 1] for k in range(1, 10)]
    df = create_local_df(
        spark, [(0, value) for value in values], {"id": "INT", "value": "DOUBLE"}
    )
    ranked = with_running_totals(df.groupBy("id", "value").count(), "id", ["count"])
    expected = [
        (value, sum(cut < value for cut in cut_points)) for value in set(values)
    ]
    assert_rows(ranked.select("value", quantile_bin("count", 10)), expected)


def test_separation_matches_brute_force_auc_and_ks(spark):
    values = np.array(generate_wide_range_values(400))
    labels = np.random.default_rng(5).random(400) < np.where(values > 0, 0.5, 0.2)
    bad, good = values[labels], values[~labels]
    auc = np.mean((bad[:, None] > good) + (bad[:, None] == good) / 2)
    ks = max(abs(np.mean(bad <= value) - np.mean(good <= value)) for value in values)
    rows = [
        ("both", value, int(label)) for value, label in zip(values, labels, strict=True)
    ]
    rows += [("both", None, 1), ("only_good", 1.0, 0)]
    actual = separation(
        create_local_df(
            spark, rows, {"id": "STRING", "value": "DOUBLE", "label": "INT"}
        ),
        "id",
    )
    assert_rows(
        actual,
        [
            ("both", len(good), len(bad), float(auc), float(ks)),
            ("only_good", 1, 0, None, None),
        ],
    )


def test_pairwise_moments_are_exact_across_batches_and_tasks(spark):
    rng = np.random.default_rng(6)
    data = rng.normal(size=(300, 5)) + [0, 1e9, 0, 0, 0]
    data[rng.random(data.shape) < 0.2] = np.nan
    data[:, 2] = np.where(np.isnan(data[:, 3]), 1e12, 0.1)
    data[:, 4] = np.nan
    columns = ["plain", "far_from_zero", "constant_beside_next", "next", "all_null"]
    rows = [[None if math.isnan(value) else value for value in row] for row in data]
    df = create_local_df(spark, rows, dict.fromkeys(columns, "DOUBLE"))
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 17}):
        moments = {
            (row.a, row.b): row
            for row in compute_pairwise_moments(df.repartition(3), columns).collect()
        }

    assert set(moments) == {(a, b) for a in range(4) for b in range(a, 4)}
    assert moments.pop((2, 3)).aa == 0
    for (a, b), row in moments.items():
        pair = data[:, [a, b]][~np.isnan(data[:, [a, b]]).any(axis=1)]
        (aa, ab), (_, bb) = np.cov(pair.T, bias=True) * len(pair)
        assert (row.n, row.aa, row.bb) == pytest.approx((len(pair), aa, bb), rel=1e-6)
        assert row.ab == pytest.approx(ab, abs=1e-6 * math.sqrt(aa * bb))
