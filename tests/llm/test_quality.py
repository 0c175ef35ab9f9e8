"""Tests that quality counts match a reference implementation and that outlier detection tolerates heavy contamination."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from loanmart.llm.quality import score_quality
from loanmart.llm.robust_covariance import RobustCovariance, chi_square_quantile
from loanmart.llm.workspace import workspace
from loanmart.sources.scratch import create_local_df
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    split_on_whitespace,
)
from tests.support import assert_rows


def expected_base_counts(text):
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    num_repeated_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    num_symbols, base_failed = len(re.findall("[#*$%&|<>]", text or "")), len(
        words
    ) < 20 or 100 * num_repeated_words > 30 * len(words)
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated_words,
        base_failed,
    )


def test_small_corpus_uses_only_counts_and_base_rules(spark):
    rng = random.Random(4)
    phrase = generate_text("phrase", 15, 15)
    texts = [
        " ".join(rng.choices(["a", "#\n"], k=length))
        for length in (7, 8, 9, 19, 20, 30, 50, 80)
    ]
    texts += [
        f"{phrase}\n{generate_text(length, length)}\n \n{phrase}\n "
        for length in (69, 70)
    ]
    texts += [
        "x " * 9,
        generate_text("long", 50_000) + phrase + " " + phrase,
        *EDGE_CASE_TEXTS,
    ]
    rows = [*enumerate(texts), (None, phrase), (None, phrase)]
    expected = [
        (doc_id, *expected_base_counts(text), not expected_base_counts(text)[-1], None)
        for doc_id, text in rows
    ]
    assert_rows(score_quality(make_documents_df(spark, rows)), expected)


def test_detects_outliers_per_language_and_source(spark):
    def make_rows(count, lang, source, transform=str):
        return [
            (transform(generate_text((lang, source, i), 60 + 7 * i)), lang, source)
            for i in range(count)
        ]

    def as_table(text):
        return text.replace(" ", " | ")

    inliers = [
        *make_rows(80, "en", "web"),
        *make_rows(60, "en", "tables", as_table),
        *make_rows(30, None, None),
    ]
    inliers += make_rows(30, None, "small")
    outliers = [
        *make_rows(12, "en", "web", as_table),
        *make_rows(8, "en", "web", str.upper),
        *make_rows(3, None, None, str.upper),
    ]
    scored_rows = score_quality(
        make_documents_df(
            spark, [(doc_id, *row) for doc_id, row in enumerate(inliers + outliers)]
        )
    ).collect()
    assert not any(row.base_failed for row in scored_rows)
    assert sorted(row.doc_id for row in scored_rows if row.kept) == list(
        range(len(inliers))
    )


def test_robust_covariance_recovers_gaussian_and_resists_clustered_outliers(spark):
    rng = np.random.default_rng(5)
    covariance = np.array([[4.0, 1.8], [1.8, 1.0]])
    inliers = rng.multivariate_normal([1, -2], covariance, 8000)
    outliers = rng.normal([4, -6], 0.2, (2000, 2))
    points = {"clean": inliers, "spoilt": np.vstack([inliers, outliers])}
    rows = [
        (stratum, *point) for stratum in points for point in points[stratum].tolist()
    ]
    points_df = create_local_df(
        spark, rows, {"stratum": "STRING", "x": "DOUBLE", "y": "DOUBLE"}
    )
    with workspace(spark) as ws:
        model_rows = (
            RobustCovariance({"x": 0.01, "y": 0.01})
            .fit(ws.table(points_df), ws)
            .collect()
        )
    models = {
        row.stratum: (np.array(row.centre), np.reshape(row.precision, (2, 2)))
        for row in model_rows
    }
    assert np.linalg.inv(models["clean"][1]) == pytest.approx(covariance, rel=0.1)
    centre, precision = models["spoilt"]
    assert centre == pytest.approx([1, -2], abs=0.1)
    assert (
        np.einsum("ij,jk,ik->i", outliers - centre, precision, outliers - centre).min()
        > 50
    )


def test_chi_square_quantiles_match_reference_values():
    quantiles = [
        chi_square_quantile(*case) for case in [(0.5, 1), (0.975, 2), (0.999, 7)]
    ]
    assert quantiles == pytest.approx([0.455, 7.378, 24.322], abs=5e-4)
