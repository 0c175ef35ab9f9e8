"""Test that the Bloom filter has no false negatives, even when saturated."""

from __future__ import annotations

import pytest

from loanmart.operators import sieve
from tests.support import assert_rows


@pytest.mark.parametrize(
    ("words", "most_strangers"), [(1 << 18, 0), (64, 200), (1, 4500)]
)
def test_bounded_bloom_filter_has_no_false_negatives_and_limited_false_positives(
    spark, monkeypatch, words, most_strangers
):
    monkeypatch.setattr(sieve, "_WORDS", words)
    df = spark.range(5000).selectExpr("id", "'C' || nullif(id, 0) AS word")
    bloom_filter = sieve.build_bloom_filter(df.filter("id < 500"), "word")
    matched, unmatched = (
        split_df.collect()
        for split_df in sieve.split_by_bloom_filter(df, "word", bloom_filter)
    )
    assert_rows(matched + unmatched, df)
    assert (
        all(row.id >= 500 for row in unmatched) and len(matched) <= 500 + most_strangers
    )
    assert bloom_filter.count() <= words
