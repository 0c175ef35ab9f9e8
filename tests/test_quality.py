"""Test the audits and sketches that have no exact SQL definition against brute-force results."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date

import pytest
from pyspark.sql import functions as F

from loanmart.features.monitoring import PERCENTILES, estimate_quantiles
from loanmart.features.queries import approx_feature_quantiles
from loanmart.plans.backfill import backfill_scratch_mart
from loanmart.quality import queries
from loanmart.quality.cleaned import compute_outlier_bounds
from loanmart.quality.intake import (
    estimate_distinct_customers,
    find_heavy_hitter_customers,
)
from loanmart.quality.training import LeakageError, find_misaligned_labels
from loanmart.schemas import (
    FEATURE_STORE_SCHEMA,
    FEATURES,
    FEEDS,
    LABEL_STORE_SCHEMA,
    SILVER_FINANCIALS_SCHEMA,
    numeric_columns,
)
from loanmart.settings import STANDARD_LABEL
from loanmart.sources.scratch import create_local_df
from tests.support import assert_rows, make_dataframe


def expected_clipping_report(df, columns) -> list[tuple]:
    report = []
    for name, values in df.select(*columns).toPandas().astype(float).items():
        inliers, passes = values.dropna().to_numpy(), 0
        while (
            len(inliers)
            and passes < 30
            and (is_outlier := abs(inliers - inliers.mean()) > 4 * inliers.std()).any()
        ):
            inliers, passes = inliers[~is_outlier], passes + 1
        stats = (
            map(float, (inliers.min(), inliers.max(), inliers.mean()))
            if len(inliers)
            else [None] * 3
        )
        report.append(
            (name, passes, len(inliers), int(values.count()) - len(inliers), *stats)
        )
    return report


def test_financials_outlier_bounds_match_sigma_clipping(spark, stored_mart):
    expected = expected_clipping_report(
        stored_mart.read("silver_financials"), numeric_columns(SILVER_FINANCIALS_SCHEMA)
    )
    assert_rows(queries.feature_outlier_bounds(spark, stored_mart.root), expected)


def test_outlier_bounds_handle_edge_case_columns(spark):
    columns = {
        "never_settles": [3.0**power for power in range(68)],
        "exactly_on_the_limit": [17.0] * 4 + [0.0] * 64,
        "both_tails": [-1e30, 1e9, *range(66)],
        "constant": [0.1] * 68,
        "empty": [None] * 68,
    }
    df = create_local_df(
        spark, zip(*columns.values(), strict=True), dict.fromkeys(columns, "FLOAT")
    )
    expected = expected_clipping_report(df, columns)
    assert [passes for _, passes, *_ in expected] == [30, 0, 2, 0, 0]
    assert_rows(compute_outlier_bounds(df, list(columns)), expected)


def assert_ranks_are_close(quantiles, pandas_df) -> None:
    assert len(quantiles) == len(pandas_df.columns) * len(PERCENTILES)
    for feature, percentile, count, value in quantiles:
        values = pandas_df[feature].dropna().to_numpy(float)
        assert count == len(values)
        assert value in values if count else value is None
        if count:
            assert (values < value).sum() <= (percentile / 100 + 0.005) * count + 1
            assert (values <= value).sum() >= (percentile / 100 - 0.005) * count - 1


def test_feature_store_quantiles_are_within_rank_tolerance(spark, stored_mart):
    features = stored_mart.read("feature_store").select(*FEATURES).toPandas()
    assert_ranks_are_close(
        approx_feature_quantiles(spark, stored_mart.root).collect(), features
    )


def test_quantiles_merged_across_partitions_are_within_rank_tolerance(spark):
    df = spark.range(0, 200_000, numPartitions=40).selectExpr(
        "float(id) AS sorted",
        "float(1000 + pmod(hash(id), 1000) / 1000) AS narrow",
        "if(id % 3 = 0, NULL, int(id % 2)) AS flag",
        "float(NULL) AS empty",
    )
    assert_ranks_are_close(estimate_quantiles(df, df.columns).collect(), df.toPandas())


def test_distinct_customer_estimates_are_accurate_for_all_grouping_sets(
    spark, stored_mart
):
    ids_by_group = defaultdict(list)
    for feed in FEEDS:
        for customer_id, month in (
            stored_mart.read(f"bronze_{feed}")
            .select("customer_id", "snapshot_date")
            .collect()
        ):
            for group in (
                ((feed, month), (feed, None), ("all", month), ("all", None))
                if customer_id
                else ()
            ):
                ids_by_group[group].append(customer_id)
    actual = queries.approx_distinct_customers(spark, stored_mart.root).collect()
    assert_rows(
        [row[:3] for row in actual],
        [(*group, len(ids)) for group, ids in ids_by_group.items()],
    )
    for feed, month, _, estimate in actual:
        assert estimate == pytest.approx(
            len(set(ids_by_group[feed, month])), rel=0.05, abs=2
        )


def test_distinct_customer_estimates_are_accurate_at_high_cardinality(spark):
    df = spark.range(400_000).selectExpr(
        "string(id) AS customer_id", "DATE '2023-01-01' AS snapshot_date"
    )
    estimates = estimate_distinct_customers({"loans": df, "clickstream": df}).collect()
    assert [row.approx_customers for row in estimates] == pytest.approx(
        [400_000] * 6, rel=0.03
    )


def test_heavy_hitter_customers_match_exact_counts(spark, stored_mart):
    expected = []
    for feed in ("loans", "clickstream"):
        ids = stored_mart.feeds.read(FEEDS[feed]).select("customer_id").dropna()
        counts = Counter(row.customer_id for row in ids.collect())
        expected += [
            (feed, *entry, counts.total())
            for entry in counts.items()
            if entry[1] >= 0.005 * counts.total()
        ]
    assert_rows(queries.approx_heavy_customers(spark, stored_mart.root), expected)


def test_heavy_hitters_include_customers_exactly_at_threshold(spark):
    id_expr = "CASE WHEN id % 200 = 0 THEN 'spread' WHEN id <= 502 THEN 'bunched' ELSE string(id) END AS customer_id"
    df = spark.range(0, 100_000, numPartitions=7).selectExpr(id_expr)
    assert_rows(
        find_heavy_hitter_customers(df),
        [("spread", 500, 100_000), ("bunched", 500, 100_000)],
    )


def test_leakage_audit_raises_on_forbidden_columns_and_future_data(spark):
    dates = {
        "feature_snapshot_date": date(2023, 3, 1),
        "clickstream_snapshot_date": date(2023, 4, 1),
    }
    labels = make_dataframe(spark, LABEL_STORE_SCHEMA, [])
    with pytest.raises(LeakageError, match="dpd, ssn"):
        leaky_df = make_dataframe(spark, FEATURE_STORE_SCHEMA, []).withColumns(
            {"SSN": F.lit(""), "dpd": F.lit(0)}
        )
        find_misaligned_labels(leaky_df, labels, STANDARD_LABEL)
    for loan_id in ("unlabelled", None):
        with pytest.raises(LeakageError, match="after"):
            find_misaligned_labels(
                make_dataframe(
                    spark, FEATURE_STORE_SCHEMA, [{"loan_id": loan_id, **dates}]
                ),
                labels,
                STANDARD_LABEL,
            )


def test_leakage_audit_detects_pii_column_in_any_stored_file(spark, dirty_dir):
    mart = backfill_scratch_mart(spark, dirty_dir, "feature_store")
    pii_df = mart.read("feature_store").limit(1).withColumn("ssn", F.lit("made up"))
    pii_df.write.parquet(
        mart.table("feature_store").path,
        mode="append",
        partitionBy="feature_snapshot_date",
    )
    with pytest.raises(LeakageError, match="ssn"):
        queries.leakage_audit(spark, mart.root)


def test_rejected_rows_are_quarantined_with_all_columns(spark, stored_mart):
    reject_count = (
        queries.ingest_rejects(spark, stored_mart.root)
        .where("feed = 'financials'")
        .count()
    )
    quarantine_df = spark.read.parquet(f"{stored_mart.root}/quarantine/financials")
    assert quarantine_df.columns == [*FEEDS["financials"].schema, "reason"]
    assert quarantine_df.count() == reject_count > 0
