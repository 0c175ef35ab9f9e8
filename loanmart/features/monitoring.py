"""Profiling and drift monitoring for the feature store, covering all features in one pass."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanmart.operators.ranks import quantile_bin, with_running_totals
from loanmart.operators.rows import (
    unpivot_columns,
    map_positions_to_names,
    fill_missing_positions,
)

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)

_DRIFT_BINS = 10
# Keeps the logarithm finite when a bin is empty in either distribution.
_MIN_BIN_SHARE = 0.0001
# The sketch's relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 500


def profile_features_by_month(
    feature_store: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Compute row and null counts, min, max, mean and standard deviation per feature and application month."""
    unpivoted = unpivot_columns(feature_store, features, ["feature_snapshot_date"])
    profile = unpivoted.groupBy("feature_snapshot_date", "position").agg(
        F.count("*").alias("row_count"),
        F.count_if(F.isnull("value")).alias("null_count"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.avg("value").alias("mean_value"),
        F.stddev_samp("value").alias("stddev_value"),
    )
    return map_positions_to_names(profile, features)


def compute_psi(
    feature_store: DataFrame, features: Sequence[str], baseline_year: int
) -> DataFrame:
    """Compute each feature's population stability index (PSI) for each month after the baseline year.

    Bins are the exact deciles of the baseline, plus a separate bin for nulls.
    """
    year = F.year("feature_snapshot_date")
    # All baseline rows form one period, marked by a null month.
    month = F.when(year > baseline_year, F.col("feature_snapshot_date"))
    periods = feature_store.filter(year >= baseline_year).withColumn("month", month)
    value_counts = (
        unpivot_columns(periods, features, ["month"])
        .groupBy("position", "value", "month")
        .count()
    )
    weighted = value_counts.withColumn(
        "baseline", F.expr("if(month IS NULL AND value IS NOT NULL, count, 0)")
    )
    cumulative_counts = with_running_totals(
        weighted, "position", ["baseline"], [F.asc_nulls_last("month")]
    )
    share_exprs = [
        f"greatest(sum(if(bin = {bin_number}, count, 0)) / sum(count), {_MIN_BIN_SHARE}D)"
        for bin_number in range(-1, _DRIFT_BINS)
    ]
    histograms = (
        cumulative_counts.withColumn("bin", quantile_bin("baseline", _DRIFT_BINS))
        .groupBy("position", "month")
        .agg(
            F.sum("count").alias("row_count"),
            F.expr(f"array({', '.join(share_exprs)}) AS shares"),
        )
    )
    baseline_shares = F.max(F.when(F.isnull("month"), F.col("shares"))).over(
        Window.partitionBy("position")
    )
    psi_terms = F.zip_with(
        "shares",
        "expected",
        lambda actual, expected: (actual - expected) * F.log(actual / expected),
    )
    psi = F.aggregate(psi_terms, F.lit(0.0), lambda acc, term: acc + term)
    monthly_histograms = histograms.withColumn("expected", baseline_shares).filter(
        "month IS NOT NULL"
    )
    drift = monthly_histograms.select(
        "position",
        F.col("month").alias("feature_snapshot_date"),
        "row_count",
        psi.alias("psi"),
    )
    return map_positions_to_names(drift, features)


def estimate_quantiles(
    feature_store: DataFrame,
    features: Sequence[str],
    percentiles: Sequence[int] = PERCENTILES,
) -> DataFrame:
    """Estimate feature percentiles with mergeable sketches, returning observed values within 0.2% rank error."""
    probabilities = [percentile / 100 for percentile in percentiles]
    estimates = (
        unpivot_columns(feature_store, features)
        .groupBy("position")
        .agg(
            F.count("value").alias("value_count"),
            F.percentile_approx("value", probabilities, _QUANTILE_ACCURACY).alias(
                "quantiles"
            ),
        )
    )
    all_estimates = fill_missing_positions(estimates, features).fillna(
        0, ["value_count"]
    )
    exploded = all_estimates.select(
        "*", F.posexplode(F.lit(list(percentiles))).alias("index", "percent_point")
    )
    quantiles = exploded.selectExpr(
        "position",
        "percent_point",
        "value_count",
        "get(quantiles, index) AS quantile_value",
    )
    return map_positions_to_names(quantiles, features)
