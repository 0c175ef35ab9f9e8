"""Exact feature selection statistics that measure predictive power for default and feature redundancy."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanmart.functions.numbers import safe_divide
from loanmart.operators.moments import compute_pairwise_moments
from loanmart.operators.ranks import (
    count_outcomes,
    quantile_bin,
    separation,
    with_running_totals,
)
from loanmart.operators.rows import (
    unpivot_columns,
    map_positions_to_names,
    fill_missing_positions,
)
from loanmart.sources.scratch import create_local_df

# Added to each bin's good and bad counts so that a single-class bin has a finite weight of evidence.
WOE_SMOOTHING = 0.5


def compute_weight_of_evidence(
    dataset: DataFrame, features: Sequence[str], num_bins: int = 10
) -> DataFrame:
    """Compute weight of evidence per exact quantile bin (-1 for nulls) and information value per feature."""
    outcome_counts = count_outcomes(
        unpivot_columns(dataset, features, ["label"]), "position", "value"
    )
    weighted = outcome_counts.withColumn(
        "filled", F.expr("if(value IS NULL, 0, good + bad)")
    )
    bin_counts = (
        with_running_totals(weighted, "position", ["filled"])
        .groupBy("position", quantile_bin("filled", num_bins).alias("bin_number"))
        .agg(F.sum("good").alias("good_count"), F.sum("bad").alias("bad_count"))
    )
    feature_window = Window.partitionBy("position")
    share_columns = {
        f"{outcome}_share": safe_divide(
            F.col(f"{outcome}_count") + WOE_SMOOTHING,
            F.sum(f"{outcome}_count").over(feature_window),
        )
        for outcome in ("good", "bad")
    }
    woe_table = (
        bin_counts.withColumns(share_columns)
        .withColumn("woe", F.expr("ln(good_share / bad_share)"))
        .withColumn(
            "information_value",
            F.sum(F.expr("(good_share - bad_share) * woe")).over(feature_window),
        )
    )
    return map_positions_to_names(woe_table.drop(*share_columns), features)


def compute_auc_and_ks(dataset: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute each feature's exact univariate ROC AUC and Kolmogorov-Smirnov statistic."""
    metrics = separation(unpivot_columns(dataset, features, ["label"]), "position")
    return map_positions_to_names(
        fill_missing_positions(metrics, features).fillna(
            0, ["good_count", "bad_count"]
        ),
        features,
    )


def compute_correlations(dataset: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of each column pair, using pairwise-complete rows."""
    names = sorted(columns)
    column_pairs = [
        (i, j, names[i], names[j]) for i, j in combinations(range(len(names)), 2)
    ]
    schema = {
        "a": "BIGINT",
        "b": "BIGINT",
        "feature_a": "STRING",
        "feature_b": "STRING",
    }
    moments = create_local_df(dataset.sparkSession, column_pairs, schema).join(
        compute_pairwise_moments(dataset, names), ["a", "b"], "left"
    )
    correlation = safe_divide("ab", F.sqrt("aa") * F.sqrt("bb")).alias("correlation")
    return moments.select(
        "feature_a", "feature_b", F.zeroifnull("n").alias("pair_count"), correlation
    )
