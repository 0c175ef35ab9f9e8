"""Approximate equal-frequency (quantile) binning of features, for clipping and scorecards."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanmart.operators.ranks import quantile_bin, value_band
from loanmart.operators.rows import unpivot_columns

NULL_BIN = -1


class Bin(NamedTuple):
    """A bin's maximum value (None for the null bin) and its good (label 0) and bad (label 1) row counts."""

    high: float | None
    good: int
    bad: int

    @property
    def rows(self) -> int:
        return self.good + self.bad


def compute_quantile_bins(
    df: DataFrame, features: Sequence[str], num_bins: int
) -> dict[str, dict[int, Bin]]:
    """Return each feature's non-empty bins keyed by ascending bin index, with nulls under :data:`NULL_BIN`.

    Bins consist of whole value bands, so only a histogram is shuffled. Unlike a quantile sketch, this
    gives the same edges regardless of row order, which keeps model training reproducible.
    """
    histogram = (
        unpivot_columns(df, features, ["label"])
        .groupBy("position", value_band("value"))
        .agg(
            F.max("value").alias("value"),
            F.count("value").alias("filled"),
            F.expr("count_if(label = 0) AS good"),
            F.expr("count_if(label = 1) AS bad"),
        )
    )
    feature_window = Window.partitionBy("position")
    totals = {
        "filled_before": F.sum("filled").over(feature_window.orderBy("value"))
        - F.col("filled"),
        "filled_total": F.sum("filled").over(feature_window),
    }
    binned = histogram.withColumns(totals).groupBy(
        "position", quantile_bin("filled", num_bins)
    )
    bins_by_feature: dict[str, dict[int, Bin]] = {name: {} for name in features}
    for feature_index, bin_index, *stats in sorted(
        binned.agg(F.max("value"), F.sum("good"), F.sum("bad")).collect()
    ):
        bins_by_feature[features[feature_index]][bin_index] = Bin(*stats)
    return bins_by_feature
