"""A points scorecard: selected features are binned, and the points per bin sum to a credit score.

Spark bins the features and fits the weights. The intermediate steps (bin merging, feature selection,
scaling to points) run on the driver using the bin counts, with at most 21 bins per feature.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanmart.features.selection import WOE_SMOOTHING
from loanmart.functions.numbers import sql_double
from loanmart.models.application_risk import APPLICATION_KEY
from loanmart.models.binning import NULL_BIN, Bin, compute_quantile_bins
from loanmart.models.logistic import fit_coefficients
from loanmart.sources.scratch import create_local_df
from loanmart.sources.tables import UnpartitionedTable

# Standard scorecard scaling: 600 points at good:bad odds of 50:1, with 20 points to double the odds (PDO).
_POINTS_PER_LOG_ODDS = 20 / math.log(2)
_POINTS_AT_EVEN_ODDS = 600 - _POINTS_PER_LOG_ODDS * math.log(50)

_FINE_BINS = 20
_MIN_BIN_FRACTION = 0.05
_MIN_NULL_ROWS = 50
_MIN_INFORMATION_VALUE = 0.02
_REG_PARAM = 0.0005

_BASE_POINTS_TERM = "base_points"
_SCORECARD_SCHEMA = {
    "feature": "STRING",
    "above": "DOUBLE",
    "up_to": "DOUBLE",
    "is_missing": "BOOLEAN",
    "points": "INT",
    "cutoff_date": "DATE",
}


@dataclass(frozen=True)
class Characteristic:
    """A binned feature: ``levels[i]`` applies up to ``edges[i]`` inclusive, and the last level above all edges."""

    feature: str
    edges: Sequence[float]
    levels: Sequence[float]
    if_missing: float

    def sql(self) -> str:
        """Return a SQL CASE expression that maps the feature value to its bin's level."""
        bins = zip(
            map(sql_double, self.edges), map(sql_double, self.levels), strict=False
        )
        cases = "".join(
            f" WHEN `{self.feature}` <= {edge} THEN {level}" for edge, level in bins
        )
        null_level = sql_double(self.if_missing)
        last_level = sql_double(self.levels[-1])
        return f"CASE WHEN `{self.feature}` IS NULL THEN {null_level}{cases} ELSE {last_level} END"

    def in_points(self, factor: float) -> Characteristic:
        """Return a copy with the levels scaled by ``factor`` and rounded to integer points."""
        points = [round(factor * level) for level in self.levels]
        return Characteristic(
            self.feature, self.edges, points, round(factor * self.if_missing)
        )


@dataclass(frozen=True)
class Scorecard:
    """Base points and the points for each characteristic. A higher score means lower risk.

    ``cutoff`` is the training cutoff date. Later outcomes were not used in training.
    """

    base_points: int
    characteristics: Sequence[Characteristic]
    cutoff: date | None = None

    def score(self, features: DataFrame) -> DataFrame:
        """Return each application's score and implied default probability.

        An application with multiple feature rows gets the lowest of their scores.
        """
        points = " + ".join(
            [str(self.base_points), *(c.sql() for c in self.characteristics)]
        )
        scores = features.groupBy(*APPLICATION_KEY).agg(
            F.expr(f"int(min({points})) AS score")
        )
        good_odds = F.exp(
            (F.col("score") - _POINTS_AT_EVEN_ODDS) / _POINTS_PER_LOG_ODDS
        )
        return scores.withColumn("default_probability", 1 / (1 + good_odds))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the scorecard as a table with one row per bin, so that a credit officer can read it."""
        rows = [(_BASE_POINTS_TERM, None, None, False, self.base_points)]
        for characteristic in self.characteristics:
            bins = zip(
                [None, *characteristic.edges],
                [*characteristic.edges, None],
                characteristic.levels,
                strict=True,
            )
            rows += [
                (characteristic.feature, lower, upper, False, points)
                for lower, upper, points in bins
            ]
            rows.append(
                (characteristic.feature, None, None, True, characteristic.if_missing)
            )
        dated_rows = [(*row, self.cutoff) for row in rows]
        get_scorecard_table(spark, path).replace(
            create_local_df(spark, dated_rows, _SCORECARD_SCHEMA).coalesce(1)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Scorecard:
        """Load the scorecard written to ``path`` by :meth:`save`."""
        rows = (
            get_scorecard_table(spark, path)
            .read()
            .orderBy("feature", "is_missing", "above")
            .collect()
        )
        by_feature = {
            feature: list(bins)
            for feature, bins in groupby(rows, lambda row: row.feature)
        }
        (base_row,) = by_feature.pop(_BASE_POINTS_TERM)
        characteristics = [
            Characteristic(
                feature,
                [row.up_to for row in bins[:-1]],
                [row.points for row in bins],
                null_bin.points,
            )
            for feature, (*bins, null_bin) in by_feature.items()
        ]
        return cls(base_row.points, characteristics, base_row.cutoff_date)


def get_scorecard_table(spark: SparkSession, path: str) -> UnpartitionedTable:
    """Return the scorecard table at ``path``."""
    return UnpartitionedTable(spark, path, _SCORECARD_SCHEMA)


def merge_monotonic_bins(
    bins: Sequence[Bin], direction: int, least_rows: float
) -> list[Bin]:
    """Merge adjacent bins until each has at least ``least_rows`` rows and the default odds are monotonic.

    ``direction`` is 1 for increasing odds and -1 for decreasing odds.
    """

    def signed_odds(bin_: Bin) -> float:
        return direction * (bin_.bad + WOE_SMOOTHING) / (bin_.good + WOE_SMOOTHING)

    merged: list[Bin] = []
    for position, current in enumerate(bins, start=1):
        while merged and (
            signed_odds(merged[-1]) >= signed_odds(current)
            or merged[-1].rows < least_rows
            or (position == len(bins) and current.rows < least_rows)
        ):
            previous = merged.pop()
            current = Bin(
                current.high, previous.good + current.good, previous.bad + current.bad
            )
        merged.append(current)
    return merged


def _compute_iv_and_woe(
    feature: str, fine_bins: Mapping[int, Bin], direction: int, total: Bin
) -> tuple[float, Characteristic]:
    """Bin a feature monotonically and return its information value (IV) and weights of evidence (WoE)."""

    def woe(bin_: Bin) -> float:
        good = bin_.good + WOE_SMOOTHING
        bad = bin_.bad + WOE_SMOOTHING
        return math.log(good / total.good) - math.log(bad / total.bad)

    non_null_bins = [bin_ for index, bin_ in fine_bins.items() if index != NULL_BIN]
    bins = merge_monotonic_bins(
        non_null_bins, direction, _MIN_BIN_FRACTION * total.rows
    )
    null_bins = [
        bin_
        for index, bin_ in fine_bins.items()
        if index == NULL_BIN and bin_.rows >= _MIN_NULL_ROWS
    ]
    iv = sum(
        (bin_.good / total.good - bin_.bad / total.bad) * woe(bin_)
        for bin_ in [*bins, *null_bins]
    )
    null_woe = woe(null_bins[0]) if null_bins else 0.0
    return iv, Characteristic(
        feature, [bin_.high for bin_ in bins[:-1]], list(map(woe, bins)), null_woe
    )


def _select_features_by_iv(
    bins_by_feature: Mapping[str, Mapping[int, Bin]], total: Bin
) -> list[Characteristic]:
    """Return features that meet the IV threshold, highest IV first, each binned in its higher-IV direction."""
    candidates = [
        max(
            (
                _compute_iv_and_woe(feature, bins, direction, total)
                for direction in (1, -1)
            ),
            key=itemgetter(0),
        )
        for feature, bins in bins_by_feature.items()
    ]
    ranked = sorted(candidates, key=itemgetter(0), reverse=True)
    return [c for iv, c in ranked if iv >= _MIN_INFORMATION_VALUE and c.edges]


def fit_scorecard(
    df: DataFrame, features: Sequence[str], max_features: int = 8
) -> Scorecard:
    """Fit a scorecard for ``label``. ``df`` is scanned several times, so it should be materialised.

    The highest-IV features are weighted by logistic regression. A feature whose coefficient sign
    contradicts its WoE is redundant with the others and is dropped, which keeps all points monotonic.
    """
    bins_by_feature = compute_quantile_bins(df, features, _FINE_BINS)
    bins = bins_by_feature[features[0]].values()
    total = Bin(None, sum(bin_.good for bin_ in bins), sum(bin_.bad for bin_ in bins))
    selected = (
        _select_features_by_iv(bins_by_feature, total)[:max_features]
        if total.good and total.bad
        else []
    )

    while selected:
        bad_log_odds, weights = fit_coefficients(
            df, [c.sql() for c in selected], _REG_PARAM
        )
        if max(weights) < 0:
            break
        del selected[weights.index(max(weights))]
    else:
        bad_log_odds, weights = (
            math.log((total.bad + WOE_SMOOTHING) / (total.good + WOE_SMOOTHING)),
            [],
        )

    scaled = [
        c.in_points(-weight * _POINTS_PER_LOG_ODDS)
        for c, weight in zip(selected, weights, strict=True)
    ]
    base_points = round(_POINTS_AT_EVEN_ODDS - bad_log_odds * _POINTS_PER_LOG_ODDS)
    return Scorecard(base_points, sorted(scaled, key=lambda c: c.feature))
