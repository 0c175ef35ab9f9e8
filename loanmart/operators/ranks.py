"""Exact rank statistics without sorting a whole column in one task.

Rows are first aggregated to counts per value. The distinct values are then partitioned into narrow,
data-independent bands. Each band is sorted separately and offset by the total of all lower bands.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanmart.sources.scratch import materialise

_BANDS_PER_DOUBLING = 128
_FLOAT_EXPONENT_RANGE = 150
_NULL_BAND = 2**31 - 1


def value_band(value_col: str) -> Column:
    """Map a 32-bit value to a monotonically non-decreasing band number. Nulls go in the last band.

    Each band has a relative width of about 0.5%, so it holds fewer than 100,000 distinct floats, and
    there are fewer than 80,000 bands.
    """
    exponent = f"least(log2(abs(`{value_col}`)), {_FLOAT_EXPONENT_RANGE}) + {_FLOAT_EXPONENT_RANGE}"
    return F.expr(f"""CASE
        WHEN `{value_col}` IS NULL THEN {_NULL_BAND}
        WHEN `{value_col}` = 0 THEN 0
        ELSE int(signum(`{value_col}`) * floor(({exponent}) * {_BANDS_PER_DOUBLING}))
    END""")


def with_running_totals(
    counts: DataFrame,
    group_col: str,
    weights: Sequence[str],
    tiebreakers: Sequence[Column] = (),
) -> DataFrame:
    """Add ``<weight>_before`` and ``<weight>_total``: each weight's sum over preceding and all rows in the group.

    Rows are ordered by ``value``, then ``tiebreakers``. Each value should have only a few rows.
    """
    banded = materialise(counts.withColumn("_band", value_band("value")))
    group_window = Window.partitionBy(group_col)
    preceding_bands = group_window.orderBy("_band").rowsBetween(
        Window.unboundedPreceding, -1
    )
    band_offsets = banded.groupBy(group_col, "_band").agg(
        *(
            F.sum(F.sum(weight)).over(preceding_bands).alias(f"{weight}_before")
            for weight in weights
        ),
        *(
            F.sum(F.sum(weight)).over(group_window).alias(f"{weight}_total")
            for weight in weights
        ),
    )
    band_window = Window.partitionBy(group_col, "_band").orderBy("value", *tiebreakers)
    preceding_rows = band_window.rowsBetween(Window.unboundedPreceding, -1)
    running_totals = {
        f"{weight}_before": F.zeroifnull(f"{weight}_before")
        + F.zeroifnull(F.sum(weight).over(preceding_rows))
        for weight in weights
    }
    return (
        banded.join(band_offsets, [group_col, "_band"])
        .withColumns(running_totals)
        .drop("_band")
    )


def quantile_bin(weight: str, num_bins: int) -> Column:
    """Return the equal-frequency bin index: the number of cut points strictly below ``value``, or -1 for null.

    Cut point k is the value at position ceil(k * total / num_bins). It is below a value if and only if at
    least that many rows are, so the running totals determine the bin without computing the cut points.
    """
    bin_index = f"({num_bins} * {weight}_before) DIV greatest({weight}_total, 1)"
    return F.expr(
        f"CASE WHEN value IS NULL THEN -1 ELSE int(least({bin_index}, {num_bins - 1})) END"
    )


def count_outcomes(df: DataFrame, *keys: str) -> DataFrame:
    """Count the rows with ``label`` 0 (``good``) and 1 (``bad``) for each key."""
    return df.groupBy(*keys).agg(
        F.expr("count_if(label = 0) AS good"), F.expr("count_if(label = 1) AS bad")
    )


def separation(df: DataFrame, group_col: str) -> DataFrame:
    """Compute the ROC AUC and Kolmogorov-Smirnov statistic of ``value`` against ``label`` for each group.

    Ties count as 0.5 in ``auc``. Both metrics are null if either class is absent. Null values are excluded.
    """
    counts = count_outcomes(df.filter("value IS NOT NULL"), group_col, "value")
    ranked = with_running_totals(counts, group_col, ["good", "bad"])
    cdf_diff = "try_divide(bad_before + bad, bad_total) - try_divide(good_before + good, good_total)"
    return ranked.groupBy(group_col).agg(
        F.sum("good").alias("good_count"),
        F.sum("bad").alias("bad_count"),
        F.expr(
            "try_divide(sum(bad * (good_before + good / 2)), double(sum(good)) * sum(bad)) AS auc"
        ),
        F.expr(f"max(abs({cdf_diff})) AS ks"),
    )
