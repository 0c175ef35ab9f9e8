"""Score cutoff analysis for lending policy: approval rates and loan performance at each cutoff."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanmart.functions.numbers import safe_divide


def build_cutoff_table(scores: DataFrame, step: int = 5) -> DataFrame:
    """Compute the outcome of approving all applications at or above each cutoff (a multiple of ``step``).

    ``scores`` must contain ``score``, ``default_probability`` and ``label`` (null if not yet known).
    Default rates cover only approved, labelled applications. A gap between the expected and observed
    rates means the scorecard is miscalibrated. The unpartitioned windows process only one row per cutoff.
    """
    cutoff = (F.floor(F.col("score") / step) * step).cast("int").alias("cutoff")
    aggregates = {
        "approved": F.count("*"),
        "labelled": F.count("label"),
        "defaults": F.count_if(F.col("label") == 1),
        "expected": F.sum(F.when(F.isnotnull("label"), F.col("default_probability"))),
    }
    cumulative_window = Window.orderBy(F.desc("cutoff"))
    global_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    bands = scores.groupBy(cutoff).agg(
        *(aggregate.alias(name) for name, aggregate in aggregates.items())
    )
    return bands.withColumns(
        {name: F.sum(name).over(cumulative_window) for name in aggregates}
    ).select(
        "cutoff",
        "approved",
        safe_divide("approved", F.max("approved").over(global_window)).alias(
            "approval_rate"
        ),
        safe_divide("expected", "labelled").alias("expected_default_rate"),
        safe_divide("defaults", "labelled").alias("observed_default_rate"),
        (1 - safe_divide("defaults", F.max("defaults").over(global_window))).alias(
            "defaults_avoided"
        ),
    )
