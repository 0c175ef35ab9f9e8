"""Audits of the silver tables: cleaning outcomes, duplicate keys and outliers."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from loanmart.functions import cleaning
from loanmart.operators import silver
from loanmart.operators.rows import unpivot_columns, map_positions_to_names
from loanmart.schemas import quoted
from loanmart.sources.scratch import materialise, create_local_df

_OUTLIER_BOUNDS_SCHEMA = {
    "column_name": "STRING",
    "rounds": "INT",
    "kept_count": "BIGINT",
    "removed_count": "BIGINT",
    "lower_bound": "DOUBLE",
    "upper_bound": "DOUBLE",
    "kept_mean": "DOUBLE",
}

# Prevents floating-point rounding error from excluding a value that lies exactly on a bound.
_BOUND_TOLERANCE_FACTOR = 1 + 1e-12


def _with_raw_copies(bronze_df: DataFrame) -> DataFrame:
    return bronze_df.withColumns(
        {f"raw_{name}": F.col(quoted(name)) for name in bronze_df.columns}
    )


def _classify_outcome(column: str, **conditions: Column) -> Column:
    outcome = F.when(F.isnull(f"raw_{column}"), "missing")
    for name, condition in conditions.items():
        outcome = outcome.when(condition, name)
    return outcome.otherwise("kept")


def _count_cleaning_outcomes(
    typed_df: DataFrame, outcomes: Mapping[str, Column]
) -> DataFrame:
    stack_args = ", ".join(f"'{name}', {name}" for name in outcomes)
    unpivoted_df = typed_df.withColumns(dict(outcomes)).selectExpr(
        "snapshot_date",
        f"stack({len(outcomes)}, {stack_args}) AS (column_name, outcome)",
    )
    return unpivoted_df.groupBy(*unpivoted_df.columns).agg(
        F.count("*").alias("value_count")
    )


def count_attribute_cleaning_outcomes(bronze_df: DataFrame) -> DataFrame:
    """Count age and occupation values by month and cleaning outcome."""
    is_out_of_range = F.isnull(
        cleaning.null_if_out_of_range("age", *silver.VALID_AGE_RANGE)
    )
    outcomes = {
        "age": _classify_outcome(
            "age", unreadable=F.isnull("age"), out_of_range=is_out_of_range
        ),
        "occupation": _classify_outcome(
            "occupation",
            placeholder=F.isnull(cleaning.null_if_underscores("occupation")),
        ),
    }
    return _count_cleaning_outcomes(
        silver.cast_attributes(_with_raw_copies(bronze_df)), outcomes
    )


def count_financial_cleaning_outcomes(bronze_df: DataFrame) -> DataFrame:
    """Count financial values by month, column and cleaning outcome."""
    outcomes = {
        name: _classify_outcome(
            name, placeholder=F.isnull(cleaning.null_if_token(name, token))
        )
        for name, token in silver.UNKNOWN_TOKENS.items()
    }
    outcome_if_negative = {
        **dict.fromkeys(silver.NON_NEGATIVE_COLUMNS, "out_of_range"),
        "delay_from_due_date": "floored",
    }
    for name in silver.FINANCIAL_NUMERIC_COLUMNS:
        conditions = {
            "placeholder": cleaning.is_number_placeholder(f"raw_{name}"),
            "unreadable": F.isnull(name),
        }
        if name in outcome_if_negative:
            conditions[outcome_if_negative[name]] = F.expr(f"{name} < 0")
        outcomes[name] = _classify_outcome(name, **conditions)
    return _count_cleaning_outcomes(
        silver.cast_financials(_with_raw_copies(bronze_df)), outcomes
    )


def find_duplicate_keys(df: DataFrame, id_column: str) -> DataFrame:
    """Find ids with multiple rows in a month, with their row count and number of distinct versions."""
    versions_df = df.dropna(subset=[id_column]).groupBy(*df.columns).count()
    by_key = versions_df.groupBy(F.col(id_column).alias("entity_id"), "snapshot_date")
    return by_key.agg(
        F.sum("count").alias("row_count"), F.count("*").alias("version_count")
    ).filter("row_count > 1")


def _compute_stats_within_bounds(
    value_counts_df: DataFrame, bounds: Mapping[str, tuple[float, float]]
) -> dict[str, Row]:
    """Compute statistics for the values within each column's bounds, omitting columns with no such values.

    Values with the same frequency are aggregated first, so Spark's numerically stable variance needs no weights.
    """
    in_bounds = (
        F.when(F.col("name") == name, F.col("value").between(*limits))
        for name, limits in bounds.items()
    )
    partial_stats_df = (
        value_counts_df.filter(F.coalesce(*in_bounds))
        .groupBy("name", "count")
        .agg(
            F.sum("count").alias("n"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            F.avg("value").alias("own_mean"),
            F.var_pop("value").alias("variance"),
        )
    )
    window = Window.partitionBy("name")
    with_mean_df = partial_stats_df.withColumn(
        "mean", F.sum(F.expr("n * own_mean")).over(window) / F.sum("n").over(window)
    )
    stats_df = with_mean_df.groupBy("name", "mean").agg(
        F.sum("n").alias("values"),
        F.min("low").alias("low"),
        F.max("high").alias("high"),
        F.expr(
            "sqrt(sum(n * (variance + pow(own_mean - mean, 2))) / sum(n)) AS deviation"
        ),
    )
    return {row.name: row for row in stats_df.collect()}


def compute_outlier_bounds(
    df: DataFrame, columns: Sequence[str], num_stddevs: float = 4, max_passes: int = 30
) -> DataFrame:
    """Compute each column's bounds by iteratively removing outliers (sigma clipping).

    The input is scanned once and reduced to value counts. The retained values always form an interval, so
    each pass is a single aggregation over those counts.
    """
    position_counts_df = (
        unpivot_columns(df, columns).dropna().groupBy("position", "value").count()
    )
    value_counts_df = materialise(
        map_positions_to_names(position_counts_df, columns, "name")
    )
    initial_stats = _compute_stats_within_bounds(
        value_counts_df, dict.fromkeys(columns, (-math.inf, math.inf))
    )
    clipped_stats = dict(initial_stats)
    pass_counts = dict.fromkeys(columns, 0)
    for _ in range(max_passes):
        updated_bounds = {}
        for name, stats in clipped_stats.items():
            max_distance = num_stddevs * stats.deviation * _BOUND_TOLERANCE_FACTOR
            bounds = max(stats.low, stats.mean - max_distance), min(
                stats.high, stats.mean + max_distance
            )
            if stats.low < stats.high and bounds != (stats.low, stats.high):
                updated_bounds[name] = bounds
                pass_counts[name] += 1
        if not updated_bounds:
            break
        clipped_stats.update(
            _compute_stats_within_bounds(value_counts_df, updated_bounds)
        )

    report_rows = [
        (name, 0, 0, 0, None, None, None)
        for name in columns
        if name not in clipped_stats
    ]
    for name, final in clipped_stats.items():
        removed_count = initial_stats[name].values - final.values
        report_rows.append(
            (
                name,
                pass_counts[name],
                final.values,
                removed_count,
                final.low,
                final.high,
                final.mean,
            )
        )
    return create_local_df(df.sparkSession, report_rows, _OUTLIER_BOUNDS_SCHEMA)
