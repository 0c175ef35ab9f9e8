"""Single-pass pairwise second moments, for correlation and covariance matrices.

Forty columns produce hundreds of pairs, too many to compile as SQL aggregates. Instead, a few matrix
products per Arrow batch compute them all, and each task emits one row per pair.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_PARTIAL_SCHEMA = "a BIGINT, b BIGINT, n DOUBLE, mean_a DOUBLE, mean_b DOUBLE, aa DOUBLE, bb DOUBLE, ab DOUBLE"
_CANCELLATION_THRESHOLD = 1e-6

Moments = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]
"""Matrices whose [i, j] entries cover the rows where both columns are non-null: the row count, the mean
of column i, its sum of squared deviations, and the sum of cross products of both columns' deviations."""


def _compute_batch_moments(batch: pa.RecordBatch) -> Moments:
    values = np.column_stack(
        [column.to_numpy(zero_copy_only=False) for column in batch.columns]
    )
    not_null = ~np.isnan(values)
    weights = not_null.astype(float)
    shift = np.nan_to_num(values[not_null.argmax(axis=0), np.arange(values.shape[1])])
    shifted = np.where(not_null, values - shift, 0.0)
    count = weights.T @ weights
    sums = shifted.T @ weights
    raw_squares = (shifted**2).T @ weights
    shifted_mean = sums / np.maximum(count, 1)
    mean = shift[:, None] + shifted_mean
    squares = raw_squares - sums * shifted_mean
    products = shifted.T @ shifted - sums * shifted_mean.T
    # Recompute pairs affected by catastrophic cancellation, e.g. when a column is constant on the pair's rows.
    for i, j in np.argwhere(squares < _CANCELLATION_THRESHOLD * raw_squares):
        pair = values[:, [i, j]][not_null[:, i] & not_null[:, j]]
        pair_mean = pair[0] + (pair - pair[0]).mean(axis=0)
        centred_i, centred_j = (pair - pair_mean).T
        mean[i, j], squares[i, j] = pair_mean[0], centred_i @ centred_i
        products[i, j] = products[j, i] = centred_i @ centred_j
    return count, mean, squares, products


def _merge_moments(left: Moments, right: Moments) -> Moments:
    (left_count, left_mean, left_squares, left_products), (
        count,
        mean,
        squares,
        products,
    ) = (left, right)
    right_weight = count / np.maximum(left_count + count, 1)
    delta = mean - left_mean
    return (
        left_count + count,
        np.where(left_count > 0, left_mean + delta * right_weight, mean),
        left_squares + squares + delta * delta * left_count * right_weight,
        left_products + products + delta * delta.T * left_count * right_weight,
    )


def _compute_partition_moments(
    batches: Iterator[pa.RecordBatch], complete_rows: bool
) -> Iterator[pa.RecordBatch]:
    if complete_rows:
        batches = (batch.drop_null() for batch in batches)
    partials = (_compute_batch_moments(batch) for batch in batches if batch.num_rows)
    if (first := next(partials, None)) is None:
        return
    count, mean, squares, products = reduce(_merge_moments, partials, first)
    a, b = np.nonzero(np.triu(count))
    columns = {
        "a": a,
        "b": b,
        "n": count[a, b],
        "mean_a": mean[a, b],
        "mean_b": mean[b, a],
    }
    yield pa.record_batch(
        {**columns, "aa": squares[a, b], "bb": squares[b, a], "ab": products[a, b]}
    )


def compute_pairwise_moments(
    df: DataFrame, columns: Sequence[str], complete_rows: bool = False
) -> DataFrame:
    """Return one row per index pair ``a <= b`` of ``columns`` that are both non-null in at least one row.

    ``n`` counts those rows; ``aa``, ``bb`` and ``ab`` are the centred sums of squares and cross products
    over them. A column that is constant on those rows yields exactly 0. With ``complete_rows``,
    rows containing any null are excluded from all pairs (listwise deletion).
    """
    numeric_df = df.selectExpr(*(f"double(`{name}`)" for name in columns))
    partials = numeric_df.mapInArrow(
        lambda batches: _compute_partition_moments(batches, complete_rows),
        _PARTIAL_SCHEMA,
    )
    window = Window.partitionBy("a", "b")
    deltas = {
        f"step_{side}": F.col(f"mean_{side}")
        - F.max_by(f"mean_{side}", "n").over(window)
        for side in "ab"
    }
    pooled_sums = [
        F.expr(
            f"sum({x}{y}) + sum(n * step_{x} * step_{y}) - sum(n * step_{x}) * sum(n * step_{y}) / sum(n) AS {x}{y}"
        )
        for x, y in ("aa", "bb", "ab")
    ]
    return (
        partials.withColumns(deltas)
        .groupBy("a", "b")
        .agg(F.sum("n").cast("bigint").alias("n"), *pooled_sums)
    )
