"""Minimum covariance determinant (MCD) estimation for many groups at once, without sampling.

Runs the concentration steps (C-steps) of Rousseeuw and Van Driessen, "A Fast Algorithm for the Minimum
Covariance Determinant Estimator" (1999), from deterministic initial estimates. Ridge regularization keeps
the scatter matrix invertible when a feature is nearly constant, following Boudt et al., "The Minimum
Regularized Covariance Determinant Estimator" (2020). Each step is a single pass with partial aggregation,
so no task has to hold a whole group in memory.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from itertools import combinations_with_replacement, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanmart.llm.workspace import Workspace

_SHELLS_PER_LOG_DISTANCE = 32
_NORMAL_IQR = 1.349


def chi_square_cdf(value: float, dof: int) -> float:
    """Evaluate the chi-square CDF at ``value`` using the series expansion of the incomplete gamma function."""
    shape, half_value = dof / 2, value / 2
    term_indices = range(int(2 * half_value) + 60)
    return sum(
        math.exp(
            (shape + n) * math.log(half_value) - half_value - math.lgamma(shape + n + 1)
        )
        for n in term_indices
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    """Compute the chi-square quantile (inverse CDF) by bisection."""
    low, high = 0.0, 10.0 * dof + 100
    while high - low > 1e-9:
        mid = (low + high) / 2
        low, high = (
            (mid, high) if chi_square_cdf(mid, dof) < probability else (low, mid)
        )
    return high


@dataclass(frozen=True)
class RobustCovariance:
    """Estimates a ``centre`` and a ``precision`` matrix (flattened, row-major) for each ``stratum``.

    ``least_spread`` maps each feature column to the standard deviation of its ridge term. ``support`` is
    the fraction of rows, the most tightly clustered, used for the estimate. Iteration stops when no log
    determinant decreases by more than ``tolerance``, or after ``max_steps``.
    """

    least_spread: Mapping[str, float]
    support: float = 0.75
    tolerance: float = 0.02
    max_steps: int = 20

    def fit(self, df: DataFrame, ws: Workspace) -> DataFrame:
        """Fit from each initial estimate and return the model with the smallest determinant per stratum."""
        models = ws.table(self._starts(df))
        for _ in range(self.max_steps):
            models = ws.table(self._concentrate(df, models))
            if models.filter(
                F.col("previous") - F.col("log_det") > self.tolerance
            ).isEmpty():
                break
        best = models.groupBy("stratum").agg(
            F.min(F.struct("log_det", "start", "centre", "precision")).alias("best")
        )
        return best.select("stratum", "best.centre", "best.precision")

    def squared_distance(self) -> Column:
        """Return the squared Mahalanobis distance. Rows must already be joined to their model."""
        dim = len(self.least_spread)
        deltas = [f"({name} - centre[{i}])" for i, name in enumerate(self.least_spread)]
        terms = (
            f"{1 + (i != j)} * precision[{i * dim + j}] * {deltas[i]} * {deltas[j]}"
            for i, j in self._pairs()
        )
        return F.abs(F.expr(" + ".join(terms)))

    def _pairs(self) -> list[tuple[int, int]]:
        return list(combinations_with_replacement(range(len(self.least_spread)), 2))

    def _model(
        self, centre_sql: Callable[[int], str], scatter_sql: Callable[[int, int], str]
    ) -> str:
        """Build a SQL struct of ``centre`` and the ridge-regularized ``scatter`` matrix from per-entry SQL."""
        ridge = [stddev**2 for stddev in self.least_spread.values()]
        indices = range(len(self.least_spread))
        cells = (
            f"{scatter_sql(*sorted((i, j)))} + {ridge[i] * (i == j)}D"
            for i, j in product(indices, repeat=2)
        )
        return f"struct(array({', '.join(map(centre_sql, indices))}) AS centre, array({', '.join(cells)}) AS scatter)"

    def _inverted(self, models: DataFrame) -> DataFrame:
        """Invert ``scatter`` with the sweep operator, replacing it with ``precision`` and ``log_det``."""
        dim = len(self.least_spread)
        pivot = f"swept.cells[k * {dim + 1}]"
        row = f"int(at DIV {dim})"
        column = f"at % {dim}"
        sweep_sql = f"""aggregate(
            sequence(0, {dim - 1}),
            named_struct('cells', scatter, 'log_det', 0D),
            (swept, k) -> named_struct(
                'cells', transform(swept.cells, (cell, at) -> CASE
                    WHEN {row} = k AND {column} = k THEN -1 / {pivot}
                    WHEN {row} = k OR {column} = k THEN cell / {pivot}
                    ELSE cell - swept.cells[{row} * {dim} + k] * swept.cells[k * {dim} + {column}] / {pivot}
                END),
                'log_det', swept.log_det + ln({pivot})))"""
        inverse_cols = {
            "precision": F.expr("transform(inverse.cells, cell -> -cell)"),
            "log_det": F.col("inverse.log_det"),
        }
        return (
            models.withColumn("inverse", F.expr(sweep_sql))
            .withColumns(inverse_cols)
            .drop("inverse", "scatter")
        )

    def _starts(self, df: DataFrame) -> DataFrame:
        """Build two initial estimates per stratum: median/IQR and mean/variance.

        Rounding limits the number of distinct values that ``percentile`` has to count.
        """
        features = list(self.least_spread)
        robust_sql = self._model(
            lambda i: f"quartiles_{i}[1]",
            lambda i, j: f"pow((quartiles_{i}[2] - quartiles_{i}[0]) / {_NORMAL_IQR}, 2)"
            * (i == j),
        )
        classical_sql = self._model(
            lambda i: f"mean_{i}", lambda i, j: f"variance_{i}" * (i == j)
        )
        aggregates = {
            "quartiles": "percentile(rint({} * 128) / 128, array(0.25, 0.5, 0.75))",
            "mean": "avg({})",
            "variance": "var_pop({})",
        }
        stratum_stats = df.groupBy("stratum").agg(
            *(
                F.expr(f"{sql.format(x)} AS {stat}_{i}")
                for stat, sql in aggregates.items()
                for i, x in enumerate(features)
            )
        )
        initial_models = stratum_stats.selectExpr(
            "stratum",
            f"posexplode(array({robust_sql}, {classical_sql})) AS (start, model)",
        )
        return self._inverted(
            initial_models.select("stratum", "start", "model.*")
        ).withColumn("log_det", F.lit(math.inf))

    def _concentrate(self, df: DataFrame, models: DataFrame) -> DataFrame:
        """Run one C-step, refitting each model to its nearest rows.

        Moments are aggregated into narrow distance buckets (shells). Buckets are included in order of
        distance until they cover the support, with a fractional weight on the last. This avoids sorting rows.
        """
        features = list(self.least_spread)
        model_keys = ["stratum", "start", "previous"]
        moments = {f"m_{i}": name for i, name in enumerate(features)}
        moments |= {
            f"m_{i}_{j}": f"{features[i]} * {features[j]}" for i, j in self._pairs()
        }
        distance_bucket = F.floor(
            F.log1p(self.squared_distance()) * _SHELLS_PER_LOG_DISTANCE
        ).alias("shell")
        buckets = (
            df.join(models.withColumn("previous", F.col("log_det")), "stratum")
            .groupBy(*model_keys, distance_bucket)
            .agg(
                F.count("*").alias("n"),
                *(F.expr(f"sum({term}) AS {name}") for name, term in moments.items()),
            )
        )
        window = Window.partitionBy(*model_keys)
        remaining_support = (
            F.sum("n").over(window) * self.support
            - F.sum("n").over(window.orderBy("shell"))
            + F.col("n")
        )
        support_buckets = buckets.withColumn(
            "part", F.least(remaining_support / F.col("n"), F.lit(1.0))
        ).filter("part > 0")
        means = support_buckets.groupBy(*model_keys).agg(
            *(F.expr(f"sum(part * {m}) / sum(part * n) AS {m}") for m in moments)
        )
        # Consistency correction: trimming a normal distribution underestimates its covariance.
        correction = self.support / chi_square_cdf(
            chi_square_quantile(self.support, len(features)), len(features) + 2
        )
        model_sql = self._model(
            lambda i: f"m_{i}",
            lambda i, j: f"{correction}D * (m_{i}_{j} - m_{i} * m_{j})",
        )
        return self._inverted(
            means.selectExpr(*model_keys, f"inline(array({model_sql}))")
        )
