"""L2-regularised logistic regression: trained with MLlib, stored as a table, applied as a SQL expression."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanmart.functions.numbers import sql_double
from loanmart.models.binning import NULL_BIN, compute_quantile_bins
from loanmart.operators.rows import unpivot_columns
from loanmart.sources.scratch import create_local_df
from loanmart.sources.tables import UnpartitionedTable

# L2 strength: the objective is the mean log loss plus REG_PARAM times the sum of squared feature weights.
REG_PARAM = 0.005

_INTERCEPT = "intercept"
_TERMS_SCHEMA = {
    "term": "STRING",
    "mean_value": "DOUBLE",
    "stddev_value": "DOUBLE",
    "coefficient": "DOUBLE",
    "lower_limit": "DOUBLE",
    "upper_limit": "DOUBLE",
    "cutoff_date": "DATE",
}

# Number of quantile bins used for clipping. The first and last bins (2.5% per tail) are clipped.
_CLIPPING_BINS = 40

ClipBounds = Mapping[str, tuple[float, float]]


class Term(NamedTuple):
    """A model input with its clip bounds, scaling statistics and coefficient on the standardised scale."""

    name: str
    mean: float | None = None
    deviation: float | None = None
    coefficient: float | None = None
    low: float | None = None
    high: float | None = None

    def clipped(self) -> str:
        """Return SQL that clips the input to its bounds, preserving nulls."""
        value = f"double(`{self.name}`)"
        if self.low is None:
            return value
        return f"nvl2({value}, least(greatest({value}, {sql_double(self.low)}), {sql_double(self.high)}), NULL)"

    def standardised(self) -> str:
        """Return SQL for the z-score of the clipped input, or 0 if it is null or has zero variance."""
        if not (self.deviation or 0) > 0:
            return "0D"
        return f"coalesce(({self.clipped()} - {sql_double(self.mean)}) / {sql_double(self.deviation)}, 0D)"


@dataclass(frozen=True)
class LogisticModel:
    """A logistic regression model. Coefficients are None if the training data lacked either class.

    ``cutoff`` is the training cutoff date, if any. Later outcomes were not used in training.
    """

    terms: Sequence[Term]
    intercept: float | None
    cutoff: date | None = None

    @property
    def is_fitted(self) -> bool:
        return self.intercept is not None

    def contributions(self) -> dict[str, str]:
        """Return SQL for each input's contribution to the log odds, relative to the training mean."""
        return {
            term.name: f"{sql_double(term.coefficient or 0.0)} * {term.standardised()}"
            for term in self.terms
        }

    def probability(self) -> Column:
        """Return the probability of label 1, strictly between 0 and 1, or 0.5 if the model is unfitted."""
        log_odds = " + ".join(
            [sql_double(self.intercept or 0.0), *self.contributions().values()]
        )
        return F.expr(f"1 / (1 + exp(-greatest(least({log_odds}, 30), -30)))")

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a table with one row per term."""
        rows = [
            (*term, self.cutoff)
            for term in [*self.terms, Term(_INTERCEPT, coefficient=self.intercept)]
        ]
        get_model_table(spark, path).replace(
            create_local_df(spark, rows, _TERMS_SCHEMA).coalesce(1)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LogisticModel:
        """Load the model written to ``path`` by :meth:`save`."""
        rows = get_model_table(spark, path).read().collect()
        terms = {row.term: Term(*row[:-1]) for row in rows}
        intercept = terms.pop(_INTERCEPT).coefficient
        return cls(list(terms.values()), intercept, rows[0].cutoff_date)


def get_model_table(spark: SparkSession, path: str) -> UnpartitionedTable:
    """Return the model table at ``path``."""
    return UnpartitionedTable(spark, path, _TERMS_SCHEMA)


def fit_coefficients(
    df: DataFrame, exprs: Sequence[str], reg_param: float = REG_PARAM
) -> tuple[float, list[float]]:
    """Regress ``label`` on the SQL ``exprs`` and return the intercept and weights. Requires both classes."""
    training_df = df.select(
        "label", array_to_vector(F.expr(f"array({', '.join(exprs)})")).alias("features")
    )
    # MLlib halves the L2 penalty, and would rescale it per feature if standardisation were enabled.
    model = LogisticRegression(
        regParam=2 * reg_param, standardization=False, maxIter=500
    ).fit(training_df)
    return model.intercept, model.coefficients.toArray().tolist()


def fit_logistic(
    df: DataFrame, features: Sequence[str], bounds: ClipBounds | None = None
) -> LogisticModel:
    """Regress ``label`` on the standardised features. ``df`` is scanned twice, so it should be materialised."""
    terms = [
        Term(name, None, None, None, *(bounds or {}).get(name, ())) for name in features
    ]
    clipped = df.selectExpr(
        *(f"{term.clipped()} AS `{term.name}`" for term in terms), "label"
    )
    stddev_expr = F.when(F.min("value") == F.max("value"), 0.0).otherwise(
        F.stddev_pop("value")
    )
    summary = (
        unpivot_columns(clipped, clipped.columns)
        .groupBy("position")
        .agg(F.avg("value"), stddev_expr)
        .collect()
    )
    names = clipped.columns
    stats = {
        names[position]: {"mean": mean, "deviation": stddev}
        for position, mean, stddev in summary
    }
    terms = [term._replace(**stats.get(term.name, {})) for term in terms]
    if not stats or not stats["label"]["deviation"]:
        return LogisticModel(terms, None)
    intercept, weights = fit_coefficients(df, [term.standardised() for term in terms])
    fitted_terms = [
        term._replace(coefficient=weight)
        for term, weight in zip(terms, weights, strict=True)
    ]
    return LogisticModel(fitted_terms, intercept)


def fit_robust_logistic(df: DataFrame, features: Sequence[str]) -> LogisticModel:
    """Fit a model with :func:`fit_logistic`, winsorising each feature first.

    Cleaning applies no upper bounds, so a few large outliers would otherwise dominate a feature's scale.
    """
    bounds = {}
    for name, bins in compute_quantile_bins(df, features, _CLIPPING_BINS).items():
        inner_edges = [
            bin_.high
            for index, bin_ in bins.items()
            if NULL_BIN < index < _CLIPPING_BINS - 1
        ]
        if len(inner_edges) > 1:
            bounds[name] = inner_edges[0], inner_edges[-1]
    return fit_logistic(df, features, bounds)
