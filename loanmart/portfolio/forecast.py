"""Default and expected loss forecasts based on observed roll rates.

Transitions between arrears buckets form a Markov chain in which default and not reported are absorbing
states. Spark aggregates the portfolio into transition counts over seven states, regardless of data size.
"""

from __future__ import annotations

import json
from collections.abc import Iterable
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from loanmart.functions.delinquency import BUCKET_LOWER_BOUNDS, UNKNOWN_BUCKET
from loanmart.portfolio.book import NOT_REPORTED, with_next_bucket
from loanmart.sources.scratch import materialise, create_local_df

DEFAULTED_BUCKET = "dpd_90_plus"
_STATES = [*BUCKET_LOWER_BOUNDS, UNKNOWN_BUCKET, NOT_REPORTED]

_FORECAST_SCHEMA = {
    "bucket": "STRING",
    "horizon_months": "INT",
    "loan_count": "BIGINT",
    "default_probability": "DOUBLE",
    "expected_default_balance": "DOUBLE",
}

# Impairment stage for each bucket, and the maximum stage 1 horizon in months.
_STAGE_BY_BUCKET = {
    "current": 1,
    "dpd_1_29": 1,
    UNKNOWN_BUCKET: 2,
    "dpd_30_59": 2,
    "dpd_60_89": 2,
    DEFAULTED_BUCKET: 3,
}
_FIRST_STAGE_MONTHS = 12
_HORIZON_BITS = 31


def _collect_pooled_transitions(transitions: DataFrame, start: date) -> list[Row]:
    """Collect loan counts and balances per bucket pair, for ``start`` (``opening``) and for all earlier months pooled."""
    grouped = transitions.groupBy(
        (F.col("snapshot_date") == start).alias("opening"), "bucket", "to_bucket"
    )
    return grouped.agg(
        F.count("*").alias("loans"), F.sum("balance").alias("balance")
    ).collect()


def _build_transition_matrix(transitions: Iterable[Row]) -> np.ndarray:
    counts = np.zeros((len(_STATES), len(_STATES)))
    for row in transitions:
        if not row.opening and row.bucket != DEFAULTED_BUCKET:
            counts[_STATES.index(row.bucket), _STATES.index(row.to_bucket)] = row.loans
    # Treat states with no outgoing transitions as absorbing.
    counts += np.diag(counts.sum(axis=1) == 0)
    return counts / counts.sum(axis=1, keepdims=True)


def forecast_defaults(loan_months: DataFrame, start: date, horizon: int) -> DataFrame:
    """Forecast defaults (90+ days past due) for each bucket as of ``start``, 1 to ``horizon`` months ahead."""
    transitions = _collect_pooled_transitions(
        with_next_bucket(loan_months.filter(F.col("snapshot_date") <= start)), start
    )
    transition_matrix = _build_transition_matrix(transitions)
    default_probs = np.eye(len(_STATES))[_STATES.index(DEFAULTED_BUCKET)]
    forecast = []
    for months_ahead in range(1, horizon + 1):
        default_probs = transition_matrix @ default_probs
        for cohort in (row for row in transitions if row.opening):
            default_prob = float(default_probs[_STATES.index(cohort.bucket)])
            forecast.append(
                (
                    cohort.bucket,
                    months_ahead,
                    cohort.loans,
                    default_prob,
                    default_prob * cohort.balance,
                )
            )
    return create_local_df(loan_months.sparkSession, forecast, _FORECAST_SCHEMA)


def _cumulative_default_probabilities(
    horizon_column: str, transition_matrix: np.ndarray
) -> Column:
    """Return each state's probability of default within the horizon, using binary matrix exponentiation."""
    powers_json = json.dumps(
        [
            np.linalg.matrix_power(transition_matrix, 1 << bit).tolist()
            for bit in range(_HORIZON_BITS)
        ]
    )
    return F.expr(
        f"""aggregate(
        filter(from_json('{powers_json}', 'ARRAY<ARRAY<ARRAY<DOUBLE>>>'), (jump, bit) -> getbit({horizon_column}, bit) = 1),
        array({", ".join(f"{state == DEFAULTED_BUCKET:d}D" for state in _STATES)}),
        (chances, jump) -> transform(
            jump, moves -> aggregate(zip_with(moves, chances, (a, b) -> a * b), 0D, (total, part) -> total + part)))"""
    )


def compute_loss_allowances(
    loan_months: DataFrame, reporting_date: date, loss_given_default: float
) -> DataFrame:
    """Compute the expected credit loss for each loan with an outstanding balance on the reporting date.

    ``loan_months`` must include ``tenure``. Stage 1 (under 30 days past due) covers defaults up to twelve months
    ahead, stage 2 covers the full remaining term, and stage 3 is already in default. Loans at or past maturity
    get a one-month horizon. The horizon is already capped at maturity, so loans that stop reporting at
    the end of their term are not counted as exits in the transition matrix.
    """
    history = with_next_bucket(
        loan_months.filter(F.col("snapshot_date") <= reporting_date)
    )
    transitions = history.filter(
        (F.col("to_bucket") != NOT_REPORTED) | F.expr("mob < tenure")
    )
    transition_matrix = _build_transition_matrix(
        _collect_pooled_transitions(transitions, reporting_date)
    )
    stage = F.coalesce(
        *(
            F.when(F.col("bucket") == bucket, stage_number)
            for bucket, stage_number in _STAGE_BY_BUCKET.items()
        )
    )
    max_horizon_sql = f"if(stage = 1, {_FIRST_STAGE_MONTHS}, {2**_HORIZON_BITS - 1})"
    portfolio = (
        loan_months.filter(
            (F.col("snapshot_date") == reporting_date) & F.expr("balance > 0")
        )
        .withColumn("stage", stage)
        .withColumn(
            "horizon_months",
            F.expr(f"int(least(greatest(bigint(tenure) - mob, 1), {max_horizon_sql}))"),
        )
        .select(
            "loan_id", "customer_id", "bucket", "stage", "horizon_months", "balance"
        )
    )
    probs_by_bucket = F.map_from_arrays(
        F.lit(_STATES),
        _cumulative_default_probabilities("horizon_months", transition_matrix),
    )
    default_probs = (
        portfolio.select("horizon_months")
        .distinct()
        .select("*", F.explode(probs_by_bucket).alias("bucket", "chance"))
    )
    return portfolio.join(
        materialise(default_probs), ["bucket", "horizon_months"]
    ).select(
        *portfolio.columns,
        F.col("chance").alias("default_probability"),
        (F.col("chance") * loss_given_default * F.col("balance")).alias(
            "expected_loss"
        ),
    )
