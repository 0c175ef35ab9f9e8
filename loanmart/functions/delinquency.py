"""Delinquency metrics estimated from a loan's overdue amount and monthly installment."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from loanmart.functions.numbers import MAX_INT, to_flag

# Invalid amounts can imply millions of missed installments, so cap the lookback to keep dates in range.
_MAX_LOOKBACK_MONTHS = 5000

# Minimum days past due for each arrears bucket, ordered from most to least delinquent.
BUCKET_LOWER_BOUNDS = {
    "dpd_90_plus": 90,
    "dpd_60_89": 60,
    "dpd_30_59": 30,
    "dpd_1_29": 1,
    "current": 0,
}
UNKNOWN_BUCKET = "unknown"


def installments_missed(overdue_amount: str, due_amount: str) -> Column:
    """Return the number of missed installments, rounded up; 0 if nothing is due, negative after an overpayment."""
    overdue_ratio = F.coalesce(F.try_divide(overdue_amount, due_amount), F.lit(0.0))
    return F.ceil(
        F.greatest(F.least(overdue_ratio, F.lit(MAX_INT)), F.lit(-MAX_INT))
    ).cast("int")


def first_missed_date(snapshot_date: str, missed_count: str) -> Column:
    """Return the snapshot date minus one calendar month per missed installment, or null if none were missed."""
    lookback_months = F.least(missed_count, F.lit(_MAX_LOOKBACK_MONTHS))
    return F.when(
        F.col(missed_count) > 0,
        F.add_months(snapshot_date, F.negative(lookback_months)),
    )


def days_past_due(overdue_amount: str, snapshot_date: str, first_missed: str) -> Column:
    """Return days since the first missed installment; 0 if nothing is overdue, null if either date is unknown."""
    return F.when(
        F.col(overdue_amount) > 0, F.datediff(snapshot_date, first_missed)
    ).otherwise(0)


def default_flag(dpd: str, dpd_threshold: int) -> Column:
    """Return 1 if days past due is at least ``dpd_threshold``, and 0 if it is lower or null."""
    return to_flag(F.col(dpd) >= dpd_threshold)


def arrears_bucket(dpd: str) -> Column:
    """Map days past due to its arrears reporting bucket."""
    when_clauses = " ".join(
        f"WHEN `{dpd}` >= {lower_bound} THEN '{name}'"
        for name, lower_bound in BUCKET_LOWER_BOUNDS.items()
    )
    return F.expr(f"CASE {when_clauses} ELSE '{UNKNOWN_BUCKET}' END")
