"""Merge late-arriving rows into existing tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanmart.operators.applications import MATCH_ORDER_COLUMNS
from loanmart.operators.bronze import filter_snapshots
from loanmart.operators.rows import get_max_row_per_key, union_all
from loanmart.operators.silver import clean_loans
from loanmart.schemas import LOAN_MONTH_KEY, LOANS, MEASURES, RECEIPT_SCHEMA, quoted


def filter_valid_corrections(late_rows: DataFrame, months: Sequence[date]) -> DataFrame:
    """Return the late rows with a loan id and a date in ``months``, as bronze rows with receipt metadata."""
    return filter_snapshots(late_rows, LOANS, months).filter("loan_id IS NOT NULL")


def get_latest_corrections(corrections: DataFrame) -> DataFrame:
    """Return the most recently received correction for each loan and month."""
    return get_max_row_per_key(corrections, LOAN_MONTH_KEY, list(RECEIPT_SCHEMA))


def build_loan_corrections(late_rows: DataFrame, months: Sequence[date]) -> DataFrame:
    """Return the latest valid correction for each loan and month, as a silver row with receipt metadata."""
    return clean_loans(
        get_latest_corrections(filter_valid_corrections(late_rows, months))
    )


def upsert_by_key(
    target: DataFrame, updates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert ``updates`` into ``target``, replacing all rows with a matching key and inserting new keys."""
    unchanged = target.join(updates.select(*keys), list(keys), "left_anti")
    return union_all([unchanged.select(*map(quoted, target.columns)), updates])


def find_improved_matches(aligned: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the candidates that outrank an application's current match, with that match's clickstream date."""
    sort_key = F.struct(*MATCH_ORDER_COLUMNS, *MEASURES)
    current_matches = aligned.select(*LOAN_MONTH_KEY, sort_key.alias("match")).alias(
        "present"
    )
    join_condition = [
        F.col(f"candidate.{key}").eqNullSafe(F.col(f"present.{key}"))
        for key in LOAN_MONTH_KEY
    ]
    improved = (
        candidates.alias("candidate")
        .join(current_matches, join_condition)
        .filter(sort_key > F.col("match"))
    )
    return improved.select(
        "candidate.*",
        F.col("match.clickstream_snapshot_date").alias("previous_clickstream_date"),
    )
