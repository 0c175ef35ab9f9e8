"""Default rate aggregations over labelled rows."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from loanmart.functions.numbers import safe_divide
from loanmart.schemas import CUSTOMER_MONTH_KEY

_SEGMENTS = {
    "application_year": "year(feature_snapshot_date)",
    "age_band": "age DIV 10 * 10",
    "delayed_payments": "delayed_payment_flag",
}


def compute_default_rates(grouped: GroupedData, count_column: str) -> DataFrame:
    """Compute the row count, default count (``label`` = 1) and default rate for each group."""
    counts = grouped.agg(
        F.count("*").alias(count_column), F.sum("label").alias("default_count")
    )
    return counts.withColumn("default_rate", safe_divide("default_count", count_column))


def _roll_up_default_rates(grouped: GroupedData, count_column: str) -> DataFrame:
    """Sum pre-aggregated counts to a coarser grain and recompute the default rates."""
    counts = grouped.agg(
        *(F.sum(name).alias(name) for name in (count_column, "default_count"))
    )
    return counts.withColumn("default_rate", safe_divide("default_count", count_column))


def compute_rates_by_segment(dataset: DataFrame) -> DataFrame:
    """Compute default rates by application year, age band and past late payments, marking subtotals as ``all``."""
    segments = [
        F.expr(f"coalesce(string({expr}), 'unknown') AS {name}")
        for name, expr in _SEGMENTS.items()
    ]
    segment_rates = compute_default_rates(dataset.groupBy(*segments), "row_count")
    return _roll_up_default_rates(segment_rates.cube(*_SEGMENTS), "row_count").fillna(
        "all", list(_SEGMENTS)
    )


def _normalize_loan_type(column: str) -> Column:
    """Trim and lowercase one item of a list such as ``Vehicle Loan, and Study Loan``, dropping a leading ``and``."""
    text = F.trim(F.translate(column, string.ascii_uppercase, string.ascii_lowercase))
    return F.trim(
        F.when(text.startswith("and "), F.substr(text, F.lit(5))).otherwise(text)
    )


def compute_rates_by_loan_type(dataset: DataFrame, financials: DataFrame) -> DataFrame:
    """Compute default rates by the types of other loans held at application; a null type means none.

    Cases are aggregated per customer and month before being joined to the loan types, so that side
    has one row per join key regardless of how many loans a customer has.
    """
    cases = dataset.selectExpr(
        "loan_id", "customer_id", "feature_snapshot_date AS snapshot_date", "label"
    ).distinct()
    customer_rates = compute_default_rates(
        cases.groupBy(*CUSTOMER_MONTH_KEY), "case_count"
    )
    exploded = financials.withColumn(
        "piece", F.explode(F.array_distinct(F.split("type_of_loan", ",")))
    )
    loan_types = exploded.filter("trim(piece) <> ''").select(
        *CUSTOMER_MONTH_KEY, _normalize_loan_type("piece").alias("loan_type")
    )
    return _roll_up_default_rates(
        customer_rates.join(loan_types.distinct(), CUSTOMER_MONTH_KEY, "left").groupBy(
            "loan_type"
        ),
        "case_count",
    )
