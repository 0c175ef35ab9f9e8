"""Monthly loan histories.

Histories are built on :func:`deduplicate_loan_months`. It limits each loan to one row per month no matter
how many duplicates the feed contains, which bounds the size of per-loan window partitions.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from loanmart.functions.dates import month_index, calendar_months_between
from loanmart.functions.delinquency import arrears_bucket
from loanmart.functions.numbers import to_cents
from loanmart.operators.rows import get_max_row_per_key
from loanmart.operators.silver import with_delinquency
from loanmart.operators.skew import repartition_unless_skewed
from loanmart.schemas import LOAN_MONTH_KEY

_REPORTED_COLUMNS = [
    "customer_id",
    "mob",
    "due_amt",
    "paid_amt",
    "overdue_amt",
    "balance",
]

# Deduplication keeps the most delinquent row per loan and month; the tie-breakers make it deterministic.
_SEVERITY_ORDER = ["overdue_amt", "mob", "due_amt"]
_TIE_BREAKERS = ["paid_amt", "balance", "customer_id"]


def loan_history_window() -> WindowSpec:
    """Return a window partitioned by loan and ordered by ascending snapshot date."""
    return Window.partitionBy("loan_id").orderBy("snapshot_date")


def value_at_month_offset(column: str | Column, offset: int) -> Column:
    """Return the loan's value in the next (1) or previous (-1) calendar month, or null if that month is missing."""
    adjacent_date = F.lead("snapshot_date", offset).over(loan_history_window())
    return F.when(
        adjacent_date == F.add_months("snapshot_date", offset),
        F.lead(column, offset).over(loan_history_window()),
    )


def _partition_by_loan(loans: DataFrame) -> DataFrame:
    return repartition_unless_skewed(loans.filter("loan_id IS NOT NULL"), "loan_id")


def deduplicate_loan_months(loans: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Deduplicate silver loans to one source row per loan and month, and add the arrears ``bucket``.

    ``extra_aggs`` are additional aggregates over all rows for the loan and month, including dropped duplicates.
    """
    most_delinquent = get_max_row_per_key(
        _partition_by_loan(loans),
        LOAN_MONTH_KEY,
        _SEVERITY_ORDER,
        _TIE_BREAKERS,
        **extra_aggs,
    )
    bucket = arrears_bucket("dpd").alias("bucket")
    return with_delinquency(most_delinquent).select(
        *LOAN_MONTH_KEY, *_REPORTED_COLUMNS, "dpd", bucket, *extra_aggs
    )


def get_status_as_of(loan_months: DataFrame, reporting_date: date) -> DataFrame:
    """Return each loan's latest row, however old, and its number of reported months as of ``reporting_date``."""
    state = F.struct(
        "snapshot_date", "customer_id", "mob", "balance", "overdue_amt", "dpd", "bucket"
    )
    history = loan_months.filter(F.col("snapshot_date") <= reporting_date)
    latest = history.groupBy("loan_id").agg(
        F.max(state).alias("state"), F.expr("int(count(*)) AS months_reported")
    )
    return latest.select("loan_id", "state.*", "months_reported")


def find_history_gaps(loans: DataFrame) -> DataFrame:
    """Find each range of missing months between two reported months of a loan."""
    reported_months = _partition_by_loan(loans).select(*LOAN_MONTH_KEY).distinct()
    intervals = reported_months.withColumn(
        "next_date", F.lead("snapshot_date").over(loan_history_window())
    )
    return intervals.select(
        "loan_id",
        F.add_months("snapshot_date", 1).alias("gap_start"),
        F.add_months("next_date", -1).alias("gap_end"),
        (calendar_months_between("snapshot_date", "next_date") - 1).alias(
            "missing_months"
        ),
    ).filter("missing_months > 0")


def find_ledger_breaks(loan_months: DataFrame, tolerance: float = 0.05) -> DataFrame:
    """Find balances, arrears and months on book that do not reconcile with the previous month and payments."""
    previous_values = {
        f"{name}_before": value_at_month_offset(name, -1)
        for name in ("balance", "overdue_amt", "mob")
    }
    expectations = {
        "balance": "double(balance_before) - paid_amt",
        "overdue_amt": "double(overdue_amt_before) + due_amt - paid_amt",
        "mob": "double(mob_before) + 1",
    }
    checks_sql = ", ".join(
        f"'{name}', {expected}, double({name})"
        for name, expected in expectations.items()
    )
    check_results = loan_months.withColumns(previous_values).selectExpr(
        *LOAN_MONTH_KEY,
        f"stack({len(expectations)}, {checks_sql}) AS (check_name, expected_value, actual_value)",
    )
    return check_results.filter(
        F.expr("abs(actual_value - expected_value)") > tolerance
    )


def find_arrears_spells(loan_months: DataFrame) -> DataFrame:
    """Find spells of consecutive months in arrears. A spell is cured if the loan is reported in the next month."""
    flagged_months = loan_months.withColumn(
        "followed", value_at_month_offset("snapshot_date", 1).isNotNull()
    )
    # Gaps and islands: month index minus row number is constant across consecutive months.
    spell_id = month_index("snapshot_date") - F.row_number().over(loan_history_window())
    spells = (
        flagged_months.filter("overdue_amt > 0")
        .withColumn("run", spell_id)
        .groupBy("loan_id", "run")
        .agg(
            F.min("snapshot_date").alias("spell_start"),
            F.max("snapshot_date").alias("spell_end"),
            F.expr("int(count(*)) AS spell_months"),
            F.max("overdue_amt").alias("peak_overdue"),
            F.max("dpd").alias("peak_dpd"),
            F.max_by("followed", "snapshot_date").alias("cured"),
        )
    )
    spell_number = (
        F.row_number()
        .over(Window.partitionBy("loan_id").orderBy("spell_start"))
        .alias("spell_number")
    )
    return spells.select(
        "loan_id",
        "spell_start",
        "spell_end",
        spell_number,
        "spell_months",
        "peak_overdue",
        "peak_dpd",
        "cured",
    )


def compute_fifo_dpd(loan_months: DataFrame) -> DataFrame:
    """Compute days past due using FIFO payment allocation and compare it with the estimated ``dpd``.

    Each loan's cumulative due and paid totals are sorted together by amount. An installment is unpaid in a month
    if its cumulative due exceeds that month's cumulative paid. The oldest unpaid one determines days past due.
    """
    cumulative_window = loan_history_window().rowsBetween(Window.unboundedPreceding, 0)
    running_totals = {
        f"{name}_so_far": F.sum(
            F.greatest(to_cents(f"{name}_amt"), F.lit(0)).cast("double")
        ).over(cumulative_window)
        for name in ("due", "paid")
    }
    stacked_totals = loan_months.withColumns(running_totals).selectExpr(
        *LOAN_MONTH_KEY,
        "dpd",
        "stack(2, due_so_far, snapshot_date, paid_so_far, NULL) AS (amount, due_date)",
    )
    amount_desc_window = Window.partitionBy("loan_id").orderBy(
        F.desc("amount"), F.asc_nulls_first("due_date")
    )
    oldest_unpaid_due = F.min("due_date").over(
        amount_desc_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    payments = stacked_totals.withColumn("oldest_above", oldest_unpaid_due).filter(
        "due_date IS NULL"
    )
    return (
        payments.withColumn(
            "oldest_unpaid_date",
            F.expr("if(oldest_above <= snapshot_date, oldest_above, NULL)"),
        )
        .select(*LOAN_MONTH_KEY, "dpd", "oldest_unpaid_date")
        .withColumn(
            "payment_dpd",
            F.zeroifnull(
                F.datediff("snapshot_date", F.add_months("oldest_unpaid_date", -1))
            ),
        )
        .withColumn("agrees", F.equal_null("dpd", "payment_dpd"))
    )
