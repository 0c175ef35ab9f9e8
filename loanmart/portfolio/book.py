"""Portfolio-level reports. Window functions run on aggregates with only a few rows per month or month on book."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanmart.functions.numbers import to_cents, safe_divide
from loanmart.portfolio.histories import value_at_month_offset, deduplicate_loan_months
from loanmart.schemas import CUSTOMER_MONTH_KEY

NOT_REPORTED = "not_reported"


def compute_aging_report(loan_months: DataFrame) -> DataFrame:
    """Aggregate loan counts, balances, arrears and collections by month and arrears bucket."""
    bucket_totals = loan_months.groupBy("snapshot_date", "bucket").agg(
        F.count("*").alias("loan_count"),
        F.sum("balance").alias("balance_total"),
        F.sum("overdue_amt").alias("overdue_total"),
        F.sum("due_amt").alias("due_total"),
        F.sum("paid_amt").alias("paid_total"),
    )
    monthly_loan_count = F.sum("loan_count").over(Window.partitionBy("snapshot_date"))
    ratios = {
        "loan_share": safe_divide("loan_count", monthly_loan_count),
        "collection_rate": safe_divide("paid_total", "due_total"),
    }
    return bucket_totals.withColumns(ratios)


def with_next_bucket(loan_months: DataFrame) -> DataFrame:
    """Add ``to_bucket``, the loan's arrears bucket in the following month."""
    return loan_months.withColumn(
        "to_bucket", F.coalesce(value_at_month_offset("bucket", 1), F.lit(NOT_REPORTED))
    )


def compute_bucket_transitions(loan_months: DataFrame, last_month: date) -> DataFrame:
    """Compute month-over-month roll rates between arrears buckets for transitions observed by ``last_month``."""
    transitions = (
        with_next_bucket(loan_months)
        .filter(F.add_months("snapshot_date", 1) <= last_month)
        .groupBy("snapshot_date", F.col("bucket").alias("from_bucket"), "to_bucket")
        .agg(F.count("*").alias("loan_count"), F.sum("balance").alias("balance_total"))
    )
    from_bucket_count = F.sum("loan_count").over(
        Window.partitionBy("snapshot_date", "from_bucket")
    )
    return transitions.withColumn(
        "roll_rate", safe_divide("loan_count", from_bucket_count)
    )


def compute_vintage_curves(loans: DataFrame, dpd_threshold: int) -> DataFrame:
    """Compute defaults by origination month and month on book from silver loans.

    The point where the cumulative curve flattens indicates a label window that captures most defaults.
    """
    loan_months = deduplicate_loan_months(loans, started=F.min("loan_start_date"))
    mob = F.when(F.col("mob") >= 1, F.col("mob"))
    per_loan = loan_months.groupBy("loan_id").agg(
        F.trunc(F.min("started"), "month").alias("vintage"),
        F.collect_set(mob).alias("reported"),
        F.collect_set(F.when(F.col("dpd") >= dpd_threshold, mob)).alias("in_default"),
    )
    # Add a mob 0 row for every loan so that the count at mob 0 gives the vintage size.
    loan_ages = per_loan.filter("vintage IS NOT NULL").withColumn(
        "mob", F.explode(F.array_append("reported", 0))
    )
    curve = loan_ages.groupBy("vintage", "mob").agg(
        F.count("*").alias("loans_reported"),
        F.expr("count_if(array_contains(in_default, mob)) AS loans_in_default"),
        F.expr("count_if(array_min(in_default) = mob) AS first_defaults"),
    )
    vintage_window = Window.partitionBy("vintage").orderBy("mob")
    cumulative = curve.select(
        "vintage",
        "mob",
        F.first("loans_reported").over(vintage_window).alias("vintage_loans"),
        "loans_reported",
        "loans_in_default",
        F.sum("first_defaults").over(vintage_window).alias("ever_defaulted"),
    )
    return cumulative.filter("mob >= 1").withColumn(
        "cumulative_default_rate", safe_divide("ever_defaulted", "vintage_loans")
    )


def compute_survival_curve(loan_months: DataFrame, dpd_threshold: int) -> DataFrame:
    """Compute the Kaplan-Meier curve for time to first default, censoring other loans at their last month on book."""
    per_loan = (
        loan_months.filter("mob >= 1")
        .groupBy("loan_id")
        .agg(
            F.min(F.when(F.col("dpd") >= dpd_threshold, F.col("mob"))).alias(
                "defaulted_at"
            ),
            F.max("mob").alias("last_seen"),
        )
    )
    exit_counts = per_loan.groupBy(
        F.coalesce("defaulted_at", "last_seen").alias("mob")
    ).agg(
        F.count("defaulted_at").alias("default_count"),
        F.count_if(F.isnull("defaulted_at")).alias("censored_count"),
    )
    at_risk = F.sum(F.expr("default_count + censored_count")).over(
        Window.orderBy(F.desc("mob"))
    )
    return (
        exit_counts.select(
            "mob", at_risk.alias("at_risk"), "default_count", "censored_count"
        )
        .withColumn("hazard", safe_divide("default_count", "at_risk"))
        .withColumn(
            "survival", F.product(1 - F.col("hazard")).over(Window.orderBy("mob"))
        )
    )


def get_top_exposures(loan_months: DataFrame, top_n: int) -> DataFrame:
    """Return each month's ``top_n`` customers by outstanding balance, with their share of the portfolio."""
    totals = loan_months.groupingSets(
        [CUSTOMER_MONTH_KEY, ["snapshot_date"]], *CUSTOMER_MONTH_KEY
    ).agg(
        F.grouping("customer_id").alias("is_book"),
        F.count("*").alias("loan_count"),
        F.try_sum(to_cents("balance")).alias("balance_cents"),
    )
    # Rank the monthly total first and null customer IDs last, so that a single rank limit, which Spark
    # applies before the shuffle, keeps all required rows.
    rank_window = Window.partitionBy("snapshot_date").orderBy(
        F.desc("is_book"),
        F.isnull("customer_id"),
        F.desc("balance_cents"),
        "customer_id",
    )
    top_ranked = totals.withColumn("place", F.row_number().over(rank_window)).filter(
        F.col("place") <= top_n + 1
    )
    portfolio_balance = F.max_by("balance_cents", "is_book").over(
        Window.partitionBy("snapshot_date")
    )
    return top_ranked.select(
        "snapshot_date",
        (F.col("place") - 1).alias("exposure_rank"),
        "customer_id",
        "loan_count",
        "balance_cents",
        safe_divide("balance_cents", portfolio_balance).alias("book_share"),
    ).filter("customer_id IS NOT NULL")
