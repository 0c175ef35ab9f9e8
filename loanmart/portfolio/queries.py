"""Loan history and portfolio report queries. ``data_dir`` holds either raw feeds or a stored mart."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanmart.plans.mart import Mart
from loanmart.portfolio import book, forecast, histories, losses
from loanmart.sources.feeds import INPUT_TABLES
from loanmart.sources.scratch import materialise, create_local_df

REPORTING_DATE = date(2025, 1, 1)
BACKTEST_DATES = (
    date(2024, 1, 1),
    date(2024, 4, 1),
    date(2024, 7, 1),
    date(2024, 10, 1),
    REPORTING_DATE,
)


def loan_months(
    spark: SparkSession, data_dir: str, until: date = date.max
) -> DataFrame:
    """Return one row per loan and month with its arrears bucket, as the base for the other reports."""
    return histories.deduplicate_loan_months(
        Mart.open(spark, data_dir).history("silver_loans", until)
    )


def latest_loan_status(
    spark: SparkSession, data_dir: str, reporting_date: date = REPORTING_DATE
) -> DataFrame:
    """Return the latest status of each loan as of the reporting date."""
    return histories.get_status_as_of(
        loan_months(spark, data_dir, reporting_date), reporting_date
    )


def loan_history_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing months within each loan's history."""
    return histories.find_history_gaps(Mart.open(spark, data_dir).read("silver_loans"))


def ledger_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find loan months whose balance, arrears or age do not reconcile with the previous month."""
    return histories.find_ledger_breaks(loan_months(spark, data_dir))


def delinquency_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return arrears spells with their duration, severity and cure status."""
    return histories.find_arrears_spells(loan_months(spark, data_dir))


def dpd_from_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute days past due from payments to validate the estimate used for the labels."""
    return histories.compute_fifo_dpd(loan_months(spark, data_dir))


def portfolio_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate loans, balances, arrears and collections by month and arrears bucket."""
    return book.compute_aging_report(loan_months(spark, data_dir))


def roll_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month loan transitions between arrears buckets."""
    mart = Mart.open(spark, data_dir)
    last_month = max(mart.built_months("silver_loans"), default=mart.settings.loans_end)
    return book.compute_bucket_transitions(loan_months(spark, data_dir), last_month)


def roll_rate_forecast(
    spark: SparkSession, data_dir: str, start: date = REPORTING_DATE, horizon: int = 24
) -> DataFrame:
    """Forecast the balance expected to reach 90 days past due for each month of the horizon."""
    return forecast.forecast_defaults(
        loan_months(spark, data_dir, start), start, horizon
    )


def _load_months_with_tenure(mart: Mart, until: date) -> DataFrame:
    return materialise(
        histories.deduplicate_loan_months(
            mart.history("silver_loans", until), tenure=F.max("tenure")
        )
    )


def _read_recoveries(mart: Mart) -> DataFrame:
    """Read the loan recoveries table, or return an empty DataFrame if the lender does not export it."""
    name = "loan_recoveries"
    return (
        mart.feeds.table(name)
        if mart.feeds.has(name)
        else create_local_df(mart.spark, [], INPUT_TABLES[name])
    )


def expected_credit_loss(
    spark: SparkSession,
    data_dir: str,
    reporting_date: date = REPORTING_DATE,
    loss_rate: float | None = None,
) -> DataFrame:
    """Compute each loan's impairment stage and loss allowance, using the observed loss rate to date by default."""
    mart = Mart.open(spark, data_dir)
    loan_months_df = _load_months_with_tenure(mart, reporting_date)
    if loss_rate is None:
        loss_rate = losses.compute_observed_loss_rate(
            loan_months_df, _read_recoveries(mart), reporting_date
        )
    return forecast.compute_loss_allowances(loan_months_df, reporting_date, loss_rate)


def loss_given_default(
    spark: SparkSession, data_dir: str, reporting_date: date = REPORTING_DATE
) -> DataFrame:
    """Compute the share of exposure lost on each defaulted loan from its recoveries and write-offs."""
    loan_months_df = loan_months(spark, data_dir, reporting_date)
    return losses.compute_realised_losses(
        loan_months_df, _read_recoveries(Mart.open(spark, data_dir)), reporting_date
    )


def credit_loss_backtest(
    spark: SparkSession, data_dir: str, dates: Sequence[date] = BACKTEST_DATES
) -> DataFrame:
    """Compare expected and realised defaults and losses by quarter and impairment stage."""
    mart = Mart.open(spark, data_dir)
    last_month = max(mart.built_months("silver_loans"), default=mart.settings.loans_end)
    return losses.backtest_allowances(
        _load_months_with_tenure(mart, last_month),
        _read_recoveries(mart),
        dates,
        last_month,
    )


def vintage_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute defaults by origination month and month on book."""
    mart = Mart.open(spark, data_dir)
    return book.compute_vintage_curves(
        mart.read("silver_loans"), mart.settings.label.days_past_due
    )


def default_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the survival curve for time to first default, censoring loans that leave the book early."""
    return book.compute_survival_curve(
        loan_months(spark, data_dir),
        Mart.open(spark, data_dir).settings.label.days_past_due,
    )


def top_exposures(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Return the customers with the largest outstanding balance in each month."""
    return book.get_top_exposures(loan_months(spark, data_dir), top)
