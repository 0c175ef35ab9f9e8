"""Realised losses on defaulted loans and backtesting of loss allowances."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanmart.functions.dates import calendar_months_between
from loanmart.functions.numbers import to_cents, safe_divide
from loanmart.operators.rows import union_all
from loanmart.parallel import run_in_parallel
from loanmart.portfolio.forecast import DEFAULTED_BUCKET, compute_loss_allowances

# Supervisory loss given default (LGD) for unsecured loans, used until the portfolio has a closed default.
ASSUMED_LOSS_RATE = 0.45


def compute_realised_losses(
    loan_months: DataFrame, ledger_entries: DataFrame, reporting_date: date
) -> DataFrame:
    """Compute recoveries, write-offs and losses for each defaulted loan as of ``reporting_date``.

    ``ledger_entries`` contains the collections ledger. A loan stays open, with a null loss, until it is
    written off or its last balance is recovered.
    """
    snapshot_date = F.col("snapshot_date")
    balance_cents = F.greatest(to_cents("balance"), F.lit(0))
    date_in_default = F.when(F.col("bucket") == DEFAULTED_BUCKET, snapshot_date)
    loans = (
        loan_months.filter(snapshot_date <= reporting_date)
        .groupBy("loan_id")
        .agg(
            F.min(date_in_default).alias("default_date"),
            F.min_by(balance_cents, date_in_default).alias("exposure_cents"),
            F.max_by(balance_cents, snapshot_date).alias("last_balance_cents"),
        )
    )
    entry_types = {"recovered_cents": "recovery", "written_off_cents": "write_off"}
    # Pre-aggregate so that each loan contributes at most one row per month to the join.
    monthly_entries = (
        ledger_entries.filter(F.col("entry_date") <= reporting_date)
        .distinct()
        .groupBy("loan_id", F.trunc("entry_date", "month").alias("month"))
        .agg(
            *(
                F.expr(
                    f"sum(if(entry_type = '{entry_type}', amount_cents, 0)) AS {name}"
                )
                for name, entry_type in entry_types.items()
            )
        )
    )
    totals = (
        loans.filter("default_date IS NOT NULL")
        .join(monthly_entries, "loan_id", "left")
        .groupBy(*loans.columns)
        .agg(
            *(
                F.expr(
                    f"zeroifnull(sum(if(month >= default_date, {name}, 0))) AS {name}"
                )
                for name in entry_types
            )
        )
    )
    status = (
        F.when(F.col("written_off_cents") > 0, "written_off")
        .when(F.expr("recovered_cents >= last_balance_cents"), "repaid")
        .otherwise("open")
    )
    loss_sql = "least(greatest(CAST(last_balance_cents AS DECIMAL(20)) - recovered_cents, 0), exposure_cents)"
    loss_cents = F.when(F.col("status") != "open", F.expr(loss_sql).cast("bigint"))
    losses = totals.withColumn("status", status).withColumn("loss_cents", loss_cents)
    return losses.withColumn("loss_rate", safe_divide("loss_cents", "exposure_cents"))


def compute_observed_loss_rate(
    loan_months: DataFrame, ledger_entries: DataFrame, reporting_date: date
) -> float:
    """Compute the exposure-weighted loss rate of defaults closed by ``reporting_date``."""
    closed_defaults = compute_realised_losses(
        loan_months, ledger_entries, reporting_date
    ).filter("loss_rate IS NOT NULL")
    (rate,) = closed_defaults.selectExpr(
        "try_divide(sum(double(loss_cents)), sum(double(exposure_cents)))"
    ).first()
    return ASSUMED_LOSS_RATE if rate is None else rate


def backtest_allowances(
    loan_months: DataFrame,
    ledger_entries: DataFrame,
    reporting_dates: Sequence[date],
    observed_until: date,
) -> DataFrame:
    """Compare expected and realised defaults and losses by reporting date and impairment stage.

    ``loan_months`` is read several times per reporting date, so it should be materialised first.
    """

    def compute_allowances_as_of(reporting_date: date) -> DataFrame:
        allowances = compute_loss_allowances(
            loan_months,
            reporting_date,
            compute_observed_loss_rate(loan_months, ledger_entries, reporting_date),
        )
        return allowances.withColumn("reporting_date", F.lit(reporting_date))

    defaulted_months = loan_months.filter(
        (F.col("bucket") == DEFAULTED_BUCKET)
        & (F.col("snapshot_date") <= observed_until)
    )
    defaults = defaulted_months.groupBy("loan_id").agg(
        F.collect_list("snapshot_date").alias("default_dates")
    )
    losses = compute_realised_losses(
        loan_months, ledger_entries, observed_until
    ).select("loan_id", "status", "loss_cents")
    within_horizon_sql = "exists(default_dates, day -> months_between(day, reporting_date) BETWEEN 0 AND horizon_months)"
    outcomes = (
        union_all(
            run_in_parallel(
                loan_months.sparkSession, compute_allowances_as_of, reporting_dates
            )
        )
        .join(defaults.join(losses, "loan_id"), "loan_id", "left")
        .withColumns(
            {
                "defaulted": F.expr(f"coalesce({within_horizon_sql}, false)"),
                "last_month": F.lit(observed_until),
            }
        )
    )
    is_censored = ~F.col("defaulted") & (
        F.col("horizon_months")
        > calendar_months_between("reporting_date", "last_month")
    )
    return outcomes.groupBy("reporting_date", "stage").agg(
        F.count("*").alias("loan_count"),
        F.sum("default_probability").alias("expected_defaults"),
        F.count_if("defaulted").alias("realised_defaults"),
        F.count_if(is_censored).alias("unobserved_count"),
        F.sum("expected_loss").alias("expected_loss"),
        F.expr(
            "zeroifnull(sum(if(defaulted, double(loss_cents), 0))) / 100 AS realised_loss"
        ),
        F.expr("count_if(defaulted AND status = 'open') AS open_count"),
    )
