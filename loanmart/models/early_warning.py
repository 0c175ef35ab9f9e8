"""Early warning model that predicts next-month default for performing loans from their repayment history."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanmart.features.history import with_repayment_behaviour
from loanmart.functions.delinquency import default_flag
from loanmart.functions.numbers import to_flag, safe_divide
from loanmart.models.logistic import LogisticModel, fit_robust_logistic
from loanmart.operators.asof import asof_join
from loanmart.portfolio.histories import value_at_month_offset
from loanmart.schemas import LOAN_MONTH_KEY, Schema
from loanmart.sources.scratch import materialise

WARNING_SCORES_SCHEMA: Schema = {
    "loan_id": "STRING",
    "snapshot_date": "DATE",
    "default_probability": "DOUBLE",
    "next_default": "INT",
}

# Application features that remain predictive after origination.
_APPLICATION_FEATURES = [
    "delay_from_due_date",
    "num_of_delayed_payment",
    "num_credit_inquiries",
    "interest_rate",
    "credit_history_age_months",
    "debt_to_income_ratio",
    "emi_to_income_ratio",
]


def build_performing_cases(
    loan_months: DataFrame, features: DataFrame, dpd_threshold: int
) -> DataFrame:
    """Return loan months under ``dpd_threshold`` days past due, with point-in-time model features.

    ``label`` indicates whether the loan is in default one month later, and is null if that month is missing.
    """
    behaviour = with_repayment_behaviour(loan_months).withColumn(
        "label", value_at_month_offset(default_flag("dpd", dpd_threshold), 1)
    )
    feature_exprs = {
        "mob": F.col("mob"),
        "in_arrears": to_flag(F.col("overdue_amt") > 0),
        "paid_ahead": to_flag(F.col("overdue_amt") < 0),
        "paid_off": to_flag(F.col("balance") <= 0),
        "installments_left": safe_divide("balance", "due_amt"),
        "max_dpd_3m": F.col("max_dpd_3m"),
        "paid_ratio_3m": F.col("paid_ratio_3m"),
        "arrears_recency": F.expr("coalesce(1 / (1 + months_since_overdue), 0)"),
        # One installment missed in February is fewer than 30 days past due on the first of March.
        "short_month": to_flag(
            F.dayofmonth(F.last_day("snapshot_date")) < dpd_threshold
        ),
    }
    cases = (
        behaviour.filter(F.col("dpd") < dpd_threshold)
        .withColumns(feature_exprs)
        .select(*LOAN_MONTH_KEY, "label", *feature_exprs)
    )
    applications = features.selectExpr(
        "loan_id", "feature_snapshot_date AS snapshot_date", *_APPLICATION_FEATURES
    )
    return asof_join(
        cases, materialise(applications), "loan_id", "snapshot_date", "applied_on"
    ).drop("applied_on")


def train_warning_model(cases: DataFrame, cutoff: date) -> LogisticModel:
    """Train the model on labelled cases before ``cutoff``, whose outcomes were all known by then."""
    training_set = cases.filter(
        (F.col("snapshot_date") < cutoff) & F.col("label").isNotNull()
    )
    return fit_robust_logistic(
        training_set, cases.drop(*LOAN_MONTH_KEY, "label").columns
    )


def score_cases(model: LogisticModel, cases: DataFrame) -> DataFrame:
    """Return each case's next-month default probability and its actual outcome, if known."""
    probability = model.probability().alias("default_probability")
    return cases.select(
        *LOAN_MONTH_KEY, probability, F.col("label").alias("next_default")
    )
