"""Gold layer: labels, point-in-time features, and the training table that joins them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanmart.functions.delinquency import default_flag
from loanmart.functions.numbers import safe_divide
from loanmart.operators.skew import (
    NO_HOT_KEYS,
    HotKeys,
    find_hot_keys,
    salted_join_skewed_right,
)
from loanmart.schemas import (
    CUSTOMER_MONTH_KEY,
    FEATURE_STORE_SCHEMA,
    FINANCIAL_FEATURES,
    LABEL_STORE_SCHEMA,
)
from loanmart.settings import LabelDefinition

# Maps each affordability ratio to its (numerator, denominator) columns.
RATIOS = {
    "debt_to_income_ratio": ("outstanding_debt", "annual_income"),
    "emi_to_income_ratio": ("total_emi_per_month", "monthly_inhand_salary"),
    "monthly_balance_ratio": ("monthly_balance", "monthly_inhand_salary"),
}


def select_observation_rows(loans: DataFrame, definition: LabelDefinition) -> DataFrame:
    """Return the loan rows at exactly the month on book when the label is observed."""
    return loans.filter(F.col("mob") == definition.month_on_book)


def label_loans(loans: DataFrame, definition: LabelDefinition) -> DataFrame:
    """Label each observation row using only that row, so a default that cured earlier is labelled 0."""
    label_columns = {
        "label": default_flag("dpd", definition.days_past_due),
        "label_def": F.lit(definition.name),
    }
    return (
        select_observation_rows(loans, definition)
        .withColumns(label_columns)
        .select(*LABEL_STORE_SCHEMA)
    )


def join_on_customer_snapshot(
    applications: DataFrame, *customer_tables: DataFrame, busy: HotKeys = NO_HOT_KEYS
) -> DataFrame:
    """Left join the applications to each customer table on customer and exact snapshot date.

    Unmatched applications get nulls and duplicate keys fan out. All joins use the same keys, so the
    applications are shuffled once. ``busy`` holds the hot customer keys to salt.
    """
    joined, keys = applications, CUSTOMER_MONTH_KEY
    if busy:
        joined = busy.split(applications, "_part", "loan_id")
        keys = [*keys, "_part"]
    for table in customer_tables:
        valid_df = table.filter("customer_id IS NOT NULL")
        right_hot_keys = find_hot_keys(valid_df, CUSTOMER_MONTH_KEY)
        joined = salted_join_skewed_right(
            joined,
            busy.replicate(valid_df, "_part") if busy else valid_df,
            keys,
            "left",
            right_hot_keys,
        )
    return joined.drop("_part")


def with_affordability_features(df: DataFrame) -> DataFrame:
    """Add the affordability ratios and ``delayed_payment_flag``. Requires the silver financial columns."""
    derived_columns = {
        name: safe_divide(*operands).cast("float") for name, operands in RATIOS.items()
    }
    derived_columns["delayed_payment_flag"] = (
        F.col("num_of_delayed_payment") > 0
    ).cast("int")
    return df.withColumns(derived_columns)


def assemble_features(
    aligned: DataFrame,
    attributes: DataFrame,
    financials: DataFrame,
    busy: HotKeys = NO_HOT_KEYS,
) -> DataFrame:
    """Build feature store rows from applications already joined to their clickstream."""
    age_df = attributes.select(*CUSTOMER_MONTH_KEY, "age")
    financial_df = financials.select(*CUSTOMER_MONTH_KEY, *FINANCIAL_FEATURES)
    features = with_affordability_features(
        join_on_customer_snapshot(aligned, age_df, financial_df, busy=busy)
    )
    return features.withColumnRenamed("snapshot_date", "feature_snapshot_date").select(
        *FEATURE_STORE_SCHEMA
    )


def attach_labels(
    features: DataFrame, labels: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join on ``loan_id`` to add ``label`` and ``label_date``, repeating each feature row per matching label."""
    outcomes = labels.filter("loan_id IS NOT NULL").selectExpr(
        "loan_id", "label", "snapshot_date AS label_date"
    )
    return salted_join_skewed_right(
        features, outcomes, ["loan_id"], how, find_hot_keys(outcomes, ["loan_id"])
    )
