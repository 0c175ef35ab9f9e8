"""Queries that expose a single cleaning rule or derived column alongside its inputs."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanmart.functions import cleaning
from loanmart.functions.dates import parse_date
from loanmart.functions.delinquency import default_flag
from loanmart.operators import silver
from loanmart.operators.gold import RATIOS, with_affordability_features
from loanmart.operators.rows import union_all
from loanmart.plans.mart import Mart
from loanmart.schemas import (
    CUSTOMER_MONTH_KEY,
    FEEDS,
    LOAN_MONTH_KEY,
    LOANS,
    numeric_columns,
)


def _read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return Mart.open(spark, data_dir).read(name)


def _compare_before_and_after(
    rows: DataFrame,
    columns: Iterable[str],
    rule: Callable[[str], Column],
    keys: Sequence[str] = CUSTOMER_MONTH_KEY,
) -> DataFrame:
    """Unpivot ``columns`` into their values before and after ``rule``, casting numeric values to double."""
    output_types = {
        name: "string" if dtype == "string" else "double" for name, dtype in rows.dtypes
    }
    cleaned = {name: rule(name) for name in columns}
    stack_args = ", ".join(
        f"'{name}', {output_types[name]}({name}), {output_types[name]}(cleaned.{name})"
        for name in cleaned
    )
    comparison_df = rows.withColumn(
        "cleaned", F.struct(*(value.alias(name) for name, value in cleaned.items()))
    )
    return comparison_df.selectExpr(
        *keys,
        f"stack({len(cleaned)}, {stack_args}) AS (column_name, value_before, value_after)",
    )


def normalise_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed's distinct raw date strings with their parsed dates and row counts."""
    feeds = Mart.open(spark, data_dir).feeds
    return union_all(
        feeds.read(feed)
        .groupBy(
            F.lit(feed.name).alias("feed"), F.col("snapshot_date").alias("raw_date")
        )
        .agg(F.count("*").alias("row_count"))
        .withColumn("snapshot_date", parse_date("raw_date", feed.date_format))
        for feed in FEEDS.values()
    )


def strip_formatting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each age before and after stripping underscores."""
    return _compare_before_and_after(
        _read_table(spark, data_dir, "bronze_attributes"),
        ["age"],
        cleaning.strip_underscores,
    )


def clean_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each numeric financial value before and after removing placeholders and underscores."""
    bronze_df = _read_table(spark, data_dir, "bronze_financials")
    return _compare_before_and_after(
        bronze_df, silver.FINANCIAL_NUMERIC_COLUMNS, cleaning.clean_number_text
    )


def null_out_of_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each age before and after setting out-of-range values to null."""
    typed_df = silver.cast_attributes(_read_table(spark, data_dir, "bronze_attributes"))
    return _compare_before_and_after(
        typed_df,
        ["age"],
        lambda name: cleaning.null_if_out_of_range(name, *silver.VALID_AGE_RANGE),
    )


def null_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return financial values that must be non-negative, before and after setting negatives to null."""
    typed_df = silver.cast_financials(_read_table(spark, data_dir, "bronze_financials"))
    return _compare_before_and_after(
        typed_df, silver.NON_NEGATIVE_COLUMNS, cleaning.null_if_negative
    )


def floor_at_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment delay before and after clamping negative delays (early payments) to zero."""
    typed_df = silver.cast_financials(_read_table(spark, data_dir, "bronze_financials"))
    return _compare_before_and_after(
        typed_df, ["delay_from_due_date"], cleaning.zero_if_negative
    )


def null_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each occupation before and after trimming and setting underscore placeholders to null."""
    return _compare_before_and_after(
        _read_table(spark, data_dir, "bronze_attributes"),
        ["occupation"],
        cleaning.null_if_underscores,
    )


def null_placeholder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each financial category before and after trimming and setting its "unknown" token to null."""
    bronze_df = _read_table(spark, data_dir, "bronze_financials")
    tokens = silver.UNKNOWN_TOKENS
    return _compare_before_and_after(
        bronze_df, tokens, lambda name: cleaning.null_if_token(name, tokens[name])
    )


def fill_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each loan row's numeric columns with nulls filled with 0, plus the names of the filled columns."""
    numeric_cols = numeric_columns(LOANS.schema)
    typed_df = silver.enforce_types(
        _read_table(spark, data_dir, "bronze_loans"), LOANS.schema
    )
    null_cols = F.concat_ws(
        ",", *(F.when(F.isnull(name), name) for name in numeric_cols)
    )
    return silver.clean_loans(typed_df.withColumn("filled_columns", null_cols)).select(
        *LOAN_MONTH_KEY, *numeric_cols, "filled_columns"
    )


def installments_missed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each loan row's missed installment count and the amounts it is derived from."""
    return _read_table(spark, data_dir, "silver_loans").select(
        *LOAN_MONTH_KEY, "overdue_amt", "due_amt", "installments_missed"
    )


def first_missed_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each loan row's first missed installment date and the count it is derived from."""
    return _read_table(spark, data_dir, "silver_loans").select(
        *LOAN_MONTH_KEY, "installments_missed", "first_missed_date"
    )


def days_past_due(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each loan row's days past due, with the overdue amount and date it is derived from."""
    return _read_table(spark, data_dir, "silver_loans").select(
        *LOAN_MONTH_KEY, "overdue_amt", "first_missed_date", "dpd"
    )


def default_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the default label for each loan row, as if its month on book were the observation month."""
    mart = Mart.open(spark, data_dir)
    label = default_flag("dpd", mart.settings.label.days_past_due).alias("label")
    return mart.read("silver_loans").select(*LOAN_MONTH_KEY, "mob", "dpd", label)


def _select_financial_feature(
    spark: SparkSession, data_dir: str, derived: str, *inputs: str
) -> DataFrame:
    financials = with_affordability_features(
        _read_table(spark, data_dir, "silver_financials")
    )
    return financials.select(*CUSTOMER_MONTH_KEY, *(inputs or RATIOS[derived]), derived)


def credit_history_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each credit history age string and its parsed value in months."""
    return _select_financial_feature(
        spark, data_dir, "credit_history_age_months", "credit_history_age"
    )


def debt_to_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ratio of outstanding debt to annual income for each financial row."""
    return _select_financial_feature(spark, data_dir, "debt_to_income_ratio")


def emi_to_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ratio of monthly installments to take-home salary for each financial row."""
    return _select_financial_feature(spark, data_dir, "emi_to_income_ratio")


def balance_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ratio of monthly balance to take-home salary for each financial row."""
    return _select_financial_feature(spark, data_dir, "monthly_balance_ratio")


def delayed_payment_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each financial row that has at least one delayed payment."""
    return _select_financial_feature(
        spark, data_dir, "delayed_payment_flag", "num_of_delayed_payment"
    )
