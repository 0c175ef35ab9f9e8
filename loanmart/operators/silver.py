"""Silver layer: type casting and cleaning of bronze snapshots.

All transformations are projections: they drop no rows, need no shuffle, support streaming and pass
unknown columns through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanmart.functions import cleaning, delinquency
from loanmart.functions.dates import parse_date
from loanmart.functions.numbers import parse_float, parse_int
from loanmart.schemas import (
    ATTRIBUTES,
    CLICKSTREAM,
    FINANCIALS,
    LOANS,
    Schema,
    numeric_columns,
)

VALID_AGE_RANGE = (1, 120)

FINANCIAL_NUMERIC_COLUMNS = numeric_columns(FINANCIALS.schema)

# Financial columns where negative values are meaningful; in all others they are invalid.
_SIGNED_COLUMNS = ["delay_from_due_date", "changed_credit_limit", "monthly_balance"]
NON_NEGATIVE_COLUMNS = [
    name for name in FINANCIAL_NUMERIC_COLUMNS if name not in _SIGNED_COLUMNS
]

# Placeholder that the financial feed uses for unknown values in each categorical column.
UNKNOWN_TOKENS = {
    "credit_mix": "_",
    "payment_of_min_amount": "NM",
    "payment_behaviour": "!@9#%8",
}

_PARSERS = {"INT": parse_int, "FLOAT": parse_float, "DATE": parse_date}


def enforce_types(df: DataFrame, schema: Schema) -> DataFrame:
    """Cast string columns to their types in ``schema``; unparseable values become null."""
    columns_to_cast = [
        name
        for name, dtype in df.dtypes
        if dtype == "string" and schema.get(name) in _PARSERS
    ]
    return df.withColumns(
        {name: _PARSERS[schema[name]](name) for name in columns_to_cast}
    )


def with_delinquency(loans: DataFrame) -> DataFrame:
    """Add ``installments_missed``, ``first_missed_date`` and ``dpd`` to typed loan rows."""
    return (
        loans.withColumn(
            "installments_missed",
            delinquency.installments_missed("overdue_amt", "due_amt"),
        )
        .withColumn(
            "first_missed_date",
            delinquency.first_missed_date("snapshot_date", "installments_missed"),
        )
        .withColumn(
            "dpd",
            delinquency.days_past_due(
                "overdue_amt", "snapshot_date", "first_missed_date"
            ),
        )
    )


def clean_loans(bronze: DataFrame) -> DataFrame:
    """Cast loan columns and add month on book (``mob``) and days past due (``dpd``).

    Numeric nulls are filled with 0. A row without an installment number therefore has ``mob`` 0 and
    is treated as an application; the leakage audit detects the resulting training rows.
    """
    typed_df = enforce_types(bronze, LOANS.schema).fillna(
        0, numeric_columns(LOANS.schema)
    )
    return with_delinquency(typed_df.withColumn("mob", F.col("installment_num")))


def cast_attributes(bronze: DataFrame) -> DataFrame:
    """Cast attribute columns, parsing ``age`` without validating its range."""
    return enforce_types(
        bronze.withColumn("age", cleaning.strip_underscores("age")), ATTRIBUTES.schema
    )


def clean_attributes(bronze: DataFrame) -> DataFrame:
    """Cast attribute columns and set out-of-range ages and placeholder occupations to null."""
    return cast_attributes(bronze).withColumns(
        {
            "age": cleaning.null_if_out_of_range("age", *VALID_AGE_RANGE),
            "occupation": cleaning.null_if_underscores("occupation"),
        }
    )


def cast_financials(bronze: DataFrame) -> DataFrame:
    """Cast financial columns, parsing numbers without validating their sign."""
    cleaned_columns = {
        name: cleaning.clean_number_text(name) for name in FINANCIAL_NUMERIC_COLUMNS
    }
    return enforce_types(bronze.withColumns(cleaned_columns), FINANCIALS.schema)


def clean_financials(bronze: DataFrame) -> DataFrame:
    """Cast financial columns, set placeholders and invalid negatives to null, and add credit history in months.

    Early payments count as a delay of 0 days. No upper bounds are enforced.
    """
    return cast_financials(bronze).withColumns(
        {
            **{name: cleaning.null_if_negative(name) for name in NON_NEGATIVE_COLUMNS},
            **{
                name: cleaning.null_if_token(name, token)
                for name, token in UNKNOWN_TOKENS.items()
            },
            "delay_from_due_date": cleaning.zero_if_negative("delay_from_due_date"),
            "credit_history_age_months": cleaning.duration_in_months(
                "credit_history_age"
            ),
        }
    )


def clean_clickstream(bronze: DataFrame) -> DataFrame:
    """Cast clickstream measures to floats; negative values are valid and preserved."""
    return enforce_types(bronze, CLICKSTREAM.schema)
