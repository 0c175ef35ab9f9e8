"""Schemas for the four feeds and the tables derived from them."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from loanmart.functions.dates import DateFormat

Schema = Mapping[str, str]
"""An ordered mapping of column names to SQL types."""

# Metadata columns on late-arriving rows, listed in the sort order used to rank row versions.
RECEIPT_SCHEMA: Schema = {"received_at": "TIMESTAMP_NTZ", "late_id": "BIGINT"}


def quoted(name: str) -> str:
    """Backtick-quote a column name so that Spark accepts any special characters from the source."""
    return "`" + name.replace("`", "``") + "`"


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark's readers."""
    return ", ".join(
        f"{quoted(name)} {data_type}" for name, data_type in schema.items()
    )


def numeric_columns(schema: Schema) -> list[str]:
    """Return the names of the INT and FLOAT columns in a schema."""
    return [name for name, data_type in schema.items() if data_type in ("INT", "FLOAT")]


def subset_schema(schema: Schema, columns: Iterable[str]) -> Schema:
    """Return a schema containing only ``columns``, in the order given."""
    return {name: schema[name] for name in columns}


@dataclass(frozen=True)
class Feed:
    """A source export. All columns arrive as strings; ``schema`` defines their types after cleaning."""

    name: str
    table: str
    date_format: DateFormat
    schema: Schema

    @property
    def raw_schema(self) -> Schema:
        return dict.fromkeys(self.schema, "STRING")

    @property
    def late_schema(self) -> Schema:
        return {**RECEIPT_SCHEMA, **self.raw_schema}

    @property
    def bronze_schema(self) -> Schema:
        return {**self.raw_schema, "snapshot_date": "DATE"}


MEASURES = [f"fe_{number}" for number in range(1, 21)]

LOANS = Feed(
    "loans",
    "loan_feed",
    DateFormat.ISO,
    {
        "loan_id": "STRING",
        "customer_id": "STRING",
        "loan_start_date": "DATE",
        "tenure": "INT",
        "installment_num": "INT",
        "loan_amt": "FLOAT",
        "due_amt": "FLOAT",
        "paid_amt": "FLOAT",
        "overdue_amt": "FLOAT",
        "balance": "FLOAT",
        "snapshot_date": "DATE",
    },
)

ATTRIBUTES = Feed(
    "attributes",
    "attribute_feed",
    DateFormat.DAY_FIRST,
    {
        "customer_id": "STRING",
        "name": "STRING",
        "age": "INT",
        "ssn": "STRING",
        "occupation": "STRING",
        "snapshot_date": "DATE",
    },
)

FINANCIALS = Feed(
    "financials",
    "financial_feed",
    DateFormat.DAY_FIRST,
    {
        "customer_id": "STRING",
        "annual_income": "FLOAT",
        "monthly_inhand_salary": "FLOAT",
        "num_bank_accounts": "INT",
        "num_credit_card": "INT",
        "interest_rate": "INT",
        "num_of_loan": "INT",
        "type_of_loan": "STRING",
        "delay_from_due_date": "INT",
        "num_of_delayed_payment": "INT",
        "changed_credit_limit": "FLOAT",
        "num_credit_inquiries": "INT",
        "credit_mix": "STRING",
        "outstanding_debt": "FLOAT",
        "credit_utilization_ratio": "FLOAT",
        "credit_history_age": "STRING",
        "payment_of_min_amount": "STRING",
        "total_emi_per_month": "FLOAT",
        "amount_invested_monthly": "FLOAT",
        "payment_behaviour": "STRING",
        "monthly_balance": "FLOAT",
        "snapshot_date": "DATE",
    },
)

CLICKSTREAM = Feed(
    "clickstream",
    "clickstream_feed",
    DateFormat.DAY_FIRST,
    {
        "customer_id": "STRING",
        "snapshot_date": "DATE",
        **dict.fromkeys(MEASURES, "FLOAT"),
    },
)

FEEDS = {feed.name: feed for feed in (LOANS, ATTRIBUTES, FINANCIALS, CLICKSTREAM)}

LOAN_MONTH_KEY = ["loan_id", "snapshot_date"]
CUSTOMER_MONTH_KEY = ["customer_id", "snapshot_date"]
APPLICATION_KEY = ["loan_id", "customer_id", "snapshot_date"]

SILVER_LOANS_SCHEMA: Schema = {
    **LOANS.schema,
    "mob": "INT",
    "installments_missed": "INT",
    "first_missed_date": "DATE",
    "dpd": "INT",
}

SILVER_FINANCIALS_SCHEMA: Schema = {
    **FINANCIALS.schema,
    "credit_history_age_months": "INT",
}

APPLICATION_CLICKSTREAM_SCHEMA: Schema = {
    **subset_schema(LOANS.schema, APPLICATION_KEY),
    "clickstream_snapshot_date": "DATE",
    **subset_schema(CLICKSTREAM.schema, MEASURES),
}

LABEL_STORE_SCHEMA: Schema = {
    "loan_id": "STRING",
    "customer_id": "STRING",
    "label": "INT",
    "label_def": "STRING",
    "snapshot_date": "DATE",
}

# Financial columns allowed as model features.
FINANCIAL_FEATURES = [
    "annual_income",
    "monthly_inhand_salary",
    "num_bank_accounts",
    "num_credit_card",
    "interest_rate",
    "num_of_loan",
    "delay_from_due_date",
    "num_of_delayed_payment",
    "num_credit_inquiries",
    "outstanding_debt",
    "credit_utilization_ratio",
    "credit_history_age_months",
    "total_emi_per_month",
    "amount_invested_monthly",
    "monthly_balance",
]

# This schema is also the allow-list that keeps PII and loan outcomes out of the feature store.
FEATURE_STORE_SCHEMA: Schema = {
    "loan_id": "STRING",
    "customer_id": "STRING",
    "feature_snapshot_date": "DATE",
    "clickstream_snapshot_date": "DATE",
    "age": "INT",
    **subset_schema(SILVER_FINANCIALS_SCHEMA, FINANCIAL_FEATURES),
    "debt_to_income_ratio": "FLOAT",
    "emi_to_income_ratio": "FLOAT",
    "monthly_balance_ratio": "FLOAT",
    "delayed_payment_flag": "INT",
    **subset_schema(CLICKSTREAM.schema, MEASURES),
}

FEATURES = numeric_columns(FEATURE_STORE_SCHEMA)

MODEL_DATASET_SCHEMA: Schema = {**FEATURE_STORE_SCHEMA, "label": "INT"}
