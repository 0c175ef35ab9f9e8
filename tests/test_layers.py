"""Example-based tests for the bronze, silver and gold transformations."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from loanmart import Feeds, LabelDefinition, Mart
from loanmart.operators.bronze import filter_snapshots, get_rejected_rows
from loanmart.operators.gold import label_loans
from loanmart.operators.silver import clean_financials, clean_loans
from loanmart.schemas import FEATURE_STORE_SCHEMA, FEEDS, FINANCIALS, LOANS
from loanmart.settings import STANDARD_SETTINGS
from tests.awkward_rows import make_customer_row, make_loan_row
from tests.support import assert_rows, make_dataframe, write_inputs

# Inputs: snapshot date, amount due, amount overdue. Expected: missed installments, first missed date, days past due, label.
DELINQUENCY_CASES = [
    ("2023-07-01", "0", "0", 0, None, 0, 0),
    ("2023-07-01", "1000", "0", 0, None, 0, 0),
    ("2023-07-01", "1000", "1000", 1, date(2023, 6, 1), 30, 1),
    ("2023-03-01", "1000", "1000", 1, date(2023, 2, 1), 28, 0),
    ("2024-03-01", "1000", "1000", 1, date(2024, 2, 1), 29, 0),
    ("2023-07-01", "1000", "1001", 2, date(2023, 5, 1), 61, 1),
    ("2023-07-01", "0", "500", 0, None, None, 0),
    ("2023-07-01", None, "500", 0, None, None, 0),
    ("2023-07-01", "1000", None, 0, None, 0, 0),
    ("2023-07-01", "1000", "-1500", -1, None, 0, 0),
    ("2023-07-01", "0.1", "0.3", 4, date(2023, 3, 1), 122, 1),
]


def make_bronze_df(spark, feed, rows):
    return filter_snapshots(
        make_dataframe(spark, feed.raw_schema, rows),
        feed,
        STANDARD_SETTINGS.months(feed.name),
    )


@pytest.mark.usefixtures("any_mode")
def test_delinquency_and_labels(spark):
    rows = [
        make_loan_row(
            str(i), snapshot_date, 6, due_amt=due_amt, overdue_amt=overdue_amt
        )
        for i, (snapshot_date, due_amt, overdue_amt, *_) in enumerate(DELINQUENCY_CASES)
    ]
    loans_df = clean_loans(make_bronze_df(spark, LOANS, rows))
    labelled_df = loans_df.join(
        label_loans(loans_df, LabelDefinition(30, 6)).select("loan_id", "label"),
        "loan_id",
    )
    assert_rows(
        labelled_df.select(
            "loan_id", "installments_missed", "first_missed_date", "dpd", "label"
        ),
        [(str(i), *case[3:]) for i, case in enumerate(DELINQUENCY_CASES)],
    )


@pytest.mark.usefixtures("any_mode")
def test_clean_loans_keeps_rows_with_extreme_amounts(spark):
    rows = [
        make_loan_row("L1", "2023-07-01", "n/a", due_amt="1e-30", overdue_amt=amount)
        for amount in ("1e30", "-1e30")
    ]
    assert [
        row.mob for row in clean_loans(make_bronze_df(spark, LOANS, rows)).collect()
    ] == [0, 0]


def test_clean_financials_keeps_negatives_only_in_signed_columns(spark):
    columns = [
        "annual_income",
        "num_of_loan",
        "delay_from_due_date",
        "changed_credit_limit",
        "monthly_balance",
    ]
    rows = [
        make_customer_row("C1", "1/2/2023", **dict.fromkeys(columns, raw_value))
        for raw_value in ("-12.5", "3.5_", "__3__")
    ]
    cleaned_df = clean_financials(
        make_bronze_df(spark, FINANCIALS, rows).withColumn("branch", F.lit("007"))
    )
    assert_rows(
        cleaned_df.select(*columns, "branch"),
        [
            (None, None, 0, -12.5, -12.5, "007"),
            (3.5, 3, 3, 3.5, 3.5, "007"),
            (None, None, None, None, None, "007"),
        ],
    )


@pytest.mark.parametrize("feed", FEEDS.values(), ids=FEEDS)
def test_every_raw_row_is_accepted_or_rejected(spark, dirty_dir, feed):
    raw_df = Feeds(spark, dirty_dir).read(feed)
    accepted_df = filter_snapshots(raw_df, feed, STANDARD_SETTINGS.months(feed.name))
    rejected_rows = get_rejected_rows(raw_df, feed, STANDARD_SETTINGS).collect()
    assert accepted_df.count() + len(rejected_rows) == raw_df.count()
    assert len({row.reason for row in rejected_rows}) == 5


@pytest.fixture(scope="module")
def march_mart(spark, tmp_path_factory):
    """Create a mart with one March 2023 application per test case, using the case name as the loan and customer ID."""
    cases = [
        "same_month",
        "older",
        "only_later",
        "null_measure",
        "tied",
        "stale_age",
        "repeats",
    ]
    inputs = {
        "loan_feed": [
            *(
                make_loan_row(case, "2023-03-01", 0, customer_id=case)
                for case in [*cases, "repeats"]
            ),
            make_loan_row("no_customer", "2023-03-01", 0, customer_id=None),
            make_loan_row("two_customers", "2023-03-01", 0, customer_id="older"),
            make_loan_row(
                "two_customers", "2023-03-01", None, customer_id="only_later"
            ),
            make_loan_row("same_month", "2023-09-01", 6, overdue_amt="100"),
            make_loan_row("older", "2023-08-01", 5, overdue_amt="100"),
            make_loan_row("older", "2023-09-01", 6),
            make_loan_row("repeats", "2023-09-01", 6),
            make_loan_row("repeats", "2023-09-01", 6, overdue_amt="100"),
        ],
        "clickstream_feed": [
            *(
                make_customer_row("same_month", f"1/{month}/2023", fe_1=str(month))
                for month in (2, 3, 4)
            ),
            make_customer_row("older", "1/1/2023", fe_1="1"),
            make_customer_row("only_later", "1/4/2023", fe_1="4"),
            make_customer_row("null_measure", "1/2/2023", fe_1="2"),
            make_customer_row("null_measure", "1/3/2023"),
            *(
                make_customer_row("tied", "1/3/2023", fe_1=value)
                for value in ("-7", None, "-5")
            ),
            make_customer_row(None, "1/3/2023", fe_1="3"),
        ],
        "attribute_feed": [
            make_customer_row("same_month", "1/3/2023", age="40_"),
            make_customer_row("stale_age", "1/2/2023", age="40"),
            make_customer_row(None, "1/3/2023", age="40"),
            *[make_customer_row("repeats", "1/3/2023", age="30")] * 2,
        ],
        "financial_feed": [
            make_customer_row(
                "same_month", "1/3/2023", outstanding_debt="500", annual_income="2000"
            ),
            *[
                make_customer_row(
                    "repeats", "1/3/2023", outstanding_debt="500", annual_income="0"
                )
            ]
            * 3,
        ],
    }
    return Mart.open(spark, write_inputs(tmp_path_factory.mktemp("march"), inputs))


def test_as_of_join_selects_single_clickstream_row_per_application(march_mart):
    january = date(2023, 1, 1)
    march = date(2023, 3, 1)
    assert_rows(
        march_mart.read("application_clickstream").select(
            "loan_id", "clickstream_snapshot_date", "fe_1"
        ),
        [
            ("same_month", march, 3.0),
            ("older", january, 1.0),
            ("two_customers", january, 1.0),
            ("null_measure", march, None),
            ("tied", march, -5.0),
            *(
                (case, None, None)
                for case in ("only_later", "no_customer", "stale_age", "repeats")
            ),
        ],
    )


def test_features_join_on_snapshot_date_and_duplicate_keys_fan_out(march_mart):
    features_df = march_mart.read("feature_store")
    assert features_df.columns == list(FEATURE_STORE_SCHEMA)
    assert_rows(
        features_df.filter("age IS NOT NULL").select(
            "loan_id", "age", "debt_to_income_ratio"
        ),
        [("same_month", 40, 0.25), *[("repeats", 30, None)] * 6],
    )


def test_model_dataset_contains_only_labelled_loans(march_mart):
    assert_rows(
        march_mart.read("model_dataset").select("loan_id", "label"),
        [("same_month", 1), ("older", 0), *[("repeats", 0), ("repeats", 1)] * 6],
    )
