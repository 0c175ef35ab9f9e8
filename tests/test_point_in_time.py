"""Test point-in-time correctness: features must not change when data for later months is added."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from loanmart import Mart, Settings
from loanmart.features import history
from loanmart.portfolio.histories import deduplicate_loan_months
from tests.support import assert_rows

TODAY = date(2024, 2, 1)


def feature_store(mart):
    return mart.read("feature_store").withColumnRenamed(
        "feature_snapshot_date", "snapshot_date"
    )


def latest_financials(mart):
    return history.join_latest_financials(
        mart.applications(), mart.read("silver_financials")
    )


def trailing_clickstream(mart):
    return history.join_trailing_clickstream(
        mart.applications(), mart.read("silver_clickstream")
    )


def prior_borrowing(mart):
    return history.join_borrowing_history(
        mart.applications(), deduplicate_loan_months(mart.read("silver_loans")), 30
    )


def repayment_behaviour(mart):
    return history.compute_repayment_behaviour(
        deduplicate_loan_months(mart.read("silver_loans"))
    )


@pytest.mark.parametrize(
    "features",
    [
        feature_store,
        latest_financials,
        trailing_clickstream,
        prior_borrowing,
        repayment_behaviour,
    ],
)
def test_features_are_unaffected_by_future_data(stored_mart, features):
    as_of_mart = Mart(
        stored_mart.feeds,
        settings=Settings(stored_mart.settings.start, TODAY, TODAY, TODAY),
    )
    expected = features(as_of_mart).collect()
    assert expected
    assert_rows(features(stored_mart).filter(F.col("snapshot_date") <= TODAY), expected)
