"""Test the portfolio reports against hand-calculated results for a book of three loans."""

from __future__ import annotations

from datetime import date

import pytest

from loanmart import LabelDefinition, Mart, run_backfill
from loanmart.labels.alternatives import (
    build_borrower_labels,
    build_ever_default_labels,
)
from loanmart.portfolio import queries
from tests.awkward_rows import make_loan_row
from tests.support import assert_rows, write_inputs

MARCH, APRIL, MAY, JUNE, JULY = (date(2023, month, 1) for month in range(3, 8))

# Each loan originates in March with a balance of 1,000 and 100 due monthly. None marks a paid but unreported month.
PAYMENTS = {
    "cured": [100, 0, 200, 100],
    "failing": [0, 0, 0, 50],
    "patchy": [100, None, 100],
}
BORROWERS = {"cured": "C1", "failing": "C2", "patchy": "C2"}


@pytest.fixture(scope="module")
def book(tmp_path_factory) -> str:
    rows = []
    for loan_id, payments in PAYMENTS.items():
        total_paid = 0
        for mob, paid in enumerate([0, *payments]):
            total_paid += 100 if paid is None else paid
            amounts = {
                "due_amt": 100 * (mob > 0),
                "paid_amt": paid,
                "overdue_amt": 100 * mob - total_paid,
            }
            fields = {
                name: str(amount)
                for name, amount in {**amounts, "balance": 1000 - total_paid}.items()
            }
            if paid is not None:
                rows.append(
                    make_loan_row(
                        loan_id,
                        f"2023-0{3 + mob}-01",
                        mob,
                        customer_id=BORROWERS[loan_id],
                        **fields,
                    )
                )
    return write_inputs(tmp_path_factory.mktemp("book"), {"loan_feed": rows + rows[:3]})


def test_missing_month_is_reported_as_gap_and_ledger_still_reconciles(spark, book):
    assert_rows(queries.loan_history_gaps(spark, book), [("patchy", MAY, MAY, 1)])
    assert queries.ledger_reconciliation(spark, book).isEmpty()


def test_delinquency_spells_include_cured_and_open_spells(spark, book):
    assert_rows(
        queries.delinquency_spells(spark, book),
        [
            ("cured", MAY, MAY, 1, 1, 100.0, 30, True),
            ("failing", APRIL, JULY, 1, 4, 350.0, 122, False),
        ],
    )


def test_payments_are_allocated_fifo(spark, book):
    overdue_df = (
        queries.dpd_from_payments(spark, book).filter("payment_dpd > 0").drop("dpd")
    )
    failing_dpd = zip((APRIL, MAY, JUNE, JULY), (31, 61, 92, 122), strict=True)
    assert_rows(
        overdue_df,
        [
            ("cured", MAY, MAY, 30, True),
            *(("failing", day, APRIL, dpd, True) for day, dpd in failing_dpd),
        ],
    )


def test_roll_rates_exclude_months_not_yet_backfilled(spark, book):
    mart = Mart.temporary(spark, book, ["silver_loans"])
    run_backfill(mart, [MARCH, APRIL])
    assert_rows(
        queries.roll_rates(spark, mart.root),
        [
            (MARCH, "current", "current", 2, 2000.0, 2 / 3),
            (MARCH, "current", "dpd_30_59", 1, 1000.0, 1 / 3),
        ],
    )


def test_survival_curve_accounts_for_censoring(spark, book):
    expected = [
        (1, 3, 1, 0, 1 / 3, 2 / 3),
        (2, 2, 1, 0, 0.5, 1 / 3),
        (3, 1, 0, 1, 0.0, 1 / 3),
    ]
    assert_rows(queries.default_survival(spark, book), expected)


def test_vintage_curves_count_cured_loans_as_ever_defaulted(spark, book):
    curve = queries.vintage_curves(spark, book).select(
        "mob", "loans_reported", "loans_in_default", "ever_defaulted"
    )
    assert_rows(curve, [(1, 3, 1, 1), (2, 2, 2, 2), (3, 3, 1, 2), (4, 2, 1, 2)])


def test_expected_credit_loss_uses_observed_transition_rates(spark, book):
    # Of five transitions from current, two stay current, one cures after two months and one defaults after three.
    default_probs = [0.0, 0.0, 0.0]
    while len(default_probs) <= 7:
        default_probs.append(0.4 * default_probs[-1] + 0.2 * default_probs[-2] + 0.2)
    allowances = queries.expected_credit_loss(spark, book, JUNE, loss_rate=0.5)
    assert_rows(
        allowances.select("loan_id", "stage", "horizon_months", "expected_loss"),
        [
            ("failing", 3, 7, 500.0),
            *(
                (loan_id, 1, 7, default_probs[7] * 350)
                for loan_id in ("cured", "patchy")
            ),
        ],
    )


def test_alternative_labels_capture_cured_defaults_and_cross_defaults(spark, book):
    loan_months = queries.loan_months(spark, book)
    label_definition = LabelDefinition(30, 3)
    assert_rows(
        build_ever_default_labels(loan_months, label_definition).select(
            "loan_id", "point_label", "ever_label"
        ),
        [("cured", 0, 1), ("failing", 1, 1), ("patchy", 0, 0)],
    )
    assert_rows(
        build_borrower_labels(loan_months, label_definition).select(
            "loan_id", "loan_label", "borrower_label"
        ),
        [("cured", 0, 0), ("failing", 1, 1), ("patchy", 0, 1)],
    )
