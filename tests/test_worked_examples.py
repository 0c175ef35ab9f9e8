"""Test reports on small inputs against hand-calculated results. All customers and files are synthetic."""

from __future__ import annotations

from datetime import date

import pytest

from loanmart.registry import QUERIES
from tests.awkward_rows import make_customer_row, make_loan_row, make_late_row
from tests.support import assert_rows, write_inputs

JANUARY, FEBRUARY, MARCH, APRIL, MAY, JUNE, JULY, AUGUST = (
    date(2023, month, 1) for month in range(1, 9)
)


@pytest.fixture
def run(spark, tmp_path):
    return lambda name, *args, **tables: QUERIES[name](
        spark, write_inputs(tmp_path / name, tables), *args
    )


def loan(loan_id, month, mob, customer_id="C1", **amounts):
    return make_loan_row(
        loan_id,
        str(month),
        mob,
        customer_id=customer_id,
        **{name: str(x) for name, x in amounts.items()},
    )


def monthly_customer_row(customer_id, month, **columns):
    return make_customer_row(customer_id, f"1/{month.month}/{month.year}", **columns)


def csv_file_rows(*contents):
    return [
        {"file_id": file_id, "feed": "attributes", "content": text}
        for file_id, text in enumerate(contents, 1)
    ]


def ledger_entry_row(entry_id, loan_id, entry_date, entry_type, amount_cents):
    return {
        "entry_id": entry_id,
        "loan_id": loan_id,
        "entry_date": entry_date,
        "entry_type": entry_type,
        "amount_cents": amount_cents,
    }


def test_csv_type_inference(run):
    files = csv_file_rows(
        "A,b,c\n007,1,2023-02-28\n-1,3000000000,\n",
        "a,B,c\n+5, 1e3 ,2023-02-30\n,NaN,",
        "a\n",
        "",
    )
    expected = [
        ("a", "int", 2, 1),
        ("a", "string", 1, 3),
        ("b", "bigint", 1, 1),
        ("b", "double", 1, 2),
    ]
    expected += [("c", "date", 1, 1), ("c", "string", 1, 2)]
    assert_rows(run("csv_type_inference", feed_files=files).drop("feed"), expected)


def test_csv_file_validation(run):
    valid_csv = (
        "Zone,snapshot_date,occupation,ssn,age,name,customer_id\n1,2,3,4,5,6,7\n"
    )
    assert_rows(
        run(
            "csv_file_validation",
            feed_files=csv_file_rows(
                valid_csv, valid_csv, valid_csv + "1,2\n", "ssn,name,age,x,b\n"
            ),
        ).drop("feed"),
        [
            (1, 1, 0, "", "zone", None, True),
            (2, 1, 0, "", "zone", 1, True),
            (3, 2, 1, "", "zone", None, False),
            (4, 0, 0, "customer_id,occupation,snapshot_date", "b,x", None, False),
        ],
    )


def test_source_schema_evolution(run):
    csv_with_zone = "snapshot_date,Zone\n1/1/2023,007\n1/1/2023,007\n2/1/2023,x"
    files = csv_file_rows(csv_with_zone, "snapshot_date\n1/1/2023", "a.`b`,,age")
    expected_counts = [
        (JANUARY, "zone", "007", 2),
        (JANUARY, "zone", None, 1),
        (JANUARY, "a.`b`", None, 3),
    ]
    assert_rows(
        run("source_schema_evolution", feed_files=files),
        [
            (f"{layer}_attributes", *row)
            for layer in ("bronze", "silver")
            for row in expected_counts
        ],
    )


def test_cleaning_audit(run):
    raw_values = [("40_", " Cook "), ("0", "___"), ("x", None)]
    attributes = [
        monthly_customer_row("C1", MAY, age=age, occupation=occupation)
        for age, occupation in raw_values
    ]
    financials = [
        monthly_customer_row("C1", MAY, delay_from_due_date=days, credit_mix="_")
        for days in ("-3", "__9__")
    ]
    audit_df = run(
        "cleaning_audit", attribute_feed=attributes, financial_feed=financials
    ).drop("snapshot_date")
    assert_rows(
        audit_df.filter(
            "column_name IN ('age', 'occupation', 'delay_from_due_date', 'credit_mix', 'num_of_loan')"
        ),
        [("age", outcome, 1) for outcome in ("kept", "out_of_range", "unreadable")]
        + [("occupation", outcome, 1) for outcome in ("kept", "placeholder", "missing")]
        + [
            ("delay_from_due_date", outcome, 1)
            for outcome in ("floored", "placeholder")
        ]
        + [("credit_mix", "placeholder", 2), ("num_of_loan", "missing", 2)],
    )


def test_duplicate_keys(run):
    loans = [
        loan("A", MAY, 1),
        loan("A", MAY, 1),
        loan("A", MAY, 2),
        loan("a", MAY, 1),
        *[loan(None, MAY, 1)] * 2,
    ]
    attributes = [
        monthly_customer_row("C1", MAY, age="40"),
        monthly_customer_row("C1", MAY, age="40_"),
        monthly_customer_row("C1", JUNE),
    ]
    assert_rows(
        run("duplicate_keys", loan_feed=loans, attribute_feed=attributes),
        [("silver_loans", "A", MAY, 3, 2), ("silver_attributes", "C1", MAY, 2, 1)],
    )


def test_feature_coverage(run):
    applications = [
        loan("A", FEBRUARY, 0),
        loan("B", FEBRUARY, 0, "C2"),
        loan("C", FEBRUARY, 0, None),
    ]
    coverage_df = run(
        "feature_coverage",
        loan_feed=[*applications, loan("A", AUGUST, 6)],
        attribute_feed=[
            *[monthly_customer_row("C1", FEBRUARY)] * 2,
            monthly_customer_row("C2", JANUARY),
            monthly_customer_row(None, FEBRUARY),
        ],
        financial_feed=[
            *[monthly_customer_row("C1", FEBRUARY)] * 3,
            monthly_customer_row("C2", FEBRUARY),
        ],
        clickstream_feed=[
            monthly_customer_row("C1", FEBRUARY),
            monthly_customer_row("C2", JANUARY),
            monthly_customer_row("C2", MARCH),
        ],
    )
    assert_rows(coverage_df, [(FEBRUARY, 3, 1, 2, 1, 1, 1, 1, 2 * 3 + 1 + 1)])


def test_unlabelled_applications(run):
    loans = [
        loan(loan_id, JANUARY, 0) for loan_id in ("labelled", "young", "skipped", None)
    ]
    loans += [
        loan("labelled", JULY, 6),
        loan("young", MARCH, 2),
        loan("skipped", AUGUST, 7),
        loan(None, JULY, 6),
    ]
    assert_rows(
        run("unlabelled_applications", loan_feed=loans).drop("snapshot_date"),
        [
            ("young", 2, MARCH, "not_reached"),
            ("skipped", 7, AUGUST, "month_missing"),
            (None, None, None, "no_loan_id"),
        ],
    )


def test_label_restatement(run):
    corrections = [loan("flipped", JULY, 6, overdue_amt=100), loan("removed", JULY, 5)]
    corrections += [loan("added", JULY, 6), loan("same", JULY, 6)]
    late_rows = [
        make_late_row(index, 9, row) for index, row in enumerate(corrections)
    ] + [make_late_row(9, 8, loan("same", JULY, 5))]
    loans = [loan(loan_id, JULY, 6) for loan_id in ("flipped", "removed", "same")]
    assert_rows(
        run("label_restatement", loan_feed=loans, loan_late_rows=late_rows).drop(
            "snapshot_date"
        ),
        [
            ("flipped", 0, 1, "flipped"),
            ("removed", 0, None, "removed"),
            ("added", None, 0, "added"),
        ],
    )


def test_loan_type_default_rates(run):
    loans = [loan(loan_id, JANUARY, 0, loan_id) for loan_id in "ABC"]
    loans += [
        loan(loan_id, JULY, 6, loan_id, overdue_amt=100 * (loan_id == "A"))
        for loan_id in "ABC"
    ]
    loan_types = {"A": "Car, CAR, and Home and Garden", "B": "car,"}
    financials = [
        monthly_customer_row(customer_id, JANUARY, type_of_loan=text)
        for customer_id, text in loan_types.items()
    ]
    assert_rows(
        run("loan_type_default_rates", loan_feed=loans, financial_feed=financials * 2),
        [("car", 2, 1, 0.5), ("home and garden", 1, 1, 1.0), (None, 1, 0, 0.0)],
    )


def test_top_exposures(run):
    balances = [
        ("A", "C3", 20.125),
        ("B", "C3", 29.87),
        ("C", "C2", 10),
        ("D", "C1", 10),
        ("E", None, 130),
    ]
    loans = [
        loan(loan_id, MAY, 1, customer_id, balance=balance)
        for loan_id, customer_id, balance in balances
    ]
    expected = [(MAY, 1, "C3", 2, 5000, 0.25), (MAY, 2, "C1", 1, 1000, 0.05)]
    assert_rows(run("top_exposures", 2, loan_feed=loans * 2), expected)


def test_prior_loan_features(run):
    loans = [
        loan("A", JANUARY, 0),
        loan("A", FEBRUARY, 1, overdue_amt=100, balance=900),
        loan("B", MARCH, 0),
    ]
    loans += [
        loan("A", MARCH, 2, overdue_amt=200),
        loan("C", MAY, 0),
        loan("D", MAY, 0, None),
    ]
    assert_rows(
        run("prior_loan_features", loan_feed=loans).drop(
            "customer_id", "snapshot_date"
        ),
        [
            ("A", 0, 0, None, 0, 0),
            ("B", 1, 1, 31, 900, 100),
            ("C", 2, 1, 59, 0, 0),
            ("D", 0, 0, None, 0, 0),
        ],
    )


@pytest.mark.parametrize(("months", "summary"), [(6, (4, 2, 4.0)), (100, (5, 3, 28.0))])
def test_clickstream_trailing_features(run, months, summary):
    values = [
        (JANUARY, "100"),
        (FEBRUARY, "2"),
        (FEBRUARY, "2"),
        (JULY, "8"),
        (JULY, None),
        (AUGUST, "100"),
    ]
    clicks = [
        monthly_customer_row(customer_id, month, fe_1=value)
        for customer_id in ("C1", None)
        for month, value in values
    ]
    loans = [loan("A", JULY, 0), loan("B", JULY, 0, None), loan("C", JULY, 0, "C2")]
    result_df = run(
        "clickstream_trailing_features",
        months,
        loan_feed=loans * 2,
        clickstream_feed=clicks,
    )
    assert_rows(
        result_df.select("loan_id", "click_rows", "months_seen", "mean_fe_1"),
        [("A", *summary), ("B", 0, 0, None), ("C", 0, 0, None)],
    )


def test_occupation_history(run):
    occupations = [
        (JANUARY, "Cook"),
        (FEBRUARY, "___"),
        (MARCH, "COOK "),
        (APRIL, "Pilot"),
        (JUNE, "cook"),
    ]
    assert_rows(
        run(
            "occupation_history",
            attribute_feed=[
                monthly_customer_row("C1", month, occupation=occupation)
                for month, occupation in occupations
            ],
        ),
        [
            ("C1", "cook", JANUARY, APRIL),
            ("C1", "pilot", APRIL, JUNE),
            ("C1", "cook", JUNE, None),
        ],
    )


def test_ledger_reconciliation(run):
    loans = [
        loan("A", MAY, 1, balance=500),
        loan("A", JUNE, 2, paid_amt=40, balance=400),
    ]
    loans.append(loan("A", JULY, 4, balance=300.04))
    assert_rows(
        run("ledger_reconciliation", loan_feed=loans).drop("loan_id"),
        [
            (JUNE, "balance", 460.0, 400.0),
            (JUNE, "overdue_amt", 60.0, 0.0),
            (JULY, "mob", 3.0, 4.0),
        ],
    )


def test_loss_given_default(run):
    loan_ids = ("lost", "repaid", "open")
    post_default_date = date(2023, 6, 15)
    loans = [
        loan(loan_id, MAY, 4, overdue_amt=400, balance=500) for loan_id in loan_ids
    ] + [loan("good", MAY, 4)]
    loans += [loan(loan_id, JUNE, 5, balance=400) for loan_id in loan_ids]
    entries = [
        *[ledger_entry_row(1, "lost", post_default_date, "recovery", 10_000)] * 2,
        ledger_entry_row(2, "lost", JULY, "write_off", 30_000),
    ]
    entries += [
        ledger_entry_row(3, "repaid", MAY, "recovery", 45_000),
        ledger_entry_row(4, "repaid", post_default_date, "legal_fee", 5),
    ]
    entries += [
        ledger_entry_row(5, "open", date(2023, 4, 30), "recovery", 7),
        ledger_entry_row(6, "open", date(2023, 7, 2), "write_off", 7),
    ]
    assert_rows(
        run("loss_given_default", JULY, loan_feed=loans, loan_recoveries=entries),
        [
            ("lost", MAY, 50_000, 40_000, 10_000, 30_000, "written_off", 30_000, 0.6),
            ("repaid", MAY, 50_000, 40_000, 45_000, 0, "repaid", 0, 0.0),
            ("open", MAY, 50_000, 40_000, 0, 0, "open", None, None),
        ],
    )


def test_expected_credit_loss_uses_lifetime_horizon_and_excludes_maturity_from_exits(
    run,
):
    # Of 200 loans one month in arrears, one defaults. Another 50 mature, which does not count as a state transition.
    loans = [
        loan(str(index), MAY, 1, overdue_amt=100, tenure=1 if index >= 200 else 1002)
        for index in range(250)
    ]
    loans += [
        loan(str(index), JUNE, 2, overdue_amt=100 if index else 300, tenure=1002)
        for index in range(200)
    ]
    allowances_df = run("expected_credit_loss", JUNE, loan_feed=loans)
    probabilities_df = allowances_df.select(
        "stage", "horizon_months", "default_probability"
    )
    assert_rows(
        probabilities_df.distinct(), [(2, 1000, 1 - 0.995**1000), (3, 1000, 1.0)]
    )


def test_credit_loss_backtest(run):
    # Half of the current loans default in a month. Of the two left in June, one defaults within the horizon and one after it.
    arrears = {"A": (0, 300), "B": (0, 300), "C": (0, 0, 300), "D": (0, 0, 0, 300)}
    loans = [
        loan(loan_id, date(2023, 5 + mob, 1), mob, overdue_amt=overdue, tenure=2)
        for loan_id in arrears
        for mob, overdue in enumerate(arrears[loan_id])
    ]
    entries = [
        ledger_entry_row(1, "C", AUGUST, "write_off", 1),
        ledger_entry_row(2, "C", AUGUST, "recovery", 20_000),
    ]
    assert_rows(
        run("credit_loss_backtest", [JUNE], loan_feed=loans, loan_recoveries=entries),
        [
            (JUNE, 1, 2, 1.0, 1, 0, 0.45 * 500, 300.0, 0),
            (JUNE, 3, 2, 2.0, 2, 0, 0.45 * 1000, 0.0, 2),
        ],
    )
