"""Input row builders and a dataset covering the edge cases that the feeds can contain.

All names, identity numbers and malformed strings here are synthetic test data.
"""

from __future__ import annotations

import random
from datetime import date, datetime

from loanmart.schemas import (
    ATTRIBUTES,
    CLICKSTREAM,
    FINANCIALS,
    LOANS,
    MEASURES,
    numeric_columns,
)


def make_loan_row(
    loan_id: str | None, day: str | None, mob: int | str | None, **columns: str | None
) -> dict:
    """Build a raw loan row with nothing overdue, unless overridden by ``columns``."""
    defaults = {
        "customer_id": "C1",
        "loan_start_date": "2023-01-01",
        "tenure": "10",
        "loan_amt": "1000",
    }
    amounts = {
        "due_amt": "100",
        "paid_amt": "100",
        "overdue_amt": "0",
        "balance": "500",
    }
    key = {
        "loan_id": loan_id,
        "snapshot_date": day,
        "installment_num": None if mob is None else str(mob),
    }
    return {**defaults, **amounts, **key, **columns}


def make_customer_row(
    customer_id: str | None, day: str | None, **columns: str | None
) -> dict:
    """Build a raw row for any of the three customer feeds."""
    return {"customer_id": customer_id, "snapshot_date": day, **columns}


def make_late_row(late_id: int, hour: int, row: dict) -> dict:
    """Return a raw row with late-arrival metadata added."""
    return {"late_id": late_id, "received_at": datetime(2026, 1, 1, hour), **row}


_LOAN_IDS = [
    None,
    "",
    "l1",
    "L1 ",
    "Lé",
    "L\U0001f600",
    "L\uffee",
    *(f"L{i}" for i in range(1, 14)),
]
_CUSTOMER_IDS = [
    None,
    "",
    "c1",
    "C1 ",
    "Cé",
    "C\U0001f600",
    "C\uffee",
    "C|",
    "C1",
    "C1",
    "C1",
    "C2",
    "C3",
    "C4",
    "C5",
]
_MONTHS = [(2023, month) for month in (1, 2, 3, 4, 7, 8, 9, 12)] + [
    (2024, month) for month in (1, 2, 3, 6, 7, 12)
]
_MONTHS += [
    (2022, 12),
    (2025, 1),
    (2025, 2),
    (2025, 7),
    (2025, 10),
    (2025, 11),
    (2025, 12),
]
_BAD_DATES = [
    None,
    "",
    " ",
    "2023-02-30",
    "2023-3-1",
    "2023-03-15",
    "2023-03-01 ",
    "2023-03-01\n",
    "0000-01-01",
]
_BAD_DATES += [
    "31/2/2023",
    "1/3/23",
    "15/3/2023",
    " 1/3/2023",
    "001/3/2023",
    "1/13/2023",
    "١/٣/٢٠٢٣",
]
_BAD_DATES += ["2023-03-01"]  # Valid for loans, but not for the other feeds.
_EDGE_CASE_NUMBERS = [
    None,
    "",
    " ",
    "n/a",
    "NaN",
    "Infinity",
    "1,250.00",
    "1e40",
    "1f",
    "0x10",
    "1e2",
    " 7 ",
    "\t7\n",
]
_EDGE_CASE_NUMBERS += [
    "+3",
    "-0",
    "3.7",
    "3.",
    ".5",
    "-3",
    "40_",
    "__40__",
    "____",
    "_",
    "99999999999",
    "007",
    "0",
]
_EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " padded ",
    'say "so", then',
    "back\\slash\\",
    "two\nlines",
    "cr\r",
    "#",
    "Zoë",
    "NULL",
]
_SSNS = [
    None,
    "000-00-0000",
    "***-**-****",
    "900-00-0001 ",
    *(f"900-00-{i:04}" for i in range(120)),
]
_LOAN_TYPES = [
    None,
    ",",
    "and ",
    "and and X",
    " Car Loan, and AND Home and Garden ,car loan",
    "ÉCOLE, And Study Loan",
]
_HISTORY_AGES = [
    None,
    "10 Years and 9 Months",
    "1 Year and 2 Months",
    "3\tYears 4  Months",
    "999999999 Years 1 Months",
]

_FILES = [
    ("attributes", ""),
    ("attributes", "\ufeff"),
    ("attributes", " \r\n\n"),
    ("attributes", "customer_id,name,age,ssn,occupation,snapshot_date"),
    (
        "attributes",
        '\ufeffSNAPSHOT_DATE,Name,"customer_id",name\r\n1/2/2023,"Doe, ""J""",C1,x\r\n  \r\n,"",\\\rC2\n',
    ),
    ("attributes", "age,customer_id\n007,C1,surplus\n99999999999, C2 \n"),
    ("attributes", "age,customer_id\n007,C1,surplus\n99999999999, C2 \n"),
    ("loans", "age,customer_id\n007,C1,surplus\n99999999999, C2 \n"),
    (
        "loans",
        "loan_id,snapshot_date,balance\nL1,2023-03-01, 1e3 \nL2,2023-03-02,NaN\n",
    ),
    (
        "financials",
        "branch_code,Annual_Income,snapshot_date\n007,520.5_,1/3/2023\n008,__1__,01/03/2023\n9,1,2/3/2023",
    ),
    ("clickstream", "fe_2,snapshot_date\n1,1/1/2025\n2,1/12/2024\n"),
    ("Loans", "b,a,B\n1,2023-02-30,3\n"),
]

_REQUESTS = [
    ("loans", date(2023, 5, 20), date(2023, 5, 3)),
    ("loans", date(2023, 5, 20), date(2023, 4, 30)),
    ("clickstream", date(2022, 11, 2), date(9999, 12, 31)),
    ("attributes", date(2026, 1, 1), date(2026, 5, 1)),
    ("financials", None, date(2023, 5, 1)),
    ("financials", date(2023, 5, 1), None),
    ("Loans", date(2023, 1, 1), date(2023, 2, 1)),
    (None, date(2023, 1, 1), date(2023, 2, 1)),
]


class _RowFactory(random.Random):
    """Generates random rows from a small pool of IDs and months to force key collisions."""

    def mostly(self, default: object, edge_cases: list) -> str | None:
        return self.choice(edge_cases) if self.random() < 0.12 else str(default)

    def numbers(self, names: list[str]) -> dict:
        return {
            name: self.mostly(self.randrange(4), _EDGE_CASE_NUMBERS) for name in names
        }

    def loan(self) -> dict:
        year, month = self.choice(_MONTHS)
        return make_loan_row(
            self.choice(_LOAN_IDS),
            self.mostly(date(year, month, 1), _BAD_DATES),
            self.mostly(self.choice([0, 0, 1, 2, 3, 6, 6, 9, 12]), _EDGE_CASE_NUMBERS),
            customer_id=self.choice(_CUSTOMER_IDS),
            loan_start_date=self.mostly(date(year - 1, month, 17), _BAD_DATES),
            due_amt=self.mostly(
                self.choice([0, 100, 100, 100.125]), _EDGE_CASE_NUMBERS
            ),
            paid_amt=self.mostly(self.choice([0, 50, 100, 250]), _EDGE_CASE_NUMBERS),
            overdue_amt=self.mostly(
                self.choice([-150, 0, 0, 100, 101, 400]), _EDGE_CASE_NUMBERS
            ),
            balance=self.mostly(
                self.choice([-0.125, 0.125, 500, 400]), _EDGE_CASE_NUMBERS
            ),
        )

    def customer(self, **columns: str | None) -> dict:
        year, month = self.choice(_MONTHS)
        day = self.mostly(
            self.choice([f"1/{month}/{year}", f"01/{month:02}/{year}"]), _BAD_DATES
        )
        return make_customer_row(self.choice(_CUSTOMER_IDS), day, **columns)

    def attributes(self) -> dict:
        return self.customer(
            name=self.choice(_EDGE_CASE_TEXTS),
            age=self.choice([*_EDGE_CASE_NUMBERS, "1", "35", "120", "121"]),
            ssn=self.choice(_SSNS[:4] if self.random() < 0.7 else _SSNS),
            occupation=self.choice([*_EDGE_CASE_TEXTS, "___", " _ ", "Media_Manager"]),
        )

    def financials(self) -> dict:
        return self.customer(
            **self.numbers(numeric_columns(FINANCIALS.schema)),
            type_of_loan=self.choice(_LOAN_TYPES),
            credit_history_age=self.choice(_HISTORY_AGES),
            credit_mix=self.choice([None, "_", " _ ", "__", " ", "Good"]),
            payment_of_min_amount=self.choice([None, " NM ", "nm", "Yes"]),
            payment_behaviour=self.choice([*_EDGE_CASE_TEXTS, "!@9#%8"]),
        )

    def clicks(self) -> dict:
        return self.customer(**self.numbers(MEASURES))

    def late(self, rows: list[dict]) -> list[dict]:
        """Add late-arrival metadata and duplicate every fifth row to simulate redelivery."""
        late_rows = [
            make_late_row(10**9 + i, self.randrange(3), row)
            for i, row in enumerate(rows)
        ]
        return late_rows + late_rows[::5]


def _build_edge_case_rows() -> dict[str, list[dict]]:
    factory = _RowFactory(0)
    feeds = {
        LOANS.table: [factory.loan() for _ in range(700)],
        ATTRIBUTES.table: [factory.attributes() for _ in range(200)],
        FINANCIALS.table: [factory.financials() for _ in range(200)],
        CLICKSTREAM.table: [factory.clicks() for _ in range(150)],
    }
    return {
        **{table: rows + rows[::20] for table, rows in feeds.items()},
        "loan_late_rows": factory.late([factory.loan() for _ in range(150)]),
        "clickstream_late_rows": factory.late([factory.clicks() for _ in range(30)]),
        "feed_files": [
            {"file_id": 10**9 + i, "feed": feed, "content": text}
            for i, (feed, text) in enumerate(_FILES)
        ],
        "backfill_requests": [
            {
                "request_id": 10**9 + i,
                "feed": feed,
                "start_date": start,
                "end_date": end,
            }
            for i, (feed, start, end) in enumerate(_REQUESTS)
        ],
    }


EDGE_CASE_ROWS = _build_edge_case_rows()
