"""Tests for column expressions against known values and Python reference implementations. Malformed inputs are synthetic."""

from __future__ import annotations

import random
import re
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from loanmart.functions import cleaning
from loanmart.functions.dates import (
    DateFormat,
    matches_any_date,
    month_sequence,
    parse_date,
)
from loanmart.functions.delinquency import arrears_bucket
from loanmart.functions.numbers import to_cents, parse_float, parse_int, safe_divide
from loanmart.settings import month_starts
from loanmart.sources.scratch import create_local_df

pytestmark = pytest.mark.usefixtures("any_mode")

_WHITE_SPACE = " \t\n\x0b\x0c\r"
_EDGE_NUMBERS = [
    "2147483647",
    "2147483647.9",
    "2147483648",
    "-2147483648",
    "-2147483649",
    "3.4028235e38",
    "3.5e38",
]
_EDGE_NUMBERS += [
    "-1e39",
    "1e-60",
    "NaN",
    "-Infinity",
    "inf",
    "0x1p3",
    "0X1P3",
    "1d",
    "1F",
    "1f ",
    "٣",
    "1" * 400,
]


def evaluate_expression(spark, expression, values, data_type="STRING") -> dict:
    """Evaluate an expression over column ``x`` using Spark codegen and map each input value to its result."""
    df = create_local_df(
        spark, [[value] for value in values], {"x": data_type}
    ).repartition(1)
    return dict(df.select("x", expression).collect())


def generate_numeric_strings() -> set[str]:
    rng = random.Random(1)
    alphabet = "0011223399..+-eE _,xfd\t\n\x01\xa0"
    return {
        *_EDGE_NUMBERS,
        *("".join(rng.choices(alphabet, k=rng.randrange(6))) for _ in range(8000)),
    }


def plain_int(text: str) -> int | None:
    match = re.fullmatch(r"([+-]?[0-9]+)(\.[0-9]*)?", text.strip(_WHITE_SPACE))
    return int(match[1]) if match and -(2**31) <= int(match[1]) < 2**31 else None


def plain_float(text: str) -> float | None:
    if not re.fullmatch(
        r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text.strip(_WHITE_SPACE)
    ):
        return None
    with np.errstate(over="ignore"):
        value = np.float32(float(text))
    return float(value) if np.isfinite(value) else None


@pytest.mark.parametrize(
    ("parse", "plain"), [(parse_int, plain_int), (parse_float, plain_float)]
)
def test_numeric_parsing_matches_python_reference(spark, parse, plain):
    inputs = generate_numeric_strings()
    assert evaluate_expression(spark, parse("x"), [None, *inputs]) == {
        None: None,
        **{text: plain(text) for text in inputs},
    }


@pytest.mark.parametrize(
    ("date_format", "shape", "layout"),
    [
        (DateFormat.ISO, r"\d{4}-\d\d-\d\d", "%Y-%m-%d"),
        (DateFormat.DAY_FIRST, r"\d\d?/\d\d?/\d{4}", "%d/%m/%Y"),
    ],
)
def test_date_parsing_requires_valid_date_and_exact_format(
    spark, date_format, shape, layout
):
    def parse_with_python(text):
        try:
            return (
                datetime.strptime(text, layout).date()
                if re.fullmatch(shape, text)
                else None
            )
        except ValueError:
            return None

    inputs = [
        template.format(year=year, month=month, day=day)
        for template in (
            "{year}-{month}-{day}",
            "{day}/{month}/{year}",
            "{day}/{month}/{year}\n",
            "{year}-{month}-{day}T",
        )
        for year in ("2023", "2024", "23", "0000", "02023")
        for month in ("2", "02", "12", "13", "00")
        for day in ("1", "01", "001", "29", "31", "0")
    ]
    assert evaluate_expression(spark, parse_date("x", date_format), inputs) == {
        text: parse_with_python(text) for text in inputs
    }
    target_dates = [date(2023, 2, 1), date(2024, 12, 1)]
    assert evaluate_expression(
        spark, matches_any_date("x", date_format, target_dates), inputs
    ) == {text: parse_with_python(text) in target_dates for text in inputs}


@pytest.mark.parametrize(
    ("rule", "expected"),
    [
        (cleaning.null_if_empty, {"": None, " ": " ", None: None}),
        (cleaning.strip_underscores, {"40_": "40", "__40__": "40"}),
        (
            cleaning.clean_number_text,
            {"5.5_": "5.5", " __1__ ": None, "____": None, "___": "", "\t__1__": "\t1"},
        ),
        (
            cleaning.null_if_underscores,
            {" Writer ": "Writer", " ___ ": None, "A_B": "A_B", " ": "", "_\n": "_\n"},
        ),
        (
            lambda column: cleaning.null_if_token(column, "NM"),
            {" NM ": None, "nm": "nm", "NM\t": "NM\t"},
        ),
        (
            cleaning.duration_in_months,
            {
                "10 Years and 9 Months": 129,
                "2 Months, 1\t Years and 5 Years": 14,
                "10 Years": None,
                "1 Year and 2 Months": None,
                "1 years and 2 months": None,
                "178956970 Years and 7 Months": 2**31 - 1,
                "178956970 Years and 8 Months": None,
            },
        ),
    ],
)
def test_string_cleaning_rules(spark, rule, expected):
    assert evaluate_expression(spark, rule("x"), expected) == expected


@pytest.mark.parametrize(
    ("rule", "expected"),
    [
        (
            lambda column: cleaning.null_if_out_of_range(column, 1, 120),
            {0: None, 1: 1, 120: 120, 121: None, None: None},
        ),
        (cleaning.null_if_negative, {-1: None, 0: 0, 1495: 1495, None: None}),
        (cleaning.zero_if_negative, {-3: 0, 5: 5, None: None}),
        (
            lambda column: safe_divide(F.lit(500), column),
            {2000: 0.25, 0: None, -1: None, None: None},
        ),
        (
            arrears_bucket,
            {
                0: "current",
                29: "dpd_1_29",
                30: "dpd_30_59",
                90: "dpd_90_plus",
                None: "unknown",
            },
        ),
    ],
)
def test_numeric_rules(spark, rule, expected):
    assert evaluate_expression(spark, rule("x"), expected, "INT") == expected


def test_to_cents_rounds_half_away_from_zero(spark):
    expected = {0.125: 13, -0.125: -13, 10.25: 1025, 0.0: 0}
    assert evaluate_expression(spark, to_cents("x"), expected, "FLOAT") == expected


def test_month_sequence_returns_month_starts_and_handles_empty_range(spark):
    start_date = date(2023, 11, 20)
    end_dates = [date(2023, 10, 31), date(2023, 11, 3), date(2024, 2, 1)]
    ranges_df = create_local_df(
        spark,
        [(start_date, end_date) for end_date in end_dates],
        {"start": "DATE", "end": "DATE"},
    )
    actual = [
        months or []
        for (months,) in ranges_df.select(month_sequence("start", "end")).collect()
    ]
    assert actual == [month_starts(start_date, end_date) for end_date in end_dates]
    assert list(map(len, actual)) == [0, 1, 4]
