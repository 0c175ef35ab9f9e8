"""A test mart with three loans over four months, small enough to rebuild in every test."""

from __future__ import annotations

from datetime import date
from pathlib import Path

from pyspark.sql import SparkSession

from loanmart import Feeds, LabelDefinition, Mart, Settings
from loanmart.parallel import run_in_parallel
from loanmart.plans.catalog import TABLES
from tests.awkward_rows import make_customer_row, make_loan_row
from tests.support import assert_rows, get_data_file_mtimes, write_inputs

JANUARY, FEBRUARY, MARCH, APRIL = (date(2023, month, 1) for month in (1, 2, 3, 4))
SMALL_MART_SETTINGS = Settings(
    JANUARY,
    loans_end=APRIL,
    features_end=MARCH,
    clickstream_end=FEBRUARY,
    label=LabelDefinition(28, 1),
)

INPUTS = {
    "loan_feed": [
        make_loan_row(
            f"L{month}",
            f"2023-0{month + mob}-01",
            mob,
            overdue_amt=str(100 * mob * (month % 2)),
        )
        for month in (1, 2, 3)
        for mob in (0, 1)
    ],
    "attribute_feed": [
        make_customer_row("C1", f"1/{month}/2023", age=f"3{month}")
        for month in (1, 2, 3, 4)
    ],
    "financial_feed": [make_customer_row("C1", "1/2/2023", annual_income="5000")],
    "clickstream_feed": [
        make_customer_row("C1", f"1/{month}/2023", fe_1=str(month)) for month in (1, 3)
    ],
}


def make_small_mart(
    spark: SparkSession, base_dir: Path, **extra_rows: list[dict]
) -> Mart:
    inputs = {table: rows + extra_rows.get(table, []) for table, rows in INPUTS.items()}
    return Mart(
        Feeds(spark, write_inputs(base_dir / "feeds", inputs)),
        str(base_dir / "mart"),
        SMALL_MART_SETTINGS,
    )


def assert_equals_fresh_build(mart: Mart, feeds: Feeds | None = None) -> None:
    """Assert that the mart's tables match those recomputed from the feeds.

    Corrections are not applied to ``bronze_loans``, so that table is skipped if any exist.
    """
    expected_mart = Mart(feeds or mart.feeds, settings=mart.settings)
    table_names = [
        name
        for name in TABLES
        if name != "bronze_loans" or not mart.corrections().log().partitions()
    ]
    run_in_parallel(
        mart.spark,
        lambda name: assert_rows(mart.read(name), expected_mart.read(name)),
        table_names,
    )


def get_partition_mtimes(mart: Mart, *months: date) -> dict[str, int]:
    return {
        path: mtime
        for path, mtime in get_data_file_mtimes(mart.root).items()
        if any(str(month) in path for month in months)
    }
