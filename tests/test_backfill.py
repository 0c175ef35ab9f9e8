"""Tests for building a stored mart: backfills, monthly runs, failure recovery and late-arriving rows."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql import functions as F

from loanmart import (
    Feeds,
    Mart,
    correct_loans,
    refresh_clickstream,
    rerun_late_months,
    resume_backfill,
    run_backfill,
    run_month,
)
from loanmart.plans.catalog import TABLES
from loanmart.schemas import CLICKSTREAM, LOANS
from loanmart.sources.tables import IncompleteTableError, PartitionedTable
from tests.awkward_rows import make_customer_row, make_loan_row, make_late_row
from tests.small_mart import (
    APRIL,
    FEBRUARY,
    INPUTS,
    JANUARY,
    MARCH,
    SMALL_MART_SETTINGS,
    assert_equals_fresh_build,
    get_partition_mtimes,
    make_small_mart,
)
from tests.support import (
    assert_rows,
    get_data_file_mtimes,
    make_dataframe,
    get_query_plan,
    write_inputs,
)


@pytest.fixture
def mart(spark, tmp_path):
    return make_small_mart(spark, tmp_path)


def test_monthly_runs_match_backfill_without_rewriting_earlier_partitions(mart):
    run_backfill(mart, [JANUARY, FEBRUARY])
    mtimes_before = get_partition_mtimes(mart, JANUARY, FEBRUARY)
    reopened_mart = Mart.open(mart.spark, mart.root)
    assert reopened_mart.settings == SMALL_MART_SETTINGS

    row_counts = run_month(reopened_mart, MARCH)
    assert (row_counts["silver_loans"], row_counts["silver_clickstream"]) == (
        {MARCH: 2},
        {},
    )
    assert run_month(reopened_mart, APRIL) == run_month(reopened_mart, APRIL)
    assert get_partition_mtimes(mart, JANUARY, FEBRUARY) == mtimes_before
    assert_equals_fresh_build(mart)
    assert_rows(
        mart.read("model_dataset").select(
            "loan_id", "clickstream_snapshot_date", "age", "label"
        ),
        [("L1", JANUARY, 31, 1), ("L2", JANUARY, 32, 0), ("L3", JANUARY, 33, 1)],
    )


def test_resume_finishes_interrupted_backfill_and_skips_completed_tables(
    mart, monkeypatch
):
    original_overwrite = PartitionedTable._overwrite

    def fail_on_silver_attributes(table, df, partitions):
        if not table.path.endswith("silver/attributes"):
            return original_overwrite(table, df, partitions)
        original_overwrite(table, df.unionAll(df), partitions[:1])
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(PartitionedTable, "_overwrite", fail_on_silver_attributes)
        run_backfill(mart)
    with pytest.raises(IncompleteTableError):
        mart.read("silver_attributes")
    completed_mtimes = {
        path: mtime
        for path, mtime in get_data_file_mtimes(mart.root).items()
        if "silver/attributes" not in path
    }

    assert set(resume_backfill(mart.spark, mart.root)) == {
        "silver_attributes",
        "feature_store",
        "model_dataset",
    }
    assert completed_mtimes.items() <= get_data_file_mtimes(mart.root).items()
    assert resume_backfill(mart.spark, mart.root) == {}
    assert_equals_fresh_build(mart)


def test_partitions_feed_by_month_without_shuffle(mart, monkeypatch):
    plans = []
    original_overwrite = PartitionedTable._overwrite

    def spy_overwrite(table, df, partitions):
        plans.append(get_query_plan(df))
        return original_overwrite(table, df, partitions)

    monkeypatch.setattr(PartitionedTable, "_overwrite", spy_overwrite)
    assert mart.build("bronze_loans") == {JANUARY: 1, FEBRUARY: 2, MARCH: 2, APRIL: 1}
    (plan,) = plans
    assert "Exchange" not in plan


def test_build_fails_when_upstream_tables_are_missing(mart):
    with pytest.raises(IncompleteTableError, match="bronze/loans"):
        mart.build("silver_loans", [MARCH])
    with pytest.raises(IncompleteTableError, match="silver/clickstream"):
        replace(mart, stored=["silver_clickstream", "application_clickstream"]).build(
            "application_clickstream"
        )


def test_supports_custom_table_locations(mart, tmp_path):
    labels_dir = tmp_path / "labels"
    run_backfill(
        replace(mart, stored=["label_store"], folders={"label_store": str(labels_dir)})
    )
    assert get_data_file_mtimes(labels_dir) and not get_data_file_mtimes(mart.root)
    assert Mart.open(mart.spark, mart.root).read("label_store").count() == 3


def test_extra_source_columns_propagate_to_silver_but_not_feature_store(
    spark, mart, tmp_path
):
    csv_path = tmp_path / "export.csv"
    csv_path.write_text(
        "Branch Code,Unwanted,Customer_ID,Annual_Income,snapshot_date\n007,x,C1,5000_,1/2/2023\n"
    )
    feeds = replace(
        mart.feeds,
        csv_paths={"financials": str(csv_path)},
        extra_columns={"financials": ["Branch Code"]},
    )
    run_backfill(
        replace(mart, feeds=feeds, stored=["bronze_financials", "silver_financials"])
    )

    reopened_mart = Mart.open(spark, mart.root)
    assert reopened_mart.read("silver_financials").columns == [
        *TABLES["silver_financials"].schema,
        "branch code",
    ]
    assert_rows(
        reopened_mart.read("silver_financials").select("annual_income", "branch code"),
        [(5000.0, "007")],
    )
    assert reopened_mart.read("feature_store").columns == list(
        TABLES["feature_store"].schema
    )


def test_schema_evolution_preserves_undeclared_source_columns(spark, mart, tmp_path):
    special_char_column = 'Odd, "name".x'
    loans_df = mart.feeds.table("loan_feed")
    loans_df.filter("loan_id = 'L1'").write.parquet(f"{tmp_path}/loan_feed.parquet")
    evolved_df = loans_df.filter("loan_id = 'L2'").withColumns(
        {special_char_column: F.lit(7), "dpd": F.lit("not ours")}
    )
    evolved_df.write.parquet(f"{tmp_path}/loan_feed.parquet", mode="append")
    mart = replace(
        mart, feeds=Feeds(spark, str(tmp_path)), stored=["bronze_loans", "silver_loans"]
    )
    run_backfill(mart)
    correction_df = make_dataframe(
        spark,
        LOANS.late_schema,
        [make_late_row(1, 0, make_loan_row("L1", str(FEBRUARY), 1))],
    )
    correct_loans(mart, correction_df.withColumn("clerk", F.lit("x")))

    assert_rows(
        Mart.open(spark, mart.root)
        .read("silver_loans", [FEBRUARY])
        .select("loan_id", "dpd", f"`{special_char_column}`", "clerk"),
        [("L1", 0, None, "x"), ("L2", 0, "7", None)],
    )


def test_rejects_invalid_requests(mart):
    with pytest.raises(ValueError, match="first day"):
        run_month(mart, date(2023, 3, 15))
    with pytest.raises(ValueError, match="Unknown tables"):
        replace(mart, stored=["silver_lones"])
    with pytest.raises(FileNotFoundError):
        resume_backfill(mart.spark, mart.root)
    with pytest.raises(IncompleteTableError, match=str(MARCH)):
        correct_loans(
            mart,
            make_dataframe(
                mart.spark,
                LOANS.late_schema,
                [make_late_row(1, 0, make_loan_row("L1", str(MARCH), 2))],
            ),
        )


def test_late_loan_rows_rebuild_only_affected_months_and_persist_across_reruns(
    spark, mart, tmp_path
):
    rows = [
        make_loan_row("L2", "2023-03-01", 1, overdue_amt="100"),
        make_loan_row("L9", "2023-02-15", 0),
    ]
    late_df = make_dataframe(
        spark,
        LOANS.late_schema,
        [
            make_late_row(1, 0, rows[0]),
            make_late_row(1, 0, rows[0]),
            make_late_row(2, 0, rows[1]),
        ],
    )
    run_backfill(mart)
    mtimes_before = get_partition_mtimes(mart, JANUARY, FEBRUARY, APRIL)

    assert (
        rerun_late_months(mart, LOANS, late_df)
        == rerun_late_months(mart, LOANS, late_df)
        == [MARCH]
    )
    run_month(Mart.open(spark, mart.root), MARCH)
    assert get_partition_mtimes(mart, JANUARY, FEBRUARY, APRIL) == mtimes_before
    amended_dir = write_inputs(
        tmp_path / "amended", {**INPUTS, "loan_feed": INPUTS["loan_feed"] + rows}
    )
    assert_equals_fresh_build(mart, Feeds(spark, amended_dir))


def test_late_clickstream_updates_applications_in_later_months(spark, mart, tmp_path):
    row = make_customer_row("C1", "1/2/2023", fe_1="2")
    run_backfill(mart)
    mtimes_before = get_partition_mtimes(mart, JANUARY)

    changes_df = refresh_clickstream(
        mart, make_dataframe(spark, CLICKSTREAM.late_schema, [make_late_row(1, 0, row)])
    )
    assert_rows(
        changes_df.select(
            "loan_id", "previous_clickstream_date", "clickstream_snapshot_date", "fe_1"
        ),
        [("L2", JANUARY, FEBRUARY, 2.0), ("L3", JANUARY, FEBRUARY, 2.0)],
    )
    assert get_partition_mtimes(mart, JANUARY) == mtimes_before
    amended_dir = write_inputs(
        tmp_path / "amended",
        {**INPUTS, "clickstream_feed": [*INPUTS["clickstream_feed"], row]},
    )
    assert_equals_fresh_build(mart, Feeds(spark, amended_dir))


def test_keeps_latest_correction_regardless_of_arrival_order(spark, mart):
    def make_correction_df(late_id, hour, overdue_amt):
        row = make_late_row(
            late_id, hour, make_loan_row("L3", "2023-04-01", 1, overdue_amt=overdue_amt)
        )
        return make_dataframe(spark, LOANS.late_schema, [row])

    run_backfill(mart)
    mtimes_before = get_partition_mtimes(mart, JANUARY, FEBRUARY, MARCH)
    assert correct_loans(mart, make_correction_df(1, 9, "0")) == [APRIL]
    corrected_mtimes = get_data_file_mtimes(mart.table("silver_loans").path)
    correct_loans(
        mart, make_correction_df(2, 8, "500").unionAll(make_correction_df(1, 9, "0"))
    )

    assert get_data_file_mtimes(mart.table("silver_loans").path) == corrected_mtimes
    assert get_partition_mtimes(mart, JANUARY, FEBRUARY, MARCH) == mtimes_before
    assert_rows(
        mart.read("model_dataset").select("loan_id", "label"),
        [("L1", 1), ("L2", 0), ("L3", 0)],
    )


def test_resume_preserves_late_rows_and_interrupted_correction(
    spark, mart, monkeypatch
):
    def make_late_df(late_id, balance):
        return make_dataframe(
            spark,
            LOANS.late_schema,
            [
                make_late_row(
                    late_id, 0, make_loan_row("L9", str(APRIL), 1, balance=balance)
                )
            ],
        )

    def fail_overwrite(*_args):
        raise InterruptedError

    mart = replace(mart, stored=["bronze_loans", "silver_loans"])
    run_backfill(mart)
    rerun_late_months(mart, LOANS, make_late_df(1, "1"))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(PartitionedTable, "_overwrite", fail_overwrite)
        correct_loans(mart, make_late_df(2, "2"))
    assert resume_backfill(spark, mart.root) == {}
    assert_rows(
        mart.read("silver_loans").filter("loan_id = 'L9'").select("balance"), [(2.0,)]
    )
