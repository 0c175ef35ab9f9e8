"""Tests that corrections propagate downstream, persist across reruns and rewrite only the affected files."""

from __future__ import annotations

import re
from dataclasses import replace
from datetime import date

import pytest

from loanmart import (
    Feeds,
    Mart,
    correct_loans,
    rerun_late_months,
    resume_backfill,
    run_backfill,
    run_month,
)
from loanmart.parallel import run_in_parallel
from loanmart.plans import catalog
from loanmart.plans.catalog import TABLES
from loanmart.plans.lookups import Applicants
from loanmart.registry import QUERIES
from loanmart.schemas import APPLICATION_KEY, LOANS, subset_schema
from loanmart.sources.tables import PartitionedTable
from loanmart.streaming.arrivals import DropFolder
from tests.awkward_rows import make_customer_row, make_loan_row, make_late_row
from tests.small_mart import (
    APRIL,
    FEBRUARY,
    INPUTS,
    JANUARY,
    MARCH,
    assert_equals_fresh_build,
    make_small_mart,
)
from tests.support import (
    assert_rows,
    get_data_file_mtimes,
    make_dataframe,
    write_inputs,
    write_rows,
)

CURED_LOAN_ROW = make_loan_row("L3", "2023-04-01", 1, overdue_amt="0")
REASSIGNED_LOAN_ROW = make_loan_row("L2", "2023-02-01", 0, customer_id="C2")
NON_APPLICATION_ROW = make_loan_row("L1", "2023-01-01", 5)


def late(mart: Mart, *rows: dict):
    return make_dataframe(
        mart.spark,
        LOANS.late_schema,
        [make_late_row(late_id, 0, row) for late_id, row in enumerate(rows)],
    )


def make_corrected_feeds(
    mart: Mart, data_dir, corrections: list[dict], extra_rows: tuple[dict, ...] = ()
) -> Feeds:
    """Build feeds with ``corrections`` upserted into the loan feed and ``extra_rows`` appended."""
    corrected_keys = {(row["loan_id"], row["snapshot_date"]) for row in corrections}
    unchanged_rows = [
        row
        for row in INPUTS["loan_feed"]
        if (row["loan_id"], row["snapshot_date"]) not in corrected_keys
    ]
    return Feeds(
        mart.spark,
        write_inputs(
            data_dir,
            {**INPUTS, "loan_feed": [*unchanged_rows, *corrections, *extra_rows]},
        ),
    )


def test_corrections_persist_across_reruns_and_appear_in_table_queries(spark, tmp_path):
    mart = make_small_mart(spark, tmp_path)
    corrections = [CURED_LOAN_ROW, REASSIGNED_LOAN_ROW, NON_APPLICATION_ROW]
    extra_rows = make_loan_row("L8", "2023-04-01", 1), make_loan_row(
        "L9", "2023-04-15", 1
    )
    expected_feeds = make_corrected_feeds(
        mart, tmp_path / "amended", corrections, extra_rows
    )
    run_backfill(mart)
    correct_loans(mart, late(mart, *corrections))
    rerun_late_months(mart, LOANS, late(mart, *extra_rows))
    run_month(Mart.open(spark, mart.root), FEBRUARY)
    assert_equals_fresh_build(mart, expected_feeds)
    run_backfill(Mart.open(spark, mart.root))
    assert_equals_fresh_build(mart, expected_feeds)

    run_in_parallel(
        spark,
        lambda name: assert_rows(QUERIES[name](spark, mart.root), mart.read(name)),
        TABLES,
    )
    preview_df = QUERIES["label_preview"](spark, mart.root).select(
        "loan_id", "label", "total_rows"
    )
    assert_rows(preview_df, [("L1", 1, 4), ("L2", 0, 4), ("L3", 0, 4), ("L8", 0, 4)])
    rejected_df = QUERIES["ingest_rejects"](spark, mart.root).filter("feed = 'loans'")
    assert_rows(rejected_df.select("loan_id", "reason"), [("L9", "not_month_start")])


def test_stored_mart_scans_read_only_requested_partitions(spark, stored_mart):
    def get_scanned_months(query_name, *args):
        input_files = QUERIES[query_name](spark, stored_mart.root, *args).inputFiles()
        assert all(stored_mart.root in path for path in input_files)
        return {
            date.fromisoformat(re.search(r"=([\d-]+)/", path)[1])
            for path in input_files
        }

    assert get_scanned_months("snapshot_scan", MARCH) == {MARCH}
    assert get_scanned_months("multi_snapshot_scan", [JANUARY, APRIL]) == {
        JANUARY,
        APRIL,
    }
    assert get_scanned_months("history_scan") == set(
        stored_mart.months("silver_clickstream")
    )


def test_streaming_upsert_updates_model_dataset_and_rewrites_only_affected_bucket(
    spark, tmp_path
):
    extra_rows = [
        make_loan_row(f"M{i}", f"2023-0{3 + mob}-01", mob)
        for i in range(20)
        for mob in (0, 1)
    ]
    mart = replace(make_small_mart(spark, tmp_path, loan_feed=extra_rows), buckets=4)
    run_backfill(mart)
    mtimes_before = get_data_file_mtimes(mart.root)
    (tmp_path / "arrivals").mkdir()
    write_rows(
        tmp_path / "arrivals" / "one.parquet",
        "loan_late_rows",
        [make_late_row(1, 0, CURED_LOAN_ROW)],
    )
    QUERIES["stream_loan_upsert"](
        spark, mart.root, DropFolder(str(tmp_path / "arrivals"))
    )

    assert_equals_fresh_build(
        mart,
        make_corrected_feeds(
            mart, tmp_path / "amended", [CURED_LOAN_ROW], tuple(extra_rows)
        ),
    )
    rewritten_dirs = {
        path.rpartition("/")[0]
        for path in mtimes_before.keys() - get_data_file_mtimes(mart.root).keys()
    }
    assert sorted(re.sub(r"\d$", "", directory) for directory in rewritten_dirs) == [
        f"gold/label_store/snapshot_date={APRIL}/id_bucket=",
        "gold/model_dataset",
        f"silver/loans/snapshot_date={APRIL}/id_bucket=",
    ]
    with pytest.raises(ValueError, match="buckets"):
        replace(mart, buckets=2).build("label_store")


def test_resume_finishes_merge_interrupted_after_delete(spark, tmp_path, monkeypatch):
    mart = make_small_mart(spark, tmp_path)
    original_overwrite = PartitionedTable._overwrite
    run_backfill(mart)

    def fail_after_delete(table, df, partitions):
        if table.path == mart.corrections().path:
            return original_overwrite(table, df, partitions)
        table._empty(partitions)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(PartitionedTable, "_overwrite", fail_after_delete)
        correct_loans(mart, late(mart, CURED_LOAN_ROW, REASSIGNED_LOAN_ROW))
    resume_backfill(spark, mart.root)
    assert_equals_fresh_build(
        mart,
        make_corrected_feeds(
            mart, tmp_path / "amended", [CURED_LOAN_ROW, REASSIGNED_LOAN_ROW]
        ),
    )


def test_small_batch_lookup_scans_only_required_clickstream_history(spark, tmp_path):
    clickstream_rows = [
        make_customer_row(f"C{i}", f"1/{month}/2023")
        for i in range(12)
        for month in range(1, 9)
    ]
    clickstream_rows.append(make_customer_row("old", "1/1/2023"))
    feeds = Feeds(
        spark, write_inputs(tmp_path / "feeds", {"clickstream_feed": clickstream_rows})
    )
    mart = Mart(feeds, str(tmp_path / "mart"), stored=["silver_clickstream"], buckets=3)
    august = date(2023, 8, 1)
    run_backfill(mart)

    def lookup_clickstream(*applications):
        rows = [
            {"customer_id": customer_id, "snapshot_date": snapshot_date}
            for customer_id, snapshot_date in applications
        ]
        clickstream_df = Applicants(
            mart,
            make_dataframe(spark, subset_schema(LOANS.schema, APPLICATION_KEY), rows),
        ).clickstream()
        return clickstream_df.select("customer_id", "snapshot_date")

    assert len(lookup_clickstream(("C1", august)).inputFiles()) == 1
    result_df = lookup_clickstream(
        ("C1", august), ("old", august), ("new", august), (None, august)
    )
    assert_rows(result_df, [("C1", august), ("old", JANUARY)])
    assert_rows(
        lookup_clickstream(("C1", august), ("C1", FEBRUARY)),
        [("C1", august), ("C1", FEBRUARY)],
    )


def test_monthly_rerun_shuffles_only_applicant_clickstream(
    spark, tmp_path, monkeypatch
):
    non_applicant_rows = [make_customer_row(f"B{i}", "1/1/2023") for i in range(50)]
    mart = make_small_mart(spark, tmp_path, clickstream_feed=non_applicant_rows)
    shuffled_rows = []
    original_align = catalog.align_clickstream

    def spy_align_clickstream(applications_df, clickstream_df, hot_keys):
        shuffled_rows.extend(clickstream_df.select("customer_id").collect())
        return original_align(applications_df, clickstream_df, hot_keys)

    monkeypatch.setattr(catalog, "align_clickstream", spy_align_clickstream)
    run_month(replace(mart, stored=["application_clickstream"]), FEBRUARY)
    assert_rows(
        mart.read("application_clickstream").select(
            "loan_id", "clickstream_snapshot_date"
        ),
        [("L2", JANUARY)],
    )
    assert_rows(shuffled_rows, [("C1",)])
