"""Test that reconfiguration and purges modify only the affected data in a stored mart."""

from __future__ import annotations

import re
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from loanmart import (
    LabelDefinition,
    Mart,
    purge_inactive_customers,
    reconfigure,
    run_backfill,
    run_month,
)
from loanmart.schemas import ATTRIBUTES
from loanmart.session import configured
from loanmart.sources.tables import PartitionedTable
from tests.awkward_rows import make_customer_row, make_loan_row, make_late_row
from tests.small_mart import (
    APRIL,
    FEBRUARY,
    JANUARY,
    MARCH,
    SMALL_MART_SETTINGS,
    assert_equals_fresh_build,
    get_partition_mtimes,
    make_small_mart,
)
from tests.support import (
    assert_rows,
    read_decompressed_bytes,
    get_data_file_mtimes,
    make_dataframe,
    get_query_plan,
)


def test_reconfigure_matches_fresh_backfill(spark, tmp_path):
    mart = replace(
        make_small_mart(spark, tmp_path),
        settings=replace(SMALL_MART_SETTINGS, loans_end=MARCH),
    )
    run_backfill(mart)
    label_dependent_paths = ("gold/label_store", "gold/model_dataset")
    unaffected_mtimes = {
        path: mtime
        for path, mtime in get_data_file_mtimes(mart.root).items()
        if not path.startswith(label_dependent_paths)
    }

    extended_settings = replace(SMALL_MART_SETTINGS, label=LabelDefinition(0, 0))
    written_counts = reconfigure(mart, extended_settings)
    assert {name: list(months) for name, months in written_counts.items()} == {
        "bronze_loans": [APRIL],
        "silver_loans": [APRIL],
        "label_store": [JANUARY, FEBRUARY, MARCH, APRIL],
        "model_dataset": [None],
    }
    assert unaffected_mtimes.items() <= get_data_file_mtimes(mart.root).items()
    assert reconfigure(mart, extended_settings) == {}

    march_end_settings = replace(
        extended_settings, loans_end=MARCH, clickstream_end=MARCH
    )
    reconfigure(mart, march_end_settings)
    assert Mart.open(spark, mart.root).settings == march_end_settings
    assert_equals_fresh_build(Mart.open(spark, mart.root))


def test_extending_end_date_does_not_backfill_partially_built_mart(spark, tmp_path):
    mart = replace(
        make_small_mart(spark, tmp_path),
        settings=replace(SMALL_MART_SETTINGS, loans_end=MARCH),
        stored=["silver_loans"],
    )
    run_backfill(mart, [JANUARY])
    assert reconfigure(mart, SMALL_MART_SETTINGS) == {}
    assert run_month(Mart.open(spark, mart.root), APRIL) == {"silver_loans": {APRIL: 1}}


def test_rerunning_interrupted_purge_removes_all_expired_customer_data(
    spark, tmp_path, monkeypatch
):
    expired_id = "C-expired"
    loans = [
        make_loan_row("L7", f"2023-0{1 + mob}-01", mob, customer_id=expired_id)
        for mob in (0, 1)
    ]
    mart = make_small_mart(
        spark,
        tmp_path,
        loan_feed=loans,
        clickstream_feed=[make_customer_row(expired_id, "1/1/2023")],
    )
    late_df = make_dataframe(
        spark,
        ATTRIBUTES.late_schema,
        [make_late_row(1, 0, make_customer_row(expired_id, "1/1/2023"))],
    )
    mart.accept_late_rows(ATTRIBUTES, late_df)
    run_backfill(mart)
    unaffected_mtimes = get_partition_mtimes(mart, MARCH, APRIL)
    original_overwrite = PartitionedTable._overwrite

    def fail_on_bronze_loans(table, df, partitions):
        if not table.path.endswith("bronze/loans"):
            return original_overwrite(table, df, partitions)
        table._empty(partitions)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(PartitionedTable, "_overwrite", fail_on_bronze_loans)
        purge_inactive_customers(mart, MARCH)
    purge_inactive_customers(mart, MARCH)

    assert_equals_fresh_build(mart, make_small_mart(spark, tmp_path / "without").feeds)
    assert not [
        path
        for path in get_data_file_mtimes(mart.root)
        if expired_id.encode() in read_decompressed_bytes(Path(mart.root, path))
    ]
    assert get_partition_mtimes(mart, MARCH, APRIL) == unaffected_mtimes


def test_purge_shuffles_only_candidate_rows_when_auto_broadcast_is_disabled(
    spark, tmp_path, monkeypatch
):
    mart = make_small_mart(
        spark,
        tmp_path,
        loan_feed=[make_loan_row("L7", str(JANUARY), 0, customer_id="C-expired")],
    )
    mart = replace(mart, stored=["silver_loans"])
    plans = []
    original_write = DataFrameWriter.parquet
    run_backfill(mart)

    def capture_plan_and_write(writer, path):
        if "_staging" in path:
            plans.append(get_query_plan(writer._df, "simple"))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        purge_inactive_customers(mart, MARCH)
    (plan,) = plans
    assert not re.search(r"\bExchange", plan.partition("FileScan")[0])
    assert_rows(
        mart.read("silver_loans").select("loan_id"), [("L1",), ("L2",), ("L3",)] * 2
    )
