"""Entry points for the mart's tables and maintenance jobs. ``data_dir`` contains raw feeds or a stored mart.

Tables in a stored mart are read as is. Given raw feeds, the table and its direct inputs are first built in
scratch space. Maintenance jobs are always dry runs in scratch space; to apply one to your own mart,
call the underlying function directly.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanmart.operators.gold import attach_labels
from loanmart.operators.rows import union_all
from loanmart.plans.backfill import (
    backfill_scratch_mart,
    count_table_rows,
    run_backfill,
    run_month,
    open_or_backfill_mart,
    count_rows_and_customers,
)
from loanmart.plans.catalog import TABLES
from loanmart.plans.corrections import correct_loans, get_corrected_loans_table
from loanmart.plans.late_data import refresh_clickstream, rerun_late_months
from loanmart.plans.mart import Mart
from loanmart.plans.upkeep import purge_inactive_customers, reconfigure
from loanmart.schemas import LOANS
from loanmart.settings import LabelDefinition
from loanmart.sources.scratch import materialise

_SCANNED_MONTHS = (date(2023, 3, 1), date(2024, 2, 1), date(2025, 11, 1))
_RELABELLED_MONTHS = (date(2023, 7, 1), date(2024, 7, 1), date(2025, 7, 1))
_FIRST_YEAR_LABEL = LabelDefinition(days_past_due=60, month_on_book=12)
_END_OF_TERM_LABEL = LabelDefinition(days_past_due=60, month_on_book=10)


def _read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return open_or_backfill_mart(spark, data_dir, *TABLES[name].inputs, name).read(name)


def bronze_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw loan feed from its stored monthly CSV snapshots."""
    return _read_table(spark, data_dir, "bronze_loans")


def bronze_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw customer attribute feed from its stored monthly CSV snapshots."""
    return _read_table(spark, data_dir, "bronze_attributes")


def bronze_financials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw financial feed from its stored monthly CSV snapshots."""
    return _read_table(spark, data_dir, "bronze_financials")


def bronze_clickstream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw clickstream feed from its stored monthly CSV snapshots."""
    return _read_table(spark, data_dir, "bronze_clickstream")


def silver_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed loan snapshots with month on book, missed installments and days past due."""
    return _read_table(spark, data_dir, "silver_loans")


def silver_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed attribute snapshots with age and occupation cleaned."""
    return _read_table(spark, data_dir, "silver_attributes")


def silver_financials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed financial snapshots with placeholders and invalid negative values removed."""
    return _read_table(spark, data_dir, "silver_financials")


def silver_clickstream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clickstream snapshots with their twenty feature columns typed."""
    return _read_table(spark, data_dir, "silver_clickstream")


def application_clickstream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each application with the latest clickstream row as of the application date."""
    return _read_table(spark, data_dir, "application_clickstream")


def label_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return labels indicating whether each loan was 30 or more days past due in its sixth month on book."""
    return _read_table(spark, data_dir, "label_store")


def feature_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the point-in-time features for each application."""
    return _read_table(spark, data_dir, "feature_store")


def model_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training table, which joins each feature row to every label for its loan."""
    return _read_table(spark, data_dir, "model_dataset")


def backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all twelve tables and return row and customer counts per table and month."""
    return count_rows_and_customers(backfill_scratch_mart(spark, data_dir, *TABLES))


def monthly_run(
    spark: SparkSession, data_dir: str, month: date = date(2024, 7, 1)
) -> DataFrame:
    """Backfill earlier months, load ``month`` incrementally, and return all features left-joined to labels."""
    mart = Mart.temporary(spark, data_dir)
    run_backfill(
        mart,
        [
            prior_month
            for prior_month in mart.months("silver_loans")
            if prior_month < month
        ],
    )
    run_month(mart, month)
    return attach_labels(
        mart.read("feature_store"), mart.read("label_store"), "left"
    ).drop("label_date")


def late_loan_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprocess months with late-arriving loan rows and return the label store with those months flagged."""
    mart = backfill_scratch_mart(
        spark, data_dir, "bronze_loans", "silver_loans", "label_store"
    )
    rerun_months = rerun_late_months(mart, LOANS, mart.feeds.table("loan_late_rows"))
    return mart.read("label_store").withColumn(
        "rerun", F.col("snapshot_date").isin(rerun_months)
    )


def late_clickstream_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply late-arriving clickstream rows and return the applications whose clickstream changed."""
    mart = backfill_scratch_mart(
        spark,
        data_dir,
        "silver_clickstream",
        "application_clickstream",
        "feature_store",
    )
    return refresh_clickstream(mart, mart.feeds.table("clickstream_late_rows"))


def loan_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert late and corrected rows into the stored silver loans and return the result."""
    mart = backfill_scratch_mart(spark, data_dir, "silver_loans")
    correct_loans(mart, mart.feeds.table("loan_late_rows"))
    return get_corrected_loans_table(mart).read().drop("received_at")


def mart_corrections(
    spark: SparkSession, data_dir: str, month: date = date(2024, 7, 1)
) -> DataFrame:
    """Propagate corrections through a full mart, rerun ``month``, and return the training table."""
    mart = backfill_scratch_mart(spark, data_dir, *TABLES)
    correct_loans(mart, mart.feeds.table("loan_late_rows"))
    run_month(Mart.open(spark, mart.root), month)
    return mart.read("model_dataset")


def mart_reconfigure(
    spark: SparkSession,
    data_dir: str,
    first_end: date = date(2025, 7, 1),
    label: LabelDefinition = _END_OF_TERM_LABEL,
) -> DataFrame:
    """Return the training table after extending a mart's loans from ``first_end`` to the full range and relabelling."""
    mart = Mart.temporary(spark, data_dir)
    run_backfill(replace(mart, settings=replace(mart.settings, loans_end=first_end)))
    reconfigure(mart, replace(mart.settings, label=label))
    return Mart.open(spark, mart.root).read("model_dataset")


def customer_retention_purge(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 7, 1)
) -> DataFrame:
    """Purge customers last seen before ``cutoff`` and return remaining and removed counts per table and month."""
    mart = backfill_scratch_mart(spark, data_dir, *TABLES)
    counts_before = materialise(
        count_table_rows(mart).selectExpr(
            "table_name", "snapshot_date", "row_count AS rows_before"
        )
    )
    purge_inactive_customers(mart, cutoff)
    counts = union_all([counts_before, count_rows_and_customers(mart)]).groupBy(
        "table_name", "snapshot_date"
    )
    return counts.agg(
        F.max("row_count").alias("row_count"),
        F.max("customer_count").alias("customer_count"),
        (F.max("rows_before") - F.max("row_count")).alias("removed_count"),
    )


def multi_snapshot_scan(
    spark: SparkSession, data_dir: str, months: Sequence[date] = _SCANNED_MONTHS
) -> DataFrame:
    """Read the given months of the stored silver loans without scanning other partitions."""
    return open_or_backfill_mart(spark, data_dir, "silver_loans").read(
        "silver_loans", months
    )


def snapshot_overwrite(
    spark: SparkSession,
    data_dir: str,
    months: Sequence[date] = _RELABELLED_MONTHS,
    label: LabelDefinition = _FIRST_YEAR_LABEL,
) -> DataFrame:
    """Overwrite the partitions for ``months`` using a different label definition and return the label store."""
    mart = backfill_scratch_mart(spark, data_dir, "label_store")
    replace(mart, settings=replace(mart.settings, label=label)).build(
        "label_store", months
    )
    return mart.read("label_store")


def label_preview(spark: SparkSession, data_dir: str, rows: int = 20) -> DataFrame:
    """Return a deterministic preview of the stored label store, with its total row count on each row."""
    labels = open_or_backfill_mart(spark, data_dir, "label_store").read("label_store")
    preview = labels.orderBy(*map(F.asc_nulls_last, labels.columns)).limit(rows)
    return preview.withColumn("total_rows", F.lit(labels.count()).cast("bigint"))
