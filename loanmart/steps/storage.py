"""Individual table read and write patterns. Scans read the given mart; writes go to scratch space."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from loanmart.plans.backfill import backfill_scratch_mart, open_or_backfill_mart
from loanmart.plans.mart import Mart
from loanmart.settings import LabelDefinition

_MONTH = date(2024, 1, 1)
_STRICTER_LABEL = LabelDefinition(days_past_due=60)


def snapshot_scan(
    spark: SparkSession, data_dir: str, month: date = _MONTH
) -> DataFrame:
    """Read one monthly partition of the silver financials table."""
    return open_or_backfill_mart(spark, data_dir, "silver_financials").read(
        "silver_financials", [month]
    )


def history_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all monthly partitions of the silver clickstream table."""
    return open_or_backfill_mart(spark, data_dir, "silver_clickstream").read(
        "silver_clickstream"
    )


def csv_snapshot_sink(
    spark: SparkSession, data_dir: str, month: date = _MONTH
) -> DataFrame:
    """Rewrite one CSV snapshot of bronze attributes and return the table. The rewrite adds no duplicates."""
    mart = backfill_scratch_mart(spark, data_dir, "bronze_attributes")
    mart.build("bronze_attributes", [month])
    return mart.read("bronze_attributes")


def union_snapshots(
    spark: SparkSession, data_dir: str, month: date = _MONTH
) -> DataFrame:
    """Build the label store in two runs, before ``month`` and from ``month`` onward, and return the full table."""
    mart = Mart.temporary(spark, data_dir, ["label_store"])
    months = mart.months("label_store")
    mart.build(
        "label_store",
        [snapshot_date for snapshot_date in months if snapshot_date < month],
    )
    mart.build(
        "label_store",
        [snapshot_date for snapshot_date in months if snapshot_date >= month],
    )
    return mart.read("label_store")


def table_overwrite(
    spark: SparkSession, data_dir: str, label: LabelDefinition = _STRICTER_LABEL
) -> DataFrame:
    """Return the training table after fully overwriting it using a different label definition."""
    mart = backfill_scratch_mart(spark, data_dir, "feature_store", "model_dataset")
    replace(mart, settings=replace(mart.settings, label=label)).build("model_dataset")
    return mart.read("model_dataset")
