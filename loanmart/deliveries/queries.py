"""File delivery jobs over the ``feed_files`` table. ``data_dir`` contains raw feeds or a stored mart."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from loanmart.deliveries.inspection import (
    infer_column_types,
    summarize_column_types,
    validate_files,
)
from loanmart.deliveries.loading import (
    count_extra_column_values,
    load_financial_files,
    filter_feed_records,
    parse_feed_records,
)
from loanmart.operators.rows import union_all
from loanmart.plans.backfill import run_backfill
from loanmart.plans.catalog import TABLES
from loanmart.plans.mart import Mart
from loanmart.schemas import ATTRIBUTES


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return Mart.open(spark, data_dir).feeds.table("feed_files")


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all attribute files, using each file's own header."""
    return parse_feed_records(
        filter_feed_records(_files(spark, data_dir), ATTRIBUTES), ATTRIBUTES
    )


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the column types inferred from each feed's files."""
    return summarize_column_types(infer_column_types(_files(spark, data_dir)))


def csv_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each file against its feed's schema."""
    return validate_files(_files(spark, data_dir))


def silver_financials_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all financial files into one cleaned monthly table, keeping the provider's branch code."""
    mart = Mart.open(spark, data_dir)
    output_dir = mart.output_folder("silver/delivered_financials")
    months = mart.months("silver_financials")
    return load_financial_files(
        mart.feeds.table("feed_files"), output_dir, months, ["branch_code"]
    ).read()


def source_schema_evolution(
    spark: SparkSession, data_dir: str, csv_paths: Mapping[str, str] | None = None
) -> DataFrame:
    """Load all files, or a feed's directory in ``csv_paths``, into silver and count the values of added columns."""
    table_names = [name for name, spec in TABLES.items() if spec.feed]
    mart = Mart.temporary(spark, data_dir, table_names)
    mart = replace(
        mart, feeds=replace(mart.feeds, csv_paths=csv_paths or {}, delivered=True)
    )
    run_backfill(mart)
    return union_all(
        count_extra_column_values(mart.read(name), name, TABLES[name].schema)
        for name in table_names
    )
