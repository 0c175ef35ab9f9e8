"""Standalone filter and join steps for inspecting which rows are selected and how they are matched."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanmart.operators import gold
from loanmart.operators.applications import find_hot_customers, with_latest_clickstream
from loanmart.operators.rows import get_max_row_per_key, union_all
from loanmart.plans.mart import Mart
from loanmart.schemas import CUSTOMER_MONTH_KEY, FEEDS, FINANCIAL_FEATURES


def snapshot_filter(
    spark: SparkSession, data_dir: str, month: date = date(2024, 1, 1)
) -> DataFrame:
    """Return the bronze loan rows for one monthly snapshot."""
    return Mart.open(spark, data_dir).read("bronze_loans", [month])


def source_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last ingested month and the row count for each feed."""
    mart = Mart.open(spark, data_dir)
    ingested_df = union_all(
        mart.read(f"bronze_{name}").select(F.lit(name).alias("feed"), "snapshot_date")
        for name in FEEDS
    )
    return ingested_df.groupBy("feed").agg(
        F.min("snapshot_date").alias("first_month"),
        F.max("snapshot_date").alias("last_month"),
        F.count("*").alias("row_count"),
    )


def application_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loan rows that qualify as applications, including duplicates."""
    return Mart.open(spark, data_dir).applications()


def observation_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loan rows used to derive labels, with all their columns."""
    mart = Mart.open(spark, data_dir)
    return gold.select_observation_rows(mart.read("silver_loans"), mart.settings.label)


def feature_allowlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the key columns and allowlisted model features from silver financials."""
    return (
        Mart.open(spark, data_dir)
        .read("silver_financials")
        .select(*CUSTOMER_MONTH_KEY, *FINANCIAL_FEATURES)
    )


def latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest clickstream row for each customer."""
    clickstream_df = (
        Mart.open(spark, data_dir)
        .read("silver_clickstream")
        .filter("customer_id IS NOT NULL")
    )
    return get_max_row_per_key(clickstream_df, ["customer_id"], ["snapshot_date"])


def asof_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the as-of clickstream match for every customer on an application, before a single one is selected."""
    mart = Mart.open(spark, data_dir)
    applications_df = mart.applications()
    clickstream_df = mart.read("silver_clickstream")
    return with_latest_clickstream(
        applications_df.distinct(), clickstream_df, find_hot_customers(applications_df)
    )


def _join_customer_snapshot(mart: Mart, table: str, *columns: str) -> DataFrame:
    applications_df = mart.applications()
    customers_df = mart.read(table).select(*CUSTOMER_MONTH_KEY, *columns)
    return gold.join_on_customer_snapshot(
        applications_df.distinct(),
        customers_df,
        busy=find_hot_customers(applications_df),
    )


def join_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each application to every age its customer reported on the same date."""
    return _join_customer_snapshot(
        Mart.open(spark, data_dir), "silver_attributes", "age"
    )


def join_financials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each application to every financial row its customer reported on the same date."""
    return _join_customer_snapshot(
        Mart.open(spark, data_dir), "silver_financials", *FINANCIAL_FEATURES
    )


def join_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each application to every label for its loan, including the label date."""
    mart = Mart.open(spark, data_dir)
    return gold.attach_labels(mart.applications().distinct(), mart.read("label_store"))
