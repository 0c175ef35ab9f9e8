"""Data quality audit queries. ``data_dir`` holds either raw feeds or a stored mart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanmart.operators.rows import union_all
from loanmart.parallel import run_in_parallel
from loanmart.plans.catalog import TABLES
from loanmart.plans.mart import Mart
from loanmart.quality import cleaned, identities, intake, training
from loanmart.schemas import (
    CLICKSTREAM,
    FEEDS,
    LOANS,
    SILVER_FINANCIALS_SCHEMA,
    Feed,
    numeric_columns,
)
from loanmart.sources.tables import list_parquet_columns


def _read_bronze_tables(mart: Mart) -> dict[str, DataFrame]:
    return {name: mart.read(f"bronze_{name}") for name in FEEDS}


def enforce_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report type conversion failures for each numeric column of the raw feeds."""
    mart = Mart.open(spark, data_dir)
    return union_all(
        intake.build_conversion_report(mart.feeds.read(feed), feed)
        for feed in FEEDS.values()
    )


def month_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the months covered by each backfill request with their feed row counts."""
    mart = Mart.open(spark, data_dir)
    return intake.plan_backfill_requests(
        mart.feeds.table("backfill_requests"), mart.feeds, mart.settings
    )


def snapshot_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per feed and month to show empty months and sudden volume changes."""
    mart = Mart.open(spark, data_dir)
    return intake.compute_monthly_volumes(_read_bronze_tables(mart), mart.settings)


def ingest_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine feed and late-arriving rows that match no snapshot, and list them with the rejection reason."""
    mart = Mart.open(spark, data_dir)
    raw_dfs = {name: mart.feed_rows(feed) for name, feed in FEEDS.items()}
    return intake.quarantine_rejects(
        spark, raw_dfs, mart.settings, mart.output_folder("quarantine")
    )


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers per feed and month, with subtotals and a grand total."""
    return intake.estimate_distinct_customers(
        _read_bronze_tables(Mart.open(spark, data_dir))
    )


def approx_heavy_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter customer ids in the loan and clickstream feeds."""
    mart = Mart.open(spark, data_dir)

    def find_heavy_hitters(feed: Feed) -> DataFrame:
        return intake.find_heavy_hitter_customers(mart.feeds.read(feed)).select(
            F.lit(feed.name).alias("feed"), "*"
        )

    return union_all(
        run_in_parallel(mart.spark, find_heavy_hitters, [LOANS, CLICKSTREAM])
    )


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values removed or changed by each cleaning rule, per month and column."""
    mart = Mart.open(spark, data_dir)
    attribute_outcomes_df = cleaned.count_attribute_cleaning_outcomes(
        mart.read("bronze_attributes")
    )
    return attribute_outcomes_df.unionByName(
        cleaned.count_financial_cleaning_outcomes(mart.read("bronze_financials"))
    )


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in the silver tables, which cause join fan-out or conflicting feature and label rows."""
    mart = Mart.open(spark, data_dir)

    def find_feed_duplicates(feed: Feed) -> DataFrame:
        # Derived columns depend only on the source columns, so they cannot distinguish row versions.
        silver_df = mart.read(f"silver_{feed.name}").select(*feed.schema)
        duplicates_df = cleaned.find_duplicate_keys(
            silver_df, "loan_id" if feed is LOANS else "customer_id"
        )
        return duplicates_df.select(
            F.lit(f"silver_{feed.name}").alias("table_name"), "*"
        )

    return union_all(map(find_feed_duplicates, FEEDS.values()))


def feature_outlier_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute outlier bounds for the financial columns, which have no upper bounds applied during cleaning."""
    financials_df = Mart.open(spark, data_dir).read("silver_financials")
    return cleaned.compute_outlier_bounds(
        financials_df, numeric_columns(SILVER_FINANCIALS_SCHEMA)
    )


def feature_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the applications per month with matching attributes, financials, clickstream and labels."""
    table_names = (
        "application_clickstream",
        "silver_attributes",
        "silver_financials",
        "label_store",
    )
    return training.compute_join_coverage(
        *map(Mart.open(spark, data_dir).read, table_names)
    )


def leakage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find training rows whose label date is too early or too late relative to their feature date."""
    mart = Mart.open(spark, data_dir)
    for name in filter(mart.stores, ("feature_store", "model_dataset")):
        training.check_feature_columns(
            set(list_parquet_columns(mart.read(name))) - set(TABLES[name].schema)
        )
    return training.find_misaligned_labels(
        mart.read("feature_store"), mart.read("label_store"), mart.settings.label
    )


def unlabelled_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find applications excluded from the training table because they have no label."""
    mart = Mart.open(spark, data_dir)
    settings = mart.settings
    return training.find_unlabelled_applications(
        mart.read("silver_loans"), settings.label, settings.features_end
    )


def linked_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customer ids linked by shared SSNs."""
    return identities.link_customers(
        Mart.open(spark, data_dir).read("silver_attributes")
    )
