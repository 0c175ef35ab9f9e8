"""Feature jobs. ``data_dir`` contains raw feeds or a stored mart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanmart.features import history, monitoring, selection
from loanmart.plans.mart import Mart
from loanmart.portfolio.queries import loan_months
from loanmart.schemas import FEATURES


def application_financials_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each application to its latest known financials, filling gaps left by the same-day join."""
    mart = Mart.open(spark, data_dir)
    return history.join_latest_financials(
        mart.applications(), mart.read("silver_financials")
    )


def clickstream_trailing_features(
    spark: SparkSession, data_dir: str, months: int = 6
) -> DataFrame:
    """Aggregate clickstream over a trailing window ending in each application's month."""
    mart = Mart.open(spark, data_dir)
    return history.join_trailing_clickstream(
        mart.applications(), mart.read("silver_clickstream"), months
    )


def prior_loan_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each applicant's prior borrowing and arrears features."""
    mart = Mart.open(spark, data_dir)
    loan_snapshots = loan_months(spark, data_dir, until=mart.settings.features_end)
    return history.join_borrowing_history(
        mart.applications(), loan_snapshots, mart.settings.label.days_past_due
    )


def occupation_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of customer occupations for point-in-time lookups."""
    return history.build_occupation_history(
        Mart.open(spark, data_dir).read("silver_attributes")
    )


def loan_behaviour_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing repayment features per loan and month, for scoring existing loans."""
    return history.compute_repayment_behaviour(loan_months(spark, data_dir))


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute null counts and summary statistics for each feature by application month."""
    return monitoring.profile_features_by_month(
        Mart.open(spark, data_dir).read("feature_store"), FEATURES
    )


def feature_drift(
    spark: SparkSession, data_dir: str, baseline_year: int = 2023
) -> DataFrame:
    """Measure each feature's monthly drift (PSI) against the baseline year."""
    return monitoring.compute_psi(
        Mart.open(spark, data_dir).read("feature_store"), FEATURES, baseline_year
    )


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each feature's percentiles over the whole feature store."""
    return monitoring.estimate_quantiles(
        Mart.open(spark, data_dir).read("feature_store"), FEATURES
    )


def feature_information_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's weight of evidence by decile and its information value."""
    return selection.compute_weight_of_evidence(
        Mart.open(spark, data_dir).read("model_dataset"), FEATURES
    )


def feature_ranking_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well each feature separates defaulted from good loans, using AUC and KS."""
    return selection.compute_auc_and_ks(
        Mart.open(spark, data_dir).read("model_dataset"), FEATURES
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among all features and the label."""
    return selection.compute_correlations(
        Mart.open(spark, data_dir).read("model_dataset"), [*FEATURES, "label"]
    )
