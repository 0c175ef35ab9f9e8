"""Modelling jobs. ``data_dir`` contains either raw feeds or a stored mart.

Models and scores are written under ``models/`` and ``scores/`` of a stored mart, otherwise to scratch space.
Model reports reuse the saved model without modifying it, and train one only if none exists.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanmart.features.monitoring import compute_psi
from loanmart.models import application_risk, clickstream, early_warning
from loanmart.models.logistic import LogisticModel, fit_logistic, get_model_table
from loanmart.models.scorecard import Scorecard, get_scorecard_table, fit_scorecard
from loanmart.models.strategy import build_cutoff_table
from loanmart.plans.mart import Mart
from loanmart.portfolio.queries import loan_months
from loanmart.schemas import FEATURES
from loanmart.sources.scratch import staged
from loanmart.sources.tables import PartitionedTable, UnpartitionedTable

TRAINING_CUTOFF = date(2024, 7, 1)
WARNING_CUTOFF = date(2025, 1, 1)
BACKTEST_CUTOFFS = (
    date(2024, 1, 1),
    date(2024, 4, 1),
    date(2024, 7, 1),
    date(2024, 10, 1),
)


def _train_and_save_default_model(
    mart: Mart, features: DataFrame, cutoff: date
) -> LogisticModel:
    path = mart.output_folder("models/default_risk")
    application_risk.train_default_model(
        features, mart.read("label_store"), cutoff
    ).save(mart.spark, path)
    return LogisticModel.load(mart.spark, path)


def _load_or_train_default_model(mart: Mart, features: DataFrame) -> LogisticModel:
    path = mart.output_folder("models/default_risk")
    is_saved = get_model_table(mart.spark, path).exists()
    return (
        LogisticModel.load(mart.spark, path)
        if is_saved
        else _train_and_save_default_model(mart, features, TRAINING_CUTOFF)
    )


def _train_and_save_scorecard(
    mart: Mart, features: DataFrame, cutoff: date
) -> Scorecard:
    path = mart.output_folder("models/scorecard")
    with staged(
        application_risk.build_training_set(features, mart.read("label_store"), cutoff)
    ) as training_df:
        replace(fit_scorecard(training_df, FEATURES), cutoff=cutoff).save(
            mart.spark, path
        )
    return Scorecard.load(mart.spark, path)


def _load_or_train_scorecard(mart: Mart, features: DataFrame) -> Scorecard:
    path = mart.output_folder("models/scorecard")
    is_saved = get_scorecard_table(mart.spark, path).exists()
    return (
        Scorecard.load(mart.spark, path)
        if is_saved
        else _train_and_save_scorecard(mart, features, TRAINING_CUTOFF)
    )


def default_logistic_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a regularised logistic model of default on the full training table and return its coefficients."""
    mart = Mart.open(spark, data_dir)
    path = mart.output_folder("models/default_logistic")
    fit_logistic(mart.reusable("model_dataset"), FEATURES).save(spark, path)
    return (
        get_model_table(spark, path)
        .read()
        .select("term", "mean_value", "stddev_value", "coefficient")
    )


def default_scores(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Train on the outcomes known at ``cutoff`` and score all applications on or after that date."""
    mart = Mart.open(spark, data_dir)
    features = mart.reusable("feature_store")
    model = _train_and_save_default_model(mart, features, cutoff)
    path = mart.output_folder("scores/default_risk")
    table = PartitionedTable(
        spark, path, application_risk.SCORES_SCHEMA, "feature_snapshot_date"
    )
    months = [month for month in mart.months("feature_store") if month >= cutoff]
    table.replace(
        application_risk.score_applications(model, features, mart.read("label_store")),
        months,
    )
    return table.read(months)


def score_reason_codes(
    spark: SparkSession, data_dir: str, reasons: int = 4
) -> DataFrame:
    """Return the top risk-increasing features for each application on or after the default model's cutoff."""
    mart = Mart.open(spark, data_dir)
    features = mart.reusable("feature_store")
    model = _load_or_train_default_model(mart, features)
    return application_risk.compute_reason_codes(
        model, features.filter(F.col("feature_snapshot_date") >= model.cutoff), reasons
    )


def default_walk_forward(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[date] = BACKTEST_CUTOFFS
) -> DataFrame:
    """Backtest the logistic model by quarter, training only on the outcomes known at each cutoff."""
    mart = Mart.open(spark, data_dir)
    return application_risk.run_walk_forward_validation(
        mart.read("feature_store"), mart.read("label_store"), cutoffs
    )


def points_scorecard(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Train a points scorecard on the outcomes known at ``cutoff`` and score every application."""
    mart = Mart.open(spark, data_dir)
    features = mart.reusable("feature_store")
    return _train_and_save_scorecard(mart, features, cutoff).score(features)


def scorecard_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approval and default rates at each score cutoff for out-of-time applications."""
    mart = Mart.open(spark, data_dir)
    features = mart.reusable("feature_store")
    scorecard = _load_or_train_scorecard(mart, features)
    holdout_scores = scorecard.score(
        features.filter(F.col("feature_snapshot_date") >= scorecard.cutoff)
    )
    return build_cutoff_table(
        application_risk.with_outcome(holdout_scores, mart.read("label_store"))
    )


def scorecard_drift(
    spark: SparkSession, data_dir: str, baseline_year: int = 2023
) -> DataFrame:
    """Compute the monthly population stability index (PSI) of scorecard scores against the baseline year."""
    mart = Mart.open(spark, data_dir)
    features = mart.reusable("feature_store")
    return compute_psi(
        _load_or_train_scorecard(mart, features).score(features),
        ["score"],
        baseline_year,
    ).drop("feature")


def early_warning_scores(
    spark: SparkSession, data_dir: str, cutoff: date = WARNING_CUTOFF
) -> DataFrame:
    """Predict the next-month default probability for every performing loan month on or after ``cutoff``."""
    mart = Mart.open(spark, data_dir)
    threshold = mart.settings.label.days_past_due
    all_cases = early_warning.build_performing_cases(
        loan_months(spark, data_dir), mart.read("feature_store"), threshold
    )
    table = PartitionedTable(
        spark,
        mart.output_folder("scores/early_warning"),
        early_warning.WARNING_SCORES_SCHEMA,
    )
    months = [month for month in mart.months("silver_loans") if month >= cutoff]
    with staged(all_cases) as cases:
        model = early_warning.train_warning_model(cases, cutoff)
        model.save(spark, mart.output_folder("models/early_warning"))
        table.replace(early_warning.score_cases(model, cases), months)
    return table.read(months)


def clickstream_segments(
    spark: SparkSession, data_dir: str, segments: int = 5
) -> DataFrame:
    """Cluster customers into behavioural segments by their average clickstream measures."""
    mart = Mart.open(spark, data_dir)
    means_table = UnpartitionedTable(
        spark,
        mart.output_folder("models/clickstream_segments"),
        clickstream.SEGMENT_MEANS_SCHEMA,
    )
    profiles = clickstream.build_customer_profiles(mart.read("silver_clickstream"))
    return clickstream.segment_customers(profiles, segments, means_table)


def clickstream_components(
    spark: SparkSession, data_dir: str, components: int = 5
) -> DataFrame:
    """Compute the principal components of the clickstream measures."""
    return clickstream.principal_components(
        Mart.open(spark, data_dir).read("silver_clickstream"), components
    )
