"""Application default risk model, trained only on outcomes known as of a cut-off date."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanmart.models.logistic import LogisticModel, fit_logistic, fit_robust_logistic
from loanmart.operators.gold import attach_labels
from loanmart.operators.ranks import separation
from loanmart.operators.rows import union_all
from loanmart.parallel import run_in_parallel
from loanmart.schemas import FEATURES, Schema
from loanmart.sources.scratch import materialise, create_local_df, staged

APPLICATION_KEY = ["loan_id", "feature_snapshot_date"]

SCORES_SCHEMA: Schema = {
    "loan_id": "STRING",
    "feature_snapshot_date": "DATE",
    "default_probability": "DOUBLE",
    "label": "INT",
}


def _is_known_at(cutoff: date) -> Column:
    return (F.col("feature_snapshot_date") < cutoff) & (F.col("label_date") <= cutoff)


def build_training_set(
    features: DataFrame, labels: DataFrame, cutoff: date
) -> DataFrame:
    """Return features and labels for applications made before ``cutoff`` whose outcome was known by then."""
    return (
        attach_labels(features, labels)
        .filter(_is_known_at(cutoff))
        .select(*FEATURES, "label")
    )


def train_default_model(
    features: DataFrame, labels: DataFrame, cutoff: date
) -> LogisticModel:
    """Train the default risk model using only data available as of ``cutoff``."""
    with staged(build_training_set(features, labels, cutoff)) as training_set:
        return replace(fit_robust_logistic(training_set, FEATURES), cutoff=cutoff)


def with_outcome(scores: DataFrame, labels: DataFrame) -> DataFrame:
    """Add each loan's maximum ``label`` (null if unlabelled) to the scores, dropping rows with a null ``loan_id``."""
    max_labels = labels.groupBy("loan_id").agg(F.max("label").alias("label"))
    return scores.filter("loan_id IS NOT NULL").join(max_labels, "loan_id", "left")


def score_applications(
    model: LogisticModel, features: DataFrame, labels: DataFrame
) -> DataFrame:
    """Return each application's default probability, averaged over its feature rows, and its label if available."""
    applications = features.groupBy(*APPLICATION_KEY)
    return with_outcome(
        applications.agg(F.avg(model.probability()).alias("default_probability")),
        labels,
    )


def compute_reason_codes(
    model: LogisticModel, features: DataFrame, max_reasons: int
) -> DataFrame:
    """Return the top ``max_reasons`` features that raise each application's risk relative to an average applicant.

    ``log_odds_added`` is exact: summed over all features, it equals the application's log odds minus the
    intercept. Features that are missing or lower the risk are excluded, and an application with no
    adverse features gets one row with null reason columns.
    """
    contributions = model.contributions()
    effects_sql = ", ".join(
        f"struct(avg({contribution}) AS log_odds_added, '{name}' AS feature, avg(`{name}`) AS feature_value)"
        for name, contribution in contributions.items()
    )
    applications = (
        features.filter("loan_id IS NOT NULL")
        .groupBy(*APPLICATION_KEY)
        .agg(
            F.avg(model.probability()).alias("default_probability"),
            F.expr(f"array({effects_sql}) AS effects"),
        )
    )
    adverse_effects = F.filter("effects", lambda effect: effect.log_odds_added > 0)
    top_reasons = F.posexplode_outer(
        F.slice(F.sort_array(adverse_effects, asc=False), 1, max_reasons)
    ).alias("place", "reason")
    return applications.select(
        *APPLICATION_KEY, "default_probability", top_reasons
    ).selectExpr(
        *APPLICATION_KEY,
        "default_probability",
        "place + 1 AS reason_rank",
        "reason.feature",
        "reason.feature_value",
        "reason.log_odds_added",
    )


def run_walk_forward_validation(
    features: DataFrame,
    labels: DataFrame,
    cutoffs: Sequence[date],
    test_months: int = 3,
) -> DataFrame:
    """Train a plain logistic model at each cut-off and evaluate it on the next ``test_months`` of applications."""
    spark = features.sparkSession
    labelled = attach_labels(features, labels).select(
        "feature_snapshot_date", "label_date", *FEATURES, "label"
    )
    with staged(labelled) as df:
        models = run_in_parallel(
            spark,
            lambda cutoff: fit_logistic(df.filter(_is_known_at(cutoff)), FEATURES),
            cutoffs,
        )
        snapshot_date = F.col("feature_snapshot_date")
        test_predictions = [
            df.filter(
                (snapshot_date >= cutoff)
                & (snapshot_date < F.add_months(F.lit(cutoff), test_months))
            ).select(
                F.lit(cutoff).alias("cutoff_date"),
                model.probability().alias("probability"),
                "label",
            )
            for cutoff, model in zip(cutoffs, models, strict=True)
        ]
        scored = materialise(union_all(test_predictions))
        train_counts = df.select(
            *(F.count_if(_is_known_at(cutoff)) for cutoff in cutoffs)
        ).first()

    folds = zip(
        cutoffs, train_counts, (model.is_fitted for model in models), strict=True
    )
    train_summary = create_local_df(
        spark,
        folds,
        {"cutoff_date": "DATE", "train_rows": "BIGINT", "fitted": "BOOLEAN"},
    )
    discrimination = separation(
        scored.withColumn("value", F.col("probability").cast("float")), "cutoff_date"
    )
    calibration = scored.groupBy("cutoff_date").agg(
        F.expr("avg(pow(probability - label, 2)) AS brier"),
        F.avg("probability").alias("mean_probability"),
    )
    return (
        train_summary.join(discrimination, "cutoff_date", "left")
        .join(calibration, "cutoff_date", "left")
        .selectExpr(
            "cutoff_date",
            "train_rows",
            "zeroifnull(good_count + bad_count) AS test_rows",
            "zeroifnull(bad_count) AS test_defaults",
            *(
                f"if(fitted AND auc IS NOT NULL, {name}, NULL) AS {name}"
                for name in ("auc", "brier", "mean_probability")
            ),
        )
    )
