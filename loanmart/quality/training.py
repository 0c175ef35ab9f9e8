"""Audits of the training table: application coverage and data leakage."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from loanmart.functions.dates import calendar_months_between
from loanmart.operators.rows import union_all
from loanmart.schemas import (
    APPLICATION_KEY,
    CUSTOMER_MONTH_KEY,
    LABEL_STORE_SCHEMA,
    SILVER_LOANS_SCHEMA,
)
from loanmart.settings import LabelDefinition
from loanmart.sources.scratch import materialise

FORBIDDEN_FEATURES = {
    "name",
    "ssn",
    "occupation",
    *SILVER_LOANS_SCHEMA,
    *LABEL_STORE_SCHEMA,
} - set(APPLICATION_KEY)


class LeakageError(ValueError):
    """Raised when a feature table contains PII, loan outcomes or data from after the application date."""


def compute_join_coverage(
    aligned_df: DataFrame,
    attributes_df: DataFrame,
    financials_df: DataFrame,
    labels_df: DataFrame,
) -> DataFrame:
    """Count, per month, the applications with a match in each source and the resulting feature rows.

    Rows are counted per customer and month rather than joined, to avoid fan-out for customers with many rows.
    """
    labelled_df = (
        labels_df.select("loan_id").distinct().withColumn("labelled", F.lit(True))
    )
    sources = {
        "application": aligned_df.join(labelled_df, "loan_id", "left"),
        "attributes": attributes_df.select(*CUSTOMER_MONTH_KEY).dropna(),
        "financials": financials_df.select(*CUSTOMER_MONTH_KEY).dropna(),
    }
    combined_df = union_all(
        df.withColumn("side", F.lit(source)) for source, df in sources.items()
    )
    customer_counts_df = combined_df.groupBy(*CUSTOMER_MONTH_KEY).agg(
        *(
            F.expr(f"count_if(side = '{source}') AS {source}_rows")
            for source in sources
        ),
        F.expr("count_if(clickstream_snapshot_date = snapshot_date) AS same_month"),
        F.expr("count_if(clickstream_snapshot_date < snapshot_date) AS older"),
        F.expr("count(labelled) AS labelled"),
    )
    return (
        customer_counts_df.groupBy("snapshot_date")
        .agg(
            F.expr("sum(application_rows) AS applications"),
            F.expr(
                "sum(if(attributes_rows > 0, application_rows, 0)) AS with_attributes"
            ),
            F.expr(
                "sum(if(financials_rows > 0, application_rows, 0)) AS with_financials"
            ),
            F.expr("sum(same_month) AS clickstream_same_month"),
            F.expr("sum(older) AS clickstream_older"),
            F.expr("sum(application_rows - same_month - older) AS clickstream_none"),
            F.expr("sum(labelled) AS with_label"),
            F.expr(
                "sum(application_rows * greatest(attributes_rows, 1) * greatest(financials_rows, 1)) AS feature_rows"
            ),
        )
        .filter("applications > 0")
    )


def check_feature_columns(columns: Iterable[str]) -> None:
    """Raise :class:`LeakageError` if ``columns`` includes a PII or loan outcome column."""
    if forbidden := FORBIDDEN_FEATURES.intersection(map(str.lower, columns)):
        raise LeakageError(f"Not allowed as features: {', '.join(sorted(forbidden))}")


def find_misaligned_labels(
    features_df: DataFrame, labels_df: DataFrame, label_def: LabelDefinition
) -> DataFrame:
    """Find training rows whose label date is not ``label_def.month_on_book`` months after their feature date.

    Two more severe problems raise :class:`LeakageError` instead of being reported: a PII or outcome column
    among the features, and clickstream dated after its application, whether or not the loan has a label.
    """
    check_feature_columns(features_df.columns)
    applications_df = features_df.groupBy("loan_id", "feature_snapshot_date").agg(
        F.count("*").alias("feature_rows"),
        F.max("clickstream_snapshot_date").alias("latest_click"),
    )
    observation = Observation()
    leak_count_expr = F.expr("count_if(latest_click > feature_snapshot_date) AS leaks")
    feature_counts_df = materialise(
        applications_df.observe(observation, leak_count_expr)
    )
    if leak_count := observation.get["leaks"]:
        raise LeakageError(
            f"{leak_count} applications hold clickstream from after their date"
        )

    label_counts_df = labels_df.groupBy(
        "loan_id", F.col("snapshot_date").alias("label_date")
    ).count()
    months_apart = calendar_months_between("feature_snapshot_date", "label_date")
    finding = (
        F.when(months_apart <= 0, "label_not_after_features")
        .when(months_apart < label_def.month_on_book, "short_window")
        .otherwise("long_window")
    )
    joined_df = feature_counts_df.join(label_counts_df, "loan_id")
    return joined_df.filter(months_apart != label_def.month_on_book).select(
        "loan_id",
        "feature_snapshot_date",
        "label_date",
        months_apart.alias("months_apart"),
        finding.alias("finding"),
        F.expr("feature_rows * count AS dataset_rows"),
    )


def find_unlabelled_applications(
    loans_df: DataFrame, label_def: LabelDefinition, application_cutoff: date
) -> DataFrame:
    """Find applications whose loan has no row at the label's month on book, with the reason."""
    mob = F.col("mob")
    snapshot_date = F.col("snapshot_date")
    has_loan_id = F.col("loan_id").isNotNull()
    loan_summary_df = loans_df.groupBy("loan_id").agg(
        F.collect_set(
            F.when((mob == 0) & (snapshot_date <= application_cutoff), snapshot_date)
        ).alias("applied"),
        F.bool_or(has_loan_id & (mob == label_def.month_on_book)).alias("labelled"),
        F.max(F.when(has_loan_id, mob)).alias("last_mob"),
        F.max(F.when(has_loan_id, snapshot_date)).alias("last_snapshot_date"),
    )
    reason = (
        F.when(~has_loan_id, "no_loan_id")
        .when(F.col("last_mob") < label_def.month_on_book, "not_reached")
        .otherwise("month_missing")
    )
    return loan_summary_df.filter("NOT labelled").select(
        "loan_id",
        F.explode("applied").alias("snapshot_date"),
        "last_mob",
        "last_snapshot_date",
        reason.alias("reason"),
    )
