"""Label report queries. ``data_dir`` contains either raw feeds or a stored mart."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from loanmart.labels import alternatives, rates
from loanmart.operators.corrections import build_loan_corrections
from loanmart.plans.mart import Mart
from loanmart.portfolio.queries import loan_months
from loanmart.settings import LabelDefinition

CANDIDATE_DEFINITIONS = tuple(
    LabelDefinition(dpd, mob) for dpd in (30, 60, 90) for mob in (3, 6, 9, 12)
)


def label_definition_grid(
    spark: SparkSession,
    data_dir: str,
    definitions: Sequence[LabelDefinition] = CANDIDATE_DEFINITIONS,
) -> DataFrame:
    """Write the labels for each definition and return their monthly default rates."""
    mart = Mart.open(spark, data_dir)
    loans = mart.read("silver_loans")
    months = mart.months("silver_loans")
    labels = alternatives.write_label_grid(
        loans, definitions, months, mart.output_folder("label_grid")
    )
    return rates.compute_default_rates(
        labels.groupBy("label_def", "snapshot_date"), "label_count"
    )


def ever_default_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare point-in-time and ever-default labels to identify defaults cured before the observation date."""
    return alternatives.build_ever_default_labels(
        loan_months(spark, data_dir), Mart.open(spark, data_dir).settings.label
    )


def cross_default_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare loan labels with borrower labels, where a default on any loan applies to all the customer's loans."""
    return alternatives.build_borrower_labels(
        loan_months(spark, data_dir), Mart.open(spark, data_dir).settings.label
    )


def label_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels added, removed or flipped by late-arriving loan rows."""
    mart = Mart.open(spark, data_dir)
    corrections = build_loan_corrections(
        mart.feeds.table("loan_late_rows"), mart.months("silver_loans")
    )
    return alternatives.diff_corrected_labels(
        mart.read("silver_loans"), corrections, mart.settings.label
    )


def default_rate_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return default rates by application year, age band and past late payments, including all subtotals."""
    return rates.compute_rates_by_segment(
        Mart.open(spark, data_dir).read("model_dataset")
    )


def loan_type_default_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return default rates by the types of other loans that applicants held."""
    mart = Mart.open(spark, data_dir)
    return rates.compute_rates_by_loan_type(
        mart.read("model_dataset"), mart.read("silver_financials")
    )
