"""Label comparisons under alternative default definitions and after corrections."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanmart.functions.delinquency import default_flag
from loanmart.operators.applications import find_hot_customers
from loanmart.operators.gold import label_loans, select_observation_rows
from loanmart.operators.rows import union_all
from loanmart.operators.skew import salted_join
from loanmart.parallel import run_in_parallel
from loanmart.portfolio.histories import loan_history_window
from loanmart.schemas import (
    APPLICATION_KEY,
    CUSTOMER_MONTH_KEY,
    LABEL_STORE_SCHEMA,
    LOAN_MONTH_KEY,
)
from loanmart.settings import LabelDefinition
from loanmart.sources.scratch import materialise
from loanmart.sources.tables import PartitionedTable


def write_label_grid(
    loans: DataFrame,
    definitions: Sequence[LabelDefinition],
    months: Sequence[date],
    output_dir: str,
) -> DataFrame:
    """Write one monthly label store per definition to ``output_dir/<name>`` and return their union.

    The loans are scanned only once, selecting the observation rows for all definitions.
    """
    spark = loans.sparkSession
    observation_mobs = sorted({definition.month_on_book for definition in definitions})
    filtered_loans = loans.filter(F.col("mob").isin(observation_mobs)).select(
        *APPLICATION_KEY, "mob", "dpd"
    )
    observations = materialise(filtered_loans.hint("rebalance", "mob", "snapshot_date"))

    def write_labels(definition: LabelDefinition) -> DataFrame:
        table = PartitionedTable(
            spark, f"{output_dir}/{definition.name}", LABEL_STORE_SCHEMA
        )
        table.replace(label_loans(observations, definition), months, rebalance=False)
        return table.read(months)

    return union_all(run_in_parallel(spark, write_labels, dict.fromkeys(definitions)))


def build_ever_default_labels(
    loan_months: DataFrame, definition: LabelDefinition
) -> DataFrame:
    """Return each loan's point-in-time label and an ever-default label that includes previously cured defaults."""
    with_max_dpd = loan_months.withColumn(
        "max_dpd", F.max("dpd").over(loan_history_window())
    )
    observations = with_max_dpd.filter(F.col("mob") == definition.month_on_book)
    earliest = observations.withColumn(
        "observation", F.row_number().over(loan_history_window())
    ).filter("observation = 1")
    labels = earliest.select(
        "loan_id",
        F.col("snapshot_date").alias("observation_date"),
        default_flag("dpd", definition.days_past_due).alias("point_label"),
        "max_dpd",
        default_flag("max_dpd", definition.days_past_due).alias("ever_label"),
    )
    return labels.withColumn("cured", F.expr("ever_label > point_label"))


def build_borrower_labels(
    loan_months: DataFrame, definition: LabelDefinition
) -> DataFrame:
    """Label each observed loan, adding a borrower label that is 1 if the customer has any loan in default that month.

    Loans are aggregated per customer and month to avoid a many-to-many self-join.
    """
    label = default_flag("dpd", definition.days_past_due).alias("loan_label")
    labelled_loans = materialise(loan_months.select(*APPLICATION_KEY, "mob", label))
    customer_totals = labelled_loans.groupBy(*CUSTOMER_MONTH_KEY).agg(
        F.count("*").alias("loans"), F.sum("loan_label").alias("defaults")
    )
    observations = select_observation_rows(labelled_loans, definition)
    return salted_join(
        observations,
        customer_totals,
        CUSTOMER_MONTH_KEY,
        "left",
        find_hot_customers(observations),
        ["loan_id"],
    ).selectExpr(
        *APPLICATION_KEY,
        "loan_label",
        "coalesce(loans - 1, 0) AS other_loans",
        "coalesce(defaults - loan_label, 0) AS other_defaults",
        "int(coalesce(defaults, loan_label) > 0) AS borrower_label",
    )


def diff_corrected_labels(
    loans: DataFrame, corrections: DataFrame, definition: LabelDefinition
) -> DataFrame:
    """Return the labels that would be added, removed or flipped by upserting ``corrections`` into ``loans``.

    A correction replaces exactly the rows with its key, so the merged table never needs to be built.
    """
    diff_inputs = [
        label_loans(loans, definition).selectExpr(
            *LOAN_MONTH_KEY, "label AS old_label"
        ),
        label_loans(corrections, definition).selectExpr(
            *LOAN_MONTH_KEY, "label AS new_label"
        ),
        corrections.selectExpr(*LOAN_MONTH_KEY, "true AS corrected"),
    ]
    grouped = union_all(diff_inputs).groupBy(*LOAN_MONTH_KEY)
    comparison = grouped.agg(
        *(F.max(name).alias(name) for name in ("old_label", "new_label", "corrected"))
    )
    change_type = (
        F.when(F.isnull("old_label"), "added")
        .when(F.isnull("new_label"), "removed")
        .otherwise("flipped")
    )
    changed_labels = comparison.filter(
        "corrected AND old_label IS DISTINCT FROM new_label"
    )
    return changed_labels.drop("corrected").withColumn("change_type", change_type)
