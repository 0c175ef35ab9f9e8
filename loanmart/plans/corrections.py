"""Apply durable loan-month corrections to a stored mart.

A correction is first persisted under the mart's root, so every later build of the silver loans includes it.
It is then merged by key into each monthly table that depends on the loans, without rebuilding whole months.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanmart.operators.applications import (
    align_clickstream,
    select_applications,
    find_hot_customers,
)
from loanmart.operators.bronze import collect_snapshot_months
from loanmart.operators.corrections import (
    get_latest_corrections,
    filter_valid_corrections,
)
from loanmart.operators.gold import assemble_features, label_loans
from loanmart.operators.rows import union_all
from loanmart.operators.silver import clean_loans
from loanmart.parallel import run_in_parallel
from loanmart.plans.lookups import Applicants
from loanmart.plans.mart import Mart
from loanmart.schemas import LOAN_MONTH_KEY, RECEIPT_SCHEMA
from loanmart.sources.folders import Journal
from loanmart.sources.scratch import staged
from loanmart.sources.tables import PartitionedTable

_FEATURE_TABLES = ("application_clickstream", "feature_store")
_LOAN_TABLES = ("silver_loans", "label_store", *_FEATURE_TABLES)


def get_corrected_loans_table(mart: Mart) -> PartitionedTable:
    """Return the silver loans table with the correction receipt columns, which are null for original feed rows."""
    table = mart.table("silver_loans")
    return replace(table, schema={**table.schema, **RECEIPT_SCHEMA})


def _get_pending_corrections_journal(mart: Mart) -> Journal:
    """Return the write-ahead journal of months whose corrections are not yet merged into every monthly table."""
    return Journal(mart.spark, f"{mart.corrections().path}/_unfinished")


def _derive_rows_by_table(mart: Mart, loans: DataFrame) -> dict[str, DataFrame]:
    """Derive each stored table's rows for the given silver loans, which have one row per loan month."""
    dfs_by_table = {
        "silver_loans": loans,
        "label_store": label_loans(loans, mart.settings.label),
    }
    if months := mart.built_months(*_FEATURE_TABLES):
        applications = select_applications(loans).filter(
            F.col("snapshot_date").isin(months)
        )
        applicants = Applicants(mart, applications)
        hot_customers = find_hot_customers(applications)
        aligned_df = dfs_by_table["application_clickstream"] = align_clickstream(
            applications, applicants.clickstream(), hot_customers
        )
        customer_dfs = map(
            applicants.same_month, ("silver_attributes", "silver_financials")
        )
        dfs_by_table["feature_store"] = assemble_features(
            aligned_df, *customer_dfs, hot_customers
        )
    return {name: dfs_by_table[name] for name in filter(mart.stores, dfs_by_table)}


def _propagate_corrections(mart: Mart, corrections: DataFrame) -> None:
    with staged(clean_loans(corrections)) as loans:
        updates_by_table = _derive_rows_by_table(mart, loans)

        def merge_into_table(name: str) -> None:
            table = (
                get_corrected_loans_table(mart)
                if name == "silver_loans"
                else mart.table(name)
            )
            month_column = table.partition_column
            built_months = mart.built_months(name)
            keys_df = (
                loans.select(*LOAN_MONTH_KEY)
                .toDF("loan_id", month_column)
                .filter(F.col(month_column).isin(built_months))
            )
            with staged(
                updates_by_table[name].filter(F.col(month_column).isin(built_months))
            ) as updates_df:
                table.merge(keys_df, updates_df)

        run_in_parallel(mart.spark, merge_into_table, updates_by_table)
    _get_pending_corrections_journal(mart).append({})


def resume_corrections(mart: Mart) -> None:
    """Resume an interrupted correction, rebuilding any partially written months."""
    if not (months := _get_pending_corrections_journal(mart).current().get("months")):
        return
    mart.corrections().recover()
    for name in filter(mart.stores, _LOAN_TABLES):
        log = mart.table(name).log()
        mart.build(
            name,
            map(
                date.fromisoformat,
                log.partitions().intersection(months) - log.complete(),
            ),
        )
    _propagate_corrections(mart, mart.corrections().read(months))


def upsert_loans(mart: Mart, late_rows: DataFrame) -> list[date]:
    """Upsert late loan rows as corrections into all stored monthly tables and return the affected months.

    The latest version of a loan month replaces all its rows. Replays and older versions that arrive
    out of order rewrite no table files. A month must have been built before it can be corrected.
    """
    resume_corrections(mart)
    incoming_df = filter_valid_corrections(late_rows, mart.months("silver_loans"))
    if months := collect_snapshot_months(incoming_df):
        mart.table("silver_loans").log().require(months)
        _get_pending_corrections_journal(mart).append(
            {"months": list(map(str, months))}
        )
        corrections_table = mart.corrections()
        corrections_table.rewrite(
            get_latest_corrections(
                union_all([corrections_table.read(months), incoming_df])
            ),
            months,
        )
        _propagate_corrections(
            mart,
            corrections_table.read(months).join(
                incoming_df, LOAN_MONTH_KEY, "left_semi"
            ),
        )
    return months


def correct_loans(mart: Mart, late_rows: DataFrame) -> list[date]:
    """Run :func:`upsert_loans`, then refresh the training table if any feature or label has changed."""
    months = upsert_loans(mart, late_rows)
    mart.refresh_training_table()
    return months
