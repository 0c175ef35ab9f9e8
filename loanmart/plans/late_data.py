"""Update a stored mart with late-arriving data for months that were already processed.

Each job reprocesses only the affected months and is safe to interrupt and rerun with the same rows.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame

from loanmart.operators.applications import align_clickstream, find_hot_customers
from loanmart.operators.bronze import filter_snapshots, collect_snapshot_months
from loanmart.operators.corrections import find_improved_matches
from loanmart.operators.silver import clean_clickstream
from loanmart.plans.backfill import build_tables
from loanmart.plans.catalog import get_downstream_tables
from loanmart.plans.mart import Mart
from loanmart.schemas import CLICKSTREAM, Feed
from loanmart.sources.scratch import materialise, staged


def _rebuild(mart: Mart, months_by_table: Mapping[str, list[date]]) -> None:
    if any(months_by_table.values()):
        build_tables(
            mart,
            {
                name: months
                for name, months in months_by_table.items()
                if mart.stores(name)
            },
        )


def rerun_late_months(mart: Mart, feed: Feed, late_rows: DataFrame) -> list[date]:
    """Append late rows to a feed and reprocess their months in every stored downstream table.

    Existing rows are not replaced. Rows for a month that was never built are picked up by its first run.
    Late clickstream also affects later months and requires :func:`refresh_clickstream`.
    """
    if feed is CLICKSTREAM:
        raise ValueError(
            "Late clickstream rows affect later months too; use refresh_clickstream"
        )
    mart.accept_late_rows(feed, late_rows)
    tables = [f"bronze_{feed.name}", *get_downstream_tables(f"bronze_{feed.name}")]
    months = collect_snapshot_months(
        filter_snapshots(
            late_rows, feed, mart.months(tables[0], mart.built_months(*tables))
        )
    )
    _rebuild(mart, dict.fromkeys(tables, months))
    return months


def refresh_clickstream(mart: Mart, late_rows: DataFrame) -> DataFrame:
    """Append late rows to the clickstream feed, update the mart and return the applications that changed.

    A late row can only add a candidate match, so changes are detected by matching applications
    against the late rows alone. Only application months with such a match are rebuilt.
    """
    mart.accept_late_rows(CLICKSTREAM, late_rows)
    snapshot_tables = ["bronze_clickstream", "silver_clickstream"]
    downstream_tables = get_downstream_tables("silver_clickstream")
    processed_months = mart.months(
        "silver_clickstream", mart.built_months(*snapshot_tables, *downstream_tables)
    )
    late_clickstream = clean_clickstream(
        filter_snapshots(late_rows, CLICKSTREAM, processed_months)
    )
    late_months = collect_snapshot_months(late_clickstream)

    earliest_month = min(late_months, default=date.max)
    applications = mart.applications(
        month
        for month in mart.built_months(*downstream_tables)
        if month >= earliest_month
    )
    aligned_df = align_clickstream(
        applications, late_clickstream, find_hot_customers(applications)
    )
    with staged(
        aligned_df.filter("clickstream_snapshot_date IS NOT NULL")
    ) as candidates_df:
        affected_months = collect_snapshot_months(candidates_df)
        aligned_table = mart.table("application_clickstream")
        comparable_months = aligned_table.log().complete() & set(
            map(str, affected_months)
        )
        changes_df = materialise(
            find_improved_matches(aligned_table.read(comparable_months), candidates_df)
        )

    _rebuild(
        mart,
        dict.fromkeys(snapshot_tables, late_months)
        | dict.fromkeys(downstream_tables, affected_months),
    )
    return changes_df
