"""Mart-wide maintenance: applying new settings and purging customers past their retention period."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import functions as F

from loanmart.operators.rows import union_all
from loanmart.operators.sieve import build_bloom_filter, split_by_bloom_filter
from loanmart.parallel import run_in_parallel
from loanmart.plans.backfill import resume_backfill, run_journaled_backfill
from loanmart.plans.catalog import TABLES, get_downstream_tables
from loanmart.plans.mart import Mart, RowCounts
from loanmart.schemas import CUSTOMER_MONTH_KEY, FEEDS
from loanmart.settings import Settings
from loanmart.sources.scratch import staged
from loanmart.sources.tables import PartitionedTable


def _list_monthly_tables(mart: Mart) -> list[str]:
    return [name for name in mart.stored if TABLES[name].calendar]


def reconfigure(mart: Mart, settings: Settings) -> dict[str, RowCounts]:
    """Apply new date or label settings to a stored mart, persist them for later runs, and return written row counts.

    Months entering a table's range are built and months leaving it are emptied. A new label definition rebuilds
    all labels. Changing the clickstream range rebuilds features from the earliest added or removed month. Other
    files are untouched. If monthly runs have not reached the end date, no months are added after the last one built.
    """
    resume_backfill(mart.spark, mart.root)
    old_mart = Mart.open(mart.spark, mart.root)
    if settings == old_mart.settings:
        return {}
    new_mart = replace(old_mart, settings=settings)
    monthly_tables = _list_monthly_tables(old_mart)
    is_up_to_date = all(
        set(old_mart.months(name)) <= set(old_mart.built_months(name))
        for name in monthly_tables
    )
    last_month = (
        date.max
        if is_up_to_date
        else max(old_mart.built_months(*monthly_tables), default=date.min)
    )
    changed_click_months = set(old_mart.months("silver_clickstream")) ^ set(
        new_mart.months("silver_clickstream")
    )
    stale_from = dict.fromkeys(
        get_downstream_tables("silver_clickstream"),
        min(changed_click_months, default=date.max),
    )
    stale_from["label_store"] = (
        date.max if settings.label == old_mart.settings.label else date.min
    )

    build_plan = {}
    for name in monthly_tables:
        old_months, new_months, built_months = (
            set(old_mart.months(name)),
            set(new_mart.months(name)),
            set(old_mart.built_months(name)),
        )
        added_months = {
            month for month in new_months - old_months if month <= last_month
        }
        stale_months = {
            month
            for month in new_months & built_months
            if month >= stale_from.get(name, date.max)
        }
        if added_months | stale_months:
            build_plan[name] = sorted(added_months | stale_months)
        old_mart.table(name).drop(sorted(built_months & (old_months - new_months)))
    return run_journaled_backfill(
        new_mart,
        build_plan
        | {name: [] for name in new_mart.stored if name not in monthly_tables},
    )


def purge_inactive_customers(mart: Mart, cutoff: date) -> None:
    """Delete all stored rows for customers whose latest record across the bronze tables is before ``cutoff``.

    This includes late rows and corrections but not the raw feeds, so any month rebuilt from the feeds must be
    purged again. Partitions without expired customers are not rewritten. The bronze tables determine who has
    expired and are purged last, so an interrupted purge can be completed by rerunning it.
    """
    bronze_names = [f"bronze_{name}" for name in FEEDS]
    non_bronze_tables = [
        mart.table(name)
        for name in _list_monthly_tables(mart)
        if name not in bronze_names
    ]
    non_bronze_tables += [mart.corrections(), *map(mart.late_rows, FEEDS.values())]
    bronze_tables = list(map(mart.table, filter(mart.stores, bronze_names)))
    for table in non_bronze_tables + bronze_tables:
        table.recover()
    for name in _list_monthly_tables(mart):
        mart.table(name).log().require(mart.built_months(name))
    customer_months = union_all(
        mart.read(name).select(*CUSTOMER_MONTH_KEY) for name in bronze_names
    ).dropna()
    last_activity = customer_months.groupBy("customer_id").agg(
        F.max("snapshot_date").alias("last_seen")
    )
    inactive_ids = last_activity.filter(F.col("last_seen") < cutoff).select(
        "customer_id"
    )

    with staged(inactive_ids) as expired_ids, staged(
        build_bloom_filter(expired_ids, "customer_id")
    ) as bloom_filter:

        def purge_table(table: PartitionedTable) -> None:
            candidates, _ = split_by_bloom_filter(
                table.read(table.log().settled()), "customer_id", bloom_filter
            )
            rows_to_delete = candidates.join(expired_ids, "customer_id", "left_semi")
            partitions = [
                value
                for (value,) in rows_to_delete.select(table.partition_column)
                .distinct()
                .collect()
            ]
            # Only Bloom filter matches go through the join, so only they need rebalancing by the partition column.
            candidates, non_candidates = split_by_bloom_filter(
                table.read(partitions), "customer_id", bloom_filter
            )
            false_positives = candidates.join(
                expired_ids, "customer_id", "left_anti"
            ).hint("rebalance", table.partition_column)
            table.rewrite(
                union_all([non_candidates, false_positives]),
                partitions,
                rebalance=False,
            )

        for tables in (non_bronze_tables, bronze_tables):
            run_in_parallel(mart.spark, purge_table, tables)
    mart.refresh_training_table()
