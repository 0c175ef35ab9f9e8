"""Build a mart's stored tables: backfill a range of months, load one month, or resume an interrupted run."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping
from concurrent.futures import Future
from datetime import date

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from loanmart.operators.rows import union_all
from loanmart.parallel import JobPool
from loanmart.plans.catalog import TABLES
from loanmart.plans.corrections import resume_corrections
from loanmart.plans.mart import Mart, RowCounts, get_run_journal
from loanmart.sources.scratch import create_local_df
from loanmart.sources.tables import PartitionedTable


def build_tables(
    mart: Mart, months_by_table: Mapping[str, list[date]], run_id: str | None = None
) -> dict[str, RowCounts]:
    """Build the given months of each table concurrently, starting each table once its inputs are complete.

    If a table fails, its downstream tables are skipped and the error is raised.
    """

    def build_when_ready(name: str, upstream_futures: list[Future]) -> RowCounts:
        for future in upstream_futures:
            future.result()
        return (
            mart.build(name, months_by_table[name], run_id)
            if name in months_by_table
            else {}
        )

    futures: dict[str, Future] = {}
    with JobPool(mart.spark, len(TABLES)) as pool:
        for name, spec in TABLES.items():
            futures[name] = pool.submit(
                build_when_ready, name, [futures[source] for source in spec.inputs]
            )
    return {name: futures[name].result() for name in TABLES if name in months_by_table}


def run_journaled_backfill(
    mart: Mart, months_by_table: Mapping[str, list[date]]
) -> dict[str, RowCounts]:
    """Journal the run before calling :func:`build_tables`, so that :func:`resume_backfill` can resume it."""
    run_id = uuid.uuid4().hex
    mart.record_run(run_id, months_by_table)
    return build_tables(mart, months_by_table, run_id)


def run_backfill(
    mart: Mart, months: Iterable[date] | None = None
) -> dict[str, RowCounts]:
    """Build every stored table for ``months`` (default: all configured months).

    Each feed is read once and each table is written once, regardless of the number of months. A table
    skips the months after its feed has ended.
    """
    requested_months = None if months is None else list(months)
    return run_journaled_backfill(
        mart, {name: mart.months(name, requested_months) for name in mart.stored}
    )


def backfill_scratch_mart(
    spark: SparkSession, data_dir: str, *table_names: str
) -> Mart:
    """Create a mart in scratch space and backfill all months of the given tables."""
    mart = Mart.temporary(spark, data_dir, table_names)
    run_backfill(mart)
    return mart


def open_or_backfill_mart(
    spark: SparkSession, data_dir: str, *table_names: str
) -> Mart:
    """Open the mart in ``data_dir`` as is, or call :func:`backfill_scratch_mart` if it contains raw feeds."""
    mart = Mart.open(spark, data_dir)
    return mart if mart.root else backfill_scratch_mart(spark, data_dir, *table_names)


def run_month(mart: Mart, month: date) -> dict[str, RowCounts]:
    """Load or reprocess one month in every monthly table and rebuild the training table."""
    if month.day != 1:
        raise ValueError(f"{month} is not the first day of a month")
    return run_backfill(mart, [month])


def resume_backfill(spark: SparkSession, root: str) -> dict[str, RowCounts]:
    """Resume the last run in ``root`` with its original settings and return the row counts written.

    Only months completed by that run are skipped. Partially written months are rewritten, as are
    months from older runs, because their inputs may have been rebuilt since.
    Any interrupted correction is also resumed.
    """
    last_run = get_run_journal(spark, root).current()
    if not last_run:
        raise FileNotFoundError(f"No backfill was ever started in {root}")
    mart = Mart.open(spark, root)
    months_by_table = {}
    for name, months in last_run["work"].items():
        table = mart.table(name)
        if isinstance(table, PartitionedTable):
            table.recover()
        completed_partitions = table.log().complete(last_run["run"])
        pending_months = [
            date.fromisoformat(month)
            for month in months
            if month not in completed_partitions
        ]
        if pending_months or not (completed_partitions or TABLES[name].calendar):
            months_by_table[name] = pending_months
    row_counts = build_tables(mart, months_by_table, last_run["run"])
    resume_corrections(mart)
    mart.refresh_training_table()
    return row_counts


def _group_row_counts(mart: Mart, *columns: str) -> GroupedData:
    """Count stored rows per value of ``columns`` and group the counts by table and month, including empty months."""
    specs = [spec for spec in TABLES.values() if mart.stores(spec.name)]
    table_months = [
        (spec.name, month)
        for spec in specs
        for month in (mart.months(spec.name) if spec.calendar else [None])
    ]
    table_dfs = [
        mart.read(spec.name).selectExpr(
            f"'{spec.name}' AS table_name",
            f"{spec.month_column if spec.calendar else 'date(NULL)'} AS snapshot_date",
            *columns,
        )
        for spec in specs
    ]
    counts_df = (
        union_all(table_dfs).groupBy("table_name", "snapshot_date", *columns).count()
    )
    spine_df = create_local_df(
        mart.spark, table_months, {"table_name": "STRING", "snapshot_date": "DATE"}
    )
    return union_all([counts_df, spine_df.withColumn("count", F.lit(0))]).groupBy(
        "table_name", "snapshot_date"
    )


def count_table_rows(mart: Mart) -> DataFrame:
    """Count stored rows per table and month, without shuffling a row per customer."""
    return _group_row_counts(mart).agg(F.sum("count").alias("row_count"))


def count_rows_and_customers(mart: Mart) -> DataFrame:
    """Count stored rows and distinct customers per table and month, with zeros for empty months."""
    customer_row_counts = _group_row_counts(mart, "customer_id")
    return customer_row_counts.agg(
        F.sum("count").alias("row_count"),
        F.count("customer_id").alias("customer_count"),
    )
