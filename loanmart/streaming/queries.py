"""Entry points that run each streaming job end to end and read its output table.

With ``arrivals``, a job runs against the stored mart in ``data_dir``: it writes its table and checkpoint
under ``live/``, and each call resumes from that checkpoint. Without ``arrivals``, the job does a
trial run in scratch space by replaying the feeds.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanmart.operators.rows import union_all
from loanmart.plans.backfill import backfill_scratch_mart
from loanmart.plans.corrections import get_corrected_loans_table
from loanmart.plans.mart import Mart
from loanmart.schemas import (
    CLICKSTREAM,
    FEATURE_STORE_SCHEMA,
    FEEDS,
    LABEL_STORE_SCHEMA,
    LOANS,
    SILVER_LOANS_SCHEMA,
)
from loanmart.sources.tables import UnpartitionedTable
from loanmart.streaming import jobs
from loanmart.streaming.arrivals import DropFolder, replay_as_stream, read_folder_stream
from loanmart.streaming.sinks import AppendTable, BatchedTable, UpsertTable, Schedule


@dataclass(frozen=True)
class _JobContext:
    """The mart, input stream, output path and schedule for one job."""

    mart: Mart
    stream: DataFrame
    path: str
    schedule: Schedule


def _prepare_job(
    spark: SparkSession,
    data_dir: str,
    arrivals: DropFolder | None,
    name: str,
    source: str,
    needs: Sequence[str] = (),
) -> _JobContext:
    """Set up job ``name`` to read input table ``source``. A trial run first backfills the tables in ``needs``."""
    if arrivals:
        mart = Mart.open(spark, data_dir)
        interval = arrivals.interval
        if mart.root is None:
            raise ValueError(
                f"{data_dir} holds no mart in which to keep the job's progress"
            )
        stream = read_folder_stream(spark, arrivals.path, source)
    else:
        mart = backfill_scratch_mart(spark, data_dir, *needs)
        interval = None
        stream = replay_as_stream(mart.feeds, source)
    schedule = Schedule(mart.output_folder(f"live/progress/{name}"), interval)
    return _JobContext(mart, stream, mart.output_folder(f"live/{name}"), schedule)


def stream_file_ingest(
    spark: SparkSession, data_dir: str, arrivals: DropFolder | None = None
) -> DataFrame:
    """Ingest files and return row and file counts by feed and month. Rejected records have a null month."""
    ctx = _prepare_job(spark, data_dir, arrivals, "deliveries", "feed_files")
    jobs.ingest_files(
        ctx.stream, ctx.path, ctx.schedule, ctx.mart.settings
    ).awaitTermination()
    feed_dfs = []
    for feed in FEEDS.values():
        bronze, quarantine = jobs.get_ingest_tables(spark, ctx.path, feed)
        records = union_all(
            [
                bronze.read().select("file_id", "snapshot_date"),
                quarantine.read().select("file_id"),
            ]
        )
        feed_dfs.append(records.withColumn("feed", F.lit(feed.name)))
    by_month = union_all(feed_dfs).groupBy("feed", "snapshot_date")
    return by_month.agg(
        F.count("*").alias("row_count"), F.count_distinct("file_id").alias("file_count")
    )


def stream_silver_loans(
    spark: SparkSession, data_dir: str, arrivals: DropFolder | None = None
) -> DataFrame:
    """Append incoming rows to a month-partitioned silver loans table and return it."""
    ctx = _prepare_job(spark, data_dir, arrivals, "silver_loans", LOANS.table)
    target = AppendTable(spark, ctx.path, SILVER_LOANS_SCHEMA)
    jobs.publish_silver_loans(
        ctx.stream, target, ctx.schedule, ctx.mart.settings
    ).awaitTermination()
    return target.read()


def stream_label_store(
    spark: SparkSession, data_dir: str, arrivals: DropFolder | None = None
) -> DataFrame:
    """Label incoming observation-month rows using the mart's label definition and return the label store."""
    ctx = _prepare_job(spark, data_dir, arrivals, "label_store", LOANS.table)
    target = AppendTable(spark, ctx.path, LABEL_STORE_SCHEMA)
    jobs.publish_labels(
        ctx.stream, target, ctx.schedule, ctx.mart.settings
    ).awaitTermination()
    return target.read()


def stream_labelled_applications(
    spark: SparkSession, data_dir: str, arrivals: DropFolder | None = None
) -> DataFrame:
    """Return applications joined to their labels. The two can arrive months apart and in either order."""
    ctx = _prepare_job(spark, data_dir, arrivals, "labelled_applications", LOANS.table)
    target = AppendTable(
        spark, ctx.path, jobs.LABELLED_APPLICATIONS_SCHEMA, month_column=None
    )
    jobs.match_labels(
        ctx.stream, target, ctx.schedule, ctx.mart.settings
    ).awaitTermination()
    return target.read()


def stream_feature_store(
    spark: SparkSession, data_dir: str, arrivals: DropFolder | None = None
) -> DataFrame:
    """Build features for incoming applications from existing customer tables and return the feature store."""
    customer_tables = ["silver_attributes", "silver_financials", "silver_clickstream"]
    ctx = _prepare_job(
        spark, data_dir, arrivals, "feature_store", LOANS.table, needs=customer_tables
    )
    target = BatchedTable(
        spark, ctx.path, FEATURE_STORE_SCHEMA, "feature_snapshot_date"
    )
    jobs.publish_features(ctx.stream, target, ctx.schedule, ctx.mart).awaitTermination()
    return target.read()


def stream_latest_clickstream(
    spark: SparkSession, data_dir: str, arrivals: DropFolder | None = None
) -> DataFrame:
    """Upsert and return the latest clickstream row for each customer."""
    ctx = _prepare_job(
        spark, data_dir, arrivals, "latest_clickstream", CLICKSTREAM.table
    )
    target = UpsertTable(spark, ctx.path, jobs.LATEST_CLICKSTREAM_SCHEMA, "customer_id")
    jobs.track_latest_clickstream(
        ctx.stream, target, ctx.schedule, ctx.mart.settings
    ).awaitTermination()
    target.compact()
    return target.read()


def stream_default_register(
    spark: SparkSession, data_dir: str, arrivals: DropFolder | None = None
) -> DataFrame:
    """Update and return the register of loans that have reached the label's days-past-due threshold."""
    ctx = _prepare_job(spark, data_dir, arrivals, "default_register", LOANS.table)
    target = UpsertTable(spark, ctx.path, jobs.DEFAULT_REGISTER_SCHEMA, "loan_id")
    jobs.register_defaults(
        ctx.stream, target, ctx.schedule, ctx.mart.settings
    ).awaitTermination()
    target.compact()
    return target.read()


def stream_monthly_arrears(
    spark: SparkSession, data_dir: str, arrivals: DropFolder | None = None
) -> DataFrame:
    """Update and return the monthly arrears totals, including late-arriving rows."""
    ctx = _prepare_job(spark, data_dir, arrivals, "monthly_arrears", LOANS.table)
    target = UnpartitionedTable(spark, ctx.path, jobs.MONTHLY_ARREARS_SCHEMA)
    jobs.total_arrears(
        ctx.stream, target, ctx.schedule, ctx.mart.settings
    ).awaitTermination()
    return target.read()


def stream_loan_upsert(
    spark: SparkSession, data_dir: str, arrivals: DropFolder | None = None
) -> DataFrame:
    """Upsert a stream of corrections into the mart's own silver loans table and return it."""
    ctx = _prepare_job(
        spark,
        data_dir,
        arrivals,
        "loan_upsert",
        "loan_late_rows",
        needs=["silver_loans"],
    )
    jobs.apply_corrections(
        ctx.stream, ctx.mart, ctx.schedule, bool(ctx.schedule.interval)
    ).awaitTermination()
    ctx.mart.refresh_training_table()
    return get_corrected_loans_table(ctx.mart).read().drop("received_at")
