"""Streaming jobs. Each takes a stream of raw rows, a target and a schedule, and returns the running query."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loanmart.operators.applications import (
    select_applications,
    find_hot_customers,
    with_latest_clickstream,
)
from loanmart.operators.bronze import filter_snapshots, get_rejected_rows
from loanmart.operators.gold import assemble_features, label_loans
from loanmart.operators.rows import get_max_row_per_key
from loanmart.operators.silver import clean_clickstream, clean_loans
from loanmart.parallel import run_in_parallel
from loanmart.plans.corrections import correct_loans, upsert_loans
from loanmart.plans.lookups import Applicants
from loanmart.plans.mart import Mart
from loanmart.schemas import CLICKSTREAM, FEEDS, LOANS, Feed, Schema
from loanmart.settings import STANDARD_SETTINGS, Settings
from loanmart.sources.csv_files import extract_columns, parse_file_records
from loanmart.sources.scratch import create_local_df
from loanmart.sources.tables import UnpartitionedTable
from loanmart.streaming.sinks import AppendTable, BatchedTable, UpsertTable, Schedule

LABELLED_APPLICATIONS_SCHEMA: Schema = {
    "loan_id": "STRING",
    "application_date": "DATE",
    "label_date": "DATE",
    "label": "INT",
}

LATEST_CLICKSTREAM_SCHEMA: Schema = {**CLICKSTREAM.schema, "rows_seen": "BIGINT"}

DEFAULT_REGISTER_SCHEMA: Schema = {
    "loan_id": "STRING",
    "first_default_date": "DATE",
    "last_default_date": "DATE",
    "default_months": "INT",
    "worst_dpd": "INT",
}

MONTHLY_ARREARS_SCHEMA: Schema = {
    "snapshot_date": "DATE",
    "row_count": "BIGINT",
    "overdue_rows": "BIGINT",
    "default_rows": "BIGINT",
    "balance_total": "DOUBLE",
    "overdue_total": "DOUBLE",
}


def _to_silver_loans(raw: DataFrame, settings: Settings) -> DataFrame:
    return clean_loans(filter_snapshots(raw, LOANS, settings.months(LOANS.name)))


def _filter_applications(loans: DataFrame, settings: Settings) -> DataFrame:
    return select_applications(loans).filter(
        F.col("snapshot_date") <= settings.features_end
    )


def get_ingest_tables(
    spark: SparkSession, root: str, feed: Feed
) -> tuple[BatchedTable, BatchedTable]:
    """Return the bronze and quarantine tables that :func:`ingest_files` writes for a feed."""
    lineage_schema = {"file_id": "BIGINT"}
    bronze = BatchedTable(
        spark,
        f"{root}/bronze/{feed.name}",
        {**lineage_schema, **feed.bronze_schema},
        file_format="csv",
    )
    quarantine_schema = {**lineage_schema, **feed.raw_schema, "reason": "STRING"}
    return bronze, BatchedTable(
        spark, f"{root}/quarantine/{feed.name}", quarantine_schema, month_column=None
    )


def ingest_files(
    files: DataFrame,
    root: str,
    schedule: Schedule,
    settings: Settings = STANDARD_SETTINGS,
) -> StreamingQuery:
    """Load each incoming CSV file into its feed's bronze table and quarantine records with invalid dates."""
    spark = files.sparkSession

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        def load_feed(feed: Feed) -> None:
            raw = extract_columns(
                batch_df.filter(F.col("feed") == feed.name), feed.schema
            )
            bronze, quarantine = get_ingest_tables(spark, root, feed)
            bronze.write(
                filter_snapshots(raw, feed, settings.months(feed.name)), batch_id
            )
            quarantine.write(get_rejected_rows(raw, feed, settings), batch_id)

        run_in_parallel(spark, load_feed, FEEDS.values())

    return schedule.for_each_stored_batch(
        parse_file_records(files.filter(F.col("feed").isin(*FEEDS))), load_batch
    )


def publish_silver_loans(
    raw: DataFrame,
    target: AppendTable,
    schedule: Schedule,
    settings: Settings = STANDARD_SETTINGS,
) -> StreamingQuery:
    """Cast and clean loan rows as they arrive, so late rows do not require reprocessing their month."""
    return target.start(_to_silver_loans(raw, settings), schedule)


def publish_labels(
    raw: DataFrame,
    target: AppendTable,
    schedule: Schedule,
    settings: Settings = STANDARD_SETTINGS,
) -> StreamingQuery:
    """Publish each loan's label, as defined in ``settings``, when its observation-month row arrives."""
    return target.start(
        label_loans(_to_silver_loans(raw, settings), settings.label), schedule
    )


def match_labels(
    raw: DataFrame,
    target: AppendTable,
    schedule: Schedule,
    settings: Settings = STANDARD_SETTINGS,
) -> StreamingQuery:
    """Match applications to their labels with a stream-stream join, regardless of arrival order.

    Both sides are deduplicated first, which limits join state to a few rows per loan and month.
    The join output is partitioned by loan, so a month-partitioned target would get a file per task and month.
    """
    loans = _to_silver_loans(raw, settings).filter("loan_id IS NOT NULL")
    applications = _filter_applications(loans, settings).selectExpr(
        "loan_id", "snapshot_date AS application_date"
    )
    labels = label_loans(loans, settings.label).selectExpr(
        "loan_id", "snapshot_date AS label_date", "label"
    )
    return target.start(
        applications.dropDuplicates().join(labels.dropDuplicates(), "loan_id"), schedule
    )


def _build_batch_features(applications: DataFrame, mart: Mart) -> DataFrame:
    applicants = Applicants(mart, applications)
    hot_customers = find_hot_customers(applications)
    attributes, financials = map(
        applicants.same_month, ("silver_attributes", "silver_financials")
    )
    enriched_df = with_latest_clickstream(
        applications, applicants.clickstream(), hot_customers
    )
    return assemble_features(enriched_df, attributes, financials, hot_customers)


def publish_features(
    raw: DataFrame, target: BatchedTable, schedule: Schedule, mart: Mart
) -> StreamingQuery:
    """Deduplicate incoming applications and build their feature rows from the mart's customer tables.

    Those tables must already contain the application's month; otherwise the job fails and can be resumed later.
    """

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        target.write(_build_batch_features(batch_df, mart), batch_id)

    applications = _filter_applications(
        _to_silver_loans(raw, mart.settings), mart.settings
    )
    return schedule.for_each_stored_batch(applications.dropDuplicates(), publish_batch)


def track_latest_clickstream(
    raw: DataFrame,
    target: UpsertTable,
    schedule: Schedule,
    settings: Settings = STANDARD_SETTINGS,
) -> StreamingQuery:
    """Upsert each customer's latest clickstream row. An older row that arrives late only updates the count."""
    clickstream = clean_clickstream(
        filter_snapshots(raw, CLICKSTREAM, settings.months(CLICKSTREAM.name))
    )
    valid_df = clickstream.filter("customer_id IS NOT NULL")
    latest_df = get_max_row_per_key(
        valid_df, ["customer_id"], ["snapshot_date"], rows_seen=F.count("*")
    )
    return schedule.for_each_batch(
        latest_df, lambda batch_df, _: target.upsert(batch_df), "update"
    )


def register_defaults(
    raw: DataFrame,
    target: UpsertTable,
    schedule: Schedule,
    settings: Settings = STANDARD_SETTINGS,
) -> StreamingQuery:
    """Maintain a register of every loan that has ever reached the label's days-past-due threshold."""
    loans = _to_silver_loans(raw, settings).filter(
        "loan_id IS NOT NULL AND overdue_amt > 0"
    )
    defaults_df = (
        loans.filter(F.col("dpd") >= settings.label.days_past_due)
        .groupBy("loan_id")
        .agg(
            F.min("snapshot_date").alias("first_default_date"),
            F.max("snapshot_date").alias("last_default_date"),
            F.size(F.collect_set("snapshot_date")).alias("default_months"),
            F.max("dpd").alias("worst_dpd"),
        )
    )
    return schedule.for_each_batch(
        defaults_df, lambda batch_df, _: target.upsert(batch_df), "update"
    )


def total_arrears(
    raw: DataFrame,
    target: UnpartitionedTable,
    schedule: Schedule,
    settings: Settings = STANDARD_SETTINGS,
) -> StreamingQuery:
    """Maintain monthly arrears totals. The table has only one row per month, so each batch overwrites it."""
    if not target.exists():
        target.replace(create_local_df(raw.sparkSession, [], MONTHLY_ARREARS_SCHEMA))
    totals = (
        _to_silver_loans(raw, settings)
        .groupBy("snapshot_date")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(F.col("overdue_amt") > 0).alias("overdue_rows"),
            F.count_if(F.col("dpd") >= settings.label.days_past_due).alias(
                "default_rows"
            ),
            F.sum("balance").alias("balance_total"),
            F.sum("overdue_amt").alias("overdue_total"),
        )
    )
    return schedule.for_each_batch(
        totals, lambda batch_df, _: target.replace(batch_df.repartition(1)), "complete"
    )


def apply_corrections(
    late_rows: DataFrame, mart: Mart, schedule: Schedule, training_table: bool = True
) -> StreamingQuery:
    """Merge each batch of late-arriving loan rows into the mart's silver loans, labels and features.

    The training table only supports full overwrites. Set ``training_table`` to False to avoid rebuilding it
    after every batch that affects it, and call the mart's ``refresh_training_table`` when needed.
    """
    merge_fn = correct_loans if training_table else upsert_loans
    return schedule.for_each_stored_batch(
        late_rows, lambda batch_df, _: merge_fn(mart, batch_df)
    )
