"""Test that streaming jobs produce correct tables despite restarts, replayed batches and out-of-order rows."""

from __future__ import annotations

import random
from collections.abc import Callable
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanmart import Feeds, Mart
from loanmart.definitions import build_sql_definition
from loanmart.deliveries.loading import filter_feed_records
from loanmart.operators.bronze import filter_snapshots, get_rejected_rows
from loanmart.plans.backfill import backfill_scratch_mart
from loanmart.plans.corrections import get_corrected_loans_table
from loanmart.registry import QUERIES
from loanmart.schemas import (
    FEATURE_STORE_SCHEMA,
    FEEDS,
    LABEL_STORE_SCHEMA,
    SILVER_LOANS_SCHEMA,
)
from loanmart.settings import STANDARD_SETTINGS
from loanmart.sources.csv_files import extract_columns
from loanmart.sources.scratch import create_local_df
from loanmart.sources.tables import UnpartitionedTable
from loanmart.streaming import jobs
from loanmart.streaming.arrivals import DropFolder, replay_as_stream, read_folder_stream
from loanmart.streaming.sinks import AppendTable, UpsertTable, Schedule
from tests.support import (
    assert_matches_sql,
    assert_rows,
    get_data_file_mtimes,
    run_cases,
    write_rows,
)

# Job name -> (job function, input table, sink class, *extra sink arguments).
JOBS = {
    "stream_silver_loans": (
        jobs.publish_silver_loans,
        "loan_feed",
        AppendTable,
        SILVER_LOANS_SCHEMA,
    ),
    "stream_label_store": (
        jobs.publish_labels,
        "loan_feed",
        AppendTable,
        LABEL_STORE_SCHEMA,
    ),
    "stream_labelled_applications": (
        jobs.match_labels,
        "loan_feed",
        AppendTable,
        jobs.LABELLED_APPLICATIONS_SCHEMA,
        None,
    ),
    "stream_default_register": (
        jobs.register_defaults,
        "loan_feed",
        UpsertTable,
        jobs.DEFAULT_REGISTER_SCHEMA,
        "loan_id",
    ),
    "stream_monthly_arrears": (
        jobs.total_arrears,
        "loan_feed",
        UnpartitionedTable,
        jobs.MONTHLY_ARREARS_SCHEMA,
    ),
    "stream_latest_clickstream": (
        jobs.track_latest_clickstream,
        "clickstream_feed",
        UpsertTable,
        jobs.LATEST_CLICKSTREAM_SCHEMA,
        "customer_id",
    ),
}


def run_with_simulated_crash(
    feeds: Feeds,
    table_name: str,
    work_dir: Path,
    start_query: Callable[[DataFrame, Schedule], object],
) -> None:
    """Stream a table in two random halves, deleting the first batch's checkpoint commit to force a replay."""
    rows = pq.read_table(feeds.path(table_name)).to_pylist()
    random.Random(8).shuffle(rows)
    input_dir = work_dir / "arrivals"
    checkpoint_dir = work_dir / "checkpoint"
    input_dir.mkdir()

    def write_and_process(file_name: str, batch_rows: list[dict]) -> None:
        write_rows(input_dir / file_name, table_name, batch_rows)
        start_query(
            read_folder_stream(feeds.spark, str(input_dir), table_name),
            Schedule(str(checkpoint_dir)),
        ).awaitTermination()

    write_and_process("first.parquet", rows[::2])
    for commit_file in ("0", ".0.crc"):
        (checkpoint_dir / "commits" / commit_file).unlink()
    write_and_process("second.parquet", rows[1::2])


@pytest.fixture(scope="module")
def crashed_runs(spark, request, dirty_dir, tmp_path_factory):
    job_dirs = {name: tmp_path_factory.mktemp(name) for name in JOBS}

    def check_job(name):
        job, table_name, sink_class, *sink_args = JOBS[name]
        sink = sink_class(spark, str(job_dirs[name] / "target"), *sink_args)
        run_with_simulated_crash(
            Feeds(spark, dirty_dir),
            table_name,
            job_dirs[name],
            lambda df, schedule: job(df, sink, schedule),
        )
        assert_matches_sql(sink.read(), dirty_dir, build_sql_definition(name))

    return run_cases(spark, request, check_job)


def test_corrections_resume_after_crash(spark, dirty_dir, tmp_path):
    mart = backfill_scratch_mart(spark, dirty_dir, "silver_loans")
    feeds = mart.feeds
    run_with_simulated_crash(
        feeds,
        "loan_late_rows",
        tmp_path,
        lambda df, schedule: jobs.apply_corrections(df, mart, schedule),
    )
    assert_matches_sql(
        get_corrected_loans_table(mart).read().drop("received_at"),
        dirty_dir,
        build_sql_definition("loan_upsert"),
    )


def test_each_file_is_ingested_once(spark, dirty_dir, tmp_path):
    feeds = Feeds(spark, dirty_dir)
    root = str(tmp_path / "mart")
    run_with_simulated_crash(
        feeds,
        "feed_files",
        tmp_path,
        lambda files_df, schedule: jobs.ingest_files(files_df, root, schedule),
    )
    for feed in FEEDS.values():
        raw_df = extract_columns(
            filter_feed_records(feeds.table("feed_files"), feed), feed.schema
        )
        bronze, quarantine = jobs.get_ingest_tables(spark, root, feed)
        assert_rows(
            bronze.read(),
            filter_snapshots(raw_df, feed, STANDARD_SETTINGS.months(feed.name)),
        )
        assert_rows(
            quarantine.read(), get_rejected_rows(raw_df, feed, STANDARD_SETTINGS)
        )


@pytest.mark.parametrize(("batch_bytes", "batch_count"), [(1 << 30, 3), (1, 12)])
def test_replay_delivers_each_row_exactly_once_across_batches(
    spark, dirty_dir, tmp_path, batch_bytes, batch_count
):
    feeds, batches = Feeds(spark, dirty_dir), []
    stream_df = replay_as_stream(feeds, "loan_late_rows", batch_bytes=batch_bytes)
    Schedule(str(tmp_path)).for_each_batch(
        stream_df, lambda batch_df, _: batches.append(batch_df.collect())
    ).awaitTermination()
    assert len(batches) == batch_count
    assert_rows(
        [row for batch in batches for row in batch], feeds.table("loan_late_rows")
    )


def test_upsert_table_writes_only_changes_until_compaction(spark, tmp_path):
    schema = {"key": "STRING", "value": "INT"}
    table = UpsertTable(spark, str(tmp_path), schema, "key", most_layers=2)
    table.upsert(create_local_df(spark, [("a", 9), ("b", 9)], schema))
    initial_mtimes = get_data_file_mtimes(tmp_path)
    table.upsert(create_local_df(spark, [], schema))
    table.upsert(create_local_df(spark, [("a", None)], schema))
    assert initial_mtimes.items() < get_data_file_mtimes(tmp_path).items()

    updates_df = create_local_df(spark, [("b", 1), ("c", 1)], schema)
    with pytest.raises(Exception, match="disk full"):
        table.upsert(
            updates_df.repartition(2).withColumn(
                "value", F.raise_error("disk full").cast("int")
            )
        )
    assert_rows(table.read(), [("a", None), ("b", 9)])
    table.upsert(updates_df)
    assert_rows(
        spark.read.parquet(table.path).drop("layer"), [("a", None), ("b", 1), ("c", 1)]
    )


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name.startswith("stream_")]
)
def test_job_starts_with_empty_source(spark, empty_dir, tmp_path, name):
    mart = Mart.temporary(spark, empty_dir)
    mart.record_run("first", work={})
    assert QUERIES[name](spark, mart.root, DropFolder(str(tmp_path))).isEmpty()
