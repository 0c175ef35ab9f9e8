"""Load delivered files with differing schemas into a single table."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanmart.operators.bronze import filter_snapshots
from loanmart.operators.silver import clean_financials
from loanmart.schemas import FINANCIALS, SILVER_FINANCIALS_SCHEMA, Feed, Schema, quoted
from loanmart.sources.csv_files import is_malformed, extract_columns, parse_file_records
from loanmart.sources.tables import PartitionedTable


def filter_feed_records(files: DataFrame, feed: Feed) -> DataFrame:
    """Return the parsed records of the files delivered for ``feed``."""
    return parse_file_records(files.filter(F.col("feed") == feed.name).drop("feed"))


def parse_feed_records(records: DataFrame, feed: Feed) -> DataFrame:
    """Map records from a file table or directory to the feed's string columns, adding a ``malformed`` flag."""
    parsed = extract_columns(
        records.withColumn("malformed", is_malformed()), feed.schema
    )
    return parsed.select(
        *(name for name in parsed.columns if name != "malformed"), "malformed"
    )


def load_financial_files(
    files: DataFrame,
    output_dir: str,
    months: Sequence[date],
    extra_columns: Sequence[str] = (),
) -> PartitionedTable:
    """Clean and load financial files into a month-partitioned table, keeping ``file_id`` for lineage.

    ``extra_columns`` are source columns outside the feed's schema to pass through as strings.
    """
    raw = extract_columns(
        filter_feed_records(files, FINANCIALS), [*FINANCIALS.schema, *extra_columns]
    )
    schema = {
        "file_id": "BIGINT",
        **SILVER_FINANCIALS_SCHEMA,
        **dict.fromkeys(extra_columns, "STRING"),
    }
    table = PartitionedTable(files.sparkSession, output_dir, schema)
    table.replace(clean_financials(filter_snapshots(raw, FINANCIALS, months)), months)
    return table


def count_extra_column_values(
    df: DataFrame, table_name: str, schema: Schema
) -> DataFrame:
    """Return monthly value counts, including nulls, for every column not in ``schema``."""
    map_args = [
        arg
        for name in df.columns
        if name not in schema
        for arg in (F.lit(name), F.col(quoted(name)))
    ]
    extra_entries = F.explode(
        F.create_map(*map_args).cast("MAP<STRING, STRING>")
    ).alias("column_name", "column_value")
    unpivoted = df.select(
        F.lit(table_name).alias("table_name"), "snapshot_date", extra_entries
    )
    return unpivoted.groupBy(*unpivoted.columns).agg(F.count("*").alias("row_count"))
