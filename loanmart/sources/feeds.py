"""Readers for the mart's raw input feeds."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanmart.schemas import (
    CLICKSTREAM,
    FEEDS,
    FINANCIALS,
    LOANS,
    RECEIPT_SCHEMA,
    SILVER_FINANCIALS_SCHEMA,
    SILVER_LOANS_SCHEMA,
    Feed,
    Schema,
    to_ddl,
    quoted,
)
from loanmart.sources import csv_files
from loanmart.sources.folders import Folder

INPUT_TABLES: Mapping[str, Schema] = {
    **{feed.table: feed.raw_schema for feed in FEEDS.values()},
    "loan_late_rows": LOANS.late_schema,
    "clickstream_late_rows": CLICKSTREAM.late_schema,
    "feed_files": csv_files.DELIVERED_FILES_SCHEMA,
    "backfill_requests": {
        "request_id": "BIGINT",
        "feed": "STRING",
        "start_date": "DATE",
        "end_date": "DATE",
    },
    "loan_recoveries": {
        "entry_id": "BIGINT",
        "loan_id": "STRING",
        "entry_date": "DATE",
        "entry_type": "STRING",
        "amount_cents": "BIGINT",
    },
}

# The mart derives these columns itself, so they are never accepted as extra columns from upstream.
_DERIVED_COLUMNS = {
    LOANS.name: {*SILVER_LOANS_SCHEMA, *RECEIPT_SCHEMA},
    FINANCIALS.name: {*SILVER_FINANCIALS_SCHEMA},
}


@dataclass(frozen=True)
class Feeds:
    """Reader for a directory of input tables, each a file or directory named ``<table>.parquet``.

    A feed can also be read from CSV with a header: the path mapped to its name in ``csv_paths``, the
    ``feed_files`` table if ``delivered`` is set, or a file or directory named ``<table>.csv``.
    Columns are always resolved by name. Columns outside the schema pass through the feed's bronze and
    silver tables as strings but never become features. ``extra_columns`` is an optional per-feed allowlist for them.
    """

    spark: SparkSession
    folder: str
    csv_paths: Mapping[str, str] = field(default_factory=dict)
    extra_columns: Mapping[str, Sequence[str]] = field(default_factory=dict)
    delivered: bool = False

    def path(self, table: str) -> str:
        """Return the Parquet path of an input table."""
        return f"{self.folder}/{table}.parquet"

    def has(self, table: str) -> bool:
        """Return whether an input table exists as Parquet."""
        return Folder(self.spark, self.folder).has(f"{table}.parquet")

    def table(self, table: str) -> DataFrame:
        """Read a Parquet input table with its declared schema."""
        return self.spark.read.schema(to_ddl(INPUT_TABLES[table])).parquet(
            self.path(table)
        )

    def read(self, feed: Feed) -> DataFrame:
        """Read all rows of a feed as string columns."""
        if path := self._csv_path(feed):
            headers_df = csv_files.read_csv_headers(self.spark, path)
            records_df = csv_files.read_csv_records(self.spark, path, headers_df)
        elif self.delivered:
            files_df = self.table("feed_files").filter(F.col("feed") == feed.name)
            headers_df, records_df = csv_files.parse_file_headers(
                files_df
            ), csv_files.parse_file_records(files_df)
        else:
            return self._read_parquet(feed, self.path(feed.table), feed.raw_schema)
        extra_cols = [
            name
            for name in csv_files.collect_column_names(headers_df)
            if self._is_extra(feed, name)
        ]
        return csv_files.extract_columns(
            records_df.select("header", "fields"), [*feed.schema, *extra_cols]
        )

    def read_late(self, feed: Feed, path: str) -> DataFrame:
        """Read a feed's late-arriving rows and their receipt metadata from Parquet."""
        return self._read_parquet(feed, path, feed.late_schema)

    def _is_extra(self, feed: Feed, name: str) -> bool:
        is_allowed = feed.name not in self.extra_columns or name in map(
            str.lower, self.extra_columns[feed.name]
        )
        return (
            is_allowed
            and name not in feed.schema
            and name not in _DERIVED_COLUMNS.get(feed.name, ())
        )

    def _read_parquet(self, feed: Feed, path: str, schema: Schema) -> DataFrame:
        df = self.spark.read.schema(to_ddl(schema)).parquet(path)
        source_dtypes = (
            self.spark.read.option("mergeSchema", True).parquet(path).dtypes
            if df.inputFiles()
            else []
        )
        extra_schema = {
            name.lower(): dtype
            for name, dtype in source_dtypes
            if name.lower() not in schema
        }
        if not (
            extra_schema := {
                name: dtype
                for name, dtype in extra_schema.items()
                if self._is_extra(feed, name)
            }
        ):
            return df
        extended_df = self.spark.read.schema(
            to_ddl({**schema, **extra_schema})
        ).parquet(path)
        return extended_df.withColumns(
            {name: F.col(quoted(name)).cast("string") for name in extra_schema}
        )

    def _csv_path(self, feed: Feed) -> str | None:
        if feed.name in self.csv_paths or self.delivered:
            return self.csv_paths.get(feed.name)
        name = f"{feed.table}.csv"
        return (
            f"{self.folder}/{name}"
            if Folder(self.spark, self.folder).has(name)
            else None
        )
