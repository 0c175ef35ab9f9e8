"""Streaming file sources: a live drop folder, or a stored table replayed as a stream."""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from loanmart.schemas import to_ddl
from loanmart.sources.feeds import INPUT_TABLES, Feeds
from loanmart.sources.folders import Folder
from loanmart.sources.scratch import new_scratch_folder

_FILES_PER_REPLAYED_BATCH = 4


class DropFolder(NamedTuple):
    """A landing folder for incoming Parquet files.

    With a trigger ``interval`` such as ``"1 minute"``, a job keeps polling the folder. Without one, the job
    processes the available files and stops, which suits runs launched by an external scheduler.
    """

    path: str
    interval: str | None = None


def read_folder_stream(
    spark: SparkSession, folder: str, table: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream Parquet files from ``folder`` using the schema of the named input table."""
    reader = spark.readStream.schema(to_ddl(INPUT_TABLES[table])).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # The default maxFileAge would skip files more than a week older than the newest file.
    return reader.option("maxFileAge", "36500d").parquet(folder)


def replay_as_stream(
    feeds: Feeds, table: str, batches: int = 3, batch_bytes: int = 16 << 30
) -> DataFrame:
    """Replay a stored input table in about ``batches`` micro-batches to backfill a streaming job.

    The table's files are streamed in place. If there are too few, the table is first copied into more files.
    More micro-batches are used if they would otherwise exceed ``batch_bytes``.
    """
    df, folder = feeds.table(table), feeds.path(table)
    if len(df.inputFiles()) < max(batches, 2):
        folder = f"{new_scratch_folder(feeds.spark)}/{table}"
        rows_per_file = math.ceil(df.count() / (batches * _FILES_PER_REPLAYED_BATCH))
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(folder)
        df = feeds.spark.read.schema(df.schema).parquet(folder)
    if Folder(feeds.spark, folder).size() > batches * batch_bytes:
        return (
            feeds.spark.readStream.schema(df.schema)
            .option("maxBytesPerTrigger", batch_bytes)
            .parquet(folder)
        )
    return read_folder_stream(
        feeds.spark, folder, table, math.ceil(len(df.inputFiles()) / batches)
    )
