"""Idempotent file-based streaming sinks: replaying a micro-batch leaves the output unchanged."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from loanmart.operators.rows import get_max_row_per_key
from loanmart.schemas import Schema, to_ddl
from loanmart.sources.folders import Folder
from loanmart.sources.scratch import create_local_df, staged
from loanmart.sources.tables import FORMAT_OPTIONS, PartitionedTable

BatchHandler = Callable[[DataFrame, int], object]


@dataclass(frozen=True)
class Schedule:
    """The checkpoint location and trigger interval of a streaming job.

    Without an ``interval`` such as ``"1 minute"``, the job processes all available input and then stops.
    """

    checkpoint: str
    interval: str | None = None

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        """Start a streaming query with this checkpoint location and trigger."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .start()
        )

    def for_each_batch(
        self, stream: DataFrame, handler: BatchHandler, output_mode: str = "append"
    ) -> StreamingQuery:
        """Start a query that calls ``handler(batch_df, batch_id)``, which should read each batch only once."""
        return self.start(
            stream.writeStream.outputMode(output_mode).foreachBatch(handler)
        )

    def for_each_stored_batch(
        self, stream: DataFrame, handler: BatchHandler
    ) -> StreamingQuery:
        """Like :meth:`for_each_batch`, but stage each batch to storage first.

        ``handler`` can then read the batch repeatedly without re-running stateful operators. It reads in
        the caller's session, where adaptive query execution is available.
        """

        def run_batch(batch_df: DataFrame, batch_id: int) -> None:
            with staged(batch_df, stream.sparkSession) as staged_df:
                handler(staged_df, batch_id)

        return self.for_each_batch(stream, run_batch)


@dataclass(frozen=True)
class AppendTable:
    """A Parquet table written by Spark's file sink, whose metadata log excludes files from failed batches."""

    spark: SparkSession
    path: str
    schema: Schema
    month_column: str | None = "snapshot_date"

    def start(self, stream: DataFrame, schedule: Schedule) -> StreamingQuery:
        """Append a stream to the table, partitioning by ``month_column`` if it is set."""
        writer = (
            stream.select(*self.schema)
            .writeStream.format("parquet")
            .option("path", self.path)
        )
        return schedule.start(
            writer.partitionBy(self.month_column) if self.month_column else writer
        )

    def read(self) -> DataFrame:
        """Read the rows of all committed batches."""
        return (
            self.spark.read.schema(to_ddl(self.schema))
            .parquet(self.path)
            .select(*self.schema)
        )


@dataclass(frozen=True)
class BatchedTable:
    """A table partitioned by month (optional) and batch ID. A replayed batch overwrites its own partitions."""

    spark: SparkSession
    path: str
    schema: Schema
    month_column: str | None = "snapshot_date"
    file_format: str = "parquet"

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write one batch using dynamic partition overwrite."""
        partition_cols = [self.month_column] if self.month_column else []
        df = (
            df.select(*self.schema)
            .hint("rebalance", *partition_cols)
            .withColumn("batch", F.lit(batch_id))
        )
        writer = df.write.options(
            partitionOverwriteMode="dynamic", **FORMAT_OPTIONS[self.file_format]
        )
        writer.save(
            self.path, self.file_format, "overwrite", [*partition_cols, "batch"]
        )

    def read(self) -> DataFrame:
        """Read the rows of all batches."""
        if not Folder(self.spark, self.path).count("*=*"):
            return create_local_df(self.spark, [], self.schema)
        reader = self.spark.read.options(**FORMAT_OPTIONS[self.file_format])
        return reader.load(self.path, self.file_format, to_ddl(self.schema)).select(
            *self.schema
        )


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table with one current row per key.

    Each upsert writes only the changed rows as a new delta layer, so its cost does not grow with
    the table. Layers are compacted when there are more than ``most_layers``. Tools that read the
    files directly instead of using :meth:`read` see one row per key after :meth:`compact`.
    """

    spark: SparkSession
    path: str
    schema: Schema
    key: str
    most_layers: int = 50

    def upsert(self, df: DataFrame) -> None:
        """Insert or update rows by key. ``df`` must contain at most one row per key."""
        self._storage.recover()
        next_layer = len(self._layers())
        self._storage.replace(
            df.withColumn("layer", F.lit(next_layer)), [next_layer], rebalance=False
        )
        if next_layer >= self.most_layers:
            self.compact()

    def compact(self) -> None:
        """Merge all layers into one."""
        self._storage.recover()
        if len(layers := self._layers()) > 1:
            self._storage.rewrite(self.read().withColumn("layer", F.lit(0)), layers)

    def read(self) -> DataFrame:
        """Read the current row for each key. Uncommitted upserts are not visible."""
        layers = self._layers()
        df = self._storage.read(layers)
        return (
            get_max_row_per_key(df, [self.key], ["layer"]) if len(layers) > 1 else df
        ).select(*self.schema)

    @property
    def _storage(self) -> PartitionedTable:
        return PartitionedTable(
            self.spark, self.path, {**self.schema, "layer": "INT"}, "layer"
        )

    def _layers(self) -> list[str]:
        log = self._storage.log()
        return log.with_rows(log.settled())
