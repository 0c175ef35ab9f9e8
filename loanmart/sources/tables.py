"""Table storage with partition overwrites and a write log that prevents reads of partial writes.

Data is plain Hive-style Parquet or gzipped CSV that any tool can read. Alongside it, ``_journal`` tracks
which partitions are complete and which are being written. Concurrent writers are not supported.
"""

from __future__ import annotations

import csv
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F

from loanmart.schemas import Schema, to_ddl, quoted
from loanmart.sources.folders import Folder, Journal
from loanmart.sources.scratch import create_local_df

PartitionValue = date | int | str
"""A partition column value, or its string form in the directory name."""

# These options let any string round-trip through CSV, including padding, quotes and line breaks.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "multiLine": True,
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "enforceSchema": False,
}
FORMAT_OPTIONS = {"csv": CSV_OPTIONS, "parquet": {}}
# Multiline CSV files are not splittable anyway, so gzip does not reduce parallelism.
_CSV_COMPRESSION = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}

_BUCKET_COLUMN = "id_bucket"


class Clustering(NamedTuple):
    """Clustering of each partition by an ID column, to limit I/O for operations on a few IDs.

    With multiple ``buckets``, each partition has one subdirectory per hash bucket. In a ``searchable``
    table, files are also sorted by the ID and have Bloom filters on it.
    """

    column: str | None = None
    buckets: int = 1
    searchable: bool = False


class IncompleteTableError(RuntimeError):
    """Raised when a job requests data whose write has not completed."""


class WriteLog:
    """Commit log that tracks which partitions of a table are complete and which run wrote them.

    Each write lists the cells it overwrites. A cell is a leaf directory: either a whole partition or
    a single bucket, identified as ``partition/subdirectory``.
    """

    def __init__(self, spark: SparkSession, table_path: str):
        self._table_path = table_path
        self._journal = Journal(spark, f"{table_path}/_journal")
        self._entries: dict[str, dict] = self._journal.current()

    @property
    def version(self) -> int:
        """The log version, which increases with every write."""
        return self._journal.version

    def notes(self, key: str) -> list:
        """Return the metadata value for ``key`` from each partition that has one."""
        return [entry[key] for entry in self._entries.values() if key in entry]

    def partitions(self) -> set[str]:
        """Return all logged partitions, including incomplete ones."""
        return set(self._entries)

    def row_counts(self) -> dict[str, int]:
        """Return the row count of each complete partition."""
        return {name: self._entries[name]["rows"] for name in self.complete()}

    def complete(self, run: str | None = None) -> set[str]:
        """Return the complete partitions, optionally filtered to those written by ``run``."""
        return {
            name
            for name, entry in self._entries.items()
            if entry["complete"] and run in (None, entry["run"])
        }

    def staged(self) -> dict[str, list[str]]:
        """Return the incomplete partitions that have staged data, grouped by staging directory."""
        partitions_by_dir = defaultdict(list)
        for name, entry in self._entries.items():
            if entry["staging"]:
                partitions_by_dir[entry["staging"]].append(name)
        return partitions_by_dir

    def settled(self) -> set[str]:
        """Return the partitions that readers must account for: those that are complete or staged."""
        return self.complete().union(*self.staged().values())

    def with_rows(self, partitions: Iterable[PartitionValue] | None) -> list[str]:
        """Return the non-empty partitions among ``partitions`` (all if None). Raises if any is incomplete."""
        names = (
            self.partitions()
            if partitions is None
            else self.partitions() & set(map(str, partitions))
        )
        self.require(names)
        return sorted(name for name in names if self._entries[name]["rows"])

    def require(self, partitions: Iterable[PartitionValue]) -> None:
        """Raise :class:`IncompleteTableError` unless all ``partitions`` are complete."""
        if missing := sorted(set(map(str, partitions)) - self.complete()):
            raise IncompleteTableError(
                f"{self._table_path} has no finished write for {', '.join(missing)}"
            )

    def begin(
        self, cells: Iterable[PartitionValue], staging: str | None = None
    ) -> None:
        """Mark partitions as incomplete and record their staging directory, if any."""
        for cell in cells:
            self._entries.setdefault(_get_partition_value(cell), {}).update(
                complete=False, staging=staging
            )
        self._journal.append(self._entries)

    def finish(
        self,
        row_counts: Mapping[PartitionValue, int],
        run: str | None = None,
        **metadata: object,
    ) -> None:
        """Mark partitions as complete. If ``run`` is omitted, each keeps its previous run ID."""
        for cell, row_count in row_counts.items():
            partition, _, bucket = str(cell).partition("/")
            self._entries.setdefault(partition, {}).setdefault("cells", {})[
                bucket
            ] = row_count
        for entry in map(self._entries.get, set(map(_get_partition_value, row_counts))):
            row_count = sum(entry["cells"].values())
            entry.update(
                metadata,
                complete=True,
                staging=None,
                rows=row_count,
                run=run or entry.get("run"),
            )
        self._journal.append(self._entries)

    def forget(self, partitions: Iterable[PartitionValue]) -> None:
        """Remove truncated partitions from the log, so they are treated as never written."""
        for partition in partitions:
            self._entries.pop(str(partition), None)
        self._journal.append(self._entries)


def _get_partition_value(cell: PartitionValue) -> str:
    return str(cell).partition("/")[0]


def list_parquet_columns(rows: DataFrame) -> list[str]:
    """List all columns in the merged schema of a DataFrame's Parquet input files, including undeclared ones."""
    files = [unquote(file) for file in rows.inputFiles()]
    return (
        rows.sparkSession.read.option("mergeSchema", True).parquet(*files).columns
        if files
        else []
    )


@dataclass(frozen=True)
class PartitionedTable:
    """A table with one directory per value of ``partition_column``, usually a month.

    With ``keeps_extras``, writes store all input columns, and reads return the schema plus any extra string columns.
    """

    spark: SparkSession
    path: str
    schema: Schema
    partition_column: str = "snapshot_date"
    file_format: str = "parquet"
    keeps_extras: bool = False
    clustering: Clustering = Clustering()

    def log(self) -> WriteLog:
        """Load the current state of the table's write log."""
        return WriteLog(self.spark, self.path)

    def read(self, partitions: Iterable[PartitionValue] | None = None) -> DataFrame:
        """Read the given partitions (all by default) without listing other partition directories."""
        log = self.log()
        return self._read_cells(log, log.with_rows(partitions))

    def look_up(
        self, ids: Sequence[str], partitions: Iterable[PartitionValue]
    ) -> DataFrame:
        """Look up a few IDs in the clustering column, using bucket pruning and row group skipping."""
        log, column = self.log(), self.clustering.column
        cells = log.with_rows(partitions)
        if self.clustering.buckets > 1:
            buckets_df = create_local_df(
                self.spark, zip(ids), {column: "STRING"}
            ).select(self._bucket())
            cells = self._existing(
                self._cells(cells, {bucket for (bucket,) in buckets_df.collect()})
            )
        return self._read_cells(log, cells).filter(F.col(column).isin(*ids))

    def replace(
        self,
        rows: DataFrame,
        partitions: Sequence[PartitionValue],
        run: str | None = None,
        rebalance: bool = True,
    ) -> dict[PartitionValue, int]:
        """Overwrite ``partitions`` with ``rows`` and return the row count of each.

        Listed partitions with no new rows are truncated, and unlisted partitions are unchanged.
        ``rebalance`` evens out file sizes and can be disabled if the input is already partitioned to match.
        """
        if not partitions:
            return {}
        rows = self._conformed(rows)
        partition_counts = Counter()
        if rebalance or self.clustering.buckets > 1:
            rows = rows.hint("rebalance", *self._folder_columns)
        for cell, count in self._write(rows, self._cells(partitions), run).items():
            partition_counts[_get_partition_value(cell)] += count
        return {partition: partition_counts[str(partition)] for partition in partitions}

    def merge(self, keys_df: DataFrame, rows: DataFrame) -> None:
        """Replace all records matching ``keys_df`` (an ID and the partition column) with ``rows``.

        Only changed buckets are rewritten, in a single write with no extra shuffle. A failure can leave
        their partitions incomplete, so use this only for tables that can be rebuilt. Both DataFrames
        are read several times and should be materialised.
        """
        if not (cells := self._cells_holding(keys_df)):
            return
        log = self.log()
        log.require(map(_get_partition_value, cells))
        matched_df = self._read_cells(log, self._existing(cells)).join(
            keys_df, keys_df.columns, "left_semi"
        )
        combined_df = matched_df.withColumn("_side", F.lit(-1)).unionByName(
            rows.withColumn("_side", F.lit(1)), True
        )
        diff_df = combined_df.groupBy(
            *map(quoted, combined_df.drop("_side").columns)
        ).agg(F.sum("_side").alias("_balance"))
        if changed_cells := self._cells_holding(diff_df.filter("_balance <> 0")):
            unmatched_df = self._read_cells(log, self._existing(changed_cells)).join(
                keys_df, keys_df.columns, "left_anti"
            )
            self._write(
                self._conformed(
                    unmatched_df.unionByName(rows, allowMissingColumns=True)
                ),
                changed_cells,
            )

    def rewrite(
        self,
        rows: DataFrame,
        partitions: Sequence[PartitionValue],
        rebalance: bool = True,
    ) -> None:
        """Overwrite partitions with rows derived from their current contents.

        The new rows are fully staged before any existing file is modified, so a failure causes no data
        loss and :meth:`recover` can complete the write. See :meth:`replace` for ``rebalance``.
        """
        if not partitions:
            return
        rows = self._conformed(rows)
        if rebalance:
            rows = rows.hint("rebalance", *self._folder_columns)
        with Folder(self.spark, self.path).staging_folder("_staging/rows") as staging:
            rows.write.mode("append").parquet(f"{self.path}/{staging}")
            self._publish(staging, partitions)

    def recover(self) -> None:
        """Complete a :meth:`rewrite` that was interrupted after staging. Call this before the next rewrite."""
        for staging, partitions in self.log().staged().items():
            self._publish(staging, partitions)

    def drop(self, partitions: Sequence[PartitionValue]) -> None:
        """Truncate partitions and remove them from the write log."""
        if partitions:
            log = self.log()
            log.begin(partitions)
            self._empty(self._cells(partitions))
            log.forget(partitions)

    @property
    def _folder_columns(self) -> list[str]:
        return (
            [self.partition_column, _BUCKET_COLUMN]
            if self.clustering.buckets > 1
            else [self.partition_column]
        )

    def _bucket(self) -> Column:
        return F.pmod(
            F.xxhash64(self.clustering.column), F.lit(self.clustering.buckets)
        ).alias(_BUCKET_COLUMN)

    def _cell(self) -> Column:
        partition = F.col(self.partition_column)
        return (
            F.concat_ws(f"/{_BUCKET_COLUMN}=", partition, self._bucket())
            if self.clustering.buckets > 1
            else partition
        )

    def _cells(
        self, partitions: Iterable[PartitionValue], buckets: Iterable[int] | None = None
    ) -> list[str]:
        if self.clustering.buckets == 1:
            return list(map(str, partitions))
        buckets = range(self.clustering.buckets) if buckets is None else buckets
        return [
            f"{partition}/{_BUCKET_COLUMN}={bucket}"
            for partition in partitions
            for bucket in buckets
        ]

    def _cells_holding(self, rows: DataFrame) -> list[str]:
        return sorted(
            str(cell) for (cell,) in rows.select(self._cell()).distinct().collect()
        )

    def _existing(self, cells: Iterable[PartitionValue]) -> list[PartitionValue]:
        root = Folder(self.spark, self.path)
        return [cell for cell in cells if root.has(self._folder_name(cell))]

    def _folder_name(self, cell: PartitionValue) -> str:
        return f"{self.partition_column}={cell}"

    def _conformed(self, rows: DataFrame) -> DataFrame:
        extra_cols = (
            [name for name in rows.columns if name.lower() not in self.schema]
            if self.keeps_extras
            else []
        )
        bucket_cols = [self._bucket()] if self.clustering.buckets > 1 else []
        lowercased_cols = (
            F.col(quoted(name)).alias(name.lower()) for name in extra_cols
        )
        return rows.select(*map(quoted, self.schema), *lowercased_cols, *bucket_cols)

    def _read_cells(self, log: WriteLog, cells: Iterable[PartitionValue]) -> DataFrame:
        extra_cols = sorted({name for names in log.notes("extras") for name in names})
        root = Folder(self.spark, self.path)
        schema = {**self.schema, **dict.fromkeys(extra_cols, "STRING")}
        paths_by_layout = defaultdict(list)
        for name in map(self._folder_name, cells):
            paths_by_layout[self._csv_layout(root, name) or tuple(schema)].append(
                f"{self.path}/{name}"
            )
        scans = [
            self._scan(paths, layout, schema)
            for layout, paths in paths_by_layout.items()
        ]
        return (
            reduce(DataFrame.unionByName, scans)
            if scans
            else create_local_df(self.spark, [], schema)
        )

    def _csv_layout(self, root: Folder, folder_name: str) -> tuple[str, ...] | None:
        """Return a partition's column order from its header, since Spark reads CSV columns by position."""
        if self.file_format == "csv" and (
            header := root.first_line(f"{folder_name}/*.{{csv,csv.gz}}")
        ):
            return (*next(csv.reader([header.lower()])), self.partition_column)
        return None

    def _scan(
        self, paths: list[str], layout: Sequence[str], schema: Schema
    ) -> DataFrame:
        reader = self.spark.read.options(
            basePath=self.path, **FORMAT_OPTIONS[self.file_format]
        )
        rows = reader.load(
            paths,
            self.file_format,
            to_ddl({name: schema.get(name, "STRING") for name in layout}),
        )
        missing_col_exprs = {
            name: f"CAST(NULL AS {schema[name]}) AS {quoted(name)}"
            for name in schema
            if name not in layout
        }
        return rows.selectExpr(
            *(missing_col_exprs.get(name, quoted(name)) for name in schema)
        )

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        writer = (
            rows.write.mode("overwrite")
            .format(self.file_format)
            .options(**FORMAT_OPTIONS[self.file_format])
        )
        if self.file_format == "csv":
            writer = writer.options(**_CSV_COMPRESSION)
        if self.clustering.searchable:
            writer = writer.option(
                f"parquet.bloom.filter.enabled#{self.clustering.column}", True
            )
            writer = writer.option(
                f"parquet.bloom.filter.candidates.number#{self.clustering.column}", 8
            )
            writer = writer.option("parquet.bloom.filter.adaptive.enabled", True)
        return writer

    def _write(
        self,
        rows: DataFrame,
        cells: Sequence[str],
        run: str | None = None,
        staging: str | None = None,
    ) -> dict[str, int]:
        log = self.log()
        if any(
            len(stored_cells) != self.clustering.buckets
            for stored_cells in log.notes("cells")
        ):
            raise ValueError(
                f"{self.path} was not written with {self.clustering.buckets} buckets"
            )
        log.begin(cells, staging)
        row_counts = self._overwrite(rows, cells)
        extra_cols = [
            name
            for name, dtype in rows.dtypes
            if name not in self.schema and dtype == "string"
        ]
        log.finish(row_counts, run, extras=extra_cols)
        return row_counts

    def _overwrite(self, rows: DataFrame, cells: Sequence[str]) -> dict[str, int]:
        """Overwrite the given partitions or buckets in one job, collecting row counts during the write."""
        dtype = (
            "STRING"
            if self.clustering.buckets > 1
            else self.schema[self.partition_column]
        )
        values_sql = ", ".join(f"CAST('{cell}' AS {dtype})" for cell in cells)
        # approx_top_k is exact as long as the sketch's capacity exceeds the number of distinct values.
        counts_expr = F.expr(
            f"approx_top_k(_cell, {len(cells)}, {2 * len(cells)}) AS tally"
        )
        observation = Observation()
        rows = rows.withColumn("_cell", self._cell()).filter(f"_cell IN ({values_sql})")
        rows = rows.observe(observation, counts_expr).drop("_cell")
        if self.clustering.searchable:
            rows = rows.sortWithinPartitions(
                *self._folder_columns, self.clustering.column
            )
        writer = self._writer(rows).option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(*self._folder_columns).save(self.path)
        row_counts = {str(value): count for value, count in observation.get["tally"]}
        self._empty([cell for cell in cells if cell not in row_counts])
        return {cell: row_counts.get(cell, 0) for cell in cells}

    def _empty(self, cells: Sequence[str]) -> None:
        """Truncate partitions or buckets. Dynamic overwrite skips those with no new rows, leaving stale data."""
        for name in map(self._folder_name, self._existing(cells)):
            empty_df = create_local_df(self.spark, [], self.schema).drop(
                self.partition_column
            )
            self._writer(empty_df).save(f"{self.path}/{name}")

    def _publish(self, staging: str, partitions: Sequence[PartitionValue]) -> None:
        self._write(
            self.spark.read.parquet(f"{self.path}/{staging}"),
            self._cells(partitions),
            staging=staging,
        )


@dataclass(frozen=True)
class UnpartitionedTable:
    """An unpartitioned Parquet table that is fully overwritten on every write.

    An overwrite clears the table directory, so the write log and staged data live in a hidden sibling directory.
    """

    spark: SparkSession
    path: str
    schema: Schema

    _WHOLE = "the whole table"

    def log(self) -> WriteLog:
        """Load the current state of the table's write log."""
        return WriteLog(self.spark, self._side_folder)

    def exists(self) -> bool:
        """Return whether any write has completed."""
        return bool(self.log().complete())

    def read(self) -> DataFrame:
        """Read all rows of the table."""
        log = self.log()
        log.require([self._WHOLE])
        (staged_copy,) = log.notes("copy")
        return self._rows_in(
            f"{self._side_folder}/{staged_copy}" if staged_copy else self.path
        )

    def replace(
        self, rows: DataFrame, run: str | None = None, **metadata: object
    ) -> int:
        """Overwrite the table with ``rows`` and return the row count.

        An existing table stays readable if this fails at any point: the new rows are staged before the old
        ones are overwritten, and :meth:`read` returns the staged copy until the overwrite completes.
        """
        observation, log = Observation(), self.log()
        rows = rows.select(*self.schema).observe(
            observation, F.count("*").alias("rows")
        )

        def write_and_commit(
            source_df: DataFrame, staged_copy: str | None = None
        ) -> None:
            source_df.write.mode("overwrite").parquet(
                f"{self._side_folder}/{staged_copy}" if staged_copy else self.path
            )
            log.finish(
                {self._WHOLE: observation.get["rows"]},
                run,
                copy=staged_copy,
                **metadata,
            )

        if log.complete():
            with Folder(self.spark, self._side_folder).staging_folder(
                "rows"
            ) as staging:
                write_and_commit(rows, staging)
                write_and_commit(self._rows_in(f"{self._side_folder}/{staging}"))
        else:
            write_and_commit(rows)
        return observation.get["rows"]

    @property
    def _side_folder(self) -> str:
        parent, separator, name = self.path.rstrip("/").rpartition("/")
        return f"{parent}{separator}_{name}"

    def _rows_in(self, path: str) -> DataFrame:
        return self.spark.read.schema(to_ddl(self.schema)).parquet(path)
