"""Exact deduplication as a stateful streaming query, using only DataFrame operations.

State is stored in RocksDB and never expires. For each digest it holds a count, the id of the retained
row and the location (file and row index) of the first occurrence, but no text. When a digest
repeats, the original content is read back from that location and compared in full to detect hash collisions.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loanmart.llm.documents import WHITE_SPACE, text_or_empty
from loanmart.llm.workspace import materialize_result, workspace
from loanmart.session import configured
from loanmart.sources.folders import Folder

_DOCUMENT_SCHEMA = "doc_id BIGINT, text STRING"
_ROW_LOCATION_COLUMNS = ["file", "row"]
_CANDIDATE_TYPE = "STRUCT<shortness: INT, unnamed: BOOLEAN, doc_id: BIGINT, file: STRING, row: BIGINT>"
_LOG_SCHEMAS = {
    "arrivals": f"digest STRING, claim {_CANDIDATE_TYPE}",
    "changes": (
        f"digest STRING, file STRING, group_size BIGINT, keeper {_CANDIDATE_TYPE}, "
        "origin STRUCT<seen_at: TIMESTAMP, file: STRING, row: BIGINT>"
    ),
    "collisions": "digest STRING",
}
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    # Otherwise every partition preallocates megabytes of disk, regardless of its state size.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
# Maximum number of paths listed in a file-pruning filter. Above this limit, all files are scanned.
_MAX_EXPLICIT_FILES = 10_000


def sha256(content: Column) -> Column:
    """Return the SHA-256 digest as lowercase hex."""
    return F.sha2(content, 256)


def _normalized_text() -> Column:
    content = text_or_empty()
    for character in WHITE_SPACE:
        content = F.replace(content, F.lit(character))
    return content


def _with_row_location(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "doc_id", "text", "_metadata.file_path AS file", "_metadata.row_index AS row"
    )


def _group_aggregates() -> list[Column]:
    return [F.count("*").alias("group_size"), F.min("claim").alias("keeper")]


@dataclass(frozen=True)
class ExactDeduplicator:
    """Deduplicates documents in Parquet files arriving at ``source``, storing state and logs in ``folder``.

    Texts are compared ignoring whitespace, with null treated as empty. Exactly one row is retained per
    duplicate group: the one with the longest original text, with ties broken by smallest id (nulls last),
    then by file and row index. Other columns are not read, and a source with no rows yields an empty
    result. Source files must not be moved or deleted, because the state references their rows.
    """

    spark: SparkSession
    source: str
    folder: str
    files_per_batch: int = 1000
    digest: Callable[[Column], Column] = sha256

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start a query that processes all new files and stops, or keeps polling if ``interval`` is given."""
        # Converting the path to a glob lets it refer to either a single file or a directory.
        source_glob = re.sub(r"(\w)/*$", r"[\1]", self.source)
        reader = self.spark.readStream.schema(_DOCUMENT_SCHEMA).option(
            "maxFilesPerTrigger", self.files_per_batch
        )
        # By default, Spark skips files more than a week older than the newest file.
        reader = reader.option("maxFileAge", "36500d")
        candidates = self._claims(
            _with_row_location(reader.parquet(source_glob))
        ).select(
            "*",
            "claim.file",
            F.expr(
                "struct(now() AS seen_at, claim.file AS file, claim.row AS row) AS sighting"
            ),
        )
        # Also group by file, so the sink can tell which files each micro-batch read.
        state = candidates.groupingSets([["digest"], ["file"]], "digest", "file").agg(
            *_group_aggregates(), F.min("sighting").alias("origin")
        )
        writer = state.writeStream.outputMode("update").foreachBatch(self._record)
        writer = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        with configured(self.spark, _ROCKSDB_STATE_CONF):
            return writer.option("checkpointLocation", f"{self.folder}/state").start()

    def catch_up(self) -> DataFrame:
        """Process all new files and return the deduplication results."""
        self.start().awaitTermination()
        return self.verdicts()

    def verdicts(self) -> DataFrame:
        """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest`` for every row processed so far."""
        candidates = self._log("arrivals")
        collisions = self._log("collisions").distinct()
        changes_by_digest = (
            self._log("changes").filter("digest IS NOT NULL").groupBy("digest")
        )
        groups = materialize_result(
            changes_by_digest.agg(
                F.max("group_size").alias("group_size"), F.min("keeper").alias("keeper")
            )
        )
        results = candidates.join(groups, "digest")
        if not collisions.isEmpty():
            colliding = materialize_result(
                self._with_content(
                    materialize_result(
                        candidates.join(collisions, "digest", "left_semi")
                    )
                )
            )
            regrouped = colliding.join(
                materialize_result(
                    colliding.groupBy("content").agg(*_group_aggregates())
                ),
                "content",
            )
            results = results.join(collisions, "digest", "left_anti").unionByName(
                regrouped.select(*results.columns)
            )
        return results.selectExpr(
            "claim.doc_id",
            "keeper.doc_id AS keep_id",
            "group_size",
            "claim <=> keeper AS kept",
            "digest",
        )

    def _claims(self, df: DataFrame) -> DataFrame:
        """Return each row's digest and ``claim`` sort key. The row with the smallest key in a group is retained."""
        negated_length = -F.length(text_or_empty())
        is_id_null = F.isnull("doc_id")
        sort_key = F.struct(
            negated_length.alias("shortness"),
            is_id_null.alias("unnamed"),
            "doc_id",
            *_ROW_LOCATION_COLUMNS,
        )
        return df.select(
            self.digest(_normalized_text()).alias("digest"), sort_key.alias("claim")
        )

    def _stored(self) -> DataFrame:
        return _with_row_location(
            self.spark.read.schema(_DOCUMENT_SCHEMA).parquet(self.source)
        )

    def _with_content(self, df: DataFrame, location_column: str = "claim") -> DataFrame:
        lookups = df.withColumns(
            {name: F.col(location_column)[name] for name in _ROW_LOCATION_COLUMNS}
        )
        files = [
            file
            for (file,) in lookups.select("file")
            .distinct()
            .take(_MAX_EXPLICIT_FILES + 1)
        ]
        docs = (
            self._stored().filter(F.col("file").isin(files))
            if len(files) <= _MAX_EXPLICIT_FILES
            else self._stored()
        )
        return docs.join(lookups.hint("shuffle_hash"), _ROW_LOCATION_COLUMNS).select(
            *df.columns, _normalized_text().alias("content")
        )

    def _record(self, changes: DataFrame, batch_id: int) -> None:
        """Log a micro-batch and check repeated digests for hash collisions. A retried batch overwrites its own logs."""
        changes = self._write_log("changes", batch_id, changes)
        files = [
            file
            for (file,) in changes.filter("digest IS NULL").select("file").collect()
        ]
        candidates = self._write_log(
            "arrivals",
            batch_id,
            self._claims(self._stored().filter(F.col("file").isin(files))),
        )
        duplicate_groups = changes.filter("digest IS NOT NULL AND group_size > 1")
        first_locations = duplicate_groups.selectExpr(
            "digest", "struct(origin.file, origin.row) AS at", "true AS is_origin"
        )
        match_locations = candidates.join(
            duplicate_groups, "digest", "left_semi"
        ).selectExpr(
            "digest", "struct(claim.file, claim.row) AS at", "false AS is_origin"
        )
        with workspace(self.spark) as scratch:
            contents = scratch.table(
                self._with_content(
                    scratch.table(first_locations.union(match_locations)), "at"
                )
            )
            first_contents = contents.filter("is_origin").selectExpr(
                "digest", "content AS first_content"
            )
            collisions = (
                contents.filter("NOT is_origin")
                .join(first_contents, "digest")
                .filter("content <> first_content")
            )
            # Deduplicating the digests here would prevent Spark from splitting skewed join partitions.
            self._write_log("collisions", batch_id, collisions.select("digest"))

    def _write_log(self, name: str, batch_id: int, df: DataFrame) -> DataFrame:
        path = f"{self.folder}/{name}/batch={batch_id}"
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(_LOG_SCHEMAS[name]).parquet(path)

    def _log(self, name: str) -> DataFrame:
        """Read the named log for all batches whose final log (``collisions``) has been committed."""
        num_committed = Folder(self.spark, self.folder).count(
            "collisions/batch=*/_SUCCESS"
        )
        paths = [
            f"{self.folder}/{name}/batch={batch_id}"
            for batch_id in range(num_committed)
        ]
        return self.spark.read.schema(_LOG_SCHEMAS[name]).parquet(*paths)
