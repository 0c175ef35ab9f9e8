"""Write WARC archives with payload deduplication, and read them with recovery from corruption."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote, unquote

from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanmart.llm.documents import text_or_empty
from loanmart.llm.tasks import (
    resolve_file_system,
    map_rows,
    prepare_output_folder,
    whole_file,
)
from loanmart.llm.warc_format import (
    TolerantWarcReader,
    serialize_record,
    format_sha1_digest,
)
from loanmart.llm.workspace import materialize_result, workspace
from loanmart.sources.folders import Folder

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_UNSAFE_IN_URL = re.compile(r"[\x00-\x20\x7f]")
_FIELD_COLUMNS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "refers_to_record": "warc-refers-to",
    "url": "warc-target-uri",
    "captured_at": "warc-date",
    "page_id": "page-id",
    "payload_digest": "warc-payload-digest",
}


def _make_record_id(page: dict, *position: int) -> str:
    name = repr((page["page_id"], page["url"], page["content_key"], *position))
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _format_target_uri(page: dict) -> str:
    return _UNSAFE_IN_URL.sub(
        lambda match: quote(match[0]), page["url"] or "about:blank"
    )


def _build_page_record(
    page: dict,
    original: dict,
    payload: bytes,
    position: tuple,
    date: str,
    compress: bool,
) -> bytes:
    is_response = page == original
    fields = {
        "WARC-Type": "response" if is_response else "revisit",
        "WARC-Record-ID": (
            _make_record_id(page) if is_response else _make_record_id(page, *position)
        ),
        "WARC-Date": date,
        "WARC-Target-URI": _format_target_uri(page),
        "WARC-Payload-Digest": format_sha1_digest(payload),
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if not is_response:
        fields["WARC-Profile"], fields["WARC-Refers-To"] = (
            _REVISIT_PROFILE,
            _make_record_id(original),
        )
        fields["WARC-Refers-To-Target-URI"], fields["WARC-Refers-To-Date"] = (
            _format_target_uri(original),
            date,
        )
    return serialize_record(
        fields,
        _HTTP_HEADER % len(payload) + (payload if is_response else b""),
        compress,
    )


def write_archives(
    pages: DataFrame,
    path: str,
    captured_at: datetime | None = None,
    compress: bool = True,
    file_bytes: int = 1 << 30,
) -> DataFrame:
    """Write one WARC record per (``page_id``, ``url``, ``html``) row to a new folder.

    Payloads are deduplicated: the page with the smallest id (nulls last, ties broken by URL) is written as
    a response record and the others as revisit records that refer to it. Null html becomes an empty
    payload, a null URL becomes ``about:blank``, and whitespace in a URL is percent-encoded. Every duplicate
    row gets a record; exact duplicates of a response produce identical response records. Other columns are
    ignored, and empty input produces a folder without archives. ``_SUCCESS`` marks the folder as complete.

    Returns the path (``file``) and record count (``records``) of each archive.
    """
    spark = pages.sparkSession
    folder = prepare_output_folder(spark, path)
    suffix = ".warc.gz" if compress else ".warc"
    date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        partition_id = TaskContext.get().partitionId()
        records = (
            _build_page_record(*row, (partition_id, row_index), date, compress)
            for row_index, row in enumerate(rows)
        )
        for file_index, record in enumerate(records):
            file_name = f"pages-{partition_id:05}-{file_index:04}{suffix}"
            record_count = 1
            with whole_file(folder, file_name) as archive:
                bytes_written = archive.write(record)
                while bytes_written < file_bytes and (record := next(records, None)):
                    bytes_written, record_count = (
                        bytes_written + archive.write(record),
                        record_count + 1,
                    )
            yield f"{folder}/{file_name}", record_count

    # Deduplicate on SHA-256, because SHA-1 collisions can be crafted.
    payloads = pages.select(
        "page_id", "url", text_or_empty("html").cast("binary").alias("payload")
    )
    hashed_pages = payloads.withColumn(
        "content_key", F.unhex(F.sha2("payload", 256))
    ).select(
        "content_key",
        F.expr("struct(page_id IS NULL AS unnamed, page_id, url, content_key) AS page"),
        "payload",
    )
    with workspace(spark) as scratch:
        originals = scratch.table(
            hashed_pages.groupBy("content_key").agg(F.min("page").alias("original"))
        )
        joined = hashed_pages.join(
            originals.hint("shuffle_hash"), "content_key"
        ).select("page", "original", "payload")
        # Sort so that a retried task splits its records into the same files.
        manifest = materialize_result(
            map_rows(
                joined.sortWithinPartitions("page"),
                write_partition,
                "file STRING, records BIGINT",
            )
        )
    Folder(spark, path).add_file("_SUCCESS", "")
    return manifest


def read_archives(
    spark: SparkSession, path: str, max_record_bytes: int = 1 << 30
) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files at ``path`` into one row per valid record or corrupt byte range.

    Each record's gzip checksum, version line, header syntax, length and digest are validated. After a
    failure the reader scans for the next gzip member or version line that starts a valid record. The
    skipped bytes are quarantined as a row with only ``file``, ``offset``, ``length`` and ``damage``, so a
    file's rows cover each of its bytes exactly once. Files are distributed across tasks and streamed.
    A gzip member may contain many records, as with whole-file compression, up to ``max_record_bytes``.
    """

    def read_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (uri,) in rows:
            fs, file_path = resolve_file_system(unquote(uri))
            with fs.open_input_file(file_path) as archive:
                for entry in TolerantWarcReader(archive, max_record_bytes):
                    fields = map(entry.fields.get, _FIELD_COLUMNS.values())
                    yield uri, entry.offset, entry.length, entry.damage, *fields, entry.payload

    listing = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(path)
    )
    header_schema = ", ".join(f"{name} STRING" for name in _FIELD_COLUMNS)
    schema = f"file STRING, offset BIGINT, length BIGINT, damage STRING, {header_schema}, payload BINARY"
    entries = map_rows(listing.select("_metadata.file_path"), read_partition, schema)
    return entries.withColumn("page_id", F.col("page_id").try_cast("bigint"))


def get_quarantined_gaps(entries: DataFrame) -> DataFrame:
    """Return the byte ranges that :func:`read_archives` could not recover."""
    return entries.filter("damage IS NOT NULL").select(
        "file", "offset", "length", "damage"
    )


def build_capture_index(entries: DataFrame) -> DataFrame:
    """Return one row per response or revisit, with its full payload's size and digest and the page that stores it.

    ``payload_bytes`` and ``refers_to`` are null for a revisit whose response is missing.
    """
    captures = entries.filter("record_type IN ('response', 'revisit')")
    captures = materialize_result(
        captures.withColumn("stored_bytes", F.length("payload").cast("bigint")).drop(
            "payload"
        )
    )
    responses = captures.filter("record_type = 'response'").groupBy(
        F.col("record_id").alias("holder")
    )
    originals = materialize_result(
        responses.agg(
            F.min("page_id").alias("holder_page"),
            F.max("stored_bytes").alias("held_bytes"),
        )
    )
    keyed_captures = captures.withColumn(
        "holder", F.expr("if(record_type = 'revisit', refers_to_record, record_id)")
    )
    return keyed_captures.join(originals, "holder", "left").selectExpr(
        "page_id",
        "held_bytes AS payload_bytes",
        "substring_index(payload_digest, ':', -1) AS payload_digest",
        "record_type",
        "if(record_type = 'revisit', holder_page, NULL) AS refers_to",
        "url",
    )
