"""Tests for streaming exact deduplication: state recovery, batch replay and hash collisions."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from loanmart.llm.exact_dedup import ExactDeduplicator
from tests.llm.samples import generate_text
from tests.support import assert_rows


def write_parquet_batch(folder, name, rows):
    folder.mkdir(exist_ok=True)
    ids, texts = zip(*rows, strict=True)
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
        "digest": ids,
        "file": ids,
    }
    pq.write_table(pa.table(columns), folder / f"{name}.parquet")


def test_deduplicates_new_files_against_restored_state(spark, tmp_path):
    source = tmp_path / "new documents"
    long_text = generate_text("long", 100_000)
    deduplicator = ExactDeduplicator(spark, str(source), str(tmp_path / "job"))
    write_parquet_batch(
        source,
        "first",
        [(5, "ab"), (6, None), (7, long_text), (8, "a\xa0b"), (9, "same"), (9, "same")],
    )
    query = deduplicator.start()
    query.awaitTermination()
    assert "rocksdbPutCount" in query.lastProgress.stateOperators[0].customMetrics
    # Simulate a crash after the batch is written but before it is committed to the checkpoint.
    for commit_file in ("0", ".0.crc"):
        (tmp_path / "job" / "state" / "commits" / commit_file).unlink()

    write_parquet_batch(
        source,
        "second",
        [(11, "a\x0bb"), (10, "a b"), (None, "ab\n"), (1, ""), (2, long_text + "!")],
    )
    expected = [(doc_id, 10, 4, doc_id == 10) for doc_id in (5, 10, 11, None)]
    expected += [(6, 1, 2, False), (1, 1, 2, True), (9, 9, 2, True), (9, 9, 2, False)]
    assert_rows(
        deduplicator.catch_up().drop("digest"),
        expected + [(doc_id, doc_id, 1, True) for doc_id in (2, 7, 8)],
    )


def test_hash_collisions_do_not_merge_distinct_texts(spark, tmp_path):
    source = tmp_path / "documents"
    write_parquet_batch(source, "first", [(1, "ab"), (2, "xyz")])
    write_parquet_batch(source, "second", [(3, "c d"), (4, "cd"), (5, "x y z")])
    job_dir = str(tmp_path / "job")
    deduplicator = ExactDeduplicator(
        spark,
        str(source),
        job_dir,
        1,
        digest=lambda text: F.length(text).cast("string"),
    )
    expected = [
        (1, 1, 1, True),
        (3, 3, 2, True),
        (4, 3, 2, False),
        (2, 5, 2, False),
        (5, 5, 2, True),
    ]
    assert_rows(deduplicator.catch_up().drop("digest"), expected)


def test_empty_source_returns_no_rows(spark, tmp_path):
    (tmp_path / "documents").mkdir()
    assert (
        ExactDeduplicator(spark, str(tmp_path / "documents"), str(tmp_path / "job"))
        .catch_up()
        .isEmpty()
    )
