"""Test overwrite semantics and failure recovery for stored tables."""

from __future__ import annotations

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from loanmart.sources.folders import Folder, Journal
from loanmart.sources.scratch import (
    materialise,
    new_scratch_folder,
    create_local_df,
    staged,
)
from loanmart.sources.tables import (
    IncompleteTableError,
    PartitionedTable,
    UnpartitionedTable,
)
from tests.support import assert_rows, read_decompressed_bytes, get_data_file_mtimes

SCHEMA = {"id": "STRING", "snapshot_date": "DATE", "text": "STRING"}
JANUARY, FEBRUARY, MARCH = MONTHS = [date(2023, month, 1) for month in (1, 2, 3)]
ROWS = [
    ("a", JANUARY, "1"),
    ("a", JANUARY, "1"),
    ("b", FEBRUARY, "2"),
    ("c", MARCH, "3"),
]


def create_populated_table(spark, table_dir, file_format="parquet") -> PartitionedTable:
    table = PartitionedTable(spark, str(table_dir), SCHEMA, file_format=file_format)
    assert table.replace(create_local_df(spark, ROWS, SCHEMA), MONTHS) == {
        JANUARY: 2,
        FEBRUARY: 1,
        MARCH: 1,
    }
    return table


@pytest.fixture(params=["csv", "parquet"])
def table(spark, tmp_path, request):
    return create_populated_table(spark, tmp_path / "new folder", request.param)


def test_replace_overwrites_or_clears_only_requested_partitions(spark, table):
    january_mtimes = get_data_file_mtimes(f"{table.path}/snapshot_date={JANUARY}")
    new_df = create_local_df(
        spark, [("d", MARCH, "4"), ("not requested", JANUARY, "5")], SCHEMA
    )
    assert table.replace(new_df, [FEBRUARY, MARCH]) == {FEBRUARY: 0, MARCH: 1}
    assert_rows(table.read(), [*ROWS[:2], ("d", MARCH, "4")])
    assert (
        get_data_file_mtimes(f"{table.path}/snapshot_date={JANUARY}") == january_mtimes
    )
    assert spark.read.load(table.path, table.file_format, header=True).count() == 3


def test_read_prunes_unrequested_partitions(table):
    pruned_df = table.read([MARCH, JANUARY, MARCH, date(2030, 1, 1)])
    assert_rows(pruned_df, [row for row in ROWS if row[1] != FEBRUARY])
    assert not any(str(FEBRUARY) in path for path in pruned_df.inputFiles())


def test_edge_case_strings_round_trip(spark, table):
    texts = [
        " a ",
        "007",
        '"',
        '""',
        'a,"b"',
        "\\",
        '\\"',
        "a\nb",
        "a\r\nb",
        "\r",
        "#a",
        "\ufeffa",
        "NULL",
        "\t",
    ]
    rows = [(text, MARCH, text) for text in [*texts, None, "\0a\0", "é" * 70_000]]
    table.replace(create_local_df(spark, rows, SCHEMA), [MARCH])
    assert_rows(table.read([MARCH]), rows)


def test_row_counts_are_exact_for_many_partitions(spark, tmp_path):
    df = spark.range(0, 2500, numPartitions=4).selectExpr("id", "int(sqrt(id)) AS part")
    table = PartitionedTable(
        spark, str(tmp_path), {"id": "BIGINT", "part": "INT"}, "part"
    )
    assert table.replace(df, range(50), rebalance=False) == {
        partition: 2 * partition + 1 for partition in range(50)
    }


def test_retried_tasks_write_and_count_rows_exactly_once(spark, tmp_path):
    def fail_on_first_attempt(batches):
        for batch_index, batch in enumerate(batches):
            if batch_index == 2 and TaskContext.get().attemptNumber() == 0:
                raise OSError("executor lost")
            yield batch

    df = spark.range(0, 90_000, numPartitions=2).selectExpr("id", "int(id % 3) AS part")
    table = PartitionedTable(
        spark, str(tmp_path), {"id": "BIGINT", "part": "INT"}, "part"
    )
    counts = table.replace(
        df.mapInArrow(fail_on_first_attempt, df.schema), [0, 1, 2], rebalance=False
    )
    assert (
        counts
        == dict(table.read().groupBy("part").count().collect())
        == dict.fromkeys([0, 1, 2], 30_000)
    )


def test_csv_snapshots_are_read_by_column_name(spark, tmp_path):
    table = create_populated_table(spark, tmp_path, "csv")
    old_schema = {"extra": "STRING", "ID": "STRING", "snapshot_date": "DATE"}
    old_table = PartitionedTable(spark, table.path, old_schema, file_format="csv")
    old_table.replace(create_local_df(spark, [("x", "d", MARCH)], old_schema), [MARCH])
    assert_rows(table.read(), [*ROWS[:3], ("d", MARCH, None)])


def test_csv_snapshots_are_gzipped_and_uncompressed_files_stay_readable(
    spark, tmp_path
):
    table = create_populated_table(spark, tmp_path, "csv")
    assert {
        read_decompressed_bytes(path).splitlines()[0]
        for path in tmp_path.rglob("part-*.csv.gz")
    } == {b"id,text"}
    march_df = create_local_df(spark, ROWS[3:], SCHEMA).select("text", "id")
    march_df.write.csv(
        f"{table.path}/snapshot_date={MARCH}", mode="overwrite", header=True
    )
    assert_rows(table.read(), ROWS)


def test_failed_write_blocks_reads_of_incomplete_partition(spark, tmp_path):
    table = create_populated_table(spark, tmp_path)
    df = create_local_df(spark, ROWS, SCHEMA)
    with pytest.raises(Exception, match="disk full"):
        table.replace(
            df.repartition(2).withColumn(
                "text", F.raise_error("disk full").cast("string")
            ),
            [MARCH],
        )
    with pytest.raises(IncompleteTableError, match=str(MARCH)):
        table.read()
    assert table.read([JANUARY]).count() == 2
    table.replace(df, [MARCH])
    assert_rows(table.read(), ROWS)


def test_recovers_rewrite_interrupted_after_deleting_old_rows(
    spark, tmp_path, monkeypatch
):
    table = create_populated_table(spark, tmp_path)

    def fail_after_delete(self, _df, partitions):
        self._empty(partitions)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(PartitionedTable, "_overwrite", fail_after_delete)
        table.rewrite(
            table.read([JANUARY]).withColumn("text", F.concat("text", F.lit("!"))),
            [JANUARY],
        )
    with pytest.raises(IncompleteTableError):
        table.read()
    table.recover()
    assert_rows(table.read(), [("a", JANUARY, "1!"), ("a", JANUARY, "1!"), *ROWS[2:]])


def test_unpartitioned_table_replace_overwrites_all_rows(spark, tmp_path):
    table = UnpartitionedTable(spark, str(tmp_path / "whole"), SCHEMA)
    with pytest.raises(IncompleteTableError):
        table.read()
    for rows in (ROWS, ROWS[3:], []):
        assert table.replace(create_local_df(spark, rows, SCHEMA)) == len(rows)
        assert_rows(table.read(), rows)


def test_unpartitioned_table_stays_readable_after_failed_replace(
    spark, tmp_path, monkeypatch
):
    table = UnpartitionedTable(spark, str(tmp_path / "whole"), SCHEMA)
    df = create_local_df(spark, ROWS, SCHEMA)
    failing_df = df.repartition(2).withColumn(
        "text", F.raise_error("disk full").cast("string")
    )
    table.replace(df)
    with pytest.raises(Exception, match="disk full"):
        table.replace(failing_df)
    assert_rows(table.read(), ROWS)
    assert_rows(spark.read.parquet(table.path), ROWS)

    with monkeypatch.context() as patch, pytest.raises(Exception, match="disk full"):
        patch.setattr(UnpartitionedTable, "_rows_in", lambda *_: failing_df)
        table.replace(df.limit(1))
    assert_rows(table.read(), ROWS[:1])


def test_journal_prunes_old_entries_and_opens_without_listing_files(
    spark, tmp_path, monkeypatch
):
    stale_journal = None
    for entry_number in range(70):
        Journal(spark, str(tmp_path)).append({"number": entry_number})
        stale_journal = stale_journal or Journal(spark, str(tmp_path))
    assert len(list(tmp_path.glob("*.json"))) < 32
    with pytest.raises(FileExistsError):
        stale_journal.append({})
    with monkeypatch.context() as patch:
        patch.delattr(Folder, "last_name")
        assert Journal(spark, str(tmp_path)).current() == {"number": 69}
    Folder(spark, str(tmp_path)).set_file("bookmark", "0000")
    assert Journal(spark, str(tmp_path)).current() == {"number": 69}


def test_journal_rejects_concurrent_writer(spark, tmp_path):
    first_writer = Journal(spark, str(tmp_path))
    second_writer = Journal(spark, str(tmp_path))
    first_writer.append({"writer": 1})
    with pytest.raises(FileExistsError):
        second_writer.append({"writer": 2})
    assert Journal(spark, str(tmp_path)).current() == {"writer": 1}


def test_scratch_data_uses_checkpoint_dir_and_staged_files_are_removed(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path for path in materialise(spark.range(3)).inputFiles()
    )
    with staged(spark.range(3)) as staged_df:
        files = [Path(path.removeprefix("file:")) for path in staged_df.inputFiles()]
        assert staged_df.count() == 3
    assert files and not any(map(Path.exists, files))


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_folder(SimpleNamespace(conf={}, sparkContext=context))
