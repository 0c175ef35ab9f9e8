"""Tests that each CSV file is parsed using its own header. All names and malformed records are synthetic."""

from __future__ import annotations

import csv
import random
from collections import Counter

import pyarrow.parquet as pq
import pytest

from loanmart import Feeds, Mart
from loanmart.deliveries.loading import filter_feed_records, parse_feed_records
from loanmart.schemas import ATTRIBUTES
from loanmart.session import configured
from loanmart.sources.csv_files import (
    DELIVERED_FILES_SCHEMA,
    extract_columns,
    read_csv_records,
)
from tests.support import assert_rows, make_dataframe


def write_csv(path, columns, rows, **dialect) -> None:
    with open(path, "w", newline="", encoding="utf-8-sig") as file:
        writer = csv.writer(file, **dialect)
        writer.writerow(name.upper() for name in columns)
        writer.writerows([row[name] for name in columns] for row in rows)


def test_python_csv_output_round_trips_across_input_splits(spark, tmp_path):
    rng = random.Random(7)
    values = [
        "".join(rng.choices('ab, "\\é', k=rng.randrange(6))) or None for _ in range(500)
    ]
    rows = [{name: rng.choice(values) for name in "xyz"} for _ in range(900)]
    write_csv(tmp_path / "one.csv", "xyz", rows[:300], lineterminator="\n")
    write_csv(
        tmp_path / "two.csv",
        "zxy",
        rows[300:600],
        lineterminator="\r\n",
        quoting=csv.QUOTE_ALL,
    )
    write_csv(tmp_path / "three.csv", "yzx", rows[600:], lineterminator="\r")
    with configured(spark, {"spark.sql.files.maxPartitionBytes": 1000}):
        parsed_df = extract_columns(read_csv_records(spark, str(tmp_path)), "xyz").drop(
            "file_path"
        )
        assert_rows(parsed_df, [tuple(row.values()) for row in rows])


@pytest.mark.parametrize(("files", "records"), [(1, 40_000), (8, 100)])
def test_parsed_rows_are_independent_of_input_splits(spark, tmp_path, files, records):
    # A repeated header or a tab-only line is treated as a regular data record.
    rows = [*((str(i), "abc") for i in range(records)), ("x", "y"), ("\t", None)]
    for file_index in range(files):
        lines = [" ", "x,y", *(",".join(filter(None, row)) for row in rows)]
        (tmp_path / f"export {file_index}.csv").write_text("\n".join(lines))
    with configured(spark, {"spark.sql.leafNodeDefaultParallelism": 2}):
        parsed_df = extract_columns(read_csv_records(spark, str(tmp_path)), "xy")
    for parallelism, split_bytes in [(1, 1 << 30), (8, 30_000)]:
        spark_conf = {
            "spark.sql.leafNodeDefaultParallelism": parallelism,
            "spark.sql.files.maxPartitionBytes": split_bytes,
        }
        with configured(spark, spark_conf):
            assert Counter(parsed_df.select("x", "y").collect()) == Counter(
                rows * files
            )


def test_csv_directory_and_feed_files_table_yield_same_records(
    spark, dirty_dir, tmp_path
):
    files_df = Feeds(spark, dirty_dir).table("feed_files")
    for file_row in files_df.filter("feed = 'attributes'").collect():
        (tmp_path / f"{file_row.file_id}.csv").write_bytes(file_row.content.encode())
    assert_rows(
        parse_feed_records(read_csv_records(spark, str(tmp_path)), ATTRIBUTES).drop(
            "file_path"
        ),
        parse_feed_records(filter_feed_records(files_df, ATTRIBUTES), ATTRIBUTES).drop(
            "file_id"
        ),
    )


def test_long_file_with_malformed_quotes_yields_one_row_per_line(spark):
    lines = [
        "customer_id,name",
        *(f"C{i},x" for i in range(2500)),
        'C1,"open',
        'C2,a"b',
        '"',
    ]
    files_df = make_dataframe(
        spark,
        DELIVERED_FILES_SCHEMA,
        [{"file_id": 1, "feed": "attributes", "content": "\n".join(lines)}],
    )
    rows = parse_feed_records(
        filter_feed_records(files_df, ATTRIBUTES), ATTRIBUTES
    ).collect()
    assert len(rows) == len(lines) - 1
    assert sorted(row.customer_id for row in rows if row.name == "x") == sorted(
        f"C{i}" for i in range(2500)
    )


def test_csv_feed_matches_parquet_feed(spark, test_data, tmp_path):
    rows = pq.read_table(test_data / "sf0.001" / "attribute_feed.parquet").to_pylist()
    csv_path = tmp_path / "attribute_feed.csv"
    write_csv(csv_path, list(reversed(ATTRIBUTES.schema)), rows)
    expected = (
        Mart.open(spark, str(test_data / "sf0.001")).read("silver_attributes").collect()
    )
    for feeds in (
        Feeds(spark, str(tmp_path)),
        Feeds(spark, "elsewhere", {"attributes": str(csv_path)}),
    ):
        assert_rows(Mart(feeds).read("silver_attributes"), expected)
