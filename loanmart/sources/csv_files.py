"""CSV readers that resolve columns from each file's own header.

Spark's CSV source applies one column order to all the files it reads, but upstream producers reorder,
drop and add columns. To handle this schema drift, each record is paired with its own file's header.
Input is either a table of files (``content`` holds the full text) or a directory of files of any size.

Each record is a single line. Blank lines are skipped, quoted fields may contain commas and doubled
quotes, spaces and backslashes are literal, and empty fields are null. Malformed input never fails a read.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanmart.schemas import Schema, quoted
from loanmart.sources.scratch import new_scratch_folder

DELIVERED_FILES_SCHEMA: Schema = {
    "file_id": "BIGINT",
    "feed": "STRING",
    "content": "STRING",
}

_BYTE_ORDER_MARK = "\ufeff"
_NON_BLANK_LINE_PATTERN = r"(?<![^\r\n]) *+[^\r\n]++"
_FIELD_AND_COMMA_PATTERN = r'("(?:[^"]++|"")*+"|[^,]*+),'
_LINES_PER_BLOCK = 1000

_SMALL_FILE_BYTES = 256 << 10
_ONE_TASK_PER_FILE_OPTIONS = {
    "spark.sql.files.maxPartitionBytes": str(1 << 42),
    "spark.sql.files.openCostInBytes": str(1 << 42),
    "spark.sql.files.maxPartitionNum": str(2**31 - 1),
    "spark.sql.execution.arrow.maxRecordsPerBatch": "16",
}


def _split_raw_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes. Lines without quotes use a plain comma split."""
    quoted_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_FIELD_AND_COMMA_PATTERN), 1
    )
    return F.when(line.contains('"'), quoted_fields).otherwise(F.split(line, ","))


def _unquote_field_sql(field: str) -> str:
    unquoted_sql = f"""replace(substr({field}, 2, length({field}) - 2), '""', '"')"""
    return f"""CASE
        WHEN {field} IN ('', '""') THEN NULL
        WHEN startswith({field}, '"') AND endswith({field}, '"') THEN {unquoted_sql}
        ELSE {field}
    END"""


def unquote_field(column: str) -> Column:
    """Remove CSV quoting from a raw field, returning null if the field is empty."""
    return F.expr(_unquote_field_sql(f"`{column}`"))


def _with_header(df: DataFrame, header_line: Column) -> DataFrame:
    column_names = F.expr(
        f"transform(header, field -> lower({_unquote_field_sql('field')}))"
    )
    return df.withColumn("header", _split_raw_fields(header_line)).withColumn(
        "header", column_names
    )


def _content_without_bom() -> Column:
    content = F.col("content")
    return F.when(
        content.startswith(_BYTE_ORDER_MARK), F.substr(content, F.lit(2))
    ).otherwise(content)


def parse_file_headers(files_df: DataFrame) -> DataFrame:
    """Add a ``header`` column with each file's column names, or null if the file is blank."""
    return _with_header(
        files_df,
        F.regexp_substr(_content_without_bom(), F.lit(_NON_BLANK_LINE_PATTERN)),
    )


def collect_column_names(headers_df: DataFrame) -> list[str]:
    """Return the distinct column names across all headers, sorted alphabetically."""
    return sorted(
        name
        for (name,) in headers_df.select(F.explode("header"))
        .dropna()
        .distinct()
        .collect()
    )


def parse_file_records(
    files_df: DataFrame, keep_empty_files: bool = False
) -> DataFrame:
    """Return one row per record: the input columns except ``content``, then ``header`` and raw ``fields``.

    Files are repartitioned in blocks of lines before field parsing, so a large file is spread across
    many tasks. With ``keep_empty_files``, a file without records produces one row with null fields.
    """
    metadata_cols = [name for name in files_df.columns if name != "content"]
    lines_df = parse_file_headers(files_df).withColumn(
        "lines",
        F.regexp_extract_all(_content_without_bom(), F.lit(_NON_BLANK_LINE_PATTERN), 0),
    )
    block_starts = F.sequence(
        F.lit(2), F.greatest(F.size("lines"), F.lit(2)), F.lit(_LINES_PER_BLOCK)
    )
    line_blocks = F.transform(
        block_starts, lambda start: F.slice("lines", start, _LINES_PER_BLOCK)
    )
    blocks_df = lines_df.select(
        *metadata_cols, "header", F.posexplode(line_blocks).alias("block", "lines")
    )
    explode = F.explode_outer if keep_empty_files else F.explode
    records_df = blocks_df.repartition(*metadata_cols, "block").select(
        *metadata_cols, "header", explode("lines").alias("line")
    )
    return records_df.select(
        *metadata_cols, "header", _split_raw_fields(F.col("line")).alias("fields")
    )


def _lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path).filter("trim(value) <> ''")


def read_csv_headers(spark: SparkSession, path: str) -> DataFrame:
    """Return the ``file_path`` and ``header`` of each CSV file, reading only the start of large files."""

    def take_first_line(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (batch := next(batches, None)) is not None:
            yield batch.slice(0, 1)

    small_files_df = spark.read.text(path, wholetext=True).filter(
        F.col("_metadata.file_size") <= _SMALL_FILE_BYTES
    )
    # Disable file splitting in a separate session so the settings do not affect other jobs.
    header_session = spark.newSession()
    for name, value in {
        **spark.conf.getAll,
        **_ONE_TASK_PER_FILE_OPTIONS,
    }.items() - header_session.conf.getAll.items():
        if header_session.conf.isModifiable(name) or not name.startswith("spark."):
            header_session.conf.set(name, value)
    large_files_df = _lines(header_session, path).filter(
        F.col("_metadata.file_size") > _SMALL_FILE_BYTES
    )
    first_lines_df = large_files_df.select("_metadata.file_path", "value").mapInArrow(
        take_first_line, "file_path STRING, value STRING"
    )
    scratch_path = new_scratch_folder(spark)
    for headers_df in (
        parse_file_headers(
            small_files_df.selectExpr("_metadata.file_path", "value AS content")
        ),
        _with_header(first_lines_df, F.col("value")),
    ):
        headers_df.select("file_path", "header").hint("rebalance").write.mode(
            "append"
        ).parquet(scratch_path)
    return spark.read.schema("file_path STRING, header ARRAY<STRING>").parquet(
        scratch_path
    )


def read_csv_records(
    spark: SparkSession, path: str, headers_df: DataFrame | None = None
) -> DataFrame:
    """Read a CSV file or directory into one row per record: ``file_path``, ``header`` and raw ``fields``.

    The task that reads a file's first split drops the header line, and headers are joined on file path,
    so the result does not depend on how Spark splits the files. Pass ``headers_df`` to reuse known headers.
    """

    def skip_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_path = ""
        for batch in filter(len, batches):
            first_split_paths = pc.if_else(
                batch["in_first_split"], batch["file_path"], ""
            )
            previous_paths = pa.concat_arrays(
                [pa.array([last_path], first_split_paths.type), first_split_paths[:-1]]
            )
            is_header = pc.and_(
                batch["in_first_split"], pc.not_equal(first_split_paths, previous_paths)
            )
            yield batch.drop_columns(["in_first_split"]).filter(pc.invert(is_header))
            last_path = first_split_paths[-1].as_py()

    columns = [
        "_metadata.file_path",
        "value",
        "_metadata.file_block_start = 0 AS in_first_split",
    ]
    lines_df = (
        _lines(spark, path)
        .selectExpr(*columns)
        .mapInArrow(skip_headers, "file_path STRING, value STRING")
    )
    records_df = lines_df.join(
        read_csv_headers(spark, path) if headers_df is None else headers_df, "file_path"
    )
    return records_df.select(
        "file_path", "header", _split_raw_fields(F.col("value")).alias("fields")
    )


def is_malformed() -> Column:
    """Return a predicate that is true when a record's field count differs from its header's."""
    return F.array_size("fields") != F.array_size("header")


def extract_columns(records_df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Replace ``header`` and ``fields`` with the requested string columns.

    Matching is case-insensitive, and duplicate header names resolve to the first occurrence. A column
    that is missing from the file, or from a record with too few fields, is null.
    """
    temp_names = {name: f"_field_{index}" for index, name in enumerate(columns)}
    passthrough_cols = [
        name
        for name in records_df.columns
        if name not in {"header", "fields", *temp_names}
    ]
    raw_fields = {
        temp_names[name]: F.get(
            "fields", F.array_position("header", name.lower()).cast("int") - 1
        )
        for name in temp_names
    }
    return records_df.withColumns(raw_fields).select(
        *passthrough_cols,
        *(unquote_field(temp_names[name]).alias(name) for name in temp_names),
    )
