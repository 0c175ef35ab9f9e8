"""Helpers for comparing results and for building small inputs."""

from __future__ import annotations

import gzip
import io
import math
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import Future
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from loanmart.parallel import JobPool
from loanmart.schemas import Schema
from loanmart.sources.feeds import INPUT_TABLES
from loanmart.sources.scratch import to_arrow_schema, create_local_df

_SPARK_TYPE_NAMES = {"VARCHAR": "string", "INTEGER": "int"}
_MAX_CONCURRENT_CASES = 6


def make_dataframe(
    spark: SparkSession, schema: Schema, rows: Iterable[Mapping]
) -> DataFrame:
    """Create a DataFrame from dictionaries, filling missing columns with null."""
    rows = list(rows)
    assert all(set(row) <= set(schema) for row in rows)
    return create_local_df(
        spark, [[row.get(name) for name in schema] for row in rows], schema
    )


def write_inputs(
    data_dir: Path, rows_by_table: Mapping[str, list[dict]], base: Path | None = None
) -> str:
    """Write every input table to ``data_dir``, appending ``rows_by_table`` to the rows in ``base``, if given."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table in INPUT_TABLES:
        base_rows = pq.read_table(base / f"{table}.parquet").to_pylist() if base else []
        write_rows(
            data_dir / f"{table}.parquet",
            table,
            base_rows + rows_by_table.get(table, []),
        )
    return str(data_dir)


def write_rows(path: Path, table: str, rows: list[dict]) -> None:
    """Write one Parquet file with the schema of an input table."""
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(INPUT_TABLES[table])), path
    )


def run_sql(data_dir: str | Path, sql: str) -> duckdb.DuckDBPyRelation:
    """Run DuckDB SQL over the input tables in a directory."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'")
    return connection.sql(sql)


def _row_sort_key(row: tuple) -> tuple:
    """Return a sort key that compares floats last, so rounding errors cannot misalign rows."""
    exact_values = [
        repr(value)
        for value in row
        if value is not None and not isinstance(value, float)
    ]
    return (
        exact_values,
        [value is None for value in row],
        [value for value in row if isinstance(value, float)],
    )


def _values_match(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other


def assert_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual_rows, expected_rows = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_row_sort_key,
        )
        for rows in (actual, expected)
    )
    for one, other in zip(actual_rows, expected_rows, strict=False):
        assert len(one) == len(other) and all(
            map(_values_match, one, other)
        ), f"{one} != {other}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(actual_df: DataFrame, data_dir: str | Path, sql: str) -> None:
    """Assert that the DataFrame has the same schema and rows as the DuckDB query result."""
    expected = run_sql(data_dir, sql)
    spark_types = [
        _SPARK_TYPE_NAMES.get(str(duckdb_type), str(duckdb_type).lower())
        for duckdb_type in expected.types
    ]
    expected_dtypes = list(zip(expected.columns, spark_types, strict=True))
    assert (
        actual_df.dtypes == expected_dtypes
    ), f"{actual_df.dtypes} != {expected_dtypes}"
    assert_rows(actual_df, expected.fetchall())


def get_data_file_mtimes(root_dir: str | Path) -> dict[str, int]:
    """Return the modification time of each data file under ``root_dir``, keyed by relative path."""
    return {
        str(path.relative_to(root_dir)): path.stat().st_mtime_ns
        for path in Path(root_dir).rglob("part-*")
    }


def read_decompressed_bytes(path: Path) -> bytes:
    """Read a file's bytes, decompressing them if the file is gzipped."""
    return (
        gzip.decompress(path.read_bytes())
        if path.suffix == ".gz"
        else path.read_bytes()
    )


def get_query_plan(df: DataFrame, mode: str = "formatted") -> str:
    """Return the output of ``df.explain`` as a string."""
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain(mode)
    return stdout.getvalue()


def run_cases(
    spark: SparkSession, request: pytest.FixtureRequest, check: Callable[[str], None]
) -> dict[str, Future]:
    """Run ``check(name)`` concurrently for every selected test that uses the requesting fixture.

    On small inputs, run time is dominated by query planning, which is single-threaded.
    """
    case_names = [
        test.callspec.params["name"]
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    with JobPool(spark, _MAX_CONCURRENT_CASES) as pool:
        return {name: pool.submit(check, name) for name in case_names}
