"""Scratch storage in the cluster's shared checkpoint directory."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from loanmart.schemas import Schema, to_ddl
from loanmart.session import get_checkpoint_dir
from loanmart.sources.folders import Folder

_ARROW_TYPES = {
    "STRING": pa.string(),
    "BOOLEAN": pa.bool_(),
    "INT": pa.int32(),
    "BIGINT": pa.int64(),
    "FLOAT": pa.float32(),
    "DOUBLE": pa.float64(),
    "DATE": pa.date32(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
}


def new_scratch_folder(spark: SparkSession) -> str:
    """A new folder under ``spark.checkpoint.dir`` that lasts as long as the application."""
    return Folder(spark, get_checkpoint_dir(spark)).add_temporary_folder("loanmart")


def _write_and_read_back(frame: DataFrame, path: str, spark: SparkSession) -> DataFrame:
    frame.write.parquet(f"{path}/rows")
    return spark.read.schema(frame.schema).parquet(f"{path}/rows")


def materialise(frame: DataFrame) -> DataFrame:
    """Write ``frame`` to shared storage and read it back, so it is computed only once.

    Unlike a cache, the result survives executor loss and gives the optimiser accurate size statistics.
    """
    return _write_and_read_back(
        frame, new_scratch_folder(frame.sparkSession), frame.sparkSession
    )


@contextmanager
def staged(frame: DataFrame, spark: SparkSession | None = None) -> Iterator[DataFrame]:
    """Like :func:`materialise`, but the copy is scoped to the ``with`` block and can be read in another session."""
    spark = spark or frame.sparkSession
    checkpoint_dir = Folder(spark, get_checkpoint_dir(spark))
    with checkpoint_dir.staging_folder("loanmart") as name:
        yield _write_and_read_back(frame, f"{checkpoint_dir.path}/{name}", spark)


def to_arrow_schema(schema: Schema) -> pa.Schema:
    """Convert a schema to its Arrow equivalent."""
    return pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in schema.items()])


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: Schema
) -> DataFrame:
    """Create a local relation from small data, such as a calendar or model. Reading it needs no Python workers."""
    table = pa.Table.from_pylist(
        [dict(zip(schema, row, strict=True)) for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(table, to_ddl(schema))
