"""Materialize an operator's intermediate tables in shared storage so that they survive executor loss."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from loanmart.session import configured, get_checkpoint_dir
from loanmart.sources.folders import Folder
from loanmart.sources.scratch import new_scratch_folder

# Shuffle files can be cleaned up once a table is written, because they are never read again.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def _write_and_reload(
    df: DataFrame, path: str, compression: str | None = None
) -> DataFrame:
    with configured(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_result(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Materialize ``df`` as a table that lasts until the application ends, so returned results can depend on it."""
    return _write_and_reload(
        df, f"{new_scratch_folder(df.sparkSession)}/rows", compression
    )


@dataclass(frozen=True)
class Workspace:
    """Scratch folder for one operator's intermediate tables."""

    uri: str

    def table(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to the workspace and read it back, so that it is computed only once.

        When joining a materialized table, adaptive query execution can split skewed partitions or switch to
        a broadcast join based on the actual size. Skew splitting does not apply to a join directly on an aggregate.
        """
        return _write_and_reload(df, f"{self.uri}/{uuid.uuid4().hex}")


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Workspace]:
    """Yield a new workspace and delete it when the block exits successfully."""
    checkpoint_folder = Folder(spark, get_checkpoint_dir(spark))
    with checkpoint_folder.staging_folder("corpus") as name:
        yield Workspace(f"{checkpoint_folder.uri}/{name}")
