"""Spark session setup for the CLI and tests. The library itself works with any session."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import cache

from pyspark.sql import SparkSession

_OPTIONS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Capturing the Python call site of every column operation makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A backfill generates more classes than the default cache size of 100, and many are reused across tables.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Streaming state keeps an entry per loan or customer indefinitely, so store it on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_LOCAL_OPTIONS = {
    # Even small tables write one file per month, which is faster in parallel.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    # Local files are cheap to open, so even small files are worth splitting across partitions.
    "spark.sql.files.openCostInBytes": str(1 << 20),
    # Listing local directories on the driver is faster than launching a parallel listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
}


def build_session(
    cores: int | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, in local mode if ``cores`` is given, otherwise on the ``spark-submit`` master."""
    builder = SparkSession.builder.appName("loanmart").config(map=_OPTIONS)
    if cores:
        builder = builder.master(f"local[{cores}]").config(
            "spark.sql.shuffle.partitions", cores
        )
        builder = builder.config(map=_LOCAL_OPTIONS)
    return builder.config(map=dict(options or {})).getOrCreate()


@cache
def _get_local_temp_dir() -> str:
    return tempfile.mkdtemp(prefix="loanmart-")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder for intermediate results, as named in ``spark.checkpoint.dir``.

    Only a session that runs wholly in one process may leave it unset, and then gets a folder of its own.
    """
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return _get_local_temp_dir()


@contextmanager
def configured(spark: SparkSession, options: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override session options, skipping any that already have the requested value."""
    overrides = {name: str(value) for name, value in options.items()}
    previous_values = {
        name: value
        for name in overrides
        if (value := spark.conf.get(name, None)) != overrides[name]
    }
    for name in previous_values:
        spark.conf.set(name, overrides[name])
    try:
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
