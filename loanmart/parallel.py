"""Run independent Spark jobs concurrently so that straggler tasks do not leave the cluster idle."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


class JobPool(ThreadPoolExecutor):
    """Thread pool whose Spark jobs inherit the caller's job group, tags and scheduler pool."""

    def __init__(self, spark: SparkSession, max_workers: int):
        super().__init__(max(max_workers, 1))
        self._spark = spark

    def submit(self, job: Callable, /, *args: Any, **kwargs: Any) -> Future:
        return super().submit(
            inheritable_thread_target(self._spark)(job), *args, **kwargs
        )


def run_in_parallel(spark: SparkSession, job: Callable, items: Iterable) -> list:
    """Run ``job(item)`` for a small number of items, one thread each, and return the results in input order."""
    items = list(items)
    with JobPool(spark, len(items)) as pool:
        return list(pool.map(job, items))
