"""Data skew handling for hot keys, such as a broker's customer id.

Adaptive query execution splits some skewed joins, but not windows, the right side of a left join or
a join on top of an aggregate. In those cases hot keys are detected up front and salted.
Salting only affects partitioning; results are the same whichever keys are treated as hot.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanmart.schemas import quoted

# Below this estimated size of the key data, skew is too small to justify a detection job.
SMALLEST_SKEWED_BYTES = 512 << 10

_PARTS_PER_SHUFFLE_PARTITION = 4
_SAMPLE_FRACTION = 0.01
_LEAST_SAMPLED_ROWS = 20


def _concat_key(columns: Sequence[str]) -> Column:
    return F.concat_ws("|", *columns)


@dataclass(frozen=True)
class HotKeys:
    """The skewed values of ``columns`` and the number of salt buckets for each."""

    columns: Sequence[str] = ()
    parts: Mapping[str, int] = field(default_factory=dict)

    def __bool__(self) -> bool:
        return bool(self.parts)

    def holds_row(self) -> Column:
        """Return a never-null predicate matching rows with a hot key. Supports pushdown for single-column keys."""
        if len(self.columns) > 1:
            return _concat_key(self.columns).isin(*self.parts)
        key = F.col(self.columns[0]).cast("string")
        return (
            key.isNull() | key.isin(*self.parts)
            if "" in self.parts
            else key.isNotNull() & key.isin(*self.parts)
        )

    def _part_count(self) -> Column:
        bucket_counts = F.map_from_arrays(
            F.lit(list(self.parts)), F.lit(list(self.parts.values()))
        )
        return F.when(
            self.holds_row(), bucket_counts[_concat_key(self.columns)]
        ).otherwise(1)

    def split(
        self, rows: DataFrame, salt_column: str, *salt_by: str | Column
    ) -> DataFrame:
        """Assign each row to a salt bucket of its key, using a hash that is deterministic across task retries."""
        return rows.withColumn(
            salt_column, F.pmod(F.hash(*salt_by), self._part_count())
        )

    def replicate(self, rows: DataFrame, salt_column: str) -> DataFrame:
        """Replicate each row across all salt buckets of its key."""
        return rows.withColumn(
            salt_column, F.explode(F.sequence(F.lit(0), self._part_count() - 1))
        )


NO_HOT_KEYS = HotKeys()


def _estimate_size_bytes(df: DataFrame) -> int:
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def find_hot_keys(rows: DataFrame, columns: Sequence[str]) -> HotKeys:
    """Find the keys, including null, that would each fill over a quarter of an average shuffle partition.

    This threshold allows at most four hot keys per shuffle partition, regardless of data size.
    Counts are estimated from a sample of the key columns, which eagerly runs a small Spark job.
    """
    keys_df = rows.select(_concat_key(columns).alias("key"))
    if _estimate_size_bytes(keys_df) < SMALLEST_SKEWED_BYTES:
        return NO_HOT_KEYS
    total_buckets = _PARTS_PER_SHUFFLE_PARTITION * int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    counts_df = keys_df.sample(_SAMPLE_FRACTION, seed=0).rollup("key").count()
    top_counts = dict(
        counts_df.filter(F.col("count") >= _LEAST_SAMPLED_ROWS)
        .orderBy(F.desc("count"))
        .take(total_buckets + 1)
    )
    sample_size = top_counts.pop(None, 0)
    bucket_counts = {
        key: math.ceil(count * total_buckets / sample_size)
        for key, count in top_counts.items()
    }
    return HotKeys(
        tuple(columns),
        {key: count for key, count in bucket_counts.items() if count > 1},
    )


def repartition_unless_skewed(rows: DataFrame, key: str) -> DataFrame:
    """Repartition ``rows`` by ``key`` so that downstream aggregations and windows on it share one shuffle.

    If any key is hot, return ``rows`` unchanged so that the next aggregation can reduce it before shuffling.
    """
    return rows if find_hot_keys(rows, [key]) else rows.repartition(key)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    join_keys: Sequence[str],
    how: str,
    hot_keys: HotKeys,
    salt_by: Sequence[str | Column],
) -> DataFrame:
    """Perform an inner, left or anti equi-join, salting ``left`` to distribute each hot key across tasks."""
    if not hot_keys:
        return left.join(right, list(join_keys), how)
    joined_df = hot_keys.split(left, "_part", *salt_by).join(
        hot_keys.replicate(right, "_part"), [*join_keys, "_part"], how
    )
    return joined_df.drop("_part")


def get_duplicate_salt_columns(rows: DataFrame) -> list[str | Column]:
    """Return the columns to salt by when rows may be exact duplicates, which a content hash cannot separate.

    The input partition id does separate them and, unlike a row's position or a random
    number, is stable across task retries.
    """
    return [F.spark_partition_id(), *map(quoted, rows.columns)]


def salted_join_skewed_right(
    left: DataFrame,
    right: DataFrame,
    join_keys: Sequence[str],
    how: str,
    hot_keys: HotKeys,
) -> DataFrame:
    """Perform an inner or left equi-join, salting ``right`` to distribute each hot key across tasks.

    ``hot_keys`` must contain only complete, non-null join keys present in ``right``: a left row with such
    a key is then guaranteed a match, and is not null-padded in the salt buckets where it has none.
    """
    if not hot_keys:
        return left.join(right, list(join_keys), how)
    salted_right = hot_keys.split(
        right, "_copy", *get_duplicate_salt_columns(right)
    ).withColumn("_matched", F.lit(True))
    joined_df = hot_keys.replicate(left, "_copy").join(
        salted_right, [*join_keys, "_copy"], how
    )
    return joined_df.filter(F.col("_matched").isNotNull() | ~hot_keys.holds_row()).drop(
        "_copy", "_matched"
    )
