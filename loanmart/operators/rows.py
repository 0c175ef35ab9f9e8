"""Small reshaping steps shared by many jobs."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanmart.schemas import quoted


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """All rows of all frames, repeats included, matched by column name; absent columns are null."""
    return reduce(
        lambda united, frame: united.unionByName(frame, allowMissingColumns=True),
        frames,
    )


def get_max_row_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    rest: Sequence[str] | None = None,
    **totals: Column,
) -> DataFrame:
    """One whole row per key: the greatest by ``order``, nulls lowest, with ``totals`` over all its rows.

    The columns in ``rest``, by default all others, come along and break ties, so the choice never
    depends on the order of rows. Being an aggregate, it reduces a hot key before the shuffle.
    """
    if rest is None:
        rest = [name for name in rows.columns if name not in {*keys, *order}]
    # The leading columns have an aggregate of their own, so a reader of only those never loads the rest.
    aggregates = {
        "_leading": F.max(F.struct(*order)),
        "_whole": F.max(F.struct(*order, *map(quoted, rest))),
        **totals,
    }
    best = rows.groupBy(*keys).agg(
        *(aggregate.alias(name) for name, aggregate in aggregates.items())
    )
    places = {name: name for name in keys}
    places |= {name: f"_leading.{name}" for name in order} | {
        name: f"_whole.{quoted(name)}" for name in rest
    }
    return best.select(
        *(places[name] for name in rows.columns if name in places), *totals
    )


def unpivot_columns(
    rows: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """One row per row and column: ``keep``, the column's ``position`` and its ``value`` as a double.

    Positions group and shuffle faster than names; :func:`name_positions` restores the names.
    """
    values = ", ".join(f"double(`{name}`)" for name in columns)
    return rows.selectExpr(*keep, f"posexplode(array({values})) AS (position, value)")


def map_positions_to_names(
    rows: DataFrame, columns: Sequence[str], name_column: str = "feature"
) -> DataFrame:
    """Replace the ``position`` of :func:`long_form` with the name of the column it stands for."""
    names = ", ".join(f"'{name}'" for name in columns)
    return rows.withColumn(
        "position", F.expr(f"array({names})[position]")
    ).withColumnRenamed("position", name_column)


def fill_missing_positions(summary: DataFrame, columns: Sequence[str]) -> DataFrame:
    """A summary by ``position``, with a row of nulls for each column that had nothing to summarise."""
    positions = summary.sparkSession.range(0, len(columns), numPartitions=1).selectExpr(
        "int(id) AS position"
    )
    return positions.join(summary, "position", "left")
