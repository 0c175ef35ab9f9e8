"""Point-in-time (as-of) joins and aggregations.

A range join would pair every event with the full history of its key. Instead, events and history are
unioned and sorted into one timeline per key, so cost scales with the sum of their sizes, not the product.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanmart.operators.rows import union_all
from loanmart.operators.skew import (
    NO_HOT_KEYS,
    HotKeys,
    get_duplicate_salt_columns,
    find_hot_keys,
)


def asof_aggregate(
    events: DataFrame,
    history: DataFrame,
    key: str,
    time_col: str,
    aggregates: Mapping[str, Column],
    hot_keys: HotKeys = NO_HOT_KEYS,
) -> DataFrame:
    """Add ``aggregates`` to each event, computed over its key's history up to and including the event time.

    Each key in ``history`` must fit in a single task, and ``history`` must share no columns with ``events``
    except ``key`` and ``time_col``. Null keys and times never match. Events for ``hot_keys`` are salted
    and their history is replicated per salt value, so that history should have one row per month.
    """
    event_columns = events.columns
    history = history.dropna(subset=[key, time_col])
    partition_keys = [key]
    if hot_keys:
        events = hot_keys.split(events, "_part", *get_duplicate_salt_columns(events))
        history = hot_keys.replicate(history, "_part")
        partition_keys.append("_part")
    timeline = union_all(
        [
            events.withColumn("_event", F.lit(True)),
            history.withColumn("_event", F.lit(False)),
        ]
    )
    window = (
        Window.partitionBy(*partition_keys)
        .orderBy(time_col, "_event")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    aggregated = timeline.withColumns(
        {name: aggregate.over(window) for name, aggregate in aggregates.items()}
    )
    return aggregated.filter("_event").select(*event_columns, *aggregates)


def asof_join(
    events: DataFrame,
    versions: DataFrame,
    key: str,
    time_col: str,
    matched_time_col: str,
    hot_keys: HotKeys = NO_HOT_KEYS,
) -> DataFrame:
    """Left join each event to the latest row of ``versions`` for its key, on or before the event date.

    All values come from that row, including nulls, and its date is returned as ``matched_time_col``. Ties
    on date go to the greatest row, compared in column order. Unmatched events are kept with nulls.

    ``hot_keys`` are the skewed keys of ``events``. These and the skewed keys of ``versions`` are first
    deduplicated to one version per date. All other versions are shuffled only once.
    """
    value_columns = [
        f"`{name}`" for name in versions.columns if name not in (key, time_col)
    ]
    # Also keep the date outside the struct, so the value columns can be pruned when only the date is read.
    version_exprs = [
        f"{time_col} AS {matched_time_col}",
        f"struct({time_col}, {', '.join(value_columns)}) AS _version",
    ]
    latest_aggs = {name: F.max(name) for name in (matched_time_col, "_version")}
    history = versions.dropna(subset=[key]).selectExpr(key, time_col, *version_exprs)
    if all_hot_keys := HotKeys(
        [key], {**hot_keys.parts, **find_hot_keys(history, [key]).parts}
    ):
        grouped = history.filter(all_hot_keys.holds_row()).groupBy(key, time_col)
        deduplicated = grouped.agg(
            *(aggregate.alias(name) for name, aggregate in latest_aggs.items())
        )
        history = history.filter(~all_hot_keys.holds_row()).unionByName(deduplicated)
    matched = asof_aggregate(events, history, key, time_col, latest_aggs, hot_keys)
    return matched.selectExpr(
        *events.columns,
        matched_time_col,
        *(f"_version.{name}" for name in value_columns),
    )
