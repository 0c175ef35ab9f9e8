"""Mix sources to target weights with capped water-filling, using only DataFrame operations."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanmart.llm.documents import (
    DOC_KEY,
    WORD,
    pack_documents,
    text_or_empty,
    unpack_documents,
)
from loanmart.llm.workspace import Workspace, materialize_result, workspace

# Sampling keys have 63 bits, so this splits each source into 4,096 bands.
_BAND_SHIFT = 51


@dataclass(frozen=True)
class MixConfig:
    """Configuration for mixing sources.

    ``weights`` maps sources to weights; omitted sources get zero weight. If it is a sequence, weights are assigned
    to sources in code-point order, nulls last, cycling as needed. The mix contains ``total_share`` times the
    corpus word count, with each source capped at ``max_epochs`` times its own word count.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    total_share: float = 1.0
    max_epochs: float = 2.0
    seed: int = 0

    def __post_init__(self) -> None:
        weights = list(
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.total_share, self.max_epochs) < 0:
            raise ValueError(
                "A recipe needs weights, and none of its numbers may be negative"
            )

    def weight(self) -> Column:
        """Return an expression for the weight of each row in a DataFrame of distinct sources."""
        if isinstance(self.weights, Mapping):
            weight_exprs = (
                F.when(F.col("source").eqNullSafe(name), float(weight))
                for name, weight in self.weights.items()
            )
            return F.coalesce(*weight_exprs, F.lit(0.0))
        source_idx = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
        return F.lit([float(weight) for weight in self.weights])[
            source_idx % len(self.weights)
        ]


def allocate_source_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add a ``target`` word count to a DataFrame with one row per ``source`` and its ``source_size``.

    Sources reach their caps in order of cap-to-weight ratio. Clamping the first k and distributing the remaining
    budget among the rest gives a level per unit of weight, which rises with k as long as any source exceeds
    its cap. Redistribution therefore converges at the maximum level, which a single window can find.
    If the caps sum to less than the budget, every source is allocated its cap.
    """
    with_caps = sources.withColumn("weight", config.weight()).withColumn(
        "cap",
        F.when(
            F.col("weight") > 0, F.col("source_size") * float(config.max_epochs)
        ).otherwise(0.0),
    )
    saturation_window = Window.orderBy(F.try_divide("cap", "weight"), "source")
    global_window = Window.partitionBy()
    budget = F.sum("source_size").over(global_window) * float(config.total_share)
    clamped_total = F.zeroifnull(
        F.sum("cap").over(saturation_window.rowsBetween(Window.unboundedPreceding, -1))
    )
    remaining_weight = F.sum("weight").over(global_window) - F.zeroifnull(
        F.sum("weight").over(
            saturation_window.rowsBetween(Window.unboundedPreceding, -1)
        )
    )
    levels = with_caps.withColumn(
        "level", F.try_divide(budget - clamped_total, remaining_weight)
    )
    target = F.least("cap", F.col("weight") * F.max("level").over(global_window))
    return levels.select(*sources.columns, target.alias("target"))


def _with_sampling_keys(docs: DataFrame, seed: int) -> DataFrame:
    """Pack documents and add a word count and seeded sampling key (``draw``). ``pool`` is a null-safe join key."""
    source = F.col("others.source").cast("string")
    return pack_documents(docs).withColumns(
        {
            "source": source,
            "pool": F.coalesce(F.concat(F.lit("="), source), F.lit("")),
            "size": F.regexp_count(text_or_empty(), F.lit(WORD)).cast("bigint"),
            "draw": F.shiftrightunsigned(F.xxhash64(F.lit(seed), *DOC_KEY), 1),
        }
    )


def _find_sampling_cutoffs(
    sampling_keys: DataFrame, bands: DataFrame, targets: DataFrame, work: Workspace
) -> DataFrame:
    """Return the largest sampling key included in each source's fractional epoch.

    Band totals identify the band in which the epoch ends, so only that band's rows need to be sorted.
    """
    preceding_size = F.sum("size").over(
        Window.partitionBy("pool").orderBy("band")
    ) - F.col("size")
    cutoff_bands = (
        bands.join(targets, "pool")
        .withColumn(
            "room",
            F.col("target") - F.col("epochs") * F.col("source_size") - preceding_size,
        )
        .filter("room > 0 AND room <= size")
    )
    rows = sampling_keys.join(
        work.table(cutoff_bands.select("pool", "band", "room")), ["pool", "band"]
    )
    sizes_by_key = rows.groupBy("pool", "band", "room", "draw").agg(
        F.sum("size").alias("size")
    )
    midpoint = (
        F.sum("size").over(Window.partitionBy("pool").orderBy("draw"))
        - F.col("size") / 2
    )
    cutoff = F.when(midpoint < F.col("room"), F.col("draw")).otherwise(
        F.shiftleft("band", _BAND_SHIFT) - 1
    )
    return (
        sizes_by_key.withColumn("last", cutoff)
        .groupBy("pool")
        .agg(F.max("last").alias("last_draw"))
    )


def _with_copy_counts(docs: DataFrame, config: MixConfig) -> DataFrame:
    rows = _with_sampling_keys(docs, config.seed)
    with workspace(docs.sparkSession) as work:
        band = F.shiftright("draw", _BAND_SHIFT).alias("band")
        sampling_keys = work.table(rows.select("pool", "source", "size", "draw", band))
        bands = work.table(
            sampling_keys.groupBy("pool", "source", "band").agg(
                F.sum("size").alias("size")
            )
        )
        sources = bands.groupBy("pool", "source").agg(
            F.sum("size").alias("source_size")
        )
        epochs = F.zeroifnull(F.floor(F.try_divide("target", "source_size")))
        targets = work.table(
            allocate_source_targets(sources, config)
            .drop("source")
            .withColumn("epochs", epochs)
        )
        plan = materialize_result(
            targets.join(
                _find_sampling_cutoffs(sampling_keys, bands, targets, work),
                "pool",
                "left",
            )
        )
    return rows.join(plan, "pool").withColumn(
        "copies", F.expr("epochs + if(draw <= last_draw, 1, 0)")
    )


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Add ``size``, ``source_size``, ``target``, ``taken`` (all word counts) and ``copies`` to each document.

    Every document is included once per full epoch of its source. For the remaining fractional epoch,
    documents are sampled in seeded order as long as that brings the source closer to its target,
    leaving an error of at most half a document. The result does not depend on partitioning.

    Null text has size 0, a null source is treated as a separate source, and null IDs are sampled like any other.
    Rows with the same ID, text and source all count, and are included or excluded together. Other columns pass
    through unless their name matches an added column. Empty input gives an empty result.
    """
    added_columns = {name: F.col(name) for name in ("size", "source_size", "target")}
    added_columns |= {
        "taken": F.col("size") * F.col("copies"),
        "copies": F.col("copies"),
    }
    return unpack_documents(
        _with_copy_counts(docs, config), docs.columns, added_columns
    )


def mix_documents(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return the mixed dataset, with each row repeated unchanged as many times as :func:`plan_mix` specifies."""
    rows = _with_copy_counts(docs, config).withColumn(
        "copy", F.explode(F.expr("array_repeat(0, int(copies))"))
    )
    return unpack_documents(rows, docs.columns)
