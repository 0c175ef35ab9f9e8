"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014).
The number of iterations is logarithmic in the longest path length, and the edge count never grows.
"""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanmart.operators.skew import HotKeys, find_hot_keys, salted_join
from loanmart.sources.scratch import materialise, staged


def _symmetrise_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, other, other, node) AS (node, other)")


def _with_min_neighbour(edges: DataFrame, hot_nodes: HotKeys) -> DataFrame:
    min_neighbours = edges.groupBy("node").agg(
        F.least(F.min("other"), "node").alias("least")
    )
    return salted_join(edges, min_neighbours, ["node"], "inner", hot_nodes, ["other"])


def _large_star(edges: DataFrame, hot_nodes: HotKeys) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    edges_with_min = _with_min_neighbour(_symmetrise_edges(edges), hot_nodes)
    return edges_with_min.filter("other > node").selectExpr(
        "other AS node", "least AS other"
    )


def _small_star(edges: DataFrame, hot_nodes: HotKeys) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    edges_with_min = _with_min_neighbour(edges, hot_nodes)
    return edges_with_min.selectExpr(
        "if(other = least, node, other) AS node", "least AS other"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is either smaller than all its neighbours or has exactly one neighbour."""
    node_status = (
        _symmetrise_edges(edges)
        .groupBy("node")
        .agg(F.expr("count(*) > 1 AND bool_or(other < node) AS unsettled"))
    )
    return node_status.filter("unsettled").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` in a two-column edge list to its ``root``, the minimum id in its component."""
    src_col, dst_col = edges.columns
    graph = edges.select(
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("other"),
    )
    with ExitStack() as stack:
        graph = stack.enter_context(staged(graph.filter("node <> other").distinct()))
        while not _is_star_forest(graph):
            hot_nodes = find_hot_keys(_symmetrise_edges(graph), ["node"])
            # Delete the previous iteration's staged edges as soon as the new ones are written.
            with stack.pop_all():
                graph = stack.enter_context(
                    staged(
                        _small_star(_large_star(graph, hot_nodes).distinct(), hot_nodes)
                    )
                )
        return materialise(graph.withColumnRenamed("other", "root"))
