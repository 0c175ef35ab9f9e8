"""Cluster near-duplicate documents using a Jaccard join on word shingles with Bayesian candidate pruning.

Texts with identical shingle sets are first deduplicated into one node. Nodes that share a MinHash band are grouped
into blocks of bounded size. A tile (a pair of blocks) receives only the nodes with a band that occurs in both.
Each candidate pair thus belongs to one tile, whose task emits link counts and a spanning forest instead of pairs.
A large group of lightly edited copies is verified to be a clique with one comparison per copy.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from loanmart.llm.documents import (
    DOC_KEY,
    DOC_KEY_DDL,
    pack_documents,
    text_or_empty,
    unpack_documents,
)
from loanmart.llm.minhash import JaccardSimilarity, find_consensus_shingles
from loanmart.llm.tasks import map_rows
from loanmart.llm.workspace import Workspace, materialize_result, workspace
from loanmart.operators.components import connected_components

# Fixed overhead added to each node's shingle count, which bounds the number of short texts in a block.
_NODE_WEIGHT = 256
# Any shingle set is a valid pivot. A larger sample only makes it more representative.
_CONSENSUS_SAMPLE_SIZE = 7
# Safe sentinel: core IDs are node IDs, which are never negative.
_NO_CORE = -1


def _compute_sketches(texts: DataFrame, similarity: JaccardSimilarity) -> DataFrame:
    def sketch_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for *doc_fields, text in rows:
            shingles, _, bands = similarity.sketch(text)
            yield *doc_fields, xxh3_128_digest(shingles), len(
                shingles
            ) + _NODE_WEIGHT, bands.view(np.int64)

    return map_rows(
        texts,
        sketch_partition,
        f"{DOC_KEY_DDL}, doc_id BIGINT, digest BINARY, weight INT, bands ARRAY<BIGINT>",
    )


def _build_nodes(sketches: DataFrame) -> DataFrame:
    """Return one node per distinct shingle set, with its first document. IDs are stable only once materialized."""
    first_doc = F.min(F.struct(*DOC_KEY, "doc_id", "weight", "bands")).alias("first")
    grouped = sketches.groupBy("digest").agg(F.count("*").alias("copies"), first_doc)
    return grouped.select(
        F.monotonically_increasing_id().alias("node"), "digest", "copies", "first.*"
    )


def _find_bucket_members(nodes: DataFrame, work: Workspace) -> DataFrame:
    """Return one row per ``node`` and shared ``band``, with the band's smallest node ID as ``leader``."""
    node_bands = nodes.select("node", F.explode("bands").alias("band"))
    buckets = node_bands.groupBy("band").agg(
        F.min("node").alias("leader"), F.count("*").alias("size")
    )
    return work.table(
        node_bands.join(
            work.table(buckets.filter("size > 1").drop("size")).hint("shuffle_hash"),
            "band",
        )
    )


def _assign_leaders(
    nodes: DataFrame,
    members: DataFrame,
    texts: DataFrame,
    block_weight: int,
    work: Workspace,
) -> DataFrame:
    """Return the nodes that have candidates, with their text, ``leader``, ``part`` and the group's number of ``parts``.

    A node's leader is the smallest node it shares any band with, so near-duplicates usually have the same leader.
    """
    leaders = members.groupBy("node").agg(F.min("leader").alias("leader"))
    with_leader = work.table(
        nodes.select("node", "copies", "weight", *DOC_KEY).join(leaders, "node")
    )
    part_counts = work.table(
        with_leader.groupBy("leader").agg(
            F.ceil(F.sum("weight") / block_weight).alias("parts")
        )
    )
    with_text = texts.join(
        with_leader.join(part_counts, "leader").hint("shuffle_hash"), DOC_KEY
    ).dropDuplicates(["node"])
    part = F.pmod(F.xxhash64("node"), "parts").alias("part")
    return work.table(
        with_text.select("leader", part, "parts", "node", "copies", "text")
    )


def _find_core_nodes(
    candidate_nodes: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """For each group too large for one block, find its core: nodes close enough to the consensus to form a clique."""

    def find_partition_cores(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (leader, _, is_sample), group in groupby(rows, lambda row: row[:3]):
            members = [
                (node, copies, similarity.shingles(text))
                for *_, node, copies, text in group
            ]
            if is_sample:
                pivot = find_consensus_shingles([shingles for *_, shingles in members])
            else:
                yield from (
                    (leader, node, copies)
                    for node, copies, shingles in members
                    if similarity.is_core(shingles, pivot)
                )

    oversized = candidate_nodes.filter("parts > 1")
    row_number = F.row_number().over(Window.partitionBy("leader").orderBy("node"))
    sample = (
        oversized.withColumn("place", row_number)
        .filter(F.col("place") <= _CONSENSUS_SAMPLE_SIZE)
        .drop("place")
    )
    replicated_sample = sample.withColumns(
        {"part": F.expr("explode(sequence(0, parts - 1))"), "is_sample": F.lit(True)}
    )
    rows = replicated_sample.unionByName(
        oversized.withColumn("is_sample", F.lit(False))
    ).repartition("leader", "part")
    ordered = rows.sortWithinPartitions("leader", "part", F.desc("is_sample"))
    columns = ["leader", "part", "is_sample", "node", "copies", "text"]
    return map_rows(
        ordered.select(*columns),
        find_partition_cores,
        "core BIGINT, node BIGINT, copies BIGINT",
    )


def _find_block_pairs(block_bands: DataFrame) -> DataFrame:
    """Pair each ``block`` with every ``partner`` block that shares a ``band``, unless both are in the same ``core``.

    Joining on distinct cores first avoids generating pairs within a core, however many blocks it has.
    """
    partners = block_bands.toDF("band", "partner", "its_core")
    block_core_pairs = block_bands.join(
        partners.select("band", "its_core").distinct(), "band"
    )
    return block_core_pairs.filter(f"core <> its_core OR core = {_NO_CORE}").join(
        partners, ["band", "its_core"]
    )


def _assign_blocks(
    candidate_nodes: DataFrame, members: DataFrame, cores: DataFrame, work: Workspace
) -> DataFrame:
    """Add each node's ``block`` and its ``partners``, the blocks that contain its candidates.

    Partners are based on the node's own bands, not those of its block. A large group has outliers in proportion
    to its size, and each would otherwise pull in entire blocks. Blocks in the same core need no comparison.
    """
    block = F.xxhash64("leader", "part", F.isnull("core"))
    blocks = candidate_nodes.join(cores.drop("copies"), "node", "left").withColumn(
        "block", block
    )
    node_bands = work.table(
        members.drop("leader")
        .join(blocks, "node")
        .select("node", "band", "block", "core")
    )
    block_pairs = _find_block_pairs(
        work.table(node_bands.drop("node").fillna({"core": _NO_CORE}).distinct())
    )
    partners_by_band = work.table(
        block_pairs.groupBy("band", "block").agg(
            F.collect_set("partner").alias("partners")
        )
    )
    partners = F.array_distinct(F.flatten(F.collect_set("partners"))).alias("partners")
    return blocks.join(
        work.table(
            node_bands.join(partners_by_band, ["band", "block"])
            .groupBy("node")
            .agg(partners)
        ),
        "node",
    )


def _label_connected_components(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each of the ``num_nodes`` nodes with the smallest index in its connected component."""
    roots = np.arange(num_nodes)
    while (unmerged := roots[src] != roots[dst]).any():
        src, dst = src[unmerged], dst[unmerged]
        np.minimum.at(
            roots,
            np.maximum(roots[src], roots[dst]),
            np.minimum(roots[src], roots[dst]),
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _compare_tiles(placed: DataFrame, similarity: JaccardSimilarity) -> DataFrame:
    """Per tile, return each linked ``node``, its linked document count (``links``) and local root (``relative``)."""

    def compare_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (low, high), tile in groupby(rows, lambda row: row[:2]):
            _, _, blocks, nodes, copies, texts = zip(*tile, strict=True)
            sketches = [similarity.sketch(text) for text in texts]
            copies = np.array(copies)
            split = 0 if low == high else blocks.count(low)
            src, dst = similarity.links(
                *(
                    (sketches[:split], sketches[split:])
                    if split
                    else (sketches, sketches)
                )
            )
            dst = dst + split
            link_counts = np.bincount(src, copies[dst], len(nodes)) + np.bincount(
                dst, copies[src], len(nodes)
            )
            roots = _label_connected_components(len(nodes), src, dst)
            yield from (
                (nodes[i], nodes[roots[i]], int(link_counts[i]))
                for i in np.flatnonzero(link_counts)
            )

    tiles = placed.withColumn("partner", F.explode("partners")).selectExpr(
        "least(block, partner) AS low",
        "greatest(block, partner) AS high",
        "block",
        "node",
        "copies",
        "text",
    )
    ordered = tiles.repartition("low", "high").sortWithinPartitions(
        "low", "high", "block", "node"
    )
    return map_rows(
        ordered, compare_partition, "node BIGINT, relative BIGINT, links BIGINT"
    )


def _build_similarity_edges(
    nodes: DataFrame,
    texts: DataFrame,
    similarity: JaccardSimilarity,
    block_weight: int,
    work: Workspace,
) -> DataFrame:
    members = _find_bucket_members(nodes, work)
    candidate_nodes = _assign_leaders(nodes, members, texts, block_weight, work)
    cores = work.table(_find_core_nodes(candidate_nodes, similarity))
    core_totals = cores.groupBy("core").agg(
        F.min("node").alias("relative"), F.sum("copies").alias("total")
    )
    core_edges = cores.join(work.table(core_totals), "core").selectExpr(
        "node", "relative", "total - copies AS links"
    )
    return work.table(
        _compare_tiles(
            _assign_blocks(candidate_nodes, members, cores, work), similarity
        ).union(core_edges)
    )


def _cluster_documents(
    docs: DataFrame, similarity: JaccardSimilarity, block_weight: int
) -> DataFrame:
    """Return each row's key, ``doc_id``, ``n_links``, ``class_size`` and cluster representative (``head``)."""
    texts = pack_documents(docs).select(
        *DOC_KEY, "doc_id", text_or_empty().cast("binary").alias("text")
    )
    with workspace(docs.sparkSession) as work:
        sketches = work.table(_compute_sketches(texts, similarity))
        nodes = work.table(_build_nodes(sketches))
        edges = _build_similarity_edges(nodes, texts, similarity, block_weight, work)
        roots = connected_components(edges.select("node", "relative"))
        link_counts = edges.groupBy("node").agg(F.sum("links").alias("links"))
        labeled_nodes = work.table(
            nodes.join(link_counts, "node", "left")
            .join(roots, "node", "left")
            .select(
                "digest",
                "copies",
                F.struct(*DOC_KEY, "doc_id").alias("first"),
                F.coalesce("root", "node").alias("root"),
                (F.col("copies") - 1 + F.zeroifnull("links")).alias("n_links"),
            )
        )
        clusters = labeled_nodes.groupBy("root").agg(
            F.min("first").alias("head"), F.sum("copies").alias("class_size")
        )
        rows = sketches.join(labeled_nodes, "digest").join(work.table(clusters), "root")
        return materialize_result(
            rows.select(*DOC_KEY, "doc_id", "n_links", "class_size", "head")
        )


def find_similarity_clusters(
    docs: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    block_weight: int = 1 << 19,
) -> DataFrame:
    """Cluster near-duplicates and return ``doc_id``, ``class_id``, ``n_links`` and ``class_size`` for each row.

    ``n_links`` counts the other rows that meet the similarity threshold with this one. A cluster is a connected
    component of those links, identified by its smallest ID. Links are verified exactly and never capped;
    :class:`JaccardSimilarity` bounds the probability of missing one. ``block_weight`` is the approximate number
    of shingles a task compares at once and does not affect the result.

    Words are compared without normalization. Texts shorter than a shingle link only to texts with the same words,
    so null, empty and blank texts form one cluster. ``class_id`` is null only if all IDs in the cluster are null.
    Duplicate rows count as copies of each other. Other columns are ignored, and empty input gives an empty result.
    """
    clustered = _cluster_documents(docs, similarity, block_weight)
    return clustered.selectExpr(
        "doc_id", "head.doc_id AS class_id", "n_links", "class_size"
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    block_weight: int = 1 << 19,
) -> DataFrame:
    """Return the row with the smallest ID in each cluster, unchanged. See :func:`find_similarity_clusters`."""
    clustered = _cluster_documents(docs, similarity, block_weight)
    duplicate_keys = clustered.filter(
        "doc_rank <> head.doc_rank OR doc_variant <> head.doc_variant"
    ).select(*DOC_KEY)
    row_number = F.row_number().over(
        Window.partitionBy(*DOC_KEY).orderBy(F.col("others").cast("string"))
    )
    distinct_docs = (
        pack_documents(docs).withColumn("repeat", row_number).filter("repeat = 1")
    )
    return unpack_documents(
        distinct_docs.join(duplicate_keys.distinct(), DOC_KEY, "left_anti"),
        docs.columns,
    )
