"""Exact substring deduplication: use suffix arrays to remove all repeated substrings of a given length.

Building one suffix array over the whole corpus column by column is too slow, so the suffixes are first
partitioned into many small collections that can be processed independently:

1. Split texts into fragments so that identical windows fall in fragments with the same anchor.
2. Skip fragments with a unique anchor, which have no duplicates. Count and deduplicate identical fragments.
3. Put all fragments of each remaining anchor in the same collection. Build its Burrows-Wheeler transform
   and longest common prefix (LCP) array on disk. Adjacent suffixes that share a full window are duplicates.
4. If an anchor is skewed, with too many fragments for one collection, split them again with longer anchors.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanmart.llm.collection_bwt import build_suffix_index
from loanmart.llm.documents import DOC_KEY, DOC_KEY_DDL, pack_documents, text_or_empty
from loanmart.llm.fragments import Fragmenter
from loanmart.llm.tasks import (
    Batches,
    flatten_text_bytes,
    map_batches,
    map_rows,
    split_batches,
)
from loanmart.llm.workspace import Workspace, materialize_result, workspace

# Anchor length as a fraction of the window: first for full texts, then for anchors that are still skewed.
_ANCHOR_FRACTIONS = (0.64, 0.96, 1.0)
_BYTES_PER_BATCH = 2 << 20
_CHUNK_KEY = [*DOC_KEY, "origin"]
_SPAN_COLUMNS = [*DOC_KEY, "start", "length"]
_VARIANT_KEY = ["anchor", "high", "low"]
# An anchor placeholder is a sentinel byte that never occurs in UTF-8, followed by an id in 7-bit digits.
_ANCHOR_SIGN = 0xFE
_ANCHOR_DIGIT_SHIFTS = (14, 7, 0)


def _extract_fragments(chunks: DataFrame, window: int, anchor_len: int) -> DataFrame:
    """Split text chunks into fragments. ``origin`` is each chunk's byte offset in its document."""

    def fragment_batches(batches: Batches) -> Batches:
        fragmenter = Fragmenter(window, anchor_len)
        for batch in split_batches(batches, "content", _BYTES_PER_BATCH):
            if parts := list(fragmenter.cut(*flatten_text_bytes(batch["content"]))):
                columns = {
                    name: np.concatenate([part[name] for part in parts])
                    for name in parts[0]
                }
                chunk_keys = batch.select(_CHUNK_KEY).take(columns.pop("text"))
                columns["start"] = (
                    columns["start"] + chunk_keys["origin"].to_numpy()
                ).astype(np.int32)
                yield pa.record_batch(
                    {name: chunk_keys[name] for name in _CHUNK_KEY} | columns
                )

    fragment_ddl = "start INT, length INT, anchor BIGINT, anchor_at INT, high BIGINT, low BIGINT, settled BOOLEAN"
    return map_batches(
        chunks, fragment_batches, f"{DOC_KEY_DDL}, origin INT, {fragment_ddl}"
    )


def _find_repeats_in_collection(
    collection: list[tuple], window: int, anchor_len: int, folder: str
) -> Iterator[tuple]:
    """Yield the spans of duplicate windows in a collection of fragments.

    Every window in a fragment contains the full anchor, so the anchor can be replaced by a short placeholder.
    """
    anchor_ids, strings = {}, []
    for *_, anchor_offset, content in collection:
        anchor_id = anchor_ids.setdefault(
            content[anchor_offset : anchor_offset + anchor_len], len(anchor_ids)
        )
        placeholder = bytes(
            [
                _ANCHOR_SIGN,
                *(anchor_id >> shift & 0x7F for shift in _ANCHOR_DIGIT_SHIFTS),
            ]
        )
        strings.append(
            content[:anchor_offset]
            + placeholder
            + content[anchor_offset + anchor_len :]
        )
    index = build_suffix_index(strings, folder)
    matches_previous = index.lcp >= window - anchor_len + 1 + len(_ANCHOR_DIGIT_SHIFTS)
    is_duplicate = matches_previous | np.append(matches_previous[1:], False)
    duplicate_mask = np.zeros((len(strings), window - anchor_len + 3), bool)
    duplicate_mask[index.string[is_duplicate], index.offset[is_duplicate] + 1] = True
    fragment_indices, bounds = np.nonzero(
        duplicate_mask[:, 1:] != duplicate_mask[:, :-1]
    )
    for i, run_start, run_end in zip(
        fragment_indices[::2].tolist(),
        bounds[::2].tolist(),
        bounds[1::2].tolist(),
        strict=True,
    ):
        _, *doc_key, fragment_start, _, _ = collection[i]
        yield *doc_key, fragment_start + run_start, run_end - run_start + window - 1


def _find_repeats_by_suffix_index(
    fragments: DataFrame,
    window: int,
    anchor_len: int,
    collection_size: int,
    folder: str,
) -> DataFrame:
    def search_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        collection = []
        for _, anchor_group in groupby(rows, lambda row: row[0]):
            collection += anchor_group
            if len(collection) >= collection_size:
                yield from _find_repeats_in_collection(
                    collection, window, anchor_len, folder
                )
                collection = []
        if collection:
            yield from _find_repeats_in_collection(
                collection, window, anchor_len, folder
            )

    rows = fragments.select("anchor", *DOC_KEY, "start", "anchor_at", "content")
    sorted_rows = rows.repartition("anchor").sortWithinPartitions("anchor")
    return map_rows(
        sorted_rows, search_partition, f"{DOC_KEY_DDL}, start INT, length INT"
    )


def _group_fragment_variants(
    fragments: DataFrame, ws: Workspace
) -> tuple[DataFrame, DataFrame]:
    """Return the fragments with a non-unique anchor, and their distinct variants with a ``copies`` count."""
    shared_anchors = ws.table(
        fragments.groupBy("anchor").count().filter("count > 1").select("anchor")
    )
    candidates = ws.table(
        fragments.join(shared_anchors.hint("shuffle_hash"), "anchor", "left_semi")
    )
    first_values = (
        F.first(name).alias(name)
        for name in (*_CHUNK_KEY, "start", "length", "anchor_at")
    )
    return candidates, ws.table(
        candidates.groupBy(*_VARIANT_KEY).agg(
            F.count("*").alias("copies"), *first_values
        )
    )


def _find_unresolved_variants(
    variants: DataFrame, chunks: DataFrame, ws: Workspace
) -> DataFrame:
    """Fetch ``content`` for all variants of each anchor that has a variant occurring only once.

    ``crowd`` is the anchor's variant count.
    """
    anchor_stats = variants.groupBy("anchor").agg(
        F.count("*").alias("crowd"), F.min("copies").alias("fewest")
    )
    by_chunk = variants.join(
        ws.table(anchor_stats.filter("fewest = 1")), "anchor"
    ).groupBy(*_CHUNK_KEY)
    chunk_spans = ws.table(
        by_chunk.agg(
            F.expr("collect_list((anchor, crowd, start, length, anchor_at)) AS wanted")
        )
    )
    extract_sql = "transform(wanted, x -> named_struct('span', x, 'content', substr(content, x.start - origin + 1, x.length)))"
    extracted = chunks.join(chunk_spans.hint("shuffle_hash"), _CHUNK_KEY).selectExpr(
        *DOC_KEY, f"inline({extract_sql})"
    )
    return ws.table(extracted.select(*DOC_KEY, "span.*", "content"))


def _find_repeated_spans(
    texts: DataFrame, window: int, collection_size: int, folder: str, ws: Workspace
) -> DataFrame:
    chunks = texts.select(*DOC_KEY, F.lit(0).alias("origin"), "content")
    span_dfs = []
    for anchor_len in sorted(
        {max(round(fraction * window), 1) for fraction in _ANCHOR_FRACTIONS}
    ):
        fragments = ws.table(_extract_fragments(chunks, window, anchor_len))
        candidates, variants = _group_fragment_variants(
            fragments.filter("NOT settled"), ws
        )
        unresolved = _find_unresolved_variants(variants, chunks, ws)
        is_skewed = (F.col("crowd") > collection_size) & F.lit(anchor_len < window)
        span_dfs += [
            fragments.filter("settled").select(*_SPAN_COLUMNS),
            candidates.join(
                variants.filter("copies > 1").hint("shuffle_hash"),
                _VARIANT_KEY,
                "left_semi",
            ).select(*_SPAN_COLUMNS),
            ws.table(
                _find_repeats_by_suffix_index(
                    unresolved.filter(~is_skewed),
                    window,
                    anchor_len,
                    collection_size,
                    folder,
                )
            ),
        ]
        chunks = unresolved.filter(is_skewed).select(
            *DOC_KEY, F.col("start").alias("origin"), "content"
        )
        if chunks.isEmpty():
            break
    return reduce(DataFrame.union, span_dfs)


def _merge_spans(packed_spans: Iterable[int]) -> list[list[int]]:
    """Merge overlapping or adjacent spans, packed as ``start << 32 | end``, into ``[start, end]`` pairs."""
    merged: list[list[int]] = []
    for start, end in (divmod(span, 1 << 32) for span in sorted(packed_spans)):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged


def _remove_spans(rows: Iterator[tuple]) -> Iterator[tuple]:
    for doc_id, content, packed_spans in rows:
        spans = _merge_spans(packed_spans or ())
        bounds = [0, *(offset for span in spans for offset in span), len(content)]
        retained_bytes = b"".join(
            content[start:end]
            for start, end in zip(bounds[::2], bounds[1::2], strict=True)
        )
        yield doc_id, len(content), list(map(tuple, spans)), retained_bytes


def remove_duplicate_substrings(
    docs: DataFrame,
    window: int = 400,
    collection_size: int = 2048,
    index_folder: str | None = None,
) -> DataFrame:
    """Remove duplicate substrings from each document's UTF-8 text.

    Returns ``doc_id``, ``n_bytes``, the removed ``spans`` and the ``kept`` bytes for each row.

    A byte is removed if it is part of a ``window``-byte substring that also occurs at another position, in
    the same document or a different one. All occurrences are removed, including the first. Spans are merged
    ``[start, end)`` byte ranges and may split a multi-byte character. ``collection_size`` is the number of
    fragments indexed together and does not affect the result. Indexing writes many small temporary files to
    the shared workspace; set ``index_folder`` to a URI to use faster storage.

    Null text is treated as empty. Document ids do not affect matching and may be null or non-unique.
    Duplicate rows match each other's substrings. Other columns are ignored, and empty input returns an
    empty DataFrame.
    """
    if window < 1 or collection_size < 1:
        raise ValueError("The window and the collection size must be positive")
    texts = pack_documents(docs).select(
        *DOC_KEY, "doc_id", text_or_empty().cast("binary").alias("content")
    )
    with workspace(docs.sparkSession) as ws:
        spans = _find_repeated_spans(
            texts, window, collection_size, index_folder or ws.uri, ws
        )
        packed_spans = F.expr(
            "collect_set(shiftleft(bigint(start), 32) + start + length) AS spans"
        )
        spans_by_doc = materialize_result(spans.groupBy(*DOC_KEY).agg(packed_spans))
    rows = texts.join(spans_by_doc.hint("shuffle_hash"), DOC_KEY, "left").select(
        "doc_id", "content", "spans"
    )
    schema = "doc_id BIGINT, n_bytes BIGINT, spans ARRAY<STRUCT<start: BIGINT, end: BIGINT>>, kept BINARY"
    return map_rows(rows, _remove_spans, schema)
