"""Remove lines that duplicate an earlier line in the corpus, exactly or within a small edit distance.

The join follows Li et al., "Pass-Join: A Partition-based Method for Similarity Joins" (VLDB 2012).
A line split into ``max_edits + 1`` segments must share a whole segment with any near-duplicate,
at nearly the same offset. Only segment hashes are shuffled; text is fetched for candidate lines.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanmart.llm.documents import (
    DOC_KEY,
    DOC_KEY_DDL,
    WORD,
    pack_documents,
    evaluate_once,
    unpack_documents,
)
from loanmart.llm.edit_distance import FuzzyLineIndex
from loanmart.llm.tasks import map_rows
from loanmart.llm.workspace import Workspace, materialize_result, workspace

_LINE_KEY = [*DOC_KEY, "line_no"]
_TILE_KEY = ["key", "earlier_part", "later_part"]
# Tiling replicates a line once per part. Buckets with more unresolved parts than this are reindexed by finer segments.
_MOST_TILED_PARTS = 16
# Short segments fit inside a short variable field, while long segments are more selective.
_SHORT_SEGMENT, _LONG_SEGMENT = 3, 8


def _segment_key(edits: int, segment: int, length_diff: int = 0, shift: int = 0) -> str:
    """Build SQL for a segment's index key, for a line ``length_diff`` characters shorter and offset by ``shift``."""
    length = f"(length - {length_diff})"
    start, end = (
        f"int({length} * {boundary}L DIV {edits + 1})"
        for boundary in (segment, segment + 1)
    )
    return f"xxhash64({length}, {segment}, substr(line, {start} + {shift + 1}, {end} - {start}))"


def _probe_keys(edits: int) -> list[str]:
    """Build SQL for the substring keys to probe in addition to a line's own segments.

    At least one matching segment has no more edits than segments on either side of it, which bounds its shift.
    """
    return [
        _segment_key(edits, segment, length_diff, shift)
        for length_diff in range(edits + 1)
        for segment in range(edits + 1)
        for shift in range(
            max(-segment, length_diff - edits + segment),
            min(segment, length_diff + edits - segment) + 1,
        )
        if length_diff or shift
    ]


def _find_first_occurrences(rows: DataFrame, edits: int, min_chars: int) -> DataFrame:
    """Return each distinct line's first position, ``segments`` and ``probes``. Duplicates are combined map-side."""
    lines = rows.select(
        *DOC_KEY, F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    keys = {
        "segments": [_segment_key(edits, segment) for segment in range(edits + 1)],
        "probes": _probe_keys(edits),
    }
    key_arrays = (
        F.expr(
            f"if(length >= {min_chars}, array({', '.join(keys[name])}), NULL) AS {name}"
        )
        for name in keys
    )
    return (
        lines.filter(F.col("line").rlike(WORD))
        .withColumn("length", F.length("line"))
        .select(
            F.xxhash64("line").alias("high"),
            F.xxhash64("length", "line").alias("low"),
            *_LINE_KEY,
            *key_arrays,
        )
        .groupBy("high", "low")
        .agg(F.min(F.struct(*_LINE_KEY, *keys)).alias("first"))
        .select("first.*")
    )


def _find_candidate_lines(lines: DataFrame, work: Workspace) -> DataFrame:
    """Return the bucket ``key`` and line key of every line whose bucket contains or is probed by another line."""
    segments = lines.select(F.explode("segments").alias("key"), *_LINE_KEY)
    probes = lines.select(
        F.explode(F.array_distinct("probes")).alias("key"), *_LINE_KEY
    )
    index = work.table(segments.groupBy("key").agg((F.count("*") > 1).alias("shared")))
    hits = work.table(probes.join(index.hint("shuffle_hash"), "key", "left_semi"))
    candidate_keys = work.table(
        index.filter("shared").select("key").union(hits.select("key")).distinct()
    )
    return work.table(
        segments.join(candidate_keys.hint("shuffle_hash"), "key", "left_semi")
    ).union(hits)


def _count_bucket_parts(lines: DataFrame, tile_lines: int, name: str) -> DataFrame:
    return lines.groupBy("key").agg(
        F.ceil(F.count("*") / tile_lines).cast("int").alias(name)
    )


def _with_line_text(
    candidates: DataFrame, rows: DataFrame, tile_lines: int, work: Workspace
) -> DataFrame:
    """Add each candidate's ``line`` text and the number of ``parts`` its bucket must be split into."""
    with_part_counts = candidates.join(
        work.table(_count_bucket_parts(candidates, tile_lines, "parts")), "key"
    )
    candidates_by_doc = work.table(
        with_part_counts.groupBy(*DOC_KEY).agg(
            F.expr("collect_set((key, parts, line_no)) AS wanted")
        )
    )
    with_text = rows.join(candidates_by_doc.hint("shuffle_hash"), DOC_KEY).withColumn(
        "lines", F.split("text", "\n")
    )
    extract_lines_sql = "inline(transform(wanted, member -> named_struct('member', member, 'line', lines[member.line_no])))"
    return work.table(
        with_text.selectExpr(*DOC_KEY, extract_lines_sql).select(
            *DOC_KEY, "member.*", "line"
        )
    )


def _search_tiles(stored: DataFrame, sought: DataFrame, edits: int) -> DataFrame:
    """Return keys of ``sought`` lines with an earlier ``stored`` fuzzy match in their tile, without building pairs."""

    def search_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for _, tile in groupby(rows, lambda row: row[: len(_TILE_KEY)]):
            earlier_lines = FuzzyLineIndex(edits)
            for *line_key, is_stored, line in (row[len(_TILE_KEY) :] for row in tile):
                if is_stored:
                    earlier_lines.add(line)
                elif earlier_lines.has_close(line):
                    yield tuple(line_key)

    def tag_side(lines: DataFrame, is_stored: bool) -> DataFrame:
        return lines.select(
            *_TILE_KEY, *_LINE_KEY, F.lit(is_stored).alias("is_stored"), "line"
        )

    tiles = (
        tag_side(stored, True).union(tag_side(sought, False)).repartition(*_TILE_KEY)
    )
    return map_rows(
        tiles.sortWithinPartitions(*_TILE_KEY, *_LINE_KEY, "is_stored"),
        search_partition,
        f"{DOC_KEY_DDL}, line_no INT",
    )


def _build_fine_segment_keys(
    lines: DataFrame, segment_sizes: list[int], max_shift: int
) -> DataFrame:
    """Return a ``key`` for every segment of each ``size``, shifted up to ``max_shift`` characters either way."""
    return (
        lines.withColumn("size", F.explode(F.lit(segment_sizes)))
        .withColumn("shift", F.explode(F.lit(list(range(-max_shift, max_shift + 1)))))
        .withColumn(
            "shifted",
            F.expr("concat(repeat(' ', -shift), substr(line, 1 + greatest(shift, 0)))"),
        )
        .selectExpr(
            *_LINE_KEY,
            "size",
            "posexplode(regexp_extract_all(shifted, concat('(?s).{1,', size, '}'), 0))",
        )
        .select(F.xxhash64("size", "pos", "col").alias("key"), "size", *_LINE_KEY)
    )


def _rebucket_by_rare_segments(
    stored: DataFrame, sought: DataFrame, edits: int, min_chars: int, work: Workspace
) -> tuple[DataFrame, DataFrame]:
    """Rebucket the ``stored`` and ``sought`` lines by rare segments to avoid skew from common text.

    Among any ``edits + 1`` segments, at least one is unedited. Each sought line can therefore use the
    fine segments that occur in the fewest stored lines and still find all of its near-duplicates.
    """
    stored, sought = (
        work.table(lines.select(*_LINE_KEY, "line").distinct())
        for lines in (stored, sought)
    )
    segment_sizes = [min(_SHORT_SEGMENT, min_chars // (edits + 1)), _LONG_SEGMENT]
    probes = _build_fine_segment_keys(stored, segment_sizes, edits).drop("size")
    segment_counts = _build_fine_segment_keys(sought, segment_sizes, 0).join(
        work.table(probes.groupBy("key").count()), "key"
    )
    rank = F.row_number().over(
        Window.partitionBy(*_LINE_KEY, "size").orderBy("count", "key")
    )
    rarest = (
        segment_counts.withColumn("rank", rank)
        .filter(f"rank <= {edits + 1}")
        .groupBy(*_LINE_KEY, "size")
    )
    costs_by_size = rarest.agg(
        F.sum("count").alias("cost"), F.collect_list("key").alias("keys")
    )
    cheapest = (
        costs_by_size.filter(F.size("keys") > edits)
        .groupBy(*_LINE_KEY)
        .agg(F.min_by("keys", "cost").alias("keys"))
    )
    selected_keys = work.table(
        cheapest.select(F.explode("keys").alias("key"), *_LINE_KEY)
    )
    hits = probes.join(
        work.table(selected_keys.select("key").distinct()), "key", "left_semi"
    ).distinct()
    return work.table(hits.join(stored, _LINE_KEY)), work.table(
        selected_keys.join(sought, _LINE_KEY)
    )


def _find_near_duplicate_lines(
    lines: DataFrame, edits: int, min_chars: int, tile_lines: int, work: Workspace
) -> DataFrame:
    """Return the keys of lines that have an earlier near-duplicate in one of their buckets.

    Each part of a bucket is first searched independently, which resolves most of a large group of similar lines.
    Only unresolved lines are then checked against the other parts, in tiles that can be spread across tasks.
    If too many remain unresolved, as happens with templated lines, they are first moved to smaller buckets.
    """

    def hash_to_part(count_col: str) -> Column:
        return F.pmod(F.hash("line"), count_col)

    def explode_parts(count_col: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count_col) - 1))

    def search_across_parts(
        stored: DataFrame, sought: DataFrame, part_counts: DataFrame
    ) -> DataFrame:
        stored = stored.join(part_counts, "key")
        sought = sought.join(part_counts, "key")
        stored = stored.withColumns(
            {
                "earlier_part": hash_to_part("parts"),
                "later_part": explode_parts("open_parts"),
            }
        )
        sought = sought.withColumns(
            {
                "earlier_part": explode_parts("parts"),
                "later_part": hash_to_part("open_parts"),
            }
        )
        return work.table(_search_tiles(stored, sought, edits))

    diagonal_tiles = lines.withColumns(
        {"earlier_part": hash_to_part("parts"), "later_part": hash_to_part("parts")}
    )
    duplicates = work.table(_search_tiles(diagonal_tiles, diagonal_tiles, edits))
    oversized = lines.filter("parts > 1")
    if oversized.isEmpty():
        return duplicates
    unresolved = work.table(oversized.join(duplicates, _LINE_KEY, "left_anti"))
    part_counts = work.table(_count_bucket_parts(unresolved, tile_lines, "open_parts"))
    is_skewed = F.col("open_parts") > _MOST_TILED_PARTS
    duplicates = duplicates.union(
        search_across_parts(oversized, unresolved, part_counts.filter(~is_skewed))
    )
    if part_counts.filter(is_skewed).isEmpty():
        return duplicates
    stored, sought = (
        side.join(part_counts.filter(is_skewed), "key", "left_semi")
        for side in (oversized, unresolved)
    )
    stored, sought = _rebucket_by_rare_segments(stored, sought, edits, min_chars, work)
    part_counts = work.table(
        _count_bucket_parts(stored, tile_lines, "parts").join(
            _count_bucket_parts(sought, tile_lines, "open_parts"), "key"
        )
    )
    return duplicates.union(search_across_parts(stored, sought, part_counts))


def _rebuild_text(lines: Column) -> Column:
    blank_line_nos = F.array_compact(
        F.transform(lines, lambda line, line_no: F.when(~line.rlike(WORD), line_no))
    )
    return evaluate_once(
        F.sort_array(F.concat(blank_line_nos, F.coalesce("staying", F.array()))),
        lambda line_nos: F.struct(
            F.array_join(
                F.transform(line_nos, lambda line_no: lines[line_no]), "\n"
            ).alias("text"),
            F.zeroifnull(F.array_size(lines)).cast("bigint").alias("n_lines"),
            F.zeroifnull(F.array_size(lines) - F.array_size(line_nos))
            .cast("bigint")
            .alias("n_removed_lines"),
        ),
    )


def _deduplicate_lines(
    docs: DataFrame, max_edits: int, min_chars: int, tile_lines: int
) -> DataFrame:
    if not 0 < max_edits < min_chars:
        raise ValueError("max_edits must be positive and less than min_chars")
    rows = pack_documents(docs)
    with workspace(docs.sparkSession) as work:
        lines = work.table(_find_first_occurrences(rows, max_edits, min_chars))
        candidates = _with_line_text(
            _find_candidate_lines(lines, work), rows, tile_lines, work
        )
        near_duplicates = _find_near_duplicate_lines(
            candidates, max_edits, min_chars, tile_lines, work
        )
        unique_lines = lines.join(
            near_duplicates.hint("shuffle_hash"), _LINE_KEY, "left_anti"
        )
        retained_by_doc = materialize_result(
            unique_lines.groupBy(*DOC_KEY).agg(
                F.collect_list("line_no").alias("staying")
            )
        )
    joined = rows.join(retained_by_doc.hint("shuffle_hash"), DOC_KEY, "left")
    return joined.select(
        "others", F.inline(F.array(evaluate_once(F.split("text", "\n"), _rebuild_text)))
    )


def remove_duplicate_lines(
    docs: DataFrame, max_edits: int = 2, min_chars: int = 30, tile_lines: int = 4096
) -> DataFrame:
    """Remove duplicate lines from ``text``, adding ``n_lines`` (the original count) and ``n_removed_lines``.

    Lines are split on line feeds and ordered by ``doc_id`` and position. A line is removed if it equals an earlier
    line, or if both have at least ``min_chars`` characters and are within ``max_edits`` edits of each other, even
    if the earlier line is also removed. Lines without words are always kept. ``tile_lines`` bounds the number of
    lines a task holds in memory and does not affect the result.

    Null text stays null and has no lines. Null IDs sort last, and rows that share an ID are ordered by a hash of
    their text. Rows with the same ID and text are treated as one document and get the same result. Other columns
    pass through unless their name matches an added column. Empty input gives an empty result.
    """
    results = _deduplicate_lines(docs, max_edits, min_chars, tile_lines)
    return unpack_documents(
        results,
        docs.columns,
        {name: F.col(name) for name in ("n_lines", "n_removed_lines")},
    )


def keep_unique_lines(
    docs: DataFrame, max_edits: int = 2, min_chars: int = 30, tile_lines: int = 4096
) -> DataFrame:
    """Deduplicate as in :func:`remove_duplicate_lines`, but add no columns and drop rows with no words left."""
    results = _deduplicate_lines(docs, max_edits, min_chars, tile_lines)
    return unpack_documents(results.filter(F.col("text").rlike(WORD)), docs.columns)
