"""Burrows-Wheeler transform (BWT), longest common prefix (LCP) array and suffix array of a string collection.

They are built column by column, as in Cox, Garofalo, Rosone and Sciortino, "Lightweight LCP Construction
for Very Large Collections of Strings" (2016). Each pass extends one suffix of every string by a symbol. It
reads the previous generation's file sequentially, merges in the new suffixes and writes the next file,
keeping only one chunk of rows and a few integers per string in memory. Strings are left-aligned, so a
short string becomes active only when the passes reach its last column, which keeps the early files small.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from loanmart.llm.tasks import resolve_file_system

# Each row packs its LCP with the previous row (high bits) and the symbol preceding the suffix (low bits).
_ROW_DTYPE = np.dtype("<i4")
_SYMBOL_BITS = 8
_SYMBOLS = np.arange(1 << _SYMBOL_BITS, dtype=np.uint8)
_INFINITE_LCP = np.iinfo(np.int32).max >> _SYMBOL_BITS


class SuffixIndex(NamedTuple):
    """One row per suffix, in sorted order. Ties are broken by string length (longest first), then input order."""

    bwt: np.ndarray
    """The byte preceding the suffix plus one, or 0 if the suffix is a whole string."""
    lcp: np.ndarray
    """The length of the longest common prefix with the previous suffix."""
    string: np.ndarray
    offset: np.ndarray


class _Insertions(NamedTuple):
    """Suffixes to insert, in sorted order: row indices, string ids, and LCPs with the previous and next rows."""

    rows: np.ndarray
    strings: np.ndarray
    above: np.ndarray
    below: np.ndarray


def _range_min_lcp(
    chunk: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the minimum LCP in each row range ``(start, end]``.

    Ranges are processed in descending order so that ``reduceat`` does not scan the gaps between them.
    """
    order = np.argsort(starts)[::-1]
    bounds = np.column_stack([starts[order], ends[order]]).ravel() + 1
    min_lcp = np.empty(len(order), np.int32)
    min_lcp[order] = (
        np.minimum.reduceat(np.append(chunk, np.int32(0)), bounds)[::2] >> _SYMBOL_BITS
    )
    return np.where(starts < ends, min_lcp, _INFINITE_LCP)


class _SuffixExtender:
    """Computes the row and LCPs of each new suffix with a symbol prepended, while a generation is being written.

    The rank of cS among suffixes starting with c is the number of occurrences of c before S in the BWT. Its
    LCP with each neighbour is one more than the LCP of S with the nearest row on that side whose symbol is c.
    """

    def __init__(self, num_suffixes: int):
        self._symbol, self._rank, self._above = (
            np.zeros(num_suffixes, np.int64) for _ in range(3)
        )
        # The last entry is a sentinel slot that absorbs writes for symbols with no pending suffix (index -1).
        self._below = np.zeros(num_suffixes + 1, np.int64)
        self._seen = np.zeros(len(_SYMBOLS), np.int64)
        self._least_since_seen = np.full(len(_SYMBOLS), -1)
        self._waiting = np.full(len(_SYMBOLS), -1)

    def scan(self, chunk: np.ndarray, rows: np.ndarray, first_suffix_id: int) -> None:
        symbols = chunk.astype(np.uint8)
        is_new = np.zeros(len(chunk), bool)
        is_new[rows] = True
        order = np.argsort(symbols, kind="stable")
        suffix_ids = np.argsort(symbols[rows], kind="stable")
        bounds = np.append(symbols.searchsorted(_SYMBOLS, sorter=order), len(order))
        counts = bounds[1:] - bounds[:-1]
        present = np.flatnonzero(counts)
        positions = np.flatnonzero(is_new.take(order))
        rows = rows[suffix_ids]
        suffix_ids = suffix_ids + first_suffix_id
        row_symbols = symbols[rows].astype(np.int64)
        is_first = positions == bounds[row_symbols]
        is_last = positions + 1 == bounds[row_symbols + 1]
        ranges = [
            (np.where(is_first, -1, order[positions - 1]), rows),
            (rows, order[positions + ~is_last]),
            (np.full(len(present), -1), order[bounds[present]]),
            (order[bounds[present + 1] - 1], np.full(len(present), len(order) - 1)),
        ]
        min_lcp = _range_min_lcp(chunk, *map(np.concatenate, zip(*ranges, strict=True)))
        (lcp_above, lcp_below), (head_lcp, tail_lcp) = min_lcp[: 2 * len(rows)].reshape(
            2, -1
        ), min_lcp[2 * len(rows) :].reshape(2, -1)

        self._symbol[suffix_ids], self._rank[suffix_ids] = (
            row_symbols,
            self._seen[row_symbols] + positions - bounds[row_symbols],
        )
        self._above[suffix_ids] = 1 + np.where(
            is_first,
            np.minimum(lcp_above, self._least_since_seen[row_symbols]),
            lcp_above,
        )
        self._below[suffix_ids] = np.where(is_last, 0, 1 + lcp_below)
        self._below[self._waiting[present]] = 1 + np.minimum(
            head_lcp, self._least_since_seen[present]
        )
        self._seen += counts
        np.minimum(
            self._least_since_seen,
            chunk.min() >> _SYMBOL_BITS,
            out=self._least_since_seen,
        )
        self._least_since_seen[present], self._waiting[present] = tail_lcp, -1
        self._waiting[row_symbols[is_last]] = suffix_ids[is_last]

    def insertions(self, string_ids: np.ndarray) -> _Insertions:
        """Return the extended suffixes, with row indices relative to the first row after the empty suffixes."""
        rows = (np.cumsum(self._seen) - self._seen)[self._symbol] + self._rank
        order = np.argsort(rows)
        return _Insertions(
            rows[order], string_ids[order], self._above[order], self._below[order]
        )


def _add_empty_suffixes(extended: _Insertions, num_active: int) -> _Insertions:
    """Prepend an empty suffix for each newly active string, bringing the number of insertions to ``num_active``."""
    new_ids = np.arange(len(extended.rows), num_active)
    empty = _Insertions(
        new_ids, new_ids, np.zeros_like(new_ids), np.zeros_like(new_ids)
    )
    return _Insertions(
        *map(np.append, empty, extended._replace(rows=extended.rows + num_active))
    )


def _merge_insertions(
    source: pa.NativeFile,
    sink: pa.NativeFile,
    num_rows: int,
    insertions: _Insertions,
    column: np.ndarray,
    chunk_size: int,
) -> _Insertions:
    """Merge ``insertions`` with ``source``, write ``num_rows`` rows to ``sink`` and return the next insertions."""
    rows, string_ids, lcp_above, lcp_below = insertions
    extender = _SuffixExtender(len(rows))
    records = lcp_above << _SYMBOL_BITS | column[string_ids]
    for start in range(0, num_rows, chunk_size):
        end = min(start + chunk_size, num_rows)
        insert_slice = slice(*rows.searchsorted([start, end]))
        successor_slice = slice(*rows.searchsorted([start - 1, end - 1]))
        insert_rows = rows[insert_slice] - start
        successor_rows = rows[successor_slice] + 1 - start
        chunk = np.empty(end - start, _ROW_DTYPE)
        is_old = np.ones(end - start, bool)
        is_old[insert_rows] = False
        chunk[is_old] = np.frombuffer(
            source.read_buffer((len(chunk) - len(insert_rows)) * _ROW_DTYPE.itemsize),
            _ROW_DTYPE,
        )
        chunk[successor_rows] = lcp_below[successor_slice] << _SYMBOL_BITS | chunk[
            successor_rows
        ].astype(np.uint8)
        chunk[insert_rows] = records[insert_slice]
        sink.write(chunk)
        extender.scan(chunk, insert_rows, insert_slice.start)
    return extender.insertions(string_ids)


def _recover_positions(rows: np.ndarray, lengths: np.ndarray) -> SuffixIndex:
    """Recover string ids and offsets by traversing all strings backwards via LF mapping, visiting each suffix once."""
    bwt = rows.astype(np.uint8)
    lf_mapping, string_ids, offsets = (np.empty(len(rows), np.int32) for _ in range(3))
    lf_mapping[np.argsort(bwt, kind="stable")] = np.arange(len(rows))
    current_rows = active_ids = np.arange(len(lengths))
    for step in range(lengths.max() + 1):
        string_ids[current_rows], offsets[current_rows] = (
            active_ids,
            lengths[active_ids] - step,
        )
        is_active = bwt[current_rows] > 0
        current_rows = lf_mapping[current_rows[is_active]]
        active_ids = active_ids[is_active]
    return SuffixIndex(bwt, rows >> _SYMBOL_BITS, string_ids, offsets)


def build_suffix_index(
    strings: Sequence[bytes], temp_dir: str, chunk_size: int = 1 << 16
) -> SuffixIndex:
    """Build the suffix index of one or more strings, which must not contain the byte 0xFF.

    Temporary files in ``temp_dir`` are deleted before returning.
    """
    fs, base_path = resolve_file_system(temp_dir)
    prefix = f"{base_path}/{uuid.uuid4().hex}"
    num_strings = len(strings)
    longest_first = np.argsort([-len(string) for string in strings], kind="stable")
    lengths = np.array([len(strings[string_id]) for string_id in longest_first])
    symbol_matrix = np.zeros((num_strings, lengths[0] + 1), np.uint8)
    for row, string_id in zip(symbol_matrix, longest_first, strict=True):
        row[1 : len(strings[string_id]) + 1] = (
            np.frombuffer(strings[string_id], np.uint8) + 1
        )
    with fs.open_output_stream(f"{prefix}.columns") as file:
        file.write(symbol_matrix.T[::-1].tobytes())
    fs.open_output_stream(f"{prefix}.0").close()

    insertions = _Insertions(*np.zeros((4, 0), np.int64))
    num_rows = 0
    generation = 0
    with fs.open_input_stream(f"{prefix}.columns") as column_stream:
        for position in range(lengths[0], -1, -1):
            insertions = _add_empty_suffixes(
                insertions, np.count_nonzero(lengths >= position)
            )
            column, num_rows = np.frombuffer(
                column_stream.read(num_strings), np.uint8
            ), num_rows + len(insertions.rows)
            previous_path, generation = f"{prefix}.{generation}", generation + 1
            with fs.open_input_stream(previous_path) as source, fs.open_output_stream(
                f"{prefix}.{generation}"
            ) as sink:
                insertions = _merge_insertions(
                    source, sink, num_rows, insertions, column, chunk_size
                )
            fs.delete_file(previous_path)
    with fs.open_input_stream(f"{prefix}.{generation}") as final_file:
        rows = np.frombuffer(final_file.read(), _ROW_DTYPE)
    for extension in ("columns", generation):
        fs.delete_file(f"{prefix}.{extension}")
    index = _recover_positions(rows, lengths)
    return index._replace(string=longest_first[index.string])
