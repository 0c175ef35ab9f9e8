"""Split texts into short overlapping fragments so that equal windows occur only in fragments with the same anchor.

A window's anchor (minimizer) is its fixed-length substring with the smallest hash, so equal windows have equal
anchors (Schleimer et al., "Winnowing", SIGMOD 2003). A fragment is a run of windows with the same anchor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from xxhash import xxh3_128_digest

_HASH_BASE = 0x9E3779B97F4A7C15
_WINDOWS_PER_BATCH = 1 << 15


class Fragmenter:
    """Splits texts into fragments using windows of ``window`` bytes and anchors of ``anchor`` bytes."""

    def __init__(self, window: int, anchor: int):
        self._window, self._anchor = window, anchor
        length = _WINDOWS_PER_BATCH + window
        self._powers, self._inverse_powers = (
            np.cumprod(np.full(length, base, np.uint64))
            for base in (_HASH_BASE, pow(_HASH_BASE, -1, 1 << 64))
        )
        self._places = np.arange(length, dtype=np.uint64)
        self._place_mask = np.uint64((1 << length.bit_length()) - 1)

    def cut(
        self, content: np.ndarray, bounds: np.ndarray
    ) -> Iterator[dict[str, np.ndarray]]:
        """Yield columnar batches of fragments for the texts in ``content`` delimited by ``bounds``.

        Each row has the ``text`` index, the ``start`` and ``length`` within that text, the ``anchor`` hash and its
        offset ``anchor_at`` in the fragment, and a 128-bit digest split into ``high`` and ``low``. Rows marked
        ``settled`` are merged runs of fragments already seen twice nearby; periodic text has such a fragment at every byte.
        """
        for offset in range(0, len(content) - self._window + 1, _WINDOWS_PER_BATCH):
            chunk = content[offset : offset + _WINDOWS_PER_BATCH + self._window - 1]
            hashes, minimizers = self._anchors(chunk)
            is_start = np.append(True, minimizers[1:] != minimizers[:-1])
            is_start[
                bounds[slice(*bounds.searchsorted([offset, offset + len(minimizers)]))]
                - offset
            ] = True
            starts = np.flatnonzero(is_start)
            text_ids = bounds.searchsorted(offset + starts, "right") - 1
            ends = np.minimum(
                np.append(starts[1:], len(minimizers)) + self._window - 1,
                bounds[text_ids + 1] - offset,
            )
            has_full_window = ends - starts >= self._window
            if not has_full_window.any():
                continue
            starts, ends, text_ids, chunk_bytes = (
                starts[has_full_window],
                ends[has_full_window],
                text_ids[has_full_window],
                chunk.tobytes(),
            )
            spans = zip(starts.tolist(), ends.tolist(), strict=True)
            digests = [xxh3_128_digest(chunk_bytes[start:end]) for start, end in spans]
            high, low = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2).T
            is_duplicate = _duplicate_mask(high, low)
            run_starts = np.flatnonzero(
                np.append(
                    True,
                    ~(
                        is_duplicate[1:]
                        & is_duplicate[:-1]
                        & (text_ids[1:] == text_ids[:-1])
                    ),
                )
            )
            starts = starts[run_starts]
            ends = ends[np.append(run_starts[1:], 0) - 1]
            anchor_positions = (minimizers[starts] & self._place_mask).astype(np.int64)
            yield {
                "text": text_ids[run_starts],
                "start": offset + starts - bounds[text_ids[run_starts]],
                "length": (ends - starts).astype(np.int32),
                "anchor": hashes[anchor_positions].view(np.int64),
                "anchor_at": (anchor_positions - starts).astype(np.int32),
                "high": high[run_starts],
                "low": low[run_starts],
                "settled": is_duplicate[run_starts],
            }

    def _anchors(self, chunk: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the rolling hash at each position, and each window's minimum with its position in the low bits."""
        prefix_sums = np.zeros(len(chunk) + 1, np.uint64)
        np.cumsum(chunk * self._powers[: len(chunk)], out=prefix_sums[1:])
        hashes = prefix_sums[self._anchor :] - prefix_sums[: -self._anchor]
        hashes *= self._inverse_powers[: len(hashes)]
        minimizers = hashes & ~self._place_mask | self._places[: len(hashes)]
        width = 1
        while step := min(width, self._window - self._anchor + 1 - width):
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            width = width + step
        return hashes, minimizers


def _duplicate_mask(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    order = np.argsort(high, kind="stable")
    seen_twice = np.zeros(len(high), bool)
    seen_twice[order[2:]] = (high[order[2:]] == high[order[:-2]]) & (
        low[order[2:]] == low[order[:-2]]
    )
    return seen_twice
