"""Fast bounded edit distance checks for fuzzy line matching."""

from __future__ import annotations

import numpy as np

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BIGRAMS_CHANGED_PER_EDIT = 4


def to_code_points(text: str) -> np.ndarray:
    """Convert text to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    length = min(len(left), len(right))
    mismatches = np.flatnonzero(left[:length] != right[:length])
    return mismatches[0] if len(mismatches) else length


def is_within_edit_distance(
    left: np.ndarray, right: np.ndarray, max_edits: int
) -> bool:
    """Return whether the Levenshtein distance is at most ``max_edits``.

    Uses Myers's bit-vector algorithm restricted to the diagonal band, following Hyyrö, "A Bit-Vector Algorithm
    for Computing Levenshtein and Damerau Edit Distances" (2003). Bit b of column j represents row
    j - max_edits + b. The distance is tracked along the diagonal ending in the final cell, where it never decreases.
    """
    if abs(len(left) - len(right)) > max_edits:
        return False
    prefix_length = _common_prefix_length(left, right)
    suffix_length = _common_prefix_length(
        left[prefix_length:][::-1], right[prefix_length:][::-1]
    )
    pattern = [None] * max_edits + left[
        prefix_length : len(left) - suffix_length
    ].tolist()
    width = 2 * max_edits + 1
    band_mask = (1 << width) - 1
    final_diagonal = 1 << (max_edits + len(left) - len(right))
    vertical_neg = (1 << max_edits) - 1
    vertical_pos = band_mask ^ vertical_neg
    distance = abs(len(left) - len(right))
    for column, char in enumerate(
        right[prefix_length : len(right) - suffix_length].tolist()
    ):
        matches = sum(
            1 << bit
            for bit, pattern_char in enumerate(pattern[column : column + width])
            if pattern_char == char
        )
        diagonal_zero = (
            (((matches & vertical_pos) + vertical_pos) ^ vertical_pos)
            | matches
            | vertical_neg
        ) & band_mask
        distance += not diagonal_zero & final_diagonal
        if distance > max_edits:
            return False
        horizontal_pos = vertical_neg | ~(diagonal_zero | vertical_pos)
        horizontal_neg = diagonal_zero & vertical_pos
        vertical_pos = (
            horizontal_neg | ~(diagonal_zero >> 1 | horizontal_pos)
        ) & band_mask
        vertical_neg = diagonal_zero >> 1 & horizontal_pos
    return True


def _bigram_parity_mask(line: np.ndarray) -> np.uint64:
    """Hash the line's bigrams into 64 buckets and return a bitmask of the buckets with an odd count."""
    code_points = line.astype(np.uint64)
    buckets = (
        code_points[:-1] * _HASH_MULTIPLIER ^ code_points[1:]
    ) * _HASH_MULTIPLIER >> np.uint64(58)
    return np.bitwise_xor.reduce(np.uint64(1) << buckets)


class FuzzyLineIndex:
    """An index for near-duplicate lookups over a bounded set of lines.

    A vectorised bigram parity filter rules out most lines, and the search stops at the first verified match.
    """

    def __init__(self, max_edits: int):
        self._max_edits = max_edits
        self._lines: list[np.ndarray] = []
        self._parities = np.empty(0, np.uint64)

    def add(self, text: str) -> None:
        """Add a line to the index."""
        self._lines.append(to_code_points(text))

    def has_close(self, text: str) -> bool:
        """Return whether any indexed line is within ``max_edits`` edits of ``text``."""
        if not self._lines:
            return False
        if new_lines := self._lines[len(self._parities) :]:
            self._parities = np.append(
                self._parities, [_bigram_parity_mask(line) for line in new_lines]
            )
        line = to_code_points(text)
        hamming_distances = np.bitwise_count(self._parities ^ _bigram_parity_mask(line))
        candidates = np.flatnonzero(
            hamming_distances <= _BIGRAMS_CHANGED_PER_EDIT * self._max_edits
        )
        ranked_candidates = candidates[np.argsort(hamming_distances[candidates])]
        return any(
            is_within_edit_distance(self._lines[index], line, self._max_edits)
            for index in ranked_candidates
        )
