"""Word shingling, MinHash signatures, and pairwise comparison of two small sets of documents.

Candidates are pruned as in Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing for Fast
Similarity Search" (VLDB 2012), using the variant that computes exact similarity for the remaining pairs.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate
from typing import NamedTuple

import numpy as np
from xxhash import xxh3_64_intdigest

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MAX_ROWS_PER_BAND = 12
_MIN_BAND_COLLISION_PROBABILITY = 0.25
_HASHES_PER_ROUND = 32
_SHINGLES_PER_BATCH = 512
_DOCUMENTS_PER_BATCH = 64
_COLUMNS_PER_BATCH = 4096


class MinHashSketch(NamedTuple):
    """A text's sorted distinct shingle hashes, MinHash signature, and LSH band keys."""

    shingles: np.ndarray
    values: np.ndarray
    bands: np.ndarray


@dataclass(frozen=True)
class JaccardSimilarity:
    """Link two texts when their sets of ``shingle_words``-word shingles meet a Jaccard similarity ``threshold``.

    The number of bands is chosen so that a pair exactly at the threshold shares none with probability at most
    ``miss_chance``. A candidate is pruned once its probability of meeting the threshold falls below ``tolerance``.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_chance: float = 1e-5
    tolerance: float = 1e-6

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not all(
            0 < p < 1 for p in (self.threshold, self.miss_chance, self.tolerance)
        ):
            raise ValueError(
                "Shingles need a word, and the threshold and chances must lie between 0 and 1"
            )

    @cached_property
    def _multipliers(self) -> np.ndarray:
        """An odd multiplier for each MinHash function, as a matrix with one row per band."""
        rows_per_band = min(
            max(int(math.log(_MIN_BAND_COLLISION_PROBABILITY, self.threshold)), 1),
            _MAX_ROWS_PER_BAND,
        )
        num_bands = math.ceil(
            math.log(self.miss_chance, 1 - self.threshold**rows_per_band)
        )
        multipliers = [
            xxh3_64_intdigest(b"", seed) | 1
            for seed in range(num_bands * rows_per_band)
        ]
        return np.array(multipliers, np.uint64).reshape(num_bands, rows_per_band)

    @cached_property
    def _least_matches(self) -> dict[int, int]:
        """The minimum matches a pair needs to remain a candidate, keyed by the number of hashes compared."""
        num_hashes = self._multipliers.size
        return {
            num_compared: sum(
                probability < self.tolerance
                for probability in self.posteriors(num_compared)
            )
            for num_compared in (
                *range(_HASHES_PER_ROUND, num_hashes, _HASHES_PER_ROUND),
                num_hashes,
            )
        }

    def posteriors(self, num_compared: int) -> list[float]:
        """Return the probability that a pair meets the threshold, given 0, 1, ... matches in ``num_compared`` hashes.

        With a uniform prior, the posterior similarity is beta-distributed, and its upper tail is this binomial sum.
        """
        trials = num_compared + 1
        log_p = math.log(self.threshold)
        log_q = math.log1p(-self.threshold)
        log_probs = (
            math.log(math.comb(trials, k)) + k * log_p + (trials - k) * log_q
            for k in range(trials)
        )
        return list(accumulate(map(math.exp, log_probs)))

    def shingles(self, text: bytes) -> np.ndarray:
        """Return sorted distinct shingle hashes. A text that is empty or too short is treated as a single shingle."""
        word_hashes = np.fromiter(map(xxh3_64_intdigest, text.split()), np.uint64)
        hashes = np.ones(max(len(word_hashes) - self.shingle_words + 1, 1), np.uint64)
        for offset in range(min(self.shingle_words, len(word_hashes))):
            hashes = (
                hashes ^ word_hashes[offset : offset + len(hashes)]
            ) * _HASH_MULTIPLIER
        hashes.sort()
        return hashes[np.append(True, hashes[1:] != hashes[:-1])]

    def is_core(self, shingles: np.ndarray, pivot: np.ndarray) -> bool:
        """Return whether a text is close enough to the pivot to guarantee a link to every other such text.

        The intersection of two texts is at least the pivot minus their missing shingles, and their union is at
        most the pivot plus their extra shingles. Each text is allowed half of the slack the threshold permits.
        """
        num_shared = len(np.intersect1d(shingles, pivot, assume_unique=True))
        num_missing = len(pivot) - num_shared
        num_extra = len(shingles) - num_shared
        return (len(pivot) - 2 * num_missing) / (
            len(pivot) + 2 * num_extra
        ) >= self.threshold

    def sketch(self, text: bytes) -> MinHashSketch:
        """Compute the shingles, MinHash signature and band keys of a text."""
        shingles = self.shingles(text)
        high_bits = (shingles >> np.uint64(32)).astype(np.uint32)
        multipliers = self._multipliers.astype(np.uint32).ravel()
        signature = np.full(len(multipliers), np.iinfo(np.uint32).max, np.uint32)
        for start in range(0, len(high_bits), _SHINGLES_PER_BATCH):
            np.minimum(
                signature,
                (
                    high_bits[start : start + _SHINGLES_PER_BATCH, None] * multipliers
                ).min(axis=0),
                out=signature,
            )
        return MinHashSketch(
            shingles,
            signature,
            (signature.reshape(self._multipliers.shape) * self._multipliers).sum(
                axis=1
            ),
        )

    def candidates(
        self, left: Sequence[MinHashSketch], right: Sequence[MinHashSketch]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of pairs that share a band and pass pruning; each pair once if ``left is right``."""
        (left_signatures, left_bands), (right_signatures, right_bands) = (
            (
                np.array([sketch.values for sketch in side]),
                np.array([sketch.bands for sketch in side]),
            )
            for side in (left, right)
        )
        pair_batches = []
        for start in range(0, len(left), _DOCUMENTS_PER_BATCH):
            shares_band = (
                left_bands[start : start + _DOCUMENTS_PER_BATCH, None] == right_bands
            ).any(axis=2)
            left_idx, right_idx = np.nonzero(
                np.triu(shares_band, start + 1) if left is right else shares_band
            )
            left_idx, matches, offset = (
                left_idx + start,
                np.zeros(len(left_idx), np.int64),
                0,
            )
            for num_compared, min_matches in self._least_matches.items():
                matches += (
                    left_signatures[left_idx, offset:num_compared]
                    == right_signatures[right_idx, offset:num_compared]
                ).sum(axis=1)
                is_candidate = matches >= min_matches
                left_idx = left_idx[is_candidate]
                right_idx = right_idx[is_candidate]
                matches = matches[is_candidate]
                offset = num_compared
            pair_batches.append((left_idx, right_idx))
        return tuple(map(np.concatenate, zip(*pair_batches, strict=True)))

    def links(
        self, left: Sequence[MinHashSketch], right: Sequence[MinHashSketch]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the :meth:`candidates` whose exact Jaccard similarity meets the threshold."""
        left_idx, right_idx = self.candidates(left, right)
        if not len(left_idx):
            return left_idx, right_idx
        (left_unique, rows), (right_unique, columns) = (
            np.unique(side, return_inverse=True) for side in (left_idx, right_idx)
        )
        overlaps = _count_shared_shingles(
            [left[i].shingles for i in left_unique],
            [right[j].shingles for j in right_unique],
        )
        num_shared = overlaps[rows, columns]
        left_sizes, right_sizes = (
            np.array([len(sketch.shingles) for sketch in side])
            for side in (left, right)
        )
        is_linked = (
            num_shared / (left_sizes[left_idx] + right_sizes[right_idx] - num_shared)
            >= self.threshold
        )
        return left_idx[is_linked], right_idx[is_linked]


def find_consensus_shingles(shingle_sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return the shingles that occur in more than half of the sets."""
    shingles, counts = np.unique(np.concatenate(shingle_sets), return_counts=True)
    return shingles[2 * counts > len(shingle_sets)]


def _count_shared_shingles(
    left: Sequence[np.ndarray], right: Sequence[np.ndarray]
) -> np.ndarray:
    """Count the shingles shared by each pair of left and right sets by multiplying incidence matrices."""
    common = np.intersect1d(np.concatenate(left), np.concatenate(right))
    overlaps = np.zeros((len(left), len(right)))
    for start in range(0, len(common), _COLUMNS_PER_BATCH):
        columns = common[start : start + _COLUMNS_PER_BATCH]
        overlaps += (
            _build_incidence_matrix(left, columns)
            @ _build_incidence_matrix(right, columns).T
        )
    return overlaps


def _build_incidence_matrix(
    shingle_sets: Sequence[np.ndarray], columns: np.ndarray
) -> np.ndarray:
    matrix = np.zeros((len(shingle_sets), len(columns)), np.float32)
    for row, shingles in zip(matrix, shingle_sets, strict=True):
        in_range = shingles[
            shingles.searchsorted(columns[0]) : shingles.searchsorted(
                columns[-1], "right"
            )
        ]
        indices = columns.searchsorted(in_range)
        row[indices[columns[indices] == in_range]] = 1
    return matrix
