"""An adaptive context-mixing range coder for token ids.

Each block of ids is split into lanes that are encoded in lockstep, one id per lane per step, so each step
takes only a few vectorized operations. Each lane has its own range coder, but all share one model, which is
reset for every block. All arithmetic that affects the output is exact, so files decode identically on any machine.
"""

from __future__ import annotations

import numpy as np

MAX_VOCABULARY_SIZE = 1 << 20

_IDS_PER_LANE = 1024
_WEIGHT_BITS = 8
_SPARE_FREQUENCY_BITS = 4
_CONFIDENCE_BITS = 3
_MAX_CONFIDENCE = (1 << _CONFIDENCE_BITS) - 1
_PAIR_TABLE_BITS = 20
_STEPS_BETWEEN_REFRESHES = 128
_HASH_MULTIPLIER = 0x2545F4914F6CDD1D
_DIGIT_BITS = np.uint64(32)
_DIGIT_BASE = np.uint64(1 << 32)
_FULL_RANGE = np.iinfo(np.uint64).max


class _ContextMixer:
    """Predicts the next id in each lane by mixing three context models.

    Order 0 uses the frequency of each id seen so far. Orders 1 and 2 each predict a single id from the previous
    one and two ids respectively, using a running majority vote whose margin is the confidence. The three are
    mixed linearly, with weights learned from each model's hit rate at the same pair of confidence values.
    """

    def __init__(self, vocab_size: int, num_lanes: int):
        self._frequency_bits = (vocab_size - 1).bit_length() + _SPARE_FREQUENCY_BITS
        self.total_bits = np.uint64(self._frequency_bits + _WEIGHT_BITS)
        self._counts = np.zeros(vocab_size, np.int64)
        self._votes = np.zeros(vocab_size + (1 << _PAIR_TABLE_BITS), np.int32)
        self._contexts = np.zeros((2, num_lanes), np.int64)
        self._outcomes = np.zeros((3, 1 << 2 * _CONFIDENCE_BITS), np.int64)
        self._uncounted: list[np.ndarray] = []
        self._steps = 0
        self._refresh()
        self._predict()

    def _refresh(self) -> None:
        vocab_size = len(self._counts)
        total = 1 << self._frequency_bits
        if self._uncounted:
            self._counts += np.bincount(
                np.concatenate(self._uncounted), minlength=vocab_size
            )
        # Reserve probability mass for unseen ids in proportion to the number of distinct ids seen.
        smoothed_count = self._counts.sum() + np.count_nonzero(self._counts) + 1
        self._frequencies = self._counts * (total - vocab_size) // smoothed_count
        self._frequencies += (total - self._frequencies.sum()) // vocab_size
        self._frequencies[: total - self._frequencies.sum()] += 1
        self._below = np.cumsum(self._frequencies) - self._frequencies
        weights = (
            self._outcomes[1:]
            * ((1 << _WEIGHT_BITS) - 1)
            // (self._outcomes.sum(axis=0) + 1)
        )
        self._weights = np.vstack(
            [(1 << _WEIGHT_BITS) - weights.sum(axis=0), weights << self._frequency_bits]
        )
        self._uncounted, self._owners = [], None

    def _predict(self) -> None:
        self._entries = self._votes.take(self._contexts)
        self._guesses, self._confidence = (
            self._entries >> _CONFIDENCE_BITS,
            self._entries & _MAX_CONFIDENCE,
        )
        self._situation = (
            self._confidence[0] << _CONFIDENCE_BITS | self._confidence[1]
        ).astype(np.int64)
        weights = self._weights.take(self._situation, axis=1)
        self._scale, self._bonus = weights[0], weights[1:]

    def find(self, targets: np.ndarray) -> np.ndarray:
        """Return the ids whose cumulative frequency intervals contain ``targets``.

        Subtracting the extra mass given to the predicted ids reduces this to an order-0 lookup.
        """
        if self._owners is None:
            self._owners = np.repeat(
                np.arange(len(self._counts), dtype=np.int32), self._frequencies
            )
        is_swapped = self._guesses[1] < self._guesses[0]
        bonus_offsets = targets - self._scale * self._below.take(self._guesses)
        bonus_offsets[0] -= self._bonus[1] * is_swapped
        bonus_offsets[1] -= self._bonus[0] * ~is_swapped
        bonus_offsets = np.minimum(np.maximum(bonus_offsets, 0), self._bonus)
        return self._owners.take(
            (targets - bonus_offsets[0] - bonus_offsets[1]).astype(np.uint32)
            // self._scale.astype(np.uint32)
        )

    def advance(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the current interval start and width for each id, and update the model with these ids."""
        ids_int64 = ids.astype(np.int64)
        is_hit = self._guesses == ids
        start_bonus = self._bonus * (self._guesses < ids)
        width_bonus = self._bonus * is_hit
        start = (
            self._scale * self._below.take(ids_int64) + start_bonus[0] + start_bonus[1]
        )
        width = (
            self._scale * self._frequencies.take(ids_int64)
            + width_bonus[0]
            + width_bonus[1]
        )
        self._learn(ids, ids_int64, is_hit)
        self._predict()
        return start.view(np.uint64), width.view(np.uint64)

    def _learn(
        self, ids: np.ndarray, ids_int64: np.ndarray, is_hit: np.ndarray
    ) -> None:
        best_order_offset = np.maximum(is_hit[0], is_hit[1] * np.int16(2)) * np.int16(
            self._outcomes.shape[1]
        )
        self._outcomes += np.bincount(
            best_order_offset + self._situation, minlength=self._outcomes.size
        ).reshape(3, -1)
        new_confidence = np.minimum(
            self._confidence + is_hit * np.int32(2) - 1, _MAX_CONFIDENCE
        )
        votes = np.where(
            new_confidence < 0,
            ids << _CONFIDENCE_BITS,
            self._entries - self._confidence + new_confidence,
        )
        self._votes.put(self._contexts, votes)
        pair_hashes = (
            self._contexts[0] * MAX_VOCABULARY_SIZE + ids_int64
        ) * _HASH_MULTIPLIER
        slots = pair_hashes.view(np.uint64) >> np.uint64(64 - _PAIR_TABLE_BITS)
        self._contexts[1] = slots.view(np.int64) + len(self._counts)
        self._contexts[0] = ids_int64
        self._uncounted.append(ids)
        self._steps += 1
        if self._steps.bit_count() == 1 or self._steps % _STEPS_BETWEEN_REFRESHES == 0:
            self._refresh()


def _lane_shape(num_ids: int) -> tuple[int, int]:
    num_lanes = max(-(-num_ids // _IDS_PER_LANE), 1)
    return num_lanes, -(-num_ids // num_lanes)


def compress(ids: np.ndarray, vocab_size: int) -> bytes:
    """Compress token ids into a header of per-lane digit counts, followed by each lane's 32-bit digits."""
    if (
        not 0
        <= ids.min(initial=0)
        <= ids.max(initial=0)
        < vocab_size
        <= MAX_VOCABULARY_SIZE
    ):
        raise ValueError(
            f"Ids must lie in a vocabulary of at most {MAX_VOCABULARY_SIZE} entries"
        )
    num_lanes, num_steps = _lane_shape(len(ids))
    mixer = _ContextMixer(vocab_size, num_lanes)
    low, range_size, carry = (
        np.zeros(num_lanes, np.uint64),
        np.full(num_lanes, _FULL_RANGE, np.uint64),
        np.zeros(num_lanes, bool),
    )
    digits = np.empty((num_steps + 2, num_lanes), np.uint64)
    lengths = np.zeros(num_lanes, np.int64)

    def emit_digits(lane_indices: np.ndarray) -> None:
        lane_low = low[lane_indices]
        write_offsets = lengths[lane_indices]
        digits.put(
            write_offsets * num_lanes + lane_indices,
            lane_low >> _DIGIT_BITS | carry[lane_indices] * _DIGIT_BASE,
        )
        low[lane_indices], lengths[lane_indices], carry[lane_indices] = (
            lane_low << _DIGIT_BITS,
            write_offsets + 1,
            False,
        )
        range_size[lane_indices] <<= _DIGIT_BITS

    for step_ids in (
        np.pad(ids, (0, num_lanes * num_steps - len(ids)))
        .reshape(num_lanes, num_steps)
        .T.astype(np.int32, order="C")
    ):
        start, width = mixer.advance(step_ids)
        unit = range_size >> mixer.total_bits
        start *= unit
        low += start
        carry |= low < start
        np.multiply(unit, width, out=range_size)
        emit_digits(np.flatnonzero(range_size < _DIGIT_BASE))
    for _ in range(2):
        emit_digits(np.arange(num_lanes))
    lane_digits = digits[: lengths.max()].T
    stream = lane_digits[np.arange(lane_digits.shape[1]) < lengths[:, None]]
    while (overflow := stream >> _DIGIT_BITS).any():
        stream -= overflow << _DIGIT_BITS
        stream[:-1] += overflow[1:]
    return lengths.astype("<u2").tobytes() + stream.astype("<u4").tobytes()


def decompress(compressed: bytes, num_ids: int, vocab_size: int) -> np.ndarray:
    """Decode the original ``num_ids`` token ids from the output of :func:`compress`."""
    num_lanes, num_steps = _lane_shape(num_ids)
    mixer = _ContextMixer(vocab_size, num_lanes)
    lengths = np.frombuffer(compressed, "<u2", num_lanes).astype(np.int64)
    stream = np.frombuffer(compressed[2 * num_lanes :], "<u4")
    cursor = np.cumsum(lengths) - lengths + 2
    code = stream[cursor - 2].astype(np.uint64) << _DIGIT_BITS | stream[cursor - 1]
    range_size = np.full(num_lanes, _FULL_RANGE, np.uint64)
    ids = np.empty((num_steps, num_lanes), np.int32)
    for step in range(num_steps):
        unit = range_size >> mixer.total_bits
        ids[step] = mixer.find((code // unit).view(np.int64))
        start, width = mixer.advance(ids[step])
        code -= unit * start
        range_size = unit * width
        refill_lanes = np.flatnonzero(range_size < _DIGIT_BASE)
        read_offsets = cursor[refill_lanes]
        code[refill_lanes], cursor[refill_lanes] = (
            code[refill_lanes] << _DIGIT_BITS | stream[read_offsets],
            read_offsets + 1,
        )
        range_size[refill_lanes] <<= _DIGIT_BITS
    return ids.T.ravel()[:num_ids]
