"""A SentencePiece model compiled into weighted finite-state transducers over the tropical semiring.

Three transducers are lazily composed with the input as the shortest-path search reaches their states:

- the normaliser, which follows the model's character map, rewrites spaces and adds the dummy prefix;
- the lexicon, a trie, maps characters to pieces, and unknown characters to their bytes or the unknown id;
- for BPE, a filter tracks the previous piece and assigns infinite weight to adjacent pieces that BPE merges
  could never produce.

The weight of a unigram piece is its negative log probability. BPE scores are merge ranks and are not additive
along a path, so the filter selects the result: only the path that BPE merging produces has finite weight.
"""

from __future__ import annotations

import math
import re
from functools import lru_cache
from heapq import heappop, heappush
from itertools import pairwise

import numpy as np

from loanmart.llm.piece_model import PieceType, PieceModel

SPACE_MARK = "▁"
TEXT_START = b"\xff"
"""Sentinel that marks the start of each text. This byte never occurs in valid UTF-8."""

_START, _INSIDE, _GAP = range(3)
_UNKNOWN_PENALTY = 10.0
_USER_SYMBOL_WEIGHT = 0.1
_PAIR_CACHE_SIZE = 1 << 18


def _normaliser(
    model: PieceModel,
) -> dict[int, tuple[tuple[str, int], tuple[str, int]]]:
    """Build the normaliser's transition table.

    Each state maps to two (output, next state) pairs: one for a non-space character, which is copied after
    the output, and one for a space.
    """
    prefix = SPACE_MARK * model.dummy_prefix
    if model.squeeze_spaces:
        return {
            _START: ((prefix, _INSIDE), ("", _START)),
            _INSIDE: (("", _INSIDE), ("", _GAP)),
            _GAP: ((SPACE_MARK, _INSIDE), ("", _GAP)),
        }
    return {
        _START: ((prefix, _INSIDE), (prefix + SPACE_MARK, _INSIDE)),
        _INSIDE: (("", _INSIDE), (SPACE_MARK, _INSIDE)),
    }


class PieceTransducer:
    """Encodes text segments as token ids. ``surfaces`` maps each id back to its bytes for decoding."""

    def __init__(self, model: PieceModel):
        indexed_pieces = list(enumerate(model.pieces))
        byte_values = {
            token_id: int(piece.text[1:-1], 16)
            for token_id, piece in indexed_pieces
            if piece.kind == PieceType.BYTE
        }
        self._byte_ids = {value: token_id for token_id, value in byte_values.items()}
        self._unknown_id = None if model.byte_fallback else model.unknown_id
        literal_types = PieceType.NORMAL, PieceType.USER_DEFINED
        self._ids = {
            piece.text: [token_id]
            for token_id, piece in indexed_pieces
            if piece.kind in literal_types
        }
        self._scores = {
            piece.text: piece.score
            for piece in model.pieces
            if piece.kind == PieceType.NORMAL
        }
        self._normaliser = _normaliser(model)
        # Lexicon states are keyed by prefix and store the weight of ending a piece at that prefix.
        self._lexicon = {
            text[:end]: math.inf for text in self._ids for end in range(1, len(text))
        }
        self._lexicon |= {
            text: 0.0 if model.is_bpe else -score
            for text, score in self._scores.items()
        }
        # Unigram paths favour user-defined symbols for their low weight. BPE paths are forced through them.
        self._lexicon |= dict.fromkeys(
            symbols := model.user_symbols, _USER_SYMBOL_WEIGHT
        )
        self._forced = (
            re.compile(f"({'|'.join(map(re.escape, symbols))})")
            if model.is_bpe and symbols
            else None
        )
        self._fallback_weight = (
            0.0 if model.is_bpe else _UNKNOWN_PENALTY - min(self._scores.values())
        )
        self._may_follow = (
            lru_cache(_PAIR_CACHE_SIZE)(self._merges_into)
            if model.is_bpe
            else lambda *_: True
        )
        self.surfaces = [
            model.unknown_surface * (piece.kind == PieceType.UNKNOWN)
            for piece in model.pieces
        ]
        for text, (token_id,) in self._ids.items():
            self.surfaces[token_id] = text.replace(SPACE_MARK, " ").encode()
        for token_id, value in byte_values.items():
            self.surfaces[token_id] = bytes([value])

    def cut_points(self) -> np.ndarray:
        """Return a mask of the byte pairs where text can be split and each side encoded independently."""
        can_split = np.ones((256, 256), bool)
        can_split[
            tuple(
                np.array(
                    [pair for text in self._ids for pair in pairwise(text.encode())]
                ).T
            )
        ] = False
        can_split[:, ord(" ")] = can_split[:, SPACE_MARK.encode()[0]]
        can_split[:, 0x80:0xC0] = can_split[ord(" ")] = can_split[TEXT_START[0]] = False
        can_split[:, TEXT_START[0]] = True
        return can_split

    def encode(self, segment: bytes) -> list[int]:
        """Return the token ids for a segment between two cut points."""
        text, ids = self._normalised(segment), []
        for index, part in enumerate(
            self._forced.split(text) if self._forced else [text]
        ):
            for piece in [part] if index % 2 else self._shortest_path(part):
                ids += self._ids.get(piece) or self._fallback(piece)
        return ids

    def _fallback(self, character: str) -> list[int]:
        return (
            [self._byte_ids[byte] for byte in character.encode()]
            if self._unknown_id is None
            else [self._unknown_id]
        )

    def _normalised(self, segment: bytes) -> str:
        state = _START if segment.startswith(TEXT_START) else _INSIDE
        output = []
        for character in segment.removeprefix(TEXT_START).decode(errors="replace"):
            emitted, state = self._normaliser[state][character == " "]
            output.append(emitted if character == " " else emitted + character)
        return "".join(output)

    def _shortest_path(self, text: str) -> list[str]:
        """Find the lowest-cost segmentation with Dijkstra's algorithm.

        States are (characters remaining, last piece). Ties go to the state with the fewest characters remaining.
        """
        lexicon, length = self._lexicon, len(text)
        frontier = [(0.0, length, "", None)]
        visited = set()
        while True:
            cost, remaining, piece, prev_state = state = heappop(frontier)
            if prev_state and (
                (remaining, piece) in visited
                or not self._may_follow(prev_state[2], piece)
            ):
                continue
            if not remaining:
                break
            visited.add((remaining, piece))
            start = length - remaining
            if text[start] not in self._ids:
                heappush(
                    frontier,
                    (cost + self._fallback_weight, remaining - 1, text[start], state),
                )
            for end in range(start + 1, length + 1):
                if (weight := lexicon.get(prefix := text[start:end])) is None:
                    break
                if weight < math.inf:
                    heappush(frontier, (cost + weight, length - end, prefix, state))
        path = []
        while prev_state:
            path.append(piece)
            _, _, piece, prev_state = prev_state
        return path[::-1]

    def _merges_into(self, prev_piece: str, piece: str) -> bool:
        """Check whether applying BPE to the concatenated pieces yields exactly those pieces.

        The highest-scoring pair is merged first, with ties going to the leftmost pair.
        """
        symbols = list(prev_piece + piece)
        while scores := [
            self._scores.get(left + right, -math.inf)
            for left, right in pairwise(symbols)
        ]:
            if (best_score := max(scores)) == -math.inf:
                break
            merge_index = scores.index(best_score)
            symbols[merge_index] += symbols.pop(merge_index + 1)
        return symbols == ([prev_piece, piece] if prev_piece else [piece])
