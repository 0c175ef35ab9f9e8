"""The first transducer of a SentencePiece normaliser, which applies the model's rewrite rules (such as NFKC)."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

# Bit masks for a unit of the double-array trie that stores the rules in the model file.
_IS_VALUE = 1 << 31
_WIDE_OFFSET = 1 << 9
_ACCEPTS = 1 << 8
_LABEL = 0xFF
_OFFSET_SHIFT, _UNIT_BYTES = 10, 4


class CharacterMap:
    """Rewrites text left to right using the longest matching rule. ``protected`` strings are left unchanged."""

    def __init__(self, charsmap: bytes, protected: Iterable[str] = ()):
        trie_size = int.from_bytes(charsmap[:_UNIT_BYTES], "little")
        units = np.frombuffer(
            charsmap, "<u4", trie_size // _UNIT_BYTES, _UNIT_BYTES
        ).astype(np.int64)
        offsets = units >> _OFFSET_SHIFT << np.where(units & _WIDE_OFFSET, 8, 0)
        targets = (np.arange(len(units)) ^ offsets).tolist()
        replacements = charsmap[_UNIT_BYTES + trie_size :]
        self._start = targets[0]
        self._arcs = {}
        self._outputs = {}
        for index, unit in enumerate(units.tolist()):
            if (label := unit & _LABEL) and not unit & _IS_VALUE:
                self._arcs[index ^ label, label] = target = targets[index]
                if unit & _ACCEPTS:
                    start = units[target] ^ _IS_VALUE
                    self._outputs[target] = replacements[
                        start : replacements.index(0, start)
                    ]
        self._protected = tuple(
            sorted((text.encode() for text in protected), key=len, reverse=True)
        )
        self._openings = self._opening_pairs()

    def rewrite(self, text: bytes) -> bytes:
        """Apply all rules to ``text``. The trie is searched only where the next two bytes could start a match."""
        padded = np.frombuffer(text + b"\0", np.uint8)
        parts, cursor = [], 0
        for start in np.flatnonzero(self._openings[padded[:-1], padded[1:]]).tolist():
            if start >= cursor and (match := self._longest_match(text, start)):
                replacement, end = match
                parts += text[cursor:start], replacement
                cursor = end
        return b"".join([*parts, text[cursor:]])

    def _opening_pairs(self) -> np.ndarray:
        pairs = np.zeros((256, 256), bool)
        for first in range(256):
            state = self._arcs.get((self._start, first))
            pairs[first] = [
                state in self._outputs or (state, second) in self._arcs
                for second in range(256)
            ]
        for symbol in self._protected:
            pairs[tuple(symbol[:2])] = True
        return pairs

    def _longest_match(self, text: bytes, start: int) -> tuple[bytes, int] | None:
        """Return the replacement and end offset for the match at ``start``, or None if nothing matches."""
        if text.startswith(self._protected, start):
            symbol = next(
                symbol for symbol in self._protected if text.startswith(symbol, start)
            )
            return symbol, start + len(symbol)
        state, match = self._start, None
        for position in range(start, len(text)):
            if (state := self._arcs.get((state, text[position]))) is None:
                break
            if state in self._outputs:
                match = self._outputs[state], position + 1
        return match
