"""Word-level token cache for tokenizers whose tokens never span word boundaries."""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_WORDS_PER_BATCH = 8192


class WordTokenCache:
    """Cache of token ids per word that stops growing once it reaches ``capacity`` bytes.

    Nothing is evicted, since frequent words tend to appear early.
    """

    def __init__(
        self,
        encode_words: Callable[[list[bytes]], Iterable[list[int]]],
        capacity: int = 48 << 20,
    ):
        self._encode_words = encode_words
        self._capacity = capacity
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], _TOKEN_IDS_TYPE)

    def encode(
        self, content: np.ndarray, is_word_start: np.ndarray, text_offsets: np.ndarray
    ) -> pa.ListArray:
        """Return token ids per text, splitting ``content`` into texts at ``text_offsets`` and words at ``is_word_start``."""
        is_boundary = np.append(is_word_start, True)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary).astype(np.int32)
        words = pa.Array.from_buffers(
            pa.binary(),
            len(word_offsets) - 1,
            [None, pa.py_buffer(word_offsets), pa.py_buffer(content)],
        )
        dict_encoded = pc.dictionary_encode(words)
        distinct_words = dict_encoded.dictionary
        # The extra last slot is a dummy target for cached words that do not occur in this batch.
        slots = np.full(len(distinct_words) + 1, -1, np.int32)
        slots[pc.index_in(self._words, distinct_words).fill_null(-1).to_numpy()] = (
            np.arange(len(self._words), dtype=np.int32)
        )
        misses = np.flatnonzero(slots[:-1] < 0)
        slots[misses] = len(self._words) + np.arange(len(misses))
        new_words = distinct_words.take(misses)
        batches = (
            new_words.slice(start, _WORDS_PER_BATCH).to_pylist()
            for start in range(0, len(misses), _WORDS_PER_BATCH)
        )
        ids = pa.concat_arrays(
            [
                self._ids,
                *(
                    pa.array(self._encode_words(batch), _TOKEN_IDS_TYPE)
                    for batch in batches
                ),
            ]
        )
        if self._words.nbytes + self._ids.nbytes < self._capacity:
            self._words, self._ids = pa.concat_arrays([self._words, new_words]), ids
        ids_per_word = ids.take(slots[:-1]).take(dict_encoded.indices)
        first_word_indices = word_offsets.searchsorted(text_offsets.astype(np.int32))
        return pa.ListArray.from_arrays(
            ids_per_word.offsets.take(first_word_indices), ids_per_word.values
        )
