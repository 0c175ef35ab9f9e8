"""Encode text columns as token ids using a ``tokenizers`` definition file."""

from __future__ import annotations

import os
import re
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from loanmart.llm.documents import WHITE_SPACE
from loanmart.llm.tasks import flatten_text_bytes
from loanmart.llm.word_memo import WordTokenCache

_LATIN = [chr(code) for code in range(0x180)]
_LATIN_LETTERS = "".join(
    letter for letter in _LATIN if letter.isalpha() and letter.lower().isalpha()
)
_PLAIN_WORD = re.compile(f" ?[{_LATIN_LETTERS}]+")
_LETTER, _MARK = 1, 2
_TO_SPACES = bytes.maketrans(WHITE_SPACE.encode(), b" " * len(WHITE_SPACE))


@dataclass(frozen=True)
class TokenizerConfig:
    """Path to a ``tokenizers`` file and the end-of-document token id.

    Set ``by_words`` if the tokenizer is case-insensitive, drops whitespace and tokenizes each run of letters
    independently. Each distinct word is then tokenized once, which is several times faster and gives the same ids.
    """

    path: str
    end_id: int
    by_words: bool = False


class TextEncoder:
    """Tokenizer wrapper with truncation and padding disabled."""

    def __init__(self, definition: str, settings: TokenizerConfig):
        # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._settings = settings
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._memo = WordTokenCache(self._encode_words)
        added_token_chars = "".join(
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        boundary_chars = set(string.punctuation + string.digits) - set(
            added_token_chars
        )
        char_classes = dict.fromkeys(string.ascii_letters, _LETTER) | dict.fromkeys(
            boundary_chars, _MARK
        )
        self._kinds = bytes(char_classes.get(chr(byte), 0) for byte in range(256))
        self.vocabulary = max(self._tokenizer.get_vocab_size(), settings.end_id + 1)

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the token ids of each text, with the end token appended."""
        if self._settings.by_words:
            content, text_offsets = flatten_text_bytes(texts)
            id_lists = self._memo.encode(*self._words_of(content), text_offsets)
        else:
            id_lists = pa.array(
                map(self._encode_text, texts.to_pylist()), pa.list_(pa.int32())
            )
        end_offsets = id_lists.offsets.to_numpy()[1:]
        ids = np.insert(id_lists.values.to_numpy(), end_offsets, self._settings.end_id)
        return np.split(ids, end_offsets[:-1] + np.arange(1, len(end_offsets)))

    def _words_of(self, content: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return normalised bytes and a mask of word starts.

        Whitespace becomes spaces and an ASCII letter after a space is lowercased, so that a word has the
        same cache key regardless of its position in a sentence.
        """
        raw = bytearray(content)
        content, char_classes = (
            np.frombuffer(raw.translate(table), np.uint8)
            for table in (_TO_SPACES, self._kinds)
        )
        is_word_start = content == ord(" ")
        is_letter = char_classes == _LETTER
        content[1:] |= (is_word_start[:-1] & is_letter[1:]).view(np.uint8) * np.uint8(
            ord("a") - ord("A")
        )
        is_word_start[1:] |= is_letter[:-1] & (char_classes[1:] == _MARK)
        return content, is_word_start

    def _encode_text(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _encode_words(self, words: list[bytes]) -> Iterator[list[int]]:
        """Yield the token ids of each word.

        Words made up only of Latin letters are never split by pre-tokenization, so they take a fast path
        directly to the tokenizer's model.
        """
        pre_tokenize = self._tokenizer.pre_tokenizer.pre_tokenize_str
        normalise = self._tokenizer.normalizer.normalize_str
        char_map = [
            "".join(part for part, _ in pre_tokenize(normalise(character)))
            for character in _LATIN
        ]
        tokenize_word = self._tokenizer.model.tokenize
        for word in (word.decode(errors="replace") for word in words):
            is_plain = _PLAIN_WORD.fullmatch(word)
            yield (
                [token.id for token in tokenize_word(word.translate(char_map))]
                if is_plain
                else self._encode_text(word)
            )
