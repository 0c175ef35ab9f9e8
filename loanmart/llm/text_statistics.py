"""Counts that describe one text, computed inside its row with built-in functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanmart.llm.documents import WORD, evaluate_once, text_or_empty

REPEAT_WINDOW_WORDS = 8

_SYMBOL_PATTERN = r"[#*$%&|<>]"
_UPPERCASE_PATTERN = r"\p{Lu}"
_NON_LETTER_PATTERN = r"[^\p{L}\p{M}\x20\x09-\x0D]"


def _map_windows(words: Column, describe: Callable[[Column, Column], Column]) -> Column:
    starts = F.sequence(F.lit(1), F.size(words) - REPEAT_WINDOW_WORDS + 1)
    return F.transform(
        starts,
        lambda start: describe(F.slice(words, start, REPEAT_WINDOW_WORDS), start),
    )


def _repeated_window_starts(windows: Column) -> Column:
    """In windows sorted by their words, equal ones are neighbours."""

    def has_twin(window: Column, place: Column) -> Column:
        return (F.get(windows, place - 1).words == window.words) | (
            F.get(windows, place + 1).words == window.words
        )

    return F.sort_array(F.filter(windows, has_twin).start)


def _count_covered_words(starts: Column) -> Column:
    gains = F.transform(
        starts,
        lambda at, place: F.least(
            at - F.get(starts, place - 1), F.lit(REPEAT_WINDOW_WORDS)
        ),
    )
    return F.aggregate(gains, F.lit(0), lambda total, gain: total + gain)


def _count_repeated_words(words: Column) -> Column:
    """Hashes show that most texts repeat no window. The others have their windows compared as text."""
    window_count = F.size(words) - REPEAT_WINDOW_WORDS + 1
    hashes = _map_windows(words, lambda window, _: F.xxhash64(window))
    windows = _map_windows(
        words,
        lambda window, start: F.struct(
            F.concat_ws(" ", window).alias("words"), start.alias("start")
        ),
    )
    covered = evaluate_once(
        evaluate_once(F.sort_array(windows), _repeated_window_starts),
        _count_covered_words,
    )
    return (
        F.when(window_count < 2, 0)
        .when(F.size(F.array_distinct(hashes)) == window_count, 0)
        .otherwise(covered)
    )


def with_text_statistics(rows: DataFrame) -> DataFrame:
    """Replace ``text`` by its counts, all 0 for a null or empty one.

    ``n_lines`` and ``n_dup_lines`` count lines that hold a word, the latter those equal to an earlier line.
    ``n_repeat_words`` counts the words in eight-word windows that occur more than once, the first included.
    """
    text = text_or_empty()
    split = rows.withColumns(
        {
            "words": F.regexp_extract_all(text, F.lit(WORD), 0),
            "lines": F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD)),
        }
    )
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": F.regexp_count(text, F.lit(_SYMBOL_PATTERN)),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(F.col("words")),
        "n_lines": F.size("lines"),
        "n_capitals": F.regexp_count(text, F.lit(_UPPERCASE_PATTERN)),
        "n_non_letters": F.regexp_count(text, F.lit(_NON_LETTER_PATTERN)),
    }
    return split.withColumns(
        {name: n.cast("bigint") for name, n in counts.items()}
    ).drop("text", "words", "lines")
