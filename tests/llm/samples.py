"""Synthetic documents and brute-force reference implementations shared by the corpus tests."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanmart.sources.scratch import create_local_df

DOCUMENTS_SCHEMA = {
    "doc_id": "BIGINT",
    "text": "STRING",
    "lang": "STRING",
    "source": "STRING",
    "n_chars": "BIGINT",
}
PAGES_SCHEMA = {"page_id": "BIGINT", "url": "STRING", "html": "STRING"}

EDGE_CASE_TEXTS = [None, "", " \t\r\n\x0b\x0c ", "\n\n", "one", "a\0b", "  a  b \n"]
EDGE_CASE_TEXTS += ["no\xa0break here", "é́ 😀 日本語 ǅ"]

# Column names that the operators use internally.
_CONFLICTING_COLUMNS = "size copies kept key line lines node others doc_rank digest content target n_lines site page".split()
_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu zé".split()


def generate_text(seed: object, num_words: int, words_per_line: int = 12) -> str:
    """Generate random sentences, one per line. Texts from different seeds have almost no overlap."""
    rng = random.Random(str(seed))
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[i : i + words_per_line]).capitalize() + "."
        for i in range(0, num_words, words_per_line)
    )


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("extra") for name in [*_CONFLICTING_COLUMNS, "dotted.name"]}
    )


def make_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a multi-partition DataFrame with conflicting columns from ``(doc_id, text[, lang, source])`` rows."""
    records = [
        (doc_id, text, *(metadata or ("en", "web")), len(text or ""))
        for doc_id, text, *metadata in rows
    ]
    return with_conflicting_columns(
        create_local_df(spark, records, DOCUMENTS_SCHEMA).coalesce(3)
    )


def make_pages_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return with_conflicting_columns(
        create_local_df(spark, rows, PAGES_SCHEMA).coalesce(3)
    )


def edit_distance(left: str, right: str) -> int:
    previous = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        current = [i]
        for j, right_char in enumerate(right):
            current.append(
                min(
                    previous[j] + (left_char != right_char),
                    previous[j + 1] + 1,
                    current[-1] + 1,
                )
            )
        previous = current
    return previous[-1]


def apply_random_edits(
    text: str, num_edits: int, rng: random.Random, alphabet: str = "xyé😀"
) -> str:
    """Apply ``num_edits`` random insertions, deletions and substitutions to ``text``."""
    for _ in range(num_edits):
        pos, (added, removed) = rng.randint(0, len(text)), rng.choice(
            [(1, 0), (0, 1), (1, 1)]
        )
        text = text[:pos] + rng.choice(alphabet) * added + text[pos + removed :]
    return text
