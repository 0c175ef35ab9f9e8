"""Document conventions shared by the operators: word patterns, document keys and column packing."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"

DOC_KEY = ["doc_rank", "doc_variant"]
"""Non-null composite key that identifies and sorts documents: the id (missing ids last), then a hash of the text."""

DOC_KEY_DDL = "doc_rank BIGINT, doc_variant INT"

_MAX_RANK = 2**63 - 1


def text_or_empty(column: str = "text") -> Column:
    """Return a text column with nulls replaced by the empty string."""
    return F.coalesce(column, F.lit(""))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if it is referenced inside a lambda."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def pack_documents(docs: DataFrame) -> DataFrame:
    """Return the key columns, ``doc_id``, ``text`` and an ``others`` struct of all input columns except ``text``.

    Packed columns cannot collide with an operator's columns, and are read only if :func:`unpack_documents` selects them.
    """
    other_columns = [
        F.col("`" + name.replace("`", "``") + "`")
        for name in docs.columns
        if name.lower() != "text"
    ]
    doc_id = F.col("doc_id").cast("bigint")
    return docs.select(
        F.coalesce(doc_id, F.lit(_MAX_RANK)).alias("doc_rank"),
        F.hash(doc_id.isNull(), F.xxhash64("text")).alias("doc_variant"),
        doc_id.alias("doc_id"),
        F.col("text").cast("string").alias("text"),
        F.struct(*other_columns).alias("others"),
    )


def unpack_documents(
    packed_docs: DataFrame,
    columns: Sequence[str],
    extra_columns: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Restore the original ``columns`` and append ``extra_columns``, which replace any columns of the same name."""
    extra_columns = extra_columns or {}
    original_columns = {
        name: F.col("text") if name.lower() == "text" else F.col("others")[name]
        for name in columns
    }
    projection = {
        name: expr
        for name, expr in original_columns.items()
        if name.lower() not in extra_columns
    } | dict(extra_columns)
    return packed_docs.select(*(expr.alias(name) for name, expr in projection.items()))
