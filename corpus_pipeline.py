"""Pipeline that turns raw documents into a tokenized training mix.

Each stage consumes the output of the previous one, and all but the last preserve the ``documents`` schema.
See each stage's operator for how it handles edge cases. Every stage accepts an empty DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanmart.llm.jaccard_join import drop_near_duplicates
from loanmart.llm.line_dedup import keep_unique_lines
from loanmart.llm.mixing import mix_documents
from loanmart.llm.quality import filter_by_quality
from loanmart.llm.queries import (
    PIECE_MODEL,
    TRAINING_MIX,
    read_documents,
    get_tokenizer_path,
)
from loanmart.llm.sentence_pieces import encode_pieces
from loanmart.llm.workspace import materialize_result, workspace


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a base quality rule or are outliers for their language and source."""
    return filter_by_quality(docs)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first occurrence of each line and drop documents left with no words."""
    return keep_unique_lines(docs).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document from each group of near-duplicates."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match each source's target proportion."""
    return mix_documents(docs, TRAINING_MIX)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as SentencePiece token IDs and check that they decode to the original text."""
    return encode_pieces(docs, get_tokenizer_path(PIECE_MODEL))


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("near_duplicates", deduplicate_documents),
    ("source_mixing", mix_sources),
    ("sentence_pieces", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, writing each result to the shared directory as Parquet."""
    docs = read_documents(spark, sf_dir)
    *intermediate_stages, final_stage = (stage for _, stage in STAGES)
    with workspace(spark) as scratch:
        for stage in intermediate_stages:
            docs = scratch.table(stage(spark, docs, sf_dir))
        return materialize_result(final_stage(spark, docs, sf_dir))
