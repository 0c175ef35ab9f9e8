"""Queries that run each corpus operator with its production settings on a full table read from a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from loanmart.llm.exact_dedup import ExactDeduplicator
from loanmart.llm.jaccard_join import find_similarity_clusters
from loanmart.llm.line_dedup import remove_duplicate_lines
from loanmart.llm.mixing import MixConfig, plan_mix
from loanmart.llm.quality import score_quality
from loanmart.llm.sentence_pieces import encode_pieces
from loanmart.llm.style_tree import extract_main_text
from loanmart.llm.substring_dedup import remove_duplicate_substrings
from loanmart.llm.token_files import read_token_files, write_token_files
from loanmart.llm.tokenization import TokenizerConfig
from loanmart.llm.warc import build_capture_index, read_archives, write_archives
from loanmart.sources.scratch import new_scratch_folder

TRAINING_MIX = MixConfig(weights=(5, 2, 1), total_share=1.5, max_epochs=2)
WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"

EXACT_DUPLICATES_SQL = r"""
WITH texts AS (
    SELECT doc_id, length(coalesce(text, '')) AS n_chars,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
SELECT doc_id,
       first_value(doc_id) OVER (PARTITION BY content ORDER BY n_chars DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY content) AS group_size,
       doc_id = keep_id AS kept,
       sha256(content) AS text_sha256
FROM texts
"""

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
           unhex(sha1(coalesce(html, '')))::BIT::VARCHAR AS bits,
           min(page_id) OVER (PARTITION BY coalesce(html, '')) AS first_page
    FROM pages
)
SELECT page_id, payload_bytes,
       array_to_string(
           ['ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[1 + ('0b' || substr(bits, i, 5))::INT] FOR i IN range(1, 160, 5)], ''
       ) AS payload_digest,
       if(page_id = first_page, 'response', 'revisit') AS record_type,
       nullif(first_page, page_id) AS refers_to
FROM payloads
"""


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``documents`` table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(f"{folder}/documents.parquet")


def read_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``pages`` table: ``page_id``, ``url`` and ``html``."""
    return spark.read.parquet(f"{folder}/pages.parquet")


def get_tokenizer_path(filename: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], filename)


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document after removing lines within an edit distance of two of an earlier line."""
    deduplicated_df = remove_duplicate_lines(read_documents(spark, folder))
    return deduplicated_df.select("doc_id", "text", "n_lines", "n_removed_lines")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove all repeated 400-byte substrings and return each document's removal counts and output hash."""
    return remove_duplicate_substrings(
        read_documents(spark, folder), window=400
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page, excluding site boilerplate."""
    return extract_main_text(read_pages(spark, folder)).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the base rules and the outlier check."""
    return score_quality(read_documents(spark, folder))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's cluster and edge count at a Jaccard threshold of 0.8 on five-word shingles."""
    return find_similarity_clusters(read_documents(spark, folder))


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents to compressed files, then read them back and return a summary."""
    output_dir = new_scratch_folder(spark)
    tokenizer_config = TokenizerConfig(
        get_tokenizer_path(WORD_TOKENIZER), 1, by_words=True
    )
    write_token_files(read_documents(spark, folder), output_dir, tokenizer_config)
    return read_token_files(spark, output_dir, with_ids=False)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    plan_df = plan_mix(read_documents(spark, folder), TRAINING_MIX)
    return plan_df.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates, ignoring whitespace."""
    deduplicator = ExactDeduplicator(
        spark, f"{folder}/documents.parquet", new_scratch_folder(spark)
    )
    return deduplicator.catch_up().withColumnRenamed("digest", "text_sha256")


def sentence_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode back to the original text."""
    return encode_pieces(read_documents(spark, folder), get_tokenizer_path(PIECE_MODEL))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives, then read them back and return the capture index."""
    archive_dir = new_scratch_folder(spark)
    write_archives(read_pages(spark, folder), archive_dir)
    return build_capture_index(read_archives(spark, archive_dir)).drop("url")
