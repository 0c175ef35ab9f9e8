"""Tests for the built-in corpus queries and the pipeline, using the smallest sample tables and empty tables."""

from __future__ import annotations

import hashlib
import html
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from loanmart.llm import queries
from loanmart.llm.workspace import materialize_result
from tests.llm import test_jaccard_join, test_substring_dedup
from tests.llm.samples import EDGE_CASE_TEXTS, make_documents_df, generate_text
from tests.support import assert_matches_sql, assert_rows, run_cases

QUERIES = {
    query.__name__: query
    for query in (
        corpus_pipeline.run,
        queries.deduplicated_lines,
        queries.repeated_passages,
        queries.main_texts,
        queries.quality_verdicts,
        queries.near_duplicates,
        queries.stored_tokens,
        queries.source_mix,
        queries.exact_duplicates,
        queries.sentence_pieces,
        queries.archived_pages,
    )
}


@pytest.fixture(scope="module")
def sample(test_data):
    return str(test_data / "sf0.001")


def read_sorted_rows(data_dir, table, *columns):
    rows = pq.read_table(f"{data_dir}/{table}.parquet", columns=[*columns]).to_pylist()
    return sorted(tuple(row.values()) for row in rows)


@pytest.fixture(scope="module")
def empty_corpus_runs(spark, request, sample, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty_corpus")
    for table in ("documents.parquet", "pages.parquet"):
        pq.write_table(
            pq.read_schema(f"{sample}/{table}").empty_table(), data_dir / table
        )
    return run_cases(
        spark, request, lambda name: QUERIES[name](spark, str(data_dir)).collect()
    )


@pytest.mark.parametrize("name", QUERIES)
def test_empty_input_returns_empty_result(empty_corpus_runs, name):
    assert empty_corpus_runs[name].result() == []


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.exact_duplicates, queries.EXACT_DUPLICATES_SQL),
        (queries.archived_pages, queries.ARCHIVED_PAGES_SQL),
    ],
    ids=["exact_duplicates", "archived_pages"],
)
def test_query_matches_reference_sql(spark, sample, query, sql):
    assert_matches_sql(query(spark, sample), sample, sql)


def test_repeated_passages_match_brute_force(spark, sample):
    expected = test_substring_dedup.brute_force_substring_dedup(
        read_sorted_rows(sample, "documents", "doc_id", "text"), 400
    )
    assert_rows(
        queries.repeated_passages(spark, sample),
        [
            (
                doc_id,
                size,
                size - len(retained),
                len(spans),
                hashlib.sha256(retained).hexdigest(),
            )
            for doc_id, size, spans, retained in expected
        ],
    )


def test_near_duplicates_match_brute_force(spark, sample):
    ids, texts = zip(
        *read_sorted_rows(sample, "documents", "doc_id", "text"), strict=True
    )
    expected = [
        (ids[index], ids[root_index], *counts)
        for index, root_index, *counts in test_jaccard_join.brute_force_clusters(texts)
    ]
    assert_rows(queries.near_duplicates(spark, sample), expected)


def test_main_texts_match_article_content(spark, sample):
    def extract_article(page):
        article_html = page.partition("<article>")[2].partition("</article>")[0]
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article_html)
        )
        return "\n".join(filter(None, blocks))

    texts = [
        (page_id, url, extract_article(page))
        for page_id, url, page in read_sorted_rows(
            sample, "pages", "page_id", "url", "html"
        )
    ]
    assert_rows(
        queries.main_texts(spark, sample), [(*row, len(row[2])) for row in texts]
    )


def test_quality_verdicts_agree_with_held_out_labels(spark, test_data):
    data_dir = str(test_data / "sf0.01")
    labeled_df = queries.quality_verdicts(spark, data_dir).join(
        spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id"
    )
    confusion_matrix = Counter(
        (row.quality, row.kept)
        for row in labeled_df.filter("NOT base_failed").collect()
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]


def test_each_pipeline_stage_produces_expected_output(spark):
    valid_rows = [
        (
            doc_id,
            f"{generate_text(doc_id, 100 + doc_id)}\nThe same last line in all documents.",
        )
        for doc_id in range(60)
    ]
    rewrapped = generate_text(3, 103).replace("\n", " ")
    too_short = "too short"
    all_caps = generate_text("loud", 100).upper()
    rows = [
        *valid_rows,
        valid_rows[1],
        (60, valid_rows[2][1]),
        (61, rewrapped),
        (62, too_short),
        (63, all_caps),
        (None, generate_text("x", 90)),
    ]
    docs_df = make_documents_df(
        spark, rows + [(70, text, None, None) for text in EDGE_CASE_TEXTS]
    )
    stage_outputs = {}
    columns = docs_df.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        docs_df = materialize_result(stage(spark, docs_df, "unused"))
        stage_outputs[name] = docs_df.collect()
    id_counts = {
        name: Counter(row.doc_id for row in output_rows)
        for name, output_rows in stage_outputs.items()
    }

    assert id_counts["quality_rules"] == Counter([*range(62), 1, None])
    assert id_counts["line_dedup"] == id_counts["quality_rules"] - Counter([60])
    assert [
        row.doc_id
        for row in stage_outputs["line_dedup"]
        if "same last line" in row.text
    ] == [0]
    assert all(row.n_chars == len(row.text) for row in stage_outputs["line_dedup"])
    assert id_counts["near_duplicates"] == Counter([*range(60), None])
    assert (
        set(id_counts["source_mixing"].values()) == {1, 2}
        and 85 <= id_counts["source_mixing"].total() <= 98
    )
    assert id_counts["sentence_pieces"] == id_counts["source_mixing"]
    assert all(row.round_trip and row.ids for row in stage_outputs["sentence_pieces"])
