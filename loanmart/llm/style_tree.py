"""Main text extraction (boilerplate removal) for web pages using site style trees.

Follows Yi, Liu and Li, "Eliminating Noisy Information in Web Pages for Data Mining" (KDD 2003):
boilerplate has the same layout and text across a site's pages, while content varies. Each tree is built by
aggregation as a table with one row per node and is never collected, so it scales to sites of any size.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanmart.llm.documents import text_or_empty
from loanmart.llm.page_layout import Page, signed_hash
from loanmart.llm.tasks import map_rows
from loanmart.llm.workspace import Workspace, materialize_result, workspace

_HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?([^/?#:\s]+)"
_OUTLINE_SCHEMA = """
    page BIGINT, site BIGINT, page_id BIGINT, url STRING, text STRING, story BIGINT, branches ARRAY<BIGINT>,
    nodes ARRAY<STRUCT<node: BIGINT, path: ARRAY<BIGINT>, style: BIGINT, share: DOUBLE>>,
    phrases ARRAY<STRUCT<node: BIGINT, phrase: BIGINT, is_link: BOOLEAN, chars: INT, times: INT>>
"""


@dataclass(frozen=True)
class PruningConfig:
    """Thresholds and weights for pruning boilerplate.

    A branch is pruned if its importance is below ``noise`` and its highest content score is below
    ``meaningful``, both as fractions of the site's highest content score. ``attenuation`` is the weight
    given to the children of a single-style node. A phrase must appear on at least ``evidence_pages`` pages,
    or on every page of a smaller site, to count fully as boilerplate.
    """

    noise: float = 0.4
    meaningful: float = 0.6
    attenuation: float = 0.9
    evidence_pages: int = 20


def _with_page_and_site_keys(pages: DataFrame) -> DataFrame:
    """Add ``page`` and ``site`` hash keys. A page with no host is treated as its own site."""
    page_key = F.xxhash64("page_id", "url", "html")
    host = F.lower(F.regexp_extract("url", _HOST_PATTERN, 1))
    site_key = F.when(host != "", F.xxhash64(host)).otherwise(page_key)
    id_cols = F.col("page_id").cast("bigint").alias("page_id"), F.col("url").cast(
        "string"
    ).alias("url")
    return pages.select(
        page_key.alias("page"),
        site_key.alias("site"),
        text_or_empty("html").alias("html"),
        *id_cols,
    )


def _extract_outlines(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Parse each page into its nodes, phrase counts and unpruned text.

    Text directly inside an element becomes a child content node with no style.
    """
    for page_key, site_key, html, page_id, url in rows:
        page, phrase_counts = Page(html, site_key), Counter()
        paths = {
            element.path[-1]: element.path
            for element in page.elements
            if not element.is_unseen
        }
        for run in page.runs:
            if phrase := run.text.strip():
                node = signed_hash("text", run.element.path[-1])
                paths[node] = (*run.element.path, node)
                phrase_counts[node, signed_hash(phrase), run.is_link, len(phrase)] += 1
        children = defaultdict(list)
        for node, path in paths.items():
            children[path[:-1]].append(node)
        styles = {path: signed_hash(repr(nodes)) for path, nodes in children.items()}
        nodes = [
            (node, path, styles.get(path), 1 / len(children[path[:-1]]))
            for node, path in paths.items()
        ]
        text = page.text()
        phrases = [(*phrase, count) for phrase, count in phrase_counts.items()]
        yield page_key, site_key, page_id, url, text, signed_hash(text), list(
            page.branches()
        ), nodes, phrases


def _entropy(count_col: str) -> Column:
    return F.expr(
        f"ln(sum({count_col})) - sum({count_col} * ln({count_col})) / sum({count_col})"
    )


def _build_tree_nodes(
    outlines: DataFrame, config: PruningConfig, ws: Workspace
) -> DataFrame:
    """Merge page trees by site, with each node's ``content`` score, if any, and its ``own`` importance term.

    Scores use entropy normalized by the log of the page count. A presentation node scores its style entropy,
    and a content node scores one minus the length-weighted entropy of its phrases across pages. Links count
    as boilerplate. Pages are deduplicated by text so that copies of an article are not mistaken for boilerplate.
    """
    first_per_text = outlines.groupBy("site", "story").agg(
        F.min(F.struct("page", "nodes", "phrases")).alias("first")
    )
    unique_pages = ws.table(first_per_text.select("site", "first.*"))
    site_page_counts = ws.table(
        unique_pages.groupBy("site").agg(F.count("*").alias("site_pages"))
    )
    by_style = unique_pages.select("site", F.inline("nodes")).groupBy(
        "site", "node", "path", "style"
    )
    style_stats = (
        by_style.agg(F.count("*").alias("n"), F.sum("share").alias("share"))
        .groupBy("site", "node", "path")
        .agg(
            F.sum("n").alias("pages"),
            F.sum("share").alias("shares"),
            F.count("style").alias("styles"),
            _entropy("n").alias("style_entropy"),
        )
    )
    by_phrase = unique_pages.select(F.inline("phrases")).groupBy(
        "node", "phrase", "is_link", "chars"
    )
    content_stats = (
        by_phrase.agg(F.sum("times").alias("n"), _entropy("times").alias("entropy"))
        .groupBy("node")
        .agg(
            F.expr("sum(if(is_link, 0, n * chars)) / sum(n * chars) AS prose"),
            F.expr(
                "sum(if(is_link, 0, n * chars * entropy)) / sum(n * chars) AS phrase_entropy"
            ),
        )
    )
    nodes = style_stats.join(content_stats, "node", "left").join(
        site_page_counts, "site"
    )
    normalizer_sql = (
        f"ln(greatest(pages, least(site_pages, {config.evidence_pages}), 2))"
    )
    own_score_sql = f"coalesce(content, (1 - pow({config.attenuation}, styles)) * style_entropy / ln(greatest(pages, 2)))"
    scored_nodes = nodes.withColumn(
        "content", F.expr(f"round(prose - phrase_entropy / {normalizer_sql}, 9)")
    )
    output_cols = ["site", "node", "path", "pages", "shares", "styles", "content"]
    return ws.table(scored_nodes.selectExpr(*output_cols, f"{own_score_sql} AS own"))


def _compute_importance(nodes: DataFrame, config: PruningConfig) -> DataFrame:
    """Compute each node's composite ``importance`` and ``best_content``, the top content score in its subtree.

    A node's importance is its own score plus the attenuated mean importance of its children. The recursion is
    unrolled to avoid iterating level by level: each node contributes its own score to every ancestor, scaled
    by the product of the weights along the path.
    """
    weights = nodes.selectExpr(
        "node AS above",
        f"styles * ln({config.attenuation}) - ln(pages) AS as_parent",
        "ln(shares) AS as_child",
    )
    ancestors = nodes.select(
        "site", "node", "content", "own", F.posexplode("path").alias("depth", "above")
    )
    path_window = Window.partitionBy("node").orderBy(F.desc("depth"))
    log_path_weight = F.sum(F.expr("if(above = node, 0, as_parent) + as_child")).over(
        path_window
    ) - F.col("as_child")
    contributions = ancestors.join(weights, "above").withColumn(
        "part", F.col("own") * F.exp(log_path_weight)
    )
    return contributions.groupBy("site", F.col("above").alias("node")).agg(
        F.round(F.sum("part"), 9).alias("importance"),
        F.max("content").alias("best_content"),
    )


def build_site_style_tree(
    pages: DataFrame, config: PruningConfig = PruningConfig()
) -> DataFrame:
    """Build each site's style tree for inspection.

    Returns one row per ``site`` and ``node``, with ``path``, ``pages``, ``styles`` and ``importance``.
    """
    with workspace(pages.sparkSession) as ws:
        nodes = _build_tree_nodes(
            map_rows(
                _with_page_and_site_keys(pages), _extract_outlines, _OUTLINE_SCHEMA
            ),
            config,
            ws,
        )
        scored_nodes = nodes.join(
            ws.table(_compute_importance(nodes, config)), ["site", "node"]
        )
        return materialize_result(
            scored_nodes.select("site", "node", "path", "pages", "styles", "importance")
        )


def _prune_pages(rows: Iterator[tuple]) -> Iterator[tuple]:
    for page_id, url, site_key, html, noisy_nodes in rows:
        yield page_id, url, Page(html, site_key).text(set(noisy_nodes or ()))


def extract_main_text(
    pages: DataFrame, config: PruningConfig = PruningConfig()
) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` for each row of ``page_id``, ``url`` and ``html``.

    Prunes low-importance branches of the site's style tree. Elements marked up as menus, ads, comments and
    similar are also removed, since they can vary between pages and a site may have only one page. Character
    references are decoded, whitespace within a block is collapsed, and each block becomes a line. Every page
    is checked against the tree, but only pages with branches to prune are parsed a second time.

    Null or empty HTML yields an empty string, and a page with no host is scored on its own. Page ids do not
    affect extraction. Duplicate rows count once in the tree, but each produces an output row. Other columns
    are ignored, and empty input returns an empty DataFrame.
    """
    keyed_pages = _with_page_and_site_keys(pages)
    outlines = materialize_result(
        map_rows(keyed_pages, _extract_outlines, _OUTLINE_SCHEMA), compression="zstd"
    )
    with workspace(pages.sparkSession) as ws:
        tree = ws.table(
            _compute_importance(_build_tree_nodes(outlines, config, ws), config)
        )
        roots = tree.filter("node = site").selectExpr(
            "site", "best_content AS site_best"
        )
        noisy_nodes = tree.join(roots, "site").filter(
            f"importance < {config.noise} * site_best AND best_content < {config.meaningful} * site_best"
        )
        branches = outlines.select("page", F.explode("branches").alias("node"))
        noisy_branches = branches.join(
            ws.table(noisy_nodes.select("node")), "node", "left_semi"
        )
        noise_by_page = materialize_result(
            noisy_branches.groupBy("page").agg(F.collect_set("node").alias("noise"))
        )
    unchanged_pages = outlines.join(noise_by_page, "page", "left_anti").select(
        "page_id", "url", "text"
    )
    pages_to_prune = keyed_pages.join(noise_by_page, "page").select(
        "page_id", "url", "site", "html", "noise"
    )
    return unchanged_pages.union(
        map_rows(
            pages_to_prune, _prune_pages, "page_id BIGINT, url STRING, text STRING"
        )
    )
