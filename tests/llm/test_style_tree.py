"""Tests that main-text extraction returns only the article, whether or not the markup identifies the boilerplate."""

from __future__ import annotations

import math
import random

import pytest

from loanmart.llm.page_layout import Page
from loanmart.llm.style_tree import extract_main_text, build_site_style_tree
from tests.llm.samples import make_pages_df, generate_text
from tests.support import assert_rows

LEGAL_NOTICE = generate_text("legal", 90, 90)

# Synthetic sites whose markup does not identify the boilerplate.
TEMPLATES = {
    "plain.example": f"<div>Welcome</div><div><div>{{links}}</div><div>{{article}}</div></div><div><p>{LEGAL_NOTICE}</div>",
    "table.example": f"<table><tr><td>Our site<tr><td>{{links}}<td>{{article}}<tr><td>{LEGAL_NOTICE}</table><p>Imprint",
    "marked.example": "<div class=k1>{varying}</div><article>{article}<div class=k2>Tell your friends</div></article>",
}


def make_synthetic_page(host, seed, variation=0):
    title, *lines = generate_text((host, seed), 40 + 12 * (seed % 3)).split("\n")
    blocks = [title, "Summary", *lines, "This line ends every article."]
    article = f"<h1>{title}</h1><h2>Summary</h2>" + "".join(
        f"<p>{line}</p>" for line in blocks[2:]
    )
    links = "".join(
        f"<li><a href=/{i}>{generate_text((seed, i), 3)}</a>" for i in range(4)
    )
    html = TEMPLATES[host].format(
        article=article,
        links=f"<ul>{links}</ul>",
        varying=generate_text((seed, variation), 20),
    )
    return html, "\n".join(blocks)


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<p>a &amp;amp; <b>b</b>c&#x1F600;&eacute;\n\t d <p> <p>e<br>f",
            "a &amp; bc😀é d\ne\nf",
        ),
        (
            '<title>t</title><script>x="</p><p>"</script><style>p{}</style><!-- c -->1 < 2',
            "1 < 2",
        ),
        (
            "<header>h</header><nav>n</nav><p>a<aside>s</aside><form><p>f</form><footer>f</footer>",
            "a",
        ),
        (
            "<p>x<article><header><h1>T</h1></header><p>a<footer>f</footer></article><p>y",
            "T\na",
        ),
        (
            "<main><p>a<div id=userComments><article>c</article></div><p class='x ad-top'>ad</main>",
            "a",
        ),
        (
            "<form><div class='with-sidebar'><h1>T</h1><p>text</div><div class=sidebar>s</div></form>",
            "T\ntext",
        ),
        (
            "<p>a<span hidden>h</span><span style='display: none'>h</span><button>b</button> b",
            "a b",
        ),
        (
            "<ul><li>a<ul><li>b<li>c</ul>d<li>e</ul><table><tr><td>1<td>2<tr><td>3</table>",
            "a\nb\nc\nd\ne\n1\n2\n3",
        ),
        (
            "<b><p>a</b>b</i></div></p><![odd[ x ]]><pre><span class=comment>c</span></pre>",
            "ab\nc",
        ),
        ("<div>" * 5000 + "deep<script>x</script>", "deep"),
        ("<nav><a href=x>only a menu</a></nav>", ""),
        (
            "<div>Buy!</div><div><div><h1>T</h1></div><div>the long story</div></div><div>Wow</div>",
            "T\nthe long story",
        ),
        (
            "<section><h1>T</h1>the first part</section><div>Buy!</div><section>more",
            "T\nthe first part\nmore",
        ),
        (
            "<main><article><h1>T</h1>brief</article><article>a far longer reply</article></main>",
            "T\nbrief",
        ),
        (
            "<div id=header>Site</div><main><header><h1>T</h1></header><p>a</main>",
            "T\na",
        ),
        ("<div><h1>Site</h1></div><div><h1>T</h1><p>the story</div>", "T\nthe story"),
    ],
    ids=range(16),
)
def test_extracts_main_text_from_single_page_markup(html, text):
    assert Page(html, site=0).text() == text


def test_malformed_html_does_not_raise():
    fragments = "< > </ <! <!-- --> <![ <? & &# &#x ; = ' x \0".split()
    fragments += "<p> </p> <a </a> <td> <li> </div> <nav> <svg/> <script> <h1> <article> <header>".split()
    rng = random.Random(12)
    for _ in range(2000):
        Page(
            "".join(rng.choices([*fragments, "&#xD800;", "&#" + "9" * 5000], k=12)),
            site=0,
        ).text()


def test_learns_templates_per_host(spark):
    pages = [
        (f"https://{host}/{seed}", *make_synthetic_page(host, seed))
        for host in TEMPLATES
        for seed in range(6)
    ]
    pages += [
        ("http://user@PLAIN.example:80/copy", *make_synthetic_page("plain.example", 0))
    ] * 30
    pages += [
        ("//copies.example", "<div><p>The only story</p></div>", "The only story")
    ] * 2
    pages += [
        (
            "https://marked.example/copy",
            *make_synthetic_page("marked.example", 0, variation),
        )
        for variation in range(9)
    ]
    long_text = generate_text("long", 200_000)
    pages += [
        (None, "<p>" + long_text.replace("\n", "<p>"), long_text),
        ("no host", "827", "827"),
        ("", None, ""),
    ]
    rows = [(i or None, *row) for i, row in enumerate(pages)]
    rows += [*rows[: 6 * len(TEMPLATES) : 6], rows[-1]]
    result_df = extract_main_text(make_pages_df(spark, [row[:3] for row in rows]))
    assert_rows(result_df, [(page_id, url, text) for page_id, url, _, text in rows])


def test_node_importance_matches_entropy_formula(spark):
    bodies = ["<p>a</p>", "<p>b</p>", "<p>c</p><h2>e</h2>", "<p>d</p><h2>f</h2>"]
    rows = [
        (1, "http://a.example", f"<center>same</center><div>{body}</div>")
        for body in bodies
    ]
    tree_df = build_site_style_tree(make_pages_df(spark, rows)).selectExpr(
        "size(path)", "pages", "styles", "importance"
    )
    content_importance = (1 - 0.9**2) * math.log(2, 4) + 0.9**2 * 0.9
    root_nodes = [(1, 4, 1, 0.9 * content_importance / 2)]
    template_nodes = [(2, 4, 1, 0.0), (3, 4, 0, 0.0)]
    content_nodes = [
        (2, 4, 2, content_importance),
        (3, 4, 1, 0.9),
        (3, 2, 1, 0.9),
        (4, 4, 0, 1.0),
        (4, 2, 0, 1.0),
    ]
    assert_rows(tree_df, root_nodes + template_nodes + content_nodes)
