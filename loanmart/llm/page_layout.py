"""Parse an HTML page into a tree of layout elements and their text runs. Malformed markup never fails parsing."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Container, Iterable
from dataclasses import dataclass, field
from html.parser import HTMLParser
from itertools import groupby
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

# HTML tags grouped by role.
_CONTAINER_TAGS = frozenset(
    "address article aside center details dialog div fieldset footer form header main menu nav section".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = _CONTAINER_TAGS.union(
    _HEADING_TAGS,
    "blockquote caption dd dl dt figcaption figure hgroup hr legend li ol p pre summary".split(),
    "table tbody td tfoot th thead tr ul".split(),
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IMPLIED_TAGS = frozenset("body head html".split())
_NON_CONTENT_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea title video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_PAGE_HEADERS = frozenset(["header", "site-header"])
_IMPLICIT_CLOSE_RULES = {
    **dict.fromkeys(_HEADING_TAGS, _HEADING_TAGS),
    **dict.fromkeys(["dd", "dt"], {"dd", "dt"}),
    **dict.fromkeys(["td", "th"], {"td", "th", "tr"}),
    "li": {"li"},
    "p": _BLOCK_TAGS,
    "tr": {"tr"},
}
# Keywords in a class, id or role attribute that mark an element as boilerplate.
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright footer gdpr masthead menu modal nav navbar
    navigation newsletter notice pagination popup promo related replies share sharing sidebar signup social
    sponsor sponsored subscribe toolbar""".split()
)
_NAME_PART = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_STATE_CLASS_NAME = re.compile(r"(?<!\S)(?:category|has|is|no|tag|with)[-_]\S+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_NUMBER = re.compile(r"\d+")
# Truncate to eight digits: that already exceeds the Unicode range, and int() rejects thousands of digits.
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_MAX_NESTING_DEPTH = 256
_MAX_PATH_DEPTH = 48


def signed_hash(text: str, seed: int = 0) -> int:
    """Return a signed 64-bit hash that fits in a BIGINT."""
    return xxh3_64_intdigest(text.encode(), seed % (1 << 64)) - (1 << 63)


@dataclass(eq=False, slots=True)
class Element:
    """A layout element.

    ``look`` is its signature (tag, class, id and role), and ``path`` locates its node in the site's style tree.
    """

    tag: str
    look: str
    parent: Element | None
    path: tuple[int, ...]
    is_unseen: bool = False
    is_furniture: bool = False
    article: Element | None = None
    in_main: bool = False
    holds_landmark: bool = False
    is_branch: bool = True
    children: Counter = field(default_factory=Counter)

    @property
    def is_container(self) -> bool:
        """Whether this is a layout container rather than part of the body text."""
        return (
            self.tag in _CONTAINER_TAGS
            or self.parent is None
            or (self.tag == "td" and bool(self.children))
        )


class TextRun(NamedTuple):
    """Text between two tags. Runs with the same ``block`` form one output line."""

    block: int
    element: Element
    text: str
    is_link: bool


class _TreeBuilder(HTMLParser):
    def __init__(self, site: int):
        super().__init__()
        self.elements = [Element("body", "body", None, (site,))]
        self.runs = []
        self._open = [("body", self.elements[0])]
        self._open_counts = Counter()
        self._block = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            while tag in _IMPLICIT_CLOSE_RULES.get(
                innermost := self._open[-1][1].tag, ()
            ):
                self._close(innermost)
        elif tag == "a":
            self.handle_endtag(tag)
        self._block += tag in _BLOCK_TAGS or tag == "br"
        if (
            tag not in _VOID_TAGS
            and tag not in _IMPLIED_TAGS
            and (len(self._open) < _MAX_NESTING_DEPTH or tag in _NON_CONTENT_TAGS)
        ):
            self._open.append((tag, self._element(tag, dict(attrs), self._open[-1][1])))
            self._open_counts[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        self._block += tag in _BLOCK_TAGS
        if self._open_counts[tag] and (
            tag in _BLOCK_TAGS
            or tag in _NON_CONTENT_TAGS
            or self._is_open_in_block(tag)
        ):
            self._close(tag)

    def handle_data(self, data: str) -> None:
        element = self._open[-1][1]
        if not element.is_unseen:
            self.runs.append(
                TextRun(self._block, element, data, self._open_counts["a"] > 0)
            )

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        """Treat ``<![`` as the start of a comment, as browsers do. The standard library parser may raise on it."""
        return self.parse_bogus_comment(i, report)

    def _is_open_in_block(self, tag: str) -> bool:
        return (
            next(
                name
                for name, _ in reversed(self._open)
                if name == tag or name in _BLOCK_TAGS
            )
            == tag
        )

    def _close(self, tag: str) -> None:
        closed_tag = None
        while closed_tag != tag:
            closed_tag, _ = self._open.pop()
            self._open_counts[closed_tag] -= 1

    def _element(
        self, tag: str, attributes: dict[str, str | None], parent: Element
    ) -> Element:
        """Create the element for the text inside this tag, or return ``parent`` for plain inline markup."""
        names = " ".join(filter(None, map(attributes.get, ("class", "id", "role"))))
        name_tokens = (
            map(str.lower, _NAME_PART.findall(_STATE_CLASS_NAME.sub("", names)))
            if names
            else ()
        )
        # A header inside the main content holds the article title, so it is not a page header.
        is_page_header = not parent.in_main and not _PAGE_HEADERS.isdisjoint(
            [tag, *names.lower().split()]
        )
        is_code = self._open_counts["pre"] or self._open_counts["code"]
        is_boilerplate = (
            tag in _BOILERPLATE_TAGS
            or is_page_header
            or not (is_code or _BOILERPLATE_KEYWORDS.isdisjoint(name_tokens))
        )
        is_hidden = "hidden" in attributes or _HIDDEN_STYLE.search(
            attributes.get("style") or ""
        )
        if not (
            tag in _BLOCK_TAGS
            or tag in _NON_CONTENT_TAGS
            or is_boilerplate
            or is_hidden
        ):
            return parent
        signature = f"{tag} {_NUMBER.sub('', names)}".strip()
        parent.children[signature] += 1
        # Containers with the same signature are distinguished by position; paragraphs and list items are not.
        position = (
            parent.children[signature]
            if tag in _CONTAINER_TAGS or tag in ("td", "tr")
            else 0
        )
        is_article = tag == "article" or attributes.get("itemprop") == "articleBody"
        is_main = "main" in (tag, attributes.get("role"))
        element = Element(
            tag,
            signature,
            parent,
            path=(
                *parent.path,
                signed_hash(f"{signature} {position}", parent.path[-1]),
            )[:_MAX_PATH_DEPTH],
            is_unseen=parent.is_unseen or tag in _NON_CONTENT_TAGS or bool(is_hidden),
            is_furniture=is_boilerplate,
            in_main=parent.in_main or is_article or is_main,
            holds_landmark=is_main or tag == "h1",
        )
        element.article = parent.article or (element if is_article else None)
        self.elements.append(element)
        return element


class Page:
    """A parsed page of a site.

    The page's semantic markup is trusted: marked boilerplate is dropped and, if an article or main element
    is present, so is everything outside it. The remaining content is classified by the site's style tree.
    """

    def __init__(self, html: str, site: int):
        builder = _TreeBuilder(site)
        builder.feed(_LONG_CHAR_REFERENCE.sub(r"&#\1", html.removeprefix("\ufeff")))
        builder.close()
        self.elements = builder.elements
        self.runs = builder.runs
        self._unmark_wrappers()
        boilerplate = self._below(
            {element for element in self.elements if element.is_furniture}
        )
        runs = [run for run in self.runs if run.element not in boilerplate]
        has_main_content = any(
            run.element.in_main and not run.is_link and run.text.strip() for run in runs
        )
        self._candidates = (
            [run for run in runs if run.element.in_main] if has_main_content else runs
        )
        for element in boilerplate:
            element.is_branch = False
        self._protect_running_text(has_main_content)

    def branches(self) -> set[int]:
        """Return the ids of the style tree nodes at which this page can be pruned."""
        return {element.path[-1] for element in self.elements if element.is_branch}

    def text(self, noise_nodes: Container[int] = ()) -> str:
        """Return the main text, one block per line, after pruning the branches in ``noise_nodes``."""
        pruned = self._below(
            {
                element
                for element in self.elements
                if element.is_branch and element.path[-1] in noise_nodes
            }
        )
        remaining_runs = [run for run in self._candidates if run.element not in pruned]
        article_elements = self._below(self._titled_parts(remaining_runs))
        blocks = groupby(
            (run for run in remaining_runs if run.element in article_elements),
            lambda run: run.block,
        )
        lines = (
            b" ".join("".join(run.text for run in runs).encode().split()).decode()
            for _, runs in blocks
        )
        return "\n".join(line for line in lines if line.strip())

    def _titled_parts(self, runs: list[TextRun]) -> set[Element]:
        """Return the titled articles, falling back to the smallest container with the title and most of the text.

        Unmarked ads and comments vary across pages just like content, but fall outside these elements.
        """
        body_runs = [
            run
            for run in runs
            if run.element.tag != "h1" and not run.is_link and run.text.strip()
        ]
        titles = [run.element for run in runs if run.element.tag == "h1"]
        char_counts = self._sizes(body_runs)
        if articles := {
            title.article for title in titles if char_counts[title.article]
        }:
            return articles
        root = self.elements[0]
        title_char_counts = self._sizes(run for run in runs if run.element.tag == "h1")
        candidates = [
            element
            for element in self.elements
            if element.is_container
            and title_char_counts[element]
            and 2 * char_counts[element] > char_counts[root]
        ]
        container = candidates[-1] if candidates else root
        # Treat siblings with the same signature as continuations of the article, unless they are bare divs.
        siblings = (
            other
            for other in self.elements
            if other.parent is container.parent
            and other.look == container.look != "div"
        )
        return {container, *siblings}

    def _sizes(self, runs: Iterable[TextRun]) -> Counter:
        """Count the characters of ``runs`` in each element's subtree."""
        char_counts = Counter()
        for run in runs:
            char_counts[run.element] += len(run.text.strip())
        for element in reversed(self.elements[1:]):
            char_counts[element.parent] += char_counts[element]
        return char_counts

    def _below(self, subtree_elements: set[Element]) -> set[Element]:
        for element in self.elements:
            if element.parent in subtree_elements:
                subtree_elements.add(element)
        return subtree_elements

    def _unmark_wrappers(self) -> None:
        """Clear the boilerplate flag on page wrappers, which hold the title or main element and most of the text."""
        char_counts = self._sizes(
            run for run in self.runs if not run.is_link and run.element.tag != "h1"
        )
        for element in reversed(self.elements[1:]):
            element.parent.holds_landmark |= element.holds_landmark
        for element in self.elements:
            if (
                element.holds_landmark
                and element.tag != "header"
                and 2 * char_counts[element] > char_counts[self.elements[0]]
            ):
                element.is_furniture = False

    def _protect_running_text(self, has_main_content: bool) -> None:
        """Exempt the article's headings, lists and tables from pruning, even if they repeat across pages."""
        nearest_container, char_counts = {}, Counter()
        for element in self.elements:
            nearest_container[element] = (
                element if element.is_container else nearest_container[element.parent]
            )
        for run in self._candidates:
            char_counts[nearest_container[run.element]] += (
                0 if run.is_link else len(run.text)
            )
        main_container = max(char_counts, key=char_counts.get, default=None)
        outer_containers = {
            nearest_container[element.parent or element]
            for element in self.elements
            if element.is_container
        }
        for element, container in nearest_container.items():
            is_body_text = (
                element.in_main
                or container not in outer_containers
                or (container is main_container and container.parent is not None)
            )
            if (
                is_body_text
                and not element.is_container
                and element.look == element.tag
            ):
                element.is_branch = False
        while has_main_content and main_container:
            main_container.is_branch, main_container = False, main_container.parent
