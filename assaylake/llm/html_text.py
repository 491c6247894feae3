"""Main-content extraction from web pages using composite text density (Sun, Song and Liao, SIGIR 2011).

A node's density is its characters per tag, penalized by its link ratio. Its *density sum* is the total of its
children's densities. The *core* of a subtree is its block with the largest density sum, and the core of the whole page
is the *main core*. The minimum density on the path from the main core to the body is the threshold; subtrees that meet
it contribute their own cores, such as additional sections.

This implementation extends the published method:

- *Boilerplate*, which the markup identifies as a menu, an advert or similar, counts as link text and is never
  returned. Link-only lists are also excluded.
- An additional core must reach a fraction of the main core's density sum, since a line of small print is dense too.
  Within the block containing both the main core and its headline, a fraction of one paragraph's density is enough.
- The headline is added explicitly, as it is too short to be dense.
- A core or headline inside an ``article`` element is expanded to the outermost enclosing ``article``.
- If the headline's article has a dense body of its own, sections outside it that start with their own subheading,
  such as reader comments, are excluded.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, takewhile

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from assaylake.llm.documents import sanitize_text
from assaylake.llm.dom import BLOCK_TAGS, Element, Page, parse
from assaylake.llm.workers import prepare_executors

# Tags, ARIA roles and class or id keywords that identify boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments
    consent cookie cookies disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice pagination
    popup promo related replies reply share sharing sidebar signup social sponsor sponsored subscribe widget""".split()
)
# Keywords that mark a header as part of the article, and qualifiers after which words are ignored ("has-comments").
_ARTICLE_WORDS = frozenset("article entry post story".split())
_QUALIFIERS = frozenset("category has no tag with without".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_SUBHEADINGS = _HEADINGS - {"h1"}
_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")

_MIN_CORE_SHARE = 0.3
_MIN_PARAGRAPH_SHARE = 0.5
# As a page's link ratio approaches 0, the formula no longer distinguishes long blocks from short ones.
_MIN_LINK_SHARE = 0.1


@dataclass(slots=True, eq=False)
class _Node:
    """A DOM element with its subtree's statistics and ``core``, the subtree's block with the largest density sum."""

    element: Element
    parent: _Node | None
    article: _Node | None = None
    core: _Node | None = None
    has_headline: bool = False
    opens_with_subheading: bool = False
    in_main: bool = False
    in_code: bool = False
    is_furniture: bool = False
    is_link: bool = False
    own_chars: int = 0
    chars: int = 0
    link_chars: int = 0
    children: int = 0
    tags: int = 0
    link_tags: int = 0
    density: float = 0.0
    density_sum: float = 0.0


def composite_density(
    chars: int, tags: int, link_chars: int, link_tags: int, body_link_ratio: float
) -> float:
    """Compute characters per tag, scaled by a log factor that falls as links take up more characters and tags."""
    if not chars:
        return 0.0
    tags = max(tags, 1)
    link_weight = (
        chars / max(chars - link_chars, 1) * link_chars + body_link_ratio * chars
    )
    inverse_link_ratio = chars / max(link_chars, 1) * tags / max(link_tags, 1)
    return chars / tags * math.log(inverse_link_ratio, math.log(link_weight + math.e))


def extract(html: str) -> str:
    """Extract a page's main text as newline-separated blocks in document order, with whitespace collapsed and trimmed."""
    page = parse(html)
    nodes = _build_nodes(page)
    _mark_boilerplate(nodes)
    _compute_densities(nodes)
    content_nodes = _select_content_nodes(nodes)
    texts = (text for text in page.texts if nodes[text.element] in content_nodes)
    blocks = (
        "".join(text.content for text in line)
        for _, line in groupby(texts, lambda text: text.line)
    )
    return "\n".join(filter(None, (" ".join(block.split()) for block in blocks)))


def main_text(pages: DataFrame, html: str = "html") -> Column:
    """Return a column that applies ``extract`` to each page. It reads only the ``html`` column and never shuffles.

    Null, empty and boilerplate-only pages give an empty string. Malformed markup is parsed on a best-effort basis.
    When blocks tie on density sum, the outer or earlier one is the core. Identical pages give identical text.
    """
    prepare_executors(pages.sparkSession)
    return arrow_udf(_extract_batch, "string")(sanitize_text(pages[html]))


def _extract_batch(pages: pa.Array) -> pa.Array:
    return pa.array(list(map(extract, pages.to_pylist())), pa.string())


def _build_nodes(page: Page) -> list[_Node]:
    nodes: list[_Node] = []
    for element in page.elements:
        parent = nodes[element.parent] if nodes else None
        nodes.append(_Node(element, parent, has_headline=element.tag in ("h1", "main")))
    for text in page.texts:
        nodes[text.element].own_chars += len(" ".join(text.content.split()))
    for node in reversed(nodes):
        node.chars += node.own_chars
        if node.own_chars or node.element.tag in _SUBHEADINGS:
            node.opens_with_subheading = node.element.tag in _SUBHEADINGS
        if parent := node.parent:
            parent.chars += node.chars
            parent.children += 1
            parent.tags += node.tags + 1
            parent.has_headline |= node.has_headline
            if node.chars:
                parent.opens_with_subheading = node.opens_with_subheading
    return nodes


def _element_keywords(element: Element) -> set[str]:
    """Return the element's tag name and the identifying keywords in its class and id attributes."""
    keywords = {element.tag}
    # Skip heading ids, such as "related-work", because they only repeat the heading text.
    attribute_names = ("class",) if element.tag in _HEADINGS else ("class", "id")
    for name in " ".join(
        element.attributes.get(attribute) or "" for attribute in attribute_names
    ).split():
        keywords.update(
            takewhile(
                lambda word: word not in _QUALIFIERS,
                map(str.lower, _NAME_WORDS.findall(name)),
            )
        )
    return keywords


def _mark_boilerplate(nodes: list[_Node]) -> None:
    for node in nodes[1:]:
        (tag, attributes, _), parent = node.element, node.parent
        node.article = parent.article or (node if tag == "article" else None)
        node.in_main = tag == "main" or parent.in_main
        node.in_code = tag in ("code", "pre") or parent.in_code
        # In code blocks, classes such as "comment" are for syntax highlighting.
        keywords = {tag} if node.in_code else _element_keywords(node.element)
        is_explicit_boilerplate = (
            tag in _BOILERPLATE_TAGS or attributes.get("role") in _BOILERPLATE_ROLES
        )
        is_site_header = (
            "header" in keywords
            and not node.article
            and not node.in_main
            and keywords.isdisjoint(_ARTICLE_WORDS)
        )
        is_likely_boilerplate = (
            tag == "form"
            or is_site_header
            or not keywords.isdisjoint(_BOILERPLATE_WORDS)
        )
        # A form wrapping the whole page, or a layout container named "sidebar-left", is not boilerplate.
        wraps_content = node.has_headline and (
            tag == "main" or 2 * node.chars > nodes[0].chars
        )
        node.is_furniture = (
            parent.is_furniture
            or is_explicit_boilerplate
            or (is_likely_boilerplate and not wraps_content)
        )
        node.is_link = (
            parent.is_link or (tag == "a" and "href" in attributes) or node.is_furniture
        )


def _compute_densities(nodes: list[_Node]) -> None:
    link_chars = sum(node.own_chars for node in nodes if node.is_link)
    body_link_ratio = max(link_chars / max(nodes[0].chars, 1), _MIN_LINK_SHARE)
    for node in reversed(nodes):
        own_link_chars = node.own_chars * node.is_link
        node.link_chars += own_link_chars
        node.density = composite_density(
            node.chars, node.tags, node.link_chars, node.link_tags, body_link_ratio
        )
        # Text directly inside a node counts as an additional child.
        node.density_sum += composite_density(
            node.own_chars, 0, own_link_chars, 0, body_link_ratio
        )
        if node.element.tag in BLOCK_TAGS and not node.is_furniture:
            node.core = _max_by_density_sum(node, node.core)
        if parent := node.parent:
            parent.link_chars += node.link_chars
            parent.link_tags += node.link_tags + node.is_link
            parent.density_sum += node.density
            parent.core = _max_by_density_sum(node.core, parent.core)


def _max_by_density_sum(preferred: _Node | None, other: _Node | None) -> _Node | None:
    return (
        other
        if other and (not preferred or other.density_sum > preferred.density_sum)
        else preferred
    )


def _path_to_body(node: _Node | None) -> Iterator[_Node]:
    while node:
        yield node
        node = node.parent


def _find_headline(nodes: list[_Node], main_core: _Node) -> _Node | None:
    """Find the last headline up to the end of the main core, falling back to the first later one in an ``article``."""
    end = nodes.index(main_core) + main_core.tags + 1
    candidates = [
        *reversed(nodes[:end]),
        *(node for node in nodes[end:] if node.article and not main_core.article),
    ]
    return next(
        (
            node
            for node in candidates
            if node.element.tag == "h1" and node.link_chars < node.chars
        ),
        None,
    )


def _find_content_cores(
    nodes: list[_Node], main_core: _Node, headline: _Node | None
) -> set[_Node]:
    """Return the main core and the cores of other subtrees that meet the minimum density on its path to the body."""
    path = set(_path_to_body(main_core))
    threshold = min(node.density for node in path)
    common_ancestor = next(
        (node for node in _path_to_body(headline) if node in path and node.parent), None
    )
    default_min_sum = _MIN_CORE_SHARE * main_core.density_sum
    relaxed_min_sum = min(
        default_min_sum,
        _MIN_PARAGRAPH_SHARE * main_core.density_sum / max(main_core.children, 1),
    )

    min_sums, cores = {None: default_min_sum}, set()
    for node in nodes:
        if node.parent in min_sums and node.density >= threshold and node.core:
            min_sums[node] = (
                relaxed_min_sum if node is common_ancestor else min_sums[node.parent]
            )
            if node.core.density_sum >= min_sums[node]:
                cores.add(node.core)
    return cores


def _find_side_sections(
    nodes: list[_Node], main_core: _Node, cores: set[_Node], article: _Node
) -> set[_Node]:
    """Return the cores outside ``article`` that fall under their own subheading.

    Returns an empty set if the article may contain only a title and lead paragraph.
    """
    article_cores = {core for core in cores if core.article is article}
    is_dense = any(
        core.density_sum >= _MIN_CORE_SHARE * main_core.density_sum
        for core in article_cores
    )
    max_paragraph_chars = max(
        node.own_chars for node in nodes if node.article is article
    )
    if not is_dense or 2 * max_paragraph_chars > article.chars - article.link_chars:
        return set()
    article_path = set(_path_to_body(article))
    side_nodes = set()
    for node in nodes:
        if node.parent in side_nodes or (
            node.opens_with_subheading
            and node.parent in article_path
            and node not in article_path
        ):
            side_nodes.add(node)
    return (cores - article_cores) & side_nodes


def _select_content_nodes(nodes: list[_Node]) -> set[_Node]:
    main_core = nodes[0].core
    headline = _find_headline(nodes, main_core)
    cores = _find_content_cores(nodes, main_core, headline)
    if headline and headline.article:
        cores = {headline} | (
            cores - _find_side_sections(nodes, main_core, cores, headline.article)
        )
    content_nodes = {core.article or core for core in cores}
    if headline and not any(core.has_headline for core in content_nodes):
        content_nodes.add(headline)
    for node in nodes:
        is_link_list = (
            node.element.tag in BLOCK_TAGS
            and node.link_tags > 2
            and node.link_chars > 0.9 * node.chars
        )
        if node.parent in content_nodes and not node.is_furniture and not is_link_list:
            content_nodes.add(node)
    return content_nodes
