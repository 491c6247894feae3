"""Lenient HTML parser for visible elements and text nodes. The tree is stored flat, so any nesting depth is safe."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable
from html.parser import HTMLParser
from typing import NamedTuple

# HTML tag groups: void (no end tag), non-content (text is not rendered) and block (starts a new line).
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_CONTENT_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea title video".split()
)
BLOCK_TAGS = frozenset(
    """address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p pre section summary table tbody td
    tfoot th thead tr ul""".split()
)
# The root element represents these tags, even when they are misplaced or omitted.
_DOCUMENT_TAGS = ("html", "head", "body")
# A start tag implicitly closes the nearest open element in the first tuple, unless one in the second is nearer.
_IMPLIED_END_TAGS = {
    "a": (("a",), ()),
    "li": (("li",), ("ul", "ol", "menu")),
    "dt": (("dt", "dd"), ("dl",)),
    "dd": (("dt", "dd"), ("dl",)),
    "tr": (("tr",), ("table",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
}
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Python raises an error on integers with thousands of digits, which would not be valid code points anyway.
_OVERLONG_CHAR_REF = re.compile(r"&#\d{64,};?")


class Element(NamedTuple):
    tag: str
    attributes: dict[str, str | None]
    parent: int


class Text(NamedTuple):
    """A decoded text node directly inside ``element``. Nodes with the same ``line`` belong to the same block."""

    content: str
    element: int
    line: int


class Page(NamedTuple):
    """A parsed page. Both lists are in document order, so parents precede their children. Element 0 is the body."""

    elements: list[Element]
    texts: list[Text]


def parse(html: str) -> Page:
    builder = _PageBuilder()
    builder.feed(_OVERLONG_CHAR_REF.sub("\N{REPLACEMENT CHARACTER}", html))
    builder.close()
    return builder.page


class _PageBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.page = Page([Element("body", {}, 0)], [])
        # Stack of open (tag, element index) pairs. The index is None for hidden elements.
        self._open: list[tuple[str, int | None]] = [("body", 0)]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._line = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _DOCUMENT_TAGS:
            return
        tags_to_close, scope_tags = _IMPLIED_END_TAGS.get(tag, ((), ()))
        if tags_to_close and self._nearest(tags_to_close) > self._nearest(scope_tags):
            self._close_to(self._nearest(tags_to_close))
        if tag in BLOCK_TAGS and self._open[-1][1] is not None:
            self._line += 1
            if tag != "br":
                self.handle_endtag("p")

        attributes = dict(attrs)
        parent = self._open[-1][1]
        element_index = None
        is_hidden = (
            tag in _NON_CONTENT_TAGS
            or "hidden" in attributes
            or _HIDDEN_STYLE.search(attributes.get("style") or "")
        )
        if parent is not None and not is_hidden:
            element_index = len(self.page.elements)
            self.page.elements.append(Element(tag, attributes, parent))
        if tag not in _VOID_TAGS:
            self._depths[tag].append(len(self._open))
            self._open.append((tag, element_index))

    def handle_endtag(self, tag: str) -> None:
        if depths := self._depths.get(tag):
            self._close_to(depths[-1])

    def handle_data(self, data: str) -> None:
        if (element_index := self._open[-1][1]) is not None:
            self.page.texts.append(Text(data, element_index, self._line))

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        """Treat ``<![`` as the start of a comment, as browsers do. Some ``HTMLParser`` versions raise instead."""
        return self.parse_bogus_comment(i)

    def _nearest(self, tags: Iterable[str]) -> int:
        return max(
            (self._depths[tag][-1] for tag in tags if self._depths[tag]), default=0
        )

    def _close_to(self, depth: int) -> None:
        while len(self._open) > depth:
            tag, element_index = self._open.pop()
            self._depths[tag].pop()
            self._line += tag in BLOCK_TAGS and element_index is not None
