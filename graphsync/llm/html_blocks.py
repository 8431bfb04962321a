"""Parse HTML into text blocks, each linked to its containing element. Malformed markup is tolerated."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

from graphsync.llm.html_marks import CONTENT_WORDS, extract_markers, extract_names

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements implicitly closed by any block-level start tag.
PARAGRAPH_TAGS = HEADING_TAGS | {"p"}
# Block-level elements, split into page layout and prose structure.
LAYOUT_TAGS = frozenset(
    "html body main article div center form fieldset nav aside header footer dialog menu td".split()
)
PROSE_TAGS = HEADING_TAGS | frozenset(
    """p pre blockquote address hgroup section ul ol li dl dt dd figure figcaption details summary
    table caption thead tbody tfoot tr th""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose text is excluded from the page's blocks.
IGNORED_TAGS = frozenset(
    "title script style noscript template svg canvas iframe object audio video button select textarea label".split()
)
# Maps a start tag to the open elements it implicitly closes.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "tbody": {"td", "th", "tr", "thead"},
}
TAG_START = re.compile("<[a-zA-Z/!?]")
# A numeric character reference outside the Unicode range, possibly too long for Python to convert to an int.
OVERSIZED_CHAR_REF = re.compile("&#[0-9]{20,};?")
HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(eq=False, slots=True)
class Element:
    """A block-level element. ``marks`` holds the marker words in its tag and ``names``; counts include descendants.

    A headline is an h1, or any other heading whose text appears in the page title.
    """

    tag: str
    names: tuple[str, ...]
    marks: frozenset[str]
    parent: Element | None
    n_blocks: int = 0
    n_chars: int = 0
    has_heading: bool = False
    has_headline: bool = False
    has_main: bool = False


@dataclass(slots=True)
class Block:
    """Text between two block boundaries or line breaks, with its link density (``link_share``)."""

    text: str
    link_share: float
    element: Element


def parse_blocks(html: str) -> tuple[list[Element], list[Block]]:
    """Return a page's elements and non-empty text blocks, both in document order."""
    # Drop a truncated trailing tag, as browsers do. Otherwise the parser would repeatedly rescan for its end.
    truncated_tag = TAG_START.search(html, html.rfind(">") + 1)
    parser = _BlockParser()
    parser.feed(
        OVERSIZED_CHAR_REF.sub(
            "\ufffd", html[: truncated_tag.start()] if truncated_tag else html
        )
    )
    parser.close()
    parser.end_block()
    title = " ".join("".join(parser.title).split())
    for block in parser.blocks:
        block.element.has_headline |= (
            block.element.tag == "h1"
            or block.element.tag in HEADING_TAGS
            and block.text in title
        )
    for element in reversed(parser.elements[1:]):
        parent = element.parent
        parent.n_blocks += element.n_blocks
        parent.n_chars += element.n_chars
        parent.has_heading |= element.has_heading or element.tag in HEADING_TAGS
        parent.has_headline |= element.has_headline
        parent.has_main |= element.has_main or element.tag == "main"
    return parser.elements, parser.blocks


class _OpenTag(NamedTuple):
    """A parser stack entry: the tag name, the current block-level element, and whether its text is ignored."""

    name: str
    element: Element
    unread: bool


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.elements = [Element("html", (), frozenset(), None)]
        self.blocks: list[Block] = []
        self.stack = [_OpenTag("", self.elements[0], False)]
        self.open: Counter[str] = Counter()
        self.pieces: list[str] = []
        self.linked: list[str] = []
        self.title: list[str] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID_TAGS:
            if tag in ("br", "hr") and not self.stack[-1].unread:
                self.end_block()
            return
        is_block = tag in PROSE_TAGS or tag in LAYOUT_TAGS
        if is_block and not any(
            self.open[name] for name in ("noscript", "template", "button", "object")
        ):
            while (
                current_tag := self.stack[-1].element.tag
            ) in PARAGRAPH_TAGS or current_tag in IMPLIED_END_TAGS.get(tag, ()):
                self.handle_endtag(current_tag)
        elif tag == "a":
            self.handle_endtag(tag)
        _, element, is_ignored = self.stack[-1]
        attributes = {name: value or "" for name, value in attrs}
        names = extract_names(tag, attributes, tag in HEADING_TAGS)
        if (
            is_block
            or names
            and self._is_between_blocks()
            and extract_markers(tag, names) - CONTENT_WORDS
        ):
            if not is_ignored:
                self.end_block()
            element = Element(
                tag if is_block else "div", names, extract_markers(tag, names), element
            )
            self.elements.append(element)
        self.stack.append(
            _OpenTag(
                tag,
                element,
                is_ignored
                or tag in IGNORED_TAGS
                or bool(attributes)
                and _is_hidden(tag, attributes),
            )
        )
        self.open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        while self.open[tag]:
            name, element, _ = self.stack[-1]
            if element is not self.stack[-2].element and not self.stack[-2].unread:
                self.end_block()
            self.stack.pop()
            self.open[name] -= 1
            if name == tag:
                break

    def handle_data(self, data: str) -> None:
        if self.stack[-1].name == "title":
            self.title.append(data)
        if not self.stack[-1].unread and (self.pieces or not data.isspace()):
            self.pieces.append(data)
            if self.open["a"]:
                self.linked.append(data)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do. The base class may raise on it."""
        return self.parse_bogus_comment(i)

    def end_block(self) -> None:
        if text := " ".join("".join(self.pieces).split()):
            element = self.stack[-1].element
            element.n_blocks += 1
            element.n_chars += len(text)
            self.blocks.append(
                Block(
                    text,
                    min(len(" ".join(" ".join(self.linked).split())) / len(text), 1),
                    element,
                )
            )
        self.pieces, self.linked = [], []

    def _is_between_blocks(self) -> bool:
        """Return whether the parser is between text blocks.

        An inline element marked as boilerplate is treated as a container here, but stays inline within prose or code.
        """
        tag = self.stack[-1].element.tag
        return (
            not self.pieces
            and not self.open["code"]
            and (tag == "section" or tag in LAYOUT_TAGS and tag != "td")
        )


def _is_hidden(tag: str, attributes: dict[str, str]) -> bool:
    """Return whether an element is hidden. ``html`` and ``body`` are exempt, since a script is expected to reveal them."""
    has_hidden_attr = "hidden" in attributes or attributes.get("aria-hidden") == "true"
    return tag not in ("html", "body") and (
        has_hidden_attr or bool(HIDDEN_STYLE.search(attributes.get("style", "")))
    )
