"""Marker words that identify main content and boilerplate in HTML tags, class names, ids, roles and labels."""

from __future__ import annotations

import re
from collections.abc import Mapping

BOILERPLATE_WORDS = frozenset(
    """nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar topbar masthead
    footer foot contentinfo copyright legal sidebar side aside rail widget complementary related recommended
    notice alert cookie cookies consent gdpr popup modal dialog disclaimer
    ad ads advert adverts advertisement advertising adsbygoogle banner promo sponsor sponsored
    form search login signup subscribe newsletter share sharing social byline meta tags
    comment comments commentlist reply replies respond responses discussion disqus""".split()
)
HEADER_WORDS = frozenset("header head".split())
CONTENT_WORDS = frozenset("article main content post entry story".split())
MARKER_WORDS = BOILERPLATE_WORDS | HEADER_WORDS | CONTENT_WORDS
# Headings that introduce a comments or related-articles section.
BOILERPLATE_HEADING = re.compile(
    r"\W*\d*\s*((reader )?comments?|responses|replies|leave a (comment|reply)|related (articles|posts|stories))[\W\d]*",
    re.IGNORECASE,
)

NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Names that do not describe the element itself: generated names, and modifiers like "has-sidebar" or "comments-open".
IGNORED_NAME = re.compile(
    r"(?<![^\W_])(?:[^\W_]*\d[a-z][^\W_]*|(?:has|with|no|tag|category)[-_]\S+|[a-z]+[-_](?:open|closed)\b)",
    re.IGNORECASE,
)
# Position prefixes and container suffixes concatenated with a marker word, as in "topnav" or "adbox".
AFFIX = re.compile(
    "^(?:top|bottom|left|right|main|site|page)|(?:box|bar|area|section|list|wrap|wrapper|container)$"
)
# A longer aria-label is treated as a free-text title and ignored, since it may contain arbitrary words.
MAX_LABEL_WORDS = 2


def extract_names(
    tag: str, attributes: Mapping[str, str], is_heading: bool = False
) -> tuple[str, ...]:
    """Return an element's identifying attribute values, class first, plus the tag name of a custom element.

    A heading's id and label are skipped because they repeat its text.
    """
    label = attributes.get("aria-label", "")
    names = (
        attributes.get("class"),
        not is_heading and attributes.get("id"),
        attributes.get("role"),
        attributes.get("itemprop"),
        not is_heading and len(label.split()) <= MAX_LABEL_WORDS and label,
        "-" in tag and tag,
    )
    return tuple(filter(None, names))


def extract_markers(tag: str, names: tuple[str, ...]) -> frozenset[str]:
    """Return the ``MARKER_WORDS`` found in an element's tag and names."""
    words = (
        [
            word.lower()
            for word in NAME_WORD.findall(IGNORED_NAME.sub(" ", " ".join(names)))
        ]
        if names
        else []
    )
    return MARKER_WORDS.intersection(
        [tag, *words, *(AFFIX.sub("", word) for word in words)]
    )
