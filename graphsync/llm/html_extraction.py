"""Main-text extraction using tag-path ratios (based on Wu et al., CIKM 2013).

An article's blocks share a few root-to-leaf tag paths that contain long, punctuated text. Text length
and punctuation counts are therefore aggregated per path and converted to ratios. Each ratio is smoothed
over the path tree, so headings and lists inherit the score of the surrounding paragraphs. The two ratios
are then combined, and paths that score close to the page's maximum are classified as content.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from graphsync.llm.columns import apply_text_udf, with_struct_fields
from graphsync.llm.html_blocks import (
    HEADING_TAGS,
    LAYOUT_TAGS,
    Block,
    Element,
    parse_blocks,
)
from graphsync.llm.html_marks import (
    CONTENT_WORDS,
    BOILERPLATE_HEADING,
    BOILERPLATE_WORDS,
    HEADER_WORDS,
)

PUNCTUATION = re.compile("[.,;:!?…。，、；：！？،؟।]")

# Sums are divided by this root of the block count, so many paragraphs outscore one but many short fragments do not.
BLOCKS_ROOT = 4
# Weight multiplier for a path inside an element marked as content, applied again if it is near the page's headline.
BOOST = 3.0
# Fraction of a ratio that smoothing propagates into a nested container.
NESTING_DECAY = 0.85
MAX_LINK_DENSITY = 0.8
# Minimum length of the lead paragraph. A shorter block after the headline may be a byline.
MIN_LEAD_CHARS = 60


@dataclass(eq=False, slots=True)
class Path:
    """A tag path with statistics aggregated over its blocks. ``n_records`` counts its multi-block containers."""

    tag: str
    parent: Path | None
    is_furniture: bool = False
    in_content: bool = False
    article: Path | None = None
    has_headline: bool = False
    n_elements: int = 0
    n_records: int = 0
    n_blocks: int = 0
    n_chars: int = 0
    n_linked: float = 0
    n_marks: float = 0

    @property
    def is_headline(self) -> bool:
        return self.has_headline and self.tag in HEADING_TAGS


def extract_main_text(
    pages: DataFrame, html: str = "html", threshold: float = 0.8
) -> DataFrame:
    """Add each page's main ``text``, total block count (``n_blocks``) and retained block count (``n_kept_blocks``).

    A path is content if its combined score is at least ``threshold`` times the page's maximum, so tied
    paths are all kept. Blocks are joined with newlines in document order, with character references decoded
    and whitespace collapsed. A null page, or one without content, yields an empty string. Each page is
    parsed in full and independently, so duplicate rows are preserved and empty input gives an empty result.
    The new columns overwrite existing columns of the same names; all other columns pass through.
    """
    schema = "text string, n_blocks bigint, n_kept_blocks bigint"
    return with_struct_fields(
        pages, apply_text_udf(partial(main_text, threshold=threshold), schema, html)
    )


def main_text(html: bytes, threshold: float = 0.8) -> tuple[str, int, int]:
    """Return the main text, block count and retained block count of a single page. See ``extract_main_text``."""
    elements, blocks = parse_blocks(html.decode("utf-8-sig", errors="replace"))
    path_by_element = _aggregate_by_path(elements, blocks)
    scopes = _resolve_scopes(list(dict.fromkeys(path_by_element.values())))
    weights = _compute_path_weights(
        scopes, _find_lead_scope(blocks, path_by_element, scopes)
    )
    length_ratios = _smooth_ratios(
        {
            path: weight * (path.n_chars - path.n_linked)
            for path, weight in weights.items()
        },
        scopes,
    )
    punctuation_ratios = _smooth_ratios(
        {path: weight * (path.n_marks + 1) for path, weight in weights.items()}, scopes
    )
    scores = {
        path: math.sqrt(length_ratios[path] * punctuation_ratios[path])
        for path in weights
    }
    min_score = threshold * max(scores.values(), default=0) or math.inf
    content_texts = [
        block.text
        for block in blocks
        if scores.get(path_by_element[block.element], 0) >= min_score
    ]
    return "\n".join(content_texts), len(blocks), len(content_texts)


def _aggregate_by_path(
    elements: list[Element], blocks: list[Block]
) -> dict[Element, Path]:
    """Each element's path. A step is a tag, its class and its marks; nameless boxes of several blocks stand alone."""
    root = elements[0]
    boilerplate = _find_boilerplate_containers(blocks) | _find_boilerplate_sections(
        elements, blocks
    )
    path_by_element = {root: Path(root.tag, None, n_elements=1)}
    path_by_key = {}
    for element in elements[1:]:
        parent = path_by_element[element.parent]
        is_container = element.n_blocks > 1 and (
            element.tag in LAYOUT_TAGS or element.tag in ("ul", "ol")
        )
        discriminator = (
            element
            if is_container
            and not element.names
            or element.tag == "header"
            or element in boilerplate
            else None
        )
        path_key = parent, element.tag, element.names[:1], element.marks, discriminator
        if path_key not in path_by_key:
            path_by_key[path_key] = _create_path(element, parent, root)
            path_by_key[path_key].is_furniture |= element in boilerplate
        path = path_by_element[element] = path_by_key[path_key]
        path.n_elements += element.n_blocks > 0
        path.n_records += element.n_blocks > 1 and (
            element.tag in LAYOUT_TAGS or element.tag == "li"
        )
        path.has_headline |= element.has_headline
    for block in blocks:
        path = path_by_element[block.element]
        path.n_blocks += 1
        path.n_chars += len(block.text)
        path.n_linked += block.link_share * len(block.text)
        path.n_marks += (1 - block.link_share) * len(PUNCTUATION.findall(block.text))
    return path_by_element


def _find_boilerplate_containers(blocks: list[Block]) -> set[Element]:
    """Return the containers that start with a boilerplate heading such as "3 comments"."""
    containers, visited = set(), set()
    for block in blocks:
        container = block.element.parent
        if (
            block.element.tag in HEADING_TAGS
            and not container.has_headline
            and container not in visited
            and container.tag != "body"
        ):
            if BOILERPLATE_HEADING.fullmatch(block.text):
                containers.add(container)
        element = block.element
        while element and element not in visited:
            visited.add(element)
            element = element.parent
    return containers


def _find_boilerplate_sections(
    elements: list[Element], blocks: list[Block]
) -> set[Element]:
    """Return boilerplate headings and their following siblings, up to the next heading of equal or higher rank."""
    headings = (
        block
        for block in blocks
        if block.element.tag in HEADING_TAGS and not block.element.has_headline
    )
    boilerplate_headings = {
        block.element for block in headings if BOILERPLATE_HEADING.fullmatch(block.text)
    }
    section_elements = set()
    heading_tag_by_parent = {}
    for element in elements if boilerplate_headings else ():
        if element in boilerplate_headings:
            heading_tag_by_parent[element.parent] = element.tag
        elif (
            element.has_headline
            or element.tag in HEADING_TAGS
            and element.tag <= heading_tag_by_parent.get(element.parent, "")
        ):
            heading_tag_by_parent.pop(element.parent, None)
        if element.parent in heading_tag_by_parent:
            section_elements.add(element)
    return section_elements


def _create_path(element: Element, parent: Path, root: Element) -> Path:
    tag, markers = element.tag, element.marks
    # Names such as "sidebar-right" also appear on wrappers of the whole article, and some sites wrap a page in a form.
    contains_article = element.has_headline and (
        tag == "article" or 2 * element.n_chars > root.n_chars and element.n_blocks > 2
    )
    is_wrapper = (
        tag in ("html", "body", "main")
        or element.has_main
        or contains_article
        and tag in ("article", "div", "form")
    )
    is_content_header = parent.in_content and (
        tag != "header" or element.has_heading or parent.article is not None
    )
    has_boilerplate_marker = (
        markers & BOILERPLATE_WORDS or markers & HEADER_WORDS and not is_content_header
    )
    # Treat a nested article as a comment on the outer one.
    is_comment = tag == "article" and parent.article is not None
    path = Path(
        tag,
        parent,
        parent.is_furniture
        or bool(has_boilerplate_marker or is_comment)
        and not is_wrapper,
    )
    path.in_content = (
        parent.in_content
        or tag not in ("html", "body")
        and bool(markers & CONTENT_WORDS)
    )
    path.article = parent.article or (path if tag == "article" else None)
    return path


def _resolve_scopes(paths: list[Path]) -> dict[Path, Path]:
    """Map each path to its scope: the enclosing article, or else the nearest layout container.

    A layout element does not count as a container if it is repeated or wraps a single block among paragraphs.
    """
    scopes = {paths[0]: paths[0]}
    paragraph_parents = {
        path.parent for path in paths if path.tag == "p" and path.n_blocks
    }
    for path in paths[1:]:
        parent_scope = scopes[path.parent]
        wraps_single_block = not path.n_records and not paragraph_parents.isdisjoint(
            (path.parent, parent_scope)
        )
        is_container = (
            path.tag in LAYOUT_TAGS
            and path.n_elements <= path.parent.n_elements
            and not wraps_single_block
        )
        scopes[path] = path.article or (path if is_container else parent_scope)
    return scopes


def _is_content_candidate(path: Path) -> bool:
    return not path.is_furniture and (
        path.tag in HEADING_TAGS or path.n_linked <= MAX_LINK_DENSITY * path.n_chars
    )


def _find_lead_scope(
    blocks: list[Block], path_by_element: dict[Element, Path], scopes: dict[Path, Path]
) -> Path | None:
    """Return the scope of the lead paragraph, which follows the page's longest headline."""
    candidates = [
        (len(block.text), path)
        for block in blocks
        if _is_content_candidate(path := path_by_element[block.element])
    ]
    headline_indices = [i for i, (_, path) in enumerate(candidates) if path.is_headline]
    headline_idx = max(
        headline_indices, key=lambda i: candidates[i][0], default=len(candidates)
    )
    for n_chars, path in candidates[headline_idx + 1 :]:
        if (
            n_chars >= MIN_LEAD_CHARS
            or path.tag == "p"
            and scopes[path] is scopes[candidates[headline_idx][1]]
        ):
            return scopes[path]
    return None


def _compute_path_weights(
    scopes: dict[Path, Path], lead_scope: Path | None
) -> dict[Path, float]:
    """Compute the weight that converts each candidate path's sums to ratios.

    Repeated records, such as comments, are averaged so that they count as one.
    """
    record_counts, weights = {}, {}
    for path, scope in scopes.items():
        record_counts[path] = max(path.n_records, record_counts.get(path.parent, 1))
        if path.n_blocks and _is_content_candidate(path):
            is_near_headline = (
                scope is lead_scope
                or scope.has_headline
                and scope.tag not in ("html", "body")
            )
            n_records = min(record_counts[path], path.n_blocks)
            divisor = n_records * (path.n_blocks / n_records) ** (1 / BLOCKS_ROOT)
            weights[path] = BOOST ** (path.in_content + is_near_headline) / divisor
    return weights


def _smooth_ratios(
    ratios: dict[Path, float], scopes: dict[Path, Path]
) -> dict[Path, float]:
    """Raise each path's ratio to the maximum in its scope or any enclosing scope, decayed once per nesting level."""
    smoothed = dict.fromkeys(scopes, 0.0)
    for path, ratio in ratios.items():
        smoothed[scopes[path]] = max(smoothed[scopes[path]], ratio)
    max_child_ratios = dict.fromkeys(scopes, 0.0)
    for path, scope in scopes.items():
        if path.parent:
            max_child_ratios[path.parent] = max(
                max_child_ratios[path.parent], smoothed[path]
            )
            smoothed[path] = max(
                smoothed[path],
                smoothed[path.parent] * (NESTING_DECAY if scope is path else 1),
            )
    # A headline is often a sibling of the container that holds the text.
    return {
        path: max(
            smoothed[path], max_child_ratios[scopes[path]] if path.is_headline else 0
        )
        for path in ratios
    }
