"""Tests for main-text extraction from HTML. All test pages are synthetic."""

from __future__ import annotations

import html
import re

import pytest

from graphsync.llm import queries
from graphsync.llm.html_extraction import extract_main_text, main_text
from tests.helpers import make_df
from tests.llm.samples import collect_row_counts, generate_text


def sentences(seed: int, n_words: int) -> str:
    return " ".join(generate_text(seed, n_words).split())


BLOCKS = [
    "A headline",
    sentences(1, 60),
    "Short",
    "A subheading",
    "first item",
    "second",
    sentences(2, 45),
]
BODY = "<p>{1}</p><p>{2}<h2>{3}</h2><ul><li>{4}<li>{5}</ul><p>{6}</p>".format(*BLOCKS)
HEADLINE = f"<h1>{BLOCKS[0]}</h1>"
MENU = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">Section {n}</a></li>' for n in range(9))
    + "</ul>"
)
NOTICE = sentences(3, 25)
TEASER = sentences(4, 30)
LONG = sentences(5, 400)


def comments(attrs: str, n_words: int) -> str:
    return "".join(
        f"<div {attrs}><div>reader {n}</div><p>{sentences(n, n_words)}</p></div>"
        for n in range(6)
    )


LAYOUTS = {
    "semantic": f"""<header><h1>The site</h1><p>{NOTICE}</p></header><nav>{MENU}</nav><main><article>
        <header>{HEADLINE}</header>{BODY}<aside><p>{LONG}</p></aside><article><p>{LONG}</p></article></article>
        <section id="comments">{comments("", 200)}</section></main><footer><p>{LONG}</p></footer>""",
    "named boxes": f"""<div class="page with-sidebar"><div id="topMenu">{MENU}</div>
        <div class="cookie-notice">{NOTICE}</div><div class="post">{HEADLINE}<div class="post-text">{BODY}
        <div class="ad">{TEASER}</div></div></div></div><div class="sidebar"><p>{TEASER}</p></div>""",
    "nameless boxes": f"""<div>{MENU}</div><div><p>{NOTICE}</p></div><div>{HEADLINE}{BODY}</div>
        <div><h3>More</h3><p>{TEASER}</p></div><div>{comments("", 40)}</div><div>{NOTICE}</div>""",
    "meaningless names": f"""<div class="x1">{MENU}</div><div class="x2"><div class="x3">{HEADLINE}{BODY}</div>
        <div class="x4">{comments('class="x5"', 40)}</div></div><div class="x6"><p>{NOTICE}</p></div>""",
    "headline outside": f"""<div class="x1">{MENU}</div><div class="x2">{HEADLINE}<div class="x3">{BODY}</div>
        <div class="x4">{comments('class="x5"', 40)}</div></div><div class="x6"><p>{NOTICE}</p></div>""",
    "grid": f"""<div class="row has-sidebar"><div class="col-8 c-3ad9f">{HEADLINE}{BODY}</div>
        <div class="col-4"><p>{TEASER}</p><p>{NOTICE}</p></div></div><footer>{LONG}</footer>""",
    "site name on top": f"""<div id="x1"><h1>Site</h1></div><div id="x2"><p>{TEASER} {NOTICE}</p></div>
        <div id="x3"><h2>{BLOCKS[0]}</h2>{BODY}</div>""",
    "announced comments": f"<div>{HEADLINE}{BODY}<div><h3>2 Comments</h3><p>{LONG}</p><p>{LONG}</p></div></div>",
    "table": f"<table><tr><td>{MENU}<td>{HEADLINE}{BODY}<td><p>{TEASER}<tr><td>{NOTICE}</table>",
    "inside a form": f"<form><div>{MENU}</div><div>{HEADLINE}{BODY}</div><label>{NOTICE}</label></form>",
    "bare": f"{MENU}{HEADLINE}{BODY}<form><p>{NOTICE}</p></form><div hidden>{LONG}</div>",
    "one class, told apart by id": f"""<div class="box" id="header">{NOTICE}</div>
        <div class="box" id="content">{HEADLINE}{BODY}</div><div class="box" id="comments"><p>{LONG}</p></div>""",
    "one class, told apart by role": f"""<div class="col">{HEADLINE}{BODY}</div>
        <div class="col" role="complementary"><p>{TEASER}</p><p>{NOTICE}</p></div>""",
    "anchored headings": "<article>"
    + HEADLINE
    + BODY.replace("<h2>", '<h2 id="side-effects">')
    + "</article>",
    "inline furniture": f"""<article>{HEADLINE}<span class="byline">By a writer, today.</span>{BODY}
        <ins class="adsbygoogle">{TEASER}</ins><small class="copyright">{NOTICE}</small></article>""",
    "custom elements": f"""<site-header>{NOTICE}</site-header><cookie-banner><p>{TEASER}</p></cookie-banner>
        {HEADLINE}{BODY}<comment-list><p>{LONG}</p></comment-list><site-footer><p>{NOTICE}</p></site-footer>""",
    "labelled boxes": f"""<article>{HEADLINE}{BODY}<div aria-label="Advertisement"><p>{TEASER}</p></div>
        <section aria-label="Comments"><p>{LONG}</p></section></article>""",
    "comments under a heading": f"""<article>{HEADLINE}{BODY}<h3>6 comments</h3>{comments("", 40)}
        <p>{TEASER}</p></article>""",
    "open for comments": f'<nav>{MENU}</nav><section class="post comments-open">{HEADLINE}{BODY}</section>',
    "article in an article": f"<article><nav>{MENU}</nav><article>{HEADLINE}{BODY}</article></article>",
    "site header inside main": f"""<div id="main"><header><p>{NOTICE}</p></header>{HEADLINE}{BODY}
        <footer>{TEASER}</footer></div>""",
    "run-together names": f"""<div class="topnav"><p>{NOTICE}</p></div><div>{HEADLINE}{BODY}
        <div class="adbox">{TEASER}</div><div id="commentsection"><p>{LONG}</p></div></div>""",
}


def extract_text(page: str) -> str:
    return main_text(page.encode())[0]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    head = f"<head><title>{BLOCKS[0]} | Site</title><script>x = '<p>';</script></head>"
    page = f"<html>{head}<body>{LAYOUTS[layout]}</body></html>"
    assert extract_text(page).split("\n") == BLOCKS


def test_punctuation_breaks_tie_between_equal_length_containers():
    keywords = re.sub("[.,]", "", LONG)
    assert (
        extract_text(f'<div class="a">{keywords}</div><div class="b">{LONG}</div>')
        == LONG
    )


def test_extraction_resumes_after_related_posts_section():
    page = f"<article>{HEADLINE}<p>{LONG}</p><h3>Related posts</h3><p>{TEASER}</p><h2>Next</h2><p>{NOTICE}</p>"
    assert extract_text(page).split("\n") == [BLOCKS[0], LONG, "Next", NOTICE]


def test_ignores_boilerplate_classes_inside_prose_and_code():
    page = f"""<article><p><span class="notice">Note:</span> {LONG}</p><div>An <b class="ad">ad</b> sells.</div>
        <div><code><span class="comment"># why</span> x = 1</code></div></article>"""
    assert extract_text(page).split("\n") == [
        f"Note: {LONG}",
        "An ad sells.",
        "# why x = 1",
    ]


def test_extracts_all_individually_wrapped_paragraphs():
    wrapped = "".join(f'<div class="w"><p>{block}</p></div>' for block in BLOCKS)
    assert (
        extract_text(f"<div>{wrapped}</div><div>{NOTICE}</div>").split("\n") == BLOCKS
    )


@pytest.mark.parametrize(
    ("markup", "expected"),
    [
        (
            "<p> a &amp;\n\t b&nbsp;&#233;&#x1F642; &lt;p&gt; </p>",
            "a & b é\U0001f642 <p>",
        ),
        (
            "<p>un<b>bro</b>ken <a href=x>link</a> text<br>next<!-- <p>no --></p>",
            "unbroken link text\nnext",
        ),
        ("<p><b>never closed<p>two</i></div></p><![odd[ x ]]>", "never closed\ntwo"),
        ("<nav>only a menu</nav><footer>and a footer.</footer>", ""),
        ("no markup at all", "no markup at all"),
        ("<div>" * 20_000 + "deep", "deep"),
        ("<p>&#" + "1" * 5_000 + "; cut" + "<a " * 100_000, "\ufffd cut"),
    ],
    ids=["references", "inline", "broken", "furniture", "plain", "deep", "hostile"],
)
def test_handles_markup_edge_cases(markup, expected):
    assert extract_text(markup) == expected


def test_handles_edge_case_rows(spark):
    long_page = "<article>" + f"<p>{LONG}</p>" * 2_000
    rows = [
        (1, None, "old"),
        (None, "", None),
        (2, "<p>x</p>", "old"),
        (2, "<p>x</p>", "old"),
        (3, long_page, "old"),
    ]
    pages_df = make_df(spark, "page_id bigint, html string, text string", rows)
    expected = {
        (1, ""): 1,
        (None, ""): 1,
        (2, "x"): 2,
        (3, "\n".join([LONG] * 2_000)): 1,
    }
    assert (
        collect_row_counts(extract_main_text(pages_df), "page_id", "text") == expected
    )
    assert extract_main_text(pages_df.limit(0)).isEmpty()


def test_page_texts_query_returns_article_text(spark, marketplace):
    def parse_article(page: str) -> str:
        blocks = re.split(
            "</?(?:h1|p|br)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        texts = (
            " ".join(html.unescape(block.replace("<b>", "")).split())
            for block in blocks
        )
        return "\n".join(filter(None, texts))

    pages = spark.read.parquet(f"{marketplace}/pages.parquet").collect()
    expected = {
        (
            page.page_id,
            page.url,
            parse_article(page.html),
            len(parse_article(page.html)),
        ): 1
        for page in pages
    }
    assert (
        collect_row_counts(
            queries.page_texts(spark, marketplace), "page_id", "url", "text", "n_chars"
        )
        == expected
    )
