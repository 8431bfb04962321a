from __future__ import annotations

import re
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from graphsync.llm import queries
from graphsync.llm.columns import PLAIN_WORD_PATTERN
from graphsync.llm.expected import LICENSE_PHRASES_SQL
from graphsync.llm.license_texts import TEMPLATES
from graphsync.llm.licenses import LicenseScanner, scan_licenses
from graphsync.llm.suffix_automaton import SuffixAutomaton
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    assert_agrees_with_sql,
    collect_row_counts,
    documents,
    generate_text,
)

MIT = TEMPLATES[1][1].split()
short_text_strategy = st.text("abc", min_size=1, max_size=8)


@settings(derandomize=True, database=None, deadline=None)
@given(
    st.lists(short_text_strategy, min_size=1, max_size=4), st.text("abcd", max_size=20)
)
def test_matching_statistics_agree_with_brute_force(templates, text):
    automaton = SuffixAutomaton(templates)
    actual = {
        end: (length, set(automaton.places[state]))
        for end, length, state in automaton.matching_statistics(text)
    }
    expected = {}
    for end in range(1, len(text) + 1):
        for length in range(1, end + 1):
            ends = (
                (n, stop)
                for n, template in enumerate(templates)
                for stop in range(len(template) + 1)
            )
            if positions := {
                (n, stop)
                for n, stop in ends
                if templates[n][:stop].endswith(text[end - length : end])
            }:
                expected[end] = length, positions
    assert actual == expected


@settings(derandomize=True, database=None, deadline=None)
@given(
    st.sets(short_text_strategy, min_size=1, max_size=4), st.text("abc", max_size=30)
)
def test_finds_all_phrase_occurrences(phrases, text):
    scanner = LicenseScanner(
        [("long", "a b c a b c a a b")],
        [(phrase, " ".join(phrase)) for phrase in phrases],
    )
    expected = [
        (phrase, start)
        for phrase in phrases
        for start in range(len(text))
        if text.startswith(phrase, start)
    ]
    assert sorted(scanner.scan(" ".join(text).encode())[1]) == sorted(expected)


def spans(*parts: str) -> list[tuple]:
    return LicenseScanner().scan(" ".join(parts).encode())[2]


def test_reworded_license_matches_as_single_span():
    reworded = [*MIT[:20], "the", "kalo", *MIT[26:]]
    [(label, start, stop, first, last, coverage)] = spans(
        generate_text(1, 30), *reworded, generate_text(2, 9)
    )
    assert (label, start, first, stop - start) == (
        "mit",
        30,
        0,
        last - 4,
    ) and 0.9 < coverage < 1


def test_matches_each_copy_but_not_scattered_or_reordered_fragments():
    assert [span[-1] for span in spans(*MIT, *MIT)] == [1, 1]
    assert (
        spans(*MIT[:40], generate_text(1, 100), *MIT[40:])
        == spans(*MIT[60:], *MIT[30:60], *MIT[:30])
        == []
    )


def test_handles_edge_case_rows(spark):
    rows = [*EDGE_CASE_ROWS, (1, generate_text(1, 50_000) + " All Rights\nRESERVED")]
    result_df = scan_licenses(documents(spark, rows))
    n_words = [
        len(re.findall(PLAIN_WORD_PATTERN, (text or "").encode().lower().decode()))
        for _, text in rows
    ]
    expected = [
        (doc_id, n, (50_000,) if doc_id == 1 else (), "extra")
        for (doc_id, _), n in zip(rows, n_words)
    ]
    assert collect_row_counts(
        result_df, "doc_id", "n_words", "spans.start", "score"
    ) == Counter(expected)
    assert scan_licenses(documents(spark, [])).isEmpty()


def test_license_findings_query_matches_sql_and_adds_labels(spark, marketplace):
    findings_df = queries.license_findings(spark, marketplace)
    assert_agrees_with_sql(findings_df, marketplace, LICENSE_PHRASES_SQL)
    labels = set(collect_row_counts(findings_df, "base_labels", "labels", "score"))
    assert {
        ("", "", 0),
        ("", "mit", 1),
        ("", "apache-2.0", 1),
        ("cc-by", "cc-by,cc-by-nc", 1),
    } <= labels
