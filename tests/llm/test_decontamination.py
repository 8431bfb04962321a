from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from graphsync.llm import queries
from graphsync.llm.columns import PLAIN_WORD_PATTERN, tokenize_plain, split_plain_words
from graphsync.llm.decontamination import drop_contaminated, find_contamination
from graphsync.llm.expected import BENCHMARK_OVERLAP_SQL
from graphsync.llm.inverted_index import build_index
from tests.helpers import make_df, get_physical_plan, capture_writes
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    assert_agrees_with_sql,
    collect_row_counts,
    documents,
    generate_text,
)

BENCHMARK_SCHEMA = "item_id bigint, text string"
QUESTION = " ".join(f"q{n}" for n in range(20))
THIRTEEN_GRAM = QUESTION[: QUESTION.index(" q13")]
BENCHMARK_ITEMS = [
    (9, QUESTION),
    *[(10, QUESTION)] * 2,
    (2, "two words"),
    (3, "a a a"),
    (4, None),
    (5, "?"),
    (None, "one"),
]
ROWS = [
    *EDGE_CASE_ROWS,
    (1, f"{generate_text(1, 247)} {THIRTEEN_GRAM.upper()}"),
    (2, f"{THIRTEEN_GRAM}, {generate_text(2, 248)}"),
    (3, THIRTEEN_GRAM.removesuffix(" q12")),
    (4, "a a a a b a a"),
    (5, QUESTION.replace("q10", "other")),
    (107, QUESTION),
    (None, QUESTION),
    (None, QUESTION),
]


def reference_overlap(text):
    words = split_plain_words((text or "").encode())
    hits = set()
    item_ids = set()
    for item_id, item_text in BENCHMARK_ITEMS:
        item_words = split_plain_words((item_text or "").encode())
        size = min(len(item_words), 13)
        ngrams = {
            tuple(item_words[start : start + size])
            for start in range(len(item_words) - size + 1)
        } - {()}
        for start in (
            start
            for start in range(len(words))
            if tuple(words[start : start + size]) in ngrams
        ):
            hits.update(range(start, start + size))
            item_ids.add(item_id)
    return (
        len(words),
        len(hits),
        tuple(sorted(map(str, item_ids - {None}))),
        bool(hits) and 20 * len(hits) >= len(words),
    )


def test_overlap_matches_sliding_window_reference_without_python_udfs(
    spark, monkeypatch
):
    writes = capture_writes(monkeypatch)
    result = find_contamination(
        documents(spark, ROWS), make_df(spark, BENCHMARK_SCHEMA, BENCHMARK_ITEMS)
    )
    expected = Counter((key, *reference_overlap(text)) for key, text in ROWS)
    assert (
        collect_row_counts(
            result, "doc_id", "n_words", "n_hit", "items", "contaminated"
        )
        == expected
    )
    assert {(1, True), (2, False)} <= {(row[0], row[-1]) for row in expected}
    plans = [get_physical_plan(result), *(get_physical_plan(df) for _, df, _ in writes)]
    assert not re.search("Python|Pandas|InArrow|Cartesian|NestedLoop", "".join(plans))


def test_drops_only_contaminated_rows(spark):
    df = documents(spark, ROWS)
    clean_df = drop_contaminated(df, make_df(spark, BENCHMARK_SCHEMA, BENCHMARK_ITEMS))
    assert clean_df.columns == df.columns
    assert collect_row_counts(clean_df, "doc_id", "text") == Counter(
        row for row in ROWS if not reference_overlap(row[1])[-1]
    )


def test_tokenization_and_word_counts_match_word_pattern(spark):
    characters = [
        *map(chr, range(0x180)),
        *"\u2028\u212a\u3000\uffff\U0001f642\U0010ffff",
    ]
    rows = [
        (ord(character), character.join(["", "Ab", "", "9Z", ""]))
        for character in characters
    ]
    words = {
        key: tuple(re.findall(PLAIN_WORD_PATTERN, text.encode().lower().decode()))
        for key, text in rows
    }
    df = documents(spark, rows)
    assert collect_row_counts(df.select("doc_id", tokenize_plain("text"))) == Counter(
        words.items()
    )
    result = find_contamination(df, make_df(spark, BENCHMARK_SCHEMA, BENCHMARK_ITEMS))
    assert collect_row_counts(result, "doc_id", "n_words") == Counter(
        (key, len(tokens)) for key, tokens in words.items()
    )


@pytest.mark.parametrize("operator", [find_contamination, drop_contaminated])
def test_regexes_avoid_expensive_character_ranges(
    spark, monkeypatch, tmp_path, operator
):
    documents(spark, ROWS[-3:]).write.parquet(path := str(tmp_path / "documents"))
    writes = capture_writes(monkeypatch)
    result = operator(
        spark.read.parquet(path), make_df(spark, BENCHMARK_SCHEMA, BENCHMARK_ITEMS)
    )
    plans = [get_physical_plan(result), *(get_physical_plan(df) for _, df, _ in writes)]
    char_classes = set(re.findall(r"\[\^(.+?)\]", "".join(plans)))
    assert char_classes and not [
        char_class for char_class in char_classes if "-" in char_class
    ]


@pytest.mark.parametrize(
    ("rows", "items"),
    [([], BENCHMARK_ITEMS), (ROWS[-2:], [])],
    ids=["no documents", "no items"],
)
def test_empty_tables(spark, rows, items):
    result = find_contamination(
        documents(spark, rows), make_df(spark, BENCHMARK_SCHEMA, items)
    )
    assert collect_row_counts(result, "n_hit", "items", "contaminated") == Counter(
        [(0, (), False)] * len(rows)
    )


@pytest.mark.usefixtures("no_broadcast")
def test_proximity_search_without_broadcast(spark):
    rng, slop = random.Random(4), 2
    texts = {
        n: rng.choices("abcdef", weights=[30, 8, 5, 3, 2, 1], k=200) for n in range(20)
    }
    phrases = {tuple(rng.choices("abcdef", k=rng.randint(1, 6))) for _ in range(25)}
    frequency = Counter(word for words in texts.values() for word in words)

    expected = set()
    for (key, words), phrase in (
        (text, phrase) for text in texts.items() for phrase in phrases
    ):
        anchor = min(range(len(phrase)), key=lambda offset: frequency[phrase[offset]])
        positions = {
            term: [pos for pos, word in enumerate(words) if word == term]
            for term in phrase
        }
        for start in (pos - anchor for pos in positions[phrase[anchor]]):
            distances = (
                min((abs(pos - start - n) for pos in positions[term]), default=99)
                for n, term in enumerate(phrase)
            )
            expected.add((key, phrase, start, max(distances)))

    index = build_index(
        documents(spark, [(key, " ".join(words)) for key, words in texts.items()])
    )
    phrases_df = make_df(
        spark, "text string", [(" ".join(phrase),) for phrase in phrases]
    )
    result = index.search(
        phrases_df.selectExpr("split(text, ' ') AS words"), slop, max_broadcast_bytes=0
    )
    assert collect_row_counts(result, "key", "words", "start", "drift") == Counter(
        match for match in expected if match[-1] <= slop
    )


def test_benchmark_overlap_matches_sql(spark, marketplace):
    assert_agrees_with_sql(
        queries.benchmark_overlap(spark, marketplace),
        marketplace,
        BENCHMARK_OVERLAP_SQL,
    )
