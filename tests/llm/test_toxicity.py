"""Tests for toxicity scoring. The insults and their misspellings are synthetic test data."""

from __future__ import annotations

import random
import zlib
from collections import Counter
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from graphsync.llm import fuzzy_lexicon, queries
from graphsync.llm.fuzzy_lexicon import Lexicon, allowed_edits
from graphsync.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model
from tests.helpers import make_df
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    collect_row_counts,
    documents,
    count_held_out_outcomes,
    generate_text,
)

LABEL_SCHEMA = "doc_id bigint, label int"


@cache
def distance(one: str, other: str) -> int:
    if not one or not other:
        return len(one + other)
    substitution_cost = distance(one[1:], other[1:]) + (one[0] != other[0])
    costs = [
        substitution_cost,
        distance(one[1:], other) + 1,
        distance(one, other[1:]) + 1,
    ]
    is_transposed = len(one) > 1 and one[:2] == other[1::-1]
    return min(*costs, distance(one[2:], other[2:]) + 1 if is_transposed else 99)


@settings(derandomize=True, database=None, deadline=None, max_examples=200)
@given(
    st.sets(st.text("ab", min_size=3, max_size=10), max_size=5),
    st.lists(st.text("abc", max_size=11), max_size=30),
)
def test_fuzzy_matches_agree_with_brute_force_edit_distance(
    term_suffixes, word_suffixes
):
    lexicon = Lexicon(terms := [f"x{suffix}" for suffix in term_suffixes])
    for word in (
        f"x{suffix}"
        for suffix in [*word_suffixes, *(suffix[1:] + "c" for suffix in term_suffixes)]
    ):
        distances = [(distance(word[1:], term[1:]), term) for term in terms]
        candidates = [
            (edits, term) for edits, term in distances if edits <= allowed_edits(term)
        ]
        assert lexicon.match(word) == min(candidates, default=None)


def test_lexicon_handles_stems_leetspeak_and_allowlisted_words(monkeypatch):
    monkeypatch.setattr(fuzzy_lexicon, "MAX_MOVES", 5)
    lexicon = Lexicon(["loser", "idiot*", "scum"], innocent=["lover"])
    words = [
        "l0s3r",
        "lsoer",
        "idiotic",
        "idiot",
        "$cum",
        "lover",
        "closer",
        "scam",
        "idio",
    ]
    assert [lexicon.match(word) for word in words] == [
        *((0, "loser"), (1, "loser"), (0, "idiot*"), (0, "idiot*"), (0, "scum")),
        *[None] * 4,
    ]


def test_long_stem_allows_one_edit():
    lexicon = Lexicon(["grumb*", "zorc*"], innocent=["gramble"])
    assert {
        lexicon.match(word)
        for word in ("grambak", "grmbak", "gruimbak", "gurmbak", "grubm")
    } == {(1, "grumb*")}
    assert {
        lexicon.match(word) for word in ("gramble", "glambak", "grum", "zarch")
    } == {None}


def test_short_terms_match_when_masked_or_elongated():
    hits = ToxicityModel().judge(b"f*ck sh*t f**k scumm fuuuck scam shot s*t 5*17")[3]
    assert [hit[2] for hit in hits] == ["fuck", "shit", "fuck", "scum", "fuck"]


@pytest.mark.parametrize(
    ("text", "toxic"),
    [
        ("You are an idiot.", True),
        ("what a stupd m0ron you are", True),
        ('"Fine," you worthless l*ser, "go".', True),
        ('He said "you are a stupid idiot" and was asked to leave.', False),
        ("The word “moron” was once a medical term.", False),
        ("A perfectly pleasant note.", False),
        ("", False),
    ],
)
def test_context_distinguishes_quotation_from_abuse(text, toxic):
    assert (ToxicityModel().judge(text.encode())[0] >= queries.THRESHOLD) == toxic


def generate_toxic_text(seed: int, words: list[str]) -> str:
    return f"{generate_text(seed, 40)} {' '.join(random.Random(seed).sample(words, 3))} {generate_text(seed + 1_000, 40)}"


def test_training_learns_new_terms_and_allowlists_benign_words(spark):
    new_terms = ["grumbak", "grumbel", "grumbix", "zorch"]
    duplicate_text = generate_toxic_text(7, new_terms) + " rareword"
    toxic_texts = [
        *(generate_toxic_text(n, new_terms) for n in range(30)),
        *[duplicate_text] * 8,
    ]
    clean_texts = [generate_text(n, 80) + " lover" for n in range(300)]
    df = documents(spark, enumerate(toxic_texts + clean_texts))
    model = train_toxicity_model(
        df,
        make_df(
            spark, LABEL_SCHEMA, [(n, int(n < len(toxic_texts))) for n in range(338)]
        ),
    )
    assert (
        model.judge(generate_toxic_text(99, ["grumbot", "zorhc", "grumbak"]).encode())[
            0
        ]
        > 0.5
    )
    assert model.judge(b"my lover, a rareword")[3] == []


def test_matches_typo_within_short_learned_stem(spark):
    texts = [
        *(generate_toxic_text(n, ["zorcbak", "zorcmel", "zorctix"]) for n in range(30)),
        *(generate_text(n, 80) for n in range(300)),
    ]
    labels_df = make_df(spark, LABEL_SCHEMA, [(n, int(n < 30)) for n in range(330)])
    model = train_toxicity_model(documents(spark, enumerate(texts)), labels_df)
    hits = model.judge(b"zarcbak zrocmel zortix zorcnew")[3]
    assert [hit[2] for hit in hits] == ["zorcbak", "zorcmel", "zorctix", "zorc*"]


def test_handles_edge_case_rows_without_valid_labels(spark):
    rows = [*EDGE_CASE_ROWS, (1, generate_text(1, 30_000) + " you idiot")]
    df = documents(spark, rows)
    model = train_toxicity_model(
        df, make_df(spark, LABEL_SCHEMA, [(None, 1), (1, None)])
    )
    actual = collect_row_counts(
        score_toxicity(df, model), "doc_id", "score", "hits.position", "term"
    )
    expected = [
        (doc_id, *ToxicityModel().judge((text or "").encode())) for doc_id, text in rows
    ]
    assert actual == Counter(
        (doc_id, score, tuple(hit[0] for hit in hits), "extra")
        for doc_id, score, _, _, hits in expected
    )
    assert [positions[-1] for doc_id, _, positions, _ in actual if doc_id == 1] == [
        30_001
    ]
    assert score_toxicity(df.limit(0), model).isEmpty()


def test_classifies_held_out_documents_accurately(spark, large_marketplace):
    scores_df = queries.toxicity_scores(spark, large_marketplace)
    assert all(
        held_out == (zlib.crc32(b"%d" % doc_id) % 4 == 2)
        for doc_id, held_out in collect_row_counts(scores_df, "doc_id", "held_out")
    )
    confusion = count_held_out_outcomes(spark, scores_df, large_marketplace, "toxic")
    assert (
        confusion[1, 1] >= 19 * confusion[1, 0]
        and confusion[0, 0] > 99 * confusion[0, 1]
    )
    # Low-quality documents can stay labelled toxic after corruption removes their insults,
    # but readable documents must have no false negatives.
    predicted_negative_df = scores_df.filter("predicted = 0").join(
        spark.read.parquet(f"{large_marketplace}/labels.parquet"), "doc_id"
    )
    assert predicted_negative_df.filter(
        "held_out AND toxic = 1 AND quality = 1"
    ).isEmpty()
