from __future__ import annotations

import math
import random
import re
from collections import Counter
from itertools import product

import pytest

from graphsync.llm import queries
from graphsync.llm.columns import WHITESPACE_WORD_PATTERN
from graphsync.llm.expected import TEXT_MEASURES_SQL
from graphsync.llm.label_model import ABSTAIN, BAD, GOOD, fit_vote_patterns
from graphsync.llm.quality_rules import evaluate_quality
from tests.helpers import get_physical_plan, capture_writes
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    assert_agrees_with_sql,
    collect_row_counts,
    documents,
    generate_text,
)

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_metrics(text):
    words = re.findall(WHITESPACE_WORD_PATTERN, text := text or "")
    lines = [
        line for line in text.split("\n") if re.search(WHITESPACE_WORD_PATTERN, line)
    ]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + n
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for n in range(3)
        }
    )
    n_symbols, base_failed = sum(map(text.count, "#*$%&|<>")), len(
        words
    ) < 50 or 2 * n_repeat_words > len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_metrics_match_reference_without_python_udfs_or_shuffles(spark, monkeypatch):
    rng = random.Random(6)
    writes = capture_writes(monkeypatch)
    rows = [
        *EDGE_CASE_ROWS,
        *((n, "".join(rng.choices("aab#  \n", k=n))) for n in range(100)),
        (0, "a a a a"),
    ]
    result = evaluate_quality(documents(spark, rows))
    assert collect_row_counts(result.table, "doc_id", *METRIC_COLUMNS) == Counter(
        (doc_id, *reference_metrics(text)) for doc_id, text in rows
    )
    assert result.table.where("kept AND base_failed").isEmpty()
    assert not re.search(
        "Python|Pandas|InArrow|Exchange",
        get_physical_plan(result.table) + get_physical_plan(writes[0][1]),
    )


def test_label_model_recovers_accuracies_without_labels():
    accuracies = [(0.97, 0.9), (0.9, 0.8), (0.95, 0.6), (0.8, 0.85), (0.55, 0.5)]

    def likelihood(votes, label):
        vote_accuracies = zip(votes, (rule[label == BAD] for rule in accuracies))
        return math.prod(
            0.2 if vote == ABSTAIN else 0.8 * (p if vote == label else 1 - p)
            for vote, p in vote_accuracies
        )

    patterns = product((BAD, ABSTAIN, GOOD), repeat=len(accuracies))
    counts = {
        votes: round(
            1e6 * (0.7 * likelihood(votes, GOOD) + 0.3 * likelihood(votes, BAD))
        )
        for votes in patterns
    }
    model = fit_vote_patterns("abcde", counts)
    estimates = [
        accuracy
        for rule in model.accuracies.values()
        for accuracy in (rule.on_good, rule.on_bad)
    ]
    assert [model.good_share, *estimates] == pytest.approx(
        [0.7, *sum(accuracies, ())], abs=0.02
    )


@pytest.mark.parametrize("n_junk", [0, 1, 15, 150])
def test_drops_low_quality_rows_and_tolerates_one_failed_rule(spark, n_junk):
    # The low-quality documents are synthetic.
    junk_rows = [
        (-1 - n, generate_text(n, 120).replace(" ", [" | ", "### "][n % 2]))
        for n in range(n_junk)
    ]
    clean_rows = [
        *((n, generate_text(n, 120)) for n in range(80)),
        (80, generate_text(80, 120).replace(".", "")),
    ]
    df = documents(spark, junk_rows + clean_rows)
    filtered_df = evaluate_quality(df).kept
    assert filtered_df.columns == df.columns
    assert collect_row_counts(filtered_df, "doc_id", "text", "kept") == Counter(
        (*row, "extra") for row in clean_rows
    )


def test_handles_empty_input(spark):
    assert evaluate_quality(documents(spark, [])).table.isEmpty()


def test_quality_verdicts_query_matches_sql_and_labels(spark, marketplace):
    verdicts_df = queries.quality_verdicts(spark, marketplace)
    assert_agrees_with_sql(verdicts_df, marketplace, TEXT_MEASURES_SQL)
    labels_df = spark.read.parquet(f"{marketplace}/labels.parquet")
    confusion = collect_row_counts(
        verdicts_df.where("NOT base_failed").drop("quality").join(labels_df, "doc_id"),
        "quality",
        "kept",
    )
    assert (
        confusion[1, True] > 99 * confusion[1, False]
        and confusion[0, False] > 19 * confusion[0, True]
    )
