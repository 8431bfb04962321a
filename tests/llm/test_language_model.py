from __future__ import annotations

import math
from collections import Counter

import pytest

from graphsync.llm.columns import split_plain_words
from graphsync.llm.language_model import BackoffConfig, score_documents
from tests.llm.samples import EDGE_CASE_ROWS, documents, generate_text

ROWS = [
    *EDGE_CASE_ROWS,
    *((n, generate_text(n, 80)) for n in range(30)),
    (50, "the " * 3_000),
]


def reference_scores(rows, training_rows, config):
    def tokenize(text):
        return (
            [None] * config.order + split_plain_words((text or "").encode()) + ["end"]
        )

    counts = Counter()
    leave_one_out = int(training_rows is None)
    for tokens in (
        tokenize(text) for _, text in (rows if leave_one_out else training_rows)
    ):
        counts[()] += len(tokens) - config.order
        for stop in range(config.order, len(tokens) + 1):
            counts.update(
                tuple(tokens[stop - n : stop]) for n in range(1, config.order + 1)
            )

    def score(ngram):
        if not ngram:
            return 1 / max(counts[()] - leave_one_out, 1)
        count = counts[ngram] - leave_one_out
        return (
            count / (counts[ngram[:-1]] - leave_one_out)
            if count > 0
            else config.penalty * score(ngram[1:])
        )

    for doc_id, text in rows:
        ngrams = list(zip(*(tokenize(text)[n + 1 :] for n in range(config.order))))
        n_backoffs = sum(counts[ngram] <= leave_one_out for ngram in ngrams)
        yield str(doc_id), len(ngrams), n_backoffs, sum(
            math.log10(score(ngram)) for ngram in ngrams
        )


@pytest.mark.parametrize(
    ("training", "model"),
    [
        (None, BackoffConfig(shards=2, block_bytes=2_000, partition_ngrams=5_000)),
        (ROWS[14:30], BackoffConfig(order=4, shards=1)),
        ([], BackoffConfig(order=1, shards=1)),
    ],
    ids=["own counts", "training", "empty training"],
)
def test_scores_match_reference_backoff_model(spark, training, model):
    scored_df = score_documents(
        documents(spark, ROWS),
        None if training is None else documents(spark, training),
        model,
    )
    actual = sorted((str(doc_id), *metrics) for doc_id, *metrics in scored_df.collect())
    expected = sorted(reference_scores(ROWS, training, model))
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx([row[3] for row in expected])
    assert [row[4] for row in actual] == pytest.approx(
        [10 ** (-row[3] / row[1]) for row in expected]
    )


def test_handles_empty_input(spark):
    assert score_documents(
        documents(spark, []), model=BackoffConfig(shards=1)
    ).isEmpty()
