from __future__ import annotations

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from graphsync.llm import queries
from graphsync.llm.corpus import sample_labelled_examples
from graphsync.llm.quality_classifier import (
    FeatureConfig,
    FtrlConfig,
    train_quality_classifier,
)
from graphsync.sources.runs import Run
from tests.helpers import make_df
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    collect_row_counts,
    documents,
    count_held_out_outcomes,
    generate_text,
)

LABEL_SCHEMA = "doc_id bigint, label int"


def sample(seed: int) -> str:
    """Generate a synthetic document, which is low quality when the seed is a multiple of four."""
    return (
        generate_text(seed, 60)
        if seed % 4
        else generate_text(seed, 60).replace(" ", "### ")
    )


def test_ftrl_updates_match_published_algorithm():
    ftrl = FtrlConfig()
    features = FeatureConfig(bits=6)
    accumulators = np.zeros((2, 65))
    z = defaultdict(float)
    n = defaultdict(float)

    def weight(i):
        denominator = (ftrl.beta + math.sqrt(n[i])) / ftrl.alpha + ftrl.l2
        return (
            0
            if abs(z[i]) <= ftrl.l1
            else -(z[i] - math.copysign(ftrl.l1, z[i])) / denominator
        )

    for seed in range(20):
        indices, values = features.of(sample(seed).encode())
        ftrl.update(accumulators, indices, values, seed % 4 > 0)
        error = 1 / (
            1 + math.exp(-sum(weight(i) * x for i, x in zip(indices, values)))
        ) - (seed % 4 > 0)
        for i, gradient in zip(indices, error * values):
            z[i] += gradient - (
                math.sqrt(n[i] + gradient**2) - math.sqrt(n[i])
            ) / ftrl.alpha * weight(i)
            n[i] += gradient**2
    assert ftrl.weights(accumulators) == pytest.approx([weight(i) for i in range(65)])


def test_sharded_training_is_deterministic_and_handles_edge_case_rows(spark):
    rows = [*EDGE_CASE_ROWS, *((n, sample(n)) for n in range(80))]
    label_rows = [
        *((n, int(n % 4 > 0)) for n in range(80)),
        (100, 0),
        (107, 0),
        (107, 1),
        (None, 1),
        (103, None),
        (999, 1),
    ]
    df = documents(spark, rows)
    labels_df = make_df(spark, LABEL_SCHEMA, label_rows)
    ftrl = FtrlConfig(shard_examples=30)
    classifier = train_quality_classifier(df, labels_df, ftrl)
    assert [
        classifier.probability(sample(n).encode()) >= 0.3 for n in range(200, 208)
    ] == [False, True, True, True] * 2
    assert train_quality_classifier(
        df.repartition(5), labels_df, ftrl
    ).weights == pytest.approx(classifier.weights)

    actual = collect_row_counts(
        df.withColumn("score", classifier.score("text")), "doc_id", "score"
    )
    assert actual == Counter(
        (doc_id, classifier.probability((text or "").encode())) for doc_id, text in rows
    )
    assert all(0 <= score <= 1 for _, score in actual)
    assert (
        sample_labelled_examples(
            Run(spark), df, labels_df.filter("doc_id < 999"), 10, "doc_id", "text"
        ).rows
        == 10
    )


def test_empty_training_set_gives_probability_one_half(spark):
    classifier = train_quality_classifier(
        documents(spark, []), make_df(spark, LABEL_SCHEMA, [])
    )
    assert classifier.probability(b"") == classifier.probability(b"some words") == 0.5


def test_classifies_held_out_documents_accurately(spark, marketplace):
    scores_df = queries.quality_scores(spark, marketplace)
    assert all(
        held_out == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        for doc_id, held_out in collect_row_counts(scores_df, "doc_id", "held_out")
    )
    confusion = count_held_out_outcomes(spark, scores_df, marketplace, "quality")
    assert (
        confusion[0, 0] > 9 * confusion[0, 1] and confusion[1, 1] > 30 * confusion[1, 0]
    )
