from __future__ import annotations

import math
import os
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from graphsync.llm import segmentation
from graphsync.llm.piece_lattice import DEFAULT_MODEL, Lattice, Vocabulary
from tests.llm.samples import EDGE_CASE_ROWS, collect_row_counts, documents

ALPHA = 0.3


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return Vocabulary()


def enumerate_segmentations(
    vocabulary: Vocabulary, text: bytes
) -> dict[tuple[int, ...], float]:
    """Return every segmentation of an ASCII text, mapped to its probability."""
    pieces = enumerate(vocabulary.spellings.to_pylist())
    piece_to_id = {
        piece: piece_id
        for piece_id, piece in pieces
        if piece and piece_id not in vocabulary.byte_ids
    }

    def segment(suffix: bytes) -> list[tuple[int, ...]]:
        prefixes = [
            suffix[:size]
            for size in range(1, len(suffix) + 1)
            if suffix[:size] in piece_to_id
        ]
        return (
            [
                (piece_to_id[prefix], *tail)
                for prefix in prefixes
                for tail in segment(suffix[len(prefix) :])
            ]
            if suffix
            else [()]
        )

    weights = {
        ids: math.exp(ALPHA * vocabulary.log_probs[list(ids)].sum())
        for ids in segment(text)
    }
    return {ids: weight / sum(weights.values()) for ids, weight in weights.items()}


def draw_samples(
    vocabulary: Vocabulary, text: bytes, k: int, n_trials: int
) -> list[list[tuple]]:
    lattice = Lattice(vocabulary, [text] * n_trials, ALPHA)
    return [
        [
            (
                tuple(lattice.piece[sample.edges].tolist()),
                sample.log_prob,
                search.log_inclusion(sample),
            )
            for sample in search.samples
        ]
        for search in segmentation.run_batched_search(lattice, list(range(n_trials)), k)
    ]


def test_exhaustive_search_returns_each_segmentation_once(vocabulary):
    expected = enumerate_segmentations(vocabulary, b" the cat,  it")
    [samples] = draw_samples(vocabulary, b" the cat,  it", len(expected) + 5, 1)
    assert len(samples) == len(expected) and {
        log_inclusion for *_, log_inclusion in samples
    } == {0}
    assert {ids: math.exp(log_prob) for ids, log_prob, _ in samples} == pytest.approx(
        expected
    )


@pytest.mark.parametrize("steps_at_once", [1, 256])
def test_distribution_matches_sampling_without_replacement(
    vocabulary, monkeypatch, steps_at_once
):
    monkeypatch.setattr(segmentation, "STEPS_AT_ONCE", steps_at_once)
    probs = enumerate_segmentations(vocabulary, b" on it")
    n_trials = 5_000
    second_draw_probs = {
        ids: sum(p * probs[ids] / (1 - p) for first, p in probs.items() if first != ids)
        for ids in probs
    }
    trials = draw_samples(vocabulary, b" on it", 3, n_trials)
    for rank, expected in enumerate([probs, second_draw_probs]):
        counts = Counter(samples[rank][0] for samples in trials)
        assert {ids: counts[ids] / n_trials for ids in probs} == pytest.approx(
            expected, abs=0.02
        )
    estimates = [
        sum(len(ids) * math.exp(log_p - log_q) for ids, log_p, log_q in samples)
        for samples in trials
    ]
    assert np.mean(estimates) == pytest.approx(
        sum(len(ids) * p for ids, p in probs.items()), rel=0.03
    )


def test_edge_case_rows_round_trip_and_are_independent_of_partitioning(
    spark, vocabulary
):
    rows = [
        *EDGE_CASE_ROWS,
        (1, "  two  spaces "),
        (2, "a" * 5_000),
        (3, "漢字① <0x41> <unk>"),
    ]
    df = documents(spark, rows)
    sampled_df = segmentation.sample_segmentations(df, vocabulary, k=3)
    decoded = sampled_df.withColumn(
        "text", segmentation.decode_ids("ids", vocabulary)
    ).collect()

    assert Counter(
        (row.doc_id, row.text) for row in decoded if row.rank == 1
    ) == Counter((doc_id, text or "") for doc_id, text in rows)
    tokenizer = SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )
    assert all(
        row.round_trip
        and tokenizer.decode(row.ids) == row.text
        and row.log_inclusion <= 0
        for row in decoded
    )
    assert [(row.ids, row.log_prob) for row in decoded if row.doc_id == 100] == [
        ([], 0)
    ]
    assert len({tuple(row.ids) for row in decoded if row.doc_id == 106}) == 3
    # Identical text under two doc IDs yields different samples; duplicate rows yield identical samples.
    assert len({tuple(row.ids) for row in decoded if row.text == dict(rows)[109]}) == 6
    assert collect_row_counts(
        segmentation.sample_segmentations(df.repartition(5), vocabulary, k=3)
    ) == collect_row_counts(sampled_df)
    assert segmentation.sample_segmentations(df.limit(0), vocabulary).isEmpty()


def test_decode_handles_null_empty_and_invalid_ids(spark, vocabulary):
    ids_df = spark.sql(
        "SELECT explode(array(NULL, array(), array(1, 272, NULL, 2, -1, 99999), array(258))) AS ids"
    )
    assert [
        text
        for (text,) in ids_df.select(
            segmentation.decode_ids("ids", vocabulary)
        ).collect()
    ] == [
        None,
        "",
        "the",
        "�",
    ]
