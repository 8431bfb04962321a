from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql.functions import lit, xxhash64
from xxhash import xxh64_intdigest

from graphsync.llm import simhash
from graphsync.sources.runs import Run
from tests.helpers import make_df
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    collect_row_counts,
    documents,
    generate_text,
)

# Sliding windows over one text form a chain of near-duplicates, each slightly different from the previous one.
ROWS = [
    *EDGE_CASE_ROWS,
    *(
        (60 - n, " ".join(generate_text(1, 900).split()[n : 800 + n]))
        for n in range(60)
    ),
]


def reference_fingerprint(text) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        words[start : start + 3]
        for start in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def signed(bits: int) -> int:
    return bits - (bits >> 63 << 64)


@pytest.fixture(scope="module")
def expected() -> list[tuple]:
    """Return each row's doc ID, fingerprint and near-duplicate group, computed by all-pairs comparison."""
    fingerprints = [reference_fingerprint(text) for _, text in ROWS]
    groups = {value: frozenset([value]) for value in fingerprints}
    for left, right in combinations(groups, 2):
        if (left ^ right).bit_count() <= 2:
            merged = groups[left] | groups[right]
            groups.update(dict.fromkeys(merged, merged))
    assert any(
        (a ^ b).bit_count() > 2
        for members in groups.values()
        for a, b in combinations(members, 2)
    )
    return [
        (doc_id, signed(value), groups[value])
        for (doc_id, _), value in zip(ROWS, fingerprints)
    ]


def min_key_in_group(expected, members):
    return min(
        (
            doc_id
            for doc_id, _, group in expected
            if group == members and doc_id is not None
        ),
        default=None,
    )


def test_groups_match_all_pairs_comparison(spark, expected):
    expected_counts = Counter(
        (doc_id, value, min_key_in_group(expected, members))
        for doc_id, value, members in expected
    )
    assert (
        collect_row_counts(simhash.group_near_duplicates(documents(spark, ROWS)))
        == expected_counts
    )


def test_deduplication_keeps_one_row_per_group(spark, expected):
    df = documents(spark, ROWS)
    deduplicated_df = simhash.drop_near_duplicates(df)
    assert deduplicated_df.columns == df.columns
    assert collect_row_counts(deduplicated_df, "doc_id") == Counter(
        (min_key_in_group(expected, group),) for group in {row[2] for row in expected}
    )


def test_single_shingle_fingerprint_matches_spark_xxhash64(spark):
    df = documents(spark, [(1, " Two\tÉ")])
    assert df.select(simhash.fingerprint("text") == xxhash64(lit("two É"))).first()[0]


def test_handles_empty_input(spark):
    assert simhash.drop_near_duplicates(documents(spark, [])).isEmpty()


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_masks_cover_all_bit_differences_within_radius(radius):
    masks = simhash.covering_masks(radius)
    assert len(masks) == 2 ** (radius + 1) - 1
    for bits in combinations(range(64), radius):
        assert any(not mask & sum(1 << bit for bit in bits) for mask in masks)


def test_splits_oversized_buckets_without_losing_pairs(spark):
    rng = random.Random(8)
    centre = rng.getrandbits(64)
    fingerprints = {
        centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 3)))
        for _ in range(900)
    }
    run = Run(spark)
    df = make_df(
        spark, "fingerprint bigint", [(signed(value),) for value in fingerprints]
    )
    pairs_df = simhash.find_candidate_pairs_within_radius(
        run, df, simhash.SimHashConfig(bucket_size=8)
    )
    expected_pairs = {
        tuple(sorted(map(signed, (a, b))))
        for a, b in combinations(fingerprints, 2)
        if (a ^ b).bit_count() <= 2
    }
    assert (
        set(collect_row_counts(pairs_df)) == expected_pairs
        and run.outputs["crowded_1"].rows
    )
