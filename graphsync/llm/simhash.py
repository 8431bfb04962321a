"""Near-duplicate detection using SimHash (Charikar, 2002) and covering locality-sensitive hashing (Pagh, 2016).

Fingerprints are bucketed by their masked bits, once for each mask in a covering family. For any pair
within the Hamming radius, at least one mask excludes all the differing bits, so the pair is guaranteed
to share a bucket. Members of an oversized bucket can differ only outside its mask, so the bucket is
split recursively using a family that covers the remaining bits. This keeps buckets small for pairwise
comparison without ever truncating them.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_if,
    explode,
    expr,
    from_json,
    isnull,
    lit,
    size,
    struct,
)
from xxhash import xxh64_digest

from graphsync.llm.columns import apply_text_udf, temp_column_name, row_key
from graphsync.operators.joins import lookup
from graphsync.sources.runs import Run
from graphsync.traversal.components import label_components

BITS = 64
SEED = 42


@dataclass(frozen=True)
class SimHashConfig:
    """Shingle size in words and maximum Hamming distance for a match. ``bucket_size`` affects only performance."""

    shingle: int = 3
    radius: int = 2
    bucket_size: int = 256

    def __post_init__(self):
        if (
            self.shingle < 1
            or not 0 <= self.radius <= 7
            or self.bucket_size < 2**self.radius
        ):
            raise ValueError(
                "shingle must be at least 1, radius 0 to 7, and bucket_size at least 2 ** radius"
            )


def fingerprint(text: Column | str, shingle: int = 3) -> Column:
    """Compute a text's SimHash as a bigint, setting each bit that is set in over half of its XXH64 shingle hashes.

    Text is split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than ``shingle``
    words forms a single shingle. Null or blank text has fingerprint 0.
    """
    return apply_text_udf(
        partial(_compute_fingerprint, shingle=shingle), "bigint", text
    )


def group_near_duplicates(
    documents_df: DataFrame,
    config: SimHashConfig = SimHashConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return ``key``, ``fingerprint`` and ``component_id`` (the connected component's smallest key) per input row.

    Null and blank texts form one group. Duplicate keys are allowed, and each row is grouped by its own
    text. ``component_id`` is null only if the group has no non-null key. Other columns are ignored, and
    empty input returns an empty DataFrame.
    """
    return _with_group_representatives(documents_df, config, key, text).select(
        col("row.key").alias(key),
        "fingerprint",
        col("leader.key").alias("component_id"),
    )


def drop_near_duplicates(
    documents_df: DataFrame,
    config: SimHashConfig = SimHashConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep only the row with the smallest key in each group, with all its columns. Ties are broken arbitrarily."""
    row_id_col = temp_column_name()
    representatives = (
        _with_group_representatives(documents_df, config, key, text)
        .filter("row = leader")
        .groupBy("row")
        .count()
    )
    representatives = Run(documents_df.sparkSession).write(
        "leaders", representatives, {"repeated": count_if(col("count") > 1)}
    )
    rows_df = documents_df.withColumn(row_id_col, _row_identifier(key, text))
    if representatives.counts["repeated"]:
        rows_df = rows_df.dropDuplicates([row_id_col])
    return rows_df.join(
        representatives.table.select(col("row").alias(row_id_col)),
        row_id_col,
        "left_semi",
    ).drop(row_id_col)


def find_candidate_pairs_within_radius(
    run: Run, fingerprints_df: DataFrame, config: SimHashConfig
) -> DataFrame:
    """Return all (src, dst) pairs of the distinct ``fingerprint`` values within the radius. Pairs may repeat."""
    pair_dfs: list[DataFrame] = []
    pending_df, masks = fingerprints_df.withColumn("mask", lit(0).cast("long")), [0]
    while masks:
        # The number of masks is bounded by the radius alone, regardless of data volume.
        families = {
            mask: [
                _to_signed_int64(child) for child in covering_masks(config.radius, mask)
            ]
            for mask in masks
        }
        family = from_json(lit(json.dumps(families)), "map<string,array<bigint>>")[
            col("mask").cast("string")
        ]
        entries_df = pending_df.select("fingerprint", explode(family).alias("mask"))
        # Deduplicate after the first pass, since two buckets can split into the same sub-bucket.
        entries_df = (entries_df.distinct() if pair_dfs else entries_df).withColumn(
            "bits", expr("fingerprint & mask")
        )
        oversized_df = (
            entries_df.groupBy("mask", "bits")
            .count()
            .filter(col("count") > config.bucket_size)
            .drop("count")
        )
        oversized = run.write(
            f"crowded_{len(pair_dfs)}", oversized_df, {"masks": collect_set("mask")}
        )
        if masks := oversized.counts["masks"]:
            members_df = lookup(
                entries_df, oversized.table, ["mask", "bits"], "left_semi"
            )
            pending_df = run.write(f"members_{len(pair_dfs)}", members_df).table
            entries_df = lookup(
                entries_df, oversized.table, ["mask", "bits"], "left_anti"
            )
        pair_dfs.append(_compare_within_buckets(entries_df, config.radius))
    return reduce(DataFrame.union, pair_dfs)


def covering_masks(radius: int, fixed_bits: int = 0) -> list[int]:
    """Build masks that all include ``fixed_bits``, such that any ``radius`` other bits are excluded by some mask.

    Each free bit is assigned a nonzero binary vector of length radius + 1. Each such vector also defines a
    mask: the bits whose vectors are not orthogonal to it. For any ``radius`` vectors, some nonzero vector
    is orthogonal to all of them.
    """
    vectors = range(1, 2 ** (radius + 1))
    free_bits = [bit for bit in range(BITS) if not fixed_bits >> bit & 1]
    # Assign unit vectors first, so every mask gains a bit as long as more than ``radius`` bits are free.
    bit_vectors = sorted(vectors, key=int.bit_count)
    return [
        fixed_bits
        | sum(
            1 << bit
            for i, bit in enumerate(free_bits)
            if (bit_vectors[i % len(bit_vectors)] & vector).bit_count() % 2
        )
        for vector in vectors
    ]


def _compute_fingerprint(text: bytes, shingle: int) -> int:
    words = text.lower().split()
    shingles = zip(*(words[offset:] for offset in range(min(shingle, len(words)))))
    hashes = np.frombuffer(
        b"".join([xxh64_digest(b" ".join(ngram), SEED) for ngram in shingles]), np.uint8
    )
    bits = np.unpackbits(hashes).reshape(-1, BITS)
    return int.from_bytes(
        np.packbits(bits.sum(axis=0, dtype=np.uint32) > len(bits) / 2),
        "big",
        signed=True,
    )


def _to_signed_int64(value: int) -> int:
    return (value + 2**63) % 2**64 - 2**63


def _compare_within_buckets(entries_df: DataFrame, radius: int) -> DataFrame:
    """Return each bucket's pairs within ``radius``, filtering before the pairs are exploded. Buckets must be small."""
    buckets_df = entries_df.groupBy("mask", "bits").agg(
        collect_set("fingerprint").alias("members")
    )
    sources_df = buckets_df.filter(size("members") > 1).select(
        "members", explode("members").alias("src")
    )
    neighbors = expr(
        f"filter(members, dst -> dst > src AND bit_count(dst ^ src) <= {radius})"
    )
    return sources_df.select("src", explode(neighbors).alias("dst"))


def _row_identifier(key: str, text: str) -> Column:
    """Build a struct that identifies a row and sorts by key, with nulls last."""
    return struct(
        isnull(key).alias("last"),
        col(key).alias("key"),
        row_key(key, text).alias("version"),
    )


def _with_group_representatives(
    documents_df: DataFrame, config: SimHashConfig, key: str, text: str
) -> DataFrame:
    """Return each ``row`` with its ``fingerprint`` and group ``leader``. Only distinct fingerprints are compared."""
    run = Run(documents_df.sparkSession)
    hashed_df = documents_df.select(
        _row_identifier(key, text).alias("row"),
        fingerprint(text, config.shingle).alias("fingerprint"),
    )
    rows_df = run.write("rows", hashed_df).table
    distinct_df = run.write(
        "fingerprints", rows_df.groupBy("fingerprint").agg(F.min("row").alias("first"))
    ).table
    edges_df = find_candidate_pairs_within_radius(
        run, distinct_df.select("fingerprint"), config
    )
    components_df = label_components(
        run, distinct_df.withColumn("vertex", col("fingerprint")), edges_df
    )
    representatives_df = lookup(
        components_df,
        components_df.groupBy("component").agg(F.min("first").alias("leader")),
        ["component"],
        "inner",
    )
    return lookup(
        rows_df,
        representatives_df.select("fingerprint", "leader"),
        ["fingerprint"],
        "inner",
    )
