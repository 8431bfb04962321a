"""Stupid-backoff language model scoring (Brants et al., EMNLP 2007), implemented as count, join and sum.

1. Explode texts into n-grams, represented as 64-bit hashes.
2. Partition the n-grams by hash and aggregate each partition into a count table.
3. Join the count tables to the exploded n-grams, partition by partition.
4. Regroup the counts with their texts, apply backoff to each token and sum the scores per document.

N-grams are shuffled as arrays, one per document block and hash partition, and are deduplicated within
each block. This limits skew: even the most frequent word adds only one entry per block to its partition.
Steps 2 and 3 process one shard of the hash range at a time to bound shuffle storage.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, monotonically_increasing_id
from xxhash import xxh64_intdigest

from graphsync.llm.columns import (
    build_list_array,
    slice_batches_by_size,
    split_plain_words,
    coalesce_text,
)
from graphsync.session import releasing_shuffles, get_shuffle_partitions
from graphsync.sources.files import WIDE_ROW_WRITE_OPTIONS
from graphsync.sources.runs import Run, SavedTable

START, END = b"<s>", b"</s>"
# Odd multiplier (2**64 divided by the golden ratio) used to combine word hashes into n-gram hashes.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class BackoffConfig:
    """Maximum n-gram order and penalty factor per backoff step. The remaining size settings do not affect scores."""

    order: int = 3
    penalty: float = 0.4
    shards: int = 4
    block_bytes: int = 4 << 20
    partition_ngrams: int = 2 << 20

    def __post_init__(self):
        if (
            min(self.order, self.shards, self.block_bytes, self.partition_ngrams) < 1
            or not 0 < self.penalty <= 1
        ):
            raise ValueError(
                "order and sizes must be at least 1, and penalty within (0, 1]"
            )


def score_documents(
    documents: DataFrame,
    training: DataFrame | None = None,
    model: BackoffConfig = BackoffConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return ``key``, ``n_tokens``, ``n_backed_off``, ``log10_score`` and ``perplexity`` for each input row.

    N-grams are counted over all of ``training``. If it is omitted, they are counted over all of
    ``documents`` and scored leave-one-out, since every occurrence would otherwise match itself.
    Tokens are the plain words plus one end token, so a null or empty text has one token. An
    out-of-vocabulary word backs off one more step, to one over the number of training tokens.
    Duplicate rows are each counted, keys may be null or duplicated, other columns are ignored,
    and empty input yields an empty result.
    """
    run = Run(documents.sparkSession)
    doc_blocks = _tokenize_into_blocks(run, "blocks", documents, col(key), text, model)
    train_blocks = (
        doc_blocks
        if training is None
        else _tokenize_into_blocks(run, "training", training, lit(0), text, model)
    )
    self_count = int(training is None)
    max_ngrams = (
        max(doc_blocks.counts["tokens"], train_blocks.counts["tokens"]) * model.order
    )
    n_partitions = max(
        get_shuffle_partitions(run.spark),
        math.ceil(max_ngrams / model.shards / model.partition_ngrams),
    )

    shard_dfs = []
    with releasing_shuffles(run.spark):
        for shard in range(model.shards):
            counts_df = run.advance(
                "counts",
                _count_ngrams(
                    _explode_ngrams(train_blocks.table, shard, n_partitions, model),
                    self_count,
                ),
            ).table
            joined_df = _join_counts(
                _explode_ngrams(doc_blocks.table, shard, n_partitions, model), counts_df
            )
            shard_dfs.append(
                run.write(
                    f"found_{shard}", joined_df, options=WIDE_ROW_WRITE_OPTIONS
                ).table
            )

    total_tokens = max(train_blocks.counts["tokens"] - self_count, 1)
    scores_df = _sum_per_document(
        doc_blocks.table, reduce(DataFrame.union, shard_dfs), total_tokens, model
    )
    return scores_df.withColumn(
        "perplexity", expr("pow(10, -log10_score / n_tokens)")
    ).withColumnRenamed("key", key)


def _tokenize_into_blocks(
    run: Run,
    name: str,
    documents: DataFrame,
    key: Column,
    text: str,
    model: BackoffConfig,
) -> SavedTable:
    """Tokenize once and write blocks of whole documents. Block IDs are stable once written."""

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in slice_batches_by_size(batches, "text", model.block_bytes):
            padded = (
                [START, *split_plain_words(text.as_py()), END] for text in block["text"]
            )
            hashes = [
                np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))
                for words in padded
            ]
            encoded = pa.array(np.concatenate(hashes)).dictionary_encode()
            yield pa.record_batch(
                {
                    "keys": pa.ListArray.from_arrays([0, block.num_rows], block["key"]),
                    "lengths": [[len(words) - 1 for words in hashes]],
                    "vocabulary": [encoded.dictionary.to_numpy().tobytes()],
                    "words": [
                        zstandard.compress(encoded.indices.to_numpy().tobytes(), 1)
                    ],
                }
            )

    texts_df = documents.select(
        key.alias("key"), coalesce_text(text).cast("binary").alias("text")
    )
    schema = f"keys array<{texts_df.dtypes[0][1]}>, lengths array<bigint>, vocabulary binary, words binary"
    blocks_df = texts_df.mapInArrow(tokenize, schema).withColumn(
        "block", monotonically_increasing_id()
    )
    token_count = expr("coalesce(sum(aggregate(lengths, 0L, (sum, n) -> sum + n)), 0)")
    return run.write(
        name, blocks_df, {"tokens": token_count}, options=WIDE_ROW_WRITE_OPTIONS
    )


def _hash_ngrams(vocabulary: pa.Scalar, words: pa.Scalar, order: int) -> np.ndarray:
    """Return a matrix whose row n hashes the (n + 1)-gram ending at each position, left-padded with start tokens."""
    indices = np.frombuffer(zstandard.decompress(words.as_py()), np.int32)
    ngrams = np.empty((order, len(indices)), np.uint64)
    ngrams[0] = np.frombuffer(vocabulary.as_py(), np.uint64)[indices]
    is_start = ngrams[0] == xxh64_intdigest(START)
    for n in range(1, order):
        context = np.roll(ngrams[n - 1], 1) * HASH_MULTIPLIER
        ngrams[n] = (context ^ (context >> np.uint64(32))) + ngrams[0]
        ngrams[n, is_start] = xxh64_intdigest(START * (n + 1))
    return ngrams


def _explode_ngrams(
    blocks_df: DataFrame, shard: int, n_partitions: int, model: BackoffConfig
) -> DataFrame:
    """Return each block's distinct n-grams in this shard with their counts, sorted and range-partitioned by hash."""

    def assign_buckets(ngrams: np.ndarray, n_buckets: int) -> np.ndarray:
        return ((ngrams >> np.uint64(32)) * np.uint64(n_buckets) >> np.uint64(32)).view(
            np.int64
        )

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_id, vocabulary, words in zip(*batch.columns):
                all_ngrams = _hash_ngrams(vocabulary, words, model.order).ravel()
                ngrams, counts = np.unique(
                    all_ngrams[assign_buckets(all_ngrams, model.shards) == shard],
                    return_counts=True,
                )
                partition_ids = assign_buckets(ngrams, model.shards * n_partitions)
                starts = np.flatnonzero(np.diff(partition_ids, prepend=-1))
                yield pa.record_batch(
                    {
                        "block": pa.repeat(block_id, len(starts)),
                        "part": partition_ids[starts],
                        "ngrams": build_list_array(ngrams.view(np.int64), starts),
                        "counts": build_list_array(counts, starts),
                    }
                )

    schema = "block bigint, part bigint, ngrams array<bigint>, counts array<bigint>"
    return blocks_df.select("block", "vocabulary", "words").mapInArrow(explode, schema)


def _count_ngrams(exploded_df: DataFrame, self_count: int) -> DataFrame:
    """Aggregate n-gram counts per partition, subtracting ``self_count`` for leave-one-out and dropping zeros."""

    def count_partition(partition: pa.Table) -> pa.Table:
        rows = pa.table(
            {
                "ngram": pc.list_flatten(partition["ngrams"]),
                "n": pc.list_flatten(partition["counts"]),
            }
        )
        sums = rows.group_by("ngram", use_threads=False).aggregate([("n", "sum")])
        counts = sums["n_sum"].to_numpy() - self_count
        ngrams = sums["ngram"].to_numpy()[counts > 0]
        counts = counts[counts > 0]
        return pa.table(
            {
                "part": partition["part"][:1],
                "ngrams": build_list_array(ngrams, 0),
                "counts": build_list_array(counts, 0),
            }
        )

    ngrams_df = exploded_df.drop("block")
    return ngrams_df.groupBy("part").applyInArrow(count_partition, ngrams_df.schema)


def _join_counts(exploded_df: DataFrame, counts_df: DataFrame) -> DataFrame:
    """Left join within each partition, replacing every exploded n-gram with its count and preserving array order."""

    def join_partition(left: pa.Table, right: pa.Table) -> pa.Table:
        indices = pc.index_in(
            pc.list_flatten(left["ngrams"]), pc.list_flatten(right["ngrams"])
        )
        counts = pc.list_flatten(right["counts"]).take(indices).fill_null(0).to_numpy()
        sizes = pc.list_value_length(left["ngrams"]).to_numpy()
        return left.select(["block", "part"]).append_column(
            "counts", build_list_array(counts, np.cumsum(sizes) - sizes)
        )

    cogrouped = (
        exploded_df.drop("counts").groupBy("part").cogroup(counts_df.groupBy("part"))
    )
    return cogrouped.applyInArrow(
        join_partition, "block bigint, part bigint, counts array<bigint>"
    )


def _sum_per_document(
    blocks_df: DataFrame, counts_df: DataFrame, total_tokens: int, model: BackoffConfig
) -> DataFrame:
    def score_block(block: pa.Table, block_counts: pa.Table) -> pa.Table:
        ngrams = _hash_ngrams(block["vocabulary"][0], block["words"][0], model.order)
        inverse_indices = np.unique(ngrams, return_inverse=True)[1].reshape(
            ngrams.shape
        )
        counts = pc.list_flatten(block_counts.sort_by("part")["counts"]).to_numpy()[
            inverse_indices
        ]

        scores = np.full(ngrams.shape[1], 1 / total_tokens)
        context_counts = total_tokens
        for ngram_counts in counts:
            scores = np.divide(
                ngram_counts,
                context_counts,
                out=scores * model.penalty,
                where=ngram_counts > 0,
            )
            context_counts = np.maximum(np.roll(ngram_counts, 1), 1)

        lengths = block["lengths"][0].values.to_numpy()
        starts = np.cumsum(lengths) - lengths
        is_token = ngrams[0] != xxh64_intdigest(START)
        return pa.table(
            {
                "key": block["keys"][0].values,
                "n_tokens": lengths,
                "n_backed_off": np.add.reduceat(
                    counts[-1][is_token] == 0, starts, dtype=np.int64
                ),
                "log10_score": np.add.reduceat(np.log10(scores[is_token]), starts),
            }
        )

    key_type = blocks_df.schema["keys"].dataType.elementType.simpleString()
    schema = f"key {key_type}, n_tokens bigint, n_backed_off bigint, log10_score double"
    return (
        blocks_df.groupBy("block")
        .cogroup(counts_df.groupBy("block"))
        .applyInArrow(score_block, schema)
    )
