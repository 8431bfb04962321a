"""Quality classifier: logistic regression on hashed word n-grams, trained with FTRL (McMahan et al., KDD 2013).

Follow-the-regularised-leader derives each weight from two per-feature accumulators, so rare features
are learned quickly and uninformative ones stay exactly zero. Shards of the examples train in parallel
from the same accumulators, and Spark averages their updates (McDonald et al., NAACL 2010).
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod

from graphsync.llm.columns import apply_text_udf
from graphsync.llm.corpus import sample_labelled_examples
from graphsync.session import releasing_shuffles
from graphsync.sources.runs import Run

# Preserve case and treat punctuation runs as tokens, since both are strong quality signals.
TOKEN = re.compile(rb"[\w\x80-\xFF]+|[^\s\w\x80-\xFF]+")
# Replaces a token that repeats the previous one, so that repetition maps to the same feature for any word.
REPEAT_TOKEN_HASH = crc32(b" ditto")
# Odd multiplier (2**64 divided by the golden ratio) that mixes hashes into the high bits.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class FeatureConfig:
    """Feature hashing settings: all n-grams of up to ``order`` words, hashed to ``bits`` bits."""

    order: int = 2
    bits: int = 18

    def of(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and values of a sparse vector of L2-normalized counts plus a final bias feature."""
        tokens = TOKEN.findall(text)
        token_hashes = np.fromiter(map(crc32, tokens), np.uint64, len(tokens))
        token_hashes[1:][token_hashes[1:] == token_hashes[:-1]] = REPEAT_TOKEN_HASH
        ngrams = [token_hashes * HASH_MULTIPLIER]
        for n in range(1, self.order):
            ngrams.append((ngrams[-1][:-1] + token_hashes[n:]) * HASH_MULTIPLIER)
        buckets = (np.concatenate(ngrams) >> np.uint64(64 - self.bits)).astype(np.int32)
        indices, counts = np.unique(buckets, return_counts=True)
        return np.append(indices, 1 << self.bits), np.append(
            counts / math.sqrt(counts @ counts), 1.0
        )


@dataclass(frozen=True)
class FtrlConfig:
    """FTRL hyperparameters. The learning rate is ``alpha / (beta + sqrt(sum of squared gradients))``.

    Training reads at most ``max_examples`` labelled documents, in shards of ``shard_examples``. Each of
    the ``epochs`` makes ``passes`` passes over every shard and then averages the shards' accumulators.
    """

    alpha: float = 1.0
    beta: float = 0.1
    l1: float = 0.02
    l2: float = 0.01
    epochs: int = 2
    passes: int = 3
    shard_examples: int = 2_000
    max_examples: int = 40_000

    def weights(self, state: np.ndarray) -> np.ndarray:
        """Return the weights that minimise the cumulative regularised loss, given the z and n rows of ``state``."""
        z, n = state
        return (
            -np.sign(z)
            * np.maximum(np.abs(z) - self.l1, 0)
            / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)
        )

    def update(
        self, state: np.ndarray, indices: np.ndarray, values: np.ndarray, label: float
    ) -> None:
        """Update ``state`` in place from one training example."""
        z, n = active_state = state.take(indices, axis=1)
        weights = self.weights(active_state)
        gradient = (sigmoid(weights @ values) - label) * values
        new_n = n + gradient**2
        state[0, indices] = (
            z + gradient - (np.sqrt(new_n) - np.sqrt(n)) / self.alpha * weights
        )
        state[1, indices] = new_n


@dataclass(frozen=True)
class QualityClassifier:
    features: FeatureConfig
    weights: np.ndarray

    def probability(self, text: bytes) -> float:
        indices, values = self.features.of(text)
        return sigmoid(self.weights[indices] @ values)

    def score(self, text: Column | str) -> Column:
        """Return the probability of label 1 for each full text. Null or empty texts are scored by the bias alone.

        The score depends only on the text, so identical texts get the same score. No other column is affected.
        """
        return apply_text_udf(self.probability, "double", text)


def train_quality_classifier(
    documents: DataFrame,
    labels: DataFrame,
    ftrl: FtrlConfig = FtrlConfig(),
    features: FeatureConfig = FeatureConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> QualityClassifier:
    """Train on ``labels`` (key, label), as read by ``sample_labelled_examples``. With no examples, all scores are 0.5."""
    run = Run(documents.sparkSession)
    state = np.zeros((2, (1 << features.bits) + 1))
    with releasing_shuffles(run.spark):
        examples = sample_labelled_examples(
            run, documents, labels, ftrl.max_examples, key, text
        )
        n_shards = math.ceil(examples.rows / ftrl.shard_examples)
        for _ in range(ftrl.epochs if n_shards else 0):
            deltas_df = (
                _train_shards(examples.table, n_shards, state, ftrl, features)
                .groupBy("feature")
                .sum("z", "n")
            )
            indices, z, n = (
                column.to_numpy() for column in deltas_df.toArrow().columns
            )
            state[:, indices] += np.array([z, n]) / n_shards
    return QualityClassifier(features, ftrl.weights(state))


def sigmoid(logit: float) -> float:
    return 0.5 + 0.5 * math.tanh(logit / 2)


def _train_shards(
    examples_df: DataFrame,
    n_shards: int,
    initial_state: np.ndarray,
    ftrl: FtrlConfig,
    features: FeatureConfig,
) -> DataFrame:
    """Return each shard's accumulator deltas. Sharding and order derive from the keys, so training is reproducible."""

    def train_shard(shard: pa.Table) -> pa.Table:
        shard, state = shard.sort_by("draw"), initial_state.copy()
        vectors = [features.of(text.as_py()) for text in shard["text"]]
        for _ in range(ftrl.passes):
            for vector, label in zip(vectors, shard["label"].to_pylist()):
                ftrl.update(state, *vector, label)
        changed = np.flatnonzero((state != initial_state).any(axis=0))
        z, n = state[:, changed] - initial_state[:, changed]
        return pa.table({"feature": changed, "z": z, "n": n})

    sharded_df = examples_df.withColumns(
        {"shard": pmod("draw", lit(n_shards)), "text": col("text").cast("binary")}
    )
    return sharded_df.groupBy("shard").applyInArrow(
        train_shard, "feature bigint, z double, n double"
    )
