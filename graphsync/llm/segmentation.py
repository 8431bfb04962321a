"""SentencePiece encoding and decoding, with segmentations sampled without replacement.

Perturbing each segmentation's log-probability with Gumbel noise and taking the top k gives a sample
without replacement (Kool et al., ICML 2019). A* search finds the top k without enumerating the rest:
each prefix is ranked by the maximum perturbed score of its completions, which is sampled top-down
(Maddison et al., 2014). The ranking is exact, so every prefix popped from the queue yields one sample.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, xxhash64

from graphsync.llm.columns import build_list_array, slice_batches_by_size, coalesce_text
from graphsync.llm.piece_lattice import Lattice, Vocabulary

# Target size, in bytes, of the batch of texts that shares one lattice.
LATTICE_BYTES = 1 << 20
# Upper bound on a Gumbel variate drawn from a 53-bit uniform, so prefixes trailing by more can be pruned.
MAX_GUMBEL = 37.0
STEPS_AT_ONCE = 256


class Prefix(NamedTuple):
    """A search node representing all segmentations that start with ``edges``, a path ending at ``position``."""

    score: float
    log_prob: float
    edges: np.ndarray
    position: int


class SearchState:
    """A* search state for one text: the samples drawn so far and a priority queue of unexpanded prefixes."""

    def __init__(self, lattice: Lattice, text: int, seed: int, k: int):
        self.lattice, self.k = lattice, k
        self.start, self.stop = lattice.bounds[text : text + 2]
        self.random = np.random.default_rng(seed % 2**64)
        self.queue = [
            Prefix(self.random.gumbel(), 0.0, np.empty(0, np.int32), self.start)
        ]
        self.samples: list[Prefix] = []

    def accept(self, completion: np.ndarray) -> None:
        """Pop the best prefix, record it with ``completion`` as a sample, and enqueue the branches off that path."""
        best = self.queue.pop(0)
        log_prob = best.log_prob + self.lattice.log_chance.take(completion).sum()
        path = np.concatenate([best.edges, completion])
        self.samples.append(Prefix(best.score, log_prob, path, self.stop))
        # Keep one prefix more than the remaining sample count: its score is the inclusion threshold.
        capacity = self.k + 1 - len(self.samples)
        while len(best.edges) < len(path):
            if (
                len(self.queue) == capacity
                and best.log_prob + MAX_GUMBEL < self.queue[-1].score
            ):
                break
            branches, best = self._branch(
                best, path[: len(best.edges) + STEPS_AT_ONCE], capacity
            )
            self.queue = heapq.nlargest(
                capacity, self.queue + branches, key=lambda prefix: prefix.score
            )

    def log_inclusion(self, sample: Prefix) -> float:
        """Return the log-probability that ``sample`` exceeds the best unsampled score, or 0 if there is none."""
        margin = sample.log_prob - (self.queue[0].score if self.queue else -math.inf)
        return (
            margin
            if margin < -MAX_GUMBEL
            else math.log(-math.expm1(-math.exp(min(margin, MAX_GUMBEL))))
        )

    def _branch(
        self, prefix: Prefix, path: np.ndarray, limit: int
    ) -> tuple[list[Prefix], Prefix]:
        """Return the top ``limit`` prefixes that diverge from ``path`` after ``prefix``, and ``path`` as a prefix."""
        lattice = self.lattice
        path_edges = path[len(prefix.edges) :]
        positions = np.append(prefix.position, lattice.length[path_edges]).cumsum()
        cum_log_probs = np.append(
            prefix.log_prob, lattice.log_chance[path_edges]
        ).cumsum()
        nodes = lattice.node_at[positions[:-1]]
        edge_ends = lattice.first_edge[nodes + 1]
        degrees = edge_ends - lattice.first_edge[nodes]
        steps = np.arange(len(path_edges)).repeat(degrees)
        edges = (edge_ends - degrees.cumsum())[steps] + np.arange(len(steps))
        is_branch = edges != path_edges[steps]
        steps, edges = steps[is_branch], edges[is_branch]

        log_probs = cum_log_probs[steps] + lattice.log_chance[edges]
        perturbed_scores = log_probs + self.random.gumbel(size=len(edges))
        branches = [
            Prefix(
                # Use a truncated Gumbel, since the sampled path is known to have the maximum score.
                -np.logaddexp(-prefix.score, -perturbed_scores[i]),
                log_probs[i],
                np.append(path[: len(prefix.edges) + steps[i]], edges[i]),
                positions[steps[i]] + lattice.length[edges[i]],
            )
            for i in perturbed_scores.argsort()[-limit:]
        ]
        return branches, Prefix(prefix.score, cum_log_probs[-1], path, positions[-1])


def sample_segmentations(
    documents_df: DataFrame,
    vocabulary: Vocabulary,
    k: int = 2,
    alpha: float = 0.5,
    seed: int = 0,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Sample ``k`` distinct encodings of each full text (all of them if fewer exist), one per output row.

    Returns ``key``, ``rank`` (1-based sampling order), ``ids``, ``log_prob``, ``log_inclusion`` and
    ``round_trip`` (whether the IDs decode back to the text). Weighting samples by
    ``exp(log_prob - log_inclusion)`` gives unbiased estimates of sums over all segmentations. A lower
    ``alpha`` flattens the distribution. Sampling is deterministic given ``seed``, key and text, so
    duplicate rows and task retries produce the same samples; null keys are treated like any other key.
    A null or empty text has a single encoding with no IDs. Other columns are ignored, and empty input
    returns an empty DataFrame.
    """
    if k < 1:
        raise ValueError("k must be at least 1")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches_by_size(batches, "text", LATTICE_BYTES):
            texts = [
                text and vocabulary.prefix + text for text in batch["text"].to_pylist()
            ]
            lattice = Lattice(vocabulary, texts, alpha)
            searches = run_batched_search(lattice, batch["seed"].to_pylist(), k)
            row_ids = np.repeat(
                np.arange(len(texts)), [len(search.samples) for search in searches]
            )
            samples = [sample for search in searches for sample in search.samples]
            sizes = [len(sample.edges) for sample in samples]
            pieces = lattice.piece[np.concatenate([sample.edges for sample in samples])]
            ids = build_list_array(pieces, np.cumsum(sizes) - sizes)
            yield pa.record_batch(
                {
                    "key": batch["key"].take(row_ids),
                    "rank": (
                        np.arange(len(row_ids)) - np.searchsorted(row_ids, row_ids) + 1
                    ).astype(np.int32),
                    "ids": ids,
                    "log_prob": [sample.log_prob for sample in samples],
                    "log_inclusion": [
                        searches[i].log_inclusion(sample)
                        for i, sample in zip(row_ids, samples)
                    ],
                    "round_trip": pc.equal(
                        vocabulary.decode(ids), batch["text"].take(row_ids)
                    ),
                }
            )

    texts_df = documents_df.select(
        col(key).alias("key"),
        xxhash64(lit(seed), key).alias("seed"),
        coalesce_text(text).cast("binary").alias("text"),
    )
    fields_ddl = "rank int, ids array<int>, log_prob double, log_inclusion double, round_trip boolean"
    return texts_df.mapInArrow(
        encode, f"key {texts_df.dtypes[0][1]}, {fields_ddl}"
    ).withColumnRenamed("key", key)


def decode_ids(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode a column of token ID arrays to text. Nulls stay null, and invalid UTF-8 is replaced with U+FFFD."""

    @arrow_udf("string")
    def decode(id_lists: pa.Array) -> pa.Array:
        byte_strings = vocabulary.decode(id_lists).to_pylist()
        return pa.array(
            [
                None if text is None else text.decode(errors="replace")
                for text in byte_strings
            ],
            pa.string(),
        )

    return decode(ids)


def run_batched_search(lattice: Lattice, seeds: list[int], k: int) -> list[SearchState]:
    """Run the searches for all texts in lockstep, so each lattice traversal completes one prefix per text."""
    searches = [
        SearchState(lattice, text_index, seed, k)
        for text_index, seed in enumerate(seeds)
    ]
    uniform_draws = np.empty(len(lattice.node_at))
    for _ in range(k):
        spans = {
            search: slice(search.queue[0].position, search.stop)
            for search in searches
            if search.queue
        }
        is_start = np.zeros(len(uniform_draws), bool)
        for search, span in spans.items():
            search.random.random(out=uniform_draws[span])
            is_start[span] = lattice.is_cut[span]
            is_start[span][:1] = True
        sampled_edges = lattice.walk(np.flatnonzero(is_start), uniform_draws)
        positions = np.flatnonzero(sampled_edges >= 0)
        completions = np.split(
            sampled_edges.take(positions), positions.searchsorted(lattice.bounds[1:-1])
        )
        for search, completion in zip(searches, completions):
            if search in spans:
                search.accept(completion)
    return searches
