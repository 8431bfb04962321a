"""A positional inverted index with phrase and proximity search, using only built-in Spark functions.

The index is partitioned by document, as in a search engine, so building it needs no shuffle and
frequent terms are spread across all files. A search reads the posting lists of each phrase's rarest
terms, shifts every position by the term's offset in the phrase, and intersects the lists. The few
remaining candidates are verified word by word, which avoids reading the long lists of common terms.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_max,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    flatten,
    get,
    greatest,
    inline,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from graphsync.llm.columns import tokenize_plain, row_key
from graphsync.operators.joins import lookup
from graphsync.session import releasing_shuffles
from graphsync.sources.files import read_tables
from graphsync.sources.runs import Run

POSTINGS_SCHEMA = "doc bigint, position int, term string"
# Number of posting lists intersected per phrase.
NUM_RAREST_TERMS = 2
# Broadcast the search terms up to this estimated size; above it, the join shuffles the postings.
MAX_BROADCAST_BYTES = 64 << 20
ROW_OVERHEAD_BYTES = 96


@dataclass(frozen=True)
class PositionalIndex:
    """An index stored at ``path``: the ``postings`` (term, doc, position) of the tokenized ``texts`` (doc, key, text)."""

    postings: DataFrame
    texts: DataFrame
    path: str

    def search(
        self,
        phrases: DataFrame,
        slop: int = 0,
        max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    ) -> DataFrame:
        """Find every occurrence of the distinct, non-empty ``words`` arrays in ``phrases``.

        Returns ``doc``, ``key``, ``words``, ``start`` and ``drift``. Phrases are aligned on their rarest
        term, and ``drift`` is the maximum distance of any other term from its expected position: 0 for an
        exact match, and up to ``slop`` for a proximity match. Word positions are zero-based.
        """
        run = Run(phrases.sparkSession)
        with releasing_shuffles(run.spark):
            distinct_phrases = (
                phrases.select("words").filter(size("words") > 0).distinct()
            )
            phrases_with_ids = run.write(
                "phrases",
                distinct_phrases.withColumn("phrase", monotonically_increasing_id()),
            ).table
            rarest_terms = self._rarest_terms(
                run, phrases_with_ids, max_broadcast_bytes
            )
            postings = self._lists(run, "rarest", rarest_terms, max_broadcast_bytes)
            candidates = run.write("places", _intersect_postings(postings, slop)).table
            return run.write(
                "matches",
                self._check(
                    lookup(candidates, phrases_with_ids, ["phrase"], "inner"),
                    candidates,
                    slop,
                ),
            ).table

    def _lists(
        self, run: Run, name: str, terms: DataFrame, max_broadcast_bytes: int
    ) -> DataFrame:
        """Join ``terms`` to their postings, broadcasting the terms if they are small enough."""
        estimated_bytes = coalesce(
            F.sum(octet_length("term") + ROW_OVERHEAD_BYTES), lit(0)
        )
        saved_terms = run.write(name, terms, {"bytes": estimated_bytes})
        if saved_terms.counts["bytes"] <= max_broadcast_bytes:
            return self.postings.join(broadcast(saved_terms.table), "term")
        return lookup(self.postings, saved_terms.table, ["term"], "inner")

    def _rarest_terms(
        self, run: Run, phrases: DataFrame, max_broadcast_bytes: int
    ) -> DataFrame:
        """Return each phrase's rarest terms with their ``offset`` and ``rank``, skipping phrases with an unindexed term."""
        terms = phrases.select("phrase", posexplode("words").alias("offset", "term"))
        postings = self._lists(
            run, "terms", terms.select("term").distinct(), max_broadcast_bytes
        )
        frequencies = run.write("frequencies", postings.groupBy("term").count()).table
        terms_by_frequency = sort_array(collect_list(struct("count", "offset", "term")))
        terms_by_phrase = lookup(terms, frequencies, ["term"]).groupBy("phrase")
        matchable_phrases = terms_by_phrase.agg(
            terms_by_frequency.alias("terms")
        ).filter(col("terms")[0]["count"].isNotNull())
        rarest_terms = posexplode(F.slice("terms", 1, NUM_RAREST_TERMS)).alias(
            "rank", "chosen"
        )
        return matchable_phrases.select(
            "phrase", size("terms").alias("length"), rarest_terms
        ).select("phrase", "length", "rank", "chosen.offset", "chosen.term")

    def _check(
        self, candidate_phrases: DataFrame, candidates: DataFrame, slop: int
    ) -> DataFrame:
        """Verify each candidate against its phrase. Each text is tokenized once, however many candidates it has."""
        spans = candidates.groupBy("doc").agg(
            collect_set(struct("start", "length")).alias("spans")
        )
        tokenized_texts = lookup(self.texts, spans, ["doc"], "inner").withColumn(
            "text", tokenize_plain("text")
        )
        passage_start = greatest(col("start") - slop, lit(0))
        passages = tokenized_texts.select(
            "doc", "key", "text", inline("spans")
        ).withColumn(
            "text", F.slice("text", passage_start + 1, col("length") + 2 * slop)
        )

        def term_distance(term: Column, offset: Column) -> Column:
            expected_position = col("start") - passage_start + offset
            shifts = sorted(range(-slop, slop + 1), key=abs)
            distances = (
                when(get("text", expected_position + shift) == term, abs(shift))
                for shift in shifts
            )
            return coalesce(*distances, lit(slop + 1))

        candidate_passages = passages.distinct().join(
            candidate_phrases, ["doc", "start", "length"]
        )
        drift = array_max(transform("words", term_distance)).alias("drift")
        return candidate_passages.select("doc", "key", "words", "start", drift).filter(
            col("drift") <= slop
        )


def build_index(
    documents: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    location: str | None = None,
) -> PositionalIndex:
    """Write a posting for every word of every text to a new directory under ``location`` or the scratch directory.

    A null text has no words. Rows are identified by key and text together, so keys may be null or duplicated.
    """
    postings = _select_texts(documents, key, text).select(
        "doc", posexplode(tokenize_plain("text")).alias("position", "term")
    )
    saved_postings = Run(documents.sparkSession, location).write(
        "postings", postings, options={"compression": "zstd"}
    )
    return open_index(documents, saved_postings.path, key, text)


def open_index(
    documents: DataFrame, path: str, key: str = "doc_id", text: str = "text"
) -> PositionalIndex:
    """Load the index that ``build_index`` wrote to ``path``, for the original rows or any subset of them.

    Rows added or changed since the index was built have no postings and never match.
    """
    return PositionalIndex(
        read_tables(documents.sparkSession, [path], POSTINGS_SCHEMA),
        _select_texts(documents, key, text),
        path,
    )


def _select_texts(documents: DataFrame, key: str, text: str) -> DataFrame:
    return documents.select(
        row_key(key, text).alias("doc"), col(key).alias("key"), col(text).alias("text")
    )


def _intersect_postings(postings: DataFrame, slop: int) -> DataFrame:
    """Return the start positions at which the rarest term's posting list matches every other list within ``slop``.

    Each collected list holds one term's positions in one document, so its size is bounded by the document length.
    """
    start = col("position") - col("offset")
    starts_by_rank = (
        collect_set(when(col("rank") == rank, start)).alias(f"list_{rank}")
        for rank in range(NUM_RAREST_TERMS)
    )
    common_starts = col("list_0")
    for rank in range(1, NUM_RAREST_TERMS):
        nearby_starts = flatten(
            transform(f"list_{rank}", lambda pos: sequence(pos - slop, pos + slop))
        )
        common_starts = when(
            col("length") > rank, array_intersect(common_starts, nearby_starts)
        ).otherwise(common_starts)
    posting_lists = postings.groupBy("doc", "phrase", "length").agg(*starts_by_rank)
    return posting_lists.select(
        "doc", "phrase", "length", explode(common_starts).alias("start")
    )
