"""Finding benchmark passages in training documents, through the positional index. Built-in functions only."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count_distinct,
    count_if,
    explode,
    explode_outer,
    greatest,
    isnull,
    lit,
    regexp_count,
    sequence,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from graphsync.llm.columns import (
    CASED_WORD_PATTERN,
    tokenize_plain,
    temp_column_name,
    row_key,
    coalesce_text,
)
from graphsync.llm.inverted_index import PositionalIndex, build_index
from graphsync.operators.joins import lookup
from graphsync.sources.runs import Run


@dataclass(frozen=True)
class OverlapConfig:
    """Items are searched as every ``window`` consecutive words, or whole if they are shorter.

    A document is contaminated once exact matches cover ``min_percent`` of its words. Windows that
    occur with words up to ``slop`` places off are reported, and decide nothing.
    """

    window: int = 13
    min_percent: int = 5
    slop: int = 1


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    overlap: OverlapConfig = OverlapConfig(),
    key: str = "doc_id",
    text: str = "text",
    index: PositionalIndex | None = None,
) -> DataFrame:
    """One row per input row, with what it shares with ``benchmark`` (item_id, text).

    Returns ``key``, ``n_words``, ``n_hit`` (words inside exact matches), ``items`` (the ids of the items
    matched, sorted as text), ``n_near`` (proximity matches) and ``contaminated``. A null text has no
    words, and an item with a null id hits words but is not listed. Keys may be null or repeat: each row
    is judged by its own text. Repeated items count once, other columns are ignored, and against an
    empty benchmark every document is clean. With a stored ``index`` of the documents, none is built.
    """
    windows = _benchmark_ngrams(benchmark, overlap.window)
    matches = (index or build_index(documents, key, text)).search(windows, overlap.slop)
    holders = windows.groupBy("words").agg(collect_set("item").alias("items"))
    exact = lookup(
        matches.filter("drift = 0").select("doc", "key", "words").distinct(),
        holders,
        ["words"],
        "inner",
    )
    items = exact.select(_document_join_key(), explode("items").alias("item")).groupBy(
        "identity"
    )
    found = _compute_coverage(matches).join(
        items.agg(sort_array(collect_set("item")).alias("items")), "identity", "left"
    )

    sizes = documents.select(
        _document_join_key(row_key(key, text), col(key)),
        _word_count(text).alias("n_words"),
    )
    return lookup(
        Run(documents.sparkSession).write("sizes", sizes).table, found, ["identity"]
    ).select(
        col("identity.key").alias(key),
        "n_words",
        zeroifnull("n_hit").alias("n_hit"),
        coalesce("items", array()).alias("items"),
        zeroifnull("n_near").alias("n_near"),
        _is_contaminated(zeroifnull("n_hit"), col("n_words"), overlap).alias(
            "contaminated"
        ),
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    overlap: OverlapConfig = OverlapConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """The rows that ``find_contamination`` finds clean, with all their columns."""
    matches = build_index(documents, key, text).search(
        _benchmark_ngrams(benchmark, overlap.window)
    )
    identity = temp_column_name()
    n_hit = temp_column_name()
    hits = _compute_coverage(matches).select("identity", "n_hit").toDF(identity, n_hit)
    rows = documents.withColumn(
        identity, _document_join_key(row_key(key, text), col(key))
    )
    judged = lookup(
        rows, Run(documents.sparkSession).write("hits", hits).table, [identity]
    )
    return judged.filter(
        ~_is_contaminated(zeroifnull(n_hit), _word_count(text), overlap)
    ).drop(identity, n_hit)


def _benchmark_ngrams(benchmark: DataFrame, size: int) -> DataFrame:
    items = benchmark.select(
        col("item_id").cast("string").alias("item"),
        tokenize_plain("text").alias("words"),
    )
    starts = explode(sequence(lit(1), greatest(F.size("words") - size + 1, lit(1))))
    return items.withColumn("start", starts).select(
        "item", F.slice("words", "start", size).alias("words")
    )


def _compute_coverage(matches: DataFrame) -> DataFrame:
    """Hit words and near matches per document. No group holds more positions than its text has words."""
    span = when(
        col("drift") == 0, sequence("start", col("start") + F.size("words") - 1)
    )
    positions = matches.select(
        _document_join_key(), explode_outer(span).alias("position")
    )
    return positions.groupBy("identity").agg(
        count_distinct("position").alias("n_hit"),
        count_if(isnull("position")).alias("n_near"),
    )


def _document_join_key(doc: Column | None = None, key: Column | None = None) -> Column:
    """A document as one join key, in which null keys are equal."""
    parts = ("doc", "key") if doc is None else (doc.alias("doc"), key.alias("key"))
    return struct(*parts).alias("identity")


def _word_count(text: str) -> Column:
    return regexp_count(coalesce_text(text), lit(CASED_WORD_PATTERN)).cast("long")


def _is_contaminated(n_hit: Column, n_words: Column, overlap: OverlapConfig) -> Column:
    return (n_hit > 0) & (100 * n_hit >= overlap.min_percent * n_words)
