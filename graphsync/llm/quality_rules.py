"""Weakly supervised quality filtering using only built-in Spark functions.

Requiring every rule to pass would drop a good document over a single outlier metric. Instead, each
rule votes good, votes bad or abstains, a label model estimates each rule's accuracy from the corpus,
and rows are filtered on the posterior. Metrics are computed per row, so only counts are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat_ws,
    flatten,
    get,
    length,
    lit,
    regexp_count,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from graphsync.functions.binding import let
from graphsync.llm.columns import (
    WHITESPACE_WORD_PATTERN,
    temp_column_name,
    tokenize_whitespace,
    coalesce_text,
    with_struct_fields,
)
from graphsync.llm.label_model import ABSTAIN, BAD, GOOD, LabelModel, fit_label_model
from graphsync.sources.runs import Run

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
REPEAT_WINDOW = 3
# The most common function words in English, German, French and Spanish.
STOP_WORDS = """
    the of and to a in is that be it with have
    der die das und den von zu mit ist nicht
    de la le les des et un une est du
    el los las que y en por con una del
""".split()


@dataclass(frozen=True)
class Rule:
    """Labelling function on ``measure / per``: GOOD within ``good``, BAD outside ``tolerated``, otherwise ABSTAIN."""

    measure: str
    per: str
    good: tuple[float, float]
    tolerated: tuple[float, float]

    def vote(self, metrics: Column) -> Column:
        ratio = try_divide(metrics[self.measure], metrics[self.per])
        return (
            when(ratio.between(*self.good), GOOD)
            .when(~ratio.between(*self.tolerated), BAD)
            .otherwise(ABSTAIN)
        )


RULES = {
    "word_length": Rule("word_chars", "n_words", good=(4, 7), tolerated=(3, 10)),
    "symbols": Rule("n_symbols", "n_words", good=(0, 0.03), tolerated=(0, 0.1)),
    "odd_words": Rule("n_odd_words", "n_words", good=(0, 0.1), tolerated=(0, 0.2)),
    "capitals": Rule("n_capitals", "word_chars", good=(0, 0.1), tolerated=(0, 0.4)),
    "sentences": Rule(
        "n_sentence_ends", "n_words", good=(0.02, 0.2), tolerated=(0.002, 0.5)
    ),
    "stop_words": Rule(
        "n_stop_words", "n_words", good=(0.1, 0.6), tolerated=(0.01, 0.8)
    ),
    "duplicate_lines": Rule(
        "n_dup_lines", "n_lines", good=(0, 0.1), tolerated=(0, 0.4)
    ),
    "repeated_words": Rule(
        "n_repeat_words", "n_words", good=(0, 0.2), tolerated=(0, 0.5)
    ),
}


@dataclass(frozen=True)
class QualityResult:
    """All documents with their quality columns, the passing documents with input columns only, and the fitted model."""

    table: DataFrame
    kept: DataFrame
    model: LabelModel


def evaluate_quality(
    documents: DataFrame,
    text: str = "text",
    *,
    rules: Mapping[str, Rule] = RULES,
    threshold: float = 0.5,
    keep_text: bool = True,
) -> QualityResult:
    """Compute text metrics once, fit the label model to all rows, and classify each row.

    The result table adds the ``compute_text_metrics`` fields plus ``base_failed``, ``quality`` and ``kept``,
    overwriting input columns of the same name. A text fails the base check if it has fewer than 50 words
    or more than half of them are repeated; otherwise it is kept if its posterior ``quality`` is at least
    ``threshold``. A null text is treated as empty and fails. Duplicate rows are preserved and get the same
    result, and empty input yields an empty result. Set ``keep_text=False`` to drop the text and save storage.
    """
    metrics_col = temp_column_name()
    metrics_df = documents.withColumn(metrics_col, compute_text_metrics(text))
    metrics_df = (
        Run(documents.sparkSession)
        .write("measured", metrics_df if keep_text else metrics_df.drop(text))
        .table
    )
    metrics = col(metrics_col)
    votes = {name: rule.vote(metrics) for name, rule in rules.items()}
    model = fit_label_model(metrics_df, votes)

    n_words = metrics["n_words"]
    quality = model.posterior(votes)
    base_failed = (n_words < MIN_WORDS) | (
        100 * metrics["n_repeat_words"] > MAX_REPEAT_PERCENT * n_words
    )
    passed = ~base_failed & (quality >= threshold)
    result_struct = (
        metrics.withField("base_failed", base_failed)
        .withField("quality", quality)
        .withField("kept", passed)
    )
    return QualityResult(
        with_struct_fields(metrics_df, result_struct).drop(metrics_col),
        metrics_df.filter(passed).drop(metrics_col),
        model,
    )


def compute_text_metrics(text: Column | str) -> Column:
    """Return a struct of counts over the full text. Words are split on ASCII whitespace, and blank lines are ignored."""
    text = coalesce_text(text)
    lines = F.filter(
        split(text, "\n"), lambda line: line.rlike(WHITESPACE_WORD_PATTERN)
    )

    def count_matches(pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    def build_metrics(words: Column, lines: Column) -> Column:
        metrics = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": count_matches("[#*$%&|<>]"),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            # Words ending in a symbol that does not end words in normal prose.
            "n_odd_words": count_matches(r"[#*$&|<>+=^_~@/\\](?!\S)"),
            "n_capitals": count_matches("[A-Z]"),
            "n_sentence_ends": count_matches(r"[.!?](?!\S)"),
            "n_stop_words": size(F.filter(words, lambda word: word.isin(STOP_WORDS))),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in metrics.items())
        )

    return let(
        tokenize_whitespace(text),
        lambda words: let(lines, lambda lines: build_metrics(words, lines)),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by an n-gram of REPEAT_WINDOW words that occurs more than once.

    Sorting makes duplicate n-grams adjacent. Integers sort fastest, so a first sort on packed hash and
    position eliminates most n-grams, and only those that share a hash are then sorted by their text.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(REPEAT_WINDOW)]

    def find_duplicates(
        sorted_items: Column, key_fn: Callable[[Column], Column]
    ) -> Column:
        def is_duplicate(item: Column, index: Column) -> Column:
            return key_fn(item).isin(
                key_fn(get(sorted_items, index - 1)),
                key_fn(get(sorted_items, index + 1)),
            )

        return F.filter(sorted_items, is_duplicate)

    def build_ngram_struct(start: Column) -> Column:
        return struct(
            concat_ws(" ", *get_ngram(start)).alias("words"), start.alias("start")
        )

    starts = sequence(lit(0), size(words) - REPEAT_WINDOW)
    packed_hashes = transform(
        starts, lambda start: shiftleft(xxhash64(*get_ngram(start)), 32) + start
    )
    candidates = let(
        sort_array(packed_hashes),
        lambda items: find_duplicates(items, lambda item: shiftright(item, 32)),
    )
    ngrams = transform(
        candidates,
        lambda item: build_ngram_struct(item.bitwiseAND(0xFFFFFFFF).cast("int")),
    )
    duplicates = let(
        sort_array(ngrams),
        lambda items: find_duplicates(items, lambda item: item["words"]),
    )
    positions = transform(
        duplicates,
        lambda item: array(
            *(item["start"] + offset for offset in range(REPEAT_WINDOW))
        ),
    )
    return when(
        size(words) > REPEAT_WINDOW, size(array_distinct(flatten(positions)))
    ).otherwise(0)
