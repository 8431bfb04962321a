"""Toxicity scoring based on fuzzy lexicon matching and the context of each match.

A match is weighted up when it addresses someone and down when it is quoted or reported speech. The
score is computed from the weighted sum of matches and its density. Labelled examples are used to extend
the lexicon to their languages, allowlist harmless words that resemble its terms, and calibrate the score.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Mapping

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    explode_outer,
    expr,
    inline,
    length,
    log,
    sort_array,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from graphsync.llm.columns import apply_text_udf, with_struct_fields
from graphsync.llm.corpus import sample_labelled_examples
from graphsync.llm.fuzzy_lexicon import MIN_FUZZY_LENGTH, STEM, Lexicon
from graphsync.llm.quality_classifier import sigmoid
from graphsync.operators.joins import lookup
from graphsync.session import releasing_shuffles
from graphsync.sources.runs import Run, SavedTable

WORD = re.compile(r"[@$]?\w+(?:[@$*!]+\w+)*")
# Common English insults, used as the default seed lexicon.
INSULTS = """
    asshole bastard bitch clown cretin disgusting dumb dumbass fuck fucking idiot imbecile
    jerk loser moron pathetic scum scumbag shit stupid trash worthless
""".split()
# Context cues for direct address and reported speech, in English, German, French and Spanish.
SECOND_PERSON_WORDS = frozenset(
    "you your yourself u ur du dich dein deine toi vous tu eres usted".split()
)
REPORTED_SPEECH_WORDS = frozenset(
    """said says called calling wrote quote quoted quoting word words term slur insult
    sagte nannte wort dit appelé mot dijo llamó palabra""".split()
)
OPENING_QUOTE = re.compile(r"""[„«]|(?<![^\s(\[:])["“'‘](?=\S)""")
CLOSING_QUOTE = re.compile(r"""»|(?<=\S)["”“'’](?!\w)""")
# Number of words on each side of a match to search for context cues and for quotation marks.
CUE_WINDOW, QUOTE_WINDOW = 5, 15
# Log-odds that a match is abusive: the baseline, followed by the adjustment for each context cue.
BARE = 1.5
ADDRESSED = 1.5
QUOTED = -3.5
REPORTED = -2.0
EDIT_DISCOUNT = 0.8
# Density is evidence per 100 words, smoothed by adding this constant to the word count.
DENSITY_PADDING = 50
# Intercept, evidence coefficient and density coefficient. Also the prior mean for calibration.
DEFAULT_COEFFICIENTS = (-4.0, 2.0, 2.5)

# Minimum toxic-to-clean odds ratio and minimum log-likelihood ratio for a term to be learned.
MIN_ODDS_RATIO, MIN_SIGNIFICANCE = 12.0, 10.0
MIN_STEM, MAX_STEM = 4, 12
# Per-character factor by which a shorter stem's significance must exceed that of a longer stem or the full word.
SPECIFICITY_BONUS = 1.02
# Cap the terms selected per toxic example, so a heavily duplicated one cannot add all its rare words to the lexicon.
TERMS_PER_EXAMPLE = 3

FINDINGS_SCHEMA = """
    score double, evidence double, n_words bigint,
    hits array<struct<position: bigint, word: string, term: string, edits: int, abuse: double>>
"""


class ToxicityModel:
    """Lexicon-based toxicity scorer. ``terms`` maps each term, or stem ending in ``*``, to a weight from 0 to 1."""

    def __init__(
        self,
        terms: Mapping[str, float] | None = None,
        innocent: Collection[str] = (),
        coefficients: tuple[float, float, float] = DEFAULT_COEFFICIENTS,
    ):
        self.terms = dict.fromkeys(INSULTS, 1.0) if terms is None else dict(terms)
        self.lexicon = Lexicon(self.terms, innocent, stretched=True)
        self.coefficients = coefficients

    def judge(self, text: bytes) -> tuple[float, float, int, list[tuple]]:
        """Score one text and return a tuple matching ``FINDINGS_SCHEMA``."""
        lowered = _decode_lower(text)
        words = WORD.findall(lowered)
        matches = {
            word: match for word in set(words) if (match := self.lexicon.match(word))
        }
        spans = [token.span() for token in WORD.finditer(lowered)] if matches else []
        hits = [
            (
                index,
                word,
                matches[word].term,
                matches[word].edits,
                _abuse_probability(lowered, words, spans, index),
            )
            for index, word in enumerate(words if matches else ())
            if word in matches
        ]
        evidence = float(
            sum(
                self.terms[term] * EDIT_DISCOUNT**edits * abuse
                for _, _, term, edits, abuse in hits
            )
        )
        return (
            sigmoid(_score_features(evidence, len(words)) @ self.coefficients),
            evidence,
            len(words),
            hits,
        )

    def findings(self, text: Column | str) -> Column:
        """Score each full text and return a struct column matching ``FINDINGS_SCHEMA``."""
        return apply_text_udf(self.judge, FINDINGS_SCHEMA, text)


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Add ``score`` (0 to 1), ``evidence``, ``n_words`` and the underlying ``hits`` to each row.

    Null or empty text has no hits and gets the baseline score. Each row is scored independently on its full
    text, so duplicate rows get the same score and empty input gives an empty result. Existing columns with
    the same names are overwritten, and all other columns are preserved.
    """
    return with_struct_fields(documents, model.findings(text_col))


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    seed_terms: Collection[str] = tuple(INSULTS),
    max_examples: int = 40_000,
    key_col: str = "doc_id",
    text_col: str = "text",
) -> ToxicityModel:
    """Train on up to ``max_examples`` rows of ``labels`` (key, label), sampled by ``sample_labelled_examples``.

    The limit also bounds the lexicon and all other data collected to the driver. With no examples, the
    model uses ``seed_terms`` and the default coefficients.
    """
    run = Run(documents.sparkSession)
    with releasing_shuffles(run.spark):
        examples = sample_labelled_examples(
            run, documents, labels, max_examples, key_col, text_col
        ).table
        counts = (
            _explode_words(examples)
            .groupBy("word")
            .agg(F.sum("label").alias("toxic"), count("*").alias("texts"))
        )
        vocabulary = run.write(
            "vocabulary", counts, {"share": try_divide(F.sum("toxic"), F.sum("texts"))}
        )
        seed_weights = _compute_term_weights(
            vocabulary.table.filter(
                col("word").isin(list(seed_terms))
            ).withColumnRenamed("word", "term")
        )
        terms = {
            **dict.fromkeys(seed_terms, 1.0),
            **seed_weights,
            **_learn_terms(run, examples, vocabulary),
        }
        allowlist = _find_allowlist_words(vocabulary, Lexicon(terms, stretched=True))
        scored = examples.select(
            "label", ToxicityModel(terms, allowlist).findings("text").alias("found")
        )
        calibration_data = scored.select(
            "found.evidence", "found.n_words", "label"
        ).toArrow()
    return ToxicityModel(
        terms,
        allowlist,
        _calibrate(*(column.to_numpy() for column in calibration_data.columns)),
    )


def _decode_lower(text: bytes) -> str:
    return text.decode(errors="replace").lower()


def _abuse_probability(
    text: str, words: list[str], spans: list[tuple[int, int]], index: int
) -> float:
    """Estimate the probability that the match at ``words[index]`` is abusive rather than quoted or reported."""
    context = words[max(index - CUE_WINDOW, 0) : index + CUE_WINDOW + 1]
    start, stop = spans[index]
    left = spans[index - QUOTE_WINDOW][0] if index >= QUOTE_WINDOW else 0
    right = (
        spans[index + QUOTE_WINDOW][1]
        if index + QUOTE_WINDOW < len(spans)
        else len(text)
    )
    quote_start = max(
        (quote.end() for quote in OPENING_QUOTE.finditer(text, left, start + 1)),
        default=None,
    )
    closing_quote = quote_start and CLOSING_QUOTE.search(text, quote_start, right)
    is_quoted = bool(closing_quote) and closing_quote.start() >= stop
    is_addressed = not is_quoted and not SECOND_PERSON_WORDS.isdisjoint(context)
    is_reported = not REPORTED_SPEECH_WORDS.isdisjoint(context)
    return sigmoid(
        BARE + ADDRESSED * is_addressed + QUOTED * is_quoted + REPORTED * is_reported
    )


def _score_features(
    evidence: float | np.ndarray, n_words: int | np.ndarray
) -> np.ndarray:
    """Build the logistic regression features for one text or a batch of texts."""
    density = 100 * evidence / (n_words + DENSITY_PADDING)
    return np.array([np.ones_like(evidence), np.log1p(evidence), np.log1p(density)]).T


def _explode_words(examples: DataFrame) -> DataFrame:
    distinct_words = apply_text_udf(
        lambda text: list(set(WORD.findall(_decode_lower(text)))),
        "array<string>",
        "text",
    )
    return examples.select(
        "draw", "label", explode_outer(distinct_words).alias("word")
    ).dropna()


def _compute_term_weights(term_counts: DataFrame) -> dict[str, float]:
    """Return the fraction of each term's texts that are toxic, smoothed with two toxic pseudocounts."""
    return dict(
        term_counts.select("term", (col("toxic") + 2) / (col("texts") + 2)).collect()
    )


def _learn_terms(
    run: Run, examples: DataFrame, vocabulary: SavedTable
) -> dict[str, float]:
    """Learn weights for words and stems that are significantly associated with toxic texts.

    A term must also rank among the top terms of at least one toxic example. For stems too short for fuzzy
    matching, the source words are included as well, so that their misspellings match.
    """
    base_rate = vocabulary.counts["share"]
    if base_rate is None or not 0 < base_rate < 1:
        return {}
    stems_expr = f"transform(sequence({MIN_STEM}, {MAX_STEM}), n -> if(n <= length(word), left(word, n) || '{STEM}', NULL))"
    word_forms = vocabulary.table.withColumn(
        "term", explode(expr(f"array_append(array_compact({stems_expr}), word)"))
    )
    counts = word_forms.groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("texts").alias("texts")
    )

    n_toxic, n_texts = col("toxic"), col("texts")
    n_clean = n_texts - n_toxic
    significance = n_toxic * log(n_toxic / n_texts / base_rate) + zeroifnull(
        n_clean * log(n_clean / n_texts / (1 - base_rate))
    )
    specificity = length("term") + when(col("term").endswith(STEM), -1).otherwise(1)
    meets_odds_ratio = n_toxic * (1 - base_rate) >= MIN_ODDS_RATIO * n_clean * base_rate
    significant_terms = counts.filter(
        meets_odds_ratio & (significance >= MIN_SIGNIFICANCE)
    ).select(
        "term",
        struct(
            significance * SPECIFICITY_BONUS**specificity, "term", n_toxic, n_texts
        ).alias("form"),
    )
    significant_terms = run.write("telling", significant_terms).table
    candidates = lookup(
        word_forms.filter(n_toxic > 0).select("word", "term"),
        significant_terms,
        ["term"],
        "inner",
    )
    best_forms = run.write(
        "best_forms", candidates.groupBy("word").agg(F.max("form").alias("form"))
    ).table
    toxic_words = run.write(
        "toxic_words", _explode_words(examples.filter("label >= 0.5"))
    ).table
    form_with_word = col("form").withField("word", col("word"))
    top_forms = F.slice(
        sort_array(collect_list(form_with_word), asc=False), 1, TERMS_PER_EXAMPLE
    )
    forms_by_example = (
        lookup(toxic_words, best_forms, ["word"], "inner")
        .groupBy("draw")
        .agg(top_forms.alias("forms"))
    )
    terms_expr = f"explode(if(length(term) <= {MIN_FUZZY_LENGTH}, array(term, word), array(term))) AS term"
    return _compute_term_weights(
        forms_by_example.select(inline("forms"))
        .selectExpr(terms_expr, "toxic", "texts")
        .distinct()
    )


def _find_allowlist_words(vocabulary: SavedTable, lexicon: Lexicon) -> list[str]:
    """Find false positives: lexicon matches that occur in at least two clean texts and in fewer toxic ones."""
    n_toxic = col("toxic")
    n_clean = col("texts") - col("toxic")
    benign_words = vocabulary.table.filter((n_clean >= 2) & (n_toxic < n_clean))
    matches_lexicon = apply_text_udf(
        lambda word: lexicon.match(word.decode()) is not None, "boolean", "word"
    )
    return [
        word
        for (word,) in benign_words.filter(matches_lexicon).select("word").collect()
    ]


def _calibrate(
    evidence: np.ndarray, n_words: np.ndarray, labels: np.ndarray
) -> tuple[float, float, float]:
    """Fit a logistic regression by damped Newton steps, with a unit-variance normal prior centered on the defaults."""
    features = _score_features(evidence, n_words)
    prior = np.array(DEFAULT_COEFFICIENTS)
    coefficients = prior.copy()
    for _ in range(100):
        predicted = 0.5 + 0.5 * np.tanh(features @ coefficients / 2)
        gradient = features.T @ (predicted - labels) + coefficients - prior
        step = np.linalg.solve(
            features.T * (predicted * (1 - predicted)) @ features + np.eye(3), gradient
        )
        coefficients -= step / max(np.linalg.norm(step), 1)
    return tuple(coefficients.round(9).tolist())
