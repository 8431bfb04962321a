"""Predefined queries over the ``documents``, ``pages``, ``benchmark``, ``labels`` and ``conversations`` tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    concat,
    length,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    zeroifnull,
)

from graphsync.llm.chat import format_conversations
from graphsync.llm.corpus import in_fold, read_table
from graphsync.llm.decontamination import find_contamination
from graphsync.llm.html_extraction import extract_main_text
from graphsync.llm.language_model import score_documents
from graphsync.llm.licenses import scan_licenses
from graphsync.llm.piece_lattice import Vocabulary
from graphsync.llm.quality_classifier import train_quality_classifier
from graphsync.llm.quality_rules import evaluate_quality
from graphsync.llm.segmentation import sample_segmentations
from graphsync.llm.simhash import group_near_duplicates
from graphsync.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model

# Holdout fold of each classifier, as (remainder, number of folds).
QUALITY_FOLD, TOXICITY_FOLD = (0, 5), (2, 4)
# Scores at or above this threshold are classified as label 1.
THRESHOLD = 0.3


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page."""
    pages_df = extract_main_text(read_table(spark, folder, "pages"))
    return pages_df.select(
        "page_id",
        "url",
        "text",
        length("text").cast("long").alias("n_chars"),
        "n_kept_blocks",
    )


def license_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's license phrase positions, matched labels and highest template coverage."""
    return scan_licenses(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        size("phrases").cast("long").alias("n_base"),
        array_min("phrases.start").alias("first_word"),
        array_max("phrases.start").alias("last_word"),
        _join_labels(col("phrases.label")).alias("base_labels"),
        _join_labels(concat("phrases.label", "spans.label")).alias("labels"),
        zeroifnull(array_max("spans.coverage")).alias("score"),
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document with a trigram language model trained on the full corpus."""
    return score_documents(read_table(spark, folder, "documents"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each document's word and item overlap with the benchmark."""
    overlap_df = find_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    return overlap_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("long").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
        "n_near",
    )


def formatted_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Render each conversation in the default chat format, along with its loss mask spans."""
    return format_conversations(read_table(spark, folder, "conversations"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document with a quality classifier trained on four of the five label folds."""
    documents_df = read_table(spark, folder, "documents")
    classifier = train_quality_classifier(
        documents_df, _read_training_labels(spark, folder, "quality", QUALITY_FOLD)
    )
    return _select_predictions(
        documents_df.withColumn("score", classifier.score("text")), QUALITY_FOLD
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest ID in its near-duplicate group."""
    groups_df = group_near_duplicates(read_table(spark, folder, "documents"))
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def sampled_segmentations(spark: SparkSession, folder: str) -> DataFrame:
    """Sample distinct SentencePiece encodings of each document, with a round-trip check for each."""
    return sample_segmentations(read_table(spark, folder, "documents"), Vocabulary())


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's base counts, keep/drop decision and underlying quality probability."""
    quality_df = evaluate_quality(
        read_table(spark, folder, "documents").select("doc_id", "text"), keep_text=False
    ).table
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return quality_df.select("doc_id", *count_cols, "base_failed", "kept", "quality")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document with a toxicity model trained on three of the four label folds."""
    scored_df = score_toxicity(
        read_table(spark, folder, "documents"), build_toxicity_model(spark, folder)
    )
    return _select_predictions(
        scored_df, TOXICITY_FOLD, size("hits").cast("long").alias("n_hits")
    )


def build_toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    """Train a toxicity model on the documents and training labels in ``folder``."""
    labels_df = _read_training_labels(spark, folder, "toxic", TOXICITY_FOLD)
    return train_toxicity_model(read_table(spark, folder, "documents"), labels_df)


def _read_training_labels(
    spark: SparkSession, folder: str, label_col: str, holdout_fold: tuple[int, int]
) -> DataFrame:
    labels_df = read_table(spark, folder, "labels").filter(
        ~in_fold("doc_id", *holdout_fold)
    )
    return labels_df.select("doc_id", col(label_col).alias("label"))


def _select_predictions(
    scored_df: DataFrame, holdout_fold: tuple[int, int], *extra_cols: Column
) -> DataFrame:
    predicted = (col("score") >= THRESHOLD).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id",
        in_fold("doc_id", *holdout_fold).alias("held_out"),
        "score",
        predicted,
        *extra_cols,
    )


def _join_labels(labels: Column) -> Column:
    return array_join(sort_array(array_distinct(labels)), ",")
