"""Corpus preprocessing pipeline: quality and toxicity filtering, near-deduplication, decontamination, tokenization.

Each stage takes the previous stage's output and the dataset directory containing ``labels`` and
``benchmark``. Every stage except the last filters rows and preserves the input schema. Null texts are
treated as empty and dropped by the quality filter, duplicate rows are removed during near-deduplication,
and every stage accepts an empty DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from graphsync.llm.corpus import read_table
from graphsync.llm.decontamination import drop_contaminated
from graphsync.llm.piece_lattice import Vocabulary
from graphsync.llm.quality_rules import evaluate_quality
from graphsync.llm.queries import THRESHOLD, build_toxicity_model
from graphsync.llm.segmentation import sample_segmentations
from graphsync.llm.simhash import drop_near_duplicates
from graphsync.sources.runs import Run


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the base check and that the quality rules' label model classifies as good."""
    return evaluate_quality(docs).kept


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that the dataset's toxicity model scores below the threshold."""
    return docs.filter(
        build_toxicity_model(spark, sf_dir).findings("text")["score"] < THRESHOLD
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def drop_benchmark_overlap(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents with less than 5% overlap with benchmark passages."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return sampled SentencePiece encodings for each document."""
    return sample_segmentations(docs, Vocabulary())


STAGES = [
    ("quality_rules", keep_good_quality),
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_overlap),
    ("sentencepiece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the dataset's documents, materializing each stage's output in the shared directory."""
    pipeline_run = Run(spark)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = pipeline_run.write(name, stage(spark, docs, sf_dir)).table
    return pipeline_run.finish(docs).table
