"""Utilities for reading a dataset's text tables and sampling labelled examples from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, crc32, xxhash64

from graphsync.llm.columns import coalesce_text
from graphsync.operators.joins import estimate_size_bytes
from graphsync.sources.dataset import Dataset
from graphsync.sources.runs import Run, SavedTable

# Minimum input size per task, and maximum table size worth shuffling for parallelism (both in compressed bytes).
MIN_TASK_BYTES = 512 << 10
MAX_SPREAD_BYTES = 128 << 20


def read_table(spark: SparkSession, dataset_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet``. A single small file is repartitioned across cores, since text processing is expensive."""
    df = spark.read.parquet(Dataset(spark, dataset_dir).path(name))
    size_bytes = estimate_size_bytes(df)
    if (
        not 2 * MIN_TASK_BYTES <= size_bytes <= MAX_SPREAD_BYTES
        or len(df.inputFiles()) > 1
    ):
        return df
    return df.repartition(
        min(spark.sparkContext.defaultParallelism, size_bytes // MIN_TASK_BYTES)
    )


def in_fold(key: str, fold: int, num_folds: int) -> Column:
    """Return whether the CRC-32 of the key as a string, modulo ``num_folds``, is ``fold``. Null keys are in no fold."""
    return (crc32(col(key).cast("string").cast("binary")) % num_folds).eqNullSafe(fold)


def sample_labelled_examples(
    run: Run,
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int,
    key: str,
    text: str,
) -> SavedTable:
    """Write the ``text`` and ``label`` of the ``max_examples`` labelled keys with the smallest hash (``draw``).

    ``labels`` contains ``key`` and a ``label`` between 0 and 1. Null keys and labels are dropped. Duplicate
    keys are aggregated to their mean label and their lexicographically greatest text.
    """
    valid_labels = labels.select(
        col(key).alias("key"), col("label").cast("double")
    ).dropna()
    mean_labels = (
        valid_labels.groupBy("key")
        .agg(avg("label").alias("label"))
        .withColumn("draw", xxhash64("key"))
    )
    sampled_labels = broadcast(mean_labels.orderBy("draw", "key").limit(max_examples))
    examples = documents.select(
        col(key).alias("key"), coalesce_text(text).alias("text")
    ).join(sampled_labels, "key")
    return run.write(
        "examples", examples.groupBy("draw", "label").agg(F.max("text").alias("text"))
    )
