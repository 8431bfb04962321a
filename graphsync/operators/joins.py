"""Join utilities that handle data skew.

Graphs have high-degree nodes, so joining edges to nodes is inherently skewed. Adaptive query execution cannot
split a skewed join whose other side is an aggregate, which is the usual case here, so hot keys are detected
from a sample and salted. Sampling only affects partitioning; results are always exact.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    explode,
    from_json,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from graphsync.session import get_shuffle_partitions

# Temporary columns, prefixed to avoid collisions with the caller's columns.
SALT = "_graphsync_salt"
HOT_KEY = "_graphsync_hot_key"
SAMPLE_FRACTION = 0.01
MIN_SAMPLED_ROWS = 5
# A key is hot if its rows alone would fill at least this fraction of an average partition.
HOT_PARTITION_FRACTION = 0.2
# Target size of each salt bucket, as a fraction of an average partition.
SALT_FRACTION = 0.05
# In compressed bytes: the minimum input per task, and the largest input worth repartitioning for parallelism.
MIN_TASK_BYTES = 128 << 10
MAX_SPREAD_BYTES = 12 << 20

# Maps the hash of each hot key to its number of salt buckets.
HotKeys = dict[int, int]


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for a DataFrame without triggering a job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_broadcastable(df: DataFrame) -> bool:
    """Check whether a DataFrame is within the session's broadcast threshold, so joining to it needs no shuffle."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition an input that Spark would read in very few tasks. Use before expensive per-row work."""
    size_bytes = 0 if df.isStreaming else estimate_size_bytes(df)
    if not MIN_TASK_BYTES < size_bytes <= MAX_SPREAD_BYTES:
        return df
    return df.repartition(
        min(
            df.sparkSession.sparkContext.defaultParallelism,
            size_bytes // MIN_TASK_BYTES + 1,
        )
    )


def find_hot_keys(df: DataFrame, on: Sequence[str]) -> HotKeys:
    """Detect hot keys by sampling the key columns, and assign each a salt count proportional to its frequency.

    Each hot key fills a minimum fraction of a partition, so there are at most a few per partition and all are returned.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    sampled = (
        df.select(*on)
        .sample(SAMPLE_FRACTION, seed=0)
        .select(xxhash64(*on).alias("key"))
    )
    counts_df = (
        sampled.rollup("key")
        .agg(count("*").alias("n"))
        .filter(col("n") >= MIN_SAMPLED_ROWS)
    )
    max_hot_keys = math.ceil(num_partitions / HOT_PARTITION_FRACTION)
    counts = dict(counts_df.orderBy(desc("n"), "key").limit(max_hot_keys + 1).collect())
    rows_per_partition = counts.pop(None, 0) / num_partitions
    fractions = {key: n / rows_per_partition for key, n in counts.items()}
    return {
        key: math.ceil(fraction / SALT_FRACTION)
        for key, fraction in fractions.items()
        if fraction >= HOT_PARTITION_FRACTION
    }


def add_salt(df: DataFrame, on: Sequence[str], hot: HotKeys) -> DataFrame:
    """Add a salt column that distributes the rows of hot keys across buckets and is 0 for all other keys.

    Hashing in the partition id distributes even identical rows. Unlike a random salt, it is stable across task
    retries, so no rows are lost or duplicated. It blocks predicate pushdown, so apply filters first.
    """
    hashable_columns = (
        name
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    )
    quoted_columns = ("`" + name.replace("`", "``") + "`" for name in hashable_columns)
    salt = pmod(xxhash64(spark_partition_id(), *quoted_columns), col(SALT)).cast("int")
    return _with_salt_counts(df, on, hot).withColumn(
        SALT, when(col(SALT) > 1, salt).otherwise(0)
    )


def replicate_hot_keys(df: DataFrame, on: Sequence[str], hot: HotKeys) -> DataFrame:
    """Replicate the rows of hot keys once per salt value, for joining to the output of ``add_salt``."""
    return _with_salt_counts(df, on, hot).withColumn(
        SALT, explode(sequence(lit(0), col(SALT) - 1))
    )


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join ``df``, which may be skewed, to a ``lookup_df`` that has few rows per key.

    ``how`` must be ``inner`` or one of the left joins. Unless one side is broadcastable or ``hot`` is given,
    this eagerly scans the key columns of ``df`` once, so they should be cheap to read.
    """
    if hot is None:
        hot = (
            {}
            if is_broadcastable(lookup_df) or is_broadcastable(df)
            else find_hot_keys(df, on)
        )
    if not hot:
        return df.join(lookup_df, list(on), how)
    return (
        add_salt(df, on, hot)
        .join(replicate_hot_keys(lookup_df, on, hot), [*on, SALT], how)
        .drop(SALT)
    )


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Semi-join a large ``df`` to a broadcastable ``keys_df``, so that a later join shuffles only matching rows."""
    if is_broadcastable(df) or not is_broadcastable(keys_df):
        return df
    return df.join(keys_df.select(*on).distinct(), list(on), "left_semi")


def full_outer_join(df: DataFrame, changes: DataFrame, on: Sequence[str]) -> DataFrame:
    """Full outer join on unique keys, avoiding Spark's usual shuffle of both sides when ``changes`` is small."""
    if is_broadcastable(df) or not is_broadcastable(changes):
        return df.join(changes, list(on), "full")
    unmatched = changes.join(prefilter_by_keys(df, changes, on), list(on), "left_anti")
    return df.join(changes, list(on), "left").unionByName(
        unmatched, allowMissingColumns=True
    )


def _with_salt_counts(df: DataFrame, on: Sequence[str], hot: HotKeys) -> DataFrame:
    """Add each key's salt count. The size of the broadcast hot key table is bounded by the partition count."""
    if not hot:
        return df.withColumn(SALT, lit(1))
    entries = explode(from_json(lit(json.dumps(hot)), "map<string,int>"))
    salt_counts = (
        df.sparkSession.range(0, 1, 1, 1)
        .select(entries)
        .selectExpr("bigint(key)", "value")
        .toDF(HOT_KEY, SALT)
    )
    return (
        df.join(broadcast(salt_counts), xxhash64(*on) == col(HOT_KEY), "left")
        .drop(HOT_KEY)
        .fillna({SALT: 1})
    )
