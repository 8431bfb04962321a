"""Version compaction, point-in-time snapshots and per-key version history for an export."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    count,
    desc,
    lag,
    lead,
    lit,
    max_by,
    row_number,
    struct,
    when,
    xxhash64,
)

from graphsync.functions.properties import strip_reserved
from graphsync.functions.timestamps import floor_div
from graphsync.model import Kind
from graphsync.operators.joins import find_hot_keys
from graphsync.operators.validation import get_latest_valid_records, get_valid_records

# A hot key's history is split into time slices of this width to bound the rows per window partition.
SLICE_WIDTH = 4_096


def compact_versions(rows: DataFrame, kind: Kind) -> DataFrame:
    """Return the latest record per key, with statistics over all of its versions.

    ``n_rows`` counts valid rows and ``n_contents`` their distinct contents. ``conflict`` is true
    if rows at the latest timestamp differ in content, so the tie-break selected the record.
    """
    records = get_valid_records(rows, kind).withColumn(
        "content", strip_reserved("properties")
    )
    per_content = records.groupBy(*kind.join_key, "content").agg(
        count("*").alias("n_rows"), F.max(struct("ts", "properties")).alias("newest")
    )
    ts = col("newest.ts")
    max_latest_content = F.max(struct(ts, "content"))["content"]
    min_latest_content = F.min(struct(bitwise_not(ts), "content"))["content"]
    per_key = per_content.groupBy(*kind.join_key).agg(
        F.max("newest").alias("newest"),
        F.sum("n_rows").alias("n_rows"),
        count("*").alias("n_contents"),
        (max_latest_content != min_latest_content).alias("conflict"),
    )
    return per_key.select(
        *kind.key, "newest.properties", "newest.ts", "n_rows", "n_contents", "conflict"
    )


def get_records_as_of(
    rows: DataFrame, deletions: DataFrame, kind: Kind, cutoff: int
) -> DataFrame:
    """Return the latest record per key as of ``cutoff``, excluding those deleted at or after their own timestamp."""
    within_cutoff = col("ts") <= cutoff
    latest_deletions = (
        deletions.filter(within_cutoff)
        .groupBy(*kind.join_key)
        .agg(F.max("ts").alias("deleted_at"))
    )
    records = get_latest_valid_records(rows.filter(within_cutoff), kind).join(
        latest_deletions, kind.join_key, "left"
    )
    return records.filter("deleted_at IS NULL OR deleted_at < ts").select(
        *kind.record_columns
    )


def history(rows: DataFrame, kind: Kind) -> DataFrame:
    """Build the SCD Type 2 history of each key's ``content``, with ``version``, ``valid_from`` and ``valid_to``.

    ``valid_to`` is null for the current version. A window partitioned by key alone would put all
    versions of a hot key in one task. To avoid that skew, hot keys are split into time slices that
    are numbered independently and then merged using one summary row per slice.
    """
    hot_key_hashes = find_hot_keys(rows, kind.key)
    if not hot_key_hashes:
        return _build_versions(_states(rows, kind), kind.join_key).select(
            *kind.key, *_VERSION_COLUMNS
        )
    is_hot = xxhash64(*kind.key).isin(list(hot_key_hashes))
    regular_versions = _build_versions(
        _states(rows.filter(~is_hot), kind), kind.join_key
    )
    sliced_states = _states(rows.filter(is_hot), kind).withColumn(
        "slice", floor_div(col("ts"), SLICE_WIDTH)
    )
    hot_versions = _merge_version_slices(
        _build_versions(sliced_states, [*kind.join_key, "slice"]), kind
    )
    return regular_versions.unionByName(hot_versions).select(
        *kind.key, *_VERSION_COLUMNS
    )


_VERSION_COLUMNS = ("version", "content", "valid_from", "valid_to")


def _states(rows: DataFrame, kind: Kind) -> DataFrame:
    """Return the content of each key at each of its timestamps."""
    per_timestamp = get_valid_records(rows, kind).groupBy(*kind.join_key, "ts")
    return per_timestamp.agg(strip_reserved(F.max("properties")).alias("content"))


def _build_versions(states: DataFrame, partition_columns: list[str]) -> DataFrame:
    window = Window.partitionBy(*partition_columns).orderBy("ts")
    flagged = states.withColumn(
        "unchanged", lag("content").over(window).eqNullSafe(col("content"))
    )
    return flagged.filter("NOT unchanged").select(
        *partition_columns,
        row_number().over(window).alias("version"),
        "content",
        col("ts").alias("valid_from"),
        lead("ts").over(window).alias("valid_to"),
    )


def _merge_version_slices(versions: DataFrame, kind: Kind) -> DataFrame:
    """Merge consecutive slices: collapse adjacent equal versions, renumber, and close validity intervals."""
    slice_key = [*kind.join_key, "slice"]
    is_first = col("version") == 1
    slices = versions.groupBy(*slice_key).agg(
        F.max("version").alias("n_versions"),
        F.max(when(is_first, struct("content", "valid_from", "valid_to"))).alias(
            "first"
        ),
        max_by("content", "version").alias("last_content"),
    )
    slice_window = Window.partitionBy(*kind.join_key).orderBy("slice")
    preceding_window = slice_window.rowsBetween(Window.unboundedPreceding, -1)
    following_window = preceding_window.orderBy(desc("slice"))
    slices = slices.withColumn(
        "continues",
        lag("last_content").over(slice_window).eqNullSafe(col("first.content")),
    )
    n_merged = col("continues").cast("int")
    first_change_ts = when(col("continues"), col("first.valid_to")).otherwise(
        col("first.valid_from")
    )
    slice_boundaries = slices.select(
        *slice_key,
        "continues",
        (
            coalesce(F.sum(col("n_versions") - n_merged).over(preceding_window), lit(0))
            - n_merged
        ).alias("offset"),
        F.min(first_change_ts).over(following_window).alias("next_change"),
    )
    deduplicated = versions.join(slice_boundaries, slice_key).filter(
        ~(is_first & col("continues"))
    )
    return deduplicated.select(
        *kind.key,
        (col("version") + col("offset")).cast("int").alias("version"),
        "content",
        "valid_from",
        coalesce("valid_to", "next_change").alias("valid_to"),
    )
