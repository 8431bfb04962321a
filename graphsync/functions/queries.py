"""Built-in queries that each apply one column function to the tables in a dataset directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode, size

from graphsync.functions import properties
from graphsync.functions.json_text import to_compact_json
from graphsync.functions.keys import union_kinds
from graphsync.model import MIXED_KEY, Kind
from graphsync.operators.changes import classify_changes
from graphsync.operators.joins import ensure_parallelism
from graphsync.operators.validation import get_latest_valid_records
from graphsync.remote.calls import explode_reply_records, join_call_logs
from graphsync.sources.dataset import Dataset


def parse_properties(spark: SparkSession, folder: str) -> DataFrame:
    """Explode the export's well-formed property lists into one row per entry, numbered in sorted order."""
    export_df = ensure_parallelism(union_kinds(Dataset(spark, folder).rows))
    entries = properties.sort_properties(properties.parse_properties(col("properties")))
    return export_df.select(
        *MIXED_KEY, "ts", posexplode(entries).alias("pos", "entry")
    ).selectExpr(
        *MIXED_KEY, "ts", "pos + 1 AS pos", "entry.name AS property", "entry.value"
    )


def sort_properties(spark: SparkSession, folder: str) -> DataFrame:
    """Return each stored record with its full property list as canonical JSON, suitable for string comparison."""
    stored_df = union_kinds(
        lambda kind: Dataset(spark, folder).stored(kind).select(*kind.key, "properties")
    )
    return stored_df.withColumn(
        "properties", to_compact_json(properties.sort_properties("properties"))
    )


def strip_reserved_properties(spark: SparkSession, folder: str) -> DataFrame:
    """Return each stored record's content and the number of reserved entries added by the store."""
    stored_df = union_kinds(
        lambda kind: Dataset(spark, folder).stored(kind).select(*kind.key, "properties")
    )
    content = properties.strip_reserved("properties")
    n_reserved = size("properties") - size(content)
    return stored_df.select(
        *MIXED_KEY,
        properties.to_sorted_json(content).alias("content"),
        n_reserved.alias("n_reserved"),
    )


def properties_equal(spark: SparkSession, folder: str) -> DataFrame:
    """Compare exported and stored property lists for each matching key, with and without reserved entries."""
    dataset = Dataset(spark, folder)

    def compare_properties(kind: Kind) -> DataFrame:
        changes_df = classify_changes(
            get_latest_valid_records(dataset.rows(kind), kind),
            dataset.stored(kind),
            kind,
        )
        return changes_df.filter(col(kind.id).isNotNull()).select(
            *kind.key,
            properties.same_entries("properties", "stored_properties").alias(
                "same_entries"
            ),
            properties.same_content("properties", "stored_properties").alias(
                "same_content"
            ),
        )

    return union_kinds(compare_properties)


def coerce_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """Return each raw timestamp (numeric or string) in the store's responses with its coerced integer value."""
    dataset = Dataset(spark, folder)
    calls_df = join_call_logs(dataset.requests(), dataset.replies(), "inner")
    records_df = explode_reply_records(
        calls_df, "request_id", col("record.timestamp").alias("echoed")
    )
    return records_df.select("request_id", "pos", "echoed", "ts")
