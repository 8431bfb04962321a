"""Predefined queries that build requests from a dataset folder's export or analyze its call log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from graphsync.functions.keys import union_kinds
from graphsync.functions.properties import (
    to_sorted_json,
    serialize_properties,
    strip_reserved,
)
from graphsync.model import EDGE, KINDS, MIXED_KEY
from graphsync.operators.validation import get_latest_valid_records
from graphsync.remote import audits, encoding, lookups, mirror, recovery, waves
from graphsync.remote.calls import join_call_logs
from graphsync.sources.dataset import Dataset


def wire_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Return each exported record serialized as JSON for both lookup and write requests."""
    dataset = Dataset(spark, folder)
    return union_kinds(
        lambda kind: get_latest_valid_records(dataset.rows(kind), kind).select(
            *kind.key, encoding.wire_key(kind), encoding.wire_record(kind)
        )
    )


def encode_request_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Return each exported record in wire format, with its batch id."""
    return encoding.write_request_batches(Dataset(spark, folder).export()).table


def batch_records(spark: SparkSession, folder: str) -> DataFrame:
    """Batch the export into requests, returning one row per batch with its payload."""
    outputs = encoding.write_request_batches(Dataset(spark, folder).export()).outputs
    payloads = {kind.name: outputs[f"{kind.name}_payloads"].table for kind in KINDS}
    return DataFrame.unionByName(
        *(
            table.select(lit(kind).alias("kind"), "*")
            for kind, table in payloads.items()
        )
    )


def schedule_edge_writes(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each exported edge a wave and one of eight writers, so concurrent writers never contend for a node."""
    return waves.assign_waves(Dataset(spark, folder).rows(EDGE), writers=8)


def decode_replies(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per record that a usable reply reports as written or found."""
    dataset = Dataset(spark, folder)
    reply_records = recovery.decode_replies(dataset.requests(), dataset.replies()).table
    return serialize_properties(
        reply_records.select(
            "request_id",
            "pos",
            "task",
            *MIXED_KEY,
            "record_id",
            "src_id",
            "dst_id",
            "ts",
            "properties",
        )
    )


def unacknowledged_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return the records in each write request that its reply does not acknowledge."""
    return serialize_properties(
        recovery.unacknowledged_records(logged_calls(Dataset(spark, folder)))
    )


def failed_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return the records still unwritten after their batch's last attempt, with the failure cause."""
    return serialize_properties(
        recovery.write_failed_records(logged_calls(Dataset(spark, folder))).table
    )


def resume_remote_load(spark: SparkSession, folder: str) -> DataFrame:
    """Return the exported records that the call log does not yet show as written."""
    dataset = Dataset(spark, folder)
    return recovery.resume_load(dataset.export(), logged_calls(dataset)).table


def classify_from_lookups(spark: SparkSession, folder: str) -> DataFrame:
    """Determine the action for each exported record that was looked up, based on the store's replies."""
    dataset = Dataset(spark, folder)
    calls = logged_calls(dataset)
    return union_kinds(
        lambda kind: lookups.classify_by_lookup_results(
            get_latest_valid_records(dataset.rows(kind), kind),
            lookups.resolve_lookup_results(calls, kind),
            kind,
        ).drop("properties", "ts")
    )


def refresh_mirror(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored graph after replaying all acknowledged writes, with the ids assigned by the store."""
    dataset = Dataset(spark, folder)
    refreshed = mirror.refresh_mirror(
        dataset.trial_store(), logged_calls(dataset, "inner")
    ).table
    content = to_sorted_json(strip_reserved("properties")).alias("content")
    return refreshed.select(
        *MIXED_KEY, "record_id", *EDGE.endpoint_ids, content, "ts", "request_id"
    )


def write_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count successes and failures by write task, attempt and status."""
    dataset = Dataset(spark, folder)
    return audits.write_summary(dataset.requests(), dataset.replies())


def audit_replies(spark: SparkSession, folder: str) -> DataFrame:
    """Return the calls whose reply is missing, malformed or inconsistent with the request."""
    return audits.find_reply_anomalies(logged_calls(Dataset(spark, folder), "full"))


def audit_lost_writes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the acknowledged writes that are not reflected in the stored graph."""
    dataset = Dataset(spark, folder)
    calls = logged_calls(dataset, "inner")
    return union_kinds(
        lambda kind: audits.find_lost_writes(calls, dataset.stored(kind), kind)
    )


def approx_call_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate call latency by task and request size."""
    dataset = Dataset(spark, folder)
    return audits.estimate_call_latency(dataset.requests(), dataset.replies())


def logged_calls(dataset: Dataset, how: str = "left") -> DataFrame:
    """Join the dataset's requests to their replies."""
    return join_call_logs(dataset.requests(), dataset.replies(), how)
