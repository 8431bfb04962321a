"""Predefined queries that each run one streaming job over all available data in a dataset folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from graphsync.functions.properties import to_sorted_json, strip_reserved
from graphsync.model import EDGE, NODE, Kind
from graphsync.remote.protocol import REPLY_LOG_SCHEMA, REQUEST_LOG_SCHEMA
from graphsync.sources.dataset import Dataset
from graphsync.sources.runs import Run
from graphsync.streaming.intake import PendingEdgeBuffer, StreamingValidator
from graphsync.streaming.micro_batches import read_stream, read_export_stream
from graphsync.streaming.monitoring import ReplyMonitor, WriteHealthMonitor
from graphsync.streaming.sync import StreamSync


def stream_sync_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the export into the node table and return the latest version of each node."""
    dataset = Dataset(spark, folder)
    job = StreamSync(dataset.trial_store(), NODE, Run(spark).folder)
    job.start(_rows(dataset, NODE)).awaitTermination()
    return job.table().select(
        *NODE.key,
        to_sorted_json(strip_reserved("properties")).alias("content"),
        "ts",
        "node_id",
    )


def stream_edge_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Stream exported edges and edge deletions into the edge table and return the result."""
    dataset = Dataset(spark, folder)
    job = StreamSync(dataset.trial_store(), EDGE, Run(spark).folder)
    job.start(
        _rows(dataset, EDGE),
        read_stream(spark, dataset.deletions_path(EDGE), EDGE.deletion_schema),
    ).awaitTermination()
    return job.table().select(
        *EDGE.key, to_sorted_json(strip_reserved("properties")).alias("content"), "ts"
    )


def stream_hold_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Return the status of each streamed edge: released, or still waiting for an endpoint."""
    dataset = Dataset(spark, folder)
    job = PendingEdgeBuffer(dataset.trial_store(), Run(spark).folder)
    job.start(_rows(dataset, NODE), _rows(dataset, EDGE)).awaitTermination()
    return job.statuses()


def stream_validate_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Return hourly counts of edge stream rows by validation outcome, plus the distinct valid row count."""
    job = StreamingValidator(spark, EDGE, Run(spark).folder)
    job.start(_rows(Dataset(spark, folder), EDGE)).awaitTermination()
    return job.hourly_counts()


def stream_reply_timeouts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each streamed request as answered within a minute, answered late, or unanswered."""
    job = ReplyMonitor(spark, Run(spark).folder)
    job.start(*_read_call_log_streams(Dataset(spark, folder))).awaitTermination()
    return job.statuses(timeout_seconds=60)


def stream_write_health(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fraction of unacknowledged records per write task over one-hour sliding windows."""
    job = WriteHealthMonitor(spark, Run(spark).folder)
    job.start(*_read_call_log_streams(Dataset(spark, folder))).awaitTermination()
    return job.figures()


def _rows(dataset: Dataset, kind: Kind) -> DataFrame:
    return read_export_stream(dataset.spark, dataset.export_path(kind), kind)


def _read_call_log_streams(dataset: Dataset) -> tuple[DataFrame, DataFrame]:
    requests = read_stream(dataset.spark, dataset.requests_path, REQUEST_LOG_SCHEMA)
    return requests, read_stream(dataset.spark, dataset.replies_path, REPLY_LOG_SCHEMA)
