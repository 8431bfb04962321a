"""Shared streaming utilities: file sources and exactly-once micro-batch processing."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from graphsync.model import Kind
from graphsync.sources import files
from graphsync.sources.runs import Run
from graphsync.sources.shards import normalize_export_columns
from graphsync.sources.snapshots import Snapshot

FoldersByTable = dict[str, list[str]]


def read_stream(
    spark: SparkSession, path: str, schema: str, **options: object
) -> DataFrame:
    """Stream Parquet from a folder or a single file. ``options`` are passed to Spark, e.g. ``maxBytesPerTrigger``."""
    if files.is_file(spark, path):
        # Spark's file source accepts only folders and glob patterns.
        folder, _, file_name = files.qualify_path(spark, path).rpartition("/")
        path = f"{files.escape_glob(folder)}/{{{files.escape_glob(file_name)}}}"
    return spark.readStream.schema(schema).options(**options).parquet(path)


def read_export_stream(
    spark: SparkSession, path: str, kind: Kind, **options: object
) -> DataFrame:
    """Read export shards as a stream of rows with normalized columns."""
    return normalize_export_columns(
        read_stream(spark, path, kind.export_schema, **options), kind
    )


class StreamJob(ABC):
    """Base class for streaming jobs that commit one snapshot of the tables at ``location`` per micro-batch.

    Each snapshot records its batch ID, which makes replays idempotent: a batch that was already
    committed is skipped, and a batch interrupted before its commit leaves no visible output.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location

    def snapshot(self) -> Snapshot:
        return Snapshot.open(self.spark, self.location)

    @abstractmethod
    def apply(
        self, batch_df: DataFrame, prev_snapshot: Snapshot, run: Run
    ) -> FoldersByTable:
        """Write one micro-batch's changes and return the updated folder list of each changed table."""

    def _start(
        self, stream_df: DataFrame, trigger_interval: str | None
    ) -> StreamingQuery:
        """Start the query. Without a ``trigger_interval`` such as "1 minute", process available data and stop."""
        writer = stream_df.writeStream.foreachBatch(self._apply_once)
        writer = (
            writer.trigger(processingTime=trigger_interval)
            if trigger_interval
            else writer.trigger(availableNow=True)
        )
        return writer.start(checkpointLocation=f"{self.location}/checkpoint")

    def _apply_once(self, batch_df: DataFrame, batch_id: int) -> None:
        prev_snapshot = Snapshot.open(batch_df.sparkSession, self.location)
        if batch_id <= prev_snapshot.notes.get("batch_id", -1):
            return
        run = prev_snapshot.start_run()
        changed_tables = self.apply(batch_df, prev_snapshot, run)
        run.report()
        prev_snapshot.publish(changed_tables, batch_id=batch_id)


def append_folders(snapshot: Snapshot, **new_folders: list[str]) -> FoldersByTable:
    """Return the folder list of each table in ``new_folders``, with the new folders appended to the existing ones."""
    return {
        name: [*snapshot.folders(name), *folders]
        for name, folders in new_folders.items()
    }
