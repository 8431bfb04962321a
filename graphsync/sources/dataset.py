"""A dataset folder containing an export, a stored graph, key lists and a call log under fixed table names."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from graphsync.model import EDGE, NODE, Graph, Kind
from graphsync.remote.protocol import REPLY_LOG_SCHEMA, REQUEST_LOG_SCHEMA
from graphsync.sources import files
from graphsync.sources.runs import Run
from graphsync.sources.shards import normalize_export_columns
from graphsync.sources.store import GraphStore


@dataclass(frozen=True)
class Dataset:
    """Input tables for the predefined queries. Each table is a file or folder named ``<name>.parquet``."""

    spark: SparkSession
    folder: str

    def path(self, table_name: str) -> str:
        return f"{str(self.folder).rstrip('/')}/{table_name}.parquet"

    def export_path(self, kind: Kind, prefix: str = "raw") -> str:
        return self.path(f"{prefix}_{kind.plural}")

    def stored_path(self, kind: Kind, prefix: str = "stored") -> str:
        return self.path(f"{prefix}_{kind.plural}")

    def deletions_path(self, kind: Kind) -> str:
        return self.path(f"{kind.name}_deletes")

    @property
    def requests_path(self) -> str:
        return self.path("bulk_requests")

    @property
    def replies_path(self) -> str:
        return self.path("bulk_replies")

    def rows(self, kind: Kind, prefix: str = "raw") -> DataFrame:
        return normalize_export_columns(
            self._read(self.export_path(kind, prefix), kind.export_schema), kind
        )

    def stored(self, kind: Kind) -> DataFrame:
        return self._read(self.stored_path(kind), kind.stored_schema)

    def keys(self, kind: Kind) -> DataFrame:
        return self._read(self.path(f"{kind.name}_keys"), kind.key_schema)

    def deletions(self, kind: Kind) -> DataFrame:
        return self._read(self.deletions_path(kind), kind.deletion_schema)

    def requests(self) -> DataFrame:
        return self._read(self.requests_path, REQUEST_LOG_SCHEMA)

    def replies(self) -> DataFrame:
        return self._read(self.replies_path, REPLY_LOG_SCHEMA)

    def reviews(self) -> DataFrame:
        return self._read(
            self.path("update_reviews"),
            "review_id bigint, record_id string, ts bigint, corrupt boolean",
        )

    def export(self, prefix: str = "raw") -> Graph:
        """Read the node and edge rows of the ``raw`` or ``extra`` shards."""
        return Graph.build(lambda kind: self.rows(kind, prefix))

    def graph(self) -> Graph:
        return Graph.build(self.stored)

    def trial_store(self, prefix: str = "stored") -> GraphStore:
        """Create a scratch store from the ``stored`` or ``later`` graph. Changes to it do not affect the dataset."""
        table_paths = self.stored_path(NODE, prefix), self.stored_path(EDGE, prefix)
        return GraphStore(self.spark, Run(self.spark).folder).adopt(*table_paths)

    def _read(self, path: str, schema: str) -> DataFrame:
        return files.read_tables(self.spark, [path], schema)
