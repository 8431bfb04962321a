"""The graph store: versioned node and edge Parquet tables with unique keys."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from graphsync.model import EDGE, NODE, Graph, Kind
from graphsync.sources import files
from graphsync.sources.runs import JobResult
from graphsync.sources.snapshots import Snapshot


class GraphNotFoundError(FileNotFoundError):
    """Raised when no graph exists at a location, most likely because the path is mistyped."""


@dataclass(frozen=True)
class GraphStore:
    """A graph stored at ``location``. Only a load job may start from an empty location."""

    spark: SparkSession
    location: str

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return the given version, or the latest by default. Raises ``GraphNotFoundError`` if there is no graph."""
        snapshot = Snapshot.open(self.spark, self.location, version)
        if not snapshot.tables.keys() & {NODE.plural, EDGE.plural}:
            raise GraphNotFoundError(f"there is no graph at {self.location}")
        return snapshot

    def read(self, version: int | None = None) -> Graph:
        """Read both tables at the given version, or the latest by default. Later commits do not affect the result."""
        snapshot = self.snapshot(version)
        return Graph.build(lambda kind: snapshot.read(kind.plural, kind.stored_schema))

    def adopt(self, nodes_path: str, edges_path: str) -> GraphStore:
        """Initialize a new store from existing tables, which are never copied or modified."""
        paths = {NODE.plural: nodes_path, EDGE.plural: edges_path}
        empty_snapshot = Snapshot.open(self.spark, self.location, version=0)
        empty_snapshot.publish(
            {
                name: [files.qualify_path(self.spark, path)]
                for name, path in paths.items()
            }
        )
        return self

    def edit(self, *, create: bool = False) -> GraphTransaction:
        return GraphTransaction(
            Snapshot.open(self.spark, self.location) if create else self.snapshot()
        )


class GraphTransaction:
    """Uncommitted changes to a graph. They are not visible to readers until ``publish`` is called."""

    def __init__(self, base: Snapshot):
        self.run = base.start_run()
        self.generation = base.version
        self.base = base
        self._folders: dict[str, list[str]] = {}

    def stored(self, kind: Kind) -> DataFrame:
        """Read a table as of the start of the transaction."""
        return self.base.read(kind.plural, kind.stored_schema)

    def replace(self, kind: Kind, folders: list[str]) -> None:
        self._folders[kind.plural] = folders

    def extend(self, kind: Kind, folders: list[str]) -> None:
        """Append records with new keys to a table without rewriting it."""
        self.replace(kind, [*self.base.folders(kind.plural), *folders])

    def publish(self, table: DataFrame, **notes: Any) -> JobResult:
        """Commit the transaction and return a ``JobResult`` with ``table`` as its main table."""
        result = self.run.finish(table)
        self.base.publish(self._folders, run=self.run.folder, **notes)
        return result
