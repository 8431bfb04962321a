"""Keep a node or edge table in sync with streams of upserts and deletions.

Batch loads detect changes by content, which in a stream would let a late row overwrite a newer one.
Streams use last-write-wins instead: the latest timestamp wins, with ties going to a deletion and then
to the greatest content. Deleted keys are kept as tombstones so that late rows cannot restore them.
A record retains its IDs and the store's reserved properties regardless of which version wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, expr, lit, struct
from pyspark.sql.streaming import StreamingQuery

from graphsync.functions.keys import all_not_null, generate_id
from graphsync.functions.properties import (
    content,
    coalesce_properties,
    filter_reserved,
    sort_properties,
)
from graphsync.model import EDGE, Kind
from graphsync.operators.endpoints import with_endpoint_ids
from graphsync.plans.admission import (
    REJECTED_PART,
    VALID_PART,
    split_valid_rows,
    rejected_schema,
)
from graphsync.sources.runs import JobResult, Run
from graphsync.sources.snapshots import ConcurrentModificationError, Snapshot
from graphsync.sources.store import GraphStore
from graphsync.streaming.micro_batches import FoldersByTable, StreamJob, append_folders
from graphsync.streaming.upserts import UpsertTable


class StreamSync(StreamJob):
    """Maintains a table at ``location``, initialized from ``store``. Edges need both endpoints in that store."""

    def __init__(self, store: GraphStore, kind: Kind, location: str):
        super().__init__(store.spark, location)
        self.store = store
        self.kind = kind
        self._table = UpsertTable(
            kind.plural, f"{kind.stored_schema}, deleted boolean", kind.join_key
        )

    def start(
        self,
        rows: DataFrame,
        deletions: DataFrame | None = None,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Apply a stream of rows and, optionally, a stream of deletions (key and deletion ``ts``)."""
        stream_snapshot = self.snapshot()
        if stream_snapshot.version == 0:
            store_snapshot = self.store.snapshot()
            folders = store_snapshot.folders(self.kind.plural)
            stream_snapshot.publish(
                {self.kind.plural: folders},
                generation=store_snapshot.version,
                origin=folders,
            )
        events = rows.withColumn("deleted", lit(False))
        if deletions is not None:
            valid_deletions = deletions.select(*self.kind.key, "ts").filter(
                all_not_null([*self.kind.key, "ts"])
            )
            events = events.unionByName(
                valid_deletions.withColumn("deleted", lit(True)),
                allowMissingColumns=True,
            )
        return self._start(events, trigger_interval)

    def table(self) -> DataFrame:
        """Return the current records in the stored schema, excluding tombstones."""
        return (
            self._table.read(self.snapshot())
            .filter("deleted IS NOT TRUE")
            .drop("deleted")
        )

    def quarantine(self) -> DataFrame:
        return self.snapshot().read("quarantine", rejected_schema(self.kind))

    def publish(self) -> JobResult:
        """Replace the store's table with the current records.

        Raises ``ConcurrentModificationError`` if another job has changed that table since the stream started or
        last published, to avoid a lost update. A stream at a new location starts from the store's current state.
        """
        edit = self.store.edit()
        stream_snapshot = self.snapshot()
        table_name = self.kind.plural
        expected_folders = edit.base.notes.get(f"streamed_{table_name}", {}).get(
            stream_snapshot.location, stream_snapshot.notes.get("origin")
        )
        if edit.base.folders(table_name) != expected_folders:
            raise ConcurrentModificationError(
                f"the {table_name} at {self.store.location} are not those that this stream builds on"
            )
        saved = edit.run.write(table_name, self.table())
        edit.replace(self.kind, [saved.path])
        return edit.publish(
            saved.table,
            **{f"streamed_{table_name}": {stream_snapshot.location: [saved.path]}},
        )

    def apply(
        self, batch_df: DataFrame, prev_snapshot: Snapshot, run: Run
    ) -> FoldersByTable:
        kind = self.kind
        rows = batch_df.filter("NOT deleted")
        deletions = batch_df.filter("deleted").drop("properties")
        validated = split_valid_rows(run, rows, kind)
        records = validated.part(VALID_PART)
        if kind is EDGE:
            records = with_endpoint_ids(records, self.store.read().nodes, "inner")
        versions = records.unionByName(deletions, allowMissingColumns=True)
        latest_versions = versions.groupBy(*kind.join_key).agg(
            F.max(_version_sort_key()).alias("best"),
            *(F.max(column).alias(f"new_{column}") for column in kind.endpoint_ids),
        )
        joined = latest_versions.join(
            self._table.read(prev_snapshot, versions), kind.join_key, "left"
        )
        updates = joined.filter(col("best") > _version_sort_key()).select(
            coalesce(
                kind.id, generate_id(kind, prev_snapshot.notes["generation"])
            ).alias(kind.id),
            *(
                coalesce(column, f"new_{column}").alias(column)
                for column in kind.endpoint_ids
            ),
            *kind.key,
            sort_properties(
                concat(
                    "best.content", filter_reserved(coalesce_properties("properties"))
                )
            ).alias("properties"),
            "best.ts",
            "best.deleted",
        )
        return self._table.upsert(prev_snapshot, run, updates) | append_folders(
            prev_snapshot, quarantine=validated.folders(REJECTED_PART)
        )


def _version_sort_key() -> Column:
    """Build the sort key for conflict resolution. A null timestamp, e.g. for a key not yet stored, sorts lowest."""
    return struct(
        "ts",
        expr("deleted IS TRUE").alias("deleted"),
        content(coalesce_properties("properties")).alias("content"),
    )
