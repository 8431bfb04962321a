"""Prepare streamed rows for loading: validate, deduplicate, and buffer edges until their endpoints exist."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when
from pyspark.sql.streaming import StreamingQuery

from graphsync.functions.keys import from_mixed_key, to_mixed_key
from graphsync.functions.timestamps import epoch_hour
from graphsync.model import EDGE, NODE, Kind
from graphsync.operators.endpoints import join_endpoints, explode_endpoints, node_keys
from graphsync.operators.joins import prefilter_by_keys
from graphsync.operators.validation import DROPPED, OUTCOMES
from graphsync.plans.admission import (
    REJECTED_PART,
    VALID_PART,
    split_valid_rows,
    rejected_schema,
)
from graphsync.sources import files
from graphsync.sources.runs import Run, SavedTable, count_by_value
from graphsync.sources.snapshots import Snapshot
from graphsync.sources.store import GraphStore
from graphsync.streaming.micro_batches import FoldersByTable, StreamJob, append_folders

DISTINCT = "DISTINCT"
COUNTERS = {f"n_{outcome.lower()}": outcome for outcome in (*OUTCOMES, DISTINCT)}
HOURLY_SCHEMA = ", ".join(f"{column} bigint" for column in ("epoch_hour", *COUNTERS))
RELEASED, WAITING = "RELEASED", "WAITING"

# A batch with more distinct hours than this skips hour pruning and is deduplicated against the full history.
MAX_PRUNING_HOURS = 5_000


class StreamingValidator(StreamJob):
    """Appends deduplicated valid rows to a clean table, quarantines rejected rows, and maintains hourly counts."""

    def __init__(self, spark: SparkSession, kind: Kind, location: str):
        super().__init__(spark, location)
        self.kind = kind

    def start(
        self, rows: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        return self._start(rows, trigger_interval)

    def clean(self) -> DataFrame:
        return self.snapshot().read("clean", self.kind.record_schema)

    def quarantine(self) -> DataFrame:
        return self.snapshot().read("quarantine", rejected_schema(self.kind))

    def hourly_counts(self) -> DataFrame:
        """Return the row count for each outcome and the distinct valid row count, per event-time hour."""
        return self.snapshot().read("hourly_counts", HOURLY_SCHEMA)

    def apply(
        self, batch_df: DataFrame, prev_snapshot: Snapshot, run: Run
    ) -> FoldersByTable:
        validated = split_valid_rows(run, batch_df, self.kind)
        records = _get_valid_records_with_hour(validated, self.kind)
        existing_records = _find_duplicate_candidates(
            records, prev_snapshot, "clean", self.kind
        )
        clean = run.write(
            "clean",
            records.distinct().join(existing_records, records.columns, "left_anti"),
        )
        outcomes = (
            validated.table.select("ts", "outcome")
            .union(
                batch_df.filter(col("properties").isNull()).select("ts", lit(DROPPED))
            )
            .union(clean.table.select("ts", lit(DISTINCT)))
        )
        indicator_cols = (
            expr(f"bigint(outcome = '{outcome}')") for outcome in COUNTERS.values()
        )
        counts = prev_snapshot.read("hourly_counts", HOURLY_SCHEMA).union(
            outcomes.select(epoch_hour(col("ts")), *indicator_cols)
        )
        hourly = run.write(
            "hourly_counts",
            counts.groupBy("epoch_hour").agg(
                *(F.sum(name).alias(name) for name in COUNTERS)
            ),
        )
        folders = append_folders(
            prev_snapshot,
            clean=[clean.path],
            quarantine=validated.folders(REJECTED_PART),
        )
        return {**folders, "hourly_counts": [hourly.path]}


class PendingEdgeBuffer(StreamJob):
    """Releases each edge version once, when both endpoints exist in ``store`` or have arrived on the node stream.

    Pending edges never expire. Each micro-batch reads the latest store snapshot, so it also sees nodes
    loaded by other jobs.
    """

    def __init__(self, store: GraphStore, location: str):
        super().__init__(store.spark, location)
        self.store = store

    def start(
        self,
        node_rows: DataFrame,
        edge_rows: DataFrame,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        return self._start(
            to_mixed_key(node_rows, NODE).unionByName(to_mixed_key(edge_rows, EDGE)),
            trigger_interval,
        )

    def released(self) -> DataFrame:
        """Return the edge records that are ready to load."""
        return self.snapshot().read("released", EDGE.record_schema)

    def statuses(self) -> DataFrame:
        """Return each distinct edge key and ``ts`` with its ``status`` and missing endpoint (``waiting_for``)."""
        snapshot = self.snapshot()
        schema = f"{EDGE.deletion_schema}, waiting_for string"
        edges = (
            snapshot.read("released", schema)
            .union(snapshot.read("waiting", schema))
            .distinct()
        )
        return edges.select(*EDGE.key, "ts", _release_status(), "waiting_for")

    def apply(
        self, batch_df: DataFrame, prev_snapshot: Snapshot, run: Run
    ) -> FoldersByTable:
        incoming_nodes = split_valid_rows(
            run, from_mixed_key(batch_df, NODE), NODE
        ).part(VALID_PART)
        known_nodes = prefilter_by_keys(
            prev_snapshot.read("known_nodes", NODE.key_schema),
            incoming_nodes,
            NODE.join_key,
        )
        new_nodes = run.write(
            "known_nodes",
            node_keys(incoming_nodes).join(known_nodes, NODE.join_key, "left_anti"),
        )
        folders = append_folders(prev_snapshot, known_nodes=[new_nodes.path])
        node_folders = [
            *self.store.snapshot().folders(NODE.plural),
            *folders["known_nodes"],
        ]

        new_edges = _get_valid_records_with_hour(
            split_valid_rows(run, from_mixed_key(batch_df, EDGE), EDGE), EDGE
        )
        pending = prev_snapshot.read("waiting", _history_schema(EDGE)).unionByName(
            new_edges
        )
        known_nodes = prefilter_by_keys(
            files.read_tables(run.spark, node_folders, NODE.key_schema),
            explode_endpoints(pending),
            NODE.join_key,
        )
        known_nodes = node_keys(known_nodes).withColumn("known", lit(True))
        src_missing = col("src_known").isNull()
        dst_missing = col("dst_known").isNull()
        waiting_for = (
            when(src_missing & dst_missing, "both")
            .when(src_missing, "source")
            .when(dst_missing, "target")
        )
        classified = (
            join_endpoints(pending, known_nodes)
            .select(*pending.columns, waiting_for.alias("waiting_for"))
            .distinct()
        )
        unreleased = classified.join(
            _find_duplicate_candidates(new_edges, prev_snapshot, "released", EDGE),
            pending.columns,
            "left_anti",
        )
        edges = run.write(
            "edges",
            unreleased.select("*", _release_status()),
            count_by_value("status", RELEASED, WAITING),
            split_by="status",
        )
        return {
            **folders,
            **append_folders(prev_snapshot, released=edges.folders(RELEASED)),
            "waiting": edges.folders(WAITING),
        }


def _release_status() -> Column:
    return (
        when(col("waiting_for").isNull(), RELEASED).otherwise(WAITING).alias("status")
    )


def _history_schema(kind: Kind) -> str:
    return f"{kind.record_schema}, epoch_hour bigint"


def _get_valid_records_with_hour(validated: SavedTable, kind: Kind) -> DataFrame:
    return validated.part(VALID_PART).select(
        *kind.record_columns, epoch_hour(col("ts")).alias("epoch_hour")
    )


def _find_duplicate_candidates(
    records: DataFrame, snapshot: Snapshot, table_name: str, kind: Kind
) -> DataFrame:
    """Return the rows of a history table that the new ``records`` could duplicate.

    Duplicates share a timestamp, so filtering on the new records' hours lets the scan skip row
    groups that contain none of them.
    """
    history = snapshot.read(table_name, _history_schema(kind))
    if snapshot.folders(table_name):
        hours = [
            hour
            for (hour,) in records.select("epoch_hour")
            .distinct()
            .limit(MAX_PRUNING_HOURS + 1)
            .collect()
        ]
        if len(hours) <= MAX_PRUNING_HOURS:
            history = history.filter(col("epoch_hour").isin(hours))
    return prefilter_by_keys(history, records, kind.join_key)
