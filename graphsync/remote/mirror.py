"""Maintain a table replica of a remote graph by replaying logged writes, preserving the store's ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, struct, when

from graphsync.functions.keys import union_kinds, from_mixed_key
from graphsync.functions.properties import coalesce_properties
from graphsync.model import EDGE, NODE, Graph, Kind
from graphsync.operators.endpoints import join_endpoints
from graphsync.operators.joins import full_outer_join
from graphsync.remote.calls import filter_by_task, explode_sent_records
from graphsync.remote.protocol import DELETE, WRITE_VERBS, get_task_name
from graphsync.sources.runs import JobResult, count_by_value
from graphsync.sources.store import GraphTransaction, GraphStore

KEPT, ADDED, REWRITTEN, REMOVED = FATES = ("kept", "added", "rewritten", "removed")


def refresh_mirror(mirror: GraphStore, calls: DataFrame) -> JobResult:
    """Apply all acknowledged writes to the mirror in the order they were sent. This is idempotent.

    Inserts and updates are both applied as upserts, and deletes remove the record. Deleting a node
    cascades to the edges incident to it at that time. The result therefore depends only on each key's
    latest write and, for an edge, the latest deletes of its endpoints. Returns the updated mirror with the
    ``request_id`` that last upserted each record; ``outcomes`` contains every acknowledged write with the
    ids returned by the store.
    """
    transaction = mirror.edit()
    sent = explode_sent_records(
        filter_by_task(calls, *WRITE_VERBS),
        "sent_at",
        "request_id",
        "task",
        properties=True,
        ids=True,
    )
    outcomes = transaction.run.write(
        "outcomes", sent.filter("acknowledged").drop("acknowledged"), split_by="kind"
    ).table
    writes = outcomes.withColumn("turn", struct("sent_at", "request_id", "pos"))

    node_deletes = from_mixed_key(
        writes.filter(col("task") == get_task_name(DELETE, NODE)), NODE
    )
    deleted_nodes = transaction.run.write(
        "deleted_nodes",
        node_deletes.groupBy(*NODE.key).agg(F.max("turn").alias("deleted")),
    ).table
    graph = Graph.build(
        lambda kind: _apply_writes(
            transaction, from_mixed_key(writes, kind), deleted_nodes, kind
        )
    )
    return transaction.publish(union_kinds(lambda kind: graph[kind]))


def _apply_writes(
    transaction: GraphTransaction,
    writes: DataFrame,
    deleted_nodes: DataFrame,
    kind: Kind,
) -> DataFrame:
    is_upsert = (col("task") != get_task_name(DELETE, kind)).alias("sets")
    write_struct = struct(
        "turn",
        is_upsert,
        *kind.ids,
        coalesce_properties("properties").alias("properties"),
        "ts",
    )
    latest_writes = transaction.run.write(
        f"last_{kind.name}_writes",
        writes.groupBy(*kind.join_key).agg(F.max(write_struct).alias("last")),
    )
    stored = transaction.stored(kind).withColumn("lives", lit(True))
    incoming = latest_writes.table.withColumn("set", col("last.sets"))
    if kind is EDGE:
        last_endpoint_delete = greatest("src_deleted", "dst_deleted")
        stored = (
            join_endpoints(stored, deleted_nodes)
            .withColumn("lives", last_endpoint_delete.isNull())
            .select(*stored.columns)
        )
        is_effective_upsert = col("set") & (
            last_endpoint_delete.isNull() | (last_endpoint_delete < col("last.turn"))
        )
        incoming = (
            join_endpoints(incoming, deleted_nodes)
            .withColumn("set", is_effective_upsert)
            .select(*incoming.columns)
        )

    was_stored = col("lives").isNotNull()
    should_upsert = col("set")
    change_type = (
        when(should_upsert, when(was_stored, REWRITTEN).otherwise(ADDED))
        .when(should_upsert.isNull() & col("lives"), KEPT)
        .when(was_stored, REMOVED)
    )
    value_columns = (*kind.ids, "properties", "ts")
    merged_values = {
        name: when(should_upsert, col("last")[name]).otherwise(col(name))
        for name in value_columns
    }
    saved = transaction.run.write(
        kind.plural,
        full_outer_join(stored, incoming, kind.join_key)
        .withColumns({**merged_values, "fate": change_type})
        .filter("fate IS NOT NULL"),
        count_by_value("fate", *FATES),
        columns=[*kind.stored_columns, "fate"],
        split_by="fate",
    )
    transaction.replace(kind, saved.folders(KEPT, ADDED, REWRITTEN))
    request_ids = latest_writes.table.select(*kind.key, "last.turn.request_id")
    upserted = saved.part(ADDED, REWRITTEN).join(request_ids, kind.join_key)
    return saved.part(KEPT).unionByName(upserted, allowMissingColumns=True)
