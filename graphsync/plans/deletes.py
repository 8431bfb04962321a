"""Jobs that delete records from the stored graph.

Node deletes cascade to incident edges, so no edge is left dangling. Each table is read once and
written as two partitions: ``kept`` becomes the new table, and ``removed`` stays in the run
directory as an audit trail of the deleted records.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, expr, lit, when

from graphsync.functions.keys import union_kinds
from graphsync.model import EDGE, KINDS, NODE, NOT_FOUND, SUCCESS, Graph, Kind
from graphsync.operators.endpoints import flag_labels, explode_endpoints
from graphsync.operators.mutations import (
    KEPT,
    REMOVED,
    fate,
    mark_incident_edges,
    mark_deleted_by_key,
)
from graphsync.sources.runs import JobResult, count_by_value
from graphsync.sources.store import GraphTransaction, GraphStore
from graphsync.traversal.hierarchy import find_orphans
from graphsync.traversal.links import get_links


def delete_edges(store: GraphStore, keys: DataFrame) -> JobResult:
    """Delete the given edges, keeping their nodes. Returns a ``status`` per distinct key."""
    edit = store.edit()
    removed = _write_and_split_removed(
        edit, mark_deleted_by_key(edit.stored(EDGE), keys, EDGE), EDGE
    )
    return _publish_outcomes(edit, _build_delete_outcomes(keys, removed, EDGE))


def delete_nodes(store: GraphStore, keys: DataFrame) -> JobResult:
    """Delete the given nodes and their edges. Returns a ``status`` and ``n_edges_removed`` per distinct key."""
    edit = store.edit()
    removed = _cascade_delete_nodes(edit, keys)
    is_self_loop = expr("src_label = dst_label AND src_name = dst_name AS is_loop")
    endpoints = explode_endpoints(removed.edges, is_self_loop).filter(
        "is_source OR NOT is_loop"
    )
    outcomes = _build_delete_outcomes(keys, removed.nodes, NODE).join(
        endpoints.groupBy(*NODE.join_key).count(), NODE.join_key, "left"
    )
    n_edges = coalesce(when(col("status") == SUCCESS, col("count")), lit(0)).alias(
        "n_edges_removed"
    )
    return _publish_outcomes(
        edit, outcomes.select(*NODE.key, "status", "node_id", "ts", n_edges)
    )


def delete_subtrees(
    store: GraphStore, keys: DataFrame, parent_labels: Sequence[str]
) -> JobResult:
    """Delete the given nodes, then recursively delete every node whose parents have all been deleted.

    A node's parents are the targets of its attached edges with one of ``parent_labels``. Returns
    the deleted nodes with ``round_no``, the iteration of the cascade that deleted them.
    """
    edit = store.edit()
    graph = Graph.build(edit.stored)
    root_nodes = graph.nodes.join(
        keys.select(*NODE.join_key).distinct(), NODE.join_key, "left_semi"
    )
    vertices_to_delete = find_orphans(
        get_links(graph, parent_labels), root_nodes.selectExpr("node_id AS vertex")
    )
    nodes_to_delete = graph.nodes.join(
        vertices_to_delete.selectExpr("vertex AS node_id", "step AS round_no"),
        "node_id",
    )
    deleted = edit.run.write(
        "deleted", nodes_to_delete.select(*NODE.key, "node_id", "round_no")
    ).table
    _cascade_delete_nodes(edit, deleted)
    return edit.publish(deleted)


def prune_unexported(store: GraphStore, export: Graph) -> JobResult:
    """Delete stored records missing from the export, treating it as a full snapshot of the labels it contains.

    Invalid rows also count as exported, so a malformed row never causes its record to be deleted.
    Returns the removed records with their ``reason``.
    """
    edit = store.edit()
    nodes = _flag_unexported(edit.stored(NODE), export.nodes, NODE)
    removed_nodes = _write_and_split_removed(
        edit, nodes.select("*", fate(col("unexported"))), NODE
    )
    edges = _flag_unexported(
        mark_incident_edges(edit.stored(EDGE), removed_nodes), export.edges, EDGE
    )
    edges = edges.withColumn("fate", fate(col("unexported") | (col("fate") == REMOVED)))
    removed = Graph(removed_nodes, _write_and_split_removed(edit, edges, EDGE))
    reason = (
        when(col("unexported"), "NOT_EXPORTED").otherwise("CASCADE").alias("reason")
    )
    return edit.publish(
        union_kinds(lambda kind: removed[kind].select(*kind.key, kind.id, reason))
    )


def delete_graph(store: GraphStore) -> JobResult:
    """Truncate both tables. Returns each table's row counts as ``n_before`` and ``n_after``."""
    edit = store.edit()
    row_counts = []
    for kind in KINDS:
        stored = edit.stored(kind)
        truncated = edit.run.write(kind.plural, stored.limit(0))
        edit.replace(kind, [truncated.path])
        n_before = lit(stored.count()).cast("bigint").alias("n_before")
        row_counts.append(
            truncated.table.agg(
                lit(kind.name).alias("kind"), n_before, count("*").alias("n_after")
            )
        )
    return edit.publish(DataFrame.unionByName(*row_counts))


def _cascade_delete_nodes(edit: GraphTransaction, keys: DataFrame) -> Graph:
    """Rewrite both tables without the given nodes and their edges, and return the removed records."""
    removed_nodes = _write_and_split_removed(
        edit, mark_deleted_by_key(edit.stored(NODE), keys, NODE), NODE
    )
    return Graph(
        removed_nodes,
        _write_and_split_removed(
            edit, mark_incident_edges(edit.stored(EDGE), removed_nodes), EDGE
        ),
    )


def _write_and_split_removed(
    edit: GraphTransaction, marked: DataFrame, kind: Kind
) -> DataFrame:
    saved = edit.run.write(
        kind.plural, marked, count_by_value("fate", KEPT, REMOVED), split_by="fate"
    )
    edit.replace(kind, saved.folders(KEPT))
    return saved.part(REMOVED)


def _build_delete_outcomes(
    keys: DataFrame, removed: DataFrame, kind: Kind
) -> DataFrame:
    joined = keys.select(*kind.join_key).distinct().join(removed, kind.join_key, "left")
    status = when(col(kind.id).isNotNull(), SUCCESS).otherwise(NOT_FOUND)
    return joined.select(*kind.key, status.alias("status"), *kind.ids, "ts")


def _publish_outcomes(edit: GraphTransaction, outcomes: DataFrame) -> JobResult:
    return edit.publish(
        edit.run.write(
            "outcomes", outcomes, count_by_value("status", SUCCESS, NOT_FOUND)
        ).table
    )


def _flag_unexported(stored: DataFrame, rows: DataFrame, kind: Kind) -> DataFrame:
    flagged = flag_labels(
        stored, [kind.label], rows.select(kind.label).dropna().distinct(), "in_scope"
    )
    exported_keys = (
        rows.select(*kind.join_key).distinct().withColumn("exported", lit(True))
    )
    joined = flagged.join(exported_keys, kind.join_key, "left")
    return joined.selectExpr(
        *stored.columns, "in_scope AND exported IS NULL AS unexported"
    )
