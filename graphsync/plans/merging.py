"""Merge nodes that are linked as duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, coalesce, col, count, struct

from graphsync.model import EDGE, NODE, Graph
from graphsync.operators.endpoints import join_endpoints
from graphsync.sources.runs import JobResult
from graphsync.sources.store import GraphStore
from graphsync.traversal.components import with_component_metrics


def merge_duplicates(store: GraphStore, link_label: str = "SAME_AS") -> JobResult:
    """Merge each connected component of ``link_label`` edges into its canonical node, the one with the smallest key.

    The ``link_label`` edges and dangling edges are dropped, and all other edges are remapped to the
    canonical nodes. Returns the new edge table, where ``n_merged`` counts the edges merged into each row.
    The ``survivors`` output table maps every merged node to its canonical node.
    """
    edit = store.edit()
    run, graph = edit.run, Graph.build(edit.stored)
    node_struct = struct(*NODE.key, "node_id")
    components = with_component_metrics(
        graph, F.min(node_struct).alias("survivor"), labels=[link_label]
    )
    duplicates = components.filter("node_id != survivor.node_id").select(
        "node_id", *NODE.key, "survivor"
    )
    duplicate_mapping = run.write("survivors", duplicates).table.select(
        "node_id", "survivor"
    )

    nodes = run.write(
        NODE.plural, graph.nodes.join(duplicate_mapping, "node_id", "left_anti")
    )
    canonical_node = coalesce("survivor", node_struct).alias("home")
    canonical_lookup = run.write(
        "homes",
        graph.nodes.join(duplicate_mapping, "node_id", "left").select(
            *NODE.key, canonical_node
        ),
    ).table
    non_link_edges = graph.edges.filter(col("edge_label") != link_label)
    edges = run.write(EDGE.plural, _remap_edges(non_link_edges, canonical_lookup))
    edit.replace(NODE, [nodes.path])
    edit.replace(EDGE, [edges.path])
    return edit.publish(edges.table)


def _remap_edges(edges: DataFrame, canonical_lookup: DataFrame) -> DataFrame:
    """Remap endpoints to canonical nodes and keep the latest edge per key, breaking ties by the smallest id."""
    endpoint_exprs = (
        f"{side}_home.node_{field} AS {side}_{field}"
        for side in ("src", "dst")
        for field in ("id", "label", "name")
    )
    remapped = join_endpoints(edges, canonical_lookup, "inner").selectExpr(
        *endpoint_exprs, "edge_label", "edge_id", "properties", "ts"
    )
    latest_first = struct(
        col("ts").isNull(), bitwise_not("ts"), "edge_id", "properties", "ts"
    )
    deduplicated = remapped.groupBy(*EDGE.endpoint_ids, *EDGE.key).agg(
        F.min(latest_first).alias("kept"), count("*").alias("n_merged")
    )
    return deduplicated.select(
        "kept.edge_id",
        *EDGE.endpoint_ids,
        *EDGE.key,
        "kept.properties",
        "kept.ts",
        "n_merged",
    )
