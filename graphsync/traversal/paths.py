"""Breadth-first search over attached edges. Each iteration joins only the current frontier."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from graphsync.model import NODE, SOURCE_KEY, TARGET_KEY, Graph
from graphsync.operators.joins import lookup
from graphsync.sources import files
from graphsync.sources.runs import Run
from graphsync.traversal.links import joinable, get_links

# Compact the per-level tables into one once there are this many, so that deep searches do not slow down.
MAX_OPEN_LEVELS = 16


def compute_hops_to_root(graph: Graph, root_label: str, root_name: str) -> DataFrame:
    """Return each node's distance to the root (``hops``) and the smallest next hop on a shortest path (``next_id``).

    Both are null for nodes that cannot reach the root.
    """
    run = Run(graph.nodes.sparkSession)
    links = run.write("links", get_links(graph)).table
    root = graph.nodes.filter(
        (col("node_label") == root_label) & (col("node_name") == root_name)
    )
    frontier = run.write(
        "level_0",
        root.selectExpr("node_id", "0 AS hops", "CAST(NULL AS STRING) AS next_id"),
    )
    level_paths = [frontier.path]
    visited = frontier.table
    hops = 0
    with joinable(links, "dst") as join_links:
        while frontier.rows:
            hops += 1
            incoming_links = join_links(
                frontier.table.selectExpr("node_id AS dst"), "left_semi"
            )
            candidates = (
                incoming_links.groupBy("src")
                .agg(lit(hops), F.min("dst"))
                .toDF(*visited.columns)
            )
            frontier = run.write(
                f"level_{hops}", candidates.join(visited, "node_id", "left_anti")
            )
            if len(level_paths) == MAX_OPEN_LEVELS:
                level_paths = [run.write(f"levels_below_{hops}", visited).path]
            level_paths.append(frontier.path)
            visited = files.read_tables(run.spark, level_paths, frontier.schema)
    return graph.nodes.join(visited, "node_id", "left").select(
        *NODE.key, "hops", "next_id"
    )


def get_k_hop_neighborhood(
    graph: Graph, start_keys: DataFrame, steps: int
) -> DataFrame:
    """Return the key and ``hops`` of each stored node within ``steps`` edges of a start node.

    A shallow traversal touches little of the graph, so edges are joined by key without resolving all of them first.
    """
    if steps < 0:
        raise ValueError(f"steps must not be negative, not {steps}")
    run = Run(graph.nodes.sparkSession)
    nodes = graph.nodes.select(*NODE.key)
    edges = graph.edges.select(*SOURCE_KEY, *TARGET_KEY)
    candidates = start_keys.select(*NODE.key, lit(0).alias("hops"))
    for hops in range(steps + 1):
        min_hops = candidates.groupBy(*NODE.join_key).agg(F.min("hops").alias("hops"))
        visited = run.write(
            f"within_{hops}",
            nodes.join(min_hops, NODE.join_key),
            {"farthest": F.max("hops")},
        )
        if hops == steps or visited.counts["farthest"] != hops:
            break
        frontier = (
            visited.table.filter(col("hops") == hops)
            .select(*NODE.key)
            .toDF(*SOURCE_KEY)
        )
        targets = lookup(edges, frontier, SOURCE_KEY, "left_semi").select(
            *TARGET_KEY, lit(hops + 1)
        )
        candidates = visited.table.unionByName(targets.toDF(*NODE.key, "hops"))
    return visited.table
