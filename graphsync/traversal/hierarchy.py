"""Traverse hierarchies whose links point from child (``src``) to parent (``dst``).

Nodes may have multiple parents, and cycles are allowed. Only ``hierarchy_ancestors`` materializes all
node-ancestor pairs; the other jobs keep a few rows per node and link. Path doubling is used wherever
fan-out is low, so a tree of depth d takes about log2(d) iterations.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, least, lit, when

from graphsync.model import EDGE, Graph
from graphsync.operators.endpoints import filter_edges_by_endpoint
from graphsync.operators.joins import lookup
from graphsync.operators.validation import get_valid_keys
from graphsync.sources.runs import Run
from graphsync.traversal.cycles import find_vertices_on_cycles
from graphsync.traversal.links import filter_by_edge_labels

MAX_OPEN_WALKS = 4
INFINITE_DEPTH = 1 << 40


def hierarchy_ancestors(graph: Graph, labels: Sequence[str]) -> DataFrame:
    """Return every node-ancestor pair over non-dangling edges with ``labels``, and the minimum ``hops`` between them.

    A node on a cycle is its own ancestor. ``is_root`` is true if the ancestor has no parent.
    """
    run = Run(graph.nodes.sparkSession)
    edges = filter_edges_by_endpoint(
        filter_by_edge_labels(graph.edges, labels), graph.nodes
    )
    links = run.write("links", _build_key_links(edges)).table
    non_roots = links.selectExpr("src AS dst", "true AS has_parent").distinct()
    return lookup(
        compute_transitive_closure(run, links), non_roots, ["dst"]
    ).selectExpr(
        "src.*",
        "dst.node_label AS ancestor_label",
        "dst.node_name AS ancestor_name",
        "hops",
        "has_parent IS NULL AS is_root",
    )


def validate_hierarchy(edge_rows: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Return each node of an exported hierarchy with its ``n_parents``, ``status`` and ``depth``.

    ``status`` is OK, ON_CYCLE or BELOW_CYCLE. ``depth`` is the length of the longest path to a root,
    or null if the node is on or below a cycle.
    """
    run = Run(edge_rows.sparkSession)
    links = run.write(
        "links",
        _build_key_links(
            get_valid_keys(filter_by_edge_labels(edge_rows, labels), EDGE)
        ),
    ).table
    endpoints = links.selectExpr("stack(2, src, 1, dst, 0) AS (src, n)")
    nodes = endpoints.groupBy("src").agg(F.sum("n").alias("n_parents"))
    depths = compute_longest_paths(
        run, links, nodes.filter("n_parents = 0").select("src")
    )
    unresolved_links = lookup(
        links, depths.selectExpr("src AS dst"), ["dst"], "left_anti"
    )
    cycle_vertices = find_vertices_on_cycles(run, unresolved_links).selectExpr(
        "vertex AS src", "true AS on_cycle"
    )
    status = (
        when(col("depth").isNotNull(), "OK")
        .when(col("on_cycle"), "ON_CYCLE")
        .otherwise("BELOW_CYCLE")
    )
    joined = nodes.join(depths, "src", "left").join(cycle_vertices, "src", "left")
    return joined.select("src.*", "n_parents", status.alias("status"), "depth")


def find_orphans(links: DataFrame, deleted: DataFrame) -> DataFrame:
    """Return each ``vertex`` that is in ``deleted`` or orphaned by the cascading delete, with its cascade ``step``.

    A vertex is orphaned exactly when every upward path ends at a deleted vertex. ``step`` is the length
    of the longest such path.
    """
    run = Run(links.sparkSession)
    sinks = run.write("ends", deleted.selectExpr("vertex AS src")).table
    links = lookup(links, sinks, ["src"], "left_anti").distinct()
    return compute_longest_paths(run, links, sinks).selectExpr(
        "src AS vertex", "depth AS step"
    )


def compute_transitive_closure(run: Run, links: DataFrame) -> DataFrame:
    """Compute the transitive closure of distinct links, with the minimum ``hops`` for each pair.

    A shortest path of between n and 2n hops is a path of exactly n hops followed by a known path. Only
    those are joined, so a tree produces each pair once.
    """
    closure = links.withColumn("hops", lit(1))
    max_hops = 1
    while True:
        extended = _extend(closure.filter(col("hops") == max_hops), closure)
        merged = (
            closure.unionByName(extended)
            .groupBy("src", "dst")
            .agg(F.min("hops").alias("hops"))
        )
        saved = run.advance("closure", merged, {"longest": F.max("hops")})
        closure, max_hops = saved.table, max_hops * 2
        if saved.counts["longest"] != max_hops:
            return closure


def compute_longest_paths(run: Run, links: DataFrame, sinks: DataFrame) -> DataFrame:
    """Return the vertices (``src``) whose walks all end in ``sinks``, with the longest walk's length as ``depth``.

    ``sinks`` holds vertices with no outgoing links. Each iteration extends a walk with the walks that start
    at its last vertex, unless that could raise its source's open walk count above both MAX_OPEN_WALKS and
    its current count. Every iteration finishes the vertices whose parents are all finished, so the search
    has converged when an iteration finishes no new vertex.
    """
    # A null ``dst`` marks a walk that has reached a sink.
    walks = links.selectExpr("src", "dst", "1L AS hops").union(
        sinks.selectExpr("src", "NULL", "0L")
    )
    prev_finished_count = 0
    while True:
        walks = run.advance("walks", walks).table
        walk_stats = walks.groupBy("src").agg(
            count("dst").alias("open"), F.max("hops").alias("depth")
        )
        states = run.advance(
            "states", walk_stats, {"finished": count_if(col("open") == 0)}
        )
        if states.counts["finished"] in (prev_finished_count, states.rows):
            return states.table.filter("open = 0").select(
                "src", col("depth").cast("int")
            )
        prev_finished_count = states.counts["finished"]

        branching_vertices = states.table.filter("open > 1")
        with_fanout = lookup(
            walks, branching_vertices.selectExpr("src", "open AS own"), ["src"]
        )
        with_fanout = lookup(
            with_fanout,
            states.table.selectExpr("src AS dst", "open AS onward"),
            ["dst"],
        )
        can_extend = expr(
            f"(onward <= 1 OR onward * coalesce(own, 1) <= {MAX_OPEN_WALKS}) IS TRUE"
        )
        next_walks = _extend(with_fanout.filter(can_extend), walks).unionByName(
            with_fanout.filter(~can_extend).select(*walks.columns)
        )
        # Cap the hop count, which would otherwise double indefinitely on a cycle.
        walks = next_walks.groupBy("src", "dst").agg(
            least(F.max("hops"), lit(INFINITE_DEPTH)).alias("hops")
        )


def _extend(prefixes: DataFrame, suffixes: DataFrame) -> DataFrame:
    """Concatenate each walk in ``prefixes`` with every walk in ``suffixes`` that starts at its last vertex."""
    renamed_suffixes = suffixes.selectExpr("src AS via", "dst", "hops AS more")
    joined = lookup(
        prefixes.withColumnRenamed("dst", "via"), renamed_suffixes, ["via"], "inner"
    )
    return joined.selectExpr("src", "dst", "hops + more AS hops")


def _build_key_links(edges: DataFrame) -> DataFrame:
    """Convert edges to links whose vertices are node key structs."""
    return edges.selectExpr(
        "struct(src_label AS node_label, src_name AS node_name) AS src",
        "struct(dst_label AS node_label, dst_name AS node_name) AS dst",
    )
