"""Jobs that derive new tables from an export or from the stored graph.

Each job writes to a new directory under ``output``, which defaults to the shared scratch directory.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count_if, lit

from graphsync.functions.keys import union_kinds
from graphsync.functions.properties import to_sorted_json, strip_reserved
from graphsync.model import EDGE, NODE, Graph, Kind
from graphsync.operators import versions
from graphsync.operators.endpoints import (
    filter_edges_by_endpoint,
    flag_known_endpoints,
    filter_loadable,
)
from graphsync.operators.flatten import Field, flatten
from graphsync.sources.runs import JobResult, Run
from graphsync.sources.shards import export_columns, normalize_export_columns
from graphsync.traversal.paths import get_k_hop_neighborhood


def compact_export(export: Graph, output: str | None = None) -> JobResult:
    """Write shards with one row per key that load to the same records as the export's valid rows.

    The statistics from ``versions.compact_versions`` are included as extra columns, which a load ignores.
    """
    run = Run(export.nodes.sparkSession, output)
    stats_columns = ("n_rows", "n_contents", "conflict")

    def write_compacted(kind: Kind) -> DataFrame:
        rows = versions.compact_versions(export[kind], kind).withColumn(
            "properties", to_sorted_json("properties")
        )
        metrics = {"conflicts": count_if("conflict")}
        shards = run.write(
            kind.plural, rows.select(*export_columns(kind), *stats_columns), metrics
        )
        return shards.table.toDF(*kind.record_columns, *stats_columns)

    return run.finish(union_kinds(write_compacted))


def export_graph(graph: Graph, output: str | None = None) -> JobResult:
    """Write the stored graph as loadable shards, and return the rows read back from them.

    The store's reserved properties are omitted. Dangling edges are also omitted because a load would
    not accept them; the report counts them as ``unattached``.
    """
    run = Run(graph.nodes.sparkSession, output)
    export_exprs = {
        "properties": to_sorted_json(strip_reserved("properties")),
        "ts": coalesce("ts", lit(0)),
    }
    nodes = run.write(
        NODE.plural, graph.nodes.withColumns(export_exprs), columns=export_columns(NODE)
    )
    edges = run.write(
        EDGE.plural,
        flag_known_endpoints(
            graph.edges.select(*EDGE.record_columns), graph.nodes, "attached"
        ).withColumns(export_exprs),
        {"unattached": count_if(~col("attached"))},
        only=col("attached"),
        columns=export_columns(EDGE),
    )
    shards = Graph(nodes.table, edges.table)
    return run.finish(
        union_kinds(lambda kind: normalize_export_columns(shards[kind], kind))
    )


def graph_as_of(
    export: Graph, deletions: Graph, cutoff: int, output: str | None = None
) -> JobResult:
    """Write a snapshot of the nodes and edges as of ``cutoff``, excluding dangling edges."""
    run = Run(export.nodes.sparkSession, output)
    nodes = run.write(
        NODE.plural,
        versions.get_records_as_of(export.nodes, deletions.nodes, NODE, cutoff),
    ).table
    attached_edges = filter_loadable(
        Graph(nodes, export.edges.filter(col("ts") <= cutoff))
    ).edges
    graph = Graph(
        nodes,
        run.write(
            EDGE.plural,
            versions.get_records_as_of(attached_edges, deletions.edges, EDGE, cutoff),
        ).table,
    )
    return run.finish(union_kinds(lambda kind: graph[kind]))


def write_history(rows: DataFrame, kind: Kind, output: str | None = None) -> JobResult:
    """Write every version of each record's content with its validity interval."""
    run = Run(rows.sparkSession, output)
    return run.finish(run.write("history", versions.history(rows, kind)).table)


def write_flat_table(
    stored_nodes: DataFrame,
    label: str,
    columns: Mapping[str, Field],
    output: str | None = None,
) -> JobResult:
    """Write the nodes of one label as a flat table with the given typed columns."""
    run = Run(stored_nodes.sparkSession, output)
    return run.finish(run.write("flat", flatten(stored_nodes, label, columns)).table)


def extract_subgraph(
    graph: Graph, start_keys: DataFrame, max_hops: int = 2, output: str | None = None
) -> JobResult:
    """Write the subgraph induced by the nodes within ``max_hops`` hops of ``start_keys``.

    Both tables use the stored schemas, so they can back a ``GraphStore``. The result adds each
    node's distance as ``hops``.
    """
    run = Run(graph.nodes.sparkSession, output)
    neighborhood = get_k_hop_neighborhood(graph, start_keys, max_hops)
    nodes = graph.nodes.join(neighborhood, NODE.join_key, "left_semi").select(
        *NODE.stored_columns
    )
    edges = filter_edges_by_endpoint(graph.edges, neighborhood)
    subgraph = Graph(
        run.write(NODE.plural, nodes).table.join(neighborhood, NODE.join_key),
        run.write(EDGE.plural, edges).table.withColumn("hops", lit(None).cast("int")),
    )
    return run.finish(
        union_kinds(
            lambda kind: subgraph[kind].select(*kind.key, kind.id, "properties", "hops")
        )
    )
