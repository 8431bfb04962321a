"""Connected components by randomized contraction (Boegeholz, Brand and Todor, ICDE 2020).

Each iteration relabels every vertex with the minimum hash within two hops, which merges it with
its neighbours. The graph shrinks by a large factor each time, so the number of iterations is
logarithmic in its size rather than proportional to its diameter.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, least, lit, struct, xxhash64

from graphsync.model import Graph
from graphsync.operators.joins import find_hot_keys, is_broadcastable, lookup
from graphsync.sources.runs import Run
from graphsync.traversal.links import numbered


def connected_components(graph: Graph) -> DataFrame:
    """Return each node's ``component_id`` (the smallest node ID in its component) and ``component_size``."""
    agg_exprs = F.min("node_id").alias("component_id"), count("*").alias(
        "component_size"
    )
    return with_component_metrics(graph, *agg_exprs).drop("node_id")


def with_component_metrics(
    graph: Graph, *agg_exprs: Column, labels: Sequence[str] | None = None
) -> DataFrame:
    """Return each node's ID and key with aggregates over its component, following only edges with ``labels``."""
    run = Run(graph.nodes.sparkSession)
    vertices, links = numbered(run, graph, labels)
    members = label_components(run, vertices.table, links)
    return lookup(
        members, members.groupBy("component").agg(*agg_exprs), ["component"], "inner"
    ).drop("component")


def label_components(run: Run, vertices: DataFrame, links: DataFrame) -> DataFrame:
    """Replace each bigint ``vertex`` with a ``component`` shared by all vertices connected via ``links`` (src, dst)."""
    initial_mapping = vertices.withColumnRenamed("vertex", "name")
    return run.write(
        "members", _resolve_components([initial_mapping, *_contract_graph(run, links)])
    ).table


def _contract_graph(run: Run, links: DataFrame) -> list[DataFrame]:
    """Return one table per iteration, mapping each ``vertex`` that still has links to its new label (``name``)."""
    mappings: list[DataFrame] = []
    while (saved := run.write(f"links_{len(mappings)}", _to_undirected(links))).rows:
        links = saved.table
        symmetric_links = links.selectExpr("stack(2, src, dst, dst, src) AS (src, dst)")
        hot_keys = (
            {} if is_broadcastable(links) else find_hot_keys(symmetric_links, ["dst"])
        )
        # xxhash64 is injective on bigints, so two components can never get the same label.
        one_hop_min = symmetric_links.groupBy("dst").agg(
            F.min(least(xxhash64("src"), xxhash64("dst"))).alias("near")
        )
        two_hop_min = (
            lookup(symmetric_links, one_hop_min, ["dst"], "inner", hot_keys)
            .groupBy("src")
            .agg(F.min("near"))
        )
        mappings.append(
            run.write(
                f"names_{len(mappings)}", two_hop_min.toDF("vertex", "name")
            ).table
        )
        for endpoint in ("src", "dst"):
            relabelled = lookup(
                links,
                mappings[-1].toDF(endpoint, "name"),
                [endpoint],
                "inner",
                hot_keys,
            )
            links = relabelled.drop(endpoint).withColumnRenamed("name", endpoint)
    return mappings


def _resolve_components(mappings: list[DataFrame]) -> DataFrame:
    """Resolve each ``name`` in the first table to its ``component`` by following the remaining mappings.

    A component drops out once it is contracted to a single vertex, so it is identified by its final
    label and the iteration that assigned it.
    """
    mapping, *remaining = mappings
    component = struct(lit(len(remaining)).alias("passes_left"), "name")
    if remaining:
        mapping = lookup(
            mapping,
            _resolve_components(remaining).withColumnRenamed("vertex", "name"),
            ["name"],
        )
        component = coalesce("component", component)
    return mapping.withColumn("component", component).drop("name")


def _to_undirected(links: DataFrame) -> DataFrame:
    return (
        links.filter("src != dst")
        .selectExpr("least(src, dst) AS src", "greatest(src, dst) AS dst")
        .distinct()
    )
