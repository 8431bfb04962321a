"""Graph topology as an edge list of **links**: (``src``, ``dst``) vertex pairs without properties."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id

from graphsync.model import NODE, SOURCE_KEY, TARGET_KEY, Graph
from graphsync.operators.endpoints import with_endpoint_ids
from graphsync.operators.joins import (
    SALT,
    find_hot_keys,
    is_broadcastable,
    add_salt,
    replicate_hot_keys,
)
from graphsync.session import get_shuffle_partitions
from graphsync.sources.runs import Run, SavedTable


def filter_by_edge_labels(edges: DataFrame, labels: Sequence[str] | None) -> DataFrame:
    return (
        edges if labels is None else edges.filter(col("edge_label").isin(list(labels)))
    )


def get_links(graph: Graph, labels: Sequence[str] | None = None) -> DataFrame:
    """Return the source and target node IDs of each non-dangling edge, optionally filtered by ``labels``."""
    edges = filter_by_edge_labels(graph.edges, labels).select(*SOURCE_KEY, *TARGET_KEY)
    return with_endpoint_ids(edges, graph.nodes, "inner").selectExpr(
        "src_id AS src", "dst_id AS dst"
    )


def numbered(
    run: Run, graph: Graph, labels: Sequence[str] | None = None
) -> tuple[SavedTable, DataFrame]:
    """Return the nodes with a unique integer ``vertex`` ID, and the links between those IDs.

    Integer IDs make iterative algorithms much cheaper than string IDs. They are generated
    nondeterministically, so they are materialized to keep them stable.
    """
    vertex_id = monotonically_increasing_id().alias("vertex")
    vertices = run.write(
        "vertices", graph.nodes.select(vertex_id, "node_id", *NODE.key)
    )
    return vertices, get_links(
        Graph(vertices.table.withColumn("node_id", col("vertex")), graph.edges), labels
    )


@contextmanager
def joinable(
    links: DataFrame, on: str
) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Yield a ``join(values, how)`` function for repeatedly joining the same links on one endpoint.

    Links too large to broadcast are salted on hot keys, repartitioned and sorted once, then cached, so
    each join shuffles only the values. A lost cache block is recomputed from the materialized links.
    """
    if is_broadcastable(links):
        yield lambda values, how: links.join(values, on, how)
        return
    hot_keys = find_hot_keys(links, [on])
    partitioned = add_salt(links, [on], hot_keys).repartition(
        get_shuffle_partitions(links.sparkSession), on, SALT
    )
    cached = partitioned.sortWithinPartitions(on, SALT).persist()
    try:
        yield lambda values, how: cached.join(
            replicate_hot_keys(values, [on], hot_keys), [on, SALT], how
        ).drop(SALT)
    finally:
        cached.unpersist()
