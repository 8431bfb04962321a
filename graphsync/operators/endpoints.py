"""Join edges to nodes to check that their endpoints exist and to resolve endpoint ids.

Endpoints are matched by exact key. Null keys never match, and duplicate nodes never duplicate an edge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, spark_partition_id, when

from graphsync.functions.keys import all_not_null
from graphsync.model import (
    EDGE,
    MISSING_ENDPOINT,
    NODE,
    SOURCE_KEY,
    SUCCESS,
    TARGET_KEY,
    Graph,
)
from graphsync.operators.joins import (
    find_hot_keys,
    is_broadcastable,
    lookup,
    prefilter_by_keys,
)


def explode_endpoints(edges: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Return two rows per edge, one per endpoint, with the node key, ``is_source`` and ``extra_columns``."""
    endpoints = expr(
        "stack(2, src_label, src_name, true, dst_label, dst_name, false) AS (node_label, node_name, is_source)"
    )
    return edges.select(endpoints, *extra_columns)


def node_keys(nodes: DataFrame) -> DataFrame:
    """Return the distinct node keys, excluding those with a null in any key column."""
    return nodes.filter(all_not_null(NODE.key)).select(*NODE.join_key).distinct()


def node_labels(nodes: DataFrame) -> DataFrame:
    """Return the distinct, non-null node labels."""
    return nodes.select("node_label").dropna().distinct()


def join_endpoints(edges: DataFrame, nodes: DataFrame, how: str = "left") -> DataFrame:
    """Join both endpoints of each edge to ``nodes``, whose keys must be unique. Hot keys are salted.

    Each non-key node column ``x`` is added twice, as ``src_x`` and ``dst_x``.
    """
    hot_keys = {}
    if not is_broadcastable(nodes):
        endpoints = explode_endpoints(edges)
        hot_keys, nodes = find_hot_keys(endpoints, NODE.join_key), prefilter_by_keys(
            nodes, endpoints, NODE.join_key
        )
    value_columns = [column for column in nodes.columns if column not in NODE.key]
    # Keep the original partition id so that duplicate edges still get different salts in the second join.
    joined = edges.withColumn("_origin", spark_partition_id()) if hot_keys else edges
    for prefix, (label, name) in (("dst", TARGET_KEY), ("src", SOURCE_KEY)):
        renamed = (f"{column} AS {prefix}_{column}" for column in value_columns)
        endpoint_nodes = nodes.selectExpr(
            f"node_name AS {name}", f"node_label AS {label}", *renamed
        )
        joined = lookup(joined, endpoint_nodes, [name, label], how, hot_keys)
    return joined.select(
        *edges.columns,
        *(f"{side}_{column}" for column in value_columns for side in ("src", "dst")),
    )


def filter_edges_by_endpoint(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Keep the edges whose source and target keys both exist in ``nodes``."""
    return join_endpoints(edges, node_keys(nodes), "left_semi")


def flag_known_endpoints(
    edges: DataFrame, nodes: DataFrame, flag_col: str
) -> DataFrame:
    """Add a boolean column indicating whether ``filter_edges_by_endpoint`` would keep the edge."""
    joined = join_endpoints(edges, node_keys(nodes).withColumn("known", lit(True)))
    return joined.select(
        *edges.columns, all_not_null(["src_known", "dst_known"]).alias(flag_col)
    )


def flag_known_labels(edges: DataFrame, nodes: DataFrame, flag_col: str) -> DataFrame:
    """Add a boolean column indicating whether both endpoint labels exist in ``nodes``."""
    return flag_labels(edges, ["src_label", "dst_label"], node_labels(nodes), flag_col)


def filter_edges_by_label(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Keep the edges whose source and target labels both exist in ``nodes``."""
    return flag_known_labels(edges, nodes, "known").filter("known").drop("known")


def flag_labels(
    df: DataFrame,
    columns: list[str],
    labels: DataFrame,
    flag_col: str,
    inline_limit: int = 1_000,
) -> DataFrame:
    """Add a boolean column indicating whether the values of all ``columns`` exist in ``labels``.

    ``labels`` must be a single column of distinct values. Graphs have few labels, but Spark cannot know
    that in advance and would shuffle all rows by label. Up to ``inline_limit`` labels are therefore
    inlined in an ``isin`` predicate; larger sets fall back to a join.
    """
    label_values = [label for (label,) in labels.limit(inline_limit + 1).collect()]
    is_known, joined = lit(True), df
    for column in columns:
        if len(label_values) <= inline_limit:
            is_known &= col(column).isin(label_values)
        else:
            joined = lookup(
                joined,
                labels.toDF(column).withColumn(f"{column}_known", lit(True)),
                [column],
            )
            is_known &= col(f"{column}_known")
    return joined.select(*df.columns, is_known.eqNullSafe(True).alias(flag_col))


def with_endpoint_ids(
    edges: DataFrame, stored_nodes: DataFrame, how: str = "left"
) -> DataFrame:
    """Set ``src_id`` and ``dst_id`` to the current node ids, or to null for endpoints that are not stored."""
    node_ids = stored_nodes.select(*NODE.key, col("node_id").alias("id"))
    return join_endpoints(edges.drop(*EDGE.endpoint_ids), node_ids, how)


def resolve_endpoint_ids(edges: DataFrame, stored_nodes: DataFrame) -> DataFrame:
    """Apply ``with_endpoint_ids`` and add a ``status`` indicating whether both endpoints were found."""
    status = when(all_not_null(EDGE.endpoint_ids), SUCCESS).otherwise(MISSING_ENDPOINT)
    return with_endpoint_ids(edges, stored_nodes).withColumn("status", status)


def filter_loadable(export: Graph) -> Graph:
    """Drop incomplete and dangling edges from an export. An endpoint may match any node row, even an invalid one."""
    complete_edges = export.edges.filter(all_not_null(EDGE.record_columns))
    return Graph(export.nodes, filter_edges_by_endpoint(complete_edges, export.nodes))
