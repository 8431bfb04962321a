"""Referential integrity checks for missing, misspelled or stale edge endpoints."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct, when

from graphsync.functions.keys import all_not_null
from graphsync.functions.text import normalize_text
from graphsync.model import NODE, SOURCE_KEY, TARGET_KEY, Graph
from graphsync.operators.endpoints import (
    flag_labels,
    join_endpoints,
    explode_endpoints,
    node_keys,
    node_labels,
)
from graphsync.operators.joins import lookup
from graphsync.sources.runs import Run


def find_missing_endpoints(export: Graph, stored_nodes: DataFrame) -> DataFrame:
    """Return endpoints that match no exported node, with a likely ``reason``, edge counts and an ``is_stored`` flag."""
    missing = (
        Run(export.nodes.sparkSession)
        .write("absent", _aggregate_missing_endpoints(export))
        .table
    )
    known_names = (
        export.nodes.filter(all_not_null(NODE.key)).select("node_name").distinct()
    )
    flagged = lookup(
        missing, known_names.withColumn("name_known", lit(True)), ["node_name"]
    )
    flagged = flag_labels(
        flagged, ["node_label"], node_labels(export.nodes), "label_known"
    )
    reason = (
        when(~all_not_null(NODE.key), "NULL_KEY")
        .when(~col("label_known"), "UNKNOWN_LABEL")
        .when(col("name_known"), "OTHER_LABEL")
        .otherwise("UNKNOWN_NAME")
    )
    return flagged.join(stored_nodes, NODE.join_key, "left").select(
        *NODE.key,
        reason.alias("reason"),
        "n_as_source",
        "n_as_target",
        col("node_id").isNotNull().alias("is_stored"),
    )


def repair_endpoint_keys(export: Graph) -> DataFrame:
    """Suggest an exported node for each missing endpoint that differs only in case, padding or Unicode form.

    If several nodes match, pick the one with the most rows, breaking ties by the smallest key.
    """
    normalized_key = {
        "folded_name": normalize_text(col("node_name")),
        "folded_label": normalize_text(col("node_label")),
    }
    key_counts = (
        export.nodes.filter(all_not_null(NODE.key))
        .groupBy(*NODE.join_key)
        .count()
        .withColumns(normalized_key)
    )
    candidates = key_counts.groupBy(*normalized_key).agg(
        count("*").alias("n_candidates"),
        F.min(struct(-col("count"), *NODE.key)).alias("best"),
    )
    missing = (
        _aggregate_missing_endpoints(export)
        .filter(all_not_null(NODE.key))
        .withColumns(normalized_key)
    )
    missing = Run(export.nodes.sparkSession).write("absent", missing).table
    return lookup(missing, candidates, list(normalized_key), "inner").selectExpr(
        *NODE.key,
        "n_as_source + n_as_target AS n_mentions",
        "n_candidates",
        "best.node_label AS match_label",
        "best.node_name AS match_name",
    )


def audit_stored_edges(graph: Graph) -> DataFrame:
    """Return stored edge endpoints whose node is missing (``DANGLING``) or now has a different id (``STALE_ID``)."""
    edges = graph.edges.select("edge_id", "src_id", "dst_id", *SOURCE_KEY, *TARGET_KEY)
    resolved = join_endpoints(
        edges, graph.nodes.selectExpr(*NODE.key, "node_id AS expected")
    )
    endpoints = resolved.selectExpr(
        "edge_id",
        """stack(2, 'source', src_label, src_name, src_id, src_expected,
                    'target', dst_label, dst_name, dst_id, dst_expected)
           AS (side, node_label, node_name, held_id, expected_id)""",
    )
    finding = (
        when(col("expected_id").isNull(), "DANGLING")
        .otherwise("STALE_ID")
        .alias("finding")
    )
    mismatched = endpoints.filter("held_id IS DISTINCT FROM expected_id")
    return mismatched.select(
        "edge_id", "side", *NODE.key, finding, "held_id", "expected_id"
    )


def _aggregate_missing_endpoints(export: Graph) -> DataFrame:
    """Count the edges per missing endpoint, aggregating before the join so high-degree nodes do not skew it."""
    endpoint_counts = (
        explode_endpoints(export.edges)
        .groupBy(*NODE.join_key)
        .agg(
            count_if("is_source").alias("n_as_source"),
            count_if(~col("is_source")).alias("n_as_target"),
        )
    )
    return endpoint_counts.join(node_keys(export.nodes), NODE.join_key, "left_anti")
