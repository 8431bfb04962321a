"""Profile a graph's observed schema: its labels, the relationships between them, and their properties."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit, struct

from graphsync.functions.keys import union_kinds_by_label
from graphsync.functions.properties import strip_reserved
from graphsync.model import EDGE, SOURCE_KEY, TARGET_KEY, Graph, Kind
from graphsync.operators.joins import lookup, ensure_parallelism
from graphsync.operators.validation import get_latest_valid_records
from graphsync.sources.runs import Run

LABEL_TRIPLE_COLUMNS = ["src_label", "edge_label", "dst_label"]


def profile_node_labels(node_rows: DataFrame, stored_nodes: DataFrame) -> DataFrame:
    """Count the exported rows, distinct exported names and stored nodes per label."""
    export_counts = node_rows.groupBy("node_label").agg(
        count("*").alias("n_rows"), count_distinct("node_name").alias("n_names")
    )
    stored_counts = stored_nodes.groupBy("node_label").agg(count("*").alias("n_stored"))
    return (
        export_counts.filter(col("node_label").isNotNull())
        .join(stored_counts, "node_label", "full")
        .fillna(0)
    )


def profile_edge_schema(stored_edges: DataFrame) -> DataFrame:
    """Compute edge count, cardinality, self-loops and mutual edges per (source label, edge label, target label)."""
    edges = stored_edges.select(*EDGE.key)
    is_loop = F.expr("src_label = dst_label AND src_name = dst_name")
    reversed_edges = edges.select(
        *TARGET_KEY, *SOURCE_KEY, "edge_label", lit(True)
    ).toDF(*EDGE.key, "has_reverse")
    endpoints = edges.join(reversed_edges, EDGE.join_key, "left").select(
        *LABEL_TRIPLE_COLUMNS,
        is_loop.alias("is_loop"),
        (col("has_reverse") & ~is_loop).alias("is_mutual"),
        F.expr("stack(2, true, src_name, false, dst_name) AS (is_source, name)"),
    )
    node_stats = endpoints.groupBy("name", "is_source", *LABEL_TRIPLE_COLUMNS).agg(
        count("*").alias("degree"),
        count_if("is_loop").alias("loops"),
        count_if("is_mutual").alias("mutual"),
    )
    agg_exprs = {
        "n_edges": "sum(degree) FILTER (WHERE is_source)",
        "n_sources": "count_if(is_source)",
        "n_targets": "count_if(NOT is_source)",
        "n_self_loops": "sum(loops) FILTER (WHERE is_source)",
        "max_out": "max(degree) FILTER (WHERE is_source)",
        "max_in": "max(degree) FILTER (WHERE NOT is_source)",
        "n_mutual": "sum(mutual) FILTER (WHERE is_source)",
    }
    return node_stats.groupBy(*LABEL_TRIPLE_COLUMNS).agg(
        *(F.expr(expr).alias(name) for name, expr in agg_exprs.items())
    )


def compute_property_drift(export: Graph, stored: Graph) -> DataFrame:
    """Compare each property's frequency and distinct value count between the export and the store, per label.

    ``drift`` is NEW for a property found only in the export, and GONE for one found only in the store.
    """
    export_entries = _explode_property_counts(
        lambda kind: get_latest_valid_records(export[kind], kind), is_export=True
    )
    entries = export_entries.unionByName(
        _explode_property_counts(
            lambda kind: ensure_parallelism(stored[kind]), is_export=False
        )
    )
    value_counts = entries.groupBy(
        "value", "property", "kind", "label", "is_export"
    ).count()
    stats = value_counts.groupBy("kind", "label", "property").agg(
        F.expr("sum(if(is_export AND value IS NULL, count, 0)) AS n_export"),
        F.expr("sum(if(NOT is_export AND value IS NULL, count, 0)) AS n_stored"),
        F.expr("count(value) FILTER (WHERE is_export) AS export_values"),
        F.expr("count(value) FILTER (WHERE NOT is_export) AS stored_values"),
    )
    stats = Run(entries.sparkSession).write("figures", stats).table

    totals = stats.filter("property IS NULL").select(
        "kind", "label", struct("n_export", "n_stored").alias("total")
    )
    return lookup(
        stats.filter("property IS NOT NULL"), totals, ["kind", "label"]
    ).selectExpr(
        "kind",
        "label",
        "property",
        "n_export",
        "n_stored",
        "try_divide(n_export, total.n_export) AS export_share",
        "try_divide(n_stored, total.n_stored) AS stored_share",
        "export_values",
        "stored_values",
        "CASE WHEN n_stored = 0 THEN 'NEW' WHEN n_export = 0 THEN 'GONE' ELSE 'BOTH' END AS drift",
    )


def _explode_property_counts(
    get_records: Callable[[Kind], DataFrame], is_export: bool
) -> DataFrame:
    """Explode records so that records, properties and values can be counted in a single pass.

    Each record yields one row with a null ``property``, one row with a null ``value`` per distinct
    property name, and one row per non-null value.
    """
    records = union_kinds_by_label(
        get_records,
        strip_reserved("properties").alias("entries"),
        lit(is_export).alias("is_export"),
    )
    return records.selectExpr(
        "kind",
        "label",
        "is_export",
        """inline(concat(
            transform(concat(array_distinct(entries.name), array(NULL)), name -> struct(name, string(NULL) AS value)),
            filter(entries, entry -> entry.value IS NOT NULL)
        )) AS (property, value)""",
    )
