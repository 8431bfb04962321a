"""Approximate statistics for sizing a load. Sketches and sampling avoid shuffling full tables."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    flatten,
    from_json,
    inline,
    lit,
    octet_length,
    pmod,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    xxhash64,
)

from graphsync.functions.keys import all_not_null, union_kinds_by_label
from graphsync.functions.quantiles import quantile_aggregates
from graphsync.model import EDGE, NODE, SOURCE_KEY, TARGET_KEY, Graph, Kind
from graphsync.operators.changes import ACTIONS, classify_changes
from graphsync.operators.endpoints import explode_endpoints
from graphsync.operators.validation import get_latest_valid_records

# Distinct counts have a standard error of 0.8%.
DISTINCT_SKETCH_LOG_SIZE = 14
NUM_FREQUENCY_SKETCHES = 16


def estimate_export_cardinality(edge_rows: DataFrame) -> DataFrame:
    """Count rows and estimate distinct edges, sources and targets per edge label, with totals under a null label.

    Theta sketches retain the smallest hashes, so row order and duplicates do not affect the estimates.
    """
    keys_by_metric = {
        "est_edges": EDGE.key,
        "est_sources": SOURCE_KEY,
        "est_targets": TARGET_KEY,
    }
    sketches = (
        edge_rows.filter(all_not_null(EDGE.key))
        .groupBy("edge_label")
        .agg(
            count("*").alias("n_rows"),
            *(
                theta_sketch_agg(xxhash64(*key), DISTINCT_SKETCH_LOG_SIZE).alias(name)
                for name, key in keys_by_metric.items()
            ),
        )
    )
    totals = sketches.agg(
        coalesce(F.sum("n_rows"), lit(0)).alias("n_rows"),
        *(
            theta_union_agg(name, DISTINCT_SKETCH_LOG_SIZE).alias(name)
            for name in keys_by_metric
        ),
    )
    combined = sketches.unionByName(totals, allowMissingColumns=True)
    return combined.withColumns(
        {name: theta_sketch_estimate(name) for name in keys_by_metric}
    )


def estimate_record_sizes(export: Graph) -> DataFrame:
    """Summarize the byte size of ``properties`` per label: exact count, sum and maximum, and approximate quantiles."""
    sizes = union_kinds_by_label(
        lambda kind: export[kind],
        octet_length("properties").cast("bigint").alias("size"),
    )
    return (
        sizes.filter(col("size").isNotNull())
        .groupBy("kind", "label")
        .agg(
            count("*").alias("n_rows"),
            F.sum("size").alias("total_bytes"),
            F.max("size").alias("max_bytes"),
            *quantile_aggregates(col("size")),
        )
    )


def find_hot_endpoints(edge_rows: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return the nodes that account for at least ``min_share`` of all edge endpoints, and none below half of that.

    Keys are hash-partitioned across several frequent-item sketches. Each sees only a fraction of the
    rare keys that cause estimation error, which keeps the error well under a quarter of ``min_share``.
    """
    threshold = 0.75 * min_share
    max_items_tracked = math.ceil(1 / threshold)
    endpoints = explode_endpoints(edge_rows).filter(all_not_null(NODE.key))
    top_k_by_bucket = endpoints.groupBy(
        pmod(xxhash64(*NODE.key), NUM_FREQUENCY_SKETCHES)
    ).agg(
        count("*").alias("n"),
        expr(
            f"approx_top_k(to_json(array(node_label, node_name)), {max_items_tracked}, {max_items_tracked})"
        ).alias("top"),
    )
    merged = top_k_by_bucket.agg(
        F.sum("n").alias("n"), flatten(collect_list("top")).alias("top")
    )
    heavy_hitters = merged.select("n", inline("top")).filter(
        col("count") >= threshold * col("n")
    )
    key = from_json("item", "array<string>")
    return heavy_hitters.select(
        key[0].alias("node_label"),
        key[1].alias("node_name"),
        col("count").alias("est_mentions"),
    )


def estimate_action_counts(
    rows: DataFrame, stored: DataFrame, kind: Kind, one_in: int = 10
) -> DataFrame:
    """Estimate the number of keys per ``action`` by sampling one in every ``one_in`` keys.

    Sampling by key hash keeps all versions of a key together and selects the same keys from the
    store, so both sides are filtered before any parsing or shuffling.
    """
    is_sampled = pmod(xxhash64(lit("sample"), *kind.key), one_in) == 0
    changes = classify_changes(
        get_latest_valid_records(rows.filter(is_sampled), kind),
        stored.filter(is_sampled),
        kind,
    )
    counts = changes.agg(
        *(count_if(col("action") == action).alias(action) for action in ACTIONS)
    )
    return counts.unpivot([], list(ACTIONS), "action", "n_sampled").withColumn(
        "est_keys", col("n_sampled") * one_in
    )
