"""Shared first stage of jobs that ingest exported rows: parse them once and quarantine invalid rows.

A single pass writes the table ``<kind>_rows`` with two partitions. ``valid`` holds the records with
typed property lists that later stages read. ``rejected`` is the quarantine, with the reason in
``outcome`` and the raw properties in ``text``. Rows with null properties are counted but not written.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, first, lit

from graphsync.functions.keys import all_not_null
from graphsync.model import EDGE, KINDS, NODE, Graph, Kind
from graphsync.operators.endpoints import join_endpoints, node_keys
from graphsync.operators.joins import is_broadcastable, prefilter_by_keys
from graphsync.operators.validation import (
    DROPPED,
    OUTCOMES,
    VALID,
    parse_and_validate_rows,
    deduplicate_by_key,
    require_no_rejects,
)
from graphsync.sources.files import ZSTD_WRITE_OPTIONS
from graphsync.sources.runs import Run, SavedTable, count_by_value

VALID_PART = "valid"
REJECTED_PART = "rejected"
FILTERED_PART = "filtered"
DETACHED_PART = "detached"
QUARANTINE, FAIL = "quarantine", "fail"
EXPORTED, STORED = "exported", "stored"


def apply_error_policy(rows: DataFrame, kind: Kind, on_error: str) -> None:
    """Raise ``RejectedRowsError`` if ``on_error="fail"`` and any row is invalid. Call this before writing."""
    if on_error not in (QUARANTINE, FAIL):
        raise ValueError(
            f"on_error must be {QUARANTINE!r} or {FAIL!r}, not {on_error!r}"
        )
    if on_error == FAIL:
        require_no_rejects(rows, kind)


def get_required_endpoints(export: Graph, endpoints: str) -> DataFrame | None:
    """Return the node rows that must contain an edge's endpoints, or None if any stored node is accepted."""
    if endpoints not in (EXPORTED, STORED):
        raise ValueError(
            f"endpoints must be {EXPORTED!r} or {STORED!r}, not {endpoints!r}"
        )
    return export.nodes if endpoints == EXPORTED else None


def split_valid_rows(run: Run, rows: DataFrame, kind: Kind) -> SavedTable:
    """Write rows to the valid and rejected partitions without a shuffle. Endpoints are not checked."""
    classified = parse_and_validate_rows(
        rows.select(*kind.record_columns), kind
    ).withColumns(
        {
            "part": expr(f"if(outcome = '{VALID}', '{VALID_PART}', '{REJECTED_PART}')"),
            "text": expr(f"if(outcome = '{VALID}', NULL, text)"),
        }
    )
    # Clustering rows by labels and target improves compression, both here and in downstream shuffles.
    sorted_rows = classified.sortWithinPartitions("part", *reversed(kind.join_key))
    metrics = count_by_value("outcome", *OUTCOMES)
    not_dropped = col("outcome") != DROPPED
    return run.write(
        f"{kind.name}_rows",
        sorted_rows,
        metrics,
        only=not_dropped,
        split_by="part",
        options=ZSTD_WRITE_OPTIONS,
    )


def split_valid_export(run: Run, export: Graph) -> Graph:
    """Run ``split_valid_rows`` on nodes and edges concurrently, and return the valid records of both."""
    with ThreadPoolExecutor(len(KINDS)) as pool:
        return Graph(*pool.map(lambda kind: admitted(run, export[kind], kind), KINDS))


def admitted(run: Run, rows: DataFrame, kind: Kind) -> DataFrame:
    """Run ``split_valid_rows`` and return the valid records, without deduplicating them."""
    return (
        split_valid_rows(run, rows, kind).part(VALID_PART).select(*kind.record_columns)
    )


def latest_with_endpoints(
    run: Run,
    records: DataFrame,
    stored_nodes: DataFrame,
    exported_nodes: DataFrame | None = None,
) -> DataFrame:
    """Return the latest edge per key, with its version count ``n_rows``, endpoint ids and a ``filtered`` flag.

    ``filtered`` is true if ``exported_nodes`` is given and lacks either endpoint. Properties are
    shuffled only once, on the join key used by all downstream joins. If the node lookup is too large
    to broadcast, it is joined to the edge key columns alone.
    """
    node_lookup = stored_nodes.selectExpr(*NODE.key, "node_id AS id")
    if exported_nodes is not None:
        # One lookup table provides both export membership and stored ids, so edges need two joins instead of four.
        exported_keys = node_keys(exported_nodes)
        node_lookup = exported_keys.join(
            prefilter_by_keys(node_lookup, exported_keys, NODE.join_key),
            NODE.join_key,
            "left",
        )
        node_lookup = run.write(
            "exported_node_ids", node_lookup, options=ZSTD_WRITE_OPTIONS
        ).table
    node_lookup = node_lookup.withColumn("listed", lit(True))
    edges = deduplicate_by_key(records, EDGE, count("*").alias("n_rows"))
    if is_broadcastable(node_lookup):
        joined = join_endpoints(edges, node_lookup)
    else:
        resolved_keys = join_endpoints(records.select(*EDGE.key), node_lookup)
        # All versions of a key resolve to the same endpoints, so the shuffle for the join also deduplicates them.
        endpoint_aggs = (
            first(column).alias(column)
            for column in resolved_keys.columns
            if column not in EDGE.key
        )
        joined = edges.join(
            resolved_keys.groupBy(*EDGE.join_key).agg(*endpoint_aggs), EDGE.join_key
        )
    is_filtered = lit(exported_nodes is not None) & ~all_not_null(
        ["src_listed", "dst_listed"]
    )
    return joined.select(
        *edges.columns, *EDGE.endpoint_ids, is_filtered.alias("filtered")
    )


def rejected_schema(kind: Kind) -> str:
    return f"{kind.key_schema}, ts bigint, outcome string, text string"
