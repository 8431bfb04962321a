"""Look up stored records by key. Every requested key returns a row, with status ``NOT_FOUND`` on a miss."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, first, lit, struct, when

from graphsync.model import EDGE, NODE, NOT_FOUND, SUCCESS, Kind
from graphsync.operators.joins import (
    find_hot_keys,
    is_broadcastable,
    lookup,
    prefilter_by_keys,
)


def get_node(stored_nodes: DataFrame, label: str, name: str) -> DataFrame:
    """Look up one node. The result has exactly one row."""
    return _lookup_by_key(stored_nodes, NODE, (label, name))


def get_edge(
    stored_edges: DataFrame,
    src_label: str,
    src_name: str,
    dst_label: str,
    dst_name: str,
    edge_label: str,
) -> DataFrame:
    """Look up one directed edge. The result has exactly one row."""
    return _lookup_by_key(
        stored_edges, EDGE, (src_label, src_name, dst_label, dst_name, edge_label)
    )


def get_records(keys: DataFrame, stored: DataFrame, kind: Kind) -> DataFrame:
    """Return one lookup result for each row of ``keys``, including duplicates."""
    keys = keys.select(*kind.key)
    hot_keys = {} if is_broadcastable(stored) else find_hot_keys(keys, kind.join_key)
    return _select_lookup_results(
        lookup(
            keys,
            prefilter_by_keys(stored, keys, kind.join_key),
            kind.join_key,
            hot=hot_keys,
        ),
        kind,
    )


def _lookup_by_key(stored: DataFrame, kind: Kind, key: tuple[str, ...]) -> DataFrame:
    """Push the key filter down to the scan, then aggregate so that one row is returned even without a match."""
    key_literals = {
        column: lit(value).cast("string") for column, value in zip(kind.key, key)
    }
    for column, value in key_literals.items():
        stored = stored.filter(col(column) == value)
    match = stored.agg(
        first(struct(*kind.ids, "properties", "ts"), ignorenulls=True).alias("match")
    )
    return _select_lookup_results(
        match.select("match.*").withColumns(key_literals), kind
    )


def _select_lookup_results(matches: DataFrame, kind: Kind) -> DataFrame:
    status = when(col(kind.id).isNotNull(), SUCCESS).otherwise(NOT_FOUND)
    return matches.select(
        *kind.key, status.alias("status"), *kind.ids, "properties", "ts"
    )
