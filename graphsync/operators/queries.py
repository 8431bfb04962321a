"""Predefined queries that run one operator on a dataset directory. Property lists are serialized as sorted JSON."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from graphsync.functions.keys import union_kinds
from graphsync.functions.properties import serialize_properties
from graphsync.model import EDGE, NODE, NOT_FOUND, SUCCESS, Graph, Kind
from graphsync.operators import changes, endpoints, lookups, validation
from graphsync.sources.dataset import Dataset
from graphsync.sources.runs import Run, count_by_value
from graphsync.sources.shards import export_columns

# Default keys for point lookups: the marketplace root, plus similar keys that should not match.
EXAMPLE_NODES = (
    ("market", "mkt-central"),
    ("market", "MKT-CENTRAL"),
    ("account", "mkt-central"),
)
EXAMPLE_EDGES = (
    ("market", "mkt-north", "market", "mkt-central", "BRANCH_OF"),
    ("market", "mkt-central", "market", "mkt-north", "BRANCH_OF"),
    ("market", "mkt-north", "market", "mkt-central", "FOLLOWS"),
)


def drop_null_properties(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Return the exported rows with non-null ``properties``, unchanged."""
    return union_kinds(
        lambda kind: validation.drop_null_properties(
            Dataset(spark, dataset_dir).rows(kind)
        )
    )


def normalize_nodes(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Parse the valid node rows into records, without deduplicating."""
    return serialize_properties(
        validation.get_valid_records(Dataset(spark, dataset_dir).rows(NODE), NODE)
    )


def normalize_edges(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Parse the valid edge rows into records, without deduplicating."""
    return serialize_properties(
        validation.get_valid_records(Dataset(spark, dataset_dir).rows(EDGE), EDGE)
    )


def project_keys(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Return the key and timestamp of each latest valid export record, which an acknowledgement must match."""
    records = Graph.build(
        lambda kind: validation.get_latest_valid_records(
            Dataset(spark, dataset_dir).rows(kind), kind
        )
    )
    return union_kinds(
        lambda kind: validation.project_keys(records[kind], kind, with_timestamp=True)
    )


def distinct_node_labels(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Return the distinct labels of the exported nodes."""
    return endpoints.node_labels(Dataset(spark, dataset_dir).rows(NODE))


def filter_edges_by_label(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Return the edge rows whose source and target labels both exist in the exported nodes."""
    export = Dataset(spark, dataset_dir).export()
    return endpoints.filter_edges_by_label(export.edges, export.nodes).select(
        *export_columns(EDGE)
    )


def filter_edges_by_endpoint(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Write the edge rows whose endpoints are both exported as shards, with row counts before and after filtering."""
    export = Dataset(spark, dataset_dir).export()
    run = Run(spark)
    flagged = endpoints.flag_known_endpoints(export.edges, export.nodes, "kept")
    has_endpoints = col("kept")
    shards = run.write(
        EDGE.plural,
        flagged,
        {"kept": count_if(has_endpoints)},
        only=has_endpoints,
        columns=export_columns(EDGE),
    )
    return run.finish(shards.table).table


def resolve_endpoint_ids(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Return every edge row with the stored ids of its endpoints."""
    dataset = Dataset(spark, dataset_dir)
    return endpoints.resolve_endpoint_ids(
        dataset.rows(EDGE).drop("properties"), dataset.stored(NODE)
    )


def get_node(
    spark: SparkSession, dataset_dir: str, keys: Sequence[Sequence[str]] = EXAMPLE_NODES
) -> DataFrame:
    """Run one point lookup per key in a short list of node keys."""
    stored = Dataset(spark, dataset_dir).stored(NODE)
    return serialize_properties(
        reduce(DataFrame.unionByName, (lookups.get_node(stored, *key) for key in keys))
    )


def get_edge(
    spark: SparkSession, dataset_dir: str, keys: Sequence[Sequence[str]] = EXAMPLE_EDGES
) -> DataFrame:
    """Run one point lookup per key in a short list of edge keys."""
    stored = Dataset(spark, dataset_dir).stored(EDGE)
    return serialize_properties(
        reduce(DataFrame.unionByName, (lookups.get_edge(stored, *key) for key in keys))
    )


def get_nodes_bulk(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Look up the stored node for every row of the dataset's node key list."""
    return _run_bulk_lookup(Dataset(spark, dataset_dir), NODE)


def get_edges_bulk(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Look up the stored edge for every row of the dataset's edge key list."""
    return _run_bulk_lookup(Dataset(spark, dataset_dir), EDGE)


def split_changes(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Split a load's incoming records into create, update and skip sets, and return their union in that order."""
    dataset = Dataset(spark, dataset_dir)
    loadable = endpoints.filter_loadable(dataset.export())

    def build_change_set(kind: Kind) -> DataFrame:
        change_set = changes.classify_changes(
            validation.get_latest_valid_records(loadable[kind], kind),
            dataset.stored(kind),
            kind,
        )
        return serialize_properties(
            change_set.select(*kind.key, "action", "properties", "ts")
        )

    saved = Run(spark).write(
        "changes", union_kinds(build_change_set), split_by="action"
    )
    return reduce(
        DataFrame.unionByName, changes.split_changes(saved.table).values()
    ).select(*saved.schema.names)


def _run_bulk_lookup(dataset: Dataset, kind: Kind) -> DataFrame:
    run = Run(dataset.spark)
    results = serialize_properties(
        lookups.get_records(dataset.keys(kind), dataset.stored(kind), kind)
    )
    return run.finish(
        run.write(
            "answers", results, count_by_value("status", SUCCESS, NOT_FOUND)
        ).table
    ).table
