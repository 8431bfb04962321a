"""Predefined queries that run one batch job on a dataset folder and return its result as a flat table.

Jobs that modify the graph run against a temporary store in the scratch folder, leaving the dataset unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from graphsync.functions.properties import serialize_properties, strip_reserved
from graphsync.model import EDGE, NODE, SUCCESS, Graph, Kind
from graphsync.operators import flatten
from graphsync.plans import (
    comparison,
    deletes,
    dry_runs,
    extracts,
    load,
    merging,
    writes,
)
from graphsync.sources.dataset import Dataset

# Defaults for a marketplace graph. The underlying jobs take these as arguments.
PARENT_LABELS = ("CHILD_OF", "IN_CATEGORY")
MID_MARCH_2024 = 1_710_460_800
PRODUCT_COLUMNS = {
    "title": flatten.text("title"),
    "brand": flatten.text("brand"),
    "price": flatten.decimal_field("price", precision=12, scale=2),
    "weight_g": flatten.integer_field("weight_g"),
    "tags": flatten.joined_field("tag"),
}


def load_graph(spark: SparkSession, folder: str) -> DataFrame:
    """Load the export and return the full graph, with the action taken for each record."""
    data = Dataset(spark, folder)
    return serialize_properties(
        load.load_graph(
            data.trial_store(), data.export_path(NODE), data.export_path(EDGE)
        ).table
    )


def diff_graph_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the records added, changed or removed between the stored graph and its later version."""
    data = Dataset(spark, folder)
    diff = comparison.diff_graphs(
        data.trial_store().read(), data.trial_store("later").read()
    ).table
    return serialize_properties(diff, "old_content", "new_content")


def sync_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the exported nodes and return the resulting node table."""
    data = Dataset(spark, folder)
    nodes = load.sync_records(data.trial_store(), data.rows(NODE), NODE).table
    return serialize_properties(
        nodes.select(*NODE.key, "action", "properties", "ts", "node_id")
    )


def sync_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the exported edges whose endpoints are both stored and return the resulting edge table."""
    data = Dataset(spark, folder)
    edges = load.sync_records(data.trial_store(), data.rows(EDGE), EDGE).table
    return serialize_properties(
        edges.select(
            *EDGE.key, "action", "properties", "ts", "src_id", "dst_id", "edge_id"
        )
    )


def sync_records(spark: SparkSession, folder: str) -> DataFrame:
    """Run an incremental load and return the full graph. Edges may reference any stored node, exported or not."""
    data = Dataset(spark, folder)
    return serialize_properties(
        load.load_export(data.trial_store(), data.export(), endpoints="stored").table
    )


def rollback_node_sync(spark: SparkSession, folder: str) -> DataFrame:
    """Sync the nodes, then roll back. Return each undo log entry joined to the restored node table."""
    data = Dataset(spark, folder)
    store = data.trial_store()
    undo_log = (
        load.sync_records(store, data.rows(NODE), NODE, keep_undo_log=True)
        .outputs["undo_log"]
        .table
    )
    restored = load.roll_back(store, undo_log, NODE).table
    undo_entries = undo_log.select(*NODE.key, "undo").join(
        restored, NODE.join_key, "left"
    )
    return serialize_properties(
        undo_entries.select(*NODE.key, "undo", "node_id", "properties", "ts")
    )


def insert_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """Insert the export's new nodes. Return every submitted node as stored after the insert."""
    data = Dataset(spark, folder)
    nodes = writes.insert_records(data.trial_store(), data.rows(NODE), NODE).table
    return serialize_properties(
        nodes.select(*NODE.key, "status", "properties", "ts", "node_id")
    )


def insert_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Insert the export's new edges. Return each submitted key's status, plus the edge if it was inserted."""
    data = Dataset(spark, folder)
    edges = writes.insert_records(data.trial_store(), data.rows(EDGE), EDGE).table
    detail_columns = ("src_id", "dst_id", "properties", "ts", "edge_id")
    masked_columns = (
        when(col("status") == SUCCESS, col(column)).alias(column)
        for column in detail_columns
    )
    return serialize_properties(edges.select(*EDGE.key, "status", *masked_columns))


def update_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """Update stored nodes from the export. Return each submitted key's status and the resulting node."""
    return _run_update(Dataset(spark, folder), NODE)


def update_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Update stored edges from the export. Return each submitted key's status and the resulting edge."""
    return _run_update(Dataset(spark, folder), EDGE)


def delete_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """Delete the nodes on the deletion list, together with their edges."""
    data = Dataset(spark, folder)
    return deletes.delete_nodes(data.trial_store(), data.deletions(NODE)).table


def delete_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Delete the edges on the deletion list."""
    data = Dataset(spark, folder)
    return deletes.delete_edges(data.trial_store(), data.deletions(EDGE)).table


def delete_subtrees(spark: SparkSession, folder: str) -> DataFrame:
    """Delete the nodes on the deletion list and cascade to orphaned categories and products."""
    data = Dataset(spark, folder)
    return deletes.delete_subtrees(
        data.trial_store(), data.deletions(NODE), PARENT_LABELS
    ).table


def prune_unexported(spark: SparkSession, folder: str) -> DataFrame:
    """Delete the stored records that are no longer in the export."""
    data = Dataset(spark, folder)
    return deletes.prune_unexported(data.trial_store(), data.export()).table


def delete_graph(spark: SparkSession, folder: str) -> DataFrame:
    """Delete all nodes and edges. Return the row counts of both tables before and after."""
    return deletes.delete_graph(Dataset(spark, folder).trial_store()).table


def merge_same_as_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """Merge all nodes connected by SAME_AS edges and return the resulting edge table."""
    edges = merging.merge_duplicates(
        Dataset(spark, folder).trial_store(), "SAME_AS"
    ).table
    return serialize_properties(
        edges.select(
            *EDGE.key, "src_id", "dst_id", "edge_id", "properties", "ts", "n_merged"
        )
    )


def validate_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each node row's validation outcome, with parsed properties and content for valid rows."""
    return _run_validation(Dataset(spark, folder), NODE)


def validate_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Return each edge row's validation outcome, with parsed properties and content for valid rows."""
    return _run_validation(Dataset(spark, folder), EDGE)


def classify_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the node change set, classifying each exported node as a create, update or skip."""
    return _run_classification(Dataset(spark, folder), NODE)


def classify_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Return the edge change set, classifying each exported edge as a create, update or skip."""
    return _run_classification(Dataset(spark, folder), EDGE)


def compact_export(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the export to one record per key, with statistics on the dropped versions."""
    return extracts.compact_export(Dataset(spark, folder).export()).table


def export_stored_graph(spark: SparkSession, folder: str) -> DataFrame:
    """Write the stored graph as export shards and read them back."""
    return extracts.export_graph(Dataset(spark, folder).graph()).table


def graph_as_of(
    spark: SparkSession, folder: str, cutoff: int = MID_MARCH_2024
) -> DataFrame:
    """Build a point-in-time snapshot of the graph from the exported versions and the deletion lists."""
    data = Dataset(spark, folder)
    return serialize_properties(
        extracts.graph_as_of(data.export(), Graph.build(data.deletions), cutoff).table
    )


def node_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return every version of each exported node's content, with its validity interval."""
    return serialize_properties(
        extracts.write_history(Dataset(spark, folder).rows(NODE), NODE).table, "content"
    )


def flatten_node_properties(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten the properties of stored product nodes into typed columns."""
    return extracts.write_flat_table(
        Dataset(spark, folder).stored(NODE), "product", PRODUCT_COLUMNS
    ).table


def extract_subgraph(spark: SparkSession, folder: str, max_hops: int = 2) -> DataFrame:
    """Extract the subgraph within ``max_hops`` of the nodes on the key list."""
    data = Dataset(spark, folder)
    return serialize_properties(
        extracts.extract_subgraph(data.graph(), data.keys(NODE), max_hops).table
    )


def _run_update(data: Dataset, kind: Kind) -> DataFrame:
    outcomes = writes.update_records(data.trial_store(), data.rows(kind), kind).table
    return serialize_properties(
        outcomes.select(*kind.key, "status", *kind.ids, "properties", "ts")
    )


def _run_validation(data: Dataset, kind: Kind) -> DataFrame:
    validated = dry_runs.validate_rows(data.rows(kind), kind).table
    report = validated.select(
        *kind.key,
        "ts",
        "outcome",
        "properties",
        strip_reserved("properties").alias("content"),
    )
    return serialize_properties(report, "properties", "content")


def _run_classification(data: Dataset, kind: Kind) -> DataFrame:
    changes = dry_runs.write_change_set(data.rows(kind), data.stored(kind), kind).table
    return serialize_properties(
        changes.select(*kind.key, "action", "properties", "ts", kind.id)
    )
