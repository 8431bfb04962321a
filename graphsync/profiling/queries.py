"""Predefined profiling reports for a dataset folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from graphsync.functions.properties import serialize_properties
from graphsync.model import EDGE, NODE
from graphsync.profiling import integrity, load_reports, schema, sketches
from graphsync.profiling.key_screen import KeyBloomFilter
from graphsync.sources.dataset import Dataset


def load_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the node and edge rows at each stage of a load."""
    return load_reports.load_counts(Dataset(spark, folder).export())


def change_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count the nodes and edges per label that a load would create, update or skip."""
    data = Dataset(spark, folder)
    return load_reports.change_summary(data.export(), data.graph())


def late_overwrites(spark: SparkSession, folder: str) -> DataFrame:
    """Return the pending updates that would overwrite a stored record with an older version."""
    data = Dataset(spark, folder)
    stale_updates = load_reports.find_stale_overwrites(data.export(), data.graph())
    return serialize_properties(stale_updates, "incoming_content", "stored_content")


def property_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the properties that each pending update adds, removes or changes."""
    data = Dataset(spark, folder)
    return serialize_properties(
        load_reports.property_changes(data.export(), data.graph()),
        "old_entries",
        "new_entries",
    )


def missing_endpoints(spark: SparkSession, folder: str) -> DataFrame:
    """Return the missing nodes that cause a load to drop edges, with the affected edge counts."""
    data = Dataset(spark, folder)
    return integrity.find_missing_endpoints(data.export(), data.stored(NODE))


def repair_endpoint_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest the best-matching exported node for each misspelled endpoint."""
    return integrity.repair_endpoint_keys(Dataset(spark, folder).export())


def audit_stored_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Return stored edge endpoints that reference a missing node or have a stale id."""
    return integrity.audit_stored_edges(Dataset(spark, folder).graph())


def node_label_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Count the exported and stored nodes per label."""
    data = Dataset(spark, folder)
    return schema.profile_node_labels(data.rows(NODE), data.stored(NODE))


def edge_schema_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Report which node labels each stored edge label connects, and with what cardinality."""
    return schema.profile_edge_schema(Dataset(spark, folder).stored(EDGE))


def property_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Report property drift between the export and the store for each label."""
    data = Dataset(spark, folder)
    return schema.compute_property_drift(data.export(), data.graph())


def approx_export_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the distinct edges, sources and targets per exported edge label."""
    return sketches.estimate_export_cardinality(Dataset(spark, folder).rows(EDGE))


def approx_record_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the distribution of property sizes per exported label."""
    return sketches.estimate_record_sizes(Dataset(spark, folder).export())


def approx_hot_endpoints(spark: SparkSession, folder: str) -> DataFrame:
    """Return the most frequent endpoints (hot keys) among the exported edges."""
    return sketches.find_hot_endpoints(Dataset(spark, folder).rows(EDGE))


def approx_lookup_screen(spark: SparkSession, folder: str) -> DataFrame:
    """Check each exported edge key against a persisted Bloom filter of the stored keys."""
    data = Dataset(spark, folder)
    return KeyBloomFilter.build(data.stored(EDGE), EDGE).screen(data.rows(EDGE))


def estimate_change_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate how many edges a load would create, update or skip from a 10% sample of the keys."""
    data = Dataset(spark, folder)
    return sketches.estimate_action_counts(data.rows(EDGE), data.stored(EDGE), EDGE)
