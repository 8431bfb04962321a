"""Predefined graph structure queries over a dataset folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from graphsync.model import EDGE
from graphsync.sources.dataset import Dataset
from graphsync.traversal import components, hierarchy, importance, paths

# Defaults for a marketplace graph.
HIERARCHY_LABELS = ("CHILD_OF",)
ROOT = ("market", "mkt-central")


def connected_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return the connected component of each node in the stored graph."""
    return components.connected_components(Dataset(spark, folder).graph())


def hierarchy_ancestors(spark: SparkSession, folder: str) -> DataFrame:
    """Return all ancestors of each stored category, with their distances."""
    return hierarchy.hierarchy_ancestors(
        Dataset(spark, folder).graph(), HIERARCHY_LABELS
    )


def validate_hierarchy(spark: SparkSession, folder: str) -> DataFrame:
    """Return the depth of each exported category, or its relation to a cycle."""
    return hierarchy.validate_hierarchy(
        Dataset(spark, folder).rows(EDGE), HIERARCHY_LABELS
    )


def hops_to_root(
    spark: SparkSession, folder: str, root: tuple[str, str] = ROOT
) -> DataFrame:
    """Return each stored node's shortest-path distance and next hop to the root."""
    return paths.compute_hops_to_root(Dataset(spark, folder).graph(), *root)


def node_degrees(spark: SparkSession, folder: str) -> DataFrame:
    """Return the edge and neighbor counts of each stored node."""
    return importance.node_degrees(Dataset(spark, folder).graph())


def node_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Return each stored node's PageRank after 20 iterations."""
    return importance.page_rank(Dataset(spark, folder).graph(), iterations=20)
