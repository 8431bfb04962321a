"""Predefined queries that read the export shards in a dataset folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from graphsync.model import EDGE, NODE
from graphsync.sources.dataset import Dataset
from graphsync.sources.shards import read_shards


def scan_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """Read all node shards into one DataFrame, checking each shard for the required columns."""
    return read_shards(spark, Dataset(spark, folder).export_path(NODE), NODE)


def scan_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Read all edge shards into one DataFrame, checking each shard for the required columns."""
    return read_shards(spark, Dataset(spark, folder).export_path(EDGE), EDGE)
