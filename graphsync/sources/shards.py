"""Read and write export shards: Parquet files of node or edge rows with JSON-encoded properties."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StructType

from graphsync.functions.properties import to_sorted_json
from graphsync.functions.timestamps import coerce_timestamp
from graphsync.model import EDGE, NODE, Graph, Kind
from graphsync.sources import files
from graphsync.sources.footers import group_paths_by_schema
from graphsync.sources.runs import Run, SavedTable

Paths = str | Sequence[str]


class MissingColumnError(ValueError):
    """Raised when a shard is missing a required export column."""


def read_export(spark: SparkSession, node_shards: Paths, edge_shards: Paths) -> Graph:
    """Read the node and edge rows of an export. See ``read_shards``."""
    return Graph(
        read_shards(spark, node_shards, NODE), read_shards(spark, edge_shards, EDGE)
    )


def read_shards(spark: SparkSession, paths: Paths, kind: Kind) -> DataFrame:
    """Read files, folders or glob patterns into one DataFrame, matching columns by name.

    Shards may differ in column order, extra columns and timestamp type. A plain scan would apply
    one file's schema to all files and fill missing columns with nulls. Instead, every file's footer
    is validated first, and files with the same schema for the required columns share one scan.
    """

    def scan(schema: StructType | str, shard_paths: Sequence[str]) -> DataFrame:
        return spark.read.schema(schema).parquet(*shard_paths, recursiveFileLookup=True)

    paths = [paths] if isinstance(paths, str) else list(paths)
    uris = scan(kind.export_schema, paths).inputFiles() if paths else []
    paths_by_schema: dict[StructType, list[str]] = defaultdict(list)
    for schema, shard_paths in group_paths_by_schema(spark, uris).items():
        paths_by_schema[
            _get_required_fields(schema, kind, shard_paths[0])
        ] += shard_paths
    scans = [
        scan(schema, paths if len(paths_by_schema) == 1 else shard_paths)
        for schema, shard_paths in paths_by_schema.items()
    ]
    return union_shards(
        scans or [files.read_tables(spark, [], kind.export_schema)], kind
    )


def union_shards(shards: Iterable[DataFrame], kind: Kind) -> DataFrame:
    """Union shards by column name, without deduplicating rows."""
    return reduce(
        DataFrame.unionByName,
        (normalize_export_columns(shard, kind) for shard in shards),
    )


def normalize_export_columns(shard: DataFrame, kind: Kind) -> DataFrame:
    """Rename and cast export columns to the internal schema, dropping all other columns."""
    timestamp_type = (
        _get_required_fields(shard.schema, kind, "table").fields[-1].dataType
    )
    string_columns = zip(kind.export_columns[:-1], kind.record_columns)
    return shard.select(
        *(
            expr(f"CAST({export_name} AS STRING) AS {internal_name}")
            for export_name, internal_name in string_columns
        ),
        coerce_timestamp(col("timestamp"), timestamp_type).alias("ts"),
    )


def export_columns(kind: Kind) -> list[Column]:
    """Return the internal columns aliased to their export names."""
    return [
        expr(f"{internal_name} AS {export_name}")
        for internal_name, export_name in zip(kind.record_columns, kind.export_columns)
    ]


def write_shards(
    run: Run, records: DataFrame, kind: Kind, name: str | None = None
) -> SavedTable:
    """Write records as a folder of export shards that a load job can read."""
    serialized = records.withColumn("properties", to_sorted_json("properties"))
    return run.write(name or kind.plural, serialized.select(*export_columns(kind)))


def _get_required_fields(schema: StructType, kind: Kind, shard_name: str) -> StructType:
    fields = {field.name.lower(): field for field in schema}
    for column in kind.export_columns:
        if column not in fields:
            raise MissingColumnError(
                f"{kind.name} shard {shard_name} has no column {column!r}"
            )
    return StructType([fields[column] for column in kind.export_columns])
